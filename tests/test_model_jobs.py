import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.models import linear as L
from cohortspark.models import search as S
from cohortspark.models import store
from cohortspark.models.metrics import regression_metrics
from cohortspark.plans import model_jobs as J
from tests.oracle import assert_same_rows


def test_cross_products_solve_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    x[:, 3] = x[:, 0] + x[:, 1]  # a collinear column: predictions are still unique
    y = 2 + x @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(scale=0.1, size=300)
    rows = [(int(i % 3), *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, d double, y double")
    grams = L.cross_products(df, ["g"], ["a", "b", "c", "d", "y"])
    total = sum(grams.values())
    b, w = L.solve(total, [0, 1, 2, 3], 4)
    design = np.column_stack([np.ones(300), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    np.testing.assert_allclose(b + x @ w, design @ coef, rtol=1e-9, atol=1e-9)
    sse, sst = L.squared_error(total, [0, 1, 2, 3], 4, b, w)
    assert math.isclose(sse, float(((design @ coef - y) ** 2).sum()), rel_tol=1e-6)
    # Ridge: closed form with an unpenalised intercept.
    alpha = 5.0
    xc, yc = x - x.mean(axis=0), y - y.mean()
    wr = np.linalg.solve(xc.T @ xc + alpha * np.eye(4), xc.T @ yc)
    _, w2 = L.solve(total, [0, 1, 2, 3], 4, alpha)
    np.testing.assert_allclose(w2, wr, rtol=1e-8, atol=1e-10)


def test_r2_and_max_error(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0), (10.0, 11.0)], "y double, p double")
    m = regression_metrics(df, "y", "p").collect()[0]
    assert math.isclose(m.r2, 0.92, rel_tol=1e-12) and m.max_error == 1.0


def test_search_linear_scores_match_brute_force(spark, root):
    split = J.training_split(spark, root)
    train = split.where(~F.col("is_test")).where(F.col("revenue").isNotNull())
    grid = [c for c in S.reference_grid() if c.regressor in ("linear", "ridge", "mean")][::5]
    result = S.grid_search(train, "revenue", grid, k=5)
    got = {(s.candidate_id, s.fold): s for s in result.scores}
    rows = train.collect()
    for f in range(5):
        pre = S.fit_preprocessor(train.where(F.col("fold") != f))
        for c in grid:
            if c.regressor == "mean":
                continue
            d = pre.with_options(func=c.func, degree=c.degree).transform(train, keep=["client_id", "fold", "revenue"])
            data = d.collect()
            feats = d.columns[3:]
            xtr = np.array([[r[n] for n in feats] for r in data if r.fold != f], dtype=float)
            ytr = np.array([r.revenue for r in data if r.fold != f], dtype=float)
            xte = np.array([[r[n] for n in feats] for r in data if r.fold == f], dtype=float)
            yte = np.array([r.revenue for r in data if r.fold == f], dtype=float)
            target = np.log(ytr) if c.log_target else ytr
            mx, my = xtr.mean(axis=0), target.mean()
            xc = xtr - mx
            if c.alpha:
                w = np.linalg.solve(xc.T @ xc + c.alpha * np.eye(len(feats)), xc.T @ (target - my))
            else:
                w = np.linalg.lstsq(xc, target - my, rcond=None)[0]
            fit = my + (xtr - mx) @ w
            fit = np.exp(fit) if c.log_target else fit
            train_r2 = 1 - ((ytr - fit) ** 2).sum() / ((ytr - ytr.mean()) ** 2).sum()
            assert math.isclose(got[(c.candidate_id, f)].train_score, train_r2, rel_tol=1e-5, abs_tol=1e-6), (c, f)
            if not c.alpha:
                # Without a penalty a rank-deficient design has many least-squares solutions; they agree
                # on the training rows only, so held-out scores are compared for ridge candidates.
                continue
            pred = my + (xte - mx) @ w
            pred = np.exp(pred) if c.log_target else pred
            sst = ((yte - yte.mean()) ** 2).sum()
            r2 = 1 - ((yte - pred) ** 2).sum() / sst
            assert math.isclose(got[(c.candidate_id, f)].test_score, r2, rel_tol=1e-5, abs_tol=1e-6), (c, f)
    assert len(rows) == train.count()


def test_archive_round_trip_scores_the_same(spark, small_root):
    split = J.training_split(spark, small_root)
    train = split.where(~F.col("is_test"))
    cand = next(c for c in S.reference_grid() if c.regressor == "ridge" and c.func == "sqrt" and c.degree == 2)
    fitted = S.refit(train, "revenue", cand)
    folder = tempfile.mkdtemp(prefix="archive-", dir=os.environ.get("TMPDIR", "/tmp"))
    store.save_model(spark, fitted, folder)
    store.save_model(spark, fitted, folder, prefix="later_")
    newest = store.versions(spark, folder).orderBy(F.desc("saved_at"), F.desc("version")).first().version
    assert newest.startswith("later_")
    loaded = store.load_model(spark, folder)
    a = {r.client_id: r.prediction for r in fitted.predict(split).collect()}
    b = {r.client_id: r.prediction for r in loaded.predict(split).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)


def test_a_negative_value_is_left_out_only_where_its_root_is_taken(spark, small_root):
    train = J.training_split(spark, small_root).where(~F.col("is_test"))
    first, n = train.agg(F.min("client_id"), F.count("*")).first()
    value = F.when(F.col("client_id") == first, F.lit(-1)).otherwise(F.col("prior_value"))
    odd = train.withColumn("prior_value", value.cast(train.schema["prior_value"].dataType))
    design = S._linear_design(S.fit_preprocessor(odd), odd, "revenue")
    grams = S._grams(design, [], [S.FUNCTION_FEATURE, S.SQRT_FEATURE, "revenue"])
    assert grams[(False, "identity")][0, 0] == n and grams[(False, "sqrt")][0, 0] == n - 1


def test_summary_ranks_ties_alike_and_lists_failed_folds(spark):
    # Made-up scores: candidates 0 and 1 tie, candidate 2 failed on one fold.
    scores = {0: (0.2, 0.4), 1: (0.4, 0.2), 2: (0.9, None), 3: (0.1, 0.1)}
    rows = [(c, "linear", {"alpha": str(c)}, f, s, s, 1.0, 1.0, 5 * (s is not None), None if s is not None else "no solution") for c, of in scores.items() for f, s in enumerate(of)]
    results = spark.createDataFrame(rows, "candidate_id int, regressor string, params map<string,string>, fold int, train_score double, "
                                          "test_score double, fit_seconds double, score_seconds double, scored_rows long, message string")
    summary = J.summarise(results, k=2)
    got = {r.candidate_id: r for r in summary.collect()}
    assert [got[c].rank_test_score for c in range(4)] == [1, 1, 4, 3]
    assert math.isclose(got[0].mean_test_score, 0.3) and math.isclose(got[0].std_test_score, 0.1)
    assert got[2].mean_test_score is None
    assert [(r.candidate_id, r.message) for r in J.failed_candidates(summary, k=2).collect()] == [(2, "no solution")]
    assert [got[c].scored_rows for c in range(4)] == [10, 10, 0, 10]


def test_a_failed_linear_fit_is_listed_and_the_search_goes_on(spark, small_root, monkeypatch):
    solve = L.solve

    def failing(g, features, label, alpha=0.0):
        if alpha == 2:
            raise np.linalg.LinAlgError("made to fail")
        return solve(g, features, label, alpha)

    monkeypatch.setattr(L, "solve", failing)
    train = J.training_split(spark, small_root, k=2).where(~F.col("is_test"))
    grid = [c for c in S.reference_grid() if c.degree == 1 and c.func == "identity" and c.alpha in (1, 2)]
    run = J.ModelRun(None, S.grid_search(train, "revenue", grid, k=2).table(spark), None, None, grid)
    failed = J.failed_candidates(J.summarise(run.results, k=2), k=2).collect()
    assert {r.candidate_id for r in failed} == {c.candidate_id for c in grid if c.alpha == 2}
    assert all("made to fail" in r.message for r in failed)
    monkeypatch.setattr(J, "run_search", lambda *a: run)
    monkeypatch.setattr(J, "FOLDS", 2)
    scores = J.model_grid_search_scores(spark, small_root).collect()
    assert len(scores) == len(grid) and all((r.scored_rows == 0) == (r.setting == 2.0) for r in scores)


def test_targets_are_compared_archived_and_exported(spark, root, tmp_path):
    grid = [c for c in S.reference_grid() if c.regressor == "mean" or c.regressor == "ridge" and c.alpha == 10]
    archive, export = str(tmp_path / "archive"), str(tmp_path / "export")
    got = {r.target: r for r in J.target_model_comparison(spark, root, ["cost", "net_revenue"], grid, archive, export).collect()}
    assert set(got) == {"cost", "net_revenue"}
    rows = J.modelling_rows(spark, root)
    for label, r in got.items():
        n, lowest = rows.agg(F.count(label), F.min(label)).first()
        assert (r.input_rows, r.test_rows) == (n, math.ceil(0.3 * n))
        assert r.candidates == (len(grid) if lowest > 0 else sum(not c.log_target for c in grid))
        assert r.baseline_r2 <= 1e-12 and r.max_error >= 0
        winner = store.load_model(spark, f"{archive}/{label}")
        assert winner.candidate.regressor == r.regressor
        assert not {"revenue", "cost", "net_revenue"} & set(winner.pre.feature_names())
        assert any(name.startswith(f"{label}_model_") for name in os.listdir(export))
    with pytest.raises(ValueError, match="profit"):
        J.target_model_comparison(spark, root, ["revenue", "profit"], grid, archive, export)


def test_no_logarithm_is_taken_where_a_target_is_not_positive(spark):
    grid = S.reference_grid()
    for values, expected in (([1.0, 2.0], 63), ([0.0, 2.0], 35), ([-1.0, 2.0], 35)):
        assert len(J.usable_candidates(spark.createDataFrame([(v,) for v in values], "cost double"), "cost", grid)) == expected
