"""Cross-validated search over preprocessing, target transform and regressor, then refit.

The 63 candidates differ only in interaction degree, value transform, scaling,
target transform and regressor, and none of those changes a fitted median,
quartile or indicator level.  So the search fits the preprocessing once per
fold, and:

* all 56 linear candidates come from one cross-product pass per fold
  (:mod:`cohortspark.models.linear`); least-squares candidates are scored by
  quadratic forms, log-target candidates by one extra Arrow pass that scores
  all of them at once;
* the mean baseline is the intercept-only model of the same pass;
* forest and boosting candidates of all folds grow together, one tree level
  per pass over the binned rows (:mod:`cohortspark.models.trees`).
"""

from __future__ import annotations

import itertools
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.features.columns import FUNCTION_FEATURE, ROW_ID
from cohortspark.features.preprocess import Preprocessor, fit_preprocessor
from cohortspark.features.transforms import interaction_names
from cohortspark.models import linear as L
from cohortspark.models import trees as TR
from cohortspark.models.split import kfold

SQRT_FEATURE = "prior_value_sqrt"
LOG_LABEL = "_log_label"


@dataclass
class Candidate:
    """One point of the search grid."""

    candidate_id: int
    regressor: str
    params: dict[str, str]
    degree: int = 2
    func: str = "identity"
    scaled: bool = True
    log_target: bool = False
    alpha: float = 0.0
    learning_rate: float = 1.0
    min_split: float = 0.0


def reference_grid() -> list[Candidate]:
    """The 63 candidates: 4 least squares, 4 log-target least squares, 24 ridge, 24 log-target ridge,
    3 AdaBoost, 3 random forests and the mean baseline.

    Within a grid, parameters vary in sorted-name order with the last fastest.
    """
    out: list[Candidate] = []

    def add(**kw):
        params = {k: str(v) for k, v in kw.items() if k in
                  ("regressor", "alpha", "degree", "func", "target", "learning_rate", "min_samples_split", "scaler")}
        out.append(Candidate(len(out), kw["regressor"], params,
                             degree=kw.get("degree", 2), func=kw.get("func", "identity"),
                             scaled=kw.get("scaler", "robust") == "robust", log_target=kw.get("target") == "log",
                             alpha=float(kw.get("alpha", 0.0)), learning_rate=float(kw.get("learning_rate", 1.0)),
                             min_split=float(kw.get("min_samples_split", 0.0))))

    for target in ("identity", "log"):
        for func, degree in itertools.product(("identity", "sqrt"), (1, 2)):
            add(regressor="linear", func=func, degree=degree, target=target, scaler="robust")
    for target in ("identity", "log"):
        for alpha, func, degree in itertools.product((0.1, 0.5, 1, 2, 5, 10), ("identity", "sqrt"), (1, 2)):
            add(regressor="ridge", alpha=alpha, func=func, degree=degree, target=target, scaler="robust")
    for rate in (0.01, 0.1, 1):
        add(regressor="adaboost", learning_rate=rate, scaler="none", degree=2, func="identity", target="identity")
    for frac in (0.05, 0.10, 0.25):
        add(regressor="random_forest", min_samples_split=frac, scaler="none", degree=2, func="identity",
            target="identity")
    add(regressor="mean", target="identity")
    return out


def _linear_layout(pre: Preprocessor) -> tuple[list[str], dict]:
    """Column order of a fold's linear design and the index sets each candidate picks from it."""
    names = pre.feature_names()
    head = [FUNCTION_FEATURE, SQRT_FEATURE] if pre.has_function_feature() else []
    numeric = pre.numeric_kept()
    d1 = numeric
    d2 = interaction_names(numeric, 2)[len(numeric):]
    rest = [n for n in names if n not in set([FUNCTION_FEATURE] + numeric + d2)]
    cols = head + d1 + d2 + rest
    pos = {c: i for i, c in enumerate(cols)}
    sets = {}
    for func in ("identity", "sqrt"):
        for degree in (1, 2):
            pick = ([FUNCTION_FEATURE] if func == "identity" else [SQRT_FEATURE]) if head else []
            pick = pick + d1 + (d2 if degree == 2 else []) + rest
            sets[(func, degree)] = ([pos[c] for c in pick], pick)
    return cols, sets


def _linear_design(pre: Preprocessor, rows: DataFrame, label: str) -> DataFrame:
    """Rows with both value transforms side by side, degree-2 interactions, the label and its log."""
    d = pre.with_options(func="identity", degree=2).transform(rows, keep=[ROW_ID, "fold", label])
    if pre.has_function_feature():
        # Negative values get a placeholder root and are kept apart by ``_root`` in the sums.
        has_root = F.coalesce(F.col(FUNCTION_FEATURE) >= 0, F.lit(False))
        d = d.withColumn("_root", has_root).withColumn(
            SQRT_FEATURE, F.when(has_root, F.sqrt(F.col(FUNCTION_FEATURE))).otherwise(F.lit(0.0)))
    else:
        d = d.withColumn("_root", F.lit(True))
    # Likewise for the log of non-positive labels and ``_pos``.
    positive = F.col(label) > 0
    return d.withColumn(LOG_LABEL, F.when(positive, F.log(F.col(label))).otherwise(F.lit(0.0))).withColumn(
        "_pos", F.coalesce(positive, F.lit(False)))


def _grams(design: DataFrame, group_cols: list[str], columns: list[str]) -> dict[tuple, np.ndarray]:
    """(group..., log_target, func) -> cross products over the rows that such a candidate can use."""
    out: dict = {}
    for (*key, positive, has_root), g in L.cross_products(design, group_cols + ["_pos", "_root"], columns).items():
        for log_target, func in itertools.product((False, True), ("identity", "sqrt")):
            if (positive or not log_target) and (has_root or func == "identity"):
                out[(*key, log_target, func)] = out.get((*key, log_target, func), 0) + g
    return out


def _score_log_candidates(design: DataFrame, label: str, fold: int, fits: list[tuple[int, list[str], float, np.ndarray]]
                          ) -> dict[tuple[int, str], tuple[float, float, int]]:
    """(candidate, role) -> (SSE on the original scale of ``exp(b + x.w)``, SST, rows), for all log fits at once."""
    cols = sorted({c for _, cs, _, _ in fits for c in cs})
    pos = {c: i for i, c in enumerate(cols)}
    ids = [cid for cid, _, _, _ in fits]
    bias = np.array([b for _, _, b, _ in fits])
    weights = np.zeros((len(cols), len(fits)))
    for j, (_, cs, _, w) in enumerate(fits):
        for c, v in zip(cs, w):
            weights[pos[c], j] = v
    any_value = np.array([SQRT_FEATURE not in cs for _, cs, _, _ in fits])
    role = F.when(F.col("fold") == fold, "test").otherwise("train")
    rows = design.select(role.alias("role"), "_root", F.col(label).cast("double").alias("_y"),
                         *[F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)]).dropna()
    names = [f"_c{i}" for i in range(len(cols))]

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for r, part in pdf.groupby("role"):
                y = part["_y"].to_numpy(dtype=float)[:, None]
                used = part["_root"].to_numpy(dtype=bool)[:, None] | any_value
                with np.errstate(over="ignore", invalid="ignore"):
                    pred = np.exp(bias + part[names].to_numpy(dtype=float) @ weights)
                    sse = np.where(used, (y - pred) ** 2, 0.0).sum(axis=0)
                yield pd.DataFrame({"role": r, "cid": ids, "sse": sse, "n": used.sum(axis=0),
                                    "sy": (used * y).sum(axis=0), "syy": (used * y * y).sum(axis=0)})

    agg = rows.mapInPandas(partial, "role string, cid long, sse double, n long, sy double, syy double").groupBy(
        "role", "cid").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"), F.sum("sy").alias("sy"),
                           F.sum("syy").alias("syy"))
    out = {}
    for r in agg.collect():
        sst = r.syy - r.sy * r.sy / r.n if r.n else 0.0
        out[(r.cid, r.role)] = (r.sse, sst, r.n)
    return out


def _tree_design(pre: Preprocessor, rows: DataFrame, label: str) -> tuple[DataFrame, list[str]]:
    unscaled = Preprocessor(pre.medians, None, "identity", 2, pre.indicators, pre.dropped_correlated)
    return unscaled.transform(rows, keep=[ROW_ID, "fold", label]), unscaled.feature_names()


@dataclass
class FoldScore:
    candidate_id: int
    fold: int
    train_score: float | None
    test_score: float | None
    fit_seconds: float
    score_seconds: float
    scored_rows: int = 0
    message: str | None = None  # why there is no score


@dataclass
class SearchResult:
    candidates: list[Candidate]
    scores: list[FoldScore] = field(default_factory=list)

    def table(self, spark: SparkSession) -> DataFrame:
        """(candidate_id, regressor, params, fold, train_score, test_score, fit_seconds, score_seconds, scored_rows, message)."""
        by_id = {c.candidate_id: c for c in self.candidates}
        rows = [(s.candidate_id, by_id[s.candidate_id].regressor, by_id[s.candidate_id].params, s.fold,
                 _finite(s.train_score), _finite(s.test_score), s.fit_seconds, s.score_seconds,
                 s.scored_rows, s.message)
                for s in sorted(self.scores, key=lambda s: (s.candidate_id, s.fold))]
        return spark.createDataFrame(rows, "candidate_id int, regressor string, params map<string,string>, fold int, "
                                           "train_score double, test_score double, fit_seconds double, "
                                           "score_seconds double, scored_rows long, message string")


def _finite(x: float | None) -> float | None:
    return None if x is None or not math.isfinite(x) else float(x)


def _fold_linear(pre: Preprocessor, rows: DataFrame, label: str, fold: int, cands: list[Candidate]) -> list[FoldScore]:
    t0 = time.perf_counter()
    cols, sets = _linear_layout(pre)
    design = _linear_design(pre, rows, label)
    role = F.when(F.col("fold") == fold, "test").otherwise("train")
    grams = _grams(design.withColumn("role", role), ["role"], cols + [label, LOG_LABEL])
    gram_seconds = time.perf_counter() - t0
    y_idx, log_idx = len(cols), len(cols) + 1
    out, log_fits, log_times = [], [], {}

    def fit(c: Candidate) -> None:
        t1 = time.perf_counter()
        gtr, gte = (grams.get((role, False, c.func)) for role in ("train", "test"))
        if c.regressor == "mean":
            scores = []
            for g in (gtr, gte):
                b = gtr[0, 1 + y_idx] / gtr[0, 0]
                sse, sst = L.squared_error(g, [], y_idx, b, np.zeros(0))
                scores.append(L.r2(sse, sst))
            out.append(FoldScore(c.candidate_id, fold, scores[0], scores[1], gram_seconds / len(cands),
                                 time.perf_counter() - t1, int(gte[0, 0])))
            return
        idx, names = sets[(c.func, c.degree)]
        if c.log_target:
            # Log-target fits use the rows with a positive label only.
            b, w = L.solve(grams[("train", True, c.func)], idx, log_idx, c.alpha)
            log_fits.append((c.candidate_id, names, b, w))
            log_times[c.candidate_id] = time.perf_counter() - t1
            return
        b, w = L.solve(gtr, idx, y_idx, c.alpha)
        fit_s = time.perf_counter() - t1
        t2 = time.perf_counter()
        tr = L.r2(*L.squared_error(gtr, idx, y_idx, b, w))
        te = L.r2(*L.squared_error(gte, idx, y_idx, b, w))
        out.append(FoldScore(c.candidate_id, fold, tr, te, fit_s + gram_seconds / len(cands),
                             time.perf_counter() - t2, int(gte[0, 0])))

    for c in cands:
        start = time.perf_counter()
        try:
            fit(c)
        except (np.linalg.LinAlgError, KeyError, TypeError) as error:  # no solution, or no row to fit or score
            out.append(FoldScore(c.candidate_id, fold, None, None, time.perf_counter() - start, 0.0, message=repr(error)))
    if log_fits:
        t3 = time.perf_counter()
        scored = _score_log_candidates(design, label, fold, log_fits)
        per = (time.perf_counter() - t3) / len(log_fits)
        for cid, _, _, _ in log_fits:
            (tr, _), (te, rows_scored) = (
                (L.r2(sse, sst), n) for sse, sst, n in (scored.get((cid, role), (0.0, 0.0, 0)) for role in ("train", "test")))
            out.append(FoldScore(cid, fold, tr, te, log_times[cid] + gram_seconds / len(cands), per, rows_scored))
    return out


def _setting(c: Candidate) -> float:
    return c.learning_rate if c.regressor == "adaboost" else c.min_split


def _fit_trees(blocks, designs: dict, regressor: str, settings: list[float], seed: int) -> dict:
    """(design, setting) -> fitted trees."""
    if regressor == "adaboost":
        return TR.fit_boosting(blocks, designs, settings)
    return TR.fit_forests(blocks, designs, settings, seed=seed)


def _tree_scores(pres: list[Preprocessor], rows: DataFrame, label: str, cands: list[Candidate], seed: int) -> list[FoldScore]:
    """All folds of all forest and boosting candidates; the time of a joint fit is shared evenly among its scores."""
    designs, parts = {}, []
    with ThreadPoolExecutor(max_workers=len(pres)) as pool:
        def design(f: int):
            table, features = _tree_design(pres[f], rows, label)
            return TR.bin_rows(table, f, features, label, ROW_ID, F.col("fold") == f, together=len(pres))

        for f, (found, packed) in enumerate(pool.map(design, range(len(pres)))):
            designs[f] = found
            parts.append(packed)
    blocks = TR.load_blocks(parts)

    def family(regressor: str) -> list[FoldScore]:
        members = [c for c in cands if c.regressor == regressor]
        share = 1 / (len(members) * len(pres))
        t0 = time.perf_counter()
        try:
            fitted = _fit_trees(blocks, designs, regressor, [_setting(c) for c in members], seed)
            t1 = time.perf_counter()
            sums = TR.r2_scores(blocks, fitted) if fitted else {}
        except Exception as error:  # a failed fit doesn't end the search; its candidates are listed with the message
            spent = (time.perf_counter() - t0) * share
            return [FoldScore(c.candidate_id, f, None, None, spent, 0.0, message=repr(error)[:2000])
                    for c in members for f in range(len(pres))]
        out = []
        for c, f in itertools.product(members, range(len(pres))):
            (train, _), (test, n) = ((L.r2(sse, sst) if m else None, m) for sse, sst, m in (
                sums.get(((f, _setting(c)), held), (0.0, 0.0, 0)) for held in (False, True)))
            out.append(FoldScore(c.candidate_id, f, train, test, (t1 - t0) * share, (time.perf_counter() - t1) * share, n,
                                 None if n else "no row to fit or score"))
        return out

    with ThreadPoolExecutor(max_workers=2) as pool:
        found = list(pool.map(family, sorted({c.regressor for c in cands})))
    blocks.unpersist()
    return [score for scores in found for score in scores]


def grid_search(rows: DataFrame, label: str, candidates: list[Candidate] | None = None, k: int = 5,
                seed: int = 614, workers: int = 16) -> SearchResult:
    """Scores every candidate on every fold of ``rows`` (which carry ``fold`` in 0..k-1)."""
    candidates = candidates or reference_grid()
    rows = rows.where(F.col(label).isNotNull())
    with ThreadPoolExecutor(max_workers=workers) as pool:
        pres = list(pool.map(lambda f: fit_preprocessor(rows.where(F.col("fold") != f)), range(k)))
        linear = [c for c in candidates if c.regressor in ("linear", "ridge", "mean")]
        trees = [c for c in candidates if c.regressor in ("adaboost", "random_forest")]
        jobs = [pool.submit(_fold_linear, pres[f], rows, label, f, linear) for f in range(k)]
        if trees:
            jobs.append(pool.submit(_tree_scores, pres, rows, label, trees, seed))
        result = SearchResult(candidates)
        for j in jobs:
            result.scores.extend(j.result())
    return result


# Refit of a single candidate on all training rows ---------------------------------------------

@dataclass
class FittedCandidate:
    """A candidate refitted with its own preprocessing; scores any table holding the modelling columns."""

    candidate: Candidate
    pre: Preprocessor
    linear: L.LinearFit | None = None
    mean: float | None = None
    trees: TR.Ensemble | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with a ``prediction`` column added."""
        c = self.candidate
        if c.regressor == "mean":
            return df.withColumn("prediction", F.lit(self.mean))
        kept = [f"_keep_{i}" for i in range(len(df.columns))]
        wide = df.select(*[F.col(n).alias(k) for n, k in zip(df.columns, kept)], *df.columns)
        back = [F.col(k).alias(n) for n, k in zip(df.columns, kept)]
        if c.regressor in ("linear", "ridge"):
            d = self.pre.with_options(func=c.func, degree=c.degree).transform(wide, keep=kept)
            fitted = self.linear.predict_column()
            pred = F.exp(fitted) if c.log_target else fitted
            return d.select(*back, pred.alias("prediction"))
        unscaled = Preprocessor(self.pre.medians, None, "identity", 2, self.pre.indicators, self.pre.dropped_correlated)
        d = self.trees.predict(unscaled.transform(wide, keep=kept), unscaled.feature_names())
        return d.select(*back, "prediction")


def refit(rows: DataFrame, label: str, c: Candidate, seed: int = 614) -> FittedCandidate:
    """Fit the candidate's preprocessing and regressor on all of ``rows``."""
    rows = rows.where(F.col(label).isNotNull())
    pre = fit_preprocessor(rows, func=c.func, degree=c.degree)
    if c.regressor == "mean":
        return FittedCandidate(c, pre, mean=rows.agg(F.avg(F.col(label).cast("double"))).collect()[0][0])
    if c.regressor in ("linear", "ridge"):
        design = _linear_design(pre, rows.withColumn("fold", F.lit(0)), label)
        cols, sets = _linear_layout(pre)
        g = _grams(design, [], cols + [label, LOG_LABEL])[(c.log_target, c.func)]
        idx, names = sets[(c.func, c.degree)]
        b, w = L.solve(g, idx, len(cols) + (1 if c.log_target else 0), c.alpha)
        names = [FUNCTION_FEATURE if n == SQRT_FEATURE else n for n in names]
        return FittedCandidate(c, pre, linear=L.LinearFit(names, b, [float(x) for x in w]))
    table, features = _tree_design(pre, rows.withColumn("fold", F.lit(0)), label)
    design, packed = TR.bin_rows(table, 0, features, label, ROW_ID)
    blocks = TR.load_blocks([packed])
    fitted = _fit_trees(blocks, {0: design}, c.regressor, [_setting(c)], seed)
    blocks.unpersist()
    return FittedCandidate(c, pre, trees=fitted[0, _setting(c)])


def choose_linear(rows: DataFrame, label: str, k: int = 5, seed: int = 614) -> FittedCandidate:
    """The best of the searched linear, ridge and mean candidates by mean R-squared over ``k`` folds, fitted on all ``rows``.

    A short search for jobs that train many models: preprocessing is fitted once, and every fold of every candidate
    comes from one pass over the rows.  Candidates for the label's logarithm, which need another pass, are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    pre = fit_preprocessor(rows)
    cols, sets = _linear_layout(pre)
    design = _linear_design(pre, kfold(rows, ROW_ID, k, seed), label)
    grams = _grams(design, ["fold"], cols + [label, LOG_LABEL])
    y = len(cols)

    def mean_score(c: Candidate) -> float:
        folds = [grams.get((f, False, c.func)) for f in range(k)]
        if c.regressor != "mean" and (any(g is None for g in folds) or not c.alpha and folds[0][0, 0] < 2 * len(cols)):
            return -math.inf  # too few rows for a fit without a penalty
        idx = [] if c.regressor == "mean" else sets[(c.func, c.degree)][0]
        scores = []
        for held in [g for g in folds if g is not None]:
            rest = sum(g for g in folds if g is not None) - held
            if rest[0, 0] < 1:
                return -math.inf
            b, w = L.solve(rest, idx, y, c.alpha) if idx else (rest[0, 1 + y] / rest[0, 0], np.zeros(0))
            scores.append(L.r2(*L.squared_error(held, idx, y, b, w)))
        known = [s for s in scores if s is not None and math.isfinite(s)]
        return sum(known) / len(known) if known and len(known) == len(scores) else -math.inf

    candidates = [c for c in reference_grid() if c.regressor in ("linear", "ridge", "mean") and not c.log_target]
    best = max(candidates, key=lambda c: (mean_score(c), c.regressor == "mean"))
    whole = sum(grams[(f, False, best.func)] for f in range(k) if (f, False, best.func) in grams)
    if best.regressor == "mean":
        return FittedCandidate(best, pre, mean=float(whole[0, 1 + y] / whole[0, 0]))
    idx, names = sets[(best.func, best.degree)]
    b, w = L.solve(whole, idx, y, best.alpha)
    names = [FUNCTION_FEATURE if n == SQRT_FEATURE else n for n in names]
    return FittedCandidate(best, pre, linear=L.LinearFit(names, b, [float(x) for x in w]))
