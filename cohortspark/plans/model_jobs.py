"""Revenue-model jobs: simple regressions, the cross-validated search and everything built on it.

The search job (split, fold, search, refit, hold-out scoring) runs once per
session and table folder; the reports below read its results.  Archive and
export folders default to folders beside the checkpoint folder, where later applications find them, and
can be given explicitly.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.features import transforms as X
from cohortspark.features.columns import IMPUTED_FEATURES, ROW_ID, TARGETS
from cohortspark.models import linear as L
from cohortspark.models import search as S
from cohortspark.models import store
from cohortspark.models.metrics import measured_vs_predicted, regression_metrics
from cohortspark.models.split import SEED, kfold, stratified_split
from cohortspark.operators.select import select_target
from cohortspark.plans.feature_jobs import modelling_rows
from cohortspark.session import cut_lineage, lasting_folder, remember

TARGET = "revenue"
FOLDS = 5
ALPHAS = [0.1, 0.5, 1.0, 2.0, 5.0, 10.0]
SIMPLE_FEATURES = ["annual_volume", "prior_value"]


# Simple regressions on two imputed features ----------------------------------------------------

def _simple_rows(spark: SparkSession, root: str) -> DataFrame:
    m = modelling_rows(spark, root)
    imputed = m.select(ROW_ID, F.col(TARGET).alias("_y"), *X.apply_medians(X.fit_medians(m, IMPUTED_FEATURES)))
    return imputed.where(F.col("_y").isNotNull())


def _coefficient_rows(spark, b, w, extra=()):
    return [(*extra, "intercept", float(b))] + [(*extra, n, float(v)) for n, v in zip(SIMPLE_FEATURES, w)]


def linear_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of revenue on imputed annual volume and look-back value, with intercept and R-squared."""
    rows = _simple_rows(spark, root)
    g = L.cross_products(rows, [], SIMPLE_FEATURES + ["_y"])[()]
    b, w = L.solve(g, [0, 1], 2)
    r2 = L.r2(*L.squared_error(g, [0, 1], 2, b, w))
    return spark.createDataFrame([(t, c, r2) for t, c in _coefficient_rows(spark, b, w)],
                                 "term string, coefficient double, r2 double")


def ridge_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients (unpenalised intercept, unstandardised features) for each searched penalty."""
    rows = _simple_rows(spark, root)
    g = L.cross_products(rows, [], SIMPLE_FEATURES + ["_y"])[()]
    out = []
    for alpha in ALPHAS:
        b, w = L.solve(g, [0, 1], 2, alpha)
        out += _coefficient_rows(spark, b, w, (alpha,))
    return spark.createDataFrame(out, "alpha double, term string, coefficient double")


def log_target_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on ln(revenue); predictions exponentiate the fit without bias correction."""
    rows = _simple_rows(spark, root).where(F.col("_y") > 0).withColumn("_ly", F.log("_y"))
    g = L.cross_products(rows, [], SIMPLE_FEATURES + ["_ly"])[()]
    b, w = L.solve(g, [0, 1], 2)
    fit = L.LinearFit(SIMPLE_FEATURES, b, [float(x) for x in w])
    return rows.select(ROW_ID, F.col("_y").cast("double").alias("revenue"),
                       F.exp(fit.predict_column()).alias("prediction"))


def mean_baseline_model(spark: SparkSession, root: str) -> DataFrame:
    """Every client predicted at the mean revenue of all modelling rows with a revenue."""
    rows = modelling_rows(spark, root).where(F.col(TARGET).isNotNull())
    mean = rows.agg(F.avg(F.col(TARGET).cast("double")).alias("prediction")).withColumn("_k", F.lit(0))
    return rows.withColumn("_k", F.lit(0)).join(F.broadcast(mean), "_k").select(
        ROW_ID, F.col(TARGET).cast("double").alias("revenue"), "prediction")


# The search job --------------------------------------------------------------------------------

@dataclass
class ModelRun:
    """Everything the training job produces."""

    split: DataFrame
    results: DataFrame
    winner: S.FittedCandidate
    holdout: DataFrame
    candidates: list


def training_split(spark: SparkSession, root: str, label: str = TARGET, seed: int = SEED, k: int = FOLDS) -> DataFrame:
    """Modelling rows with a label, with ``is_test`` (30% stratified by segment) and ``fold`` for the rest."""
    rows = select_target(modelling_rows(spark, root), TARGETS, label)
    split = stratified_split(rows, ROW_ID, "segment", seed=seed)
    train = kfold(split.where(~F.col("is_test")), ROW_ID, k, seed)
    test = split.where(F.col("is_test")).withColumn("fold", F.lit(None).cast("int"))
    return cut_lineage(train.unionByName(test))


def summarise(results: DataFrame, k: int | None = None) -> DataFrame:
    """Per candidate: params, per-fold scores, mean and population std of train and test R-squared,
    mean timings and the rank by mean test score (ties share the lowest rank)."""
    k = k or FOLDS
    per = results.groupBy("candidate_id", "regressor", "params").agg(
        *[F.max(F.when(F.col("fold") == f, F.col("test_score"))).alias(f"split{f}_test_score") for f in range(k)],
        *[F.max(F.when(F.col("fold") == f, F.col("train_score"))).alias(f"split{f}_train_score") for f in range(k)],
        F.when(F.count("test_score") == k, F.avg("test_score")).alias("mean_test_score"),
        F.when(F.count("test_score") == k, F.stddev_pop("test_score")).alias("std_test_score"),
        F.when(F.count("train_score") == k, F.avg("train_score")).alias("mean_train_score"),
        F.when(F.count("train_score") == k, F.stddev_pop("train_score")).alias("std_train_score"),
        F.avg("fit_seconds").alias("mean_fit_time"), F.stddev_pop("fit_seconds").alias("std_fit_time"),
        F.avg("score_seconds").alias("mean_score_time"), F.stddev_pop("score_seconds").alias("std_score_time"),
        F.count("test_score").alias("scored_folds"),
        F.when(F.count("test_score") == k, F.sum("scored_rows")).otherwise(0).alias("scored_rows"),
        F.first("message", ignorenulls=True).alias("message"),
    )
    # One row per candidate: a bounded table, so a global ranking window is fine.
    w = Window.orderBy(F.desc_nulls_last("mean_test_score"))
    return per.withColumn("rank_test_score", F.rank().over(w))


def run_search(spark: SparkSession, root: str, label: str = TARGET, candidates=None) -> ModelRun:
    """Split, search, refit the best candidate on all training rows and score the hold-out."""
    if candidates is None:
        return remember(spark, ("search", root, label), lambda: _search(spark, root, label, None))
    return _search(spark, root, label, candidates)


def _search(spark: SparkSession, root: str, label: str, candidates) -> ModelRun:
    split = training_split(spark, root, label)
    train = split.where(~F.col("is_test"))
    result = S.grid_search(train, label, candidates)
    results = cut_lineage(result.table(spark))
    best = summarise(results).where(F.col("mean_test_score").isNotNull()).orderBy(
        "rank_test_score", "candidate_id").limit(1).collect()
    if not best:
        raise RuntimeError("no candidate was scored on every fold")
    cand = next(c for c in result.candidates if c.candidate_id == best[0].candidate_id)
    winner = S.refit(train, label, cand)
    holdout = cut_lineage(winner.predict(split.where(F.col("is_test")).drop("fold")).select(
        ROW_ID, "segment", F.col(label).cast("double").alias(label), "prediction"))
    return ModelRun(split, results, winner, holdout, result.candidates)


def model_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate's train and test R-squared on every fold (63 candidates x 5 folds)."""
    return run_search(spark, root).results


def cv_results_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate: parameters, per-fold scores, their mean and population std, timings, rank."""
    return summarise(run_search(spark, root).results)


def candidate_settings(candidates: list[S.Candidate]) -> list[tuple]:
    """What a candidate is made of; its setting is the penalty, learning rate or least share of rows to split a node."""
    setting = {"ridge": "alpha", "adaboost": "learning_rate", "random_forest": "min_split"}
    return [(c.candidate_id, c.regressor, c.degree, c.func, c.log_target,
             float(getattr(c, setting[c.regressor])) if c.regressor in setting else 0.0, c.scaled) for c in candidates]


def model_grid_search_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate with its settings, the rows that it was scored on, its mean scores and its rank."""
    run = run_search(spark, root)
    settings = spark.createDataFrame(
        candidate_settings(run.candidates),
        "candidate_id int, regressor string, degree int, value_transform string, log_target boolean, setting double, scaled boolean")
    scores = summarise(run.results).select(
        "candidate_id", "scored_rows", F.col("mean_train_score").alias("mean_train_r2"),
        F.col("mean_test_score").alias("mean_test_r2"), F.col("rank_test_score").alias("test_rank"))
    return settings.join(scores, "candidate_id").drop("candidate_id")


class FailedCandidates(RuntimeError):
    """Raised when a search candidate failed on some fold."""


def failed_candidates(summary: DataFrame, k: int = FOLDS) -> DataFrame:
    return summary.where(F.col("scored_folds") < k).select("candidate_id", "regressor", "params", "scored_folds", "message")


def failed_candidates_check(spark: SparkSession, root: str) -> DataFrame:
    """Candidates with a failed fold; the job stops with their list when there is any."""
    failed = failed_candidates(summarise(run_search(spark, root).results))
    bad = failed.collect()
    if bad:
        raise FailedCandidates("candidates failed on some fold: " + ", ".join(str(r.candidate_id) for r in bad))
    return failed


def candidate_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Candidates ranked by mean test R-squared, best first."""
    return summarise(run_search(spark, root).results).select(
        "rank_test_score", "candidate_id", "regressor", "params", "mean_test_score", "std_test_score",
        "mean_train_score")


def top_candidates(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five best candidates by rank (ties by candidate id)."""
    return candidate_ranking(spark, root).orderBy("rank_test_score", "candidate_id").limit(k)


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """R-squared and maximum absolute error of the refitted winner on the held-out rows."""
    run = run_search(spark, root)
    m = regression_metrics(run.holdout, TARGET)
    return m.select(F.lit(run.winner.candidate.candidate_id).alias("candidate_id"),
                    F.lit(run.winner.candidate.regressor).alias("regressor"), "n", "r2", "max_error")


def cross_val_predictions(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Out-of-fold predictions of the winning recipe refitted on three folds of the hold-out rows."""
    return remember(spark, ("cv_predictions", root, k), lambda: _cross_val_predictions(spark, root, k))


def _cross_val_predictions(spark: SparkSession, root: str, k: int) -> DataFrame:
    run = run_search(spark, root)
    test = cut_lineage(kfold(run.split.where(F.col("is_test")).drop("fold"), ROW_ID, k, SEED))
    with ThreadPoolExecutor(max_workers=k) as pool:
        fitted = list(pool.map(lambda f: S.refit(test.where(F.col("fold") != f), TARGET, run.winner.candidate),
                               range(k)))
    parts = [m.predict(test.where(F.col("fold") == f)).select(
        ROW_ID, F.col("fold"), F.col(TARGET).cast("double").alias(TARGET), "prediction")
        for f, m in enumerate(fitted)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return cut_lineage(out)


def measured_vs_predicted_bins(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Binned measured-versus-predicted revenue of the out-of-fold predictions, with the label range."""
    return measured_vs_predicted(cross_val_predictions(spark, root), TARGET, "prediction", bins)


def model_archive(spark: SparkSession, root: str, archive_root: str | None = None) -> DataFrame:
    """Save the refitted winner and its preprocessing as a new timestamped version."""
    run = run_search(spark, root)
    return store.save_model(spark, run.winner, archive_root or lasting_folder(spark, "model_archive", root), f"{TARGET}_model_")


def archived_model(spark: SparkSession, root: str, archive_root: str | None = None,
                   version: str | None = None) -> S.FittedCandidate:
    """A named or the newest archived model of these tables; without any, the training job archives one first."""
    archive_root = archive_root or lasting_folder(spark, "model_archive", root)
    try:
        fitted = store.load_model(spark, archive_root, version)
    except FileNotFoundError:
        if version is not None:
            raise
        model_archive(spark, root, archive_root)
        fitted = store.load_model(spark, archive_root)
    return fitted


def archived_model_scoring(spark: SparkSession, root: str, archive_root: str | None = None,
                           version: str | None = None) -> DataFrame:
    """Score every modelling client with a named or the newest archived version (archiving one if none exists)."""
    fitted = archived_model(spark, root, archive_root, version)
    rows = modelling_rows(spark, root)
    return fitted.predict(rows).select(ROW_ID, F.col(TARGET).cast("double").alias(TARGET), "prediction")


def search_results_export(spark: SparkSession, root: str, export_root: str | None = None) -> DataFrame:
    """Write the search results, parameters as JSON text, as CSV to a folder named by target and time."""
    export_root = export_root or lasting_folder(spark, "cv_results", root)
    path = write_search_results(run_search(spark, root).results, export_root, TARGET)
    return spark.read.option("header", True).csv(path).withColumn("folder", F.lit(path))


def write_search_results(results: DataFrame, export_root: str, label: str) -> str:
    """Write the summary of a search as CSV; returns its new folder, named by target and time."""
    path = f"{export_root.rstrip('/')}/{store.version_name(f'{label}_model_')}"
    summarise(results).withColumn("params", F.to_json("params")).coalesce(1).write.mode("errorifexists").option(
        "header", True).csv(path)
    return path


def revenue_model_selection(spark: SparkSession, root: str, archive_root: str | None = None,
                            export_root: str | None = None) -> DataFrame:
    """End-to-end training: split, search, stop on failed candidates, refit, hold-out scores, archive, export."""
    run = run_search(spark, root)
    failed_candidates_check(spark, root)
    version = model_archive(spark, root, archive_root).collect()[0]
    exported = search_results_export(spark, root, export_root).select("folder").limit(1).collect()[0].folder
    metrics = regression_metrics(run.holdout, TARGET).collect()[0]
    best = summarise(run.results).where(F.col("candidate_id") == run.winner.candidate.candidate_id).collect()[0]
    return spark.createDataFrame(
        [(run.winner.candidate.candidate_id, run.winner.candidate.regressor, json.dumps(run.winner.candidate.params),
          best.mean_test_score, metrics.r2, metrics.max_error, metrics.n, version.version, version.path, exported)],
        "candidate_id int, regressor string, params string, mean_cv_r2 double, holdout_r2 double, "
        "holdout_max_error double, holdout_rows long, version string, version_path string, results_folder string")


def _family_holdout(spark: SparkSession, root: str, regressor: str, setting: str) -> DataFrame:
    """Each candidate of one regressor family refitted on all training rows and scored on the hold-out,
    next to its cross-validated mean test R-squared."""
    run = run_search(spark, root)
    train = run.split.where(~F.col("is_test"))
    test = run.split.where(F.col("is_test")).drop("fold")
    family = [c for c in run.candidates if c.regressor == regressor]
    cv = {r.candidate_id: r.mean_test_score for r in summarise(run.results).collect()}
    with ThreadPoolExecutor(max_workers=len(family)) as pool:
        fitted = list(pool.map(lambda c: S.refit(train, TARGET, c), family))
    parts = []
    for c, f in zip(family, fitted):
        value = c.learning_rate if regressor == "adaboost" else c.min_split
        parts.append(f.predict(test).select(
            F.lit(float(value)).alias(setting), F.lit(c.candidate_id).alias("candidate_id"),
            F.lit(cv.get(c.candidate_id)).cast("double").alias("mean_cv_r2"), ROW_ID,
            F.col(TARGET).cast("double").alias(TARGET), "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def adaboost_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """AdaBoost.R2 (50 depth-3 trees, linear loss) per learning rate: hold-out predictions and CV score."""
    return _family_holdout(spark, root, "adaboost", "learning_rate")


def random_forest_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Random forests (100 trees) per minimum split fraction: hold-out predictions and CV score."""
    return _family_holdout(spark, root, "random_forest", "min_split_fraction")


# Comparison of targets -------------------------------------------------------------------------

def usable_candidates(split: DataFrame, label: str, candidates: list[S.Candidate]) -> list[S.Candidate]:
    """All candidates, or those that take no logarithm where some row's label is not positive."""
    lowest = split.agg(F.min(label)).collect()[0][0]
    return candidates if lowest is not None and lowest > 0 else [c for c in candidates if not c.log_target]


def target_model_comparison(spark: SparkSession, root: str, targets: list[str] | None = None,
                            candidates: list[S.Candidate] | None = None, archive_root: str | None = None,
                            export_root: str | None = None) -> DataFrame:
    """How well revenue, cost and net revenue can be predicted: the training job run for each, side by side.

    Rows without the target are left out, and the other money columns are never features.  Each winner is archived in a
    folder of its target, and each search's results are written under target and time.  ``baseline_r2`` is the score
    of predicting the training mean.  An unknown target raises ValueError before anything is trained.
    """
    targets = targets or TARGETS
    rows = modelling_rows(spark, root)
    for label in targets:
        select_target(rows, TARGETS, label)

    def compare(label: str) -> tuple:
        usable = usable_candidates(rows, label, candidates or S.reference_grid())
        whole_grid = candidates is None and len(usable) == len(S.reference_grid())
        run = run_search(spark, root, label, None if whole_grid else usable)
        store.save_model(spark, run.winner, f"{archive_root or lasting_folder(spark, 'target_models', root)}/{label}",
                         f"{label}_model_")
        write_search_results(run.results, export_root or lasting_folder(spark, "cv_results", root), label)
        counts = run.split.agg(F.count("*").alias("rows"), F.count_if("is_test").alias("test"),
                               F.avg(F.when(~F.col("is_test"), F.col(label).cast("double"))).alias("mean")).collect()[0]
        scores = regression_metrics(run.holdout, label).collect()[0]
        baseline = regression_metrics(run.holdout.withColumn("prediction", F.lit(counts.mean)), label).collect()[0]
        return (label, counts.rows, counts.test, len(usable), run.winner.candidate.regressor, scores.r2, scores.max_error,
                baseline.r2)

    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        found = list(pool.map(compare, targets))
    return spark.createDataFrame(found, "target string, input_rows long, test_rows long, candidates int, regressor string, "
                                        "r2 double, max_error double, baseline_r2 double")
