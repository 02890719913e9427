"""Feature jobs over the modelling table: imputation, scaling, interactions, one-hot, pruning, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.features import transforms as X
from cohortspark.features.columns import (
    CATEGORICAL_FEATURES,
    FUNCTION_FEATURE,
    IMPUTED_FEATURES,
    NUMERIC_FEATURES,
    ROW_ID,
)
from cohortspark.features.preprocess import fit_preprocessor
from cohortspark.models.split import kfold, stratified_split
from cohortspark.plans.cleaning_jobs import modelling_table
from cohortspark.session import cut_lineage, remember
from cohortspark.sources import SourceTables
from cohortspark.sources.lookups import checked_broadcast


def modelling_rows(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table, checkpointed once per application: every fit below reads it several times."""
    return remember(spark, ("modelling", root), lambda: cut_lineage(modelling_table(SourceTables(spark, root))))


def _imputed(m: DataFrame) -> DataFrame:
    return m.select(ROW_ID, *X.apply_medians(X.fit_medians(m, IMPUTED_FEATURES)))


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Numeric modelling columns with NULL replaced by the column's exact median."""
    return _imputed(modelling_rows(spark, root))


def constant_impute(spark: SparkSession, root: str) -> DataFrame:
    """Categorical modelling columns as strings, NULL as the level 'missing'."""
    return modelling_table(SourceTables(spark, root)).select(ROW_ID, *X.constant_impute(CATEGORICAL_FEATURES))


def sqrt_value_transform(spark: SparkSession, root: str) -> DataFrame:
    """Square root of the imputed look-back commodity value; negative values give NULL."""
    imp = _imputed(modelling_rows(spark, root))
    value = F.col(FUNCTION_FEATURE) if FUNCTION_FEATURE in imp.columns else F.lit(None).cast("double")
    return imp.select(ROW_ID, X.function_transform(value, "sqrt").alias("prior_value_sqrt"))


def _scaled(m: DataFrame) -> DataFrame:
    imp = cut_lineage(_imputed(m))
    numeric = [c for c in NUMERIC_FEATURES if c in imp.columns]
    return imp.select(ROW_ID, *X.apply_robust_scale(X.fit_robust_scale(imp, numeric)))


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Imputed numeric columns centred on their median and divided by their interquartile range."""
    return _scaled(modelling_rows(spark, root))


def pairwise_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Long form: each scaled feature and the product of every distinct pair, per client."""
    s = _scaled(modelling_rows(spark, root))
    feats = [c for c in s.columns if c != ROW_ID]
    names = X.interaction_names(feats, 2)
    cols = X.interaction_columns(feats, 2)
    return s.select(ROW_ID, F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), c.alias("value")) for n, c in zip(names, cols)])))


def _categorical(m: DataFrame) -> DataFrame:
    return m.select(F.col(ROW_ID).alias("_row"), *X.constant_impute(CATEGORICAL_FEATURES))


def one_hot_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Long form: one 0/1 indicator per client, categorical column and seen level."""
    cat = _categorical(modelling_rows(spark, root))
    vocab = X.value_counts(cat, CATEGORICAL_FEATURES).select("column_name", F.col("value").alias("level"))
    long = cat.select("_row", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES])))
    pairs = long.join(checked_broadcast(vocab), "column_name")
    return pairs.select(
        F.col("_row").alias(ROW_ID), F.concat_ws("_", "column_name", "level").alias("feature"),
        (F.col("value") == F.col("level")).cast("int").alias("indicator"))


def _indicator_stats(spark: SparkSession, root: str) -> DataFrame:
    cat = _categorical(modelling_rows(spark, root))
    return X.indicator_stats(X.level_counts(cat, CATEGORICAL_FEATURES))


def zero_variance_columns(spark: SparkSession, root: str) -> DataFrame:
    """Indicator features holding a single value over all clients."""
    s = _indicator_stats(spark, root)
    return s.where(F.col("n_distinct") == 1).select(
        "feature", F.when(F.col("count") == F.col("n"), 1).otherwise(0).alias("value"))


def near_zero_variance_columns(spark: SparkSession, root: str) -> DataFrame:
    """Indicator features dropped as constant, or as both lopsided and rarely distinct."""
    s = _indicator_stats(spark, root)
    return s.where(X.near_zero_variance(s)).select("feature", "n_distinct", "freq_ratio", "percent_unique")


def correlated_column_filter(spark: SparkSession, root: str) -> DataFrame:
    """Indicator features dropped for correlating above 0.9 with another kept feature, with that partner."""
    from cohortspark.features.preprocess import kept_indicators

    _, drops = kept_indicators(modelling_rows(spark, root))
    return spark.createDataFrame(drops, "feature string, partner string")


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every preprocessed feature per client (identity value transform, degree-2 interactions)."""
    m = modelling_rows(spark, root)
    return fit_preprocessor(m).transform(m)


def feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Ordered feature names emitted by the fitted preprocessing."""
    names = fit_preprocessor(modelling_rows(spark, root)).feature_names()
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")


def labelled_rows(m: DataFrame, label: str = "revenue") -> DataFrame:
    """Id and segment of the modelling rows that a model can learn from or be tested on: those with a label."""
    return m.where(F.col(label).isNotNull()).select(ROW_ID, "segment")


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """30% of modelling rows with a revenue held out for testing, spread over segments in proportion (seed 614)."""
    return stratified_split(labelled_rows(modelling_rows(spark, root)), ROW_ID, "segment")


def kfold_assignment(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Training rows (with a revenue, not held out) assigned to k folds of near-equal size."""
    train = stratified_holdout_split(spark, root).where(~F.col("is_test"))
    return kfold(train.select(ROW_ID), ROW_ID, k)
