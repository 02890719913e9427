import os
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from cohortspark.features import transforms as X
from cohortspark.features.columns import CATEGORICAL_FEATURES, ROW_ID
from cohortspark.features.estimators import ColumnDropModel, CorrelationFilter, ZeroVarianceFilter
from cohortspark.plans import feature_jobs as FJ


@pytest.fixture(scope="module")
def indicators(spark, root):
    """Every level of every imputed categorical column expanded to a 0/1 column, in feature-name order."""
    m = FJ.modelling_rows(spark, root)
    cat = m.select(F.col(ROW_ID).alias("_row"), *X.constant_impute(CATEGORICAL_FEATURES))
    levels = sorted((f"{r.column_name}_{r.level}", r.column_name, r.level)
                    for r in X.level_counts(cat, CATEGORICAL_FEATURES).collect())
    names = {f"ind_{i}": feature for i, (feature, _, _) in enumerate(levels)}
    wide = cat.select(*[(F.col(c) == F.lit(lv)).cast("int").alias(f"ind_{i}") for i, (_, c, lv) in enumerate(levels)])
    return wide, list(names), names


def test_filters_on_expanded_indicators_match_the_count_based_jobs(spark, root, indicators):
    wide, cols, names = indicators
    zero = ZeroVarianceFilter(inputCols=cols).fit(wide)
    assert {names[c] for c in zero.getDroppedCols()} == {r.feature for r in FJ.zero_variance_columns(spark, root).collect()}
    near = ZeroVarianceFilter(inputCols=cols, nearZero=True).fit(wide)
    want_near = {r.feature for r in FJ.near_zero_variance_columns(spark, root).collect()}
    assert {names[c] for c in near.getDroppedCols()} == want_near
    kept = [c for c in cols if c not in set(near.getDroppedCols())]
    corr = CorrelationFilter(inputCols=kept).fit(wide)
    want_corr = {r.feature for r in FJ.correlated_column_filter(spark, root).collect()}
    assert {names[c] for c in corr.getDroppedCols()} == want_corr


def _made_up(spark):
    # Made-up rows: b is a scaled copy of a, c is unrelated, d is constant, e is nearly constant.
    return spark.range(200).select(
        F.col("id").cast("double").alias("a"), (F.col("id") * 3.0 + 1).alias("b"),
        ((F.col("id") * 7) % 13).cast("double").alias("c"), F.lit(2.0).alias("d"),
        F.when(F.col("id") == 5, 1.0).otherwise(0.0).alias("e"))


def test_pipeline_of_filters_saves_and_loads(spark):
    df = _made_up(spark)
    stages = [ZeroVarianceFilter(inputCols=["a", "b", "c", "d", "e"], nearZero=True),
              CorrelationFilter(inputCols=["a", "b", "c"], threshold=0.9)]
    fitted = Pipeline(stages=stages).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="pruning-", dir="/tmp"), "model")
    fitted.write().save(path)
    loaded = PipelineModel.load(path)
    assert [type(s) for s in loaded.stages] == [ColumnDropModel, ColumnDropModel]
    assert loaded.stages[0].getDroppedCols() == ["d", "e"]
    assert loaded.transform(df).columns == fitted.transform(df).columns == ["b", "c"]


def test_correlation_filter_keeps_one_of_a_copied_column(spark):
    df = _made_up(spark)
    model = CorrelationFilter(inputCols=["a", "b", "c", "d"]).fit(df)
    assert len(model.getDroppedCols()) == 1 and model.getDroppedCols()[0] in ("a", "b")
    assert ZeroVarianceFilter(inputCols=["a", "b", "c", "d"]).fit(df).getDroppedCols() == ["d"]
