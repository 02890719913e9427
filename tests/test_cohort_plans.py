import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.models.linear import pairwise_moments, pearson_from_moments
from cohortspark.operators import cohort, profile, spearman
from cohortspark.plans import cleaning_jobs


def test_a_hot_client_is_split(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    day = dt.datetime(2018, 1, 1)
    ships = spark.range(60_000).select(
        F.col("id").alias("shipment_id"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).cast("long").alias("client_id"),
        F.lit(True).alias("is_live"), F.lit(day).alias("accepted_ts"), F.lit("live").alias("status")).repartition(16)
    companies = ships.select("client_id").distinct()
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        found = cohort.first_year_shipments(cohort.cohort_anchors(companies, ships), ships)
        assert len(found.collect()) == 60_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_money_jobs_do_not_read_the_import_tables(spark, root):
    folder = tempfile.mkdtemp(prefix="money-", dir="/tmp")
    for name in ("companies", "accounts", "shipments", "balances"):
        os.symlink(os.path.join(root, f"{name}.parquet"), f"{folder}/{name}.parquet")
    for job in ("segment_revenue_quantiles", "approx_segment_quantiles", "segment_outlier_trim", "positive_money_filter", "distinct_segments"):
        assert getattr(cleaning_jobs, job)(spark, folder).count() > 0


def test_pearson_of_constant_and_of_large_columns(spark):
    x = np.random.default_rng(1).random((300, 2))
    rows = [(0.1, 0.3, 12.34, 1e9 + a, 2 * a, b, None if n % 3 else 5.5) for n, (a, b) in enumerate(x.tolist())]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double, g double")
    r = pearson_from_moments(pairwise_moments(df, df.columns))
    assert np.isnan(r[[0, 1, 2, 6]]).all() and np.isnan(r[:, [0, 1, 2, 6]]).all()
    assert r[3, 4] == pytest.approx(1, abs=1e-6)
    assert r[4, 5] == pytest.approx(np.corrcoef(x.T)[0, 1], abs=1e-9)


def test_rank_correlation_beyond_one_mask(spark, monkeypatch):
    x = np.random.default_rng(2).integers(0, 9, (40, 7)).astype(float)
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(x.tolist())], "k long, " + ", ".join(f"c{i} double" for i in range(7)))
    columns = df.columns[1:]
    read = lambda: {(r.col_a, r.col_b): round(r.rho, 9) for r in spearman.spearman_matrix(df, columns, "k").collect()}
    whole = read()
    monkeypatch.setattr(spearman, "MASK_BITS", 4)
    parts = spearman.spearman_matrix(df, columns, "k")
    assert parts.count() == 49 and read() == whole


def test_histogram_edges_are_finite_with_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (None,)], "v double")
    report = {(r.section, r.statistic): r for r in profile.profile_report(df).collect()}
    assert report["moments", "mean"].value == 1.5 and report["moments", "missing"].value == 2
    assert not [r for r in report.values() if "NaN" in (r.text or "") or r.value != r.value]
