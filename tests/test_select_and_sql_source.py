import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import select as S
from cohortspark.plans import cohort_jobs as J
from cohortspark.sources import read_csv_lookup
from cohortspark.sources.sql_file import register_tables, sql_file_source
from tests.oracle import assert_same_rows


def _frame(spark):
    # Made-up rows: mixed-case names, a NULL target and a rival target.
    return spark.createDataFrame(
        [(1, "a", True, 10.0, 3.0, 1.5), (2, "b", None, None, 4.0, 2.5), (3, None, False, 30.0, None, None)],
        "Client_ID long, Sector string, Is_Importer boolean, Revenue double, Cost double, fit_time double")


def test_normalize_names_lowers_and_renames(spark):
    df = S.normalize_names(_frame(spark), {"sector": "industry_sector"})
    assert df.columns == ["client_id", "industry_sector", "is_importer", "revenue", "cost", "fit_time"]
    clash = spark.createDataFrame([(1, 2)], "A int, a int")
    with pytest.raises(ValueError):
        S.normalize_names(clash)


def test_select_by_type_and_drop_matching(spark):
    df = S.normalize_names(_frame(spark))
    assert S.columns_of_kind(df, "numeric", exclude=["client_id"]) == ["revenue", "cost", "fit_time"]
    assert S.select_by_type(df, "categorical").columns == ["sector", "is_importer"]
    assert S.drop_matching(df, ["time", "sect"]).columns == ["client_id", "is_importer", "revenue", "cost"]
    with pytest.raises(ValueError):
        S.columns_of_kind(df, "dates")


def test_select_target_drops_rivals_and_unknown_targets(spark):
    df = S.normalize_names(_frame(spark))
    got = S.select_target(df, ["revenue", "cost"], "revenue")
    assert "cost" not in got.columns and "revenue" in got.columns
    assert sorted(r.client_id for r in got.collect()) == [1, 3]
    with pytest.raises(ValueError):
        S.select_target(df, ["revenue", "cost"], "margin")
    with pytest.raises(ValueError):
        S.select_target(df, ["cost"], "revenue")


def test_preview_is_ordered(spark):
    df = spark.range(100).withColumn("k", (F.col("id") * 37) % 101)
    assert [r.k for r in S.preview(df, 5, ["k"]).collect()] == sorted(r.k for r in df.collect())[:5]


def test_csv_lookup_with_bom_crlf_and_quoted_commas(spark):
    folder = tempfile.mkdtemp(prefix="lookup-", dir="/tmp")
    path = os.path.join(folder, "codes.csv")
    # A made-up lookup file with a byte-order mark, CRLF line ends and a quoted comma.
    with open(path, "wb") as fh:
        fh.write("\ufeffCode,Sector\r\n01,\"Farming, Fishing\"\r\n23,Construction\r\n".encode("utf-8"))
    df = read_csv_lookup(spark, path, {"code": "prefix"})
    assert df.columns == ["prefix", "sector"]
    assert sorted(tuple(r) for r in df.collect()) == [("01", "Farming, Fishing"), ("23", "Construction")]


def test_sql_file_binds_named_parameters(spark, small_root):
    folder = tempfile.mkdtemp(prefix="sqlfile-", dir="/tmp")
    path = os.path.join(folder, "count.sql")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SELECT count(*) AS n FROM shipments WHERE accepted_ts >= CAST(:start AS TIMESTAMP_NTZ);\n")
    register_tables(spark, small_root, ["shipments"])
    got = sql_file_source(spark, path, {"start": "2019-06-01 00:00:00"}).collect()[0].n
    want = J.SourceTables(spark, small_root).shipments.where("accepted_ts >= timestamp_ntz'2019-06-01 00:00:00'").count()
    assert got == want
