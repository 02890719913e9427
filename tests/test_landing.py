import tempfile

import pytest

from cohortspark.streaming import landing
from cohortspark.streaming.import_lines import start_import_line_ingest
from tests.test_streaming import SCHEMAS, T0, dt


def test_a_half_written_batch_is_written_anew(spark):
    path = tempfile.mkdtemp(prefix="landing-", dir="/tmp") + "/table"
    rows = spark.range(10)
    landing.append_batch(rows.limit(4), path, 1)
    # As after a crash: three rows of batch 2 are there, but nothing says that the attempt ended.
    rows.limit(3).selectExpr("id", "cast(2 as long) as _batch_id", "'lost' as _attempt").write.mode("append").parquet(f"{path}/rows")
    assert landing.read_batches(spark, path, rows.schema).count() == 4
    for _ in range(2):  # the second time as a replay after the batch had ended
        landing.append_batch(rows, path, 2)
        got = landing.read_batches(spark, path, rows.schema)
        assert sorted(r.id for r in got.where("_batch_id = 2").collect()) == list(range(10))
    assert landing.read_batches(spark, f"{path}-none", rows.schema).count() == 0


def test_errors_other_than_a_missing_table_are_raised(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    with open(f"{folder}/part-0.parquet", "w") as damaged:  # made up for the test
        damaged.write("no parquet")
    with pytest.raises(Exception):
        landing.read_or_empty(spark, folder, spark.range(1).schema).count()


def test_ingest_restarts_and_takes_late_lines(spark):
    base = tempfile.mkdtemp(prefix="lines-", dir="/tmp")

    def arrive(chunk, keys, filed):
        rows = [(b, n, None, "ACME IMPORTS INC", "USLAX", None, None, None, None, filed) for b, n in keys]  # made-up lines
        spark.createDataFrame(rows, SCHEMAS["import_bills"]).coalesce(1).write.parquet(f"{base}/in/chunk-{chunk}")

    def run():
        start_import_line_ingest(spark, f"{base}/in/chunk-*", f"{base}/table", f"{base}/ckpt", max_files=1).awaitTermination()
        return sorted((r.bill_id, r.line_no) for r in spark.read.parquet(f"{base}/table").collect())

    arrive(0, [(1, 1), (1, 2), (1, 2)], T0)
    assert run() == [(1, 1), (1, 2)]
    arrive(1, [(1, 2), (2, 1), (0, 1)], T0 - dt.timedelta(days=2000))
    assert run() == [(0, 1), (1, 1), (1, 2), (2, 1)]
