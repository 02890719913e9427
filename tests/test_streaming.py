import datetime as dt
import os
import tempfile
from decimal import Decimal

from cohortspark.sources.tables import SCHEMAS
from cohortspark.streaming.first_year_revenue import current_totals, start_first_year_revenue
from cohortspark.streaming.import_lines import start_import_line_ingest

T0 = dt.datetime(2018, 3, 1, 10, 0, 0)


def _ship(sid, client, accepted, loaded, live=True):
    return (sid, client, "live", live, "air", "CNSHA", "USLAX", accepted, loaded)


def _bal(bid, sid, rev, billed=True):
    return (bid, sid, billed, Decimal(rev), Decimal("1.00"), Decimal(rev) - Decimal("1.00"), "USD",
            T0 + dt.timedelta(days=400))


def test_late_shipment_moves_the_anchor(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    companies = spark.createDataFrame([(1, "Acme", "A1", T0), (2, "Bolt", "A2", T0)], SCHEMAS["companies"])
    companies.write.parquet(f"{base}/companies")
    # First arrival: client 1 ships on T0 and 200 days later; client 2 once, with a repeated row.
    s1 = [_ship(10, 1, T0, T0), _ship(11, 1, T0 + dt.timedelta(days=200), T0), _ship(20, 2, T0, T0),
          _ship(20, 2, T0, T0)]
    b1 = [_bal(100, 10, "10.00"), _bal(101, 11, "20.00"), _bal(200, 20, "5.00", billed=None)]
    spark.createDataFrame(s1, SCHEMAS["shipments"]).coalesce(1).write.parquet(f"{base}/s/chunk-000")
    spark.createDataFrame(b1, SCHEMAS["balances"]).coalesce(1).write.parquet(f"{base}/b/chunk-000")
    args = (f"{base}/s/chunk-*", f"{base}/b/chunk-*", f"{base}/companies", f"{base}/state", f"{base}/result",
            f"{base}/ckpt")
    start_first_year_revenue(spark, *args, max_files=1).awaitTermination()
    first = {r.client_id: r for r in current_totals(spark, f"{base}/result").collect()}
    assert first[1].balance_rows == 2 and first[1].revenue == Decimal("30.00")
    assert first[2].balance_rows == 1 and first[2].revenue is None
    # A late row: client 1 had shipped 300 days before T0, so shipment 11 leaves its first year.
    s2 = [_ship(9, 1, T0 - dt.timedelta(days=300), T0 + dt.timedelta(days=90))]
    b2 = [_bal(90, 9, "7.00")]
    spark.createDataFrame(s2, SCHEMAS["shipments"]).coalesce(1).write.parquet(f"{base}/s/chunk-001")
    spark.createDataFrame(b2, SCHEMAS["balances"]).coalesce(1).write.parquet(f"{base}/b/chunk-001")
    start_first_year_revenue(spark, *args, start="2017-01-01 00:00:00", max_files=1).awaitTermination()
    second = {r.client_id: r for r in current_totals(spark, f"{base}/result").collect()}
    assert second[1].balance_rows == 2 and second[1].revenue == Decimal("17.00")
    assert second[2].balance_rows == 1


def test_import_lines_keep_one_row_per_line(spark):
    base = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    day = dt.datetime(2019, 5, 1)

    def line(b, n, num, filed):
        # Made-up customs lines: one exact repeat, a lower-cased bill number with a leading space, a NULL one.
        return (b, n, num, "ACME IMPORTS INC", "USLAX", 1.0, Decimal("100.00"), "TOYS", day, filed)

    rows1 = [line(1, 1, "MSCU123", day), line(1, 1, "MSCU123", day), line(1, 2, " mscu123", day)]
    rows2 = [line(1, 1, "MSCU123", day), line(2, 1, None, day + dt.timedelta(days=300))]
    spark.createDataFrame(rows1, SCHEMAS["import_bills"]).coalesce(1).write.parquet(f"{base}/in/chunk-000")
    spark.createDataFrame(rows2, SCHEMAS["import_bills"]).coalesce(1).write.parquet(f"{base}/in/chunk-001")
    start_import_line_ingest(spark, f"{base}/in/chunk-*", f"{base}/table", f"{base}/ckpt",
                             max_files=1).awaitTermination()
    got = sorted((r.bill_id, r.line_no, r.bill_number) for r in spark.read.parquet(f"{base}/table").collect())
    assert got == [(1, 1, "MSCU123"), (1, 2, " mscu123"), (2, 1, None)]
    assert os.path.exists(f"{base}/ckpt")
