"""Cohort jobs: anchors, first-year shipments and billing, look-back imports, the cohort table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import month_start, quarter_start, whole_days_between
from cohortspark.operators import cohort as C
from cohortspark.session import cut_lineage, lasting_folder
from cohortspark.sources import SourceTables, require_unique_lookups
from cohortspark.sources.sql_file import sql_file_source
from cohortspark.sources.versions import changed_rows, write_version


def client_anchor_dates(spark: SparkSession, root: str, start: str = C.COHORT_START) -> DataFrame:
    """Each client's first shipment acceptance and whether it falls in the cohort."""
    t = SourceTables(spark, root)
    return C.with_cohort_flag(C.client_anchors(t.companies, t.shipments), start)


def live_shipment_filter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shipments flagged live, whatever their status."""
    return C.live_shipments(SourceTables(spark, root).shipments)


def first_year_shipments(spark: SparkSession, root: str, start: str = C.COHORT_START) -> DataFrame:
    """Live shipments each cohort client accepted within 365 days of its anchor."""
    t = SourceTables(spark, root)
    fy = C.first_year_shipments(C.cohort_anchors(t.companies, t.shipments, start), t.shipments)
    return fy.select(
        "client_id", "shipment_id", "anchor_ts", "accepted_ts",
        whole_days_between("anchor_ts", "accepted_ts").alias("days_from_anchor"),
    )


def first_year_billing_totals(spark: SparkSession, root: str, start: str = C.COHORT_START) -> DataFrame:
    """Per cohort client: first-year balance rows and fully billed money."""
    t = SourceTables(spark, root)
    fy = C.first_year_shipments(C.cohort_anchors(t.companies, t.shipments, start), t.shipments)
    return C.first_year_billing(fy, t.balances).select("client_id", "balance_rows", "net_revenue", "revenue", "cost")


def confirmed_bill_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Distinct confirmed account-to-bill matches with their best score."""
    return C.confirmed_bridge(SourceTables(spark, root).matches)


def _lookback_clients(t: SourceTables, start: str) -> DataFrame:
    anchors = C.cohort_anchors(t.companies, t.shipments, start)
    return anchors.join(t.companies.select("client_id", "account_id"), "client_id").where(
        F.col("account_id").isNotNull()
    )


def lookback_import_lines(spark: SparkSession, root: str, start: str = C.COHORT_START) -> DataFrame:
    """Confirmed matched import lines arriving in the year up to each cohort client's anchor."""
    t = SourceTables(spark, root)
    return C.lookback_import_lines(_lookback_clients(t, start), t.matches, t.import_bills)


def lookback_import_totals(spark: SparkSession, root: str, start: str = C.COHORT_START) -> DataFrame:
    """Per account: look-back import volume, forwarder volume and share, line count and value."""
    t = SourceTables(spark, root)
    lines = C.lookback_import_lines(_lookback_clients(t, start), t.matches, t.import_bills)
    return C.lookback_import_totals(lines, t.carrier_prefixes).select(
        "account_id", "line_count", "total_teu", "indirect_teu", "indirect_share", "total_value"
    )


def cohort_periods(spark: SparkSession, root: str) -> DataFrame:
    """Month and quarter of every anchored client's anchor."""
    t = SourceTables(spark, root)
    a = C.client_anchors(t.companies, t.shipments)
    return a.select(
        "client_id", "anchor_ts",
        month_start("anchor_ts").alias("anchor_month"),
        quarter_start("anchor_ts").alias("anchor_quarter"),
    )


def reported_indirect_teu(spark: SparkSession, root: str) -> DataFrame:
    """Per account: reported TEU minus reported shipper-owned TEU."""
    return C.reported_indirect_teu(SourceTables(spark, root).accounts)


def cohort_from_tables(t: SourceTables, start: str = C.COHORT_START, days: int = C.HORIZON_DAYS) -> DataFrame:
    """The cohort table over a set of source tables, after checking the carrier lookup."""
    require_unique_lookups({"carrier_prefixes": t.carrier_prefixes})
    return C.cohort_table(
        t.companies, t.accounts, t.shipments, t.balances, t.matches, t.import_bills, t.carrier_prefixes,
        start=start, days=days, materialize=cut_lineage,
    )


def first_year_cohort(spark: SparkSession, root: str, start: str = C.COHORT_START) -> DataFrame:
    """The 29-column first-year cohort table, one row per client."""
    return cohort_from_tables(SourceTables(spark, root), start)


def write_first_year_cohort(spark: SparkSession, root: str, out_path: str, start: str = C.COHORT_START) -> DataFrame:
    """Build the cohort table, write it as Parquet to ``out_path`` and return the written table."""
    cohort_from_tables(SourceTables(spark, root), start).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def published_cohort(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The cohort table written as version 'latest' of the table under ``out_root``, as read back.

    ``out_root`` defaults to a lasting folder of the source tables.  Running the job again replaces the version.
    """
    out_root = out_root or lasting_folder(spark, "first_year_cohort", root)
    return write_version(cohort_from_tables(SourceTables(spark, root)), out_root, "latest")


def cohort_restatement(spark: SparkSession, root: str, previous: str = "2020-10-01 00:00:00",
                       current: str = "2021-01-01 00:00:00", out_root: str | None = None) -> DataFrame:
    """Clients whose cohort row changed between two dates because of rows that arrived late.

    The cohort table is built from what had arrived at each date, so a late shipment can move a client's anchor and
    with it the whole first year.  Both are written as versions of the table under ``out_root``, named by their date,
    and stay readable there; a rerun replaces them.
    """
    out_root = out_root or lasting_folder(spark, "cohort_versions", root)
    before, after = (write_version(cohort_from_tables(SourceTables(spark, root, known_at=at)), out_root, at)
                     for at in (previous, current))
    changed = changed_rows(before, after, "client_id", ["anchor_ts", "shipment_count", "net_revenue", "revenue", "cost"])
    return changed.select(
        "client_id", "change", F.col("before.anchor_ts").alias("anchor_before"), F.col("after.anchor_ts").alias("anchor_after"),
        F.col("before.revenue").alias("revenue_before"), F.col("after.revenue").alias("revenue_after"))


COHORT_SQL_FILE = os.path.join(os.path.dirname(os.path.dirname(__file__)), "sql", "first_year_cohort.sql")


def first_year_cohort_from_sql(spark: SparkSession, root: str, start: str = C.COHORT_START,
                               days: int = C.HORIZON_DAYS, path: str = COHORT_SQL_FILE) -> DataFrame:
    """The cohort table from a parameterised Spark SQL file run over the source tables as views.

    For teams that keep the cohort definition as SQL: the statement in
    ``path`` binds ``:start`` and ``:days`` and returns the same 29 columns as
    :func:`first_year_cohort`.
    """
    return sql_file_source(spark, path, {"start": start, "days": days}, root=root)
