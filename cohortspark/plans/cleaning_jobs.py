"""Recoding and cleaning jobs: sectors, buckets, flags, maturity, outlier trim, the modelling table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import clean as K
from cohortspark.operators import cohort as C
from cohortspark.operators import recode as R
from cohortspark.operators.quantiles import approx_quantiles
from cohortspark.plans.cohort_jobs import cohort_from_tables
from cohortspark.sources import LOOKUP_KEYS, SourceTables, duplicate_lookup_keys, require_unique_lookups


def lookups_of(t: SourceTables) -> K.Lookups:
    """The cleaning lookups, after rejecting repeated keys in the one-to-one ones."""
    require_unique_lookups({"sector_codes": t.sector_codes, "vendor_sectors": t.vendor_sectors,
                            "own_sectors": t.own_sectors})
    return K.Lookups(t.sector_codes, t.vendor_sectors, t.own_sectors, t.territory_buckets, t.lead_buckets)


def sector_assignment(spark: SparkSession, root: str) -> DataFrame:
    """One sector per account: from the industry code, else the vendor label, else the own label."""
    t = SourceTables(spark, root)
    lk = lookups_of(t)
    return R.assign_sector(t.accounts, lk.sector_codes, lk.vendor_sectors, lk.own_sectors).select(
        "account_id", "sector")


def vendor_label_translation(spark: SparkSession, root: str) -> DataFrame:
    """Each account's vendor label translated to a sector where the lookup lists it."""
    t = SourceTables(spark, root)
    require_unique_lookups({"vendor_sectors": t.vendor_sectors})
    out = R.translate(t.accounts, "vendor_industry", t.vendor_sectors, "vendor_industry", "sector", "vendor_sector")
    return out.select("account_id", "vendor_sector", F.col("vendor_sector_mapped").alias("mapped"))


def territory_bucketing(spark: SparkSession, root: str) -> DataFrame:
    """Each account's sales territory grouped into a regional bucket."""
    t = SourceTables(spark, root)
    return R.first_bucket(t.accounts, "territory", t.territory_buckets, "territory", "territory_bucket").select(
        "account_id", "territory_bucket")


def lead_source_bucketing(spark: SparkSession, root: str) -> DataFrame:
    """Each account's lead source grouped into a channel bucket."""
    t = SourceTables(spark, root)
    return R.first_bucket(t.accounts, "lead_source", t.lead_buckets, "lead_source", "lead_bucket").select(
        "account_id", "lead_bucket")


def partner_flags(spark: SparkSession, root: str) -> DataFrame:
    """E-commerce and other-partner flags per account."""
    return R.partner_flags(SourceTables(spark, root).accounts).select(
        "account_id", "uses_ecommerce", "has_other_partners")


def trade_role_flags(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised trade role and importer / exporter indicators per account."""
    return R.trade_role_flags(SourceTables(spark, root).accounts).select(
        "account_id", "trade_role", "is_importer", "is_exporter")


def segment_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Segment synonyms merged and the four ordered segments encoded 0..3."""
    return SourceTables(spark, root).accounts.select("account_id", R.encode_segment("segment").alias("segment_code"))


def maturity_filter(spark: SparkSession, root: str, as_of: str = K.AS_OF) -> DataFrame:
    """Clients whose anchor lies one to three years before ``as_of``."""
    t = SourceTables(spark, root)
    return K.maturity_filter(C.client_anchors(t.companies, t.shipments), as_of=as_of).select("client_id", "anchor_ts")


def checkpointed_cohort(t: SourceTables) -> DataFrame:
    """The cohort table, checkpointed once per application: several jobs read it more than once."""
    from cohortspark.session import cut_lineage, remember

    return remember(t.spark, ("cohort", t.root), lambda: cut_lineage(cohort_from_tables(t)))


def _cohort(spark: SparkSession, root: str) -> DataFrame:
    return checkpointed_cohort(SourceTables(spark, root))


def _billed_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Cohort clients with attributes and money only; the import tables are not read."""
    from cohortspark.session import cut_lineage, remember

    t = SourceTables(spark, root)
    return remember(spark, ("billed_cohort", root), lambda: cut_lineage(
        C.cohort_base(t.companies, t.accounts, t.shipments, t.balances).select("client_id", "segment", "net_revenue", "revenue", "cost")))


def segment_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 2% and 98% quantiles of first-year net revenue per raw segment."""
    return K.segment_quantiles(_billed_cohort(spark, root))


def approx_segment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based 2% and 98% quantiles per raw segment, one pass, for very large cohorts."""
    rows = _billed_cohort(spark, root).where(F.col("segment").isNotNull() & F.col("net_revenue").isNotNull())
    return approx_quantiles(rows, ["segment"], "net_revenue", [K.TRIM_LOW, K.TRIM_HIGH], ["q02", "q98"])


def segment_outlier_trim(spark: SparkSession, root: str) -> DataFrame:
    """Cohort clients strictly inside their raw segment's 2%..98% net revenue range."""
    rows = _billed_cohort(spark, root).where(F.col("net_revenue").isNotNull())
    return K.trim_group_outliers(rows).select(
        "client_id", "segment", F.col("net_revenue").cast("double").alias("net_revenue"))


def positive_money_filter(spark: SparkSession, root: str) -> DataFrame:
    """Cohort clients without zero or negative revenue or cost; missing values stay."""
    return K.positive_or_null(_billed_cohort(spark, root)).select("client_id", "revenue", "cost")


def distinct_segments(spark: SparkSession, root: str) -> DataFrame:
    """Raw segment values among cohort clients, NULL included, with their client counts."""
    return _billed_cohort(spark, root).groupBy("segment").agg(F.count(F.lit(1)).alias("clients"))


def modelling_table(t: SourceTables, as_of: str = K.AS_OF) -> DataFrame:
    """The cleaned modelling table over a set of source tables.

    The cohort is checkpointed first: the trim reads it twice (quantiles, then
    the filter), and a lost executor then re-reads a small table instead of
    replaying the event joins.
    """
    return K.clean_cohort(checkpointed_cohort(t), lookups_of(t), as_of)


def clean_modelling_table(spark: SparkSession, root: str, as_of: str = K.AS_OF,
                          csv_lookups: Mapping[str, str] | None = None) -> DataFrame:
    """The modelling table: one row per mature, trimmed cohort client with encoded features.

    ``csv_lookups`` names headed CSV files to read instead of the lookup tables of the same name.
    """
    return modelling_table(SourceTables(spark, root, csv_lookups), as_of)


def cleaning_stage_counts(spark: SparkSession, root: str, as_of: str = K.AS_OF) -> DataFrame:
    """Rows, columns and non-null cells after each cleaning step."""
    t = SourceTables(spark, root)
    return K.stage_counts(K.clean_stages(checkpointed_cohort(t), lookups_of(t), as_of))


def write_clean_modelling_table(spark: SparkSession, root: str, out_path: str, as_of: str = K.AS_OF) -> DataFrame:
    """Clean the cohort, write the modelling table to ``out_path/table`` and the step counts to
    ``out_path/stage_counts``; returns the step counts as read back."""
    from cohortspark.session import cut_lineage

    t = SourceTables(spark, root)
    cohort = cut_lineage(cohort_from_tables(t))
    stages = K.clean_stages(cohort, lookups_of(t), as_of)
    stages[-1][1].write.mode("errorifexists").parquet(f"{out_path}/table")
    K.stage_counts(stages).write.mode("errorifexists").parquet(f"{out_path}/stage_counts")
    return spark.read.parquet(f"{out_path}/stage_counts")


def lookup_validation(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys held on more than one row; fails when a one-to-one lookup has any."""
    t = SourceTables(spark, root)
    lookups = {name: t[name] for name in LOOKUP_KEYS}
    require_unique_lookups(lookups)
    return duplicate_lookup_keys(lookups)
