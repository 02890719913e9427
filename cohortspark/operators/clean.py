"""The cleaning job that turns the cohort table into the modelling table.

The order of the steps is part of the result: the per-segment quantiles of the
trim are taken over exactly the rows that reach it.  Each step is a named
DataFrame -> DataFrame function so the job can count rows after every step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import shift_days
from cohortspark.operators import recode as R
from cohortspark.operators.quantiles import exact_quantiles

AS_OF = "2021-01-01 00:00:00"
MIN_AGE_DAYS = 365
MAX_AGE_DAYS = 1095
TRIM_LOW, TRIM_HIGH = 0.02, 0.98

MONEY = ["revenue", "net_revenue", "cost", "prior_value"]
MODELLING_COLUMNS = [
    "client_id", "revenue", "net_revenue", "cost", "prior_value", "segment",
    "annual_volume", "annual_fcl_volume", "annual_air_volume", "annual_lcl_volume",
    "reported_shipments", "reported_teu", "reported_indirect_teu",
    "prior_teu", "prior_indirect_teu", "prior_indirect_share",
    "own_industry", "vendor_industry", "sector", "territory", "lead_source", "partners",
    "uses_ecommerce", "has_other_partners", "is_exporter", "is_importer",
]


def maturity_filter(df: DataFrame, ts: str = "anchor_ts", as_of: str = AS_OF,
                    min_days: int = MIN_AGE_DAYS, max_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Keeps ``as_of - max_days <= ts < as_of - min_days``; ``as_of`` is an argument, never the clock."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    return df.where((F.col(ts) >= shift_days(ref, -max_days)) & (F.col(ts) < shift_days(ref, -min_days)))


def segment_quantiles(df: DataFrame, segment: str = "segment", value: str = "net_revenue",
                      low: float = TRIM_LOW, high: float = TRIM_HIGH) -> DataFrame:
    """(segment, row_count, q02, q98) over rows with a segment and a value, exact and interpolated."""
    rows = df.where(F.col(segment).isNotNull() & F.col(value).isNotNull())
    return exact_quantiles(rows, [segment], value, [low, high], ["q02", "q98"])


def trim_group_outliers(df: DataFrame, segment: str = "segment", value: str = "net_revenue",
                        low: float = TRIM_LOW, high: float = TRIM_HIGH) -> DataFrame:
    """Keeps rows whose value lies strictly between their group's two quantiles.

    Rows with a NULL group or value are dropped; groups of one or two rows and
    constant groups lose every row.  The quantile table has one row per group;
    adaptive execution broadcasts it once its real size is known, so rows never
    move to a per-group task.
    """
    q = segment_quantiles(df, segment, value, low, high).select(
        F.col(segment).alias("_trim_key"), F.col("q02").alias("_trim_lo"), F.col("q98").alias("_trim_hi")
    )
    v = F.col(value).cast("double")
    joined = df.join(q, F.col(segment) == F.col("_trim_key"))
    return joined.where((v > F.col("_trim_lo")) & (v < F.col("_trim_hi"))).drop("_trim_key", "_trim_lo", "_trim_hi")


def positive_or_null(df: DataFrame, columns=("revenue", "cost")) -> DataFrame:
    """Drops rows where any listed column is zero or negative; NULL values keep the row."""
    keep = reduce(lambda a, b: a & b, [F.coalesce(F.col(c) > 0, F.lit(True)) for c in columns])
    return df.where(keep)


def _model_column(df: DataFrame, c: str):
    """Money becomes double; a floating NaN is a missing value and becomes NULL."""
    if c in MONEY:
        return F.col(c).cast("double").alias(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), F.col(c)).alias(c)
    return F.col(c)


@dataclass(frozen=True)
class Lookups:
    """The lookups the cleaning job joins."""

    sector_codes: DataFrame
    vendor_sectors: DataFrame
    own_sectors: DataFrame
    territory_buckets: DataFrame
    lead_buckets: DataFrame


def cleaning_steps(lookups: Lookups, as_of: str = AS_OF) -> list[tuple[str, Callable[[DataFrame], DataFrame]]]:
    """The cleaning job as an ordered list of (step name, transform)."""
    return [
        ("assign_sector", lambda d: R.assign_sector(d, lookups.sector_codes, lookups.vendor_sectors,
                                                     lookups.own_sectors).drop("industry_code")),
        ("drop_null_net_revenue", lambda d: d.where(F.col("net_revenue").isNotNull())),
        ("bucket_territory", lambda d: R.first_bucket(d, "territory", lookups.territory_buckets, "territory",
                                                       "_territory").drop("territory")
         .withColumnRenamed("_territory", "territory")),
        ("partner_flags", R.partner_flags),
        ("trade_role_flags", lambda d: R.trade_role_flags(d).drop("trade_role")),
        ("maturity_filter", lambda d: maturity_filter(d, as_of=as_of)),
        ("trim_segment_outliers", trim_group_outliers),
        ("encode_segment", lambda d: d.withColumn("segment", R.encode_segment("segment"))
         .where(F.col("segment").isNotNull())),
        ("bucket_lead_source", lambda d: R.first_bucket(d, "lead_source", lookups.lead_buckets, "lead_source",
                                                         "_lead").drop("lead_source")
         .withColumnRenamed("_lead", "lead_source")),
        ("drop_non_positive_money", positive_or_null),
        ("select_model_columns", lambda d: d.select(*[_model_column(d, c) for c in MODELLING_COLUMNS])),
    ]


FEATURE_COLUMNS = [c for c in MODELLING_COLUMNS if c not in ("client_id", "revenue", "net_revenue", "cost")]


def describe_clients(clients: DataFrame, lookups: Lookups, keep: list[str]) -> DataFrame:
    """The modelling features of any rows with the cohort table's columns, and the columns to ``keep``; no row is dropped."""
    kept = [f"_keep_{c}" for c in keep]
    df = clients.withColumns({k: F.col(c) for k, c in zip(kept, keep)})
    row_wise = {"assign_sector", "bucket_territory", "partner_flags", "trade_role_flags", "bucket_lead_source"}
    for name, step in cleaning_steps(lookups):
        if name in row_wise:
            df = step(df)
    df = df.withColumn("segment", R.encode_segment("segment"))
    return df.select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], *[_model_column(df, c) for c in FEATURE_COLUMNS])


def clean_at_dates(cohort: DataFrame, lookups: Lookups, dates: DataFrame) -> DataFrame:
    """The modelling rows of several reference dates in one table: ``as_of`` and the columns of ``MODELLING_COLUMNS``.

    For each row of ``dates`` (``as_of``, a short list) this gives what :func:`clean_cohort` gives for that date.
    """
    ages = (F.col("anchor_ts") >= shift_days(F.col("as_of"), -MAX_AGE_DAYS)) & (
        F.col("anchor_ts") < shift_days(F.col("as_of"), -MIN_AGE_DAYS))
    money = ["client_id", "net_revenue", "revenue", "cost"]
    described = describe_clients(cohort.withColumn("raw_segment", F.col("segment")), lookups, [*money, "anchor_ts", "raw_segment"])
    rows = described.where(F.col("net_revenue").isNotNull() & F.col("raw_segment").isNotNull()).join(F.broadcast(dates), ages)
    rows = rows.withColumn("group", F.concat_ws("|", F.col("as_of").cast("string"), "raw_segment"))
    kept = positive_or_null(trim_group_outliers(rows, "group")).where(F.col("segment").isNotNull())
    return kept.select("as_of", *[_model_column(kept, c) for c in MODELLING_COLUMNS])


def clean_stages(cohort: DataFrame, lookups: Lookups, as_of: str = AS_OF) -> list[tuple[str, DataFrame]]:
    """The frame after each cleaning step, starting with the input as ``cohort``."""
    frames = [("cohort", cohort)]
    for name, step in cleaning_steps(lookups, as_of):
        frames.append((name, step(frames[-1][1])))
    return frames


def clean_cohort(cohort: DataFrame, lookups: Lookups, as_of: str = AS_OF) -> DataFrame:
    """The modelling table: one row per kept client, columns as in ``MODELLING_COLUMNS``."""
    return clean_stages(cohort, lookups, as_of)[-1][1]


def stage_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per stage: position, name, rows, columns and non-null cells."""
    parts = []
    for i, (name, df) in enumerate(stages):
        non_null = reduce(lambda a, b: a + b, [F.count(F.col(c)) for c in df.columns])
        parts.append(df.agg(
            F.lit(i).alias("step_no"), F.lit(name).alias("step"), F.count(F.lit(1)).alias("rows"),
            F.lit(len(df.columns)).alias("columns"), non_null.cast("long").alias("non_null_cells"),
        ))
    return reduce(DataFrame.unionByName, parts)
