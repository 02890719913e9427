"""Recoding of CRM attributes: sectors, buckets, partner and trade-role flags, segment codes.

Lookups are joined, not collected: each is a broadcast left join behind a row
count check, so the account table is never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import contains_any, ordinal_encode, present_without_match, replace_values, string_prefix
from cohortspark.sources.lookups import checked_broadcast

# Platform names that mark an e-commerce seller in the partner list (matched literally, case-sensitively).
ECOMMERCE_TERMS = ["CartForge", "Shopwell Plus", "StoreLoom", "Vendora Commerce"]

# Ordered segment levels, their synonyms and the sentinel that means unknown.
SEGMENT_LEVELS = ["Emerging", "SMB", "Mid-Market", "Enterprise"]
SEGMENT_REPLACEMENTS = {"Key": "Enterprise", "Unknown": None}

# Trade-role spellings merged into one level, and the junk value that means missing.
TRADE_ROLE_REPLACEMENTS = {"Importer and Exporter": "Importer & Exporter", "G": None}
IMPORTER_LEVELS = ["Importer", "Importer & Exporter"]
EXPORTER_LEVELS = ["Exporter", "Importer & Exporter"]


def translate(df: DataFrame, column: str, lookup: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: ``lookup.value`` where ``df.column`` equals a lookup key exactly, else the original value.

    Also adds ``<out>_mapped``, true only when the key was found.
    """
    lk = checked_broadcast(lookup.select(F.col(key).alias("_lk_key"), F.col(value).alias("_lk_value")))
    joined = df.join(lk, F.col(column) == F.col("_lk_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lk_value"), F.col(column))).withColumn(
        f"{out}_mapped", F.col("_lk_key").isNotNull()
    ).drop("_lk_key", "_lk_value")


def code_sector(df: DataFrame, code: str, lookup: DataFrame, out: str = "code_sector", length: int = 2) -> DataFrame:
    """Adds ``out``: the sector of the code's first ``length`` characters; NULL when unmatched."""
    lk = checked_broadcast(lookup.select(F.col("code").alias("_code"), F.col("sector").alias("_code_sector")))
    joined = df.join(lk, string_prefix(code, length) == F.col("_code"), "left")
    return joined.withColumnRenamed("_code_sector", out).drop("_code")


def assign_sector(
    df: DataFrame, sector_codes: DataFrame, vendor_sectors: DataFrame, own_sectors: DataFrame, out: str = "sector"
) -> DataFrame:
    """Adds ``out``: the code's sector, else the translated vendor label, else the translated own label.

    An unlisted vendor label passes through the translation and so wins over a
    listed own label.
    """
    step = code_sector(df, "industry_code", sector_codes, "_s_code")
    step = translate(step, "vendor_industry", vendor_sectors, "vendor_industry", "sector", "_s_vendor")
    step = translate(step, "own_industry", own_sectors, "own_industry", "sector", "_s_own")
    return step.withColumn(out, F.coalesce("_s_code", "_s_vendor", "_s_own")).drop(
        "_s_code", "_s_vendor", "_s_own", "_s_vendor_mapped", "_s_own_mapped"
    )


def first_bucket(df: DataFrame, column: str, buckets: DataFrame, key: str, out: str) -> DataFrame:
    """Adds ``out``: the bucket listing the value, the lowest ``bucket_order`` when several do.

    Unlisted and NULL values give NULL; they do not pass through.
    """
    firsts = buckets.groupBy(F.col(key).alias("_b_key")).agg(
        F.min_by("bucket", F.struct("bucket_order", "bucket")).alias("_b_bucket")
    )
    joined = df.join(checked_broadcast(firsts), F.col(column) == F.col("_b_key"), "left")
    return joined.withColumn(out, F.col("_b_bucket")).drop("_b_key", "_b_bucket")


def partner_flags(df: DataFrame, column: str = "partners", terms: Sequence[str] = tuple(ECOMMERCE_TERMS)) -> DataFrame:
    """Adds ``uses_ecommerce`` and ``has_other_partners``; the two are never both true."""
    uses = contains_any(column, terms)
    return df.withColumn("uses_ecommerce", uses).withColumn(
        "has_other_partners", present_without_match(column, F.col("uses_ecommerce"))
    )


def harmonise_trade_role(column: str = "trade_role"):
    return replace_values(column, TRADE_ROLE_REPLACEMENTS)


def trade_role_flags(df: DataFrame, column: str = "trade_role") -> DataFrame:
    """Harmonises the trade role in place and adds 0/1 ``is_importer`` and ``is_exporter``."""
    out = df.withColumn(column, harmonise_trade_role(column))
    role = F.col(column)
    return out.withColumn("is_importer", F.coalesce(role.isin(IMPORTER_LEVELS), F.lit(False)).cast("int")).withColumn(
        "is_exporter", F.coalesce(role.isin(EXPORTER_LEVELS), F.lit(False)).cast("int")
    )


def encode_segment(column: str = "segment"):
    """Segment merged with its synonyms and encoded 0..3; anything else is NULL."""
    return ordinal_encode(replace_values(column, SEGMENT_REPLACEMENTS), SEGMENT_LEVELS)
