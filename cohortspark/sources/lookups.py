"""Lookup tables: reading key/value CSVs, rejecting repeated keys, size-checked broadcast."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators.select import normalize_names

# The key column of each lookup and whether a repeated key is tolerated
# (bucket lookups: the lowest bucket_order wins) or rejects the run.
LOOKUP_KEYS: dict[str, tuple[str, bool]] = {
    "sector_codes": ("code", False),
    "vendor_sectors": ("vendor_industry", False),
    "own_sectors": ("own_industry", False),
    "carrier_prefixes": ("prefix", False),
    "territory_buckets": ("territory", True),
    "lead_buckets": ("lead_source", True),
}

# Lookups broadcast to every task must stay below this many rows.
BROADCAST_ROW_LIMIT = 200_000


def read_csv_lookup(spark: SparkSession, path: str, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Read a headed CSV of string columns, with lower-cased names and the key renamed by ``renames``.

    Every column stays a string, so codes such as ``01`` keep their leading
    zero; a byte-order mark, CRLF line ends and quoted commas are handled by
    the CSV reader.
    """
    raw = spark.read.options(header=True, inferSchema=False, multiLine=False, encoding="UTF-8").csv(path)
    return normalize_names(raw, renames)


def duplicate_lookup_keys(lookups: dict[str, DataFrame]) -> DataFrame:
    """One row per (lookup_name, lookup_key) whose key appears on more than one row."""
    parts = [
        df.groupBy(F.col(LOOKUP_KEYS[name][0]).alias("lookup_key"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(name).alias("lookup_name"), "lookup_key", "occurrences")
        for name, df in lookups.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def require_unique_lookups(lookups: dict[str, DataFrame]) -> None:
    """Fail when a lookup that must be one-to-one has a repeated key.

    The bucket lookups may list a value in two buckets; they are reported by
    :func:`duplicate_lookup_keys` but do not stop the run.
    """
    strict = {name: df for name, df in lookups.items() if not LOOKUP_KEYS[name][1]}
    if not strict:
        return
    bad = duplicate_lookup_keys(strict).limit(20).collect()
    if bad:
        shown = ", ".join(f"{r.lookup_name}:{r.lookup_key!r} x{r.occurrences}" for r in bad)
        raise ValueError(f"lookup keys must be unique: {shown}")


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after counting that it is small.

    Above the limit the frame is returned unhinted and the optimizer falls back
    to a shuffled join, so a lookup that grows can never exhaust executor memory.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
