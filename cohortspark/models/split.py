"""Repeatable hold-out and fold assignment by seeded hashes and exact rank cut-offs.

Each row gets a uniform number from ``md5(seed:id)``.  The hold-out takes, per
stratum, exactly its quota of rows with the smallest numbers; folds cut the
training rows into k runs of near-equal size.  The cut-offs are exact order
statistics found with two map-side combinable passes, so no stratum is ever
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.quantiles import order_statistics

SEED = 614
TEST_SHARE = 0.3


def uniform_hash(row_id: str, seed: int, salt: str = "") -> F.Column:
    """A number in [0, 1) from the first 52 bits of ``md5(seed[salt]:id)``, exact as a double."""
    digest = F.md5(F.concat(F.lit(f"{seed}{salt}:"), F.col(row_id).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long").cast("double") / F.lit(float(2 ** 52))


def _select_below(df: DataFrame, keys: list[str], row_id: str, targets, name: str) -> DataFrame:
    """Marks rows ranked below each group's cut (0-based rank ``r``; none when ``r`` is NULL)."""
    stats = order_statistics(df, keys, "_u", targets, tiebreak=row_id)
    cut = stats.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("x").alias("_cx"),
                       F.col("x_tiebreak").alias("_ct"))
    joined = df.join(cut, [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys], "left")
    below = (F.col("_u") < F.col("_cx")) | ((F.col("_u") == F.col("_cx")) & (F.col(row_id) <= F.col("_ct")))
    return joined.withColumn(name, F.coalesce(below, F.lit(False))).drop(
        *[f"_c_{k}" for k in keys], "_cx", "_ct")


def stratified_split(df: DataFrame, row_id: str, stratum: str, test_share: float = TEST_SHARE,
                     seed: int = SEED) -> DataFrame:
    """Adds ``is_test``: ``ceil(test_share * n)`` rows, shared among strata by largest remainder.

    Stratum quotas are ``floor(n_s * T / n)`` plus one for the strata with the
    largest remainders (ties by stratum value) until ``T`` is reached.
    """
    rows = df.withColumn("_u", uniform_hash(row_id, seed, "split"))

    def targets(counts: DataFrame) -> DataFrame:
        total = Window.partitionBy(F.lit(0))
        c = counts.withColumn("_n_all", F.sum("n").over(total))
        c = c.withColumn("_t", F.ceil(F.col("_n_all") * F.lit(test_share)))
        c = c.withColumn("_base", F.floor(F.col("n") * F.col("_t") / F.col("_n_all")))
        c = c.withColumn("_rem", F.pmod(F.col("n") * F.col("_t"), F.col("_n_all")))
        c = c.withColumn("_left", F.col("_t") - F.sum("_base").over(total))
        order = Window.partitionBy(F.lit(0)).orderBy(F.desc("_rem"), F.asc_nulls_first(stratum))
        c = c.withColumn("_quota", F.col("_base") + F.when(F.row_number().over(order) <= F.col("_left"), 1)
                         .otherwise(0))
        return c.where(F.col("_quota") > 0).select(stratum, "n", F.lit(0).alias("i"),
                                                   (F.col("_quota") - 1).alias("r"))

    # The window above runs over one row per stratum, a bounded table.
    return _select_below(rows, [stratum], row_id, targets, "is_test").drop("_u")


def kfold(df: DataFrame, row_id: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1: runs of the seeded order with sizes differing by at most one."""
    rows = df.withColumn("_u", uniform_hash(row_id, seed, "fold")).withColumn("_all", F.lit(0))

    def targets(counts: DataFrame) -> DataFrame:
        cuts = F.array(*[F.struct(F.lit(j).alias("i"), F.lit(j).alias("j")) for j in range(1, k)])
        t = counts.select("_all", "n", F.inline(cuts))
        return t.select("_all", "n", "i", (F.floor(F.col("n") * F.col("j") / k) - 1).alias("r")).where(
            F.col("r") >= 0)

    stats = order_statistics(rows, ["_all"], "_u", targets, tiebreak=row_id)
    cuts = stats.select("i", F.col("x").alias("_cx"), F.col("x_tiebreak").alias("_ct")).collect()
    fold = F.lit(0)
    for c in cuts:
        past = (F.col("_u") > F.lit(c._cx)) | ((F.col("_u") == F.lit(c._cx)) & (F.col(row_id) > F.lit(c._ct)))
        fold = fold + past.cast("int")
    return rows.withColumn("fold", fold.cast("int")).drop("_u", "_all")
