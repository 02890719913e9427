"""Exact order statistics and quantiles that never gather a whole group in one task.

``percentile`` keeps every distinct value of a group in one buffer, and a
``row_number`` window sorts a whole group in one task; a group holding a third
of a huge table would then land on a single executor.  The exact operator
here makes two map-side combinable passes instead:

1. per group, the row count, min, max and a Greenwald-Khanna sketch
   (``percentile_approx``) evaluated on a grid of ``grid + 1`` probabilities;
   for every wanted 0-based rank ``r`` the grid gives two values ``lo`` and
   ``hi`` that bracket it, because the sketch's rank error is at most
   ``n / accuracy``;
2. per group and rank, the number of rows below ``lo`` plus a small
   value -> count table of the rows inside ``[lo, hi]`` (about
   ``n * (6 / accuracy + 2 / grid)`` rows).

A running sum over that small table locates the exact row at each rank.
Groups below ``4 * accuracy`` rows use their whole range as the bracket,
which is small by construction.  An optional tie-break column orders rows
with equal values, so ranks can select an exact number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import written
from cohortspark.sources.lookups import checked_broadcast

DEFAULT_ACCURACY = 10_000
DEFAULT_GRID = 1_000


def _keys(keys: Sequence[str]) -> list[str]:
    return [f"_k{i}" for i in range(len(keys))]


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: Callable[[DataFrame], DataFrame],
    tiebreak: str | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    grid: int = DEFAULT_GRID,
) -> DataFrame:
    """The row at each wanted 0-based rank of each group, rows ordered by (value, tiebreak).

    ``targets`` receives the per-group counts as a frame of the key columns
    (named as in ``df``) and ``n``, and returns the key columns plus ``i``
    (target id) and ``r`` (0-based rank, ``0 <= r < n``); it may carry more
    columns, which are kept.  Output: the target frame's columns plus ``x``
    (the value) and, with a tie-break, ``x_tiebreak``.  NULL values are
    ignored; a NULL key is a group of its own.
    """
    kn = _keys(keys)
    cols = [F.col(k).alias(a) for k, a in zip(keys, kn)] + [F.col(value).cast("double").alias("_v")]
    if tiebreak is not None:
        cols.append(F.col(tiebreak).alias("_t"))
    base = df.select(*cols).where(F.col("_v").isNotNull())
    if not keys:
        base = base.withColumn("_k_all", F.lit(0))
        kn = ["_k_all"]
    probs = [j / grid for j in range(grid + 1)]
    stats = base.groupBy(*kn).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", probs, accuracy).alias("_g"),
    )
    named = stats.select(*[F.col(a).alias(k) for k, a in zip(keys, kn)], "n")
    wanted = targets(named)
    extra = [c for c in wanted.columns if c not in set(keys) | {"n"}]
    wanted = wanted.select(*[F.col(k).alias(a) for k, a in zip(keys, kn)], *extra)
    if not keys:
        wanted = wanted.withColumn("_k_all", F.lit(0))
    w2 = wanted.select(*[F.col(a).alias(f"w{a}") for a in kn], *extra)
    s2 = stats.select(*[F.col(a).alias(f"s{a}") for a in kn], F.col("n").alias("_sn"), "_min", "_max", "_g")
    tg = w2.join(s2, [F.col(f"w{a}").eqNullSafe(F.col(f"s{a}")) for a in kn]).select(
        *[F.col(f"w{a}").alias(a) for a in kn], *extra, F.col("_sn").alias("n"), "_min", "_max", "_g")
    eps = 1.0 / accuracy
    q = F.col("r") / F.col("n")
    lo_idx = F.greatest(F.floor((q - 2 * eps) * grid), F.lit(0)).cast("int")
    hi_idx = F.least(F.ceil((q + 2 * eps) * grid) + 1, F.lit(grid)).cast("int")
    small = F.col("n") < 4 * accuracy
    tg = tg.withColumn("lo", F.when(small, F.col("_min")).otherwise(F.element_at("_g", lo_idx + 1))).withColumn(
        "hi", F.when(small | (hi_idx >= grid), F.col("_max")).otherwise(F.element_at("_g", hi_idx + 1))).drop("_g")
    # One row per (group, rank), written so that its size is known and the first pass runs only once.
    tg = checked_broadcast(written(tg, "brackets"))
    brackets = tg.select(*[F.col(a).alias(f"b{a}") for a in kn], F.col("i").alias("bi"), "lo", "hi")
    joined = base.join(brackets, [F.col(a).eqNullSafe(F.col(f"b{a}")) for a in kn])
    inside = F.col("_v") >= F.col("lo")
    marked = joined.where(F.col("_v") <= F.col("hi")).select(
        *kn, F.col("bi").alias("i"), F.when(inside, F.col("_v")).alias("_m"),
        *([F.when(inside, F.col("_t")).alias("_mt")] if tiebreak is not None else []))
    order_cols = ["_m"] + (["_mt"] if tiebreak is not None else [])
    counts = marked.groupBy(*kn, "i", *order_cols).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*kn, "i").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c"))
    ranked = ranked.where(F.col("_m").isNotNull())
    rk = tg.select(*[F.col(a).alias(f"t{a}") for a in kn], F.col("i").alias("ti"), "r")
    hit = ranked.join(rk, [F.col(a).eqNullSafe(F.col(f"t{a}")) for a in kn] + [F.col("i") == F.col("ti")]).where(
        (F.col("_start") <= F.col("r")) & (F.col("r") < F.col("_end")))
    found = hit.select(*[F.col(a).alias(f"f{a}") for a in kn], F.col("i").alias("fi"), F.col("_m").alias("x"),
                       *([F.col("_mt").alias("x_tiebreak")] if tiebreak is not None else []))
    out = tg.drop("_min", "_max", "lo", "hi").join(
        found, [F.col(a).eqNullSafe(F.col(f"f{a}")) for a in kn] + [F.col("i") == F.col("fi")], "left")
    checked = F.when(F.col("x").isNull(), F.raise_error(F.lit("order statistic bracket missed"))).otherwise(F.col("x"))
    out = out.withColumn("x", checked)
    keep = [F.col(a).alias(k) for k, a in zip(keys, kn)] + [F.col(c) for c in extra] + ["n", "x"]
    if tiebreak is not None:
        keep.append("x_tiebreak")
    return out.select(*keep)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group of ``keys``: ``row_count`` of non-null values and one exact quantile column per prob.

    ``q(p) = x[floor h] + (h - floor h) * (x[ceil h] - x[floor h])`` with
    ``h = p * (n - 1)`` over the sorted values; names default to q0, q1, ...
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]

    def targets(counts: DataFrame) -> DataFrame:
        per = F.array(*[F.struct(F.lit(i).alias("pi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
        t = counts.select(*keys, "n", F.inline(per)).withColumn("h", F.col("p") * (F.col("n") - 1))
        lo = t.select(*keys, "n", "pi", "h", (F.col("pi") * 2).alias("i"), F.floor("h").alias("r"))
        hi = t.select(*keys, "n", "pi", "h", (F.col("pi") * 2 + 1).alias("i"), F.ceil("h").alias("r"))
        return lo.unionByName(hi)

    stats = order_statistics(df, keys, value, targets, accuracy=accuracy)
    kcols = [F.col(k) for k in keys]
    pairs = stats.groupBy(*kcols, "n", "pi", "h").agg(
        F.max(F.when(F.col("i") % 2 == 0, F.col("x"))).alias("x0"),
        F.max(F.when(F.col("i") % 2 == 1, F.col("x"))).alias("x1"))
    pairs = pairs.withColumn("_q", F.col("x0") + (F.col("h") - F.floor("h")) * (F.col("x1") - F.col("x0")))
    wide = pairs.groupBy(*kcols, "n").agg(*[F.max(F.when(F.col("pi") == i, F.col("_q"))).alias(nm)
                                            for i, nm in enumerate(names)])
    return wide.select(*keys, F.col("n").alias("row_count"), *names)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: exact ``row_count`` and sketch quantiles whose rank error is at most ``n / accuracy``.

    One map-side combinable pass; each returned value is a value of the group.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value).cast("double")
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.percentile_approx(v, list(probs), accuracy).alias("_q"))
    return agg.select(*keys, "row_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
