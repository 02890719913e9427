"""Spearman rank correlation of every column pair, over the rows where both are present.

Each pair is ranked on its own complete rows, with tied values sharing their
average rank, as a pandas-style profile does.  Ranks depend on which other
column is present, so each distinct value carries, for every other column, the
number of its rows where that column is present too.  Ranks are built without
moving a whole column to one task:

1. ``groupBy(column, value)`` collapses ties (a hot value is one row after the
   map-side partial aggregation) and sums the per-partner presence counts;
2. approximate quantiles of the distinct values split each column into
   ``buckets`` ordered ranges; the exclusive running counts over buckets come
   from a table of at most ``p * buckets`` rows, and the running counts inside
   a bucket from a window over that bucket's distinct values only;
3. the ranks, centred on their pair mean so the sums stay exact in double,
   are joined back to the rows on (column, value) (adaptive execution splits
   the partition of a hot value), regrouped by row key (at most ``p`` entries
   per row), and every pair's sums of products and squares are aggregated
   map-side into ``p * p`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import cut_lineage

ROW_KEY = "_spearman_row"


def _present(c: str):
    x = F.col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x)


#: Columns that one bit mask holds.
MASK_BITS = 62


def spearman_matrix(df: DataFrame, columns: Sequence[str], key: str | None = None, buckets: int = 256) -> DataFrame:
    """(col_a, col_b, rho, pair_rows) for every ordered pair of ``columns``, diagonal included.

    ``key`` must identify rows uniquely; without one, a row id is attached and
    the frame is checkpointed so the id cannot change when a task is re-run.
    NULL and NaN count as missing.  ``rho`` is NULL when a pair has fewer than
    two rows or either column is constant over them.
    """
    cols = list(columns)
    p = len(cols)
    if p == 0:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, rho double, pair_rows long")
    if key is None:
        df = cut_lineage(df.select(*cols).withColumn(ROW_KEY, F.monotonically_increasing_id()))
        key = ROW_KEY
    if p > MASK_BITS:  # presence is kept as a bit mask, so wider tables are taken two groups of columns at a time
        groups = [cols[i : i + MASK_BITS // 2] for i in range(0, p, MASK_BITS // 2)]
        parts = [spearman_matrix(df, [*a, *b], key).where(F.col("col_a").isin(a) & F.col("col_b").isin(b) | F.col("col_a").isin(b) & F.col("col_b").isin(a))
                 for n, a in enumerate(groups) for b in groups[n + 1 :]]
        parts += [spearman_matrix(df, group, key) for group in groups]
        return reduce(DataFrame.unionByName, parts)
    mask = sum((F.when(_present(c), F.lit(1 << b)).otherwise(F.lit(0)) for b, c in enumerate(cols)), F.lit(0))
    long = df.select(
        F.col(key).alias("_k"), mask.cast("long").alias("_m"),
        F.inline(F.array(*[F.struct(F.lit(i).alias("a"), F.col(c).cast("double").alias("v"))
                           for i, c in enumerate(cols)])),
    ).where(F.col("v").isNotNull() & ~F.isnan("v"))
    cnt = [f"_c{b}" for b in range(p)]
    distinct = long.groupBy("a", "v").agg(
        *[F.sum(F.shiftright("_m", b).bitwiseAND(F.lit(1))).alias(cnt[b]) for b in range(p)])
    # Bucket edges: one row per column, so the broadcast is bounded by the schema.
    edges = distinct.groupBy("a").agg(
        F.percentile_approx("v", [k / buckets for k in range(1, buckets)], 10_000).alias("_edges"))
    bucketed = distinct.join(F.broadcast(edges), "a").withColumn(
        "_bk", F.size(F.filter("_edges", lambda e: e < F.col("v")))).drop("_edges")
    per_bucket = bucketed.groupBy("a", "_bk").agg(*[F.sum(c).alias(c) for c in cnt])
    before = Window.partitionBy("a").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("a")
    offsets = per_bucket.select(
        "a", "_bk",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_o{b}") for b, c in enumerate(cnt)],
        *[F.sum(c).over(whole).alias(f"_n{b}") for b, c in enumerate(cnt)],
    )
    inside = Window.partitionBy("a", "_bk").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    # At most p * buckets rows: bounded by the schema and the bucket count.
    ranked = bucketed.select(
        "a", "v", "_bk", *cnt, *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_i{b}") for b, c in enumerate(cnt)]
    ).join(F.broadcast(offsets), ["a", "_bk"])
    centred = F.array(*[
        F.when(F.col(cnt[b]) > 0,
               F.col(f"_o{b}") + F.col(f"_i{b}") + (F.col(cnt[b]) + 1) / 2.0 - (F.col(f"_n{b}") + 1) / 2.0)
        for b in range(p)
    ])
    ranks = ranked.select("a", "v", centred.alias("_r"))
    per_row = long.join(ranks, ["a", "v"]).groupBy("_k").agg(
        *[F.max(F.when(F.col("a") == i, F.col("_r"))).alias(f"_r{i}") for i in range(p)])
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    cells = per_row.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 F.col(f"_r{i}")[j].alias("x"), F.col(f"_r{j}")[i].alias("y"))
        for i, j in pairs
    ]))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    sums = cells.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("pair_rows"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"))
    rho = F.when((F.col("pair_rows") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                 F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    upper = sums.select("i", "j", rho.alias("rho"), "pair_rows")
    both = upper.unionByName(upper.where(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "rho", "pair_rows"))
    names = F.array(*[F.lit(c) for c in cols])
    grid = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(p) for j in range(p)])))
    return grid.join(both, ["i", "j"], "left").select(
        F.element_at(names, F.col("i") + 1).alias("col_a"), F.element_at(names, F.col("j") + 1).alias("col_b"),
        F.col("rho").cast("double").alias("rho"), F.coalesce(F.col("pair_rows"), F.lit(0)).cast("long").alias("pair_rows"),
    )
