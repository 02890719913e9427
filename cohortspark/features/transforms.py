"""Imputation, scaling, interactions, one-hot vocabularies and indicator pruning.

Each ``fit_*`` runs one distributed aggregation and returns a small Python
structure; each ``apply_*`` turns that structure into column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.profile import numeric_long, value_counts
from cohortspark.operators.quantiles import exact_quantiles

MISSING_LEVEL = "missing"
FREQ_CUT = 95 / 5
UNIQUE_CUT = 10
CORRELATION_CUT = 0.9


# Median imputation -----------------------------------------------------------------------------

def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column over the fitting rows; None when all are NULL."""
    q = exact_quantiles(numeric_long(df, columns), ["column_name"], "value", [0.5], ["median"])
    found = {r.column_name: r.median for r in q.collect()}
    return {c: found.get(c) for c in columns}


def apply_medians(medians: dict[str, float | None]) -> list[Column]:
    """Each column as double with NULL replaced by its median; all-NULL columns are left out."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c) for c, m in medians.items() if m is not None]


# Function transform ----------------------------------------------------------------------------

def function_transform(c: str | Column, func: str) -> Column:
    """``identity`` or ``sqrt``; the square root of a negative value is NULL, never NaN."""
    col = F.col(c) if isinstance(c, str) else c
    if func == "identity":
        return col
    if func == "sqrt":
        return F.when(col >= 0, F.sqrt(col))
    raise ValueError(f"unknown function transform {func!r}")


# Robust scaling --------------------------------------------------------------------------------

def fit_robust_scale(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Per column: (median, interquartile range) of the (already imputed) values, exact."""
    q = exact_quantiles(numeric_long(df, columns), ["column_name"], "value", [0.25, 0.5, 0.75],
                        ["q25", "median", "q75"])
    found = {r.column_name: (r.median, r.q75 - r.q25) for r in q.collect()}
    return {c: found[c] for c in columns if c in found}


def apply_robust_scale(params: dict[str, tuple[float, float]]) -> list[Column]:
    """``(x - median) / IQR``, or ``x - median`` when the IQR is 0."""
    out = []
    for c, (m, iqr) in params.items():
        centred = F.col(c) - F.lit(m)
        out.append((centred / F.lit(iqr) if iqr != 0 else centred).alias(c))
    return out


# Interactions ----------------------------------------------------------------------------------

def interaction_names(columns: Sequence[str], degree: int = 2) -> list[str]:
    """The inputs, then 'a b' for every unordered pair in input order when degree is 2."""
    names = list(columns)
    if degree >= 2:
        names += [f"{a} {b}" for i, a in enumerate(columns) for b in columns[i + 1:]]
    return names


def interaction_columns(columns: Sequence[str], degree: int = 2) -> list[Column]:
    """Columns for :func:`interaction_names`: no squares and no constant term."""
    cols = [F.col(c).alias(c) for c in columns]
    if degree >= 2:
        cols += [(F.col(a) * F.col(b)).alias(f"{a} {b}") for i, a in enumerate(columns) for b in columns[i + 1:]]
    return cols


# Categorical handling --------------------------------------------------------------------------

def constant_impute(columns: Sequence[str], fill: str = MISSING_LEVEL) -> list[Column]:
    """Each column as a string ('true'/'false' for booleans) with NULL given the level ``fill``."""
    return [F.coalesce(F.col(c).cast("string"), F.lit(fill)).alias(c) for c in columns]


def level_counts(imputed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, count, n): rows per level of every imputed categorical column."""
    counts = value_counts(imputed, columns).select("column_name", F.col("value").alias("level"), "count")
    n = imputed.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(0))
    return counts.withColumn("_k", F.lit(0)).join(F.broadcast(n), "_k").drop("_k")


def indicator_stats(levels: DataFrame) -> DataFrame:
    """Per indicator feature 'column_level': n_distinct, freq_ratio and percent_unique of its 0/1 values."""
    c, n = F.col("count"), F.col("n")
    two = (c < n) & (c > 0)
    return levels.select(
        "column_name", "level", F.concat_ws("_", "column_name", "level").alias("feature"), "count", "n",
        F.when(two, 2).otherwise(1).cast("long").alias("n_distinct"),
        F.when(two, F.greatest(c, n - c) / F.least(c, n - c)).alias("freq_ratio"),
        (F.lit(100.0) * F.when(two, 2).otherwise(1) / n).alias("percent_unique"),
    )


def near_zero_variance(stats: DataFrame, freq_cut: float = FREQ_CUT, unique_cut: float = UNIQUE_CUT) -> Column:
    """True for a feature that is constant, or whose frequency ratio and uniqueness are both extreme."""
    return (F.col("n_distinct") == 1) | (
        (F.col("freq_ratio") > freq_cut) & (F.col("percent_unique") < unique_cut))


def cooccurrence(imputed: DataFrame, kept: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, both) for kept features a < b that share at least one row.

    Each row holds one level per column, so it contributes at most
    ``len(columns)`` choose 2 pairs, however large the table.
    """
    k = F.broadcast(kept.select("column_name", "level", "feature"))
    long = imputed.select("_row", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])))
    present = long.join(k, ["column_name", "level"]).groupBy("_row").agg(
        F.array_sort(F.collect_list("feature")).alias("fs"))
    pairs = present.select(F.explode(F.expr(
        "flatten(transform(sequence(0, size(fs) - 1), i -> "
        "transform(slice(fs, i + 2, size(fs)), b -> named_struct('a', fs[i], 'b', b))))")).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("feature_a"), F.col("p.b").alias("feature_b")).agg(
        F.count(F.lit(1)).alias("both"))


def correlation_drops(features: list[tuple[str, int]], n: int, both: dict[tuple[str, str], int],
                      cut: float = CORRELATION_CUT) -> list[tuple[str, str]]:
    """(dropped feature, partner) from one ordered pass over indicator pairs.

    ``features`` are (name, count of ones) in the order of the pass.  Pearson r
    of two 0/1 columns follows from their counts and co-occurrence, so no
    indicator is ever expanded; the pass itself is :func:`correlated_drop_pass`.
    """
    names = [f for f, _ in features]
    ones = dict(features)

    def r(a: str, b: str) -> float | None:
        if a == b:
            return 1.0
        na, nb = ones[a], ones[b]
        nab = both.get((a, b), both.get((b, a), 0))
        den = na * (n - na) * nb * (n - nb)
        if den == 0:
            return None
        return (n * nab - na * nb) / math.sqrt(den)

    return correlated_drop_pass(names, [[r(a, b) for b in names] for a in names], cut)


def correlated_drop_pass(names: list[str], rs: list[list[float | None]],
                         cut: float = CORRELATION_CUT) -> list[tuple[str, str]]:
    """(dropped feature, partner) from one pass over the pairs of ``names`` in order.

    ``rs`` is the Pearson matrix (None where undefined, 1 on the diagonal).
    Each feature's mean |r| includes the diagonal and is rounded to 12
    decimals.  When |r| of a pair exceeds ``cut`` and neither member is
    dropped yet, the one with the larger mean |r| goes, the earlier one on a tie.
    """
    m = len(names)
    mean_abs = [round(sum(abs(x) for x in row if x is not None) / m, 12) for row in rs]
    dropped: dict[str, str] = {}
    for i in range(m):
        for j in range(i + 1, m):
            x = rs[i][j]
            if x is None or abs(x) <= cut or names[i] in dropped or names[j] in dropped:
                continue
            if mean_abs[j] > mean_abs[i]:
                dropped[names[j]] = names[i]
            else:
                dropped[names[i]] = names[j]
    return [(f, p) for f, p in dropped.items()]
