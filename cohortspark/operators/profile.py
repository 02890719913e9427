"""Profiling operators: column profiles, frequency statistics, correlations, audits.

Every statistic is computed by one wide aggregation whose partial results are
combined map-side, then turned into long form with ``inline``; the number of
scans does not grow with the number of columns.  Per-value counts are taken
with a shuffle on (column, value), never by moving a whole column to one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import pearson_r
from cohortspark.models.linear import pairwise_moments, pearson_from_moments


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def _long(row_frame: DataFrame, structs: list[Column]) -> DataFrame:
    """Turns a one-row aggregate into one row per struct."""
    return row_frame.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, missing share, cardinality (NULL counted as a value), sample variance.

    Counts and variances come from one aggregation; distinct values from one
    shuffle of (column, value) pairs, instead of one distinct aggregate per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"_nn{i}"))
        aggs.append((F.var_samp(c.cast("double")) if is_numeric(f.dataType) else F.lit(None).cast("double"))
                    .alias(f"_v{i}"))
    one = df.agg(*aggs)
    structs = []
    for i, f in enumerate(df.schema.fields):
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col(f"_v{i}").alias("variance"),
        ))
    counts = _long(one, structs)
    levels = value_counts(df, df.columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("levels"))
    out = counts.join(levels, "column_name", "left")
    nulls = F.col("rows") - F.col("non_null")
    return out.select(
        "column_name", "data_type",
        F.try_divide(nulls.cast("double"), F.col("rows").cast("double")).alias("missing_share"),
        F.coalesce(F.col("levels"), F.lit(0)).cast("long").alias("cardinality"),
        "variance",
    )


def missing_share_ranking(profile: DataFrame) -> DataFrame:
    """Columns numbered from 1 by missing share, highest first, ties by name.

    The input has one row per column, so the global ordering is over a bounded table.
    """
    w = Window.orderBy(F.desc("missing_share"), F.asc("column_name"))
    return profile.select(F.row_number().over(w).alias("position"), "column_name", "missing_share")


def describe_with_quantiles(df: DataFrame, value: Column) -> DataFrame:
    """One row: n, mean, std (sample), min, exact interpolated q25, median, q75, max of non-null values.

    All NULL except ``n`` when there is no value.
    """
    from cohortspark.operators.quantiles import exact_quantiles

    rows = df.select(value.cast("double").alias("_d")).where(F.col("_d").isNotNull()).withColumn("_all", F.lit(0))
    moments = rows.groupBy("_all").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_d").alias("mean"), F.stddev_samp("_d").alias("std"),
        F.min("_d").alias("min"), F.max("_d").alias("max"),
    )
    quarts = exact_quantiles(rows, ["_all"], "_d", [0.25, 0.5, 0.75], ["q25", "median", "q75"]).drop("row_count")
    one = df.sparkSession.range(1).select(F.lit(0).alias("_all"))
    out = one.join(moments, "_all", "left").join(quarts, "_all", "left")
    return out.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "std", "min", "q25", "median", "q75", "max"
    )


def target_correlations(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Per column: pairwise-complete row count with the target and Pearson r (NULL if undefined)."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.regr_count(F.col(target).cast("double"), F.col(c).cast("double")).alias(f"_n{i}"),
                 pearson_r(target, c).alias(f"_r{i}")]
    one = df.agg(*aggs)
    return _long(one, [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("pairs"),
                                F.col(f"_r{i}").alias("r")) for i, c in enumerate(columns)])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, count) for every distinct value of every column, NULL included.

    Values are compared as their string form, which is exact for strings,
    integers and doubles alike; ``is_null`` keeps NULL apart from the text 'null'.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.col(c).isNull().alias("is_null")) for c in columns
    ])))
    return stacked.groupBy("column_name", "value", "is_null").agg(F.count(F.lit(1)).alias("count"))


def frequency_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct values (NULL included), most / second most frequent count, percent unique.

    The top two counts come from two aggregations over the value counts, so no
    column's distinct values are ever sorted in one task.
    """
    counts = value_counts(df, columns)
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    first = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"), F.max("count").alias("_c1"))
    withtop = counts.join(F.broadcast(first.select("column_name", "_c1")), "column_name")
    second = withtop.groupBy("column_name").agg(
        F.sum(F.when(F.col("count") == F.col("_c1"), 1).otherwise(0)).alias("_n_top"),
        F.max(F.when(F.col("count") < F.col("_c1"), F.col("count"))).alias("_below"),
    )
    out = first.join(second, "column_name").withColumn("_k", F.lit(0)).join(
        F.broadcast(rows.withColumn("_k", F.lit(0))), "_k")
    c2 = F.when(F.col("_n_top") >= 2, F.col("_c1")).otherwise(F.col("_below"))
    return out.select(
        "column_name", F.col("n_distinct").cast("long").alias("n_distinct"),
        F.try_divide(F.col("_c1").cast("double"), c2.cast("double")).alias("freq_ratio"),
        (F.lit(100.0) * F.col("n_distinct") / F.col("_rows")).alias("percent_unique"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r, mean_abs_r_a) over rows with no NULL among ``columns``; diagonal included.

    The pair sums come from one pass of per-partition matrix products; the
    p x p result is turned back into rows by Spark.
    """
    complete = df.dropna(subset=list(columns))
    pairs = _pearson_pairs(complete, columns, unit_diagonal=True)
    w = Window.partitionBy("col_a")
    return pairs.withColumn("mean_abs_r_a", F.avg(F.abs("r")).over(w))


def _pearson_pairs(df: DataFrame, columns: Sequence[str], unit_diagonal: bool) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair over pairwise-complete rows."""
    r = pearson_from_moments(pairwise_moments(df, columns))
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            v = float(r[i, j])
            v = None if math.isnan(v) else v
            if i == j and unit_diagonal and v is not None:
                v = 1.0
            rows.append((a, b, v))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, total rows, distinct rows (NULLs equal), repeated rows."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.sum("_c").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def approx_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: HyperLogLog++ distinct estimate of non-null values and the exact NULL count."""
    aggs = []
    for i, c in enumerate(df.columns):
        aggs += [F.approx_count_distinct(F.col(c), rsd).alias(f"_a{i}"),
                 F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}")]
    one = df.agg(*aggs)
    return _long(one, [F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").cast("long").alias("approx_distinct"),
                                F.col(f"_n{i}").cast("long").alias("null_count")) for i, c in enumerate(df.columns)])


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of every column, ties by value (NULL first), as (column_name, value, count, rank).

    After the count shuffle each value's count is complete in one partition, so
    every partition keeps only its own ``k`` best per column (a bounded heap,
    merged batch by batch in Arrow).  The final ranking then sorts at most
    ``k`` rows per column per partition, however many distinct values exist.
    """
    counts = value_counts(df, columns)
    schema = "column_name string, value string, is_null boolean, count long"

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = pdf.sort_values(["count", "is_null", "value"], ascending=[False, False, True],
                                  na_position="first", kind="mergesort")
        return ordered.groupby("column_name", sort=False).head(k)

    def local_best(batches):
        best = None
        for pdf in batches:
            if not pdf.empty:
                best = cut(pdf if best is None else pd.concat([best, pdf], ignore_index=True))
        if best is not None and not best.empty:
            yield best

    cands = counts.select("column_name", "value", "is_null", F.col("count").cast("long")).mapInPandas(local_best, schema)
    order = [F.desc("count"), F.asc_nulls_first("value")]
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("column_name", "value", "count", "rank")


def numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-null value of the numeric ``columns``, as double."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])))
    return stacked.where(F.col("value").isNotNull())


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """(column_name, bin, lower, upper, count): equal-width bins between each column's min and max."""
    long = numeric_long(df, columns)
    ranges = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / width) + 1, F.lit(bins)))
    # One row per column: bounded by the schema, so always safe to broadcast.
    binned = long.join(F.broadcast(ranges), "column_name").withColumn("bin", b.cast("int"))
    return binned.groupBy("column_name", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count")).select(
        "column_name", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / bins).alias("lower"),
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("upper"),
        "count",
    )


REPORT_SCHEMA = "section string, column_name string, other_column string, statistic string, value double, text string"


def _report_rows(df: DataFrame, section: str, column: Column, other: Column, stat: Column, value: Column,
                 text: Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), column.cast("string").alias("column_name"),
                     other.cast("string").alias("other_column"), stat.cast("string").alias("statistic"),
                     value.cast("double").alias("value"), text.cast("string").alias("text"))


def profile_report(df: DataFrame, top_k: int = 10, bins: int = 10, high_corr: float = 0.9,
                   key: str | None = None) -> DataFrame:
    """A data-quality report in long form: one row per (section, column, other column, statistic).

    Sections: ``overview`` (rows, columns, duplicate rows), ``moments`` (count,
    missing, distinct, mean, std, min, max, sum, zeros, skewness, kurtosis),
    ``quantiles`` (exact 5/25/50/75/95%), ``top_values``, ``histogram``,
    ``pearson`` and ``spearman`` (both pairwise-complete), ``co_missing`` and
    ``warnings``.  ``key``, a unique row identifier if the table has one, lets
    the rank correlations skip attaching a row id of their own.
    """
    from cohortspark.operators.quantiles import exact_quantiles
    from cohortspark.operators.spearman import spearman_matrix

    # A floating NaN says no more than a NULL; left in, it would turn moments and bin edges into NaN.
    df = df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t in ("double", "float") else F.col(c) for c, t in df.dtypes])
    nums = numeric_columns(df)
    cols = df.columns
    none = F.lit(None)
    # Overview and duplicates.
    dup = duplicate_rows(df, "table")
    overview = dup.select(F.inline(F.array(
        F.struct(F.lit("rows").alias("s"), F.col("total_rows").cast("double").alias("v")),
        F.struct(F.lit("columns").alias("s"), F.lit(float(len(cols))).alias("v")),
        F.struct(F.lit("duplicate_rows").alias("s"), F.col("repeated_rows").cast("double").alias("v")),
    )))
    parts = [_report_rows(overview, "overview", none, none, F.col("s"), F.col("v"), none)]
    # Moments: one wide aggregation.
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"n{i}")]
        if c in nums:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                     F.max(x).alias(f"max{i}"), F.sum(x).alias(f"sum{i}"),
                     F.count(F.when(x == 0, 1)).alias(f"zeros{i}"), F.skewness(x).alias(f"skew{i}"),
                     F.kurtosis(x).alias(f"kurt{i}")]
    one = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        stats = [("count", F.col(f"n{i}")), ("missing", F.col("_rows") - F.col(f"n{i}"))]
        if c in nums:
            stats += [(s, F.col(f"{s}{i}")) for s in ("mean", "std", "min", "max", "sum", "zeros")]
            stats += [("skewness", F.col(f"skew{i}")), ("kurtosis", F.col(f"kurt{i}"))]
        structs += [F.struct(F.lit(c).alias("c"), F.lit(s).alias("s"), v.cast("double").alias("v")) for s, v in stats]
    moments = one.select("_rows", F.inline(F.array(*structs)))
    distinct = value_counts(df, cols).where(~F.col("is_null")).groupBy(F.col("column_name").alias("c")).agg(
        F.count(F.lit(1)).cast("double").alias("v")).withColumn("s", F.lit("distinct"))
    rows_only = one.select("_rows").withColumn("_j", F.lit(0))
    distinct = distinct.withColumn("_j", F.lit(0)).join(F.broadcast(rows_only), "_j").select("_rows", "c", "s", "v")
    moments = moments.unionByName(distinct)
    parts.append(_report_rows(moments, "moments", F.col("c"), none, F.col("s"), F.col("v"), none))
    # Exact quantiles of every numeric column in one grouped call.
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    names = ["p05", "p25", "p50", "p75", "p95"]
    if nums:
        q = exact_quantiles(numeric_long(df, nums), ["column_name"], "value", probs, names)
        ql = q.select("column_name", F.inline(F.array(*[F.struct(F.lit(n).alias("s"), F.col(n).alias("v"))
                                                       for n in names])))
        parts.append(_report_rows(ql, "quantiles", F.col("column_name"), none, F.col("s"), F.col("v"), none))
        h = histograms(df, nums, bins)
        parts.append(_report_rows(h, "histogram", F.col("column_name"), none, F.concat(F.lit("bin_"), F.col("bin")),
                                  F.col("count"), F.format_string("[%s, %s]", F.col("lower"), F.col("upper"))))
        pr = _pearson_pairs(df, nums, unit_diagonal=False)
        parts.append(_report_rows(pr, "pearson", F.col("col_a"), F.col("col_b"), F.lit("r"), F.col("r"), none))
        sp = spearman_matrix(df, nums, key=key)
        parts.append(_report_rows(sp, "spearman", F.col("col_a"), F.col("col_b"), F.lit("rho"), F.col("rho"), none))
        warn_corr = pr.where((F.col("col_a") < F.col("col_b")) & (F.abs("r") > high_corr))
        parts.append(_report_rows(warn_corr, "warnings", F.col("col_a"), F.col("col_b"), F.lit("high_correlation"),
                                  F.col("r"), F.lit("absolute Pearson r above threshold")))
    tv = top_values(df, cols, top_k)
    parts.append(_report_rows(tv, "top_values", F.col("column_name"), none, F.concat(F.lit("top_"), F.col("rank")),
                              F.col("count"), F.col("value")))
    # Co-missing counts: rows grouped by their pattern of NULL columns, then each pattern's pairs.
    parts.append(_report_rows(co_missing(df), "co_missing", F.col("col_a"), F.col("col_b"), F.lit("both_missing"),
                              F.col("rows"), none))
    # Warnings derived from the moments.
    m = moments.groupBy("c", "_rows").pivot("s").agg(F.first("v"))
    rules = [
        ("high_missing", F.col("missing") / F.col("_rows") > 0.5, F.col("missing") / F.col("_rows"),
         "more than half of the values are missing"),
        ("constant", F.col("distinct") <= 1, F.col("distinct"), "at most one distinct value"),
        ("unique", (F.col("distinct") == F.col("_rows")) & (F.col("_rows") > 1), F.col("distinct"),
         "every value is distinct"),
    ]
    if nums:
        rules += [
            ("many_zeros", F.col("zeros") / F.col("_rows") > 0.5, F.col("zeros") / F.col("_rows"),
             "more than half of the values are zero"),
            ("skewed", F.abs(F.col("skewness")) > 20, F.col("skewness"), "absolute skewness above 20"),
        ]
    for name, cond, value, text in rules:
        parts.append(_report_rows(m.where(F.coalesce(cond, F.lit(False))), "warnings", F.col("c"), none,
                                  F.lit(name), value, F.lit(text)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def co_missing(df: DataFrame) -> DataFrame:
    """(col_a, col_b, rows): rows where both columns are NULL, for every pair a < b with any.

    Rows are first counted per pattern of NULL columns; only the patterns,
    not the rows, are expanded into pairs.
    """
    cols = df.columns
    pattern = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    patterns = df.select(pattern.alias("nulls")).groupBy("nulls").agg(F.count(F.lit(1)).alias("n"))
    a = patterns.select("nulls", "n", F.posexplode("nulls").alias("ia", "col_a"))
    pairs = a.select("n", "col_a", "ia", F.posexplode("nulls").alias("ib", "col_b")).where(F.col("ia") < F.col("ib"))
    return pairs.groupBy("col_a", "col_b").agg(F.sum("n").cast("double").alias("rows"))
