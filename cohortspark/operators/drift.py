"""How far the distribution of each feature differs between two groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.quantiles import order_statistics

BINS = 10
MISSING = -1


def _long(df: DataFrame, is_new: Column, columns: list[str], kind: str) -> DataFrame:
    return df.select(is_new.alias("is_new"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns])))


def stability_index(df: DataFrame, is_new: Column, numbers: list[str], strings: list[str]) -> DataFrame:
    """``feature, psi``: the population stability index of the new rows against the old ones.

    Numbers fall into ten bins cut at the deciles of the old rows, each the least old value that enough of them don't
    exceed; strings have a bin for every value of either group.  NULL and NaN share a further bin.  A bin's share is
    smoothed by half a row, empty bins too.  NULL for a number without any old value.
    """
    values = _long(df, is_new, numbers, "double").withColumn("value", F.when(~F.isnan("value"), F.col("value")))

    def deciles(counts: DataFrame) -> DataFrame:
        cut = F.explode(F.sequence(F.lit(1), F.lit(BINS - 1)))
        return counts.select("feature", "n", cut.alias("i")).withColumn(
            "r", (F.floor((F.col("n") * F.col("i") + BINS - 1) / BINS) - 1).cast("long"))

    old = values.where(~F.col("is_new") & F.col("value").isNotNull())
    cuts = order_statistics(old, ["feature"], "value", deciles).groupBy("feature").agg(F.collect_list("x").alias("cuts"))
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))  # nine cuts for each feature
    binned = values.join(F.broadcast(cuts), "feature").withColumn("bin", F.when(F.col("value").isNull(), MISSING).otherwise(below))
    counted = binned.groupBy("feature", "bin").agg(F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old"))
    every = cuts.select("feature", F.explode(F.sequence(F.lit(MISSING), F.lit(BINS - 1))).alias("bin"))
    number_bins = every.join(counted, ["feature", "bin"], "left").fillna(0, ["new", "old"]).select("feature", "new", "old")

    levels = _long(df, is_new, strings, "string").groupBy("feature", "value").agg(
        F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old")).select("feature", "new", "old", F.col("value").isNull().alias("missing"))
    # Where no value is missing, the bin for missing values is there but empty.
    spare = df.sparkSession.createDataFrame([(c,) for c in strings], "feature string").join(
        levels.where("missing").select("feature"), "feature", "left_anti").select("feature", F.lit(0).alias("new"), F.lit(0).alias("old"))
    bins = number_bins.unionByName(levels.drop("missing")).unionByName(spare)

    sizes = bins.groupBy("feature").agg(F.count(F.lit(1)).alias("b"), F.sum("new").alias("n_new"), F.sum("old").alias("n_old"))
    share = {g: (F.col(g) + 0.5) / (F.col(f"n_{g}") + 0.5 * F.col("b")) for g in ("new", "old")}
    found = bins.join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        F.sum((share["new"] - share["old"]) * F.log(share["new"] / share["old"])).alias("psi"))
    names = df.sparkSession.createDataFrame([(c,) for c in [*strings, *numbers]], "feature string")
    return names.join(found, "feature", "left")
