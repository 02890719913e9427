import pytest
from pyspark.sql import functions as F

from cohortspark.operators.profile import top_values, value_counts


def _expected(counts, k):
    by_col = {}
    for r in counts:
        by_col.setdefault(r.column_name, []).append(r)
    out = {}
    for c, rows in by_col.items():
        # Count descending, then NULL first, then value ascending.
        rows.sort(key=lambda r: (-r["count"], r.value is not None, r.value or ""))
        out[c] = [(r.value, r["count"]) for r in rows[:k]]
    return out


@pytest.mark.parametrize("k,parts", [(10, 7), (3, 1), (1, 13)])
def test_top_values_equal_a_full_sort(spark, k, parts):
    # Made-up rows: many tied counts spread over partitions, NULLs in every column.
    df = spark.range(3000).select(
        F.when(F.col("id") % 17 == 0, None).otherwise(F.col("id") % 23).alias("small_int"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.concat(F.lit("v"), (F.col("id") * 7) % 40)).alias("text"),
        F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 11) / 4.0).alias("ratio"),
        F.col("id").alias("unique_id"),
    ).repartition(parts)
    cols = df.columns
    got = {}
    for r in top_values(df, cols, k).collect():
        got.setdefault(r.column_name, []).append((r["rank"], r.value, r["count"]))
    want = _expected(value_counts(df, cols).collect(), k)
    assert set(got) == set(cols)
    for c in cols:
        ranks = sorted(got[c])
        assert [x[0] for x in ranks] == list(range(1, len(want[c]) + 1))
        assert [(v, n) for _, v, n in ranks] == want[c], c
