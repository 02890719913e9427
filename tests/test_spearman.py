import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortspark.operators.spearman import spearman_matrix

COLUMNS = ["a", "b", "c", "d", "e"]


def _frame(n=500, seed=7):
    """Made-up rows: heavy ties, NULLs, NaNs, a constant column and an all-missing one."""
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 7, n).astype(float)
    b = np.round(a * 2 + rng.normal(0, 3, n))
    c = np.where(rng.random(n) < 0.3, np.nan, rng.integers(0, 3, n).astype(float))
    pdf = pd.DataFrame({"k": np.arange(n), "a": a, "b": b, "c": c, "d": 5.0, "e": np.nan})
    pdf.loc[rng.random(n) < 0.2, "a"] = np.nan
    return pdf


@pytest.mark.parametrize("key,buckets", [("k", 256), ("k", 3), (None, 5)])
def test_matches_pandas_pairwise_spearman(spark, key, buckets):
    pdf = _frame()
    sdf = spark.createDataFrame(pdf)
    # Half the missing values of b are real NULLs rather than NaN.
    sdf = sdf.withColumn("b", F.when(F.col("k") % 11 == 0, F.lit(None)).otherwise(F.col("b")))
    pdf.loc[pdf.k % 11 == 0, "b"] = np.nan
    got = {(r.col_a, r.col_b): r for r in spearman_matrix(sdf, COLUMNS, key=key, buckets=buckets).collect()}
    want = pdf[COLUMNS].corr(method="spearman")
    present = pdf[COLUMNS].notna().astype(int)
    pair_rows = present.T @ present
    assert len(got) == len(COLUMNS) ** 2
    for x in COLUMNS:
        for y in COLUMNS:
            g, w = got[(x, y)], want.loc[x, y]
            assert g.pair_rows == pair_rows.loc[x, y]
            if math.isnan(w):
                assert g.rho is None, (x, y, g.rho)
            else:
                assert g.rho == pytest.approx(w, abs=1e-12), (x, y)


def test_hot_value_in_a_third_of_rows(spark):
    """A value repeated in a third of the rows ranks the same as in a single-machine computation."""
    rng = np.random.default_rng(11)
    n = 900
    x = rng.normal(size=n)
    x[: n // 3] = 0.0
    y = x + rng.normal(scale=0.5, size=n)
    pdf = pd.DataFrame({"k": np.arange(n), "x": x, "y": y})
    got = {(r.col_a, r.col_b): r.rho for r in spearman_matrix(spark.createDataFrame(pdf), ["x", "y"], "k", 8).collect()}
    assert got[("x", "y")] == pytest.approx(pdf.corr(method="spearman").loc["x", "y"], abs=1e-12)
    assert got[("x", "x")] == pytest.approx(1.0)
