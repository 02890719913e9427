"""Least squares, ridge and log-target regression from distributed sufficient statistics.

One pass over the rows builds, per group (for example fold and role), the
cross-product matrix of ``[1, x_1 .. x_d, y_1 .. y_m]``.  Each partition
multiplies its Arrow batch in NumPy, and Spark sums the partial matrices with
a shuffle keyed by (group, cell), so the driver only ever receives
``groups * (1 + d + m)^2`` numbers, however many rows there are.  Every
least-squares or ridge candidate on any subset of the columns is then a small
solve, and its squared error on any group is a quadratic form, so a whole
grid of linear candidates costs one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A variance below this share of the sum of squares is taken for rounding.
CONSTANT = 1e-12


def cross_products(df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]) -> dict[tuple, np.ndarray]:
    """Per group: the (1 + k) x (1 + k) matrix of sums of products of ``[1, columns...]``.

    Rows with a NULL in any column are skipped.
    """
    group_cols = list(group_cols)
    columns = list(columns)
    k = 1 + len(columns)
    rows = df.select(*[F.col(g) for g in group_cols], *[F.col(c).cast("double").alias(f"_x{i}")
                                                         for i, c in enumerate(columns)]).dropna()
    names = [f"_x{i}" for i in range(len(columns))]

    def partial(batches):
        sums: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group_cols].itertuples(index=False, name=None) if group_cols else None
            x = np.column_stack([np.ones(len(pdf)), pdf[names].to_numpy(dtype=float)]) if names else np.ones((len(pdf), 1))
            if group_cols:
                codes, uniques = pd.factorize(pd.Series(list(keys)))
                for code, key in enumerate(uniques):
                    sel = x[codes == code]
                    sums[key] = sums.get(key, 0) + sel.T @ sel
            else:
                sums[()] = sums.get((), 0) + x.T @ x
        for key, mat in sums.items():
            flat = np.asarray(mat).ravel()
            out = {g: [v] * len(flat) for g, v in zip(group_cols, key)}
            out["cell"] = np.arange(len(flat), dtype=np.int64)
            out["value"] = flat
            yield pd.DataFrame(out)

    schema = ", ".join([f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group_cols]
                       + ["cell long", "value double"])
    summed = rows.mapInPandas(partial, schema).groupBy(*group_cols, "cell").agg(F.sum("value").alias("value"))
    result: dict[tuple, np.ndarray] = {}
    for r in summed.collect():
        key = tuple(r[g] for g in group_cols)
        result.setdefault(key, np.zeros(k * k))[r["cell"]] = r["value"]
    return {key: flat.reshape(k, k) for key, flat in result.items()}


@dataclass
class LinearFit:
    """Intercept and coefficients of a fitted linear model over named features."""

    features: list[str]
    intercept: float
    coef: list[float]

    def predict_column(self) -> F.Column:
        expr = F.lit(self.intercept)
        for name, w in zip(self.features, self.coef):
            expr = expr + F.col(name) * F.lit(float(w))
        return expr


def solve(g: np.ndarray, feature_idx: Sequence[int], label_idx: int, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and weights minimising ``SSE + alpha * |w|^2`` from a cross-product matrix.

    Indices refer to the columns after the leading constant (0-based).  The
    intercept is not penalised.  Collinear designs get the minimum-norm
    solution, whose predictions are the unique least-squares fit.
    """
    n = g[0, 0]
    f = [1 + i for i in feature_idx]
    y = 1 + label_idx
    mx = g[0, f] / n
    my = g[0, y] / n
    sxx = g[np.ix_(f, f)] - n * np.outer(mx, mx)
    sxy = g[f, y] - n * mx * my
    # Solve in units of each column's spread, so that columns of very different scale
    # (money next to 0/1 indicators) do not fall under the rank cut-off.
    spread = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    spread[spread == 0] = 1.0
    scaled = sxx / np.outer(spread, spread)
    rhs = sxy / spread
    if alpha:
        v = np.linalg.solve(scaled + alpha * np.diag(1.0 / spread ** 2), rhs)
    else:
        v = np.linalg.lstsq(scaled, rhs, rcond=None)[0]
    w = v / spread
    return float(my - mx @ w), w


def squared_error(g: np.ndarray, feature_idx: Sequence[int], label_idx: int, b: float, w: np.ndarray) -> tuple[float, float]:
    """(SSE of ``b + x.w`` against the label, total sum of squares about the label's mean) on a group."""
    n = g[0, 0]
    f = [1 + i for i in feature_idx]
    y = 1 + label_idx
    beta = np.concatenate([[b], w])
    idx = [0] + f
    sse = g[y, y] - 2 * beta @ g[idx, y] + beta @ g[np.ix_(idx, idx)] @ beta
    sst = g[y, y] - g[0, y] ** 2 / n if n else 0.0
    return float(max(sse, 0.0)), float(sst)


def r2(sse: float, sst: float) -> float | None:
    """``1 - SSE / SST``; None when the labels are constant."""
    return None if sst <= 0 else 1.0 - sse / sst


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, np.ndarray]:
    """Sums for Pearson r of every column pair over the rows where both are present.

    Returns p x p matrices ``n`` (pair counts), ``sx`` (sum of column a over the
    pair's rows), ``sxx`` (sum of a squared over them) and ``sxy`` (sum of a * b).
    Each partition forms them with matrix products of the value and presence
    matrices; Spark adds the partial matrices, so the driver receives 4 p^2 numbers.
    """
    columns = list(columns)
    p = len(columns)
    names = [f"_x{i}" for i in range(p)]
    values = [F.col(c).cast("double") for c in columns]
    # Sums of large values with a small spread would cancel, so each column is counted from its least value.
    least = df.agg(*[F.min(F.when(~F.isnan(v), v)).alias(n) for v, n in zip(values, names)]).first() or [0.0] * p
    rows = df.select(*[(v - F.lit(m or 0.0)).alias(n) for v, m, n in zip(values, least, names)])

    def partial(batches):
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            present = ~np.isnan(x)
            m = present.astype(float)
            x0 = np.where(present, x, 0.0)
            part = np.stack([m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0])
            acc = part if acc is None else acc + part
        if acc is not None:
            flat = acc.ravel()
            yield pd.DataFrame({"cell": np.arange(len(flat), dtype=np.int64), "value": flat})

    summed = rows.mapInPandas(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    flat = np.zeros(4 * p * p)
    for r in summed.collect():
        flat[r["cell"]] = r["value"]
    n, sx, sxx, sxy = flat.reshape(4, p, p)
    return {"n": n, "sx": sx, "sxx": sxx, "sxy": sxy}


def pearson_from_moments(m: dict[str, np.ndarray]) -> np.ndarray:
    """Pearson r per pair from :func:`pairwise_moments`; NaN where undefined (fewer than 2 rows, constant)."""
    n, sx, sxx, sxy = m["n"], m["sx"], m["sxx"], m["sxy"]
    sy, syy = sx.T, sxx.T
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sx * sy / n
        va = sxx - sx * sx / n
        vb = syy - sy * sy / n
        r = cov / np.sqrt(va * vb)
    # What rounding leaves of a constant's variance is tiny beside its sum of squares.
    r[(n < 2) | ~(va > CONSTANT * sxx) | ~(vb > CONSTANT * syy)] = np.nan
    return r
