"""Column selection by name, type and role, target selection and ordered previews.

All of these act on the schema only (plus one filter for the target), so
Catalyst prunes the dropped columns all the way into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_names(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Every column name lower-cased, then the ``renames`` (keys in lower case) applied."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    if len(set(lowered.columns)) != len(lowered.columns):
        raise ValueError(f"column names collide once lower-cased: {df.columns}")
    return lowered.withColumnsRenamed(dict(renames)) if renames else lowered


def _is_kind(dtype: T.DataType, kind: str) -> bool:
    if kind == "numeric":
        return isinstance(dtype, T.NumericType)
    if kind == "categorical":
        return isinstance(dtype, (T.StringType, T.BooleanType))
    raise ValueError(f"unknown column kind {kind!r}; use 'numeric' or 'categorical'")


def columns_of_kind(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric, or categorical (string and boolean), columns in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if _is_kind(f.dataType, kind) and f.name not in skip]


def select_by_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> DataFrame:
    """The numeric or categorical columns of ``df``, less ``exclude``."""
    return df.select(*columns_of_kind(df, kind, exclude))


def drop_matching(df: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """``df`` without the columns whose name contains any of ``substrings``."""
    return df.drop(*[c for c in df.columns if any(s in c for s in substrings)])


def select_target(df: DataFrame, targets: Sequence[str], target: str) -> DataFrame:
    """Rows with a known ``target``, without the other candidate targets.

    ``target`` must be both a column and one of ``targets``; a rival target
    left in the table would leak the answer into the features.
    """
    if target not in df.columns:
        raise ValueError(f"target {target!r} is not a column")
    if target not in targets:
        raise ValueError(f"target {target!r} is not one of {list(targets)}")
    return df.drop(*[t for t in targets if t != target]).where(F.col(target).isNotNull())


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: the same rows on every run, computed as a top-k."""
    return df.orderBy(*order_by).limit(n)
