"""Scalar column expressions.

Each helper returns a ``Column`` built from built-in functions, so it stays
inside whole-stage code generation and can be pushed or folded by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_days(ts: str | Column, days: int) -> Column:
    """``ts`` moved by a whole number of days, time of day kept (negative moves back)."""
    return _col(ts) + F.make_dt_interval(F.lit(days))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, as an int; no time zone is applied."""
    s, e = _col(start), _col(end)
    toward_zero = F.timestamp_diff("DAY", s, e)
    return F.when(s + F.make_dt_interval(toward_zero) > e, toward_zero - 1).otherwise(toward_zero).cast("int")


def month_start(ts: str | Column) -> Column:
    """First instant of the month of a zone-less timestamp, as a zone-less timestamp."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def quarter_start(ts: str | Column) -> Column:
    """First instant of the calendar quarter of a zone-less timestamp."""
    c = _col(ts)
    first_month = (F.quarter(c) - 1) * 3 + 1
    return F.make_timestamp_ntz(F.year(c), first_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def null_safe_difference(a: str | Column, b: str | Column) -> Column:
    """``a - b`` with a missing ``b`` read as 0; a missing ``a`` stays missing."""
    return _col(a) - F.coalesce(_col(b), F.lit(0))


def string_prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` characters, compared later exactly (no trimming or case folding)."""
    return F.substring(_col(c), 1, n)


def contains_any(c: str | Column, terms: Iterable[str]) -> Column:
    """True when the text holds any term literally and case-sensitively; a NULL text gives false."""
    col = _col(c)
    hits = [col.contains(F.lit(t)) for t in terms]
    if not hits:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, hits), F.lit(False))


def present_without_match(c: str | Column, matched: Column) -> Column:
    """True when the text is present but ``matched`` is false."""
    return _col(c).isNotNull() & ~matched


def replace_values(c: str | Column, mapping: Mapping[str, str | None]) -> Column:
    """Replace whole values by the mapping (``None`` gives NULL); other values pass through."""
    col = _col(c)
    out = None
    for old, new in mapping.items():
        value = F.lit(new).cast("string") if new is not None else F.lit(None).cast("string")
        out = F.when(col == F.lit(old), value) if out is None else out.when(col == F.lit(old), value)
    return col if out is None else out.otherwise(col)


def ordinal_encode(c: str | Column, levels: Iterable[str]) -> Column:
    """Position of the value in ``levels`` (0-based int); unlisted values and NULL give NULL."""
    col = _col(c)
    out = None
    for i, level in enumerate(levels):
        out = F.when(col == F.lit(level), F.lit(i)) if out is None else out.when(col == F.lit(level), F.lit(i))
    return (out if out is not None else F.lit(None)).cast("int")


def pearson_r(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both are present.

    NULL when fewer than two such rows exist or either side is constant, instead
    of the division error a plain ``corr`` raises under ANSI mode.
    """
    yc, xc = _col(y).cast("double"), _col(x).cast("double")
    sxy = F.regr_sxy(yc, xc)
    denom = F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    r = F.try_divide(sxy, denom)
    return F.when(F.regr_count(yc, xc) >= 2, r)
