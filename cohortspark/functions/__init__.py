"""Column expressions used across the operators; all JVM-side, none is a Python UDF."""

from cohortspark.functions.columns import (
    contains_any,
    month_start,
    null_safe_difference,
    ordinal_encode,
    pearson_r,
    present_without_match,
    quarter_start,
    replace_values,
    shift_days,
    string_prefix,
    whole_days_between,
)

__all__ = [
    "contains_any",
    "month_start",
    "null_safe_difference",
    "ordinal_encode",
    "pearson_r",
    "present_without_match",
    "quarter_start",
    "replace_values",
    "shift_days",
    "string_prefix",
    "whole_days_between",
]
