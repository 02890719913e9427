"""The revenue model's preprocessing, fitted once on training rows and applied to any rows.

Routing of the modelling table's columns:

* ``prior_value``: median impute, then identity or square root (not scaled);
* the eleven numeric features: median impute, robust scale (optional), then
  the inputs plus every pairwise product (degree 2) or the inputs alone;
* the eight categorical features: constant impute, one indicator per level,
  minus near-zero-variance and highly correlated indicators;
* ``is_exporter`` and ``is_importer`` pass through.

The indicator pruning is decided on level counts before anything is expanded:
a 0/1 column survives the near-zero-variance rule only when its rarer value
covers at least 5% of the rows (or there are at most 20 rows), so at most 20
levels per column ever reach the driver, whatever the number of raw levels.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.features import transforms as X
from cohortspark.features.columns import (
    CATEGORICAL_FEATURES,
    FUNCTION_FEATURE,
    IMPUTED_FEATURES,
    NUMERIC_FEATURES,
    PREENCODED_FEATURES,
    ROW_ID,
)


@dataclass
class Preprocessor:
    """Fitted preprocessing state; everything here is plain JSON."""

    medians: dict[str, float | None]
    scale: dict[str, list[float]] | None
    func: str = "identity"
    degree: int = 2
    indicators: list[list[str]] = field(default_factory=list)
    dropped_correlated: list[list[str]] = field(default_factory=list)

    def numeric_kept(self) -> list[str]:
        return [c for c in NUMERIC_FEATURES if self.medians.get(c) is not None]

    def has_function_feature(self) -> bool:
        return self.medians.get(FUNCTION_FEATURE) is not None

    def feature_names(self) -> list[str]:
        """Output features in order; names are unique by construction and checked."""
        names = ([FUNCTION_FEATURE] if self.has_function_feature() else [])
        names += X.interaction_names(self.numeric_kept(), self.degree)
        names += [f"{c}_{lv}" for c, lv in self.indicators]
        names += list(PREENCODED_FEATURES)
        if len(set(names)) != len(names):
            raise ValueError("feature names are not unique")
        return names

    def with_options(self, func: str | None = None, degree: int | None = None) -> "Preprocessor":
        """The same fitted state with another function transform or interaction degree.

        Neither option changes a median, quartile or kept level, so a search can
        fit once per fold and vary these freely.
        """
        return Preprocessor(self.medians, self.scale, func or self.func, degree or self.degree,
                            self.indicators, self.dropped_correlated)

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns (default: row id and targets present) plus every feature, as double."""
        keep = keep if keep is not None else [c for c in [ROW_ID, "revenue", "net_revenue", "cost"] if c in df.columns]
        numeric = self.numeric_kept()
        staged = df.select(
            *keep,
            *X.apply_medians({c: m for c, m in self.medians.items()}),
            *X.constant_impute(CATEGORICAL_FEATURES),
            *[F.col(c).cast("double").alias(c) for c in PREENCODED_FEATURES],
        )
        scaled = X.apply_robust_scale({c: tuple(self.scale[c]) for c in numeric}) if self.scale else [
            F.col(c) for c in numeric]
        staged = staged.select(
            *keep,
            *([X.function_transform(FUNCTION_FEATURE, self.func).alias(FUNCTION_FEATURE)]
              if self.has_function_feature() else []),
            *scaled, *CATEGORICAL_FEATURES, *PREENCODED_FEATURES,
        )
        indicators = [(F.col(c) == F.lit(lv)).cast("double").alias(f"{c}_{lv}") for c, lv in self.indicators]
        return staged.select(
            *keep,
            *([F.col(FUNCTION_FEATURE)] if self.has_function_feature() else []),
            *X.interaction_columns(numeric, self.degree),
            *indicators,
            *PREENCODED_FEATURES,
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Preprocessor":
        return Preprocessor(**json.loads(text))


def kept_indicators(df: DataFrame) -> tuple[list[list[str]], list[list[str]]]:
    """Indicator levels that survive both pruning rules, and (dropped, partner) pairs of the correlation rule."""
    cat = df.select(F.col(ROW_ID).alias("_row"), *X.constant_impute(CATEGORICAL_FEATURES))
    stats = X.indicator_stats(X.level_counts(cat, CATEGORICAL_FEATURES))
    kept = stats.where(~X.near_zero_variance(stats))
    kept_rows = kept.select("column_name", "level", "feature", "count", "n").collect()
    if not kept_rows:
        return [], []
    n = kept_rows[0].n
    both = {(r.feature_a, r.feature_b): r.both for r in X.cooccurrence(cat, kept, CATEGORICAL_FEATURES).collect()}
    ordered = sorted(((r.feature, r["count"]) for r in kept_rows), key=lambda t: t[0])
    drops = X.correlation_drops(ordered, n, both)
    dropped = {f for f, _ in drops}
    by_column: dict[str, list[str]] = {}
    for r in kept_rows:
        if r.feature not in dropped:
            by_column.setdefault(r.column_name, []).append(r.level)
    indicators = [[c, lv] for c in CATEGORICAL_FEATURES for lv in sorted(by_column.get(c, []))]
    return indicators, [list(d) for d in drops]


def fit_preprocessor(df: DataFrame, func: str = "identity", degree: int = 2, scaled: bool = True) -> Preprocessor:
    """Fit every statistic of the preprocessing on the rows of ``df``."""
    medians = X.fit_medians(df, IMPUTED_FEATURES)
    imputed = df.select(ROW_ID, *X.apply_medians(medians))
    numeric = [c for c in NUMERIC_FEATURES if medians.get(c) is not None]
    scale = {c: list(v) for c, v in X.fit_robust_scale(imputed, numeric).items()} if scaled and numeric else None
    indicators, drops = kept_indicators(df)
    return Preprocessor(medians, scale, func, degree, indicators, drops)
