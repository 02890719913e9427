"""Column-pruning rules as ``pyspark.ml`` stages, for use in any ``Pipeline``.

Each estimator learns which of its input columns to drop and returns a
:class:`ColumnDropModel` holding that list, so a fitted pipeline can be saved
and loaded like any other MLlib model.  The statistics are distributed
aggregations (value counts per column, one pass of pairwise moments); only one
row per column, or ``p * p`` numbers, reach the driver.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.features.transforms import CORRELATION_CUT, FREQ_CUT, UNIQUE_CUT, correlated_drop_pass
from cohortspark.models.linear import pairwise_moments, pearson_from_moments
from cohortspark.operators.profile import frequency_stats


class ColumnDropModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Drops the columns a pruning rule chose when it was fitted."""

    droppedCols = Param(Params._dummy(), "droppedCols", "columns removed by the fitted rule",
                        typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, droppedCols: list[str] | None = None):
        super().__init__()
        self._setDefault(droppedCols=[])
        self._set(**self._input_kwargs)

    def getDroppedCols(self) -> list[str]:
        return self.getOrDefault(self.droppedCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getDroppedCols())


class ZeroVarianceFilter(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Drops input columns holding one distinct value (NULL counts as a value).

    With ``nearZero``, also drops a column whose most / second most frequent
    count exceeds ``freqCut`` while its distinct values are fewer than
    ``uniqueCut`` percent of the rows.
    """

    nearZero = Param(Params._dummy(), "nearZero", "also drop nearly constant columns",
                     typeConverter=TypeConverters.toBoolean)
    freqCut = Param(Params._dummy(), "freqCut", "largest allowed top / second frequency ratio",
                    typeConverter=TypeConverters.toFloat)
    uniqueCut = Param(Params._dummy(), "uniqueCut", "percent of distinct values below which a column is rare",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, nearZero: bool = False, freqCut: float = FREQ_CUT,
                 uniqueCut: float = UNIQUE_CUT):
        super().__init__()
        self._setDefault(nearZero=False, freqCut=FREQ_CUT, uniqueCut=UNIQUE_CUT)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ColumnDropModel:
        cols = self.getInputCols()
        stats = frequency_stats(dataset, cols)
        rule = F.col("n_distinct") <= 1
        if self.getOrDefault(self.nearZero):
            rule = rule | ((F.col("freq_ratio") > F.lit(self.getOrDefault(self.freqCut)))
                           & (F.col("percent_unique") < F.lit(self.getOrDefault(self.uniqueCut))))
        # One row per input column.
        chosen = {r.column_name for r in stats.where(F.coalesce(rule, F.lit(False))).select("column_name").collect()}
        return ColumnDropModel(droppedCols=[c for c in cols if c in chosen])


class CorrelationFilter(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Drops one member of every input column pair whose absolute Pearson r exceeds ``threshold``.

    Pairs are visited once, in input order; the member with the larger mean
    absolute r (diagonal included) goes, the earlier one on a tie, and a pair
    with an already dropped member is skipped.  r is taken over each pair's
    complete rows.
    """

    threshold = Param(Params._dummy(), "threshold", "absolute correlation above which a pair is pruned",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, threshold: float = CORRELATION_CUT):
        super().__init__()
        self._setDefault(threshold=CORRELATION_CUT)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ColumnDropModel:
        cols = self.getInputCols()
        r = pearson_from_moments(pairwise_moments(dataset, cols))
        rs = [[1.0 if i == j else (None if math.isnan(float(r[i, j])) else float(r[i, j]))
               for j in range(len(cols))] for i in range(len(cols))]
        drops = correlated_drop_pass(cols, rs, self.getOrDefault(self.threshold))
        return ColumnDropModel(droppedCols=[d for d, _ in drops])
