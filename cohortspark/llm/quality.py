"""Quality of texts by a regularised quadratic discriminant over document statistics.

Good and bad texts each get a normal distribution of their statistics (logs of shares and sizes).
A text's score follows from the difference of its two log densities, that is of its Mahalanobis
distances from both classes.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tokens import over_texts
from cohortspark.models.linear import cross_products
from cohortspark.session import written

STATISTICS = [
    "bytes", "words", "distinct_words", "top_word", "repeated_words", "upper_case", "symbols", "punctuation",
    "digits", "word_length", "distinct_lines", "lines", "beyond_ascii",
]
#: How far each class's covariance is drawn towards its diagonal, and the least variance of a statistic.
SHRINKAGE, LEAST_VARIANCE = 0.05, 1e-3
#: Log-density differences are counted in steps of 1/4 up to this size to fit the scores; further ones are as sure.
FURTHEST = 100

SPACE, LOWER, UPPER, DIGIT, MARK, SYMBOL, BEYOND = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL)
    kinds[128:] = BEYOND
    for kind, members in ((SPACE, b" \t\n\r"), (LOWER, bytes(range(97, 123))), (UPPER, bytes(range(65, 91))),
                          (DIGIT, b"0123456789"), (MARK, b".,;:'\"?-()")):
        kinds[list(members)] = kind
    return kinds


KINDS = _byte_kinds()


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` for each whole UTF-8 text; an empty text has its row as well."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(out, texts):
        kinds = np.bincount(KINDS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 7)
        words, lines = text.split(), text.split(b"\n")
        count = Counter(words)
        letters = kinds[LOWER] + kinds[UPPER] + kinds[BEYOND]
        size, total = len(text), len(words)
        row[:] = (
            size + 1, total + 1, (len(count) + 1) / (total + 1), (max(count.values(), default=0) + 1) / (total + 1),
            (sum(map(bytes.__eq__, words, words[1:])) + 0.5) / (total + 1), (kinds[UPPER] + 0.5) / (letters + 1),
            (kinds[SYMBOL] + 0.5) / (size + 1), (kinds[MARK] + 0.5) / (size + 1), (kinds[DIGIT] + 0.5) / (size + 1),
            size / max(total, 1) + 1, (len(set(lines)) + 1) / (len(lines) + 1), len(lines) / (total + 1),
            (kinds[BEYOND] + 0.5) / (letters + 1),
        )
    return np.log(out)


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every document's text; a null text counts as empty."""

    def rows(ids, texts):
        columns = [pa.array(c) for c in text_statistics(texts).T]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *columns], ["doc_id", *STATISTICS])

    return over_texts(documents, rows, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class NormalClass:
    """A class's mean, the inverse Cholesky factor of its covariance, and the log of that factor's determinant."""

    mean: np.ndarray
    whitener: np.ndarray
    log_determinant: float

    @classmethod
    def fit(cls, sums: np.ndarray, shrinkage: float = SHRINKAGE) -> NormalClass:
        """From the sums of products of ``[1, statistics...]`` over the class's rows."""
        products = sums / sums[0, 0]
        mean = products[0, 1:]
        covariance = products[1:, 1:] - np.outer(mean, mean)
        own = np.diag(np.maximum(np.diag(covariance), 0) + LEAST_VARIANCE)
        factor = np.linalg.cholesky((1 - shrinkage) * (covariance + LEAST_VARIANCE * np.eye(len(mean))) + shrinkage * own)
        return cls(mean, np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Up to a constant that all classes share."""
        return self.log_determinant - ((x - self.mean) @ self.whitener.T) ** 2 @ np.full(x.shape[1], 0.5)


@dataclass
class QualityModel:
    """Both classes, and the line that turns their log-density difference into the log odds of label 1."""

    bad: NormalClass | None
    good: NormalClass | None
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        if self.bad is None or self.good is None:
            return np.zeros(len(x))
        return np.clip(self.good.log_density(x) - self.bad.log_density(x), -FURTHEST, FURTHEST)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.difference(x) + self.offset)))


def fit_scores(difference: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counts of good and bad texts at each difference.

    Targets are drawn in a little from 0 and 1, so that classes apart from each other give a finite slope.
    """
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / (bad.sum() + 2)
    x = np.stack([difference, np.ones(len(difference))], 1)
    n, hits = good + bad, good * high + bad * low
    line = np.array([0.0, np.log((good.sum() + 1) / (bad.sum() + 1))])

    def loss(line):
        odds = x @ line
        return float(n @ np.logaddexp(0, odds) - hits @ odds)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        move = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-9 * np.eye(2), x.T @ (hits - n * p))
        step = 1.0
        while step > 1e-6 and loss(line + step * move) > loss(line):
            step /= 2
        line = line + step * move
        if np.abs(step * move).max() < 1e-9:
            break
    return max(float(line[0]), 1e-6), float(line[1])


def train_quality_model(statistics: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit on all rows of ``statistics`` whose ``doc_id`` has a label of 0 or 1 in ``labels``.

    Only sums leave the tasks.  With labels of one kind, or none, every text gets the share of label 1
    among them (one half without any), since nothing tells texts apart.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    rows = written(statistics.join(known, "doc_id"), "labelled-statistics")
    sums = cross_products(rows, ["label"], STATISTICS)
    bad, good = (NormalClass.fit(sums[(k,)]) if (k,) in sums else None for k in (0, 1))
    model = QualityModel(bad, good)
    if bad is None or good is None:
        model.offset = 0.0 if bad is good else float(np.log(1e-6) * (1 if good is None else -1))
        return model

    def steps(batches):
        for batch in batches:
            x = np.stack([batch.column(s).to_numpy() for s in STATISTICS], 1)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(np.round(4 * model.difference(x)).astype(np.int32))], ["label", "step"])

    # At most 8 * FURTHEST + 1 steps for each label.
    counts = rows.mapInArrow(steps, "label int, step int").groupBy("step").agg(
        F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad")).orderBy("step").collect()
    at, ones, zeros = (np.array([r[k] for r in counts], float) for k in range(3))
    model.slope, model.offset = fit_scores(at / 4, ones, zeros)
    return model


def score_quality(documents: DataFrame, labels: DataFrame, eligible: Column, label: str = "quality") -> DataFrame:
    """``doc_id, score`` of every whole text, from a model of the ``labels`` rows that are ``eligible``.

    ``score`` is the chance of label 1.  Null texts are scored like empty ones, repeated rows each get
    a row, and a null ``doc_id`` is scored but never learned from.  Other columns are ignored.
    """
    statistics = written(document_statistics(documents), "statistics")
    shared = documents.sparkSession.sparkContext.broadcast(train_quality_model(statistics, labels.where(eligible), label))  # two small matrices

    def rows(batches):
        for batch in batches:
            x = np.stack([batch.column(s).to_numpy() for s in STATISTICS], 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(x))], ["doc_id", "score"])

    return statistics.mapInArrow(rows, "doc_id long, score double")
