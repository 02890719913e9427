import random

import numpy as np
from pyspark.sql import functions as F

from cohortspark.llm import quality


def made_texts(n, seed=3):
    """Made-up sentences as good texts, and shouted or repeated words as bad ones."""
    random.seed(seed)
    words = ["".join(random.choices("aeioulnrst", k=random.randint(2, 9))) for _ in range(400)]
    out = []
    for i in range(n):
        text = random.choices(words, k=random.randint(5, 200))
        kind = i % 5
        if kind == 0:
            text = [w.upper() + "!!" for w in text]
        if kind == 1:
            text = text[:1] * len(text)
        out.append((i, " ".join(text) + ".", int(kind > 1)))
    return out


def test_log_density_is_that_of_the_normal_distribution():
    x = np.random.default_rng(1).normal(size=(500, 3)) @ np.array([[2, 0, 0], [1, 1, 0], [0, 0.5, 3]])
    rows = np.concatenate([np.ones((500, 1)), x], 1)
    found = quality.NormalClass.fit(rows.T @ rows, shrinkage=0.1)
    covariance = np.cov(x.T, bias=True) + quality.LEAST_VARIANCE * np.eye(3)
    covariance = 0.9 * covariance + 0.1 * np.diag(np.diag(covariance))
    away = x - x.mean(0)
    direct = -0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away) - 0.5 * np.linalg.slogdet(covariance)[1]
    assert np.allclose(found.log_density(x), direct)


def test_held_out_texts_are_told_apart(spark):
    texts = made_texts(400)
    documents = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    labels = documents.select("doc_id", "quality")
    found = {r.doc_id: r.score for r in quality.score_quality(documents, labels, F.col("doc_id") < 200).collect()}
    right = [(found[i] >= 0.5) == bool(label) for i, _, label in texts if i >= 200]
    assert len(found) == 400 and np.mean(right) > 0.97
    assert all(0 <= s <= 1 for s in found.values())


def test_odd_rows_and_labels(spark):
    rows = [(1, None), (1, ""), (None, "some words"), (2, "x" * 300_000), (3, "\x00 ퟿ é\n\n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 7), (None, 0)], "doc_id long, quality int")
    one_kind = quality.score_quality(documents, labels, F.lit(True)).collect()
    assert len(one_kind) == 5 and all(r.score > 0.99 for r in one_kind)
    none = quality.score_quality(documents, labels, F.lit(False)).collect()
    assert [r.score for r in none] == [0.5] * 5
    assert quality.score_quality(documents.where("false"), labels, F.lit(True)).collect() == []
