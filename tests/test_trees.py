import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.models import trees as TR
from cohortspark.models.metrics import regression_metrics


def made_up_rows(n=300, seed=11):
    """Four features with repeated and missing values, and a label that depends on two of them."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.uniform(0, 10, size=(n, 4)), 1)
    x[:, 3] = x[:, 3] > 5
    y = 3 * x[:, 0] + 5 * x[:, 3] * x[:, 1] + rng.normal(scale=0.5, size=n)
    x[::17, 2] = np.nan
    return x, y


def frame(spark, x, y):
    rows = [(i, *[None if math.isnan(v) else float(v) for v in r], float(t)) for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double, y double")


FEATURES = ["a", "b", "c", "d"]


def plain_tree(x, y, w, depth, min_rows=2):
    """Tries every value of every feature; returns a function that predicts."""
    use = w > 0
    mean = np.average(y[use], weights=w[use])
    best = (1e-9, None, None)
    if depth and use.sum() >= min_rows:
        for f in range(x.shape[1]):
            for v in np.unique(x[use & ~np.isnan(x[:, f]), f]):
                left, right = use & (x[:, f] <= v), use & ~(x[:, f] <= v)
                if left.any() and right.any():
                    wl, wr = w[left].sum(), w[right].sum()
                    gap = np.average(y[left], weights=w[left]) - np.average(y[right], weights=w[right])
                    gain = wl * wr / (wl + wr) * gap ** 2
                    if gain > best[0] * (1 + 1e-9):
                        best = (gain, f, v)
    _, f, v = best
    if f is None:
        return lambda z: np.full(len(z), mean)
    side = x[:, f] <= v
    low, high = (plain_tree(x, y, np.where(s, w, 0), depth - 1, min_rows) for s in (side, ~side))
    return lambda z: np.where(z[:, f] <= v, low(z), high(z))


def plain_boosting(x, y, rate, rounds):
    w, trees, votes = np.ones(len(y)), [], []
    for _ in range(rounds):
        tree = plain_tree(x, y, w, 3)
        error = np.abs(tree(x) - y)
        loss = error / error.max()
        e = (w * loss).sum() / w.sum()
        if e >= 0.5:
            break
        beta = e / (1 - e)
        trees.append(tree)
        votes.append(rate * math.log(1 / beta))
        w = w * beta ** ((1 - loss) * rate)
    each, votes = np.array([t(x) for t in trees]), np.array(votes)
    out = []
    for p in each.T:
        order = np.argsort(p, kind="stable")
        total = np.cumsum(votes[order])
        out.append(p[order[np.argmax(total >= total[-1] / 2)]])
    return np.array(out)


def fit(spark, df):
    design, packed = TR.bin_rows(df, 0, FEATURES, "y", "id")
    return {0: design}, TR.load_blocks([packed])


@pytest.mark.parametrize("rate, rows_per_partition", [(0.1, 1000), (1.0, 1000), (1.0, 70)])
def test_boosting_equals_a_plain_version(spark, monkeypatch, rate, rows_per_partition):
    monkeypatch.setattr(TR, "ROWS_PER_PARTITION", rows_per_partition)
    x, y = made_up_rows()
    df = frame(spark, x, y)
    designs, blocks = fit(spark, df)
    assert blocks.getNumPartitions() == math.ceil(300 / rows_per_partition)
    model = TR.fit_boosting(blocks, designs, [rate], rounds=6)[0, rate]
    got = [r.prediction for r in model.predict(df, FEATURES).orderBy("id").collect()]
    np.testing.assert_allclose(got, plain_boosting(x, y, rate, 6), rtol=1e-9)
    assert regression_metrics(model.predict(df, FEATURES), "y").collect()[0].r2 > 0.9


def test_forests_equal_plain_trees_on_the_drawn_rows(spark):
    x, y = made_up_rows(200)
    df = frame(spark, x, y)
    designs, blocks = fit(spark, df)
    forests = TR.fit_forests(blocks, designs, [0.1, 0.3], trees=4)
    keys = np.array([r[0] for r in df.orderBy("id").select(F.xxhash64("id")).collect()], dtype=np.int64).view(np.uint64)
    rows = TR.Block(0, x, y, keys, np.zeros(len(y), bool))
    counts = [TR.Draw(614 + t).weigh(rows) for t in range(4)]
    assert 0.9 < np.mean(counts) < 1.1 and len({tuple(c) for c in counts}) == 4
    for share in (0.1, 0.3):
        plain = np.mean([plain_tree(x, y, c.astype(float), 30, math.ceil(share * len(y)))(x) for c in counts], axis=0)
        got = [r.prediction for r in forests[0, share].predict(df, FEATURES).orderBy("id").collect()]
        np.testing.assert_allclose(got, plain, rtol=1e-9)


def test_designs_fitted_together_equal_single_fits_and_held_rows_are_not_learned_from(spark):
    x, y = made_up_rows(120)
    df = frame(spark, x, y)
    wild = df.withColumn("y", F.when(F.col("id") % 3 == 0, 1e6).otherwise(F.col("y")))
    held = F.col("id") % 3 == 0
    one, packed_one = TR.bin_rows(df, 0, FEATURES, "y", "id")
    two, packed_two = TR.bin_rows(wild, 1, FEATURES, "y", "id", held)
    blocks = TR.load_blocks([packed_one, packed_two])
    both = TR.fit_boosting(blocks, {0: one, 1: two}, [0.1, 1.0], rounds=3)
    alone, packed = TR.bin_rows(df.where(~held), 0, FEATURES, "y", "id")
    single = TR.fit_boosting(TR.load_blocks([packed]), {0: alone}, [1.0], rounds=3)[0, 1.0]
    a, b = ([r.prediction for r in m.predict(df, FEATURES).orderBy("id").collect()] for m in (both[1, 1.0], single))
    np.testing.assert_allclose(a, b, rtol=1e-9)
    scores = TR.r2_scores(blocks, both)
    sse, sst, n = scores[(0, 0.1), False]
    expected = regression_metrics(both[0, 0.1].predict(df, FEATURES), "y").collect()[0]
    assert n == 120 and math.isclose(1 - sse / sst, expected.r2, rel_tol=1e-9)
    assert scores[(1, 0.1), True][2] == 40


def test_one_label_no_rows_and_stored_trees(spark):
    x, y = made_up_rows(30)
    same = frame(spark, x, np.full(30, 7.0))
    designs, blocks = fit(spark, same)
    for model in (TR.fit_boosting(blocks, designs, [1.0])[0, 1.0], TR.fit_forests(blocks, designs, [0.1], trees=3)[0, 0.1]):
        again = TR.Ensemble.from_dict(model.as_dict())
        assert {r.prediction for r in again.predict(same, FEATURES).collect()} == {7.0}
    designs, blocks = fit(spark, same.where("false"))
    assert TR.fit_boosting(blocks, designs, [1.0]) == {} == TR.fit_forests(blocks, designs, [0.1])


def test_sums_are_formed_once_per_partition_and_designs_fitted_together_share_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(TR, "ROWS_PER_PARTITION", 70)
    monkeypatch.setattr(TR, "ROWS_SCORED", 40)
    df = frame(spark, *made_up_rows())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        (one, packed), (_, alone) = (TR.bin_rows(df, 0, FEATURES, "y", "id", together=n) for n in (5, 1))
        blocks, more = TR.load_blocks([packed]), TR.load_blocks([alone])
        assert (blocks.count(), more.count()) == (1, 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert one.partitions == 1
    fitted = TR.fit_forests(blocks, {0: one}, [0.1], trees=3)
    assert TR.r2_scores(blocks, fitted)[(0, 0.1), False][2] == 300


def test_each_design_of_a_joint_fit_has_its_own_tasks(spark):
    df = frame(spark, *made_up_rows(60))
    packed = [TR.bin_rows(df, number, FEATURES, "y", "id", together=3)[1] for number in range(3)]
    held = TR.load_blocks(packed).mapPartitions(lambda part: [[block.design for block in part]]).collect()
    assert sorted(held) == [[0], [1], [2]]


@pytest.mark.parametrize("nodes_split", [False, True])
def test_sums_of_features_counted_together_equal_those_of_each(spark, nodes_split):
    rng = np.random.default_rng(5)
    sizes = [2, 3, 40, 2, 7, 200]
    codes = np.asfortranarray(np.column_stack([rng.integers(0, n, 3000) for n in sizes]).astype(np.uint16))
    block = TR.Block(0, codes, rng.normal(size=3000), np.arange(3000, dtype=np.uint64), np.arange(3000) % 5 == 0)
    job = TR.Growing(0, TR.Draw(1))
    if nodes_split:
        job.open = job.tree.split(0, 4, 3, 3.0, (0.0, 0.0))
    starts = np.cumsum([0] + sizes)
    (weight, label), (rows, _) = TR._sums(block, job, starts)
    assert any(len(group) > 1 for found in block.combined.values() for group, _ in found)
    drawn, node = TR.Draw(1).weigh(block), job.tree.leaves(codes, binned=True)
    for i, leaf in enumerate(job.open):
        here = np.where(node == leaf, drawn, 0)
        assert rows[i] == np.count_nonzero(here)
        for f, n in enumerate(sizes):
            np.testing.assert_allclose(weight[i, starts[f]:starts[f + 1]], np.bincount(codes[:, f], here, n))
            np.testing.assert_allclose(label[i, starts[f]:starts[f + 1]], np.bincount(codes[:, f], here * block.y, n), atol=1e-9)
