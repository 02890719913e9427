import math

import numpy as np
import pytest

from cohortspark.features.columns import CATEGORICAL_FEATURES
from cohortspark.features.preprocess import fit_preprocessor
from cohortspark.features.transforms import correlation_drops
from cohortspark.plans import feature_jobs as J
from tests.oracle import assert_same_rows

JOBS = [
    "median_impute",
    "constant_impute",
    "sqrt_value_transform",
    "robust_scale",
    "pairwise_interactions",
    "one_hot_encoding",
    "zero_variance_columns",
    "near_zero_variance_columns",
]


def brute_force_correlation_drops(matrix, names, cut=0.9):
    r = np.corrcoef(matrix.T)
    mean_abs = np.round(np.abs(r).mean(axis=0), 12)
    dropped = {}
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            if abs(r[i, j]) > cut and names[i] not in dropped and names[j] not in dropped:
                if mean_abs[j] > mean_abs[i]:
                    dropped[names[j]] = names[i]
                else:
                    dropped[names[i]] = names[j]
    return dropped


def test_correlation_filter_matches_dense_brute_force(spark, root):
    m = J.modelling_rows(spark, root)
    got = {r.feature: r.partner for r in J.correlated_column_filter(spark, root).collect()}
    nzv = {r.feature for r in J.near_zero_variance_columns(spark, root).collect()}
    wide = {}
    rows = m.select("client_id", *CATEGORICAL_FEATURES).collect()
    for c in CATEGORICAL_FEATURES:
        for r in rows:
            v = r[c]
            level = "missing" if v is None else (str(v).lower() if isinstance(v, bool) else v)
            wide.setdefault(f"{c}_{level}", set()).add(r.client_id)
    names = sorted(f for f in wide if f not in nzv)
    ids = [r.client_id for r in rows]
    matrix = np.array([[1.0 if i in wide[f] else 0.0 for f in names] for i in ids])
    assert got == brute_force_correlation_drops(matrix, names)


def test_correlation_drops_keep_one_per_correlated_set():
    # Columns a = b = c and d = e, with the two sets uncorrelated.
    n = 8
    ones = {"a": 4, "b": 4, "c": 4, "d": 4, "e": 4}
    both = {("a", "b"): 4, ("a", "c"): 4, ("b", "c"): 4, ("d", "e"): 4,
            ("a", "d"): 2, ("a", "e"): 2, ("b", "d"): 2, ("b", "e"): 2, ("c", "d"): 2, ("c", "e"): 2}
    drops = dict(correlation_drops(list(ones.items()), n, both))
    assert set(ones) - set(drops) == {"c", "e"}


def test_preprocessor_round_trip_and_names(spark, root):
    m = J.modelling_rows(spark, root)
    pre = fit_preprocessor(m)
    names = pre.feature_names()
    assert len(names) == len(set(names))
    out = pre.transform(m)
    assert out.columns[4:] == names
    again = type(pre).from_json(pre.to_json())
    assert again == pre
    assert out.count() == m.count()


def test_split_quotas_and_folds(spark, root):
    split = J.stratified_holdout_split(spark, root).collect()
    n = len(split)
    total = math.ceil(0.3 * n)
    assert sum(r.is_test for r in split) == total
    by_seg = {}
    for r in split:
        by_seg.setdefault(r.segment, []).append(r.is_test)
    floors = {s: len(v) * total // n for s, v in by_seg.items()}
    for s, v in by_seg.items():
        assert floors[s] <= sum(v) <= floors[s] + 1
    folds = J.kfold_assignment(spark, root).collect()
    assert len(folds) == n - total
    sizes = np.bincount([r.fold for r in folds], minlength=5)
    assert sizes.max() - sizes.min() <= 1
    assert J.kfold_assignment(spark, root).orderBy("client_id").collect() == sorted(folds, key=lambda r: r.client_id)


def test_clients_without_revenue_are_neither_held_out_nor_trained_on(spark, monkeypatch):
    rows = [(i, i % 3, None if i % 10 == 0 else float(i)) for i in range(100)]
    frame = spark.createDataFrame(rows, "client_id long, segment int, revenue double")
    monkeypatch.setattr(J, "modelling_rows", lambda spark, root: frame)
    split = {r.client_id: r.is_test for r in J.stratified_holdout_split(spark, "").collect()}
    assert set(split) == {i for i, _, revenue in rows if revenue is not None} and sum(split.values()) == 27
    folds = J.kfold_assignment(spark, "").collect()
    assert {r.client_id for r in folds} == {i for i, test in split.items() if not test}
