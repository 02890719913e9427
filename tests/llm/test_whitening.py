import math

import numpy as np

from cohortspark.llm import spectrum, whitening


def coefficients(matrix):
    primes = spectrum.primes_needed(matrix)
    return spectrum.combine([(p, spectrum.polynomial_modulo(matrix, p)) for p in primes])


def test_polynomial_and_repeated_roots():
    turned = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # eigenvalues 3, 3 and 1
    assert coefficients(turned) == [-9, 15, -7, 1]
    roots = spectrum.largest_roots(coefficients(turned), 3)
    assert [(round(r / 2**spectrum.BITS, 12), times) for r, times in roots] == [(3.0, 2), (1.0, 1)]
    vectors = np.array(spectrum.null_vectors(turned, *roots[0]))
    assert np.allclose(vectors @ vectors.T, np.eye(2)) and np.allclose(vectors @ turned.astype(float), 3 * vectors)


def vectors_frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, n string")


def test_components_match_a_direct_decomposition(spark):
    x = np.random.default_rng(2).normal(0, 0.3, (300, 6)) @ np.random.default_rng(3).normal(size=(6, 6))
    rows = [(i, [float(c) for c in v], 0, "") for i, v in enumerate(x.astype(np.float32))]
    odd = [(900, None, 0, ""), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0, ""), (902, [math.nan] * 6, 0, ""),
           (903, [math.inf] * 6, 0, ""), (904, [1.0], 0, ""), (905, [], 0, "")]
    found = whitening.whiten(vectors_frame(spark, rows + odd + rows[:1]).repartition(5), components=4).toPandas()
    kept = np.floor(64 * x[[*range(300), 0]].astype(np.float32).astype(float))
    n, away = 301, 301 * kept - kept.sum(0)
    values, axes = np.linalg.eigh((away / n).T @ (away / n) / n)
    assert len(found) == 301 * 4 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for k in range(1, 5):
        rows = found[found.component == k].drop_duplicates("vec_id").sort_values("vec_id")
        direct = away[:300] / n @ axes[:, -k] / math.sqrt(values[-k])
        assert np.allclose(rows.whitened * np.sign(rows.whitened.iloc[0]), direct * np.sign(direct[0]), atol=1e-9)
        assert np.allclose(rows.explained, values[-k] / values.sum())
        assert rows.deviation.tolist() == (away[:300].astype(np.int64) ** 2).sum(1).tolist()


def test_vectors_without_variance_give_no_rows(spark):
    same = [(i, [0.5, 0.25], 0, "") for i in range(4)]
    assert whitening.whiten(vectors_frame(spark, same)).collect() == []
    assert whitening.whiten(vectors_frame(spark, [])).collect() == []
    line = [(i, [float(i), 2.0 * i], 0, "") for i in range(4)]
    assert {r.component for r in whitening.whiten(vectors_frame(spark, line)).collect()} == {1}


def test_large_entries_stay_exact():
    x = np.array([[2.0**40, 1], [2.0**40 + 1, -3]])
    assert whitening.exact_products(x).tolist() == [[2**80 + (2**40 + 1) ** 2, 2**40 - 3 * (2**40 + 1)], [2**40 - 3 * (2**40 + 1), 10]]
