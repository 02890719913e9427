import random

import pytest

from cohortspark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, times=10):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def rows(found):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}


def test_pivots_are_the_rarest_two_grams_apart():
    assert spelling.pivots([(0, 5), (1, 1), (2, 5)]) == [0, 2]
    assert spelling.pivots([(1, 9), (3, 2), (4, 1), (8, 4)]) == [4, 8]


def test_near_words_equal_every_pair_compared(spark):
    random.seed(5)
    # Made-up words of few letters, so that many are alike and grams repeat within a word.
    words = {"".join(random.choices("abé", k=random.randint(4, 9))) for _ in range(700)}
    frame = spark.createDataFrame([(w, 1) for w in sorted(words)], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(frame).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = {"straight": 1300, "straigth": 3, "straigh": 120, "straig": 12, "stroig": 1, "strait": 2, "überall": 20, "Überall": 2, "überal": 2}
    texts = [(i, f" {w}, {w.upper() if w.isascii() else w}!" * (n // 2) + f"{w}\n" * (n % 2)) for i, (w, n) in enumerate(counts.items())]
    texts += [(99, None), (99, ""), (None, "1234 ... abc")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n")
    found = rows(spelling.spelling_variants(documents, min_length=6, min_count=1))
    assert found == expected(counts)
    assert found["stroig"][1] == "straight"  # by way of two other forms


def test_short_words_and_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(empty).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, min_length=3)


def test_tables_that_grow_with_the_vocabulary_are_never_broadcast(spark, capsys):
    frame = spark.createDataFrame([("straight", 20), ("straigth", 2), ("straigh", 1)], "word string, n long")
    spelling.near_words(frame).explain()
    spelling.spelling_variants(spark.createDataFrame([(1, "straight " * 20 + "straigh straigh")], "doc_id long, text string")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
