import random

import numpy as np
import pytest

from cohortspark.llm import bm25, decontaminate, search


@pytest.mark.parametrize("seed", range(6))
def test_pruned_search_equals_scoring_everything(seed):
    pick = random.Random(seed)
    rows = [(t, d, pick.choice([0.5, 1.0, pick.random()])) for t in range(12) for d in range(900) if pick.random() < 0.3 / (t + 1)]
    postings = bm25.build_postings(*map(np.array, zip(*rows)))
    for _ in range(15):
        query = [(t, pick.random() * 4) for t in pick.sample(sorted(postings), 5)]
        scores = {}
        for t, d, x in rows:
            for q, w in query:
                if q == t:
                    scores[d] = scores.get(d, 0) + w * x
        best = sorted(((-s, d) for d, s in scores.items()))
        for k, floor in ((7, 0.0), (None, 2.0)):
            expected = [(-s, d) for s, d in best if -s >= floor][:k]
            got = bm25.search([(postings[t], w) for t, w in query], k, floor)
            assert np.allclose([s for s, _ in got], [s for s, _ in expected])
            assert np.allclose([scores[d] for _, d in got], [s for s, _ in got])
        weights = dict(query)
        shard = bm25.Shard(*map(np.array, zip(*((t, d, x * weights.get(t, 1.0)) for t, d, x in rows))), 12)
        terms = np.array([t for t, _ in query])
        for k in (1, 7, 2000):
            [(found, ids)] = shard.search([terms], k, [0.0], [(0, 0)])
            assert np.allclose(found, [-s for s, _ in best[:k]])
            assert np.allclose([scores[d] for d in ids.tolist()], found)
        floor = -best[5][0]
        assert np.allclose(shard.search([terms], 2000, [floor], [(0, 0)])[0][0], [-s for s, _ in best if -s >= floor])


def test_queries_without_a_good_enough_document_find_nothing_of_the_same_types():
    shard = bm25.Shard(np.array([1, 1]), np.array([0, 1]), np.array([0.5, 0.7]), 2)
    [(scores, ids)] = shard.search([np.array([1])], 1, [9.0], [(0, 0)])
    assert len(scores) == len(ids) == 0 and scores.dtype == float


ITEMS = [(1, "What rises in the east every single morning without fail?", "The sun"), (2, "Name the longest river that crosses seven countries", None), (3, None, None), (4, "one two", "")]


def test_documents_that_hold_items_are_found(spark):
    filler = " ".join(f"word{n}" for n in range(400))
    hit = filler + " what RISES in the east, every single morning without fail? the sun " + filler
    rows = [(1, hit), (2, "What rises in the east every single morning without fail?"), (3, "x one two y"), (4, None), (5, ""), (6, filler), (1, hit),
            (7, "the river that crosses countries: name seven, the longest"), (8, filler[:777] + " Name the longest river that crosses seven countries " + filler)]
    documents = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, item_id long")
    items = spark.createDataFrame(ITEMS, "item_id long, question string, answer string")
    expected = [(1, 1), (1, 1), (3, 4), (8, 2)]
    for each in (100, 1):
        assert sorted((r.doc_id, r.item_id) for r in decontaminate.contaminated(documents, items, each).collect()) == expected
    assert decontaminate.contaminated(documents, items.limit(0)).count() == 0
    assert decontaminate.contaminated(documents.limit(0), items).count() == 0


@pytest.mark.parametrize("share_words", [20, search.SHARE_WORDS])
def test_search_finds_the_best_of_all_documents(spark, share_words):
    pick = random.Random(3)
    texts = [" ".join(f"w{int(pick.paretovariate(0.6)) % 300}" for _ in range(pick.randint(0, 60))) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(200, None), (201, texts[0]), (202, texts[0])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    split = {i: (t or "").split() for i, t in rows}
    n, mean = len(rows), sum(map(len, split.values())) / len(rows)
    df = {t: sum(t in w for w in split.values()) for w in split.values() for t in w}
    got = {}
    for r in search.top_documents(documents, documents.doc_id % 20 == 0, k=4, block_terms=60, share_words=share_words).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.score))
    for q in [i for i in split if i % 20 == 0]:
        weight = {t: float(bm25.idf(n, df[t])) for t in set(split[q]) if df[t] > 1}
        scores = [(-sum(weight[t] * bm25.impact(w.count(t), len(w), mean) for t in weight if t in w), i) for i, w in split.items() if i != q]
        expected = sorted((round(s, 9), i) for s, i in scores if s < 0)[:4]
        assert [(round(-s, 9), i) for _, i, s in sorted(got.get(q, []))] == expected
    assert search.top_documents(documents.limit(0), documents.doc_id % 20 == 0).count() == 0


def test_every_word_of_a_long_text_counts(spark):
    words = [f"w{n}" for n in range(100)]
    documents = spark.createDataFrame([(0, " ".join(words)), *enumerate(words, 1)], "doc_id long, text string")
    assert {r.doc_id for r in search.top_documents(documents, documents.doc_id == 0, k=100).collect()} == set(range(1, 101))


def test_repeated_rows_of_a_query_take_no_places(spark):
    documents = spark.createDataFrame([(0, "a b c d")] * 6 + [(1, "a x"), (2, "a b x"), (3, "a b c x")], "doc_id long, text string")
    found = search.top_documents(documents, documents.doc_id == 0, k=3).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 3), (2, 2), (3, 1)]


def test_a_task_indexes_a_bounded_number_of_words_at_a_time(spark, monkeypatch):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices([f"w{n}" for n in range(60)], k=20))) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    expected = search.top_documents(documents, documents.doc_id % 20 == 0, k=3).orderBy("query_id", "rank").collect()
    shards = spark.sparkContext.accumulator(0)
    build = bm25.Shard

    def counted(terms, ids, *rest):
        assert len(ids) <= 200  # of 4000 words in all
        shards.add(1)
        return build(terms, ids, *rest)

    monkeypatch.setattr(search, "Shard", counted)
    monkeypatch.setattr(search, "WIDER", 10**6)
    found = search.top_documents(documents, documents.doc_id % 20 == 0, k=3, share_words=90).orderBy("query_id", "rank").collect()
    assert found == expected and shards.value >= 20
