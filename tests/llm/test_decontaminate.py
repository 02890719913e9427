import random

from cohortspark.llm import decontaminate
from cohortspark.llm.decontaminate import OVERLAP, shingles, words_of


def held(text, item, longest):
    """Whether a passage holds enough of the item's word sequences, by comparing all of them."""
    words, own = words_of(text), words_of(item)
    wanted = shingles(own)
    for at in range(0, max(len(words), 1), longest):
        passage = words[at : at + 2 * longest]
        size = min(5, len(own))
        there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
        if own and len(wanted & there) / len(wanted) >= OVERLAP:
            return True
    return False


def pairs(spark, texts, items, **options):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    questions = spark.createDataFrame(list(enumerate(items)), "item_id long, question string")
    return {(r.doc_id, r.item_id) for r in decontaminate.contaminated(documents, questions, **options).collect()}


def test_items_that_share_most_words(spark):
    shared = "which of these nine words are in all items"
    items = [f"{shared} number{i}" for i in range(50)]
    found = [pairs(spark, [shared, "nothing of the kind"], items, index_items=size) for size in (100, 7)]
    assert found[0] == found[1] == {(0, i) for i in range(50)}  # five of the six sequences


def test_equals_comparing_every_item_with_every_document(spark):
    random.seed(11)
    words = [f"w{i}" for i in range(12)] + ["rare", "odd"]
    items = [" ".join(random.choices(words, k=random.choice([1, 3, 6, 10, 14, 25]))) for _ in range(60)]
    texts = []
    for _ in range(80):
        part = random.choice(items).split()
        start = random.randint(0, 2)
        texts.append(" ".join(random.choices(words, k=random.randint(0, 60)) + part[start : len(part) - random.randint(0, 2)] + random.choices(words, k=9)))
    longest = max(len(words_of(i)) for i in items)
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if held(t, item, longest)}
    assert len(expected) > 50
    assert pairs(spark, texts, items) == pairs(spark, texts, items, index_items=9) == expected
