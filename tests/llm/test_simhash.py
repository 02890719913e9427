import random

import pytest
import xxhash

from cohortspark.llm import components, simhash
from cohortspark.llm.simhash import TRIPLES


def brute_groups(prints, max_bits):
    """Least member reachable over all pairs within max_bits."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_any_four_positions_hold_a_triple():
    from itertools import combinations

    assert len(TRIPLES) == 20
    assert all(any(set(t) <= set(four) for t in TRIPLES) for four in combinations(range(8), 4))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The  cat sat\ton the mat and The cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode()) == expected
    assert simhash.simhash(b"One Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.simhash(b" \n") == 0
    assert simhash.simhash("É x".encode()) == xxhash.xxh64_intdigest("É x".encode(), 42)


@pytest.mark.parametrize("max_bits,long_list", [(4, 1600), (4, 3), (3, 3)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, long_list):
    pick = random.Random(5)
    prints = set()
    for _ in range(6):  # made-up clusters around random centres, plus strangers
        centre = pick.getrandbits(64)
        for _ in range(12):
            prints.add(centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 4))))
    prints = sorted(simhash.signed(p) for p in prints)
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(rows, max_bits, long_list)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    unsigned = {p: p % 2**64 for p in prints}
    expected = brute_groups([unsigned[p] for p in prints], max_bits)
    groups = {}
    for p in prints:
        groups.setdefault(expected[unsigned[p]], set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({min(g) for g in groups.values()}) == len(groups)


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_odd_documents(spark):
    text = "a quite ordinary sentence of some ten words or so here"
    rows = [(5, None, "x"), (3, "", "x"), (9, text, None), (8, text.upper(), "y"), (8, text, "y"), (7, "else", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(documents).collect())
    assert found == [(3, 3), (5, 3), (7, 7), (8, 8), (8, 8), (9, 8)]
    assert simhash.near_duplicates(documents.limit(0)).count() == 0
