"""Near-duplicate documents by 64-bit SimHash fingerprints and an index over their byte positions.

Two fingerprints that differ in at most four bits agree in at least four of their eight bytes.
The index lists fingerprints under three byte positions at a time: twenty such triples are
enough for any four positions to hold one.  For each pair that meets in a list the agreeing
bytes are tallied, pairs below the guaranteed number go, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.components import connected_components
from cohortspark.session import written
from cohortspark.llm.tokens import over_texts

#: Longer lists are linked through the fingerprints between their members instead of pair by pair:
#: from here on that makes fewer rows, since a fingerprint has at most 821 neighbours within two of its free bits.
LONG_LIST = 1600


def simhash(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of a text's lower-cased word shingles, repeats included; 0 without a word."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[: len(starts) - span].tolist(), ends[span:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every whole text; null counts as empty."""

    def rows(ids, texts):
        found = np.array([simhash(text, shingle) for text in texts], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found)], ["doc_id", "fingerprint"])

    return over_texts(documents, rows, "doc_id long, fingerprint long")


def position_triples() -> list[tuple[int, ...]]:
    """Twenty triples of the eight byte positions such that any four positions contain one of them.

    The positions form three groups in a ring; a triple lies within one group, or has two
    positions in a group and one in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def fits(triple):
        of = [group[p] for p in triple]
        return any(of.count(g) == 3 or of.count(g) == 2 and (g + 1) % 3 in of for g in range(3))

    return [t for t in combinations(range(8), 3) if fits(t)]


TRIPLES = position_triples()


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def triple_mask(triple: tuple[int, ...]) -> int:
    return sum(0xFF << 8 * p for p in triple)


def agreeing_positions(a: Column, b: Column) -> Column:
    """An 8-bit set of the byte positions in which two fingerprints agree."""
    differ = a.bitwiseXOR(b)
    bits = [F.when(differ.bitwiseAND(F.lit(signed(0xFF << 8 * p))) == 0, 1 << p).otherwise(0) for p in range(8)]
    return sum(bits[1:], bits[0])


def pairs_in_lists(postings: DataFrame, max_bits: int) -> DataFrame:
    """The linked pairs ``a, b`` of all lists, each from the first list that both are in."""
    first = [next((n for n, t in enumerate(TRIPLES) if all(s >> p & 1 for p in t)), -1) for s in range(256)]
    a, b = (postings.select("triple", "bytes", F.col("fingerprint").alias(name)) for name in "ab")
    shared = agreeing_positions(F.col("a"), F.col("b"))
    same = ["triple", "bytes"]
    return a.join(b, same).where(
        (F.col("a") < F.col("b"))
        & (F.bit_count(shared) >= 8 - max_bits)
        & (F.array(*map(F.lit, first))[shared] == F.col("triple"))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def links_through_middles(postings: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect what ``pairs_in_lists`` would connect, in rows that grow with the list's length.

    Fingerprints within ``max_bits`` have one between them that is within half of it from
    either.  Each member visits all those in its list's free bits and is linked to the least
    visitor, of which each place can only have 821.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    steps = []
    for triple in TRIPLES:
        free = [bit for bit in range(64) if bit // 8 not in triple]
        steps.append([signed(sum(1 << bit for bit in flip)) for n in range(far + 1) for flip in combinations(free, n)])
    table = postings.sparkSession.createDataFrame([(n, s) for n, s in enumerate(steps)], "triple int, steps array<long>")
    visits = postings.join(F.broadcast(table), "triple").select(  # twenty rows
        "triple", "fingerprint", F.explode("steps").alias("step")).select(
        "triple", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("middle"), (F.bit_count("step") <= near).alias("close"))
    # Odd distances: one of the two must be within the smaller half, else they may be too far apart.
    hub = visits.where("close").groupBy("triple", "middle").agg(F.min("fingerprint").alias("b"))
    links = visits.join(hub, ["triple", "middle"]).select(F.col("fingerprint").alias("a"), "b")
    return links.where("a != b").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = 4, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect exactly those within ``max_bits`` steps of each other."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees matches for up to 4 differing bits")
    keys = [F.struct(F.lit(n).alias("triple"), F.col("fingerprint").bitwiseAND(F.lit(signed(triple_mask(t)))).alias("bytes")) for n, t in enumerate(TRIPLES)]
    postings = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.triple", "key.bytes")
    long = written(postings.groupBy("triple", "bytes").count().where(F.col("count") > long_list).drop("count"), "long-lists")
    if long.isEmpty():
        return pairs_in_lists(postings, max_bits)
    short = postings.join(long, ["triple", "bytes"], "left_anti")
    return pairs_in_lists(short, max_bits).union(links_through_middles(postings.join(long, ["triple", "bytes"], "left_semi"), max_bits))


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Fingerprints link at ``max_bits`` or fewer differing bits; the component is the least doc_id
    reachable.  Equal fingerprints are one node, so a group of copies of any size is one row in
    the index.  Documents without a word share fingerprint 0.
    """
    prints = written(fingerprints(documents, shingle), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "nodes")
    components = connected_components(fingerprint_links(nodes.select("fingerprint"), max_bits))
    classed = nodes.join(components, nodes.fingerprint == components.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = classed.groupBy("component").agg(F.min("least").alias("component_id"))
    # Written first: then Spark can split the join below where one fingerprint has very many documents.
    classes = written(classed.select("fingerprint", "component").join(named, "component").drop("component"), "classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
