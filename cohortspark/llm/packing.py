"""Packing documents into training sequences of bounded length by best-fit decreasing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import written
from cohortspark.llm.tokens import WordIds, encoder, over_texts

#: The id that closes each document, as bytes.
END = (1).to_bytes(4, "little")
#: Pieces that one task packs together.  A group wastes less than one sequence, whatever the total.
GROUP_PIECES = 50_000


class OpenBins:
    """Open bins by remaining capacity; a segment tree over the capacities finds the tightest fit."""

    def __init__(self, limit: int):
        self.leaves = 1 << limit.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(limit + 1)]

    def add(self, bin_id: int, left: int) -> None:
        self.bins[left].append(bin_id)
        self._count(left, 1)

    def _count(self, left: int, by: int) -> None:
        node = left + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (bin, capacity) with the least capacity of ``length`` or more."""
        tree, node = self.tree, length + self.leaves
        while not tree[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        left = node - self.leaves
        self._count(left, -1)
        return self.bins[left].pop(), left


def best_fit_decreasing(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Per length, its bin and its offset there; longest first, each into the tightest open bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, used = OpenBins(limit), 0
    for n in np.argsort(-lengths, kind="stable"):
        length = int(lengths[n])
        found = opened.take(length)
        if found is None:
            found, used = (used, limit), used + 1
        bins[n], left = found
        offsets[n] = limit - left
        if left > length:
            opened.add(found[0], left - length)
    return bins, offsets


def cut_documents(documents: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids, those beyond ``limit`` in further pieces."""

    def cut(doc_ids, texts):
        # Encoded here and not by a step before, which would double the Python workers and their memory.
        rows = []
        for doc_id, ids in zip(doc_ids, encoder(WordIds, tokenizer).encode(texts)):
            ids += END
            for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                rows.append((doc_id, piece, at // 4, min(limit, len(ids) // 4 - at // 4), ids[at : at + 4 * limit]))
        columns = zip(*rows) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"])

    return over_texts(documents, cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, limit: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with ``doc_id, piece, length``) and their ``sequence_id`` and gapless ``offset``.

    Pieces are dealt by a hash into groups of about ``group_pieces``, so no document, source or
    repeated row can swell a group.  Lengths are 1 to ``limit``.
    """
    pieces = written(pieces, "pieces")
    groups = -(-pieces.count() // group_pieces) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        bins, offsets = best_fit_decreasing(group["length"].to_numpy(), limit)
        return group.assign(sequence_id=bins * groups + group.pop("pack_group"), offset=offsets)

    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return pieces.withColumn("pack_group", dealt).groupBy("pack_group").applyInPandas(place, schema)


def packed_documents(documents: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = cut_documents(documents, tokenizer, limit).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, limit)
