"""Binary token-id files: ids under one length-limited Huffman code, in blocks that decode alone.

A file holds entries, each ``length (u32), crc32 (u32), body`` and one line feed.  The first
body is the code table (the code length of every id), the others are blocks of whole documents:

    documents, ids, words, 0      4 x u32
    doc_id, number of ids         i64 and u32 per document
    bit offset                    u32 for every LANE ids
    code words                    u32 per 32 bits, first bit highest

Spark's text writer puts the entries on disk, so files appear whole or not at all and land
in any store that Spark can write.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.session import new_folder, written
from cohortspark.llm.tokens import token_ids, vocabulary_size
from cohortspark.sources.lookups import checked_broadcast

#: Ids between two bit offsets; a block's lanes are decoded side by side.
LANE = 64
#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 18
#: Longest code in bits, for vocabularies of up to 2**16 ids in use; larger ones get as many bits as they need.
LONGEST_CODE = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code length of each id under the limit (package-merge); 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    n = len(used)
    lengths = np.zeros(len(counts), np.uint8)
    if n <= 1:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(n - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    row, is_leaf = weights, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        row = merged[rank]
        is_leaf.append(rank < n)
    take, by_rank = 2 * n - 2, np.zeros(n, np.uint8)
    for leaf in reversed(is_leaf):
        leaves = int(leaf[:take].sum())
        by_rank[:leaves] += 1
        take = 2 * (take - leaves)
    lengths[order] = by_rank
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: shorter codes first, ids in order within a length."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        longest = int(lengths.max())
        steps = np.uint64(1) << (longest - lengths[order].astype(np.int64)).astype(np.uint64)
        codes[order] = (np.cumsum(steps) - steps) >> (longest - lengths[order].astype(np.int64)).astype(np.uint64)
    return codes


def encode_block(doc_ids: list, ids: list[bytes], lengths: np.ndarray, codes: np.ndarray, width: int = 4) -> bytes:
    """The body of a block with these documents, whose ids have ``width`` bytes each."""
    values = np.frombuffer(b"".join(ids), f"<u{width}")
    bits = lengths[values].astype(np.int64)
    start = np.cumsum(bits) - bits
    words = int(bits.sum() + 31) // 32
    packed = np.zeros(words + 1, np.uint64)
    if len(values):
        place = codes[values] << (64 - (start & 31) - bits).astype(np.uint64)
        word = start >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        packed[word[first]] += np.add.reduceat(place >> np.uint64(32), first)
        packed[word[first] + 1] += np.add.reduceat(place & np.uint64(0xFFFFFFFF), first)
    return b"".join([
        struct.pack("<4I", len(ids), len(values), words, 0),
        np.array([-1 if d is None else d for d in doc_ids], "<i8").tobytes(),
        np.array([len(i) // width for i in ids], "<u4").tobytes(),
        start[::LANE].astype("<u4").tobytes(),
        packed[:words].astype("<u4").tobytes(),
    ])


class Decoder:
    """Decodes blocks through one table that maps the next ``longest`` bits to an id and its code length."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        repeats = 1 << (self.longest - lengths[order].astype(np.int64))
        fill = (1 << self.longest) - int(repeats.sum())
        self.ids = np.concatenate([np.repeat(order, repeats), np.zeros(fill, np.int64)]).astype("<u4")
        self.bits = np.concatenate([np.repeat(lengths[order], repeats), np.ones(fill, np.uint8)]).astype(np.int64)

    def block(self, body: memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's doc_ids, numbers of ids, and all ids."""
        docs, n, words, _ = struct.unpack_from("<4I", body)
        at = 16
        doc_ids = np.frombuffer(body, "<i8", docs, at)
        sizes = np.frombuffer(body, "<u4", docs, at := at + 8 * docs)
        lanes = -(-n // LANE)
        position = np.frombuffer(body, "<u4", lanes, at := at + 4 * docs).astype(np.int64)
        packed = np.zeros(words + 3, np.uint64)
        packed[:words] = np.frombuffer(body, "<u4", words, at + 4 * lanes)
        out = np.zeros((lanes, LANE), "<u4")
        mask = np.uint64((1 << self.longest) - 1)
        for step in range(LANE if lanes else 0):
            word = np.minimum(position >> 5, words)
            window = packed[word] << np.uint64(32) | packed[word + 1]
            ahead = (window >> (64 - self.longest - (position & 31)).astype(np.uint64)) & mask
            out[:, step] = self.ids[ahead]
            position += self.bits[ahead]
        return doc_ids, sizes, out.reshape(-1)[:n]


def entry(body: bytes) -> bytes:
    return struct.pack("<II", len(body), zlib.crc32(body)) + body


def entries(content: bytes, check: bool = True):
    """The bodies in a file; a damaged one is an error, since its documents would be missing."""
    at, view = 0, memoryview(content)
    while at < len(content):
        size, crc = struct.unpack_from("<II", content, at)
        body = view[at + 8 : at + 8 + size]
        if len(body) < size or check and zlib.crc32(body) != crc:
            raise ValueError(f"damaged entry at byte {at}")
        yield body
        at += 8 + size + 1


def id_counts(ids: DataFrame, width: int = 4) -> np.ndarray:
    """How often each id occurs in all rows: one partial row per id and task, at most a vocabulary on the driver."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), f"<u{width}"))
            if len(found) > len(total):
                total, found = found, total
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_id_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> None:
    """Write the ids of all documents to ``folder``, in ascending doc_id order over the files' names.

    A null text counts as empty; a null doc_id is stored as -1 and comes first.
    """
    width = 2 if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else 4  # halves what is written and shuffled
    ids = written(token_ids(documents, tokenizer, end_id, width), "token-ids")
    lengths = code_lengths(id_counts(ids, width))
    table = entry(zlib.compress(lengths.tobytes()))

    def encode(batches):
        codes = canonical_codes(lengths)
        doc_ids, held, size, first = [], [], 0, [table]
        for batch in batches:
            for doc_id, value in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                held.append(value.as_py())
                size += len(held[-1]) // width
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([*first, entry(encode_block(doc_ids, held, lengths, codes, width))], pa.binary())], ["entry"])
                    doc_ids, held, size, first = [], [], 0, []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([*first, entry(encode_block(doc_ids, held, lengths, codes, width))], pa.binary())], ["entry"])

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(encode, "entry binary").select(F.col("entry").cast("string")).write.text(folder)


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document; ``start`` counts the ids of all documents before it."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def sizes(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                blocks = list(entries(content.as_py(), check=False))[1:]
                total = sum(struct.unpack_from("<4I", body)[1] for body in blocks)
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()]), pa.array([total], pa.int64())], ["path", "total"])

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                table, *blocks = entries(content.as_py())
                decoder = Decoder(np.frombuffer(zlib.decompress(table), np.uint8))
                before = 0
                for body in blocks:
                    doc_ids, n, ids = decoder.block(body)
                    ends = np.cumsum(n, dtype=np.int64)
                    offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                    values = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path.as_py()] * len(n)), pa.array(doc_ids), pa.array(before + ends - n), pa.array(n.astype(np.int64)), values],
                        ["path", "doc_id", "before", "n_tokens", "ids"])
                    before += int(ends[-1])

    # One row per file: small enough to number in one task however many documents there are.
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(sizes, "path string, total long").select(
        "path", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    documents = files.mapInArrow(decode, "path string, doc_id long, before long, n_tokens long, ids binary")
    return documents.join(checked_broadcast(written(starts, "file-starts")), "path").select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def stored_ids(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the ids of all documents to a new folder and read them back."""
    folder = new_folder(documents.sparkSession, "id-files")
    write_id_files(documents, tokenizer, folder)
    return read_id_files(documents.sparkSession, folder)
