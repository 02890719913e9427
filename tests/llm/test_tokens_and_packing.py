import random
import zlib

import numpy as np
import pytest

from cohortspark.llm import id_files, packing, tokens
from cohortspark.llm.tokens import tokenizer_path

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
PARTS = ["a", "B", "é", "́", " ", "  ", "\n", "\t", "\xa0", " ", "\x1c", "\x85", "Σ", "ß", "İ", "'s", "'", "1", "23", "!", "<|endoftext|>", "<|im", "漢字", "\U0001f600", "the", "ing", "\x00"]


def odd_texts(count):
    pick = random.Random(1)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(count)]


def library(name):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_encoders_agree_with_the_library():
    texts = odd_texts(5000)
    encode = library(WORDS)
    assert tokens.WordIds(tokenizer_path(WORDS)).encode([t.encode() for t in texts]) == [np.array(encode(t), "<u4").tobytes() for t in texts]
    encode = library(BYTES)
    assert tokens.PieceCounts(tokenizer_path(BYTES)).count([t.encode() for t in texts]) == [len(encode(t)) for t in texts]


def rows(spark):
    """Made-up documents: odd texts, nulls, repeated rows and one very long text."""
    texts = [*odd_texts(60), None, "", "same", "same", "long words " * 30_000]
    data = [(7 * n % 64, t, n) for n, t in enumerate(texts)] + [(9, texts[0], 0), (9, texts[0], 0)]
    return spark.createDataFrame(data, "doc_id long, text string, n_tokens long").repartition(4), data


def test_token_counts(spark):
    documents, data = rows(spark)
    encode = library(BYTES)
    got = sorted(map(tuple, tokens.token_counts(documents, tokenizer_path(BYTES)).collect()))
    assert got == sorted((i, len((t or "").encode()), len(encode(t))) for i, t, _ in data)
    assert tokens.token_counts(documents.limit(0), tokenizer_path(BYTES)).count() == 0


def test_id_files_read_back(spark):
    documents, data = rows(spark)
    encode = library(WORDS)
    got = id_files.stored_ids(documents, tokenizer_path(WORDS)).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(i for i, *_ in data)
    at = 0
    for r in got:
        assert (r.start, len(r.ids)) == (at, 4 * r.n_tokens)
        at += r.n_tokens
    expected = sorted((i, np.array([*encode(t), 1], "<u4").tobytes()) for i, t, _ in data)
    assert sorted((r.doc_id, bytes(r.ids)) for r in got) == expected
    assert id_files.stored_ids(documents.limit(0), tokenizer_path(WORDS)).count() == 0


@pytest.mark.parametrize("used", [1, 2, 3, 200, 5000])
def test_codes_are_prefix_free_and_short(used):
    counts = np.zeros(6000, np.int64)
    counts[:used] = np.random.default_rng(used).zipf(1.3, used).clip(1, 10**9)
    lengths = id_files.code_lengths(counts, 13)
    assert (lengths[:used] > 0).all() and not lengths[used:].any() and lengths.max() <= 13
    assert (2.0 ** -lengths[:used].astype(float)).sum() <= 1
    if used == 200:  # optimal within one bit of the entropy
        share = counts[:used] / counts.sum()
        assert (share * lengths[:used]).sum() <= -(share * np.log2(share)).sum() + 1


def test_a_damaged_file_is_an_error():
    lengths = id_files.code_lengths(np.array([3, 2, 1]))
    body = id_files.encode_block([1], [np.array([0, 1, 2, 0], "<u4").tobytes()], lengths, id_files.canonical_codes(lengths))
    stored = bytearray(id_files.entry(body) + b"\n")
    stored[-3] ^= 1
    with pytest.raises(ValueError):
        list(id_files.entries(bytes(stored)))


def test_best_fit_takes_the_tightest_bin():
    pick = np.random.default_rng(4)
    lengths = pick.integers(1, 101, 700)
    bins, offsets = packing.best_fit_decreasing(lengths, 100)
    left: list[int] = []
    for n in np.argsort(-lengths, kind="stable"):
        fits = [room for room in left if room >= lengths[n]]
        room = min(fits, default=100)
        assert offsets[n] == 100 - room
        left.remove(room) if fits else None
        left.append(room - lengths[n])
    assert bins.max() + 1 == len(left)


def test_packed_documents_cover_every_id_once(spark):
    documents, data = rows(spark)
    encode = library(WORDS)
    got = packing.packed_documents(documents, tokenizer_path(WORDS), 512).collect()
    ids = {i: [*encode(t), 1] for i, t, _ in data}
    assert sorted((r.doc_id, r.piece) for r in got) == sorted((i, p) for i, t, _ in data for p in range(-(-len([*encode(t), 1]) // 512)))
    unique = [i for i in ids if sum(i == j for j, *_ in data) == 1]
    for r in got:
        assert r.start == 512 * r.piece
        if r.doc_id in unique:
            part = ids[r.doc_id][r.start : r.start + 512]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= sum(r.length for r in got) // 512 + 2
    assert packing.packed_documents(documents.limit(0), tokenizer_path(WORDS)).count() == 0
