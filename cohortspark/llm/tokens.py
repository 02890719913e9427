"""Token ids and token counts of whole texts, encoded in Arrow batches with a public tokenizer file.

Natural text repeats its words, so both encoders ask the tokenizer library only for
pieces that a worker has not met lately.  The texts are cut where the tokenizer itself
always cuts, so the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_PIECES = 800_000
#: Longer pieces are rare and are encoded each time.
LONGEST_REMEMBERED = 80
#: Words without punctuation that a worker remembers besides; they only help with new pieces.
REMEMBERED_PARTS = 800_000
#: Bytes of text that are encoded together.
BATCH_BYTES = 4 << 20

_ENCODERS: dict[tuple[type, str], object] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(kind: type, path: str):
    """The worker's own encoder of this kind, loaded once per Python process."""
    if (kind, path) not in _ENCODERS:
        _ENCODERS[kind, path] = kind(path)
    return _ENCODERS[kind, path]


def forget_pieces() -> None:
    """Drop the encoders of earlier jobs; Spark's Python workers outlive a job, and so would their memory."""
    _ENCODERS.clear()


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def vocabulary_size(path: str) -> int:
    """One more than the largest id of a tokenizer, added tokens included."""
    return max(_load(path).get_vocab(with_added_tokens=True).values()) + 1


def _byte_characters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _PieceEncoder:
    """Encodes pieces of text, most of them by the tokenizer's merges alone.

    Normalising and splitting cost the library more than the merges do.  For pieces of
    printable Latin-1 characters both are plain (no composition, no odd white space), so
    these are split here; everything else goes through the whole tokenizer.
    """

    lower = False

    def __init__(self, path: str, pattern: str):
        import regex

        self.tokenizer = _load(path)
        self.model = self.tokenizer.model
        self.split = regex.compile(pattern).findall
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)").search
        self.characters = _byte_characters()
        self.parts: dict[str, tuple[int, ...]] = {}

    def _part(self, part: str) -> tuple[int, ...]:
        ids = self.parts.get(part)
        if ids is None:
            text = part if part.isascii() and " " not in part else part.encode().decode("latin-1").translate(self.characters)
            ids = tuple([token.id for token in self.model.tokenize(text)])
            if len(part) <= LONGEST_REMEMBERED:
                self.parts[part] = ids
        return ids

    def ids(self, pieces: list[str]) -> list[Sequence[int]]:
        """The ids of each piece, without any that the tokenizer adds around a text."""
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts.clear()
        out: list = [None] * len(pieces)
        hard = []
        for n, piece in enumerate(pieces):
            if not piece.isprintable() or not piece.isascii() and max(piece) > "\xff" or self.special(piece):
                hard.append(n)
                continue
            piece = piece.lower() if self.lower else piece
            if piece.isascii() and piece.isalpha():
                out[n] = self._part(piece)
            else:
                out[n] = [i for part in self.split(piece) for i in self._part(part)]
        if hard:
            for n, found in zip(hard, self.tokenizer.encode_batch_fast([pieces[n] for n in hard], add_special_tokens=False)):
                out[n] = found.ids
        return out


class WordIds(_PieceEncoder):
    """Ids under a lower-casing tokenizer that drops white space and never joins words across it."""

    lower = True

    def __init__(self, path: str):
        super().__init__(path, r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        self.known = KnownWords(self.ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Per UTF-8 text, its ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        return [b"".join(map(self.known.__getitem__, text.split())) for text in texts]


class KnownWords(dict):
    """The packed ids of words; a word is encoded when it is first asked for."""

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        (ids,) = self.encode([word.decode("utf-8", "replace")])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = packed
        return packed


class PieceCounts(_PieceEncoder):
    """Token counts under a byte-level tokenizer that splits before a space between two words.

    A space with a visible character on both sides always starts a new token, so texts are
    cut there, and every distinct piece of a batch is encoded once.
    """

    beside_space = re.compile(r" \s|\s ")
    safe_cut = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, path: str):
        super().__init__(path, r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> tuple[str, list[str]]:
        """The text's start, and the following pieces without the space that each begins with."""
        if self.beside_space.search(text):
            first, *rest = self.safe_cut.split(text)
            return first, [piece[1:] for piece in rest]
        first, *rest = text.split(" ")
        return first, rest

    def count(self, texts: list[bytes]) -> list[int]:
        """Per UTF-8 text, the number of its tokens."""
        cut = [self.pieces(text.decode("utf-8", "replace")) for text in texts]
        known = self.known
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        new = [piece for piece in set().union(*[rest for _, rest in cut]) if piece not in known]
        known.update(zip(new, map(len, self.ids([" " + piece for piece in new]))))
        starts = self.ids([first for first, _ in cut])
        out = [len(start) + sum(map(known.__getitem__, rest)) for start, (_, rest) in zip(starts, cut)]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return out


def by_bytes(batches: Iterable[pa.RecordBatch], text: int = 1, limit: int = BATCH_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Re-cut (id, text) record batches so that each holds about ``limit`` bytes of text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, value in zip(batch.column(1 - text), batch.column(text)):
            ids.append(key.as_py())
            texts.append(value.as_py() or b"")
            size += len(texts[-1])
            if size >= limit:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def over_texts(documents: DataFrame, rows: Callable[[list, list[bytes]], pa.RecordBatch], schema: str) -> DataFrame:
    """``rows(ids, texts)`` over all documents in batches of like size; a null text counts as empty."""

    def run(batches):
        for ids, texts in by_bytes(batches):
            yield rows(ids, texts)

    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, schema)


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text (null: empty, no tokens) under a byte-level tokenizer.

    Only lengths leave the workers.  Repeated rows each get a row; other columns are ignored.
    """

    def rows(ids, texts):
        counts = encoder(PieceCounts, tokenizer).count(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())],
            ["doc_id", "n_bytes", "n_tokens"])

    return over_texts(documents, rows, "doc_id long, n_bytes long, n_tokens long")


def token_ids(documents: DataFrame, tokenizer: str, end_id: int | None = 1, width: int = 4) -> DataFrame:
    """``doc_id, ids`` of every whole text, ids as little-endian unsigned integers of ``width`` bytes.

    ``end_id`` closes each document, also one without text.  Repeated rows each get a row.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def rows(ids, texts):
        encoded = [found + end for found in encoder(WordIds, tokenizer).encode(texts)]
        if width != 4:
            encoded = [np.frombuffer(found, "<u4").astype(f"<u{width}").tobytes() for found in encoded]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(encoded, pa.binary())], ["doc_id", "ids"])

    return over_texts(documents, rows, "doc_id long, ids binary")
