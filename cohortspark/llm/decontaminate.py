"""Training documents that contain benchmark items, found by BM25 and verified by word overlap.

The benchmark is the small side: its items form an inverted index, and every passage of every
document is a query that retrieves all items it covers well enough.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.bm25 import ROUNDING, Postings, bare_word, build_postings, idf, impact, search
from cohortspark.llm.tokens import over_texts

#: Share of the five-word sequences of question and of answer that the passage must hold.
OVERLAP, SHINGLE = 0.8, 5
#: Items of one index; more items take more indexes, each shared with all workers.
INDEX_ITEMS = 20_000
#: Share of the score needed that an item's commonest words may hold without being looked up in the first bound.
COMMON = 0.4
REMEMBERED_WORDS = 500_000
UNKNOWN, NOTHING = 0, -1


def shingles(words: list[int]) -> set[tuple[int, ...]]:
    """All sequences of SHINGLE words; of fewer words, the whole sequence."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def words_of(text: str) -> list[str]:
    """The text's words in lower case, without the marks around them."""
    return [w for w in map(bare_word, text.lower().split()) if w]


def least_share(parts: list[list[int]], terms: np.ndarray, shares: np.ndarray) -> float:
    """The least part of its own score that an item can have in a passage holding enough of its sequences.

    Each missing sequence hides at most one word per place where it stands: at the item's ends
    just one is covered by no other sequence.  The heaviest words may be those.
    """
    hidden, kept = 0, 1.0
    share = dict(zip(terms.tolist(), shares.tolist()))
    for part in parts:
        places = Counter(tuple(part[i : i + SHINGLE]) for i in range(max(1, len(part) - SHINGLE + 1)))
        missing = int(len(places) * (1 - OVERLAP) + ROUNDING)
        hidden += sum(times for _, times in places.most_common(missing))
        kept = min(kept, min(sum(share[t] for t in set(sequence)) for sequence in places))
    return max(1 - float(np.sort(shares)[len(shares) - min(hidden, len(shares)) :].sum()), kept)


@dataclass
class ItemIndex:
    """Items by number, searchable by passage."""

    item_ids: list[int]
    words: dict[str, int]
    parts: list[list[set]]
    postings: dict[int, Postings]
    telling: tuple[np.ndarray, np.ndarray, np.ndarray]
    longest: int
    known: dict[str, int] = field(default_factory=dict, repr=False)

    @classmethod
    def build(cls, items: list[tuple[int, list[str]]], longest: int) -> ItemIndex:
        """Index (item_id, texts that must all be present), none of over ``longest`` words; items without a word are left out.

        Scores are scaled so that each item needs a score of 1.  That is the least a passage with enough of its sequences
        has, so the score only saves comparisons: which items are found does not depend on the others in the index.
        """
        words: dict[str, int] = {}
        split = [(i, [[words.setdefault(w, len(words) + 1) for w in words_of(t)] for t in texts]) for i, texts in items]
        split = [(i, [p for p in parts if p]) for i, parts in split if any(parts)]
        sizes = np.array([sum(map(len, parts)) for _, parts in split] or [1])
        rows = []
        for n, (_, parts) in enumerate(split):
            terms, tf = np.unique(np.concatenate(parts).astype(np.int64), return_counts=True)
            rows.append((terms, np.full(len(terms), n), impact(tf, sizes[n], sizes.mean())))
        terms, number, score = (np.concatenate(c) for c in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 3
        score = score * idf(len(split), np.bincount(terms, minlength=len(words) + 1)[terms])
        score = score / np.bincount(number, score, len(split) or 1)[number]
        ends = np.searchsorted(number, np.arange(len(split) + 1))
        for (_, parts), start, end in zip(split, ends, ends[1:]):
            score[start:end] /= least_share(parts, terms[start:end], score[start:end])
        # All but each item's commonest words, by word: where its items begin, the items, their shares.
        order = np.lexsort((score, number))
        run = np.cumsum(score[order])
        first = np.flatnonzero(np.diff(number[order], prepend=-1))
        run -= np.repeat((run - score[order])[first], np.diff(np.append(first, len(order))))
        kept = order[run > COMMON]
        kept = kept[np.argsort(terms[kept], kind="stable")]
        begins = np.searchsorted(terms[kept], np.arange(len(words) + 2))
        return cls([i for i, _ in split], words, [[shingles(p) for p in parts] for _, parts in split],
                   build_postings(terms, number, score), (begins, number[kept], score[kept]), max(longest, 1))

    def numbers(self, text: str) -> np.ndarray:
        """The text's words as numbers, UNKNOWN for those in no item."""
        raw = text.lower().split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for word in {word for word in raw if word not in known}:
            bare = bare_word(word)
            known[word] = self.words.get(bare, UNKNOWN) if bare else NOTHING
        found = np.fromiter(map(known.__getitem__, raw), np.int64, len(raw))
        return found[found != NOTHING]

    def held_by(self, texts: list[str]) -> list[tuple[int, int, float]]:
        """(text, item, share of the item's sequences found) for every item that a text holds, by number."""
        split = [self.numbers(text) for text in texts]
        step = self.longest
        # An item spans at most ``step`` words, so it lies within one of the passages of twice that length.
        # Passages of all texts are numbered in a row; the one after a text's last stays empty.
        begins = np.cumsum([0, *(len(words) // step + 2 for words in split)])
        place = np.concatenate([start + np.arange(len(words)) // step for start, words in zip(begins, split)] or [np.zeros(0, np.int64)])
        out: dict[tuple[int, int], float] = {}
        for n in self._promising(np.concatenate(split or [place]), place):
            text = int(np.searchsorted(begins, n, "right")) - 1
            at = int(n - begins[text]) * step
            passage = split[text][at : at + 2 * step]
            terms = [t for t in np.unique(passage).tolist() if t in self.postings]
            found = search([(self.postings[t], 1.0) for t in terms], floor=1.0)
            held = shingles(passage.tolist()) if found else set()
            for _, item in found:
                shares = [len(part & held) / len(part) if len(next(iter(part))) == SHINGLE else float(self._has(passage, part)) for part in self.parts[item]]
                if min(shares) >= OVERLAP:
                    out[text, item] = max(out.get((text, item), 0.0), min(shares))
        return [(text, item, share) for (text, item), share in out.items()]

    def _promising(self, words: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Passages whose telling words leave it possible that some item is covered."""
        begins, items, shares = self.telling
        size = begins[words + 1] - begins[words]
        words, place, size = words[size > 0], place[size > 0], size[size > 0]
        if not len(words):
            return np.zeros(0, np.int64)
        each = np.repeat(np.arange(len(words)), size)
        at = begins[words][each] + np.arange(len(each)) - (np.cumsum(size) - size)[each]
        count = len(self.item_ids)
        here = place[each] * count + items[at]
        pairs, which = np.unique(np.concatenate([here, np.maximum(here - count, 0)]), return_inverse=True)
        bound = np.bincount(which, np.concatenate([shares[at], shares[at]]))
        return np.unique(pairs[bound >= 1 - COMMON - ROUNDING] // count)

    @staticmethod
    def _has(passage: np.ndarray, part: set) -> bool:
        """Whether the passage holds a part that is shorter than a full sequence."""
        (whole,) = part
        views = np.lib.stride_tricks.sliding_window_view(passage, len(whole)) if len(passage) >= len(whole) else np.zeros((0, len(whole)))
        return bool((views == np.array(whole)).all(1).any())


def contaminated(documents: DataFrame, items: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """``doc_id, item_id, overlap`` for every benchmark item that a document holds.

    ``items`` has ``item_id``, ``question`` and perhaps ``answer``; where both are given, both must
    be found in one passage.  Null and wordless texts hold nothing and are held by nothing.
    An item is held if a passage of twice the longest item's words has OVERLAP of its sequences of SHINGLE words.
    Items are indexed ``index_items`` at a time, which changes no result; each index is shared with the workers.
    """
    parts = ["question", "answer"] if "answer" in items.columns else ["question"]

    def lengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(words_of(t or "")) for t in batch.column(0).to_pylist()], pa.int64())], ["words"])

    longest = items.select(F.concat_ws(" ", *parts)).mapInArrow(lengths, "words long").agg(F.max("words")).first()[0] or 1
    shards = -(-items.count() // index_items) or 1
    out = None
    for shard in range(shards):
        mine = items.where(F.pmod(F.xxhash64("item_id", *parts), F.lit(shards)) == shard)
        rows = sorted({(r.item_id, *[r[p] or "" for p in parts]) for r in mine.where("item_id is not null").collect()})  # one index
        shared = documents.sparkSession.sparkContext.broadcast(ItemIndex.build([(i, list(t)) for i, *t in rows], longest))

        def find(ids, texts, shared=shared):
            index = shared.value
            found = [(ids[t], index.item_ids[n], share) for t, n, share in index.held_by([text.decode("utf-8", "replace") for text in texts])]
            return pa.RecordBatch.from_pylist([{"doc_id": d, "item_id": i, "overlap": s} for d, i, s in found], pa.schema(
                [("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64())]))

        hits = over_texts(documents, find, "doc_id long, item_id long, overlap double")
        out = hits if out is None else out.unionByName(hits)
    return out
