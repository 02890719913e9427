"""In-memory BM25 indexes, searched exactly.

:func:`search` is block-max WAND: it moves cursors document by document and suits few, selective queries.
:class:`Shard` scores all its documents for many queries at once and suits queries of many words.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterable

import numpy as np

K1, B = 1.2, 0.75
#: Postings that share one maximum.
BLOCK = 64
#: A term is common in a shard if more than one in so many of its documents hold it.
COMMON = 16
#: Bounds and scores add up the same numbers in different orders.
ROUNDING = 1e-9


def idf(documents, df, log=np.log):
    """The weight of a term that ``df`` of all documents hold; ``log`` suits the kind of argument, arrays or columns."""
    return log((documents - df + 0.5) / (df + 0.5) + 1)


def impact(tf, length, mean_length):
    """What a term's frequency in a document of this length counts, from 0 to ``K1 + 1``."""
    return tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean_length))


def bare_word(word: str) -> str:
    """A word without punctuation and symbols; empty if nothing is left."""
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


class Postings:
    """One term's documents in ascending order, their impacts, and the largest impact of each block."""

    __slots__ = ("ids", "impacts", "last", "best", "top")

    def __init__(self, ids: list[int], impacts: list[float]):
        self.ids, self.impacts = ids, impacts
        self.last = [ids[min(n + BLOCK, len(ids)) - 1] for n in range(0, len(ids), BLOCK)]
        self.best = [max(impacts[n : n + BLOCK]) for n in range(0, len(ids), BLOCK)]
        self.top = max(self.best)


def build_postings(terms: np.ndarray, ids: np.ndarray, impacts: np.ndarray) -> dict[int, Postings]:
    """Postings per term from rows (term, document number, impact)."""
    order = np.lexsort((ids, terms))
    terms, ids, impacts = terms[order], ids[order].tolist(), impacts[order].tolist()
    starts = np.flatnonzero(np.diff(terms, prepend=-1)).tolist()
    return {int(terms[a]): Postings(ids[a:b], impacts[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])}


def search(query: Iterable[tuple[Postings, float]], k: int | None = None, floor: float = 0.0) -> list[tuple[float, int]]:
    """The ``k`` best (score, document) of at least ``floor``, ties by the lower number; all of them without ``k``.

    ``query`` pairs postings with their weights.  Whole blocks whose maxima cannot reach the
    k-th best score so far are skipped; no document that could still count is.
    """
    cursors = [[p.ids[0], 0, p, w] for p, w in query]  # current document, its place, postings, weight
    found: list[tuple[float, int]] = []
    least = floor - ROUNDING

    def advance(past: int, to: int) -> None:
        """Move every cursor up to document ``past`` on to ``to`` or later."""
        for c in cursors:
            if c[0] <= past:
                c[1] = bisect_left(c[2].ids, to, c[1])
                c[0] = c[2].ids[c[1]] if c[1] < len(c[2].ids) else -1
        cursors[:] = [c for c in cursors if c[0] >= 0]

    while cursors:
        cursors.sort(key=lambda c: c[0])
        bound, pivot = 0.0, None
        for c in cursors:
            bound += c[3] * c[2].top
            if bound >= least:
                pivot = c[0]
                break
        if pivot is None:
            break
        bound, beyond = 0.0, None
        for c in cursors:
            if c[0] > pivot:
                beyond = c[0] if beyond is None else min(beyond, c[0])
                break
            block = bisect_left(c[2].last, pivot)
            if block < len(c[2].last):
                bound += c[3] * c[2].best[block]
                end = c[2].last[block] + 1
                beyond = end if beyond is None else min(beyond, end)
        if bound < least:
            advance(pivot, pivot + 1 if beyond is None else beyond)
        elif cursors[0][0] < pivot:
            advance(pivot - 1, pivot)
        else:
            score = sum(c[3] * c[2].impacts[c[1]] for c in cursors if c[0] == pivot)
            if score >= floor - ROUNDING:
                if k is None:
                    found.append((score, -pivot))
                else:
                    (heapq.heappush if len(found) < k else heapq.heappushpop)(found, (score, -pivot))
                    if len(found) == k:
                        least = max(floor, found[0][0]) - ROUNDING
            advance(pivot, pivot + 1)
    return [(score, -n) for score, n in sorted(found, reverse=True)]


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges from ``starts`` to ``ends``, range by range."""
    sizes = ends - starts
    shifts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return np.arange(len(shifts)) + shifts


class Shard:
    """Documents numbered from 0, scored as a whole for many queries; ``impacts`` include the terms' weights.

    What common terms add comes from a product of dense matrices, the rest from the postings of the rarer terms.
    Both are of single precision, so whatever may count within their error is scored again in double.
    """

    def __init__(self, terms: np.ndarray, ids: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.argsort(ids.astype(np.int64) * n_terms + terms)
        self.terms, ids, self.impacts = terms[order], ids[order], impacts[order]
        self.size = int(ids[-1]) + 1 if len(ids) else 0
        self.of_document = np.searchsorted(ids, np.arange(self.size + 1))
        df = np.bincount(self.terms, minlength=n_terms)
        common = df * COMMON > self.size
        # Row 0 stays empty and stands for all rarer terms.
        self.row = np.where(common, np.cumsum(common), 0)
        self.dense = np.zeros((np.count_nonzero(common) + 1, self.size), np.float32)
        rare = ~common[self.terms]
        self.dense[self.row[self.terms[~rare]], ids[~rare]] = self.impacts[~rare]
        order = np.flatnonzero(rare)
        order = order[np.argsort(self.terms[order].astype(np.int64) * self.size + ids[order])]
        # Number and impact lie in one word, so that a posting is fetched in one step.
        self.rare = np.empty((len(order), 2), np.int32)
        self.rare[:, 0], self.rare[:, 1] = ids[order], self.impacts[order].astype(np.float32).view(np.int32)
        self.rare = self.rare.view(np.int64).ravel()
        self.ends = np.cumsum(np.where(common, 0, df))
        self.begins = self.ends - np.where(common, 0, df)
        self.asked = np.zeros(n_terms)
        #: Twice the largest relative error of a sum over all rows, with room to spare.
        self.slack = 1 - len(self.dense) * 2.0**-22

    def search(self, queries: list[np.ndarray], k: int, floors: Iterable[float], own: Iterable[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, an array of distinct terms, scores and numbers of the ``k`` best documents of at least its floor, ties by the lower number.

        ``own`` has the range of documents that each query leaves out.
        """
        asked = np.zeros((len(queries), len(self.dense)), np.float32)
        for row, terms in zip(asked, queries):
            row[self.row[terms]] = 1
        return [self.best(terms, scores, k, *limits) for terms, scores, *limits in zip(queries, asked @ self.dense, floors, own)]

    def best(self, terms: np.ndarray, scores: np.ndarray, k: int, floor: float, own: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for ``terms``, given what the common ones add to each score."""
        found = self.rare.take(spans(self.begins[terms], self.ends[terms]))
        scores = scores + np.bincount(found.view(np.int32)[::2], found.view(np.float32)[1::2], self.size)
        scores[slice(*own)] = 0
        ids = np.flatnonzero(scores > max(floor * self.slack - ROUNDING, 0))
        if len(ids) > k:
            near = scores[ids]
            ids = ids[near >= np.partition(near, -k)[-k] * self.slack]
        # Summed in the order of the terms, so that equal texts have equal scores.
        begins, ends = self.of_document[ids], self.of_document[ids + 1]
        at = spans(begins, ends)
        self.asked[terms] = 1
        scores = np.bincount(np.repeat(np.arange(len(ids)), ends - begins), self.impacts[at] * self.asked[self.terms[at]], len(ids))
        scores = scores.astype(float)  # without any document they are integers
        self.asked[terms] = 0
        order = np.lexsort((ids, -scores))[:k]
        order = order[scores[order] >= floor - ROUNDING]
        return scores[order], ids[order]
