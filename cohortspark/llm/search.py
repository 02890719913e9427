"""Exact top-k BM25 search of a document table by many queries at once.

Each task indexes its own share of the documents and scores it for every query.  All shares use
the same corpus-wide statistics, so their scores compare and the best of each share hold the best
of all.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.bm25 import Shard, bare_word, idf, impact
from cohortspark.session import written
from cohortspark.llm.tokens import over_texts

#: Terms of queries that are shared with the workers at a time; further queries take further passes.
BLOCK_TERMS = 6_000_000
#: Scores, of all documents of a share for some queries, that are held at a time.
STEP_SCORES = 1_000_000
REMEMBERED_WORDS = 200_000
#: Words that a task's share of the documents should hold at least; it holds about twice as many at most.
SHARE_WORDS = 2_000_000
#: Each pass over the documents searches so many times more of them than all passes before it.
WIDER = 8


class WordNumbers(dict):
    """Numbers bare words from 1 on, the given terms first, and cleans each distinct word once."""

    def __init__(self, terms: Iterable[str] = ()):
        self.terms = ["", *terms]
        super().__init__(zip(self.terms, range(len(self.terms))))

    def __missing__(self, word: str) -> int:
        bare = bare_word(word)
        if bare == word:
            self.terms.append(word)
        self[word] = number = len(self.terms) - 1 if bare == word else self[bare]
        return number

    def of(self, text: bytes) -> np.ndarray:
        """The numbers of a text's words in order; what has no letter or digit is no word."""
        raw = text.decode("utf-8", "replace").lower().split()
        numbers = np.fromiter(map(self.__getitem__, raw), np.int32, len(raw))
        return numbers[numbers > 0]


def corpus_statistics(documents: DataFrame) -> tuple[int, float, DataFrame]:
    """Number of documents, their mean length in words, and ``term, df`` over all of them."""

    def count(batches):
        def rows():
            # The empty term carries the number of documents and of all their words.
            n = len(words.terms)
            return pa.RecordBatch.from_arrays([pa.array(words.terms, pa.string()), pa.array(df[:n]), pa.array([length] + [None] * (n - 1), pa.int64())], ["term", "df", "words"])

        words, df, length = WordNumbers(), np.zeros(1, np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                found = words.of(value.as_py())
                if len(df) < len(words.terms):
                    df = np.append(df, np.zeros(len(words.terms), np.int64))
                df[found] += 1  # once for each distinct number
                df[0] += 1
                length += len(found)
            if len(words.terms) > REMEMBERED_WORDS:
                yield rows()
                words, df, length = WordNumbers(), np.zeros(1, np.int64), 0
        yield rows()

    texts = documents.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    totals = written(texts.mapInArrow(count, "term string, df long, words long").groupBy("term").agg(F.sum("df").alias("df"), F.sum("words").alias("words")), "terms")
    all_of = totals.where("term = ''").first()
    n, words = (all_of.df, all_of.words) if all_of else (0, 0)
    return n, max(words / n, 1.0) if n else 1.0, totals.where("term != ''").select("term", "df")


def text_queries(documents: DataFrame, df: DataFrame) -> DataFrame:
    """``query_id, term, df``: every distinct word of each whole text.

    Those found in no other document cannot find one and are left out.
    """

    def rows(ids, texts):
        words = WordNumbers()
        found = [np.unique(words.of(text)) for text in texts]
        terms = pa.array(words.terms, pa.string()).take(pa.array(np.concatenate(found)))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(f) for f in found]), pa.int64()), terms], ["query_id", "term"])

    return over_texts(documents, rows, "query_id long, term string").join(df.where("df > 1"), "term").select("query_id", "term", "df")


def search_shares(documents: DataFrame, queries: pa.Table, floors: dict[int, float], n: int, mean_length: float, k: int,
                  most_words: int) -> DataFrame:
    """``query_id, doc_id, score``: the ``k`` best other documents of each share for each query of ``queries`` (``term, df, query_ids``).

    A task indexes its documents in shares of about ``most_words`` words, one after the other, so its memory doesn't
    depend on how many documents it reads.  Documents that score less than the query's floor, if it has one, are left out.
    """
    asking = queries["query_ids"].combine_chunks()
    ids = asking.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    query_ids, begins = np.unique(ids[order], return_index=True)
    # Terms are numbered from 1 on, in the order of the table.
    asked = np.repeat(np.arange(1, len(queries) + 1, dtype=np.int32), asking.value_lengths().to_numpy())[order]
    weights = np.append(0.0, idf(n, queries["df"].to_numpy()))
    least = [floors.get(q, 0.0) for q in query_ids.tolist()]
    shared = documents.sparkSession.sparkContext.broadcast((queries["term"].to_pylist(), weights, asked, query_ids, begins, least))

    def run(batches):
        vocabulary, weights, asked, query_ids, begins, least = shared.value
        texts, least = np.split(asked, begins[1:]), list(least)

        def best(doc_ids, terms, tf, held, lengths):
            terms, tf, held, lengths = (np.frombuffer(a, np.int32) for a in (terms, tf, held, lengths))
            # Numbers follow the ids, so equal scores fall to the lower doc_id in every share.
            doc_ids = np.array(doc_ids)
            order = np.argsort(doc_ids, kind="stable")
            doc_ids = doc_ids[order]
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            shard = Shard(terms, np.repeat(place, held), impact(tf, np.repeat(lengths, held), mean_length) * weights[terms], len(weights))
            own = list(zip(np.searchsorted(doc_ids, query_ids), np.searchsorted(doc_ids, query_ids, "right")))
            step = STEP_SCORES // shard.size or 1
            for at in range(0, len(texts), step):
                hits = shard.search(texts[at : at + step], k, least[at : at + step], own[at : at + step])
                for query, (scores, _) in enumerate(hits, at):
                    if len(scores) == k:  # later documents of this task must reach the k-th best
                        least[query] = max(least[query], float(scores[-1]))
                found = np.repeat(query_ids[at : at + step], [len(scores) for scores, _ in hits])
                scores, places = (np.concatenate(c) for c in zip(*hits))
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(doc_ids[places]), pa.array(scores)], ["query_id", "doc_id", "score"])

        words, share, size = WordNumbers(vocabulary), ([], *(array("i") for _ in range(4))), 0
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words.of(value.as_py())
                mine, times = np.unique(found[found <= len(vocabulary)], return_counts=True)
                doc_ids, terms, tf, held, lengths = share
                terms.frombytes(mine.tobytes())
                tf.frombytes(times.astype(np.int32).tobytes())
                held.append(len(mine))
                lengths.append(len(found))
                doc_ids.append(doc_id)
                size += len(found)
                if size >= most_words and terms:
                    yield from best(*share)
                    share, size = ([], *(array("i") for _ in range(4))), 0
                if len(words) > len(vocabulary) + REMEMBERED_WORDS:
                    words = WordNumbers(vocabulary)
        del words
        if share[1]:
            yield from best(*share)

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "query_id long, doc_id long, score double")


def best_ranked(hits: DataFrame) -> DataFrame:
    return hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")))


def top_documents(documents: DataFrame, is_query: Column, k: int = 10, block_terms: int = BLOCK_TERMS,
                  share_words: int = SHARE_WORDS) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best other documents for each document where ``is_query``.

    Scores are BM25 over all distinct words of the query's whole text; equal scores rank by doc_id.
    Documents without a word find nothing and are not found.

    Every share could return ``k`` documents for every query, which for many shares is far more than
    is wanted.  So a small part of the documents is searched first, then ever larger ones, and what
    scores less than the k-th best so far is not returned.
    """
    n, mean_length, df = corpus_statistics(documents)
    asking = documents.where(is_query & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    queries = written(text_queries(asking, df), "queries")
    blocks = -(-queries.count() // block_terms) or 1
    shares = n * mean_length / share_words
    passes = int(math.log(max(shares, 1), WIDER))
    bins = WIDER**passes
    found = None
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        mine = mine.groupBy("term").agg(F.first("df").alias("df"), F.collect_list("query_id").alias("query_ids")).toArrow()  # about block_terms numbers
        hits, floors, done = None, {}, 0
        for upto in (WIDER**step for step in range(passes + 1)):
            part = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(bins)).between(done, upto - 1)) if passes else documents
            part = part.coalesce(math.ceil(shares * (upto - done) / bins) or 1)
            new = search_shares(part, mine, floors, n, mean_length, k, 2 * share_words)
            if upto < bins:
                new = written(new, "hits")
            hits = new if hits is None else hits.unionByName(new)
            if upto < bins:
                last = best_ranked(hits).where(F.col("rank") == k).select("query_id", "score").toArrow()  # one row per query
                floors = dict(zip(*(c.to_pylist() for c in last.columns)))
            done = upto
        found = hits if found is None else found.unionByName(hits)
    return best_ranked(found).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
