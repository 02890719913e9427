"""Spelling variants: words one edit apart, grouped under the most frequent form.

Of the two-letter grams of a word, one edit destroys at most one of two that don't overlap.  So each
word looks up two such grams, its pivots, among the rarest grams of all other words.  Where a surviving
pivot can stand in the other word, how long that word can be, and which letters around it must be the
same follow from the edit as well, so that even a gram of very many words leads to few comparisons.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import written

#: Latin letters; only A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Shorter words have less than three grams, and so perhaps no two that don't overlap.
SHORTEST = 4
#: Rare grams by which a word is found.  Of any three, two don't overlap.
PREFIX = 3
#: Letters beside those up to a pivot that two words must share to be compared.
COMPARED = 4


def word_counts(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters of all whole texts, A-Z lower-cased, with their occurrences."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"([{LETTERS}]{{{min_length},}})"), F.lit(1))
    words = documents.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def pivots(grams: list[tuple[int, int]]) -> list[int]:
    """Places of the two grams that don't overlap and are rarest together, from (place, frequency) by place.

    ``best[k]`` is the cheapest choice of k grams among those that end before the one at hand.
    """
    best: list[tuple[float, list[int]]] = [(0, []), (float("inf"), []), (float("inf"), [])]
    waiting: list[tuple[int, list[tuple[float, list[int]]]]] = []
    for place, frequency in grams:
        while waiting and waiting[0][0] <= place - 2:
            best = [min(a, b) for a, b in zip(best, waiting.pop(0)[1])]
        taken = [best[0], *[(cost + frequency, chosen + [place]) for cost, chosen in best[:2]]]
        waiting.append((place, taken))
    for _, taken in waiting:
        best = [min(a, b) for a, b in zip(best, taken)]
    return best[2][1]


def untouched(word: str, place: int, shares: tuple[int, ...]) -> list[str]:
    """What an edit behind the gram at ``place`` leaves alone: all letters up to the gram's end, and of the rest
    either the next few or the last few.  ``shares`` says how many; half the shorter word's rest is always safe."""
    start, rest = word[: place + 2], word[place + 2 :]
    return [f"{start} {rest[:k]}" for k in shares] + [f"{start}-{rest[len(rest) - k :]}" for k in shares]


def safe_letters(rest: int) -> int:
    return min(COMPARED, max(rest, 0) // 2)


def asking_keys(word: str, first: int, second: int) -> list[str]:
    """Keys of all words one edit from ``word``: either the edit is behind its first pivot, or before its second.

    The second case is the first one read backwards.
    """
    keys = []
    for letters, place, side in ((word, first, ">"), (word[::-1], len(word) - 2 - second, "<")):
        for length in (len(word) - 1, len(word), len(word) + 1):
            share = safe_letters(min(length, len(word)) - place - 2)
            keys += [f"{side}{length}{key}" for key in untouched(letters, place, (share,))]
    return keys


def answering_keys(word: str, places: list[int]) -> list[str]:
    """Keys under which ``word`` is found by its rare grams, whether the asking word is shorter or not."""
    keys = []
    for letters, side in ((word, ">"), (word[::-1], "<")):
        for at in places:
            place = at if side == ">" else len(word) - 2 - at
            rest = len(word) - place - 2
            shares = tuple({safe_letters(rest), safe_letters(rest - 1)})
            keys += [f"{side}{len(word)}{key}" for key in untouched(letters, place, shares)]
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of distinct ``words`` (``word, n``) exactly one edit apart, both ways round.

    An edit is one inserted, deleted or replaced letter.  Words need at least SHORTEST letters.  The
    word whose rare grams end sooner looks up its pivots: a pivot that survives the edit is then
    among the other's rare grams.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("gram"))
    # At most the square of the number of letters, about 8,000.
    counts = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    shared = words.sparkSession.sparkContext.broadcast({r.gram: (rank, r["count"]) for rank, r in enumerate(counts)})

    def keyed(asking: bool) -> DataFrame:
        def run(batches):
            known = shared.value
            for batch in batches:
                keys, last = [], []
                for word in batch.column(0).to_pylist():
                    grams = [(*known[word[i : i + 2]], i) for i in range(len(word) - 1)]
                    last.append(sorted(grams)[PREFIX - 1][0])
                    rare = [(i, count) for rank, count, i in grams if rank <= last[-1]]  # a repeated gram with every place
                    keys.append(asking_keys(word, *pivots(rare)) if asking else answering_keys(word, [i for i, _ in rare]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(last, pa.int32()), pa.array(keys, pa.list_(pa.string()))],
                    ["word", "n", "last", "keys"])

        rows = words.select("word", "n").mapInArrow(run, "word string, n long, last int, keys array<string>")
        return rows.select("word", "n", "last", F.explode("keys").alias("key")).withColumn("key", F.xxhash64("key"))

    # Every word has many keys, which estimates from the size of ``words`` miss: neither side is to be broadcast.
    found = keyed(False).toDF("near", "near_n", "near_last", "key").hint("merge")
    pairs = keyed(True).join(found, "key").where((F.col("last") <= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1))
    one_way = pairs.select("word", "n", "near", "near_n")
    other_way = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return one_way.unionByName(other_way).distinct().select("word", "near", "near_n")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    ``form`` is the most frequent word one edit away (of equally frequent ones the first by code
    point), if it occurs ``times`` as often; ``root`` follows forms to the last.  ``n_near`` counts all
    words one edit away.  Null and wordless texts have no words; an empty table gives no row.
    """
    if min_length < SHORTEST or times < 2:
        raise ValueError(f"words need at least {SHORTEST} letters, and forms at least twice the occurrences")
    words = written(word_counts(documents, min_length, min_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    # Compressed files of words are small beside what a broadcast of them takes, so these joins are merges too.
    linked = written(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is at least ``times`` as frequent as the last, so chains are short; every pass doubles what is followed.
    longest, most = 0, linked.agg(F.max("n")).first()[0] or 0
    while most >= times:
        longest, most = longest + 1, most // times
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(longest - 1, 0).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return linked.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
