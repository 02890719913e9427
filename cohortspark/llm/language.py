"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text's features are the character n-grams of its words.  Each n-gram hashes to a row of an
embedding table; the text is the mean of its rows, and a linear softmax names the language.
Since everything after the mean is linear, the fitted tables collapse into one vector of class
scores per n-gram, and a worker adds up each distinct word only once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import written
from cohortspark.llm.tokens import forget_pieces, over_texts

BUCKETS = 1 << 16
LONGEST_GRAM = 4
UNKNOWN = "und"
#: Documents the model learns from, those with the least hash of their id.  Each gives two
#: examples, the whole text and a few words of it, so that short texts are known as well.  They
#: are counted in the tasks; the driver gets at most BUCKETS counts for each.
TRAINING_DOCUMENTS = 2000
REMEMBERED_WORDS = 200_000


def word_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The embedding rows of the words' character n-grams, marked at both ends, and the word of each.

    Only letters count; a word without any has no n-gram.
    """
    marked = [f"<{w if w.isalpha() else ''.join(filter(str.isalpha, w))}>" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    word = np.repeat(np.arange(len(words)), sizes)
    real = np.repeat(sizes > 2, sizes)
    rows, owners, code = [], [], np.full(len(letters), 2166136261, np.uint32)
    for n in range(LONGEST_GRAM):
        code = (code[: len(letters) - n] ^ letters[n:]) * np.uint32(16777619)
        inside = real[n:] & (word[n:] == word[: len(letters) - n])
        rows.append(((code ^ code >> np.uint32(15)) % BUCKETS)[inside])
        owners.append(word[n:][inside])
    return np.concatenate(rows).astype(np.int64), np.concatenate(owners)


@dataclass
class LanguageModel:
    """``scores[bucket]`` are the class scores that one n-gram adds to the mean; ``threshold`` is the least accepted score.

    ``familiar[bucket]`` is the log of how much more often than chance an n-gram stands in some known language.  Texts whose
    mean is below ``least_familiar`` are in none of them, however much likelier one is than the others.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    familiar: np.ndarray
    least_familiar: float = -np.inf
    temperature: float = 1.0
    threshold: float = 0.0
    known: dict[str, int] = field(default_factory=dict, repr=False)
    sums: list[np.ndarray] = field(default_factory=list, repr=False)

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class scores of each text, how familiar it is, and whether it has a letter."""
        words = [text.lower().split() for text in texts]
        known = self.known
        if len(known) > REMEMBERED_WORDS or not self.sums:
            known.clear()
            self.sums = [np.zeros((0, len(self.languages) + 2))]
        new = [word for word in set().union(*words) if word not in known]
        rows, owners = word_buckets(new)
        found = [np.bincount(owners, column[rows], len(new)) for column in (*self.scores.T, self.familiar)]
        known.update(zip(new, range(len(known), len(known) + len(new))))
        self.sums = [np.concatenate([*self.sums, np.stack([*found, np.bincount(owners, minlength=len(new))], 1)])]
        total = np.array([self.sums[0][list(map(known.__getitem__, w))].sum(0) for w in words])
        lettered = total[:, -1] > 0
        mean = total[:, :-1] / np.maximum(total[:, -1:], 1)
        return self.bias + mean[:, :-1], mean[:, -1], lettered

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text the likeliest language, its calibrated probability and whether to accept it; ``und``, 0 and False without a letter."""
        logits, familiar, lettered = self.logits(texts)
        p = softmax(logits / self.temperature)
        best, score = p.argmax(1), p.max(1)
        accepted = lettered & (score >= self.threshold) & (familiar >= self.least_familiar)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, score, 0.0), accepted


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dims: int = 8, steps: int = 500,
        rate: float = 2.0, batch: int = 32, seed: int = 7) -> LanguageModel:
    """Train on (buckets, counts) per text by stochastic gradient descent, then calibrate on a fifth held back.

    Few texts are gone through more often, so that about ``steps`` batches are seen in any case.

    The temperature makes the held-back probabilities fit; texts scoring below all but one
    in a thousand of the right ones held back are rejected, and never one scoring over one and a
    half times chance: texts unlike any training text stay near chance.  Likewise, texts are rejected that are less
    familiar than the middle of those held back by over one and a half times what all but one in a thousand are.
    """
    languages = sorted(set(labels))
    y = np.array([languages.index(label) for label in labels])
    x = [(rows, n / n.sum()) for rows, n in features]
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (BUCKETS, dims))
    seen = np.zeros(BUCKETS, bool)
    weights, bias = random.normal(0, 0.1, (dims, len(languages))), np.zeros(len(languages))
    order = random.permutation(len(x))
    held, train = np.split(order, [len(x) // 5])
    epochs = -(-steps * batch // max(len(train), 1))
    for epoch in range(epochs if len(train) else 0):
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(train), batch):
            part = train[start : start + batch]
            rows = np.concatenate([x[i][0] for i in part])
            share = np.concatenate([x[i][1] for i in part])
            ends = np.concatenate([[0], np.cumsum([len(x[i][0]) for i in part])[:-1]])
            text = np.repeat(np.arange(len(part)), [len(x[i][0]) for i in part])
            mean = np.add.reduceat(table[rows] * share[:, None], ends)
            error = softmax(mean @ weights + bias)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = error @ weights.T
            weights -= step * mean.T @ error
            bias -= step * error.sum(0)
            touched, at = np.unique(rows, return_inverse=True)
            change = share[:, None] * back[text]
            for d in range(dims):
                table[touched, d] -= step * len(part) * np.bincount(at, change[:, d])
            seen[touched] = True
        train = random.permutation(train)
    table[~seen] = 0  # n-grams of no training text say nothing
    scores = table @ weights
    often = np.zeros((len(languages), BUCKETS))
    for i in train:
        often[y[i], x[i][0]] += x[i][1]
    often /= np.maximum(often.sum(1, keepdims=True), 1)
    familiar = np.log(often.max(0) * BUCKETS + 0.01)
    model = LanguageModel(languages, scores, bias, familiar)
    if len(held) >= 20:
        known = np.array([familiar[x[i][0]] @ x[i][1] for i in held])
        model.least_familiar = float(np.median(known) - 1.5 * (np.median(known) - np.quantile(known, 0.001)))
        logits = np.array([(scores[x[i][0]] * x[i][1][:, None]).sum(0) + bias for i in held])
        right = lambda t: softmax(logits / t)[np.arange(len(held)), y[held]]
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=lambda t: -np.log(right(t) + 1e-12).mean()))
        sure = right(model.temperature)[logits.argmax(1) == y[held]]
        model.threshold = float(min(0.5, 1.5 / len(languages), np.quantile(sure, 0.001))) if len(sure) else 0.0
    return model


def train_language_model(documents: DataFrame, lang: Column, eligible: Column, rows: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Fit on ``rows`` eligible documents with a language and a letter; None if there is no such document.

    Each language gets an equal share of the rows, as far as it has them.
    """
    # Only these very rows teach: others may share their doc_id.
    labelled = documents.where(eligible & lang.isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    keys = written(labelled.select("doc_id", lang.alias("lang")).distinct(), "labelled")
    kinds = keys.select("lang").distinct().count()
    if not kinds:
        return None
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = keys.select("*", place.alias("place")).where(F.col("place") <= -(-rows // kinds)).orderBy("place", "lang").limit(rows)
    chosen = labelled.select("doc_id", "text", lang.alias("lang")).join(F.broadcast(ids), ["doc_id", "lang"])  # at most ``rows`` ids

    def count(batches):
        for batch in batches:
            rows = []
            for doc_id, text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = [w for w in text.lower().split() if any(map(str.isalpha, w))]
                at = zlib.crc32(str(doc_id).encode())
                for part in (words, words[at % len(words) :][: 1 + at % 5]):
                    buckets, counts = np.unique(word_buckets(part)[0], return_counts=True)
                    rows.append((doc_id, label, buckets.astype("<u4").tobytes(), counts.astype("<u4").tobytes()))
            kinds = (pa.int64(), pa.string(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "lang", "buckets", "counts"])

    sample = sorted(chosen.select("doc_id", "text", "lang").mapInArrow(count, "doc_id long, lang string, buckets binary, counts binary").collect())
    return fit([(np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.counts, "<u4")) for r in sample], [r.lang for r in sample])


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every whole text.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted, and so is
    everything if there is no model.
    """
    # A broadcast of fixed size: one row of scores per bucket.
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(ids, texts):
        held = shared.value
        nothing = [UNKNOWN] * len(ids), np.zeros(len(ids)), np.zeros(len(ids), bool)
        names, scores, accepted = held.predict([t.decode("utf-8", "replace") for t in texts]) if held else nothing
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["doc_id", "lang_pred", "score", "accepted"])

    return over_texts(documents, rows, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def only_accepted(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``documents`` whose language the model accepts, with all their columns; none without a model."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size, as above

    def keep(batches):
        held = shared.value
        forget_pieces()
        for batch in batches:
            for at in range(0, batch.num_rows if held else 0, 500):
                part = batch.slice(at, 500)
                yield part.filter(pa.array(held.predict([text or "" for text in part.column("text").to_pylist()])[2]))
        if held:
            held.known.clear()
            held.sums.clear()

    return documents.mapInArrow(keep, documents.schema)
