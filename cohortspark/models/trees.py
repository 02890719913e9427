"""Regression trees grown from histograms: AdaBoost.R2 and random forests, for all folds of a search at once.

Features are cut into bins at quantiles of the training rows, and the binned rows are packed into blocks of numbers.
One pass over the blocks adds up, for every tree that is growing, the weights and labels per bin of its open nodes.
The sums of one tree meet in one task, which picks the best splits, and only those return.  So a level of all trees
of a search costs one pass, and what moves depends on nodes and bins, not on rows.

A forest draws its row weights in each pass from a hash of the row's key.  Boosting keeps them beside the rows, so that
a round evaluates the last tree only.  A lost executor costs a reread of its blocks and the trees of a few rounds, and
results don't depend on the partitions.

AdaBoost.R2 (Drucker, 1997) with linear loss: each round fits a depth-limited tree on the current row weights, scales
absolute errors by their maximum, and stops when the weighted error reaches 0 or 0.5.  Otherwise the tree votes with
``rate * ln(1 / beta)``, ``beta = E / (1 - E)``, and weights are multiplied by ``beta ** ((1 - loss) * rate)``.  The
ensemble predicts the weighted median of its trees.  A forest draws rows with replacement and predicts the mean.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import cut_lineage

CUTS = 255
#: Rows of a design in one partition; designs fitted together have as many times more, and keep as many tasks busy.
ROWS_PER_PARTITION = 100_000
#: Rows for which the predictions of all trees of an ensemble are held at a time.
ROWS_SCORED = 20_000
SUMS_PER_TASK = 2_000_000
#: Features of few bins are counted together, in one table of all combinations of their bins, up to this many.
COMBINED_BINS = 4096
#: Rounds after which boosting derives its row weights from all trees, so that a lost one is never many steps away.
ROUNDS_KEPT = 10
LEAF = -1


@dataclass
class Tree:
    """A tree as parallel lists: node i sends ``x[feature] <= threshold`` to node ``left[i]``, the rest to the next one."""

    feature: list[int] = field(default_factory=lambda: [LEAF])
    cut: list[int] = field(default_factory=lambda: [0])
    threshold: list[float] = field(default_factory=lambda: [0.0])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    rows: list[int] = field(default_factory=lambda: [0])

    def split(self, node: int, feature: int, cut: int, threshold: float, values: tuple[float, float]) -> list[int]:
        """Turns a leaf into a split; returns its two new leaves."""
        self.feature[node], self.cut[node], self.threshold[node] = feature, cut, threshold
        self.left[node] = first = len(self.value)
        for value in values:
            for column, start in ((self.feature, LEAF), (self.cut, 0), (self.threshold, 0.0), (self.left, 0),
                                  (self.value, value), (self.rows, 0)):
                column.append(start)
        return [first, first + 1]

    def leaves(self, x: np.ndarray, binned: bool = False, min_rows: int = 0) -> np.ndarray:
        """The node where each row of ``x`` ends, if only nodes of at least ``min_rows`` rows may split.

        Nodes come before those below them, so one look at each split moves all rows.  ``x`` is best laid out by column.
        """
        bound = self.cut if binned else self.threshold
        node = np.zeros(len(x), dtype=np.int32)
        for i, (feature, left, rows) in enumerate(zip(self.feature, self.left, self.rows)):
            if feature != LEAF and rows >= min_rows:
                here = node == i
                node += here * np.int32(left - i)
                node += here & ~(x[:, feature] <= bound[i])
        return node

    def rows_at(self, nodes: list[int], codes: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Which of the numbered ``rows`` of a binned table reach each of the given leaves."""
        at = {0: rows}
        for i, (feature, cut, left) in enumerate(zip(self.feature, self.cut, self.left)):
            if feature != LEAF:
                here = at.pop(i)
                low = codes[:, feature][here] <= cut
                at[left], at[left + 1] = here[low], here[~low]
        return [at[i] for i in nodes]

    def predict(self, x: np.ndarray, binned: bool = False, min_rows: int = 0) -> np.ndarray:
        return np.array(self.value)[self.leaves(x, binned, min_rows)]


@dataclass
class Ensemble:
    """Trees with votes predict their weighted median, trees without votes their mean."""

    trees: list[Tree]
    votes: list[float] | None = None
    min_rows: int = 0

    def score(self, x: np.ndarray, binned: bool = False) -> np.ndarray:
        parts = [self._score(np.asfortranarray(x[at : at + ROWS_SCORED]), binned) for at in range(0, len(x), ROWS_SCORED)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _score(self, x: np.ndarray, binned: bool) -> np.ndarray:
        each = np.column_stack([t.predict(x, binned, self.min_rows) for t in self.trees])
        if self.votes is None:
            return each.mean(axis=1)
        order = np.argsort(each, axis=1, kind="stable")
        reached = np.cumsum(np.array(self.votes)[order], axis=1)
        middle = np.argmax(reached >= 0.5 * reached[:, -1:], axis=1)
        row = np.arange(len(x))
        return each[row, order[row, middle]]

    def predict(self, df: DataFrame, features: list[str], out: str = "prediction") -> DataFrame:
        """Adds ``out`` to ``df``, which holds the feature columns in the order of the fit."""
        def batch(x: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

        return df.withColumn(out, F.pandas_udf(batch, "double")(_vector(features)))

    def as_dict(self) -> dict:
        return {"trees": [vars(t) for t in self.trees], "votes": self.votes, "min_rows": self.min_rows}

    @staticmethod
    def from_dict(state: dict) -> "Ensemble":
        return Ensemble([Tree(**t) for t in state["trees"]], state["votes"], state["min_rows"])


def _vector(features: list[str]):
    return F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(math.nan)) for c in features])


# Binned rows -------------------------------------------------------------------------------------

@dataclass
class Block:
    """Binned rows of one design, laid out by column; rows with ``test`` set are scored but never learned from.

    ``weights`` holds the row weights of each learning rate while boosting, ``combined`` what a task derives from the codes.
    """

    design: int
    codes: np.ndarray
    y: np.ndarray
    keys: np.ndarray
    test: np.ndarray
    weights: dict[float, np.ndarray] = field(default_factory=dict)
    combined: dict[int, list] = field(default_factory=dict)


@dataclass
class Design:
    """One table to learn from: its features, and where each of them is cut."""

    features: list[str]
    cuts: list[list[float]]
    train_rows: int
    partitions: int = 1

    def starts(self) -> np.ndarray:
        """The first bin of each feature, and the number of all bins."""
        return np.cumsum([0] + [len(c) + 1 for c in self.cuts])


def _few_values(train: DataFrame, features: list[str], most: int) -> dict[int, list[float]]:
    """Position -> every value of the features that have at most ``most`` different ones."""
    def distinct(batches):
        seen = [np.zeros(0) for _ in features]
        for pdf in batches:
            x = np.stack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, len(features)))
            seen = [old if len(old) > most else np.union1d(old, v[~np.isnan(v)])[:most + 1] for old, v in zip(seen, x.T)]
        for i, values in enumerate(seen):
            yield pd.DataFrame({"feature": i, "value": values})

    found = train.select(_vector(features).alias("x")).mapInPandas(distinct, "feature int, value double").distinct()
    sizes = found.groupBy("feature").count().where(F.col("count") <= most)
    out: dict[int, list[float]] = {}
    for r in found.join(F.broadcast(sizes), "feature").collect():  # at most ``most`` values a feature
        out.setdefault(r.feature, []).append(r.value)
    return {i: sorted(v) for i, v in out.items()}


def bin_rows(df: DataFrame, number: int, features: list[str], label: str, key: str, test=None,
             cuts: int = CUTS, together: int = 1) -> tuple[Design, DataFrame]:
    """The design of ``df``, one of ``together``, and its packed rows, checkpointed.  Missing values lie above every cut.

    A feature with at most ``cuts`` different training values is cut at each of them, others at training quantiles.
    """
    test = F.lit(False) if test is None else test
    train = df.where(~test)
    n = train.count()
    few = _few_values(train, features, cuts)
    many = [c for i, c in enumerate(features) if n and i not in few]
    quantiles = dict(zip(many, train.approxQuantile(many, [i / cuts for i in range(cuts + 1)], 0.1 / cuts))) if many else {}
    bounds = [few.get(i) or sorted(set(quantiles.get(c, []))) for i, c in enumerate(features)]

    def pack(batches):
        found = []
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["x"].to_numpy())
                codes = np.stack([np.searchsorted(b, x[:, i]).astype(np.uint16) for i, b in enumerate(bounds)])
                found.append((codes, pdf["y"].to_numpy(float), pdf["k"].to_numpy(np.int64), pdf["test"].to_numpy(bool)))
        if found:  # one block for all rows of a partition
            codes, *others = zip(*found)
            columns = [np.concatenate(codes, axis=1), *map(np.concatenate, others)]
            yield pd.DataFrame({"design": [number]} | {c: [v.tobytes()] for c, v in zip(("codes", "y", "keys", "test"), columns)})

    partitions = max(1, math.ceil(n / (ROWS_PER_PARTITION * together)))
    rows = df.select(_vector(features).alias("x"), F.col(label).cast("double").alias("y"), F.xxhash64(key).alias("k"),
                     test.alias("test")).repartition(partitions, "k")
    packed = rows.mapInPandas(pack, "design int, codes binary, y binary, keys binary, test binary")
    return Design(features, bounds, n, partitions), cut_lineage(packed)


def _unpack(row) -> Block:
    y = np.frombuffer(row.y)
    return Block(row.design, np.frombuffer(row.codes, np.uint16).reshape(-1, len(y)).T, y,
                 np.frombuffer(row.keys, np.uint64), np.frombuffer(row.test, bool))


def load_blocks(parts: list[DataFrame]) -> RDD:
    """The packed rows of all designs, kept for the many passes of a fit.

    Each design keeps its own partitions.  A union of tables that are partitioned alike would put them into the same ones,
    and so all designs into the tasks of one.
    """
    context = parts[0].sparkSession.sparkContext
    return context.union([part.rdd for part in parts]).map(_unpack).persist(StorageLevel.MEMORY_AND_DISK)


# Row weights -------------------------------------------------------------------------------------

@dataclass
class Boosting:
    """The rounds of one AdaBoost.R2 fit so far; ``steps`` holds each round's largest error and beta."""

    rate: float
    trees: list[Tree] = field(default_factory=list)
    votes: list[float] = field(default_factory=list)
    steps: list[tuple[float, float]] = field(default_factory=list)
    done: bool = False

    def weigh(self, block: Block) -> np.ndarray:
        return block.weights[self.rate]

    def reweigh(self, block: Block, since: int) -> np.ndarray:
        """The weights after all rounds, from those after the first ``since``."""
        weight = block.weights[self.rate] if since else (~block.test).astype(float)
        for tree, (worst, beta) in zip(self.trees[since:], self.steps[since:]):
            loss = np.abs(tree.predict(block.codes, binned=True) - block.y) / worst
            weight = weight * beta ** ((1.0 - np.minimum(loss, 1.0)) * self.rate)
        return weight

    def add_round(self, tree: Tree, worst: float, weighted: float, total: float) -> None:
        """Takes a grown tree with its largest error, weighted sum of errors and sum of weights."""
        error = weighted / worst / total if worst > 0 else 0.0
        self.done = error <= 0 or error >= 0.5
        if error <= 0 or (error >= 0.5 and not self.trees):
            self.trees, self.votes = self.trees + [tree], self.votes + [1.0]
        elif not self.done:
            beta = error / (1.0 - error)
            self.trees.append(tree)
            self.votes.append(self.rate * math.log(1.0 / beta))
            self.steps.append((worst, beta))


@dataclass
class Draw:
    """Rows drawn with replacement: each row's count is Poisson with mean 1, from a hash of its key and ``seed``."""

    seed: int

    def weigh(self, block: Block) -> np.ndarray:
        x = block.keys ^ np.uint64(self.seed * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        chance = (x ^ (x >> np.uint64(31))) / 2.0**64
        upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])
        return np.searchsorted(upto, chance, side="right") * ~block.test


# Growing -----------------------------------------------------------------------------------------

@dataclass
class Growing:
    """A tree under construction: where its rows come from and which leaves may still split.

    Leaves lighter than ``min_weight`` don't; where weights count rows, those have too few of them.
    """

    design: int
    weights: Boosting | Draw
    min_rows: int = 2
    min_weight: float = 0.0
    tree: Tree = field(default_factory=Tree)
    open: list[int] = field(default_factory=lambda: [0])


def _combined(block: Block, size: np.ndarray, most: int) -> list[tuple[list[int], np.ndarray]]:
    """Groups of features whose bins have at most ``most`` combinations (or single ones), and which of them each row has."""
    if most not in block.combined:
        groups, cells = [], math.inf
        for feature in np.argsort(size, kind="stable").tolist():
            if cells * size[feature] > most:
                groups.append([])
                cells = 1
            groups[-1].append(feature)
            cells *= int(size[feature])
        block.combined[most] = [
            (group, reduce(lambda code, f: code * np.uint16(size[f]) + block.codes[:, f], group[1:], block.codes[:, group[0]]))
            for group in groups]
    return block.combined[most]


def _sums(block: Block, job: Growing, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per open node: weight and weighted label by bin; rows and weighted squared label."""
    weight = job.weights.weigh(block)
    found = job.tree.rows_at(job.open, block.codes, np.flatnonzero(weight > 0))
    use, nodes = np.concatenate(found), len(found)
    at = np.repeat(np.arange(nodes), [len(rows) for rows in found])
    w, y = weight[use].astype(float), block.y[use]
    wy = w * y
    by_bin = np.empty((2, nodes, int(starts[-1])))
    size = np.diff(starts)
    most = min(COMBINED_BINS, 1 << (len(use) // (8 * nodes)).bit_length())  # tables much smaller than the rows
    width = max(most, int(size.max()))
    row = at * width
    for group, codes in _combined(block, size, most):
        place, shape = row + codes.take(use), size[group]
        for sums, v in zip(by_bin, (w, wy)):
            table = np.bincount(place, v, nodes * width).reshape(nodes, width)[:, :shape.prod()].reshape(nodes, *shape)
            for i, f in enumerate(group):
                others = tuple(a for a in range(1, len(group) + 1) if a != i + 1)
                sums[:, starts[f]:starts[f + 1]] = table.sum(axis=others) if others else table
    return by_bin, np.stack([np.bincount(at, minlength=nodes), np.bincount(at, wy * y, nodes)])


def _best_splits(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, min_rows: int) -> list[tuple]:
    """Per node (rows, mean, split); a split is (feature, cut, means, weights) of left and right, or None where nothing is gained."""
    (weight, label), (rows, squares) = sums
    first, size = starts[:-1], np.diff(starts)

    def below(v: np.ndarray) -> np.ndarray:
        running = np.cumsum(v, axis=1)
        return running - np.repeat(running[:, first] - v[:, first], size, axis=1)

    w, s = weight[:, :size[0]].sum(axis=1, keepdims=True), label[:, :size[0]].sum(axis=1, keepdims=True)
    wl, sl = below(weight), below(label)
    wr, sr = w - wl, s - sl
    least = 1e-12 * w
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((wl > least) & (wr > least), wl * wr / w * (sl / wl - sr / wr) ** 2, 0.0)
    gain[:, starts[1:] - 1] = 0.0
    out = []
    for i, b in enumerate(np.argmax(gain, axis=1)):
        split = None
        if rows[i] >= min_rows and gain[i, b] > 1e-12 * squares[i]:
            feature = int(np.searchsorted(starts, b, side="right")) - 1
            split = (feature, int(b - starts[feature]), (float(sl[i, b] / wl[i, b]), float(sr[i, b] / wr[i, b])),
                     (float(wl[i, b]), float(wr[i, b])))
        out.append((int(rows[i]), float(s[i, 0] / w[i, 0]) if w[i, 0] else 0.0, split))
    return out


def _add(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def grow(blocks: RDD, designs: dict[int, Design], jobs: dict, depth: int) -> None:
    """Grows the trees of ``jobs`` in place, one level of all of them per pass, by at most ``depth`` levels.

    Designs that fill no more than a partition each have all sums of a tree in one place, so nothing is shuffled.
    """
    together = all(d.partitions == 1 for d in designs.values())
    starts = {d: design.starts() for d, design in designs.items()}
    for _ in range(depth):
        active = {k: j for k, j in jobs.items() if j.open}
        if not active:
            return

        def measure(part, active=active):
            for block in part:
                for k, j in active.items():
                    if j.design == block.design:
                        yield k, _sums(block, j, starts[j.design])

        def choose(item, rules={k: (j.design, j.min_rows) for k, j in active.items()}):
            design, min_rows = rules[item[0]]
            return item[0], _best_splits(item[1], starts[design], min_rows)

        def meet(part):
            sums = {}
            for k, found in part:
                sums[k] = _add(sums[k], found) if k in sums else found
            return map(choose, sums.items())

        def settle(part, active=active):
            here = list(part)
            for k, j in active.items():
                sums = [_sums(block, j, starts[j.design]) for block in here if block.design == j.design]
                if sums:
                    yield choose((k, reduce(_add, sums)))

        cells = sum(len(j.open) * int(starts[j.design][-1]) for j in active.values())
        tasks = min(len(active), math.ceil(cells / SUMS_PER_TASK))
        splits = blocks.mapPartitions(settle) if together else blocks.mapPartitions(measure).partitionBy(tasks).mapPartitions(meet)
        found = dict(splits.collect())
        for k, job in active.items():
            looked_at, job.open = job.open, []
            for node, (rows, mean, split) in zip(looked_at, found.get(k, [])):
                job.tree.rows[node], job.tree.value[node] = rows, mean
                if split:
                    feature, cut, means, weights = split
                    leaves = job.tree.split(node, feature, cut, designs[job.design].cuts[feature][cut], means)
                    job.open += [leaf for leaf, weight in zip(leaves, weights) if weight >= job.min_weight]


def fit_boosting(blocks: RDD, designs: dict[int, Design], rates: list[float], rounds: int = 50,
                 depth: int = 3) -> dict[tuple[int, float], Ensemble]:
    """AdaBoost.R2 for every design and learning rate, all of them a round at a time."""
    chains = {(d, r): Boosting(r) for d, design in designs.items() for r in rates if design.train_rows}
    weighted = blocks
    for done in range(rounds):
        jobs = {k: Growing(k[0], chain) for k, chain in chains.items() if not chain.done}
        if not jobs:
            break
        known = done - 1 if done % ROUNDS_KEPT else 0

        def weigh(block, jobs=jobs, known=known):
            return replace(block, weights={j.weights.rate: j.weights.reweigh(block, known)
                                           for j in jobs.values() if j.design == block.design})

        before, weighted = weighted, (weighted if known else blocks).map(weigh).persist(StorageLevel.MEMORY_AND_DISK)
        grow(weighted, designs, jobs, depth)
        if before is not blocks:
            before.unpersist()

        def errors(part, jobs=jobs):
            total = {}
            for block in part:
                for k, j in jobs.items():
                    if j.design == block.design and not block.test.all():
                        weight = j.weights.weigh(block)
                        error = np.abs(j.tree.predict(block.codes, binned=True) - block.y)
                        worst, weighted, all_weight = total.get(k, (0.0, 0.0, 0.0))
                        total[k] = (max(worst, float(error[~block.test].max())), weighted + float(weight @ error),
                                    all_weight + float(weight.sum()))
            return total.items()

        found = {}
        for k, sums in weighted.mapPartitions(errors).collect():  # three numbers per chain and partition
            found.setdefault(k, []).append(sums)
        for k, sums in found.items():
            worst, errors_by_weight, total = zip(*sums)
            chains[k].add_round(jobs[k].tree, max(worst), sum(errors_by_weight), sum(total))
    if weighted is not blocks:
        weighted.unpersist()
    return {k: Ensemble(c.trees, c.votes) for k, c in chains.items()}


def fit_forests(blocks: RDD, designs: dict[int, Design], shares: list[float], trees: int = 100, depth: int = 30,
                seed: int = 614) -> dict[tuple[int, float], Ensemble]:
    """Forests for every design and least share of the rows that a node needs to split.

    Trees that differ in that share alone are the same up to where they stop, so each is grown once, for the smallest.
    """
    def least(design: Design, share: float) -> int:
        return max(2, math.ceil(share * design.train_rows))

    jobs = {(d, t): Growing(d, Draw(seed + t), least(design, min(shares)), least(design, min(shares)))
            for d, design in designs.items() for t in range(trees) if design.train_rows}
    grow(blocks, designs, jobs, depth)
    return {(d, share): Ensemble([jobs[d, t].tree for t in range(trees)], None, least(design, share))
            for d, design in designs.items() if design.train_rows for share in shares}


def r2_scores(blocks: RDD, models: dict[tuple[int, object], Ensemble]) -> dict[tuple, tuple[float, float, int]]:
    """(model key, is test) -> (squared error, squared deviation from the mean, rows), for all models in one pass."""
    def partial(part):
        for block in part:
            for k, model in models.items():
                if k[0] == block.design:
                    error = (model.score(block.codes, binned=True) - block.y) ** 2
                    for test in (False, True):
                        y = block.y[block.test == test]
                        yield (k, test), np.array([error[block.test == test].sum(), len(y), y.sum(), (y * y).sum()])

    found = blocks.mapPartitions(partial).reduceByKey(lambda a, b: a + b, min(len(models), blocks.context.defaultParallelism))
    return {k: (float(sse), float(yy - s * s / n) if n else 0.0, int(n)) for k, (sse, n, s, yy) in found.collect()}
