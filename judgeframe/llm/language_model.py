"""Log-probabilities of texts under a class-based neural language model.

A text is its lower-case words and an end. Spark counts every token of the
training texts. Frequent words are classes of their own; the others are grouped
by their last two bytes, so that unseen words have a class too. Then

    P(token | before) = P(class | classes of the two tokens before) * P(token | class)

The second factor comes from the counts. The first is a log-bilinear model: the
vectors of the two classes before predict a vector, and its products with all
class vectors give scores. It is trained by noise-contrastive estimation: the model
learns to tell the class that follows from classes drawn by their frequency, so a step
needs no sum over all classes. Every training text takes part once. In each of a few
rounds, tasks start from the same weights, learn from their share of the texts, and the
results are averaged. When texts are scored, each batch runs its distinct contexts
through one matrix product and a softmax, which makes the probabilities exact.

Counts of the most frequent tokens travel with the model; those of all others
are joined. So the model's size is bounded, but every count is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from copy import copy
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from judgeframe.llm.work import free_name, pin, small_batches, text_bytes

END = b""
_COUNTED_TOKENS = 200_000
_AT_ONCE = 1 << 11
_WEIGHT_PARTS, _WEIGHT_GROUPS = 8, 32


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words between ASCII white space, in ASCII lower case, and the end."""
    return [*(text or b"").lower().split(), END]


class Classes:
    """The class of every possible token: 0 for the end, then words, then endings."""

    def __init__(self, words: list[bytes], endings: list[bytes]):
        self.of_word = {END: 0} | {word: k for k, word in enumerate(words, 1)}
        self.of_ending = {ending: k for k, ending in enumerate(endings, len(self.of_word))}
        self.rest = len(self.of_word) + len(self.of_ending)
        self.n = self.rest + 1

    def __call__(self, token: bytes) -> int:
        found = self.of_word.get(token)
        return self.of_ending.get(token[-2:], self.rest) if found is None else found


class Model(NamedTuple):
    """What scoring needs, and the table of all counts."""

    counts: DataFrame
    tokens: int
    types: int
    classes: Classes
    frequent: dict[bytes, int]
    within: np.ndarray
    network: LogBilinear


class LogBilinear:
    """Scores of the next class from the two classes before it."""

    def __init__(self, counts: np.ndarray, size: int, random: np.random.Generator):
        n = len(counts)
        self.before = random.normal(scale=0.1, size=(2, n, size)).astype(np.float32)
        self.next = random.normal(scale=0.1, size=(n, size)).astype(np.float32)
        self.share = (counts + 0.5) / (counts + 0.5).sum()
        self.bias = np.log(self.share).astype(np.float32)
        self.moved = [np.full_like(x, 1e-6) for x in (self.before, self.next, self.bias)]

    def log10_probabilities(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """One row per context, normalised over all classes."""
        scores = (self.before[0, first] + self.before[1, second]) @ self.next.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.float32(math.log(10))

    def weights(self) -> np.ndarray:
        """All that training changes: the weights and how far each has moved, which slows its steps."""
        return np.concatenate([x.reshape(-1) for x in (self.before, self.next, self.bias, *self.moved)])

    def with_weights(self, weights: np.ndarray) -> LogBilinear:
        """The same network with other weights."""
        found, shapes = copy(self), [x.shape for x in (self.before, self.next, self.bias)] * 2
        parts = np.split(weights.astype(np.float32), np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        found.before, found.next, found.bias, *found.moved = (part.reshape(shape) for part, shape in zip(parts, shapes))
        return found

    def train(self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], random: np.random.Generator, noise: int = 32, rate: float = 0.15) -> int:
        """Learn from the two classes before and the class that follows, in batches, by telling it from ``noise`` drawn ones.

        Returns the number of examples.
        """
        up_to = np.cumsum(self.share)
        expected = np.log(noise * self.share).astype(np.float32)
        seen = 0
        for first, second, following in batches:
            drawn = np.searchsorted(up_to, random.random(noise) * up_to[-1], "right")
            predicted = self.before[0, first] + self.before[1, second]
            is_next = (predicted * self.next[following]).sum(axis=1) + self.bias[following] - expected[following]
            is_drawn = predicted @ self.next[drawn].T + (self.bias - expected)[drawn]
            # How far the two are from being told apart.
            missed, taken = _logistic(is_next) - 1, _logistic(is_drawn)
            pull = missed[:, None] * self.next[following] + taken @ self.next[drawn]
            slopes = [np.zeros_like(x) for x in (self.before, self.next, self.bias)]
            for side, classes in enumerate((first, second)):
                _add_rows(slopes[0][side], classes, pull)
            _add_rows(slopes[1], following, missed[:, None] * predicted)
            np.add.at(slopes[1], drawn, taken.T @ predicted)
            slopes[2] += np.bincount(following, missed, len(self.bias)).astype(np.float32)
            np.add.at(slopes[2], drawn, taken.sum(axis=0))
            for weights, slope, square in zip((self.before, self.next, self.bias), slopes, self.moved):
                slope /= len(first)
                square += slope**2
                weights -= np.float32(rate) * slope / np.sqrt(square)
            seen += len(first)
        return seen


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _add_rows(sums: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the sum at its place."""
    order = np.argsort(places, kind="stable")
    starts = np.flatnonzero(np.diff(places[order], prepend=-1))
    sums[places[order][starts]] += np.add.reduceat(rows[order], starts)


def count_tokens(df: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each token occurs in all texts: ``token`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                              names=["token", "n"])

        found: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            for text in text_bytes(batch.column(0)):
                found.update(tokens_of(text))
                if len(found) > _COUNTED_TOKENS:
                    yield rows()
                    found.clear()
        yield rows()

    return df.select(text_column).mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def train_network(df: DataFrame, classes: Classes, network: LogBilinear, rounds: int = 3, batch: int = 512, seed: int = 5,
                  text_column: str = "text") -> LogBilinear:
    """Train on all texts, each in one of the rounds; the end stands twice before each text."""
    for number in range(rounds):
        known = df.sparkSession.sparkContext.broadcast((classes, network))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            classes, network = known.value
            task = TaskContext.get().partitionId()
            own = network.with_weights(network.weights())
            # Seeded by the task, so one that runs again gives the same weights.
            seen = own.train(_examples(batches, classes, batch), np.random.default_rng((seed, number, task)))
            parts = np.array_split(own.weights().astype(np.float64) * seen, _WEIGHT_PARTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_WEIGHT_PARTS), pa.int32()), pa.array([task % _WEIGHT_GROUPS] * _WEIGHT_PARTS, pa.int32()),
                 pa.array([seen] * _WEIGHT_PARTS, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "tasks", "seen", "weights"])

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(w) for w in rows["weights"])
            return pd.DataFrame({"part": [rows["part"][0]], "seen": [rows["seen"].sum()], "weights": [total.tobytes()]})

        texts = df.where(F.pmod(F.xxhash64(text_column), F.lit(rounds)) == number).select(text_column)
        learned = texts.mapInArrow(learn, "part int, tasks int, seen long, weights binary")
        # A bounded number of sums comes back, however many tasks there were.
        sums = learned.groupBy("part", "tasks").applyInPandas(add, "part int, seen long, weights binary").toPandas()
        if len(sums) and (seen := sums.loc[sums["part"] == 0, "seen"].sum()):
            totals = [sum(np.frombuffer(w) for w in sums.loc[sums["part"] == part, "weights"]) for part in range(_WEIGHT_PARTS)]
            network = network.with_weights(np.concatenate(totals) / seen)
    return network


def _examples(batches: Iterable[pa.RecordBatch], classes: Classes, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The classes of each token and of the two before it, in shuffled batches."""
    class_of = _ClassOfToken(classes)
    random = np.random.default_rng(0)
    for batch in small_batches(batches, 2 << 20):
        texts = [tokens_of(t) for t in text_bytes(batch.column(0))]
        own = np.fromiter(map(class_of.__getitem__, chain.from_iterable(texts)), np.int64)
        # Each text follows the end of another, or the zeros.
        before = np.concatenate([[0, 0], own])
        earlier = before[:len(own)].copy()
        earlier[np.cumsum([0, *map(len, texts)])[:-1]] = 0
        order = random.permutation(len(own))
        for start in range(0, len(own), size):
            at = order[start:start + size]
            yield earlier[at], before[at + 1], own[at]


class _ClassOfToken(dict):
    """The class of every token met, remembered up to a bound."""

    def __init__(self, classes: Classes):
        self.classes = classes

    def __missing__(self, token: bytes) -> int:
        if len(self) > _COUNTED_TOKENS:
            self.clear()
        self[token] = found = self.classes(token)
        return found


def _most_frequent(counts: DataFrame, most: int) -> dict[bytes, int]:
    """At most ``most`` tokens: all that occur at least some number of times, most frequent first."""
    step = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("tokens")).orderBy(F.desc("step")).collect()
    least, room = float("inf"), most
    for row in sizes:
        room -= row["tokens"]
        if room < 0:
            break
        least = row["step"]
    rows = counts.where(step >= least).collect()
    return {bytes(r["token"]): r["n"] for r in sorted(rows, key=lambda r: (-r["n"], r["token"]))}


def learn_model(df: DataFrame, words: int = 250, endings: int = 350, frequent: int = 100_000, size: int = 24, seed: int = 5,
                text_column: str = "text") -> Model:
    """Count all tokens of ``df`` and train the network on all its texts.

    ``words``, ``endings`` and ``frequent`` bound the parts of the model. An empty
    table gives a model in which every token is unseen.
    """
    counts = pin(count_tokens(df, text_column), "token-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts, frequent)
    own = [token for token in top if token != END][:words]
    # At most one row per pair of bytes.
    by_ending = counts.where(~F.col("token").isin([END, *own])).groupBy(F.substring("token", -2, 2).alias("ending")).agg(
        F.sum("n").alias("n"), F.count("*").alias("types")).orderBy(F.desc("n"), "ending").collect()
    classes = Classes(own, [bytes(r["ending"]) for r in by_ending[:endings]])
    n, types = np.zeros(classes.n), np.zeros(classes.n)
    for token in [END, *own]:
        n[classes(token)] = top.get(token, 0)
    for row in by_ending:
        k = classes.of_ending.get(bytes(row["ending"]), classes.rest)
        n[k] += row["n"]
        types[k] += row["types"]
    within = np.log10(n + 0.5 * (types + 1))

    network = train_network(df, classes, LogBilinear(n, size, np.random.default_rng(seed)), seed=seed, text_column=text_column)
    return Model(counts, int(totals[0]), int(totals[1]), classes, top, within, network)


def score_texts(df: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add the log10 probability of each text, end included.

    ``n_tokens`` and ``n_known`` count its tokens and those seen in training,
    ``base_score`` is its log10 probability by token frequencies alone (add one
    half, with one place for all unseen tokens) and ``score`` that of the model.
    A null or empty text is just an end. All columns are kept; the four new ones
    replace any of their names. Repeated rows are scored alike.
    """
    df = df.drop("n_tokens", "n_known", "base_score", "score")
    parts = {"classes": model.classes, "frequent": model.frequent, "within": model.within, "network": model.network}
    known = df.sparkSession.sparkContext.broadcast(parts)
    names = [free_name(df, x) for x in ("__row", "__rare")]
    at = df.columns.index(text_column)
    spread = math.log10(model.tokens + 0.5 * (model.types + 1))
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()),
             T.StructField("score", T.DoubleType()), T.StructField(names[0], T.LongType()), T.StructField(names[1], T.ArrayType(T.BinaryType()))]
    schema = T.StructType([*(f for f in df.schema.fields), *added])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, frequent, within, network = known.value.values()
        place = {token: k for k, token in enumerate(frequent)}
        # The last entry of both stands for every rare token.
        class_of = np.array([*map(classes, frequent), 0], np.int64)
        log_of = np.append(np.log10(np.array(list(frequent.values()), np.float64) + 0.5), 0.0)
        row = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, 2 << 20):
            texts = [tokens_of(t) for t in text_bytes(batch.column(at))]
            flat = list(chain.from_iterable(texts))
            places = np.array(list(map(place.get, flat, repeat(len(place)))), np.int64)
            is_rare = places == len(place)
            rare = [flat[k] for k in np.flatnonzero(is_rare)]
            own, counted = class_of[places], log_of[places]
            own[is_rare] = np.fromiter(map(classes, rare), np.int64, len(rare))
            sizes = np.array([len(tokens) for tokens in texts], np.int64)
            starts = np.cumsum(sizes) - sizes
            before = np.concatenate([[0, 0], own])
            first, second = before[:-2].copy(), before[1:-1].copy()
            # The end stands before each text, twice.
            first[starts] = second[starts] = 0
            first[(starts + 1)[sizes > 1]] = 0
            contexts, which = np.unique(first * classes.n + second, return_inverse=True)
            logs = np.empty(len(own))
            order = np.argsort(which, kind="stable")
            bounds = np.searchsorted(which[order], np.arange(0, len(contexts) + _AT_ONCE, _AT_ONCE))
            for block, (low, high) in enumerate(zip(bounds, bounds[1:])):
                here = contexts[block * _AT_ONCE:(block + 1) * _AT_ONCE]
                table = network.log10_probabilities(*np.divmod(here, classes.n))
                tokens = order[low:high]
                logs[tokens] = table[which[tokens] - block * _AT_ONCE, own[tokens]]
            alone = own <= len(classes.of_word) - 1
            logs += np.where(alone, 0.0, counted - within[own])
            if not len(texts):
                continue
            sums = [np.add.reduceat(x, starts) for x in (counted, logs)]
            n_rare = np.add.reduceat(is_rare.astype(np.int64), starts)
            rare_stops = np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)
            rare_lists = pa.ListArray.from_arrays(pa.array(rare_stops), pa.array(rare, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes), pa.array(sizes - n_rare), pa.array(sums[0] - sizes * spread), pa.array(sums[1]),
                 pa.array(np.arange(row, row + len(texts))), rare_lists], names=schema.names)
            row += len(texts)

    scored = pin(df.mapInArrow(score, schema), "scored-texts")
    # The counts of rare tokens are joined and added up per row.
    rare = scored.select(F.col(names[0]).alias("row"), F.explode(names[1]).alias("token")).join(model.counts, "token", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("counted"))
    joined = scored.join(rare.toDF("__r", "__known", "__counted"), F.col(names[0]) == F.col("__r"), "left")
    counted = F.coalesce("__counted", F.lit(0.0))
    return joined.withColumns({
        "n_known": F.col("n_known") + F.coalesce("__known", F.lit(0)), "base_score": F.col("base_score") + counted,
        "score": F.col("score") + counted}).select(*df.columns, "n_tokens", "n_known", "base_score", "score")
