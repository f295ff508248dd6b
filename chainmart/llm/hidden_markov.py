"""Scores of texts under a hidden Markov language model that is trained on the corpus itself.

Latent states emit word classes: each of the most frequent words is its own class, other words are classed by their
ending. A word's probability within its class comes from its count in the whole training corpus. So the score is the
exact log probability of the text, one unseen word per class sharing what is set aside for such words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.corpus import slices, staged, utf8

STATES = 8
OWN_CLASSES = 1000
ENDINGS = 512
ROUNDS = 4
#: Words with at least this share of all tokens are looked up in each task: a million entries at the very most.
FREQUENT = 1e-6
#: Training cuts texts into pieces of so many tokens, each beginning with the last token of the one before; scoring never cuts.
PIECE = 128
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then one end mark."""
    return [*text.lower().split(), END]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    index: dict[bytes, int]  # frequent words, the most frequent first
    logs: np.ndarray  # log10 of their smoothed counts
    classes: np.ndarray
    total: int
    distinct: int
    room: np.ndarray  # log10 of each class's smoothed size, 0 for classes of one word

    def encode(self, text: bytes) -> tuple:
        """Number of tokens, classes, number and logs of frequent words, logs of those with an own class, other words."""
        words = tokens(text)
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        rare = [words[i] for i in np.flatnonzero(at < 0).tolist()]
        classes, logs = self.classes[at], self.logs[at]
        classes[at < 0] = [OWN_CLASSES + ending(w) for w in rare]
        return len(words), classes.tobytes(), len(words) - len(rare), float(logs.sum()), float(logs[classes < OWN_CLASSES].sum()), rare


def count_tokens(training: DataFrame) -> DataFrame:
    """(token, ending, n) over all training texts; each task adds up its own tokens first."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts: Counter = Counter()
            for text in batch.column("text").to_pylist():
                counts.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array([ending(w) for w in counts], pa.int32()),
                                              pa.array(list(counts.values()), pa.int64())], names=["token", "ending", "n"])

    return training.select(utf8()).mapInArrow(task, "token binary, ending int, n long").groupBy("token", "ending").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What tasks need of the counts: the frequent words and the size of each class."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {bytes(r.token): r.n for r in counts.filter(F.col("n") >= FREQUENT * total).select("token", "n").collect()}
    ranked = sorted(frequent, key=lambda w: (-frequent[w], w))
    own = ranked[:OWN_CLASSES]
    size = np.zeros(OWN_CLASSES + ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        size[OWN_CLASSES + r.ending] = r.n + 0.5 * r.v
    for w in own:
        size[OWN_CLASSES + ending(w)] -= frequent[w] + 0.5
    room = np.log10(size + 0.5)
    room[:OWN_CLASSES] = 0
    # The last entry stands for all words that aren't in the index.
    logs = np.log10(np.array([frequent[w] + 0.5 for w in ranked] + [1.0]))
    classes = np.array([*range(len(own)), *(OWN_CLASSES + ending(w) for w in ranked[OWN_CLASSES:]), 0], np.uint16)
    return Vocabulary({w: i for i, w in enumerate(ranked)}, logs, classes, total, distinct, room)


@dataclass
class MarkovModel:
    start: np.ndarray  # states, at the first token of a text
    usual: np.ndarray  # states, at any token
    moves: np.ndarray  # states x states
    emits: np.ndarray  # classes x states

    @staticmethod
    def initial(states: int, classes: int, seed: int = 7) -> MarkovModel:
        emits = np.random.default_rng(seed).uniform(0.5, 1.5, (classes, states))
        moves = np.full((states, states), 0.3 / states) + np.eye(states) * 0.7
        return MarkovModel(np.full(states, 1 / states), np.full(states, 1 / states), moves, emits / emits.sum(axis=0))

    @staticmethod
    def from_counts(flat: np.ndarray, states: int, classes: int) -> MarkovModel:
        start, moves, emits = np.split(flat + 0.01, [states, states + states * states])
        moves, emits = moves.reshape(states, states), emits.reshape(classes, states)
        return MarkovModel(start / start.sum(), emits.sum(axis=0) / emits.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def expected(self, pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of rows of classes, filled up with the number of classes: starts, moves, emissions.

        Only ``first`` rows begin a text. The others begin with a token that the row before has counted.
        """
        n, length = pieces.shape
        states, classes = len(self.start), len(self.emits)
        seen = np.ascontiguousarray(pieces.T)
        emits = np.vstack([self.emits, np.ones(states)]).astype(np.float32)[seen]
        ahead, scale, moves = np.empty_like(emits), np.empty((length, n, 1), np.float32), self.moves.astype(np.float32)
        now = np.where(first[:, None], self.start, self.usual).astype(np.float32)
        for t in range(length):
            now = (now if t == 0 else now @ moves) * emits[t]
            scale[t, :, 0] = np.einsum("nk->n", now)
            now = np.divide(now, scale[t], out=ahead[t])
        emits /= scale
        counts, behind = np.zeros((states, states)), np.ones((n, states), np.float32)
        for t in range(length - 1, 0, -1):
            came = emits[t] * behind
            counts += (ahead[t - 1] * (seen[t] < classes)[:, None]).T @ came
            behind = came @ moves.T
            ahead[t - 1] *= behind
        seen[0, ~first] = classes
        emitted = [np.bincount(seen.ravel(), weights=ahead[:, :, k].ravel(), minlength=classes + 1)[:classes] for k in range(states)]
        return np.concatenate([ahead[0][first].sum(axis=0), (counts * self.moves).ravel(), np.column_stack(emitted).ravel()])

    def likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of whole class sequences by the scaled forward recursion, all texts in step."""
        lengths = np.array([len(x) for x in texts])
        order = np.argsort(-lengths, kind="stable")
        flat, begin = np.concatenate([texts[i] for i in order]), np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")  # texts longer than t
        now, total = np.tile(self.start, (len(texts), 1)), np.zeros(len(texts))
        for t, n in enumerate(running.tolist()):
            now = (now[:n] if t == 0 else now[:n] @ self.moves) * self.emits[flat[begin[:n] + t]]
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out = np.empty(len(texts))
        out[order] = total
        return out


def cut(texts: list[np.ndarray], length: int, fill: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``length`` classes, the last of each text filled up, and whether a row is the first of its text.

    A text's next row begins with the last class of the row before, so that no move between two tokens is lost.
    """
    sizes = np.array([len(x) for x in texts])
    rows = np.maximum(1, -(-(sizes - 1) // (length - 1)))
    row = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    place = row[:, None] * (length - 1) + np.arange(length)
    flat, begin = np.concatenate(texts), np.repeat(np.cumsum(sizes) - sizes, rows)[:, None]
    inside = place < np.repeat(sizes, rows)[:, None]
    return np.where(inside, flat[np.where(inside, begin + place, 0)], fill), row == 0


def _classes(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for x in batch.column("classes").to_pylist()]


def fit(encoded: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> MarkovModel:
    """Baum-Welch training over all ``encoded`` texts; Spark adds up the expected counts of all tasks."""
    classes = OWN_CLASSES + ENDINGS
    model = MarkovModel.initial(states, classes)
    for _ in range(rounds):
        known = encoded.sparkSession.sparkContext.broadcast(model)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + classes * states)
            for batch in slices(batches, "classes", 1 << 20):
                pieces, first = cut(_classes(batch), PIECE, classes)
                for i in range(0, len(pieces), 512):
                    total += known.value.expected(pieces[i:i + 512], first[i:i + 512])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "n"])

        sums = encoded.select("classes").mapInArrow(task, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).collect()
        flat = np.zeros(states + states * states + classes * states)
        for r in sums:
            flat[r.place] = r.n
        model = MarkovModel.from_counts(flat, states, classes)
        known.unpersist()
    return model


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents outside ``held_out`` and score all whole texts.

    Returns for each input row doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (the text's log10 probability under smoothed word counts alone) and score (under the hidden Markov model). Null and
    empty texts are just the end mark. Counts of rare words, which grow with the corpus, are joined, not broadcast.
    """
    marked = documents.withColumn("held_out", held_out)
    counts = staged(count_tokens(marked.filter(~F.col("held_out"))), "token-counts")
    words = vocabulary(counts)
    known = documents.sparkSession.sparkContext.broadcast(words)
    kept = ["row", "doc_id", "held_out"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
        for batch in slices(batches, most=4 << 20):
            rows = zip(*(known.value.encode(x) for x in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(x, t) for x, t in zip(rows, types))], names=names)

    names = [*kept, "n_tokens", "classes", "n_frequent", "frequent_log", "own_log", "rare"]
    encoded = staged(marked.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", utf8()).mapInArrow(
        encode, "row long, doc_id long, held_out boolean, n_tokens long, classes binary, n_frequent long, frequent_log double, "
                "own_log double, rare array<binary>"), "encoded-texts")
    model = documents.sparkSession.sparkContext.broadcast(fit(encoded.filter(~F.col("held_out"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes"):
            texts = _classes(batch)
            room = [known.value.room[x].sum() for x in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.value.likelihood(texts) - room)], names=[*batch.schema.names[:-1], "path_log"])

    scored = encoded.select(*kept, "n_tokens", "n_frequent", "frequent_log", "own_log", "classes").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_log double, own_log double, path_log double")
    rare = encoded.select("row", F.explode("rare").alias("token"))
    seldom = counts.filter(F.col("n") < FREQUENT * words.total).select("token", "n")
    found = rare.join(seldom, "token", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"))
    all_logs = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (all_logs - F.col("n_tokens") * float(np.log10(words.total + 0.5 * (words.distinct + 1)))).alias("base_score"),
        (F.col("path_log") + all_logs - F.col("own_log")).alias("score"))
