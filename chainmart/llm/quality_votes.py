"""Quality scores by nearest-neighbour voting among labelled documents in a latent-semantic space."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.contamination import word_hashes
from chainmart.llm.corpus import slices, utf8

#: Shape terms and word terms are hashed to 2**TERM_BITS places each.
TERM_BITS = 12
#: Labelled documents that are learned from at most, and the size of their latent vectors.
MOST_LABELLED = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
#: Texts that a task compares with the labelled ones at once.
BLOCK = 64

#: Characters by kind: letters in lower and upper case, digits, and the rest as they are; non-ASCII bytes as small letters.
_KIND = np.arange(256, dtype=np.uint32)
_KIND[97:123] = _KIND[128:] = 97
_KIND[65:91] = 65
_KIND[48:58] = 48


def terms(text: bytes) -> np.ndarray:
    """Weighted term counts of a text: first its shape (4-grams of character kinds, repeated words and word pairs), then its words."""
    found = np.zeros(1 << TERM_BITS, np.float32)
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    if len(kinds):
        kinds = kinds[np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] != 97)])]  # one sign for a run of small letters
    if len(kinds) >= 4:
        h = ((kinds[:-3] * np.uint32(31) + kinds[1:-2]) * np.uint32(131) + kinds[2:-1]) * np.uint32(137) + kinds[3:]
        h = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - TERM_BITS)
        found += np.bincount(h.astype(np.int64), minlength=len(found))
    words = text.split()
    if words:
        found[0] = sum(a == b for a, b in zip(words, words[1:]))
        found[1] = len(words) - 2 - len(set(zip(words, words[1:], words[2:]))) if len(words) > 2 else 0
        found /= len(words)
    hashes = word_hashes(text)
    wording = np.bincount((hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64), minlength=len(found)) / max(1, len(hashes))
    return np.sqrt(np.concatenate([found, wording.astype(np.float32)]))


@dataclass
class QualityModel:
    importance: np.ndarray  # of each term: the rarer, the higher
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray

    def latent(self, rows: np.ndarray) -> np.ndarray:
        out = (rows * self.importance) @ self.axes
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Mean label of the most similar labelled documents, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = self.latent(rows) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        chosen = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, chosen, axis=1), 0) ** 8 + 1e-6
        return (weight * self.labels[chosen]).sum(axis=1) / weight.sum(axis=1)


def leading_axes(rows: np.ndarray, dimensions: int, rounds: int = 30) -> np.ndarray:
    """The strongest right singular vectors of a matrix, by subspace iteration: a full decomposition takes several times its memory."""
    basis = np.random.default_rng(0).standard_normal((len(rows), min(len(rows), 2 * dimensions))).astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(rows @ (rows.T @ basis))
    found = rows.T @ basis
    strengths, turn = np.linalg.eigh(found.T @ found)
    strong = np.flatnonzero(strengths > 1e-5 * max(strengths[-1], 1e-9))[::-1][:dimensions]
    return found @ (turn[:, strong] / np.sqrt(strengths[strong]))


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, dimensions: int = DIMENSIONS) -> QualityModel:
    """Learn from labelled documents (labels: doc_id, quality 0 or 1), at most ``most``, chosen by a hash of their ids.

    Each id counts once: with the mean of its labels, and with the text of the smallest hash if several rows have that id.
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(
                [zlib.compress(terms(x).astype(np.float16).tobytes(), 1) for x in batch.column("text").to_pylist()])], names=["doc_id", "quality", "terms"])

    texts = (documents.select("doc_id", utf8()).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality")
             .agg(F.min(F.struct(F.xxhash64("text"), "text")).alias("least")).select("doc_id", "quality", "least.text"))
    rows = sorted(texts.mapInArrow(task, "doc_id long, quality double, terms binary").collect())
    if not rows:
        return QualityModel(np.ones(2 << TERM_BITS, np.float32), np.zeros((2 << TERM_BITS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    weighed = np.empty((len(rows), 2 << TERM_BITS), np.float32)
    for i, r in enumerate(rows):
        weighed[i] = np.frombuffer(zlib.decompress(r.terms), np.float16)
    importance = np.log((1 + len(rows)) / (1 + np.count_nonzero(weighed, axis=0))).astype(np.float32) + 1
    weighed *= importance
    axes = leading_axes(weighed, dimensions)
    vectors = weighed @ axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return QualityModel(importance, axes, vectors, np.array([r.quality for r in rows]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text from 0 to 1. The labelled vectors (at most MOST_LABELLED x DIMENSIONS numbers) go to all tasks,
    where they are compared with all texts in blocks."""
    known = SparkSession.active().sparkContext.broadcast(model)

    def task(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([known.value.score(np.stack([terms(x) for x in texts.iloc[i:i + BLOCK]]))
                                         for i in range(0, len(texts), BLOCK)] or [np.zeros(0)]).clip(0, 1), dtype="float64")

    return F.pandas_udf(task, "double")(F.coalesce(text, F.lit("")).cast("binary"))


def score_quality(documents: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1, higher: better) and predicted (1 from ``least`` on).

    Null and empty texts have no terms and get about the mean label. One row for each input row.
    """
    scored = documents.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def without_low_quality(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least`` after learning from the labelled ones among them."""
    return documents.filter(quality_score(F.col("text"), fit_quality(documents, labels)) >= least)
