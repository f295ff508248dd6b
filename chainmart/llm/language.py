"""Language identification with error-correcting output codes.

Each language has a codeword, and for each of its bits a binary n-gram classifier tells the languages with a one from
those with a zero. Decoding weighs each bit's loss by how well its classifier separates the two sides, and takes the
nearest codeword; texts whose two nearest codewords are close together are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.corpus import slices, utf8

GRAM_BITS = 15
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_grams(text: bytes) -> np.ndarray:
    """Hashes of the letter 3-grams of a text in lower case, each word with a space on both sides; none without letters."""
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return np.zeros(0, np.int64)
    codes = np.concatenate([[32], np.where(letters, codes, 32), [32]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    hashed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return ((hashed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes. Few classes get all ways to split them, more get random splits."""
    if n <= 5:
        ones = [c for k in range(1, n) for c in combinations(range(n), k) if 0 in c]
    else:
        draw = np.random.default_rng(n)
        ones = [np.flatnonzero(draw.permutation(n) < n // 2) for _ in range(15 * int(np.ceil(np.log2(n))))]
    code = -np.ones((n, len(ones)))
    for bit, chosen in enumerate(ones):
        code[list(chosen), bit] = 1
    return code


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # grams x bits: log odds of a one
    trust: np.ndarray  # bits, adding up to 1

    def decode(self, grams: np.ndarray, sharpness: float = 20.0) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the runner-up is close."""
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = self.weights[grams].mean(axis=0)
        loss = np.logaddexp(0, -self.code * margins) @ self.trust
        likely = np.exp(-sharpness * (loss - loss.min()))
        likely /= likely.sum()
        best = int(loss.argmin())
        return self.languages[best], float(likely[best]), bool(np.sort(likely)[-2] > 0.5 * likely[best])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count n-grams by language over all labelled documents (text, lang) and derive the binary classifiers.

    Counts are summed by Spark; the driver gets at most 2**15 numbers for each language. Languages count alike,
    however many documents they have. Rows with null lang teach nothing.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def told() -> Iterator[pa.RecordBatch]:
            for lang, n in counts.items():
                gram = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n[gram])], names=["lang", "gram", "n"])
            counts.clear()

        for batch in slices(batches):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found = np.bincount(letter_grams(text), minlength=1 << GRAM_BITS)
                counts[lang] = counts[lang] + found if lang in counts else found
            if len(counts) > 100:
                yield from told()
        yield from told()

    rows = (labelled.filter("lang is not null").select("lang", utf8()).mapInArrow(task, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).collect())
    languages = sorted(r.lang for r in rows)
    share = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    for r in rows:
        gram, n = np.array(r.grams, np.int64).T
        share[languages.index(r.lang), gram] += n
    share /= share.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((1 << GRAM_BITS, 0)), np.zeros(0))
    one, zero = ((side / side.sum(axis=0)).T @ share for side in (np.maximum(code, 0), np.maximum(-code, 0)))
    weights = np.log(one / zero)
    trust = ((one - zero) * weights).sum(axis=1)
    return LanguageModel(languages, code, weights.T.copy(), trust / trust.sum())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score (0 to 1) and ambiguous, for each input row.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if the model knows no language.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)  # bounded: languages x 2**15 numbers

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [known.value.decode(letter_grams(x)) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in zip(*rows))], names=["doc_id", "lang_pred", "score", "ambiguous"])

    return documents.select(documents["doc_id"].cast("long"), utf8()).mapInArrow(task, "doc_id long, lang_pred string, score double, ambiguous boolean")

