"""Phrases whose words occur together far more often than by chance, mined from windows of the longest length.

Each word and the words that follow it, up to the longest phrase, form one row of columns, padded where a piece of text
ends. Only these longest windows are counted. Every shorter phrase begins a window, so one ROLLUP over the columns adds
up the counts of all lengths, and no text is cut into phrases of each length apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.corpus import mixed, slices, staged, utf8

#: Pieces end at these characters. Space and tab part words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BREAKS = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")
#: Bits of one bitmap that Spark's bitmap functions build.
BITMAP = 1 << 15
#: Bytes of text that a task holds as words at once.
PART = 4 << 20
#: Phrases of up to so many words are counted by their hashes first, so that rare ones needn't be.
FILTERED = 3


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words in order, with a line feed between pieces."""
    return [w for w in text.translate(_BREAKS).lower().replace(b"\n", b" \n ").split(b" ") if w]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The tokens of some texts of one language at a time."""
    for batch in slices(batches, most=PART):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, found in texts.items():
            yield lang, tokens(b"\n".join(found))


class HashFilter:
    """A bitmap of the hashes of things that matter: it may let others pass, never stops one of them."""

    def __init__(self, rows: DataFrame, hashed: Column, bits: int):
        """``rows`` may be any number; the driver gets 2**bits bits at most."""
        place = hashed.bitwiseAND((1 << bits) - 1)
        maps = rows.select(place.alias("place")).groupBy(F.expr(f"place div {BITMAP}").alias("block")).agg(
            F.bitmap_construct_agg(F.col("place") % BITMAP).alias("bits"))
        self.mask, self.bits = np.uint64((1 << bits) - 1), np.zeros((1 << bits) // 8, np.uint8)
        for row in maps.collect():
            self.bits[row.block * BITMAP // 8:][:BITMAP // 8] = np.frombuffer(row.bits, np.uint8)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.mask
        return self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def numbered(lang: str, words: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of a text after an empty one, their hashes, and the text as places in this list, 0 between pieces."""
    names = [b"", *(set(words) - {b"\n"})]
    number = {w: i for i, w in enumerate(names)}
    hashes = np.array([xxhash.xxh64_intdigest(lang.encode() + b"\n" + w, 42) for w in names], np.uint64)
    return names, hashes, np.fromiter(map(number.get, words, repeat(0)), np.int64, len(words))


def grams(hashes: np.ndarray, text: np.ndarray, filters: list[HashFilter]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all phrases that are a word longer than the last filter's, and where phrases of 1, 2 ... words may be frequent.

    The last item tells it of the hashed phrases, by the shorter ones that they are made of.
    """
    found, possible = hashes[text], [text > 0]
    for k in range(1, len(filters) + 2):
        found = mixed(found[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[text[k:]])
        before = possible[-1]
        possible.append(before[:-1] & before[1:])
        if k <= len(filters):
            possible[-1] &= filters[k - 1].passes(found)
    return found, possible


def count_grams(documents: DataFrame, filters: list[HashFilter]) -> DataFrame:
    """(gram, n): how often hashes of phrases occur that are a word longer than the last filter's and may be frequent."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches):
            _, hashes, text = numbered(lang, words)
            if len(text) > len(filters) + 1:
                found, possible = grams(hashes, text, filters)
                found, n = np.unique(found[possible[-1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["gram", "n"])

    return documents.mapInArrow(task, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_windows(documents: DataFrame, filters: list[HashFilter], longest: int) -> DataFrame:
    """(lang, w1 ... , n): how often each window occurs. A window ends before a phrase that a filter stops."""
    columns = [f"w{i + 1}" for i in range(longest)]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches):
            names, hashes, text = numbered(lang, words)
            padded = np.concatenate([text, np.zeros(longest, np.int64)])
            _, possible = grams(hashes, padded, filters)
            at = np.flatnonzero(text)
            window, whole = [text[at]], np.ones(len(at), bool)
            for i in range(1, longest):
                k = min(i, len(filters))  # the longest phrase ending here that a filter knows has k + 1 words
                whole = whole & possible[k][at + i - k]
                window.append(np.where(whole, padded[at + i], 0))
            order = np.lexsort(window[::-1])
            window = [c[order] for c in window]
            new = np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in window], axis=0))
            known = pa.array(names, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(new), pa.string()), *(known.take(pa.array(c[new])) for c in window),
                                              pa.array(np.diff(new, append=len(at)))], names=["lang", *columns, "n"])

    rows = documents.mapInArrow(task, f"lang string, {', '.join(f'{c} string' for c in columns)}, n long")
    return rows.groupBy("lang", *columns).agg(F.sum("n").alias("n"))


def count_phrases(windows: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to ``longest`` words that occurs ``least`` times or more.

    The phrase of no words counts all words of its language.
    """
    names = [f"w{i + 1}" for i in range(longest)]
    rolled = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    words = F.lit(longest) - F.bit_count("rolled")
    last = F.coalesce(*reversed(names))  # the columns that are rolled up are null
    frequent = (F.col("words") == 0) | (F.col("n") >= least) & (last != "")
    return rolled.filter("lang is not null").withColumn("words", words).filter(frequent).select(
        "lang", F.concat_ws(" ", *names).alias("phrase"), "words", "n")


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, filter_bits: int = 26) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than chance would have it.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs.
    A phrase of 2 to ``longest`` words with a >= ``least`` occurrences, cut into a first part with l and a rest with r,
    scores floor(1000 * a * n / (l * r)), n being all words of the language; the cut with the lowest score counts, the
    shortest first part among equals. Phrases that never occur outside one longer phrase are left out. Returns lang,
    rank, phrase, a, l, r, n, score, ranked by score, then a, both descending, then phrase by bytes. A null lang is
    ``und``, a null text empty; repeated rows count as often as they stand; an empty table gives an empty result.

    All parts of such a phrase occur ``least`` times too, so windows end before pairs and triples of words that don't.
    Bitmaps of 2**filter_bits bits tell these apart in the tasks; where they fill up, rarer ones pass too, at the cost of
    time only.
    Products have 38 digits, enough for 10**17 words.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8())
    filters: list[HashFilter] = []
    for _ in range(min(FILTERED, longest) - 1):
        filters.append(HashFilter(count_grams(texts, filters).filter(F.col("n") >= least), F.col("gram"), filter_bits))
    phrases = staged(count_phrases(count_windows(texts, filters, longest), longest, least), "phrase-counts")
    totals = phrases.filter("words = 0").select("lang", F.col("n").alias("total"))

    # An occurrence of a longer phrase is one of each phrase in it, so one more word on either side is enough to compare.
    longer = phrases.filter("words > 2").withColumn("phrase", F.expr(
        "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("n_longer"))
    whole = phrases.filter("words > 1").join(longer, ["lang", "phrase"], "left").filter("n_longer is null or n_longer < n")

    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    parts = phrases.select("lang", "phrase", "n")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("cast(1000 * cast(a as decimal(18, 0)) * cast(total as decimal(17, 0)) as decimal(38, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("x"))
    scored = scored.select("lang", "phrase", "x.a", "x.l", "x.r", "x.n", "x.score")

    # Ranked in parts first, so that a language with most phrases isn't sorted in one task.
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
