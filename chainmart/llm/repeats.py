"""Removal of byte strings that occur twice or more anywhere in a corpus.

A full suffix array would sort every byte position of the corpus. Here only sampled positions take part, and the
strings at them are ranked by hashes instead of dense numbers. Every string of ``length`` bytes holds an anchor (the
spot where a short hash is smallest, which depends on the string alone), so equal strings have equal anchors. The
strings with one anchor start side by side and are handled in blocks: what all strings of a block share (its core)
is ranked first. Blocks whose core is unique are out. Where everything that the block spans occurs elsewhere, all of
its strings do. Only the others, at the edges of repeats, are divided, and their cores grow towards ``length`` bytes
at shrinking offsets, pairs of the old rank and the bytes added being ranked anew, until a block is one string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart.llm.corpus import KEYS, RollingHash, same_document, slices, staged, utf8, with_key

WIDTHS = (128, 16, 1)
GRAM = 16
CHUNK = 1 << 20


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values, in linear time."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - size + 1], ahead[size - 1: n])


def first_blocks(text: bytes, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of string starts of a text: first start (may lie before the text), core hash, hash of the whole span."""
    found, bits = [], np.uint64((1 << 21) - 1)
    for begin in range(0, len(text) - length + 1, CHUNK):
        base = max(0, begin - width + 1)
        data = np.frombuffer(text, np.uint8, min(len(text), begin + CHUNK + length + width) - base, base)
        rolling, places = RollingHash(data), np.arange(len(data) - GRAM + 1)
        ranked = (rolling.of(places, places + GRAM) & ~bits) | places.astype(np.uint64)
        anchors = (window_minimum(ranked, length - GRAM + 1) & bits).astype(np.int64)
        starts = np.arange(len(anchors))
        first = anchors - (anchors - starts) // width * width - (width - 1)
        first = np.unique(first[begin - base: begin - base + CHUNK])
        core = rolling.of(first + width - 1, first + length)
        whole = rolling.of(np.maximum(first, 0), np.minimum(first + width - 1 + length, len(data)))
        found.append((first + base, core, whole))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    first, core, whole = (np.concatenate(x) for x in zip(*found))
    _, once = np.unique(first, return_index=True)  # chunks may share a block
    return first[once], core[once], whole[once]


def _blocks(documents: DataFrame, length: int, width: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [first_blocks(x, length, width) for x in batch.column("text").to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts]))
            first, core, whole = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(first.astype(np.int32)),
                 pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], names=[*KEYS, "first", "core", "whole"])

    return with_key(documents).mapInArrow(task, "doc_id long, text_hash binary, first int, core long, whole long")


def _with_edges(documents: DataFrame, blocks: DataFrame, length: int, width: int) -> DataFrame:
    """Add to each block the bytes left and right of its core that only some of its strings have."""
    wanted = blocks.groupBy(*KEYS).agg(F.collect_list(F.struct("first", "core")).alias("blocks"))
    texts = documents.select("doc_id", "text")
    found = texts.join(wanted, same_document(texts, wanted)).select(wanted["doc_id"], "text_hash", utf8(), F.explode("blocks").alias("x"))
    first = F.col("x.first")
    begin = F.greatest(first, F.lit(0))
    return found.select(*KEYS, first.alias("first"), F.col("x.core").alias("core"),
                        F.substring("text", begin + 1, first + width - 1 - begin).alias("left"),
                        F.substring("text", first + length + 1, F.lit(width - 1)).alias("right")).distinct()


def _divided(blocks: DataFrame, width: int, part: int) -> DataFrame:
    """Cut blocks of ``width`` starts into blocks of ``part`` starts; drop those that lie outside the text."""
    t, left, right = F.col("t"), F.length("left"), F.length("right")
    cut = blocks.withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(width - 1), F.lit(part))))
    near = F.lit(width - part) - t  # bytes of the left edge that all strings of the part have
    cut = cut.filter((left >= near) & (right >= t))
    wide = F.least(left, near + part - 1)
    cut = cut.select(*KEYS, (F.col("first") + t).alias("first"),
                     F.xxhash64("core", F.substring("left", left - near + 1, near), F.substring("right", F.lit(1), t)).alias("core"),
                     F.substring("left", left - wide + 1, wide - near).alias("left"),
                     F.substring("right", t + 1, F.lit(part - 1)).alias("right"))
    return cut.withColumn("whole", F.xxhash64("core", "left", F.lit(0), "right"))


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, text_hash, begin, end): byte spans covered by strings of ``length`` bytes that also start elsewhere."""
    spans, blocks = [], _blocks(documents, length, WIDTHS[0])
    for width, part in zip(WIDTHS, (*WIDTHS[1:], None)):
        # Written first, so that both sides of the join are plain shuffles and Spark can split a core that is everywhere.
        shared = staged(blocks.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core"), "shared-cores")
        blocks = staged(blocks.join(shared, "core"), "shared-blocks")
        here = [c for c in blocks.columns if c not in ("core", "whole")]
        classes = blocks.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*here)).alias("one"))
        twice = staged(classes.filter("n > 1").select("core", "whole"), "repeated-strings")
        again = blocks.join(twice, ["core", "whole"])
        spans.append(again.select(*KEYS, F.greatest("first", F.lit(0)).alias("begin"), (F.col("first") + width - 1 + length).alias("end")))
        if part is None:
            break
        edges = classes.groupBy("core").agg(F.min("n").alias("least"), F.count("*").alias("kinds")).filter("least = 1 and kinds > 1")
        rest = classes.join(edges, "core").select("core", "whole", "one.*")
        if width == WIDTHS[0]:
            # Both steps below read the edges; written, they cost one shuffle of all texts instead of two.
            rest = staged(_with_edges(documents, rest, length, width), "edges")
        blocks = _divided(rest, width, part)
    found = spans[0]
    for more in spans[1:]:
        found = found.union(more)
    return found


def remove_repeats(documents: DataFrame, length: int = 400, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else, in the same text or another.

    Texts are taken as UTF-8, null as empty; matches never cross documents and are judged on the input, so all copies
    of a passage go. Returns for each input row document (a struct of all its columns but the text), kept (the bytes
    left), n_bytes, n_removed and n_spans. With ``whole_characters`` a character goes if one of its bytes does. Rows that repeat an id and text are copies of each other like any others.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, counts = [], []
            for text, span in zip(batch.column("text").to_pylist(), batch.column("spans")):
                if not span.is_valid:
                    kept.append(text)
                    counts.append((len(text), 0, 0))
                    continue
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, span.values.field("begin").to_numpy(), 1)
                np.add.at(change, np.minimum(span.values.field("end").to_numpy(), len(text)), -1)
                gone = np.cumsum(change[:-1]) > 0
                data = np.frombuffer(text, np.uint8)
                if whole_characters:
                    character = np.cumsum(data & 0xC0 != 0x80)
                    gone = np.isin(character, character[gone])
                kept.append(data[~gone].tobytes())
                counts.append((len(text), int(gone.sum()), int((np.diff(gone.view(np.int8), prepend=0) == 1).sum())))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(kept, pa.binary()),
                                              *(pa.array(x, pa.int64()) for x in zip(*counts))], names=schema.names)

    spans = repeated_spans(documents, length).groupBy(*KEYS).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    others = F.struct(*[documents[c] for c in documents.columns if c != "text"]).alias("document")
    joined = documents.join(spans, same_document(documents, spans), "left").select(
        others, F.coalesce(documents["text"], F.lit("")).cast("binary").alias("text"), spans["spans"])
    schema = T.StructType([joined.schema["document"], T.StructField("kept", T.BinaryType()),
                           *(T.StructField(x, T.LongType()) for x in ("n_bytes", "n_removed", "n_spans"))])
    return joined.mapInArrow(task, schema)


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """The documents with repeated strings cut out of their texts, down to whole characters."""
    cut = remove_repeats(documents, length, whole_characters=True)
    text = F.col("kept").cast("string")
    return cut.select(*[text.alias(c) if c == "text" else F.length(text).cast("long").alias(c) if c == "n_chars" else F.col(f"document.`{c}`")
                        for c in documents.columns])
