"""Quality rules on compression: repetitive texts shrink too well, random ones hardly at all."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from chainmart.llm.corpus import slices, utf8

#: For texts of at least so many bytes: the lowest and highest accepted ratio of compressed to plain size.
#: Short texts have little to repeat and a fixed cost, so that their band lies higher. The upper limits lie between
#: prose (up to 0.79 at 300 bytes, 0.67 at 1,000 and 0.56 at 4,096) and base64 noise (from 0.86, 0.74 and 0.70 on).
WHOLE_BANDS = ((0, 0.0, 2.0), (200, 0.22, 0.82), (400, 0.22, 0.78), (700, 0.22, 0.72), (1_000, 0.16, 0.70), (5_000, 0.10, 0.68), (50_000, 0.06, 0.68))
CHUNK_BYTES = 4096
CHUNK_BAND = (0.10, 0.68)
#: A text goes if more than this share of its chunks lies outside their band.
BAD_CHUNKS = 0.3

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, n_chunks long, n_low_chunks long, n_high_chunks long, base_failed boolean, kept boolean")
_SYMBOLS = re.compile(rb"[#*$%&|<>]")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Number of words that lie in a window which occurs twice or more, first occurrences included."""
    first: dict[tuple, int] = {}
    hit = bytearray(len(words))
    full = b"\1" * window
    for i, gram in enumerate(zip(*(words[k:] for k in range(window)))):
        at = first.setdefault(gram, i)
        if at != i:
            hit[i:i + window] = full
            hit[at:at + window] = full
    return sum(hit)


def duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.split()]
    return len(lines) - len(set(lines))


def measured(text: bytes, zstd: zstandard.ZstdCompressor) -> tuple:
    words = text.split()
    n, repeats = len(words), repeated_words(words)
    ratio = len(zstd.compress(text)) / len(text) if text else 1.0
    low, high = next((a, b) for least, a, b in reversed(WHOLE_BANDS) if len(text) >= least)
    last = len(text) - CHUNK_BYTES  # the last chunk ends with the text and may overlap the one before
    chunks = [len(zstd.compress(text[i:i + CHUNK_BYTES])) / CHUNK_BYTES
              for i in (min(k, last) for k in range(0, len(text), CHUNK_BYTES)) if i >= 0]
    n_low, n_high = sum(x < CHUNK_BAND[0] for x in chunks), sum(x > CHUNK_BAND[1] for x in chunks)
    failed = n < 50 or 100 * repeats > 50 * n
    return (n, len(b"".join(words).decode("utf-8", "replace")), len(_SYMBOLS.findall(text)), duplicate_lines(text), repeats,
            ratio, len(chunks), n_low, n_high, failed,
            not failed and low <= ratio <= high and n_low + n_high <= BAD_CHUNKS * len(chunks))


def quality_rules(documents: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each document, its compression ratios, and the verdict.

    The base rules reject texts under 50 words and those of which over half the words repeat. Texts that pass
    are kept if the zstandard ratio of the whole text lies in the band for its length and most fixed chunks of
    it lie in theirs. Null and empty texts have no words and are rejected. One row for each input row.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches):
            rows = [measured(x, zstd) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in zip(*rows))], names=names)

    names = [x.split()[0] for x in SCHEMA.split(", ")]
    return documents.select(documents["doc_id"].cast("long"), utf8()).mapInArrow(task, SCHEMA)
