"""Helpers that the text operators share: staging, byte text in Arrow batches, rolling hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.session import new_output_dir

def _run_outside(codes: Iterable[int]) -> str:
    """Pattern of a run of characters other than these, one by one, which the regular expression engine tests fastest."""
    return "[^" + "".join(f"\\x{c:02X}" for c in codes) + "]+"


#: Words between ASCII white space, and words of letters, digits and all non-ASCII characters in lower-cased text.
SPACE_WORD = _run_outside([0x20, *range(0x09, 0x0E)])
ALNUM_WORD = _run_outside(c for c in range(128) if not (chr(c).isdigit() or chr(c).islower()))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to the cluster's shared folder and read it back, so that no later step recomputes it."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[dict], schema: pa.Schema) -> DataFrame:
    """A table of a few rows that Spark holds as literals, so that no task starts Python to read it."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


#: What tells documents apart: the id, and 128 bits of the text's hash in case ids are null or repeated.
KEYS = ("doc_id", "text_hash")


def text_hash(text: Column | str = "text") -> Column:
    """MD5 of a text, 16 bytes that differ for different texts in any corpus; empty for null."""
    return F.coalesce(F.unhex(F.md5(text)), F.lit(bytearray())).alias("text_hash")


def with_key(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and the text as UTF-8 bytes."""
    return documents.select(documents["doc_id"].cast("long"), text_hash(documents["text"]), utf8())


def same_document(a: DataFrame, b: DataFrame) -> Column:
    """Join condition between documents (with doc_id and text) or keys on the left, and keys on the right."""
    left = a["text_hash"] if "text_hash" in a.columns and "text" not in a.columns else text_hash(a["text"])
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (left == b["text_hash"])


def remainder(doc_id: Column, parts: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``parts``. A null id falls in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def utf8(name: str = "text") -> Column:
    """Text as UTF-8 bytes, null as empty: Python tasks then get bytes without decoding them."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary").alias(name)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        total, begin = 0, 0
        for i, n in enumerate(lengths.tolist()):
            if total and total + n > most:
                yield batch.slice(begin, i - begin)
                total, begin = 0, i
            total += n
        yield batch.slice(begin)


_TABLE = np.random.default_rng(20240101).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.cumprod(np.full(n, _BASE, np.uint64))
    down = np.cumprod(np.full(n, pow(_BASE, -1, 2**64), np.uint64))
    return up, down


class RollingHash:
    """Hashes of any substrings of a byte string, equal for equal substrings wherever they stand.

    Polynomial hashes from prefix sums modulo 2**64 with a random 64-bit value for each byte, then mixed so
    that all result bits depend on all input bits.
    """

    def __init__(self, data: np.ndarray):
        room = 1 << max(12, int(len(data)).bit_length())
        up, self.down = _powers(room)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * up[: len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin])


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))
