"""Search of a corpus for passages of test sets, through a distributed positional inverted index.

The index is partitioned by document: each row holds the postings of one run of documents, that is the sorted word
hashes, and for each the positions where it stands. Test passages are cut into windows of words. In each index row
the rarest word of a window gives the candidate places; the posting lists of its other words, shifted by their
offsets, are intersected with them from the rarest on. Windows with a word that the row lacks cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chainmart.llm.corpus import KEYS, RollingHash, same_document, slices, staged, utf8, with_key

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

INDEX = ("docs array<struct<doc_id: long, text_hash: binary, n_words: int, items: array<string>>>, terms binary, counts binary, places binary, "
         "hits binary, near binary")
WINDOWS = "item_id string, size int, words binary"
BLOCK = "names array<string>, windows array<struct<size: int, words: binary, sources: binary>>"
#: Test words, each with the window that begins there, that one pass over the index compares with; larger test sets take several passes.
BLOCK_WORDS = 500_000


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text: runs of A-Z (lower-cased), a-z, 0-9 and non-ASCII characters."""
    data = _FOLD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    return RollingHash(data).of(edges[::2], edges[1::2])


def index_documents(documents: DataFrame, run_bytes: int = 4 << 20) -> DataFrame:
    """Positional inverted index of ``documents``: one row for each run of about ``run_bytes`` of text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=run_bytes):
            words = [word_hashes(x) for x in batch.column("text").to_pylist()]
            counts = np.array([len(x) for x in words])
            hashes = np.concatenate(words)
            places = np.arange(len(hashes)) + np.repeat(np.arange(len(words)), counts)  # a gap between documents
            order = np.argsort(hashes, kind="stable")
            terms, postings = np.unique(hashes[order], return_counts=True)
            docs = [{"doc_id": i, "text_hash": h, "n_words": n, "items": []}
                    for i, h, n in zip(*(batch.column(c).to_pylist() for c in KEYS), counts.tolist())]
            empty = np.packbits(np.zeros(len(hashes) + len(words), bool)).tobytes()
            yield pa.RecordBatch.from_pylist([{
                "docs": docs, "terms": terms.tobytes(), "counts": postings.astype(np.int32).tobytes(),
                "places": places[order].astype(np.int32).tobytes(), "hits": empty, "near": empty}], schema=schema)

    schema = pa.schema([("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("text_hash", pa.binary()), ("n_words", pa.int32()), ("items", pa.list_(pa.string()))]))),
                        *((x, pa.binary()) for x in ("terms", "counts", "places", "hits", "near"))])
    return with_key(documents).mapInArrow(task, INDEX)


def test_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct pairs of a window, as the hashes of its words, and an item in which it stands."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 20):
            for name, text in zip(*(batch.column(c).to_pylist() for c in ("item_id", "text"))):
                words = word_hashes(text)
                n = min(size, len(words))
                for i in range(0, len(words) - n + 1 if n else 0, 1 << 16):
                    part = np.lib.stride_tricks.sliding_window_view(words[i:i + (1 << 16) + n - 1], n)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(part), pa.string()), pa.array([n] * len(part), pa.int32()),
                                                      pa.array([w.tobytes() for w in part], pa.binary())], names=["item_id", "size", "words"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), utf8())
    return items.mapInArrow(task, WINDOWS).distinct()


def test_blocks(benchmark: DataFrame, size: int, most: int) -> Iterator[Row]:
    """All test windows in blocks of about ``most``, which Spark tasks prepare and the driver takes one at a time.

    A block has the names of its items and, for each length, the distinct windows and pairs (window, item) of where they come from.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=schema)
        if not len(table):
            return
        names, items = np.unique(table["item_id"].to_numpy(), return_inverse=True)
        sizes, windows = table["size"].to_numpy(), []
        for n in np.unique(sizes).tolist():
            chosen = np.flatnonzero(sizes == n)
            words = np.frombuffer(b"".join(table["words"].take(pa.array(chosen)).to_pylist()), np.uint64).reshape(-1, n)
            distinct, of = np.unique(words, axis=0, return_inverse=True)
            sources = np.unique(np.column_stack([of.ravel(), items[chosen]]), axis=0)
            windows.append({"size": n, "words": distinct.tobytes(), "sources": sources.astype(np.int64).tobytes()})
        yield pa.RecordBatch.from_pylist([{"names": names.tolist(), "windows": windows}], schema=packed)

    schema = pa.schema([("item_id", pa.string()), ("size", pa.int32()), ("words", pa.binary())])
    packed = pa.schema([("names", pa.list_(pa.string())), ("windows", pa.list_(pa.struct([("size", pa.int32()), ("words", pa.binary()), ("sources", pa.binary())])))])
    windows = staged(test_windows(benchmark, size), "test-windows")
    blocks = max(1, -(-windows.count() // most))
    yield from windows.repartition(blocks).mapInArrow(task, BLOCK).toLocalIterator()


def intersect(windows: np.ndarray, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, size: int,
              slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of windows in one index row: window, start, and whether all words stand exactly at their offsets.

    With ``slack`` each word may stand so many words off its place: a proximity match.
    """
    at = np.searchsorted(terms, windows)
    at[at == len(terms)] = 0
    alive = np.flatnonzero((terms[at] == windows).all(axis=1))
    at = at[alive]
    order = np.argsort(counts[at], axis=1, kind="stable")
    text = np.full(size + 2 * (slack + windows.shape[1]), -1, np.int32)
    shift = slack + windows.shape[1]
    text[places + shift] = np.repeat(np.arange(len(terms), dtype=np.int32), counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    rarest = at[np.arange(len(at)), order[:, 0]] if len(at) else np.zeros(0, np.int64)
    n = counts[rarest]
    window = np.repeat(np.arange(len(at)), n)
    start = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[rarest], n)] - order[window, 0]
    exact = np.ones(len(window), bool)
    inside = (start > -windows.shape[1]) & (start < size)
    window, start, exact = window[inside], start[inside], exact[inside]
    for k in range(1, windows.shape[1]):
        offset = order[window, k]
        wanted, here = at[window, offset], start + offset + shift
        match = text[here] == wanted
        exact &= match
        for d in range(1, slack + 1):
            match |= (text[here - d] == wanted) | (text[here + d] == wanted)
        window, start, exact = window[match], start[match], exact[match]
    return alive[window], start, exact


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def search(spark: SparkSession, block: Row, slack: int) -> Task:
    """A task that adds to index rows the hits of a block of test windows."""
    known = spark.sparkContext.broadcast((block.names, [tuple(w) for w in block.windows]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, packed = known.value
        windows = {n: (np.frombuffer(words, np.uint64).reshape(-1, n), np.frombuffer(sources, np.int64).reshape(-1, 2)) for n, words, sources in packed}
        for batch in batches:
            for row in batch.to_pylist():
                terms, counts, places = (np.frombuffer(row[c], t) for c, t in (("terms", np.uint64), ("counts", np.int32), ("places", np.int32)))
                ends = np.cumsum([d["n_words"] + 1 for d in row["docs"]])
                total = int(ends[-1])
                marks = {c: np.unpackbits(np.frombuffer(row[c], np.uint8), count=total).astype(bool) for c in ("hits", "near")}
                for n, (rows, sources) in windows.items() if len(terms) else ():
                    window, start, exact = intersect(rows, terms, counts, places, total, slack)
                    for c, chosen in (("hits", exact), ("near", ~exact)):
                        change = np.zeros(total + n + 1, np.int32)
                        begin = np.maximum(start[chosen], 0)
                        np.add.at(change, begin, 1)
                        np.add.at(change, start[chosen] + n, -1)
                        marks[c] |= np.cumsum(change)[:total] > 0
                    first = np.searchsorted(sources[:, 0], window[exact])
                    many = np.searchsorted(sources[:, 0], window[exact], side="right") - first
                    doc = np.repeat(np.searchsorted(ends, start[exact], side="right"), many)
                    item = sources[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many), 1]
                    for d, i in np.unique(np.column_stack([doc, item]), axis=0).tolist():
                        row["docs"][d]["items"].append(names[i])
                row |= {c: np.packbits(x).tobytes() for c, x in marks.items()}
                yield pa.RecordBatch.from_pylist([row], schema=batch.schema)

    return task


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10, slack: int = 2) -> DataFrame:
    """Find the test items (item_id, text) whose words stand in documents.

    A window is ``size`` consecutive words of an item, or the whole of a shorter one; items without words have none.
    Returns for each input row doc_id, text_hash, n_words, n_hit (words inside exact occurrences), n_near (words only inside
    proximity matches, where each word is at most ``slack`` words off its place) and items (sorted distinct item_ids
    with exact hits; a null item_id is empty). Null texts have no words.
    """
    index, last = staged(index_documents(documents), "positional-index"), None
    for block in test_blocks(benchmark, size, BLOCK_WORDS):
        if last:
            index = staged(index.mapInArrow(last, INDEX), "searched-index")
        last = search(documents.sparkSession, block, slack)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last search runs in the same Python process, as a second one would need its own memory.
        for batch in last(batches) if last else batches:
            for row in batch.to_pylist():
                widths = np.array([d["n_words"] + 1 for d in row["docs"]])
                begin = np.cumsum(widths) - widths
                hits, near = (np.unpackbits(np.frombuffer(row[c], np.uint8), count=int(widths.sum())).astype(np.int64) for c in ("hits", "near"))
                near &= 1 - hits
                yield pa.RecordBatch.from_arrays([
                    pa.array([d["doc_id"] for d in row["docs"]], pa.int64()), pa.array([d["text_hash"] for d in row["docs"]], pa.binary()), pa.array(widths - 1),
                    pa.array(np.add.reduceat(hits, begin)), pa.array(np.add.reduceat(near, begin)),
                    pa.array([sorted(set(d["items"])) for d in row["docs"]], pa.list_(pa.string()))], names=names)

    names = [*KEYS, "n_words", "n_hit", "n_near", "items"]
    return index.mapInArrow(task, "doc_id long, text_hash binary, n_words long, n_hit long, n_near long, items array<string>")


def without_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents in which no window of a test item occurs."""
    hit = contamination(documents, benchmark, size).filter("n_hit > 0").select(*KEYS)
    return documents.join(hit, same_document(documents, hit), "left_anti")


def digest_contamination(found: DataFrame) -> DataFrame:
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")
