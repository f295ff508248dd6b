"""Typed copies of raw documents: what a reader of changes gets, and what it opens (documents made up for the test)."""

import glob
import json
from pathlib import Path

from chainmart.plans import ingest, stores
from chainmart.sources import raw as R
from chainmart.sources.typed_copy import wallet_copy

DOCS = "doc_id string, doc string"


def wallet(doc_id, address, day, count=1):
    updated = {"$date": f"2024-01-{day:02d}T10:00:00.000Z"} if day else None
    return doc_id, json.dumps({"address": address, "last_updated": updated, "transaction_count": count})


def changes(copy, mark):
    return sorted((r["doc_id"], r["transaction_count"]) for r in copy.changed_since(mark).collect())


def test_changes_equal_a_scan_of_the_newest_export(spark, tmp_path):
    exports = [
        [wallet("a", "0xa", 1), wallet("b", "0xb", 5), wallet("c", "0xc", 6), wallet("n", "0xn", None), wallet("e", "", 6)],
        # a changes later, b is dated back, c leaves, n gets a time, d and e come
        [wallet("a", "0xa", 7, 2), wallet("b", "0xb", 2, 2), wallet("n", "0xn", 6, 2), wallet("d", "0xd", 6), wallet("e", "0xe", 6)],
        # c comes back as it was, d loses its address, b returns to its first version
        [wallet("a", "0xa", 7, 2), wallet("b", "0xb", 5), wallet("c", "0xc", 6), wallet("d", None, 8), wallet("n", "0xn", None)],
        [],
    ]
    copy = wallet_copy(spark, str(tmp_path))
    for run, rows in enumerate(exports):
        docs = spark.createDataFrame(rows, DOCS)
        for _ in range(2):  # a repeated run replaces itself
            copy.update(docs, run)
            for mark in (None, "2024-01-01 10:00:00", "2024-01-05 09:59:59", "2024-01-06 10:00:00", "2024-02-01 00:00:00"):
                scanned = R.changed_since(R.scan_raw_wallets(docs), "last_updated", mark)
                assert changes(copy, mark) == sorted((r["doc_id"], r["transaction_count"]) for r in scanned.collect()), (run, mark)


def test_days_before_the_mark_are_not_opened(spark, tmp_path):
    copy = wallet_copy(spark, str(tmp_path))
    copy.update(spark.createDataFrame([wallet("a", "0xa", 1), wallet("b", "0xb", 2), wallet("c", "0xc", 3)], DOCS), 0)
    for day in (1, 2):
        for file in glob.glob(f"{tmp_path}/wallets/run=0/day=2024-01-0{day}/*.parquet"):
            Path(file).write_bytes(b"unreadable")
            Path(file).with_name(f".{Path(file).name}.crc").unlink(missing_ok=True)
    assert changes(copy, "2024-01-03 00:00:00") == [("c", 1)]
    assert changes(copy, "2024-01-04 00:00:00") == []


def test_only_changed_documents_are_parsed_again(spark, tmp_path):
    copy = wallet_copy(spark, str(tmp_path))
    rows = [wallet(f"d{i}", f"0x{i}", 1 + i % 5) for i in range(50)]
    copy.update(spark.createDataFrame(rows, DOCS), 0)
    copy.update(spark.createDataFrame(rows[:-1] + [wallet("d49", "0x49", 9, 7)], DOCS), 1)
    second = spark.read.parquet(f"{tmp_path}/wallets/run=1")
    assert sorted((r["doc_id"], r["live"]) for r in second.collect()) == [("d49", False), ("d49", True)]


def test_a_sync_from_the_copy_equals_one_from_the_exports(spark, tmp_path, sf001):
    store = str(tmp_path / "typed")
    ingest.typed_raw_documents(spark, sf001, store).collect()
    for job in (ingest.changed_transactions_since, ingest.changed_wallets_since):
        assert sorted(map(str, job(spark, sf001, store).collect())) == sorted(map(str, job(spark, sf001).collect()))
    plain = stores.incremental_sync(spark, sf001, out_dir=str(tmp_path / "plain"))
    typed = stores.incremental_sync(spark, sf001, out_dir=str(tmp_path / "from_copy"), typed_store=store)
    assert sorted(map(str, typed.collect())) == sorted(map(str, plain.collect()))
