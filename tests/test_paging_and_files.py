"""Deep pages and the files of the table published by day (rows made up for the test)."""

import datetime as dt
import glob
import random

from chainmart.operators import reports as P
from chainmart.sources import warehouse as W
from tests.fixtures import TX_SCHEMA

DOCS = ("doc_id string, hash string, wallet_address string, from_address string, to_address string, "
        "value_eth decimal(38,18), timestamp timestamp_ntz, is_error boolean, fetched_at timestamp_ntz")


def test_deep_pages_hold_the_same_rows_as_a_sorted_list(spark):
    rnd = random.Random(4)
    hashes = [rnd.choice([None, "", "h1", f"h{rnd.randrange(900)}"]) for _ in range(700)]
    docs = [(f"d{i:04d}", h, *[None] * 7) for i, h in enumerate(hashes)]
    ordered = sorted(docs, key=lambda d: (d[1] is not None, d[1] or "", d[0]))
    frame = spark.createDataFrame(docs, DOCS)
    for skip, limit in ((0, 5), (130, 40), (690, 50), (900, 10)):
        for top_rows in (0, 10_000):
            got = P.page_transactions(frame, limit, skip, top_rows).orderBy("rank").collect()
            assert [r["doc_id"] for r in got] == [d[0] for d in ordered[skip:skip + limit]]
            assert [r["rank"] for r in got] == list(range(skip + 1, skip + 1 + len(got)))
            assert all(r["total_count"] == 700 for r in got)


def test_a_small_day_is_one_file_and_a_second_run_replaces_the_first(spark, tmp_path):
    rows = [(i, f"h{i}", *[None] * 8, None if i % 50 == 0 else dt.datetime(2024, 1, 1 + i % 4, i % 24), None) for i in range(4000)]
    transactions = spark.createDataFrame(rows, TX_SCHEMA).repartition(8)
    for _ in range(2):
        published = W.publish_by_day(spark, transactions, str(tmp_path / "days"))
        assert published.count() == 4000
        assert published.filter("transaction_date is distinct from to_date(timestamp)").isEmpty()
        assert len(glob.glob(str(tmp_path / "days" / "*" / "*.parquet"))) == 5
