"""Conflict rules of the keyed merges, and the two-run incremental marts."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from chainmart.operators import merge as G
from chainmart.operators import models as M
from chainmart.plans.warehouse import incremental_daily_summary
from tests.fixtures import A, B, TX_SCHEMA, X, golden_transactions, t

RUN2 = "2024-02-01 00:00:00"
BATCH_SCHEMA = ("doc_id string, hash string, wallet_address string, from_address string, to_address string, "
                "value_eth decimal(38,18), gas_used bigint, gas_price bigint, block_number bigint, "
                "is_error boolean, timestamp timestamp_ntz, loaded_at timestamp_ntz, fetched_at timestamp_ntz, "
                "reject_reason string")


def second_batch():
    f = dt.datetime(2024, 1, 31)
    return [
        ("d1", "n1", A, A, B, Decimal("2"), 21000, 1, 200, False, t(1, 12), None, f, None),
        ("d2", "n3", B, B, A, Decimal("5"), 21000, 1, 201, False, t(3, 12), None, f, None),
        ("d3", "n4", A, X, A, Decimal("7"), 21000, 1, 202, False, t(4, 12), None, f, None),
        ("d4", "h1", A, A, B, Decimal("99"), 21000, 1, 100, False, t(1, 10), None, f, None),
        ("d5", "x" * 70, A, A, B, Decimal("1"), 1, 1, 1, False, t(4, 1), None, f, "hash longer than 66"),
    ]


def test_load_transactions_first_writer_wins_and_replays_cleanly(spark):
    stored = spark.createDataFrame(golden_transactions(), TX_SCHEMA)
    batch = G.transaction_batch(spark.createDataFrame(second_batch(), BATCH_SCHEMA))
    once = G.load_transactions(stored, batch, RUN2)
    rows = {(r["id"], r["hash"]): r for r in once.collect()}
    assert len(rows) == 9 + 3
    h1 = rows[(1, "h1")]
    assert h1["value_eth"] == Decimal("1.5") and h1["loaded_at"] == dt.datetime(2024, 2, 1)
    assert {r["hash"]: r["id"] for r in once.filter(F.col("id") > 9).collect()} == {"n1": 10, "n3": 11, "n4": 12}
    assert rows[(2, "h2")]["loaded_at"] == dt.datetime(2024, 1, 10)
    twice = G.load_transactions(once, batch, "2024-02-02 00:00:00")
    a = sorted((r["id"], r["hash"], r["value_eth"]) for r in once.collect())
    b = sorted((r["id"], r["hash"], r["value_eth"]) for r in twice.collect())
    assert a == b


def test_merge_report_counts(spark):
    stored = spark.createDataFrame(golden_transactions(), TX_SCHEMA)
    batch = G.transaction_batch(spark.createDataFrame(second_batch(), BATCH_SCHEMA))
    got = {r["outcome"]: r["key_count"] for r in G.merge_report(stored, batch).collect()}
    assert got == {"inserted": 3, "changed": 1, "unchanged": 0}


def test_incremental_daily_summary_freezes_older_days(spark):
    first = spark.createDataFrame(golden_transactions(), TX_SCHEMA)
    new_rows = [(10 + i, r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], dt.datetime(2024, 2, 1))
                for i, r in enumerate(second_batch()[:3])]
    both = first.unionByName(spark.createDataFrame(new_rows, TX_SCHEMA))
    run1 = incremental_daily_summary(None, M.stg_transactions(first), "2024-01-10 00:00:00")
    run2 = {r["transaction_date"].day: r for r in
            incremental_daily_summary(run1, M.stg_transactions(both), RUN2).collect()}
    assert sorted(run2) == [1, 2, 3, 4]
    assert run2[1]["transaction_count"] == 2
    assert run2[3]["transaction_count"] == 3 and run2[3]["dbt_updated_at"] == dt.datetime(2024, 2, 1)
    assert run2[4]["transaction_count"] == 1
    assert run2[2]["dbt_updated_at"] == dt.datetime(2024, 1, 10)


def test_last_writer_wins_field_by_field(spark):
    rnd = random.Random(5)
    fields = G.UPSERT_COLUMNS[1:]
    writers = []
    for i in range(300):
        h = f"h{rnd.randrange(40)}"
        row = {"hash": h, "_order": (rnd.randrange(2), i)}
        for f in fields:
            row[f"set_{f}"] = rnd.random() < 0.5
            row[f] = None if rnd.random() < 0.2 else f"{f}-{i}"
        writers.append(row)
    df = spark.createDataFrame(
        [tuple([w["hash"]] + [x for f in fields for x in (w[f], w[f"set_{f}"])] + [w["_order"]]) for w in writers],
        "hash string, " + ", ".join(f"{f} string, set_{f} boolean" for f in fields)
        + ", _order struct<g:int,i:int>")
    got = {r["hash"]: r for r in G.last_writer_wins(df).collect()}
    for h in {w["hash"] for w in writers}:
        mine = sorted((w for w in writers if w["hash"] == h), key=lambda w: w["_order"])
        for f in fields:
            setters = [w for w in mine if w[f"set_{f}"]]
            want = setters[-1][f] if setters else None
            assert got[h][f] == want, (h, f)


def test_register_wallets_resets_and_inserts(spark):
    docs = spark.createDataFrame(
        [("a1", A, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 5, 1.5),
         ("a0", A, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2), 7, 2.5),
         ("b1", B, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 3, None),
         ("n1", None, None, None, None, None)],
        "doc_id string, address string, added_at timestamp_ntz, last_updated timestamp_ntz, "
        "transaction_count int, balance_eth double")
    requests = spark.createDataFrame(
        [(1, A.upper().replace("0X", "0x"), "register"), (2, " " + B, "register"), (3, X, "register"),
         (4, X, "register"), (5, None, "register"), (6, B, "lookup")],
        "request_id bigint, address string, kind string")
    out = {(r["doc_id"], r["address"]): r for r in G.register_wallets(docs, requests, "2024-05-03 00:00:00").collect()}
    assert len(out) == 5
    reset = out[("a0", A)]
    assert reset["registered"] and not reset["is_new"] and reset["transaction_count"] == 0
    assert reset["added_at"] == dt.datetime(2024, 5, 3) and reset["balance_eth"] == 0.0
    assert not out[("a1", A)]["registered"] and out[("a1", A)]["transaction_count"] == 5
    assert not out[("b1", B)]["registered"]
    new = out[(None, X)]
    assert new["is_new"] and new["registered"]


def test_two_in_order_loads_equal_one_load(spark, sf001):
    from chainmart.plans import inputs as I
    from chainmart.sources import warehouse as W

    stored = I.dw_transactions(spark, sf001)
    conformed = W.conform_transactions(I.scanned_transactions(spark, sf001), RUN2)
    cut = conformed.agg(F.percentile_approx("fetched_at", 0.5)).collect()[0][0]
    early = conformed.filter(F.col("fetched_at") <= F.lit(cut))
    late = conformed.filter(F.col("fetched_at").isNull() | (F.col("fetched_at") > F.lit(cut)))
    once = G.load_transactions(stored, G.transaction_batch(conformed), RUN2)
    first = spark.createDataFrame(G.load_transactions(stored, G.transaction_batch(early), RUN2).collect(),
                                  stored.schema)
    twice = G.load_transactions(first, G.transaction_batch(late), "2024-02-02 00:00:00")
    cols = [c for c in stored.columns if c != "loaded_at"]
    a = sorted(tuple(r) for r in once.select(*cols).collect())
    b = sorted(tuple(r) for r in twice.select(*cols).collect())
    assert a == b


def test_monitored_wallets_fall_back_only_when_the_store_is_unreadable(spark, tmp_path, sf001):
    from chainmart.plans import stores
    fallback = ["  0x" + "B" * 40, "0x" + "a" * 40, "bad"]
    got = [tuple(r) for r in stores.monitored_wallets(spark, str(tmp_path), fallback=fallback).collect()]
    assert got == [(1, "0x" + "a" * 40), (2, "0x" + "b" * 40)]
    real = stores.monitored_wallets(spark, sf001, fallback=fallback).collect()
    assert len(real) == 100 and "0x" + "a" * 40 not in {r["address"] for r in real}
