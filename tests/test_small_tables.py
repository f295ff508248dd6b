"""Store merges, reports and marts on a few tables small enough to work out by hand (all made up for the test)."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from chainmart.plans import ingest, marts, stores, warehouse
from tests.fixtures import TX_SCHEMA, WALLET_SCHEMA, A, B, C, D, L, X, Z, golden_transactions, golden_wallets, t

A_UPPER = "0x" + "A" * 40
RUN = dt.datetime(2024, 5, 3)
COINS = Decimal("20.000000000000000001")


def date(day):
    return {"$date": f"2024-01-{day:02d}T00:00:00.000Z"}


def raw_wallet(doc_id, **fields):
    return doc_id, json.dumps(fields)


def raw_transaction(doc_id, name, wallet, sender, receiver, amount, day):
    return doc_id, json.dumps({"hash": name, "wallet_address": wallet, "from_address": sender, "to_address": receiver,
                               "value_eth": {"$numberDecimal": amount}, "fetched_at": date(day)})


def reply(seq, wallet, action, day, *elements, status="1"):
    result = list(elements) if status == "1" else "Max rate limit reached"
    return seq, wallet, action, t(day, 12), json.dumps({"status": status, "message": "OK", "result": result})


def element(name, sender, receiver, **more):
    return {"hash": name, "from": sender, "to": receiver, "value": "5", "gasUsed": "1", "gasPrice": "1",
            "timeStamp": "1704067200", "blockNumber": "7", "isError": "0", **more}


TOKEN = {"tokenDecimal": "1", "tokenName": "T", "tokenSymbol": "T", "contractAddress": "0xCC"}


def write(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    write(spark, base, "dw_transactions", golden_transactions(), TX_SCHEMA)
    write(spark, base, "dw_wallets", golden_wallets(), WALLET_SCHEMA)
    write(spark, base, "raw_wallets", [
        raw_wallet("w1", address=A, added_at=date(1), last_updated=date(3), transaction_count=7),
        raw_wallet("w2", address=A, added_at=date(1), last_updated=date(2), transaction_count=9),
        raw_wallet("w3", last_updated=date(2), transaction_count=1), raw_wallet("w4", transaction_count=2),
        raw_wallet("w5", address="", transaction_count=3), raw_wallet("w6", address=B, last_updated=date(4)),
        raw_wallet("w7", address=X, added_at=date(5), last_updated=date(6), transaction_count=5),
        raw_wallet("w8", address=X + " ", transaction_count=6)], "doc_id string, doc string")
    write(spark, base, "raw_transactions", [
        raw_transaction("r1", "h1", A, A, B, "1.5", 9), raw_transaction("r2", "h7", B, A, X, "-2", 9),
        raw_transaction("r3", "n1", A, A, None, "0.5", 9), raw_transaction("r4", "h1", A, B, B, "9", 8)], "doc_id string, doc string")
    write(spark, base, "wallet_requests", [
        (1, A_UPPER, "lookup", L), (2, " " + A, "lookup", L), (3, None, "lookup", L), (4, D, "lookup", L), (5, A, "register", L)],
        "request_id bigint, address string, kind string, requested_at timestamp_ntz")
    write(spark, base, "explorer_responses", [
        reply(1, A_UPPER, "txlist", 2, element("e1", A_UPPER, X), element("e2", X, "")), reply(2, A, "txlist", 2, status="0"),
        reply(3, A, "txlist", 1), reply(4, A, "tokentx", 3, element("e3", D, A, **TOKEN), element("e4", "0xshort", A, **TOKEN)),
        reply(5, A, "tokentx", 3, element("e3", D, A, **TOKEN)), reply(6, B, "txlist", 4, status="0")],
        "seq bigint, wallet_address string, action string, landed_at timestamp_ntz, body string")
    return base


def rows(frame, *columns):
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=str)


def test_statistics_of_the_warehouse(spark, base):
    assert rows(marts.wallet_stats(spark, base)) == [
        (A, 0, 3, Decimal(3), Decimal(1)), (B, 0, 3, Decimal(-1), Decimal(12)), (C, 0, 0, 0, 0), (D, 0, 1, 0, 0), (Z, 0, 0, 0, 0)]
    assert rows(marts.overall_stats(spark, base)) == [(5, 9, COINS, 2.5)]
    assert rows(marts.load_statistics(spark, base)) == [(5, 9, Decimal(20), Decimal("2.5"), 5)]
    assert rows(marts.warehouse_statistics(spark, base)) == [(5, 9, Decimal(20), Decimal("2.5"), 5)]
    top = marts.top_wallets_by_volume(spark, base, k=4)
    assert rows(top) == [(1, D, 1, None), (2, B, 3, Decimal(11)), (3, X, 1, Decimal(4)), (4, A, 3, Decimal(3))]
    for now, count in (("2024-01-10 00:04:59", 8), ("2024-01-10 00:05:00", 0), ("2024-01-01 00:00:00", 8)):
        assert rows(marts.recently_loaded_count(spark, base, now)) == [(count,)]


def test_statistics_and_pages_of_the_raw_stores(spark, base):
    assert rows(marts.raw_stats(spark, base)) == [(8, 4, Decimal(9), 2.25, Decimal(9))]
    listed = rows(marts.list_wallets(spark, base, limit=5), "rank", "doc_id", "transaction_count", "total_count")
    assert listed == [(1, "w3", 1, 8), (2, "w4", 2, 8), (3, "w5", 3, 8), (4, "w1", 7, 8), (5, "w2", 9, 8)]
    paged = rows(marts.page_transactions(spark, base, limit=2, skip=1), "rank", "doc_id", "total_count")
    assert paged == [(2, "r4", 4), (3, "r2", 4)]
    assert rows(stores.lookup_wallets(spark, base), "request_id", "found", "doc_id", "transaction_count") == [
        (1, True, "w1", 7), (2, False, None, None), (3, False, None, None), (4, False, None, None)]


def test_history_of_tracked_accounts(spark, base):
    got = rows(marts.account_history(spark, base, size=2), "wallet_id", "rank", "transaction_hash")
    assert got == [(1, 1, "h9"), (1, 2, "h4"), (2, 1, "h7"), (2, 2, "h5"), (4, 1, "h8")]
    second = rows(marts.account_history(spark, base, end_block=102, page=2, size=2), "wallet_id", "rank", "transaction_hash")
    assert second == [(1, 1, "h1")]


def test_counts_that_disagree(spark, base):
    assert rows(marts.expected_vs_actual_counts(spark, base)) == [(1, A, 0, 4, 4), (2, B, 0, 2, 2), (4, D, 0, 1, 1)]
    assert rows(marts.raw_warehouse_reconcile(spark, base)) == [
        ("match", 1), ("raw_only", 1), ("value_mismatch", 1), ("warehouse_only", 6)]


def test_addresses_that_fail_each_rule(spark, base):
    assert rows(ingest.invalid_address_report(spark, base)) == [
        ("dw_transactions", "from_address", 9, 0, 0, 0, 0), ("dw_transactions", "to_address", 9, 1, 0, 0, 0),
        ("dw_transactions", "wallet_address", 9, 0, 0, 0, 0), ("dw_wallets", "address", 5, 0, 1, 0, 0),
        ("wallet_requests", "address", 5, 1, 1, 1, 0)]


def test_replies_by_day_and_token(spark, base):
    day = [dt.date(2024, 1, d) for d in range(5)[1:]]
    assert rows(ingest.fetch_outcome_daily(spark, base)) == [
        (day[0], "txlist", "ok", 1, 0), (day[1], "txlist", "ok", 1, 2), (day[1], "txlist", "rate_limited", 1, 0),
        (day[2], "tokentx", "ok", 2, 3), (day[3], "txlist", "rate_limited", 1, 0)]
    assert rows(ingest.token_transfer_totals(spark, base)) == [("0xcc", 2, Decimal(1), 2, 1)]


def test_discovered_counterparties_reach_the_wallet_store(spark, base):
    assert rows(ingest.discover_counterparties(spark, base)) == [(A,), (D,), (X,)]
    assert rows(ingest.counterparty_tx_counts(spark, base)) == [(A, 3), (D, 0), (X, 1)]
    got = rows(stores.upsert_discovered_wallets(spark, base), "doc_id", "transaction_count", "touched", "last_updated")
    assert got == sorted([
        ("w1", 3, True, RUN), ("w2", 9, False, t(2, 0)), ("w3", 1, False, t(2, 0)), ("w4", 2, False, None), ("w5", 3, False, None),
        ("w6", 0, False, t(4, 0)), ("w7", 1, True, RUN), ("w8", 6, False, None), (None, 0, True, RUN)], key=str)


def test_counts_follow_the_latest_successful_reply(spark, base):
    """The highest seq that succeeded is 3, though it landed a day before seq 1."""
    got = rows(stores.refresh_fetch_counts(spark, base), "doc_id", "transaction_count", "last_updated", "refreshed")
    assert got == [("w1", 0, t(1, 12), True), ("w2", 9, t(2, 0), False), ("w3", 1, t(2, 0), False), ("w4", 2, None, False),
                   ("w5", 3, None, False), ("w6", 0, t(4, 0), False), ("w7", 5, t(6, 0), False), ("w8", 6, None, False)]


def test_raw_wallets_load_into_the_warehouse(spark, base):
    assert rows(stores.load_wallets(spark, base)) == [
        (1, A, 7, L, t(3, 0), RUN), (2, B, 0, L, t(4, 0), RUN), (3, C, 0, L, L, L), (4, D, 0, L, L, L), (5, Z, 0, L, L, L),
        (6, X, 5, t(5, 0), t(6, 0), RUN)]
    rejected = rows(ingest.conform_wallets(spark, base).filter("reject_reason is not null"), "doc_id")
    assert rejected == [("w8",)]


def test_second_runs_of_the_incremental_marts(spark, tmp_path):
    """After the mark, one row arrives for the newest stored day and one, late, for 1 January."""
    base, later = str(tmp_path), dt.datetime(2024, 2, 1)
    late = [(10, "h10", B, B, A, Decimal(2), 1, 1, 108, True, t(1, 9), later), (11, "h11", B, B, A, Decimal(2), 1, 1, 109, False, t(3, 9), later)]
    write(spark, base, "dw_transactions", golden_transactions() + late, TX_SCHEMA)
    write(spark, base, "sync_marks", [("transactions", L)], "mark_id string, mark_time timestamp_ntz")
    stored = rows(warehouse.daily_summary_incremental(spark, base), "transaction_date", "transaction_count", "failed_transactions")
    assert stored == [(dt.date(2024, 1, 1), 2, 0), (dt.date(2024, 1, 2), 3, 1), (dt.date(2024, 1, 3), 3, 0)]
    assert rows(warehouse.stale_daily_summary_days(spark, base)) == [
        (dt.date(2024, 1, 1), 2, 3, Decimal("3.500000000000000001"), Decimal("5.500000000000000001"), 1)]
    appended = rows(warehouse.transactions_append_run(spark, base), "transaction_id")
    assert appended == sorted([(i,) for i in (1, 2, 3, 4, 5, 7, 8, 9, 10, 11)], key=str)
