"""Repair of the warehouse tables and versions of wallet records. All rows are made up and their results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chainmart.operators.record_history import wallet_record_history
from chainmart.plans import warehouse
from chainmart.plans.marts import approx_wallet_counterparties, expected_vs_actual_counts
from tests.fixtures import TX_SCHEMA, WALLET_SCHEMA, A, B, C, L, t

RUN = dt.datetime(2024, 5, 3)


def write(spark, folder, wallets, transactions):
    spark.createDataFrame(wallets, WALLET_SCHEMA).write.parquet(f"{folder}/dw_wallets.parquet")
    spark.createDataFrame(transactions, TX_SCHEMA).write.parquet(f"{folder}/dw_transactions.parquet")
    return str(folder)


def tx(i, name, at, loaded, wallet=A, receiver=B):
    return (i, name, wallet, wallet, receiver, Decimal(1), 1, 1, 1, False, at, loaded)


def test_repair_until_the_checks_pass(spark, tmp_path):
    wallets = [(1, "0xA", 5, L, L, L), (2, "0xa", None, L, L, None), (3, "0xa ", None, L, L, None), (4, "0xb", 1, L, L, L), (5, "0xB", 2, L, L, L)]
    rows = [tx(1, "h1", t(1, 1), L), tx(2, "H1", t(1, 1), None), tx(3, "h2", None, L), tx(4, "h3", t(1, 2), None), tx(5, "h2", t(1, 2), L), tx(6, "h2", None, L)]
    first = str(tmp_path / "first")
    log = warehouse.repair_warehouse(spark, write(spark, tmp_path / "in", wallets, rows), out_dir=first)
    assert sorted(tuple(r) for r in log.collect()) == [
        ("transactions", 2, "merged", 1), ("transactions", 3, "quarantined", None), ("transactions", 4, "filled", 4), ("transactions", 6, "quarantined", None),
        ("wallets", 2, "merged", 1), ("wallets", 3, "filled", 3), ("wallets", 4, "merged", 5)]
    kept = {r.id: r for r in spark.read.parquet(f"{first}/dw_wallets.parquet").collect()}
    assert set(kept) == {1, 3, 5} and (kept[3].transaction_count, kept[3].loaded_at) == (0, RUN) and kept[1].transaction_count == 5
    assert {r.status for r in spark.read.parquet(f"{first}/checks").collect()} == {"pass"}
    assert {r._reason for r in spark.read.parquet(f"{first}/transactions_set_aside").collect()} == {"timestamp is missing", "same hash as a later load"}
    assert not warehouse.repair_warehouse(spark, first, out_dir=str(tmp_path / "second")).head()


def test_versions_of_wallet_records(spark):
    w = "0x" + "a" * 40
    requests = [(1, w.upper().replace("0X", "0x"), "fetch", t(1, 1)), (2, w, "fetch", t(1, 2)), (3, w, "register", t(1, 4)), (4, "0xshort", "register", t(1, 1)),
                (5, w, "lookup", t(1, 5)), (6, None, "fetch", t(1, 1)), (7, "0xnew", "fetch", t(1, 3))]
    replies = [(1, w, "ok", 7, t(1, 3)), (2, w, "api_error", None, t(1, 4)), (3, w, "ok", 9, t(1, 4)), (4, "0xnew", "ok", 2, t(1, 3)), (5, "0xlate", "malformed", None, t(1, 9))]
    found = wallet_record_history(spark.createDataFrame(requests, "request_id long, address string, kind string, requested_at timestamp_ntz"),
                                  spark.createDataFrame(replies, "seq long, wallet_address string, outcome string, row_count long, landed_at timestamp_ntz"))
    assert sorted(tuple(r) for r in found.filter(F.col("address") == w).collect()) == [
        (w, 1, t(1, 1), t(1, 3), t(1, 1), t(1, 1), 0), (w, 2, t(1, 3), t(1, 4), t(1, 1), t(1, 3), 7),
        (w, 3, t(1, 4), t(1, 4), t(1, 4), t(1, 4), 0), (w, 4, t(1, 4), None, t(1, 4), t(1, 4), 9)]
    assert sorted(tuple(r) for r in found.filter(F.col("address") != w).collect()) == [
        ("0xlate", 1, t(1, 9), None, t(1, 9), t(1, 9), 0), ("0xnew", 1, t(1, 3), t(1, 3), t(1, 3), t(1, 3), 0), ("0xnew", 2, t(1, 3), None, t(1, 3), t(1, 3), 2)]


def test_counts_that_disagree_and_estimated_counterparties(spark, tmp_path):
    wallets = [(1, A, 2, L, L, L), (2, B, 5, L, L, L), (3, C, None, L, L, L)]
    rows = [tx(1, "h1", t(1, 1), L), tx(2, "h2", t(1, 2), L), tx(3, "h3", t(1, 3), L, wallet=B, receiver=B)]
    folder = write(spark, tmp_path / "in", wallets, rows)
    found = {r.wallet_id: (r.expected_tx_count, r.actual_tx_count, r.difference) for r in expected_vs_actual_counts(spark, folder).collect()}
    assert found == {2: (5, 1, -4), 3: (None, 0, None)}
    assert {r.wallet_address: r.approx_counterparties for r in approx_wallet_counterparties(spark, folder).collect()} == {A: 1.0, B: 0.0}
