"""Hand-worked rows for the wallet and daily marts, one per tricky behaviour."""

from decimal import Decimal

from pyspark.sql import functions as F

from chainmart.operators import models as M
from tests.fixtures import A, B, C, D, TX_SCHEMA, WALLET_SCHEMA, Z, golden_transactions, golden_wallets

RUN = "2024-05-03 00:00:00"


def _marts(spark):
    tx = spark.createDataFrame(golden_transactions(), TX_SCHEMA)
    w = spark.createDataFrame(golden_wallets(), WALLET_SCHEMA)
    stg = M.stg_transactions(tx)
    ods_w = M.ods_wallets(M.stg_wallets(w))
    return stg, ods_w


def test_staging_keeps_latest_load(spark):
    stg, _ = _marts(spark)
    rows = {r["transaction_hash"]: r for r in stg.collect()}
    assert len(rows) == 8
    assert rows["h5"]["transaction_id"] == 5


def test_wallet_activity(spark):
    stg, ods_w = _marts(spark)
    fct = {r["wallet_address"]: r for r in M.fct_wallet_activity(M.int_wallet_transactions(ods_w, stg), RUN).collect()}
    a = fct[A]
    assert a["actual_tx_count"] == 4
    assert a["total_sent_eth"] == Decimal("3")
    assert a["total_received_eth"] == Decimal("3.000000000000000001")
    assert a["total_volume_eth"] == Decimal("5.000000000000000001")
    assert a["net_balance_eth"] == Decimal("0.000000000000000001")
    b = fct[B]
    assert (b["actual_tx_count"], b["total_sent_eth"], b["total_received_eth"], b["total_volume_eth"],
            b["net_balance_eth"]) == (2, Decimal(-1), Decimal(3), Decimal(2), Decimal(4))
    for quiet in (C, Z):
        r = fct[quiet]
        assert (r["actual_tx_count"], r["total_sent_eth"], r["total_received_eth"], r["total_volume_eth"],
                r["net_balance_eth"], r["is_active"]) == (0, 0, 0, None, 0, False)
    d = fct[D]
    assert (d["actual_tx_count"], d["total_sent_eth"], d["total_received_eth"], d["net_balance_eth"],
            d["is_active"]) == (1, None, 0, None, True)


def test_running_values(spark):
    stg, _ = _marts(spark)
    ods = {r["transaction_id"]: r for r in M.ods_transactions(stg, bucket_seconds=3600).collect()}
    assert [ods[i]["cumulative_volume_eth"] for i in (1, 2, 3, 4)] == [
        Decimal("1.5"), Decimal("3.500000000000000001"), Decimal("4.500000000000000001"),
        Decimal("5.000000000000000001")]
    assert [ods[i]["txn_rank_desc"] for i in (1, 2, 3, 4)] == [4, 3, 2, 1]
    assert ods[5]["cumulative_volume_eth"] == Decimal(3) and ods[7]["cumulative_volume_eth"] == Decimal(3)


def test_daily_summary(spark):
    stg, _ = _marts(spark)
    s = {r["transaction_date"].day: r for r in
         M.daily_transaction_summary(M.int_daily_transactions(stg), RUN).collect()}
    assert sorted(s) == [1, 2, 3]
    assert (s[1]["transaction_count"], s[1]["unique_wallets"], s[1]["unique_senders"], s[1]["unique_receivers"],
            s[1]["total_volume_eth"], s[1]["failed_transactions"], s[1]["failure_rate_pct"],
            s[1]["total_gas_used"]) == (2, 1, 2, 2, Decimal("3.500000000000000001"), 0, Decimal("0.00"), 42000)
    assert (s[2]["transaction_count"], s[2]["unique_wallets"], s[2]["total_volume_eth"], s[2]["failed_transactions"],
            s[2]["failure_rate_pct"], s[2]["total_gas_used"]) == (3, 2, Decimal("4.5"), 1, Decimal("33.33"), 92000)
    assert (s[3]["transaction_count"], s[3]["unique_receivers"], s[3]["total_volume_eth"]) == (2, 1, Decimal(-1))


def test_failure_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 200), (0, 5)], "f bigint, n bigint")
    got = [r[0] for r in df.select(M.failure_rate_pct(F.col("f"), F.col("n"))).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("0.50"), Decimal("0.00")]
