"""Approximate distinct counts stay within 5% of the exact counts, and 0 stays 0."""

from pyspark.sql import functions as F

from chainmart.operators import models as M
from chainmart.plans import inputs as I
from chainmart.plans import marts


def _within(approx, exact):
    return (exact == 0 and approx == 0) or abs(approx - exact) <= 0.05 * exact


def test_daily_estimates(spark, sf001):
    exact = {r["transaction_date"]: r for r in M.int_daily_transactions(I.stg_transactions(spark, sf001)).collect()}
    got = marts.approx_daily_unique_wallets(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["transaction_date"]]
        assert _within(r["approx_wallets"], e["unique_wallets"])
        assert _within(r["approx_senders"], e["unique_senders"])
        assert _within(r["approx_receivers"], e["unique_receivers"])


def test_counterparty_estimates(spark, sf001):
    stg = I.stg_transactions(spark, sf001).filter(F.col("wallet_address").isNotNull())
    cp = F.when(F.col("from_address") == F.col("wallet_address"), F.col("to_address")).otherwise(F.col("from_address"))
    exact = {r[0]: r[1] for r in stg.groupBy("wallet_address").agg(
        F.count_distinct(F.when((cp != "") & (cp != F.col("wallet_address")), cp))).collect()}
    got = {r[0]: r[1] for r in marts.approx_wallet_counterparties(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[w], exact[w]) for w in exact)
