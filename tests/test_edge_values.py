"""Amounts, times, elements and tables at the edge of what the jobs accept, with results worked out by hand."""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainmart.functions import amounts as A
from chainmart.operators import anomalies, models, quality, reports
from chainmart.sources import warehouse

D = Decimal


@pytest.mark.parametrize("amount", ["0.000000000000000001", "100000000000000.5", "-1000000000000000.000000000000000001",
                                    "10000000000000000000", "-99999999999999999999.999999999999999999", "-0.3", "0"])
def test_wei_and_back(spark, amount):
    row = spark.createDataFrame([(D(amount),)], "v decimal(38,18)").select(
        A.eth_to_wei("v").alias("wei"), A.wei_to_eth(A.eth_to_wei("v")).alias("back"), A.plain_decimal_text("v").alias("text")).first()
    whole, _, places = amount.partition(".")
    assert row.wei == D(whole + places.ljust(18, "0")) and row.back == D(amount)
    assert D(row.text) == D(amount) and len(row.text.split(".")[1]) == 18


def test_sums_over_the_whole_range(spark):
    rows = [(D("15000000000000000000.000000000000000001"), D("15000000000000000000")), (D("1.1"), D("-2.2")), (D("-12345678901234567890"), D("12345678901234567890.5"))]
    found = spark.createDataFrame(rows, "a decimal(38,18), b decimal(38,18)").select(A.exact_add(F.col("a"), F.col("b")), A.exact_sub(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in found] == [(D("30000000000000000000.000000000000000001"), D("0.000000000000000001")),
                                         (D("-1.1"), D("3.3")), (D("0.5"), D("-24691357802469135780.5"))]


def element(**fields):
    return {"hash": "0x1", "from": "0xA", "to": "0xB", "value": "5", "gasUsed": "1", "gasPrice": "1", "timeStamp": "1704067200",
            "blockNumber": "1", "isError": "0"} | fields


def test_reports_of_empty_tables(spark):
    empty = spark.createDataFrame([], "a int, b int")
    assert sorted(map(tuple, reports.table_counts(empty, empty).collect())) == [("transactions", 0), ("wallets", 0)]
    checks = quality.check_not_null({"t": empty}, [("t", "a"), ("t", "b")])
    assert sorted(map(tuple, checks.collect())) == [("t", "a", 0, True), ("t", "b", 0, True)]


def test_results_do_not_depend_on_the_session_zone(spark):
    times = [datetime.datetime(2024, 3, 10, 1, 50), datetime.datetime(2024, 3, 10, 2, 10, 0, 500), datetime.datetime(2024, 3, 10, 3, 0), datetime.datetime(2024, 3, 11, 2, 30)]
    staged = spark.createDataFrame([(t,) for t in times], "transaction_timestamp timestamp_ntz")
    exported = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(warehouse._iso_time("t").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for z in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", z)
            found.append(([r.t for r in exported.collect()], sorted(map(str, anomalies.freshness_anomalies(staged).collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert found[0][0] == ["2024-03-10T01:50:00", "2024-03-10T02:10:00.000500", "2024-03-10T03:00:00", "2024-03-11T02:30:00"]


def test_wallet_totals_and_dimension(spark):
    wallets = spark.createDataFrame([(1, "0xa", 9), (2, "0xb", 0)], "wallet_id long, wallet_address string, transaction_count int") \
        .selectExpr("*", "timestamp_ntz'2024-01-01' added_at", "timestamp_ntz'2024-01-02' last_updated", "timestamp_ntz'2024-01-03' loaded_at")
    sent = spark.createDataFrame([(1, "0xa", "0xa", "0xb", D("2.5")), (2, "0xa", "0xc", "0xa", D("4")), (3, "0xa", "0xa", "0xa", None)],
                                 "transaction_id long, wallet_address string, from_address string, to_address string, value_eth decimal(38,18)") \
        .withColumn("transaction_timestamp", F.expr("timestamp_ntz'2024-02-01'"))
    fact = models.fct_wallet_activity(models.int_wallet_transactions(wallets, sent), "2024-05-03 00:00:00")
    columns = ["wallet_id", "actual_tx_count", "total_sent_eth", "total_received_eth", "net_balance_eth", "is_active"]
    expected = [(1, 3, D("2.5"), D("4"), D("1.5"), True), (2, 0, D("0"), D("0"), D("0"), False)]
    assert [tuple(r) for r in fact.select(*columns).orderBy("wallet_id").collect()] == expected
    dimension = models.dim_wallets(wallets, fact)
    assert [tuple(r) for r in dimension.select(*columns).orderBy("wallet_id").collect()] == expected
    assert [r.transaction_count for r in dimension.orderBy("wallet_id").collect()] == [9, 0]
