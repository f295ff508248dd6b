"""Monitors with a time column, running marts and store jobs, with results worked out by hand. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from chainmart.functions.amounts import scale_base_units
from chainmart.operators import anomalies
from chainmart.plans import ingest, stores


def day(n, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n, hours=hour)


def test_silent_days_and_vanished_values_are_flagged(spark):
    rows = [(day(d, h), "steady") for d in range(12) for h in (1, 2) if d != 10] + [(day(d), "late") for d in (3, 11)] + [(None, "late"), (day(0), None)]
    found = {(r.dimension_value, (r.bucket_date - dt.date(2024, 1, 1)).days): r
             for r in anomalies.daily_count_anomalies(spark.createDataFrame(rows, "t timestamp_ntz, kind string"), "t", ["kind"]).collect()}
    assert sorted(d for v, d in found if v == "late") == list(range(3, 12))
    assert [found["steady", d].metric_value for d in (9, 10, 11)] == [2, 0, 2]
    assert [found["late", d].metric_value for d in (3, 4, 11)] == [1, 0, 1]
    assert [found[None, d].metric_value for d in (0, 3, 10, 11)] == [3, 3, 0, 3]
    assert {d for v, d in found if v == "steady" and found[v, d].is_anomalous} == {10}
    assert found["steady", 10].training_avg == 2 and found["steady", 10].z_score is None


def test_many_values_have_a_series_each(spark):
    rows = spark.range(200_000).select((F.col("id") % 100_000).alias("who"), F.when(F.col("id") < 100_000, F.lit(day(0))).otherwise(F.lit(day(2))).cast("timestamp_ntz").alias("t"))
    found = anomalies.daily_counts(rows, "t", ["who"]).groupBy("dimension", "metric_value").count().collect()
    assert {(r.dimension, r.metric_value): r["count"] for r in found} == {("who", 1.0): 200_000, ("who", 0.0): 100_000, (None, 100_000.0): 2, (None, 0.0): 1}


def test_largest_delay_of_each_update_day(spark):
    rows = [(day(d), day(d, 1)) for d in range(9)] + [(day(1), day(8, 2)), (day(20), day(9)), (None, day(10)), (day(10), None)]
    found = anomalies.update_delay_anomalies(spark.createDataFrame(rows, "e timestamp_ntz, u timestamp_ntz"), "e", "u").orderBy("bucket_date").collect()
    assert [r.delay_seconds for r in found] == [3600.0] * 8 + [7 * 86400 + 7200.0, -11 * 86400.0]
    assert [r.is_anomalous for r in found] == [False] * 8 + [True, True] and found[8].training_avg == 3600


@pytest.mark.parametrize("value, decimals, amount", [("15", 100, 0), ("15", 30_000_000, 0), ("15", 2_000_000_000, 0), ("5", 19, D("1e-18")), ("4", 19, 0), ("9", 20, 0),
                                                     ("99", 20, D("1e-18")), ("7" * 30, 40, D("7.7777778e-11")), ("15", 1, D("1.5"))])
def test_any_number_of_decimals(spark, value, decimals, amount):
    found = spark.createDataFrame([(value, decimals)], "v string, d int").select(scale_base_units("v", "d").alias("a")).first().a
    assert found == D(amount)


def test_net_token_flows_of_large_amounts(spark, monkeypatch):
    large = D("9000000000000000000.000000000000000001")
    rows = [("0xt", "0xa", "0xb", large)] * 3 + [("0xt", "0xb", "0xa", D("1"))]
    transfers = spark.createDataFrame(rows, "contract_address string, from_address string, to_address string, value_eth decimal(38,18)")
    monkeypatch.setattr(ingest, "_distinct_token_transfers", lambda spark, base: transfers)
    found = {r.address: r.net_amount for r in ingest.token_wallet_net_flows(spark, "").collect()}
    assert found == {"0xb": D("26999999999999999999.000000000000000003"), "0xa": D("-26999999999999999999.000000000000000003")}


def test_added_wallets_are_known_to_the_next_run(spark, sf001, tmp_path):
    store = str(tmp_path / "raw_wallets.parquet")
    before = spark.read.parquet(os.path.join(sf001, "raw_wallets.parquet")).count()
    added = stores.ensure_wallets(spark, sf001, store=store)
    n = added.count()
    assert n and spark.read.parquet(store).count() == before + n
    assert not stores.ensure_wallets(spark, sf001, store=store).count()
    assert spark.read.parquet(store).count() == before + n


HISTORY = ("metric_id string, table_name string, column_name string, metric_name string, dimension string, dimension_value string, "
           "bucket_end timestamp_ntz, metric_value double, updated_at timestamp_ntz")


def test_row_count_of_a_run_against_earlier_runs(spark):
    """Seven runs of mean 11 and deviation 1; the first was measured twice, and its later value counts."""
    counts = [10, 12, 10, 12, 10, 12, 11]
    history = [(f"m{i}", "stg_wallets", None, "row_count", None, None, day(i), float(n), day(i, 2)) for i, n in enumerate(counts)]
    history += [("old", "stg_wallets", None, "row_count", None, None, day(0), 99.0, day(0, 1)),
                ("other", "stg_transactions", None, "row_count", None, None, day(3), 500.0, day(3))]
    for rows, z, flagged in ((15, 4.0, True), (14, 3.0, False)):
        found = anomalies.volume_anomalies(spark.range(rows), spark.createDataFrame(history, HISTORY), "2024-02-01 00:00:00").collect()
        assert [tuple(r)[1:] for r in found] == [(rows, pytest.approx(11), pytest.approx(1), pytest.approx(z), flagged)]


def test_a_value_missing_from_a_run_counts_as_zero(spark):
    """Wallets per activity flag: `false` is missing from the fourth run, and from the new one."""
    history = [(f"{v}{i}", "fct_wallet_activity", None, "dimension", "is_active", v, day(i), float(n), day(i))
               for v, n in (("true", 2), ("false", 3)) for i in range(7) if (v, i) != ("false", 3)]
    active = spark.createDataFrame([(True,), (True,)], "is_active boolean")
    found = {r["dimension_value"]: r for r in anomalies.dimension_anomalies(active, spark.createDataFrame(history, HISTORY), "2024-02-01 00:00:00").collect()}
    assert sorted(found) == ["false", "true"]
    assert found["true"]["metric_value"] == 2 and found["true"]["z_score"] is None and not found["true"]["is_anomalous"]
    assert found["false"]["metric_value"] == 0 and found["false"]["training_avg"] == pytest.approx(18 / 7)
    assert found["false"]["z_score"] == pytest.approx(-2.26779, abs=1e-4) and not found["false"]["is_anomalous"]
