"""Checks catch planted faults and pass clean input; monitors score series
as specified; freshness matches a direct computation."""

import datetime as dt

from pyspark.sql import functions as F

from chainmart.operators import anomalies as AN
from chainmart.operators import quality as Q
from chainmart.plans import warehouse as WH


def test_checks_fail_on_planted_faults_and_pass_clean(spark):
    df = spark.createDataFrame([(1, "a", "true"), (2, "a", "maybe"), (3, None, None), (3, "b", "false")],
                               "id bigint, k string, flag string")
    assert {(r["value"], r["occurrences"]) for r in Q.check_unique(df, "k").collect()} == {("a", 2)}
    assert Q.check_unique(df.filter(F.col("id") != 2), "k").count() == 0
    nn = {r["column_name"]: r["null_rows"] for r in Q.check_not_null({"t": df}, [("t", "k"), ("t", "id")]).collect()}
    assert nn == {"k": 1, "id": 0}
    bad = Q.check_accepted_values(df, "flag", [True, False]).collect()
    assert [(r["value"], r["occurrences"]) for r in bad] == [("maybe", 1)]
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert {(r["id"], r["occurrences"]) for r in Q.check_relationships(df, "id", parent, "id").collect()} == {(3, 2)}


def test_quality_report_has_every_declared_check(spark, sf001):
    rep = WH.quality_report(spark, sf001)
    rows = rep.collect()
    assert len(rows) == 51
    kinds = {}
    for r in rows:
        kinds[r["check_name"]] = kinds.get(r["check_name"], 0) + 1
    assert kinds["unique"] == 17 and kinds["not_null"] == 26
    by = {(r["table_name"], r["column_name"], r["check_name"]): r for r in rows}
    assert by[("transactions", "hash", "unique")]["status"] == "fail"
    assert by[("stg_transactions", "transaction_hash", "unique")]["failures"] == 0
    assert by[("stg_transactions", None, "all_columns_anomalies")]["severity"] == "warn"


def test_scoring_rules(spark):
    base = dt.datetime(2024, 1, 1)
    series = [("s", base + dt.timedelta(days=i), v) for i, v in enumerate([10.0] * 8 + [10.0, 11.0] + [10.0, 12.0] * 5 + [50.0])]
    series += [("few", base + dt.timedelta(days=i), 1.0) for i in range(5)]
    df = spark.createDataFrame(series, "k string, b timestamp_ntz, metric_value double")
    got = {(r["k"], r["b"]): r for r in AN.score(df, ["k"], "b").collect()}
    assert got[("s", base + dt.timedelta(days=8))]["z_score"] is None
    assert got[("s", base + dt.timedelta(days=8))]["is_anomalous"] is False
    assert got[("s", base + dt.timedelta(days=9))]["is_anomalous"] is True
    assert got[("s", base + dt.timedelta(days=20))]["is_anomalous"] is True
    assert all(not r["is_anomalous"] and r["training_avg"] is None for (k, _), r in got.items() if k == "few")


def test_freshness_matches_direct_computation(spark):
    times = [dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 2, 0, 0),
             dt.datetime(2024, 1, 4, 12), dt.datetime(2024, 1, 4, 12), None]
    df = spark.createDataFrame([(t,) for t in times], "transaction_timestamp timestamp_ntz")
    got = {r["bucket_date"]: r["freshness_seconds"] for r in AN.freshness_anomalies(df).collect()}
    pts = sorted({t for t in times if t})
    want = {}
    day = dt.date(2024, 1, 1)
    while day <= dt.date(2024, 1, 4):
        start = dt.datetime.combine(day, dt.time())
        end = start + dt.timedelta(days=1)
        s = sorted(set(pts) | {end})
        gaps = [(b - a).total_seconds() for a, b in zip(s, s[1:]) if start < b <= end]
        want[day] = max(gaps)
        day += dt.timedelta(days=1)
    assert got == want
    ev = {r["bucket_date"]: r["delay_seconds"] for r in
          AN.event_freshness_anomalies(df, "2024-01-04 18:00:00").collect()}
    assert ev[dt.date(2024, 1, 3)] == 2 * 86400.0 - 0.0
    assert ev[dt.date(2024, 1, 4)] == 6 * 3600.0
