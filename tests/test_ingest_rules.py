"""Reply classification, element normalisation, raw document reading and the
column rules, on hand-made inputs (made up for the tests, not real replies)."""

import datetime as dt
import hashlib
import json
from decimal import Decimal

from pyspark.sql import functions as F

from chainmart.functions import addresses as A
from chainmart.functions.amounts import MAX_WHOLE, eth_to_wei, plain_decimal_text, scale_base_units, wei_to_eth
from chainmart.functions.keys import surrogate_key
from chainmart.sources import explorer as E
from chainmart.sources import raw as R
from chainmart.sources import warehouse as W

LANDED = dt.datetime(2024, 1, 2)
OK_TX = ('{"status":"1","message":"OK","result":[{"hash":"0x01","from":"0xAA","to":"","value":"1234567890123456789",'
         '"gasUsed":"21000","gasPrice":"30000000000","timeStamp":"1704067200","blockNumber":"18000000","isError":"0"},'
         '{"hash":"0x02","from":"0xaa","to":"0xbb","value":"","gasUsed":"n/a","gasPrice":"1","timeStamp":"1",'
         '"blockNumber":"1","isError":"1"}]}')
OK_TOKEN = ('{"status":"1","message":"OK","result":[{"hash":"0x03","from":"0xaa","to":"0xbb","value":"2500000",'
            '"tokenDecimal":"6","tokenName":" Test ","tokenSymbol":"TST","contractAddress":"0xCC","gasUsed":"50000",'
            '"gasPrice":"1","timeStamp":"1704067260","blockNumber":"18000005"}]}')
REPLIES = [
    (1, "0xAA", "txlist", LANDED, OK_TX),
    (2, "0xaa", "tokentx", LANDED, OK_TOKEN),
    (3, "0xaa", "txlist", LANDED, '{"status":"0","message":"NOTOK","result":"Max rate limit reached"}'),
    (4, "0xaa", "txlist", LANDED, '{"status":"0","message":"No transactions found","result":[]}'),
    (5, "0xaa", "txlist", LANDED, "<html>502 Bad Gateway</html>"),
    (6, "0xaa", "txlist", LANDED, '{"status":"1","message":"OK","result":[{"hash":"0x0'),
    (7, "0xaa", "txlist", LANDED, '{"status":"1","message":"OK","result":"[]"}'),
    (8, "0xaa", "txlist", LANDED, '{"status":"0","result":"busy"}'),
]
SCHEMA = "seq bigint, wallet_address string, action string, landed_at timestamp_ntz, body string"


def test_fetch_outcomes(spark):
    df = spark.createDataFrame(REPLIES, SCHEMA)
    got = {r["seq"]: (r["outcome"], r["row_count"], r["message"]) for r in E.fetch_outcomes(df).collect()}
    assert got == {1: ("ok", 2, None), 2: ("ok", 1, None), 3: ("rate_limited", None, "NOTOK"),
                   4: ("api_error", None, "No transactions found"), 5: ("malformed", None, None),
                   6: ("malformed", None, None), 7: ("malformed", None, None), 8: ("api_error", None, "Unknown error")}


def test_scaling_rules(spark):
    df = spark.createDataFrame(
        [("1", 18), ("1234567890123456789", 18), ("15", 19), ("25", 19), ("99999999999999999999", 1),
         ("9999999999999999999", 0), ("12", None), ("-1", 18), ("1e3", 0), ("7", 0)], "v string, d int")
    got = [r[0] for r in df.select(scale_base_units(F.col("v"), F.col("d"), MAX_WHOLE)).collect()]
    assert got == [Decimal("0.000000000000000001"), Decimal("1.234567890123456789"), Decimal("0.000000000000000002"),
                   Decimal("0.000000000000000003"), None, Decimal("9999999999999999999"), None, None, None,
                   Decimal(7)]


def test_wei_round_trip_and_plain_text(spark):
    vals = [Decimal("0.000000000000000001"), Decimal("-2.5"), Decimal("123456.123456789012345678"), None, Decimal(0)]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(38,18)")
    rows = df.select("v", eth_to_wei("v").alias("w"), plain_decimal_text("v").alias("s")).select(
        "v", "w", "s", wei_to_eth(F.col("w")).alias("back")).collect()
    for r in rows:
        if r["v"] is None:
            assert r["w"] is None and r["s"] is None
            continue
        assert r["w"] == r["v"] * 10 ** 18
        assert Decimal(r["s"]) == r["v"] and len(r["s"].split(".")[1]) == 18
        assert r["back"] == r["v"]


def test_address_rules(spark):
    vals = [" \t0xAbCdEf0123456789abcdef0123456789ABCDEF01\n", "0X" + "a" * 40, "0x" + "g" * 40, "0x" + "a" * 40 + "\n",
            " 0x" + "b" * 40, None, "", "0x123"]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    got = df.select(A.normalized_address("a").alias("n"), A.validated_address("a").alias("v"),
                    A.request_valid(F.lower("a")).alias("r")).collect()
    assert [r["n"] for r in got] == ["0xabcdef0123456789abcdef0123456789abcdef01", "0x" + "a" * 40, "0x" + "g" * 40,
                                     "0x" + "a" * 40, "0x" + "b" * 40, None, None, None]
    assert [r["v"] for r in got] == [None, None, None, None, None, None, None, None]
    assert [r["r"] for r in got] == [False, True, True, False, False, False, False, False]
    ok = spark.createDataFrame([("0xAbCdEf0123456789abcdef0123456789ABCDEF01",)], "a string")
    assert ok.select(A.validated_address("a")).collect()[0][0] == "0xAbCdEf0123456789abcdef0123456789ABCDEF01"


def test_surrogate_key_matches_md5(spark):
    df = spark.createDataFrame([("h", "W"), (None, "w"), ("h", None)], "a string, b string")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    null = "_dbt_utils_surrogate_key_null_"
    want = [hashlib.md5(s.encode()).hexdigest() for s in ("h-W", f"{null}-w", f"h-{null}")]
    assert got == want


def test_raw_documents_read_exactly(spark):
    docs = [
        ("1", '{"hash":"0xa","value_eth":{"$numberDecimal":"1.234567890123456789"},"gas_price":{"$numberDecimal":"7"},'
              '"timestamp":{"$date":"2024-04-29T22:34:35.106Z"},"block_number":5,"to_address":null}'),
        ("2", '{"hash":"0xb","value_eth":0.12345678901234567891,"gas_price":25164432755.0,"is_error":true,'
              '"value_raw":"123"}'),
        ("3", '{"hash":"","value_eth":1}'),
        ("4", '{"wallet_address":"0xc"}'),
    ]
    parsed = {r["doc_id"]: r for r in R.parse_raw_transactions(spark.createDataFrame(docs, "doc_id string, doc string"))
              .collect()}
    assert parsed["1"]["value_eth"] == Decimal("1.234567890123456789")
    assert parsed["1"]["timestamp"] == dt.datetime(2024, 4, 29, 22, 34, 35, 106000)
    assert parsed["1"]["set_to_address"] and parsed["1"]["to_address"] is None
    assert not parsed["1"]["set_value_raw"]
    assert parsed["2"]["value_eth"] == Decimal("0.123456789012345679")
    assert parsed["2"]["gas_price"] == 25164432755 and parsed["2"]["is_error"] is True
    scanned = R.scan_raw_transactions(spark.createDataFrame(docs, "doc_id string, doc string"))
    assert sorted(r["doc_id"] for r in scanned.collect()) == ["1", "2"]
    assert {r["doc_id"]: r["is_error"] for r in scanned.collect()} == {"1": False, "2": True}


def test_json_export_round_trip(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/dw_transactions.parquet")
    docs = {r["id"]: r["json"] for r in W.transactions_json(tx).collect()}
    for r in tx.collect():
        d = json.loads(docs[r["id"]])
        assert list(d) == W.TX_COLUMNS
        assert d["id"] == str(r["id"]) and d["hash"] == r["hash"]
        assert (d["value_eth"] is None and r["value_eth"] is None) or Decimal(d["value_eth"]) == r["value_eth"]
        if r["timestamp"] is not None:
            assert dt.datetime.fromisoformat(d["timestamp"]) == r["timestamp"]
        else:
            assert d["timestamp"] is None
        assert " " not in docs[r["id"]].replace(r["hash"] or "", "")
