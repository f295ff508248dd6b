"""Landed block-explorer replies.

A reply body is ``{"status", "message", "result"}`` with every value as text;
``result`` is an array of transaction elements on success and error text
otherwise. Each reply is parsed once as a map (to tell a JSON object from
anything else) and once with ``result`` typed as an array of texts (to tell
an array from text). Each element is then parsed on its own, so that one that
is not an object leaves the others alone: its fields are all NULL. Nothing is fetched here: replies are read from
where they landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE = "map<string,string>"
TYPED_RESULT = "struct<result:array<string>>"

# Element field names as the explorer writes them, and the column each becomes.
ELEMENT_FIELDS = [
    ("hash", "hash"),
    ("from", "from_address"),
    ("to", "to_address"),
    ("value", "value"),
    ("gasUsed", "gas_used"),
    ("gasPrice", "gas_price"),
    ("timeStamp", "time_stamp"),
    ("blockNumber", "block_number"),
    ("isError", "is_error"),
    ("tokenDecimal", "token_decimal"),
    ("tokenName", "token_name"),
    ("tokenSymbol", "token_symbol"),
    ("contractAddress", "contract_address"),
]

OK = "ok"
RATE_LIMITED = "rate_limited"
API_ERROR = "api_error"
MALFORMED = "malformed"
OUTCOMES = (OK, RATE_LIMITED, API_ERROR, MALFORMED)


def _envelope(body: Column) -> Column:
    return F.from_json(body, ENVELOPE)


def _result_array(body: Column) -> Column:
    return F.from_json(body, TYPED_RESULT).getField("result")


def with_envelope(responses: DataFrame) -> DataFrame:
    """Adds ``_env`` (the body as a text map, NULL unless a JSON object) and
    ``_result`` (the result as an array of element texts, NULL unless an array)."""
    return (responses
            .withColumn("_env", _envelope(F.col("body")))
            .withColumn("_result", F.when(F.col("_env").isNotNull(), _result_array(F.col("body")))))


def _is_success() -> Column:
    return (F.col("_env").isNotNull() & (F.col("_env").getItem("status") == "1")
            & F.col("_result").isNotNull())


def elements_of(parsed: DataFrame) -> DataFrame:
    """Element rows of already parsed replies (see ``with_envelope``)."""
    exploded = (parsed.filter(_is_success())
                .select("seq", "wallet_address", "action", "landed_at",
                        F.posexplode("_result").alias("position", "_text"))
                .withColumn("_el", F.from_json("_text", ENVELOPE)))
    return exploded.select(
        "seq", "wallet_address", "action", F.col("position").cast("int").alias("position"),
        *[F.col("_el").getItem(src).alias(dst) for src, dst in ELEMENT_FIELDS],
        "landed_at",
    )


def read_explorer_responses(responses: DataFrame) -> DataFrame:
    """One row per element of every successful reply, all fields as text.

    Columns: seq, wallet_address, action, position and the element fields.
    Repeated elements across replies are all kept.
    """
    return elements_of(with_envelope(responses.select("seq", "wallet_address", "action", "landed_at", "body")))


def explorer_elements(responses: DataFrame) -> DataFrame:
    """``read_explorer_responses`` without the landing time column."""
    return read_explorer_responses(responses).drop("landed_at")


def outcomes_of(parsed: DataFrame, keep_landed_at: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Outcome rows of already parsed replies (see ``fetch_outcomes``), with ``extra`` columns of theirs."""
    env = F.col("_env")
    status_ok = env.getItem("status") == "1"
    result_text = F.lower(env.getItem("result"))
    outcome = (F.when(env.isNull(), F.lit(MALFORMED))
               .when(F.coalesce(status_ok, F.lit(False)),
                     F.when(F.col("_result").isNotNull(), F.lit(OK)).otherwise(F.lit(MALFORMED)))
               .when(F.coalesce(result_text.contains("rate limit"), F.lit(False)), F.lit(RATE_LIMITED))
               .otherwise(F.lit(API_ERROR)))
    parsed = parsed.withColumn("outcome", outcome)
    row_count = F.when(F.col("outcome") == OK, F.size("_result")).cast("int")
    message = F.when(F.col("outcome").isin(RATE_LIMITED, API_ERROR),
                     F.coalesce(env.getItem("message"), F.lit("Unknown error")))
    out = ["seq", "wallet_address", "action", "outcome", row_count.alias("row_count"), message.alias("message")]
    if keep_landed_at:
        out.append("landed_at")
    return parsed.select(*out, *(extra or []))


def fetch_outcomes(responses: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Classify each reply as ok, rate_limited, api_error or malformed.

    ok carries the element count, rate_limited and api_error the message
    ("Unknown error" when absent); malformed covers bodies that are not a
    JSON object and successes whose result is not an array.
    """
    cols = ["seq", "wallet_address", "action", "body"] + (["landed_at"] if keep_landed_at else [])
    return outcomes_of(with_envelope(responses.select(*cols)), keep_landed_at)
