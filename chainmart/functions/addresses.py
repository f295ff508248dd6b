"""Address rules.

Three rules coexist and disagree on purpose:

* normalisation (wallet lists): strip white space, lower-case, keep only
  ``0x`` plus length 42, no hex check;
* validation (operational models): ``0x`` plus exactly 40 hex digits, case kept;
* registration (requests): lower-case without trimming, ``0x`` plus length 42.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Validation rule: 0x followed by exactly 40 hexadecimal digits.
HEX_ADDRESS_PATTERN = "^0x[a-fA-F0-9]{40}$"
ADDRESS_LENGTH = 42
HASH_LENGTH = 66

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Leading or trailing Unicode white space (Java's Unicode-aware \s).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only, leaving every other character as is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def normalized_address(c) -> Column:
    """Strip white space and lower-case; NULL unless ``0x`` prefix and length 42."""
    v = F.lower(F.regexp_replace(_col(c), _EDGE_SPACE, ""))
    return F.when(v.startswith("0x") & (F.length(v) == ADDRESS_LENGTH), v)


def validated_address(c) -> Column:
    """The address itself when it is 0x plus 40 hex digits, else NULL."""
    v = _col(c)
    return F.when((F.length(v) == ADDRESS_LENGTH) & v.rlike(HEX_ADDRESS_PATTERN), v)


def request_valid(c) -> Column:
    """Registration rule on an already lower-cased address; NULL counts as invalid."""
    v = _col(c)
    return F.coalesce(v.startswith("0x") & (F.length(v) == ADDRESS_LENGTH), F.lit(False))


def normalize_addresses(df: DataFrame, column: str = "address", out: str = "normalized") -> DataFrame:
    return df.withColumn(out, normalized_address(column))


def validate_addresses(df: DataFrame, column: str = "address", out: str = "validated") -> DataFrame:
    return df.withColumn(out, validated_address(column))


def validate_wallet_requests(requests: DataFrame) -> DataFrame:
    """Mark requests valid by the registration rule (lower-case, no trim, 0x, 42)."""
    normalized = F.lower("address")
    return requests.select("request_id", "address", normalized.alias("normalized"),
                           request_valid(normalized).alias("is_valid"))
