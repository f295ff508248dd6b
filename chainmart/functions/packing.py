"""Hexadecimal text as bytes, for rows that are shuffled.

Hashes and addresses are ``0x`` plus random hex digits, which compression
hardly shortens. As bytes they take half the room, and are equal exactly
where the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEX, _PLAIN = bytearray([0]), bytearray([1])
_REST = 2 ** 31 - 1


def packed(c: Column | str) -> Column:
    """Text as bytes that ``unpacked`` turns back: hex digits in pairs, any other text as it is, NULL as NULL."""
    v = F.col(c) if isinstance(c, str) else c
    digits = v.rlike(r"^0x[0-9a-f]+\z") & (F.length(v) % 2 == 0)
    return (F.when(digits, F.concat(F.lit(_HEX), F.unhex(F.substring(v, 3, _REST))))
            .otherwise(F.concat(F.lit(_PLAIN), v.cast("binary"))))


def unpacked(c: Column | str) -> Column:
    """The text that ``packed`` was given."""
    v = F.col(c) if isinstance(c, str) else c
    kind, rest = F.substring(v, 1, 1), F.substring(v, 2, _REST)
    return (F.when(kind == F.lit(_HEX), F.concat(F.lit("0x"), F.lower(F.hex(rest))))
            .when(kind == F.lit(_PLAIN), rest.cast("string")))


def with_packed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: packed(c) for c in columns})


def with_unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: unpacked(c) for c in columns})
