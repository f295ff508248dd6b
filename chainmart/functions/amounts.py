"""Exact amount arithmetic.

Amounts are ``decimal(38,18)``. Base units are scaled by writing the integer
text with a negative exponent and casting, which is exact and rounds half up
beyond 18 places; plain division would keep only six places.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add, sub

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(38,18)"
WEI = "decimal(38,0)"
ETH_DECIMALS = 18
PLAIN_INTEGER = r"\A[0-9]+\z"
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
# Token amounts are accepted below this: fewer than 20 whole digits.
MAX_WHOLE = "10000000000000000000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_integer(c) -> Column:
    return _col(c).rlike(PLAIN_INTEGER)


def scale_base_units(raw, decimals, below: str | None = None) -> Column:
    """``raw / 10^decimals`` rounded half up to 18 places, exactly.

    NULL when ``raw`` or ``decimals`` is not a plain non-negative integer,
    when the result has over 20 whole digits, or from ``below`` on. Any
    number of decimals is allowed: where they leave nothing within 18 places,
    the result is 0 without a cast, which would take long for huge exponents.
    """
    raw = _col(raw)
    decimals = _col(decimals)
    text = F.concat(raw, F.lit("E-"), decimals.cast("string"))
    nothing_left = decimals.cast("bigint") - F.length(raw) > ETH_DECIMALS
    amount = F.when(is_plain_integer(raw) & decimals.isNotNull() & (decimals >= 0),
                    F.when(nothing_left, F.lit(0).cast(AMOUNT)).otherwise(text.try_cast(AMOUNT)))
    return amount if below is None else F.when(amount < F.lit(below).cast("decimal(38,0)"), amount)


def eth_to_wei(c) -> Column:
    """Whole units to base units, exact for every ``decimal(38,18)``.

    The whole part and the fraction are scaled apart: the product of the full
    amount would keep too few whole digits.
    """
    v = _col(c).cast(AMOUNT)
    base = F.lit(10 ** ETH_DECIMALS).cast("decimal(19,0)")
    whole = F.when(v < 0, F.ceil(v)).otherwise(F.floor(v)).cast("decimal(20,0)")
    return ((whole * base).cast(WEI) + ((v % F.lit(1)) * base).cast(WEI)).cast(WEI)


def wei_to_eth(c) -> Column:
    """Base units (``decimal(38,0)``) back to whole units, exactly, sign kept."""
    return F.concat(_col(c).cast("string"), F.lit(f"E-{ETH_DECIMALS}")).try_cast(AMOUNT)


def _exactly(operation: Callable[[Column, Column], Column], a: Column, b: Column) -> Column:
    """Two ``decimal(37,18)`` give an exact result; larger amounts go through
    base units. Negation and ``abs`` are avoided: they round beyond 34 digits."""
    a37, b37 = a.try_cast("decimal(37,18)"), b.try_cast("decimal(37,18)")
    large = (a37.isNull() & a.isNotNull()) | (b37.isNull() & b.isNotNull())
    return (F.when(large, wei_to_eth(operation(eth_to_wei(a), eth_to_wei(b)).cast(WEI)))
            .otherwise(operation(a37, b37).cast(AMOUNT)))


def exact_add(a: Column, b: Column) -> Column:
    """Sum of two amounts with all 18 places, over the whole range of the type."""
    return _exactly(add, a, b)


def exact_sub(a: Column, b: Column) -> Column:
    """Difference of two amounts, as exact as ``exact_add``."""
    return _exactly(sub, a, b)


def plain_decimal_text(c) -> Column:
    """An amount as plain text with exactly 18 fractional digits.

    Built from the unscaled integer so that the output never switches to
    scientific notation, whatever the session's ANSI setting.
    """
    v = _col(c)
    scale = ETH_DECIMALS
    unscaled = eth_to_wei(v)
    digits = F.regexp_replace(unscaled.cast("string"), "^-", "")
    padded = F.when(F.length(digits) <= scale, F.lpad(digits, scale + 1, "0")).otherwise(digits)
    n = F.length(padded)
    whole = padded.substr(F.lit(1), n - scale)
    frac = padded.substr(n - scale + 1, F.lit(scale))
    sign = F.when(unscaled < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNotNull(), F.concat(sign, whole, F.lit("."), frac))
