"""Extended-JSON field readers for raw document exports.

A document is parsed once into ``map<string,string>``: every top-level key
with its value as text (objects and arrays as their JSON text, JSON null as
NULL). Presence of a key is ``map_contains_key``. Wrapped values such as
``{"$date": ...}`` and ``{"$numberDecimal": ...}`` are unwrapped from that
text. A bare JSON number is read from the document's own literal text so that
no digit passes through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOC_MAP = "map<string,string>"


def parse_doc(doc) -> Column:
    return F.from_json(doc if isinstance(doc, Column) else F.col(doc), DOC_MAP)


def has_key(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, key), F.lit(False))


def text_field(m: Column, key: str) -> Column:
    return m.getItem(key)


def date_field(m: Column, key: str) -> Column:
    """``{"$date": "...Z"}`` (or a bare ISO text) as UTC ``timestamp_ntz``."""
    v = m.getItem(key)
    inner = F.when(v.startswith("{"), F.get_json_object(v, "$.$date")).otherwise(v)
    return inner.try_cast("timestamp_ntz")


def number_text(doc: Column, m: Column, key: str) -> Column:
    """The decimal text of a number field: wrapped, bare literal or quoted."""
    v = m.getItem(key)
    literal = F.regexp_extract(doc, '"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
    return (F.when(v.startswith("{"), F.get_json_object(v, "$.$numberDecimal"))
            .when(v.rlike("^-?[0-9]"), literal)
            .otherwise(v))


def decimal_field(doc: Column, m: Column, key: str, dtype: str = "decimal(38,18)") -> Column:
    """A number field as a decimal, rounded half up to the type's scale."""
    return number_text(doc, m, key).try_cast(dtype)


def long_field(doc: Column, m: Column, key: str) -> Column:
    """A whole-number field (plain or wrapped) as bigint."""
    return decimal_field(doc, m, key, "decimal(38,0)").try_cast("bigint")


def bool_field(m: Column, key: str) -> Column:
    return m.getItem(key).try_cast("boolean")


def int_field(doc: Column, m: Column, key: str) -> Column:
    return decimal_field(doc, m, key, "decimal(38,0)").try_cast("int")
