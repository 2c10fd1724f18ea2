"""JSON encoding and type-aware decoding on top of Spark's VARIANT type.

``try_parse_json`` tells malformed text (null result) from JSON ``null`` (a
variant null), and ``schema_of_variant`` gives each value's exact JSON type,
so a number is never mistaken for a string the way a schema-driven
``from_json`` would.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# ISO-8601 with microseconds and offset, so an encoded instant round-trips.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_WRITE_OPTIONS = {"timestampFormat": ISO_INSTANT, "ignoreNullFields": "true"}

# Session setting: inside one JSON object a repeated member name keeps its last value.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_record(record) -> Column:
    """JSON object text of a struct column; null members are omitted, a null record gives ``""``."""
    return F.coalesce(F.to_json(_col(record), JSON_WRITE_OPTIONS), F.lit(""))


def parse(text) -> Column:
    """VARIANT of ``text``: null when the text is null, empty or malformed.

    The parser stops after the first value, so text behind it would go
    unnoticed.  It doesn't as an array element and as a member's value: only
    one complete value gives an array of one element and an object.  Of a
    repeated member the last one counts, in every session and query order.
    """
    SparkSession.active().conf.set(DUPLICATE_KEYS_CONF, "true")
    c = _col(text)
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))), "$", "array<variant>")
    complete = (F.size(listed) == 1) & F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()
    return F.when(complete, F.try_parse_json(c))


def is_absent(text) -> Column:
    """Null, empty, or the literal text ``null``: no payload at all."""
    c = _col(text)
    return c.isNull() | (c == "") | (c == "null")


def json_type(variant) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(_col(variant))
    return (
        F.when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.isNotNull(), "number")
    )


def member(variant, name: str) -> Column:
    """Top-level member ``name`` of a JSON object as VARIANT (null when absent)."""
    return F.try_variant_get(_col(variant), _path(name), "variant")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def string_member(variant, name: str) -> Column:
    """Member ``name`` when it is a JSON string, escapes decoded; otherwise null."""
    m = member(variant, name)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def integer_member(variant, name: str, digit_strings: bool = False) -> Column:
    """Member ``name`` when it is a JSON integer within 64 bits; otherwise null.

    With ``digit_strings`` a JSON string of decimal digits also counts.
    """
    m = member(variant, name)
    s = F.schema_of_variant(m)
    as_int = F.when(s.isin(*_INTEGER_TYPES), F.try_variant_get(m, "$", "bigint"))
    if not digit_strings:
        return as_int
    text = F.try_variant_get(m, "$", "string")
    as_digits = F.when((s == "STRING") & text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))
    return F.coalesce(as_int, as_digits)


def object_members(variant) -> Column:
    """MAP<STRING, VARIANT> of a JSON object's members; null unless the value is an object."""
    return F.try_variant_get(_col(variant), "$", "map<string,variant>")


def decoded_text(variant) -> Column:
    """Text of a decoded JSON value: a string without quotes, anything else as JSON; JSON null gives null."""
    v = _col(variant)
    s = F.schema_of_variant(v)
    return (
        F.when(s == "VOID", F.lit(None).cast("string"))
        .when(s == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def decode_with_schema(text, schema: str, mode: str = "FAILFAST") -> Column:
    """Parse JSON text into a typed struct; null, empty and the text ``null`` give null.

    ``mode`` is ``FAILFAST`` (malformed text fails the job) or ``PERMISSIVE``
    (malformed text gives null fields; pair it with :func:`is_malformed` to
    keep the bad rows apart).
    """
    c = _col(text)
    cleaned = F.when(~is_absent(c), c)
    return F.from_json(cleaned, schema, {"mode": mode})


def is_malformed(text) -> Column:
    """Present text that is not valid JSON."""
    c = _col(text)
    return ~is_absent(c) & parse(c).isNull()
