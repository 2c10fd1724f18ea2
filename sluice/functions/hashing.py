"""Java ``String.hashCode`` and the key-hash partitioner as Column expressions.

Spark's own ``hash`` is Murmur3, so routing must rebuild Java's hash:
``h = 31 * h + u`` over the UTF-16 code units ``u`` of the key, wrapping to a
signed 32-bit integer.  ANSI arithmetic would throw on overflow, so the fold
keeps ``h`` in ``[0, 2^32)`` with ``pmod`` and converts to signed at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_units(key) -> Column:
    """Array of 4-hex-digit UTF-16 code units of ``key`` (surrogates stay split)."""
    return F.regexp_extract_all(
        F.hex(F.encode(_col(key), "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0
    )


def java_string_hash(key) -> Column:
    """32-bit signed Java string hash of ``key``; null for a null key."""
    unsigned = F.aggregate(
        utf16_units(key),
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def route_partition(key, partitions) -> Column:
    """Partition ``hash(key) mod partitions`` taken non-negative; null for a null key.

    ``partitions`` may be an int or a Column (for example a catalog lookup).
    A non-negative modulus agrees with the Java partitioner everywhere it
    returns, and also covers the keys it would spin on.
    """
    p = F.lit(partitions) if isinstance(partitions, int) else _col(partitions)
    return F.pmod(java_string_hash(key), p).cast("int")
