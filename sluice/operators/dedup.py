"""Removing redelivered copies.

Copies share their id and are equal in every column, so keeping any one row
per id is exact.  ``dropDuplicates`` on the id shuffles by the id alone,
which spreads evenly however skewed the other columns are; callers select
only the columns they need first, so the shuffle carries nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LINE_KEY = ["line_id"]
RECORD_KEY = ["topic", "partition", "offset"]
PUT_KEY = ["put_seq"]


def distinct_rows(df: DataFrame, key=LINE_KEY) -> DataFrame:
    """One row per distinct ``key``."""
    return df.dropDuplicates(list(key))


def distinct_lines(log: DataFrame, *columns) -> DataFrame:
    """Deduplicated log rows carrying ``line_id`` and ``columns``.

    ``columns`` may be names or aliased Column expressions.  Deriving small
    values (a flag, a length, an hour) before the dedup keeps long line texts
    out of the shuffle; copies are equal, so derived values are equal too.
    """
    cols = ["line_id"] + [c for c in columns if not (isinstance(c, str) and c == "line_id")]
    return log.select(*cols).dropDuplicates(LINE_KEY)


def distinct_records(records: DataFrame, *columns) -> DataFrame:
    """Deduplicated topic records carrying the record key and ``columns`` (names or aliased Columns).

    As with lines, deriving small values first keeps payloads out of the shuffle.
    """
    cols = RECORD_KEY + [c for c in columns if not (isinstance(c, str) and c in RECORD_KEY)]
    return records.select(*cols).dropDuplicates(RECORD_KEY)


def distinct_puts(puts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicated cache writes carrying ``put_seq`` and ``columns``."""
    cols = PUT_KEY + [c for c in columns if c not in PUT_KEY]
    return puts.select(*cols).dropDuplicates(PUT_KEY)
