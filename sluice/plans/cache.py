"""Ready-made cache jobs over ``kv_puts`` (the write log) and ``lookup_requests``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import cache as ops
from sluice.session import use_utc
from sluice.sources.tables import read_table

# Default moment of the snapshot report.
SNAPSHOT_AT = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def _puts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "kv_puts", list(columns) or None)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")


def cache_table(spark: SparkSession, folder: str) -> DataFrame:
    """The caches after all writes: one row per cache and key."""
    return ops.latest_writes(_puts(spark, folder, "put_seq", "cache_name", "key", "value"))


def cache_get(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered from the final caches, decoded.

    Columns: ``request_id, cache_name, key, found, value, bad``.
    """
    return ops.get(_requests(spark, folder), cache_table(spark, folder))


def cache_snapshot_as_of(spark: SparkSession, folder: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """The caches as of a moment: ``cache_name, key, value, put_seq``."""
    return ops.snapshot_as_of(_puts(spark, folder), at)


def cache_ttl_expiry(spark: SparkSession, folder: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """The caches as of a moment, without expired entries.

    Columns: ``cache_name, key, value, put_seq, expires_at``.
    """
    return ops.unexpired_as_of(_puts(spark, folder), read_table(spark, folder, "cache_catalog"), at)


def cache_point_in_time_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered with the write current at request time.

    Columns: ``request_id, found, put_seq, value``.
    """
    found = ops.point_in_time_lookup(_requests(spark, folder), _puts(spark, folder))
    return found.select("request_id", "found", "put_seq", "value")


def cache_hit_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, hits and hit rate per cache and hour.

    Columns: ``cache_name, hour_start, requests, hits, hit_rate``.
    """
    return ops.hit_rate_by_hour(ops.point_in_time_lookup(_requests(spark, folder), _puts(spark, folder)))


def cache_key_write_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes, distinct values, null writes and time range per key.

    Columns: ``cache_name, key, writes, distinct_values, null_writes, first_written_at,
    last_written_at, last_put_seq``.
    """
    return ops.key_write_history(_puts(spark, folder))


def cache_value_typed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """JSON type and two typed members of every current value.

    Columns: ``cache_name, key, json_type, plan, visits``.
    """
    return ops.value_typed_decode(cache_table(spark, folder))


def cache_key_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Misses whose key differs from a written one by case or spaces.

    Columns: ``request_id, cache_name, key, written_key``.
    """
    return ops.key_near_misses(_requests(spark, folder), _puts(spark, folder, "cache_name", "key"))


# The same results stated in DuckDB SQL over views named kv_puts and lookup_requests.

_CURRENT = """cur AS (
  SELECT cache_name, key, value, put_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY cache_name, key ORDER BY put_seq DESC) AS rn
    FROM kv_puts WHERE key IS NOT NULL) WHERE rn = 1)"""

CACHE_TABLE_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

CACHE_SNAPSHOT_AS_OF_SQL = """
SELECT cache_name, key, value, put_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY cache_name, key ORDER BY put_seq DESC) AS rn
  FROM kv_puts WHERE key IS NOT NULL AND written_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00') WHERE rn = 1
"""

CACHE_GET_SQL = f"""
WITH {_CURRENT},
j AS (SELECT r.request_id, r.cache_name, r.key, c.put_seq IS NOT NULL AS found, c.value,
             CASE WHEN json_valid(c.value) THEN CAST(c.value AS JSON) END AS js
      FROM lookup_requests r LEFT JOIN cur c ON r.cache_name = c.cache_name AND r.key = c.key)
SELECT request_id, cache_name, key, found,
       CASE WHEN NOT found OR js IS NULL OR json_type(js) = 'NULL' THEN NULL
            WHEN json_type(js) = 'VARCHAR' THEN js->>'$'
            ELSE regexp_replace(value, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g') END AS value,
       found AND value IS NOT NULL AND js IS NULL AS bad
FROM j
"""

_AS_OF = """
w AS (SELECT DISTINCT put_seq, cache_name, key, value, written_at FROM kv_puts WHERE key IS NOT NULL),
m AS (SELECT r.request_id, r.cache_name, r.requested_at, w.put_seq, w.value,
             row_number() OVER (PARTITION BY r.request_id ORDER BY w.put_seq DESC NULLS LAST) AS rn
      FROM lookup_requests r LEFT JOIN w
        ON r.cache_name = w.cache_name AND r.key = w.key AND w.written_at <= r.requested_at),
a AS (SELECT request_id, cache_name, requested_at, put_seq IS NOT NULL AS found, put_seq, value FROM m WHERE rn = 1)"""

CACHE_POINT_IN_TIME_LOOKUP_SQL = f"WITH {_AS_OF} SELECT request_id, found, put_seq, value FROM a"

CACHE_HIT_RATE_BY_HOUR_SQL = f"""
WITH {_AS_OF}
SELECT cache_name, requested_at - to_microseconds(epoch_us(requested_at) % 3600000000) AS hour_start,
       count(*) AS requests, count(*) FILTER (WHERE found) AS hits,
       CAST(count(*) FILTER (WHERE found) AS DOUBLE) / count(*) AS hit_rate
FROM a GROUP BY ALL
"""

CACHE_KEY_WRITE_HISTORY_SQL = """
WITH w AS (SELECT DISTINCT put_seq, cache_name, key, value, written_at FROM kv_puts WHERE key IS NOT NULL)
SELECT cache_name, key, count(*) AS writes, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE value IS NULL OR value = 'null') AS null_writes,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at, max(put_seq) AS last_put_seq
FROM w GROUP BY cache_name, key
"""

CACHE_VALUE_TYPED_DECODE_SQL = f"""
WITH {_CURRENT},
j AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS js FROM cur),
t AS (SELECT cache_name, key, js,
             CASE WHEN value IS NULL THEN 'null' WHEN js IS NULL THEN 'invalid'
                  ELSE CASE json_type(js) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                       WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                       ELSE 'number' END END AS json_type
      FROM j)
SELECT cache_name, key, json_type,
       CASE WHEN json_type = 'object' AND json_type(js, '$.plan') = 'VARCHAR' THEN js->>'$.plan' END AS plan,
       CASE WHEN json_type = 'object' AND json_type(js, '$.visits') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(js->>'$.visits' AS BIGINT) END AS visits
FROM t
"""

CACHE_KEY_NEAR_MISSES_SQL = """
WITH w AS (SELECT DISTINCT cache_name, key FROM kv_puts WHERE key IS NOT NULL),
r AS (SELECT * FROM lookup_requests q WHERE key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM w WHERE w.cache_name = q.cache_name AND w.key = q.key))
SELECT r.request_id, r.cache_name, r.key, min(w.key) AS written_key
FROM r JOIN w ON r.cache_name = w.cache_name AND lower(trim(r.key)) = lower(trim(w.key))
GROUP BY r.request_id, r.cache_name, r.key
"""

CACHE_TTL_EXPIRY_SQL = """
WITH w AS (SELECT *, row_number() OVER (PARTITION BY cache_name, key ORDER BY put_seq DESC) AS rn
           FROM kv_puts WHERE key IS NOT NULL AND written_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00'),
e AS (SELECT w.cache_name, key, value, put_seq,
             CASE WHEN ttl_ms >= 0 THEN written_at + to_milliseconds(ttl_ms) END AS expires_at
      FROM w LEFT JOIN cache_catalog c ON c.cache_name = w.cache_name WHERE rn = 1)
SELECT * FROM e WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""
