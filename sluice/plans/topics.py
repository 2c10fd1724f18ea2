"""Ready-made jobs over ``topic_archive``, ``topic_catalog`` and ``payload_rows``.

Jobs that publish or archive write parquet partitioned by ``topic`` and
``partition`` (the layout a topic archive uses; a Kafka sink takes the same
columns) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import sketches
from sluice.operators import topics as ops
from sluice.session import path_exists, scratch_dir, use_utc
from sluice.sources.tables import read_table
from sluice.sources.topics import publish_archive

RECORD_COLUMNS = ["topic", "partition", "timestamp", "key", "value"]

# Fixed producer time of generated records, so reruns give identical rows.
GENERATED_AT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "topic_archive", list(columns) or None)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_catalog")


def write_archive(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Archive topic records as parquet partitioned by topic and partition."""
    publish_archive(records, path, mode)


def read_archive(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def route_by_key_hash(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    """Partition of every distinct key by Java string hash: ``key, partition``."""
    return ops.route_by_key_hash(_records(spark, folder, "key"), partitions)


def json_encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload row as a JSON object: ``global_id, json``."""
    use_utc(spark)
    return ops.json_encode_records(read_table(spark, folder, "payload_rows"))


def build_topic_envelope(spark: SparkSession, folder: str, topic: str = "user.profile", out: str | None = None) -> DataFrame:
    """Publish every payload row to ``topic`` (archive layout) and return the records written."""
    use_utc(spark)
    payload = read_table(spark, folder, "payload_rows")
    p = ops.partitions_of(_catalog(spark, folder), topic)
    out = out or scratch_dir(spark, "envelope-archive")
    write_archive(ops.build_topic_envelope(payload, topic, p), out)
    return read_archive(spark, out, RECORD_COLUMNS)


def generate_route_publish(
    spark: SparkSession, folder: str, n: int = 10_000, seed: int = 7, topic: str = "app.records",
    out: str | None = None,
) -> DataFrame:
    """Generate ``n`` records for ``topic`` (partition count from the catalog), publish and return them."""
    use_utc(spark)
    p = ops.partitions_of(_catalog(spark, folder), topic)
    recs = ops.generate_records(spark, n, seed, topic, p, F.lit(GENERATED_AT).cast("timestamp"))
    out = out or scratch_dir(spark, "generated-archive")
    write_archive(recs, out)
    return read_archive(spark, out, RECORD_COLUMNS + ["global_id"])


def topic_consume_decode(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Decode every distinct record; corrupt ones are also written to a quarantine folder."""
    decoded = ops.consume_decode(_records(spark, folder))
    quarantine = quarantine or scratch_dir(spark, "decode-quarantine")
    raw = ops.distinct_records(_records(spark, folder), "timestamp", "key", "value")
    corrupt_keys = decoded.where("corrupt").select("topic", "partition", "offset")
    raw.join(corrupt_keys, ["topic", "partition", "offset"], "left_semi").write.mode("errorifexists").parquet(quarantine)
    return decoded


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, offset range and key/value bytes per topic partition.

    Columns: ``topic, partition, records, min_offset, max_offset, key_bytes, value_bytes``.
    """
    return ops.partition_summary(_records(spark, folder))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each partition.

    Columns: ``topic, partition, first_missing, last_missing, missing``.
    """
    return ops.offset_gaps(_records(spark, folder, "topic", "partition", "offset"))


def topic_log_compaction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compact the ``compact`` topics into a table partitioned by topic and partition."""
    compacted = ops.log_compaction(_records(spark, folder), _catalog(spark, folder))
    out = out or scratch_dir(spark, "compacted")
    write_archive(compacted, out)
    return read_archive(spark, out, ["topic", "partition", "key", "offset", "timestamp", "value"])


def topic_records_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct keys and tombstones per topic minute.

    Columns: ``topic, minute_start, records, keys, tombstones``.
    """
    return ops.records_per_minute(_records(spark, folder))


def topic_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest key and its share per topic.

    Columns: ``topic, records, null_keys, keys, top_key, top_key_records, top_key_share``.
    """
    return ops.key_skew(_records(spark, folder, "topic", "partition", "offset", "key"))


def topic_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records more than a minute older than an earlier offset.

    Columns: ``topic, partition, offset, timestamp, lateness_ms``.
    """
    return ops.late_records(_records(spark, folder, "topic", "partition", "offset", "timestamp"))


def topic_value_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and JSON types of top-level payload members per topic.

    Columns: ``topic, field, present, strings, numbers, booleans, nulls, objects, arrays,
    objects_total``.
    """
    return ops.value_field_profile(_records(spark, folder, "topic", "partition", "offset", "value"))


def topic_quarantine_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write usable records to ``out/usable`` and the rest, with a reason, to ``out/quarantine``."""
    usable, bad = ops.split_quarantine(_records(spark, folder))
    out = out or scratch_dir(spark, "quarantine-split")
    write_archive(usable, f"{out}/usable")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def topic_catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records on unknown topics or out-of-range partitions: ``topic, partition, problem, records``."""
    return ops.catalog_check(_records(spark, folder, "topic", "partition", "offset"), _catalog(spark, folder))


def payload_upsert_from_topic(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge app.records versions into the payload table at ``table``, in place, and return its current rows.

    The table is a folder of entity versions, of which the newest counts; it
    starts with the payload rows.  A merge adds the versions that win, so
    readers never see half a merge and a second one adds nothing.
    """
    use_utc(spark)
    table = table or scratch_dir(spark, "payload-table")
    if not path_exists(f"{table}/_SUCCESS"):
        payload = read_table(spark, folder, "payload_rows", ["global_id", "name", "address", "content", "updated_at"])
        ops.table_versions(payload).write.mode("append").parquet(table)
    current = ops.newest_versions(spark.read.parquet(table))
    ops.versions_to_merge(current, ops.topic_versions(_records(spark, folder))).write.mode("append").parquet(table)
    return ops.newest_versions(spark.read.parquet(table)).drop("partition", "offset")


def payload_topic_resync(spark: SparkSession, folder: str, topic: str = "app.records", out: str | None = None) -> DataFrame:
    """Publish again the payload rows that ``topic`` lacks or holds in an outdated version.

    Columns: ``global_id, reason, partition, timestamp, key, value``.
    """
    use_utc(spark)
    rows = ops.payload_to_publish(read_table(spark, folder, "payload_rows"), _records(spark, folder), ops.partitions_of(_catalog(spark, folder), topic), topic)
    out = out or scratch_dir(spark, "resync-archive")
    write_archive(rows.withColumn("topic", F.lit(topic)), out)
    return read_archive(spark, out, ["global_id", "reason", "partition", "timestamp", "key", "value"])


def topic_repartition(spark: SparkSession, folder: str, factor: int = 2, out: str | None = None) -> DataFrame:
    """Deal the records of every catalogued topic over ``factor`` times as many partitions and archive them.

    Columns: ``topic, old_partition, old_offset, partition, offset, timestamp, key, value``.
    """
    out = out or scratch_dir(spark, "repartitioned")
    write_archive(ops.repartitioned(_records(spark, folder), _catalog(spark, folder), factor), out)
    return read_archive(spark, out, ["topic", "old_partition", "old_offset", "partition", "offset", "timestamp", "key", "value"])


def topic_retention_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Records past their topic's retention, per topic partition: ``topic, partition, expired, oldest, horizon``."""
    return ops.retention_violations(
        _records(spark, folder, "topic", "partition", "offset", "timestamp"), _catalog(spark, folder)
    )


def approx_distinct_keys_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Exact keyed records and estimated distinct keys per topic and day.

    Columns: ``topic, day, records, approx_keys``.
    """
    return sketches.approx_distinct_keys_per_topic(_records(spark, folder, "topic", "partition", "offset", "timestamp", "key"))


def topic_storage_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """What each topic stores at every full hour, under its retention, compaction and replication.

    Columns: ``topic, hour_start, records, bytes``.
    """
    return ops.storage_by_hour(_records(spark, folder), _catalog(spark, folder))


# The same results stated in DuckDB SQL over views named topic_archive, topic_catalog, payload_rows.

_D = "d AS (SELECT DISTINCT * FROM topic_archive)"

# Java string hash over UTF-16 code units: characters outside the BMP become two surrogates.
_JAVA_HASH = """
list_reduce(list_prepend(CAST(0 AS BIGINT), flatten(list_transform(string_split(key, ''), lambda c:
    CASE WHEN unicode(c) < 65536 THEN [CAST(unicode(c) AS BIGINT)]
         ELSE [CAST(55296 + ((unicode(c) - 65536) >> 10) AS BIGINT),
               CAST(56320 + ((unicode(c) - 65536) & 1023) AS BIGINT)] END))),
    lambda h, u: (h * 31 + u) % 4294967296)
"""

ROUTE_BY_KEY_HASH_SQL = f"""
WITH k AS (SELECT DISTINCT key FROM topic_archive),
h AS (SELECT key, CASE WHEN key = '' THEN 0 ELSE {_JAVA_HASH} END AS h FROM k)
SELECT key, CAST(CASE WHEN key IS NOT NULL THEN ((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 3 + 3) % 3 END
                  AS INTEGER) AS partition
FROM h
"""

TOPIC_CONSUME_DECODE_SQL = f"""
WITH {_D},
v AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM d),
c AS (SELECT *, value IS NULL OR value = '' OR value = 'null' AS absent, json_type(j) = 'OBJECT' AS is_obj FROM v)
SELECT topic, partition, "offset", timestamp, key,
       CASE WHEN NOT absent AND is_obj AND json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
       CASE WHEN NOT absent AND is_obj AND json_type(j, '$.address') = 'VARCHAR' THEN j->>'$.address' END AS address,
       CASE WHEN NOT absent AND is_obj AND json_type(j, '$.content') = 'VARCHAR' THEN j->>'$.content' END AS content,
       CASE WHEN NOT absent AND is_obj AND json_type(j, '$.globalId') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(j->>'$.globalId' AS BIGINT)
            WHEN NOT absent AND is_obj AND json_type(j, '$.globalId') = 'VARCHAR'
                 AND regexp_full_match(j->>'$.globalId', '[0-9]+') THEN TRY_CAST(j->>'$.globalId' AS BIGINT) END AS global_id,
       CASE WHEN absent THEN false ELSE NOT coalesce(is_obj, false) END AS corrupt
FROM c
"""

TOPIC_PARTITION_SUMMARY_SQL = f"""
WITH {_D}
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(coalesce(sum(octet_length(encode(key))), 0) AS BIGINT) AS key_bytes,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS value_bytes
FROM d GROUP BY topic, partition
"""

TOPIC_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_archive),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

TOPIC_LOG_COMPACTION_SQL = f"""
WITH {_D},
c AS (SELECT d.* FROM d JOIN topic_catalog t USING (topic) WHERE t.cleanup_policy = 'compact' AND d.key IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn FROM c)
SELECT topic, partition, key, "offset", timestamp, value FROM w WHERE rn = 1 AND value IS NOT NULL
"""

TOPIC_RECORDS_PER_MINUTE_SQL = f"""
WITH {_D}
SELECT topic, timestamp - to_microseconds(epoch_us(timestamp) % 60000000) AS minute_start,
       count(*) AS records, count(DISTINCT key) AS keys, count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM d GROUP BY ALL
"""

TOPIC_KEY_SKEW_SQL = f"""
WITH {_D},
k AS (SELECT topic, key, count(*) AS c FROM d GROUP BY ALL),
t AS (SELECT topic, CAST(sum(c) AS BIGINT) AS records,
             CAST(coalesce(sum(c) FILTER (WHERE key IS NULL), 0) AS BIGINT) AS null_keys,
             count(key) AS keys FROM k GROUP BY topic),
top AS (SELECT topic, key AS top_key, c AS top_key_records,
               row_number() OVER (PARTITION BY topic ORDER BY c DESC, key) AS rn
        FROM k WHERE key IS NOT NULL)
SELECT t.topic, records, null_keys, keys, top_key, top_key_records,
       CAST(top_key_records AS DOUBLE) / records AS top_key_share
FROM t LEFT JOIN top ON t.topic = top.topic AND top.rn = 1
"""

TOPIC_LATE_RECORDS_SQL = f"""
WITH {_D},
m AS (SELECT *, max(epoch_ms(timestamp)) OVER (PARTITION BY topic, partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d)
SELECT topic, partition, "offset", timestamp, CAST(m - epoch_ms(timestamp) AS BIGINT) AS lateness_ms
FROM m WHERE m - epoch_ms(timestamp) > 60000
"""

TOPIC_QUARANTINE_SPLIT_SQL = f"""
WITH {_D},
v AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM d),
c AS (SELECT *, j IS NOT NULL AS ok, json_type(j) = 'OBJECT' AS is_obj FROM v),
r AS (SELECT topic, partition, "offset", value,
             CASE WHEN value IS NULL OR value = '' OR value = 'null' THEN 'absent'
                  WHEN NOT ok THEN 'malformed'
                  WHEN NOT is_obj THEN 'not_object'
                  WHEN NOT (json_type(j, '$.globalId') IN ('BIGINT', 'UBIGINT')
                            AND TRY_CAST(j->>'$.globalId' AS BIGINT) IS NOT NULL)
                   AND NOT (json_type(j, '$.globalId') = 'VARCHAR'
                            AND regexp_full_match(j->>'$.globalId', '[0-9]+')
                            AND TRY_CAST(j->>'$.globalId' AS BIGINT) IS NOT NULL)
                       THEN 'no_global_id' END AS reason
      FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""

TOPIC_CATALOG_CHECK_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM topic_archive),
c AS (SELECT d.topic, d.partition,
             CASE WHEN t.topic IS NULL THEN 'unknown_topic'
                  WHEN d.partition < 0 OR d.partition >= t.partitions THEN 'bad_partition' END AS problem
      FROM d LEFT JOIN topic_catalog t ON d.topic = t.topic)
SELECT topic, partition, problem, count(*) AS records FROM c WHERE problem IS NOT NULL GROUP BY ALL
"""

TOPIC_VALUE_FIELD_PROFILE_SQL = f"""
WITH {_D},
v AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM d),
o AS (SELECT topic, partition, "offset", j AS value FROM v WHERE json_type(j) = 'OBJECT'),
tot AS (SELECT topic, count(*) AS objects_total FROM o GROUP BY topic),
e AS (SELECT o.topic, o.partition, o."offset", j.key AS field, j.type AS t, j.id AS id FROM o, json_each(o.value) AS j),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset", field ORDER BY id DESC) AS rn FROM e)
SELECT l.topic, field, count(*) AS present,
       count(*) FILTER (WHERE t = 'VARCHAR') AS strings,
       count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (WHERE t = 'BOOLEAN') AS booleans,
       count(*) FILTER (WHERE t = 'NULL') AS nulls,
       count(*) FILTER (WHERE t = 'OBJECT') AS objects,
       count(*) FILTER (WHERE t = 'ARRAY') AS arrays,
       any_value(objects_total) AS objects_total
FROM l JOIN tot USING (topic) WHERE rn = 1 GROUP BY l.topic, field
"""

# Versions of entities in the app.records topic.
_TOPIC_VERSIONS = """
d AS (SELECT DISTINCT * FROM topic_archive WHERE topic = 'app.records'),
v0 AS (SELECT * EXCLUDE (value), CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS value FROM d),
o AS (SELECT * FROM v0 WHERE json_type(value) = 'OBJECT'),
g AS (SELECT *, CASE WHEN json_type(value, '$.globalId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.globalId' AS BIGINT)
                     WHEN json_type(value, '$.globalId') = 'VARCHAR' AND regexp_full_match(value->>'$.globalId', '[0-9]+')
                          THEN TRY_CAST(value->>'$.globalId' AS BIGINT) END AS gid FROM o),
t AS (SELECT gid AS global_id,
             CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN value->>'$.name' END AS name,
             CASE WHEN json_type(value, '$.address') = 'VARCHAR' THEN value->>'$.address' END AS address,
             CASE WHEN json_type(value, '$.content') = 'VARCHAR' THEN value->>'$.content' END AS content,
             timestamp AS updated_at, 'topic' AS source, 1 AS sr, partition, "offset"
      FROM g WHERE gid IS NOT NULL)"""

PAYLOAD_UPSERT_FROM_TOPIC_SQL = f"""
WITH {_TOPIC_VERSIONS},
v AS (SELECT * FROM t UNION ALL
      SELECT global_id, name, address, content, updated_at, 'table', 0, -1, -1 FROM payload_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY global_id ORDER BY updated_at DESC, sr DESC, partition DESC, "offset" DESC) AS rn FROM v)
SELECT global_id, name, address, content, updated_at, source FROM r WHERE rn = 1
"""

# Which payload rows to publish again; the records themselves are checked by another run, which finds none.
PAYLOAD_ROWS_TO_PUBLISH_SQL = f"""
WITH {_TOPIC_VERSIONS},
r AS (SELECT *, row_number() OVER (PARTITION BY global_id ORDER BY updated_at DESC, partition DESC, "offset" DESC) AS rn FROM t),
j AS (SELECT p.global_id, p.updated_at AS timestamp,
             CASE WHEN r.global_id IS NULL THEN 'missing'
                  WHEN r.updated_at < p.updated_at AND (r.name IS DISTINCT FROM p.name OR r.address IS DISTINCT FROM p.address
                       OR r.content IS DISTINCT FROM p.content) THEN 'stale' END AS reason
      FROM payload_rows p LEFT JOIN r ON r.global_id = p.global_id AND r.rn = 1)
SELECT global_id, reason, timestamp FROM j WHERE reason IS NOT NULL
"""

TOPIC_REPARTITION_SQL = f"""
WITH {_D},
h AS (SELECT d.*, c.partitions * 2 AS p, CASE WHEN key = '' THEN 0 ELSE {_JAVA_HASH} END AS h FROM d JOIN topic_catalog c USING (topic)),
n AS (SELECT topic, partition AS old_partition, "offset" AS old_offset, timestamp, key, value,
             CAST(CASE WHEN key IS NULL THEN partition ELSE ((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % p + p) % p END
                  AS INTEGER) AS partition FROM h)
SELECT topic, old_partition, old_offset, partition,
       row_number() OVER (PARTITION BY topic, partition ORDER BY old_offset, old_partition) - 1 AS "offset", timestamp, key, value
FROM n
"""

TOPIC_RETENTION_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_archive),
h AS (SELECT d.topic, max(epoch_us(d.timestamp)) - any_value(c.retention_ms) * 1000 AS horizon_us
      FROM d JOIN topic_catalog c USING (topic) WHERE c.retention_ms >= 0 GROUP BY d.topic)
SELECT d.topic, d.partition, count(*) AS expired, min(d.timestamp) AS oldest, make_timestamptz(any_value(h.horizon_us)) AS horizon
FROM d JOIN h USING (topic) WHERE epoch_us(d.timestamp) < h.horizon_us GROUP BY d.topic, d.partition
"""

TOPIC_STORAGE_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT a.topic, a.partition, a."offset", epoch_us(a.timestamp) AS t, a.key, coalesce(strlen(a.key), 0) + coalesce(strlen(a.value), 0) AS size,
                  c.replication, c.retention_ms, c.cleanup_policy FROM topic_archive a JOIN topic_catalog c USING (topic)),
s AS (SELECT topic, t, size * replication AS size, CASE WHEN cleanup_policy = 'compact' THEN min(t) OVER (PARTITION BY topic, partition, key ORDER BY "offset"
             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) WHEN retention_ms >= 0 THEN t + retention_ms * 1000 END AS gone
      FROM r WHERE cleanup_policy <> 'compact' OR key IS NOT NULL),
h AS (SELECT unnest(range(min(epoch_us(timestamp)) // 3600000000, max(epoch_us(timestamp)) // 3600000000 + 1)) * 3600000000 AS h FROM topic_archive)
SELECT topic, make_timestamptz(h) AS hour_start, count(*) AS records, CAST(sum(size) AS BIGINT) AS bytes
FROM h JOIN s ON t <= h AND (gone IS NULL OR gone > h) GROUP BY topic, h
"""
