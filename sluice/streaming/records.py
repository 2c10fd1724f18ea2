"""Streaming jobs over topic records and cache writes.

* :func:`start_topic_archive` -- copy a topic stream into a table partitioned
  by topic and partition, exactly once across restarts and replays.
* :func:`start_cache_put` -- merge each batch's latest writes into a cache
  table; the table resolves "last write wins" by ``put_seq`` on read.
* :func:`start_key_value_store` -- keep the latest record of every key of all
  topics in a store, whose batches become visible as a whole.
* :func:`start_topic_summary` -- count records and bytes per topic partition,
  reading new files only.
* :func:`start_generated_feed` -- publish generated records at a steady pace.
* :func:`start_request_put_join` -- match each lookup request to the latest
  write of its key within the hour before it (running maxima, no pairing).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import json_type, parse
from sluice.functions.time import MICROS
from sluice.operators import cache as cache_ops
from sluice.operators import topics as topic_ops
from sluice.operators.dedup import RECORD_KEY
from sluice.operators.topics import generated_records
from sluice.session import read_whole, remove_folder, write_whole
from sluice.sources.landing import read_landing_stream
from sluice.sources.tables import KV_PUT_SCHEMA, LOOKUP_REQUEST_SCHEMA, TOPIC_RECORD_SCHEMA
from sluice.streaming import sinks
from sluice.streaming.logs import TRIGGER
from sluice.streaming.memory import KeyedTable

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _existing(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def already_archived(have: DataFrame, rows: DataFrame) -> DataFrame:
    """Record keys of ``have`` inside the offset ranges that ``rows`` covers, per topic partition.

    A batch touches one offset range per topic partition (bounded by the
    topics' partition counts, not by the data), so the ranges are collected
    and applied as a literal filter: the archive's topic/partition folders
    are pruned and parquet min/max statistics skip row groups outside the
    range.
    """
    ranges = rows.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    within = [
        (F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & F.col("offset").between(r["lo"], r["hi"]) for r in ranges
    ]
    # Joined in halves, so that the expression stays shallow for any number of partitions.
    while len(within) > 1:
        within = [a | b for a, b in zip(within[::2], within[1::2])] + (within[-1:] if len(within) % 2 else [])
    return have.select(*RECORD_KEY).where(within[0] if within else F.lit(False))


def archive_batch(out: str):
    """``foreachBatch`` function appending only records not yet in the archive.

    A record already archived (a redelivery, or a batch replayed after a
    crash) is removed with an anti-join on ``(topic, partition, offset)``
    against the part of the archive that the batch's offset ranges cover.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*ARCHIVE_COLUMNS).dropDuplicates(RECORD_KEY).persist()
        try:
            have = _existing(spark, out)
            new = rows if have is None else rows.join(already_archived(have, rows), RECORD_KEY, "left_anti")
            new.write.mode("append").partitionBy("topic", "partition").parquet(out)
        finally:
            rows.unpersist()

    return write


def start_topic_archive(spark, source: str, out: str, checkpoint: str, trigger=TRIGGER):
    """Archive the topic records landing under ``source`` (offsets tracked in ``checkpoint``)."""
    stream = read_landing_stream(spark, source, TOPIC_RECORD_SCHEMA)
    return (
        stream.writeStream.queryName("topic_archive")
        .foreachBatch(archive_batch(out))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )


def read_topic_archive(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*ARCHIVE_COLUMNS)


def start_cache_put(spark, source: str, out: str, checkpoint: str, trigger=TRIGGER, preview_rows=sinks.PREVIEW_ROWS):
    """Each batch's winning writes per cache and key go to their own batch folder (replay-safe)."""
    stream = read_landing_stream(spark, source, KV_PUT_SCHEMA)
    return (
        stream.writeStream.queryName("cache_put")
        .foreachBatch(sinks.batch_writer(out, preview_rows, transform=cache_ops.latest_writes))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )


def read_cache(spark: SparkSession, out: str) -> DataFrame:
    """The cache table: the highest ``put_seq`` per cache and key over all merged batches."""
    return cache_ops.latest_writes(sinks.read_batches(spark, out).drop("batch_id"))


def compact_cache(spark: SparkSession, out: str) -> int:
    """Fold the merged batches into one snapshot of the cache; later reads start from it."""
    return sinks.compact(spark, out, lambda b: cache_ops.latest_writes(b.drop("batch_id")))


def start_generated_feed(
    spark, out: str, checkpoint: str, topic: str, partitions: int, seed: int = 0, rows_per_batch: int = 10, trigger: dict | None = None
):
    """Publish ``rows_per_batch`` generated records with every trigger, by default each second, to the archive ``out``.

    The source counts its rows in the checkpoint, so ids go on without a gap
    or repeat after a restart, and a batch that runs again has the same rows.
    A record's timestamp is the time that its batch stands for: they are a
    second apart, from the Unix epoch on.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    ids = ticks.select(F.col("value").alias("global_id"), "timestamp")
    records = generated_records(ids, seed, topic, partitions, F.col("timestamp"))
    write = sinks.batch_writer(out, 0, partition_by=("topic", "partition"))
    stream = records.writeStream.queryName("generated_feed").foreachBatch(write).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"processingTime": TRIGGER})).start()


ENTRY_COLUMNS = "cache_name string, key string, value string, written_at timestamp"
ENTRY_ORDER = ("written_at", "partition", "offset")


def latest_changes(rows: DataFrame, *parts: str) -> DataFrame:
    """The last write or deletion of each entry, by time, then partition, then offset; ``parts`` are more columns to group by."""
    last = F.max_by(F.struct("value", *ENTRY_ORDER), F.struct(*ENTRY_ORDER)).alias("last")
    batch = [F.max("batch").alias("batch")] if "batch" in rows.columns else []
    return rows.groupBy(*parts, "cache_name", "key").agg(last, *batch).select(*parts, "cache_name", "key", "last.*", *(["batch"] if batch else []))


def entry_changes(records: DataFrame) -> DataFrame:
    """What topic records do to the entries of a store: a JSON object is written under the record's key, a null value deletes it.

    Records without a key and all other values change nothing.
    """
    is_object = F.coalesce(json_type(parse("value")) == "object", F.lit(False))
    rows = records.where(F.col("key").isNotNull() & (F.col("value").isNull() | is_object))
    return latest_changes(rows.select(F.col("topic").alias("cache_name"), "key", "value", F.col("timestamp").alias("written_at"), "partition", "offset"))


def _store(out: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(f"{out}/rows", f"{out}/commits", ["cache_name", "key"], buckets)


def start_key_value_store(spark, source: str, out: str, checkpoint: str, buckets: int = 64, trigger=TRIGGER):
    """Keep the store in ``out`` in step with the topic records landing under ``source``.

    Tasks write new versions of the buckets that a batch changes.  They become
    visible together when the batch's list of buckets is written, or not at all
    if a task fails.  Deletions are kept, so that no older write comes back.
    """
    store = _store(out, buckets)
    write = lambda batch, batch_id: store.update(entry_changes(batch), batch_id, lambda rows: latest_changes(rows, "bucket"))
    stream = read_landing_stream(spark, source, TOPIC_RECORD_SCHEMA)
    return stream.writeStream.queryName("key_value_store").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()


def read_key_value_store(spark: SparkSession, out: str) -> DataFrame:
    """``cache_name, key, value, written_at`` of all entries of the store."""
    return _store(out).read(spark, ENTRY_COLUMNS).where("value IS NOT NULL")


def _summary(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/rows", f"{out}/commits", topic_ops.BLOCK_KEY)


def start_topic_summary(spark, source: str, out: str, checkpoint: str, trigger=TRIGGER):
    """Keep a summary of the topic records landing under ``source`` that new files are added to.

    ``out`` holds a bitmap for each block of offsets, so records that come
    again, in any file, are told from new ones without the old files.
    """
    summary = _summary(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        known = summary.read(batch.sparkSession, topic_ops.OFFSET_BLOCKS, batch_id - 1)
        summary.update(topic_ops.new_offset_blocks(batch, known), batch_id, lambda rows: topic_ops.merged_offset_blocks(rows, "bucket"))

    stream = read_landing_stream(spark, source, TOPIC_RECORD_SCHEMA)
    return stream.writeStream.queryName("topic_summary").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()


def read_topic_summary(spark: SparkSession, out: str) -> DataFrame:
    """Records, offset range and key and value bytes of each topic partition."""
    return topic_ops.summary_of_blocks(_summary(out).read(spark, topic_ops.OFFSET_BLOCKS))


ANSWERS = "request_id bigint, matched boolean, put_seq bigint, value string"
#: Stands for the period of rows without a time.
NO_PERIOD = -(1 << 40)


def lookup_events(requests: DataFrame, puts: DataFrame) -> DataFrame:
    """Requests and writes as one stream; ``request_id`` is null for a write and ``at`` is the time of either."""
    asked = requests.select("request_id", F.lit(None).cast("bigint").alias("put_seq"), "cache_name", "key", F.lit(None).cast("string").alias("value"), F.col("requested_at").alias("at"))
    written = puts.select(F.lit(None).cast("bigint").alias("request_id"), "put_seq", "cache_name", "key", "value", F.col("written_at").alias("at"))
    return asked.union(written)


def due_answers(folder: str, window_us: int, delay_us: int) -> Callable[[DataFrame, int], DataFrame]:
    """A function from a batch of :func:`lookup_events` and its id to the answers that are due with it.

    Rows wait in ``<folder>/events``, partitioned by periods of ``window_us``.
    The clock is the latest time that both requests and writes have reached.
    A period's requests are answered together once the clock is ``delay_us``
    past its end, from the writes of that period and the one before; most
    batches close none and only add their rows.  Requests that arrive later
    still, or have no time, are answered at once from the writes at hand.
    Closed periods are not read again; those that this run wrote are removed.
    """
    run = f"{folder}/events/run={uuid.uuid4().hex[:12]}"
    written: set[int] = set()

    def first_open(clocks: dict[str, int]) -> int:
        return (min(clocks.values()) - delay_us) // window_us if len(clocks) == 2 else NO_PERIOD

    def answers(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        period = F.coalesce(F.expr(f"cast(floor(unix_micros(at) / {window_us}) as bigint)"), F.lit(NO_PERIOD))
        rows = batch.withColumn("asked", F.col("request_id").isNotNull()).withColumn("period", period).persist()
        try:
            rows.hint("rebalance", F.col("period")).write.mode("append").partitionBy("period", "asked").parquet(run)
            # At most two rows for each period that the batch touches.
            touched = rows.groupBy("period", "asked").agg(F.max(F.unix_micros("at")).alias("last")).where("last is not null").collect()
            untimed = not rows.where("asked and at is null").isEmpty()
        finally:
            rows.unpersist()
        before = json.loads(read_whole(f"{folder}/clocks/{batch_id - 1}.json") or "{}")
        now = dict(before)
        for row in touched:
            kind = "asked" if row["asked"] else "written"
            now[kind] = max(row["last"], now.get(kind, row["last"]))
        write_whole(f"{folder}/clocks/{batch_id}.json", json.dumps(now))

        since, until = first_open(before), first_open(now)
        late = [row["period"] for row in touched if row["asked"] and row["period"] < since]
        # This batch still needs the writes of one period before the first that was open, also if it runs again.
        written.update(row["period"] for row in touched)
        for period in [p for p in written if p < since - 1]:
            if period not in late and period + 1 not in late:
                remove_folder(f"{run}/period={period}")
                written.remove(period)
        if since >= until and not late and not untimed:
            return spark.createDataFrame([], ANSWERS)
        known = spark.read.schema(rows.schema).parquet(f"{folder}/events").select(rows.columns)
        due = known.where(F.col("asked") & (F.col("period") >= max(since, NO_PERIOD + 1)) & (F.col("period") < until))
        due = due.union(rows.where(F.col("asked") & ((F.col("period") < since) | F.col("at").isNull())))
        puts = known.where(~F.col("asked") & F.col("period").between(min([since, *late]) - 1, until - 1))
        return cache_ops.latest_write_within(due.withColumnRenamed("at", "requested_at"), puts.withColumnRenamed("at", "written_at"), window_us)

    return answers


def start_request_put_join(spark, requests_dir, puts_dir, out, checkpoint, window_us=MICROS["h"], delay_us=MICROS["h"], trigger=TRIGGER):
    """Answer each request with the latest write of its key in the hour before it, or as unmatched, once its clock hour has passed.

    Rows may arrive in any order within ``delay_us``.  What waits is kept in
    ``<out>/events``, of which a batch reads only the hours that it closes;
    answers go to ``<out>/answers``.
    """
    requests = read_landing_stream(spark, requests_dir, LOOKUP_REQUEST_SCHEMA)
    puts = read_landing_stream(spark, puts_dir, KV_PUT_SCHEMA)
    answers = due_answers(out, window_us, delay_us)
    write = lambda batch, batch_id: sinks.batch_writer(f"{out}/answers", 0, transform=lambda rows: answers(rows, batch_id))(batch, batch_id)
    return (
        lookup_events(requests, puts).writeStream.queryName("request_put_join")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )


def read_request_put_join(spark: SparkSession, out: str) -> DataFrame:
    """The answer to each request: ``request_id, matched, put_seq, value``; of a repeated request, the first."""
    answers = sinks.read_batches(spark, f"{out}/answers", schema=f"{ANSWERS}, batch_id bigint")
    first = answers.groupBy("request_id").agg(F.min_by(F.struct("matched", "put_seq", "value"), "batch_id").alias("first"))
    return first.select("request_id", "first.*")


# The same results stated in DuckDB SQL over views named topic_archive, kv_puts and lookup_requests.

TOPIC_TO_TABLE_ARCHIVE_SQL = 'SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM topic_archive'

TOPIC_TO_KEY_VALUE_STORE_SQL = """
WITH c AS (SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM topic_archive
           WHERE key IS NOT NULL AND (value IS NULL OR json_type(TRY_CAST(value AS JSON)) = 'OBJECT')),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn FROM c)
SELECT topic AS cache_name, key, value, timestamp AS written_at FROM r WHERE rn = 1 AND value IS NOT NULL
"""

CACHE_PUT_SQL = """
SELECT cache_name, key, value, put_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY cache_name, key ORDER BY put_seq DESC) AS rn
  FROM kv_puts WHERE key IS NOT NULL) WHERE rn = 1
"""

STREAM_REQUEST_PUT_INTERVAL_JOIN_SQL = """
WITH w AS (SELECT DISTINCT put_seq, cache_name, key, value, written_at FROM kv_puts WHERE key IS NOT NULL),
m AS (SELECT r.request_id, w.put_seq, w.value,
             row_number() OVER (PARTITION BY r.request_id ORDER BY w.put_seq DESC NULLS LAST) AS rn
      FROM lookup_requests r LEFT JOIN w
        ON r.cache_name = w.cache_name AND r.key = w.key
       AND w.written_at >= r.requested_at - INTERVAL 1 HOUR AND w.written_at <= r.requested_at)
SELECT request_id, put_seq IS NOT NULL AS matched, put_seq, value FROM m WHERE rn = 1
"""
