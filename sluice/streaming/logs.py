"""Streaming counts over log lines: per arrival batch, per window, running, folded and deduplicated.

The transforms take a log DataFrame (stream or table) and return the counts;
the ``start_*`` functions wire a transform to a landing-folder stream, a
checkpoint folder and an idempotent sink, and return the running query.

Feeds land their files independently, so a batch can hold lines that arrived
hours before those of an earlier batch.  Copies are therefore recognised
without a watermark, which would drop late originals: a batch looks up the ids
of the hours in which its own lines arrived (:mod:`sluice.streaming.memory`).
The counts of a batch are written once and added up by readers, so no state
grows with the stream.  Only jobs that close windows use a watermark.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import text as tx
from sluice.functions.json import encode_record
from sluice.functions.hashing import route_partition
from sluice.functions.time import micros
from sluice.sources.landing import read_landing_stream
from sluice.sources.tables import LOG_FEED_SCHEMA
from sluice.streaming import sinks
from sluice.streaming.memory import KeyedTable, KnownLines, summed
from sluice.streaming.state import HOST_ERRORS, merged, partly_folded

TRIGGER = "1 second"


def deduplicated(log: DataFrame) -> DataFrame:
    """One row per line id; lines without ids can't be told from copies and all stay."""
    return log.dropDuplicates(["line_id"]) if "line_id" in log.columns else log


def of_distinct_lines(count: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``count`` over a log with copies; the result's ``distinct`` is for lines without copies."""

    @wraps(count)
    def counted(log: DataFrame, *args, **params) -> DataFrame:
        return count(deduplicated(log), *args, **params)

    counted.distinct = count
    return counted


def _seconds(s: float) -> str:
    return f"{int(round(s * 1000))} milliseconds"


@of_distinct_lines
def word_count_per_batch(log: DataFrame, seconds: float = 5) -> DataFrame:
    """Per epoch-aligned arrival batch of ``seconds``: occurrences of every Java-split token."""
    at, length = F.unix_micros("ingested_at"), micros(seconds)
    # Words are grouped by a number: there are many, and a window's struct would be larger than most.
    toks = log.where("ingested_at IS NOT NULL").select(
        (at - F.pmod(at, F.lit(length))).alias("start"), F.explode(tx.java_space_split("line")).alias("word")
    )
    return toks.groupBy("start", "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.timestamp_micros("start").alias("batch_start"), F.timestamp_micros(F.col("start") + length).alias("batch_end"), "word", "n"
    )


@of_distinct_lines
def error_line_count_per_batch(log: DataFrame, seconds: float = 10) -> DataFrame:
    """Per epoch-aligned arrival batch of ``seconds``: count of each distinct error line."""
    rows = log.where(tx.is_error_line("line"))
    return rows.groupBy(F.window("ingested_at", _seconds(seconds)).alias("b"), "line").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("b.start").alias("batch_start"), F.col("b.end").alias("batch_end"), "line", "n")


def _windows(rows: DataFrame, keys: list[str], length: float, slide: float) -> DataFrame:
    """``window_start, window_end, *keys, n``: rows of the last ``length`` of every ``slide``.

    Rows are counted once, by panes: the longest intervals that no window cuts
    in two.  Then the counts of its panes are added up for each window, so
    windows that overlap multiply counts and not rows.
    """
    length_us, slide_us = micros(length), micros(slide)
    pane = math.gcd(length_us, slide_us)
    at = F.unix_micros("ingested_at")
    # A pane in a gap between windows belongs to none.
    within = F.pmod(at, F.lit(slide_us)) >= slide_us - length_us
    panes = rows.where(within).groupBy((at - F.pmod(at, F.lit(pane))).alias("pane"), *keys).agg(F.count(F.lit(1)).alias("n"))
    # Windows end at multiples of the slide: the first one after the pane, and those that begin before its end.
    first = F.col("pane") - F.pmod("pane", F.lit(slide_us)) + slide_us
    ends = F.sequence(first, F.col("pane") + length_us, F.lit(slide_us))
    windows = panes.withColumn("end", F.explode(ends)).groupBy("end", *keys).agg(F.sum("n").alias("n"))
    return windows.select(F.timestamp_micros(F.col("end") - length_us).alias("window_start"), F.timestamp_micros("end").alias("window_end"), *keys, "n")


@of_distinct_lines
def window_error_total(log: DataFrame, length: float = 5, slide: float = 10) -> DataFrame:
    """Every ``slide``: the number of error lines that arrived in the last ``length`` of it."""
    return _windows(log.where(tx.is_error_line("line")), [], length, slide)


@of_distinct_lines
def window_error_count_by_line(log: DataFrame, length: float = 5, slide: float = 10) -> DataFrame:
    """Every ``slide``: the count of each distinct error line that arrived in the last ``length``."""
    return _windows(log.where(tx.is_error_line("line")), ["line"], length, slide)


@of_distinct_lines
def running_error_line_count(log: DataFrame) -> DataFrame:
    """Count of each distinct error line since the stream began (state never expires)."""
    rows = log.where(tx.is_error_line("line"))
    return rows.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


@of_distinct_lines
def running_text_count(log: DataFrame) -> DataFrame:
    """``kind, text, n``: each word and each error line, counted since the stream began."""
    words, is_error = tx.java_space_split("line"), tx.is_error_line("line")
    # An error line stands before its words.
    texts = F.when(is_error, F.concat(F.array("line"), words)).otherwise(words)
    rows = log.where("line is not null").select(is_error.alias("is_error"), F.posexplode(texts).alias("at", "text"))
    counts = rows.groupBy((F.col("is_error") & (F.col("at") == 0)).alias("whole"), "text").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.when(F.col("whole"), "error_line").otherwise("word").alias("kind"), "text", "n")


def alerts_from_minutes(minutes: DataFrame, threshold: int = 50) -> DataFrame:
    """Feed minutes whose error lines reach ``threshold``, with the most frequent error line.

    ``minutes`` has ``feed, minute_start, line`` and the line's count ``n``.
    """
    top = F.min(F.struct((-F.col("n")).alias("neg"), "line"))
    return (
        minutes.groupBy("feed", "minute_start")
        .agg(F.sum("n").alias("error_lines"), top.alias("top"))
        .where(F.col("error_lines") >= threshold)
        .select("feed", "minute_start", "error_lines", F.col("top.line").alias("top_line"))
    )


def event_time_error_windows(log: DataFrame, minutes: int = 1, watermark: str = "10 minutes") -> DataFrame:
    """Error lines per window of emitter time ``ts``; lines later than the watermark are dropped.

    Copies share ``ts`` too, so dedup state is bounded by the same event-time
    watermark.  Every line (not only errors) advances the watermark, because
    errors are counted with ``count_if`` instead of being filtered first.
    """
    rows = (
        log.where(F.col("ts").isNotNull())
        .withWatermark("ts", watermark)
        .dropDuplicates(["line_id", "ts"])
    )
    return rows.groupBy(F.window("ts", f"{minutes} minutes").alias("w")).agg(
        F.count_if(tx.is_error_line("line")).alias("error_lines"), F.count(F.lit(1)).alias("lines")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "error_lines", "lines")


@of_distinct_lines
def error_line_records(log: DataFrame, partitions, topic: str = "audit.trail") -> DataFrame:
    """Every error line as a topic record keyed by host, with a JSON value of id, host, stamp and line."""
    rows = log.where(tx.is_error_line("line"))
    value = encode_record(F.struct("line_id", "host", "ts", "line"))
    return rows.select(
        "line_id",
        F.lit(topic).alias("topic"),
        route_partition(F.col("host"), partitions).alias("partition"),
        F.col("host").alias("key"),
        F.col("ingested_at").alias("timestamp"),
        value.alias("value"),
    )


# ---------------------------------------------------------------- jobs


def _stream(spark: SparkSession, landing: str) -> DataFrame:
    return read_landing_stream(spark, landing, LOG_FEED_SCHEMA)


def _start(df: DataFrame, out: str, checkpoint: str, mode: str, trigger: str, preview_rows: int, name: str):
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(sinks.batch_writer(out, preview_rows))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )


def start_writer(lines: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: str, name: str):
    """Hand ``write`` the lines of each batch that no batch before it had."""
    known = KnownLines(f"{checkpoint}/known-lines")

    def run(batch: DataFrame, batch_id: int) -> None:
        with known.new_lines(batch, batch_id) as new:
            write(new, batch_id)

    return lines.writeStream.queryName(name).foreachBatch(run).option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()


COUNTS = {
    "word_count_per_batch": word_count_per_batch,
    "error_line_count_per_batch": error_line_count_per_batch,
    "window_error_total": window_error_total,
    "window_error_count_by_line": window_error_count_by_line,
    "running_error_line_count": running_error_line_count,
    "running_text_count": running_text_count,
}

COUNT_KEYS = {
    "word_count_per_batch": ["batch_start", "batch_end", "word"],
    "error_line_count_per_batch": ["batch_start", "batch_end", "line"],
    "window_error_total": ["window_start", "window_end"],
    "window_error_count_by_line": ["window_start", "window_end", "line"],
    "running_error_line_count": ["line"],
    "running_text_count": ["kind", "text"],
}

COUNT_COLUMNS = {kind: [*keys, "n"] for kind, keys in COUNT_KEYS.items()}

#: Columns of a log that the count jobs use.
COUNTED = ("line_id", "ingested_at", "line")

#: Counts since the stream began, whose output is complete after every batch.
RUNNING = ("running_error_line_count", "running_text_count")


def _running_table(kind: str, out: str, checkpoint: str = "") -> KeyedTable:
    return KeyedTable(f"{checkpoint}/counts", out, COUNT_KEYS[kind])


def start_counts(
    spark: SparkSession, kind: str, landing: str | DataFrame, out: str, checkpoint: str,
    trigger: str = TRIGGER, preview_rows: int = sinks.PREVIEW_ROWS, mode: str | None = None, **params,
):
    """Start one of the log count jobs, a key of :data:`COUNTS`.

    ``landing`` is a folder of JSON Lines or any stream with ``ingested_at``
    and ``line``, such as :func:`sluice.sources.lines.text_line_stream`.  Each
    batch writes the counts of its own lines to ``out``, and readers add them
    up.  The running counts are complete after every batch instead: they are
    kept in buckets in the checkpoint folder, and each batch writes those that
    it changes and, to ``out``, a list of all.  ``mode="update"`` makes them
    write only the batch's own counts too.  Read any of them with
    :func:`read_counts`.
    """
    lines = _stream(spark, landing) if isinstance(landing, str) else landing
    # Telling lines from copies moves whole rows, so they hold only what is counted.
    lines = lines.select(*(c for c in COUNTED if c in lines.columns))
    count = lambda rows: COUNTS[kind].distinct(rows, **params)
    if kind not in RUNNING or mode == "update":
        return start_writer(lines, sinks.batch_writer(out, preview_rows, transform=count), checkpoint, trigger, kind)
    table = _running_table(kind, out, checkpoint)

    def write(rows: DataFrame, batch_id: int) -> None:
        table.update(count(rows), batch_id, summed(COUNT_KEYS[kind]))
        if preview_rows:
            print(f"-- batch {batch_id}")
            table.read(rows.sparkSession, _schema(kind), batch_id).show(preview_rows, truncate=False)

    return start_writer(lines, write, checkpoint, trigger, kind)


def _schema(kind: str) -> str:
    return ", ".join([*(f"{key} string" for key in COUNT_KEYS[kind]), "n bigint"])


def read_counts(spark: SparkSession, kind: str, out: str, complete: bool = True) -> DataFrame:
    """Final counts of a job started by :func:`start_counts` (``complete=False`` for an update-mode running count)."""
    if kind in RUNNING and complete:
        return _running_table(kind, out).read(spark, _schema(kind))
    return sinks.resolve_sums(sinks.read_batches(spark, out), COUNT_KEYS[kind], ["n"]).select(*COUNT_COLUMNS[kind])


def compact_counts(spark: SparkSession, kind: str, out: str) -> int:
    """Fold the batch folders of a count job into a snapshot (see :func:`sluice.streaming.sinks.compact`)."""
    return sinks.compact(spark, out, lambda b: sinks.resolve_sums(b, COUNT_KEYS[kind], ["n"]))


def start_host_error_fold(spark, landing, out, checkpoint, trigger=TRIGGER, preview_rows=sinks.PREVIEW_ROWS):
    """Per-host error fold with state in ``checkpoint``; resumes where it stopped."""
    table = KeyedTable(f"{checkpoint}/hosts", out, ["host"])

    def write(rows: DataFrame, batch_id: int) -> None:
        errors = rows.where(tx.is_error_line("line") & F.col("host").isNotNull()).select("host", "line_id", "ingested_at", "line")
        table.update(partly_folded(errors, HOST_ERRORS), batch_id, merged(HOST_ERRORS))
        if preview_rows:
            print(f"-- batch {batch_id}")
            table.read(rows.sparkSession, HOST_COLUMNS, batch_id).show(preview_rows, truncate=False)

    return start_writer(_stream(spark, landing), write, checkpoint, trigger, "host_error_fold")


HOST_COLUMNS = "host string, n_errors bigint, last_error_line string, last_error_at timestamp"


def read_host_error_fold(spark: SparkSession, out: str) -> DataFrame:
    return KeyedTable("", out, ["host"]).read(spark, HOST_COLUMNS)


def start_dedup_to_table(spark, landing, table, checkpoint, trigger=TRIGGER):
    """Append each new distinct line to a parquet table, in a folder for each batch."""
    return start_writer(_stream(spark, landing), sinks.batch_writer(table, 0), checkpoint, trigger, "dedup_log_feed")


class FeedMinutes:
    """Counts of each feed's error lines by arrival minute, held until the minute is over for that feed.

    Every feed has a clock: the latest arrival among its lines so far.  A
    minute closes once the clock is ``delay_s`` past its end, so feeds can
    join at any time and a silent one holds back only itself.  A batch reads
    the clocks and open minutes that the one before it wrote to ``folder``.
    """

    CLOCKS = "feed string, clock timestamp"
    MINUTES = "feed string, minute_start timestamp, line string, n bigint, over boolean"

    def __init__(self, folder: str, delay_s: float = 60):
        self.folder, self.delay_s = folder.rstrip("/"), delay_s

    def _read(self, spark: SparkSession, part: str, batch_id: int, schema: str) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.folder}/batch_id={batch_id}/{part}")

    def _over(self, minutes: DataFrame, clocks: DataFrame) -> DataFrame:
        """``minutes`` with ``over``, by the clocks of their feeds."""
        end = F.timestamp_micros(F.unix_micros("minute_start") + micros(60 + self.delay_s))
        rows = minutes.alias("m").join(clocks.alias("c"), F.col("m.feed").eqNullSafe(F.col("c.feed")), "left")
        return rows.select("m.*", F.coalesce(end <= F.col("clock"), F.lit(False)).alias("over"))

    def closed(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Take the new lines ``rows``; returns the counts of all minutes that they close, each minute once."""
        spark, here = rows.sparkSession, f"{self.folder}/batch_id={batch_id}"
        before = self._read(spark, "clocks", batch_id - 1, self.CLOCKS)
        clocks = before.unionByName(rows.groupBy("feed").agg(F.max("ingested_at").alias("clock"))).groupBy("feed").agg(F.max("clock").alias("clock"))
        clocks.write.mode("overwrite").parquet(f"{here}/clocks")
        minute = F.timestamp_micros(F.unix_micros("ingested_at") - F.pmod(F.unix_micros("ingested_at"), F.lit(micros(60))))
        new = rows.where(tx.is_error_line("line")).groupBy("feed", minute.alias("minute_start"), "line").agg(F.count(F.lit(1)).alias("n"))
        # A line whose minute has been closed already comes too late.
        new = self._over(new, before).where(~F.col("over")).drop("over")
        minutes = self._read(spark, "minutes", batch_id - 1, self.MINUTES).where("NOT over").drop("over").unionByName(new)
        minutes = minutes.groupBy("feed", "minute_start", "line").agg(F.sum("n").alias("n"))
        minutes = self._over(minutes, self._read(spark, "clocks", batch_id, self.CLOCKS))
        minutes.write.mode("overwrite").partitionBy("over").parquet(f"{here}/minutes")
        return self._read(spark, "minutes", batch_id, self.MINUTES).where("over").drop("over")


def start_error_alerts(spark, landing, out, checkpoint, threshold=50, trigger=TRIGGER, preview_rows=sinks.PREVIEW_ROWS, delay_s=60):
    """Alerts per feed and arrival minute, each written once when its minute closes (see :class:`FeedMinutes`)."""
    minutes = FeedMinutes(f"{checkpoint}/minutes", delay_s)
    write_alerts = sinks.batch_writer(out, preview_rows)

    def write(rows: DataFrame, batch_id: int) -> None:
        write_alerts(alerts_from_minutes(minutes.closed(rows, batch_id), threshold), batch_id)

    return start_writer(_stream(spark, landing), write, checkpoint, trigger, "error_alerts")


def start_event_time_windows(spark, landing, out, checkpoint, minutes=1, watermark="10 minutes", trigger=TRIGGER,
                             preview_rows=sinks.PREVIEW_ROWS):
    """Error lines per window of emitter time, appended once the watermark closes each window."""
    df = event_time_error_windows(_stream(spark, landing), minutes, watermark)
    return _start(df, out, checkpoint, "append", trigger, preview_rows, "event_time_windows")


def start_error_lines_to_topic(spark, landing, archive, checkpoint, partitions, topic="audit.trail", trigger=TRIGGER):
    """Publish error lines as keyed JSON records into a topic archive (a folder for each batch, written once)."""
    records = lambda rows: error_line_records.distinct(rows, partitions, topic)
    write = sinks.batch_writer(archive, 0, transform=records, partition_by=("topic", "partition"))
    return start_writer(_stream(spark, landing), write, checkpoint, trigger, "error_lines_to_topic")


# The same results stated in DuckDB SQL over a view named log_feed (final content of each job).

_DISTINCT = "d AS (SELECT DISTINCT * FROM log_feed)"

_JAVA_TOKENS = """CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, ' '), ' ') END"""

WORD_COUNT_PER_BATCH_SQL = f"""
WITH {_DISTINCT},
t AS (SELECT ingested_at - to_microseconds(epoch_us(ingested_at) % 5000000) AS batch_start,
             unnest({_JAVA_TOKENS}) AS word FROM d WHERE line IS NOT NULL)
SELECT batch_start, batch_start + INTERVAL 5 SECOND AS batch_end, word, count(*) AS n FROM t GROUP BY ALL
"""

ERROR_LINE_COUNT_PER_BATCH_SQL = f"""
WITH {_DISTINCT}
SELECT ingested_at - to_microseconds(epoch_us(ingested_at) % 10000000) AS batch_start,
       ingested_at - to_microseconds(epoch_us(ingested_at) % 10000000) + INTERVAL 10 SECOND AS batch_end,
       line, count(*) AS n
FROM d WHERE contains(line, 'ERROR') GROUP BY ALL
"""

RUNNING_ERROR_LINE_COUNT_SQL = f"""
WITH {_DISTINCT} SELECT line, count(*) AS n FROM d WHERE contains(line, 'ERROR') GROUP BY line
"""

_GAPPED = """
  ingested_at - to_microseconds(epoch_us(ingested_at) % 10000000) + INTERVAL 5 SECOND AS window_start,
  ingested_at - to_microseconds(epoch_us(ingested_at) % 10000000) + INTERVAL 10 SECOND AS window_end"""

WINDOW_ERROR_TOTAL_SQL = f"""
WITH {_DISTINCT}
SELECT {_GAPPED}, count(*) AS n
FROM d WHERE contains(line, 'ERROR') AND epoch_us(ingested_at) % 10000000 >= 5000000 GROUP BY ALL
"""

WINDOW_ERROR_COUNT_BY_LINE_SQL = f"""
WITH {_DISTINCT}
SELECT {_GAPPED}, line, count(*) AS n
FROM d WHERE contains(line, 'ERROR') AND epoch_us(ingested_at) % 10000000 >= 5000000 GROUP BY ALL
"""

STATEFUL_FOLD_BY_KEY_SQL = f"""
WITH {_DISTINCT}
SELECT host, count(*) AS n_errors, arg_max(line, (ingested_at, line_id)) AS last_error_line,
       max(ingested_at) AS last_error_at
FROM d WHERE contains(line, 'ERROR') AND host IS NOT NULL GROUP BY host
"""

STREAM_DEDUP_LOG_FEED_SQL = "SELECT DISTINCT line_id, feed, host, landing_file, ts, ingested_at, line FROM log_feed"

STREAM_ERROR_ALERTS_SQL = f"""
WITH {_DISTINCT},
m AS (SELECT feed, ingested_at - to_microseconds(epoch_us(ingested_at) % 60000000) AS minute_start, line, count(*) AS c
      FROM d WHERE contains(line, 'ERROR') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, minute_start ORDER BY c DESC, line) AS rn,
             sum(c) OVER (PARTITION BY feed, minute_start) AS total FROM m)
SELECT feed, minute_start, CAST(total AS BIGINT) AS error_lines, line AS top_line FROM r WHERE rn = 1 AND total >= 50
"""
