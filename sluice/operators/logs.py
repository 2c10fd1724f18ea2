"""Reports over received log lines (``line_id, feed, host, landing_file, ts, ingested_at, line``).

Every report first removes redelivered copies by ``line_id`` (a shuffle on the
id, which is evenly spread), then aggregates with partial (map-side)
aggregation, so a hot feed, host or line only ever reaches the final
aggregate as a handful of partial rows.  Distinct counts over a second column
are written as two grouping levels, which keeps each level a plain hash
aggregate keyed by well-spread columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import text as tx
from sluice.functions import time as tm
from sluice.operators.dedup import distinct_lines
from sluice.operators.running import running_sum

HOUR = tm.MICROS["h"]
MINUTE = tm.MICROS["min"]


def error_lines(log: DataFrame, *columns, marker: str = tx.ERROR_MARKER) -> DataFrame:
    """Deduplicated error lines with ``line`` and ``columns``.

    The marker filter runs before the dedup shuffle (copies are equal, so
    filtering first is exact), leaving only error rows to move.
    """
    cols = ["line"] + [c for c in columns if not (isinstance(c, str) and c == "line")]
    return distinct_lines(log.where(tx.is_error_line("line", marker)), *cols)


def error_lines_per_host_hour(log: DataFrame) -> DataFrame:
    """Per host and UTC arrival hour: all lines, error lines and their share."""
    rows = distinct_lines(
        log, "host", tm.floor_time("ingested_at", HOUR).alias("hour_start"), tx.is_error_line("line").alias("err")
    )
    return (
        rows.groupBy("host", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("err").alias("error_lines"),
        )
        .withColumn("error_share", F.col("error_lines").cast("double") / F.col("lines"))
    )


def feed_error_rate_by_event_time(log: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Per feed and epoch-aligned window of emitter time: lines and error lines.

    Late arrivals fall into the window of their own ``ts``; rows without ``ts``
    are left out.
    """
    rows = distinct_lines(
        log.where(F.col("ts").isNotNull()),
        "feed",
        tm.floor_time("ts", window_minutes * MINUTE).alias("window_start"),
        tx.is_error_line("line").alias("err"),
    )
    return rows.groupBy("feed", "window_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("err").alias("error_lines"),
    )


def error_line_counts(log: DataFrame) -> DataFrame:
    """``line, n``: distinct line ids per exact error line text."""
    return error_lines(log).groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def top_error_lines(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error lines, ties broken by line in binary order.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its own ``k`` best rows and only those reach the final merge.
    """
    top = error_line_counts(log).orderBy(F.desc("n"), F.asc("line")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("line"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line", "n")


def error_line_first_last_seen(log: DataFrame) -> DataFrame:
    """Per error line: count, first and last arrival, and distinct non-null hosts."""
    per_host = error_lines(log, "host", "ingested_at").groupBy("line", "host").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    return per_host.groupBy("line").agg(
        F.sum("n").alias("n"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("host").alias("hosts"),
    )


def new_error_lines_per_day(log: DataFrame) -> DataFrame:
    """Per UTC day: error lines first seen that day, and all their occurrences."""
    per_line = error_lines(log, "ingested_at").groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("first_seen")
    )
    return per_line.groupBy(tm.utc_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_lines"), F.sum("n").alias("their_occurrences")
    )


def error_incident_sessions(log: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Per host, error lines grouped into incidents split by quiet gaps of ``gap_seconds`` or more.

    A gap of a minute or more always crosses the border of a minute, so the
    first and last error of each (host, minute) decide the incidents.  Copies
    share host and ``ts``, so those come from a map-side aggregate over all
    rows, and the ordered scan per host has one row per minute with errors.
    Distinct lines then find their incident by host and minute.
    """
    if gap_seconds < 60:
        raise ValueError("gaps shorter than a minute need per-line ordering")
    log = log.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
    minute = F.expr(f"unix_micros(ts) div {MINUTE}").alias("m")
    minutes = log.where(tx.is_error_line("line")).groupBy("host", minute).agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    by_time = Window.partitionBy("host").orderBy("m")
    quiet = F.unix_micros("lo") - F.unix_micros(F.lag("hi").over(by_time))
    minutes = minutes.withColumn("new", F.when(quiet < gap_seconds * 1_000_000, 0).otherwise(1))
    minutes = minutes.withColumn("incident", F.sum("new").over(by_time))
    whole = Window.partitionBy("host", "incident")
    minutes = minutes.select(
        "host", "m", F.min("lo").over(whole).alias("incident_start"), F.max("hi").over(whole).alias("incident_end")
    )
    per_text = (
        error_lines(log, "host", minute).join(minutes, ["host", "m"])
        .groupBy("host", "incident_start", "incident_end", "line")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_text.groupBy("host", "incident_start", "incident_end").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_lines")
    )


def ingest_lag_by_feed(log: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Per feed: lines with a stamp, late and clock-ahead lines, max and mean lag in seconds."""
    rows = distinct_lines(log.where(F.col("ts").isNotNull()), "feed", tm.lag_seconds("ingested_at", "ts").alias("lag"))
    return rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag") > late_seconds).alias("late_lines"),
        F.count_if(F.col("lag") < 0).alias("ahead_lines"),
        F.max("lag").alias("max_lag_s"),
        F.avg("lag").alias("mean_lag_s"),
    )


def landing_file_inventory(log: DataFrame) -> DataFrame:
    """Per landing file: feed, rows, distinct lines, copies, line id and arrival ranges."""
    per_id = log.groupBy("landing_file", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("feed").alias("feed"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
    )
    return per_id.groupBy("landing_file").agg(
        F.min("feed").alias("feed"),
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def blank_line_audit(log: DataFrame) -> DataFrame:
    """Per feed: lines, null lines, empty lines and blank (space/tab/CR/LF only) lines."""
    rows = distinct_lines(
        log,
        "feed",
        F.col("line").isNull().alias("is_null"),
        (F.length("line") == 0).alias("is_empty"),
        F.coalesce(tx.is_blank_log_line("line"), F.lit(False)).alias("is_blank"),
    )
    return rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_null").alias("null_lines"),
        F.count_if("is_empty").alias("empty_lines"),
        F.count_if("is_blank").alias("blank_lines"),
    )


def line_length_histogram(log: DataFrame) -> DataFrame:
    """Lines per power-of-two length bucket (code points), with the longest length seen."""
    rows = distinct_lines(log.where(F.col("line").isNotNull()), F.length("line").alias("len"))
    rows = rows.withColumn("bucket", tx.length_bucket("len"))
    return rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.max("len").cast("int").alias("longest")
    ).select(
        "bucket",
        F.expr("CAST(IF(bucket = 0, 0, shiftleft(1, bucket - 1)) AS INT)").alias("min_len"),
        F.expr("CAST(IF(bucket = 0, 0, shiftleft(1, bucket) - 1) AS INT)").alias("max_len"),
        "n",
        "longest",
    )


def error_template_counts(log: DataFrame) -> DataFrame:
    """Error lines collapsed by masking digit runs: lines, distinct texts and hosts per template."""
    rows = error_lines(log, "host").withColumn("template", tx.digit_template("line"))
    return rows.groupBy("template").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("line").alias("texts"),
        F.count_distinct("host").alias("hosts"),
    )


def dedup_log_feed(log: DataFrame) -> DataFrame:
    """One row per ``line_id`` with all columns unchanged."""
    cols = ["line_id", "feed", "host", "landing_file", "ts", "ingested_at", "line"]
    return log.select(*cols).dropDuplicates(["line_id"])


def write_clean_log(log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the deduplicated feed as a parquet table, rows sorted by id inside each file."""
    dedup_log_feed(log).sortWithinPartitions("line_id").write.mode(mode).parquet(path)


def save_clean_log_table(log: DataFrame, table: str, buckets: int = 1024) -> None:
    """Save the deduplicated feed as a catalog table bucketed and sorted by ``line_id``.

    Reports read from this table need no shuffle to drop copies: Spark knows
    the rows are already hash-partitioned by ``line_id``, so the dedup in
    every report becomes a local aggregation, and only the small partial
    aggregates of each report are exchanged.  Pick ``buckets`` so a bucket
    file is a few hundred megabytes.
    """
    (
        dedup_log_feed(log).write.mode("errorifexists")
        .bucketBy(buckets, "line_id").sortBy("line_id")
        .saveAsTable(table)
    )


def redelivery_report(log: DataFrame) -> DataFrame:
    """Per feed and UTC arrival day: rows, distinct lines, copies and ids seen more than once."""
    per_id = log.groupBy("feed", tm.utc_date("ingested_at").alias("day"), "line_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_id.groupBy("feed", "day").agg(
        F.sum("c").alias("row_count"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("c") - F.count(F.lit(1))).alias("redelivered"),
        F.count_if(F.col("c") > 1).alias("lines_with_copies"),
    )


def tokenize_lines(log: DataFrame) -> DataFrame:
    """One row per token of every distinct line, split as Java's ``split(" ")`` does."""
    rows = distinct_lines(log, "line")
    return rows.select(
        "line_id", F.posexplode(tx.java_space_split("line")).alias("pos", "word")
    ).select("line_id", F.col("pos").cast("int").alias("pos"), "word")


def filter_contains(log: DataFrame, marker: str = tx.ERROR_MARKER) -> DataFrame:
    """``line_id, line`` of every distinct line containing ``marker`` (case-sensitive)."""
    return error_lines(log, marker=marker).select("line_id", "line")


def filter_non_empty(log: DataFrame) -> DataFrame:
    """``line_id, line`` of every distinct line that is neither null nor empty (spaces stay)."""
    return distinct_lines(log.where(F.col("line").isNotNull() & (F.length("line") > 0)), "line")


def project_format(log: DataFrame, template: str = "%s.") -> DataFrame:
    """``line_id, formatted``: every distinct non-null line rewritten through ``template``."""
    rows = distinct_lines(log.where(F.col("line").isNotNull()), "line")
    return rows.select("line_id", F.format_string(template, "line").alias("formatted"))


def record_count_per_window(log: DataFrame, hours: int = 1) -> DataFrame:
    """Distinct lines per epoch-aligned arrival window of ``hours``, with a running total."""
    rows = distinct_lines(log, tm.floor_time("ingested_at", hours * HOUR).alias("start"))
    per = rows.groupBy("start").agg(F.count(F.lit(1)).alias("n")).select(
        tm.add_micros("start", hours * HOUR).alias("window_end"), "n"
    )
    return running_sum(per, "window_end", "n", "running_n").select("window_end", "n", "running_n")


def feed_silent_periods(log: DataFrame, min_gap_minutes: int = 15) -> DataFrame:
    """Per feed, every gap of at least ``min_gap_minutes`` between consecutive arrivals.

    A gap of a minute or more always runs from the last arrival of one
    minute to the first arrival of the next minute that has any, so only the
    first and last arrival per (feed, minute) are kept -- a map-side
    aggregate -- and the ordered scan per feed has one row per active minute,
    bounded by time however hot the feed.  Copies share their arrival time,
    so they cannot open or close a gap.
    """
    if min_gap_minutes < 1:
        raise ValueError("gaps shorter than a minute need per-line ordering")
    u = F.unix_micros("ingested_at")
    minutes = log.groupBy("feed", F.expr(f"unix_micros(ingested_at) div {MINUTE}").alias("m")).agg(
        F.min(u).alias("first_us"), F.max(u).alias("last_us")
    )
    w = Window.partitionBy("feed").orderBy("m")
    nxt = minutes.withColumn("next_us", F.lead("first_us").over(w))
    gaps = nxt.where(F.col("next_us") - F.col("last_us") >= min_gap_minutes * MINUTE)
    return gaps.select(
        "feed",
        F.timestamp_micros("last_us").alias("silent_from"),
        F.timestamp_micros("next_us").alias("silent_until"),
        ((F.col("next_us") - F.col("last_us")) / F.lit(1_000_000.0)).alias("gap_s"),
    )


def watermark_loss(log: DataFrame, delays_s: tuple[int, ...], block_us: int = tm.MICROS["s"]) -> DataFrame:
    """Per feed and watermark delay, the lines that a stream over all feeds would drop as too late.

    Returns ``feed, delay_s, lines, lost, lost_errors, max_lateness_s``.  A
    line's lateness is how far its ``ts`` lies behind the greatest one that
    arrived before it; lines without ``ts`` are left out.  The running maximum
    is taken within short blocks of arrival time and carried on from block to
    block, so no task sorts the whole log.
    """
    rows = distinct_lines(
        log.where(F.col("ts").isNotNull()), "feed", tx.is_error_line("line").alias("err"),
        F.unix_micros("ts").alias("sent"), F.unix_micros("ingested_at").alias("came"),
    ).withColumn("_block", F.expr(f"came div {block_us}"))
    earlier = Window.partitionBy("_block").orderBy("came").rangeBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_block").agg(F.max("sent").alias("_max"))
    blocks = blocks.select("_block", F.max("_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    newest = F.greatest(F.max("sent").over(earlier), "_before")
    late = rows.join(blocks, "_block").select("feed", "err", F.greatest(F.coalesce(newest - F.col("sent"), F.lit(0)), F.lit(0)).alias("late"))
    lost = lambda delay: F.col("late") > delay * tm.MICROS["s"]
    per_delay = F.array(*[
        F.struct(F.lit(d).cast("bigint").alias("delay_s"), F.count_if(lost(d)).alias("lost"), F.count_if(lost(d) & F.col("err")).alias("lost_errors"))
        for d in delays_s
    ])
    feeds = late.groupBy("feed").agg(F.count(F.lit(1)).alias("lines"), (F.max("late") / tm.MICROS["s"]).alias("max_lateness_s"), per_delay.alias("d"))
    return feeds.select("feed", "lines", "max_lateness_s", F.inline("d")).select("feed", "delay_s", "lines", "lost", "lost_errors", "max_lateness_s")
