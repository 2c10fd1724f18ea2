"""Ready-made reports over the ``log_feed`` table in a data folder.

Each function takes ``(spark, folder)`` and returns a DataFrame.  The SQL
constants beside them state the same results in plain DuckDB SQL over a view
named ``log_feed``; the test-suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import application_logs, compaction, graph, models, sketches
from sluice.operators import logs as ops
from sluice.session import scratch_dir, use_utc
from sluice.sources.tables import read_table


def _log(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "log_feed", list(columns) or None)


def error_lines_per_host_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, error lines and error share per host and UTC arrival hour.

    Columns: ``host, hour_start, lines, error_lines, error_share``.
    """
    return ops.error_lines_per_host_hour(_log(spark, folder, "line_id", "host", "ingested_at", "line"))


def feed_error_rate_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and error lines per feed and 10-minute window of emitter time.

    Columns: ``feed, window_start, lines, error_lines``.
    """
    return ops.feed_error_rate_by_event_time(_log(spark, folder, "line_id", "feed", "ts", "line"))


def top_error_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent distinct error lines: ``rank, line, n``."""
    return ops.top_error_lines(_log(spark, folder, "line_id", "line"))


def error_line_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per error line: count, first and last arrival, hosts: ``line, n, first_seen, last_seen, hosts``."""
    return ops.error_line_first_last_seen(_log(spark, folder, "line_id", "host", "ingested_at", "line"))


def new_error_lines_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Error lines first seen on each UTC day, with all their occurrences.

    Columns: ``day, new_lines, their_occurrences``.
    """
    return ops.new_error_lines_per_day(_log(spark, folder, "line_id", "ingested_at", "line"))


def error_incident_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, error lines split into incidents by 5 quiet minutes.

    Columns: ``host, incident_start, incident_end, n, distinct_lines``.
    """
    return ops.error_incident_sessions(_log(spark, folder, "line_id", "host", "ts", "line"))


def ingest_lag_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag per feed: late and clock-ahead lines, max and mean.

    Columns: ``feed, lines, late_lines, ahead_lines, max_lag_s, mean_lag_s``.
    """
    return ops.ingest_lag_by_feed(_log(spark, folder, "line_id", "feed", "ts", "ingested_at"))


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: feed, rows, distinct lines, copies, id and arrival ranges.

    Columns: ``landing_file, feed, row_count, lines, redelivered, first_line_id, last_line_id,
    first_arrival, last_arrival``.
    """
    return ops.landing_file_inventory(_log(spark, folder, "line_id", "feed", "landing_file", "ingested_at"))


def blank_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null, empty and blank lines per feed: ``feed, lines, null_lines, empty_lines, blank_lines``."""
    return ops.blank_line_audit(_log(spark, folder, "line_id", "feed", "line"))


def line_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per power-of-two length bucket: ``bucket, min_len, max_len, n, longest``."""
    return ops.line_length_histogram(_log(spark, folder, "line_id", "line"))


def error_template_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Error lines with digit runs masked: lines, texts and hosts per template.

    Columns: ``template, n, texts, hosts``.
    """
    return ops.error_template_counts(_log(spark, folder, "line_id", "host", "line"))


def dedup_log_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated feed as a parquet table (a fresh scratch folder by default) and read it back."""
    out = out or scratch_dir(spark, "clean-log-feed")
    ops.write_clean_log(_log(spark, folder), out)
    return spark.read.parquet(out)


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct lines and copies per feed and arrival day.

    Columns: ``feed, day, row_count, lines, redelivered, lines_with_copies``.
    """
    return ops.redelivery_report(_log(spark, folder, "line_id", "feed", "ingested_at"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Java single-space tokens of every line with their positions: ``line_id, pos, word``."""
    return ops.tokenize_lines(_log(spark, folder, "line_id", "line"))


def approx_distinct_lines_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lines and estimated distinct texts per host: ``host, lines, approx_texts``."""
    return sketches.approx_distinct_lines_per_host(_log(spark, folder, "line_id", "host", "line"))


def approx_line_length_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50/90/99th percentile of line length per feed: ``feed, lines, p50, p90, p99``."""
    return sketches.approx_line_length_percentiles(_log(spark, folder, "line_id", "feed", "line"))


def approx_ingest_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile lag per feed and day.

    Columns: ``feed, day, lines, p50_lag_s, p99_lag_s``.
    """
    return sketches.approx_ingest_lag_percentiles(_log(spark, folder, "line_id", "feed", "ts", "ingested_at"))


def approx_heavy_error_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Error lines making up at least 1% of all error lines: ``line, approx_n``."""
    return sketches.heavy_error_lines(_log(spark, folder, "line_id", "line"))


def sample_lines_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 1% sample of distinct lines: ``line_id, feed, line``."""
    return sketches.sample_lines_per_feed(_log(spark, folder, "line_id", "feed", "line"))


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines containing ERROR: ``line_id, line``."""
    return ops.filter_contains(_log(spark, folder, "line_id", "line"))


def filter_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines that are neither null nor empty: ``line_id, line``."""
    return ops.filter_non_empty(_log(spark, folder, "line_id", "line"))


def project_format(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null line with a period appended: ``line_id, formatted``."""
    return ops.project_format(_log(spark, folder, "line_id", "line"))


def batch_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines per arrival hour with a running total: ``window_end, n, running_n``."""
    return ops.record_count_per_window(_log(spark, folder, "line_id", "ingested_at"))


def feed_silent_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival gaps of at least 15 minutes per feed: ``feed, silent_from, silent_until, gap_s``."""
    return ops.feed_silent_periods(_log(spark, folder, "feed", "ingested_at"))


def watermark_loss_by_delay(spark: SparkSession, folder: str, delays_s: tuple[int, ...] = (0, 60, 600, 3600, 7200, 21600)) -> DataFrame:
    """Lines that a stream would drop as too late, per feed and watermark delay.

    Columns: ``feed, delay_s, lines, lost, lost_errors, max_lateness_s``.
    """
    return ops.watermark_loss(_log(spark, folder, "line_id", "feed", "ts", "ingested_at", "line"), delays_s)


def error_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts grouped into components that logged the same error line in the same minute.

    Columns: ``host, component, size``.
    """
    return graph.error_cooccurrence_components(_log(spark, folder, "line_id", "host", "ingested_at", "line"))


def log_template_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """A learned template for every line, with its cluster size.

    Columns: ``line_id, line, template, template_lines``.
    """
    return models.learn_templates(_log(spark, folder, "line_id", "line"))


def host_error_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every host-hour scored against the host's hourly error baseline.

    Columns: ``host, hour_start, lines, error_lines, expected, score, is_anomaly``.
    """
    return models.host_error_anomalies(_log(spark, folder, "line_id", "host", "ingested_at", "line"))


def error_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """One-step-ahead hourly error forecasts per feed, plus the next hour.

    Columns: ``feed, hour_start, error_lines, forecast``.
    """
    return models.forecast_error_counts(_log(spark, folder, "line_id", "feed", "ingested_at", "line"))


def landing_file_compaction(spark: SparkSession, folder: str, target_bytes: int = 100_000, out: str | None = None) -> DataFrame:
    """Rewrite each feed's landing files, day by day, as few files of about ``target_bytes``, and list the new files.

    Columns: ``feed, day, file_no, lines, bytes, first_line_id, last_line_id, landing_files``.
    """
    out = out or scratch_dir(spark, "compacted-landing-files")
    compaction.write_compacted(_log(spark, folder), out, target_bytes)
    return compaction.file_summary(spark.read.parquet(out))


def web_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Web requests per route and hour, how many failed and how long they took.

    Columns: ``method, route, hour_start, requests, failed, p50_ms, p95_ms, max_ms``.
    """
    return application_logs.web_request_report(_log(spark, folder, "line_id", "ts", "line"))


def stack_trace_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The code locations in logged stack traces, with the traces and hosts that each appears in.

    Columns: ``location, traces, top_traces, frames, hosts, first_seen, last_seen``.
    """
    return application_logs.stack_trace_hotspots(_log(spark, folder, "line_id", "host", "ingested_at", "line"))


# The same results stated in DuckDB SQL.  Copies are equal in every column, so
# ``SELECT DISTINCT`` over the needed columns is the same as one row per id.

ERROR_LINES_PER_HOST_HOUR_SQL = """
WITH d AS (SELECT DISTINCT line_id, host, ingested_at, line FROM log_feed)
SELECT host,
       ingested_at - to_microseconds(epoch_us(ingested_at) % 3600000000) AS hour_start,
       count(*) AS lines,
       count(*) FILTER (WHERE contains(line, 'ERROR')) AS error_lines,
       CAST(count(*) FILTER (WHERE contains(line, 'ERROR')) AS DOUBLE) / count(*) AS error_share
FROM d GROUP BY ALL
"""

FEED_ERROR_RATE_BY_EVENT_TIME_SQL = """
WITH d AS (SELECT DISTINCT line_id, feed, ts, line FROM log_feed WHERE ts IS NOT NULL)
SELECT feed, ts - to_microseconds(epoch_us(ts) % 600000000) AS window_start,
       count(*) AS lines, count(*) FILTER (WHERE contains(line, 'ERROR')) AS error_lines
FROM d GROUP BY ALL
"""

TOP_ERROR_LINES_SQL = """
WITH d AS (SELECT DISTINCT line_id, line FROM log_feed WHERE contains(line, 'ERROR')),
c AS (SELECT line, count(*) AS n FROM d GROUP BY line)
SELECT CAST(row_number() OVER (ORDER BY n DESC, line ASC) AS INTEGER) AS rank, line, n
FROM c ORDER BY n DESC, line ASC LIMIT 20
"""

ERROR_LINE_FIRST_LAST_SEEN_SQL = """
WITH d AS (SELECT DISTINCT line_id, line, host, ingested_at FROM log_feed WHERE contains(line, 'ERROR'))
SELECT line, count(*) AS n, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       count(DISTINCT host) AS hosts
FROM d GROUP BY line
"""

NEW_ERROR_LINES_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT line_id, line, ingested_at FROM log_feed WHERE contains(line, 'ERROR')),
l AS (SELECT line, count(*) AS n, min(ingested_at) AS f FROM d GROUP BY line)
SELECT DATE '1970-01-01' + CAST(epoch_us(f) // 86400000000 AS INTEGER) AS day,
       count(*) AS new_lines, CAST(sum(n) AS BIGINT) AS their_occurrences
FROM l GROUP BY 1
"""

ERROR_INCIDENT_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT line_id, host, ts, line FROM log_feed
           WHERE contains(line, 'ERROR') AND host IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 300000000 THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY host ORDER BY ts, line_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY host ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT host, min(ts) AS incident_start, max(ts) AS incident_end, count(*) AS n,
       count(DISTINCT line) AS distinct_lines
FROM s GROUP BY host, sid
"""

INGEST_LAG_BY_FEED_SQL = """
WITH d AS (SELECT DISTINCT line_id, feed, ts, ingested_at FROM log_feed WHERE ts IS NOT NULL),
l AS (SELECT feed, CAST(epoch_us(ingested_at) - epoch_us(ts) AS DOUBLE) / 1000000 AS lag FROM d)
SELECT feed, count(*) AS lines, count(*) FILTER (WHERE lag > 600) AS late_lines,
       count(*) FILTER (WHERE lag < 0) AS ahead_lines, max(lag) AS max_lag_s, avg(lag) AS mean_lag_s
FROM l GROUP BY feed
"""

LANDING_FILE_INVENTORY_SQL = """
SELECT landing_file, min(feed) AS feed, count(*) AS row_count, count(DISTINCT line_id) AS lines,
       count(*) - count(DISTINCT line_id) AS redelivered, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id, min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival
FROM log_feed GROUP BY landing_file
"""

BLANK_LINE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT line_id, feed, line FROM log_feed)
SELECT feed, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE length(line) = 0) AS empty_lines,
       count(*) FILTER (WHERE length(line) > 0
                        AND length(translate(line, ' ' || chr(9) || chr(13) || chr(10), '')) = 0) AS blank_lines
FROM d GROUP BY feed
"""

LINE_LENGTH_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT line_id, line FROM log_feed WHERE line IS NOT NULL),
l AS (SELECT length(line) AS len FROM d),
b AS (SELECT len, CASE WHEN len = 0 THEN 0 ELSE length(bin(len)) END AS bucket FROM l)
SELECT CAST(bucket AS INTEGER) AS bucket,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE 1 << (bucket - 1) END AS INTEGER) AS min_len,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE (1 << bucket) - 1 END AS INTEGER) AS max_len,
       count(*) AS n, CAST(max(len) AS INTEGER) AS longest
FROM b GROUP BY bucket
"""

ERROR_TEMPLATE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT line_id, line, host FROM log_feed WHERE contains(line, 'ERROR'))
SELECT regexp_replace(line, '[0-9]+', '#', 'g') AS template, count(*) AS n,
       count(DISTINCT line) AS texts, count(DISTINCT host) AS hosts
FROM d GROUP BY 1
"""

DEDUP_LOG_FEED_SQL = """
SELECT DISTINCT line_id, feed, host, landing_file, ts, ingested_at, line FROM log_feed
"""

REDELIVERY_REPORT_SQL = """
WITH c AS (SELECT feed, DATE '1970-01-01' + CAST(epoch_us(ingested_at) // 86400000000 AS INTEGER) AS day,
                  line_id, count(*) AS c
           FROM log_feed GROUP BY ALL)
SELECT feed, day, CAST(sum(c) AS BIGINT) AS row_count, count(*) AS lines,
       CAST(sum(c) - count(*) AS BIGINT) AS redelivered, count(*) FILTER (WHERE c > 1) AS lines_with_copies
FROM c GROUP BY feed, day
"""

TOKENIZE_LINES_SQL = """
WITH d AS (SELECT DISTINCT line_id, line FROM log_feed WHERE line IS NOT NULL),
t AS (SELECT line_id,
             CASE WHEN line = '' THEN ['']
                  WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(rtrim(line, ' '), ' ') END AS toks
      FROM d)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t
"""


FILTER_CONTAINS_SQL = "SELECT DISTINCT line_id, line FROM log_feed WHERE contains(line, 'ERROR')"

FILTER_NON_EMPTY_SQL = "SELECT DISTINCT line_id, line FROM log_feed WHERE length(line) > 0"

PROJECT_FORMAT_SQL = "SELECT DISTINCT line_id, line || '.' AS formatted FROM log_feed WHERE line IS NOT NULL"

BATCH_RECORD_COUNT_SQL = """
WITH d AS (SELECT DISTINCT line_id, ingested_at FROM log_feed),
w AS (SELECT ingested_at - to_microseconds(epoch_us(ingested_at) % 3600000000) + INTERVAL 1 HOUR AS window_end,
             count(*) AS n FROM d GROUP BY 1)
SELECT window_end, n, CAST(sum(n) OVER (ORDER BY window_end) AS BIGINT) AS running_n FROM w
"""

FEED_SILENT_PERIODS_SQL = """
WITH a AS (SELECT DISTINCT feed, ingested_at FROM log_feed),
n AS (SELECT feed, ingested_at, lead(ingested_at) OVER (PARTITION BY feed ORDER BY ingested_at) AS nxt FROM a)
SELECT feed, ingested_at AS silent_from, nxt AS silent_until,
       CAST(epoch_us(nxt) - epoch_us(ingested_at) AS DOUBLE) / 1000000 AS gap_s
FROM n WHERE epoch_us(nxt) - epoch_us(ingested_at) >= 900000000
"""

WATERMARK_LOSS_BY_DELAY_SQL = """
WITH l AS (SELECT DISTINCT line_id, feed, ts, ingested_at, coalesce(contains(line, 'ERROR'), false) AS err FROM log_feed WHERE ts IS NOT NULL),
a AS (SELECT feed, err, greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY epoch_us(ingested_at)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0), 0) AS late FROM l),
d AS (SELECT unnest(CAST([0, 60, 600, 3600, 7200, 21600] AS BIGINT[])) AS delay_s)
SELECT feed, delay_s, count(*) AS lines, count(*) FILTER (WHERE late > delay_s * 1000000) AS lost,
       count(*) FILTER (WHERE err AND late > delay_s * 1000000) AS lost_errors, max(late) / 1000000 AS max_lateness_s
FROM a, d GROUP BY feed, delay_s
"""

WEB_REQUEST_REPORT_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, ts, line FROM log_feed WHERE ts IS NOT NULL),
q AS (SELECT ts, string_split(regexp_extract(line, '(?:^|\x20)([A-Z]+\x20/[^\x20]*\x20[0-9]{3}\x20[0-9]{1,9}ms)$', 1), ' ') AS w FROM l),
r AS (SELECT w[1] AS method, ts - to_microseconds(epoch_us(ts) % 3600000000) AS hour_start, CAST(w[3] AS INTEGER) AS status,
             array_to_string(list_transform(string_split(w[2], '/'), lambda p: CASE WHEN regexp_full_match(p, '[0-9]+') THEN '#' ELSE p END), '/') AS route,
             CAST(replace(w[4], 'ms', '') AS BIGINT) AS ms FROM q WHERE len(w) = 4),
n AS (SELECT *, row_number() OVER (PARTITION BY method, route, hour_start ORDER BY ms) AS rn,
             count(*) OVER (PARTITION BY method, route, hour_start) AS total FROM r)
SELECT method, route, hour_start, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS failed,
       min(ms) FILTER (WHERE rn * 2 >= total) AS p50_ms, min(ms) FILTER (WHERE rn * 20 >= total * 19) AS p95_ms, max(ms) AS max_ms
FROM n GROUP BY method, route, hour_start
"""

STACK_TRACE_HOTSPOTS_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, host, ingested_at, line FROM log_feed WHERE line IS NOT NULL),
f AS (SELECT line_id, host, ingested_at, list_filter(list_transform(string_split(line, chr(10)), lambda p: trim(p, ' ' || chr(9) || chr(13))),
             lambda p: starts_with(p, 'at ') AND contains(p, '(') AND ends_with(p, ')')) AS frames FROM l),
e AS (SELECT line_id, host, ingested_at, frames[1] AS top, unnest(frames) AS frame FROM f)
SELECT substr(frame, 4) AS location, count(DISTINCT line_id) AS traces, count(DISTINCT line_id) FILTER (WHERE frame = top) AS top_traces,
       count(*) AS frames, count(DISTINCT host) AS hosts, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM e GROUP BY frame
"""

LANDING_FILE_COMPACTION_SQL = """
WITH l AS (SELECT DISTINCT line_id, feed, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, landing_file, coalesce(strlen(line), 0) + 1 AS size FROM log_feed),
f AS (SELECT *, coalesce(sum(size) OVER (PARTITION BY feed, day ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 100000 AS file_no FROM l)
SELECT feed, day, CAST(file_no AS BIGINT) AS file_no, count(*) AS lines, CAST(sum(size) AS BIGINT) AS bytes,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(DISTINCT landing_file) AS landing_files
FROM f GROUP BY feed, day, file_no
"""
