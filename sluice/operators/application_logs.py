"""Reports on what applications write into their log lines: web requests and stack traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import time as tm
from sluice.operators.dedup import distinct_lines

#: The end of a request's line: method, path, status and duration.
REQUEST = r"(?:\A|\x20)([A-Z]+\x20/[^\x20]*\x20[0-9]{3}\x20[0-9]{1,9}ms)\z"


def web_request_report(log: DataFrame) -> DataFrame:
    """Per method, route and hour of emitter time: requests, failed ones and how long they took.

    Only requests are shuffled, cut down to a few words.  Durations are
    counted before they are ranked, so a busy route is as many rows as it has
    distinct durations.
    """
    words = F.split(F.regexp_extract("line", REQUEST, 1), " ")
    rows = log.where(F.col("ts").isNotNull() & F.col("line").rlike(REQUEST))
    rows = distinct_lines(rows, words.alias("words"), tm.floor_time("ts", tm.MICROS["h"]).alias("hour_start"))
    route = F.regexp_replace(F.col("words")[1], r"(?<=/)[0-9]+(?=/|\z)", "#")
    group = ["method", "route", "hour_start"]
    counts = rows.select(
        F.col("words")[0].alias("method"), route.alias("route"), "hour_start",
        (F.col("words")[2] >= "400").alias("failed"), F.rtrim(F.col("words")[3], F.lit("ms")).cast("bigint").alias("ms"),
    ).groupBy(*group, "ms").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failed"))
    whole = Window.partitionBy(*group)
    until = whole.orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("until", F.sum("n").over(until)).withColumn("total", F.sum("n").over(whole))
    at_least = lambda percent: F.min(F.when(F.col("until") * 100 >= F.col("total") * percent, F.col("ms")))
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("requests"), F.sum("failed").alias("failed"),
        at_least(50).alias("p50_ms"), at_least(95).alias("p95_ms"), F.max("ms").alias("max_ms"),
    )


def stack_trace_hotspots(log: DataFrame) -> DataFrame:
    """Per code location in stack traces: traces, traces that begin there, frames, hosts, first and last arrival.

    Frames are counted within their trace first.  That needs no second
    shuffle, and recursion of any depth is one row from there on.
    """
    lines = distinct_lines(log.where(F.col("line").contains("at ")), "host", "ingested_at", "line")
    pieces = F.transform(F.split("line", "\n"), lambda piece: F.btrim(piece, F.lit(" \t\r")))
    frames = F.filter(pieces, lambda piece: piece.startswith("at ") & piece.contains("(") & piece.endswith(")"))
    rows = lines.select("line_id", "host", "ingested_at", F.posexplode(frames).alias("pos", "frame"))
    traces = rows.groupBy("line_id", F.substring("frame", 4, 1 << 30).alias("location")).agg(
        F.count(F.lit(1)).alias("frames"), (F.min("pos") == 0).alias("on_top"), F.first("host").alias("host"), F.first("ingested_at").alias("at")
    )
    hosts = traces.groupBy("location", "host").agg(
        F.count(F.lit(1)).alias("traces"), F.count_if("on_top").alias("top_traces"), F.sum("frames").alias("frames"), F.min("at").alias("lo"), F.max("at").alias("hi")
    )
    return hosts.groupBy("location").agg(
        F.sum("traces").alias("traces"), F.sum("top_traces").alias("top_traces"), F.sum("frames").alias("frames"),
        F.count("host").alias("hosts"), F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"),
    )
