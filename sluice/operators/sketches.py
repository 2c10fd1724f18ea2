"""Approximate aggregates and sampling with fixed memory per group.

Sketches merge map-side: a distinct count ships one HyperLogLog register array
per group and partition, ``percentile_approx`` one bounded quantile summary, so
a hot group costs no more shuffle than a cold one.  Copies are dropped first;
texts and keys take part as hashes, which keeps them out of that shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import time as tm
from sluice.operators.dedup import distinct_lines, distinct_records
from sluice.operators.logs import error_lines

# Registers of the distinct-count sketches, as a power of two: 2^14 keep the standard error under 1%.
DISTINCT_BITS = 14
# Accuracy of the quantile summaries: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000
# Lines tracked by the frequent-items sketch; counts err by about 0.1% of all error lines at most.
HEAVY_TRACKED = 2048


def approx_distinct_lines_per_host(log: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Per host (null hosts together): exact distinct line ids and estimated distinct texts."""
    rows = distinct_lines(log.where(F.col("line").isNotNull()), "host", F.xxhash64("line").alias("text"))
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_estimate(F.hll_sketch_agg("text", bits)).alias("approx_texts")
    )


def approx_distinct_keys_per_topic(records: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Per topic and UTC day of producer time: exact keyed records and estimated distinct keys."""
    keyed = records.where(F.col("key").isNotNull())
    rows = distinct_records(keyed, tm.utc_date("timestamp").alias("day"), F.xxhash64("key").alias("key_hash"))
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_estimate(F.hll_sketch_agg("key_hash", bits)).alias("approx_keys")
    )


def approx_line_length_percentiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per feed: line count and approximate 50th, 90th and 99th percentile of line length."""
    rows = distinct_lines(log.where(F.col("line").isNotNull()), "feed", F.length("line").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("feed").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "feed",
        "lines",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_ingest_lag_percentiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per feed and UTC arrival day: lines and approximate median and 99th percentile lag."""
    rows = distinct_lines(
        log.where(F.col("ts").isNotNull()),
        "feed",
        tm.utc_date("ingested_at").alias("day"),
        tm.lag_seconds("ingested_at", "ts").alias("lag"),
    )
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return rows.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "feed",
        "day",
        "lines",
        F.col("q")[0].alias("p50_lag_s"),
        F.col("q")[1].alias("p99_lag_s"),
    )


def heavy_error_lines(log: DataFrame, share: float = 0.01, tracked: int = HEAVY_TRACKED) -> DataFrame:
    """Error lines making up at least ``share`` of all distinct error lines, with estimated counts.

    One pass over the distinct error lines keeps a frequent-items sketch of
    ``tracked`` lines per task.  At most ``1 / share`` lines can be heavy, so
    asking for twice as many leaves room for the error of the estimates.
    """
    wanted = math.ceil(2 / share)
    if tracked < 2 * wanted:
        raise ValueError("track at least 4 / share lines, so that estimates stay well within the share")
    found = error_lines(log).agg(F.expr(f"approx_top_k(line, {wanted}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    top = found.select("total", F.explode("top").alias("t"))
    return top.where(F.col("t.count") >= F.col("total") * share).select("t.item", "t.count").toDF("line", "approx_n")


def sample_lines_per_feed(log: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of distinct lines, decided by ``seed`` and ``line_id`` alone.

    The keep decision is a 53-bit uniform number taken from a 64-bit hash of
    the seed and id, so reruns and runs over more data keep the same lines.
    The sample is taken before the dedup shuffle, so only kept rows move.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col("line_id"))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    kept = log.where(u < F.lit(rate))
    return distinct_lines(kept, "feed", "line").select("line_id", "feed", "line")
