"""Learned views of the log feed: line templates, per-host error baselines and error forecasts.

* :func:`learn_templates` -- clusters lines by their frequent words, in the
  spirit of the Simple Logfile Clustering Tool (Vaarandi, 2003): a word at a
  given position of lines with the same token count is *constant* when it
  occurs in enough lines; every other word is a variable ``<*>``.  A line's
  template is its constants with variables and digits masked.  Everything is
  counting; no patterns are written by hand.
* :func:`host_error_anomalies` -- each host's normal hourly error count
  (mean and spread over its active hours, quiet hours included) and a score
  for every host-hour.
* :func:`forecast_error_counts` -- Holt's linear exponential smoothing over
  each feed's hourly error counts, with bursts clipped and the smoothing
  parameters fitted per feed, one-step-ahead for every hour and for the
  next hour.  The series of one feed is small (one row per hour, not per
  line), so it is fitted in pandas via ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import text as tx
from sluice.functions import time as tm
from sluice.operators.dedup import distinct_lines
from sluice.session import checkpoint_root, ship_package

VARIABLE = "<*>"
HOUR = tm.MICROS["h"]


def learn_templates(log: DataFrame, support: float = 0.001, min_lines: int = 5) -> DataFrame:
    """``line_id, line, template, template_lines`` for every distinct non-null line.

    Runs of digits are variable everywhere, so lines are first counted by the
    text around them.  A (token count, position, word) triple is constant when
    at least ``max(min_lines, support * lines)`` lines carry it.
    """
    lines = distinct_lines(log.where(F.col("line").isNotNull()), "line")
    lines = lines.withColumn("words", tx.java_space_split(F.regexp_replace("line", "[0-9]+", VARIABLE)))
    checkpoint_root(log.sparkSession)
    shapes = lines.groupBy("words").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    threshold = F.greatest(F.lit(float(min_lines)), shapes.select(F.sum("n")).scalar() * F.lit(support))
    counts = (
        shapes.select("n", F.size("words").alias("n_tok"), F.posexplode("words").alias("pos", "word"))
        .groupBy("n_tok", "pos", "word").agg(F.sum("n").alias("c"))
    )
    # Constants by position for each token count.  Each is in a share of all lines, so there are few: they are broadcast.
    constants = (
        counts.where(F.col("c") >= threshold)
        .groupBy("n_tok", "pos").agg(F.collect_list("word").alias("constant"))
        .groupBy("n_tok").agg(F.map_from_entries(F.collect_list(F.struct("pos", "constant"))).alias("constants"))
    )
    masked = F.transform(
        "words", lambda word, pos: F.when(F.array_contains(F.col("constants")[pos], word), word).otherwise(F.lit(VARIABLE))
    )
    templated = lines.withColumn("n_tok", F.size("words")).join(F.broadcast(constants), "n_tok", "left").select(
        "line_id", "line", F.concat_ws(" ", masked).alias("template")
    )
    sizes = templated.groupBy("template").agg(F.count(F.lit(1)).alias("template_lines"))
    return templated.join(sizes, "template").select("line_id", "line", "template", "template_lines")


def host_hour_counts(log: DataFrame) -> DataFrame:
    """``host, hour_start, lines, error_lines`` for every hour of each host's active span (quiet hours as 0)."""
    rows = distinct_lines(
        log.where(F.col("host").isNotNull()),
        "host", tm.floor_time("ingested_at", HOUR).alias("hour_start"), tx.is_error_line("line").alias("err"),
    )
    counts = rows.groupBy("host", "hour_start").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("err").alias("error_lines")
    )
    span = counts.groupBy("host").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select("host", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.join(counts, ["host", "hour_start"], "left").select(
        "host", "hour_start",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("error_lines", F.lit(0)).cast("bigint").alias("error_lines"),
    )


def host_error_anomalies(log: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score every host-hour against the host's own hourly error baseline.

    ``expected`` is the host's mean hourly error count; the spread is the
    larger of its standard deviation and the Poisson spread ``sqrt(mean)``
    (at least 1), so a quiet host does not flag a single error.  ``score`` is
    ``(error_lines - expected) / spread``; ``is_anomaly`` when it reaches
    ``threshold``.
    """
    hh = host_hour_counts(log)
    base = hh.groupBy("host").agg(
        F.avg("error_lines").alias("expected"), F.stddev_pop("error_lines").alias("sd"), F.count(F.lit(1)).alias("hours")
    )
    spread = F.greatest(F.col("sd"), F.sqrt("expected"), F.lit(1.0))
    scored = hh.join(base, "host").withColumn("score", (F.col("error_lines") - F.col("expected")) / spread)
    return scored.select(
        "host", "hour_start", "lines", "error_lines", "expected", "score",
        (F.col("score") >= threshold).alias("is_anomaly"),
    )


FORECAST_SCHEMA = "feed string, hour_start timestamp, error_lines long, forecast double"


# Smoothing parameters tried per feed; the pair with the smallest one-step-ahead
# absolute error over the feed's own history is used.
HOLT_GRID = [(a, b) for a in (0.01, 0.02, 0.05, 0.1, 0.2, 0.3) for b in (0.0, 0.02, 0.1)]


def holt_forecast(values: np.ndarray, alpha: float = 0.1, beta: float = 0.02, clip: float | None = 3.0) -> np.ndarray:
    """One-step-ahead forecasts for ``values`` plus one for the step after the last (length n + 1).

    Holt's linear smoothing of level and trend.  With ``clip``, each new value
    is first limited to ``clip`` times the running mean absolute forecast
    error around the forecast, so a burst moves the level only a little.  The
    forecast for step 0 is the first value itself; forecasts never go below 0.
    """
    n = len(values)
    out = np.empty(n + 1)
    if n == 0:
        return out
    level, trend, dev = float(values[0]), 0.0, 0.0
    out[0] = level
    for i in range(n):
        if i > 0:
            v = float(values[i])
            if clip is not None:
                expected = level + trend
                limit = clip * max(dev, 1.0)
                v = min(max(v, expected - limit), expected + limit)
                dev = 0.9 * dev + 0.1 * abs(float(values[i]) - expected)
            prev = level
            level = alpha * v + (1 - alpha) * (level + trend)
            trend = beta * (level - prev) + (1 - beta) * trend
        out[i + 1] = max(level + trend, 0.0)
    return out


def fit_holt(values: np.ndarray, grid=HOLT_GRID) -> tuple[float, float]:
    """The (alpha, beta) of ``grid`` with the smallest mean absolute one-step-ahead error on ``values``."""
    if len(values) < 3:
        return grid[0]
    errors = [np.abs(holt_forecast(values, a, b)[1:-1] - values[1:]).mean() for a, b in grid]
    return grid[int(np.argmin(errors))]


def _fit_feed(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("hour_start")
    y = pdf["error_lines"].to_numpy(dtype=float)
    f = holt_forecast(y, *fit_holt(y))
    next_hour = pdf["hour_start"].iloc[-1] + pd.Timedelta(hours=1)
    hours = pd.concat([pdf["hour_start"], pd.Series([next_hour])], ignore_index=True)
    actual = pd.concat([pdf["error_lines"].astype("Int64"), pd.Series([pd.NA], dtype="Int64")], ignore_index=True)
    return pd.DataFrame({"feed": pdf["feed"].iloc[0], "hour_start": hours, "error_lines": actual, "forecast": f})


def hourly_error_counts(log: DataFrame) -> DataFrame:
    """``feed, hour_start, error_lines`` for every hour of each feed's span (hours without errors as 0)."""
    rows = distinct_lines(
        log, "feed", tm.floor_time("ingested_at", HOUR).alias("hour_start"), tx.is_error_line("line").alias("err")
    )
    counts = rows.groupBy("feed", "hour_start").agg(F.count_if("err").alias("error_lines"))
    span = counts.groupBy("feed").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select("feed", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.join(counts, ["feed", "hour_start"], "left").select(
        "feed", "hour_start", F.coalesce("error_lines", F.lit(0)).cast("bigint").alias("error_lines")
    )


def forecast_error_counts(log: DataFrame) -> DataFrame:
    """Per feed and hour: actual error lines and the forecast made before the hour; plus the next hour."""
    ship_package(log.sparkSession)
    return hourly_error_counts(log).groupBy("feed").applyInPandas(_fit_feed, FORECAST_SCHEMA)
