"""Jobs over the retrying custom line source (``format("linefeed")``).

* :func:`start_running_word_count` -- every token of every non-empty line,
  counted since the start (state in the checkpoint), each batch's changed
  count records written as JSON Lines.
* :func:`start_echo_count` -- every non-null line with a period appended,
  printed per batch, and counted per 200-millisecond arrival window with a
  running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import text as tx
from sluice.operators.running import running_sum
from sluice.session import path_exists
from sluice.sources import line_feed
from sluice.streaming import sinks
from sluice.streaming.logs import TRIGGER, start_writer, of_distinct_lines
from sluice.streaming.memory import KeyedTable, summed


def read_feed(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """Lines of the feed files in ``folder``; the lists of files already read are kept in ``checkpoint``."""
    line_feed.register(spark)
    return spark.readStream.format("linefeed").option("path", folder).option("consumed", f"{checkpoint}/consumed").load()


@of_distinct_lines
def count_records(log: DataFrame) -> DataFrame:
    """``sumCnt, strContent`` for every token of every non-null, non-empty line."""
    kept = log.where(F.col("line").isNotNull() & (F.length("line") > 0))
    words = kept.select(F.explode(tx.java_space_split("line")).alias("strContent"))
    return words.groupBy("strContent").agg(F.count(F.lit(1)).alias("sumCnt")).where(F.col("sumCnt") > 0).select(
        "sumCnt", "strContent"
    )


def start_running_word_count(spark, feed_dir, out, checkpoint, trigger=TRIGGER, preview_rows=sinks.PREVIEW_ROWS):
    """Count every word since the start; each batch writes the records of the words that it has, as JSON Lines.

    The counts of all words are kept in buckets in ``checkpoint``.
    """
    table = KeyedTable(f"{checkpoint}/words", f"{checkpoint}/words/lists", ["strContent"])

    def write(rows: DataFrame, batch_id: int) -> None:
        table.update(count_records.distinct(rows), batch_id, summed(["strContent"], "sumCnt"))
        counts = table.read(rows.sparkSession, "sumCnt bigint, strContent string, batch bigint", batch_id)
        sinks.batch_writer(out, preview_rows, fmt="json")(counts.where(F.col("batch") == batch_id).drop("batch"), batch_id)

    return start_writer(read_feed(spark, feed_dir, checkpoint), write, checkpoint, trigger, "receiver_word_count")


def read_running_word_count(spark: SparkSession, out: str) -> DataFrame:
    batches = sinks.read_batches(spark, out, fmt="json", schema="sumCnt long, strContent string, batch_id int")
    return sinks.resolve_latest(batches, ["strContent"]).select("sumCnt", "strContent")


@of_distinct_lines
def formatted_lines(log: DataFrame) -> DataFrame:
    """Every non-null line followed by a period, with its arrival time."""
    kept = log.where(F.col("line").isNotNull())
    return kept.select(F.format_string("%s.", "line").alias("formatted"), "ingested_at")


def _batch_counts(batch_ms: int):
    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.window("ingested_at", f"{batch_ms} milliseconds").alias("b")).agg(
            F.count(F.lit(1)).alias("n")
        ).select(F.col("b.end").alias("batch_end"), "n")
    return per_batch


def start_echo_count(spark, feed_dir, out, checkpoint, batch_ms=200, trigger=TRIGGER, preview_rows=sinks.PREVIEW_ROWS):
    per_batch = _batch_counts(batch_ms)

    def write(rows: DataFrame, batch_id: int) -> None:
        path = sinks.batch_path(out, batch_id)
        if path_exists(f"{path}/_SUCCESS"):
            return
        lines = formatted_lines.distinct(rows)
        if preview_rows:
            lines.select("formatted").show(preview_rows, truncate=False)
        per_batch(lines).write.mode("overwrite").parquet(path)

    return start_writer(read_feed(spark, feed_dir, checkpoint), write, checkpoint, trigger, "receiver_echo_count")


def read_echo_count(spark: SparkSession, out: str) -> DataFrame:
    """Kept lines per window, summed over micro-batches, with the running total."""
    per_window = sinks.resolve_sums(sinks.read_batches(spark, out), ["batch_end"], ["n"])
    return running_sum(per_window, "batch_end", "n", "running_n").select("batch_end", "n", "running_n")


# The same results stated in DuckDB SQL over a view named log_feed.

RECEIVER_RUNNING_WORD_COUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_feed WHERE line IS NOT NULL AND length(line) > 0),
t AS (SELECT unnest(CASE WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS strContent FROM d)
SELECT count(*) AS sumCnt, strContent FROM t GROUP BY strContent
"""

RECEIVER_ECHO_COUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_feed WHERE line IS NOT NULL),
b AS (SELECT ingested_at - to_microseconds(epoch_us(ingested_at) % 200000) + INTERVAL 200 MILLISECOND AS batch_end,
             count(*) AS n FROM d GROUP BY 1)
SELECT batch_end, n, CAST(sum(n) OVER (ORDER BY batch_end) AS BIGINT) AS running_n FROM b
"""
