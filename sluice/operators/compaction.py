"""Rewriting many small landing files as few files of similar size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import time as tm

#: Line ids of which each task adds up sizes.
ID_BLOCK = 1 << 20


def write_compacted(log: DataFrame, out: str, target_bytes: int, block: int = ID_BLOCK) -> None:
    """Write every distinct line once, all columns unchanged, to ``out`` in files of about ``target_bytes`` of text.

    Lines are grouped by feed and UTC day of arrival and stay in order of
    ``line_id``, within a file and from file to file.  A line's place follows
    from the size of all lines before it: a running sum within a block of ids,
    plus that of the blocks before, so a large feed's day is not sorted in one
    task.
    """
    group = ["for_feed", "for_day"]
    size = (F.coalesce(F.octet_length("line"), F.lit(0)) + 1).cast("bigint")
    rows = log.dropDuplicates(["line_id"]).select("*", F.col("feed").alias("for_feed"), tm.utc_date("ingested_at").alias("for_day"))
    rows = rows.withColumn("_size", size).withColumn("_block", F.expr(f"line_id div {block}"))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*group, "_block").agg(F.sum("_size").alias("total"))
    blocks = blocks.withColumn("start", F.coalesce(F.sum("total").over(earlier(group, "_block")), F.lit(0))).alias("b")
    rows = rows.withColumn("_before", F.coalesce(F.sum("_size").over(earlier([*group, "_block"], "line_id")), F.lit(0))).alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*group, "_block")]
    placed = rows.join(blocks, same).select(*(f"r.{c}" for c in (*log.columns, *group)), F.expr(f"(_before + start) div {target_bytes}").alias("file_no"))
    folders = [*group, "file_no"]
    placed.repartition(*folders).sortWithinPartitions(*folders, "line_id").write.partitionBy(*folders).parquet(out)


def file_summary(files: DataFrame) -> DataFrame:
    """Per file that :func:`write_compacted` wrote: lines, bytes, range of ids and the landing files it stands for."""
    return files.groupBy("feed", tm.utc_date("ingested_at").alias("day"), F.col("file_no").cast("bigint").alias("file_no")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce(F.octet_length("line"), F.lit(0)) + 1).alias("bytes"),
        F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"), F.count_distinct("landing_file").alias("landing_files"),
    )
