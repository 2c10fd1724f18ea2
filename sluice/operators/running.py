"""Running totals over an ordered series without a single-partition window.

``sum(n) OVER (ORDER BY t)`` with no partition key sorts the whole series in
one task.  Here the series is cut into time blocks: a running sum inside each
block, plus the total of all earlier blocks from a small window over
per-block sums (one row per block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def running_sum(df: DataFrame, order_ts: str, value: str, out: str, block_us: int = DAY_US) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` over all rows with ``order_ts`` up to this row's."""
    rows = df.withColumn("_blk", F.expr(f"unix_micros({order_ts}) div {block_us}"))
    w_in = Window.partitionBy("_blk").orderBy(order_ts).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in", F.sum(value).over(w_in))
    blocks = rows.groupBy("_blk").agg(F.sum(value).alias("_bs"))
    w_b = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.withColumn("_carry", F.coalesce(F.sum("_bs").over(w_b), F.lit(0))).select("_blk", "_carry")
    return rows.join(carry, "_blk").withColumn(out, (F.col("_in") + F.col("_carry")).cast("bigint")).drop(
        "_blk", "_in", "_carry"
    )
