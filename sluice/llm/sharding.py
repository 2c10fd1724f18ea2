"""Place records in weighted shards by rendezvous hashing.

Each shard draws a score from the record's key; the highest score wins.  A
shard's scores do not depend on the other shards, so one shard more takes
records only into itself, and a removed shard's records spread over the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import saved

#: Rows that are numbered in one go, as long as there are no more groups than ``MAX_GROUPS``.
GROUP_ROWS = 20_000
MAX_GROUPS = 65_536


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """Shard, from 0, of the record with this ``key``; a shard's share of the keys follows its weight.

    Equal keys share a shard, null keys too.
    """

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / float(1 << 53)
        return F.struct((F.lit(float(weight)) / -F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def placed(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the number of UTF-8 bytes of the text and one more;
    ``grown_shard`` is the shard with one more shard of mean weight; ``slot``
    numbers a shard's rows from 0 without gaps.  Slots go by a hash of the row,
    so reruns agree; rows that are equal in all columns may swap theirs.  A
    null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of("doc_id", weights).alias("shard"), shard_of("doc_id", [*weights, sum(weights) / len(weights)]).alias("grown_shard"),
    )
    rows = saved(rows, "shard-rows")
    groups = min(rows.count() // (GROUP_ROWS * len(weights)) + 1, MAX_GROUPS)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "group").count().select("shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32", "size")
    rows = rows.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "group"])
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
