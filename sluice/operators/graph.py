"""Connected components by iterative minimum-label propagation.

Each vertex starts with the smallest id among itself and its neighbours as
label; every round, each vertex takes the smallest label among itself and its
neighbours, and then the label which that vertex had (pointer jumping), which
halves the remaining distance each round so even a long chain settles in a
logarithmic number of rounds.  When no label changes, every vertex holds the
smallest id of its component.  Each round is two joins with the same labels
and an aggregation; the labels are checkpointed every round (to the shared
``spark.checkpoint.dir``) so lineage stays short and a lost executor only
repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import text as tx
from sluice.functions import time as tm
from sluice.operators.dedup import distinct_lines
from sluice.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``v, component`` for vertices ``v`` and undirected edges ``src, dst``."""
    spark = vertices.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    start = vertices.select("v", F.col("v").alias("label")).union(both)
    labels = start.groupBy("v").agg(F.least("v", F.min("label")).alias("label")).checkpoint()
    while True:
        known = labels.select("v", "label")
        offers = both.join(known.toDF("src", "label"), "src").select(F.col("dst").alias("v"), "label", F.lit(None).alias("old"))
        hop = known.withColumn("old", F.col("label")).union(offers).groupBy("v").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        jumped = hop.join(known.toDF("label", "next"), "label", "left").select("v", F.least("label", "next").alias("label"), "old")
        labels = jumped.checkpoint()
        # The old label stands beside the new one, so the test for changes needs no join.
        if labels.where("label != old").isEmpty():
            return labels.select("v", F.col("label").alias("component"))


def error_cooccurrence_components(log: DataFrame) -> DataFrame:
    """Hosts linked when they logged the same error line in the same UTC minute, grouped into components.

    A group of hosts sharing (line, minute) is linked as a star to its
    smallest host -- never as all pairs -- which keeps the same components.
    Each group holds at most one row per host, so its size is bounded by the
    number of hosts however hot the line is.
    """
    rows = distinct_lines(log.where(F.col("host").isNotNull() & tx.is_error_line("line")), "host", "ingested_at", "line")
    groups = rows.select(
        "host", "line", tm.floor_time("ingested_at", tm.MICROS["min"]).alias("minute")
    ).distinct()
    hub = F.min("host").over(Window.partitionBy("line", "minute"))
    edges = groups.withColumn("hub", hub).where(F.col("host") != F.col("hub")).select(
        F.col("host").alias("src"), F.col("hub").alias("dst")
    ).distinct()
    vertices = rows.select(F.col("host").alias("v"))
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("v").alias("host"), "component", "size")
