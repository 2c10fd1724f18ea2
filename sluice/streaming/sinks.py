"""Idempotent sinks for micro-batch output and readers that resolve it.

``foreachBatch`` output is written to ``<out>/batch_id=<id>``.  A batch
replayed after a failure finds its folder complete (``_SUCCESS`` present)
and writes nothing; only an unfinished attempt of that same batch is
rewritten.  So a replay never adds rows.  Readers then resolve the folders:

* update mode: the row from the highest batch wins per key;
* complete mode: the highest batch holds the whole result;
* per-batch partial sums: counts add up across batches.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import path_exists, ship_package

PREVIEW_ROWS = 10


def batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def batch_writer(
    out: str,
    preview_rows: int = PREVIEW_ROWS,
    fmt: str = "parquet",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    partition_by: tuple[str, ...] = (),
):
    """A ``foreachBatch`` function writing each batch to its own folder and printing a preview."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(out, batch_id)
        if path_exists(f"{path}/_SUCCESS"):
            return
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").partitionBy(*partition_by).format(fmt).save(path)
        if preview_rows:
            print(f"-- batch {batch_id}")
            batch.sparkSession.read.format(fmt).load(path).show(preview_rows, truncate=False)

    return write


# Compacted state lives beside the batch folders; Spark's readers skip names starting with "_".
SNAPSHOT_DIR = "_snapshot"
SNAPSHOT_MARKER = "_snapshot_marker"


def _latest_snapshot(spark: SparkSession, out: str):
    """``(upto, folder)`` of the newest complete snapshot, or ``(None, None)``."""
    try:
        markers = spark.read.json(f"{out.rstrip('/')}/{SNAPSHOT_MARKER}")
    except AnalysisException:
        return None, None
    row = markers.orderBy(F.desc("upto")).select("upto", "folder").first()
    return (row["upto"], row["folder"]) if row else (None, None)


def read_batches(spark: SparkSession, out: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """All batch output as one table with a ``batch_id`` column.

    When a snapshot exists (see :func:`compact`), it stands in for every batch
    up to the one it covers, and only later batch folders are read (the
    ``batch_id`` filter prunes the older folders).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    batches = reader.load(out)
    upto, folder = _latest_snapshot(spark, out)
    if upto is None:
        return batches
    snap_reader = spark.read.format(fmt)
    if schema is not None:
        snap_reader = snap_reader.schema(schema)
    snap = snap_reader.load(f"{out.rstrip('/')}/{SNAPSHOT_DIR}/{folder}")
    snap = snap.drop("batch_id").withColumn("batch_id", F.lit(upto).cast(batches.schema["batch_id"].dataType))
    return snap.unionByName(batches.where(F.col("batch_id") > upto))


def compact(spark: SparkSession, out: str, resolve: Callable[[DataFrame], DataFrame], fmt: str = "parquet",
            schema=None) -> int:
    """Fold all batch output so far into one snapshot, resolved by ``resolve``; returns the batch id covered.

    ``resolve`` maps the batches (with ``batch_id``) to the final rows, e.g.
    ``lambda b: resolve_latest(b, keys)`` for update-mode output.  The
    snapshot goes to a fresh folder and a new marker row is appended after
    it; until then readers keep using the batch folders, which stay in place,
    so a reader never sees a partial state and nothing is deleted.  Run it between micro-batches or from
    a separate job; batches committed later are simply read on top.
    """
    batches = read_batches(spark, out, fmt, schema)
    upto = batches.select(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    if _latest_snapshot(spark, out)[0] == upto:
        return int(upto)
    folder = f"upto-{int(upto)}-{uuid.uuid4().hex[:12]}"
    resolved = resolve(batches.where(F.col("batch_id") <= upto))
    resolved.write.mode("errorifexists").format(fmt).save(f"{out.rstrip('/')}/{SNAPSHOT_DIR}/{folder}")
    marker = spark.createDataFrame([(int(upto), folder)], "upto long, folder string")
    marker.coalesce(1).write.mode("append").json(f"{out.rstrip('/')}/{SNAPSHOT_MARKER}")
    return int(upto)


def resolve_latest(batches: DataFrame, keys) -> DataFrame:
    """Per key, the row written by the highest batch (update-mode output)."""
    keys = list(keys)
    others = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def resolve_last_batch(batches: DataFrame) -> DataFrame:
    """The rows of the highest batch (complete-mode output)."""
    last = batches.select(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == last).drop("batch_id")


def resolve_sums(batches: DataFrame, keys, sums) -> DataFrame:
    """Per key, counts summed over all batches (per-batch partial aggregates)."""
    return batches.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def for_each_partition(df: DataFrame, writer: Callable[[int, list], None], batch_rows: int = 1000) -> None:
    """Hand every non-empty partition, with its id, to ``writer`` on the executors.

    ``writer(partition_id, rows)`` is called once per chunk of up to
    ``batch_rows`` rows, so a client (a cache, a message producer) can write
    in batches instead of one round trip per row.  Empty partitions are
    skipped.  Writers should be idempotent: a retried task calls them again.
    """
    ship_package(df.sparkSession)
    with_id = df.withColumn("_partition_id", F.spark_partition_id())

    def run(rows):
        chunk, pid = [], None
        for row in rows:
            pid = row["_partition_id"]
            chunk.append(row)
            if len(chunk) >= batch_rows:
                writer(pid, chunk)
                chunk = []
        if chunk:
            writer(pid, chunk)

    with_id.foreachPartition(run)


def run_to_end(query) -> None:
    """Process everything currently available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
