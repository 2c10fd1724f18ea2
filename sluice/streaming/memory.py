"""What streaming jobs remember between batches, kept in tables that a batch reads only in part.

* :class:`KnownLines` -- the ids of all lines taken so far, by arrival hour.
  A batch looks up the hours of its own lines, so its work does not grow with
  the age of the stream, and late lines of any hour are still told from copies.
* :class:`KeyedTable` -- one row for each key, in hash buckets.  A batch writes
  the buckets that it changes, and a list of all buckets.

Both belong to ``foreachBatch`` functions.  A batch that runs again after a
crash finds what the batches before it left and writes the same once more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import MICROS
from sluice.session import child_names, path_exists, read_whole, write_whole

#: Files of a merged run.
MERGED_FILES = 8
#: Runs of ids of one size that are merged into a larger one.
MERGED_RUNS = 16


class Run(NamedTuple):
    """Ids of an hour from the batches ``first`` to ``last``; level 0 is a single batch."""

    level: int
    first: int
    last: int
    path: str


class KnownLines:
    """Ids of the lines that a stream's batches have taken, in ``<folder>/hour=<H>/run=<level>_<first>_<last>``.

    An hour's runs are merged by sixteens, so that a lookup reads few of them
    however many batches the hour had.  Merged runs stay in place.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def runs(self, hour: int, batch_id: int) -> list[Run]:
        """Runs that together hold an hour's ids from the batches before ``batch_id``."""
        found = []
        for name in child_names(f"{self.folder}/hour={hour}"):
            if name.startswith("run="):
                level, first, last = map(int, name[4:].split("_")[:3])
                run = Run(level, first, last, f"{self.folder}/hour={hour}/{name}")
                if last < batch_id and (not level or path_exists(f"{run.path}/_SUCCESS")):
                    found.append(run)
        # A merged run holds all smaller ones up to its last batch.
        covered = lambda run: any(other.level > run.level and other.last >= run.last for other in merged)
        merged = [max((r for r in found if r.level == level), key=lambda r: r.last) for level in {r.level for r in found if r.level}]
        return sorted(run for run in found if not covered(run))

    def _merge(self, spark: SparkSession, hour: int, runs: list[Run]) -> list[Run]:
        for level in sorted({run.level for run in runs}):
            same = [run for run in runs if run.level == level]
            if len(same) >= MERGED_RUNS:
                first, last = min(run.first for run in same), max(run.last for run in same)
                path = f"{self.folder}/hour={hour}/run={level + 1}_{first}_{last}_{uuid.uuid4().hex[:8]}"
                self._ids(spark, same).coalesce(MERGED_FILES).write.parquet(path)
                return [run for run in runs if run.level != level] + [Run(level + 1, first, last, path)]
        return runs

    @staticmethod
    def _ids(spark: SparkSession, runs: list[Run]) -> DataFrame:
        return spark.read.schema("line_id bigint").parquet(*(run.path for run in runs))

    @contextmanager
    def new_lines(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """The lines of ``batch`` that no earlier batch had, one row each; their ids are known from then on.

        Copies share ``line_id`` and ``ingested_at``.  Lines without a
        ``line_id`` column can't be told from copies, so all of them count.
        """
        if "line_id" not in batch.columns:
            yield batch
            return
        spark = batch.sparkSession
        hour = F.coalesce(F.expr(f"unix_micros(ingested_at) div {MICROS['h']}"), F.lit(-1))
        rows = batch.dropDuplicates(["line_id"]).withColumn("hour", hour).persist()
        new = None
        try:
            # One value for each hour with lines in the batch.
            hours = [h for h, in rows.select("hour").distinct().collect()]
            known = [run for h in hours for run in self._merge(spark, h, self.runs(h, batch_id))]
            new = (rows.join(self._ids(spark, known), "line_id", "left_anti") if known else rows).persist()
            ids = new.select("line_id", "hour", F.lit(f"0_{batch_id}_{batch_id}").alias("run"))
            # One file for each hour, or several if it is large.
            ids.hint("rebalance", F.col("hour")).write.mode("append").partitionBy("hour", "run").parquet(self.folder)
            yield new.drop("hour")
        finally:
            rows.unpersist()
            if new is not None:
                new.unpersist()


class KeyedTable:
    """One row for each key, in hash buckets of which a batch rewrites only those that it changes.

    Rows are in ``<rows>/<batch>-<id>/bucket=<B>``; ``<lists>/<batch>.json``
    names the folder of every bucket after that batch, so each list stands for
    the whole table.  Choose many ``buckets`` for tables of many keys.
    """

    def __init__(self, rows: str, lists: str, keys: list[str], buckets: int = 64):
        self.rows, self.lists, self.keys, self.buckets = rows.rstrip("/"), lists.rstrip("/"), keys, buckets

    def _list(self, batch_id: int) -> dict[str, str] | None:
        text = read_whole(f"{self.lists}/{batch_id}.json")
        return None if text is None else json.loads(text)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)))

    def update(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``changes``, best summed up by key already, into the table.

        ``combine`` gets the rows of some buckets, old and new, with all rows
        of a ``bucket`` in one partition, and returns one row for each bucket
        and key.  The column ``batch`` is the last batch that changed a row,
        so it keeps the largest.
        """
        if self._list(batch_id) is not None:
            return
        spark, known = changes.sparkSession, self._list(batch_id - 1) or {}
        changes = self._with_bucket(changes.withColumn("batch", F.lit(batch_id).cast("bigint"))).persist()
        try:
            # At most one value for each bucket.
            touched = [str(b) for b, in changes.select("bucket").distinct().collect()]
            rows = changes
            if old := [f"{known[b]}/bucket={b}" for b in touched if b in known]:
                rows = rows.unionByName(self._with_bucket(spark.read.schema(changes.drop("bucket").schema).parquet(*old)))
            folder = f"{self.rows}/{batch_id}-{uuid.uuid4().hex[:8]}"
            combine(rows.repartition("bucket")).write.partitionBy("bucket").parquet(folder)
        finally:
            changes.unpersist()
        write_whole(f"{self.lists}/{batch_id}.json", json.dumps(known | dict.fromkeys(touched, folder)))

    def read(self, spark: SparkSession, schema: str, batch_id: int | None = None) -> DataFrame:
        """All rows after a batch, by default the last; ``schema`` names the columns to read."""
        if batch_id is None:
            batch_id = max((int(name[:-5]) for name in child_names(self.lists) if name.endswith(".json")), default=-1)
        buckets = self._list(batch_id) or {}
        if not buckets:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{folder}/bucket={b}" for b, folder in buckets.items()))


def summed(keys: list[str], count: str = "n") -> Callable[[DataFrame], DataFrame]:
    """How a :class:`KeyedTable` of counts combines rows: it adds them up."""
    return lambda rows: rows.groupBy("bucket", *keys).agg(F.sum(count).alias(count), F.max("batch").alias("batch"))
