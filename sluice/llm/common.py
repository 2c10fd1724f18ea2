"""Helpers shared by the text operators: saved tables, Arrow text pieces and vectorised word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import scratch_dir, ship_package

#: Text is handled in pieces of about this many bytes, so that memory does not depend on the batch size.
PIECE_BYTES = 2 << 20

#: Parts in which tables of counts are added up.
COUNT_PARTS = 16

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs, and retries after an executor is
    lost, read the files.  They are removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices whose ``column`` holds about ``size`` bytes (one long text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def add_columns(df: DataFrame, start: Callable, added: str, keep: list[str], column: str = "text", uses: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of ``df`` and those that Python computes from ``column``.

    ``start()`` runs once per task and returns a function from a record batch
    to the arrays of ``added`` (a schema string).  A kept column of the same
    name gives way to the added one.  ``uses`` are more columns to compute from.
    """
    ship_package(df.sparkSession)
    new = T.StructType.fromDDL(added)
    keep = [c for c in keep if c not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for piece in pieces(batches, column):
            yield pa.RecordBatch.from_arrays([*map(piece.column, keep), *compute(piece)], [*keep, *new.names])

    schema = T.StructType([*(df.schema[c] for c in keep), *new.fields])
    return df.select(*dict.fromkeys([*keep, column, *uses])).mapInArrow(run, schema)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and the n + 1 offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of all words of many texts at once.

    ``word_bytes`` tells which bytes belong to words; A-Z count as a-z.  A
    word's hash is a polynomial over its bytes, taken from running sums, so
    the work per byte is a few array operations and no word becomes a Python
    object.
    """

    def __init__(self, word_bytes: np.ndarray):
        self.is_word = word_bytes
        self.fold = np.arange(1, 257, dtype=np.uint64)
        self.fold[65:91] = self.fold[97:123]
        self._grow(PIECE_BYTES * 2)

    def _grow(self, n: int) -> None:
        base = np.full(n + 1, _MULTIPLIER, np.uint64)
        base[0] = 1
        self.power = np.cumprod(base, dtype=np.uint64)
        base[1:] = pow(_MULTIPLIER, -1, 1 << 64)
        self.inverse = np.cumprod(base, dtype=np.uint64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the n + 1 offsets of the texts within them."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        if len(data) >= len(self.power):
            self._grow(len(data))
        inside = self.is_word[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = offsets[(offsets > 0) & (offsets < len(data))]
        first[borders] = inside[borders]
        last[borders - 1] = inside[borders - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        total = np.cumsum(self.fold[data] * self.power[: len(data)], dtype=np.uint64)
        before = np.where(starts > 0, total[starts - 1], np.uint64(0))
        return mix64((total[ends] - before) * self.inverse[starts]), np.searchsorted(starts, offsets)


def packed_counts(arrays: list[np.ndarray]) -> pa.RecordBatch:
    """Counts of one task for :func:`summed_counts`, in numbered parts."""
    cut = [counts.astype("<i4").tobytes() for counts in arrays]
    return pa.RecordBatch.from_pydict({"part": pa.array(range(len(cut)), pa.int32()), "counts": pa.array(cut, pa.binary())})


def summed_counts(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> dict[int, np.ndarray]:
    """The sums of each part over all tasks of ``count``, which yields :func:`packed_counts`.

    Tasks add them up, so the driver gets one table however many tasks count.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total[part] = np.frombuffer(counts.as_buffer(), "<i4").astype("<i8") + total.get(part, 0)
        if total:
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array(total, pa.int32()), "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())}
            )

    schema = "part int, counts binary"
    summed = df.mapInArrow(count, schema).repartition(COUNT_PARTS, "part").mapInArrow(add, schema)
    return {row["part"]: np.frombuffer(row["counts"], "<i8") for row in summed.collect()}


def word_bytes(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Byte table that is true outside the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


#: Words are runs of anything but space and the control characters 9 to 13.
SPACED_WORDS = word_bytes([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of ASCII letters and digits and of everything outside ASCII.
LETTER_WORDS = word_bytes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text, label`` of at most ``rows`` documents that are not held out, chosen by a hash of their ids.

    ``labels`` has ``doc_id, label``; null labels are ignored and of several
    labels for an id the largest counts.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id")
    return texts.dropDuplicates(["doc_id"]).select("doc_id", "text", "label")
