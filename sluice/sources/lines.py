"""Raw text-line streams: one row per line, stamped with its arrival time.

Lines carry no time of their own, so ``ingested_at`` is the processing time
at which the micro-batch read them (``current_timestamp()``); windows over
it behave like arrival-time batches.  Lines have no ``line_id`` either, so the
count jobs take equal lines for different ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import list_with_few_tasks


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every line of every text file landing under ``path``: ``ingested_at, line``."""
    list_with_few_tasks(spark)
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.current_timestamp().alias("ingested_at"), F.col("value").alias("line"))


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (development only: not fault tolerant, one receiver)."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.current_timestamp().alias("ingested_at"), F.col("value").alias("line"))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` as a table, with the file it came from."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
