"""Landing folders: files of JSON Lines records dropped by feeders, read as a stream or a table.

The schema is always given, never inferred, so a stream starts without
scanning data and every file is read the same way.  Timestamps are written
and read as ISO-8601 with microseconds, so nothing is rounded on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice.functions.json import ISO_INSTANT

JSON_OPTIONS = {"timestampFormat": ISO_INSTANT}


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream every JSON Lines file that lands under ``path`` (fixed schema)."""
    reader = spark.readStream.schema(schema).options(**JSON_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def read_landing_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The same files read once as a table."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


#: Rows of a compressed file, which only one task can read.
COMPRESSED_ROWS = 500_000


def write_landing(df: DataFrame, path: str, mode: str = "append", compressed: bool = False) -> None:
    """Drop rows into a landing folder as JSON Lines files (what a feeder would do).

    ``compressed`` files (gzip) are for the readers here; the custom line
    source takes plain ones only.
    """
    writer = df.write.mode(mode).options(**JSON_OPTIONS)
    if compressed:
        writer = writer.options(compression="gzip", maxRecordsPerFile=COMPRESSED_ROWS)
    writer.json(path)
