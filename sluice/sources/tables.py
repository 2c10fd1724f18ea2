"""Read the named parquet tables the jobs work on.

Each table lives at ``<folder>/<name>.parquet``.  Callers name the columns
they need so the scan reads only those (parquet column pruning); filters
applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("landing_file", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

KV_PUT_SCHEMA = T.StructType(
    [
        T.StructField("put_seq", T.LongType()),
        T.StructField("cache_name", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

LOOKUP_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("cache_name", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "log_feed": LOG_FEED_SCHEMA,
    "topic_archive": TOPIC_RECORD_SCHEMA,
    "kv_puts": KV_PUT_SCHEMA,
    "lookup_requests": LOOKUP_REQUEST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return df
