"""Named key-value caches rebuilt from a write log.

The write log has ``put_seq, cache_name, key, value, written_at``; a higher
``put_seq`` is a later write, copies share their ``put_seq`` and writes with
a null key are rejected.  "Last write wins" is ``max_by(value, put_seq)``,
a map-side-combinable aggregate, so a hot key costs one partial row per task.
Lookups are joins, and point-in-time lookups are an ordered merge of writes
and requests per key and time block -- never a pairing of requests with
writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import json as js
from sluice.functions import time as tm
from sluice.operators.joins import broadcast_if_small

# Time block of the point-in-time merge: one window partition per key and block.
LOOKUP_BLOCK_US = tm.MICROS["min"]

# Time blocks that a lookback window is cut into.
LOOKBACK_BLOCKS = 50

# JSON insignificant white space (space, tab, LF, CR) around a value.
_JSON_EDGE_SPACE = "^[ \\t\\n\\r]+|[ \\t\\n\\r]+$"


def accepted_writes(puts: DataFrame) -> DataFrame:
    """Writes with a non-null key."""
    return puts.where(F.col("key").isNotNull())


def latest_writes(puts: DataFrame) -> DataFrame:
    """``cache_name, key, value, put_seq`` of the highest ``put_seq`` per cache and key."""
    w = accepted_writes(puts).groupBy("cache_name", "key").agg(
        F.max_by(F.struct("value", "put_seq"), F.col("put_seq")).alias("w")
    )
    return w.select("cache_name", "key", "w.value", "w.put_seq")


def snapshot_as_of(puts: DataFrame, at) -> DataFrame:
    """The caches as they stood at ``at``: only writes with ``written_at <= at`` count."""
    t = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    return latest_writes(puts.where(F.col("written_at") <= t))


def unexpired_as_of(puts: DataFrame, catalog: DataFrame, at) -> DataFrame:
    """The caches at ``at`` without entries that have outlived their cache's ``ttl_ms``.

    Returns ``cache_name, key, value, put_seq, expires_at``.  Every write
    starts its key's time anew, and no older write comes back once the latest
    has expired.  Entries of caches with a negative or unknown time-to-live
    stay, with a null ``expires_at``.
    """
    moment = F.lit(at).cast("timestamp")
    latest = accepted_writes(puts).where(F.col("written_at") <= moment).groupBy("cache_name", "key").agg(
        F.max_by(F.struct("value", "put_seq", "written_at"), F.col("put_seq")).alias("w")
    )
    lives = broadcast_if_small(catalog.where("ttl_ms >= 0").select("cache_name", "ttl_ms"))
    expires = F.timestamp_micros(F.unix_micros("w.written_at") + F.col("ttl_ms") * 1000)
    rows = latest.join(lives, "cache_name", "left").select("cache_name", "key", "w.value", "w.put_seq", expires.alias("expires_at"))
    return rows.where(F.col("expires_at").isNull() | (F.col("expires_at") > moment))


def decoded_value(value: Column) -> Column:
    """Text of a stored JSON value: strings unquoted, JSON null as null, other JSON as written."""
    v = js.parse(value)
    t = js.json_type(v)
    return (
        F.when(t == "string", F.try_variant_get(v, "$", "string"))
        .when(t.isNull() | (t == "null"), F.lit(None).cast("string"))
        .otherwise(F.regexp_replace(value, _JSON_EDGE_SPACE, ""))
    )


def is_invalid_json(value: Column) -> Column:
    """A stored text that is present but does not parse as JSON."""
    return value.isNotNull() & js.parse(value).isNull()


def get(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Look every request up in the final caches; misses are kept with ``found = false``."""
    joined = requests.join(
        cache.select("cache_name", "key", "value", F.lit(True).alias("hit")), ["cache_name", "key"], "left"
    )
    found = F.coalesce(F.col("hit"), F.lit(False))
    return joined.select(
        "request_id", "cache_name", "key",
        found.alias("found"),
        F.when(found, decoded_value(F.col("value"))).alias("value"),
        (found & is_invalid_json(F.col("value"))).alias("bad"),
    )


def point_in_time_lookup(requests: DataFrame, puts: DataFrame, block_us: int = LOOKUP_BLOCK_US) -> DataFrame:
    """For each request, the highest-``put_seq`` write to its key with ``written_at <= requested_at``.

    Writes and requests are merged into one event list.  Inside each (cache,
    key, time block) a running maximum of ``(put_seq, value)`` over writes
    answers the requests of that block; the best write of all earlier blocks
    is carried in from a small window over per-block maxima.  No request is
    ever paired with more than one row.
    """
    writes = accepted_writes(puts).select(
        "cache_name", "key", F.unix_micros("written_at").alias("u"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.struct("put_seq", "value").alias("w"),
    )
    asks = requests.select(
        "cache_name", "key", F.unix_micros("requested_at").alias("u"), F.lit(1).alias("kind"),
        "request_id", F.lit(None).cast("struct<put_seq:bigint,value:string>").alias("w"),
    )
    events = writes.unionByName(asks).withColumn("blk", F.expr(f"u div {block_us}"))
    keys = ["cache_name", "key", "blk"]
    w_in = Window.partitionBy(*keys).orderBy("u", "kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = events.withColumn("best_in", F.max("w").over(w_in)).where(F.col("kind") == 1)
    per_block = writes.withColumn("blk", F.expr(f"u div {block_us}")).groupBy(*keys).agg(F.max("w").alias("bmax"))
    w_blocks = Window.partitionBy("cache_name", "key").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        per_block.unionByName(answered.select(*keys).distinct().withColumn("bmax", F.lit(None).cast(per_block.schema["bmax"].dataType)))
        .groupBy(*keys).agg(F.max("bmax").alias("bmax"))
        .withColumn("carry", F.max("bmax").over(w_blocks))
        .select(*keys, "carry")
    )
    best = F.greatest("best_in", "carry")
    return answered.join(blocks, keys, "left").select(
        "request_id",
        best.isNotNull().alias("found"),
        best.getField("put_seq").alias("put_seq"),
        best.getField("value").alias("value"),
        "cache_name",
        F.col("u").alias("requested_us"),
    )


def latest_write_within(requests: DataFrame, puts: DataFrame, window_us: int = tm.MICROS["h"]) -> DataFrame:
    """For each request, the highest-``put_seq`` write to its key in the ``window_us`` up to it, both ends included.

    Returns ``request_id, matched, put_seq, value``.  The window is cut into
    :data:`LOOKBACK_BLOCKS` time blocks.  The answer is the largest of three:
    the running maximum of the request's own block, the maxima of the whole
    blocks before it, and the maximum from the window's start to the end of
    its block (a running maximum backwards in time).  No request is paired
    with writes, and a hot key is sorted one block at a time.  Repeated rows
    change nothing; requests with a null key are unmatched.
    """
    if window_us % LOOKBACK_BLOCKS:
        raise ValueError(f"window_us must be a multiple of {LOOKBACK_BLOCKS}")
    keys, block = ["cache_name", "key"], F.expr(f"u div {window_us // LOOKBACK_BLOCKS}").alias("blk")
    none = F.lit(None).cast("struct<put_seq:bigint,value:string>").alias("w")
    asks = requests.select(*keys, F.unix_micros("requested_at").alias("u"), "request_id")
    writes = accepted_writes(puts).select(*keys, F.unix_micros("written_at").alias("u"), F.struct("put_seq", "value").alias("w"))
    # Writes sort before the two ends of a request's window at the same time, in both directions.
    write, until, since = F.lit(0).alias("kind"), F.lit(1).alias("kind"), F.lit(2).alias("kind")
    keyed = asks.where(F.col("key").isNotNull())
    ends = keyed.select(*keys, "u", until, "request_id", none).union(keyed.select(*keys, F.col("u") - window_us, since, "request_id", none))
    events = writes.select(*keys, "u", write, F.lit(None).cast("bigint").alias("request_id"), "w").union(ends).select("*", block)
    running = Window.partitionBy(*keys, "blk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, after = F.max("w").over(running.orderBy("u", "kind")), F.max("w").over(running.orderBy(F.desc("u"), "kind"))
    edges = events.select("request_id", "kind", before.alias("before"), after.alias("after")).where("kind > 0")
    edges = edges.select("request_id", F.when(F.col("kind") == 1, F.col("before")).otherwise(F.col("after")).alias("w"))

    between = Window.partitionBy(*keys).orderBy("blk").rangeBetween(1 - LOOKBACK_BLOCKS, -1)
    blocks = writes.select(*keys, "w", block).union(keyed.select(*keys, none, block)).groupBy(*keys, "blk").agg(F.max("w").alias("w"))
    blocks = blocks.withColumn("w", F.max("w").over(between)).where("w is not null")
    whole = keyed.select("request_id", *keys, block).join(blocks, [*keys, "blk"]).select("request_id", "w")
    found = edges.union(whole).union(asks.where(F.col("key").isNull()).select("request_id", none))
    best = found.groupBy("request_id").agg(F.max("w").alias("w"))
    return best.select("request_id", F.col("w").isNotNull().alias("matched"), "w.put_seq", "w.value")


def hit_rate_by_hour(lookups: DataFrame) -> DataFrame:
    """Per cache and UTC hour of request: requests, hits and hit rate."""
    hour = F.timestamp_micros(F.col("requested_us") - F.pmod("requested_us", F.lit(tm.MICROS["h"])))
    return lookups.groupBy("cache_name", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("found").alias("hits")
    ).withColumn("hit_rate", F.col("hits").cast("double") / F.col("requests"))


def key_write_history(puts: DataFrame) -> DataFrame:
    """Per cache and key: writes, distinct values, null writes, time range and the last ``put_seq``."""
    rows = accepted_writes(puts).dropDuplicates(["put_seq"])
    per_value = rows.groupBy("cache_name", "key", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("written_at").alias("lo"),
        F.max("written_at").alias("hi"),
        F.max("put_seq").alias("ps"),
    )
    return per_value.groupBy("cache_name", "key").agg(
        F.sum("n").alias("writes"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull() | (F.col("value") == "null"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_writes"),
        F.min("lo").alias("first_written_at"),
        F.max("hi").alias("last_written_at"),
        F.max("ps").alias("last_put_seq"),
    )


def value_typed_decode(cache: DataFrame) -> DataFrame:
    """JSON type of each current value, plus its string member ``plan`` and integer member ``visits``."""
    v = js.parse("value")
    t = F.when(F.col("value").isNull(), "null").when(v.isNull(), "invalid").otherwise(js.json_type(v))
    return cache.withColumn("_v", v).withColumn("json_type", t).select(
        "cache_name", "key", "json_type",
        F.when(F.col("json_type") == "object", js.string_member("_v", "plan")).alias("plan"),
        F.when(F.col("json_type") == "object", js.integer_member("_v", "visits")).alias("visits"),
    )


def normalised_key(key: Column) -> Column:
    """Key without surrounding spaces (U+0020), lower-cased."""
    return F.lower(F.trim(key))


def key_near_misses(requests: DataFrame, puts: DataFrame) -> DataFrame:
    """Requests that miss only because their key differs from a written key by case or surrounding spaces."""
    written = accepted_writes(puts).select("cache_name", "key").distinct()
    asks = requests.where(F.col("key").isNotNull()).join(written, ["cache_name", "key"], "left_anti")
    by_norm = written.groupBy("cache_name", normalised_key(F.col("key")).alias("nk")).agg(
        F.min("key").alias("written_key")
    )
    return asks.withColumn("nk", normalised_key(F.col("key"))).join(by_norm, ["cache_name", "nk"]).select(
        "request_id", "cache_name", "key", "written_key"
    )
