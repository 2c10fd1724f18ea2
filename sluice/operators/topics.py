"""Keyed JSON records on message topics: routing, envelopes, decoding and archive reports.

Topic records have the columns ``topic, partition, offset, timestamp, key,
value``; ``(topic, partition, offset)`` identifies a record and redelivered
copies are equal in every column.  The topic catalog (``topic, partitions,
replication, retention_ms, cleanup_policy``) is configuration: a handful of
rows that do not grow with the data; it is broadcast after its size is
checked, and joined with a shuffle should it ever be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import hashing
from sluice.functions import json as js
from sluice.functions import time as tm
from sluice.operators.dedup import distinct_records
from sluice.operators.joins import broadcast_if_small

# Offsets per block when per-partition scans are split into ranges (see offset_gaps).
OFFSET_BLOCK = 1 << 20


def partitions_of(catalog: DataFrame, topic: str) -> Column:
    """The catalog's partition count of ``topic`` as a scalar subquery."""
    return catalog.where(F.col("topic") == topic).select(F.max("partitions")).scalar()


def route_by_key_hash(records: DataFrame, partitions: int = 3) -> DataFrame:
    """``key, partition`` for every distinct key (null included) by Java string hash modulo ``partitions``."""
    keys = records.select("key").distinct()
    return keys.select("key", hashing.route_partition("key", partitions).alias("partition"))


def envelope(rows: DataFrame, topic: str, key: Column, timestamp: Column, value: Column, partitions) -> DataFrame:
    """Shape rows as topic records ``topic, partition, timestamp, key, value``."""
    return rows.select(
        F.lit(topic).alias("topic"),
        hashing.route_partition(key, partitions).alias("partition"),
        timestamp.alias("timestamp"),
        key.alias("key"),
        value.alias("value"),
    )


def payload_json(rows: DataFrame, exclude=()) -> Column:
    """JSON object text of a row's non-null columns (nested lists and structs included)."""
    cols = [c for c in rows.columns if c not in exclude]
    return js.encode_record(F.struct(*cols))


def json_encode_records(payload: DataFrame) -> DataFrame:
    """``global_id, json``: each payload row as one JSON object."""
    return payload.select("global_id", payload_json(payload).alias("json"))


def build_topic_envelope(payload: DataFrame, topic: str, partitions) -> DataFrame:
    """Payload rows as topic records keyed by decimal ``global_id``, valued by the row's JSON."""
    key = F.col("global_id").cast("string")
    value = payload_json(payload, exclude=("updated_at",))
    return envelope(payload, topic, key, F.col("updated_at"), value, partitions)


def uuid4_text(seed: int, field: str, row_id: Column) -> Column:
    """Lower-case version-4 UUID text derived from ``seed``, ``field`` and ``row_id``.

    The 128 bits are an MD5 of the three, with the version nibble set to 4
    and the variant bits to ``10``; a task retry recomputes the same value.
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def generate_records(spark, n: int, seed: int, topic: str, partitions, timestamp: Column) -> DataFrame:
    """``n`` keyed JSON records with UUID key and fields and a gapless ``global_id`` from 0."""
    return generated_records(spark.range(n).withColumnRenamed("id", "global_id"), seed, topic, partitions, timestamp)


def generated_records(ids: DataFrame, seed: int, topic: str, partitions, timestamp: Column) -> DataFrame:
    """A keyed JSON record for each ``global_id`` of a table or stream; ``seed`` and id decide its key and fields."""
    payload = ids.select(
        "global_id",
        timestamp.alias("timestamp"),
        uuid4_text(seed, "key", F.col("global_id")).alias("key"),
        uuid4_text(seed, "name", F.col("global_id")).alias("name"),
        uuid4_text(seed, "address", F.col("global_id")).alias("address"),
        uuid4_text(seed, "content", F.col("global_id")).alias("content"),
    )
    value = js.encode_record(F.struct("name", "address", "content", F.col("global_id").alias("globalId")))
    return payload.select(
        F.lit(topic).alias("topic"),
        hashing.route_partition("key", partitions).alias("partition"),
        "timestamp",
        "key",
        value.alias("value"),
        "global_id",
    )


def decode_payload(records: DataFrame) -> DataFrame:
    """Decode ``value`` into ``name, address, content, global_id`` plus a ``corrupt`` flag.

    Absent values (null, empty, the text ``null``) decode to nulls and are not
    corrupt; text that is not JSON, or JSON that is not an object, is corrupt.
    """
    v = js.parse("value")
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return records.withColumn("_v", v).select(
        *[c for c in records.columns if c != "value"],
        F.when(is_obj, js.string_member("_v", "name")).alias("name"),
        F.when(is_obj, js.string_member("_v", "address")).alias("address"),
        F.when(is_obj, js.string_member("_v", "content")).alias("content"),
        F.when(is_obj, js.integer_member("_v", "globalId", digit_strings=True)).alias("global_id"),
        F.when(js.is_absent("value"), F.lit(False)).otherwise(~F.coalesce(is_obj, F.lit(False))).alias("corrupt"),
    )


def consume_decode(records: DataFrame) -> DataFrame:
    """Distinct records with key as stored and the decoded payload columns."""
    rows = distinct_records(records, "timestamp", "key", "value")
    return decode_payload(rows).select(
        "topic", "partition", "offset", "timestamp", "key",
        "name", "address", "content", "global_id", "corrupt",
    )


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range and UTF-8 bytes of keys and values."""
    rows = distinct_records(records, F.octet_length("key").alias("kb"), F.octet_length("value").alias("vb"))
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.coalesce(F.sum("kb"), F.lit(0)).cast("bigint").alias("key_bytes"),
        F.coalesce(F.sum("vb"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets inside each topic partition.

    A hot partition is not sorted in one task: offsets are cut into blocks of
    ``block`` and each (partition, block) is scanned on its own; gaps across
    block borders come from a second, tiny window over per-block min and max.
    """
    offs = distinct_records(records).withColumn("blk", F.expr(f"offset div {block}"))
    w = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    inner = offs.withColumn("nxt", F.lead("offset").over(w)).where(F.col("nxt") - F.col("offset") > 1)
    inner = inner.select("topic", "partition", (F.col("offset") + 1).alias("first_missing"), (F.col("nxt") - 1).alias("last_missing"))
    blocks = offs.groupBy("topic", "partition", "blk").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("blk")
    border = blocks.withColumn("nxt", F.lead("lo").over(wb)).where(F.col("nxt") - F.col("hi") > 1)
    border = border.select("topic", "partition", (F.col("hi") + 1).alias("first_missing"), (F.col("nxt") - 1).alias("last_missing"))
    return inner.unionByName(border).withColumn(
        "missing", F.col("last_missing") - F.col("first_missing") + 1
    )


def log_compaction(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest record per key in each partition of the topics whose policy is ``compact``; tombstoned keys vanish.

    ``max_by`` is a plain aggregate with map-side combine, so a hot key is
    reduced to one partial row per task before the shuffle.
    """
    compact = catalog.where(F.col("cleanup_policy") == "compact").select("topic")
    rows = records.join(broadcast_if_small(compact), "topic").where(F.col("key").isNotNull())
    latest = rows.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset")).alias("w")
    )
    return latest.where(F.col("w.value").isNotNull()).select(
        "topic", "partition", "key", "w.offset", "w.timestamp", "w.value"
    )


def records_per_minute(records: DataFrame) -> DataFrame:
    """Per topic and producer-time minute: records, distinct non-null keys and tombstones."""
    rows = distinct_records(
        records,
        tm.floor_time("timestamp", tm.MICROS["min"]).alias("minute_start"),
        "key",
        F.col("value").isNull().alias("tombstone"),
    )
    return rows.groupBy("topic", "minute_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("keys"),
        F.count_if("tombstone").alias("tombstones"),
    )


def key_skew(records: DataFrame) -> DataFrame:
    """Per topic: records, null keys, distinct keys and the hottest key with its share.

    Keys are counted per (topic, key) first -- a hot key is one partial row
    per task -- and the hottest is the minimum of ``(-count, key)``, which
    also breaks ties by the smaller key.
    """
    per_key = distinct_records(records, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("c"))
    rank = F.when(F.col("key").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("key").alias("key")))
    return per_key.groupBy("topic").agg(
        F.sum("c").alias("records"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count("key").alias("keys"),
        F.min(rank).alias("top"),
    ).select(
        "topic", "records", "null_keys", "keys",
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg")).cast("bigint").alias("top_key_records"),
        ((-F.col("top.neg")).cast("double") / F.col("records")).alias("top_key_share"),
    )


def late_records(records: DataFrame, tolerance_ms: int = 60_000, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is more than ``tolerance_ms`` older than any record at a lower offset.

    The running maximum is computed per (partition, offset block) and carried
    across blocks by a small window over per-block maxima, so no partition is
    sorted whole in one task.
    """
    rows = distinct_records(records, "timestamp").withColumn("blk", F.expr(f"offset div {block}"))
    rows = rows.withColumn("ms", F.unix_millis("timestamp"))
    w = Window.partitionBy("topic", "partition", "blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("m_in", F.max("ms").over(w))
    blocks = rows.groupBy("topic", "partition", "blk").agg(F.max("ms").alias("bmax"))
    wb = Window.partitionBy("topic", "partition").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.withColumn("m_before", F.max("bmax").over(wb)).select("topic", "partition", "blk", "m_before")
    joined = rows.join(carry, ["topic", "partition", "blk"])
    m = F.greatest("m_in", "m_before")
    return joined.withColumn("lateness_ms", m - F.col("ms")).where(
        F.col("lateness_ms") > tolerance_ms
    ).select("topic", "partition", "offset", "timestamp", F.col("lateness_ms").cast("bigint"))


def value_field_profile(records: DataFrame) -> DataFrame:
    """Per topic and top-level member name of JSON-object values: presence and JSON type counts."""
    rows = distinct_records(records, "value").select("topic", js.object_members(js.parse("value")).alias("m"))
    objs = rows.where(F.col("m").isNotNull())
    totals = objs.groupBy("topic").agg(F.count(F.lit(1)).alias("objects_total"))
    fields = objs.select("topic", F.explode("m").alias("field", "v")).withColumn("t", js.json_type("v"))
    counts = fields.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("present"),
        *[F.count_if(F.col("t") == t).alias(name) for t, name in [
            ("string", "strings"), ("number", "numbers"), ("boolean", "booleans"),
            ("null", "nulls"), ("object", "objects"), ("array", "arrays")]],
    )
    return counts.join(totals, "topic")


def quarantine_reason(value: Column) -> Column:
    """Why a record is unusable (absent, malformed, not_object, no_global_id), or null when usable."""
    v = js.parse(value)
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    digits = F.coalesce(js.string_member(v, "globalId").rlike(r"\A[0-9]+\z"), F.lit(False))
    has_id = js.integer_member(v, "globalId").isNotNull() | digits
    return (
        F.when(js.is_absent(value), "absent")
        .when(v.isNull(), "malformed")
        .when(~is_obj, "not_object")
        .when(~has_id, "no_global_id")
    )


def split_quarantine(records: DataFrame):
    """``(usable, quarantined)`` distinct records; the quarantine carries a ``reason``."""
    rows = distinct_records(records, "timestamp", "key", "value").withColumn("reason", quarantine_reason(F.col("value")))
    usable = rows.where(F.col("reason").isNull()).drop("reason")
    bad = rows.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")
    return usable, bad


def catalog_check(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records on topics missing from the catalog, or on partitions outside the topic's count."""
    rows = distinct_records(records)
    cat = broadcast_if_small(catalog.select("topic", "partitions"))
    checked = rows.join(cat, "topic", "left").withColumn(
        "problem",
        F.when(F.col("partitions").isNull(), "unknown_topic").when(
            (F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")), "bad_partition"
        ),
    )
    return checked.where(F.col("problem").isNotNull()).groupBy("topic", "partition", "problem").agg(
        F.count(F.lit(1)).alias("records")
    )


def table_versions(payload: DataFrame) -> DataFrame:
    """Payload rows as versions of their entities, see :func:`newest_versions`."""
    return payload.select(
        "global_id", "name", "address", "content", "updated_at", F.lit("table").alias("source"),
        F.lit(-1).cast("int").alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
    )


def topic_versions(records: DataFrame, topic: str = "app.records") -> DataFrame:
    """The usable records of ``topic`` as versions of the entities that their ``globalId`` names."""
    rows = decode_payload(distinct_records(records.where(F.col("topic") == topic), "timestamp", "value"))
    return rows.where(F.col("global_id").isNotNull()).select(
        "global_id", "name", "address", "content", F.col("timestamp").alias("updated_at"), F.lit("topic").alias("source"), "partition", "offset"
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of each ``global_id``: by time, then topic over table, then partition, then offset.

    ``max_by`` over that ordering is a map-side-combinable aggregate.
    """
    order = F.struct("updated_at", F.col("source") == "topic", "partition", "offset")
    others = [c for c in versions.columns if c != "global_id"]
    return versions.groupBy("global_id").agg(F.max_by(F.struct(*others), order).alias("w")).select("global_id", "w.*")


def versions_to_merge(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Those newest ``versions`` that the table's ``current`` ones do not hold already and are newer than them."""
    known = current.select("*", F.lit(True).alias("known")).unionByName(versions.select("*", F.lit(False).alias("known")))
    # Of equal versions the known one wins, so a second merge finds nothing.
    order = F.struct("updated_at", F.col("source") == "topic", "partition", "offset", "known")
    others = [c for c in known.columns if c != "global_id"]
    best = known.groupBy("global_id").agg(F.max_by(F.struct(*others), order).alias("w")).select("global_id", "w.*")
    return best.where(~F.col("known")).drop("known")


def payload_to_publish(payload: DataFrame, records: DataFrame, partitions, topic: str = "app.records") -> DataFrame:
    """Payload rows that ``topic`` lacks or holds in an older, different version, as keyed JSON records.

    Returns ``global_id, reason, partition, timestamp, key, value``; ``reason``
    is ``missing`` or ``stale``.  With these records in the topic, none are left.
    """
    fields = ("name", "address", "content")
    held = newest_versions(topic_versions(records, topic)).select("global_id", "updated_at", F.struct(*fields).alias("held"))
    rows = payload.select("global_id", F.col("updated_at").alias("timestamp"), *fields).join(held, "global_id", "left")
    stale = (F.col("updated_at") < F.col("timestamp")) & ~F.struct(*fields).eqNullSafe(F.col("held"))
    rows = rows.withColumn("reason", F.when(F.col("updated_at").isNull(), "missing").when(stale, "stale")).where("reason is not null")
    key = F.col("global_id").cast("string")
    value = js.encode_record(F.struct(*fields, F.col("global_id").alias("globalId")))
    return rows.select("global_id", "reason", hashing.route_partition(key, partitions).alias("partition"), "timestamp", key.alias("key"), value.alias("value"))


def repartitioned(records: DataFrame, catalog: DataFrame, factor: int = 2, block: int = OFFSET_BLOCK) -> DataFrame:
    """Distinct records of catalogued topics, dealt by key over ``factor`` times as many partitions.

    Returns ``topic, old_partition, old_offset, partition, offset, timestamp,
    key, value``.  Records with a null key stay in their partition.  New
    offsets have no gaps and follow the old offset, then the old partition.
    Rows are numbered within blocks of old offsets, and each block starts
    after the records of all earlier ones, so no partition is sorted whole.
    """
    counts = broadcast_if_small(catalog.select("topic", (F.col("partitions") * factor).alias("_new")))
    moved = F.coalesce(hashing.route_partition("key", F.col("_new")), F.col("partition"))
    rows = distinct_records(records, "timestamp", "key", "value").join(counts, "topic").select(
        "topic", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"), moved.alias("partition"),
        "timestamp", "key", "value", F.expr(f"offset div {block}").alias("_block"),
    )
    target = ["topic", "partition"]
    earlier = Window.partitionBy(*target).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*target, "_block").agg(F.count("*").alias("_n"))
    starts = sizes.select(*target, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*target, "_block").orderBy("old_offset", "old_partition"))
    return rows.withColumn("_place", place).join(starts, [*target, "_block"]).select(
        "topic", "old_partition", "old_offset", "partition", (F.col("_start") + F.col("_place") - 1).alias("offset"), "timestamp", "key", "value"
    )


def retention_violations(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per topic partition: records older than the topic's retention, counted back from its newest record.

    Only topics with a finite retention (``retention_ms >= 0``) in the catalog
    are checked.  ``horizon`` is the topic's newest producer timestamp minus
    its retention; ``expired`` counts distinct records stamped before it.
    """
    rows = distinct_records(records, "timestamp")
    finite = broadcast_if_small(catalog.where(F.col("retention_ms") >= 0).select("topic", "retention_ms"))
    newest = rows.groupBy("topic").agg(F.max(F.unix_micros("timestamp")).alias("newest_us"))
    horizons = newest.join(finite, "topic").select(
        "topic", F.timestamp_micros(F.col("newest_us") - F.col("retention_ms") * 1000).alias("horizon")
    )
    # At most one row per topic of the catalog, and those are few.
    old = rows.join(F.broadcast(horizons), "topic").where(F.col("timestamp") < F.col("horizon"))
    return old.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("expired"),
        F.min("timestamp").alias("oldest"),
        F.first("horizon").alias("horizon"),
    )


def storage_by_hour(records: DataFrame, catalog: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records and bytes, replicas included, that each catalogued topic stores at every full UTC hour.

    Deleting topics drop a record when its retention has passed.  Compacting
    ones drop it at the earliest time of a later record with its key, and keep
    no records without one.  Every record adds to the hour after it came and
    takes off at the hour after it went; a running sum over these few changes
    gives the sizes.  A hot key's records are searched in blocks of offsets.
    """
    hour, key = tm.MICROS["h"], ["topic", "partition", "key"]
    first_hour_from = lambda us: F.ceil(us / F.lit(hour)).cast("bigint")
    size = (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint")
    rows = distinct_records(records.where("timestamp is not null"), "key", F.unix_micros("timestamp").alias("since"), size.alias("bytes"))
    rows = rows.join(broadcast_if_small(catalog.select("topic", "replication", "retention_ms", "cleanup_policy")), "topic")
    compacts = F.col("cleanup_policy") == "compact"
    kept = rows.where(~compacts).withColumn("until", F.when(F.col("retention_ms") >= 0, F.col("since") + F.col("retention_ms") * 1000))

    keyed = rows.where(compacts & F.col("key").isNotNull()).withColumn("blk", F.expr(f"offset div {block}"))
    later = lambda order: Window.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    blocks = keyed.groupBy(*key, "blk").agg(F.min("since").alias("least"))
    blocks = blocks.select(*key, "blk", F.min("least").over(later("blk").partitionBy(*key)).alias("next_blocks"))
    keyed = keyed.withColumn("in_block", F.min("since").over(later("offset").partitionBy(*key, "blk"))).join(blocks, [*key, "blk"])
    kept = kept.unionByName(keyed.withColumn("until", F.least("in_block", "next_blocks")).select(kept.columns))

    # Changes at full hours; a record that no full hour sees changes nothing.
    change = lambda at, sign: F.struct(first_hour_from(F.col(at)).alias("h"), F.lit(sign).alias("n"), (F.col("bytes") * F.col("replication") * sign).alias("b"))
    stored = kept.where("until is null or until > since")
    changes = stored.select("topic", F.explode(F.array(change("since", 1), F.when(F.col("until").isNotNull(), change("until", -1)))).alias("c")).where("c is not null")
    sums = changes.groupBy("topic", "c.h").agg(F.sum("c.n").alias("n"), F.sum("c.b").alias("b"))
    ordered = Window.partitionBy("topic").orderBy("h")
    last = records.select(F.floor(F.max(F.unix_micros("timestamp")) / F.lit(hour)).cast("bigint"))
    runs = sums.select(
        "topic", "h", F.sum("n").over(ordered).alias("records"), F.sum("b").over(ordered).alias("bytes"), F.lead("h").over(ordered).alias("next")
    )
    runs = runs.withColumn("end", F.least(F.col("next") - 1, last.scalar())).where("records > 0 and h <= end")
    hours = runs.select("topic", F.explode(F.sequence("h", "end")).alias("h"), "records", "bytes")
    return hours.select("topic", F.timestamp_micros(F.col("h") * hour).alias("hour_start"), "records", "bytes")


#: One row for each 32,768 offsets of a topic partition; ``offsets`` has a bit for each.
OFFSET_BLOCKS = "topic string, partition int, block bigint, offsets binary, min_offset bigint, max_offset bigint, key_bytes bigint, value_bytes bigint"
BLOCK_KEY = ["topic", "partition", "block"]


def new_offset_blocks(records: DataFrame, known: DataFrame) -> DataFrame:
    """:data:`OFFSET_BLOCKS` of the records that ``known`` blocks don't have yet."""
    rows = distinct_records(records, F.octet_length("key").alias("kb"), F.octet_length("value").alias("vb"))
    rows = rows.withColumn("block", F.bitmap_bucket_number("offset")).withColumn("bit", F.bitmap_bit_position("offset"))
    rows = rows.join(known.select(*BLOCK_KEY, "offsets"), BLOCK_KEY, "left")
    byte = F.conv(F.hex(F.expr("substring(offsets, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("bigint")
    is_known = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1L, cast(bit % 8 as int))")) != 0, F.lit(False))
    return rows.where(~is_known).groupBy(*BLOCK_KEY).agg(
        F.bitmap_construct_agg("bit").alias("offsets"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.coalesce(F.sum("kb"), F.lit(0)).alias("key_bytes"), F.coalesce(F.sum("vb"), F.lit(0)).alias("value_bytes"),
    )


def merged_offset_blocks(blocks: DataFrame, *parts: str) -> DataFrame:
    """Blocks of different records, merged into one row each; ``parts`` are more columns to group by."""
    sizes = [F.sum(c).alias(c) for c in ("key_bytes", "value_bytes")] + ([F.max("batch").alias("batch")] if "batch" in blocks.columns else [])
    ends = [F.min("min_offset").alias("min_offset"), F.max("max_offset").alias("max_offset")]
    return blocks.groupBy(*parts, *BLOCK_KEY).agg(F.bitmap_or_agg("offsets").alias("offsets"), *ends, *sizes)


def summary_of_blocks(blocks: DataFrame) -> DataFrame:
    """The same columns as :func:`partition_summary`, from :data:`OFFSET_BLOCKS`."""
    return blocks.groupBy("topic", "partition").agg(
        F.sum(F.bitmap_count("offsets")).alias("records"), F.min("min_offset").alias("min_offset"), F.max("max_offset").alias("max_offset"),
        F.sum("key_bytes").alias("key_bytes"), F.sum("value_bytes").alias("value_bytes"),
    )
