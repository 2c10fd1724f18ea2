"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius.

Everything here is a DataFrame expression.  A text's terms are its pairs of
neighbouring words; each votes on the 64 bits of its hash with its length as
weight, so that long, rare words count more than short, common ones.  Votes
for bits k and k + 32 share the two halves of one 64-bit sum.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"
#: Most ranges of ids in which texts meet their successor.
MAX_RANGES = 65_536
#: Documents in a range, as long as there are no more ranges than that.
RANGE_ROWS = 64
HALVES = 0x0000000100000001


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``texts`` without ``text``, and ``fingerprint``, 64 bits as a long.

    The other columns must identify a row.  Equal texts have equal
    fingerprints; null and blank texts have 0.
    """
    keys = [c for c in texts.columns if c != text]
    words = texts.withColumn("words", F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")), " "))
    pairs = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"))
    terms = words.select(*keys, F.explode(pairs).alias("pair")).select(*keys, F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
    # The last word has no right neighbour and votes alone.
    weight = F.octet_length("a") + F.coalesce(F.octet_length("b"), F.lit(0))
    terms = terms.select(*keys, F.xxhash64("a", "b").alias("hash"), weight.cast("long").alias("weight"))
    votes = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(HALVES) * F.col("weight")).alias(f"v{k}") for k in range(32)]
    summed = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    bits = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"v{k}").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(f"v{k}", 32)
        bits = bits.bitwiseOR(F.when(low * 2 > F.col("total"), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
        bits = bits.bitwiseOR(F.when(high * 2 > F.col("total"), F.shiftleft(F.lit(1).cast("long"), k + 32)).otherwise(F.lit(0).cast("long")))
    return summed.select(*keys, bits.alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Cosine similarity of two texts as their fingerprints tell it, from 0 to 1."""
    apart = F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
    return F.when(apart >= 32, 0.0).otherwise(F.cos(apart * F.lit(3.141592653589793 / 64)))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``query, fingerprint`` of the two tables' fingerprints that differ in at most ``radius`` bits.

    The bits are cut into twice ``radius`` blocks.  Two fingerprints within
    the radius agree on half of the blocks at least, so each choice of that
    many blocks is a table sorted by them, and fingerprints that meet in a
    table are compared.  Both inputs have a column ``fingerprint``; repeated
    and null values are ignored.
    """
    blocks = max(2 * radius, 1)
    borders = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << borders[k + 1]) - (1 << borders[k])) for k in range(blocks)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    tables = [signed(sum(choice)) for choice in combinations(masks, blocks - radius)]

    def spread(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in tables])
        distinct = df.select("fingerprint").where("fingerprint is not null").distinct()
        return distinct.select(F.col("fingerprint").alias(name), F.posexplode(keys).alias("table", "key"))

    met = spread(queries, "query").join(spread(prints, "other"), ["table", "key"])
    met = met.where(F.bit_count(F.col("query").bitwiseXOR(F.col("other"))) <= radius)
    return met.select("query", F.col("other").alias("fingerprint")).distinct()


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of all rows with ``next_text``, the text that follows in order of id; the first follows the last.

    Rows are dealt out by ranges of ids, and the first row of each range is
    also sent to the range before, so that no task sees all rows.  Columns
    ``range`` and ``place`` number the rows; those with ``guest`` stand in for
    the next range's first row and have no ``next_text``.  Null ids come
    first; rows with equal ids are in order of their text.
    """
    docs = docs.select("doc_id", "text")
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    low, high = ends["low"] or 0, ends["high"] or 0
    width = max(1, (high - low + 1) // max(1, min(ends["n"] // RANGE_ROWS, MAX_RANGES)))
    ranged = docs.withColumn("range", F.coalesce(F.floor((F.col("doc_id") - low) / width) + 1, F.lit(0)))
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    around = Window.orderBy("range")
    firsts = firsts.select(
        F.col("first"),
        F.coalesce(F.lag("range").over(around), F.max("range").over(Window.partitionBy())).alias("before"),
        F.when(F.lag("range").over(around).isNull(), 2).otherwise(1).alias("turn"),
    )
    guests = ranged.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first")))
    guests = guests.select("doc_id", "text", F.col("before").alias("range"), F.col("turn").alias("guest"))
    rows = ranged.withColumn("guest", F.lit(0)).unionByName(guests)
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order))
    return rows.withColumn("guest", F.col("guest") > 0)


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, a copy of it with a new last quarter, and compare.

    The edited text has its last ``floor(n_chars / 4)`` characters replaced by
    as many from the beginning of the next document (:func:`with_next`).
    Returns, for each row, ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint``, and the likeness of the fingerprint to the edited
    text's (``near_edited``) and the next document's (``near_next``).  A null
    text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    cut = F.floor(F.char_length(text) / 4).cast("int")
    kept = F.substring(text, F.lit(1), F.char_length(text) - cut)
    rows = with_next(docs).select(
        "doc_id", "range", "place", "guest", text.alias("text"),
        F.concat(kept, F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut)).alias("edited"),
    )
    both = rows.select(
        "range", "place", "guest", "doc_id",
        F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.map_from_arrays(F.array(F.lit(False), F.lit(True)), F.array("text", "edited"))).alias("changed", "text"),
    )
    both = fingerprints(both.where("not (guest and changed)"))
    value = lambda changed: F.max(F.when(F.col("changed") == changed, F.col("fingerprint")))
    joined = both.groupBy("range", "place", "guest", "doc_id").agg(
        F.max("n_chars").alias("n_chars"),
        F.max(F.when(~F.col("changed"), F.col("edited_sha256"))).alias("edited_sha256"),
        value(False).alias("own"), value(True).alias("edited"),
    )
    order = Window.partitionBy("range").orderBy("place")
    joined = joined.withColumn("following", F.lead("own").over(order)).where("not guest")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", F.col("own").alias("fingerprint"), F.col("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "following").alias("near_next"),
    )


def near_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``fingerprint, n_near`` for the fingerprints of every hundredth id: how many rows lie within ``radius`` bits.

    The rows themselves count.  ``prints`` has ``doc_id, fingerprint``; copies
    are counted first, so that a text that occurs often is compared once.
    """
    counts = prints.groupBy("fingerprint").count()
    pairs = near_fingerprints(prints.where("doc_id % 100 = 0"), counts, radius)
    return pairs.join(counts, "fingerprint").groupBy("query").agg(F.sum("count").alias("n_near")).withColumnRenamed("query", "fingerprint")
