"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Every n-gram has a place in one global order: rare ones first, by a counter
table over the whole corpus, then by hash.  Two documents that are similar
enough share an n-gram among the first few of each, so only documents that
meet in such a list are compared.

A comparison cuts the n-gram order into fragments (vertical partitions),
counts the common n-grams of each fragment separately and sums the counts per
pair.  No n-gram set crosses the network as a whole.

Groups of copies never expand into all pairs.  Documents with equal sets are
one vertex.  Each list first links its members to the most central one; then
only members that are still in different components, and whose positions in
the order allow a link, are compared.  Every link of the definition is either
found or lies inside a component already, so components are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import COUNT_PARTS, SPACED_WORDS, WordHasher, mix64, packed_counts, pieces, saved, summed_counts, text_buffer
from sluice.operators.graph import connected_components
from sluice.operators.joins import broadcast_if_small
from sluice.session import ship_package

#: Counters of the table that ranks n-grams by frequency.
COUNTER_BITS = 20
#: Vertical partitions of the n-gram order.
FRAGMENT_BITS = 3
#: Most documents whose ids are broadcast to fetch their texts; beyond it the texts are shuffled.
BROADCAST_IDS = 1_000_000


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; fewer words count as one run."""
    n = min(n, len(words))
    if not n:
        return words
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out = mix64(out * np.uint64(0x2545F4914F6CDD1D) + words[k : len(words) - n + 1 + k])
    return out


def _gram_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each piece of a batch with the hashed n-grams of each of its texts (repeats kept)."""
    hasher = WordHasher(SPACED_WORDS)
    for piece in pieces(batches):
        words, at = hasher.words(*text_buffer(piece.column("text")))
        whole = _grams(words, n) if len(words) >= n else words[:0]
        yield piece, [whole[a : z - n + 1] if z - a >= n else _grams(words[a:z], n) for a, z in zip(at[:-1], at[1:])]


def _counters(docs: DataFrame, n: int) -> np.ndarray:
    """How often n-grams occur, in a fixed number of counters shared by hash."""
    size = 1 << COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, sets in _gram_sets(batches, n):
            total += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=size)
        if total.any():
            yield packed_counts(np.split(total, COUNT_PARTS))

    out = np.zeros((COUNT_PARTS, size // COUNT_PARTS), np.int64)
    for part, counts in summed_counts(docs.select("text"), count).items():
        out[part] = counts
    return out.ravel()


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, row_key, n_grams, set_key, prefix``: set size, digest of the set, and the first n-grams in the global order."""
    order = docs.sparkSession.sparkContext.broadcast(np.minimum(_counters(docs, n), 2**31 - 1).astype(np.int32))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, sets in _gram_sets(batches, n):
            sizes, keys, prefixes = [], [], []
            for grams in map(np.unique, sets):
                size = len(grams)
                sizes.append(size)
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if size else None)
                often = order.value[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                first = np.argsort(often, kind="stable")[: size - (percent * size + 99) // 100 + 1]
                prefixes.append(grams[first].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    piece.column("row_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes))),
                ],
                ["doc_id", "row_key", "n_grams", "set_key", "prefix"],
            )

    return docs.mapInArrow(sign, "doc_id bigint, row_key bigint, n_grams bigint, set_key binary, prefix array<bigint>")


def _fragments(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``vertex, fragment, grams`` for the documents in ``wanted`` (``row_key, vertex, set_key``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, sets in _gram_sets(batches, n):
            rows = {"vertex": [], "fragment": [], "grams": []}
            for vertex, key, grams in zip(piece.column("vertex").to_pylist(), piece.column("set_key").to_pylist(), map(np.unique, sets)):
                if hashlib.blake2b(grams.tobytes(), digest_size=16).digest() != key:
                    continue  # another text with the same key
                borders = np.searchsorted(grams >> np.uint64(64 - FRAGMENT_BITS), np.arange(1, 1 << FRAGMENT_BITS))
                for fragment, part in enumerate(np.split(grams.view(np.int64), borders)):
                    if len(part):
                        rows["vertex"].append(vertex)
                        rows["fragment"].append(fragment)
                        rows["grams"].append(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["vertex"], pa.int64()), pa.array(rows["fragment"], pa.int32()), pa.array(rows["grams"], pa.list_(pa.int64()))],
                list(rows),
            )

    texts = docs.select("row_key", "text").join(broadcast_if_small(wanted, BROADCAST_IDS), "row_key")
    return texts.mapInArrow(cut, "vertex bigint, fragment int, grams array<bigint>").dropDuplicates(["vertex", "fragment"])


def _links(docs: DataFrame, pairs: DataFrame, vertices: DataFrame, n: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b, size_a, size_b) that are similar enough, as ``src, dst``.

    First the prefixes alone are compared: what they have in common and all
    that follows them bounds the overlap.  For the pairs left, the partial
    overlaps of all fragments are counted and summed.
    """
    enough = lambda common: common * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))
    prefixes = vertices.select("vertex", "prefix")
    both = pairs.join(prefixes.toDF("a", "prefix_a"), "a").join(prefixes.toDF("b", "prefix_b"), "b")
    rest = F.greatest(F.col("size_a") - F.size("prefix_a"), F.col("size_b") - F.size("prefix_b"))
    pairs = saved(both.where(enough(F.size(F.array_intersect("prefix_a", "prefix_b")) + rest)).select(*pairs.columns), "ngram-close-pairs")

    ends = pairs.select(F.col("a").alias("vertex")).union(pairs.select("b")).distinct()
    wanted = vertices.select("row_key", "vertex", "set_key").join(ends, "vertex")
    parts = saved(_fragments(docs, wanted, n), "ngram-fragments")
    partial = pairs.join(parts.toDF("a", "fragment", "grams_a"), "a").join(parts.toDF("b", "fragment", "grams_b"), ["b", "fragment"])
    overlaps = partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("common"))
    return overlaps.where(enough(F.col("common"))).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _may_link(a: str, b: str, percent: int):
    """Whether two members of a list can be similar enough.

    What stands before the first common n-gram in either order is not shared,
    nor is the difference of what follows it.
    """
    left, right = F.col(f"{a}.place"), F.col(f"{b}.place")
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = left + right + F.abs((size_a - left) - (size_b - right))
    return apart * (100 + percent) <= (100 - percent) * (size_a + size_b)


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_grams, component_id`` for every row of ``docs`` (``doc_id, text``).

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A
    document's set holds its distinct runs of ``n`` words, or all its words as
    one run if there are fewer.  Documents link when their sets' Jaccard
    similarity is at least ``percent`` / 100; ``component_id`` is the smallest
    id reachable over links.

    A null or blank text has no n-grams and is its own component.  Repeated
    rows each return a row; rows that repeat an id with another text stand for
    their own texts.  Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, n, percent).select("doc_id", "n_grams", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of :func:`similar_documents`, that with the smallest id; null ids come last.

    Of texts without n-grams, those with different ids stay.
    """
    rows = _grouped(docs, n, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))["row_key"].alias("row_key")
    keys = rows.where("component is not null").groupBy("component").agg(first).select("row_key")
    keys = keys.union(rows.where("component is null").select("row_key")).distinct().withColumnRenamed("row_key", "_row_key")
    return docs.join(keys, row_key() == F.col("_row_key"), "left_semi").dropDuplicates(["doc_id", "text"])


def row_key() -> Column:
    """Finds a text again, under a null or repeated id too."""
    return F.xxhash64("doc_id", "text")


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, row_key, n_grams, component, component_id`` for every row; without n-grams, the last two are null."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", row_key().alias("row_key"))
    signed = saved(_signatures(docs, n, percent), "ngram-signatures")
    # One vertex per distinct set; a row's key finds the text again.  The numbers are written, so they stay.
    sets = signed.where("n_grams > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("n_grams").alias("size"), F.first("prefix").alias("prefix")
    )
    vertices = saved(sets.withColumn("vertex", F.monotonically_increasing_id()), "ngram-vertices")
    # Size and place share a column, for smaller shuffles.
    entries = vertices.select("vertex", "size", F.posexplode("prefix").alias("place", "gram"))
    entries = entries.select("gram", "vertex", (F.shiftleft("size", 32) + F.col("place")).alias("packed"))
    size, place = F.shiftright("packed", 32).alias("size"), F.col("packed").bitwiseAND(0xFFFFFFFF).alias("place")
    by_gram = Window.partitionBy("gram")
    hub = F.min(F.struct((place / size).alias("depth"), "vertex", size, place)).over(by_gram)
    listed = entries.withColumn("hub", hub).withColumn("members", F.count("*").over(by_gram)).where("members > 1")
    lists = saved(listed.select("gram", "vertex", size, place, "hub"), "ngram-lists")

    stars = lists.alias("m").where((F.col("hub.vertex") != F.col("m.vertex")) & _may_link("m", "hub", percent))
    stars = stars.select(F.col("hub.vertex").alias("a"), F.col("m.vertex").alias("b"), F.col("hub.size").alias("size_a"), F.col("m.size").alias("size_b"))
    links = saved(_links(docs, stars.distinct(), vertices, n, percent), "ngram-links")
    groups = _groups(links)

    placed = lists.drop("hub").join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    several = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("gram")
    placed = placed.join(several, "gram")
    crossing = placed.alias("x").join(
        placed.alias("y"),
        (F.col("x.gram") == F.col("y.gram")) & (F.col("x.vertex") < F.col("y.vertex")) & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent),
    )
    crossing = crossing.select(F.col("x.vertex").alias("a"), F.col("y.vertex").alias("b"), F.col("x.size").alias("size_a"), F.col("y.size").alias("size_b"))
    more = saved(_links(docs, crossing.distinct(), vertices, n, percent), "ngram-links")
    if not more.isEmpty():
        groups = _groups(links.union(more))

    named = vertices.select("set_key", "vertex", "doc_id").join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component", "component_id")
    return signed.drop("prefix").join(named, "set_key", "left").select("doc_id", "row_key", "n_grams", "component", "component_id")


def _groups(links: DataFrame) -> DataFrame:
    """``vertex, component`` for all ends of ``links``."""
    return connected_components(links.select(F.col("src").alias("v")).union(links.select("dst")), links).withColumnRenamed("v", "vertex")
