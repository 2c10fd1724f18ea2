"""Mix documents of several sources so that each source gets its share of the words.

The mix is made of equal blocks of words.  Blocks go to sources by highest
quotients (Sainte-Laguë), and a source's blocks to its shards the same way,
which gives integer quotas.  A shard's documents follow one another in a
seeded order and the quota takes the first blocks of that stream, from the
start again where it asks for more words than there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Relative weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MAX_REPEATS = 3
#: Words in a block.
BLOCK_WORDS = 32
#: Words in a shard, as long as a source has no more than ``MAX_SHARDS``.
SHARD_WORDS = 100_000
MAX_SHARDS = 4096


def apportion(parties: DataFrame, group: list[str], name: str, votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the ``seats`` of each group dealt out by the highest quotients votes / 1, / 3, / 5, ...

    Only quotients near the last winning one are ranked: with S parties, a
    divisor can err by S / 2 seats at most, so all others are sure to win or
    lose.  Parties without votes get nothing; equal quotients go by ``name``.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    rows = parties.withColumn("_all", F.sum(votes).over(whole)).withColumn("_half", F.count("*").over(whole) / 2)
    share = lambda n: F.when((F.col("_all") > 0) & (n > 0), F.col(votes) * n / F.col("_all")).otherwise(0.0)
    sure = F.greatest(F.floor(share(F.col(seats) - F.col("_half")) - 0.5), F.lit(0))
    possible = F.when(F.col(votes) > 0, F.floor(share(F.col(seats) + F.col("_half")) + 1.5)).otherwise(0)
    rows = rows.withColumn("_sure", sure).withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
    tried = rows.withColumn("_seat", F.explode_outer(F.when(possible > F.col("_sure"), F.sequence(F.col("_sure") + 1, possible))))
    by_quotient = whole.orderBy(F.desc_nulls_last(F.col(votes) / (2 * F.col("_seat") - 1)), F.asc_nulls_last(name))
    won = (F.row_number().over(by_quotient) <= F.col("_left")) & F.col("_seat").isNotNull()
    tried = tried.withColumn("_won", won.cast("long"))
    return tried.groupBy(*parties.columns).agg((F.first("_sure") + F.sum("_won")).alias("quota"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row per source, ``source, source_size``.

    Sources share the sum of all sizes by weight.  None gets more than
    ``max_repeats`` times its size; what it cannot take is shared by the others
    in the same way.  Weights go to sources in order of code points, null last.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    most = max_repeats * F.col("source_size")
    rows = sizes.withColumn("place", F.row_number().over(by_name)).withColumn("weight", weight).withColumn("fill", most / F.col("weight"))
    # Sources reach their limit in order of "fill"; "level" is the words per weight if exactly those before have.
    order = everything.orderBy("fill", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    capped = F.sum(most).over(order) - most
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
    # The first source that the level doesn't fill sets it; of those that tie, only the first has all before it counted.
    rows = rows.withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "place", "level"))).over(everything)["level"])
    return rows.select("source", "source_size", F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mixed(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document a mix takes: ``doc_id, source, size, source_size, target, taken``.

    Words are runs of anything but ASCII white space.  ``taken`` counts
    repeats and is at most ``max_repeats * size``; documents at the end of a
    quota are taken in part.  The same rows and seed give the same mix, in any
    order and partitioning.  A null source is a source of its own; null and
    blank texts have size 0 and are not taken; repeated rows count each.
    """
    pick = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), pick.alias("pick"))
    sized = saved(sized, "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    quotas = apportion(targets.withColumn("seats", blocks), [], "source", "target", "seats")
    quotas = quotas.withColumn("shards", F.least(F.floor(F.col("source_size") / SHARD_WORDS) + 1, F.lit(MAX_SHARDS)))
    quotas = saved(quotas.withColumnRenamed("quota", "blocks").drop("seats"), "mix-quotas")

    rows = sized.alias("d").join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))).drop(F.col("q.source"))
    rows = rows.withColumn("shard", F.pmod("pick", "shards"))
    shards = rows.groupBy("source", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["source"], "shard", "shard_size", "blocks")
    shards = shards.select("source", "shard", "shard_size", F.least(F.col("quota") * block_words, max_repeats * F.col("shard_size")).alias("words"))

    rows = rows.alias("d").join(shards.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.shard") == F.col("s.shard")))
    rows = rows.select("d.*", "shard_size", "words")
    stream = Window.partitionBy("source", "shard").orderBy("pick", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum("size").over(stream) - F.col("size")
    rest = F.least(F.greatest(F.pmod("words", "shard_size") - F.col("start"), F.lit(0)), F.col("size"))
    taken = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size")) * F.col("size") + rest).otherwise(0)
    return rows.withColumn("start", start).select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as :func:`mixed` takes them, in whole documents.

    What is taken in part is rounded up or down by a seeded draw, up as often
    as its share says, so that documents of any length get in and the words
    meet the targets on average.  Rows that repeat both id and source share
    what is taken of them.
    """
    taken = mixed(docs, seed).where("size > 0").groupBy("doc_id", "source").agg((F.sum("taken") / F.sum("size")).alias("_share"))
    rows = docs.alias("d").join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source")))
    draw = F.pmod(F.xxhash64("d.text", "d.doc_id", F.lit(seed)), F.lit(1 << 32)) / (1 << 32)
    copies = F.when(F.regexp_like("d.text", F.lit(WORD)), F.floor(F.col("_share") + draw)).otherwise(0).cast("int")
    rows = rows.withColumn("_copies", copies).where("_copies > 0")
    return rows.select("d.*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")
