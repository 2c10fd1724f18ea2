"""Prepare a training corpus: drop toxic texts, near copies and test material, mix the sources, deal out shards.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables, and returns the documents it keeps.  All but
the last return the columns they were given.  :func:`run` writes each stage's
result to the shared checkpoint folder and reads it back, so a lost executor
repeats one stage at most.

Null and empty texts are neither toxic nor copies nor test material, but a mix
takes no words from them, so they end there.  Rows that repeat are copies.
Columns may have any names, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import decontamination, jaccard, mixing, sharding, toxicity
from sluice.llm.common import saved
from sluice.sources.tables import read_table


USED = ("doc_id", "text", "source")


def _on_plain_names(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage`` and return the columns of ``docs``; those it doesn't use are renamed meanwhile, so no name clashes."""
    plain = [name if name in USED else f"column_{number}" for number, name in enumerate(docs.columns)]
    return stage(docs.toDF(*plain)).select(*plain).toDF(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not predict to be toxic."""
    model = toxicity.trained(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return _on_plain_names(docs, lambda plain: toxicity.scored(plain, model, keep=tuple(plain.columns)).where("predicted = 0"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by similar runs of five words (Jaccard 0.8)."""
    return _on_plain_names(docs, jaccard.one_of_each)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in phrases of ``benchmark``."""
    benchmark = read_table(spark, folder, "benchmark")
    overlaps = lambda plain: decontamination.benchmark_overlaps(plain, benchmark, keep=tuple(plain.columns))
    return _on_plain_names(docs, lambda plain: overlaps(plain).where(~decontamination.contaminated()))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return _on_plain_names(docs, mixing.mixed_documents)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ``shard``, of eight, that their id belongs to; it replaces a column of that name."""
    return docs.withColumn("shard", sharding.shard_of("doc_id", (1.0,) * 8))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
