"""Reports over whole tables of a folder, one for each text operator.

Each function takes a session and the folder of the tables ``documents``,
``pages``, ``benchmark`` and ``labels``, and returns one row per document or
page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, fingerprints, html_text, jaccard, language, mixing, secrets, sharding, token_blocks, token_counts, toxicity
from sluice.llm.common import held_out, saved
from sluice.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Tokens that a model reads at once.
CONTEXT_TOKENS = 1024


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, their likeness, and for every hundredth id the number of near rows."""
    rows = saved(fingerprints.edited_likeness(read_table(spark, folder, "documents", ["doc_id", "text"])), "fingerprints")
    near = fingerprints.near_counts(rows).withColumn("asked", F.lit(True))
    rows = rows.withColumn("asked", F.when(F.col("doc_id") % 100 == 0, True)).join(near, ["fingerprint", "asked"], "left")
    digits = lambda name: F.lower(F.lpad(F.hex(name), 16, "0")).alias(name)
    return rows.select("doc_id", "n_chars", "edited_sha256", digits("fingerprint"), digits("edited_fingerprint"), "near_edited", "near_next", "n_near")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    mix = mixing.mixed(read_table(spark, folder, "documents", ["doc_id", "source", "text"]))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extracted(read_table(spark, folder, "pages", ["page_id", "url", "html"]))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in phrases of the benchmark, and the items they come from."""
    found = decontamination.benchmark_overlaps(read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model trained on the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    model = toxicity.trained(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return toxicity.scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.9 over their runs of three words."""
    groups = jaccard.similar_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), n=3, percent=90)
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the passwords, keys and tokens in each document."""
    found = secrets.secret_spans(read_table(spark, folder, "documents", ["doc_id", "text"]))
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place and checksum of each document's token ids, read back from the coded blocks."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_blocks.read_tokens(token_blocks.write_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document among eight shards, by its id, and its shard among nine."""
    placed = sharding.placed(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document by a model trained on the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    found = language.with_language(docs, language.trained(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one context."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    counts = token_counts.counted(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
