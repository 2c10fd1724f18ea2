"""The stages of the corpus pipeline on odd rows: nulls, repeated rows, tied sources, clashing columns and an empty table."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row_key string, shard string, label string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark beside the documents; the insults are made up for the test."""
    root, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    text = lambda n: " ".join(draw.choices(words, k=n))
    rows = [(k, text(60) + (" you stupid worthless idiot" * 5 if k % 4 == 0 else ""), "en", f"s{k % 3}", k, "x", "y", "z") for k in range(120)]
    rows += [(200, rows[1][1], "en", "s1", 1, "x", "y", "z"), rows[2], (201, None, None, None, None, None, None, None), (202, "", "en", "s1", 0, None, None, None)]
    item = text(30)
    rows.append((203, item + " " + text(20), "en", "s2", 1, "x", "y", "z"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, 0, int(k % 4 == 0)) for k in range(120)] + [(None, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, ids = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.saved(stage(spark, kept, folder), "stage")
        ids[name] = [r.doc_id for r in kept.select("doc_id").collect()]
        assert kept.columns == docs.columns
    clean = {k for k in range(120) if k % 4}
    assert set(ids["toxicity"]) == clean | {200, 201, 202, 203}
    assert sorted(ids["near duplicates"]) == sorted(clean | {201, 202, 203})
    assert sorted(ids["benchmark decontamination"]) == sorted(clean | {201, 202})
    assert set(ids["source mix"]) <= clean and len(ids["source mix"]) > 40
    assert sorted(ids["shards"]) == sorted(ids["source mix"])
    assert kept.where(~F.col("shard").between(0, 7)).count() == 0 and kept.where("_row_key = 'x' AND label = 'z'").count() == kept.count()


def test_stages_on_an_empty_table(spark, folder):
    kept = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, folder)
        assert kept.count() == 0
