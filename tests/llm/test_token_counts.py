"""Token counts equal those of the tokenizer library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import token_counts

PARTS = ["'", "s", "re", "ve", "ll", " ", "  ", "\n", "\t", "\r\n", "a", "Z", "é", "日", "😀", "́", "　", "1", "23", "²", "!", "...", "<|endoftext|>", "<|endo", "the", "aaaa", " The"]


@pytest.fixture(scope="module")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both(byte_tokenizer):
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    counter = token_counts.TokenCounter(definition, token_counts.character_classes(tokenizer))
    return counter, lambda texts: [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_match_the_library(both):
    draw = random.Random(0)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(60))) for _ in range(3000)] + ["", None, "'"]
    assert both[0](pa.array(texts)).tolist() == both[1](texts)


def test_long_words_match_the_library(both):
    draw = random.Random(1)
    texts = ["a" * 5000, "ab" * 3000 + "a", "x" * (token_counts.LONG + 1), "".join(draw.choices("abcdefgh", k=20_000))]
    assert both[0](pa.array(texts)).tolist() == both[1](texts)


def test_long_texts_are_counted_in_parts(both, monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE_BYTES", 50)
    draw = random.Random(2)
    for _ in range(100):
        text = "".join(draw.choices(PARTS, k=200))
        assert both[0](pa.array([text])).tolist() == both[1]([text])


def test_every_other_skips_neighbours():
    assert token_counts.every_other(np.array([0, 1, 2, 3, 5, 7, 8])).tolist() == [0, 2, 5, 7]


def test_odd_rows(spark, byte_tokenizer, both):
    rows = [(1, "some text", 5), (1, "some text", 5), (None, "no id", 6), (2, None, 7), (3, "", None), (4, "word " * 50_000, 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    want = sorted(((i, len(t or ""), n) for (i, t, _), n in zip(rows, both[1]([t for _, t, _ in rows]))), key=str)
    assert sorted(map(tuple, token_counts.counted(docs, byte_tokenizer).collect()), key=str) == want
    assert token_counts.counted(docs.where(F.lit(False)), byte_tokenizer).count() == 0


def test_other_tokenizers_are_refused(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.counted(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), tokenizer_file)
