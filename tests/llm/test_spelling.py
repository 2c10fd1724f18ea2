"""Spelling variants equal those that a comparison of all pairs finds."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def all_pairs(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(others, key=lambda b: (-counts[b], b)) for a, others in near.items() if others}
    form = {a: b for a, b in best.items() if counts[b] >= 10 * counts[a]}
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return sorted(out)


@pytest.mark.parametrize("letters, block", [("abé", 512), ("ab", 7), ("ab日", 20)])
def test_variants_match_all_pairs(spark, letters, block):
    draw = random.Random(block)
    counts = {"".join(draw.choices(letters, k=draw.randrange(5, 9))): draw.choice([1, 1, 2, 30, 400, 5000]) for _ in range(250)}
    counts |= {"x" * n: n for n in (20, 21, 5000, 5001)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert sorted(map(tuple, spelling.variants(words, block=block).collect())) == all_pairs(counts)


def test_forms_are_followed_to_the_root(spark):
    counts = {"lettera": 1, "letterab": 10, "letterabc": 100, "letterabcd": 1000, "letterabcde": 10_000, "letterabcdef": 99_999}
    got = {r.word: r for r in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}
    assert {r.root for w, r in got.items() if w != "letterabcdef"} == {"letterabcde"} and got["letterabcdef"].form is None


def test_words_of_odd_texts(spark):
    texts = ["Straßen STRASSEN strassen, Éclairs éclairs", "Éclairs; a1234567 short", None, "", "Éclairs" * 2, "wordword " * 30_000]
    docs = spark.createDataFrame([(1, t) for t in texts], "n bigint, text string")
    plain = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) if len(w) > 6)
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {w: n for w, n in plain.items() if n > 1}
    none = spelling.variants(spelling.word_counts(docs.where(F.lit(False))))
    assert none.count() == 0 and none.columns == ["word", "form", "root", "n", "n_near", "form_n"]
