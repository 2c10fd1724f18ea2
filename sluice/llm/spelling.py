"""Group the spelling variants of a corpus: words that differ from a far more frequent one by a single letter.

If two words are one edit apart, their common beginning and end together are
as long as the longer word less one letter, so one half of it is intact.
Words are therefore dealt out by their halves.  Those that share one are
compared in blocks, as padded matrices of code points, whose common prefix and
suffix lengths tell single edits from all others.  A half that very many words
share is cut into blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import saved
from sluice.session import ship_package

#: Words in a block, fewer if their letters would be more than ``BLOCK_LETTERS``.
BLOCK = 512
BLOCK_LETTERS = 1 << 16
#: Pairs of words that are compared at once.
PAIRS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` of all words of at least ``letters`` letters and ``least`` occurrences.

    Words are runs of the letters A to Z and of U+00C0 to U+00FF; only A to Z
    lose their case.  Null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{letters},}})"), F.lit(1))
    runs = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    words = runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least)


def half(size):
    """Letters in the first half of a word; the second half has the rest of ``size``."""
    return size // 2 if isinstance(size, int) else F.floor(size / 2).cast("int")


def tiles(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """Words to compare with each other: ``size, prefix, same, left, right``.

    ``size`` is the length of the longer word of a pair, and ``prefix`` tells
    whether the words share the first half of it or the second.  A row is a
    pair of blocks; if both are the ``same``, ``right`` is empty.
    """
    length, keys = F.length("word"), []
    # A word can be the longer one of a pair or the shorter.
    for size in (length, length + 1):
        keys.append(F.struct(size.alias("size"), F.lit(True).alias("prefix"), F.xxhash64(F.substring("word", F.lit(1), half(size))).alias("half")))
        keys.append(F.struct(size.alias("size"), F.lit(False).alias("prefix"), F.xxhash64(F.right("word", size - half(size))).alias("half")))
    key = ["size", "prefix", "half"]
    dealt = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("key.*", "word", "n")
    most = F.greatest(F.least(F.lit(block), F.floor(BLOCK_LETTERS / F.col("size"))), F.lit(1))
    large = dealt.groupBy(*key).agg(F.count("*").alias("words")).where(F.col("words") > most)
    large = saved(large.select(*key, F.ceil(F.col("words") / most).alias("blocks")), "spelling-large")
    dealt = dealt.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    member = F.struct("word", "n")
    pairs = dealt.groupBy(*key, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), member)).alias("left"), F.collect_list(F.when(F.col("own") > F.col("other"), member)).alias("right")
    )
    same = F.col("first") == F.col("second")
    pairs = pairs.where(F.when(same, F.size("left") > 1).otherwise((F.size("left") > 0) & (F.size("right") > 0)))
    return pairs.select("size", "prefix", same.alias("same"), "left", "right")


def padded(letters: np.ndarray) -> np.ndarray:
    """A matrix of code points with its rows end to end in 64-bit lanes, zeros at the end; a letter takes 8 bits if all fit."""
    kind = np.uint8 if letters.max(initial=0) < 256 else np.uint32
    in_lane = 8 // kind().itemsize
    rows = np.zeros((len(letters), -(-letters.shape[1] // in_lane) * in_lane), kind)
    rows[:, : letters.shape[1]] = letters
    return rows.view("<u8")


def common_letters(lanes: np.ndarray, size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Letters that the rows ``a`` and ``b`` of :func:`padded` share from the start, of rows that differ."""
    bits = 8 if lanes.shape[1] == -(-size // 8) else 32
    common, open_pairs = np.zeros(len(a), np.int64), np.arange(len(a))
    for lane in range(lanes.shape[1]):
        column = lanes[:, lane]
        differing = column[a[open_pairs]] ^ column[b[open_pairs]]
        # The lowest bit that differs lies in the first letter that does.
        equal_bits = np.bitwise_count((differing & -differing) - np.uint64(1))
        common[open_pairs] += equal_bits // bits
        open_pairs = open_pairs[differing == 0]
        if not len(open_pairs):
            break
    return common


def near_pairs(size: int, prefix: np.ndarray, same: np.ndarray, left: np.ndarray, right: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` of all pairs one edit apart whose longer word has ``size`` letters.

    ``words`` holds the left and right blocks of one tile after the other,
    ``left`` and ``right`` their numbers of words.  A pair that shares both
    halves is in two tiles and is found where the first half is shared.
    """
    letters = np.array(words.to_pylist(), f"U{size}").view(np.uint32).reshape(len(words), size)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    # Read backwards from each word's last letter, the padding comes last again.
    backwards = np.take_along_axis(letters, (lengths[:, None] - 1 - np.arange(size)) % size, 1)
    begins, ends = padded(letters), padded(backwards)
    tile = np.repeat(np.arange(len(left)), left)
    first = np.cumsum(left + right) - left - right
    own = first[tile] + np.arange(len(tile)) - (np.cumsum(left) - left)[tile]
    # In a block of its own, a word is compared with those after it.
    start = np.where(same[tile], own + 1, (first + left)[tile])
    partners = (first + left + right)[tile] - start
    total = np.cumsum(partners)
    found, at = [], 0
    while at < len(own):
        until = max(int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")), at + 1)
        n = partners[at:until]
        a = np.repeat(own[at:until], n)
        b = np.arange(n.sum()) + np.repeat(start[at:until] - (np.cumsum(n) - n), n)
        common = common_letters(begins, size, a, b)
        here = (np.maximum(lengths[a], lengths[b]) == size) & ((common >= half(size)) == np.repeat(prefix[tile[at:until]], n))
        a, b, common = a[here], b[here], common[here]
        near = common + common_letters(ends, size, a, b) >= size - 1
        found.append((a[near], b[near]))
        at = until
    return tuple(np.concatenate(side) for side in zip(*found))


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, near, near_n`` for both words of each pair one edit apart in the rows of :func:`tiles`."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            sides = [part.column(name) for name in ("left", "right")]
            left, right = (np.diff(side.offsets.to_numpy()).astype(np.int64) for side in sides)
            # Blocks of a tile one after the other: the left one of each, then its right one.
            order = np.argsort(np.concatenate([np.repeat(2 * np.arange(len(left)), left), np.repeat(2 * np.arange(len(right)) + 1, right)]), kind="stable")
            members = pa.concat_arrays([side.flatten() for side in sides]).take(pa.array(order))
            word, n = members.field("word"), members.field("n")
            prefix, same = (part.column(name).to_numpy(zero_copy_only=False) for name in ("prefix", "same"))
            a, b = near_pairs(size, prefix, same, left, right, word)
            a, b = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
            if len(a):
                yield pa.RecordBatch.from_arrays([word.take(a), word.take(b), n.take(b)], ["word", "near", "near_n"])


def variants(words: DataFrame, times: int = 10, block: int = BLOCK) -> DataFrame:
    """Form and root of each of the distinct ``word, n``: ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    The most frequent of them, the first by code points among equals, is the
    word's form if it occurs at least ``times`` as often, else the form is
    null.  The root is the last word on the way from form to form.
    """
    ship_package(words.sparkSession)
    words = saved(words.select("word", "n"), "spelling-words")
    near = tiles(words, block).mapInArrow(compared, "word string, near string, near_n bigint")
    none = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    found = none.unionByName(near.withColumn("n", F.lit(None).cast("bigint"))).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rarity"), "near"))).alias("best")
    )
    is_form = -F.col("best.rarity") >= times * F.col("n")
    found = found.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rarity")).alias("form_n"))
    found = saved(found, "spelling-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by a factor with each form, which bounds the way; every join doubles the part of it that is done.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(math.log(most, times), 1)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
