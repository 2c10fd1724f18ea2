"""Find the passages of test sets inside training documents with a full-text index.

Each block of training text (a shard) gets an FM-index over its words: the
Burrows-Wheeler transform of the word sequence in a wavelet matrix.  All
phrases of the test items are searched backwards at once, a word per step, and
their occurrences are located by walking to sampled suffix positions.
Overlapping occurrences merge into the spans to remove.

Words that no test item holds cannot be part of an occurrence, so they only
separate the runs of words that are indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import LETTER_WORDS, WordHasher, add_columns, text_buffer

#: Most bytes of test items that one pass over the training text searches for.
ITEM_BYTES = 32 << 20
#: Every so many positions of the indexed text, the suffix position is kept.
SAMPLE_EVERY = 8


class WordIndex:
    """FM-index of a sequence of symbols from 1 up, cut into runs by zeros; the last symbol is a zero."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = self._suffixes(text)
        last = text[order - 1]
        self.last = last
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (last >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            last = np.concatenate([last[~ones], last[ones]])
        run_start = text[order - 1] == 0
        self.kept = np.where(run_start | (order % SAMPLE_EVERY == 0), order, -1)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Start positions of all suffixes in order; each zero is a symbol of its own, so comparisons end with the run."""
        n, zero = len(text), text == 0
        rank = np.where(zero, np.cumsum(zero) - 1, text + zero.sum())
        step = 1
        while True:
            following = np.zeros(n, np.int64)
            following[:-step] = rank[step:] + 1
            key = rank * (n + int(text.max()) + 2) + following
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.concatenate([[0], np.diff(key[order]) > 0]))
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1 or step >= n // 2 + 1:
                return order
            step *= 2

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First row whose suffix starts with ``symbol`` followed by that of row ``at`` or a later one."""
        start = np.zeros_like(at)
        for bit, zeros in self.levels:
            ones = (symbol >> bit) & 1 == 1
            at = np.where(ones, zeros[-1] + at - zeros[at], zeros[at])
            start = np.where(ones, zeros[-1] + start - zeros[start], zeros[start])
        return self.before[symbol] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of ``phrases``, a matrix padded with zeros on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            alive = alive[(high[alive] > low[alive]) & (column[alive] > 0)]
            if not len(alive):
                break
            low[alive], high[alive] = self._step(column[alive], low[alive]), self._step(column[alive], high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``."""
        out, walked, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            found = self.kept[rows]
            done = found >= 0
            out[open_[done]] = found[done] + walked
            open_, rows = open_[~done], rows[~done]
            rows = self._step(self.last[rows], rows)
            walked += 1
        return out


class Phrases:
    """The windows of words of a block of test items, as symbols, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        hasher = WordHasher(LETTER_WORDS)
        words, at = hasher.words(*text_buffer(pa.array([text for _, text in items], pa.string())))
        self.vocabulary = np.unique(words)
        symbols = np.searchsorted(self.vocabulary, words) + 1
        holders: dict[bytes, set[str]] = {}
        for (item, _), start, end in zip(items, at[:-1], at[1:]):
            for first in range(start, max(end - window + 1, start + (end > start))):
                phrase = np.zeros(window, np.int64)
                part = symbols[first : min(first + window, end)]
                phrase[window - len(part) :] = part
                holders.setdefault(phrase.tobytes(), set()).update([item] if item is not None else [])
        self.matrix = np.frombuffer(b"".join(holders), np.int64).reshape(-1, window)
        self.lengths = (self.matrix > 0).sum(axis=1)
        self.items = [sorted(x) for x in holders.values()]

    def occurrences(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word, and the phrase, of each occurrence in texts that begin at ``at``."""
        none = np.zeros(0, np.int64)
        if not len(self.matrix) or not len(words):
            return none, none
        place = np.searchsorted(self.vocabulary, words)
        known = self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] == words
        # Runs of known words within a text, of at least the shortest phrase.
        starts_run, ends_run = known.copy(), known.copy()
        starts_run[1:] &= ~known[:-1]
        ends_run[:-1] &= ~known[1:]
        borders = at[(at > 0) & (at < len(words))]
        starts_run[borders], ends_run[borders - 1] = known[borders], known[borders - 1]
        first, end = np.flatnonzero(starts_run), np.flatnonzero(ends_run) + 1
        long = end - first >= self.lengths.min()
        first, end = first[long], end[long]
        if not len(first):
            return none, none
        sizes = end - first + 1
        text_start = np.cumsum(sizes) - sizes
        position = np.arange(sizes.sum()) + np.repeat(first - text_start, sizes)
        text = place[np.minimum(position, len(words) - 1)] + 1
        text[text_start + sizes - 1] = 0
        index = WordIndex(text, len(self.vocabulary) + 1)
        low, high = index.search(self.matrix)
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return position[index.locate(rows)], np.repeat(np.arange(len(counts)), counts)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_words``, ``n_hit``, ``spans`` and ``items``, a row for each document.

    Words are runs of ASCII letters and digits and of all characters outside
    ASCII, A-Z lower-cased.  A phrase is a run of ``window`` words of a test
    item (``item_id, text``), or all words of a shorter item.  ``spans`` are
    the merged occurrences, as numbers of the first word and the one after the
    last; ``n_hit`` is the number of words in them; ``items`` are the ids of
    the items found, sorted as strings.

    Null and empty texts have no words.  Test items without words match
    nothing; items that repeat an id count once; items without an id cause
    hits but are not listed.  Test sets of any size are searched in blocks of
    bounded size, one after the other in the same tasks.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = int(size // ITEM_BYTES) + 1
    out = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = spark.sparkContext.broadcast(Phrases([tuple(row) for row in part.collect()], window))
        last = block == blocks - 1
        found = ("spans", "items") if block else ()
        kept = [*keep] if last else [*dict.fromkeys([*keep, "text"])]
        out = add_columns(out, _searcher(phrases, found), RESULT, kept, uses=found)
    return out


RESULT = "n_words bigint, n_hit bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


def _searcher(phrases, found: tuple[str, ...]):
    """Search each piece of text for ``phrases`` and merge the result with what earlier blocks ``found``."""

    def start():
        hasher = WordHasher(LETTER_WORDS)

        def search(piece: pa.RecordBatch) -> list[pa.Array]:
            words, at = hasher.words(*text_buffer(piece.column("text")))
            first, phrase = phrases.value.occurrences(words, at)
            changes = np.bincount(first, minlength=len(words) + 1) - np.bincount(
                first + phrases.value.lengths[phrase], minlength=len(words) + 1
            )
            of_text = np.searchsorted(at, first, "right") - 1
            items: list[set[str]] = [set() for _ in range(piece.num_rows)]
            for row, p in np.unique(np.stack([of_text, phrase], axis=1), axis=0):
                items[row].update(phrases.value.items[p])
            if found:
                for row, (spans, names) in enumerate(zip(piece.column("spans").to_pylist(), piece.column("items").to_pylist())):
                    items[row].update(names)
                    for span in spans:
                        changes[at[row] + span["start"]] += 1
                        changes[at[row] + span["end"]] -= 1
            hit = np.cumsum(changes)[:-1] > 0
            # A span ends with its text, even if the next text begins with a hit.
            text_start = np.zeros(len(words) + 1, bool)
            text_start[at] = True
            begins = np.flatnonzero(hit & (text_start[:-1] | ~np.concatenate([[False], hit[:-1]]) if len(hit) else hit))
            ends = np.flatnonzero(hit & (text_start[1:] | ~np.concatenate([hit[1:], [False]]) if len(hit) else hit)) + 1
            shift = at[np.searchsorted(at, begins, "right") - 1]
            spans = pa.StructArray.from_arrays([pa.array(begins - shift), pa.array(ends - shift)], ["start", "end"])
            hits = np.concatenate([[0], np.cumsum(hit)])
            return [
                pa.array(np.diff(at)),
                pa.array(hits[at[1:]] - hits[at[:-1]]),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, at).astype(np.int32)), spans),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ]

        return search

    return start


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Whether a document holds test material: at least one word in twenty lies in a test phrase."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
