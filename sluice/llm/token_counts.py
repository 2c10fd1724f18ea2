"""Count the tokens of whole texts for byte-level BPE tokenizers, without encoding them.

Texts are cut into pre-tokens by array operations over character classes, and
equal pre-tokens are merged once.  The distinct ones form ragged arrays of
symbols; in each round every pre-token joins all occurrences of its own
lowest-ranked pair at once.  The symbols that survive are its tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import PIECE_BYTES, add_columns, text_buffer

SPACE, LETTER, DIGIT, OTHER = range(4)
#: Planes 0 to 3 of Unicode hold all letters, digits and spaces.
CLASSED = 0x40000
#: Endings that form a pre-token with the apostrophe before them.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Rank of a pair that is never merged.
NEVER = np.iinfo(np.int32).max
#: Pre-tokens of more symbols are merged one at a time, in time that hardly grows faster than their length.
LONG = 1024
#: Where a long text may be cut: a pre-token never goes on from a visible character to white space.
CUT = re.compile(rb"[!-~][ \n]")


def character_classes(tokenizer) -> np.ndarray:
    """Class of each character below :data:`CLASSED`, as the tokenizer's own splitter sees it.

    A character is of the same class as another if no pre-token begins
    between the two.
    """
    classes = np.full(CLASSED, SPACE, np.uint8)
    for first in range(0, CLASSED, 1 << 14):
        codes = np.array([c for c in range(first, first + (1 << 14)) if not 0xD800 <= c < 0xE000])
        if len(codes):
            for known, kind in (("a", LETTER), ("1", DIGIT), ("!", OTHER)):
                pairs = "".join(known + chr(c) for c in codes)
                begins = np.zeros(len(pairs), bool)
                begins[[start for _, (start, _) in tokenizer.pre_tokenizer.pre_tokenize_str(pairs)]] = True
                classes[codes[~begins[1::2]]] = kind
    return classes


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class TokenCounter:
    """Numbers of tokens of many texts at once; ``definition`` is the tokenizer's JSON text."""

    def __init__(self, definition: str, classes: np.ndarray):
        model = json.loads(definition)
        vocab, merges = model["model"]["vocab"], model["model"]["merges"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.classes = classes
        self.of_byte = np.array([vocab[s] for s in byte_symbols()], np.int64)
        self.width = max(vocab.values()) + 1
        self.joined = np.array([vocab[left + right] for left, right in merges], np.int64)
        made = dict(zip(self.joined.tolist(), range(len(merges))))
        pairs = [(vocab[left], vocab[right]) for left, right in merges]
        if len(made) < len(merges) or any(max(made.get(left, -1), made.get(right, -1)) >= rank for rank, (left, right) in enumerate(pairs)):
            raise ValueError("a merge comes before the merges that make its parts, or makes the same token as another")
        keys = np.array([left * self.width + right for left, right in pairs], np.int64)
        self.rank = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank]
        special = sorted((t["content"] for t in model.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)).encode()) if special else None

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null has none."""
        data, offsets = text_buffer(texts)
        if len(texts) > 1 or len(data) <= 2 * PIECE_BYTES:
            return self._count(data, offsets)
        return np.array([sum(self._count(part, np.array([0, len(part)]))[0] for part in self._parts(data))])

    @staticmethod
    def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
        text, start = data.tobytes(), 0
        while start < len(text):
            cut = CUT.search(text, start + PIECE_BYTES)
            end = cut.start() + 1 if cut else len(text)
            yield data[start:end]
            start = end

    def _count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        text = data.tobytes()
        whole = self._special(text, offsets)
        begins = self._pre_tokens(text, np.union1d(offsets[:-1][np.diff(offsets) > 0], whole.ravel()), whole)
        ends = pa.py_buffer(np.append(begins, len(text)))
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, ends, pa.py_buffer(text)]).dictionary_encode()
        counts = self.merged(words.dictionary)[words.indices.to_numpy()]
        counts[np.searchsorted(begins, whole[:, 0])] = 1
        total = np.append(0, np.cumsum(counts))[np.searchsorted(begins, offsets)]
        return np.diff(total)

    def _special(self, text: bytes, offsets: np.ndarray) -> np.ndarray:
        """Start and end of the special tokens that are written out in the texts."""
        if not self.special or not self.special.search(text):
            return np.zeros((0, 2), np.int64)
        found = [m.span() for start, end in zip(offsets, offsets[1:]) for m in self.special.finditer(text, start, end)]
        return np.array(found, np.int64).reshape(-1, 2)

    def _pre_tokens(self, text: bytes, borders: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Byte positions where pre-tokens begin; ``borders`` are those where texts do, and ``whole`` spans stay in one."""
        code = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
        byte = np.append(0, np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), dtype=np.int64))
        kind = np.where(code < CLASSED, self.classes[np.minimum(code, CLASSED - 1)], OTHER)
        text_begins = np.zeros(len(code) + 4, bool)
        text_begins[np.searchsorted(byte, borders)] = True
        text_begins[len(code) :] = True
        begins = text_begins.copy()
        begins[1 : len(code)] |= kind[1:] != kind[:-1]
        # The last of several spaces belongs to the word after it, or stands alone if it is another white space.
        after = np.flatnonzero(begins[1 : len(code)] & ~text_begins[1 : len(code)] & (kind[:-1] == SPACE)) + 1
        begins[after - 1] = True
        begins[after[code[after - 1] == 0x20]] = False
        quotes = np.flatnonzero(begins[: len(code)] & (code == 0x27))
        padded = np.append(code, np.zeros(3, np.uint32))
        for ending in ENDINGS:
            fits = quotes
            for k, letter in enumerate(ending, 1):
                fits = fits[(padded[fits + k] == ord(letter)) & ~text_begins[fits + k]]
            begins[fits + 1] = False
            begins[fits + len(ending)] = False
            begins[fits + len(ending) + 1] = True
        for start, end in np.searchsorted(byte, whole):
            begins[start + 1 : end] = False
        return byte[np.flatnonzero(begins[: len(code)])]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER)

    def merged(self, words: pa.Array) -> np.ndarray:
        """Symbols left of each word (binary, not empty) once no pair of neighbours can be merged."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8)
        size = np.diff(offsets)
        counts = size.copy()
        for word in np.flatnonzero(size > LONG):
            counts[word] = self._merged_long(self.of_byte[data[offsets[word] : offsets[word + 1]]])
        word = np.flatnonzero((size > 1) & (size <= LONG))
        if not len(word):
            return counts
        size = size[word]
        first = np.cumsum(size) - size
        symbol = self.of_byte[data[np.arange(size.sum()) + np.repeat(offsets[word] - first, size)]]
        last = np.zeros(len(symbol), bool)
        last[first + size - 1] = True
        rank = np.where(last, NEVER, self._ranks(symbol, np.append(symbol[1:], 0)))
        while len(word):
            lowest = np.minimum.reduceat(rank, first)
            counts[word] = size
            going = lowest < NEVER
            if not going.all():
                kept = np.repeat(going, size)
                symbol, last, rank = symbol[kept], last[kept], rank[kept]
                word, size, lowest = word[going], size[going], lowest[going]
                first = np.cumsum(size) - size
                if not len(word):
                    break
            at = every_other(np.flatnonzero(rank == np.repeat(lowest, size)))
            symbol[at] = self.joined[rank[at]]
            last[at] = last[at + 1]
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            size = np.add.reduceat(kept, first, dtype=np.int64)
            first = np.cumsum(size) - size
            symbol, last, rank = symbol[kept], last[kept], rank[kept]
            at = at - np.arange(len(at))
            renewed = np.zeros(len(symbol), bool)
            renewed[at] = renewed[at[at > 0] - 1] = True
            rank[renewed] = NEVER
            changed = np.flatnonzero(renewed & ~last)
            rank[changed] = self._ranks(symbol[changed], symbol[changed + 1])
        return counts

    def _merged_long(self, symbol: np.ndarray) -> int:
        """The same for one long word: its pairs wait by rank, so that a round touches only the pairs that it merges."""
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        symbol = np.append(symbol, 0)
        rank = np.append(self._ranks(symbol[:-2], symbol[1:-1]), [NEVER, NEVER]).astype(np.int32)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def wait(at: np.ndarray) -> None:
            at = at[np.argsort(rank[at], kind="stable")]
            ranks, starts = np.unique(rank[at], return_index=True)
            for r, group in zip(ranks.tolist(), np.split(at, starts[1:])):
                if r != NEVER:
                    if r not in waiting:
                        waiting[r] = []
                        heapq.heappush(heap, r)
                    waiting[r].append(group)

        wait(np.arange(n))
        left = n
        while heap:
            r = heapq.heappop(heap)
            at = np.unique(np.concatenate(waiting.pop(r)))
            at = at[rank[at] == r]
            if not len(at):
                continue
            # Of pairs that overlap, as in a run of one symbol, every other one is merged.
            linked = np.append(False, after[at[:-1]] == at[1:])
            start = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - start) % 2 == 0]
            gone = after[at]
            symbol[at] = self.joined[r]
            rank[gone] = NEVER
            after[at] = after[gone]
            inner = after[at] < n
            before[after[at][inner]] = at[inner]
            left -= len(at)
            changed = np.unique(np.concatenate([at, before[at][before[at] >= 0]]))
            follower = after[changed]
            rank[changed] = np.where(follower < n, self._ranks(symbol[changed], symbol[follower]), NEVER)
            wait(changed)
        return left


def every_other(at: np.ndarray) -> np.ndarray:
    """Positions without the second, fourth, ... of each run of neighbours."""
    order = np.arange(len(at))
    start = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), order, 0))
    return at[(order - start) % 2 == 0]


def counted(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each text, by a byte-level BPE tokenizer (a ``.json`` file of ``tokenizers``).

    The counts are those of ``encode(text, add_special_tokens=False)``: a
    special token that is written out in a text counts one.  Null texts have
    no bytes and no tokens; repeated rows stay.  Texts are handled in parts of
    about 2 MB, so only a single word beyond that takes more memory.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    settings = json.loads(definition)
    splitter = settings["pre_tokenizer"] or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    own_borders = any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in settings["added_tokens"])
    if not plain or own_borders or settings["normalizer"] or settings["model"].get("ignore_merges"):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    shared = docs.sparkSession.sparkContext.broadcast((definition, character_classes(Tokenizer.from_str(definition))))

    def start():
        count = TokenCounter(*shared.value)
        return lambda piece: [pa.array(count(piece.column("text")), pa.int64())]

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return add_columns(rows, start, "n_tokens bigint", keep=["doc_id", "n_bytes"])
