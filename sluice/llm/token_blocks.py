"""Write token ids compactly and read them back.

Ids are coded in blocks of :data:`BLOCK_IDS`.  The model learns anew in each
and a checksum guards its ids, so beside the frequencies of its table row a
block needs no other.  Three distributions share the range of each id: the
frequencies of all ids (order 0), the id that last followed the id before
(order 1) and the one that last followed the two ids before (order 2).  Those
that predicted well get more of it.  The id's part of the range drives a range
coder (of the kind with one state, which codes the last id first).

All arithmetic is exact, so every machine decodes the same.  Blocks are coded
side by side, one id of each at a time, with numpy.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import PIECE_BYTES, pieces, saved
from sluice.session import ship_package

BLOCK_IDS = 1024
#: Blocks that are coded side by side.
LANES = 4096
#: Ids in a table row at most, unless a single document has more; a row holds whole documents.
GROUP_IDS = 1 << 21
END_ID = 1
HEADER = struct.Struct("<III")

#: Bits of the frequencies, of the shares of the three orders, and of their product, the range.
FREQUENCY_BITS, SHARE_BITS = 20, 10
RANGE_BITS = FREQUENCY_BITS + SHARE_BITS
#: A coder's state stays between this and 2^63; it moves in words of 32 bits.
LEAST = 1 << 31
#: Frequencies are kept to an eighth of their power of two.
LEVELS = np.unique([((8 + part) << power) >> 3 for power in range(30) for part in range(8)])
#: Guesses that each block remembers for an order; contexts share them by hash.
SLOTS = 256
#: First trust in a guess of order 1 and 2, out of 2^16: none yet, seen once, (unused), seen twice in a row.
TRUST = np.array([[0, 2000, 0, 16000], [0, 8000, 0, 36000]], np.int32)


class _Frequencies:
    """Each id's part of the order 0 range, from the ``levels`` of all 65,536 ids (0: it doesn't occur)."""

    def __init__(self, levels: np.ndarray):
        ids = np.flatnonzero(levels)
        counts = LEVELS[levels[ids].astype(np.int64) - 1]
        sizes = 1 + counts * ((1 << FREQUENCY_BITS) - len(ids)) // counts.sum()
        sizes[counts.argmax()] += (1 << FREQUENCY_BITS) - sizes.sum()
        self.size = np.zeros(1 << 16, np.int64)
        self.size[ids] = sizes
        self.start = np.cumsum(self.size) - self.size
        self.owner = np.repeat(ids, sizes).astype(np.uint16)

    @staticmethod
    def levels(ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(LEVELS, np.bincount(ids, minlength=1 << 16), "right").astype(np.uint8)


class _Model:
    """Guesses of the next id for each of ``lanes`` blocks, and the trust in them.

    A guess is kept as four times the id, plus 1 if it was seen once or 3 if
    it was right the last time.
    """

    def __init__(self, lanes: int):
        self.seen = [np.zeros(lanes * SLOTS, np.int32) for _ in TRUST]
        self.trust = [np.tile(trust, lanes) for trust in TRUST]
        self.base, self.lane = np.arange(lanes) * SLOTS, np.arange(lanes) * 4
        self.slots, self.last = [self.base, self.base], np.zeros(lanes, np.int64)

    def cut(self, lanes: int) -> None:
        """Go on with the first ``lanes`` blocks."""
        if lanes < len(self.base):
            self.base, self.lane, self.last = self.base[:lanes], self.lane[:lanes], self.last[:lanes]
            self.slots = [slots[:lanes] for slots in self.slots]

    def look_up(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ranges of order 2 and of order 1 end, and the share that is left for order 0 (1 at least)."""
        found = [seen.take(slots) for seen, slots in zip(self.seen, self.slots)]
        self.guesses = [guess >> 2 for guess in found]
        self.kinds = [self.lane + (guess & 3) for guess in found]
        self.trusted = [trust.take(kinds) for trust, kinds in zip(self.trust, self.kinds)]
        second = self.trusted[1] >> 6
        both = second + ((((1 << SHARE_BITS) - second) * (self.trusted[0] >> 6)) >> SHARE_BITS)
        return second.astype(np.int64) << FREQUENCY_BITS, both.astype(np.int64) << FREQUENCY_BITS, ((1 << SHARE_BITS) - both).astype(np.int64)

    def update(self, ids: np.ndarray) -> None:
        """Learn the next id of each block and move on to the one after."""
        once = (ids * 4 + 1).astype(np.int32)
        for order, (guesses, trusted) in enumerate(zip(self.guesses, self.trusted)):
            right = guesses == ids
            self.seen[order][self.slots[order]] = once | (right * np.int32(2))
            self.trust[order][self.kinds[order]] = trusted + ((right * np.int32(0xFFFF) - trusted) >> 5)
        mixed = ids * 0x9E3779B1
        self.slots = [self.base + ((context >> 16) & (SLOTS - 1)) for context in (mixed, mixed + self.last)]
        self.last = ids * 0x85EBCA77


def _active(lengths: np.ndarray) -> list[int]:
    """How many blocks have an id at each position; ``lengths`` fall."""
    return np.searchsorted(-lengths, -np.arange(lengths[0]), "left").tolist()


def encode(blocks: np.ndarray, lengths: np.ndarray, frequencies: _Frequencies) -> list[bytes]:
    """Code the rows of ``blocks``, of which the first ``lengths`` ids count; ``lengths`` must not rise."""
    lanes, active = len(blocks), _active(lengths)
    model, columns = _Model(lanes), np.ascontiguousarray(blocks.T).astype(np.int64)
    starts, sizes = np.empty((2, len(active), lanes), np.int64)
    for position, n in enumerate(active):
        model.cut(n)
        ids = columns[position, :n]
        second_end, first_end, share = model.look_up()
        first, second = (guesses == ids for guesses in model.guesses)
        # Guesses of the same id form one range.  An id that has several ranges takes the largest.
        start = np.where(second, 0, second_end)
        size = (np.where(first, first_end, second_end) - start) * (first | second)
        plain = share * frequencies.size.take(ids)
        guessed = size > plain
        starts[position, :n] = np.where(guessed, start, first_end + share * frequencies.start.take(ids))
        sizes[position, :n] = np.where(guessed, size, plain)
        model.update(ids)
    width = len(active) + 2
    out, ends = np.zeros(lanes * width, "<u4"), np.arange(1, lanes + 1) * width
    at, state = ends.copy(), np.full(lanes, LEAST)
    for n, start, size in zip(active[::-1], starts[::-1], sizes[::-1]):
        now, size = state[:n], size[:n]
        full = np.flatnonzero((now >> (63 - RANGE_BITS)) >= size)
        at[full] -= 1
        out[at[full]] = now[full] & 0xFFFFFFFF
        now[full] >>= 32
        now += (now.view(np.uint64) // size.view(np.uint64)).view(np.int64) * ((1 << RANGE_BITS) - size) + start[:n]
    out[at - 1], out[at - 2] = state >> 32, state & 0xFFFFFFFF
    return [out[first:end].tobytes() for first, end in zip((at - 2).tolist(), ends.tolist())]


def decode(coded: list[bytes], lengths: np.ndarray, frequencies: _Frequencies) -> np.ndarray:
    """The blocks that :func:`encode` coded, zero after their ``lengths``."""
    lanes, active = len(coded), _active(lengths)
    words = np.frombuffer(b"".join(coded) + bytes(8), "<u4").astype(np.int64)
    at = np.cumsum([0] + [len(c) // 4 for c in coded[:-1]])
    state = words[at] | (words[at + 1] << 32)
    at += 2
    model, out = _Model(lanes), np.zeros((len(active), lanes), "<u4")
    for position, n in enumerate(active):
        model.cut(n)
        second_end, first_end, share = model.look_up()
        (first_guess, second_guess), now = model.guesses, state[:n]
        value = now & ((1 << RANGE_BITS) - 1)
        plain, second, same = value >= first_end, value < second_end, first_guess == second_guess
        # Both numbers are below 2^31, for which this division is exact.
        owner = frequencies.owner.take(((value - first_end) / share).astype(np.int64), mode="clip")
        ids = np.where(plain, owner, np.where(second, second_guess, first_guess)).astype(np.int64)
        start = np.where(second | same, 0, second_end)
        size = np.where(second & ~same, second_end, first_end) - start
        start = np.where(plain, first_end + share * frequencies.start.take(ids), start)
        size = np.where(plain, share * frequencies.size.take(ids), size)
        now[:] = size * (now >> RANGE_BITS) + value - start
        low = np.flatnonzero(now < LEAST)
        # Damaged blocks may ask for more words than there are; their checksum tells.
        now[low] = (now[low] << 32) | words.take(at[low], mode="clip")
        at[low] += 1
        out[position, :n] = ids
        model.update(ids)
    return np.ascontiguousarray(out.T)


def pack(ids: np.ndarray) -> bytes:
    """All ``ids`` (below 65,536) as their frequencies and blocks, each with its number of ids, its coded size and a checksum."""
    if not len(ids):
        return b""
    lengths = np.full(-(-len(ids) // BLOCK_IDS), BLOCK_IDS)
    lengths[-1] -= -len(ids) % BLOCK_IDS
    padded = np.zeros(len(lengths) * BLOCK_IDS, "<u4")
    padded[: len(ids)] = ids
    blocks, levels = padded.reshape(-1, BLOCK_IDS), _Frequencies.levels(ids)
    frequencies, table = _Frequencies(levels), zlib.compress(levels.tobytes())
    parts = [HEADER.pack(len(levels), len(table), zlib.crc32(table)), table]
    for first in range(0, len(blocks), LANES):
        some = slice(first, first + LANES)
        for block, length, coded in zip(blocks[some], lengths[some], encode(blocks[some], lengths[some], frequencies)):
            parts += [HEADER.pack(length, len(coded), zlib.crc32(block[:length])), coded]
    return b"".join(parts)


def unpack(data: bytes) -> np.ndarray:
    """The ids that :func:`pack` wrote; raises ``ValueError`` if a part doesn't match its checksum."""
    if not data:
        return np.zeros(0, "<u4")
    parts, at = [], 0
    while at < len(data):
        length, size, crc = HEADER.unpack_from(data, at)
        at += HEADER.size + size
        parts.append((length, data[at - size : at], crc))
    (_, table, crc), *parts = parts
    if zlib.crc32(table) != crc:
        raise ValueError("the frequencies are damaged: they don't match their checksum")
    if any(length > BLOCK_IDS for length, *_ in parts):
        raise ValueError("a block is damaged: it claims too many ids")
    frequencies, out = _Frequencies(np.frombuffer(zlib.decompress(table), np.uint8)), []
    for first in range(0, len(parts), LANES):
        lengths, coded, sums = zip(*parts[first : first + LANES])
        blocks = decode(list(coded), np.array(lengths), frequencies)
        for number, (block, length, crc) in enumerate(zip(blocks, lengths, sums), first):
            if zlib.crc32(block[:length]) != crc:
                raise ValueError(f"block {number} is damaged: its ids don't match their checksum")
        out.append(blocks.ravel()[: sum(lengths)])
    return np.concatenate(out)


class _Ragged:
    """Runs of ids end to end; run ``k`` is ``values[ends[k]:ends[k + 1]]``."""

    def __init__(self, *runs: list[int]):
        self.values, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.add(np.array([i for run in runs for i in run], np.int32), np.array([len(run) for run in runs]))

    def __len__(self) -> int:
        return len(self.ends) - 1

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.values, self.ends = np.append(self.values, values), np.append(self.ends, self.ends[-1] + np.cumsum(counts))

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the runs ``numbers``, end to end, and how many each has."""
        first = self.ends[numbers]
        counts = self.ends[numbers + 1] - first
        ends = np.cumsum(counts)
        return self.values[np.arange(ends[-1]) + np.repeat(first - ends + counts, counts)], counts


class WordTokenizer:
    """Token ids of whole texts for tokenizers that never join characters across white space.

    Words between ASCII white space repeat, so each is tokenized once and
    kept.  If the tokenizer splits punctuation from a letter before it, the
    punctuation that ends a word is tokenized apart, so that ``word`` and
    ``word,`` count as one.
    """

    KEPT = 1 << 20

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        splitter, normalizer = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        self.closing = "".join(c for c in punctuation if splitter and c not in "".join(self.added) and len(splitter.pre_tokenize_str(f"a{c}")) == 2)
        self.ignores_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        #: Whether an id ends a word, if the vocabulary marks those.
        suffix, vocab = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocab.values()) + 1, bool)
        self.last[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        #: Numbers of words and of their parts; word 0 is the end of a text, part 0 is empty.
        self.words: dict[str, int] = {}
        self.parts: dict[str, int] = {"": 0}
        self.word_ids, self.part_ids = _Ragged([END_ID]), _Ragged([])

    def _split(self, word: str) -> tuple[str, str]:
        if word.isalpha():
            return word, ""
        stem = word.rstrip(self.closing) if self.closing else word
        return (stem, word[len(stem) :]) if stem[-1:].isascii() and stem[-1:].isalpha() else (word, "")

    def _alone(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``parts`` end to end, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found])

    def _together(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts of letters only, in one text; their last ids tell them apart."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.last[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(parts) and ends[-1] == len(ids) else self._alone(parts)

    def _learn(self, words: list[str]) -> None:
        parts = [part for word in words for part in self._split(word)]
        new = [part for part in dict.fromkeys(parts) if part not in self.parts]
        letters = [part for part in new if part.isalpha()] if self.last.any() else []
        others = [part for part in new if not part.isalpha()] if letters else new
        runs = [self._alone(others[k : k + 1024]) for k in range(0, len(others), 1024)]
        runs += [self._together(letters[k : k + 128]) for k in range(0, len(letters), 128)]
        if runs:
            self.parts.update(zip(others + letters, range(len(self.part_ids), len(self.part_ids) + len(new))))
            self.part_ids.add(*map(np.concatenate, zip(*runs)))
        self.words.update(zip(words, range(len(self.word_ids), len(self.word_ids) + len(words))))
        ids, counts = self.part_ids.take(np.fromiter(map(self.parts.__getitem__, parts), np.int64, len(parts)))
        self.word_ids.add(ids, counts.reshape(-1, 2).sum(axis=1))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text with the end id."""
        if len(self.words) > self.KEPT:
            self._forget()
        texts = texts.fill_null("")
        if self.ignores_case:
            # Added tokens are found before case is ignored, so texts must not come to hold one.
            lower = pc.ascii_lower(texts)
            texts = texts if any(pc.any(pc.match_substring(lower, token.lower())).as_py() for token in self.added) else lower
        split = pc.ascii_split_whitespace(texts)
        words, text_ends = split.flatten().dictionary_encode(), np.cumsum(pc.list_value_length(split).to_numpy())
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.words]
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        ids, counts = self.word_ids.take(np.insert(numbers[words.indices.to_numpy()], text_ends, 0))
        return np.split(ids, np.cumsum(counts)[text_ends + np.arange(len(texts))][:-1])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which keeps its words from task to task."""
    return WordTokenizer(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``docs`` and write the ids in ascending order of ``doc_id``; returns the written table.

    Each row is a group of whole documents: ``part`` and ``part_group`` give
    its place, ``doc_ids`` and ``lengths`` its documents, ``data`` the coded
    ids (:func:`pack`).  Every document ends with :data:`END_ID`; a null text
    has only that.  Null ids come first, rows with equal ids go by their text.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, part, group = word_tokenizer(definition.value), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def full() -> pa.RecordBatch:
            lengths = [len(t) for t in texts]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([group], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int64())), pa.array([pack(np.concatenate(texts))], pa.binary()),
                ],
                ["part", "part_group", "doc_ids", "lengths", "data"],
            )

        for piece in pieces(batches, size=2 * PIECE_BYTES):
            for doc_id, ids in zip(piece.column("doc_id").to_pylist(), tokenize(piece.column("text"))):
                if texts and size + len(ids) > GROUP_IDS:
                    yield full()
                    doc_ids, texts, size, group = [], [], 0, group + 1
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
        if texts:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(write, "part int, part_group int, doc_ids array<bigint>, lengths array<bigint>, data binary"), "token-blocks")


def read_tokens(written: DataFrame) -> DataFrame:
    """Read back what :func:`write_tokens` wrote: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before; the checksum is over the
    decoded ids as little-endian unsigned 32-bit integers.
    """
    order = Window.orderBy("part", "part_group").rowsBetween(Window.unboundedPreceding, -1)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    starts = written.select("part", "part_group", total.alias("ids")).withColumn("start", F.coalesce(F.sum("ids").over(order), F.lit(0))).drop("ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, group, doc_ids, lengths = (batch.column(c)[row].as_py() for c in ("part", "part_group", "doc_ids", "lengths"))
                ids, ends = unpack(batch.column("data")[row].as_py()), np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end].tobytes()) for n, end in zip(lengths, ends)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part] * len(doc_ids), pa.int32()), "part_group": pa.array([group] * len(doc_ids), pa.int32()),
                        "doc_id": pa.array(doc_ids, pa.int64()), "before": pa.array(ends - lengths), "n_tokens": pa.array(lengths, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    found = written.mapInArrow(read, "part int, part_group int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(starts, ["part", "part_group"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
