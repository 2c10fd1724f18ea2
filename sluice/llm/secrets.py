"""Find passwords, keys and tokens in texts.

Patterns find assignments to credential names, access key ids and long
hexadecimal strings.  Values in other credential contexts ("login: ...") are
reported if they are hard to guess: dynamic programming finds the cheapest way
to build the value from common words, dates, repeats, keyboard walks and
brute-force characters, and its cost is the number of guesses an attacker
needs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from math import inf, log10

import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.common import add_columns
from sluice.llm.english import WORDS

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Names of credentials, after a prefix such as "DB_" too, and what may stand between them and the value.
CONTEXT = re.compile(
    r"""(?:(?<![^\W_])(?:pass|pwd|passphrase|passcode|login|credentials?|auth|authorization|bearer|(?:private|access|client|signing)_?key)"""
    r"""|password|passwd|secret|token|api_?key)\b"""
    r"""["']?\x20*(?:[:=]|\x20is\x20)\x20*["']?(?:(?:bearer|basic|token)\x20+)?+(?P<value>[^\s"'<>,;]{6,})""",
    re.I | re.A,
)
KINDS = ("assign", "access", "hex", "guess")

#: Words that attackers try first, the likeliest first.
COMMON_WORDS = """password 123456 qwerty admin welcome letmein monkey dragon master login princess sunshine shadow secret
    football baseball superman iloveyou trustno hello freedom whatever charlie donald summer winter spring autumn love test
    user guest root default change access system server example sample demo temp pass word the and you are not with this that
    from have company office home work house dog cat blue green black white orange purple money happy lucky star""".split()
WORD_RANKS = {word: rank for rank, word in enumerate(dict.fromkeys(COMMON_WORDS + WORDS), 1)}
LONGEST_WORD = max(map(len, WORD_RANKS))
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = frozenset(a + b for row in KEYBOARD for a, b in [*zip(row, row[1:]), *zip(row[1:], row)])
DATE = re.compile(r"(?:19|20)\d\d[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d")
#: Words as text, paths, addresses and code write them: "word", "Word", "WORD", and what stands between them.
PARTS, BETWEEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", re.A), re.compile(r"[A-Za-z\u00C0-\u024F./:_()\[\]{}=&?-]+")
UNSPEAKABLE = re.compile("[^aeiouy]{6}|^[^aeiouy]{4,}$")
#: Longer values are first judged by this many characters.
FIRST = 1_000
UNLEET = str.maketrans("4@301!5$7", "aaeoiisst")
#: Decimal logarithms: guesses of a date, of a place for the next part, and from which on a value counts as a secret.
DATE_COST, PART_COST, HARD = log10(365 * 120), 0.5, 9.0


def is_readable(value: str) -> bool:
    """Whether a value is made of speakable words, as names in code, paths and words of any language are."""
    value = re.sub("^[a-z]+://", "", value)
    if not BETWEEN.fullmatch(value):
        return False
    parts = PARTS.findall(value)
    return bool(parts) and sum(map(len, parts)) >= 3 * len(parts) and not any(UNSPEAKABLE.search(part.lower()) for part in parts)


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses needed for ``value``: the cheapest of all ways to cut it into parts.

    Infinite as soon as all ways cost more than :data:`HARD`.
    """
    if len(value) > FIRST and guess_cost(value[:FIRST]) == inf:
        return inf
    n, plain, lower = len(value), value.lower().translate(UNLEET), value.lower()
    alphabet = log10(sum(size for size, kind in ((10, r"\d"), (26, "[a-z]"), (26, "[A-Z]"), (33, r"[^0-9A-Za-z]")) if re.search(kind, value)) or 1)
    dates: dict[int, list[int]] = {}
    for match in DATE.finditer(value):
        dates.setdefault(match.end(), []).append(match.start())
    best, brute = [0.0] * (n + 1), inf
    walk = repeat = 0
    for end in range(1, n + 1):
        # A brute-force part goes on or begins here.
        brute = min(brute, best[end - 1] + PART_COST) + alphabet
        cost = brute
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            for text, extra in ((lower, 0.0), (plain, 0.3)):
                if rank := WORD_RANKS.get(text[start:end]):
                    cased = 0.0 if value[start:end] == lower[start:end] else 0.3
                    cost = min(cost, best[start] + PART_COST + log10(rank) + extra + cased)
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + PART_COST + DATE_COST)
        pair = lower[end - 2 : end]
        walk = walk + 1 if pair in NEXT_KEYS else 0
        repeat = repeat + 1 if len(pair) == 2 and pair[0] == pair[1] else 0
        for run in (walk, repeat):
            if run >= 2:
                cost = min(cost, best[end - run - 1] + PART_COST + alphabet + log10(run + 1))
        best[end] = cost
        # Any way to go on starts at one of these: a recent place, or where the brute-force part, walk or repeat began.
        if min(brute, best[end - walk - 1] if walk else inf, best[end - repeat - 1] if repeat else inf, *best[max(0, end - LONGEST_WORD) : end + 1]) >= HARD:
            return inf
    return best[n]


def secrets_in(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in order of start, then kind."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    spans.sort()
    borders = [x for start, end, _ in _union(spans) for x in (start, end)]
    for match in CONTEXT.finditer(text):
        start, end = match.span("value")
        free = bisect_right(borders, start) == bisect_right(borders, end - 1) and bisect_right(borders, start) % 2 == 0
        if free and not is_readable(match["value"]) and guess_cost(match["value"]) >= HARD:
            spans.append((start, end, 3))
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2], s[1]))]


def _union(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Sorted spans with those that overlap or touch merged."""
    out: list[tuple[int, int, int]] = []
    for start, end, kind in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]), kind)
        else:
            out.append((start, end, kind))
    return out


def secret_spans(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``secrets``, an array of (start, end, kind) in code points, end exclusive.

    Kinds: ``assign`` (a value of 6 characters or more given to a credential's
    name, the name included), ``access`` (access key ids), ``hex`` (24 or more
    hexadecimal digits), ``guess`` (a hard-to-guess value in another credential
    context, outside all other spans, that is not plain words, a path or code).  Null and empty texts have none.
    """

    def start():
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

        def find(piece: pa.RecordBatch) -> list[pa.Array]:
            found = (secrets_in(text or "") for text in piece.column("text").to_pylist())
            return [pa.array([[dict(zip(("start", "end", "kind"), span)) for span in spans] for spans in found], kind)]

        return find

    return add_columns(docs, start, "secrets array<struct<start:bigint,end:bigint,kind:string>>", list(keep))
