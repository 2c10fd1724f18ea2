"""Text predicates and tokenisers as Spark Column expressions.

Everything here stays inside Catalyst: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker the error jobs look for: a literal, case-sensitive substring.
ERROR_MARKER = "ERROR"

# Separators of the whitespace tokenizer used for text corpora: space, tab,
# line feed, carriage return and form feed.
CORPUS_SEPARATORS = " \t\n\r\f"
CORPUS_SPLIT_PATTERN = "[ \\t\\n\\r\\f]+"

# Characters that make a log line "blank": space, tab, carriage return, line feed.
LOG_BLANK_CHARS = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_marker(line, marker: str = ERROR_MARKER) -> Column:
    """True when ``line`` contains ``marker`` (case-sensitive); null for a null line."""
    return _col(line).contains(marker)


def is_error_line(line, marker: str = ERROR_MARKER) -> Column:
    """Non-null line containing the marker; never null, so it is safe in count_if."""
    c = _col(line)
    return c.isNotNull() & c.contains(marker)


def java_space_split(line) -> Column:
    """Tokens of ``line`` exactly as Java's ``String.split(" ")`` returns them.

    The line is cut at every single space and trailing empty pieces are
    dropped; inner and leading empty pieces stay.  The empty line gives one
    empty token, a line of only spaces gives none and a null line gives null
    (no tokens once exploded).  Spark's ``rtrim`` removes only U+0020, so
    tabs, CR and LF stay inside tokens.
    """
    c = _col(line)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(F.rtrim(c) == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(c), " "))
    )


def whitespace_tokens(text) -> Column:
    """Tokens cut at runs of space, tab, LF, CR and FF, with empty tokens dropped."""
    parts = F.split(_col(text), CORPUS_SPLIT_PATTERN)
    return F.filter(parts, lambda t: t != "")


# A token keeps inner punctuation but loses every leading and trailing
# character that is neither a Unicode letter nor a Unicode decimal digit.
_EDGE_PUNCT = "^[^\\p{L}\\p{Nd}]+|[^\\p{L}\\p{Nd}]+$"


def fold_token(token) -> Column:
    """Lower-case a token (see :func:`simple_lower`) and strip its non-alphanumeric edges."""
    return simple_lower(F.regexp_replace(_col(token), _EDGE_PUNCT, ""))


def simple_lower(text) -> Column:
    """Lower-case by Unicode simple case mapping: character by character, one for one.

    Full mapping depends on neighbours (a final sigma) or adds characters
    (a dotted capital I).  ASCII text takes the short way.
    """
    c = _col(text)
    each = F.transform(F.split(c, ""), lambda x: F.substring(F.lower(x), 1, 1))
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(F.array_join(each, ""))


def is_blank_log_line(line) -> Column:
    """Non-empty and made only of space, tab, CR and LF."""
    return _col(line).rlike(r"\A[ \t\r\n]+\z")


def is_blank_corpus_line(text) -> Column:
    """Non-empty and made only of space, tab, LF, CR and FF."""
    return _col(text).rlike(r"\A[ \t\n\r\f]+\z")


def digit_template(line) -> Column:
    """Replace every maximal run of ASCII digits with a single ``#``."""
    return F.regexp_replace(_col(line), "[0-9]+", "#")


def length_bucket(length) -> Column:
    """Power-of-two bucket of a non-negative length: 0 for 0, else its bit length.

    The bit length is taken from the binary text of the number, which is exact
    where ``log2`` could round at powers of two.
    """
    n = _col(length)
    return F.when(n == 0, F.lit(0)).otherwise(F.length(F.bin(n))).cast("int")
