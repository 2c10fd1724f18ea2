"""Ready-made word statistics over the ``corpus_lines`` table (``path, line_no, text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import corpus as ops
from sluice.session import scratch_dir
from sluice.sources.tables import read_table


def _lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines", list(columns) or None)


def top_ten_corpus_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent corpus words: ``rank, word, n``."""
    return ops.top_words(ops.word_count(_lines(spark, folder, "text")), 10)


def corpus_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Files holding each word and its occurrences: ``word, files, n``."""
    return ops.document_frequency(_lines(spark, folder, "path", "text"))


def corpus_inverted_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a full-text index of the corpus, sorted by word, and return it: ``word, path, n, line_nos``."""
    out = out or scratch_dir(spark, "corpus-index")
    ops.write_index(ops.inverted_index(_lines(spark, folder)), out)
    return spark.read.parquet(out)


def corpus_bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent word pairs within lines: ``word1, word2, n``."""
    return ops.bigram_count(_lines(spark, folder, "text"))


def corpus_tfidf_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest TF-IDF words per file: ``path, rank, word, score``."""
    return ops.tfidf_top_terms(_lines(spark, folder, "path", "text"))


def corpus_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, empty and blank lines, words and characters per file.

    Columns: ``path, lines, empty_lines, blank_lines, words, chars, max_line_no``.
    """
    return ops.file_stats(_lines(spark, folder, "path", "line_no", "text"))


def corpus_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts repeated across the corpus, with counts and files: ``text, n, files, first_path``."""
    return ops.duplicate_lines(_lines(spark, folder, "path", "text"))


def corpus_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files with identical contents and their original: ``path, original, copies``."""
    return ops.duplicate_files(_lines(spark, folder, "path", "line_no", "text"))


def corpus_folded_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts ignoring case and edge punctuation: ``word, n``."""
    return ops.folded_word_count(_lines(spark, folder, "text"))


def corpus_word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count words over every text file under ``input_dir`` and write ``word<TAB>n`` lines to ``output_dir``.

    Returns the written result read back as ``word, n``.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(input_dir)
    ops.write_tsv(ops.word_count(lines, "value"), output_dir)
    return read_tsv_counts(spark, output_dir)


def read_tsv_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>n`` lines back as ``word STRING, n BIGINT``."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(parts[0].alias("word"), parts[1].cast("bigint").alias("n"))


# The same results stated in DuckDB SQL over a view named corpus_lines.

_TOKENS = "list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda x: x <> '')"

CORPUS_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS}) AS word FROM corpus_lines) GROUP BY word
"""

TOP_TEN_CORPUS_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS}) AS word FROM corpus_lines) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 10
"""

CORPUS_DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS (SELECT path, unnest({_TOKENS}) AS word FROM corpus_lines)
SELECT word, count(DISTINCT path) AS files, count(*) AS n FROM t GROUP BY word
"""

CORPUS_INVERTED_INDEX_SQL = f"""
WITH t AS (SELECT path, line_no, unnest({_TOKENS}) AS word FROM corpus_lines)
SELECT word, path, count(*) AS n, list_sort(list_distinct(list(line_no))) AS line_nos FROM t GROUP BY word, path
"""

CORPUS_BIGRAM_COUNT_SQL = f"""
WITH t AS (SELECT {_TOKENS} AS toks FROM corpus_lines),
p AS (SELECT toks[i] AS word1, toks[i + 1] AS word2
      FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM t WHERE len(toks) >= 2))
SELECT word1, word2, count(*) AS n FROM p GROUP BY ALL
"""

CORPUS_TFIDF_TOP_TERMS_SQL = f"""
WITH t AS (SELECT path, lower(unnest({_TOKENS})) AS word FROM corpus_lines),
tf AS (SELECT path, word, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(DISTINCT path) AS n FROM corpus_lines),
s AS (SELECT path, word, tf * ln(CAST(n.n AS DOUBLE) / df) AS score FROM tf JOIN df USING (word), n),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, word) AS rank FROM s)
SELECT path, CAST(rank AS INTEGER) AS rank, word, score FROM r WHERE rank <= 5
"""

CORPUS_FILE_STATS_SQL = f"""
SELECT path, count(*) AS lines, count(*) FILTER (WHERE length(text) = 0) AS empty_lines,
       count(*) FILTER (WHERE length(text) > 0 AND
                        length(translate(text, ' ' || chr(9) || chr(10) || chr(13) || chr(12), '')) = 0) AS blank_lines,
       CAST(sum(len({_TOKENS})) AS BIGINT) AS words, CAST(sum(length(text)) AS BIGINT) AS chars,
       CAST(max(line_no) AS INTEGER) AS max_line_no
FROM corpus_lines GROUP BY path
"""

CORPUS_DUPLICATE_LINES_SQL = """
WITH t AS (SELECT * FROM corpus_lines
           WHERE length(translate(text, ' ' || chr(9) || chr(10) || chr(13) || chr(12), '')) > 0)
SELECT text, count(*) AS n, count(DISTINCT path) AS files, min(path) AS first_path
FROM t GROUP BY text HAVING count(*) >= 2
"""

CORPUS_DUPLICATE_FILES_SQL = """
WITH f AS (SELECT path, string_agg(CAST(line_no AS VARCHAR) || ':' || text, chr(1) ORDER BY line_no) AS body,
                  count(*) AS n
           FROM corpus_lines GROUP BY path),
g AS (SELECT body, n, min(path) AS original, count(*) AS copies FROM f GROUP BY body, n HAVING count(*) >= 2)
SELECT f.path, g.original, g.copies FROM f JOIN g USING (body, n)
"""

CORPUS_FOLDED_WORD_COUNT_SQL = f"""
WITH t AS (SELECT lower(regexp_replace(unnest({_TOKENS}), '^[^\\pL\\p{{Nd}}]+|[^\\pL\\p{{Nd}}]+$', '', 'g')) AS word
           FROM corpus_lines)
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word
"""
