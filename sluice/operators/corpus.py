"""Word statistics over a text corpus given as ``path, line_no, text`` rows.

Tokens are cut at runs of space, tab, LF, CR and FF with empty tokens dropped
(the classic Hadoop word-count tokenizer); case and punctuation are kept
unless a function says otherwise.  All counting is hash aggregation with
map-side combine, so a very common word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import text as tx


def tokens(lines: DataFrame, text_col: str = "text", keep=("path",)) -> DataFrame:
    """One row per token, with the ``keep`` columns alongside it as ``word``."""
    return lines.select(*keep, F.explode(tx.whitespace_tokens(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` over every token of every line."""
    return tokens(lines, text_col, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank, word, n`` for the ``k`` most frequent words, ties by word in binary order.

    ``orderBy().limit()`` runs as a distributed top-k; the rank is numbered
    over the ``k`` surviving rows only.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def document_frequency(lines: DataFrame) -> DataFrame:
    """``word, files, n``: distinct paths holding each word and its total occurrences."""
    per_file = tokens(lines).groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def inverted_index(lines: DataFrame) -> DataFrame:
    """``word, path, n, line_nos``: for each word and file, its occurrences and the lines holding it, ascending."""
    per_line = tokens(lines, keep=("path", "line_no")).groupBy("word", "path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "path").agg(F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_nos"))


def write_index(index: DataFrame, path: str) -> None:
    """Write an index in order of its words.

    The files' value ranges hardly overlap, so a filter on ``word`` reads only
    the part that holds it; a word of very many files may span several parts.
    """
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.parquet(path)


def bigram_count(lines: DataFrame) -> DataFrame:
    """``word1, word2, n`` for adjacent tokens within one line."""
    toks = lines.select(tx.whitespace_tokens("text").alias("t"))
    pairs = toks.where(F.size("t") >= 2).select(
        F.explode(F.arrays_zip(F.slice("t", 1, F.size("t") - 1), F.slice("t", 2, F.size("t") - 1))).alias("p")
    )
    return pairs.groupBy(F.col("p.0").alias("word1"), F.col("p.1").alias("word2")).agg(
        F.count(F.lit(1)).alias("n")
    )


def tfidf_top_terms(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per file, the ``k`` words with the highest ``tf * ln(N / df)`` (lower-cased tokens).

    The ranking window runs per path, but Spark inserts a partial
    window-group limit before the shuffle, so each task forwards at most
    ``k`` rows per path.  ``N`` is a scalar subquery over distinct paths.
    """
    tf = (
        lines.select("path", F.explode(tx.whitespace_tokens("text")).alias("word"))
        .select("path", tx.simple_lower("word").alias("word"))
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_files = lines.select("path").distinct().select(F.count(F.lit(1))).scalar()
    scored = tf.join(df, "word").withColumn(
        "score", F.col("tf") * F.log(n_files.cast("double") / F.col("df"))
    )
    # Rank on the score rounded to 9 decimals: scores that are mathematically
    # equal (2 ln 3 and ln 9) can differ in the last bit, and must tie.
    w = Window.partitionBy("path").orderBy(F.desc(F.round("score", 9)), F.asc("word"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("path", "rank", "word", "score")
    )


def file_stats(lines: DataFrame) -> DataFrame:
    """Per path: lines, empty and blank lines, words, characters (code points) and the largest line number."""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.length("text") == 0).alias("empty_lines"),
        F.count_if(tx.is_blank_corpus_line("text")).alias("blank_lines"),
        F.sum(F.size(tx.whitespace_tokens("text"))).cast("bigint").alias("words"),
        F.sum(F.length("text")).cast("bigint").alias("chars"),
        F.max("line_no").cast("int").alias("max_line_no"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Texts (not empty or blank) occurring at least twice: count, files holding them, first path."""
    rows = lines.where((F.length("text") > 0) & ~tx.is_blank_corpus_line("text"))
    per_file = rows.groupBy("text", "path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("text")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path"))
        .where(F.col("n") >= 2)
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose full contents are identical: ``path, original, copies``.

    A file's content is fingerprinted without gathering its lines: the XOR of
    two independent 64-bit hashes of ``(line_no, text)`` over its lines (the
    pair is unique within a file), plus the line count.  Files are grouped by
    fingerprint, so no pairs of files are ever formed.
    """
    prints = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64(F.lit(1), "line_no", "text")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), "text", "line_no")).alias("h2"),
    )
    groups = prints.groupBy("n_lines", "h1", "h2").agg(
        F.min("path").alias("original"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    return prints.join(groups, ["n_lines", "h1", "h2"]).select("path", "original", "copies")


def folded_word_count(lines: DataFrame) -> DataFrame:
    """``word, n`` after lower-casing tokens and stripping non-alphanumeric edges."""
    folded = tokens(lines, keep=()).select(tx.fold_token("word").alias("word")).where(F.col("word") != "")
    return folded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def write_tsv(counts: DataFrame, out: str) -> None:
    """Write ``word<TAB>n`` text lines to ``out`` (one file per task)."""
    counts.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(out)
