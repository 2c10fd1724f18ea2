"""What streams remember: work per batch stays level, replays change nothing, and hot keys are folded by all tasks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.sources.landing import write_landing
from sluice.sources.lines import text_line_stream
from sluice.streaming import logs as jobs
from sluice.streaming import memory
from sluice.streaming.sinks import run_to_end
from sluice.streaming.state import HOST_ERRORS, partly_folded
from tests.test_streaming import BASE, EDGE_LINES, _log_rows

HOUR = 3600


def _taken(known, batch, batch_id):
    with known.new_lines(batch, batch_id) as new:
        return sorted(r.line_id for r in new.collect())


def test_lookups_read_only_the_hours_of_the_batch(spark, tmp_path):
    known = memory.KnownLines(str(tmp_path))
    hour = int(BASE.timestamp()) // HOUR
    for batch_id in range(6):
        rows = _log_rows(spark, [(batch_id * HOUR, "a"), (batch_id * HOUR, "b")], 2 * batch_id, copies={2 * batch_id})
        assert _taken(known, rows, batch_id) == [2 * batch_id, 2 * batch_id + 1]
        assert [run.last for run in known.runs(hour + batch_id, batch_id + 1)] == [batch_id]
    # A copy of the first hour comes with a late line of it; running the batch again gives the same.
    late = _log_rows(spark, [(0, "a")], 0).union(_log_rows(spark, [(0, "late")], 99))
    assert _taken(known, late, 6) == [99] and _taken(known, late, 6) == [99] and _taken(known, late, 7) == []


def test_runs_of_an_hour_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(memory, "MERGED_RUNS", 3)
    known = memory.KnownLines(str(tmp_path))
    hour = int(BASE.timestamp()) // HOUR
    for batch_id in range(8):
        assert _taken(known, _log_rows(spark, [(1, "a")], batch_id), batch_id) == [batch_id]
        assert len(known.runs(hour, batch_id + 1)) <= 4
    assert _taken(known, _log_rows(spark, [(1, "a")] * 9), 8) == [8]


def test_batches_write_only_the_buckets_they_change(spark, tmp_path):
    table = memory.KeyedTable(f"{tmp_path}/rows", f"{tmp_path}/lists", ["k"], buckets=16)
    add = lambda rows, batch_id: table.update(spark.createDataFrame(rows, "k string, n bigint"), batch_id, memory.summed(["k"]))
    add([(f"k{i}", 1) for i in range(100)], 0)
    add([("k7", 5), ("new", 1)], 1)
    add([("k7", 5), ("new", 1)], 1)  # the same batch again
    first, second = table._list(0), table._list(1)
    assert len(first) == 16 and 1 <= sum(first[b] != second[b] for b in first) <= 2
    want = {f"k{i}": 1 for i in range(100)}
    assert {r.k: r.n for r in table.read(spark, "k string, n bigint", 0).collect()} == want
    assert {r.k: r.n for r in table.read(spark, "k string, n bigint").collect()} == want | {"k7": 6, "new": 1}


def test_a_hot_key_is_folded_by_all_tasks(spark):
    rows = _log_rows(spark, [(i, f"ERROR {i}") for i in range(200)]).repartition(8)
    parts = partly_folded(rows.select("host", "line_id", "ingested_at", "line"), HOST_ERRORS).collect()
    assert len(parts) == 8 and sum(p.n_errors for p in parts) == 200 and max(p.n_errors for p in parts) < 50


def test_jobs_keep_no_operator_state(spark):
    root = tempfile.mkdtemp(prefix="sluice-state-")
    for day in range(2):
        write_landing(_log_rows(spark, [(day * 86_400, "ERROR a")], day), f"{root}/landing")
        query = jobs.start_counts(spark, "word_count_per_batch", f"{root}/landing", f"{root}/out", f"{root}/ckpt", preview_rows=0)
        run_to_end(query)
        assert query.lastProgress["stateOperators"] == []
    assert not os.path.exists(f"{root}/ckpt/state")


def test_counts_move_only_the_columns_they_need(spark, monkeypatch):
    root, seen = tempfile.mkdtemp(prefix="sluice-columns-"), []
    new_lines = memory.KnownLines.new_lines
    monkeypatch.setattr(memory.KnownLines, "new_lines", lambda self, batch, number: seen.append(batch.columns) or new_lines(self, batch, number))
    write_landing(_log_rows(spark, [(0, "a b"), (4, "a"), (5, "a")], copies=(0,)), f"{root}/landing", compressed=True)
    assert any(name.endswith(".json.gz") for name in os.listdir(f"{root}/landing"))
    run_to_end(jobs.start_counts(spark, "word_count_per_batch", f"{root}/landing", f"{root}/out", f"{root}/ckpt", preview_rows=0))
    assert seen == [["line_id", "ingested_at", "line"]]
    assert sorted((r.word, r.n) for r in jobs.read_counts(spark, "word_count_per_batch", f"{root}/out").collect()) == [("a", 1), ("a", 2), ("b", 1)]


def test_plain_text_files_are_counted(spark):
    """Lines without ids or times go through the jobs as well; equal lines all count."""
    root = tempfile.mkdtemp(prefix="sluice-text-")
    os.makedirs(f"{root}/landing/a")
    for number, text in enumerate(["ERROR a  b \nok\r\n\nok", "ERROR a  b \n   \nok\n"]):
        with open(f"{root}/landing/a/{number}.txt", "w", newline="") as file:
            file.write(text)
        for kind in ("running_text_count", "running_error_line_count", "word_count_per_batch"):
            lines = text_line_stream(spark, f"{root}/landing")
            run_to_end(jobs.start_counts(spark, kind, lines, f"{root}/{kind}", f"{root}/{kind}-ckpt", preview_rows=0))
    words = {"ERROR": 2, "a": 2, "": 3, "b": 2, "ok": 3}
    got = {(r.kind, r.text): r.n for r in jobs.read_counts(spark, "running_text_count", f"{root}/running_text_count").collect()}
    assert got == {("word", w): n for w, n in words.items()} | {("error_line", "ERROR a  b "): 2}
    assert [tuple(r) for r in jobs.read_counts(spark, "running_error_line_count", f"{root}/running_error_line_count").collect()] == [("ERROR a  b ", 2)]
    batches = jobs.read_counts(spark, "word_count_per_batch", f"{root}/word_count_per_batch")
    assert {r.word: r.n for r in batches.groupBy("word").agg(F.sum("n").alias("n")).collect()} == words


@pytest.mark.parametrize("length, slide", [(10, 5), (15, 5), (5, 5), (60, 20)])
def test_windows_from_panes_equal_sliding_windows(spark, length, slide):
    rows = _log_rows(spark, [(t * 1.7, f"ERROR {t % 3}") for t in range(60)] + EDGE_LINES)
    errors = rows.where(F.col("line").contains("ERROR"))
    want = errors.groupBy(F.window("ingested_at", f"{length} seconds", f"{slide} seconds").alias("w"), "line").count().select("w.start", "w.end", "line", "count")
    assert sorted(jobs.window_error_count_by_line(rows, length, slide).collect()) == sorted(want.collect())


def test_store_follows_its_topics(spark):
    """An older write after a deletion, ignored values, a null key and copies, in two batches of any order."""
    from sluice.sources.tables import TOPIC_RECORD_SCHEMA
    from sluice.streaming import records

    at = lambda s: BASE.replace(second=s)
    rows = [("t", 0, 0, at(1), "a", '{"v": 1}'), ("t", 0, 1, at(3), "a", None), ("t", 0, 2, at(2), "a", '{"v": 2}'), ("t", 1, 0, at(5), "b", '{"v": 3}')]
    rows += [("t", 1, 1 + k, at(9), "b", value) for k, value in enumerate(["", "null", "{", "[1]", "7"])]
    rows += [("t", 1, 9, at(5), "b", '{"v": 4}'), ("u", 0, 0, at(1), "", "{}"), ("u", 0, 1, at(1), None, "{}"), ("t", 1, 9, at(5), "b", '{"v": 4}')]
    want = [("t", "b", '{"v": 4}'), ("u", "", "{}")]
    for order in (rows, rows[::-1]):
        root = tempfile.mkdtemp(prefix="sluice-store-")
        for part in (order[:5], order[5:]):
            write_landing(spark.createDataFrame(part, TOPIC_RECORD_SCHEMA), f"{root}/landing")
            run_to_end(records.start_key_value_store(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt"))
        assert sorted((r.cache_name, r.key, r.value) for r in records.read_key_value_store(spark, f"{root}/out").collect()) == want


def test_a_failed_task_leaves_nothing_visible(spark, tmp_path):
    table = memory.KeyedTable(f"{tmp_path}/rows", f"{tmp_path}/lists", ["k"])
    add = lambda rows, batch_id, combine: table.update(spark.createDataFrame(rows, "k string, n bigint"), batch_id, combine)
    content = lambda: {r.k: r.n for r in table.read(spark, "k string, n bigint").collect()}
    add([("a", 1), ("b", 1)], 0, memory.summed(["k"]))
    failing = lambda rows: memory.summed(["k"])(rows).withColumn("n", F.when(F.col("k") == "c", F.raise_error(F.lit("lost")).cast("bigint")).otherwise(F.col("n")))
    with pytest.raises(Exception, match="lost"):
        add([("a", 1), ("b", 1), ("c", 1)], 1, failing)
    assert content() == {"a": 1, "b": 1}
    add([("a", 1), ("b", 1), ("c", 1)], 1, memory.summed(["k"]))
    assert content() == {"a": 2, "b": 2, "c": 1}


def test_generated_feed_has_no_gap_across_restarts(spark):
    from sluice.operators.topics import generate_records
    from sluice.streaming import records

    root = tempfile.mkdtemp(prefix="sluice-generated-")
    for _ in range(3):
        query = records.start_generated_feed(spark, f"{root}/out", f"{root}/ckpt", "t", 3, seed=5, rows_per_batch=7, trigger={"availableNow": True})
        assert query.awaitTermination(120)
    columns = ["global_id", "partition", "key", "value"]
    got = spark.read.parquet(f"{root}/out")
    assert got.select(F.count_distinct("timestamp")).first()[0] == 3
    assert sorted(got.select(columns).collect()) == sorted(generate_records(spark, 21, 5, "t", 3, F.current_timestamp()).select(columns).collect())
