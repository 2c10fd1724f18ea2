"""Streaming jobs over small landing folders built here: exact window cases, restarts and replays."""

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluice.sources.landing import write_landing
from sluice.sources.line_feed import read_with_retry
from sluice.sources.tables import LOG_FEED_SCHEMA
from sluice.streaming import logs as jobs
from sluice.streaming import receiver
from sluice.streaming.sinks import run_to_end

# Test times are seconds after BASE, a whole minute past the Unix epoch (so windows align).
BASE_S = 1_700_000_040
BASE = dt.datetime.fromtimestamp(BASE_S, tz=dt.timezone.utc)


def _at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


# The window edge cases: (seconds since the epoch, line).
EDGE_LINES = [
    (0, "ERROR a"), (4.999, "ERROR a"), (5, "ERROR a"), (6, "error a"), (7, "NOERRORS b"),
    (9.999, "ERROR a"), (10, "ERROR a"), (15, "INFO c"), (25, "ERROR a"),
]


def _log_rows(spark, items, start_id=0, copies=()):
    rows = []
    for i, (t, line) in enumerate(items):
        lid = start_id + i
        row = (lid, "feed-00", "app-001.logs.test", "f0", _at(t), _at(t), line)
        rows.append(row)
        if lid in copies:
            rows.append(row)
    return spark.createDataFrame(rows, LOG_FEED_SCHEMA)


def _run_waves(spark, kind, waves, mode=None, **params):
    root = tempfile.mkdtemp(prefix="sluice-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    for wave in waves:
        write_landing(wave, landing)
        run_to_end(jobs.start_counts(spark, kind, landing, out, ckpt, preview_rows=0, mode=mode, **params))
    return jobs.read_counts(spark, kind, out, complete=mode != "update")


def _secs(col):
    return F.unix_seconds(col) - F.lit(BASE_S)


def test_error_line_count_per_batch_edges(spark):
    df = _run_waves(spark, "error_line_count_per_batch", [_log_rows(spark, EDGE_LINES)])
    got = sorted((r.e, r.line, r.n) for r in df.select(_secs("batch_end").alias("e"), "line", "n").collect())
    assert got == [(10, "ERROR a", 4), (10, "NOERRORS b", 1), (20, "ERROR a", 1), (30, "ERROR a", 1)]


def test_gapped_windows_edges(spark):
    by_line = _run_waves(spark, "window_error_count_by_line", [_log_rows(spark, EDGE_LINES)])
    got = sorted((r.s, r.e, r.line, r.n) for r in by_line.select(
        _secs("window_start").alias("s"), _secs("window_end").alias("e"), "line", "n").collect())
    assert got == [(5, 10, "ERROR a", 2), (5, 10, "NOERRORS b", 1), (25, 30, "ERROR a", 1)]
    total = _run_waves(spark, "window_error_total", [_log_rows(spark, EDGE_LINES)])
    assert sorted((r.e, r.n) for r in total.select(_secs("window_end").alias("e"), "n").collect()) == [(10, 3), (30, 1)]


def test_overlapping_windows(spark):
    total = _run_waves(spark, "window_error_total", [_log_rows(spark, EDGE_LINES)], length=10, slide=5)
    got = sorted((r.e, r.n) for r in total.select(_secs("window_end").alias("e"), "n").collect())
    assert got == [(5, 2), (10, 5), (15, 4), (20, 1), (30, 1), (35, 1)]


def test_running_count_survives_restarts_and_copies(spark):
    items = EDGE_LINES
    first = _log_rows(spark, items[:4], copies={1})
    second = _log_rows(spark, items[4:], start_id=4, copies={6})
    redelivered = _log_rows(spark, items[:2])  # copies of ids 0 and 1 arriving in a later run
    df = _run_waves(spark, "running_error_line_count", [first, second, redelivered])
    assert sorted((r.line, r.n) for r in df.collect()) == [("ERROR a", 6), ("NOERRORS b", 1)]


def test_word_count_stream_equals_table(spark):
    items = [(i * 1.7, f"w{i % 3}  x {'ERROR' if i % 4 == 0 else 'ok'} ") for i in range(40)] + [(70, ""), (71, "   ")]
    rows = _log_rows(spark, items)
    streamed = _run_waves(spark, "word_count_per_batch", [rows.where("line_id < 20"), rows.where("line_id >= 20")])
    table = jobs.word_count_per_batch(rows)
    key = lambda r: (r.batch_start, r.word)
    assert sorted(streamed.collect(), key=key) == sorted(table.collect(), key=key)
    assert table.where("word = ''").count() > 0


def test_fold_equals_plain_count(spark):
    items = [(i, f"ERROR {i % 2}") for i in range(10)]
    rows = _log_rows(spark, items)
    root = tempfile.mkdtemp(prefix="sluice-fold-")
    for part in (rows.where("line_id < 6"), rows.where("line_id >= 6")):
        write_landing(part, f"{root}/landing")
        run_to_end(jobs.start_host_error_fold(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", preview_rows=0))
    got = jobs.read_host_error_fold(spark, f"{root}/out").first()
    assert got.n_errors == 10 and got.last_error_line == "ERROR 1"


def test_event_time_append_drops_too_late(spark):
    # A line stamped far behind the watermark is dropped; an on-time window is emitted once closed.
    rows = [
        (1, "f", "h", "x", _at(60), _at(60), "ERROR a"),
        (2, "f", "h", "x", _at(3600), _at(3600), "INFO z"),
        (3, "f", "h", "x", _at(30), _at(3601), "ERROR late"),
        (4, "f", "h", "x", _at(7200), _at(7200), "INFO end"),
    ]
    df = spark.createDataFrame(rows, LOG_FEED_SCHEMA)
    root = tempfile.mkdtemp(prefix="sluice-evt-")
    for part in (df.where("line_id <= 2"), df.where("line_id = 3"), df.where("line_id = 4")):
        write_landing(part, f"{root}/landing")
        run_to_end(jobs.start_event_time_windows(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", preview_rows=0))
    out = spark.read.parquet(f"{root}/out").select(_secs("window_start").alias("s"), "error_lines").collect()
    assert sorted((r.s, r.error_lines) for r in out) == [(60, 1), (3600, 0)]


def _feed_files(spark, rows, folder):
    write_landing(rows, folder)


def test_custom_source_restart(spark):
    items = [(i, "a b  c" if i % 2 else "") for i in range(8)] + [(9, None)]
    rows = _log_rows(spark, items)
    root = tempfile.mkdtemp(prefix="sluice-feed-")
    for w, part in enumerate((rows.where("line_id < 4"), rows.where("line_id >= 4"))):
        _feed_files(spark, part, f"{root}/feed/wave-{w:05d}")
        run_to_end(receiver.start_running_word_count(spark, f"{root}/feed", f"{root}/out", f"{root}/ckpt", preview_rows=0))
    got = {r.strContent: r.sumCnt for r in receiver.read_running_word_count(spark, f"{root}/out").collect()}
    assert got == {"a": 4, "b": 4, "": 4, "c": 4}


@pytest.mark.parametrize("folders", [("", ""), ("feed-01/", "feed-00/")], ids=["one folder", "later files sort first"])
def test_custom_source_reads_every_file_once(spark, folders):
    root = tempfile.mkdtemp(prefix="sluice-feed-")
    for batch, folder in enumerate(folders):
        write_landing(_log_rows(spark, [(i, "a b") for i in range(20)], start_id=20 * batch).repartition(3), f"{root}/feed/{folder}")
        run_to_end(receiver.start_running_word_count(spark, f"{root}/feed", f"{root}/out", f"{root}/ckpt", preview_rows=0))
    got = {r.strContent: r.sumCnt for r in receiver.read_running_word_count(spark, f"{root}/out").collect()}
    assert got == {"a": 40, "b": 40}


def test_custom_source_reads_files_with_old_times(spark):
    """Files that arrive after newer ones with their times kept, here from a day before, are read."""
    root = tempfile.mkdtemp(prefix="sluice-feed-")
    for batch in range(2):
        folder = f"{root}/feed/{batch}"
        write_landing(_log_rows(spark, [(i, "a b") for i in range(20)], start_id=20 * batch), folder)
        for name in os.listdir(folder):
            os.utime(f"{folder}/{name}", (BASE_S - 86_400 * batch,) * 2)
        run_to_end(receiver.start_running_word_count(spark, f"{root}/feed", f"{root}/out", f"{root}/ckpt", preview_rows=0))
    got = {r.strContent: r.sumCnt for r in receiver.read_running_word_count(spark, f"{root}/out").collect()}
    assert got == {"a": 40, "b": 40}


# Feeds land their files independently: how two batches may share the lines.
SPLITS = {
    "by arrival": "ingested_at < timestamp_seconds({middle})",
    "newest first": "ingested_at >= timestamp_seconds({middle})",
    "by feed": "line_id % 2 = 0",
}


@pytest.mark.parametrize("split", SPLITS)
def test_no_line_is_lost_in_any_order(spark, split):
    rows = _log_rows(spark, [(i * 600, f"ERROR {i % 3}") for i in range(30)], copies=set(range(0, 30, 4)))
    first = F.expr(SPLITS[split].format(middle=BASE_S + 9000))
    waves = [rows.where(first), rows.where(~first)]
    for kind in ("running_error_line_count", "error_line_count_per_batch", "word_count_per_batch"):
        counts = _run_waves(spark, kind, waves)
        assert counts.agg(F.sum("n")).first()[0] == (60 if kind == "word_count_per_batch" else 30), kind
    root = tempfile.mkdtemp(prefix="sluice-stream-")
    for wave in waves:
        write_landing(wave, f"{root}/landing")
        run_to_end(jobs.start_dedup_to_table(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt"))
        run_to_end(jobs.start_host_error_fold(spark, f"{root}/landing", f"{root}/fold", f"{root}/fold-ckpt", preview_rows=0))
    assert spark.read.parquet(f"{root}/table").count() == 30
    assert jobs.read_host_error_fold(spark, f"{root}/fold").first()["n_errors"] == 30


def _feed(spark, feed, items, start_id):
    return _log_rows(spark, items, start_id).withColumn("feed", F.lit(feed))


def test_feeds_close_their_own_minutes(spark):
    """Files of a feed come batches after another's, one feed joins at a restart, and one stays silent."""
    root = tempfile.mkdtemp(prefix="sluice-alerts-")
    errors = [(i, "ERROR x") for i in range(10)]
    waves = [
        _feed(spark, "ahead", [*errors, (7200, "end")], 0).union(_feed(spark, "silent", errors, 20)).union(_feed(spark, "late", errors[:4], 40)),
        _feed(spark, "late", errors[4:], 44).union(_feed(spark, "new", [*errors, (130, "end")], 60)).union(_feed(spark, "ahead", errors, 80)),
        _feed(spark, "late", [(120, "end")], 100),
    ]
    found = []
    for wave in waves:
        write_landing(wave, f"{root}/landing")
        run_to_end(jobs.start_error_alerts(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", threshold=10, preview_rows=0))
        found.append(sorted((r.feed, r.error_lines) for r in spark.read.parquet(f"{root}/out").collect()))
    # The second lines of "ahead" come after their minute was closed.
    assert found == [[("ahead", 10)], [("ahead", 10), ("new", 10)], [("ahead", 10), ("late", 10), ("new", 10)]]


def test_read_retry(tmp_path):
    path = tmp_path / "feed.json"
    path.write_text('{"line_id": 1, "line": "x"}\n')
    calls = {"n": 0}

    def flaky(p):
        calls["n"] += 1
        if calls["n"] < 3:
            raise OSError("temporarily unavailable")
        return open(p, "rb")

    batches = list(read_with_retry(str(path), attempts=5, backoff_s=0.0, opener=flaky))
    assert sum(b.num_rows for b in batches) == 1 and calls["n"] == 3

    def broken(p):
        raise OSError("gone")

    with pytest.raises(OSError):
        list(read_with_retry(str(path), attempts=2, backoff_s=0.0, opener=broken))


def test_a_reader_holds_little_of_a_large_file(tmp_path):
    path = tmp_path / "feed.json"
    path.write_text("".join(f'{{"line_id": {i}, "line": "{"x" * 1000}"}}\n' for i in range(8000)))
    batches = list(read_with_retry(str(path), attempts=1, backoff_s=0.0))
    assert sum(b.num_rows for b in batches) == 8000 and max(b.nbytes for b in batches) < 2 << 20


def test_files_are_read_in_blocks_and_resumed(tmp_path, monkeypatch):
    """Blocks far smaller than a line, and reads that fail in the middle, lose and repeat nothing."""
    from sluice.sources import line_feed

    path = tmp_path / "feed.json"
    texts = ["x" * n for n in (0, 5, 300, 1, 40)]
    path.write_text("\n".join(f'{{"line_id": {i}, "line": "{t}"}}' for i, t in enumerate(texts)))
    monkeypatch.setattr(line_feed, "BLOCK_BYTES", 64)

    class Flaky:
        """Fails at every third read."""

        reads = 0

        def __init__(self, name):
            self.file = open(name, "rb")

        def __enter__(self):
            return self

        def __exit__(self, *error):
            self.file.close()

        def seek(self, position):
            self.file.seek(position)

        def read(self, size):
            Flaky.reads += 1
            if Flaky.reads % 3 == 0:
                raise OSError("made-up failure")
            return self.file.read(size)

    rows = [row for batch in read_with_retry(str(path), 3, 0.0, Flaky) for row in batch.to_pylist()]
    assert [(r["line_id"], r["line"]) for r in rows] == list(enumerate(texts))


def test_latest_write_within_hour(spark):
    """The last write of the hour counts, both ends included, whichever rows arrive first and however they repeat."""
    from sluice.sources.tables import KV_PUT_SCHEMA, LOOKUP_REQUEST_SCHEMA
    from sluice.streaming import records

    # Made-up cache writes and lookups for the test.
    puts = [
        (1, "c", "k", '"a"', _at(0)), (3, "c", "k", '"b"', _at(1800)), (2, "c", "k", '"c"', _at(3000)),
        (2, "c", "k", '"c"', _at(3000)), (9, "c", "other", "1", _at(100)), (8, "c", None, "1", _at(100)), (20, "c", "n", None, _at(50)),
    ]
    reqs = [
        (10, "c", "k", _at(3600)), (11, "c", "k", _at(5500)), (12, "c", "k", _at(9000)),
        (13, "c", None, _at(100)), (14, "c", "K", _at(3600)), (15, "c", "k", _at(1800)), (16, "c", "n", _at(3650)), (17, "c", "n", _at(3651)),
    ]
    want = {
        10: (True, 3, '"b"'), 11: (True, 2, '"c"'), 12: (False, None, None), 13: (False, None, None),
        14: (False, None, None), 15: (True, 3, '"b"'), 16: (True, 20, None), 17: (False, None, None),
    }
    end = ([(99, "c", None, _at(90_000))], [(99, "c", None, None, _at(90_000))])
    for order in ([(reqs[:4], puts), (reqs[4:], []), end], [(reqs, puts[:1]), ([], puts[1:]), end], [(reqs[4:], puts[3:]), (reqs[:4], puts[:3]), end]):
        root = tempfile.mkdtemp(prefix="sluice-lookups-")
        for asked, written in order:
            write_landing(spark.createDataFrame(asked, LOOKUP_REQUEST_SCHEMA), f"{root}/req")
            write_landing(spark.createDataFrame(written, KV_PUT_SCHEMA), f"{root}/put")
            run_to_end(records.start_request_put_join(spark, f"{root}/req", f"{root}/put", f"{root}/out", f"{root}/ckpt"))
        rows = records.read_request_put_join(spark, f"{root}/out").collect()
        assert len(rows) == len(want) and {r.request_id: (r.matched, r.put_seq, r.value) for r in rows} == want


def test_requests_are_answered_when_their_hour_has_passed(spark):
    """Each request is answered once, and hours that no answer needs any more are gone."""
    from sluice.sources.tables import KV_PUT_SCHEMA, LOOKUP_REQUEST_SCHEMA
    from sluice.streaming.records import due_answers, lookup_events

    # Made-up cache writes and lookups: one of each per hour, every second request for a key that is never written.
    root = tempfile.mkdtemp(prefix="sluice-lookups-")
    answers = due_answers(root, 3_600_000_000, 3_600_000_000)
    answered, waiting = [], []
    for hour in range(12):
        asked = spark.createDataFrame([(hour, "c", "k" if hour % 2 else "none", _at(3600 * hour + 1800))], LOOKUP_REQUEST_SCHEMA)
        written = spark.createDataFrame([(hour, "c", "k", "1", _at(3600 * hour + 900))], KV_PUT_SCHEMA)
        answered.append([tuple(r)[:3] for r in answers(lookup_events(asked, written), hour).collect()])
        waiting.append(sum(len(list(run.glob("period=*"))) for run in (Path(root) / "events").iterdir()))
    assert answered == [[], [], *([(h, bool(h % 2), h if h % 2 else None)] for h in range(10))]
    assert max(waiting) == waiting[-1] <= 5
    # Late, without a time, and repeated.
    odd = [(50, "c", "k", _at(3600 * 8 + 1800)), (51, "c", "k", None), (51, "c", "k", None)]
    late = answers(lookup_events(spark.createDataFrame(odd, LOOKUP_REQUEST_SCHEMA), spark.createDataFrame([], KV_PUT_SCHEMA)), 12).collect()
    assert sorted(tuple(r)[:2] for r in late) == [(50, True), (51, False)]


@pytest.mark.parametrize("folder_name", ["sf_dir", "odd_dir"])
def test_latest_write_within_hour_matches_sql(spark, request, folder_name):
    from sluice.operators.cache import latest_write_within
    from sluice.sources.tables import read_table
    from sluice.streaming import records
    from tests.helpers import assert_same, duck

    folder = request.getfixturevalue(folder_name)
    found = latest_write_within(read_table(spark, folder, "lookup_requests"), read_table(spark, folder, "kv_puts"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert_same(found, duck(folder), records.STREAM_REQUEST_PUT_INTERVAL_JOIN_SQL)


def test_compaction_keeps_answers(spark):
    """Compacting between runs changes nothing in the final counts or the cache."""
    items = [(i * 3.3, f"ERROR {i % 4}") for i in range(30)]
    rows = _log_rows(spark, items)
    root = tempfile.mkdtemp(prefix="sluice-compact-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    for part in (rows.where("line_id < 10"), rows.where("line_id >= 10 AND line_id < 20"), rows.where("line_id >= 20")):
        write_landing(part, landing)
        run_to_end(jobs.start_counts(spark, "error_line_count_per_batch", landing, out, ckpt, preview_rows=0))
        jobs.compact_counts(spark, "error_line_count_per_batch", out)
    got = sorted(jobs.read_counts(spark, "error_line_count_per_batch", out).collect())
    want = sorted(jobs.error_line_count_per_batch(rows).collect())
    assert got == want


def test_cache_put_with_compaction(spark):
    from sluice.operators import cache as cache_ops
    from sluice.sources.tables import KV_PUT_SCHEMA
    from sluice.streaming import records

    # Made-up cache writes for the test.
    puts = spark.createDataFrame(
        [(i, "c", f"k{i % 5}", f'"v{i}"', _at(i)) for i in range(40)] + [(40, "c", None, '"x"', _at(40))],
        KV_PUT_SCHEMA,
    )
    root = tempfile.mkdtemp(prefix="sluice-cache-")
    for part in (puts.where("put_seq < 15"), puts.where("put_seq >= 15 AND put_seq < 30"), puts.where("put_seq >= 30")):
        write_landing(part, f"{root}/landing")
        run_to_end(records.start_cache_put(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", preview_rows=0))
        records.compact_cache(spark, f"{root}/out")
    got = sorted(records.read_cache(spark, f"{root}/out").collect())
    assert got == sorted(cache_ops.latest_writes(puts).collect())
    assert len(got) == 5


@pytest.mark.parametrize("kind", sorted(jobs.COUNT_COLUMNS))
def test_stream_equals_table_on_dirty_rows(spark, odd_dir, kind):
    """Streamed in three arrival-ordered waves with restarts, every count job equals the same transform on the table."""
    from sluice.sources.tables import read_table

    log = read_table(spark, odd_dir, "log_feed")
    lo, hi = log.select(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    u = F.unix_micros("ingested_at")
    waves = [log.where(u < cut1), log.where((u >= cut1) & (u < cut2)), log.where(u >= cut2)]
    streamed = _run_waves(spark, kind, waves)
    table = getattr(jobs, kind)(log).select(*jobs.COUNT_COLUMNS[kind])
    assert sorted(streamed.collect()) == sorted(table.collect())


def test_running_count_in_update_mode_matches_complete(spark):
    items = EDGE_LINES
    waves = [_log_rows(spark, items[:4], copies={1}), _log_rows(spark, items[4:], start_id=4), _log_rows(spark, items[:2])]
    df = _run_waves(spark, "running_error_line_count", waves, mode="update")
    assert sorted((r.line, r.n) for r in df.collect()) == [("ERROR a", 6), ("NOERRORS b", 1)]


def test_event_time_windows_match_watermark_rules(spark, odd_dir):
    """Two arrival waves: lines of wave two stamped at or before the watermark are dropped, the rest counted per minute."""
    import duckdb

    from sluice.sources.tables import read_table

    log = read_table(spark, odd_dir, "log_feed")
    lo, hi = log.select(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
    cut = lo + (hi - lo) // 2
    u = F.unix_micros("ingested_at")
    end = spark.createDataFrame([(-1, "~", None, "~", _at(0), _at(0), None)], LOG_FEED_SCHEMA).select(
        "line_id", "feed", "host", "landing_file",
        F.timestamp_micros(F.lit(hi + 86_400_000_000)).alias("ts"),
        F.timestamp_micros(F.lit(hi + 86_400_000_000)).alias("ingested_at"), "line",
    )
    root = tempfile.mkdtemp(prefix="sluice-evt-odd-")
    for part in (log.where(u < cut), log.where(u >= cut), end):
        write_landing(part, f"{root}/landing")
        run_to_end(jobs.start_event_time_windows(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", preview_rows=0))
    got = {
        (r.s, r.error_lines, r.lines)
        for r in spark.read.parquet(f"{root}/out").select(
            F.unix_micros("window_start").alias("s"), "error_lines", "lines").collect()
    }
    rows = duckdb.sql(
        f"SELECT DISTINCT line_id, epoch_us(ts) AS t, epoch_us(ingested_at) AS a, coalesce(contains(line, 'ERROR'), false) "
        f"FROM '{odd_dir}/log_feed.parquet' WHERE ts IS NOT NULL"
    ).fetchall()
    watermark = max(t for _, t, a, _ in rows if a < cut) - 600_000_000
    counts = {}
    for _, t, a, err in rows:
        if a >= cut and t <= watermark:
            continue
        start = t - t % 60_000_000
        e, n = counts.get(start, (0, 0))
        counts[start] = (e + int(err), n + 1)
    assert got == {(s, e, n) for s, (e, n) in counts.items()}


def _forget_last_commit(checkpoint):
    """Drop the newest commit entry of a checkpoint this test created, so the next start replays that batch."""
    import glob

    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_archive_batch_adds_nothing(spark):
    """A batch replayed after its commit entry is lost (a crash between sink and commit) adds no rows."""
    from sluice.sources.tables import TOPIC_RECORD_SCHEMA
    from sluice.streaming import records

    root = tempfile.mkdtemp(prefix="sluice-replay-")
    ts = _at(0)
    recs = spark.createDataFrame([("t", i % 2, i, ts, f"k{i}", "{}") for i in range(10)] * 2, TOPIC_RECORD_SCHEMA)
    write_landing(recs, f"{root}/topic")

    def archive():
        run_to_end(records.start_topic_archive(spark, f"{root}/topic", f"{root}/archive", f"{root}/ckpt"))
        return sorted(records.read_topic_archive(spark, f"{root}/archive").collect())

    first = archive()
    _forget_last_commit(f"{root}/ckpt")
    assert archive() == first and len(first) == 10


def test_pack_files_keeps_order_and_whole_files():
    from sluice.sources.line_feed import pack_files

    files = [("a", 50), ("b", 60), ("c", 200), ("d", 10), ("e", 10)]
    assert pack_files(files, 100) == [["a"], ["b"], ["c"], ["d", "e"]]
    assert pack_files(files, 1000) == [["a", "b", "c", "d", "e"]]
    assert pack_files([], 100) == []


def test_topic_summary_reads_new_files_only(spark):
    """Records that come again, in the same or a later file, change nothing; offsets around the borders of blocks count once."""
    from sluice.operators.topics import partition_summary
    from sluice.sources.tables import TOPIC_RECORD_SCHEMA
    from sluice.streaming import records

    # Made-up topic records for the test.
    row = lambda offset: ("t", offset % 2, offset, _at(offset), None if offset % 3 else f"k{offset}", "é" * (offset % 5) or None)
    waves = [[0, 1, 2, 2, 9, 32767, 32768], [2, 9, 10, 32769, 32768, 70000], [0, 1, 2]]
    root = tempfile.mkdtemp(prefix="sluice-summary-")
    for wave in waves:
        write_landing(spark.createDataFrame(map(row, wave), TOPIC_RECORD_SCHEMA), f"{root}/landing")
        run_to_end(records.start_topic_summary(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt"))
    want = partition_summary(spark.createDataFrame([row(o) for wave in waves for o in wave], TOPIC_RECORD_SCHEMA))
    assert sorted(records.read_topic_summary(spark, f"{root}/out").collect()) == sorted(want.collect())


def test_compacted_files_hold_every_line_in_order(spark, odd_dir):
    """All columns are unchanged, whatever the blocks, and each file is in order of its ids."""
    from sluice.operators.compaction import write_compacted
    from sluice.sources.tables import read_table

    log = read_table(spark, odd_dir, "log_feed").limit(3000).persist()
    out = f"{tempfile.mkdtemp(prefix='sluice-compacted-')}/files"
    write_compacted(log, out, 20_000, block=97)
    files = spark.read.parquet(out)
    assert files.select(log.columns).exceptAll(log.dropDuplicates(["line_id"])).isEmpty() and files.count() == log.select("line_id").distinct().count()
    paths = list(Path(out).rglob("*.parquet"))
    assert len({path.parent for path in paths}) == len(paths) > 1
    for path in paths[:5]:
        ids = [r.line_id for r in spark.read.parquet(str(path)).collect()]
        assert ids == sorted(ids)
