"""Text-line sources, idempotent batch sinks and the exactly-once topic archive."""

import tempfile

from pyspark.sql import functions as F

from sluice.sources.lines import text_line_stream, text_lines
from sluice.sources.tables import TOPIC_RECORD_SCHEMA
from sluice.streaming import sinks
from sluice.streaming.records import archive_batch, read_topic_archive
from sluice.streaming.sinks import run_to_end


def test_text_lines_table_and_stream(spark, tmp_path):
    (tmp_path / "a.txt").write_text("ERROR x\nok\n\nERROR x\n")
    (tmp_path / "b.txt").write_text("ERROR y\n")
    t = text_lines(spark, str(tmp_path))
    assert t.count() == 5 and t.where(F.col("path").endswith("b.txt")).count() == 1
    out = tempfile.mkdtemp(prefix="lines-out-")
    q = (
        text_line_stream(spark, str(tmp_path)).where(F.col("line").contains("ERROR"))
        .groupBy("line").count().writeStream.outputMode("complete")
        .foreachBatch(sinks.batch_writer(out, 0)).option("checkpointLocation", out + "/_ckpt").start()
    )
    run_to_end(q)
    got = {r.line: r["count"] for r in sinks.resolve_last_batch(sinks.read_batches(spark, out)).collect()}
    assert got == {"ERROR x": 2, "ERROR y": 1}


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    most = 4 * spark.sparkContext.defaultParallelism
    for number in range(most + 8):
        (tmp_path / f"f{number}").mkdir()
        (tmp_path / f"f{number}" / "a.txt").write_text("a\n")
    spark.sparkContext.setJobGroup("listing", "folders of a text stream")
    try:
        text_line_stream(spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= most


def test_batch_writer_replay_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="replay-")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    write = sinks.batch_writer(out, 0)
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    got = sinks.resolve_latest(sinks.read_batches(spark, out), ["k"]).collect()
    assert sorted((r.k, r.n) for r in got) == [("a", 5), ("b", 2)]


def test_topic_archive_replay_adds_nothing(spark):
    out = tempfile.mkdtemp(prefix="archive-") + "/archive"
    import datetime as dt
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("t", 0, 1, ts, "k", "v"), ("t", 0, 1, ts, "k", "v"), ("t", 1, 7, ts, None, None)]
    batch = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    write = archive_batch(out)
    write(batch, 0)
    write(batch, 0)
    write(batch.union(spark.createDataFrame([("t", 0, 2, ts, "k2", "{}")], TOPIC_RECORD_SCHEMA)), 1)
    got = sorted((r.topic, r.partition, r.offset) for r in read_topic_archive(spark, out).collect())
    assert got == [("t", 0, 1), ("t", 0, 2), ("t", 1, 7)]


def test_topic_archive_replay_over_many_partitions(spark):
    """A replayed batch adds nothing, however many topic partitions it touches."""
    import datetime as dt

    out = tempfile.mkdtemp(prefix="archive-range-") + "/archive"
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("t", p, p * 10, ts, "k", "v") for p in range(45)] + [("u", 2, 5, ts, "k", None)]
    batch = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1)
    write = archive_batch(out)
    write(batch, 0)
    write(batch, 0)
    got = sorted((r.topic, r.partition, r.offset) for r in read_topic_archive(spark, out).collect())
    assert got == [row[:3] for row in rows]


def test_for_each_partition_hands_over_every_row(spark, tmp_path):
    import json
    import os

    folder = str(tmp_path)

    def writer(pid, rows):
        path = os.path.join(folder, f"part-{pid}-{rows[0]['id']}.json")
        with open(path, "w") as fh:
            json.dump([r["id"] for r in rows], fh)

    skipped = {3, 10, 777, 2499}
    df = spark.range(0, 2500, numPartitions=4).where(~F.col("id").isin(*skipped))
    sinks.for_each_partition(df, writer, batch_rows=100)
    seen = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as fh:
            seen += json.load(fh)
    assert sorted(seen) == [i for i in range(2500) if i not in skipped]


def test_command_line_lists_and_runs_reports(spark, sf_dir, tmp_path, capsys):
    from sluice.__main__ import main

    assert main(["--list"]) == 0
    assert "top_error_lines:" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["top_error_lines", sf_dir, out]) == 0
    assert spark.read.parquet(out).count() == 20


def test_cluster_settings_are_applied_to_a_builder():
    from sluice.session import CLUSTER_CONF, configure_for_cluster

    class Recorder:
        def __init__(self):
            self.conf = {}

        def config(self, key, value):
            self.conf[key] = value
            return self

    built = configure_for_cluster(Recorder())
    assert built.conf == CLUSTER_CONF
    assert built.conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert built.conf["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
