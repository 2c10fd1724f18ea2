"""Approximate reports within their error bounds, JSON round trips, generated records and learned models."""

import datetime as dt
import json
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators import topics as topic_ops
from sluice.operators.models import holt_forecast
from sluice.plans import logs, topics
from sluice.sources.tables import read_table
from tests.helpers import assert_same, duck, rows_of_spark


def test_approx_distinct_lines_per_host(spark, sf_dir):
    got = {r.host: (r.lines, r.approx_texts) for r in logs.approx_distinct_lines_per_host(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute(
        "SELECT host, count(DISTINCT line_id), count(DISTINCT line) FROM log_feed WHERE line IS NOT NULL GROUP BY host"
    ).fetchall()
    assert len(got) == len(exact)
    for host, lines, texts in exact:
        g_lines, g_texts = got[host]
        assert g_lines == lines
        assert abs(g_texts - texts) <= 0.05 * texts and g_texts >= 1


def test_approx_distinct_keys_per_topic(spark, sf_dir):
    got = {(r.topic, r.day): (r.records, r.approx_keys) for r in topics.approx_distinct_keys_per_topic(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute(
        "SELECT topic, DATE '1970-01-01' + CAST(epoch_us(timestamp) // 86400000000 AS INTEGER), "
        "count(DISTINCT (partition, \"offset\")), count(DISTINCT key) FROM topic_archive WHERE key IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for topic, day, records, keys in exact:
        assert got[(topic, day)][0] == records
        assert abs(got[(topic, day)][1] - keys) <= 0.05 * keys


def _rank_ok(values, v, q, tol):
    values = sorted(values)
    n = len(values)
    lo = values.index(v)
    hi = n - 1 - values[::-1].index(v)
    target = q * n
    return lo - tol * n <= target <= hi + 1 + tol * n


def test_approx_line_length_percentiles(spark, sf_dir):
    rows = duck(sf_dir).execute(
        "SELECT feed, length(line) FROM (SELECT DISTINCT line_id, feed, line FROM log_feed) WHERE line IS NOT NULL"
    ).fetchall()
    by_feed = {}
    for feed, n in rows:
        by_feed.setdefault(feed, []).append(n)
    for r in logs.approx_line_length_percentiles(spark, sf_dir).collect():
        vals = by_feed[r.feed]
        assert r.lines == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals and _rank_ok(vals, v, q, 0.01)


def test_heavy_error_lines(spark, sf_dir):
    exact = duck(sf_dir).execute(
        "SELECT line, count(*) FROM (SELECT DISTINCT line_id, line FROM log_feed WHERE contains(line, 'ERROR')) GROUP BY line"
    ).fetchall()
    total = sum(c for _, c in exact)
    got = {r.line: r.approx_n for r in logs.approx_heavy_error_lines(spark, sf_dir).collect()}
    for line, c in exact:
        if c >= 0.01 * total:
            assert line in got and abs(got[line] - c) <= 0.005 * total
        if c < 0.005 * total:
            assert line not in got


def test_sample_is_repeatable_and_sized(spark, sf_dir):
    a = logs.sample_lines_per_feed(spark, sf_dir)
    b = logs.sample_lines_per_feed(spark, sf_dir)
    ids_a = sorted(r.line_id for r in a.collect())
    assert ids_a == sorted(r.line_id for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    per_feed = dict(duck(sf_dir).execute("SELECT feed, count(DISTINCT line_id) FROM log_feed GROUP BY feed").fetchall())
    kept = {r.feed: r["count"] for r in a.groupBy("feed").count().collect()}
    for feed, n in per_feed.items():
        assert abs(kept.get(feed, 0) - n / 100) <= 4 * math.sqrt(n / 100) + 1


def test_json_encode_round_trip(spark, sf_dir):
    enc = {r.global_id: json.loads(r.json) for r in topics.json_encode_records(spark, sf_dir).collect()}
    src = spark.read.parquet(os.path.join(sf_dir, "payload_rows.parquet")).collect()
    assert len(enc) == len(src)
    for row in src:
        obj = enc[row.global_id]
        for col in ("name", "address", "content", "tags"):
            value = getattr(row, col)
            assert (col in obj) == (value is not None)
            if value is not None:
                assert obj[col] == value
        if row.meta is None:
            assert "meta" not in obj
        else:
            assert obj["meta"] == {k: v for k, v in row.meta.asDict().items() if v is not None}
        parsed = dt.datetime.fromisoformat(obj["updated_at"])
        assert parsed.replace(tzinfo=None) == row.updated_at.replace(tzinfo=None)


def _java_hash(s):
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_envelope_keys_and_values(spark, sf_dir):
    recs = topics.build_topic_envelope(spark, sf_dir).collect()
    payload = {r.global_id: r for r in spark.read.parquet(os.path.join(sf_dir, "payload_rows.parquet")).collect()}
    assert {r.topic for r in recs} == {"user.profile"} and len(recs) == len(payload)
    for r in recs:
        v = json.loads(r.value)
        assert str(v["global_id"]) == r.key and "updated_at" not in v
        assert r.partition == _java_hash(r.key) % 3
        assert r.timestamp == payload[v["global_id"]].updated_at


def test_generated_records(spark, sf_dir):
    a = topics.generate_route_publish(spark, sf_dir, n=500)
    rows = a.collect()
    assert sorted(r.global_id for r in rows) == list(range(500))
    assert len({r.key for r in rows}) == 500
    for r in rows:
        assert len(r.key) == 36 and r.key[14] == "4" and r.key[19] in "89ab" and r.key == r.key.lower()
        assert r.partition == _java_hash(r.key) % 3
        v = json.loads(r.value)
        assert set(v) == {"name", "address", "content", "globalId"} and v["globalId"] == r.global_id
    again = topics.generate_route_publish(spark, sf_dir, n=500).collect()
    key = lambda r: r.global_id
    assert sorted(rows, key=key) == sorted(again, key=key)


def test_holt_forecast_tracks_level_and_trend():
    flat = holt_forecast(np.array([5.0] * 20))
    assert np.allclose(flat, 5.0)
    ramp = holt_forecast(np.arange(1.0, 200.0), alpha=0.5, beta=0.3, clip=None)
    assert abs(ramp[-1] - 200.0) < 2.0
    assert (holt_forecast(np.array([0.0, 10.0, 0.0, 0.0])) >= 0).all()


def test_forecast_beats_baselines_on_held_out_hours(sf_dir):
    """Fit on the first 70% of each feed's hours; score one-step-ahead forecasts on the rest."""
    from sluice.operators.models import fit_holt

    rows = duck(sf_dir).execute(
        "WITH d AS (SELECT DISTINCT line_id, feed, ingested_at, line FROM log_feed) "
        "SELECT feed, epoch_us(ingested_at) // 3600000000 AS hr, count(*) FILTER (WHERE contains(line, 'ERROR')) "
        "FROM d GROUP BY ALL ORDER BY 1, 2"
    ).fetchall()
    series = {}
    for feed, hr, e in rows:
        series.setdefault(feed, {})[hr] = e
    model = naive = mean = 0.0
    for by_hour in series.values():
        y = np.array([by_hour.get(h, 0) for h in range(min(by_hour), max(by_hour) + 1)], dtype=float)
        cut = int(len(y) * 0.7)
        f = holt_forecast(y, *fit_holt(y[:cut]))
        model += np.abs(f[cut:-1] - y[cut:]).sum()
        naive += np.abs(y[cut - 1:-1] - y[cut:]).sum()
        mean += np.abs((np.cumsum(y) / np.arange(1, len(y) + 1))[cut - 1:-1] - y[cut:]).sum()
    assert model < naive and model < mean


def test_forecast_and_anomalies_cover_every_hour(spark, sf_dir):
    fc = logs.error_count_forecast(spark, sf_dir)
    per_feed = fc.groupBy("feed").agg(F.count("*").alias("n"), F.count("error_lines").alias("actual")).collect()
    for r in per_feed:
        assert r.n == r.actual + 1
    an = logs.host_error_anomaly_model(spark, sf_dir)
    total = an.agg(F.sum("error_lines")).first()[0]
    exact = duck(sf_dir).execute(
        "SELECT count(DISTINCT line_id) FROM log_feed WHERE contains(line, 'ERROR') AND host IS NOT NULL"
    ).fetchone()[0]
    assert total == exact


def test_templates_assign_every_line(spark, sf_dir):
    t = logs.log_template_clustering(spark, sf_dir)
    n = duck(sf_dir).execute("SELECT count(DISTINCT line_id) FROM log_feed WHERE line IS NOT NULL").fetchone()[0]
    assert t.count() == n
    assert t.where(F.col("template").contains("<*>")).count() > 0


def test_components_on_a_long_chain(spark):
    """A 600-vertex path settles in far fewer rounds than its diameter, into one component."""
    from sluice.operators.graph import connected_components

    names = [f"h{i:04d}" for i in range(600)]
    order = names[::2] + names[1::2]  # neighbours far apart in id order
    edges = spark.createDataFrame(list(zip(order[:-1], order[1:])), "src string, dst string")
    verts = spark.createDataFrame([(n,) for n in names + ["lonely"]], "v string")
    got = {r.v: r.component for r in connected_components(verts, edges).collect()}
    assert {got[n] for n in names} == {"h0000"} and got["lonely"] == "lonely"


def test_anomaly_scores_match_brute_force(spark, sf_dir):
    rows = duck(sf_dir).execute(
        "WITH d AS (SELECT DISTINCT line_id, host, ingested_at, line FROM log_feed WHERE host IS NOT NULL) "
        "SELECT host, epoch_us(ingested_at) // 3600000000 AS hr, count(*), "
        "count(*) FILTER (WHERE contains(line, 'ERROR')) FROM d GROUP BY ALL"
    ).fetchall()
    by_host = {}
    for host, hr, lines, errors in rows:
        by_host.setdefault(host, {})[hr] = (lines, errors)
    want = {}
    for host, hours in by_host.items():
        span = range(min(hours), max(hours) + 1)
        e = np.array([hours.get(h, (0, 0))[1] for h in span], dtype=float)
        spread = max(e.std(), math.sqrt(e.mean()), 1.0)
        for h, v in zip(span, e):
            want[(host, h)] = (hours.get(h, (0, 0))[0], int(v), (v - e.mean()) / spread)
    got = logs.host_error_anomaly_model(spark, sf_dir).collect()
    assert len(got) == len(want)
    for r in got:
        lines, errors, score = want[(r.host, int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600)]
        assert (r.lines, r.error_lines) == (lines, errors)
        assert math.isclose(r.score, score, rel_tol=1e-9, abs_tol=1e-9)
        assert r.is_anomaly == (score >= 4.0)


def test_templates_match_brute_force(spark, sf_dir):
    lines = dict(duck(sf_dir).execute("SELECT DISTINCT line_id, line FROM log_feed WHERE line IS NOT NULL").fetchall())

    def split(s):
        if s == "":
            return [""]
        parts = s.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    toks = {i: split(re.sub("[0-9]+", "<*>", s)) for i, s in lines.items()}
    counts = {}
    for t in toks.values():
        for p, w in enumerate(t):
            counts[(len(t), p, w)] = counts.get((len(t), p, w), 0) + 1
    threshold = max(5.0, len(lines) * 0.001)
    want = {i: " ".join(w if counts[(len(t), p, w)] >= threshold else "<*>" for p, w in enumerate(t)) for i, t in toks.items()}
    got = {r.line_id: r.template for r in logs.log_template_clustering(spark, sf_dir).collect()}
    assert got == want


def test_lines_that_differ_in_numbers_share_a_template(spark):
    from sluice.operators.models import learn_templates

    rows = [(k, f"INFO [worker-{k % 40}] GET /{chr(97 + k % 26) * 3} {200 + k % 3}") for k in range(4000)]
    got = learn_templates(spark.createDataFrame(rows, "line_id bigint, line string"), support=0.1).collect()
    assert {(r.template, r.template_lines) for r in got} == {("INFO [worker-<*>] GET <*> <*>", 4000)}


def test_heavy_lines_among_many_rare_ones(spark):
    """More distinct lines than the sketch tracks: heavy lines are found, and counts stay within half a percent of all."""
    from sluice.operators.sketches import heavy_error_lines

    text = F.when(F.col("id") % 10 < 3, F.concat(F.lit("ERROR heavy "), F.col("id") % 20)).otherwise(F.concat(F.lit("ERROR "), "id"))
    log = spark.range(0, 200_000, 1, 7).select(F.col("id").alias("line_id"), text.alias("line"))
    got = {r.line: r.approx_n for r in heavy_error_lines(log.union(log)).collect()}
    assert set(got) == {f"ERROR heavy {k}" for k in (0, 1, 2, 10, 11, 12)}
    assert all(abs(n - 10_000) <= 1000 for n in got.values())


def test_hosts_with_the_same_error_in_a_minute_are_one_component(spark, sf_dir):
    rows = duck(sf_dir).execute(
        "SELECT DISTINCT line, epoch_us(ingested_at) // 60000000, host FROM log_feed WHERE contains(line, 'ERROR') AND host IS NOT NULL"
    ).fetchall()
    group, members = {}, {}
    for line, minute, host in rows:
        members.setdefault((line, minute), set()).add(host)
        group[host] = host
    changed = True
    while changed:
        changed = False
        for hosts in members.values():
            low = min(group[h] for h in hosts)
            for h in hosts:
                if group[h] != low:
                    group[h], changed = low, True
    sizes = {c: list(group.values()).count(c) for c in set(group.values())}
    got = {r.host: (r.component, r["size"]) for r in logs.error_cooccurrence_components(spark, sf_dir).collect()}
    assert got == {h: (c, sizes[c]) for h, c in group.items()}


def test_second_merge_leaves_the_payload_table_unchanged(spark, sf_dir, tmp_path):
    table = str(tmp_path / "payload")
    first = rows_of_spark(topics.payload_upsert_from_topic(spark, sf_dir, table))
    stored = spark.read.parquet(table).count()
    assert rows_of_spark(topics.payload_upsert_from_topic(spark, sf_dir, table)) == first
    assert spark.read.parquet(table).count() == stored


@pytest.mark.parametrize("folder_name", ["sf_dir", "odd_dir"])
def test_resync_publishes_what_the_topic_lacks(spark, request, folder_name):
    """The right rows are published, and once they are in the topic none are left."""
    folder = request.getfixturevalue(folder_name)
    found = topics.payload_topic_resync(spark, folder)
    assert_same(found.select("global_id", "reason", "timestamp"), duck(folder), topics.PAYLOAD_ROWS_TO_PUBLISH_SQL)
    records = read_table(spark, folder, "topic_archive")
    after = F.lit(10**12) + F.row_number().over(Window.partitionBy("partition").orderBy("global_id"))
    added = found.select(F.lit("app.records").alias("topic"), "partition", after.alias("offset"), "timestamp", "key", "value")
    assert topic_ops.payload_to_publish(read_table(spark, folder, "payload_rows"), records.unionByName(added), 3).isEmpty()


def test_new_offsets_do_not_depend_on_the_block_size(spark, sf_dir):
    moved = topic_ops.repartitioned(read_table(spark, sf_dir, "topic_archive"), read_table(spark, sf_dir, "topic_catalog"), block=7)
    assert_same(moved, duck(sf_dir), topics.TOPIC_REPARTITION_SQL)
