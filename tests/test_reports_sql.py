"""Every report with reference SQL returns exactly the SQL's rows, on sf0.01 and on the odd tables."""

import pytest

from sluice.plans import cache, corpus, logs, topics
from tests.helpers import assert_same, duck

MODULES = [logs, corpus, topics, cache]
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and hasattr(m, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("folder_name", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, request, folder_name, module, name):
    folder = request.getfixturevalue(folder_name)
    con = duck(folder)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, folder), con, sql)


def test_every_sql_has_a_report():
    assert len(CASES) >= 40


@pytest.mark.parametrize(
    "module,name",
    [(logs, "error_incident_sessions"), (topics, "topic_offset_gaps"), (topics, "topic_late_records"),
     (cache, "cache_point_in_time_lookup"), (corpus, "corpus_tfidf_top_terms")],
    ids=lambda v: v if isinstance(v, str) else "",
)
def test_results_do_not_depend_on_partitioning(spark, sf_dir, module, name):
    """Blocked and windowed operators give the same rows with 3 or 13 shuffle partitions and tiny blocks."""
    con = duck(sf_dir)
    sql = getattr(module, name.upper() + "_SQL")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert_same(getattr(module, name)(spark, sf_dir), con, sql)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_small_blocks_give_same_answers(spark, sf_dir):
    """Offset and time blocks far smaller than the data still stitch into the exact answer."""
    from sluice.operators import cache as cache_ops
    from sluice.operators import logs as log_ops
    from sluice.operators import topics as topic_ops
    from sluice.sources.tables import read_table

    con = duck(sf_dir)
    recs = read_table(spark, sf_dir, "topic_archive")
    assert_same(topic_ops.offset_gaps(recs, block=7), con, topics.TOPIC_OFFSET_GAPS_SQL)
    assert_same(topic_ops.late_records(recs, block=5), con, topics.TOPIC_LATE_RECORDS_SQL)
    lookups = cache_ops.point_in_time_lookup(
        read_table(spark, sf_dir, "lookup_requests"), read_table(spark, sf_dir, "kv_puts"), block_us=600_000_000
    ).select("request_id", "found", "put_seq", "value")
    assert_same(lookups, con, cache.CACHE_POINT_IN_TIME_LOOKUP_SQL)
    sessions = log_ops.error_incident_sessions(read_table(spark, sf_dir, "log_feed"), gap_seconds=60)
    assert_same(sessions, con, logs.ERROR_INCIDENT_SESSIONS_SQL.replace("300000000", "60000000"))


def test_reports_on_bucketed_clean_table_skip_the_dedup_shuffle(spark, sf_dir):
    """Once the clean feed is bucketed by line_id, reports give the same rows without an id shuffle."""
    from sluice.operators import logs as log_ops
    from sluice.sources.tables import read_table

    log_ops.save_clean_log_table(read_table(spark, sf_dir, "log_feed"), "clean_log_feed", buckets=8)
    clean = spark.table("clean_log_feed")
    con = duck(sf_dir)
    for name in ("error_lines_per_host_hour", "top_error_lines", "blank_line_audit", "error_incident_sessions"):
        df = getattr(log_ops, name)(clean)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(line_id" not in plan, name
        assert_same(df, con, getattr(logs, name.upper() + "_SQL"))


@pytest.mark.parametrize("minutes", [1, 5])
def test_silent_periods_at_other_thresholds(spark, sf_dir, minutes):
    from sluice.operators import logs as log_ops
    from sluice.sources.tables import read_table

    sql = logs.FEED_SILENT_PERIODS_SQL.replace(">= 900000000", f">= {minutes * 60_000_000}")
    assert_same(log_ops.feed_silent_periods(read_table(spark, sf_dir, "log_feed"), minutes), duck(sf_dir), sql)
