"""Physical plans: no Python evaluation where built-in expressions suffice, filters and columns pushed into scans."""

import re

import pytest

from sluice.plans import cache, corpus, logs, topics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")

# Reports whose plans may run Python: pandas is the feature there.
PANDAS_REPORTS = {"error_count_forecast": "FlatMapGroupsInPandas"}

JVM_REPORTS = [
    (logs, n) for n in (
        "error_lines_per_host_hour", "feed_error_rate_by_event_time", "top_error_lines", "error_line_first_last_seen",
        "new_error_lines_per_day", "error_incident_sessions", "ingest_lag_by_feed", "landing_file_inventory",
        "blank_line_audit", "line_length_histogram", "error_template_counts", "redelivery_report", "tokenize_lines",
        "approx_line_length_percentiles", "approx_ingest_lag_percentiles", "approx_heavy_error_lines",
        "approx_distinct_lines_per_host", "sample_lines_per_feed",
        "log_template_clustering", "host_error_anomaly_model", "filter_contains", "batch_record_count",
    )
] + [
    (corpus, n) for n in (
        "top_ten_corpus_words", "corpus_document_frequency", "corpus_bigram_count", "corpus_tfidf_top_terms",
        "corpus_file_stats", "corpus_duplicate_lines", "corpus_duplicate_files", "corpus_folded_word_count",
    )
] + [
    (topics, n) for n in (
        "route_by_key_hash", "json_encode_records", "topic_partition_summary", "topic_offset_gaps",
        "topic_records_per_minute", "topic_key_skew", "topic_late_records", "topic_value_field_profile",
        "topic_catalog_check",
    )
] + [
    (cache, n) for n in (
        "cache_get", "cache_snapshot_as_of", "cache_point_in_time_lookup", "cache_hit_rate_by_hour",
        "cache_key_write_history", "cache_value_typed_decode", "cache_key_near_misses",
    )
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JVM_REPORTS, ids=[n for _, n in JVM_REPORTS])
def test_no_python_in_plan(spark, sf_dir, module, name):
    plan = _plan(getattr(module, name)(spark, sf_dir))
    assert not [node for node in PYTHON_NODES if node in plan], name


@pytest.mark.parametrize("name,node", sorted(PANDAS_REPORTS.items()))
def test_pandas_only_where_it_is_the_feature(spark, sf_dir, name, node):
    plan = _plan(getattr(logs, name)(spark, sf_dir))
    assert node in plan
    assert not [n for n in PYTHON_NODES if n in plan and n != node]


@pytest.mark.parametrize("name", ["top_error_lines", "error_line_first_last_seen", "error_template_counts", "filter_contains"])
def test_error_filter_reaches_the_scan(spark, sf_dir, name):
    plan = _plan(getattr(logs, name)(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*StringContains\(line,ERROR\)", plan), plan


@pytest.mark.parametrize(
    "module,name,columns",
    [
        (logs, "blank_line_audit", "line_id:bigint,feed:string,line:string"),
        (logs, "ingest_lag_by_feed", "line_id:bigint,feed:string,ts:timestamp,ingested_at:timestamp"),
        (topics, "topic_offset_gaps", "topic:string,partition:int,offset:bigint"),
        (corpus, "corpus_bigram_count", "text:string"),
    ],
)
def test_scans_read_only_needed_columns(spark, sf_dir, module, name, columns):
    plan = _plan(getattr(module, name)(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == columns for s in schemas), schemas
