"""Exact cases for tokenisers, the Java string hash, JSON helpers and time buckets."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import hashing, text, time as tm
from sluice.functions import json as js


def java_split(s):
    """What Java's s.split(" ") returns."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_hash(s):
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def _one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_java_split_cases(spark):
    cases = {"": [""], "  ": [], "a b": ["a", "b"], "a  b": ["a", "", "b"], " a": ["", "a"],
             "a b  ": ["a", "b"], "a\tb": ["a\tb"], "a \n": ["a", "\n"]}
    df = _one_col(spark, list(cases) + [None])
    got = {r.s: r.t for r in df.select("s", text.java_space_split("s").alias("t")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t\n\ré😀")), max_size=12), max_size=40))
def test_java_split_matches_jdk_rule(spark, lines):
    df = _one_col(spark, lines)
    for r in df.select("s", text.java_space_split("s").alias("t")).collect():
        assert r.t == java_split(r.s)


def test_java_hash_cases(spark):
    cases = {"": (0, 0), "foo": (101574, 0), "hello": (99162322, 1), "é": (233, 2),
             "😀": (1772899, 1), "ERROR: shard 0": (-36216416, 1), "polygenelubricants": (-2147483648, 1)}
    df = _one_col(spark, list(cases) + [None], "key")
    rows = df.select("key", hashing.java_string_hash("key").alias("h"), hashing.route_partition("key", 3).alias("p")).collect()
    for r in rows:
        if r.key is None:
            assert r.h is None and r.p is None
        else:
            assert (r.h, r.p) == cases[r.key], r.key


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=("Cs",)), max_size=20), max_size=30),
       st.integers(min_value=1, max_value=12))
def test_java_hash_matches_jdk_rule(spark, keys, p):
    df = _one_col(spark, keys, "key")
    for r in df.select("key", hashing.java_string_hash("key").alias("h"), hashing.route_partition("key", p).alias("p")).collect():
        assert r.h == java_hash(r.key)
        assert r.p == java_hash(r.key) % p


def test_whitespace_tokens_and_fold(spark):
    df = _one_col(spark, ["The  cat\tsat\r\n", "\f", "", "(Hello), world!! it's", "«straße»"])
    got = [r.t for r in df.select(text.whitespace_tokens("s").alias("t")).collect()]
    assert got == [["The", "cat", "sat"], [], [], ["(Hello),", "world!!", "it's"], ["«straße»"]]
    folded = [r.f for r in df.select(F.explode(text.whitespace_tokens("s")).alias("w")).select(text.fold_token("w").alias("f")).collect()]
    assert folded == ["the", "cat", "sat", "hello", "world", "it's", "straße"]


def test_blank_and_template_and_bucket(spark):
    df = _one_col(spark, [" \t\r\n", "", " ", "a", "x12y003 45"])
    rows = df.select(text.is_blank_log_line("s").alias("b"), text.digit_template("s").alias("t")).collect()
    assert [r.b for r in rows] == [True, False, False, False, False]
    assert rows[4].t == "x#y# #"
    n = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, 4, 7, 8, 1023, 1024]], "n int")
    assert [r.b for r in n.select(text.length_bucket("n").alias("b")).collect()] == [0, 1, 2, 2, 3, 3, 4, 10, 11]


def test_json_encode_decode(spark):
    # Made-up record values for the test.
    df = spark.createDataFrame([("<x=1>", None)], "a string, b string").select(F.struct("a", "b").alias("r"))
    assert df.select(js.encode_record("r").alias("j")).first().j == '{"a":"<x=1>"}'
    empty = spark.createDataFrame([(None,)], "r struct<a:string>")
    assert empty.select(js.encode_record("r").alias("j")).first().j == ""
    spark.conf.set(js.DUPLICATE_KEYS_CONF, "true")
    vals = ['{"name":"n\\u00e9","globalId":"42","x":1}', '{"name":5,"globalId":4.5}', "null", "", "{bad", '"FOO"',
            '{"globalId":12345678901234567890}', None]
    d = _one_col(spark, vals, "v").withColumn("p", js.parse("v"))
    rows = d.select(
        js.json_type("p").alias("t"), js.string_member("p", "name").alias("name"),
        js.integer_member("p", "globalId", digit_strings=True).alias("gid"), js.is_absent("v").alias("absent"),
    ).collect()
    assert [r.t for r in rows] == ["object", "object", "null", None, None, "string", "object", None]
    assert rows[0].name == "né" and rows[0].gid == 42
    assert rows[1].name is None and rows[1].gid is None
    assert rows[6].gid is None
    assert [r.absent for r in rows] == [False, False, True, True, False, False, False, True]


def test_time_buckets(spark):
    ts = [dt.datetime(1970, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc) for s in (0, 4, 5, 9, 10, 15)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    rows = df.select(
        F.unix_seconds(tm.gapped_window_start("t", 5_000_000, 10_000_000)).alias("g"),
        F.unix_seconds(tm.floor_time("t", 10_000_000)).alias("f"),
        tm.utc_date("t").alias("d"),
    ).collect()
    assert [r.g for r in rows] == [None, None, 5, 5, None, 15]
    assert [r.f for r in rows] == [0, 0, 0, 0, 10, 10]
    assert all(r.d == dt.date(1970, 1, 1) for r in rows)


def test_decode_with_schema(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    # Made-up JSON texts for the test, one deliberately malformed.
    d = _one_col(spark, ['{"a": "x", "n": 3}', "", "null", None, "{bad"], "v")
    ok = d.where(~js.is_malformed("v")).select(js.decode_with_schema("v", "a string, n bigint").alias("r")).collect()
    assert [None if r.r is None else (r.r.a, r.r.n) for r in ok] == [("x", 3), None, None, None]
    assert d.where(js.is_malformed("v")).count() == 1
    with pytest.raises((PySparkException, Py4JJavaError)):
        d.select(js.decode_with_schema("v", "a string", "FAILFAST").alias("r")).collect()


def test_cache_put_then_get(spark):
    from sluice.operators import cache

    # Made-up cache writes and lookups for the test.
    puts = spark.createDataFrame(
        [(1, "c", "foo", '"OLD"'), (2, "c", "foo", '"FOO"'), (2, "c", "foo", '"FOO"'), (3, "c", "nul", None),
         (4, "c", "txt", "null"), (5, "c", "obj", ' {"a": 1} '), (6, "c", "bad", "{oops"), (7, "c", None, '"x"'),
         (8, "c", "num", "1.50")],
        "put_seq long, cache_name string, key string, value string",
    )
    reqs = spark.createDataFrame(
        [(1, "c", "foo"), (2, "c", "bar"), (3, "other", "foo"), (4, "c", "nul"), (5, "c", "txt"),
         (6, "c", "obj"), (7, "c", "bad"), (8, "c", None), (9, "c", "num"), (10, "c", "FOO")],
        "request_id long, cache_name string, key string",
    )
    spark.conf.set(js.DUPLICATE_KEYS_CONF, "true")
    got = {r.request_id: (r.found, r.value, r.bad) for r in cache.get(reqs, cache.latest_writes(puts)).collect()}
    assert got == {
        1: (True, "FOO", False), 2: (False, None, False), 3: (False, None, False), 4: (True, None, False),
        5: (True, None, False), 6: (True, '{"a": 1}', False), 7: (True, None, True), 8: (False, None, False),
        9: (True, "1.50", False), 10: (False, None, False),
    }


def test_lengths_count_code_points_and_templates_keep_other_digits(spark):
    df = _one_col(spark, ["😀", "日志", "a\u0301", "\u06634x", ""])
    rows = df.select(F.length("s").alias("n"), text.digit_template("s").alias("t")).collect()
    assert [r.n for r in rows] == [1, 2, 2, 3, 0]
    assert rows[3].t == "\u0663#x"  # only ASCII digits are masked


def test_error_marker_is_case_sensitive_substring(spark):
    df = _one_col(spark, ["ERROR x", "error x", "NOERRORS", "xERRORy", "Error", None, ""])
    got = [r.e for r in df.select(text.is_error_line("s").alias("e")).collect()]
    assert got == [True, False, True, True, False, False, False]


@pytest.mark.parametrize("value, valid", [
    ('{"a":1}', True), ("[1,2]", True), ("null", True), (' "x" ', True), ('{"a":1,"a":2}', True),
    ('{"a":1} x', False), ('{"a":1}}', False), ("1,2", False), ("1],[2", False), ('1,"w":2', False), ("", False), ("{", False),
])
def test_only_one_complete_json_value_is_valid(spark, value, valid):
    df = spark.createDataFrame([(value,)], "t string")
    assert df.select(js.parse("t").isNotNull()).first()[0] is valid


def test_lower_case_is_one_to_one(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",), ("İX",), ("A😀B",), ("Plain",)], "t string")
    assert [r[0] for r in df.select(text.simple_lower("t")).collect()] == ["οδοσ", "ix", "a😀b", "plain"]
