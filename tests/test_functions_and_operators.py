"""Column functions and table operators against brute-force Python."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.functions import (
    age_group,
    clean_text,
    collapse_whitespace,
    join_parts,
    normalize_label,
    parse_timestamp,
    rounded_ratio,
    split_item,
)
from carelake.operators import (
    count_by,
    keep_first_by_key,
    lookup_join,
    null_profile,
    profile_table,
    repartition_rows,
    replicate_rows,
    word_count,
)
from carelake.plans.harmonize import enrich_intervals


def half_up(num: int, den: int) -> float:
    q = Fraction(num, den) * 100
    return int(q + Fraction(1, 2)) / 100


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_rounded_ratio_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r[0] for r in df.select(rounded_ratio("num", "den")).collect()]
    assert got == [half_up(n, d) for n, d in pairs]


def test_rounded_ratio_edges(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (0, 3), (5, 0)], "num long, den long")
    got = [r[0] for r in df.select(rounded_ratio("num", "den")).collect()]
    assert got == [1.01, 0.13, 0.0, None]


def test_age_group_bands(spark):
    df = spark.createDataFrame([(29.99,), (30.0,), (60.0,), (60.01,), (None,)], "age double")
    assert [r[0] for r in df.select(age_group("age")).collect()] == [
        "<30", "30-60", "30-60", ">60", ">60"]


def test_join_parts_and_split_item(spark):
    df = spark.createDataFrame([("NC", "1 - Restaurant"), (None, "Restaurant"),
                                ("NC", "A - B - C")], "state string, t string")
    rows = df.select(join_parts(["state", F.lit("Wake"), F.lit("07")], "_").alias("id"),
                     split_item("t", " - ", 1).alias("type")).collect()
    assert [tuple(r) for r in rows] == [("NC_Wake_07", "Restaurant"), (None, None),
                                        ("NC_Wake_07", "B")]


def test_replicate_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert replicate_rows(df, 61).groupBy("k").count().orderBy("k").collect() == [
        (1, 122), (2, 61)]


def test_enrich_interval_modes(spark):
    rates = spark.createDataFrame(
        [(2010, 1.0, 3.0), (2011, None, 2.0)],
        "year long, lower_confidence_limit double, upper_confidence_limit double")
    default = enrich_intervals(rates, copies=2)
    assert default.columns == ["year", "lcl", "ucl", "avg", "lcl2", "ucl2"]
    assert sorted(r.avg for r in default.collect() if r.avg is not None) == [2.0, 2.0]
    noop, full = enrich_intervals(rates, 2, "noop"), enrich_intervals(rates, 2, "full")
    assert noop.columns == full.columns == ["year", "lcl", "ucl"]
    assert sorted(noop.collect()) == sorted(full.collect())


def test_keep_first_by_key_hot_key(spark):
    # One key holds most rows; NULL keys are one group.
    rows = [(1, i) for i in range(2000)] + [(None, 5), (None, 3), (2, 9)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    out = sorted(keep_first_by_key(df, ["k"], [F.col("v")]).collect(),
                 key=lambda r: (r.k is None, r.k))
    assert [tuple(r) for r in out] == [(1, 0), (2, 9), (None, 3)]


def test_count_by_null_group(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "x string")
    assert {r.x: r["count"] for r in count_by(df, ["x"]).collect()} == {"a": 1, None: 2}


def test_null_profile_ignores_nan(spark):
    df = spark.createDataFrame([(None, float("nan")), (1.0, None)], "a double, b double")
    assert tuple(null_profile(df).first()) == (1, 1)


def test_profile_table(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (3, "y")], "a bigint, `b c` string")
    rows = profile_table(df, "t").collect()
    assert [tuple(r) for r in rows] == [("t", "a", 1, "bigint", 3, 1),
                                        ("t", "b c", 2, "string", 3, 1)]


def test_repartition_rows_is_even_despite_hot_key(spark):
    df = spark.createDataFrame([(50871 if i % 10 else i, i) for i in range(20_000)],
                               "itemid long, v long")
    out = repartition_rows(df, 13)
    assert out.rdd.getNumPartitions() == 13
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 13 and max(sizes) <= 2 * (20_000 / 13)
    assert sorted(out.collect()) == sorted(df.collect())


def test_word_count_tokens(spark):
    # Made-up text with tabs, vertical tab, no-break space and punctuation.
    texts = ["a b\ta", " a\x0bb. ", None, "x y  x y", "", "a b\ta", "c\u00a0d e"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r["count"] for r in word_count(df, "text").collect()}
    expected: dict[str, int] = {}
    for t in texts:
        for tok in (t or "").replace("\t", " ").replace("\x0b", " ").split(" "):
            if tok:
                expected[tok] = expected.get(tok, 0) + 1
    assert got == expected


def test_lookup_join_leaves_the_strategy_to_spark(spark):
    # One hot key, an unknown key, a NULL key and a key listed twice.
    fact = spark.createDataFrame([(1, i) for i in range(3000)] + [(2, 1), (9, 2), (None, 3)],
                                 "k long, v long").repartition(5)
    dim = spark.sql("SELECT * FROM VALUES (1L, 'a'), (2L, 'b'), (2L, 'b2'), (3L, 'c') AS t(k, label)")
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual, rows = spark.conf.get(name), []
    try:
        for threshold, broadcast in ((usual, True), ("-1", False)):
            spark.conf.set(name, threshold)
            joined = lookup_join(fact, dim, "k", ["label"])
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) is broadcast
            rows.append(sorted(joined.collect(), key=repr))
    finally:
        spark.conf.set(name, usual)
    assert rows[0] == rows[1] and len(rows[0]) == 3000 + 2 + 1 + 1


def test_times_with_a_trailing_newline_are_not_times(spark):
    df = spark.createDataFrame([("2015-01-01",), ("2015-01-01\n",), ("2015-01-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp("t")).collect()] == [False, True, True]


def _python_parse(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text):
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    try:
        parsed = dt.datetime.strptime(text, fmt)
    except ValueError:
        return None
    return parsed if parsed.year >= 1 else None


_digits = st.text(alphabet="0123456789", min_size=2, max_size=2)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.builds(lambda y, m, d, h, mi, s: f"{y}-{m}-{d} {h}:{mi}:{s}",
              st.integers(1900, 2100), _digits, _digits, _digits, _digits, _digits),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1900, 2100), _digits, _digits),
    st.sampled_from(["unknown", "0000-00-00 00:00:00", "31/02/2013", "", "N/A",
                     "2013-02-29", "2012-02-29", "2015-01-01T10:00:00", " 2015-01-01"]),
    st.none()), min_size=1, max_size=300))
def test_parse_timestamp_matches_strict_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [_python_parse(t) for t in texts]


# Letters, digits, punctuation, the six ASCII whitespace characters, a no-break
# space, accented and CJK letters and an emoji.
_TEXT_ALPHABET = "aZ09;/.- \t\n\x0b\f\r\u00a0\u00e9\u4e2d\U0001f600"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=_TEXT_ALPHABET, max_size=12), st.none()),
                min_size=1, max_size=200))
def test_text_functions_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(clean_text("t"), collapse_whitespace("t"), normalize_label("t")).collect()
    for t, (cleaned, collapsed, label) in zip(texts, rows):
        if t is None:
            assert (cleaned, collapsed, label) == (None, None, None)
            continue
        assert cleaned == re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\r]", "", t).lower()
        assert collapsed == re.sub(r"[ \t\n\x0b\f\r]+", " ", t.strip(" "))
        assert label == t.strip(" ").upper()
