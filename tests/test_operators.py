"""Properties of the generic operators, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.columns import mean_rating_2dp, percent_2dp, strip_unicode, title_key
from reelhouse.operators.keys import assign_ids, latest_per_key, smallest_per_key
from reelhouse.operators.lists import explode_list, explode_zipped
from reelhouse.sources.sinks import same_rows
from tests.reads import counted

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", "hot"])
stamps = st.integers(min_value=0, max_value=5)


@SETTINGS
@given(st.lists(st.tuples(keys, stamps, st.integers(0, 3)), min_size=1, max_size=30))
def test_latest_per_key_matches_brute_force(spark, rows):
    # copies: rows equal in (key, stamp) carry equal values, as the feeds promise
    rows = [(k, t, hash((k, t)) % 7) for k, t, _ in rows]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(3)
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], "t").collect()}
    want = {}
    for k, t, v in rows:
        if k not in want or t > want[k][0]:
            want[k] = (t, v)
    assert got == want


@SETTINGS
@given(st.lists(st.text(alphabet="abAB é", max_size=4), min_size=1, max_size=25, unique=True))
def test_assign_ids_dense_in_code_point_order(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(4)
    got = sorted((r["id"], r["name"]) for r in assign_ids(df, ["name"], "id").collect())
    assert got == list(enumerate(sorted(names), start=1))


def test_assign_ids_nulls_last(spark):
    df = spark.createDataFrame([("b", None), ("a", "x"), ("b", "a"), (None, None)], "c string, d string")
    got = [tuple(r) for r in assign_ids(df, [F.col("c").asc_nulls_last(), F.col("d").asc_nulls_last()],
                                        "id").orderBy("id").select("c", "d").collect()]
    assert got == [("a", "x"), ("b", "a"), ("b", None), (None, None)]


def test_smallest_per_key_puts_nulls_last(spark):
    df = spark.createDataFrame([("k", None), ("k", "z"), ("j", None)], "k string, v string")
    got = {r["k"]: r["v"] for r in smallest_per_key(df, ["k"]).collect()}
    assert got == {"k": "z", "j": None}


@SETTINGS
@given(st.lists(st.integers(min_value=10, max_value=99), min_size=1, max_size=40))
def test_mean_rounds_half_up_exactly(spark, tenths):
    df = spark.createDataFrame([(Decimal(t) / 10,) for t in tenths], "rating decimal(2,1)")
    got = df.agg(mean_rating_2dp("rating").alias("m")).first()["m"]
    exact = (Decimal(sum(tenths)) / 10 / len(tenths)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert got == float(exact)


@SETTINGS
@given(st.integers(0, 500), st.integers(1, 500))
def test_percent_rounds_half_up_exactly(spark, part, whole):
    part = min(part, whole)
    got = spark.range(1).select(percent_2dp(F.lit(part), F.lit(whole)).alias("p")).first()["p"]
    want = (Decimal(part) * 100 / Decimal(whole)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert got == float(want)


def test_strip_and_title_key(spark):
    df = spark.createDataFrame([("\t Alpha  ",), ("  Ünïcode　",), (None,)], "t string")
    got = [r[0] for r in df.select(title_key("t")).collect()]
    assert got == ["alpha", "ünïcode", None]
    assert df.select(strip_unicode("t")).first()[0] == "Alpha"


def test_explode_list_trims_spaces_only(spark):
    df = spark.createDataFrame([("m", " a ,,\tb ,"), ("n", None)], "id string, g string")
    got = sorted(tuple(r) for r in explode_list(df, "g", "tok", ["id"]).collect())
    assert got == [("m", "\tb"), ("m", "a")]
    kept = sorted(r["tok"] for r in explode_list(df, "g", "tok", ["id"], keep_empty=True).collect())
    assert kept == ["", "", "\tb", "a"]


def test_explode_zipped_pads_shorter_list(spark):
    df = spark.createDataFrame([("Kim, Jr., Lee", "s3, s2"), (None, "x1")], "n string, i string")
    got = [tuple(r) for r in explode_zipped(df, ["n", "i"], ["name", "id"], []).collect()]
    assert sorted(got, key=str) == sorted([("Kim", "s3"), ("Jr.", "s2"), ("Lee", None), (None, "x1")], key=str)


def test_latest_per_key_survives_repartitioning(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [("hot", base + dt.timedelta(seconds=i), i) for i in range(200)] + [("cold", base, -1)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    for parts in (1, 7):
        got = {r["k"]: r["v"] for r in latest_per_key(df.repartition(parts), ["k"], "t").collect()}
        assert got == {"hot": 199, "cold": -1}


def test_same_rows_compares_multisets_in_one_pass(spark):
    schema = "a int, b string"
    rows = [(1, "x"), (1, "x"), (None, None), (2, None)]
    table, seen = counted(spark.createDataFrame(rows, schema))
    assert same_rows(table, spark.createDataFrame(rows[::-1], schema))
    assert seen.value == len(rows)
    for other in (rows[1:], rows + rows[:1], [*rows[1:], (2, None)], []):
        assert not same_rows(table, spark.createDataFrame(other, schema))
