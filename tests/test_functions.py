"""Column expressions: CSV fields, typed parsing, rounding, hour keys."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from orderlens.functions import csv_text, rounding, time_keys
from tests.staging_model import split_csv, unquote


# Lines made up for the test, some deliberately malformed (an unclosed quote).
@pytest.mark.parametrize("line, fields", [
    ("a,,b", ["a", "", "b"]),
    (",a", ["", "a"]),
    ("a,", ["a", ""]),
    ('"x,y",z', ["x,y", "z"]),
    ('"a""b",c', ['a"b', "c"]),
    ('"Verse, collected",Birch', ["Verse, collected", "Birch"]),
    ('"abc,def', ['"abc,def']),
    ("ÉlésolÃ,☃", ["ÉlésolÃ", "☃"]),
])
def test_split_and_unquote(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(
        csv_text.unquoted_fields(F.col("line")).alias("f")).first().f
    assert got == fields


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab,"\' x', min_size=1, max_size=12), min_size=1, max_size=6))
def test_split_matches_a_quote_state_machine(spark, parts):
    line = ",".join(parts)
    got = spark.createDataFrame([(line,)], "line string").select(
        csv_text.split_fields(F.col("line")).alias("f")).first().f
    assert got == split_csv(line)
    assert [unquote(x) for x in got] == [unquote(x) for x in split_csv(line)]


@pytest.mark.parametrize("text, value", [
    ("2026-12-18 19:44:50", dt.datetime(2026, 12, 18, 19, 44, 50)),
    ("2026-12-18T19:44:50", dt.datetime(2026, 12, 18, 19, 44, 50)),
    ("2026-12-18 19:44:50.123456", dt.datetime(2026, 12, 18, 19, 44, 50, 123456)),
    ("2026-12-18 19:44:50.5", dt.datetime(2026, 12, 18, 19, 44, 50, 500000)),
    ("2026-12-18 19:44:50+02:00", dt.datetime(2026, 12, 18, 19, 44, 50)),
    ("2026-12-18 19:44:50-05:00", dt.datetime(2026, 12, 18, 19, 44, 50)),
    ("2026-12-18 19:44:50 UTC", dt.datetime(2026, 12, 18, 19, 44, 50)),
    ("2026-13-42 25:61:00", None),
    ("2026-02-30 10:00:00", None),
    ("2026-12-18", None),
    ("NA", None),
    ("2026-12-18 19:44:50.1234567", None),
])
def test_parse_timestamp(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(
        csv_text.parse_timestamp(F.col("t")).alias("v")).first().v
    assert got == value


@pytest.mark.parametrize("text, value", [
    ("12", 12), ("+12", 12), ("-7", -7), (" 12", None), ("1.0", None), ("NA", None),
    ("99999999999999999999", None),
])
def test_parse_integer(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(
        csv_text.parse_integer(F.col("t")).alias("v")).first().v
    assert got == value


@pytest.mark.parametrize("text, value", [
    ("4.95", 4.95), ("0", 0.0), ("-1.5", -1.5), (".5", 0.5), ("5.", 5.0), ("1e3", None),
    ("N/A", None), ("null", None),
])
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(
        csv_text.parse_number(F.col("t")).alias("v")).first().v
    assert got == value


@pytest.mark.parametrize("k, n, value", [
    (1, 32, 0.0313), (1, 160, 0.0063), (3, 160, 0.0188), (1, 3, 0.3333), (2, 3, 0.6667),
    (0, 5, 0.0), (5, 5, 1.0), (0, 0, None),
])
def test_half_up(spark, k, n, value):
    got = spark.createDataFrame([(k, n)], "k long, n long").select(
        rounding.round_ratio_half_up(F.col("k"), F.col("n")).alias("v")).first().v
    assert got == value


def test_hour_start_keeps_wall_clock(spark):
    got = spark.sql("select timestamp_ntz'2026-03-29 02:30:00' t").select(
        time_keys.hour_start(F.col("t")).alias("h")).first().h
    assert got == dt.datetime(2026, 3, 29, 2, 0, 0)
