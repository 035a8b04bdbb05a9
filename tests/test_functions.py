"""Hand-sized cases for the column rules: days, play times, weeks, ages, lines, JSON."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listenlab.functions.geocode import country_code_from_answer
from listenlab.functions.text import age_bucket, country_key, quoted_pair_line, whole_number
from listenlab.functions.time import iso_weekday, play_day, play_time, signup_date, week_start
from listenlab.sources.text import parse_padded_counts


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("ts,day", [
    ("2005-01-06T22:51:18Z", dt.date(2005, 1, 6)),
    ("2005-01-06 22:51:18", dt.date(2005, 1, 6)),
    ("2009-07-01T23:26:02+02:00", dt.date(2009, 7, 1)),
    ("1970-01-01T00:00:00Z", dt.date(1970, 1, 1)),
    ("2008-02-29xyz", dt.date(2008, 2, 29)),
    ("2031-13-45T99:00:00Z", None),
    ("2007-02-29T00:00:00Z", None),
    ("0000-00-00T00:00:00Z", None),
    ("not scrobbled", None),
    ("", None),
    ("2005-1-6", None),
    (None, None),
])
def test_play_day(spark, ts, day):
    assert _one(spark, play_day, ts) == day


@pytest.mark.parametrize("ts,expected", [
    ("2005-01-06T22:51:18Z", dt.datetime(2005, 1, 6, 22, 51, 18)),
    ("2005-01-06 22:51:18", dt.datetime(2005, 1, 6, 22, 51, 18)),
    ("2009-07-01T01:26:02+02:00", dt.datetime(2009, 6, 30, 23, 26, 2)),
    ("2009-07-01T23:26:02-03:30", dt.datetime(2009, 7, 2, 2, 56, 2)),
    ("2005-01-06T22:51:18", None),
    ("2005-01-06 22:51:18Z", None),
    ("2031-13-45T99:00:00Z", None),
    ("2005-01-06T24:00:00Z", None),
    ("0000-00-00T00:00:00Z", None),
    ("", None),
    (None, None),
])
def test_play_time(spark, ts, expected):
    assert _one(spark, play_time, ts) == expected


def test_weeks_start_on_thursday_aligned_to_epoch(spark):
    days = [dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(1970, 1, 1), dt.date(1969, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2024, 1, 4), dt.date(2024, 1, 11), dt.date(1970, 1, 1), dt.date(1969, 12, 25)]
    assert all(d.weekday() == 3 for d in got)


def test_iso_weekday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(iso_weekday("d")).collect()] == [1, 7]


@pytest.mark.parametrize("age,label", [
    ("-1", "0 - 20"), ("0", "0 - 20"), ("20", "0 - 20"), ("21", "21 - 30"), ("30", "21 - 30"),
    ("31", "31 - 40"), ("40", "31 - 40"), ("41", "41 - 50"), ("50", "41 - 50"), ("51", "51 - 65"),
    ("65", "51 - 65"), ("66", "65+"), ("120", "65+"), (" 33", "31 - 40"), (None, "Not set"),
    ("abc", "Error"), ("20.5", "Error"), ("", "Error"), ("+5", "Error"),
])
def test_age_bucket(spark, age, label):
    assert _one(spark, age_bucket, age) == label


def test_whole_number_strips_space(spark):
    assert _one(spark, lambda c: whole_number(c, "int"), "\t42 ") == 42
    assert _one(spark, lambda c: whole_number(c, "int"), "4 2") is None


def test_signup_date(spark):
    assert _one(spark, signup_date, "Mar 1, 2009") == dt.date(2009, 3, 1)
    assert _one(spark, signup_date, "Dec 26, 2005") == dt.date(2005, 12, 26)
    assert _one(spark, signup_date, "Feb 30, 2009") is None
    assert _one(spark, signup_date, "soon") is None


def test_country_key_folds_case_and_space(spark):
    assert _one(spark, country_key, "  Xland ") == "xland"
    assert _one(spark, country_key, "ÅLAND") == "åland"


def test_quoted_pair_line(spark):
    df = spark.createDataFrame([(None, 2), ("Lumshabel, Federated States of", 10)], "c string, n long")
    lines = [r[0] for r in df.select(quoted_pair_line("c", "n")).collect()]
    assert lines == ['"None", "2"', '"Lumshabel, Federated States of", "10"']


def test_padded_counts_round_trip(spark):
    lines = spark.createDataFrame([('"NA", "1"',), ('"None", "2"',), ('"A, b", "30"',), ('" pad ", "4"',)],
                                  "line string")
    got = [tuple(r) for r in parse_padded_counts(lines).collect()]
    assert got == [("NA", 1), ("None", 2), ("A, b", 30), (" pad ", 4)]


@pytest.mark.parametrize("response,code", [
    ('[{"types":["locality"]},{"types":["country"],"address_components":'
     '[{"short_name":"NB","types":["political","country"]}]}]', "NB"),
    ('[]', None),
    ('[{"types":["locality"],"address_components":[{"short_name":"XX","types":["country"]}]}]', None),
    ('[{"types":["country"],"address_components":[]},'
     '{"types":["country"],"address_components":[{"short_name":"ZZ","types":["country"]}]}]', None),
    ('[{"types":["country"],"address_components":[{"short_name":"N', None),
    ('not json', None),
])
def test_country_code_from_answer(spark, response, code):
    assert _one(spark, country_code_from_answer, response) == code
