"""Column functions: number and band parsing, binning, formatting, recoding, splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from statsmith.functions.numbers import bucketize, format_amount, parse_locale_number, place_among
from statsmith.functions.text import recode, recode_gender, split_delimited, strip_line
from statsmith.presets import AGE_BIN_EDGES


def test_parse_locale_number(spark):
    df = spark.createDataFrame([(t,) for t in ["2,635545236", "1.234,5", " 7 ", "12.5", "..", "-", "", "1.2.3", None]], "t string")
    got = [r.v for r in df.select(parse_locale_number("t").alias("v")).collect()]
    assert got[0] == pytest.approx(2.635545236)
    assert got[1] == pytest.approx(1234.5)
    assert got[2] == 7.0 and got[3] == 12.5
    assert got[4:] == [None] * 5
    pct = df.limit(1).select(parse_locale_number("t", percent=True).alias("v")).first().v
    assert pct == pytest.approx(0.02635545236)


def test_bucketize_left_closed(spark):
    df = spark.createDataFrame([(a,) for a in [0, 19, 20, 89, 90, 119, 120, -1, None]], "a int")
    lo, hi = bucketize(F.col("a"), AGE_BIN_EDGES)
    got = [(r.lo, r.hi) for r in df.select(lo.alias("lo"), hi.alias("hi")).collect()]
    assert got == [(0, 20), (0, 20), (20, 30), (80, 90), (90, 120), (90, 120), (None, None), (None, None), (None, None)]


def test_format_amount(spark):
    df = spark.createDataFrame([(1234566.5,), (-0.4,), (2.5,), (None,), (float("nan"),), (-1234567.0,)], "x double")
    got = [r.t for r in df.select(format_amount("x").alias("t")).collect()]
    assert got == ["1.234.566", "0", "2", None, None, "-1.234.567"]


def test_recode_modes(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    m = {"a": "A", "b": "B"}
    rows = df.select(
        recode("c", m).alias("n"), recode("c", m, "keep").alias("k"), recode("c", m, "default", "?").alias("d")
    ).collect()
    assert [r.n for r in rows] == ["A", "B", None, None]
    assert [r.k for r in rows] == ["A", "B", "z", None]
    assert [r.d for r in rows] == ["A", "B", "?", "?"]


def test_recode_gender_spellings(spark):
    spellings = ["Male", "male", " Female", "Karlar", "Konur", "M", "F", "other", None]
    df = spark.createDataFrame([(s,) for s in spellings], "g string")
    got = [r.g for r in df.select(recode_gender("g").alias("g")).collect()]
    assert got == ["Male", "Male", "Female", "Male", "Female", "Male", "Female", None, None]


def test_split_delimited_quotes_and_separators(spark):
    lines = [('﻿Laun,Alls,"2,5",0\r', ","), ('a;"b;c";"say ""hi"""', ";"), ("x,,y,", ",")]
    df = spark.createDataFrame(lines, "line string, sep string")
    got = [r.f for r in df.select(split_delimited(strip_line("line"), F.col("sep")).alias("f")).collect()]
    assert got[0] == ["Laun", "Alls", "2,5", "0"]
    assert got[1] == ["a", "b;c", 'say "hi"']
    assert got[2] == ["x", "", "y", ""]


def test_place_among_edges(spark):
    for edges in ([], [5.0], [1.0, 2.0, 4.0], [float(k * k) for k in range(1000)]):
        values = [None, -1.0, 0.0, 1.0, 3.0, 4.0, 5.0, 998001.0, 1e9]
        rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", place_among("v", edges).alias("place")).collect()
        assert [r.place for r in rows] == [None if v is None else 2 * sum(e < v for e in edges) + (v in edges) for v in values]
