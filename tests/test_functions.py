"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epipanel.functions.dates import parse_iso_date, parse_yyyymmdd
from epipanel.functions.labels import INCOME_LADDER, INCOME_UNKNOWN, bucketize, surrogate_key
from epipanel.functions.numeric import (
    _read_once,
    clip_below,
    double_from_text,
    exact_ratio,
    fill_and_floor,
    long_from_text,
    parse_double,
    parse_long,
    round_half_away,
)


def test_number_text(spark):
    cases = [
        ("12", 12, 12.0), ("12.0", 12, 12.0), ("abc", None, None), ("", None, None), ("NaN", None, None),
        ("n/a", None, None), (" ", None, None), ("1e3", 1000, 1000.0), ("12.5", None, 12.5), ("-3", -3, -3.0),
        (" 7 ", 7, 7.0), ("1.5d", None, None), ("0x1p3", None, None), ("Infinity", None, None),
        ("99999999999999999999", None, 1e20), (None, None, None), ("1e-3", None, 0.001),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select("t", parse_long("t").alias("l"), parse_double("t").alias("d")).collect()
    assert [(r.t, r.l, r.d) for r in got] == cases


def test_dates(spark):
    df = spark.createDataFrame([(20210131, "2021-01-31"), (20210231, "2021-02-31"), (20200229, "2020-02-29"),
                                (20200000, "2020-00-10"), (20201232, "bad")], "i long, s string")
    got = df.select(parse_yyyymmdd("i").alias("a"), parse_iso_date("s").alias("b")).collect()
    assert [r.a for r in got] == [dt.date(2021, 1, 31), None, dt.date(2020, 2, 29), None, None]
    assert [r.b for r in got] == [dt.date(2021, 1, 31), None, dt.date(2020, 2, 29), None, None]


def test_clip_and_fill(spark):
    df = spark.createDataFrame([(7,), (None,), (-3,)], "x long")
    got = df.select(clip_below("x").alias("c"), fill_and_floor("x").alias("f")).collect()
    assert [r.c for r in got] == [7, None, 0]
    assert [r.f for r in got] == [7, 0, 0]


def test_rounding_and_exact_ratio(spark):
    df = spark.createDataFrame([(2.5, 1, 8), (-2.5, 0, 0), (0.125, 10, 100), (1.0049, 900, 9)], "x double, n long, d long")
    got = df.select(
        round_half_away("x", 0).alias("r0"), round_half_away("x", 2).alias("r2"),
        exact_ratio("n", "d", 100, 4).alias("q"),
    ).collect()
    assert [r.r0 for r in got] == [3.0, -3.0, 0.0, 1.0]
    assert [r.r2 for r in got] == [2.5, -2.5, 0.13, 1.0]
    assert [r.q for r in got] == [12.5, None, 10.0, 10000.0]
    # 1/3 of 100 at 4 places, and a value that sits exactly on a half.
    more = spark.createDataFrame([(1, 3), (1, 16_000_000)], "n long, d long")
    assert [r.q for r in more.select(exact_ratio("n", "d", 100, 4).alias("q")).collect()] == [33.3333, 0.0]


def test_income_buckets_and_key(spark):
    df = spark.createDataFrame([(None,), (3999.0,), (4000.0,), (13000.0,), (40000.0,)], "g double")
    got = df.select(bucketize("g", INCOME_LADDER, INCOME_UNKNOWN).alias("b")).collect()
    assert [r.b for r in got] == ["Unknown", "Low income", "Lower-middle", "Upper-middle", "High income"]
    key = spark.createDataFrame([("Spain",)], "c string").select(surrogate_key("c").alias("k")).first().k
    assert key == "907eba32d950bfab68227fd7ea22999b"


def test_plain_numbers_and_dates_do_not_need_the_longer_way(spark):
    """Every form, plain or not, reads as the careful parser reads it."""
    texts = [
        "5 .0", "+5.0", "-0.0", ".0", "-.0", "5.", "1.2.0", "1e3.0", "1E3", "12345678901234567.0", "9223372036854775807.0",
        "9223372036854775808", "-9223372036854775808", "0x10", "\x7f12.0", "12.00", "+", "/5", "0012", "\t5.0",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    careful_long, careful_double = _read_once("t", long_from_text), _read_once("t", double_from_text)
    got = rows.select("t", parse_long("t").alias("l"), careful_long.alias("cl"), parse_double("t").alias("d"), careful_double.alias("cd")).collect()
    assert [(r.t, r.l, r.d) for r in got] == [(r.t, r.cl, r.cd) for r in got]
    assert {r.t: r.l for r in got}["12345678901234567.0"] == 12345678901234567

    dates = ["2021-01-05", "2021-1-05", "12021-1-05", "2021-01-5 ", "2021-02-30", "2021-1-5T1"]
    read = spark.createDataFrame([(t,) for t in dates], "t string").select(parse_iso_date("t").alias("d")).collect()
    assert [r.d for r in read] == [dt.date(2021, 1, 5)] + [None] * 5


def test_exact_ratio_of_numbers_of_any_size(spark):
    pairs = [(1, 3), (2, 3), (-2, 3), (10**12, 7), (10**17, 3 * 10**15), (2**63 - 1, 2**63 - 1), (5, 2**62), (0, 9), (4, 0), (None, 3)]
    got = spark.createDataFrame(pairs, "n long, d long").select(exact_ratio("n", "d", 100, 4).alias("q")).collect()

    def exact(n, d):
        if n is None or d <= 0:
            return None
        size = (2 * abs(n) * 10**6 + d) // (2 * d)
        return float(size if n >= 0 else -size) / 10**4

    assert [r.q for r in got] == [exact(n, d) for n, d in pairs]
