"""Per-entity windows, checked against plain Python over the expanded rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from compare import assert_rows_equal
from epipanel.operators.panel import delta_rows, expand_weighted, sum_up_days, trailing_mean_rows, trailing_mean_weighted

D0 = dt.date(2020, 3, 1)


def brute_means(rows, n=7):
    """Trailing means over the rows of each key in date order (copies adjacent)."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: r[1])
        for i, r in enumerate(rs):
            frame = [x[2] for x in rs[max(0, i - n + 1): i + 1]]
            out.append((r[0], r[1], r[2], sum(frame) / len(frame)))
    return out


def test_hand_computed_means(spark):
    # Cases 7, NULL, -3, 14, 0, 0, 0, 21 after staging (NULL and negatives as 0).
    values = [7, 0, 0, 14, 0, 0, 0, 21]
    df = spark.createDataFrame([("A", D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)], "k string, d date, v long")
    got = trailing_mean_rows(df, "k", "d", {"m": "v"}).orderBy("d").collect()
    assert [round(r.m, 10) for r in got] == [round(x, 10) for x in [7, 3.5, 7 / 3, 5.25, 4.2, 3.5, 3, 5]]


@pytest.mark.parametrize("chunk", [100_000, 2])
def test_means_with_copies_match_brute_force(spark, chunk):
    rng = random.Random(7)
    rows = []
    for key in ["A", "B", "Ünïcode"]:
        for day in range(40):
            copies = rng.choice([1, 1, 1, 2, 3, 9, 15])
            value = rng.randint(0, 50)
            rows += [(key, D0 + dt.timedelta(days=day), value)] * copies
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, d date, v long")
    got = trailing_mean_rows(df, "k", "d", {"m": "v"}, chunk=chunk).select("k", "d", "v", "m").collect()
    assert_rows_equal(got, brute_means(rows), context="trailing means")
    # The weighted form stands for the same rows.
    weighted = trailing_mean_weighted(df, "k", "d", {"m": "v"})
    expanded = expand_weighted(weighted.drop("_new_day"), chunk=chunk).select("k", "d", "v", "m").collect()
    assert_rows_equal(expanded, brute_means(rows), context="weighted means")
    assert weighted.filter("_new_day").count() == 3 * 40


def test_exact_decimal_mean_rounds_halves_up(spark):
    # 0.035 / 7 = 0.005 exactly: the decimal mean rounds it to 0.01.
    values = [0.035, 0, 0, 0, 0, 0, 0]
    rows = [("A", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    from pyspark.sql import functions as F

    got = trailing_mean_rows(df, "k", "d", {"m": "v"}, exact={"m": 6}).orderBy("d")
    last = got.select(F.round("m", 2).cast("double").alias("r")).collect()[-1].r
    assert last == 0.01


@pytest.mark.parametrize("chunk", [100_000, 2])
def test_deltas_with_copies(spark, chunk):
    rows = [("NY", D0, 10), ("NY", D0 + dt.timedelta(days=1), 0), ("NY", D0 + dt.timedelta(days=2), 25)]
    rows += [("NY", D0 + dt.timedelta(days=2), 25)] * 4 + [("CA", D0, 5)] * 6
    df = spark.createDataFrame(rows, "k string, d date, v long")
    got = delta_rows(df, "k", "d", {"dv": "v"}, chunk=chunk).select("k", "d", "dv").collect()
    expected = [("NY", D0, None), ("NY", D0 + dt.timedelta(days=1), -10), ("NY", D0 + dt.timedelta(days=2), 25)]
    expected += [("NY", D0 + dt.timedelta(days=2), 0)] * 4 + [("CA", D0, None)] + [("CA", D0, 0)] * 5
    assert_rows_equal(got, expected, context="deltas")


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_window_function_per_mean(spark):
    """The window's work per row must not grow with the length of the frame."""
    df = spark.createDataFrame([("A", D0, 1)], "k string, d date, v long")
    plan = _plan(trailing_mean_weighted(df, "k", "d", {"m": "v"}))
    assert plan.count("windowspecdefinition") <= 2


def test_days_are_counted_without_exchanging_each_of_them(spark):
    rows = [("A", label, D0 + dt.timedelta(days=i), i) for i in range(300) for label in ("x", "y")] * 2
    rows += [("B", None, None, 5), ("C", "x", dt.date(1969, 12, 31), None), ("C", "x", dt.date(1970, 1, 1), None)]
    df = spark.createDataFrame(rows, "k string, label string, d date, v long")
    got = sum_up_days(df, ["k"], "d", {"top": "v"}, labels=["label"]).select(
        "k", "label", "top", "first_reported_date", "last_reported_date", "days_with_data")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", "y", 299, D0, D0 + dt.timedelta(days=299), 300), ("B", None, 5, None, None, 0),
        ("C", "x", None, dt.date(1969, 12, 31), dt.date(1970, 1, 1), 2),
    ]
    assert "distinct" not in _plan(got)
