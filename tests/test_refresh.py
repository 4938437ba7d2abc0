"""After a refresh from new rows, every stored table is what a full build gives."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_rows_equal
from epipanel.operators.quality import LoadRefused
from epipanel.plans.refresh import build_country_tables, last_days, refresh_country_tables
from epipanel.sources.files import read_table
from epipanel.sources.store import TableStore

TABLES = [
    "global_epidemiology", "global_epidemiology_profile", "country_summary", "int_country_daily", "int_country_turns", "int_country_events", "dim_country",
    "fct_country_daily", "fct_map_spread", "fct_wave_peaks", "fct_continent_summary", "fct_gdp_outcomes", "fct_wave_response_speed",
    "fct_early_warning_signals", "fct_vaccination_impact", "fct_country_vulnerability_index", "fct_pandemic_scorecard",
    "fct_vulnerability_validation",
]


def test_refresh_equals_a_full_build(spark, data_dir, tmp_path):
    feed = read_table(spark, f"{data_dir}/sf0.001", "epi_daily")
    whole, store = TableStore(spark, f"{tmp_path}/whole"), TableStore(spark, f"{tmp_path}/parts")
    build_country_tables(feed, whole)
    build_country_tables(feed.filter(F.col("date") <= "2021-08-01"), store)
    before = {name: store.location(name) for name in TABLES}

    wrong = feed.filter("continent is not null").limit(1).withColumn("date", F.lit("2021-09-31"))
    with pytest.raises(LoadRefused):
        refresh_country_tables(feed.unionByName(wrong), store)
    assert {name: TableStore(spark, f"{tmp_path}/parts").location(name) for name in TABLES} == before

    first = refresh_country_tables(feed.filter("date <= '2025-12-20'"), store)
    second = refresh_country_tables(feed, store)
    assert 0 < second.count() < store.read("dim_country").count()  # some countries report nothing new and stay as they are
    added = sum(r.new_rows for df in (first, second) for r in df.collect())
    assert added == feed.filter("continent is not null and date > '2021-08-01'").count()
    for name in TABLES:
        assert_rows_equal(store.read(name).collect(), whole.read(name).select(store.read(name).columns).collect(), context=name)

    after = {name: store.location(name) for name in TABLES}
    assert refresh_country_tables(feed, store).collect() == []
    assert {name: store.location(name) for name in TABLES} == after


def test_last_days_are_found_without_exchanging_each_day(spark):
    start = dt.date(1969, 12, 1)  # days before 1970 have negative numbers
    days = {"A": [0, 1, 30, 31, 32, 200, 201], "B": [5], "C": list(range(0, 700, 70)), "D": [62, 63, 64, 65]}
    rows = [(key, start + dt.timedelta(days=d), copy) for key, ds in days.items() for d in ds for copy in (1, 1, 2)]
    got = last_days(spark.createDataFrame(rows, "k string, d date, v int"), "k", "d", 3)
    assert sorted(map(tuple, got.collect())) == sorted(r for r in rows if (r[1] - start).days in days[r[0]][-3:])
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_or" in plan and "Aggregate [k#" in plan and ", d#" not in plan.split("Aggregate [k#", 1)[1].split("]", 1)[0]


def test_nothing_is_published_when_something_fails(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.together():
        store.append("a", spark.range(2))
        store.publish("b", spark.range(3))
        assert store.read("a").count() == 3 and TableStore(spark, scratch).read("a").count() == 1
        raise ZeroDivisionError
    assert store.read("a").count() == 1 and not store.exists("b")
    files, path = store._path(f"{scratch}/b")
    assert len(files.listStatus(path)) == 0
