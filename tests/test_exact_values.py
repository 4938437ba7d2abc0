"""Values that rounding could turn into others, and reports that jobs have to leave behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epipanel.functions.numeric import parse_long
from epipanel.operators.quality import LoadRefused
from epipanel.plans import marts as M
from epipanel.plans.ingest import ingest_country_feed, reload_state_feed
from epipanel.sources.files import read_table
from epipanel.sources.store import TableStore


@pytest.mark.parametrize("text, value", [
    ("1.0000000000000000001", None), ("0.00000000000000000001", None), ("1e-400", None), ("0e-400", 0),
    ("12.000000000000000000000", 12), ("123456789012345678", 123456789012345678), ("+00000000000000000007", 7),
    ("1.2345678901234567e16", 12345678901234567), ("1.2345678901234567e15", None), ("12345678900000000e-8", 123456789),
    ("0.00000000000000000000", 0), ("-1.5000000000000000", None), ("1e30", None), ("99999999999999999999", None),
])
def test_a_fraction_of_any_length_is_no_whole_number(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_long("t").alias("v")).first()["v"] == value


def test_means_use_stored_values_uncut(spark):
    columns = "country_name string, continent string, report_date date, new_cases_per_million double, new_deaths_per_million double, total_cases long, total_deaths long, population long"
    day = dt.date(2020, 3, 1)
    rows = [("A", "Asia", day, 0.0049999999, None, 1, 1, 1), ("B", "Asia", day, 0.005, None, 1, 1, 1)]
    rows += [("C", "Asia", day, 0.0049999999, None, 1, 1, 1)] * 9  # copies take their own places in a mean
    spread = M.map_spread(spark.createDataFrame(rows, columns))
    found = [(r["country_name"], r["new_cases_7d_avg_per_million"]) for r in spread.collect()]
    assert found == [("A", 0.0), ("B", 0.01)] + [("C", 0.0)] * 9


def test_refused_load_leaves_no_rows(spark, scratch, data_dir):
    feed = read_table(spark, f"{data_dir}/sf0.001", "epi_daily").filter("continent is not null").limit(5)
    store = TableStore(spark, scratch)
    with pytest.raises(LoadRefused):
        ingest_country_feed(feed.withColumn("date", F.lit("2021-02-30")), store)
    files, path = store._path(f"{scratch}/global_epidemiology")
    assert len(files.listStatus(path)) == 0


def test_reload_stores_what_was_refused(spark, scratch, data_dir):
    feeds = [read_table(spark, f"{data_dir}/sf0.001", n) for n in ("state_feed", "state_feed_revised")]
    store = TableStore(spark, scratch)
    _, reports = reload_state_feed(feeds, store)
    stored = store.read("us_state_tracking_deliveries").collect()
    assert {(r["delivery"], r["rule"]): r["violations"] for r in stored} == {
        (r["delivery"], rule): n for r in reports for rule, n in r["violations"].items()
    }


def test_store_sees_what_another_one_publishes(spark, scratch):
    first, second = TableStore(spark, scratch), TableStore(spark, scratch)
    first.publish("t", spark.range(1))
    assert second.read("t").count() == 1
    first.commit_all({"t": first.stage("t", spark.range(2)), "u": first.stage("u", spark.range(3))})
    assert (second.read("t").count(), second.read("u").count()) == (2, 3)
    with pytest.raises(ValueError):
        first.discard(first.location("t"))
