"""Deliveries with impossible dates: nothing is dropped in silence, and nothing is half replaced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epipanel.operators.cleaning import parse_dates
from epipanel.operators.panel import expand_weighted
from epipanel.operators.quality import LoadRefused
from epipanel.plans import jobs
from epipanel.plans.warehouse import full_refresh
from epipanel.sources.files import read_table
from epipanel.sources.store import TableStore


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "epi_daily"), read_table(spark, f"{data_dir}/sf0.001", "state_feed")


@pytest.mark.parametrize("job", [jobs.stg_country_daily, jobs.country_daily_enriched, jobs.pandemic_scorecard])
def test_country_jobs_fail_on_an_impossible_date(spark, feeds, scratch, job):
    # One row of the feed is altered to hold a day that does not exist.
    country = feeds[0]
    wrong = country.filter("continent is not null").limit(1).withColumn("date", F.lit("2021-02-30"))
    country.unionByName(wrong).write.parquet(f"{scratch}/epi_daily.parquet")
    with pytest.raises(Exception, match="refused"):
        job(spark, scratch).collect()


def test_strict_dates_fail_and_lenient_ones_are_null(spark):
    days = spark.createDataFrame([("2021-02-28",), (None,)], "day string")
    assert [str(r.day) for r in parse_dates(days, "day", strict=True).collect()] == ["2021-02-28", "None"]
    with pytest.raises(Exception, match="not a real day"):
        parse_dates(spark.createDataFrame([("2021-02-30",)], "day string"), "day", strict=True).collect()
    assert parse_dates(spark.createDataFrame([(20210230,)], "day int"), "day", strict=False).first().day is None


def test_refused_delivery_leaves_every_table_as_it_was(spark, feeds, scratch):
    country, states = feeds
    full_refresh(country, states, scratch)
    loaded, marts = TableStore(spark, f"{scratch}/loaded"), TableStore(spark, f"{scratch}/marts")
    names = ["global_epidemiology", "us_state_tracking"]
    before = [loaded.location(n) for n in names]
    assert marts.read("check_results").count() == 48
    assert loaded.read("global_epidemiology_profile").count() == 1 and loaded.read("top_deaths").count() == 5
    with pytest.raises(LoadRefused):
        full_refresh(country.limit(500), states.unionByName(states.limit(1).withColumn("date", F.lit(20210230).cast("long"))), scratch)
    assert [TableStore(spark, f"{scratch}/loaded").location(n) for n in names] == before


def test_many_heavy_rows_are_spread(spark):
    rows = spark.range(400).withColumn("_w", F.lit(15).cast("long"))
    expanded = expand_weighted(rows, chunk=10).groupBy("id").count()
    assert expanded.filter("count = 15").count() == 400
    parts = expand_weighted(rows, chunk=10).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in parts) < 0.5 * 400 * 15
