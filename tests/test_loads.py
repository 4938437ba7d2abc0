"""Loads, the table store, file round trips and streaming ingest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_rows_equal
from epipanel.operators.quality import LoadRefused
from epipanel.plans import jobs
from epipanel.plans.ingest import country_feed_rows, ingest_country_feed, ingest_state_feed, reload_state_feed
from epipanel.plans.staging import stg_state_daily
from epipanel.sources import files
from epipanel.sources.files import read_table
from epipanel.sources.schemas import COUNTRY_FEED_COLUMNS, COUNTRY_TABLE_SCHEMA, STATE_FEED_SCHEMA
from epipanel.sources.store import TableStore
from epipanel.streaming import ingest as streams


def feed_rows(spark, rows):
    """Country feed rows (all text) from (country, date, new_cases, continent) tuples."""
    full = []
    for country, date, cases, continent in rows:
        values = dict.fromkeys(COUNTRY_FEED_COLUMNS)
        values.update(country=country, date=date, new_cases=cases, continent=continent, population="1000.0")
        full.append(tuple(values[c] for c in COUNTRY_FEED_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in COUNTRY_FEED_COLUMNS))


def test_country_load_refuses_bad_dates_and_keeps_previous(spark, scratch):
    store = TableStore(spark, scratch)
    good = feed_rows(spark, [("Ågerup", "2020-03-01", "12.0", "Europe"), ("Ågerup", "2020-03-01", "12.0", "Europe"),
                             ("World", "2020-03-01", "99", None), ("Bay", "2020-03-02", "-4", "Asia")])
    result = ingest_country_feed(good, store)
    assert sorted((r.location, r.new_cases) for r in result.table.collect()) == [("Bay", 0), ("Ågerup", 12), ("Ågerup", 12)]
    bad = feed_rows(spark, [("Bay", "2021-02-30", "1", "Asia")])
    with pytest.raises(LoadRefused) as refused:
        ingest_country_feed(bad, store)
    assert refused.value.counts["date_not_null"] == 1
    assert store.read("global_epidemiology").count() == 3
    # A rerun of the good load publishes the same rows again.
    ingest_country_feed(good, TableStore(spark, scratch))
    assert TableStore(spark, scratch).read("global_epidemiology").count() == 3


def test_state_reload_keeps_last_clean_delivery(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = files.read_table(spark, folder, "state_feed")
    revised = files.read_table(spark, folder, "state_feed_revised")
    table, reports = reload_state_feed([first, revised], TableStore(spark, scratch))
    assert [r["loaded"] for r in reports] == [True, False]
    assert reports[1]["violations"]["date_not_null"] > 0
    expected = ingest_state_feed(first, TableStore(spark, f"{scratch}/again")).table.collect()
    assert_rows_equal(table.collect(), expected, context="reload")


def test_csv_round_trip(spark, scratch):
    # Made-up rows with quotes, commas, accents, line breaks, an empty text and NULLs.
    rows = [("Köln,\n \"Nord\"\r\n", " Europe ", dt.date(2020, 1, 2), 1, None, 3, 4, 0.5, None, 7, 8.25, 9, None, 10.5),
            ("", None, dt.date(2021, 12, 31), None, 0, None, None, None, -1.5, None, None, None, 3.0, None)]
    df = spark.createDataFrame(rows, COUNTRY_TABLE_SCHEMA)
    path = f"{scratch}/csv"
    files.sink_csv(df, path)
    files.sink_csv(df, path)
    back = files.read_csv_typed(spark, path, COUNTRY_TABLE_SCHEMA)
    assert_rows_equal(back.collect(), df.collect(), context="csv")
    names = {r.location for r in files.scan_csv(spark, path, ["location"]).collect()}
    assert names == {rows[0][0], None}


def test_json_layouts_round_trip(spark, scratch, data_dir):
    feed = files.read_table(spark, f"{data_dir}/sf0.001", "state_feed")
    path = f"{scratch}/json"
    files.sink_json(feed, path)
    files.sink_json(feed, path)
    back = files.scan_json_records(spark, path, STATE_FEED_SCHEMA)
    assert_rows_equal(back.collect(), feed.collect(), context="json lines")
    array = f"{scratch}/array/one.json"
    import json
    import os

    os.makedirs(os.path.dirname(array))
    records = [{k: v for k, v in r.asDict().items() if v is not None} for r in feed.limit(5).collect()]
    with open(array, "w") as fh:
        json.dump(records, fh, indent=2)
    got = files.scan_json_records(spark, os.path.dirname(array), STATE_FEED_SCHEMA)
    assert_rows_equal(got.collect(), feed.limit(5).collect(), context="json array")


def test_country_stream_resumes_without_loss_or_repeat(spark, scratch, data_dir):
    feed = files.read_table(spark, f"{data_dir}/sf0.001", "epi_daily")
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    parts = feed.randomSplit([0.3, 0.3, 0.4], seed=5)
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(landing)
        source = streams.country_stream_source(spark, landing)
        streams.stream_country_feed(source, target, checkpoint).awaitTermination()
    # A restart with nothing new adds nothing.
    streams.stream_country_feed(streams.country_stream_source(spark, landing), target, checkpoint).awaitTermination()
    got = spark.read.parquet(target)
    assert_rows_equal(got.collect(), country_feed_rows(feed).collect(), context="stream")


def test_state_stream_matches_batch_staging(spark, scratch, data_dir):
    feed = files.read_table(spark, f"{data_dir}/sf0.001", "state_feed")
    landing = f"{scratch}/landing"
    feed.repartition(4).write.parquet(landing)
    source = streams.state_stream_source(spark, landing)
    streams.stream_state_feed(source, f"{scratch}/t", f"{scratch}/c").awaitTermination()
    from epipanel.plans.ingest import state_feed_rows

    expected = stg_state_daily(state_feed_rows(feed)).collect()
    assert_rows_equal(spark.read.parquet(f"{scratch}/t").collect(), expected, context="state stream")


def test_country_stream_reads_a_table_of_several_files(spark, scratch, data_dir):
    feed = read_table(spark, f"{data_dir}/sf0.001", "epi_daily")
    feed.repartition(3).write.parquet(f"{scratch}/epi_daily.parquet")
    got = jobs.stream_country_feed_ingest(spark, scratch)
    assert_rows_equal(got.collect(), country_feed_rows(feed).collect(), context="stream of several files")


def test_state_stream_reads_a_table_of_several_files(spark, scratch, data_dir):
    feed = read_table(spark, f"{data_dir}/sf0.001", "state_feed")
    feed.repartition(3).write.parquet(f"{scratch}/state_feed.parquet")
    got = jobs.stream_state_feed_ingest(spark, scratch)
    assert_rows_equal(got.collect(), jobs.stg_state_daily(spark, scratch).collect(), context="state stream of several files")
