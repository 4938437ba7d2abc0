"""Lookups return every matching row and skip what cannot match."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epipanel.sources.lookup import LookupTable
from epipanel.sources.store import TableStore

SINCE = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    table = LookupTable(TableStore(spark, str(tmp_path_factory.mktemp("lookup"))), "reports", "place")
    table.replace(spark.createDataFrame([("Old", SINCE, 0)], "place string, date date, n int"))
    days = spark.range(400).select(F.date_add(F.lit(SINCE), F.col("id").cast("int")).alias("date"))
    places = spark.range(60).select(F.concat(F.lit("Åland "), "id").alias("place"))
    rows = places.crossJoin(days).withColumn("n", F.lit(1))
    copies = spark.range(3000).select(F.lit("Åland 7").alias("place"), F.lit(SINCE).alias("date"), F.lit(2).alias("n"))
    table.replace(rows.unionByName(copies))
    return table


def scanned(df) -> tuple[int, int]:
    """Files and rows that the scan behind ``df`` has read, and the rows found."""
    found = len(df.collect())
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value(), found


def test_lookup_reads_only_what_can_match(table):
    everything = scanned(table.rows())
    assert everything[2] == 27_000
    files, rows, found = scanned(table.find(entity="Åland 3"))
    assert found == 400 and files < everything[0] / 10 and rows < everything[1] / 5
    files, rows, found = scanned(table.find(date=dt.date(2020, 12, 24)))
    assert found == 60 and files < everything[0] / 5 and rows < everything[1] / 5
    assert scanned(table.find("Åland 3", dt.date(2020, 12, 24)))[2] == 1


def test_lookup_is_exact_and_keeps_copies(table):
    assert table.find("Åland 7", SINCE).count() == 3001
    assert table.find("Åland 7").columns == ["place", "date", "n"] == table.find(date=SINCE).columns
    for nobody in ("åland 7", "Aland 7", "Åland 7 ", "Old", ""):
        assert table.find(nobody).count() == 0
    assert table.find(date=dt.date(1999, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        table.find()


def test_copies_are_spread_over_files(spark, scratch):
    table = LookupTable(TableStore(spark, scratch), "copies", "place")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small tables are split as large ones are
    try:
        table.replace(spark.range(4000).select(F.lit("a").alias("place"), F.lit(SINCE).alias("date")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for found in (table.find("a"), table.find(date=SINCE)):
        assert found.groupBy(F.input_file_name().alias("file")).count().filter("count < 2000").count() > 2
