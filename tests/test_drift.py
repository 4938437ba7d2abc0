"""Profiles of loads and the drifts they show."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from epipanel.functions.dates import year_month
from epipanel.plans import drift
from epipanel.plans.ingest import country_feed_rows
from epipanel.sources.files import read_table
from epipanel.sources.store import TableStore


def loads(spark, values):
    """Rows of loads from {label: values of new_cases}; all other columns are missing."""
    rows = spark.createDataFrame([(label, v) for label, vs in values.items() for v in vs], "load string, new_cases long")
    return rows.withColumns({c: F.lit(None).cast("double") for c in drift.COLUMNS if c != "new_cases"})


def test_planted_shifts_are_reported_and_equal_loads_are_not(spark, scratch, caplog):
    same = list(range(100))
    store = TableStore(spark, scratch)
    drift.record_loads(loads(spark, {"1": same, "2": same[::-1]}), "load", store)
    with caplog.at_level(logging.WARNING):
        drift.record_loads(loads(spark, {"3": [None] * 10 + same[10:], "4": [None] * 21 + same[21:]}), "load", store)
        found = drift.record_loads(loads(spark, {"5": [v + 500 for v in same], "6": [v + 500 for v in same] * 3}), "load", store)
    rows = {r.load: r for r in found.filter("column_name = 'new_cases'").collect()}
    assert {k: (r.rows_drifted, r.nulls_drifted, r.values_drifted) for k, r in rows.items()} == {
        "1": (False, False, False), "2": (False, False, False), "3": (False, False, False),  # a tenth missing is no drift
        "4": (False, True, False), "5": (False, True, True), "6": (True, False, False)}
    assert (rows["1"].min_value, rows["1"].max_value, rows["4"].null_rate) == (0, 99, 0.21)
    assert {(r.load, r.drift) for r in store.read(drift.ALERTS).filter("column_name = 'new_cases'").collect()} == {
        ("4", "nulls_drifted"), ("5", "nulls_drifted"), ("5", "values_drifted"), ("6", "rows_drifted")}
    assert ["load 4", "load 5", "load 6"] == [m.getMessage()[:6] for m in caplog.records if "drifted" in m.getMessage()]
    again = drift.record_loads(loads(spark, {"6": same}), "load", store)  # a corrected load takes the place of the first
    assert again.filter("load = '6' and column_name = 'new_cases'").first().n_rows == 100


def test_quartiles_stay_within_their_rank(spark, data_dir):
    rows = country_feed_rows(read_table(spark, f"{data_dir}/sf0.01", "epi_daily")).withColumn("month", year_month("date"))
    table = rows.toPandas()
    for r in drift.profile_loads(rows, "month").filter("month like '%-03'").collect():
        values = table.loc[table.month == r.month, r.column_name].dropna()
        assert r.n_rows - r.n_nulls == len(values)
        if len(values):
            assert (r.min_value, r.max_value) == (values.min(), values.max())
            for share in (25, 50, 75):
                found = r[f"p{share}"]
                assert (values < found).mean() <= share / 100 + 0.01 and (values <= found).mean() >= share / 100 - 0.01
        else:
            assert r.p50 is None and r.min_value is None
