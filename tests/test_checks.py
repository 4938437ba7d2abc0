"""Data checks and the reconciliation on panels with planted faults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epipanel.operators import quality
from epipanel.plans.jobs import summary_reconciliation
from epipanel.plans.warehouse import Check, quality_suite

D = dt.date(2020, 5, 1)


def test_row_checks_on_planted_faults(spark):
    df = spark.createDataFrame(
        [("A", "Asia", 1), ("A", "Asia", -2), (None, "Atlantis", None), ("B", None, 3), ("B", "asia", 0)],
        "name string, continent string, n long",
    )
    assert quality.check_not_null(df, ["name"]).count() == 1
    assert {(r.name, r.n) for r in quality.check_unique(df, ["name"]).collect()} == {("A", 2), ("B", 2)}
    bad = {(r.value, r.n) for r in quality.check_accepted_values(df, "continent", ["Asia"]).collect()}
    assert bad == {("Atlantis", 1), ("asia", 1)}
    assert quality.check_expression(df, F.col("n") >= 0).count() == 1  # the NULL row passes
    parent = spark.createDataFrame([("A",)], "name string")
    orphans = {(r.name, r.n) for r in quality.check_relationships(df, "name", parent, "name").collect()}
    assert orphans == {("B", 2)}


def test_load_rules_count_each_offence(spark):
    rows = [("x" * 101, "Asia", D, 1, 0), ("Ok", "C" * 51, None, -1, -1), ("Ok", None, D, None, None)]
    df = spark.createDataFrame(rows, "location string, continent string, date date, new_cases long, new_deaths long")
    counts = quality.count_violations(df, quality.country_load_rules())
    assert counts == {"location_not_null": 0, "date_not_null": 1, "location_max_100": 1, "continent_max_50": 1,
                      "new_cases_non_negative": 1, "new_deaths_non_negative": 1}
    # Code points, not bytes: 100 accented letters pass.
    assert quality.count_violations(spark.createDataFrame([("é" * 100,)], "location string"),
                                    [quality.max_length_rule("location", 100)]) == {"location_max_100": 0}


def test_suite_reports_every_check_with_failures(spark):
    dim = spark.createDataFrame([("k1", "A", "Asia", "Unknown"), ("k1", "B", None, "Rich")],
                                "country_sk string, country_name string, continent string, income_bucket string")
    fact = spark.createDataFrame([("k1", D), ("k9", D), (None, D)], "country_sk string, report_date date")
    checks = [
        Check("dim_country", "not_null", "continent"), Check("dim_country", "unique", "country_sk"),
        Check("dim_country", "accepted_values", "income_bucket", ("Unknown", "Low income")),
        Check("country_daily_fact", "not_null", "country_sk"), Check("country_daily_fact", "relationships", "country_sk"),
    ]
    got = {(r.model, r.check, r.column_name): r.failures for r in quality_suite({"dim_country": dim, "country_daily_fact": fact}, checks).collect()}
    assert got == {
        ("dim_country", "not_null", "continent"): 1, ("dim_country", "unique", "country_sk"): 1,
        ("dim_country", "accepted_values", "income_bucket"): 1,
        ("country_daily_fact", "not_null", "country_sk"): 1, ("country_daily_fact", "relationships", "country_sk"): 1,
    }


def test_reconciliation_lists_each_difference(spark):
    summary_cols = ("location string, continent string, population long, gdp_per_capita double, median_age double, "
                    "peak_total_cases long, peak_total_deaths long, case_fatality_rate_pct double, "
                    "max_vaccination_pct double, days_with_data long, first_reported_date date, last_reported_date date")
    dim_cols = ("country_name string, continent string, population long, gdp_per_capita double, median_age double, "
                "peak_total_cases long, peak_total_deaths long, case_fatality_rate_pct double, "
                "peak_vaccinated_pct double, days_with_data long, first_reported_date date, last_reported_date date")
    early = dt.date(2019, 12, 30)
    summary = spark.createDataFrame([
        ("A", "Asia", 10, 1.5, 30.0, 100, 1, 1.0, None, 3, early, D),
        ("Only", "Asia", 1, None, None, None, None, None, None, 1, D, D),
    ], summary_cols)
    dim = spark.createDataFrame([
        ("A", "Asia", 10, 1.5, 30.0, 100, 1, 1.0, None, 2, dt.date(2020, 1, 1), D),
        ("New", "Asia", 1, None, None, None, None, None, None, 1, D, D),
    ], dim_cols)
    got = {(r.country_name, r.field, r.summary_value, r.dim_value) for r in summary_reconciliation(summary, dim).collect()}
    assert got == {
        ("A", "days_with_data", "3", "2"), ("A", "first_reported_date", "2019-12-30", "2020-01-01"),
        ("Only", "missing_in_dim", None, None), ("New", "missing_in_summary", None, None),
    }
