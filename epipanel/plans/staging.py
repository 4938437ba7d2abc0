"""Staging models: the loaded tables renamed and lightly cleaned for the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.numeric import fill_and_floor

DEFAULT_CUTOFF = dt.date(2020, 1, 1)


def stg_country_daily(country: DataFrame, min_date: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Country panel for analysis: aggregates and days before ``min_date`` removed.

    Missing or negative daily counts become 0; the other columns are kept as
    loaded. Both filters reach the Parquet scan as pushed predicates.
    """
    kept = country.filter(F.col("continent").isNotNull() & (F.col("date") >= F.lit(min_date)))
    return kept.select(
        F.col("location").alias("country_name"),
        "continent",
        F.col("date").alias("report_date"),
        fill_and_floor("new_cases").alias("new_cases"),
        fill_and_floor("new_deaths").alias("new_deaths"),
        "total_cases",
        "total_deaths",
        "new_cases_per_million",
        "new_deaths_per_million",
        "total_vaccinations",
        F.col("people_vaccinated_per_hundred").alias("vaccinated_pct"),
        "population",
        "gdp_per_capita",
        "median_age",
    )


def stg_state_daily(state: DataFrame, min_date: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """State panel for analysis: upper-case codes, NULL positives, negatives and deaths as 0.

    ``ny`` and ``NY`` become one state. Days before ``min_date`` (and NULL
    dates) are removed.
    """
    kept = state.filter(F.col("date") >= F.lit(min_date))
    zero = F.lit(0).cast("long")
    return kept.select(
        F.upper("state").alias("state_code"),
        F.col("date").alias("report_date"),
        F.coalesce("positive", zero).alias("cumulative_positive_tests"),
        F.coalesce("negative", zero).alias("cumulative_negative_tests"),
        F.col("hospitalized_currently").alias("currently_hospitalized"),
        F.col("hospitalized_cumulative").alias("cumulative_hospitalized"),
        F.col("in_icu_currently").alias("currently_in_icu"),
        F.col("on_ventilator_currently").alias("currently_on_ventilator"),
        F.coalesce("death", zero).alias("cumulative_deaths"),
        F.col("total_test_results").alias("cumulative_total_tests"),
        F.col("positive_rate").alias("positive_test_rate"),
    )


def stg_country_summary(summary: DataFrame) -> DataFrame:
    """The stored country summary with ``location`` named ``country_name``."""
    return summary.select(
        F.col("location").alias("country_name"),
        "continent", "population", "gdp_per_capita", "median_age", "peak_total_cases",
        "peak_total_deaths", "case_fatality_rate_pct", "max_vaccination_pct", "days_with_data",
        "first_reported_date", "last_reported_date",
    )
