"""Explicit schemas of the landed feeds and of the loaded tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Country feed as landed from its CSV: every column is text, in the upstream order.
COUNTRY_FEED_COLUMNS = [
    "country", "date", "total_cases", "new_cases", "total_deaths", "new_deaths",
    "new_cases_per_million", "new_deaths_per_million", "total_vaccinations",
    "people_vaccinated_per_hundred", "population", "gdp_per_capita", "median_age",
    "continent", "code", "new_tests", "stringency_index", "reproduction_rate",
    "hosp_patients", "icu_patients", "weekly_hosp_admissions", "new_vaccinations",
    "people_fully_vaccinated_per_hundred", "total_boosters", "positive_rate", "tests_units",
    "excess_mortality", "population_density", "life_expectancy",
    "hospital_beds_per_thousand", "aged_65_older",
]
COUNTRY_FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in COUNTRY_FEED_COLUMNS])

# State tracker records as landed from their JSON, with the upstream camelCase names.
_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()
STATE_FEED_SCHEMA = T.StructType([
    T.StructField("date", _L), T.StructField("state", _S), T.StructField("positive", _L),
    T.StructField("probableCases", _L), T.StructField("negative", _L), T.StructField("pending", _L),
    T.StructField("totalTestResultsSource", _S), T.StructField("totalTestResults", _L),
    T.StructField("hospitalizedCurrently", _L), T.StructField("hospitalizedCumulative", _L),
    T.StructField("inIcuCurrently", _L), T.StructField("inIcuCumulative", _L),
    T.StructField("onVentilatorCurrently", _L), T.StructField("onVentilatorCumulative", _L),
    T.StructField("recovered", _L), T.StructField("dataQualityGrade", _S),
    T.StructField("lastUpdateEt", _S), T.StructField("dateModified", _S), T.StructField("death", _L),
    T.StructField("hospitalized", _L), T.StructField("totalTestsViral", _L),
    T.StructField("positiveRate", _D), T.StructField("fips", _S), T.StructField("hash", _S),
])

# Loaded country table (one row per location and day).
COUNTRY_TABLE_SCHEMA = T.StructType([
    T.StructField("location", _S), T.StructField("continent", _S), T.StructField("date", T.DateType()),
    T.StructField("new_cases", _L), T.StructField("new_deaths", _L),
    T.StructField("total_cases", _L), T.StructField("total_deaths", _L),
    T.StructField("new_cases_per_million", _D), T.StructField("new_deaths_per_million", _D),
    T.StructField("total_vaccinations", _L), T.StructField("people_vaccinated_per_hundred", _D),
    T.StructField("population", _L), T.StructField("gdp_per_capita", _D), T.StructField("median_age", _D),
])
COUNTRY_LONG_COLUMNS = ["new_cases", "new_deaths", "total_cases", "total_deaths", "total_vaccinations", "population"]
COUNTRY_DOUBLE_COLUMNS = [
    "new_cases_per_million", "new_deaths_per_million", "people_vaccinated_per_hundred",
    "gdp_per_capita", "median_age",
]

# Feed field -> table column for the state tracker, in table order.
STATE_FIELD_MAP = {
    "state": "state",
    "date": "date",
    "positive": "positive",
    "negative": "negative",
    "hospitalizedCurrently": "hospitalized_currently",
    "hospitalizedCumulative": "hospitalized_cumulative",
    "inIcuCurrently": "in_icu_currently",
    "onVentilatorCurrently": "on_ventilator_currently",
    "death": "death",
    "totalTestResults": "total_test_results",
    "positiveRate": "positive_rate",
}
STATE_TABLE_SCHEMA = T.StructType([
    T.StructField("state", _S), T.StructField("date", T.DateType()), T.StructField("positive", _L),
    T.StructField("negative", _L), T.StructField("hospitalized_currently", _L),
    T.StructField("hospitalized_cumulative", _L), T.StructField("in_icu_currently", _L),
    T.StructField("on_ventilator_currently", _L), T.StructField("death", _L),
    T.StructField("total_test_results", _L), T.StructField("positive_rate", _D),
])

# Names of the loaded tables and of their copies in the warehouse raw layer.
COUNTRY_TABLE = "global_epidemiology"
STATE_TABLE = "us_state_tracking"
SUMMARY_TABLE = "country_summary"
