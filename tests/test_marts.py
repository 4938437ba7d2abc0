"""Marts on small hand-made panels with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from epipanel.plans import marts as M

D0 = dt.date(2020, 3, 1)
STG = (
    "country_name string, continent string, report_date date, new_cases long, new_deaths long, "
    "total_cases long, total_deaths long, new_cases_per_million double, new_deaths_per_million double, "
    "total_vaccinations long, vaccinated_pct double, population long, gdp_per_capita double, median_age double"
)


def panel(spark, name, cases, day_offsets=None, deaths=None, coverage=None, population=1_000_000, gdp=5000.0, age=30.0):
    day_offsets = day_offsets or list(range(len(cases)))
    deaths = deaths or [0] * len(cases)
    coverage = coverage or [None] * len(cases)
    rows = [
        (name, "Europe", D0 + dt.timedelta(days=o), c, d, None, None, None, None, None, v, population, gdp, age)
        for o, c, d, v in zip(day_offsets, cases, deaths, coverage)
    ]
    return spark.createDataFrame(rows, STG)


def events_and_dim(stg):
    weighted = M.country_daily_weighted(stg)
    return M.country_events(weighted), M.dim_country(weighted)


def test_peak_on_onset_day_has_no_response_row(spark):
    stg = panel(spark, "A", [7, 0, 0, 14, 0, 0, 0, 21])
    events, dim = events_and_dim(stg)
    peaks = M.wave_peaks(events).collect()
    assert [(r.peak_date, r.peak_new_cases_7d_avg) for r in peaks] == [(D0, 7.0)]
    assert M.wave_response_speed(events, dim).count() == 0


def test_all_zero_country_peaks_on_first_day(spark):
    stg = panel(spark, "Z", [0, 0, 0], day_offsets=[3, 5, 9])
    row = M.wave_peaks(M.country_events(M.country_daily_weighted(stg))).first()
    assert (row.peak_date, row.peak_new_cases_7d_avg) == (D0 + dt.timedelta(days=3), 0.0)


def test_mean_of_exactly_five_is_no_onset_and_fifty_percent_crosses(spark):
    stg = panel(spark, "F", [5, 5, 5], coverage=[10.0, 50.0, 60.0])
    crossings = {(r.condition, r.first_date) for r in M.first_crossing(M.country_events(M.country_daily_weighted(stg))).collect()}
    assert crossings == {("vaccinated_50", D0 + dt.timedelta(days=1))}


def test_growth_over_fourteen_days(spark):
    stg = panel(spark, "G", [6, 114], day_offsets=[0, 13])
    events, dim = events_and_dim(stg)
    row = M.early_warning_signals(events, dim).first()
    assert (row.cases_day_1, row.cases_day_14, row.growth_multiplier_14d) == (6.0, 60.0, 10.0)
    assert row.daily_growth_rate_pct == 19.38
    assert row.initial_spread_tier == "Explosive (≥10x in 14 days)"
    gap = panel(spark, "H", [6, 50, 70], day_offsets=[0, 12, 14])
    events, dim = events_and_dim(gap)
    assert M.early_warning_signals(events, dim).count() == 0


def test_vaccination_impact_phases(spark):
    stg = panel(spark, "V", [0, 0, 0, 0], deaths=[4, 2, 1, 0], coverage=[None, 49.9, 50.0, None])
    row = M.vaccination_impact(M.country_events(M.country_daily_weighted(stg))).first()
    assert (row.pre_deaths, row.pre_days, row.post_deaths, row.post_days) == (6, 2, 1, 2)
    assert (row.pre_daily_deaths_per_million, row.post_daily_deaths_per_million) == (3.0, 0.5)


def dim_rows(spark, rows):
    schema = (
        "country_sk string, country_name string, continent string, income_bucket string, population long, "
        "gdp_per_capita double, median_age double, first_reported_date date, last_reported_date date, "
        "days_with_data long, peak_total_cases long, peak_total_deaths long, peak_vaccinated_pct double, "
        "case_fatality_rate_pct double"
    )
    return spark.createDataFrame(rows, schema)


def test_pooled_and_mean_case_fatality(spark):
    dim = dim_rows(spark, [
        ("a", "A", "Asia", "Low income", 1, 1000.0, 20.0, D0, D0, 1, 100, 10, None, 10.0),
        ("b", "B", "Asia", "Low income", 1, 1000.0, 20.0, D0, D0, 1, 900, 9, None, 1.0),
    ])
    assert M.continent_summary(dim).first().continent_cfr_pct == 1.9
    summary = dim.selectExpr("continent", "case_fatality_rate_pct")
    assert M.mean_cfr_by_continent(summary).first().avg_cfr == 5.5


def test_vulnerability_scores(spark):
    dim = dim_rows(spark, [
        ("a", "A", "Asia", "High income", 1, 50000.0, 20.0, D0, D0, 1, 1, 0, 90.0, 0.0),
        ("b", "B", "Asia", "Lower-middle", 1, 10000.0, 30.0, D0, D0, 1, 1, 0, 60.0, 0.0),
        ("c", "C", "Asia", "Low income", 1, 1000.0, 40.0, D0, D0, 1, 1, 0, None, 0.0),
        ("d", "D", None, "Low income", 1, 1000.0, 40.0, D0, D0, 1, 1, 0, None, 0.0),
    ])
    got = {r.country_name: (r.vulnerability_score, r.vulnerability_tier) for r in M.vulnerability_index(dim).collect()}
    assert got == {"A": (0.0, "Low"), "B": (50.0, "High"), "C": (100.0, "Critical")}


def test_missing_days_to_peak_rank_as_999(spark):
    dim = dim_rows(spark, [
        (c, c, "Asia", "Low income", 1, 1000.0, 20.0, D0, D0, 1, 1, 0, None, None) for c in ("A", "B", "C")
    ])
    response = spark.createDataFrame([("A", 30, "Fast (< 2 months)"), ("C", 1200, "Very slow (> 6 months)")],
                                     "country_name string, days_first_to_peak int, response_speed_bucket string")
    empty = spark.createDataFrame([], "country_name string, growth_multiplier_14d double, initial_spread_tier string")
    impact = spark.createDataFrame([], "country_name string, pre_daily_deaths_per_million double, post_daily_deaths_per_million double")
    vuln = spark.createDataFrame([], "country_name string, vulnerability_score double, vulnerability_tier string")
    got = {r.country_name: r.response_score for r in M.pandemic_scorecard(dim, vuln, response, empty, impact).collect()}
    assert got == {"A": 100.0, "B": 50.0, "C": 0.0}


def test_region_lookup_defaults(spark):
    severity = spark.createDataFrame([("DC", 5), ("PR", 7)], "state_code string, peak_currently_hospitalized long")
    for c in ["peak_currently_in_icu", "peak_currently_on_ventilator", "peak_cumulative_deaths",
              "peak_cumulative_positive", "peak_positive_test_rate"]:
        severity = severity.withColumn(c, severity.peak_currently_hospitalized * 0)
    got = {r.region: r.total_peak_hospitalized for r in M.regional_summary(severity, M.region_lookup(spark)).collect()}
    assert got == {"South": 5, "Other Territories": 7}
    assert sum(len(v) for v in M.REGIONS.values()) == 51


def test_dim_date_calendar(spark):
    cal = M.dim_date(spark)
    assert cal.count() == 2556
    first = cal.orderBy("date_day").first()
    assert (first.date_day, first.day_name, first.is_weekend, first.quarter) == (dt.date(2020, 1, 1), "Wednesday", False, 1)
