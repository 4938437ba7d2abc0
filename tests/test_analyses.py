"""Fits, correlations, waves and forecasts against plain versions over rows the tests make up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from epipanel.operators.regression import least_squares, moments
from epipanel.plans import analyses
from epipanel.plans.staging import stg_country_daily
from epipanel.plans.ingest import country_feed_rows
from epipanel.sources.files import read_table
from epipanel.sources.store import TableStore

DIM = "country_name string, gdp_per_capita double, median_age double, peak_vaccinated_pct double, case_fatality_rate_pct double, peak_total_deaths long, population long"
STG = "country_name string, continent string, report_date date, new_cases long, new_deaths long, vaccinated_pct double, population long, gdp_per_capita double, median_age double"


def test_correlations_handle_ties_and_missing_values(spark):
    dim = [("a", 1.0, 30.0, None, 1.0, 10, 100), ("b", 2.0, 30.0, None, 3.0, 40, 100), ("c", 2.0, 30.0, 5.0, 2.0, 50, 0),
           ("d", 9.0, 30.0, None, 2.5, None, 100), ("e", None, 30.0, None, 2.5, 7, 100)]
    found = {(r.factor, r.outcome): r[2:] for r in analyses.outcome_correlations(spark.createDataFrame(dim, DIM)).collect()}
    assert len(found) == 6
    n, pearson, spearman = found["gdp_per_capita", "case_fatality_rate_pct"]
    assert n == 4 and pearson == pytest.approx(np.corrcoef([1, 2, 2, 9], [1, 3, 2, 2.5])[0, 1])
    assert spearman == pytest.approx(np.corrcoef([1, 2.5, 2.5, 4], [1, 4, 2, 3])[0, 1])
    assert found["gdp_per_capita", "deaths_per_million"] == (2, pytest.approx(1.0), pytest.approx(1.0))
    assert found["median_age", "case_fatality_rate_pct"] == (5, None, None)
    assert found["peak_vaccinated_pct", "case_fatality_rate_pct"] == (1, None, None)
    assert found["peak_vaccinated_pct", "deaths_per_million"] == (0, None, None)
    nothing = analyses.outcome_correlations(spark.createDataFrame([], DIM)).collect()
    assert [r.n_countries for r in nothing] == [0] * 6


def test_waves_of_two_continents(spark):
    monday = dt.date(2021, 1, 4)
    weeks = {"Asia": {0: 5, 1: 50, 2: 50, 9: 50, 10: 51, 30: 1}, "Europe": {1: 7, 12: 0, 20: 3}, "Africa": {3: 100}}
    rows = [(f"{c} land", c, monday + dt.timedelta(7 * w + 2), n, 0, None, 1000, None, None) for c, at in weeks.items() for w, n in at.items()]
    rows += [("Asia isle", "Asia", monday, 0, 0, None, 1000, None, None), ("Nowhere", "Asia", monday, 9999, 0, None, None, None, None)]
    found = analyses.continent_wave_timing(spark.createDataFrame(rows, STG)).collect()
    peaks = {(r.continent, (r.peak_week - monday).days // 7): (r.peak_cases_per_million, r.weeks_after_other) for r in found}
    # The second of two equal weeks is no peak, and the peak in week 1 hides nothing nine weeks later.
    assert peaks == {("Asia", 1): (25000.0, 0), ("Europe", 1): (7000.0, 0), ("Africa", 3): (100000.0, 2),
                     ("Asia", 10): (25500.0, 7), ("Europe", 20): (3000.0, 10), ("Asia", 30): (500.0, 10)}


def test_surges_of_two_states(spark):
    def rows(state, loads, start=dt.date(2020, 3, 1)):
        return [(state, start + dt.timedelta(days=i), n) for i, n in loads.items()]

    # Values 20 days apart start a new surge, 14 days apart they don't; a state without patients has none.
    data = rows("A", {0: 100, 14: 100, 34: 100}) + rows("A", {0: 40, 60: None}) + rows("B", {30: 8, 40: 6}) + rows("C", {0: 0})
    found = analyses.state_surges(spark.createDataFrame(data, "state_code string, report_date date, currently_hospitalized long"))
    day = {n: dt.date(2020, 3, 1) + dt.timedelta(days=n) for n in range(61)}
    assert sorted(map(tuple, found.collect())) == [
        ("A", day[0], day[14], day[0], 100.0, 1), ("A", day[34], day[34], day[34], 100.0, 2), ("B", day[30], day[40], day[30], 8.0, 1),
    ]


def test_least_squares_of_merged_groups_equals_one_fit(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(300, 3)) * [1, 1000, 0.01] + [5, 1e6, 0]
    y = x @ [2, 0.01, -300] + random.normal(size=300)
    df = spark.createDataFrame([(int(i % 3), *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y, strict=True))], "g int, a double, b double, c double, y double")
    groups = moments(df, ["a", "b", "c", "y"], by="g")
    model = least_squares(groups[0] + groups[1] + groups[2], ["a", "b", "c"])
    expected = np.linalg.lstsq(np.column_stack([np.ones(300), x - x.mean(axis=0)]), y, rcond=None)[0]
    assert model.unique and model.coefficients == pytest.approx(expected[1:], rel=1e-7)
    assert not least_squares(groups[0], ["a", "b", "c"], [0, 0]).unique


@pytest.fixture(scope="module")
def months(spark, data_dir):
    return analyses.country_months(stg_country_daily(country_feed_rows(read_table(spark, f"{data_dir}/sf0.01", "epi_daily")))).toPandas()


def design(rows, names):
    return np.column_stack([np.ones(len(rows)), *[rows[n] for n in names]])


def test_forecast_is_the_least_squares_fit(spark, scratch, data_dir, months):
    store = TableStore(spark, scratch)
    stg = stg_country_daily(country_feed_rows(read_table(spark, f"{data_dir}/sf0.01", "epi_daily")))
    found = analyses.next_month_deaths(stg, store).toPandas().sort_values(["country_name", "year_month"])
    months = months.sort_values(["country_name", "year_month"])
    known = months.dropna()
    fit = np.linalg.lstsq(design(known, analyses.PREDICTORS), known[analyses.NEXT_DEATHS], rcond=None)[0]
    assert found.predicted_deaths_per_million.to_numpy() == pytest.approx(design(months, analyses.PREDICTORS) @ fit, rel=1e-6, abs=1e-6)
    stored = {r.term: r.coefficient for r in store.read("next_month_deaths_model").collect()}
    assert [stored[t] for t in ["intercept", *analyses.PREDICTORS]] == pytest.approx(fit, rel=1e-6)


def test_backtest_uses_earlier_months_only(spark, months):
    found = {r.year_month: r for r in analyses.forecast_backtest(spark.createDataFrame(months)).collect()}
    known = months.dropna()
    assert set(found) == {m for m in known.year_month if m >= "2022-01"}
    for month in list(found)[::7]:
        before, rows = known[known.year_month < month], known[known.year_month == month]
        for names, error in ((analyses.PREDICTORS, "error_with_coverage"), (analyses.PREDICTORS[1:], "error_without_coverage")):
            fit = np.linalg.lstsq(design(before, names), before[analyses.NEXT_DEATHS], rcond=None)[0]
            expected = np.abs(design(rows, names) @ fit - rows[analyses.NEXT_DEATHS]).mean()
            assert found[month][error] == pytest.approx(expected, rel=1e-6)


def test_forecasts_without_a_unique_fit_or_rows(spark, scratch):
    row = ("a", "Asia", dt.date(2022, 1, 5), 1, 4, None, 1000, 10.0, 30.0)
    later = ("a", "Asia", dt.date(2022, 2, 5), 1, 6, None, 1000, 10.0, 30.0)
    months = analyses.country_months(spark.createDataFrame([row, later, later], STG))
    assert [tuple(r)[2:5] for r in months.orderBy("year_month").collect()] == [(0.0, 4000.0, 12000.0), (0.0, 12000.0, None)]
    assert [tuple(r) for r in analyses.forecast_backtest(months).collect()] == [("2022-01", 1, None, None, 8000.0)]
    assert analyses.next_month_deaths(spark.createDataFrame([], STG), TableStore(spark, scratch)).collect() == []
