"""The published marts: enriched panels, dimensions, rollups, event analytics and scores.

Every function takes DataFrames and returns a DataFrame; nothing is
collected. The daily panel is windowed once per entity (see
:mod:`epipanel.operators.panel`); the per-country events (onset, peak, day
13, vaccination crossing) are then one aggregate over that windowed panel,
which is already partitioned by country, so it adds no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.dates import days_between, year_month
from epipanel.functions.labels import (
    INCOME_LADDER,
    INCOME_UNKNOWN,
    RESPONSE_SPEED_LADDER,
    SCORECARD_LADDER,
    SPREAD_TIER_LADDER,
    VULNERABILITY_LADDER,
    bucketize,
    surrogate_key,
)
from epipanel.functions.numeric import compound_growth_pct, exact_mean, exact_ratio, per_unit_rate, round_half_away
from epipanel.operators.panel import (
    NEW_DAY,
    WEIGHT,
    delta_weighted,
    expand_weighted,
    materialize,
    mean_of_deltas_weighted,
    sum_up_days,
    trailing_mean_weighted,
)
from epipanel.operators.joins import join_left_multi, join_lookup_default
from epipanel.operators.ranking import RankSpec, percent_ranks

ONSET_CASES = 5.0
VACCINATION_THRESHOLD = 50.0
GROWTH_DAYS = 14
DIM_DATE_START = dt.date(2020, 1, 1)
DIM_DATE_END = dt.date(2026, 12, 31)

_MEANS = {"new_cases_7d_avg": "new_cases", "new_deaths_7d_avg": "new_deaths"}

ENRICHED_COLUMNS = [
    "country_name", "continent", "report_date", "year_month", "new_cases", "new_deaths",
    "total_cases", "total_deaths", "new_cases_7d_avg", "new_deaths_7d_avg", "running_cfr_pct",
    "vaccinated_pct", "total_vaccinations", "population", "gdp_per_capita", "median_age",
]


# --------------------------------------------------------------------------- daily panels


def with_enrichment(df: DataFrame) -> DataFrame:
    """Add the month label and the exact running case fatality rate (4 dp)."""
    return df.withColumns({
        "year_month": year_month("report_date"),
        "running_cfr_pct": exact_ratio("total_deaths", "total_cases", 100, 4),
    })


def _panel_means(stg: DataFrame) -> DataFrame:
    """The 7-row means over the columns that the enriched panel has: others would be parsed, held and exchanged for nothing."""
    kept = stg.select(*[c for c in stg.columns if c in ENRICHED_COLUMNS])
    return trailing_mean_weighted(kept, "country_name", "report_date", _MEANS)


def country_daily_enriched(stg: DataFrame) -> DataFrame:
    """Country panel with month label, 7-row trailing means of cases and deaths, running CFR.

    One row per staged row. The means are unrounded; the running case
    fatality rate is exact at 4 dp and NULL unless total cases are positive.
    The windowed panel is written once (:func:`materialize`) and expanded to
    one row per staged row from that copy.
    """
    weighted = materialize(_panel_means(stg).drop(NEW_DAY))
    return with_enrichment(expand_weighted(weighted)).select(*ENRICHED_COLUMNS)


def country_daily_weighted(stg: DataFrame) -> DataFrame:
    """The enriched country panel as weighted variants, partitioned by country (for aggregates)."""
    weighted = _panel_means(stg)
    return with_enrichment(weighted).select(*ENRICHED_COLUMNS, WEIGHT, NEW_DAY)


def country_daily_fact(enriched: DataFrame) -> DataFrame:
    """Daily fact keyed by the country surrogate key, without the static attributes."""
    return enriched.select(
        surrogate_key("country_name").alias("country_sk"),
        "country_name", "continent", "report_date", "year_month", "new_cases", "new_deaths",
        "new_cases_7d_avg", "new_deaths_7d_avg", "total_cases", "total_deaths", "running_cfr_pct",
        "total_vaccinations", "vaccinated_pct",
    )


# Places kept when per-million rates are averaged exactly: all that a rate stored as a double can mean.
PER_MILLION_PLACES = 14


def map_spread_weighted(stg: DataFrame) -> DataFrame:
    """The rows of :func:`map_spread` as weighted variants, for aggregates."""
    filled = stg.select(
        "country_name", "continent", "report_date",
        F.coalesce("new_cases_per_million", F.lit(0.0)).alias("new_cases_per_million"),
        F.coalesce("new_deaths_per_million", F.lit(0.0)).alias("new_deaths_per_million"),
        "total_cases", "total_deaths", "population",
    )
    weighted = trailing_mean_weighted(
        filled, "country_name", "report_date", {"new_cases_7d_avg_per_million": "new_cases_per_million"},
        exact={"new_cases_7d_avg_per_million": PER_MILLION_PLACES},
    )
    return weighted.select(
        "country_name", "continent", "report_date", "new_cases_per_million", "new_deaths_per_million",
        F.round("new_cases_7d_avg_per_million", 2).cast("double").alias("new_cases_7d_avg_per_million"),
        "total_cases", "total_deaths", "population", WEIGHT,
    )


def map_spread(stg: DataFrame) -> DataFrame:
    """Daily spread per country for the map: per-million rates (NULL as 0) and their 7-row mean.

    The mean is taken in decimal arithmetic and rounded half away from zero
    to 2 dp, so a mean that is exactly halfway rounds the same whatever the
    summation order.
    """
    return expand_weighted(materialize(map_spread_weighted(stg))).orderBy("report_date", "country_name")


STATE_ENRICHED_COLUMNS = [
    "state_code", "report_date", "year_month", "cumulative_positive_tests", "cumulative_deaths",
    "cumulative_hospitalized", "currently_hospitalized", "currently_in_icu", "currently_on_ventilator",
    "cumulative_total_tests", "positive_test_rate", "new_positive_tests", "new_deaths",
]


def _state_deltas(stg_state: DataFrame) -> DataFrame:
    return delta_weighted(
        stg_state.drop("cumulative_negative_tests"), "state_code", "report_date",
        {"new_positive_tests": "cumulative_positive_tests", "new_deaths": "cumulative_deaths"},
    )


def state_daily_enriched(stg_state: DataFrame) -> DataFrame:
    """State panel with month label and daily new positives and deaths from the cumulative counters."""
    deltas = expand_weighted(materialize(_state_deltas(stg_state)))
    return deltas.withColumn("year_month", year_month("report_date")).select(*STATE_ENRICHED_COLUMNS)


def state_daily_trend(stg_state: DataFrame) -> DataFrame:
    """The enriched state panel with 7-row trailing means of daily new positives and deaths (unrounded)."""
    means = {"new_positive_tests_7d_avg": "new_positive_tests", "new_deaths_7d_avg": "new_deaths"}
    weighted = mean_of_deltas_weighted(_state_deltas(stg_state), "state_code", "report_date", means)
    trend = expand_weighted(materialize(weighted)).withColumn("year_month", year_month("report_date"))
    return trend.select(*STATE_ENRICHED_COLUMNS, *means)


def country_weekly_rollup(stg: DataFrame) -> DataFrame:
    """New cases and deaths per country and week, Monday to Sunday, and the days reported.

    Comparable across a feed that changes from daily rows to one row each Sunday
    that holds the week's sum. One aggregate: reported days are bits of one number.
    """
    return stg.groupBy("country_name", F.trunc("report_date", "week").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.expr("bit_count(bit_or(shiftleft(1, weekday(report_date))))").cast("long").alias("reported_days"),
    )


def country_calendar_panel(stg: DataFrame) -> DataFrame:
    """Every calendar day from a country's first to its last report, with cumulative figures carried forward.

    New cases and deaths are NULL on days without a report. Copies of a report are
    combined before the shuffle, so each country's window holds one row per reported
    day; the days up to the next report are made from that row, without a join.
    """
    carried = ["total_cases", "total_deaths", "total_vaccinations", "vaccinated_pct"]
    reports = stg.groupBy("country_name", "report_date").agg(
        *[F.max(c).alias(c) for c in ["continent", "new_cases", "new_deaths", *carried]]
    )
    by_day = Window.partitionBy("country_name").orderBy("report_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("report_date").over(by_day), 1), F.col("report_date"))
    runs = reports.withColumns({
        "continent": F.max("continent").over(Window.partitionBy("country_name")), "_until": until,
        **{c: F.last(c, ignorenulls=True).over(so_far) for c in carried},
    })
    days = runs.withColumn("date_day", F.explode(F.sequence("report_date", "_until")))
    reported = F.col("date_day") == F.col("report_date")
    return days.filter(F.col("date_day").between(F.lit(DIM_DATE_START), F.date_sub(F.lit(DIM_DATE_END), 1))).select(
        "country_name", "continent", "date_day", year_month("date_day").alias("year_month"),
        F.dayofweek("date_day").isin(1, 7).alias("is_weekend"), reported.alias("is_reported"),
        F.when(reported, F.col("new_cases")).alias("new_cases"),
        F.when(reported, F.col("new_deaths")).alias("new_deaths"), *carried,
    )


# --------------------------------------------------------------------------- dimensions


def dim_country(panel: DataFrame) -> DataFrame:
    """One row per country: key, attributes, reporting range, peaks, income bucket and CFR.

    ``panel`` is the staged or enriched country panel (copies and weights do
    not change maxima, minima or distinct days). Where the windowed panel is
    at hand, :func:`dim_from_events` gives the same rows without another pass.
    """
    agg = sum_up_days(panel, ["country_name"], "report_date", {
        "population": "population", "gdp_per_capita": "gdp_per_capita", "median_age": "median_age",
        "peak_total_cases": "total_cases", "peak_total_deaths": "total_deaths", "peak_vaccinated_pct": "vaccinated_pct",
    }, labels=["continent"])
    return _dim_columns(agg)


def dim_date(spark: SparkSession, start: dt.date = DIM_DATE_START, end: dt.date = DIM_DATE_END) -> DataFrame:
    """Calendar from ``start`` up to, not including, ``end``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1))).alias("date_day")
    )
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        F.quarter("date_day").alias("quarter"),
        year_month("date_day").alias("year_month"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
    )


# US regions of the two-letter state codes (50 states and DC); other codes are Other Territories.
REGIONS = {
    "Northeast": ["NY", "NJ", "MA", "CT", "PA", "ME", "NH", "VT", "RI"],
    "South": ["TX", "FL", "GA", "AL", "MS", "LA", "TN", "SC", "NC", "VA", "AR", "KY", "WV", "DC", "MD", "DE", "OK"],
    "Midwest": ["IL", "OH", "MI", "IN", "WI", "MN", "MO", "IA", "KS", "NE", "SD", "ND"],
    "West": ["CA", "WA", "OR", "AZ", "CO", "NV", "UT", "NM", "ID", "MT", "WY", "AK", "HI"],
}
OTHER_REGION = "Other Territories"


def region_lookup(spark: SparkSession) -> DataFrame:
    """``(state_code, region)`` for the 51 codes of :data:`REGIONS`."""
    rows = [(code, region) for region, codes in REGIONS.items() for code in codes]
    return spark.createDataFrame(rows, "state_code string, region string")


# --------------------------------------------------------------------------- rollups


def _pooled(df: DataFrame, group: str) -> list:
    return [
        F.count(F.lit(1)).alias("num_countries"),
        F.sum("population").alias("total_population"),
        F.sum("peak_total_cases").alias("total_cases"),
        F.sum("peak_total_deaths").alias("total_deaths"),
        F.avg("peak_vaccinated_pct").alias("avg_peak_vaccinated_pct"),
        F.avg("gdp_per_capita").alias("avg_gdp_per_capita"),
    ]


def continent_summary(dim: DataFrame) -> DataFrame:
    """Per continent: countries, population, cases, deaths, pooled CFR, mean coverage and GDP."""
    agg = dim.filter(F.col("continent").isNotNull()).groupBy("continent").agg(*_pooled(dim, "continent"))
    return agg.select(
        "continent", "num_countries", "total_population", "total_cases", "total_deaths",
        exact_ratio("total_deaths", "total_cases", 100, 4).alias("continent_cfr_pct"),
        "avg_peak_vaccinated_pct", "avg_gdp_per_capita",
    ).orderBy(F.col("continent_cfr_pct").desc_nulls_last(), "continent")


def gdp_outcomes(dim: DataFrame) -> DataFrame:
    """Per income bucket (Unknown included): the same measures as the continent rollup."""
    agg = dim.groupBy("income_bucket").agg(*_pooled(dim, "income_bucket"))
    return agg.select(
        "income_bucket", "num_countries", "total_population", "avg_gdp_per_capita", "total_cases",
        "total_deaths", exact_ratio("total_deaths", "total_cases", 100, 4).alias("income_bucket_cfr_pct"),
        "avg_peak_vaccinated_pct",
    ).orderBy(F.col("avg_gdp_per_capita").desc_nulls_last(), "income_bucket")


def state_severity(state_panel: DataFrame) -> DataFrame:
    """Per state: reporting range and seven independent peaks (they may fall on different days)."""
    agg = state_panel.groupBy("state_code").agg(
        F.min("report_date").alias("first_reported_date"),
        F.max("report_date").alias("last_reported_date"),
        F.max("currently_hospitalized").alias("peak_currently_hospitalized"),
        F.max("currently_in_icu").alias("peak_currently_in_icu"),
        F.max("currently_on_ventilator").alias("peak_currently_on_ventilator"),
        F.max("cumulative_deaths").alias("peak_cumulative_deaths"),
        F.max("cumulative_positive_tests").alias("peak_cumulative_positive"),
        F.max("cumulative_total_tests").alias("peak_cumulative_total_tests"),
        F.max("positive_test_rate").alias("peak_positive_test_rate"),
    )
    return agg.orderBy(F.col("peak_currently_hospitalized").desc_nulls_last(), "state_code")


def regional_summary(severity: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per US region: state count, sums of state peaks and mean peaks.

    The lookup is a fixed 51-row literal, so broadcasting it is safe.
    """
    joined = join_lookup_default(severity, lookup, "state_code", "region", OTHER_REGION, bounded=True)
    agg = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("num_states"),
        F.sum("peak_currently_hospitalized").alias("total_peak_hospitalized"),
        F.sum("peak_currently_in_icu").alias("total_peak_icu"),
        F.sum("peak_currently_on_ventilator").alias("total_peak_ventilator"),
        F.sum("peak_cumulative_deaths").alias("total_deaths"),
        F.sum("peak_cumulative_positive").alias("total_positive_cases"),
        exact_mean("peak_positive_test_rate", 4, input_places=12).alias("avg_peak_positive_rate"),
        exact_mean("peak_currently_hospitalized", 0, input_places=0).alias("avg_peak_hospitalized_per_state"),
        exact_mean("peak_currently_in_icu", 0, input_places=0).alias("avg_peak_icu_per_state"),
    )
    return agg.orderBy(F.col("total_peak_hospitalized").desc_nulls_last(), "region")


def monthly_spread(spread: DataFrame, since: dt.date = dt.date(2020, 3, 1), weight: str | None = None) -> DataFrame:
    """Monthly map frames: mean smoothed and summed daily cases per million, per country and month.

    With ``weight``, a row of ``spread`` stands for as many rows as that column says.

    The mean and the sum are taken in exact decimal arithmetic over the
    stored (3 and 2 dp) values, so they do not depend on partitioning.
    """
    kept = spread.filter(F.col("report_date") >= F.lit(since))
    copies = (F.col(weight) if weight else F.lit(1)).cast("decimal(10,0)")

    def total(column: str) -> Column:
        return F.sum(F.col(column).cast("decimal(27,14)") * copies)

    agg = kept.groupBy("country_name", "continent", year_month("report_date").alias("month")).agg(
        total("new_cases_7d_avg_per_million").alias("_mean_sum"), total("new_cases_per_million").alias("_sum"), F.sum(copies).alias("_n"),
    )
    return agg.select(
        "country_name", "continent", "month",
        F.round(F.col("_mean_sum") / F.col("_n"), 1).cast("double").alias("avg_cases_per_million"),
        F.col("_sum").cast("double").alias("total_cases_per_million"),
    ).orderBy("month", "country_name", "continent")


def mean_cfr_by_continent(summary: DataFrame) -> DataFrame:
    """Unweighted mean of country CFRs per continent (not the pooled rate), with the count."""
    agg = summary.filter(F.col("case_fatality_rate_pct").isNotNull()).groupBy("continent").agg(
        F.avg(F.col("case_fatality_rate_pct").cast("decimal(30,10)")).alias("_avg"),
        F.count(F.lit(1)).alias("countries"),
    )
    return agg.select(
        "continent", F.round("_avg", 4).cast("double").alias("avg_cfr"), "countries"
    ).orderBy(F.col("avg_cfr").desc_nulls_last(), "continent")


# --------------------------------------------------------------------------- events per country


def _turns(onset: float, threshold: float) -> dict[str, Column]:
    """A country's onset, vaccination crossing and highest mean, as aggregates over its panel."""
    return {
        "_onset": F.min(F.when(F.col("new_cases_7d_avg") > onset, F.col("report_date"))),
        "_cross": F.min(F.when(F.col("vaccinated_pct") >= threshold, F.col("report_date"))),
        "_top": F.max("new_cases_7d_avg"),
    }


def country_turns(stored: DataFrame, onset: float = ONSET_CASES, threshold: float = VACCINATION_THRESHOLD) -> DataFrame:
    """One short row per country of a stored panel: what :func:`events_from_turns` has to know beforehand."""
    return stored.groupBy("country_name").agg(*[c.alias(name) for name, c in _turns(onset, threshold).items()])


def events_from_turns(stored: DataFrame, turns: DataFrame) -> DataFrame:
    """The rows of :func:`country_events` from a stored panel and its stored :func:`country_turns`.

    A stored panel is no longer partitioned by country. Joined to the short rows of
    ``turns`` it is summed up where it is read, so that its rows need not be exchanged and sorted.
    """
    return _sum_up_events(stored.join(turns, "country_name"))


def country_events(weighted: DataFrame, onset: float = ONSET_CASES, threshold: float = VACCINATION_THRESHOLD) -> DataFrame:
    """Per country, in one pass over the weighted enriched panel: its profile and its events.

    The dimension's aggregates (attributes, reporting range, distinct days,
    peak totals and coverage), the onset (first day with a 7-row mean above
    ``onset``), the peak row (highest mean, earliest day), the means on the
    onset day and 13 days later, the first day with coverage at or above
    ``threshold``, and deaths and distinct days before and after that
    crossing. Country-wide values are windows over the panel's own
    partitioning, so no shuffle is added; :func:`dim_from_events` turns the
    result into the country dimension.
    """
    whole = Window.partitionBy("country_name")
    return _sum_up_events(weighted.withColumns({name: c.over(whole) for name, c in _turns(onset, threshold).items()}))


def _sum_up_events(marked: DataFrame) -> DataFrame:
    pre = F.col("_cross").isNull() | (F.col("report_date") < F.col("_cross"))
    day13 = F.date_add(F.col("_onset"), GROWTH_DAYS - 1)
    largest = {
        "population": "population", "gdp_per_capita": "gdp_per_capita", "median_age": "median_age",
        "last_reported_date": "report_date", "peak_total_cases": "total_cases", "peak_total_deaths": "total_deaths",
        "peak_vaccinated_pct": "vaccinated_pct", "onset_date": "_onset", "crossing_date": "_cross", "max_mean": "_top",
        "d1": F.when(F.col("report_date") == F.col("_onset"), F.col("new_cases_7d_avg")),
        "d14": F.when(F.col("report_date") == day13, F.col("new_cases_7d_avg")),
    }
    sums = {
        "days_with_data": F.col(NEW_DAY).cast("long"), "n_rows": F.col(WEIGHT),
        "pre_deaths": F.when(pre, F.col("new_deaths") * F.col(WEIGHT)), "pre_days": (pre & F.col(NEW_DAY)).cast("long"),
        "post_deaths": F.when(~pre, F.col("new_deaths") * F.col(WEIGHT)), "post_days": (~pre & F.col(NEW_DAY)).cast("long"),
    }
    # By continent too: a text among the aggregates would need the rows sorted.
    parts = marked.groupBy("country_name", "continent").agg(
        *[F.max(c).alias(name) for name, c in largest.items()], *[F.sum(c).alias(name) for name, c in sums.items()],
        F.min("report_date").alias("first_reported_date"),
        F.min(F.when(F.col("new_cases_7d_avg") == F.col("_top"), F.col("report_date"))).alias("_peak_date"),
    )
    peak = F.min(F.when(F.col("_peak_date").isNotNull(), F.struct("_peak_date", "continent")))
    events = parts.groupBy("country_name").agg(
        F.max("continent").alias("continent"), F.min("first_reported_date").alias("first_reported_date"), peak.alias("_peak"),
        *[F.max(name).alias(name) for name in largest], *[F.sum(name).alias(name) for name in sums],
    )
    # The month is written out for the peak alone, not for every day.
    return events.withColumn("peak", F.struct(
        F.col("_peak._peak_date").alias("report_date"), year_month("_peak._peak_date").alias("year_month"),
        F.col("max_mean").alias("new_cases_7d_avg"), F.col("_peak.continent").alias("continent"),
    )).drop("_peak")


DIM_COLUMNS = [
    "country_sk", "country_name", "continent", "income_bucket", "population", "gdp_per_capita", "median_age",
    "first_reported_date", "last_reported_date", "days_with_data", "peak_total_cases", "peak_total_deaths",
    "peak_vaccinated_pct", "case_fatality_rate_pct",
]


def _dim_columns(agg: DataFrame) -> DataFrame:
    return agg.select(
        surrogate_key("country_name").alias("country_sk"),
        "country_name", "continent",
        bucketize("gdp_per_capita", INCOME_LADDER, INCOME_UNKNOWN).alias("income_bucket"),
        "population", "gdp_per_capita", "median_age", "first_reported_date", "last_reported_date",
        F.col("days_with_data").cast("long").alias("days_with_data"),
        "peak_total_cases", "peak_total_deaths", "peak_vaccinated_pct",
        exact_ratio("peak_total_deaths", "peak_total_cases", 100, 4).alias("case_fatality_rate_pct"),
    )


def dim_from_events(events: DataFrame) -> DataFrame:
    """The country dimension from :func:`country_events` (no further pass over the panel)."""
    return _dim_columns(events)


def wave_peaks(events: DataFrame) -> DataFrame:
    """Date, month and height (2 dp) of each country's highest 7-row mean of daily cases."""
    return events.select(
        surrogate_key("country_name").alias("country_sk"),
        "country_name",
        F.col("peak.continent").alias("continent"),
        F.col("peak.report_date").alias("peak_date"),
        F.col("peak.year_month").alias("peak_year_month"),
        round_half_away("peak.new_cases_7d_avg", 2).alias("peak_new_cases_7d_avg"),
    )


def first_crossing(events: DataFrame) -> DataFrame:
    """``(country_name, condition, first_date)`` for onset (``spread``) and 50% coverage (``vaccinated_50``)."""
    pairs = F.array(
        F.struct(F.lit("spread").alias("condition"), F.col("onset_date").alias("first_date")),
        F.struct(F.lit("vaccinated_50").alias("condition"), F.col("crossing_date").alias("first_date")),
    )
    return (
        events.select("country_name", F.explode(pairs).alias("c"))
        .select("country_name", "c.condition", "c.first_date")
        .filter(F.col("first_date").isNotNull())
    )


def wave_response_speed(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Days from onset to peak, peak cases per million and a speed bucket, fastest first."""
    kept = events.filter(
        F.col("onset_date").isNotNull() & (F.col("peak.report_date") > F.col("onset_date"))
    )
    joined = kept.select("country_name", "onset_date", "peak").join(
        dim.select("country_name", "continent", "income_bucket", "population", "case_fatality_rate_pct"),
        "country_name", "inner",
    )
    days = days_between("peak.report_date", "onset_date")
    out = joined.select(
        "country_name", "continent", "income_bucket", "population",
        F.col("onset_date").alias("first_spread_date"),
        F.col("peak.report_date").alias("peak_date"),
        days.alias("days_first_to_peak"),
        per_unit_rate("peak.new_cases_7d_avg", "population", 1_000_000, 2).alias("peak_cases_per_million"),
        "case_fatality_rate_pct",
        bucketize(days, RESPONSE_SPEED_LADDER).alias("response_speed_bucket"),
    )
    return out.orderBy("days_first_to_peak", "country_name")


def early_warning_signals(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Growth over the first 14 days after onset: multiplier, compound daily rate, tier and peak."""
    kept = events.filter(F.col("onset_date").isNotNull() & F.col("d14").isNotNull())
    joined = kept.join(
        dim.select("country_name", F.col("continent").alias("_continent"), "income_bucket",
                   F.col("population").alias("_population"), "case_fatality_rate_pct"),
        "country_name", "inner",
    )
    ratio = F.try_divide(F.col("d14"), F.col("d1"))
    out = joined.select(
        "country_name",
        F.col("_continent").alias("continent"),
        "income_bucket",
        round_half_away("d1", 1).alias("cases_day_1"),
        round_half_away("d14", 1).alias("cases_day_14"),
        round_half_away(ratio, 1).alias("growth_multiplier_14d"),
        round_half_away(compound_growth_pct(ratio, GROWTH_DAYS - 1), 2).alias("daily_growth_rate_pct"),
        per_unit_rate("max_mean", "_population", 1_000_000, 2).alias("peak_cases_per_million"),
        "case_fatality_rate_pct",
        bucketize(ratio, SPREAD_TIER_LADDER).alias("initial_spread_tier"),
    )
    return out.orderBy(F.col("growth_multiplier_14d").desc_nulls_last(), "country_name")


def vaccination_impact(events: DataFrame) -> DataFrame:
    """Daily deaths per million before and after first reaching 50% coverage (both phases required)."""
    kept = events.filter((F.col("pre_days") > 0) & (F.col("post_days") > 0))
    return kept.select(
        surrogate_key("country_name").alias("country_sk"),
        "country_name", "continent", "population",
        F.col("pre_deaths").cast("long").alias("pre_deaths"),
        F.col("pre_days").cast("long").alias("pre_days"),
        F.col("post_deaths").cast("long").alias("post_deaths"),
        F.col("post_days").cast("long").alias("post_days"),
        exact_ratio("pre_deaths", F.col("pre_days") * F.col("population"), 1_000_000, 4).alias(
            "pre_daily_deaths_per_million"),
        exact_ratio("post_deaths", F.col("post_days") * F.col("population"), 1_000_000, 4).alias(
            "post_daily_deaths_per_million"),
    )


# --------------------------------------------------------------------------- scores


VULNERABILITY_WEIGHTS = {"age_risk": 0.35, "income_risk": 0.35, "vax_risk": 0.30}
SCORECARD_WEIGHTS = {
    "mortality_score": 0.30, "vaccination_score": 0.25, "capacity_score": 0.20,
    "response_score": 0.15, "containment_score": 0.10,
}
MISSING_RANK_VALUE = 999.0


def vulnerability_index(dim: DataFrame) -> DataFrame:
    """Three-factor percentile composite (older, poorer, less vaccinated = riskier) and tier.

    Countries without continent, age or GDP are removed before ranking. The
    score and tier use the unrounded ranks; the sub-scores are rounded for
    display.
    """
    scored = dim.filter(
        F.col("continent").isNotNull() & F.col("median_age").isNotNull() & F.col("gdp_per_capita").isNotNull()
    )
    ranks = percent_ranks(scored, "country_name", [
        RankSpec("age_risk", "median_age", ascending=True),
        RankSpec("income_risk", "gdp_per_capita", ascending=False),
        RankSpec("vax_risk", "peak_vaccinated_pct", ascending=False, fill=0.0),
    ])
    w = VULNERABILITY_WEIGHTS
    composite = (
        F.lit(w["age_risk"]) * F.col("age_risk")
        + F.lit(w["income_risk"]) * F.col("income_risk")
        + F.lit(w["vax_risk"]) * F.col("vax_risk")
    )
    out = scored.join(ranks, "country_name").select(
        "country_sk", "country_name", "continent", "income_bucket", "population", "gdp_per_capita",
        "median_age", "peak_vaccinated_pct", "case_fatality_rate_pct",
        round_half_away(F.col("age_risk") * 100, 1).alias("age_risk_score"),
        round_half_away(F.col("income_risk") * 100, 1).alias("income_risk_score"),
        round_half_away(F.col("vax_risk") * 100, 1).alias("vax_risk_score"),
        round_half_away(composite * 100, 1).alias("vulnerability_score"),
        bucketize(composite, VULNERABILITY_LADDER).alias("vulnerability_tier"),
    )
    return out.orderBy(F.col("vulnerability_score").desc_nulls_last(), "country_name")


def vulnerability_validation(dim: DataFrame, vulnerability: DataFrame) -> DataFrame:
    """Outcome statistics per vulnerability tier, to compare the index with observed CFR.

    Rounded means are exact (see :func:`exact_mean`): several of them average
    values that are themselves rounded, where halfway results are common.
    """
    joined = dim.filter(F.col("continent").isNotNull()).join(
        vulnerability.select("country_name", "vulnerability_tier", "vulnerability_score"), "country_name"
    ).filter(F.col("case_fatality_rate_pct").isNotNull())
    agg = joined.groupBy("vulnerability_tier").agg(
        F.count(F.lit(1)).alias("num_countries"),
        exact_mean("case_fatality_rate_pct", 4).alias("avg_cfr_pct"),
        round_half_away(F.min("case_fatality_rate_pct"), 4).alias("min_cfr_pct"),
        round_half_away(F.max("case_fatality_rate_pct"), 4).alias("max_cfr_pct"),
        exact_mean(F.coalesce("peak_vaccinated_pct", F.lit(0.0)), 1).alias("avg_vaccination_pct"),
        exact_mean("gdp_per_capita", 0).alias("avg_gdp_per_capita"),
        exact_mean("median_age", 1).alias("avg_median_age"),
        F.avg(F.col("vulnerability_score").cast("decimal(28,6)")).alias("_mean_score"),
        round_half_away(F.min("vulnerability_score"), 1).alias("min_vulnerability_score"),
        round_half_away(F.max("vulnerability_score"), 1).alias("max_vulnerability_score"),
    )
    return agg.select(
        "vulnerability_tier", "num_countries", "avg_cfr_pct", "min_cfr_pct", "max_cfr_pct",
        "avg_vaccination_pct", "avg_gdp_per_capita", "avg_median_age",
        F.round("_mean_score", 1).cast("double").alias("avg_vulnerability_score"),
        "min_vulnerability_score", "max_vulnerability_score", "_mean_score",
    ).orderBy(F.col("_mean_score").desc_nulls_last(), "vulnerability_tier").drop("_mean_score")


SCORECARD_COLUMNS = [
    "country_name", "continent", "income_bucket", "population", "gdp_per_capita", "median_age",
    "peak_vaccinated_pct", "case_fatality_rate_pct", "mortality_score", "vaccination_score",
    "capacity_score", "response_score", "containment_score", "vulnerability_score", "vulnerability_tier",
    "days_first_to_peak", "response_speed_bucket", "growth_multiplier_14d", "initial_spread_tier",
    "pre_daily_deaths_per_million", "post_daily_deaths_per_million", "pandemic_score", "pandemic_tier",
]


def pandemic_scorecard(
    dim: DataFrame, vulnerability: DataFrame, response: DataFrame, warning: DataFrame, impact: DataFrame
) -> DataFrame:
    """Five-factor performance score and tier for every country with a continent.

    The composite sums the rounded sub-scores; the tier uses that sum
    unrounded. Missing days-to-peak and multipliers rank as 999, which is
    not "last": a real value above 999 ranks worse.
    """
    base = dim.filter(F.col("continent").isNotNull())
    wide = join_left_multi(
        base,
        vulnerability.select("country_name", "vulnerability_score", "vulnerability_tier"),
        response.select("country_name", "days_first_to_peak", "response_speed_bucket"),
        warning.select("country_name", "growth_multiplier_14d", "initial_spread_tier"),
        impact.select("country_name", "pre_daily_deaths_per_million", "post_daily_deaths_per_million"),
        key="country_name",
    )
    ranks = percent_ranks(wide, "country_name", [
        RankSpec("mortality", "case_fatality_rate_pct", ascending=True, nulls_last=True, invert=True),
        RankSpec("vaccination", "peak_vaccinated_pct", ascending=True, fill=0.0),
        RankSpec("capacity", "gdp_per_capita", ascending=True, fill=0.0),
        RankSpec("response", "days_first_to_peak", ascending=True, fill=MISSING_RANK_VALUE, invert=True),
        RankSpec("containment", "growth_multiplier_14d", ascending=True, fill=MISSING_RANK_VALUE, invert=True),
    ])
    scored = wide.join(ranks, "country_name").withColumns({
        "mortality_score": round_half_away(F.col("mortality") * 100, 1),
        "vaccination_score": round_half_away(F.col("vaccination") * 100, 1),
        "capacity_score": round_half_away(F.col("capacity") * 100, 1),
        "response_score": round_half_away(F.col("response") * 100, 1),
        "containment_score": round_half_away(F.col("containment") * 100, 1),
    })
    w = SCORECARD_WEIGHTS
    total = None
    for name, weight in w.items():
        term = F.lit(weight) * F.col(name)
        total = term if total is None else total + term
    out = scored.withColumns({
        "pandemic_score": round_half_away(total, 1),
        "pandemic_tier": bucketize(total, SCORECARD_LADDER),
    }).select(*SCORECARD_COLUMNS)
    return out.orderBy(F.col("pandemic_score").desc_nulls_last(), "country_name")
