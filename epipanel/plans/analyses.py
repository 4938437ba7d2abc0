"""Questions across countries: what goes with worse outcomes, how waves travel, and what next month may bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import year_month
from epipanel.functions.labels import INCOME_LADDER, INCOME_UNKNOWN, bucketize
from epipanel.functions.numeric import exact_ratio, round_half_away
from epipanel.operators.panel import materialize
from epipanel.operators.ranking import mean_ranks
from epipanel.operators.regression import LinearModel, correlation, least_squares, moments
from epipanel.sources.store import TableStore

FACTORS = ["gdp_per_capita", "median_age", "peak_vaccinated_pct"]
OUTCOMES = ["case_fatality_rate_pct", "deaths_per_million"]
WAVE_WEEKS = 8
PREDICTORS = ["vaccinated_pct", "deaths_per_million", "gdp_per_capita", "median_age"]
NEXT_DEATHS = "next_deaths_per_million"


def outcome_correlations(dim: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of each factor with each outcome over the country dimension.

    A pair counts the countries that have both values; equal values share the mean of
    their ranks. There is a row for every pair, with NULLs where nothing can be said.
    """
    per_million = F.try_divide(F.col("peak_total_deaths") * F.lit(1e6), F.col("population"))
    pairs = [(factor, outcome) for factor in FACTORS for outcome in OUTCOMES]
    values = dim.withColumn("deaths_per_million", per_million)
    sides = F.array(*[
        F.struct(F.lit(2 * i + side).alias("side"), F.col(name).cast("double").alias("value"))
        for i, pair in enumerate(pairs) for side, name in enumerate(pair)
    ])
    both = F.array(*[F.col(factor).isNotNull() & F.col(outcome).isNotNull() for factor, outcome in pairs])
    known = F.filter(sides, lambda s: F.get(F.col("both"), F.floor(s["side"] / 2).cast("int")))
    long = values.withColumn("both", both).select("country_name", F.explode(known).alias("s")).select("country_name", "s.*")
    of_side = [F.when(F.col("side") % 2 == side, F.struct("value", "rank")) for side in (0, 1)]
    ranked = mean_ranks(long, "country_name", "side", "value").groupBy("country_name", F.floor(F.col("side") / 2).alias("pair"))
    points = ranked.agg(F.max(of_side[0]).alias("x"), F.max(of_side[1]).alias("y")).select(
        "pair", F.col("x.value").alias("x"), F.col("y.value").alias("y"), F.col("x.rank").alias("x_rank"), F.col("y.rank").alias("y_rank")
    )
    found = points.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), correlation("x", "y").alias("pearson"), correlation("x_rank", "y_rank").alias("spearman")
    )
    names = dim.sparkSession.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "pair long, factor string, outcome string")
    n_countries = F.coalesce("n", F.lit(0).cast("long")).alias("n_countries")
    return names.join(found, "pair", "left").select("factor", "outcome", n_countries, "pearson", "spearman")


def continent_wave_timing(stg: DataFrame, weeks: int = WAVE_WEEKS) -> DataFrame:
    """Every wave of new cases of each continent, and the weeks since the latest peak of another one.

    A continent's week is a peak if it has cases, more than each of the ``weeks`` before it and
    no fewer than any of the ``weeks`` after it; weeks without reports have none. Countries
    without a population are left out, all others count in the population, reporting or not.
    """
    by_country = stg.groupBy("country_name", F.trunc("report_date", "week").alias("week_start")).agg(
        F.sum("new_cases").alias("cases"), F.max("continent").alias("continent"), F.max("population").alias("population")
    )
    whole = Window.partitionBy("country_name")
    first = F.col("week_start") == F.min("week_start").over(whole)
    attributed = by_country.withColumns({
        "continent": F.max("continent").over(whole), "population": F.max("population").over(whole), "_first": first
    }).filter("population != 0")
    # A country's population is counted once, in its first week.
    by_continent = attributed.groupBy("continent", "week_start").agg(
        F.sum("cases").alias("cases"), F.sum(F.when(F.col("_first"), F.col("population"))).alias("population")
    )
    week = F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("int")
    along = Window.partitionBy("continent").orderBy("_week")
    before = F.coalesce(F.max("cases").over(along.rangeBetween(-weeks, -1)), F.lit(0))
    after = F.coalesce(F.max("cases").over(along.rangeBetween(1, weeks)), F.lit(0))
    peaks = by_continent.withColumn("_week", week).withColumns({
        "_peak": (F.col("cases") > before) & (F.col("cases") >= after),
        "population": F.sum("population").over(Window.partitionBy("continent")),
    }).filter("_peak")
    # Peaks are few: at most one in ``weeks`` weeks of each continent, however many rows there are.
    so_far = F.collect_list(F.struct("_week", "continent")).over(Window.orderBy("_week").rangeBetween(Window.unboundedPreceding, 0))
    others = F.filter(F.col("_so_far"), lambda p: p["continent"] != F.col("continent"))
    return peaks.withColumn("_so_far", so_far).select(
        "continent", F.col("week_start").alias("peak_week"),
        exact_ratio("cases", "population", 1_000_000, 2).alias("peak_cases_per_million"),
        (F.col("_week") - F.array_max(F.transform(others, lambda p: p["_week"]))).alias("weeks_after_other"),
    )


def outcome_cube(stg: DataFrame) -> DataFrame:
    """Cases and deaths by continent, income bucket and quarter, with every subtotal; NULL stands for all of a column.

    Each country becomes one row a period before it is counted into the subtotals, so that its population
    counts once in each.
    """
    attributes = ["continent", "population", "gdp_per_capita"]
    by_quarter = stg.groupBy("country_name", F.year("report_date").alias("year"), F.quarter("report_date").alias("quarter")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"), *[F.max(c).alias(c) for c in attributes]
    )
    whole = Window.partitionBy("country_name")
    known = by_quarter.withColumns({c: F.max(c).over(whole) for c in attributes})
    known = known.withColumn("income_bucket", bucketize("gdp_per_capita", INCOME_LADDER, INCOME_UNKNOWN))
    every = F.lit(None)
    year, quarter = F.col("year"), F.col("quarter")
    periods = F.array(*[F.struct(y.cast("int").alias("year"), q.cast("int").alias("quarter")) for y, q in ((year, quarter), (year, every), (every, every))])
    of_country = ["country_name", "continent", "income_bucket", "population"]
    rows = known.withColumn("_period", F.explode(periods)).groupBy(*of_country, "_period.year", "_period.quarter").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )
    groups = F.array(*[
        F.struct(c.cast("string").alias("continent"), b.cast("string").alias("income_bucket"))
        for c in (F.col("continent"), every) for b in (F.col("income_bucket"), every)
    ])
    return rows.withColumn("_group", F.explode(groups)).groupBy("_group.continent", "_group.income_bucket", "year", "quarter").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("n_countries"), F.sum("population").alias("population"),
    )


def country_months(stg: DataFrame) -> DataFrame:
    """Per country and month: coverage reached, deaths per million, those of the next month, income and age.

    Countries without population, income or age are left out. Deaths of the next month are NULL
    where the country has no rows in it.
    """
    attributes = ["population", "gdp_per_capita", "median_age"]
    monthly = stg.groupBy("country_name", F.trunc("report_date", "month").alias("_month")).agg(
        F.sum("new_deaths").alias("_deaths"), F.max("vaccinated_pct").alias("_reached"), *[F.max(c).alias(c) for c in attributes]
    )
    whole = Window.partitionBy("country_name")
    kept = monthly.withColumns({c: F.max(c).over(whole) for c in attributes}).dropna(subset=attributes).filter("population != 0")
    months = whole.orderBy("_month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    followed = F.lead("_month").over(months) == F.add_months("_month", 1)
    rated = kept.withColumn("deaths_per_million", F.col("_deaths") * F.lit(1e6) / F.col("population"))
    return rated.select(
        "country_name", year_month("_month").alias("year_month"),
        F.coalesce(F.max("_reached").over(so_far), F.lit(0.0)).alias("vaccinated_pct"), "deaths_per_million",
        F.when(followed, F.lead("deaths_per_million").over(months)).alias(NEXT_DEATHS), "gdp_per_capita", "median_age",
    )


def fit_next_deaths(months: DataFrame) -> LinearModel | None:
    """Least squares of next month's deaths on this month's figures; None if no next month is known."""
    sums = moments(months, [*PREDICTORS, NEXT_DEATHS]).get(None)
    return least_squares(sums, PREDICTORS) if sums else None


def next_month_deaths(stg: DataFrame, store: TableStore) -> DataFrame:
    """Forecast of next month's deaths per million for every country and month.

    The model is stored as ``next_month_deaths_model``: one row per term, with its coefficient.
    """
    months = materialize(country_months(stg))
    model = fit_next_deaths(months)
    terms = [("intercept", model.intercept), *zip(model.features, model.coefficients, strict=True)] if model else []
    store.publish("next_month_deaths_model", store.spark.createDataFrame(terms, "term string, coefficient double"))
    predicted = model.predict() if model else F.lit(None).cast("double")
    return months.withColumn("predicted_deaths_per_million", predicted).drop("gdp_per_capita", "median_age")


def forecast_backtest(months: DataFrame, since: str = "2022-01") -> DataFrame:
    """Mean absolute error of forecasts made from earlier months only, with and without vaccination coverage.

    Each month from ``since`` on gets its own two fits. An error is NULL where its fit has no unique
    solution. ``error_no_change`` predicts that deaths stay as they are.
    """
    known = materialize(months.dropna(subset=[NEXT_DEATHS]))
    by_month = moments(known, [*PREDICTORS, NEXT_DEATHS], by="year_month")
    before, fits = None, []
    for month in sorted(by_month):  # one small row a month
        for name, columns in (("with", None), ("without", [1, 2, 3])):
            model = least_squares(before, PREDICTORS, columns) if before and month >= since else None
            if model and model.unique:
                slopes = dict(zip(model.features, model.coefficients, strict=True))
                centres = dict(zip(model.features, model.feature_means, strict=True))
                fits.append((month, name, model.target_mean, [slopes.get(p, 0.0) for p in PREDICTORS], [centres.get(p, 0.0) for p in PREDICTORS]))
        before = by_month[month] if before is None else before + by_month[month]
    schema = "year_month string, fit string, target_mean double, slopes array<double>, centres array<double>"
    models = known.sparkSession.createDataFrame(fits, schema)
    rows = known.filter(F.col("year_month") >= since)
    errors = {"error_no_change": F.avg(F.abs(F.col("deaths_per_million") - F.col(NEXT_DEATHS)))}
    for name in ("with", "without"):
        model = models.filter(F.col("fit") == name).select("year_month", F.struct("target_mean", "slopes", "centres").alias(name))
        rows = rows.join(F.broadcast(model), "year_month", "left")  # one row a month
        predicted = F.col(f"{name}.target_mean")
        for i, p in enumerate(PREDICTORS):
            predicted = predicted + F.col(f"{name}.slopes")[i] * (F.col(p) - F.col(f"{name}.centres")[i])
        errors[f"error_{name}_coverage"] = F.avg(F.abs(predicted - F.col(NEXT_DEATHS)))
    return rows.groupBy("year_month").agg(F.count(F.lit(1)).alias("n_countries"), *[e.alias(n) for n, e in errors.items()]).select(
        "year_month", "n_countries", "error_with_coverage", "error_without_coverage", "error_no_change"
    )


def state_surges(stg_state: DataFrame, share: float = 0.5, gap_days: int = 14) -> DataFrame:
    """Each state's surges of patients in hospital, and how many states were in one at its peak.

    A state's load is the mean over the latest seven dates with a value. It is in a surge
    while its load is at least ``share`` of its greatest one; pauses of up to ``gap_days`` days don't end a surge.
    Rows of one state and date count as one, with the greatest value.
    """
    known = stg_state.filter("currently_hospitalized is not null")
    daily = known.groupBy("state_code", "report_date").agg(F.max("currently_hospitalized").alias("patients"))
    state = Window.partitionBy("state_code")
    in_order = state.orderBy("report_date")
    loads = daily.withColumn("load", F.avg("patients").over(in_order.rowsBetween(-6, 0)))
    high = loads.withColumn("most", F.max("load").over(state)).filter((F.col("load") > 0) & (F.col("load") >= share * F.col("most")))
    starts = F.datediff("report_date", F.lag("report_date").over(in_order)) > gap_days
    surges = (
        high.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int"))
        .withColumn("surge", F.sum("starts").over(in_order))
        .groupBy("state_code", "surge")
        .agg(F.min("report_date").alias("surge_start"), F.max("report_date").alias("surge_end"),
             F.max(F.struct("load", F.negative(F.unix_date("report_date")).alias("earliest"))).alias("peak"))
        .select("state_code", "surge_start", "surge_end", F.date_from_unix_date(F.negative("peak.earliest")).alias("peak_date"),
                round_half_away("peak.load", 2).alias("peak_hospitalized"))
    )
    # One row per surge and day, counted before the join: no surge is compared with every other one.
    days = surges.select(F.explode(F.sequence("surge_start", "surge_end")).alias("peak_date"))
    return surges.join(days.groupBy("peak_date").agg(F.count(F.lit(1)).alias("states_in_surge")), "peak_date").select(
        "state_code", "surge_start", "surge_end", "peak_date", "peak_hospitalized", "states_in_surge"
    )
