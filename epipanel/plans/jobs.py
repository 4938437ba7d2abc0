"""Runnable jobs: each takes a session and the folder holding the landed feeds.

The folder holds the three feeds as Parquet: ``epi_daily`` (country CSV
feed, all text), ``state_feed`` and ``state_feed_revised`` (tracker
records). Every job returns a DataFrame; jobs that publish tables write them
under a fresh run folder inside the session's shared checkpoint folder and
return the published rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import year_month
from epipanel.functions.labels import surrogate_key
from epipanel.operators import cleaning, quality, reports
from epipanel.operators.ranking import percent_rank_score as _percent_rank_score
from epipanel.plans import analyses, drift
from epipanel.plans import marts as M
from epipanel.plans import warehouse as W
from epipanel.plans.ingest import (
    STATE_CONFORMED_SCHEMA,
    build_country_summary,
    country_feed_rows,
    country_summary_rows,
    ingest_country_feed as _ingest_country,
    ingest_state_feed as _ingest_state,
    reload_state_feed as _reload_state,
    state_feed_rows,
)
from epipanel.plans.refresh import build_country_tables, refresh_country_tables
from epipanel.plans.revisions import merge_state_delivery
from epipanel.plans.staging import stg_country_daily as _stg_country
from epipanel.plans.staging import stg_country_summary as _stg_summary
from epipanel.plans.staging import stg_state_daily as _stg_state
from epipanel.sources import files
from epipanel.sources.lookup import LookupTable
from epipanel.sources.schemas import (
    COUNTRY_DOUBLE_COLUMNS,
    COUNTRY_LONG_COLUMNS,
    COUNTRY_TABLE,
    COUNTRY_TABLE_SCHEMA,
    STATE_FEED_SCHEMA,
    STATE_FIELD_MAP,
    STATE_TABLE,
    SUMMARY_TABLE,
)
from epipanel.operators.panel import materialize
from epipanel.sources.store import TableStore, new_run_folder
from epipanel.streaming import ingest as streams
from epipanel.streaming import panel as streamed_panel

COUNTRY_FEED = "epi_daily"
STATE_FEED = "state_feed"
STATE_FEED_REVISED = "state_feed_revised"
SERIES_SINCE = dt.date(2021, 1, 1)
AUDIT_LOAD_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)


# --------------------------------------------------------------------------- shared inputs


def _feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return files.read_table(spark, folder, name)


def country_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the country load would store (lazily, without publishing).

    Fails, as the load does, on a row that breaks a load rule, such as one with an impossible date.
    """
    rows = country_feed_rows(_feed(spark, folder, COUNTRY_FEED))
    return quality.refuse_broken_rows(rows, quality.country_load_rules(), COUNTRY_TABLE)


def state_rows(spark: SparkSession, folder: str, name: str = STATE_FEED) -> DataFrame:
    """Rows the state load would store (lazily, without publishing)."""
    return state_feed_rows(_feed(spark, folder, name))


def _stg(spark, folder):
    return _stg_country(country_rows(spark, folder))


def _weighted(spark, folder):
    return M.country_daily_weighted(_stg(spark, folder))


def _events_and_dim(spark, folder):
    """Per-country events and the dimension, from one window pass written once."""
    events = materialize(M.country_events(_weighted(spark, folder)))
    return events, M.dim_from_events(events)


def _stored_dim(spark, folder):
    """The country dimension, written once for ranks, which read it several times."""
    return materialize(dim_country(spark, folder))


def _summary(spark, folder):
    return country_summary_rows(country_rows(spark, folder))


# --------------------------------------------------------------------------- cleaning


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker records with the eleven kept fields, renamed to snake_case."""
    return cleaning.conform_columns(
        _feed(spark, folder, STATE_FEED), STATE_CONFORMED_SCHEMA, STATE_FIELD_MAP, rename_country=False
    )


def drop_aggregate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The country feed without aggregate rows."""
    return cleaning.drop_aggregate_rows(_feed(spark, folder, COUNTRY_FEED))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The country feed's numbers parsed into longs and doubles (all rows)."""
    feed = _feed(spark, folder, COUNTRY_FEED)
    parsed = cleaning.coerce_numeric(feed, COUNTRY_LONG_COLUMNS, COUNTRY_DOUBLE_COLUMNS)
    return parsed.select("country", "date", *COUNTRY_LONG_COLUMNS, *COUNTRY_DOUBLE_COLUMNS)


def clip_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed daily counts with negative corrections raised to 0 (NULL kept)."""
    parsed = coerce_numeric(spark, folder)
    return cleaning.clip_negative(parsed, ["new_cases", "new_deaths"]).select("country", "date", "new_cases", "new_deaths")


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Revised tracker dates read leniently: ``(state, date_raw, report_date)``."""
    feed = _feed(spark, folder, STATE_FEED_REVISED).select("state", F.col("date").alias("date_raw"))
    return cleaning.parse_dates(feed, "date_raw", strict=False, out="report_date")


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Country rows with a unique row id and the load time."""
    return cleaning.audit_columns(country_rows(spark, folder), AUDIT_LOAD_TIME)


def export_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The country summary prepared for upload: dates as text, integers as doubles."""
    return cleaning.export_normalize(_summary(spark, folder))


# --------------------------------------------------------------------------- staging


def stg_country_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _stg(spark, folder)


def stg_state_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _stg_state(state_rows(spark, folder))


def stg_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _stg_summary(_summary(spark, folder))


# --------------------------------------------------------------------------- loads


def ingest_country_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the country feed into a fresh table store; the stored rows."""
    store = TableStore(spark, new_run_folder(spark, "ingest-country"))
    return _ingest_country(_feed(spark, folder, COUNTRY_FEED), store).table


def ingest_state_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tracker records into a fresh table store; the stored rows."""
    store = TableStore(spark, new_run_folder(spark, "ingest-state"))
    return _ingest_state(_feed(spark, folder, STATE_FEED), store).table


def reload_state_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first delivery, then the revised one; a refused delivery changes nothing."""
    store = TableStore(spark, new_run_folder(spark, "reload-state"))
    table, _ = _reload_state([_feed(spark, folder, STATE_FEED), _feed(spark, folder, STATE_FEED_REVISED)], store)
    return table


def merge_state_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the first delivery, then the revised one; what the second changed."""
    store = TableStore(spark, new_run_folder(spark, "merge-state"))
    merge_state_delivery(_feed(spark, folder, STATE_FEED), store, "first")
    return merge_state_delivery(_feed(spark, folder, STATE_FEED_REVISED), store, "revised").changes


def indexed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Store both loaded tables for lookups, then look up each one's busiest entity, busiest date, and both together."""
    store = TableStore(spark, new_run_folder(spark, "lookup"))
    loads = [
        (COUNTRY_TABLE, "location", "total_cases", "total_deaths", _ingest_country(_feed(spark, folder, COUNTRY_FEED), store)),
        (STATE_TABLE, "state", "positive", "death", _ingest_state(_feed(spark, folder, STATE_FEED), store)),
    ]
    out = None
    for name, entity, cases, deaths, load in loads:
        table = LookupTable(store, name, entity)
        table.replace(load.table)
        busiest = [reports.busiest(table.rows(), column) for column in (entity, "date")]
        if None in busiest:  # an empty table has nothing to look up
            busiest = ["", dt.date(1970, 1, 1)]
        for lookup, wanted in {"entity": busiest[:1], "date": [None, busiest[1]], "both": busiest}.items():
            found = table.find(*wanted).select(
                F.lit(name).alias("table_name"), F.lit(lookup).alias("lookup"), F.col(entity).alias("entity"), "date",
                F.col(cases).alias("cases"), F.col(deaths).alias("deaths"),
            )
            out = found if out is None else out.unionByName(found)
    return out


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the country feed and rebuild the stored country summary."""
    store = TableStore(spark, new_run_folder(spark, "summary"))
    _ingest_country(_feed(spark, folder, COUNTRY_FEED), store)
    return build_country_summary(store)


def _loaded_store(spark, folder, label):
    store = TableStore(spark, new_run_folder(spark, label))
    _ingest_country(_feed(spark, folder, COUNTRY_FEED), store)
    _ingest_state(_feed(spark, folder, STATE_FEED), store)
    build_country_summary(store)
    return store


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds and the summary, store the countries with most deaths; one row count per stored table."""
    store = _loaded_store(spark, folder, "row-counts")
    store.publish("top_deaths", reports.top_deaths(store.read(SUMMARY_TABLE)))
    return reports.table_row_counts({name: store.read(name) for name in W.RAW_TABLES})


def replicate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then copy the three loaded tables into a raw layer; rows and columns per copy."""
    store = _loaded_store(spark, folder, "replicate")
    raw = TableStore(spark, f"{store.root}/raw")
    return W.replicate_tables(store, raw)


def _built(spark, folder, label):
    store = _loaded_store(spark, folder, label)
    raw = TableStore(spark, f"{store.root}/raw")
    W.replicate_tables(store, raw)
    marts = TableStore(spark, f"{store.root}/marts")
    return W.build_warehouse(raw, marts)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load, replicate and build all marts; one row count per published mart."""
    report, _ = _built(spark, folder, "build")
    return report


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Load, replicate and build, then run the 48 declared checks; failures per check."""
    _, checks = _built(spark, folder, "checks")
    return checks


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch run from the landed feeds; row count per stored table."""
    root = new_run_folder(spark, "refresh")
    result = W.full_refresh(_feed(spark, folder, COUNTRY_FEED), _feed(spark, folder, STATE_FEED), root)
    return result.tables


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build from the reports up to the end of 2025, then refresh from the whole feed; the scorecard with rows added per country."""
    store = TableStore(spark, new_run_folder(spark, "incremental"))
    feed = _feed(spark, folder, COUNTRY_FEED)
    build_country_tables(feed.filter(F.col("date") <= "2025-12-31"), store)
    added = refresh_country_tables(feed, store)
    return store.read("fct_pandemic_scorecard").join(added, "country_name", "left").na.fill(0, ["new_rows"])


# --------------------------------------------------------------------------- files


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country rows as CSV and read them back typed."""
    path = f"{new_run_folder(spark, 'csv')}/global_epidemiology"
    files.sink_csv(country_rows(spark, folder), path)
    return files.read_csv_typed(spark, path, COUNTRY_TABLE_SCHEMA)


def sink_json(spark: SparkSession, folder: str) -> DataFrame:
    """Land the tracker records as JSON and read them back with their field types."""
    path = f"{new_run_folder(spark, 'json')}/state_feed"
    files.sink_json(_feed(spark, folder, STATE_FEED), path)
    return files.scan_json_records(spark, path, STATE_FEED_SCHEMA, layout="lines")


# --------------------------------------------------------------------------- streams


def stream_country_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed country feed into a table (processes what has arrived, then stops)."""
    run = new_run_folder(spark, "stream-country")
    source = streams.country_stream_source(spark, folder, f"{COUNTRY_FEED}.parquet")
    query = streams.stream_country_feed(source, f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/table")


def stream_state_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream tracker records through mapping and staging into a table."""
    run = new_run_folder(spark, "stream-state")
    source = streams.state_stream_source(spark, folder, f"{STATE_FEED}.parquet")
    query = streams.stream_state_feed(source, f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/table")


def stream_country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed country feed into the panel with its seven-row means, and read the panel."""
    run = new_run_folder(spark, "stream-panel")
    source = streams.country_stream_source(spark, folder, f"{COUNTRY_FEED}.parquet")
    streamed_panel.stream_country_panel(source, f"{run}/panel", f"{run}/checkpoint").awaitTermination()
    return streamed_panel.read_country_panel(spark, f"{run}/panel")


# --------------------------------------------------------------------------- reports


def entity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-million series of the location with the most rows, from 2021-01-01."""
    rows = country_rows(spark, folder)
    return reports.entity_series(rows, reports.busiest_location(rows), SERIES_SINCE)


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent rows of the location with the most rows."""
    rows = country_rows(spark, folder)
    return reports.latest_rows(rows, reports.busiest_location(rows), 10)


def top_cfr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cfr(_summary(spark, folder))


def top_hospitalized(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_hospitalized(state_rows(spark, folder))


def top_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_deaths(_summary(spark, folder))


def top_vaccinated(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_vaccinated(_summary(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(country_rows(spark, folder), ["new_cases", "new_deaths", "location", "date"])


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    country = quality.load_profile(country_rows(spark, folder), COUNTRY_TABLE, "location", "date")
    state = quality.load_profile(state_rows(spark, folder), STATE_TABLE, "state", "date")
    return country.unionByName(state)


def load_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Take each month of the country table as a load: profile all but the last, then that one, and report drifts."""
    store = TableStore(spark, new_run_folder(spark, "drift"))
    rows = _ingest_country(_feed(spark, folder, COUNTRY_FEED), store).table.withColumn("load_month", year_month("date"))
    last = rows.agg(F.max("load_month")).first()[0]
    drift.record_loads(rows.filter(F.col("load_month") < last), "load_month", store)
    return drift.record_loads(rows.filter(F.col("load_month") == last), "load_month", store)


def approx_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_load_profile(country_rows(spark, folder), "location", "date")


# --------------------------------------------------------------------------- marts


def country_daily_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return M.country_daily_enriched(_stg(spark, folder))


def state_daily_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return M.state_daily_enriched(stg_state_daily(spark, folder))


def state_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return M.state_daily_trend(stg_state_daily(spark, folder))


def state_surges(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_surges(stg_state_daily(spark, folder))


def country_weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return M.country_weekly_rollup(_stg(spark, folder))


def country_calendar_panel(spark: SparkSession, folder: str) -> DataFrame:
    return M.country_calendar_panel(_stg(spark, folder))


def country_daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    return M.country_daily_fact(country_daily_enriched(spark, folder))


def map_spread(spark: SparkSession, folder: str) -> DataFrame:
    return M.map_spread(_stg(spark, folder))


def monthly_spread(spark: SparkSession, folder: str) -> DataFrame:
    return M.monthly_spread(M.map_spread_weighted(_stg(spark, folder)), weight=M.WEIGHT)


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_country(_stg(spark, folder))


def continent_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.continent_summary(dim_country(spark, folder))


def gdp_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return M.gdp_outcomes(dim_country(spark, folder))


def state_severity(spark: SparkSession, folder: str) -> DataFrame:
    return M.state_severity(stg_state_daily(spark, folder))


def regional_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.regional_summary(state_severity(spark, folder), M.region_lookup(spark))


def wave_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return M.wave_peaks(M.country_events(_weighted(spark, folder)))


def first_crossing(spark: SparkSession, folder: str) -> DataFrame:
    return M.first_crossing(M.country_events(_weighted(spark, folder)))


def wave_response_speed(spark: SparkSession, folder: str) -> DataFrame:
    events, dim = _events_and_dim(spark, folder)
    return M.wave_response_speed(events, dim)


def early_warning_signals(spark: SparkSession, folder: str) -> DataFrame:
    events, dim = _events_and_dim(spark, folder)
    return M.early_warning_signals(events, dim)


def vaccination_impact(spark: SparkSession, folder: str) -> DataFrame:
    return M.vaccination_impact(M.country_events(_weighted(spark, folder)))


def vulnerability_index(spark: SparkSession, folder: str) -> DataFrame:
    return M.vulnerability_index(_stored_dim(spark, folder))


def vulnerability_validation(spark: SparkSession, folder: str) -> DataFrame:
    dim = _stored_dim(spark, folder)
    return M.vulnerability_validation(dim, M.vulnerability_index(dim))


def pandemic_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    events, dim = _events_and_dim(spark, folder)
    return M.pandemic_scorecard(
        dim, materialize(M.vulnerability_index(dim)), M.wave_response_speed(events, dim),
        M.early_warning_signals(events, dim), M.vaccination_impact(events),
    )


def percent_rank_score(spark: SparkSession, folder: str) -> DataFrame:
    """Percent rank of every country on GDP per head, ascending, NULLs last."""
    return _percent_rank_score(_stored_dim(spark, folder), "country_name", "gdp_per_capita")


def mean_cfr_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    return M.mean_cfr_by_continent(_summary(spark, folder))


def outcome_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.outcome_correlations(_stored_dim(spark, folder))


def continent_wave_timing(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.continent_wave_timing(_stg(spark, folder))


def outcome_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the table of outcomes with all subtotals."""
    store = TableStore(spark, new_run_folder(spark, "cube"))
    store.publish("outcome_cube", analyses.outcome_cube(_stg(spark, folder)))
    return store.read("outcome_cube")


def next_month_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the forecast model; the forecast for every country and month."""
    return analyses.next_month_deaths(_stg(spark, folder), TableStore(spark, new_run_folder(spark, "forecast")))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.forecast_backtest(analyses.country_months(_stg(spark, folder)))


# --------------------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Revised tracker records whose state or (valid) date is missing."""
    return quality.check_not_null(state_rows(spark, folder, STATE_FEED_REVISED), ["state", "date"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """(location, date) pairs of the country rows that occur more than once."""
    return quality.check_unique(country_rows(spark, folder), ["location", "date"])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Labels outside their accepted lists in the staged panel and three marts."""
    from epipanel.functions.labels import (
        CONTINENTS, INCOME_LADDER, INCOME_UNKNOWN, SPREAD_TIER_LADDER, VULNERABILITY_LADDER, ladder_labels,
    )

    events, dim = _events_and_dim(spark, folder)
    # The stored events have read every row and refused broken ones, so the numbers need no second parse.
    staged = _stg_country(country_feed_rows(_feed(spark, folder, COUNTRY_FEED)))
    checks = [
        ("stg_country_daily", staged, "continent", CONTINENTS),
        ("dim_country", dim, "income_bucket", ladder_labels(INCOME_LADDER, INCOME_UNKNOWN)),
        ("vulnerability_index", M.vulnerability_index(dim), "vulnerability_tier", ladder_labels(VULNERABILITY_LADDER)),
        ("early_warning_signals", M.early_warning_signals(events, dim), "initial_spread_tier",
         ladder_labels(SPREAD_TIER_LADDER)),
    ]
    out = None
    for model, df, column, accepted in checks:
        part = quality.check_accepted_values(df, column, accepted).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "n"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Country keys of the daily fact, vaccination impact and wave peaks missing from the dimension."""
    events, dim = _events_and_dim(spark, folder)
    # The fact has the rows of the panel that the events sum up.
    fact = events.select(surrogate_key("country_name").alias("country_sk"), "n_rows")
    children = [
        ("country_daily_fact", fact, "n_rows"),
        ("vaccination_impact", M.vaccination_impact(events), None),
        ("wave_peaks", M.wave_peaks(events), None),
    ]
    out = None
    for model, child, weight in children:
        part = quality.check_relationships(child, "country_sk", dim, "country_sk", weight=weight).select(
            F.lit(model).alias("model"), "country_sk", "n"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with a negative daily count, one row per failing predicate."""
    failing = F.array(*[F.when(F.col(c) < 0, F.lit(f"{c} >= 0")) for c in ("new_cases", "new_deaths")])
    return _stg(spark, folder).select(
        F.explode(F.array_compact(failing)).alias("expression"), "country_name", "report_date", "new_cases", "new_deaths"
    )


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Load-rule violation counts for the country feed and the revised tracker delivery."""
    country = quality.violation_report(country_feed_rows(_feed(spark, folder, COUNTRY_FEED)), COUNTRY_TABLE, quality.country_load_rules())
    state = quality.violation_report(state_rows(spark, folder, STATE_FEED_REVISED), STATE_TABLE, quality.state_load_rules())
    return country.unionByName(state)


_RECONCILED = [
    ("continent", "continent"), ("population", "population"), ("gdp_per_capita", "gdp_per_capita"),
    ("median_age", "median_age"), ("peak_total_cases", "peak_total_cases"),
    ("peak_total_deaths", "peak_total_deaths"), ("case_fatality_rate_pct", "case_fatality_rate_pct"),
    ("max_vaccination_pct", "peak_vaccinated_pct"), ("days_with_data", "days_with_data"),
    ("first_reported_date", "first_reported_date"), ("last_reported_date", "last_reported_date"),
]


def summary_reconciliation(summary: DataFrame, dim: DataFrame) -> DataFrame:
    """Every field where the load-time summary and the country dimension disagree.

    Matched by country name (full outer join): a name on one side only gives
    one ``missing_in_dim`` or ``missing_in_summary`` row; otherwise one row
    per differing field, NULL equal only to NULL, values shown as text.
    """
    s = summary.select(
        F.col("location").alias("country_name"), F.lit(True).alias("_in_s"),
        *[F.col(a).alias(f"s_{a}") for a, _ in _RECONCILED],
    )
    d = dim.select("country_name", F.lit(True).alias("_in_d"), *[F.col(b).alias(f"d_{a}") for a, b in _RECONCILED])
    joined = s.join(d, "country_name", "full_outer")

    def text(c):
        return F.col(c).cast("string")

    diffs = F.array(*[
        F.struct(
            F.lit(a).alias("field"), text(f"s_{a}").alias("summary_value"), text(f"d_{a}").alias("dim_value"),
            (~F.col(f"s_{a}").eqNullSafe(F.col(f"d_{a}"))).alias("differs"),
        )
        for a, _ in _RECONCILED
    ])
    none = F.lit(None).cast("string")
    missing = F.when(
        F.col("_in_d").isNull(),
        F.array(F.struct(F.lit("missing_in_dim").alias("field"), none.alias("summary_value"),
                         none.alias("dim_value"), F.lit(True).alias("differs"))),
    ).when(
        F.col("_in_s").isNull(),
        F.array(F.struct(F.lit("missing_in_summary").alias("field"), none.alias("summary_value"),
                         none.alias("dim_value"), F.lit(True).alias("differs"))),
    ).otherwise(diffs)
    return (
        joined.select("country_name", F.explode(missing).alias("x"))
        .filter(F.col("x.differs"))
        .select("country_name", "x.field", "x.summary_value", "x.dim_value")
    )


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load-time summary against the dimension built from the staged panel."""
    return summary_reconciliation(_summary(spark, folder), dim_country(spark, folder))
