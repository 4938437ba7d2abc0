"""Warehouse jobs: replicate the loaded tables, build staging and marts, check them, refresh all.

The build writes each intermediate once and reads it back, which both cuts
the lineage (a lost executor recomputes from the written table, not from
the raw feed) and lets several marts share one windowed pass over the
daily panel:

* ``int_country_daily`` -- the country panel with all trailing means, as
  weighted variants (one window pass for cases, deaths and per-million cases);
* ``int_country_turns`` -- each country's onset, vaccination crossing and highest mean,
  which the events are computed from without exchanging the panel again;
* ``int_country_events`` -- one row per country with onset, peak, day 13 and
  vaccination crossing, from which four marts are selected;
* ``int_state_daily`` -- the state panel with its daily differences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.labels import (
    CONTINENTS,
    INCOME_LADDER,
    INCOME_UNKNOWN,
    SPREAD_TIER_LADDER,
    VULNERABILITY_LADDER,
    ladder_labels,
)
from epipanel.functions.numeric import round_half_away
from epipanel.operators.cleaning import drop_audit_columns
from epipanel.operators.panel import NEW_DAY, WEIGHT, expand_weighted, trailing_mean_weighted
from epipanel.operators.reports import table_row_counts, top_deaths
from epipanel.plans import marts as M
from epipanel.plans.ingest import build_country_summary, stage_country_feed, stage_state_feed
from epipanel.plans.staging import stg_country_daily, stg_country_summary, stg_state_daily
from epipanel.sources.schemas import COUNTRY_TABLE, STATE_TABLE, SUMMARY_TABLE
from epipanel.sources.store import TableStore

RAW_TABLES = [COUNTRY_TABLE, STATE_TABLE, SUMMARY_TABLE]

# Published mart name -> what it holds.
MARTS = [
    "dim_date", "dim_country", "fct_country_daily", "fct_map_spread", "fct_wave_peaks",
    "fct_continent_summary", "fct_gdp_outcomes", "fct_us_state_severity", "fct_us_regional_summary",
    "fct_wave_response_speed", "fct_early_warning_signals", "fct_vaccination_impact",
    "fct_country_vulnerability_index", "fct_pandemic_scorecard", "fct_vulnerability_validation",
]


def replicate_tables(source: TableStore, raw: TableStore, tables=RAW_TABLES) -> DataFrame:
    """Copy loaded tables into the raw layer, without audit columns; report rows and columns."""
    rows = []
    for name in tables:
        copy = drop_audit_columns(source.read(name))
        raw.publish(name, copy)
        stored = raw.read(name)
        rows.append((name, stored.count(), len(stored.columns)))
    schema = "table_name string, n_rows long, n_cols long"
    return source.spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- quality suite


@dataclass(frozen=True)
class Check:
    model: str
    check: str
    column: str
    accepted: tuple[str, ...] = ()


def declared_checks() -> list[Check]:
    """The 48 declared data checks, per model."""
    nn, u, acc, rel, expr = "not_null", "unique", "accepted_values", "relationships", "expression"
    income = tuple(ladder_labels(INCOME_LADDER, INCOME_UNKNOWN))
    vuln = tuple(ladder_labels(VULNERABILITY_LADDER))
    spread = tuple(ladder_labels(SPREAD_TIER_LADDER))
    c = Check
    return [
        c("stg_country_daily", nn, "country_name"), c("stg_country_daily", nn, "continent"),
        c("stg_country_daily", nn, "report_date"), c("stg_country_daily", acc, "continent", tuple(CONTINENTS)),
        c("stg_country_daily", expr, "new_cases"), c("stg_country_daily", expr, "new_deaths"),
        c("stg_state_daily", nn, "state_code"), c("stg_state_daily", nn, "report_date"),
        c("stg_country_summary", nn, "country_name"), c("stg_country_summary", u, "country_name"),
        c("country_daily_enriched", nn, "country_name"), c("country_daily_enriched", nn, "report_date"),
        c("state_daily_enriched", nn, "state_code"), c("state_daily_enriched", nn, "report_date"),
        c("dim_country", nn, "country_sk"), c("dim_country", nn, "country_name"), c("dim_country", nn, "continent"),
        c("dim_country", u, "country_sk"), c("dim_country", u, "country_name"),
        c("dim_country", acc, "income_bucket", income),
        c("dim_date", nn, "date_day"), c("dim_date", u, "date_day"),
        c("country_daily_fact", nn, "country_sk"), c("country_daily_fact", nn, "report_date"),
        c("country_daily_fact", rel, "country_sk"),
        c("continent_summary", nn, "continent"), c("continent_summary", u, "continent"),
        c("vaccination_impact", nn, "country_sk"), c("vaccination_impact", u, "country_sk"),
        c("vaccination_impact", rel, "country_sk"),
        c("gdp_outcomes", nn, "income_bucket"), c("gdp_outcomes", u, "income_bucket"),
        c("state_severity", nn, "state_code"), c("state_severity", u, "state_code"),
        c("wave_peaks", nn, "country_sk"), c("wave_peaks", u, "country_sk"), c("wave_peaks", rel, "country_sk"),
        c("map_spread", nn, "country_name"), c("map_spread", nn, "continent"), c("map_spread", nn, "report_date"),
        c("vulnerability_index", nn, "country_name"), c("vulnerability_index", u, "country_name"),
        c("vulnerability_index", acc, "vulnerability_tier", vuln),
        c("wave_response_speed", nn, "country_name"), c("wave_response_speed", u, "country_name"),
        c("early_warning_signals", nn, "country_name"), c("early_warning_signals", u, "country_name"),
        c("early_warning_signals", acc, "initial_spread_tier", spread),
    ]


def quality_suite(models: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Run the declared checks over ``models`` (model name -> DataFrame); failures per check.

    Row-level checks of one model share one aggregate pass; each unique check
    counts duplicated values with a map-side-combined aggregate; each
    relationship check is an anti-join of distinct child keys against the
    country dimension.
    """
    checks = checks if checks is not None else declared_checks()
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for chk in checks:
        by_model.setdefault(chk.model, []).append(chk)
    parent = models.get("dim_country")
    for model, model_checks in by_model.items():
        df = models[model]
        row_level = [chk for chk in model_checks if chk.check in ("not_null", "accepted_values", "expression")]
        if row_level:
            counters = []
            for chk in row_level:
                col = F.col(chk.column)
                if chk.check == "not_null":
                    bad = col.isNull()
                elif chk.check == "accepted_values":
                    bad = col.isNotNull() & ~col.isin(list(chk.accepted))
                else:
                    bad = F.coalesce(col < 0, F.lit(False))
                counters.append(F.struct(
                    F.lit(chk.check).alias("check"), F.lit(chk.column).alias("column_name"),
                    F.count_if(bad).cast("long").alias("failures"),
                ))
            one = df.agg(F.array(*counters).alias("r")).select(F.explode("r").alias("r"))
            parts.append(one.select(F.lit(model).alias("model"), "r.check", "r.column_name", "r.failures"))
        for chk in model_checks:
            if chk.check == "unique":
                dup = (
                    df.filter(F.col(chk.column).isNotNull()).groupBy(chk.column)
                    .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                )
                parts.append(dup.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
                    F.lit(model).alias("model"), F.lit("unique").alias("check"),
                    F.lit(chk.column).alias("column_name"), "failures"))
            elif chk.check == "relationships":
                keys = df.filter(F.col(chk.column).isNotNull()).groupBy(F.col(chk.column).alias("_k")).agg(
                    F.count(F.lit(1)).alias("n"))
                orphans = keys.join(parent.select(F.col("country_sk").alias("_k")), "_k", "left_anti")
                parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures")).select(
                    F.lit(model).alias("model"), F.lit("relationships").alias("check"),
                    F.lit(chk.column).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- build


_SPREAD_SOURCE = "_cases_per_million_filled"


def daily_panel(stg: DataFrame) -> DataFrame:
    """The country panel with all trailing means, as weighted variants: one window pass for the three of them."""
    panel = stg.withColumn(_SPREAD_SOURCE, F.coalesce("new_cases_per_million", F.lit(0.0)))
    weighted = trailing_mean_weighted(panel, "country_name", "report_date", {
        "new_cases_7d_avg": "new_cases", "new_deaths_7d_avg": "new_deaths",
        "new_cases_7d_avg_per_million": _SPREAD_SOURCE,
    }, exact={"new_cases_7d_avg_per_million": M.PER_MILLION_PLACES})
    return M.with_enrichment(weighted)


def daily_marts(weighted: DataFrame) -> dict[str, DataFrame]:
    """The marts with a row per country and report, from the stored panel."""
    rows = expand_weighted(weighted.drop(NEW_DAY))
    return {
        "fct_country_daily": M.country_daily_fact(rows.select(*M.ENRICHED_COLUMNS)),
        "fct_map_spread": rows.select(
            "country_name", "continent", "report_date",
            F.col(_SPREAD_SOURCE).alias("new_cases_per_million"),
            F.coalesce("new_deaths_per_million", F.lit(0.0)).alias("new_deaths_per_million"),
            F.round("new_cases_7d_avg_per_million", 2).cast("double").alias("new_cases_7d_avg_per_million"),
            "total_cases", "total_deaths", "population",
        ),
    }


def publish_country_events(marts: TableStore, changed: DataFrame | None = None) -> None:
    """Publish every country's turning points and events from the stored panel; only those of ``changed``, if given, anew."""
    panel = marts.read("int_country_daily")
    if not marts.exists("int_country_turns"):
        changed = None
    if changed is not None:
        panel = panel.join(changed, "country_name", "left_semi")

    def publish(name: str, rows: DataFrame) -> None:
        if changed is not None:
            rows = marts.read(name).join(changed, "country_name", "left_anti").unionByName(rows)
        marts.publish(name, rows)

    publish("int_country_turns", M.country_turns(panel))
    publish("int_country_events", M.events_from_turns(panel, marts.read("int_country_turns")))


def publish_country_marts(marts: TableStore) -> None:
    """Publish every mart that has a row per country or compares countries, from the stored country events."""
    events = marts.read("int_country_events")
    marts.publish("dim_country", M.dim_from_events(events))
    dim = marts.read("dim_country")
    marts.publish("fct_wave_peaks", M.wave_peaks(events))
    marts.publish("fct_continent_summary", M.continent_summary(dim))
    marts.publish("fct_gdp_outcomes", M.gdp_outcomes(dim))
    marts.publish("fct_wave_response_speed", M.wave_response_speed(events, dim))
    marts.publish("fct_early_warning_signals", M.early_warning_signals(events, dim))
    marts.publish("fct_vaccination_impact", M.vaccination_impact(events))
    marts.publish("fct_country_vulnerability_index", M.vulnerability_index(dim))
    vulnerability = marts.read("fct_country_vulnerability_index")
    marts.publish("fct_pandemic_scorecard", M.pandemic_scorecard(
        dim, vulnerability, marts.read("fct_wave_response_speed"),
        marts.read("fct_early_warning_signals"), marts.read("fct_vaccination_impact"),
    ))
    marts.publish("fct_vulnerability_validation", M.vulnerability_validation(dim, vulnerability))


def build_warehouse(raw: TableStore, marts: TableStore) -> tuple[DataFrame, DataFrame]:
    """Build staging views and the fifteen marts from the raw layer; run the declared checks.

    Staging models are registered as temporary views; intermediates and
    marts are published as tables (readable by name afterwards through
    :meth:`TableStore.register_view`). Returns ``(report, checks)``: one row
    per mart with its row count, and one row per declared check with its
    failures.
    """
    spark = raw.spark
    stg = stg_country_daily(raw.read(COUNTRY_TABLE))
    stg_state = stg_state_daily(raw.read(STATE_TABLE))
    stg_summary = stg_country_summary(raw.read(SUMMARY_TABLE))
    stg.createOrReplaceTempView("stg_country_daily")
    stg_state.createOrReplaceTempView("stg_state_daily")
    stg_summary.createOrReplaceTempView("stg_country_summary")

    marts.publish("int_country_daily", daily_panel(stg))
    weighted = marts.read("int_country_daily")
    for name, rows in daily_marts(weighted).items():
        marts.publish(name, rows)
    publish_country_events(marts)
    publish_country_marts(marts)

    marts.publish("dim_date", M.dim_date(spark))

    marts.publish("int_state_daily", M.state_daily_enriched(stg_state))
    state_daily = marts.read("int_state_daily")
    marts.publish("fct_us_state_severity", M.state_severity(state_daily))
    marts.publish("fct_us_regional_summary", M.regional_summary(marts.read("fct_us_state_severity"), M.region_lookup(spark)))

    for name in MARTS:
        marts.register_view(name)
    report = spark.createDataFrame(
        [(name, marts.row_count(name)) for name in MARTS], "table_name string, row_count long"
    )
    models = {
        "stg_country_daily": stg, "stg_state_daily": stg_state, "stg_country_summary": stg_summary,
        "country_daily_enriched": weighted, "state_daily_enriched": state_daily,
        "dim_country": marts.read("dim_country"), "dim_date": marts.read("dim_date"),
        "country_daily_fact": marts.read("fct_country_daily"),
        "continent_summary": marts.read("fct_continent_summary"),
        "vaccination_impact": marts.read("fct_vaccination_impact"),
        "gdp_outcomes": marts.read("fct_gdp_outcomes"),
        "state_severity": marts.read("fct_us_state_severity"),
        "wave_peaks": marts.read("fct_wave_peaks"),
        "map_spread": marts.read("fct_map_spread"),
        "vulnerability_index": marts.read("fct_country_vulnerability_index"),
        "wave_response_speed": marts.read("fct_wave_response_speed"),
        "early_warning_signals": marts.read("fct_early_warning_signals"),
    }
    marts.publish("check_results", quality_suite(models))
    return report, marts.read("check_results")


@dataclass
class RefreshResult:
    tables: DataFrame
    row_counts: DataFrame
    top_deaths: DataFrame
    replicated: DataFrame
    build_report: DataFrame
    checks: DataFrame
    monthly_spread: DataFrame


def full_refresh(country_feed: DataFrame, state_feed: DataFrame, root: str) -> RefreshResult:
    """Whole batch run: load, summarise, report, replicate, build, check, serve the map frames.

    A refused load raises before anything downstream is replaced. Returns
    one row per stored table (loaded tables and marts) with its row count,
    together with the reports of each step.
    """
    spark = country_feed.sparkSession
    loaded = TableStore(spark, f"{root}/loaded")
    raw = TableStore(spark, f"{root}/raw")
    marts = TableStore(spark, f"{root}/marts")
    # Both deliveries must be clean before either replaces a table.
    for staged in [stage_country_feed(country_feed, loaded), stage_state_feed(state_feed, loaded)]:
        staged.commit()
    summary = build_country_summary(loaded)
    counts = table_row_counts({name: loaded.read(name) for name in RAW_TABLES})
    loaded.publish("row_counts", counts)
    loaded.publish("top_deaths", top_deaths(summary))
    replicated = replicate_tables(loaded, raw)
    report, checks = build_warehouse(raw, marts)
    marts.publish("monthly_spread", M.monthly_spread(marts.read("fct_map_spread")))
    tables = spark.createDataFrame(
        [(name, loaded.row_count(name)) for name in RAW_TABLES] + [(name, marts.row_count(name)) for name in MARTS],
        "table_name string, row_count long",
    )
    return RefreshResult(tables, loaded.read("row_counts"), loaded.read("top_deaths"), replicated, report, checks, marts.read("monthly_spread"))
