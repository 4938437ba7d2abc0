"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each query's SQL lives in ``sql/<query>.sql`` beside this module, written
independently of the Spark code from the rules the queries implement. The
shared common table expressions (typed country and state rows, staging,
enriched panel, dimension, events) are in ``sql/country_rows.sql`` and
``sql/state_rows.sql`` and are prepended as needed. The SQL reads the feeds
as views named ``epi_daily``, ``state_feed`` and ``state_feed_revised``.
"""

from __future__ import annotations

import re
from importlib import resources

_COUNTRY = ["country_rows"]
_STATE = ["state_rows"]
_BOTH = ["country_rows", "state_rows"]

# Query -> shared CTE files it needs.
QUERIES = {
    "ingest_country_feed": _COUNTRY, "coerce_numeric": [], "stg_country_daily": _COUNTRY,
    "country_summary": _COUNTRY, "stg_country_summary": _COUNTRY, "country_daily_enriched": _COUNTRY,
    "country_daily_fact": _COUNTRY, "dim_country": _COUNTRY, "wave_peaks": _COUNTRY,
    "wave_response_speed": _COUNTRY, "early_warning_signals": _COUNTRY, "vaccination_impact": _COUNTRY,
    "first_crossing": _COUNTRY, "vulnerability_index": _COUNTRY, "vulnerability_validation": _COUNTRY,
    "pandemic_scorecard": _COUNTRY, "continent_summary": _COUNTRY, "gdp_outcomes": _COUNTRY,
    "map_spread": _COUNTRY, "monthly_spread": _COUNTRY, "mean_cfr_by_continent": _COUNTRY,
    "top_cfr": _COUNTRY, "top_deaths": _COUNTRY, "top_vaccinated": _COUNTRY, "null_profile": _COUNTRY,
    "check_unique": _COUNTRY, "check_expression": _COUNTRY, "entity_series": _COUNTRY,
    "percent_rank_score": _COUNTRY, "country_weekly_rollup": _COUNTRY, "state_daily_trend": _STATE,
    "country_calendar_panel": _COUNTRY,
    "ingest_state_feed": _STATE, "stg_state_daily": _STATE, "state_daily_enriched": _STATE,
    "state_severity": _STATE, "regional_summary": _STATE, "top_hospitalized": _STATE,
    "load_profile": _BOTH, "table_row_counts": _BOTH,
    "conform_columns": [], "drop_aggregate_rows": [], "parse_dates": [], "sink_json": [],
    "clip_negative": _COUNTRY, "export_normalize": _COUNTRY, "latest_rows": _COUNTRY, "sink_csv": _COUNTRY,
    "stream_country_feed_ingest": _COUNTRY, "stream_country_panel": _COUNTRY,
    "state_surges": _STATE, "check_accepted_values": _COUNTRY, "check_relationships": _COUNTRY,
    "check_not_null": _STATE, "stream_state_feed_ingest": _STATE, "reload_state_feed": _STATE,
    "enforce_constraints": _BOTH, "replicate_tables": _BOTH, "build_warehouse": _BOTH, "full_refresh": _BOTH,
    "incremental_refresh": _COUNTRY, "merge_state_revisions": _STATE, "indexed_lookup": _BOTH, "outcome_correlations": _COUNTRY,
    "continent_wave_timing": _COUNTRY, "outcome_cube": _COUNTRY,
    "quality_suite": _BOTH, "summary_reconciliation": _COUNTRY,
}


def _read(name: str) -> str:
    return resources.files("epipanel.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def query_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    shared = [_strip_comments(_read(base)).strip() for base in QUERIES[name]]
    body = re.sub(r"\{(\w+)\}", lambda m: _read(m[1]).strip(), _read(name).strip())  # {query}: the SQL of another one
    return f"WITH {', '.join(shared)}\n{body}" if shared else body


def reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, with its complete statement."""
    return {name: query_sql(name) for name in QUERIES}
