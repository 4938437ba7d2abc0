"""Landing the two feeds into typed, validated tables, and the load-time summary.

A load is one scan of the feed: the typed rows are written as a staged
snapshot, the load rules are counted over that snapshot (a columnar read of
a few columns), and only a clean snapshot is published. A refused load
leaves the current table exactly as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.dates import parse_iso_date, parse_yyyymmdd
from epipanel.functions.numeric import clip_below, exact_ratio
from epipanel.operators.cleaning import coerce_numeric, conform_columns, drop_aggregate_rows
from epipanel.operators.panel import sum_up_days
from epipanel.operators.quality import (
    country_load_rules,
    state_load_rules,
    LoadRefused,
    count_violations,
    load_profile,
)
from epipanel.sources.schemas import (
    COUNTRY_DOUBLE_COLUMNS,
    COUNTRY_LONG_COLUMNS,
    COUNTRY_TABLE,
    COUNTRY_TABLE_SCHEMA,
    STATE_FIELD_MAP,
    STATE_TABLE,
    STATE_TABLE_SCHEMA,
    SUMMARY_TABLE,
)
from epipanel.sources.store import TableStore

# The country table's columns as the feed holds them before parsing (all text).
_COUNTRY_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in COUNTRY_TABLE_SCHEMA.fields])
# The state table's columns with the date still the raw YYYYMMDD integer.
STATE_CONFORMED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.LongType() if f.name == "date" else f.dataType) for f in STATE_TABLE_SCHEMA.fields]
)


def country_feed_rows(feed: DataFrame) -> DataFrame:
    """Typed country rows from the landed feed, before validation.

    Renames ``country`` to ``location``, keeps the 14 table columns, drops
    aggregate rows (NULL continent), parses the ISO date (an invalid day
    becomes NULL and is then refused by the load rules), parses the numbers
    leniently and clips negative daily counts to 0. One row per kept row.
    """
    text = drop_aggregate_rows(conform_columns(feed, _COUNTRY_TEXT))
    typed = coerce_numeric(text, COUNTRY_LONG_COLUMNS, COUNTRY_DOUBLE_COLUMNS)
    return typed.withColumns({
        "date": parse_iso_date("date"),
        "new_cases": clip_below("new_cases"),
        "new_deaths": clip_below("new_deaths"),
    })


def state_feed_rows(feed: DataFrame) -> DataFrame:
    """Typed state rows from tracker records, before validation.

    Keeps and renames the eleven fields (absent ones become NULL columns),
    reads the ``YYYYMMDD`` integer leniently (impossible days become NULL)
    and leaves every value as delivered: no clipping, no case change.
    """
    conformed = conform_columns(feed, STATE_CONFORMED_SCHEMA, renames=STATE_FIELD_MAP, rename_country=False)
    return conformed.withColumn("date", parse_yyyymmdd("date"))


@dataclass
class LoadResult:
    """Outcome of a load: the published table and its profile."""

    table: DataFrame
    profile: DataFrame
    violations: dict[str, int]


@dataclass
class StagedLoad:
    """A load that has met its rules and waits to be made current."""

    store: TableStore
    name: str
    location: str
    entity: str
    violations: dict[str, int]

    def commit(self) -> LoadResult:
        """Make the rows current and store their profile as ``<name>_profile``."""
        self.store.commit(self.name, self.location)
        rows = self.store.read(self.name)
        self.store.publish(f"{self.name}_profile", load_profile(rows, self.name, self.entity, "date"))
        return LoadResult(rows, self.store.read(f"{self.name}_profile"), self.violations)


def stage_table(store: TableStore, name: str, rows: DataFrame, rules, entity: str) -> StagedLoad:
    """Write ``rows`` as a snapshot of ``name`` that is not yet current, and check its rules.

    Raises :class:`LoadRefused`, with the count per rule, when any rule is
    broken; the current table is left untouched and the refused rows are deleted.
    """
    location = store.stage(name, rows)
    staged = store.spark.read.parquet(location)
    counts = count_violations(staged, rules)
    if any(counts.values()):
        store.discard(location)
        raise LoadRefused(name, counts)
    return StagedLoad(store, name, location, entity, counts)


def stage_country_feed(feed: DataFrame, store: TableStore) -> StagedLoad:
    """Stage and check the country feed."""
    return stage_table(store, COUNTRY_TABLE, country_feed_rows(feed), country_load_rules(), "location")


def stage_state_feed(feed: DataFrame, store: TableStore) -> StagedLoad:
    """Stage and check tracker records."""
    return stage_table(store, STATE_TABLE, state_feed_rows(feed), state_load_rules(), "state")


def ingest_country_feed(feed: DataFrame, store: TableStore) -> LoadResult:
    """Land the country feed as the country table, replacing it only if the load is clean."""
    return stage_country_feed(feed, store).commit()


def ingest_state_feed(feed: DataFrame, store: TableStore) -> LoadResult:
    """Land tracker records as the state table, replacing it only if the load is clean."""
    return stage_state_feed(feed, store).commit()


def reload_state_feed(deliveries: list[DataFrame], store: TableStore) -> tuple[DataFrame, list[dict]]:
    """Load deliveries in order; each clean one replaces the table, a refused one changes nothing.

    Returns the table after the last delivery and one report per delivery:
    ``{"delivery": i, "loaded": bool, "violations": {rule: count}}``. The reports
    are also stored, one row per delivery and rule, as ``us_state_tracking_deliveries``.
    """
    reports = []
    for i, feed in enumerate(deliveries):
        try:
            result = ingest_state_feed(feed, store)
            reports.append({"delivery": i, "loaded": True, "violations": result.violations})
        except LoadRefused as refused:
            reports.append({"delivery": i, "loaded": False, "violations": refused.counts})
    rows = [(r["delivery"], r["loaded"], rule, n) for r in reports for rule, n in r["violations"].items()]
    schema = "delivery int, loaded boolean, rule string, violations long"
    store.publish(f"{STATE_TABLE}_deliveries", store.spark.createDataFrame(rows, schema))
    return store.read(STATE_TABLE), reports


def country_summary_rows(country: DataFrame) -> DataFrame:
    """One row per (location, continent) of the loaded country table.

    Maxima of attributes, totals and coverage over non-NULL values; the case
    fatality rate is computed exactly from the two peaks and rounded to 4 dp;
    distinct reported days and the first and last date. Copies of a row
    change nothing, and the aggregate combines map-side before its shuffle.
    """
    agg = sum_up_days(country, ["location", "continent"], "date", {
        "population": "population", "gdp_per_capita": "gdp_per_capita", "median_age": "median_age",
        "peak_total_cases": "total_cases", "peak_total_deaths": "total_deaths",
        "max_vaccination_pct": "people_vaccinated_per_hundred",
    })
    return agg.select(
        "location", "continent", "population", "gdp_per_capita", "median_age",
        "peak_total_cases", "peak_total_deaths",
        exact_ratio("peak_total_deaths", "peak_total_cases", 100, 4).alias("case_fatality_rate_pct"),
        "max_vaccination_pct", "days_with_data", "first_reported_date", "last_reported_date",
    )


def build_country_summary(store: TableStore) -> DataFrame:
    """Rebuild the stored country summary in full from the current country table."""
    store.publish(SUMMARY_TABLE, country_summary_rows(store.read(COUNTRY_TABLE)))
    return store.read(SUMMARY_TABLE)
