"""Post-load reports: spot checks, top-k lists and row counts.

Top-k lists are ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition; the ``k``
is the feature here, not a cap on the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entity_series(country: DataFrame, entity: str | DataFrame, since: dt.date) -> DataFrame:
    """One location's daily per-million cases and deaths from ``since``, in date order.

    ``entity`` is a location name (matched exactly) or a one-row DataFrame
    with a ``location`` column.
    """
    rows = _rows_of(country, entity).filter(F.col("date") >= F.lit(since))
    return rows.select("date", "new_cases_per_million", "new_deaths_per_million").orderBy("date")


def latest_rows(country: DataFrame, entity: str | DataFrame, k: int = 10) -> DataFrame:
    """One location's ``k`` most recent rows, newest first."""
    rows = _rows_of(country, entity)
    return rows.select("location", "date", "new_cases", "new_deaths", "people_vaccinated_per_hundred").orderBy(
        F.col("date").desc()
    ).limit(k)


def busiest_location(country: DataFrame) -> DataFrame:
    """One row: the location with the most rows (ties: least name in binary order)."""
    counts = country.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), "location").limit(1).select("location")


def busiest(df: DataFrame, column: str) -> object:
    """The value of ``column`` that most rows hold (ties: the least), None without rows."""
    row = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), column).first()
    return row[column] if row else None


def _rows_of(country: DataFrame, entity: str | DataFrame) -> DataFrame:
    if isinstance(entity, str):
        return country.filter(F.col("location") == F.lit(entity))
    # A one-row selector: broadcasting it is bounded by construction.
    return country.join(F.broadcast(entity.select("location")), "location")


def top_cfr(summary: DataFrame, min_cases: int = 100_000, k: int = 10) -> DataFrame:
    """Highest case fatality rates among countries with more than ``min_cases`` cases.

    A NULL rate sorts before every value, as a plain descending sort does in
    the source database; ties by location.
    """
    return (
        summary.filter(F.col("peak_total_cases") > min_cases)
        .orderBy(F.col("case_fatality_rate_pct").desc_nulls_first(), "location")
        .limit(k)
        .select("location", "peak_total_cases", "peak_total_deaths", "case_fatality_rate_pct")
    )


def top_hospitalized(state: DataFrame, k: int = 10, drop_nulls: bool = False) -> DataFrame:
    """States with the highest peak of patients currently in hospital, grouped as stored."""
    peaks = state.groupBy("state").agg(F.max("hospitalized_currently").alias("peak_hospitalised"))
    if drop_nulls:
        peaks = peaks.filter(F.col("peak_hospitalised").isNotNull())
    return peaks.orderBy(F.col("peak_hospitalised").desc_nulls_first(), "state").limit(k)


def top_deaths(summary: DataFrame, k: int = 5) -> DataFrame:
    """Countries with the most deaths (NULLs last), with their case fatality rate."""
    return (
        summary.orderBy(F.col("peak_total_deaths").desc_nulls_last(), "location")
        .limit(k)
        .select("location", "peak_total_deaths", "case_fatality_rate_pct")
    )


def top_vaccinated(summary: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the highest peak first-dose coverage, with their case fatality rate."""
    return (
        summary.filter(F.col("max_vaccination_pct").isNotNull())
        .orderBy(F.col("max_vaccination_pct").desc(), "location")
        .limit(k)
        .select("location", "max_vaccination_pct", "case_fatality_rate_pct")
    )


def table_row_counts(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One labelled row count per table (``UNION ALL`` of single-row aggregates)."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        out = one if out is None else out.unionByName(one)
    return out
