"""A profile of every load, kept, and an alert where a load differs from the one before.

A profile has a row per numeric column: rows, missing values, range and
quartiles. Quartiles come from sketches that tasks merge, so a load is read once.
A load is judged by stored profiles; earlier loads are not read again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.sources.schemas import COUNTRY_DOUBLE_COLUMNS, COUNTRY_LONG_COLUMNS
from epipanel.sources.store import TableStore

PROFILES = "load_profiles"
ALERTS = "load_alerts"
COLUMNS = [*COUNTRY_LONG_COLUMNS, *COUNTRY_DOUBLE_COLUMNS]
DRIFTS = ["rows_drifted", "nulls_drifted", "values_drifted"]
# Quartiles are off by at most this share of the values.
RANK_ERROR = 0.001

_log = logging.getLogger(__name__)


def profile_loads(rows: DataFrame, load: str, columns: list[str] = COLUMNS) -> DataFrame:
    """One row per value of the column ``load`` and column of ``columns``, in one pass over ``rows``."""
    def summary(name: str):
        value = F.col(name).cast("double")
        quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], round(1 / RANK_ERROR))
        return F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(value.isNull()).alias("n_nulls"),
            F.min(value).alias("min_value"), F.max(value).alias("max_value"), quartiles.alias("q"),
        )

    found = rows.groupBy(load).agg(F.array(*map(summary, columns)).alias("columns")).select(load, F.inline("columns"))
    quartiles = [F.get("q", F.lit(i)).alias(p) for i, p in enumerate(("p25", "p50", "p75"))]
    return found.select(load, "column_name", "n_rows", "n_nulls", "min_value", "max_value", *quartiles)


def judge_loads(profiles: DataFrame, load: str) -> DataFrame:
    """Profiles with the share of missing values and whether rows, missing values or values drifted since the load before.

    Rows drift below half or above double, missing values by more than a tenth of the rows, values
    if the median leaves the earlier quartiles. The first load has nothing to differ from.
    """
    before = Window.partitionBy("column_name").orderBy(load)
    old = {c: F.lag(c).over(before) for c in ("n_rows", "n_nulls", "p25", "p75")}
    n, nulls, old_n, old_nulls = (c.cast("decimal(18,0)") for c in (F.col("n_rows"), F.col("n_nulls"), old["n_rows"], old["n_nulls"]))
    drifted = {
        "rows_drifted": (2 * n < old_n) | (n > 2 * old_n),
        # In whole numbers, as a tenth has no exact double.
        "nulls_drifted": 10 * F.abs(nulls * old_n - old_nulls * n) > n * old_n,
        "values_drifted": (F.col("p50") < old["p25"]) | (F.col("p50") > old["p75"]),
    }
    return profiles.select(
        load, "column_name", "n_rows", (F.col("n_nulls") / F.col("n_rows")).alias("null_rate"), "min_value", "max_value",
        "p25", "p50", "p75", *[F.coalesce(c, F.lit(False)).alias(name) for name, c in drifted.items()],
    )


def record_loads(rows: DataFrame, load: str, store: TableStore) -> DataFrame:
    """Profile the loads in ``rows``, told apart by the column ``load``, and return all stored loads as judged.

    Labels sort in the order of the loads; a load recorded again replaces its profile. Every drifted load
    of ``rows`` is logged as a warning, and all drifts are stored as ``load_alerts``.
    """
    with store.together():
        new = store.spark.read.parquet(store.stage(f"{PROFILES}_new", profile_loads(rows, load)))
        known = store.read(PROFILES).join(new.select(load).distinct(), load, "left_anti").unionByName(new) if store.exists(PROFILES) else new
        store.publish(PROFILES, known)
        judged = judge_loads(store.read(PROFILES), load)
        drifts = F.array_compact(F.array(*[F.when(F.col(d), F.lit(d)) for d in DRIFTS]))
        store.publish(ALERTS, judged.select(load, "column_name", F.explode(drifts).alias("drift")))
    recent = store.read(ALERTS).join(new.select(load).distinct(), load, "left_semi")
    by_load = recent.groupBy(load).agg(F.array_sort(F.collect_set(F.concat_ws(" ", "column_name", "drift"))).alias("found"))
    for alert in by_load.orderBy(load).toLocalIterator():  # a line per load
        _log.warning("load %s drifted: %s", alert[load], ", ".join(alert["found"]))
    return judged
