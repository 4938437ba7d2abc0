"""Bringing the country table and its marts up to date with the new rows of a later delivery.

New rows are later than all stored ones, so nothing that was computed per report
changes: their own means are computed and added. What sums up a country's
history is computed again for countries with new rows only, and what compares
countries, a few rows, for all. Everything becomes current at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.operators.panel import day_bit, day_block
from epipanel.operators.quality import country_load_rules, load_profile
from epipanel.plans.ingest import build_country_summary, country_feed_rows, country_summary_rows, ingest_country_feed, stage_table
from epipanel.plans.staging import stg_country_daily
from epipanel.plans.warehouse import daily_marts, daily_panel, publish_country_events, publish_country_marts
from epipanel.sources.schemas import COUNTRY_TABLE, SUMMARY_TABLE
from epipanel.sources.store import TableStore

FRAME_ROWS = 7


def build_country_tables(feed: DataFrame, store: TableStore) -> None:
    """Load the whole feed and build the summary and all country marts from it."""
    with store.together():
        ingest_country_feed(feed, store)
        build_country_summary(store)
        store.publish("int_country_daily", daily_panel(stg_country_daily(store.read(COUNTRY_TABLE))))
        for name, rows in daily_marts(store.read("int_country_daily")).items():
            store.publish(name, rows)
        publish_country_events(store)
        publish_country_marts(store)


def last_days(rows: DataFrame, key: str, date: str, days: int) -> DataFrame:
    """Rows of each key's last ``days`` different dates.

    Dates are found as bits of one number per 64 days, of which only the last ones of a key are taken apart again.
    """
    blocks = rows.groupBy(key, day_block(date).alias("_block")).agg(F.bit_or(day_bit(date)).alias("_days"))
    latest_first = Window.partitionBy(key).orderBy(F.desc("_block"))
    later = F.sum(F.bit_count("_days")).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    recent = blocks.withColumn("_later", F.coalesce(later, F.lit(0))).filter(F.col("_later") < days)
    dates = recent.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).filter(F.getbit("_days", "_bit") == 1).select(
        key, F.date_from_unix_date((F.col("_block") * 64 + F.col("_bit")).cast("int")).alias("_since"))
    nth = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_since")))
    since = dates.withColumn("_n", nth).filter(F.col("_n") <= days).groupBy(key).agg(F.min("_since").alias("_since"))
    return rows.join(since, key).filter(F.col(date) >= F.col("_since")).drop("_since")


def refresh_country_tables(feed: DataFrame, store: TableStore) -> DataFrame:
    """Add the rows of ``feed`` that are later than all stored ones; ``new_rows`` per ``country_name``.

    A delivery whose new rows break a load rule is refused and changes nothing, nor does
    one without new rows. A row without a valid date counts as new.
    """
    stored = store.read(COUNTRY_TABLE)
    latest = stored.agg(F.max("date")).first()[0]
    rows = country_feed_rows(feed)
    if latest is not None:
        # The date once only: its parser runs anew wherever the filter names it.
        rows = rows.filter(F.coalesce(F.col("date") > F.lit(latest), F.lit(True)))
    load = stage_table(store, COUNTRY_TABLE, rows, country_load_rules(), "location")
    new = store.spark.read.parquet(load.location)
    added = new.groupBy(F.col("location").alias("country_name")).agg(F.count(F.lit(1)).alias("new_rows"))
    if new.isEmpty():
        store.discard(load.location)
        return store.spark.createDataFrame([], added.schema)
    changed = added.select("country_name")
    with store.together():
        store.commit_added(COUNTRY_TABLE, load.location)
        store.publish(f"{COUNTRY_TABLE}_profile", load_profile(store.read(COUNTRY_TABLE), COUNTRY_TABLE, "location", "date"))

        # The first new means of a country take in its last stored rows.
        before = last_days(stg_country_daily(stored).join(changed, "country_name", "left_semi"), "country_name", "report_date", FRAME_ROWS - 1)
        panel = daily_panel(before.unionByName(stg_country_daily(new)))
        new_panel = store.append("int_country_daily", panel if latest is None else panel.filter(F.col("report_date") > F.lit(latest)))
        for name, part in daily_marts(new_panel).items():
            store.append(name, part)

        publish_country_events(store, changed)
        of_changed = changed.withColumnRenamed("country_name", "location")
        summaries = country_summary_rows(store.read(COUNTRY_TABLE).join(of_changed, "location", "left_semi"))
        store.publish(SUMMARY_TABLE, store.read(SUMMARY_TABLE).join(of_changed, "location", "left_anti").unionByName(summaries))
        publish_country_marts(store)
    return added
