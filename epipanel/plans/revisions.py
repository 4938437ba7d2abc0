"""Later deliveries of the state table, merged record by record.

A delivery always holds the whole history, with corrections to old days. It is
compared with the stored records, which gives the inserts, updates and deletions
since the last delivery; those are applied to the stored table and kept for
readers that follow the changes. A record that breaks a load rule is set aside
and does not hold up the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import parse_yyyymmdd
from epipanel.operators.cleaning import conform_columns
from epipanel.operators.quality import state_load_rules
from epipanel.plans.ingest import STATE_CONFORMED_SCHEMA
from epipanel.sources.schemas import STATE_FIELD_MAP, STATE_TABLE, STATE_TABLE_SCHEMA
from epipanel.sources.store import TableStore

KEY = ["state", "date"]
MEASURES = [f.name for f in STATE_TABLE_SCHEMA.fields if f.name not in KEY]


@dataclass
class Merge:
    """What a delivery did: the table after it, its changes, and the records set aside."""

    table: DataFrame
    changes: DataFrame
    quarantine: DataFrame


def split_delivery(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records that meet the load rules, and the others.

    The others keep their date as delivered and name the rules they break in ``rules``.
    """
    delivered = conform_columns(feed, STATE_CONFORMED_SCHEMA, renames=STATE_FIELD_MAP, rename_country=False)
    typed = delivered.withColumns({"_delivered": F.col("date"), "date": parse_yyyymmdd("date")})
    broken = F.array_compact(F.array(*[F.when(r.violation, F.lit(r.name)) for r in state_load_rules()]))
    checked = typed.withColumn("rules", broken)
    aside = checked.filter(F.size("rules") > 0).withColumn("date", F.col("_delivered")).drop("_delivered")
    return checked.filter(F.size("rules") == 0).select(*KEY, *MEASURES), aside


def compare_records(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per state and day that differs between two sets of records.

    ``change`` is insert, update or delete; the measures are the later ones, NULL
    for a delete. State codes are compared in upper case. Copies of a record are one,
    and of several spellings of a code the first in binary order counts. Both sides
    meet in one aggregate, which combines copies before the only shuffle.
    """
    record = F.struct(F.col("state").alias("spelling"), *MEASURES)
    sides = earlier.withColumn("_later", F.lit(False)).unionByName(later.withColumn("_later", F.lit(True)))
    both = sides.groupBy(F.upper("state").alias("state"), "date").agg(
        F.min(F.when(~F.col("_later"), record)).alias("old"), F.min(F.when(F.col("_later"), record)).alias("new"),
    )
    differs = F.lit(False)
    for name in MEASURES:
        differs = differs | ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(differs, "update")
    return both.withColumn("change", change).filter("change is not null").select(*KEY, "change", "new.*").drop("spelling")


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """The records after the changes: one per state and day, state codes in upper case."""
    before = compare_records(records.limit(0), records).drop("change")
    untouched = before.join(changes.select(*KEY), KEY, "left_anti")
    return untouched.unionByName(changes.filter("change != 'delete'").drop("change"))


def merge_state_delivery(feed: DataFrame, store: TableStore, delivery: str) -> Merge:
    """Bring the stored state table up to date from a full delivery.

    The table, the changes (``us_state_tracking_changes_<delivery>``) and the records set
    aside (``us_state_tracking_quarantine_<delivery>``) become current together. Merging
    a delivery again changes no table: it finds no change, and the changes stored for
    it the first time stay.
    """
    records, aside = split_delivery(feed)
    known = store.exists(STATE_TABLE)
    current = store.read(STATE_TABLE) if known else store.spark.createDataFrame([], STATE_TABLE_SCHEMA)
    changes_name, aside_name = f"{STATE_TABLE}_changes_{delivery}", f"{STATE_TABLE}_quarantine_{delivery}"
    staged = {changes_name: store.stage(changes_name, compare_records(current, records))}
    changes = store.spark.read.parquet(staged[changes_name])
    changed = not changes.isEmpty()
    if changed or not known:
        staged[STATE_TABLE] = store.stage(STATE_TABLE, apply_changes(current, changes))
    if not changed and store.exists(changes_name):
        store.discard(staged.pop(changes_name))
    staged[aside_name] = store.stage(aside_name, aside)
    store.commit_all(staged)
    return Merge(store.read(STATE_TABLE), store.read(changes_name), store.read(aside_name))
