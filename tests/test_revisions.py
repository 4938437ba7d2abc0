"""Deliveries of state records merged into the stored table."""

from __future__ import annotations

import pytest

from epipanel.plans.revisions import apply_changes, compare_records, merge_state_delivery, split_delivery
from epipanel.sources.files import read_table
from epipanel.sources.schemas import STATE_TABLE
from epipanel.sources.store import TableStore

FEED = "date long, state string, positive long, death long, positiveRate double"
# Made-up deliveries: copies, two spellings of a code, an impossible day, a code that is too long.
FIRST = [(20200301, "NY", 10, None, 0.5), (20200301, "ny", 99, None, 0.5), (20200302, "NY", 20, 1, None),
         (20200302, "NY", 20, 1, None), (20200303, "NY", 30, 1, 0.1), (20200230, "NY", 1, 1, 1.0)]
LATER = [(20200301, "ny", 10, None, 0.5), (20200302, "NY", 20, None, None), (20200304, "ca", 5, 0, 0.0),
         (20200931, "CALIFORNIA", 1, 1, 1.0)]


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_changes_turn_the_earlier_records_into_the_later_ones(spark, scratch):
    store = TableStore(spark, scratch)
    first = merge_state_delivery(spark.createDataFrame(FIRST, FEED), store, "first")
    assert {(r.state, r.date.day, r.positive) for r in first.table.collect()} == {("NY", 1, 10), ("NY", 2, 20), ("NY", 3, 30)}
    assert [(r.date, r.rules) for r in first.quarantine.collect()] == [(20200230, ["date_not_null"])]
    later = merge_state_delivery(spark.createDataFrame(LATER, FEED), store, "later")
    changes = {(r.state, r.date.day, r.change, r.positive, r.death) for r in later.changes.collect()}
    assert changes == {("NY", 2, "update", 20, None), ("NY", 3, "delete", None, None), ("CA", 4, "insert", 5, 0)}
    assert {(r.state, r.date.day, r.positive, r.death) for r in later.table.collect()} == {
        ("NY", 1, 10, None), ("NY", 2, 20, None), ("CA", 4, 5, 0)}
    assert later.table.count() == 3
    assert [(r.state, r.date, r.rules) for r in later.quarantine.collect()] == [
        ("CALIFORNIA", 20200931, ["date_not_null", "state_max_5"])]


def test_merging_again_changes_no_table(spark, scratch):
    store = TableStore(spark, scratch)
    merge_state_delivery(spark.createDataFrame(FIRST, FEED), store, "first")
    merge_state_delivery(spark.createDataFrame(LATER, FEED), store, "later")
    table, changes = store.location(STATE_TABLE), as_set(store.read(f"{STATE_TABLE}_changes_later"))
    again = merge_state_delivery(spark.createDataFrame(LATER[::-1] * 2, FEED), store, "later")
    assert store.location(STATE_TABLE) == table and as_set(again.changes) == changes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feeds_meet_after_the_changes(spark, data_dir, folder):
    earlier, later = (split_delivery(read_table(spark, f"{data_dir}/{folder}", n))[0] for n in ("state_feed", "state_feed_revised"))
    merged = apply_changes(earlier, compare_records(earlier, later))
    assert merged.count() == merged.select("state", "date").distinct().count()
    assert compare_records(merged, later).isEmpty() and not compare_records(earlier, later).isEmpty()
