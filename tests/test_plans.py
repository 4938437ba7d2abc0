"""Physical plans: no Python in the hot path, no single-task window over the daily panel, pruned scans."""

from __future__ import annotations

import pytest

from compare import assert_rows_equal
from epipanel.plans import jobs
from epipanel.sources.store import TableStore

PANEL_QUERIES = ["country_daily_enriched", "map_spread", "wave_peaks", "pandemic_scorecard", "state_daily_enriched",
                 "percent_rank_score", "vulnerability_index", "dim_country"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PANEL_QUERIES)
def test_no_python_and_no_single_partition(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text, f"{name} runs Python per row: {marker}"
    assert "SinglePartition" not in text, f"{name} moves a whole input into one task"


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.top_hospitalized(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<state:string,hospitalizedCurrently:bigint>" in df._jdf.queryExecution().toString() or (
        "hospitalizedCurrently" in text and "totalTestResults" not in text
    )


def test_country_events_add_no_shuffle_after_the_window(spark, data_dir):
    from epipanel.plans import marts as M

    events = M.country_events(M.country_daily_weighted(jobs._stg(spark, f"{data_dir}/sf0.001")))
    text = plan_text(events)
    # One exchange collapses copies, one partitions the window; the events aggregate reuses it.
    assert text.count("Exchange hashpartitioning") == 2, f"{text.count('Exchange hashpartitioning')} exchanges"


def test_events_of_a_stored_panel_are_summed_up_where_it_is_read(spark, data_dir, scratch):
    from epipanel.plans import marts as M
    from epipanel.plans import warehouse as W

    store = TableStore(spark, scratch)
    store.publish("int_country_daily", W.daily_panel(jobs._stg(spark, f"{data_dir}/sf0.001")))
    W.publish_country_events(store)
    panel, events = store.read("int_country_daily"), store.read("int_country_events")
    text = plan_text(M.events_from_turns(panel, store.read("int_country_turns")))
    assert "Window" not in text and "SortMergeJoin" not in text and "SortAggregate" not in text.split("Exchange", 2)[-1]
    assert_rows_equal(events.collect(), M.country_events(panel).select(events.columns).collect(), context="events")


def test_enriched_panel_leaves_out_columns_that_it_does_not_return(spark, data_dir):
    from epipanel.plans import marts as M

    panel = M.country_daily_weighted(jobs._stg(spark, f"{data_dir}/sf0.001"))
    assert "new_cases_per_million" not in plan_text(panel)


def test_label_checks_do_not_parse_the_counts_a_second_time(spark, data_dir):
    text = plan_text(jobs.check_accepted_values(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and not any("new_cases" in line for line in scans)
