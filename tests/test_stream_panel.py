"""The streamed country panel equals the batch panel after every batch, in whatever order rows arrive."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_rows_equal
from epipanel.plans.ingest import country_feed_rows
from epipanel.plans.marts import country_daily_enriched
from epipanel.plans.staging import stg_country_daily
from epipanel.sources.files import read_table
from epipanel.streaming.ingest import country_stream_source
from epipanel.streaming.panel import changed_means, read_country_panel, stream_country_panel


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_panel_after_each_restart(spark, scratch, data_dir, folder):
    feed = read_table(spark, f"{data_dir}/{folder}", "epi_daily")
    # One day comes nine more times: more copies than a frame has rows.
    often = feed.filter("continent is not null and date > '2021-01-01'").orderBy("country", "date").limit(1)
    feed = feed.unionByName(often.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(9)))).drop("n"))
    dealt = feed.withColumn("part", F.pmod(F.xxhash64("country", "date", F.monotonically_increasing_id()), F.lit(3))).persist()
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/panel", f"{scratch}/checkpoint"
    for part in range(3):
        dealt.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
        stream_country_panel(country_stream_source(spark, landing), target, checkpoint).awaitTermination()
        so_far = country_daily_enriched(stg_country_daily(country_feed_rows(dealt.filter(F.col("part") <= part).drop("part"))))
        found = read_country_panel(spark, target)
        assert found.dtypes == so_far.dtypes
        assert_rows_equal(found.collect(), so_far.collect(), context=f"{folder}, {part + 1} parts")
    dealt.unpersist()


def test_only_following_rows_change():
    rows = pd.DataFrame({"day": range(20), "new_cases": range(20), "new_deaths": 1, "attributes": "{}", "copies": 1})
    changed = changed_means(rows, np.array([5]))
    assert changed["day"].tolist() == list(range(5, 12))
    assert changed["new_cases_7d_avg"].tolist() == [2.5, 3, 4, 5, 6, 7, 8]
