"""Ranks read the stored country dimension, not the feed again for every pass."""

from __future__ import annotations

from epipanel.plans import jobs


def test_ranking_does_not_read_the_feed_again(spark, data_dir):
    assert jobs.vulnerability_index(spark, f"{data_dir}/sf0.001").inputFiles() == []
