"""The JVM compiles only methods of up to 8000 bytes, so what runs once per row must not generate larger ones."""

from __future__ import annotations

import re

from epipanel.plans import jobs

LARGEST_COMPILED = 8000


def test_feed_parser_is_small_enough_to_compile(spark, data_dir, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan is final only after it has run
    try:
        jobs.country_rows(spark, f"{data_dir}/sf0.001").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= LARGEST_COMPILED
