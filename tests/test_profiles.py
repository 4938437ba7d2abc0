"""Queries without reference SQL: the approximate profile and the audit columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from epipanel.operators.cleaning import drop_audit_columns
from epipanel.plans import jobs


def test_approximate_profile_within_five_percent(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        rows = jobs.country_rows(spark, folder)
        exact = rows.agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("location").alias("loc"),
            F.count_distinct("location", "date").alias("days"), F.min("date").alias("lo"), F.max("date").alias("hi"),
        ).first()
        approx = jobs.approx_load_profile(spark, folder).first()
        assert (approx.n_rows, approx.n_cols, approx.min_date, approx.max_date) == (exact.n, 14, exact.lo, exact.hi)
        assert abs(approx.approx_locations - exact.loc) <= 0.05 * exact.loc
        assert abs(approx.approx_location_days - exact.days) <= 0.05 * exact.days


def test_audit_columns_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    audited = jobs.audit_columns(spark, folder)
    total = audited.count()
    assert audited.select("id").distinct().count() == total
    assert audited.select("created_at").distinct().count() == 1
    back = drop_audit_columns(audited)
    rows = jobs.country_rows(spark, folder)
    assert back.columns == rows.columns
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
