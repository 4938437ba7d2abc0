"""The session helper's settings."""

from __future__ import annotations

from epipanel.session import recommended_conf


def test_recommended_settings():
    conf = recommended_conf(shuffle_partitions=64)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.codegen.hugeMethodLimit"] == "8000"
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert "spark.sql.shuffle.partitions" not in recommended_conf()
