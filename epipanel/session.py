"""A Spark session with the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings the jobs assume; each can be overridden by the caller.

    * adaptive execution re-plans joins and shuffles from measured sizes and
      splits skewed join partitions (a value held by many rows);
    * the HotSpot method limit stops whole-stage code generation from making
      methods too large for the JIT compiler (the feed parse has many wide
      expressions side by side);
    * sessions in UTC, so dates never shift with the machine's time zone.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(
    app_name: str = "epipanel",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :func:`recommended_conf` applied.

    ``checkpoint_dir`` must be a folder every executor can reach; the jobs
    publish tables and write shared intermediates there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
