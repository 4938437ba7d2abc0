"""Incremental landing of the feeds with Structured Streaming.

Rows arrive as files in a landing folder, in any order and any batches.
Each micro-batch applies exactly the batch mapping (and, for the state
feed, the staging), and the file sink records committed files in its own
metadata log, so a stopped job restarted with the same checkpoint resumes
where it stopped: every input row reaches the table exactly once.

A row that breaks a load rule fails its micro-batch before anything of that
batch is committed, the streaming counterpart of refusing a batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epipanel.operators.quality import country_load_rules, refuse_broken_rows, state_load_rules
from epipanel.plans.ingest import country_feed_rows, state_feed_rows
from epipanel.plans.staging import stg_state_daily
from epipanel.sources.schemas import COUNTRY_FEED_SCHEMA, STATE_FEED_SCHEMA


def read_feed_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str, options: dict | None = None
) -> DataFrame:
    """A streaming read of landed feed files under ``path`` with an explicit schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def _run(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_country_feed(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Land country feed rows as they arrive into ``target``; returns the running query.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps polling every minute.
    """
    rows = refuse_broken_rows(country_feed_rows(stream), country_load_rules(), "global_epidemiology")
    return _run(rows, target, checkpoint, available_now)


def stream_state_feed(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Map and stage state tracker records as they arrive into ``target``; returns the running query."""
    rows = refuse_broken_rows(state_feed_rows(stream), state_load_rules(), "us_state_tracking")
    return _run(stg_state_daily(rows), target, checkpoint, available_now)


def _landed(folder: str, file_name: str | None) -> str:
    """Pattern of the landed files: all in ``folder``, or those named ``file_name``, be it one file or a folder of files."""
    # As a pattern, a single file may be the path of a stream, which otherwise must be a folder.
    return f"{folder.rstrip('/')}/{{{file_name}}}" if file_name else folder


def country_stream_source(spark: SparkSession, folder: str, file_name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Streaming read of landed country feed files (all text columns) in ``folder``, or only what is named ``file_name`` there."""
    return read_feed_stream(spark, _landed(folder, file_name), COUNTRY_FEED_SCHEMA, fmt)


def state_stream_source(spark: SparkSession, folder: str, file_name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Streaming read of landed state tracker files in ``folder``, or only what is named ``file_name`` there."""
    return read_feed_stream(spark, _landed(folder, file_name), STATE_FEED_SCHEMA, fmt)
