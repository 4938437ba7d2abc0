"""The country panel with its seven-row means, kept up to date while feed rows arrive.

Rows arrive in any order and any batches. The state of a country holds its rows
so far, copies counted; a batch touches only the countries it has rows of. For each
new row, its day and the days of the up to six rows after it get new means, and
only these days are written, as a newer version. The panel is the latest version of
every day, so a row that arrives in order is written once and a late one
corrects what follows it.

State, progress and the list of written files are committed by the stream itself:
stopped at any moment and started again, it neither loses a row nor counts one twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from epipanel.operators.panel import WEIGHT, expand_weighted, materialize
from epipanel.operators.quality import country_load_rules, refuse_broken_rows
from epipanel.plans.ingest import country_feed_rows
from epipanel.plans.marts import ENRICHED_COLUMNS, with_enrichment
from epipanel.plans.staging import stg_country_daily
from epipanel.sources.schemas import COUNTRY_TABLE

FRAME_ROWS = 7
_ATTRIBUTES = (
    "continent string, total_cases long, total_deaths long, vaccinated_pct double, total_vaccinations long, "
    "population long, gdp_per_capita double, median_age double"
)
_ROW = ["day", "new_cases", "new_deaths", "attributes"]
_ARRIVING = "country_name string, day int, new_cases long, new_deaths long, attributes string, copies long"
_WRITTEN = (
    "country_name string, day int, new_cases long, new_deaths long, attributes string, "
    f"new_cases_7d_avg double, new_deaths_7d_avg double, {WEIGHT} long, version long"
)


def _combine_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count equal rows before they are shuffled, so that a row repeated very often doesn't flood its country's task."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(["country_name", *_ROW]).aggregate([([], "count_all")])
        yield from counted.rename_columns(["country_name", *_ROW, "copies"]).to_batches()


def _pack(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(packed)).read_pandas()


def changed_means(rows: pd.DataFrame, new_days: np.ndarray) -> pd.DataFrame:
    """Trailing means of the days that rows of ``new_days`` take part in.

    ``rows`` are one country's distinct rows in order, with ``copies``. Each copy takes
    its own place in a frame. From the seventh copy on a frame holds nothing but
    copies, so that one stands for all later ones, with their number as its weight.
    """
    copies = rows["copies"].to_numpy()
    places = np.minimum(copies, FRAME_ROWS)
    at = np.repeat(np.arange(len(rows)), places)
    until = np.arange(1, len(at) + 1)
    since = np.maximum(until - FRAME_ROWS, 0)

    def trailing_sum(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values[at], dtype=np.int64)))
        return sums[until] - sums[since]

    weight = np.ones(len(at), np.int64)
    weight[np.cumsum(places) - 1] = copies - places + 1
    out = rows[_ROW].iloc[at].assign(**{
        "new_cases_7d_avg": trailing_sum(rows["new_cases"].to_numpy()) / (until - since),
        "new_deaths_7d_avg": trailing_sum(rows["new_deaths"].to_numpy()) / (until - since),
        WEIGHT: weight,
    })
    touched = trailing_sum(np.isin(rows["day"].to_numpy(), new_days)) > 0
    return out[out["day"].isin(out["day"][touched])]


def _update_country(key: tuple, arriving: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    version, packed = state.get if state.exists else (0, None)
    known = [] if packed is None else [_unpack(packed)]
    days = np.zeros(0, np.int64)
    for part in arriving:
        days = np.union1d(days, part["day"])
        # Sorted by day, then by the other columns: the order doesn't depend on arrival.
        known = [pd.concat([*known, part[[*_ROW, "copies"]]]).groupby(_ROW, as_index=False)["copies"].sum()]
    state.update((version + 1, _pack(known[0])))
    yield changed_means(known[0], days).assign(country_name=key[0], version=version + 1)


def stream_country_panel(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Keep the panel under ``target`` up to date with arriving country feed rows; returns the running query.

    Rows are staged as the batch panel stages them; one that breaks a load rule fails its
    batch before anything of it is stored. Read the result with :func:`read_country_panel`.
    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps polling every minute.
    """
    rows = stg_country_daily(refuse_broken_rows(country_feed_rows(stream), country_load_rules(), COUNTRY_TABLE))
    attributes = [field.split()[0] for field in _ATTRIBUTES.split(", ")]
    narrow = rows.select(
        "country_name", F.unix_date("report_date").alias("day"), F.col("new_cases").cast("long"), F.col("new_deaths").cast("long"),
        F.to_json(F.struct(*attributes)).alias("attributes"),
    )
    versions = (
        narrow.mapInArrow(_combine_copies, _ARRIVING)
        .groupBy("country_name")
        .applyInPandasWithState(_update_country, _WRITTEN, "version long, rows binary", "append", GroupStateTimeout.NoTimeout)
    )
    writer = versions.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_country_panel(spark: SparkSession, target: str) -> DataFrame:
    """The panel of all rows that have arrived so far, equal to the batch panel over them."""
    written = spark.read.schema(_WRITTEN).parquet(target)
    newest = F.max("version").over(Window.partitionBy("country_name", "day"))
    latest = written.withColumn("_newest", newest).filter("version = _newest").drop("version", "_newest")
    rows = expand_weighted(materialize(latest)).withColumns({
        "report_date": F.date_from_unix_date("day"), "_attributes": F.from_json("attributes", _ATTRIBUTES),
    })
    return with_enrichment(rows.select("*", "_attributes.*")).select(*ENRICHED_COLUMNS)
