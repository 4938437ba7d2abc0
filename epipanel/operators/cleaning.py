"""Row-wise cleaning of landed feeds: names, aggregates, numbers, dates, audit columns.

All of these are narrow transformations (no shuffle); Catalyst folds a chain
of them into one projection and filter over the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.dates import parse_iso_date, parse_yyyymmdd
from epipanel.functions.numeric import (
    clip_below,
    parse_double,
    parse_long,
)


def to_type(c: Column, source_type: str, target: T.DataType) -> Column:
    """Convert a column to ``target``: text numbers are parsed leniently, others cast safely."""
    if source_type == target.simpleString():
        return c
    if source_type == "string" and isinstance(target, T.LongType):
        return parse_long(c)
    if source_type == "string" and isinstance(target, T.DoubleType):
        return parse_double(c)
    return c.try_cast(target)


def conform_columns(
    df: DataFrame,
    wanted: T.StructType,
    renames: dict[str, str] | None = None,
    rename_country: bool = True,
) -> DataFrame:
    """Rename feed fields to table names and keep only the wanted ones, in order.

    ``renames`` maps feed names to table names (camelCase to snake_case);
    ``country`` becomes ``location`` unless a ``location`` column exists.
    A wanted column the feed lacks becomes an all-NULL column of its type.
    Present columns keep their values; a column landed with another type is
    converted with :func:`to_type`.
    """
    renames = dict(renames or {})
    if rename_country and "country" in df.columns and "location" not in df.columns:
        renames.setdefault("country", "location")
    types = dict(df.dtypes)
    source_of = {renames.get(c, c): c for c in df.columns}
    out = []
    for field in wanted.fields:
        src = source_of.get(field.name)
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(to_type(F.col(f"`{src}`"), types[src], field.dataType).alias(field.name))
    return df.select(*out)


def drop_aggregate_rows(df: DataFrame, column: str = "continent") -> DataFrame:
    """Remove aggregate rows (World, continents, income groups), marked by a NULL ``column``.

    An empty or blank value is a value, not NULL. Without the column every
    row is kept.
    """
    if column not in df.columns:
        return df
    return df.filter(F.col(column).isNotNull())


def coerce_numeric(df: DataFrame, long_columns: list[str], double_columns: list[str]) -> DataFrame:
    """Parse text numbers into nullable longs and doubles; unparseable text gives NULL.

    See :func:`epipanel.functions.numeric.parse_long` for the accepted forms.
    Columns that are already numeric are cast directly.
    """
    types = dict(df.dtypes)
    replaced = {c: parse_long(c) if types[c] == "string" else F.col(c).try_cast("long") for c in long_columns}
    for c in double_columns:
        value = F.col(c).try_cast("double")
        replaced[c] = parse_double(c) if types[c] == "string" else F.when(~F.isnan(value), value)
    return df.withColumns(replaced)


def clip_negative(df: DataFrame, columns: list[str], lower: int = 0) -> DataFrame:
    """Values below ``lower`` become ``lower``; NULL stays NULL."""
    return df.withColumns({c: clip_below(c, lower) for c in columns})


def parse_dates(df: DataFrame, column: str, strict: bool, out: str | None = None) -> DataFrame:
    """Parse a date column: ISO text when ``strict``, integer ``YYYYMMDD`` otherwise.

    An integer that is not a real day gives NULL; a text that is none fails the
    job. NULL stays NULL.
    """
    parsed = parse_iso_date(column) if strict else parse_yyyymmdd(column)
    if strict:
        wrong = F.raise_error(F.concat(F.lit(f"{column} is not a real day: "), F.col(column).cast("string")))
        parsed = F.when(F.col(column).isNotNull() & parsed.isNull(), wrong.cast("date")).otherwise(parsed)
    return df.withColumn(out or column, parsed)


def audit_columns(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Add ``id`` (unique per row, neither dense nor ordered) and ``created_at``."""
    return df.withColumns({
        "id": F.monotonically_increasing_id(),
        "created_at": F.lit(load_time).cast("timestamp"),
    })


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop ``id`` and ``created_at`` where present, as the export does."""
    return df.drop("id", "created_at")


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def export_normalize(df: DataFrame) -> DataFrame:
    """Prepare for a warehouse upload: dates as ``yyyy-MM-dd`` text, integers as doubles."""
    out: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(field.name))
        elif isinstance(field.dataType, _INTEGRAL):
            out.append(c.cast("double").alias(field.name))
        else:
            out.append(c)
    return df.select(*out)
