"""Readers and writers for landed feeds: Parquet, CSV, JSON and JDBC.

Schemas are always given explicitly: no inference pass over the data, and
CSV columns are bound by header name rather than by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of a CSV file at most, since one task reads a whole file back.
_CSV_FILE_ROWS = 1_000_000
#: Stands for an empty text between reading a CSV file and typing its columns.
_EMPTY_TEXT = "\u0001empty\u0001"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder`` (``folder/name.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, multiline: bool = True, empty: str = ""
) -> DataFrame:
    """Read CSV files with a header line into text columns, bound by header name.

    Every column is read as text; an empty field is NULL and nothing else is
    changed (no trimming, no type conversion). With ``columns`` given, the
    result has exactly those columns in that order, and a column missing from
    the files becomes an all-NULL text column. Quoted fields may hold line
    breaks, so each file is read by one task; large files without such fields
    are split across tasks with ``multiline`` off. A quoted empty field reads
    as ``empty``, and as NULL if that is empty itself.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", empty)
        .csv(path)
    )
    if columns is None:
        return raw
    present = set(raw.columns)
    return raw.select(
        *[F.col(f"`{c}`") if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    )


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType, layout: str = "auto") -> DataFrame:
    """Read JSON records with the given field names and types.

    ``layout`` is ``"array"`` for files that each hold one (indented) JSON
    array of objects, ``"lines"`` for JSON Lines (one object per line), or
    ``"auto"`` to look at the first non-blank character of the input. JSON
    Lines files are split across tasks; an array file has to be parsed whole
    by one task, so large feeds should be landed as JSON Lines. A field
    missing from an object is NULL; field names keep their case.
    """
    if layout == "auto":
        first = (
            spark.read.option("recursiveFileLookup", True).text(path)
            .select(F.ltrim(F.col("value")).alias("value"))
            .filter(F.length("value") > 0)
            .select(F.substring("value", 1, 1).alias("c"))
            .first()
        )
        layout = "array" if first is not None and first["c"] == "[" else "lines"
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("recursiveFileLookup", True)
    if layout == "array":
        return reader.option("multiLine", True).json(path)
    if layout == "lines":
        return reader.json(path)
    raise ValueError(f"unknown JSON layout {layout!r}")


def sink_csv(df: DataFrame, path: str) -> None:
    """Write CSV with one header line and no index column, replacing earlier output.

    Dates are written ``yyyy-MM-dd`` and NULL as an empty field; text fields are
    quoted where needed, and white space is written as it is (the writer
    would trim it by default). An empty text is written as a quoted empty field.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("maxRecordsPerFile", _CSV_FILE_ROWS)
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`sink_csv` back into ``schema``, by header name, empty texts included."""
    text = scan_csv(spark, path, [f.name for f in schema.fields], empty=_EMPTY_TEXT)
    values = {f.name: F.when(F.col(f.name) != _EMPTY_TEXT, F.col(f.name)).when(F.col(f.name).isNotNull(), "") for f in schema.fields}
    return text.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def sink_json(df: DataFrame, path: str) -> None:
    """Land records as JSON Lines, one object per record, replacing earlier output.

    NULL fields are left out of the objects, as the upstream tracker does.
    """
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole table, or the result of a query, in parallel slices.

    With ``partition_column`` (numeric, date or timestamp) and its bounds, the
    read is split into ``num_partitions`` range slices; the first and last
    slices are open-ended, so rows outside the bounds are still read exactly
    once. A query is wrapped as a derived table so it can be sliced too.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS sliced_query"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a sliced read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", int(num_partitions))
        )
    return reader.load()


def sink_jdbc_reload(df: DataFrame, url: str, table: str, batch_size: int, properties: dict | None = None) -> None:
    """Replace the contents of a relational table: truncate, then insert in batches.

    The table definition (constraints, indexes) is kept because the table is
    truncated rather than dropped; reruns add no duplicates.
    """
    writer = (
        df.write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", table)
        .option("truncate", True).option("batchsize", int(batch_size))
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
