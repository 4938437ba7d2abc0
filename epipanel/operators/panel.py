"""Per-entity time-series operators over a daily panel.

The panel is one row per (entity, day), but nothing stops a feed from
repeating a row, and one repeated row may in principle hold a large share of
all rows. Windows therefore never run over raw rows. Identical rows are
first collapsed into one row with a copy count; that aggregate combines
map-side, so a hot group of copies costs one row per map task in the
shuffle, and a window partition is bounded by the calendar (one row per
distinct day), not by the data volume.

Row-based frames still have to see every copy, because each copy takes a
place in the frame. For a run of ``m`` copies and a frame of ``n`` rows,
only the first ``n - 1`` copies see a distinct mix of earlier rows; every
later copy sees ``n`` copies of itself. So a collapsed row expands into at
most ``n`` *variants*, each with a weight (how many output rows it stands
for). Aggregates consume the weighted variants directly; row outputs
expand them, and the one variant whose weight is unbounded is expanded in
chunks that are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.sources.store import shared_folder

WEIGHT = "_w"
NEW_DAY = "_new_day"
TWIN = "_twin"
_COPIES = "_copies"
_CHUNK = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and continue from the written copy.

    Used where one windowed result feeds several branches: it is computed
    once, and a lost executor recomputes from the written copy rather than
    from the raw feed.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def collapse_copies(df: DataFrame, weight: str = _COPIES) -> DataFrame:
    """One row per distinct row, with the number of copies in ``weight``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(weight))


def day_block(date: str) -> Column:
    """The number of the 64 days that a date lies in."""
    return F.floor(F.unix_date(date) / 64)


def day_bit(date: str) -> Column:
    """A long with one bit set, for the place of a date within its :func:`day_block`."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.unix_date(date), F.lit(64)))


def sum_up_days(df: DataFrame, keys: list[str], date: str, peaks: dict[str, str], labels: Sequence[str] = ()) -> DataFrame:
    """Per ``keys``: the largest values, the first and last date, and the number of different dates.

    ``peaks`` maps output columns to input columns; of each text column in ``labels``
    the largest value is kept under its own name. The dates are ``first_reported_date``,
    ``last_reported_date`` and ``days_with_data``. Days are bits of one number per 64 days,
    so a map task hands on a few rows per key, however many dates and copies it reads.
    """
    days = df.groupBy(*keys, *labels, day_block(date).alias("_block")).agg(
        *[F.max(source).alias(name) for name, source in peaks.items()],
        F.min(date).alias("first_reported_date"), F.max(date).alias("last_reported_date"), F.bit_or(day_bit(date)).alias("_days"),
    )
    combined = [
        *[F.max(name).alias(name) for name in [*labels, *peaks]],
        F.min("first_reported_date").alias("first_reported_date"), F.max("last_reported_date").alias("last_reported_date"),
    ]
    if labels:  # one day may be reported under several labels
        days = days.groupBy(*keys, "_block").agg(*combined, F.bit_or("_days").alias("_days"))
    count = F.coalesce(F.sum(F.bit_count("_days")), F.lit(0)).cast("long").alias("days_with_data")
    return days.groupBy(*keys).agg(*combined, count)


def _expand_light(variants: DataFrame, weight: str) -> DataFrame:
    """One output row per unit of weight, for rows whose weight is small."""
    return variants.withColumn("_rep", F.explode(F.array_repeat(F.lit(True), F.col(weight).cast("int")))).drop(
        "_rep", weight
    )


def _expand_heavy(rows: DataFrame, weight: str, chunk: int) -> DataFrame:
    """Expand rows with a large weight in chunks of ``chunk`` rows, spread over tasks."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = rows.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(weight) - 1) / chunk))))
    chunks = chunks.withColumn("_len", F.least(F.lit(chunk), F.col(weight) - F.col("_chunk") * chunk))
    # By all columns: by chunk number alone, the first chunks of all rows would meet in one task.
    spread = chunks.repartition(parts, *chunks.columns)
    return (
        spread.withColumn("_rep", F.explode(F.array_repeat(F.lit(True), F.col("_len").cast("int"))))
        .drop("_rep", "_len", "_chunk", weight)
    )


def expand_weighted(weighted: DataFrame, weight: str = WEIGHT, chunk: int = _CHUNK) -> DataFrame:
    """One row per unit of weight of a stored weighted table.

    Meant for a table that is cheap to read twice (a written table or a
    checkpoint, see :func:`materialize`): rows with a small weight expand in
    place, and the rare rows with a large one are read again and expanded in
    chunks spread over tasks.
    """
    light = _expand_light(weighted.filter(F.col(weight) <= chunk), weight)
    heavy = _expand_heavy(weighted.filter(F.col(weight) > chunk), weight, chunk)
    return light.unionByName(heavy)


def _window_spec(df: DataFrame, key: str, order: str, *last: str) -> Window:
    # Remaining columns break ties between distinct rows of one day, so the
    # result does not depend on the order rows arrive in.
    rest = [c for c in df.columns if c not in (key, order, _COPIES)]
    return Window.partitionBy(key).orderBy(order, *rest, *last)


def _value(c: Column, exact: int | None) -> Column:
    return c.cast(f"decimal(28,{exact})") if exact is not None else c.cast("double")


def _times(count: Column, exact: int | None) -> Column:
    """A number of rows within a frame, narrow enough to keep all places of a decimal multiplied by it."""
    return count.cast("decimal(3,0)") if exact is not None else count


def _trailing_mean_core(
    df: DataFrame, key: str, order: str, sources: dict[str, str], rows: int, exact: dict[str, int] | None = None
):
    """Collapsed rows with one row per distinct per-copy trailing mean (column ``_t``).

    A run of copies enters the window as its first ``rows`` copies at most: a frame
    holds no more, and the last of them stands for all later ones, whose frames
    hold nothing but copies too. So one sliding mean is right for every row.
    Sources must not be NULL. Outputs named in ``exact`` are averaged as
    decimals with that many places (exact for values stored to fewer
    places), others as doubles.
    """
    exact = exact or {}
    collapsed = collapse_copies(df)
    place = F.explode(F.sequence(F.lit(0), (F.least(_COPIES, F.lit(rows)) - 1).cast("int")))
    placed = collapsed.withColumn("_t", place)
    w = _window_spec(collapsed, key, order, "_t")
    frame = w.rowsBetween(-(rows - 1), 0)
    weight = F.when(F.col("_t") < rows - 1, F.lit(1).cast("long")).otherwise(F.col(_COPIES) - (rows - 1))
    out = placed.withColumns({
        **{n: F.avg(_value(F.col(s), exact.get(n))).over(frame) for n, s in sources.items()},
        "_first_of_day": F.coalesce(F.lag(order).over(w) != F.col(order), F.lit(True)),
        WEIGHT: weight,
    })
    return collapsed, out, list(sources)


def _run_mean(value: Column, rows: int, exact: int | None) -> Column:
    """The mean a copy sees when its whole frame is copies of itself (as rebuilt above)."""
    own = _value(value, exact)
    return (_value(F.lit(0), exact) + _times(F.lit(rows), exact) * own) / _times(F.lit(rows), exact)


def trailing_mean_weighted(
    df: DataFrame, key: str, order: str, sources: dict[str, str], rows: int = 7, exact: dict[str, int] | None = None
) -> DataFrame:
    """Trailing means over ``rows`` rows, as weighted variants (for aggregation).

    ``sources`` maps output column to input column. The result has the input
    columns, the mean columns, ``_w`` (rows this variant stands for) and
    ``_new_day`` (true on exactly one variant per distinct (key, order)
    value), and stays hash-partitioned by ``key``, so a following
    ``groupBy(key)`` needs no shuffle.
    """
    _, framed, names = _trailing_mean_core(df, key, order, sources, rows, exact)
    return framed.select(
        *df.columns, *names, WEIGHT, (F.col("_first_of_day") & (F.col("_t") == 0)).alias(NEW_DAY),
    )


def trailing_mean_rows(
    df: DataFrame, key: str, order: str, sources: dict[str, str], rows: int = 7, chunk: int = _CHUNK,
    exact: dict[str, int] | None = None,
) -> DataFrame:
    """Trailing mean of each source over this row and up to ``rows - 1`` earlier rows.

    Lazy form: the rare long runs of copies are found again from the input,
    so the input is read twice. When the input is expensive, prefer
    ``expand_weighted(materialize(trailing_mean_weighted(...)))``.

    The frame counts rows, not days: gaps are not filled, and each copy of a
    repeated row takes its own place. One output row per input row, with the
    input columns and one mean column per entry of ``sources``. Sources
    must not be NULL; outputs named in ``exact`` are decimal means (see
    :func:`_trailing_mean_core`).
    """
    collapsed, framed, names = _trailing_mean_core(df, key, order, sources, rows, exact)
    heavy_bulk = F.col(_COPIES) - (rows - 1) > chunk
    # Light part: every variant except an unbounded run of pure copies.
    light = framed.filter(~(heavy_bulk & (F.col("_t") == rows - 1))).select(*df.columns, *names, WEIGHT)
    # Heavy part: the copies after the first rows - 1 of a very long run; each
    # one sees only copies of itself, so no window is needed to compute it.
    heavy = collapsed.filter(heavy_bulk).select(
        *df.columns,
        *[_run_mean(F.col(sources[n]), rows, (exact or {}).get(n)).alias(n) for n in names],
        (F.col(_COPIES) - (rows - 1)).alias(WEIGHT),
    )
    return _expand_light(light, WEIGHT).unionByName(_expand_heavy(heavy, WEIGHT, chunk))


def _delta_variants(df: DataFrame, key: str, order: str, sources: dict[str, str], twin_weight: Column):
    """Collapsed rows and their variants: the first copy, and the copies after it."""
    collapsed = collapse_copies(df)
    w = _window_spec(collapsed, key, order)
    framed = collapsed.withColumns({f"_d_{n}": F.col(s) - F.lag(s).over(w) for n, s in sources.items()})
    first = F.struct(F.lit(1).cast("long").alias("w"), F.lit(False).alias("twin"), *[F.col(f"_d_{n}").alias(n) for n in sources])
    zero = [(F.col(s) - F.col(s)).alias(n) for n, s in sources.items()]
    twins = F.struct(twin_weight.cast("long").alias("w"), F.lit(True).alias("twin"), *zero)
    framed = framed.withColumn("_v", F.explode(F.array(first, twins))).filter(F.col("_v.w") > 0)
    return collapsed, framed.select(
        *df.columns, *[F.col(f"_v.{n}").alias(n) for n in sources], F.col("_v.w").alias(WEIGHT), F.col("_v.twin").alias(TWIN)
    )


def delta_weighted(df: DataFrame, key: str, order: str, sources: dict[str, str]) -> DataFrame:
    """Differences from the previous row, as weighted variants; ``_twin`` marks the copies after the first."""
    return _delta_variants(df, key, order, sources, F.col(_COPIES) - 1)[1]


def delta_rows(df: DataFrame, key: str, order: str, sources: dict[str, str], chunk: int = _CHUNK) -> DataFrame:
    """Each source minus its value on the previous row of the same key, in ``order``.

    Lazy form, reading the input twice (see :func:`trailing_mean_rows`).
    NULL on a key's first row; negative differences are kept. A repeated
    row follows its twin, so every copy after the first gets difference 0.
    One output row per input row.
    """
    twins = F.col(_COPIES) - 1
    collapsed, light = _delta_variants(df, key, order, sources, F.when(twins <= chunk, twins).otherwise(F.lit(0)))
    # A very long run of copies: every copy after the first follows its twin,
    # so its difference needs no window and it is expanded in chunks.
    heavy = collapsed.filter(twins > chunk).select(
        *df.columns, *[(F.col(s) - F.col(s)).alias(n) for n, s in sources.items()], twins.alias(WEIGHT)
    )
    return _expand_light(light.drop(TWIN), WEIGHT).unionByName(_expand_heavy(heavy, WEIGHT, chunk))


def mean_of_deltas_weighted(deltas: DataFrame, key: str, order: str, sources: dict[str, str], rows: int = 7) -> DataFrame:
    """Trailing means of differences over ``rows`` rows, added to the variants of :func:`delta_weighted`.

    NULL takes a place but is left out of the mean. Of a run of twins, only the
    first ``rows`` take places of their own; the last of them stands for all later ones,
    whose frames hold nothing but twins too.
    """
    place = F.explode(F.sequence(F.lit(1), F.least(F.col(WEIGHT), F.lit(rows)).cast("int")))
    placed = deltas.withColumn("_place", place)
    rest = [c for c in deltas.columns if c not in (key, order, WEIGHT, TWIN, *sources.values())]
    frame = Window.partitionBy(key).orderBy(order, *rest, TWIN, "_place").rowsBetween(-(rows - 1), 0)
    weight = F.when(F.col("_place") == rows, F.col(WEIGHT) - (rows - 1)).otherwise(F.lit(1).cast("long"))
    means = {name: F.avg(source).over(frame) for name, source in sources.items()}
    return placed.withColumns(means).withColumn(WEIGHT, weight).drop("_place")
