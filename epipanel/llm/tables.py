"""Written intermediates, group buckets and connected components: helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.sources.store import new_run_folder

_FREE_SHUFFLE = "spark.sql.shuffleDependency.fileCleanup.enabled"


#: Settings under which Spark drops rows without a partner before it shuffles the larger side of a join.
#: Its filter takes 8 MB at most; over more keys than fit, it drops fewer rows and the join stays exact.
EARLY_JOIN_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1TB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
}


def written(df: DataFrame, label: str, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the session's shared folder and continue from the written copy.

    ``settings`` of the session hold for this write only.

    A lost executor then repeats only work done since. The shuffle files of
    the write are freed at its end, so the disk needed at any time is that of
    one step and not of all steps together.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    wanted = {_FREE_SHUFFLE: "true", **(settings or {})}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if a column of ``df`` is called so already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bucket_count(amount: int | None, each: int) -> int:
    """Buckets that hold about ``each`` of ``amount`` when values are dealt by hash."""
    return max(1, -(-int(amount or 0) // each))


def bucket(count: int, *keys: str) -> Column:
    """The bucket that a row's keys fall into."""
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run of equal keys starts (and the end)."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.append(np.flatnonzero(new), len(order))


def spread(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For members 0 to ``count`` - 1, the smallest member each is connected to.

    ``linked(x, others)`` says which of ``others`` are linked with ``x``. A
    member that has been reached is never compared again except as ``x``, so
    dense groups take about as many comparisons as they have members.
    """
    root = np.arange(count)
    left = np.arange(count)
    while len(left) > 1:
        seed, left = left[0], left[1:]
        queue = [seed]
        while queue and len(left):
            hit = linked(queue.pop(), left)
            if hit.any():
                root[left[hit]] = seed
                queue.extend(left[hit])
                left = left[~hit]
    return root


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); the component is its smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is tied to the node's smallest neighbour, then every smaller one is.
    Edges are written after each round; rounds grow with the logarithm of the
    longest path. No list of neighbours is ever gathered, only minima.
    """
    edges = written(
        edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), label
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        tied = large.join(least, "u")
        small = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            tied.select("u", F.col("m").alias("v"))
        )
        edges = written(small.filter("u <> v").distinct(), label)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


#: Members of a large key that are compared with all others of it in the first pass, on average.
_GUIDES = 8


def linked_components(
    rows: DataFrame, key: str, link: Callable[[pa.Table], pa.Table], buckets: int, block: int, label: str
) -> DataFrame:
    """(node, component) for nodes that are linked, directly or over others, with a node of the same ``key``.

    ``link`` gets whole parts of keys, each with its own ``part_i`` and
    ``part_j``, and returns edges (u, v) that connect what is linked within a part.

    A key with up to ``block`` rows is one part. The rows of a larger one are
    dealt to slots of about ``block`` rows, and a few of them go to every slot, so
    that what belongs together is mostly connected after one pass with about one
    copy of each row. Then only pairs outside a key's largest component are left:
    its other rows meet all slots in a second pass. No pair is lost, and no part
    holds more than about two slots.
    """
    def edges(parts: DataFrame) -> DataFrame:
        dealt = parts.withColumn("_part", F.explode("_parts")).select(*rows.columns, "_part.part_i", "_part.part_j")
        return dealt.groupBy(bucket(buckets, key, "part_i", "part_j").alias("bucket")).applyInArrow(link, "u long, v long")

    def parts_of(i: Column, j: Column) -> Column:
        return F.struct(F.least(i, j).cast("int").alias("part_i"), F.greatest(i, j).cast("int").alias("part_j"))

    # Written first: Spark then broadcasts the list of large keys only if its measured size allows it.
    large = written(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > block), "large-keys")
    slots = F.ceil(F.col("_n") / block)
    guide = F.pmod(F.xxhash64(F.lit(11), "node"), F.col("_n")) < _GUIDES
    mine = F.pmod(F.xxhash64(F.lit(7), "node"), slots)
    slot = F.when(F.col("_n").isNull(), F.array(F.lit(0))).when(guide, F.sequence(F.lit(0), slots - 1)).otherwise(F.array(mine))
    first = rows.join(large, key, "left").withColumn("_parts", F.transform(slot, lambda k: parts_of(k, k)))
    links = written(edges(first), f"{label}-links")
    found = connected_components(links, label)
    if large.isEmpty():
        return found

    groups = found.withColumnRenamed("component", "_group")
    held = rows.join(large, key).select(key, "node").join(groups, "node", "left")
    held = written(held.select(key, "node", F.coalesce("_group", "node").alias("_group")), "held")
    sizes = held.groupBy(key, "_group").agg(F.count(F.lit(1)).alias("_size"))
    main = sizes.groupBy(key).agg(F.max(F.struct("_size", "_group")).alias("_main"), F.sum("_size").alias("_all"))
    others = F.col("_all") - F.col("_main._size")
    left = written(
        main.filter(others > 0)
        .select(key, F.col("_main._group").alias("_main"), F.ceil(others / block).alias("_rest"),
                F.ceil(F.col("_main._size") / block).alias("_slots")),
        "unfinished-keys",
    )
    if left.isEmpty():
        return found
    # Slots below _rest hold the rows outside the largest component; they meet every slot, the other slots only them.
    outside = F.col("_group") != F.col("_main")
    slot = F.pmod(F.xxhash64(F.lit(7), "node"), F.when(outside, F.col("_rest")).otherwise(F.col("_slots")))
    slot = F.when(outside, slot).otherwise(slot + F.col("_rest"))
    until = F.when(outside, F.col("_rest") + F.col("_slots")).otherwise(F.col("_rest")) - 1
    partners = F.filter(F.sequence(F.lit(0), F.col("_until")), lambda k: k != F.col("_slot"))
    placed = held.join(left, key).select(key, "node", slot.alias("_slot"), until.alias("_until")).distinct()
    placed = placed.select(key, "node", F.transform(partners, lambda k: parts_of(k, F.col("_slot"))).alias("_parts"))
    more = edges(rows.join(placed, [key, "node"]))
    return connected_components(links.unionByName(more), label)
