"""Mixing of sources to target weights, solved as a min-cost flow.

Documents may belong to several sources. They are summed up by membership
pattern; each pattern can supply its words once for free, and again at a cost
that rises with every repetition. The flow of least cost from patterns to the
sources' targets says how many words each pattern gives. Within a pattern,
documents are taken in a seeded order: a whole number of times each, and once more
up to a threshold, which is found from sums over ranges of that order. Only
sums by source, pattern and range ever leave the tasks that read the documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.tables import written

#: Membership patterns that the flow is solved for, at most; more are an error, never cut off.
MOST_PATTERNS = 100_000
_RANGE_BITS = 12


def weighted_targets(
    sizes: Mapping[str | None, int], weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_repeats: float = 2
) -> dict[str | None, float]:
    """Words wanted from each source: ``total_share`` of all words, shared out by weight.

    Sources in code point order, null last, get ``weights`` in turn. A target
    stops at ``most_repeats`` times its source's size, and what is left over is shared
    again by weight among the others until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, open_ = total_share * sum(sizes.values()), {}, list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most_repeats * sizes[s]]
        if not full:
            target |= {s: unit * weight[s] for s in open_}
            break
        for s in full:
            target[s] = float(most_repeats * sizes[s])
            left -= target[s]
            open_.remove(s)
    return target


def cheapest_flow(supply: Sequence[tuple[tuple, int]], quota: Mapping[str | None, int], repeats: int) -> list[int]:
    """Words that each (pattern, size) gives so that the quotas are filled at the least cost.

    The r-th repetition of a pattern costs r - 1 a word. Words are sent along the
    cheapest path with room, again and again, until no path is left.
    """
    sources = list(quota)
    start, end = 0, 1
    node = {s: 2 + i for i, s in enumerate(sources)}
    arcs: list[list[int]] = []  # to, room, cost; an arc's reverse stands beside it
    leaving: list[list[int]] = [[] for _ in range(2 + len(sources) + len(supply))]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        leaving[a].append(len(arcs))
        leaving[b].append(len(arcs) + 1)
        arcs.extend(([b, room, cost], [a, 0, -cost]))

    for i, (pattern, size) in enumerate(supply):
        for r in range(repeats):
            arc(start, 2 + len(sources) + i, size, r)
        for s in pattern:
            if s in node:
                arc(2 + len(sources) + i, node[s], repeats * size, 0)
    for s in sources:
        arc(node[s], end, quota[s], 0)
    while True:
        cost, by = {start: 0}, {}
        queue = deque([start])
        while queue:
            a = queue.popleft()
            for k in leaving[a]:
                b, room, price = arcs[k]
                if room > 0 and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], by[b] = cost[a] + price, k
                    queue.append(b)
        if end not in by:
            break
        path, at = [], end
        while at != start:
            path.append(by[at])
            at = arcs[by[at] ^ 1][0]
        amount = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= amount
            arcs[k ^ 1][1] += amount
    # What has left a pattern's supply is the room of its reverse arcs.
    return [
        sum(arcs[k][1] for k in leaving[2 + len(sources) + i] if k % 2 and arcs[k][0] == start) for i in range(len(supply))
    ]


def mix_sources(docs: DataFrame, quota: Mapping[str | None, int], repeats: int = 2) -> DataFrame:
    """Add ``copies`` to each document: how often the mix takes it, from 0 to ``repeats``.

    ``docs`` needs ``sources`` (array of the sources that a document belongs to),
    ``size`` (its words) and ``order`` (a seeded hash, long, that says who is taken
    first); all columns are returned. Rows of equal ``order`` are taken
    together. Quotas that the documents cannot fill are filled as far as they go;
    documents without sources or words are not taken.
    """
    pattern = F.sort_array(F.array_distinct("sources"))
    rows = docs.select(pattern.alias("pattern"), "size", "order", F.shiftright("order", 64 - _RANGE_BITS).alias("range"))
    ranges = written(rows.groupBy("pattern", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    totals = ranges.groupBy("pattern").agg(F.sum("size").alias("size")).filter("size > 0 and pattern is not null").limit(MOST_PATTERNS + 1).collect()
    if len(totals) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources")
    totals.sort(key=lambda r: [(s is None, s or "") for s in r["pattern"]])
    flow = cheapest_flow([(tuple(r["pattern"]), r["size"]) for r in totals], quota, repeats)
    spark = docs.sparkSession
    given = [(r["pattern"], f // r["size"], f % r["size"]) for r, f in zip(totals, flow, strict=True)]
    plan = spark.createDataFrame(given, "pattern array<string>, whole long, part long")
    # The range in which a pattern's last, partial round ends, and then the place within it.
    so_far = F.sum("size").over(Window.partitionBy("pattern").orderBy("range"))
    edges = ranges.withColumn("before", so_far - F.col("size")).join(F.broadcast(plan), "pattern")
    edges = edges.filter("before < part and part <= before + size").select("pattern", "range", "before", "part")
    running = F.sum("size").over(Window.partitionBy("pattern").orderBy("order"))
    inside = rows.join(F.broadcast(edges), ["pattern", "range"]).withColumn("running", running)
    last = inside.filter("before + running - size / 2 <= part").groupBy("pattern").agg(F.max("order").alias("last"))
    first = F.shiftleft("range", 64 - _RANGE_BITS)
    ends = edges.join(last, "pattern", "left").select("pattern", F.coalesce("last", first - 1).alias("last")).collect()
    ends = {tuple(r["pattern"]): r["last"] for r in ends}
    plan = spark.createDataFrame(
        [(p, whole, ends.get(tuple(p))) for p, whole, _ in given], "_pattern array<string>, _whole long, _last long"
    )
    copies = F.coalesce(F.col("_whole"), F.lit(0)) + F.coalesce((F.col("order") <= F.col("_last")).cast("long"), F.lit(0))
    # At most MOST_PATTERNS rows are broadcast.
    joined = docs.join(F.broadcast(plan), pattern == F.col("_pattern"), "left")
    return joined.select(*[docs[c] for c in docs.columns], copies.cast("int").alias("copies"))
