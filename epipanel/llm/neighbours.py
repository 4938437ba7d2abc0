"""Nearest neighbours by inner product, with a vantage-point tree per shard of vectors.

With one more coordinate, vectors can be given equal length, so that the largest
inner product is the smallest distance and the triangle inequality holds. Each
shard's tree splits its vectors by their distance to a vantage point. A search
leaves out the far side of a split when the query's distance to its border,
times ``stretch``, is above the distance of the worst neighbour found so far. A
stretch of one loses nothing; a larger one visits fewer leaves. Distances only
steer the search: candidates are compared by their inner product, ties by id. Each shard
gives its own vectors equal length, so one very long vector slows down its shard alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.tables import bucket, bucket_count, written

SHARD_ROWS = 8192
QUERY_ROWS = 2048
_LEAF = 128
#: Candidates kept beyond those asked for, as products summed in another order differ in the last digits.
_SPARE = 4


def longest(vectors: np.ndarray) -> float:
    """Largest length of any of the vectors."""
    return float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))


def build_tree(vectors: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors, and nodes (vantage vector, radius, first, middle, end, inner node, outer node).

    Vectors from first to middle lie within the radius of the vantage vector, those
    up to end outside. A leaf has no inner node (-1). ``limit`` is the largest length of any vector.
    """
    wide = vectors.astype(np.float64)
    extra = np.sqrt(np.maximum(0, limit**2 - (wide**2).sum(axis=1)))
    order, nodes, open_ = np.arange(len(wide)), [], [(0, len(wide), -1, 0)]
    while open_:
        first, end, parent, side = open_.pop()
        if parent >= 0:
            nodes[parent][side] = len(nodes)
        rows = order[first:end]
        nodes.append([-1.0, 0.0, first, end, end, -1, -1])
        if len(rows) <= _LEAF:
            continue
        # The row that lies farthest from the first one makes a better vantage point than a random row.
        near = wide[rows] @ wide[rows[0]] + extra[rows] * extra[rows[0]]
        vantage = rows[np.argmin(near)]
        distance = np.sqrt(np.maximum(0, 2 * limit**2 - 2 * (wide[rows] @ wide[vantage] + extra[rows] * extra[vantage])))
        middle = len(rows) // 2
        split = np.argpartition(distance, middle)
        order[first:end] = rows[split]
        nodes[-1][:5] = [vantage, distance[split[middle]], first, first + middle, end]
        open_ += [(first, first + middle, len(nodes) - 1, 5), (first + middle, end, len(nodes) - 1, 6)]
    return order, np.array(nodes)


def search_tree(
    vectors: np.ndarray, order: np.ndarray, nodes: np.ndarray, limit: float, queries: np.ndarray, k: int, stretch: float
) -> np.ndarray:
    """Rows of the ``k`` vectors of largest inner product with each query, ties to the first rows (-1 where there are fewer).

    All queries go down the tree together.
    """
    wide, queries = vectors.astype(np.float64), queries.astype(np.float64)
    base = (queries**2).sum(axis=1) + limit**2
    slack = 1e-7 * np.sqrt(base)  # rounding of a distance that is a small difference of large squares
    best, where = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)

    def visit(node: int, active: np.ndarray) -> None:
        if not len(active):
            return
        vantage, radius, first, middle, end, inner, outer = nodes[node]
        if inner < 0:
            rows = order[int(first) : int(end)]
            found = queries[active] @ wide[rows].T
            value = np.concatenate((best[active], found), axis=1)
            place = np.concatenate((where[active], np.broadcast_to(rows, found.shape)), axis=1)
            edge = -np.partition(-value, k - 1, axis=1)[:, k - 1 : k]
            turn = np.where(value > edge, -1, np.where(value == edge, place, len(wide)))
            pick = np.argpartition(turn, k - 1, axis=1)[:, :k]
            best[active], where[active] = np.take_along_axis(value, pick, 1), np.take_along_axis(place, pick, 1)
            return
        border = np.sqrt(np.maximum(0, base[active] - 2 * queries[active] @ wide[int(vantage)])) - radius
        within = border < 0
        visit(int(inner), active[within])
        visit(int(outer), active[~within])
        worst = np.sqrt(np.maximum(0, base[active] - 2 * best[active].min(axis=1)))
        reach = stretch * np.abs(border) <= worst + slack[active]
        visit(int(inner), active[~within & reach])
        visit(int(outer), active[within & reach])

    visit(0, np.arange(len(queries)))
    return where


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _index(table: pa.Table) -> pa.Table:
    table = table.combine_chunks().sort_by("first")
    vectors = _matrix(table["vector"], len(table)).astype(np.float32)
    limit = longest(vectors)
    order, nodes = build_tree(vectors, limit)
    ids = table["ids"].combine_chunks()
    return pa.table({
        "size": table["size"][:1], "shard": table["shard"][:1], "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "longest": pa.array([limit]), "tree_order": pa.array([order.tobytes()], pa.binary()), "nodes": pa.array([nodes.tobytes()], pa.binary()),
        "ids": pa.array([ids.flatten().to_numpy().astype(np.int64).tobytes()], pa.binary()),
        "id_counts": pa.array([ids.value_lengths().to_numpy().astype(np.int64).tobytes()], pa.binary()),
    })


def _pack(table: pa.Table) -> pa.Table:
    return pa.table({
        "size": table["size"][:1], "query_ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
        "queries": pa.array([_matrix(table["vector"], len(table)).astype(np.float32).tobytes()], pa.binary()),
    })


def _search(k: int, stretch: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                vectors = np.frombuffer(r["vectors"], np.float32).reshape(-1, r["size"])
                queries = np.frombuffer(r["queries"], np.float32).reshape(-1, r["size"])
                own, ids, counts = (np.frombuffer(r[c], np.int64) for c in ("query_ids", "ids", "id_counts"))
                starts = np.concatenate(([0], np.cumsum(counts)))
                nodes = np.frombuffer(r["nodes"], np.float64).reshape(-1, 7)
                width = min(len(vectors), k + 1 + _SPARE)
                found = search_tree(vectors, np.frombuffer(r["tree_order"], np.int64), nodes, r["longest"], queries, width, stretch)
                query, rank = np.nonzero(found >= 0)
                row = found[query, rank]
                # The same sum in the same order for every pair, so that equal vectors tie exactly.
                score = (queries[query].astype(np.float64) * vectors[row]).sum(axis=1)
                many = counts[row]
                flat = np.repeat(starts[row] - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
                query, score, vector = np.repeat(query, many), np.repeat(score, many), ids[flat]
                other = vector != own[query]
                query, score, vector = query[other], score[other], vector[other]
                order = np.lexsort((vector, -score, query))
                query, score, vector = query[order], score[order], vector[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                top = place < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[query[top]]), pa.array(vector[top]), pa.array(score[top])], names=["query_id", "vec_id", "score"]
                )

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, stretch: float = 1.5) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A query's own id
    is no candidate. Ties go to the smaller id. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows without an id; only vectors of equal
    size are compared. Equal vectors are searched once, with their ``k`` + 1 smallest ids.
    """
    def valid(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<float>")
        rows = df.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter("vec_id is not null and size(vector) > 0")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = valid(vectors).withColumn("place", place).filter(F.col("place") <= k + 1)
    distinct = distinct.groupBy("vector", "size").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = written(distinct.withColumn("first", F.col("ids")[0]), "distinct-vectors")
    shards = bucket_count(distinct.count(), SHARD_ROWS)
    index = distinct.withColumn("shard", bucket(shards, "first")).groupBy("size", "shard").applyInArrow(
        _index, "size int, shard int, vectors binary, longest double, tree_order binary, nodes binary, ids binary, id_counts binary"
    )
    asked = written(valid(queries), "queries")
    blocks = asked.groupBy("size", bucket(bucket_count(asked.count(), QUERY_ROWS), "vec_id").alias("block"))
    blocks = blocks.applyInArrow(_pack, "size int, query_ids binary, queries binary")
    # Every block of queries meets every shard's tree, one pair at a time.
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = index.join(blocks, ["size", "shard"]).mapInArrow(_search(k, stretch), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
