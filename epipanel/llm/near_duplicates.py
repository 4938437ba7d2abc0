"""Near-duplicate documents: bottom-k sketches, inverted lists, exact confirmation.

A document's set is its distinct runs of five words, each run hashed by one
64-bit hash function. The ``k`` smallest hashes are its sketch.

1. Documents with equal sets form a class; only one of them goes on.
2. Each class enters the inverted lists of its retained values, taken as
   neighbouring pairs of the ascending sketch. Similar sets agree on
   long stretches of it, while documents that only share a passage rarely do.
3. Within a list, the union of two sketches estimates the similarity. Whoever
   passes a lenient limit is tied together loosely, by a spanning forest and
   not by all pairs.
4. The members of each loose group meet with their full sets, and links are
   confirmed by exact intersection and union sizes.

A pair at similarity 0.75 is missed by step 2 only if no two neighbours among
the first values of the united sketches are shared by both: about 2 in 100,000
pairs, and none among sets of up to twenty runs. The limit of step 3 lies five standard
errors below the threshold, which rejects another 3 in a million; both steps together
miss about 2 in 100,000 pairs at 0.75, and about 1 in a million at 0.80. Hashes stand for the runs
themselves; two different ones collide with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.tables import EARLY_JOIN_FILTER, bucket, bucket_count, linked_components, runs, spread, written
from epipanel.llm.words import Words, mix, word_chunks

SKETCH = 24
LISTS = 20
#: Members of one list or loose group that a single task compares.
BLOCK = 4000
_POSTINGS_EACH = 150_000
_MEMBER_BYTES_EACH = 6 << 20
_ABSENT = np.uint32(0xFFFFFFFF)


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; a shorter text is one shingle, one without words none."""
    counts = words.counts()
    at, value = words.windows(size)
    text = words.text[at]
    for n in range(1, size):
        short, whole = words.windows(n)
        mine = counts[words.text[short]] == n
        text = np.concatenate((text, words.text[short][mine]))
        value = np.concatenate((value, mix(whole[mine] + np.uint64(n))))
    order = np.argsort(text, kind="stable")
    cuts = np.searchsorted(text[order], np.arange(words.texts + 1))
    value = value[order]
    return [np.unique(value[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, node, sketch = [], [], []
            for _, words in word_chunks(batch.column("text"), lower=True):
                for s in shingle_sets(words, size):
                    count.append(len(s))
                    node.append(int(mix(np.add.reduce(mix(s)) + np.uint64([len(s)])).astype(np.int64)[0]))
                    sketch.append((s[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(count, pa.int64()), pa.array(node, pa.int64()),
                 pa.array(sketch, pa.binary())],
                names=["doc_id", "row", "n_shingles", "node", "sketch"],
            )

    return run


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [np.frombuffer(s, np.uint32) for s in batch.column("sketch").to_pylist()]
        lists = [min(LISTS, len(s) - 1) for s in sketches]
        keys = [mix((s[:n].astype(np.uint64) << np.uint64(32)) | s[1 : n + 1]) for s, n in zip(sketches, lists, strict=True)]
        who = np.repeat(np.arange(len(sketches)), lists)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).astype(np.int64)),
             batch.column("node").take(pa.array(who)), batch.column("n_shingles").take(pa.array(who)),
             batch.column("sketch").take(pa.array(who))],
            names=["key", "node", "n_shingles", "sketch"],
        )


def _estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarity of one padded sketch with each of many: the shared part of the union's smallest values."""
    both = np.sort(np.concatenate((many, np.broadcast_to(one, many.shape)), axis=1), axis=1)
    twice = np.zeros(both.shape, dtype=bool)
    twice[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _ABSENT)
    rank = np.cumsum(~twice & (both != _ABSENT), axis=1)
    within = rank <= SKETCH
    return (twice & within).sum(axis=1) / np.maximum(1, np.minimum(rank[:, -1], SKETCH))


def _loose_links(threshold: float):
    # Five standard errors below the threshold, for a sketch of SKETCH values: links are confirmed exactly later on.
    lenient = threshold - 5 * (threshold * (1 - threshold) / SKETCH) ** 0.5

    def run(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        size = table["n_shingles"].to_numpy()
        order, cuts = runs(table["key"].to_numpy(), table["part_i"].to_numpy(), table["part_j"].to_numpy())
        raw = table["sketch"].combine_chunks()
        u, v = [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a < 2:
                continue
            rows = order[a:b]
            sketch = np.full((b - a, SKETCH), _ABSENT)
            for i, r in enumerate(rows):
                values = np.frombuffer(raw[int(r)].as_py(), np.uint32)
                sketch[i, : len(values)] = values
            sizes = size[rows]

            def linked(x: int, others: np.ndarray, sketch=sketch, sizes=sizes) -> np.ndarray:
                fits = np.minimum(sizes[x], sizes[others]) >= threshold * np.maximum(sizes[x], sizes[others])
                fits[fits] = _estimate(sketch[x], sketch[others[fits]]) >= lenient
                return fits

            root = spread(b - a, linked)
            tied = root != np.arange(b - a)
            u.append(node[rows[tied]])
            v.append(node[rows[root[tied]]])
        none = np.zeros(0, np.int64)
        return pa.table({"u": np.concatenate([*u, none]), "v": np.concatenate([*v, none])})

    return run


def exact_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is connected to by links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    held = np.zeros(ids.max() + 1, dtype=bool)
    state = {"left": np.zeros(0, np.int64)}

    def linked(x: int, others: np.ndarray) -> np.ndarray:
        if len(others) != len(state["left"]) or others[0] != state["left"][0]:
            pick = np.repeat(starts[others] - np.concatenate(([0], np.cumsum(sizes[others])[:-1])), sizes[others])
            state.update(left=others, flat=ids[pick + np.arange(len(pick))],
                         cuts=np.concatenate(([0], np.cumsum(sizes[others])[:-1])))
        mine = ids[starts[x] : starts[x + 1]]
        held[mine] = True
        shared = np.add.reduceat(held[state["flat"]], state["cuts"], dtype=np.int64)
        held[mine] = False
        return 100 * shared >= percent * (sizes[x] + sizes[others] - shared)

    return spread(len(sets), linked)


def _confirm(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        order, cuts = runs(table["component"].to_numpy(), table["part_i"].to_numpy(), table["part_j"].to_numpy())
        sets: list[np.ndarray] = []
        for _, words in word_chunks(table["text"].combine_chunks(), lower=True):
            sets += shingle_sets(words, size)
        u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rows = order[a:b]
            root = exact_groups([sets[r] for r in rows], percent)
            u.append(node[rows])
            v.append(node[rows[root]])
        return pa.table({"u": np.concatenate(u), "v": np.concatenate(v)})

    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 75, size: int = 5, block: int = BLOCK) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar word sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are compared with A-Z in lower case. Two documents are linked if
    100 * (shared shingles) >= ``percent`` * (shingles in either). A task compares
    about ``block`` documents of a group at a time, whatever the group's size.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` of the group), ``kept`` (``doc_id`` equals
    ``component_id``) and ``row`` (``xxhash64`` of id and text, to find the row again). A null text counts as empty; empty
    ones are linked with nothing. Rows that repeat a ``doc_id`` are judged one by
    one. A null ``doc_id`` is larger than all others, so such a row is kept only
    if its group has no other id.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text")
    profiles = written(
        rows.mapInArrow(_profiles(size), "doc_id long, row long, n_shingles long, node long, sketch binary"), "profiles"
    )
    classes = written(
        profiles.filter("n_shingles > 0").groupBy("node")
        .agg(F.min("doc_id").alias("least"), F.min_by(F.struct("row", "n_shingles", "sketch"), "row").alias("one"))
        .select("node", "least", "one.*"),
        "classes",
    )
    # Sets of one or two shingles are similar to equal ones only.
    postings = classes.filter("n_shingles > 2").select("node", "n_shingles", "sketch").mapInArrow(
        _postings, "key long, node long, n_shingles long, sketch binary"
    )
    lists = bucket_count(classes.count() * LISTS, _POSTINGS_EACH)
    grouped = linked_components(postings, "key", _loose_links(percent / 100), lists, block, "loose-groups")
    members = written(classes.join(grouped, "node").select("row", "node", "component"), "members")
    # Always true: Spark filters the other side of a join early only if this side has a comparison.
    wanted = members.filter("component <= node")
    texts = rows.join(wanted, "row").dropDuplicates(["node"]).select("component", "node", "text")
    texts = written(texts, "member-texts", EARLY_JOIN_FILTER)
    groups = bucket_count(texts.agg(F.sum(F.octet_length("text"))).first()[0], _MEMBER_BYTES_EACH)
    final = linked_components(texts, "component", _confirm(size, percent), groups, block, "groups")
    named = classes.join(final, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    result = profiles.join(named.join(smallest, "component").select("node", "component_id"), "node", "left")
    # A document without words is alone in its group.
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "row"
    )
