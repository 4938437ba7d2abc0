"""Passages of benchmark items in training texts: winnowed fingerprints are joined, then extended to whole windows.

A window is a run of ten words of an item. Its fingerprint is the smallest
hash among its runs of five words. Equal windows have equal fingerprints
wherever they stand, so no shared window is missed; neighbouring windows mostly
share theirs, so a text sends about one fingerprint for four of its words.

Only texts that share a fingerprint with an item are looked at again: all their
windows with such a fingerprint are compared by their own hashes. An item
shorter than a window is one window of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.tables import EARLY_JOIN_FILTER, unused, written
from epipanel.llm.words import PUNCTUATION, Words, word_chunks

SEED_WORDS = 5
#: The same words as Spark's regular expressions find them (letters of either case).
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_KEY = ["id_hash", "text_hash"]


def fingerprints(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every run of ``length`` words of one text."""
    seed = min(SEED_WORDS, length)
    at, value = words.windows(seed)
    seeds = np.zeros(len(words.hashes), dtype=np.uint64)
    seeds[at] = value
    at, _ = words.windows(length)
    least = seeds[at]
    for k in range(1, length - seed + 1):
        np.minimum(least, seeds[at + k], out=least)
    return at, least


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _item_windows(length: int):
    """(item, length, fingerprint, window) of every window of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("item_id")
            for row, words in word_chunks(batch.column("text"), lower=True, gaps=PUNCTUATION):
                size = np.minimum(words.counts(), length)
                for n in np.unique(size[size > 0]):
                    at, least = fingerprints(words, int(n))
                    _, window = words.windows(int(n))
                    mine = size[words.text[at]] == n
                    yield pa.RecordBatch.from_arrays([
                        items.take(pa.array(words.text[at[mine]] + row)), pa.array(np.full(mine.sum(), n, np.int32)),
                        _signed(least[mine]), _signed(window[mine]),
                    ], names=["item_id", "length", "fingerprint", "window"])

    return run


def _text_fingerprints(lengths: list[int]):
    """The fingerprints of each text for windows of all ``lengths``; of equal neighbours only the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in word_chunks(batch.column("text"), lower=True, gaps=PUNCTUATION):
                for n in lengths:
                    at, least = fingerprints(words, n)
                    text = words.text[at]
                    new = np.ones(len(at), dtype=bool)
                    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                    source = pa.array(text[new] + row)
                    yield pa.RecordBatch.from_arrays(
                        [*[batch.column(c).take(source) for c in _KEY], _signed(least[new])], names=[*_KEY, "fingerprint"]
                    )

    return run


def _extended(lengths: list[int]):
    """Every window of a text whose fingerprint is among the text's shared ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [np.sort(np.array(x, np.int64)) for x in batch.column("shared").to_pylist()]
            for row, words in word_chunks(batch.column("text"), lower=True, gaps=PUNCTUATION):
                first = words.first()
                for n in lengths:
                    at, least = fingerprints(words, n)
                    _, window = words.windows(n)
                    cuts = np.searchsorted(at, first)
                    hit = np.concatenate([np.zeros(0, bool), *[
                        np.isin(least[a:b].view(np.int64), shared[row + i])
                        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                    ]])
                    text, begin = words.text[at[hit]], at[hit] - first[words.text[at[hit]]]
                    yield pa.RecordBatch.from_arrays([
                        *[batch.column(c).take(pa.array(text + row)) for c in _KEY],
                        pa.array(begin), pa.array(begin + n), _signed(window[hit]),
                    ], names=[*_KEY, "begin", "end", "window"])

    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Find every word of ``docs`` that lies in a run of ``length`` words taken from one of ``items``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. A-Z are
    lowered; words are runs of digits, letters and all characters beyond ASCII. An
    item with fewer words has to occur as a whole.

    Returns the rows of ``docs`` with four more columns (those of the same names are
    replaced): ``n_words``; ``n_hit``, the words inside shared windows; ``spans``, where
    those stand (``begin`` and ``end``, in words from 0); ``item_ids``, the items that share
    a window, as ascending strings without repeats. A null text has no words, a null
    ``item_id`` counts as an empty string, and repeated rows each get the full result.
    """
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    windows = written(
        named.mapInArrow(_item_windows(length), "item_id string, length int, fingerprint long, window long").distinct(),
        "item-windows",
    )
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most ``length`` rows
    # Windows that stand in the same items share a holder, so a common passage is one row and not one for each item.
    holders = windows.groupBy("window").agg(F.bit_xor(F.xxhash64("item_id")).alias("holder"))
    holders = written(holders, "window-holders")

    keys = {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64(F.lit(1), "text")}
    texts = docs.select(*[c.alias(name) for name, c in keys.items()], "text")
    found = texts.mapInArrow(_text_fingerprints(lengths), "id_hash long, text_hash long, fingerprint long")
    shared = found.join(windows.select("fingerprint").distinct(), "fingerprint", "left_semi")
    shared = written(shared.groupBy(*_KEY).agg(F.collect_set("fingerprint").alias("shared")), "shared-fingerprints")
    # Always true: Spark filters the other side of a join early only if this side has a comparison.
    again = texts.join(shared.filter(F.size("shared") > 0), _KEY)
    candidates = again.mapInArrow(_extended(lengths), "id_hash long, text_hash long, begin long, end long, window long")
    hits = written(candidates.join(holders, "window").drop("window").distinct(), "shared-windows", EARLY_JOIN_FILTER)

    in_order = Window.partitionBy(*_KEY).orderBy("begin", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = hits.withColumn("opens", (before.isNull() | (F.col("begin") > before)).cast("int"))
    spans = (
        opens.withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_KEY, "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.collect_set("holder").alias("holders"))
        .groupBy(*_KEY).agg(
            F.sum(F.col("end") - F.col("begin")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("holders")))).alias("holders"),
        )
    )
    spans = written(spans, "contaminated")
    # Item lists are made once for each combination of holders, not for each document.
    members = windows.join(holders, "window").select("holder", "item_id").distinct()
    lists = (
        spans.select("holders").distinct().withColumn("holder", F.explode("holders")).join(members, "holder")
        .groupBy("holders").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    made = ["n_words", "n_hit", "spans", "item_ids"]
    kept = docs.drop(*[c for c in docs.columns if c.lower() in made])
    names = {old: unused(kept, old) for old in _KEY}
    result = spans.join(lists, "holders").select(*[F.col(old).alias(new) for old, new in names.items()], *made[1:])
    rows = kept.withColumns({names[old]: c for old, c in keys.items()} | {
        "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    })
    return rows.join(result, list(names.values()), "left").select(
        *kept.columns, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<begin:bigint,end:bigint>>")).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
