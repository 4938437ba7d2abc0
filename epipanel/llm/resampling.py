"""Importance resampling towards a target: words are scored from one array of gains, then a radix sort ranks texts.

Words are hashed to buckets. A bucket's gain is the log ratio of its share in the
target to its share in the corpus; a text weighs the mean gain of its words.
Seeded Gumbel noise on the weights turns "the highest scores" into a draw without
replacement that favours texts like the target.

Ranks come from a distributed radix sort, least significant digit first. Each
pass is a stable counting sort: rows are counted by digit and block, prefix sums
over those counts say where each block's rows of a digit go, and a row's place is that
start plus its number within the block. Blocks are bounded, so rows that share a
digit, or tie altogether, never meet in one task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.tables import written
from epipanel.llm.words import PUNCTUATION, Words, word_chunks

BUCKETS = 10_000
DIGIT_BITS = 12
BLOCK_BITS = 16
_LONG_WORD = 64
# How one byte changes the running CRC-32, from the checksums of single bytes.
_STEP = np.array([zlib.crc32(bytes([b ^ 0xFF])) for b in range(256)], np.uint32) ^ np.uint32(0xFF000000)


def word_buckets(words: Words, buckets: int) -> np.ndarray:
    """CRC-32 of each word's bytes, modulo ``buckets``."""
    size = words.ends - words.starts
    order = np.argsort(-size, kind="stable")
    start, falling = words.starts[order], -size[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    longest = min(_LONG_WORD, -int(falling[0])) if len(order) else 0
    for k in range(longest):
        n = np.searchsorted(falling, -k)  # words with more than k bytes
        crc[:n] = _STEP[(crc[:n] ^ words.data[start[:n] + k]) & np.uint32(0xFF)] ^ (crc[:n] >> np.uint32(8))
    crc = ~crc
    for i in range(np.searchsorted(falling, -_LONG_WORD)):
        crc[i] = zlib.crc32(words.data[start[i] : start[i] - falling[i]].tobytes())
    found = np.empty(len(order), np.int64)
    found[order] = crc % np.uint32(buckets)
    return found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Words of all ``texts`` (column ``text``) in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, words in word_chunks(batch.column("text"), lower=True, gaps=PUNCTUATION):
                total += np.bincount(word_buckets(words, buckets), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    size = len(corpus)
    pairs = zip(corpus.astype(float).tolist(), target.astype(float).tolist(), strict=True)
    corpus_total, target_total = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_total / ((s + 1) * target_total))) for s, t in pairs], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (words) and ``weight`` (mean gain, rounded down; 0 without words) of each text."""
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, total = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, words in word_chunks(batch.column("text"), lower=True, gaps=PUNCTUATION):
                sums = np.concatenate(([0], np.cumsum(gains[word_buckets(words, buckets)])))
                size.append(words.counts())
                total.append(np.diff(sums[words.first()]))
            n = np.concatenate(size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(np.concatenate(total) // np.maximum(n, 1))],
                names=["doc_id", "n_features", "weight"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_features long, weight long")


def with_noise(weights: DataFrame, seed: str) -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise in thousandths, drawn from a digest of seed and ``doc_id``."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + F.lit(0.5)) / F.lit(4294967296.0))))
    return weights.withColumn("score", F.col("weight") + noise)


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Give each row its ``place`` in the stable order by ``digit``."""
    dealt = rows.withColumns({"_digit": digit.cast("int"), "_block": F.shiftright("place", BLOCK_BITS)})
    counts = dealt.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "digit-counts")
    totals = sorted(starts.groupBy("_digit").agg(F.sum("_n").alias("n")).collect())  # one row for each digit value
    below = np.cumsum([0, *[r["n"] for r in totals]])[:-1].tolist()
    first = rows.sparkSession.createDataFrame([(r["_digit"], b) for r, b in zip(totals, below, strict=True)], "_digit int, _first long")
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("place")) - 1
    placed = dealt.withColumn("_within", within).join(starts.drop("_n").hint("merge"), ["_digit", "_block"]).join(F.broadcast(first), "_digit")
    return placed.withColumn("place", F.col("_first") + F.col("_before") + F.col("_within")).select(*rows.columns)


def radix_sorted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0, in ascending order of ``keys``: whole numbers without nulls, the weightiest first.

    Rows that tie in all keys follow each other in the order in which they are stored.
    """
    limits = rows.agg(*[f(k).alias(f"{k}_{f.__name__}") for k in keys for f in (F.min, F.max)]).first()
    rows = written(rows.withColumn("place", F.monotonically_increasing_id()), "radix-rows")
    for key in reversed(keys):
        low, high = limits[f"{key}_min"], limits[f"{key}_max"]
        if low is None or low == high:
            continue
        if high - low < 1 << 63:
            value, bits = F.col(key) - F.lit(low), (high - low).bit_length()
        else:  # as unsigned numbers, in the same order
            value, bits = F.col(key).bitwiseXOR(F.lit(-(1 << 63))), 64
        for shift in range(0, bits, DIGIT_BITS):
            digit = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            rows = written(_counting_pass(rows, digit), "radix-rows")
    return rows


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = BUCKETS, seed: str = "2024"
) -> DataFrame:
    """Draw ``percent`` of the texts of ``docs`` that have at least ``least_words`` words, favouring texts like ``target``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``target`` needs ``text``; other
    columns are ignored. A-Z are lowered; words are runs of digits, letters and all
    characters beyond ASCII.

    Returns one row per input row: ``doc_id``, ``n_features`` (its words), ``weight``,
    ``score`` and ``rank``, from 1 for the highest score, null if not drawn. Equal scores
    rank by ``doc_id``, a null one last; rows that repeat an id are drawn one by one. A null text has no words.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = written(with_noise(importance_weights(docs, gains), seed), "importance-scores")
    able = scored.filter(F.col("n_features") >= least_words)
    ranked = able.withColumns({
        "_falling": -F.col("score"), "_nameless": F.col("doc_id").isNull().cast("long"), "_id": F.coalesce("doc_id", F.lit(0).cast("long")),
    })
    drawn = able.count() * percent // 100
    place = F.when(F.col("place") < drawn, F.col("place") + 1)
    return (
        radix_sorted(ranked, ["_falling", "_nameless", "_id"]).select(*scored.columns, place.alias("rank"))
        .unionByName(scored.filter(F.col("n_features") < least_words).withColumn("rank", F.lit(None).cast("long")))
    )
