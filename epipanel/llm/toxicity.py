"""Toxicity scores: a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

Every run of five bytes (A-Z in lower case) is a feature, hashed to one of
2**18 slots. A feature's value is its count times the log ratio of how many toxic
and other training texts hold it, so grams that tell the classes apart get large
steps and the rest hardly any. Logistic regression on these values is fitted in
one task on a bounded sample of labelled rows; its weights are folded into one
number per slot, and scoring a text is one sum over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.llm.words import BYTE_VALUES, LOWER, mix, text_chunks

GRAM = 5
BITS = 18
#: Labelled rows that the classifier is fitted on, at most.
SAMPLE_ROWS = 8000
_STEP = np.uint64(0x9E3779B97F4A7C13)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by slot
    bias: float


def _slots(data: np.ndarray) -> np.ndarray:
    """Slot of the gram that starts at each byte but the last ones."""
    value = BYTE_VALUES[LOWER[data]]
    m = max(0, len(data) - GRAM + 1)
    total = np.zeros(m, np.uint64)
    for k in range(GRAM):
        total *= _STEP
        total += value[k : k + m]
    return (mix(total) >> np.uint64(64 - BITS)).astype(np.int64)


def _train(least_ratio: float, decay: float, rounds: int):
    def run(table: pa.Table) -> pa.Table:
        # A fixed order, so that sums, and with them the weights, are the same in every run.
        table = table.combine_chunks().sort_by("doc_id")
        toxic = table["toxic"].to_numpy().astype(float)
        size = 1 << BITS
        held = [np.ones(size), np.ones(size)]
        texts = []
        for row, data, offsets in text_chunks(table["text"].combine_chunks()):
            slots = _slots(data)
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                slot, count = np.unique(slots[a : max(a, b - GRAM + 1)], return_counts=True)
                held[int(toxic[row + k])][slot] += 1
                texts.append((slot.astype(np.int32), count.astype(np.float32)))
        share = [held[1] / (toxic.sum() + 2), held[0] / (len(toxic) - toxic.sum() + 2)]
        ratio = np.log(share[0] / share[1])
        ratio[(held[0] + held[1] < 5) | (np.abs(ratio) < least_ratio)] = 0
        kept = [ratio[slot] != 0 for slot, _ in texts]
        slot = np.concatenate([s[k] for (s, _), k in zip(texts, kept, strict=True)])
        value = np.concatenate([c[k] for (_, c), k in zip(texts, kept, strict=True)]) * ratio[slot]
        text = np.repeat(np.arange(len(texts)), [k.sum() for k in kept])
        weight, seen = np.zeros(size), np.full(size, 1e-8)
        bias, bias_seen = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 2)), 1e-8
        for _ in range(rounds if 0 < toxic.sum() < len(toxic) else 0):
            guess = np.bincount(text, weights=weight[slot] * value, minlength=len(toxic)) + bias
            error = 1 / (1 + np.exp(-np.clip(guess, -30, 30))) - toxic
            slope = (np.bincount(slot, weights=error[text] * value, minlength=size) + decay * weight) / len(toxic)
            seen += slope**2
            weight -= 0.5 * slope / np.sqrt(seen)
            bias_seen += error.mean() ** 2
            bias -= 0.5 * error.mean() / np.sqrt(bias_seen)
        return pa.table({
            "weights": pa.array([(weight * ratio).astype(np.float32).tobytes()], pa.binary()), "bias": pa.array([float(bias)]),
        })

    return run


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = SAMPLE_ROWS,
    least_ratio: float = 1.0, decay: float = 30.0, rounds: int = 60,
) -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks and ``usable`` allows.

    At most ``sample_rows`` labelled rows are used, picked by a hash of their id.
    Null labels and ids are left out; an id labelled twice counts as toxic if one
    label says so. Without any labelled text every score is one third.
    """
    chosen = labels.filter("toxic in (0, 1) and doc_id is not null")
    if usable is not None:
        chosen = chosen.filter(usable)
    chosen = (
        chosen.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    # At most sample_rows rows of two numbers are broadcast, and as many texts reach the one fitting task.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    fitted = texts.groupBy(F.lit(0).alias("all")).applyInArrow(_train(least_ratio, decay, rounds), "weights binary, bias double")
    row = fitted.first()
    if row is None:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(0.5)))
    return ToxicityModel(np.frombuffer(row["weights"], np.float32), row["bias"])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add a column ``name``, from 0 to 1 and higher where a text is likelier toxic, to the rows of ``docs``.

    Only ``text`` is read for it, as a whole. A null or very short text gets the
    score of a text without features. A column of that name is replaced.
    """
    weights, bias = model.weights, model.bias
    kept = [c for c in docs.columns if c.lower() != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in text_chunks(batch.column("text")):
                total = np.concatenate(([0.0], np.cumsum(weights[_slots(data)], dtype=np.float64)))
                begin = np.minimum(offsets[:-1], len(total) - 1)
                end = np.clip(offsets[1:] - GRAM + 1, begin, len(total) - 1)
                scores.append(1 / (1 + np.exp(-np.clip(total[end] - total[begin] + bias, -500, 500))))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(np.concatenate(scores))], names=[*kept, name]
            )

    rows = docs.select(*kept)
    return rows.mapInArrow(run, rows.withColumn(name, F.lit(0.0)).schema)
