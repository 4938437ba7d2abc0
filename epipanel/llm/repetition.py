"""Quality rules on a text's own repetition, from a suffix array over its words.

Suffixes of each text are ranked by doubling: once runs of 1, 2, 4, ... words
are ranked, neighbours in suffix order and their longest common prefixes follow.
Each interval of common prefixes is a maximal repeated substring; the union of
their spans says how much of the text is repeated, the deepest one how long the
longest repeat is. Many texts are ranked at once, kept apart by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.words import SPACE, Words, mix, word_chunks

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def longest_repeats(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that occurs again in its text.

    ``text`` holds ascending text numbers and ``word`` the hash of each word.
    """
    n = len(word)
    repeat = np.zeros(n, np.int64)
    if n < 2:
        return repeat
    last = np.searchsorted(text, text, side="right")  # end of each word's text
    key = mix(word + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    suffix = np.argsort(key, kind="stable")
    new = np.ones(n, dtype=bool)
    new[1:] = key[suffix][1:] != key[suffix][:-1]
    rank = np.empty(n, np.int64)
    slots = np.arange(n)
    step, levels = 1, []
    while True:
        # A rank is the place of the first suffix of its group; only groups of several go on.
        first = np.maximum.accumulate(np.where(new, slots, -1))
        rank[suffix[slots] if levels else suffix] = first
        levels.append(rank.copy())
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if not len(slots):
            break
        at = suffix[slots]
        follower = np.where(at + step < last[at], rank[np.minimum(at + step, n - 1)] + 1, 0)
        pair = rank[at] * (n + 1) + follower
        order = np.argsort(pair, kind="stable")
        suffix[slots] = at[order]
        new = np.ones(len(slots), dtype=bool)
        new[1:] = pair[order][1:] != pair[order][:-1]
        step *= 2
    a, b = suffix[:-1].copy(), suffix[1:].copy()
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[live], b[live]
    depth = np.zeros(len(live), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a + depth < last[a]) & (b + depth < last[b])
        equal = inside & (levels[k][np.minimum(a + depth, n - 1)] == levels[k][np.minimum(b + depth, n - 1)])
        depth += equal.astype(np.int64) << k
    common[live] = depth
    repeat[suffix[:-1]] = common
    repeat[suffix[1:]] = np.maximum(repeat[suffix[1:]], common)
    return repeat


def _covered(words: Words, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Words of each text that lie in at least one of the given runs."""
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + length, -1)
    return np.bincount(words.text[np.cumsum(depth)[:-1] > 0], minlength=words.texts)


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def _measure(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, w in word_chunks(batch.column("text")):
                repeat = longest_repeats(w.text, w.hashes)
                five, long = np.flatnonzero(repeat >= 5), np.flatnonzero(repeat >= span)
                longest = np.zeros(w.texts, np.int64)
                np.maximum.at(longest, w.text, repeat)
                total = lambda mask, w=w: np.diff(np.concatenate(([0], np.cumsum(mask)))[w.offsets])
                raw = w.data.tobytes()
                lines = [_repeated_lines(raw[a:b]) for a, b in zip(w.offsets[:-1], w.offsets[1:], strict=True)]
                parts.append((
                    w.counts(), total(~SPACE[w.data] & ((w.data & 0xC0) != 0x80)), total(_SYMBOL[w.data]), np.array(lines),
                    _covered(w, five, np.full(len(five), 5)), _covered(w, long, repeat[long]), longest,
                ))
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words",
                       "longest_repeat"],
            )

    return run


def repetition_rules(
    docs: DataFrame, span: int = 10, max_covered: float = 0.15, max_longest: int = 100, max_longest_share: float = 0.1
) -> DataFrame:
    """Judge each document by how much of it repeats itself.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row with counts (words, code points in words, symbols of
    ``#*$%&|<>``, repeated lines, words in repeated runs of five), the words covered
    by repeats of at least ``span`` words, the longest repeat, and two verdicts:

    * ``base_failed``: under 10 words, or over 20% of the words in repeated runs of five;
    * ``kept``: not ``base_failed``, at most ``max_covered`` of the words covered, and no
      repeat that is longer than ``max_longest`` words and than ``max_longest_share`` of the text.

    A null text counts as empty, and so fails.
    """
    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _measure(span),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "covered_words long, longest_repeat long",
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    calm = (F.col("covered_words") <= max_covered * F.col("n_words")) & (
        F.col("longest_repeat") <= F.greatest(F.lit(max_longest), max_longest_share * F.col("n_words"))
    )
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & calm)
