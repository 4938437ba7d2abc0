"""Byte-level BPE: ranked merges folded over the bytes of distinct words, and pieces joined back to bytes.

A text is cut into words by the vocabulary's split pattern. Each distinct word
is encoded once per task: of all neighbouring parts, the pair whose joined bytes
have the lowest rank is merged, until no joined pair is in the vocabulary. Texts
then only look their words up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are cut for the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers before it starts afresh.
_REMEMBERED = 150_000
_NONE = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: on each line, the bytes of a piece in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in lines if x.strip())}


def default_vocabulary() -> str:
    """The many-language vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merge_bytes(word: bytes, ranks: dict[bytes, int], sweep_from: int = 500) -> list[int]:
    """Ids of one word.

    From ``sweep_from`` pairs on, equal pairs are merged in one sweep from left to
    right, which keeps very long words affordable; a merge that makes a pair of lower
    rank ends the sweep.
    """
    rank = ranks.get
    if (whole := rank(word)) is not None:
        return [whole]
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [rank(word[i : i + 2], _NONE) for i in range(len(word) - 1)]
    at = least = 0
    sweeping = False
    while pairs:
        if sweeping:
            try:
                at = pairs.index(least, at)
            except ValueError:
                sweeping = False
                continue
        else:
            least = min(pairs)
            if least == _NONE:
                break
            at = pairs.index(least)
        del pairs[at]
        joined = parts[at] = parts[at] + parts.pop(at + 1)
        if at < len(pairs):
            pairs[at] = rank(joined + parts[at + 1], _NONE)
        if at:
            pairs[at - 1] = rank(parts[at - 1] + joined, _NONE)
        sweeping = len(pairs) >= sweep_from and min(pairs[max(0, at - 1) : at + 1], default=_NONE) >= least
    return [ranks[p] for p in parts]


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``, to the rows of ``docs``.

    Strings of special tokens are ordinary text. A null or empty text has no ids.
    A column named ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall

        class Known(dict):
            def __missing__(self, word: str) -> list[int]:
                self[word] = found = merge_bytes(word.encode(), ranks)
                return found

        known = Known()
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                found = []
                for text in part.column("text"):
                    words = find(text.as_py() or "")
                    found.append(np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32))
                    if len(known) > _REMEMBERED:
                        known.clear()
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], ids], names=[*kept, "ids"])

    rows = docs.select(*kept)
    return rows.mapInArrow(run, rows.withColumn("ids", F.array().cast("array<int>")).schema)


def decode(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for. Null ids decode to no bytes."""
    kept = [c for c in rows.columns if c.lower() != "decoded"]
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                ids = [x.values.to_numpy().tolist() if x.is_valid else [] for x in part.column("ids")]
                joined = pa.array([b"".join(map(pieces.__getitem__, x)) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], joined], names=[*kept, "decoded"])

    rows = rows.select(*kept)
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(b"")).schema)
