"""Removal of passages that occur in an earlier document: fixed-block anchors, rolling probes, exact extension.

A repeat of 13 words, wherever it lies, covers a whole block of 7 words that
starts at a multiple of 7 in the earlier document. So it is enough to

1. index each document's non-overlapping blocks of 7 words, and probe that
   index with every rolling run of 7 words of every document;
2. extend each hit: every run of 13 words around it is looked up exactly, and
   the union of the confirmed runs is the maximal repeat.

Documents are dealt to bundles of a few megabytes. A bundle sends each of its
distinct runs once, as part of a packed, sorted array, so a passage that a
third of all documents share costs one entry per bundle. The answer is one bit per
entry. Text itself only moves between storage and its bundle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.tables import bucket, bucket_count, written
from epipanel.llm.words import Words, word_chunks

_BUNDLE_BYTES = 4 << 20
_SHARE_BYTES = 24 << 20
_NO_ID = np.iinfo(np.int64).max
_ENTRIES = "bundle int, share int, keys binary, notes binary"
_ANSWERS = "bundle int, kind int, share int, amount int, bits binary"


def _planes(values: np.ndarray) -> bytes:
    """Ascending numbers as the bytes of their differences, lowest bytes of all first: most others are zero."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    steps = np.frombuffer(raw, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


class _Bundle:
    """The documents of a bundle in a fixed order, with their words."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks().sort_by("_row")
        self.table = table
        ids = table["doc_id"].cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        hashes, text = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, words in word_chunks(table["text"].combine_chunks()):
            hashes.append(words.hashes)
            text.append(words.text + row)
        nothing = np.zeros(0, np.int64)
        self.words = Words(nothing, np.zeros(len(table) + 1, np.int64), nothing, nothing, np.concatenate(text),
                           np.concatenate(hashes))
        self.doc = ids[self.words.text]

    def anchors(self, block: int):
        """Every run of ``block`` words: its first word, the distinct runs, and which of those each is."""
        at, value = self.words.windows(block)
        distinct, which = np.unique(value, return_inverse=True)
        return at, distinct, which

    def extended(self, block: int, length: int, hits: np.ndarray):
        """Runs of ``length`` words around the hits: first word, distinct runs, which each is, smallest document of each."""
        covered = np.zeros(len(self.words.hashes) + 1, np.int64)
        covered[hits + 1] = 1
        np.cumsum(covered, out=covered)
        at, value = self.words.windows(length)
        near = covered[at + length - block + 1] > covered[at]
        at, value = at[near], value[near]
        distinct, which = np.unique(value, return_inverse=True)
        least = np.full(len(distinct), _NO_ID)
        np.minimum.at(least, which, self.doc[at])
        return at, distinct, which, least


def _entries(bundle: int, distinct: np.ndarray, notes: np.ndarray, shares: int, width: type) -> pa.Table:
    """One packed row for each share of the hash range; ``width`` says how many bits of a hash are sent."""
    bits = shares.bit_length() - 1
    cuts = np.searchsorted(distinct, np.arange(1, shares, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    cuts = [0, *cuts, len(distinct)]
    low = (distinct << np.uint64(bits)) >> np.uint64(64 - 8 * np.dtype(width).itemsize)
    packed = [(k, low[a:b].astype(width), notes[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pa.table({
        "bundle": pa.array([bundle] * len(packed), pa.int32()), "share": pa.array([k for k, _, _ in packed], pa.int32()),
        "keys": pa.array([_planes(x) for _, x, _ in packed], pa.binary()),
        "notes": pa.array([x.tobytes() for _, _, x in packed], pa.binary()),
    })


def _answers(table: pa.Table, kind: int, width: type, judge) -> pa.Table:
    """Bring the entries of one share together and answer each bundle with one bit per entry."""
    keys = [_from_planes(x, width) for x in table["keys"].to_pylist()]
    amount = np.array([len(x) for x in keys])
    value = np.concatenate(keys)
    order = np.argsort(value, kind="stable")
    new = np.ones(len(value), dtype=bool)
    new[1:] = value[order][1:] != value[order][:-1]
    group = np.empty(len(value), np.int64)
    group[order] = np.cumsum(new) - 1
    yes = judge(group, b"".join(table["notes"].to_pylist()))
    cuts = np.cumsum(amount)[:-1]
    return pa.table({
        "bundle": table["bundle"], "kind": pa.array([kind] * len(keys), pa.int32()), "share": table["share"],
        "amount": pa.array(amount, pa.int32()),
        "bits": pa.array([np.packbits(x).tobytes() for x in np.split(yes, cuts)], pa.binary()),
    })


def _read(answers: pa.Table, kind: int) -> np.ndarray:
    """All answers of a kind, in the order of the distinct runs."""
    rows = sorted((r for r in answers.to_pylist() if r["kind"] == kind), key=lambda r: r["share"])
    return np.concatenate([
        np.zeros(0, bool),
        *[np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["amount"]).astype(bool) for r in rows],
    ])


def _probe(block: int, shares: int):
    def run(table: pa.Table) -> pa.Table:
        docs = _Bundle(table)
        at, distinct, which = docs.anchors(block)
        text = docs.words.text[at]
        low, high = np.full(len(distinct), len(table)), np.full(len(distinct), -1)
        np.minimum.at(low, which, text)
        np.maximum.at(high, which, text)
        aligned = np.zeros(len(distinct), bool)
        aligned[which[(at - docs.words.first()[text]) % block == 0]] = True
        # Bit 0: an indexed block; bit 1: in two documents of this bundle already.
        notes = aligned.astype(np.uint8) | ((high > low).astype(np.uint8) << 1)
        return _entries(table["_bundle"][0].as_py(), distinct, notes, shares, np.uint32)

    return run


def _shared(table: pa.Table) -> pa.Table:
    def judge(group: np.ndarray, notes: bytes) -> np.ndarray:
        note = np.frombuffer(notes, np.uint8)
        holders = np.bincount(group, weights=1 + (note >> 1))
        return (holders > 1)[group] & (np.bincount(group, weights=note & 1) > 0)[group]

    return _answers(table, 0, np.uint32, judge)


def _extend(block: int, length: int, shares: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _entries(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), 1, np.uint64)
        docs = _Bundle(table)
        at, _, which = docs.anchors(block)
        _, distinct, _, least = docs.extended(block, length, at[_read(answers, 0)[which]])
        return _entries(table["_bundle"][0].as_py(), distinct, least, shares, np.uint64)

    return run


def _earlier(table: pa.Table) -> pa.Table:
    def judge(group: np.ndarray, notes: bytes) -> np.ndarray:
        doc = np.frombuffer(notes, np.int64)
        least = np.full(group.max() + 1, _NO_ID)
        np.minimum.at(least, group, doc)
        return least[group] < doc

    return _answers(table, 1, np.uint64, judge)


def _remove(block: int, length: int, columns: list[str]):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _Bundle(table)
        at, _, which = docs.anchors(block)
        at, _, which, least = docs.extended(block, length, at[_read(answers, 0)[which]])
        repeated = _read(answers, 1)[which] | (docs.doc[at] > least[which])
        depth = np.zeros(len(docs.words.hashes) + 1, np.int64)
        np.add.at(depth, at[repeated], 1)
        np.add.at(depth, at[repeated] + length, -1)
        gone = np.cumsum(depth)[:-1] > 0
        texts, first = [], docs.words.first()
        column = docs.table["text"].combine_chunks()
        for row, words in word_chunks(column):
            texts.append(_without(words, gone[first[row] : first[row + words.texts]]))
        counts = docs.words.counts()
        made = {
            "text": pa.chunked_array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(np.bincount(docs.words.text[gone], minlength=len(counts)), pa.int64()),
        }
        return pa.table({c: made[c] if c in made else docs.table[c] for c in columns})

    return run


def _without(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``gone`` and the white space before each of them."""
    before = np.concatenate(([0], words.ends[:-1]))
    before = np.maximum(before, words.offsets[words.text])
    change = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(change, before[gone], 1)
    np.add.at(change, words.ends[gone], -1)
    stays = np.cumsum(change)[:-1] == 0
    offsets = np.concatenate(([0], np.cumsum(stays)))[words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(words.texts, pa.py_buffer(offsets), pa.py_buffer(words.data[stays]))


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that also occurs in a document with a smaller id.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``. Runs are judged on the
    texts as given, not on what is left of them.

    Returns one row per input row, with its columns: ``text`` is what is left,
    with its line breaks, and ``n_words`` and ``n_removed`` are added (columns of these
    names are replaced). A null text counts as empty and becomes so. A null ``doc_id``
    is larger than all others. Rows with equal ids remove nothing from each other.
    """
    block = (length + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    others = [F.col(f"`{c}`") for c in kept if c.lower() not in ("doc_id", "text")]
    # One column for all others, so that their names can't clash with those used here.
    rows = docs.select("doc_id", "text", F.struct(*others or [F.lit(0)]).alias("others")).withColumn("_row", F.xxhash64("doc_id", "text"))
    bundled = rows.withColumn("_bundle", bucket(bucket_count(size, _BUNDLE_BYTES), "_row"))
    texts = bundled.select("doc_id", "text", "_row", "_bundle")
    shares = 1 << (bucket_count(size, _SHARE_BYTES) - 1).bit_length()
    anchors = texts.groupBy("_bundle").applyInArrow(_probe(block, shares), _ENTRIES)
    hits = written(anchors.groupBy("share").applyInArrow(_shared, _ANSWERS), "anchor-hits")
    runs = texts.groupBy("_bundle").cogroup(hits.groupBy("bundle")).applyInArrow(_extend(block, length, shares), _ENTRIES)
    confirmed = written(runs.groupBy("share").applyInArrow(_earlier, _ANSWERS), "confirmed-runs")
    result = rows.drop("_row").withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    left = bundled.groupBy("_bundle").cogroup(hits.unionByName(confirmed).groupBy("bundle")).applyInArrow(
        _remove(block, length, result.columns), result.schema
    )
    own = [c if c.lower() in ("doc_id", "text") else F.col(f"others.`{c}`") for c in kept]
    return left.select(*own, "n_words", "n_removed")
