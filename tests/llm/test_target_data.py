"""Benchmark overlap, importance resampling and whitening, against plain versions of their definitions."""

from __future__ import annotations

import math
import re
import sys
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from rows import SCHEMA, documents, prose

from epipanel.llm import queries
from epipanel.llm.decontamination import benchmark_overlap
from epipanel.llm.resampling import bucket_gains, radix_sorted, resample, word_buckets
from epipanel.llm.whitening import bidiagonal_basis, fit_whitening, on_grid, whitened
from epipanel.llm.words import PUNCTUATION, split_words

FIND = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall


def words(text: str | None) -> list[str]:
    return FIND("".join(c.lower() if c.isascii() else c for c in text or ""))


# Made-up benchmark items: a shared passage, a copy of it, short ones, one word, none, and odd ids.
ITEMS = [
    (1, " ".join(prose(2, 30))), (2, ", ".join(prose(2, 30)).upper()), (10, " ".join([*prose(9, 8), *prose(2, 30)[:12]])),
    (3, "One-two"), (4, "日本"), (5, None), (6, " ?! "), (None, " ".join(prose(4, 40)[3:12])), (7, "a " * 15), (8, "nowhere at all"),
]


def overlap(text: str | None, items: list[tuple]) -> tuple:
    """Hit word positions and items by looking at every window of every item."""
    mine, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        n = min(10, len(theirs))
        windows = {tuple(theirs[k : k + n]) for k in range(len(theirs) - n + 1)} if n else set()
        for k in range(len(mine) - n + 1):
            if tuple(mine[k : k + n]) in windows:
                hit |= set(range(k, k + n))
                found.add("" if item is None else str(item))
    return len(mine), hit, sorted(found)


def test_benchmark_overlap_matches_all_windows(spark):
    rows = documents()
    docs = spark.createDataFrame([(*r, "id", "text") for r in rows], SCHEMA + ", id_hash string, text_hash string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = benchmark_overlap(docs, items).collect()
    got = Counter(
        (r["doc_id"], r["text"], r["id_hash"], r["n_words"], r["n_hit"], tuple(r["item_ids"]),
         tuple(k for s in r["spans"] for k in range(s["begin"], s["end"]))) for r in found
    )
    expected = Counter()
    for i, text, *_ in rows:
        n, hit, ids = overlap(text, ITEMS)
        expected[i, text, "id", n, len(hit), tuple(ids), tuple(sorted(hit))] += 1
    assert got == expected
    assert any(r["n_hit"] for r in found) and any(r["n_words"] and not r["n_hit"] for r in found)


def test_every_shared_window_is_found(spark):
    rows = [(i, " ".join([*prose(100 + i, 25), *prose(2, 30)[i : i + 10], *prose(200 + i, 25)])) for i in range(20)]
    found = benchmark_overlap(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(ITEMS[:1], "item_id long, text string"))
    assert {r["doc_id"]: r["n_hit"] for r in found.collect()} == {i: len(overlap(t, ITEMS[:1])[1]) for i, t in rows}


def test_word_buckets_are_checksums():
    text = "a bc né " + "x" * 200 + " 日本 q1 " + "y" * 64
    data = np.frombuffer(text.encode(), np.uint8)
    found = word_buckets(split_words(data, np.array([0, len(data)]), lower=True, gaps=PUNCTUATION), 10_000)
    assert found.tolist() == [zlib.crc32(w.encode()) % 10_000 for w in text.split()]


def test_resampling_matches_its_formula(spark):
    rows = [(i, " ".join(prose(i, 10 + i % 40)), "x") for i in range(150)] + [(None, " ".join(prose(5, 45)), "x"), (900, None, "x")]
    target = [(" ".join(prose(3, 90)),), (None,)]
    found = resample(
        spark.createDataFrame(rows, "doc_id long, text string, rank string"), spark.createDataFrame(target, "text string"), percent=30
    ).collect()
    held = [[zlib.crc32(w.encode()) % 10_000 for w in words(r[1])] for r in rows]
    corpus = Counter(b for h in held for b in h)
    wanted = Counter(zlib.crc32(w.encode()) % 10_000 for w in words(target[0][0]))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in corpus}
    scored = []
    for (i, *_), h in zip(rows, held, strict=True):
        weight = sum(gain[b] for b in h) // len(h) if h else 0
        drawn = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(h), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {r: k + 1 for k, r in enumerate(able[: len(able) * 30 // 100])}
    assert Counter(map(tuple, found)) == Counter((*r, rank.get(r)) for r in scored)


def test_gains_favour_the_target():
    gains = bucket_gains(np.array([9, 0, 5]), np.array([0, 9, 5]))
    assert gains[0] < gains[2] < gains[1]


@pytest.mark.parametrize("ids", [[5, -3, 5, 9, 0, 1 << 40], [-(1 << 63), (1 << 63) - 1, 0, -1, 7, 7], [4] * 6])
def test_radix_sort_orders_whole_numbers(spark, ids):
    rows = [(i % 2 - 1, v) for i, v in enumerate(ids)]
    found = radix_sorted(spark.createDataFrame(rows, "a long, b long").repartition(3), ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in sorted(found, key=lambda r: r["place"])] == sorted(rows)


def test_whitening_matches_a_dense_decomposition(spark):
    random = np.random.default_rng(7)
    made = random.normal(size=(300, 12)) @ np.diag(np.linspace(0.1, 3, 12)) @ random.normal(size=(12, 12))
    odd = [None, [], [1.0] * 5, [float("nan")] * 12, [None] * 12, [float("inf")] * 12]  # all left out
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    vectors = on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string"))
    fitted = fit_whitening(vectors, 5)
    found = sorted(whitened(vectors, fitted).collect())
    x = np.floor(made * 64).astype(np.int64) + 1_000_000
    distance = len(x) * x - x.sum(axis=0)
    values, sides = np.linalg.eigh((distance / len(x)).T @ (distance / len(x)) / len(x))
    expected = distance / len(x) @ sides[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([r["whitened"] for r in found])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert [int(r["deviation"]) for r in found] == (distance**2).sum(axis=1).tolist()
    assert np.allclose(fitted.explained, values[::-1][:5] / values.sum()) and fitted.identity_error < 1e-9


def test_equal_and_missing_directions():
    """Repeated singular values and directions without variance."""
    x = np.diag([3.0, 3.0, 3.0, 1.0, 0.0, 0.0])
    values, found = bidiagonal_basis(lambda p: (float((x @ p) @ (x @ p)), x.T @ (x @ p)), 6, 6)
    assert np.allclose(values, [3, 3, 3, 1]) and np.allclose(found.T @ found, np.eye(4))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(docs, items).count() == 0
    full = spark.createDataFrame(documents(), SCHEMA)
    assert {r["n_hit"] for r in benchmark_overlap(full, items).collect()} == {0}
    assert resample(docs, items).count() == 0
    for rows in ([], [(1, [1.0, 2.0])]):
        vectors = on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        assert [r["whitened"] for r in whitened(vectors, fit_whitening(vectors)).collect()] == [[]] * len(rows)


def test_registered_columns(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = queries.benchmark_passages(spark, folder).collect()
    assert all(len(r["items_sha256"]) == 64 and r["contaminated"] == (r["n_hit"] > 0) == (r["n_items"] > 0) for r in found)
    white = queries.whitened_embeddings(spark, folder).toPandas()
    assert set(white["component"]) == set(range(1, 33)) and white["identity_error"].max() < 1e-4
