"""Operators on documents, against plain versions of their definitions."""

from __future__ import annotations

import re
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken

sys.path.insert(0, str(Path(__file__).parent))
from rows import SCHEMA, documents, prose

from epipanel.llm.byte_bpe import SPLIT, decode, default_vocabulary, encode, merge_bytes, read_ranks
from epipanel.llm.mixing import cheapest_flow, mix_sources, weighted_targets
from epipanel.llm.near_duplicates import exact_groups, near_duplicate_groups
from epipanel.llm.repetition import longest_repeats, repetition_rules
from epipanel.llm.substring_dedup import remove_repeated_passages
from epipanel.llm.toxicity import fit_toxicity, toxicity_scores

FIND = re.compile(r"[^\x20\x09-\x0D]+").findall


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def shingles(text: str | None) -> set:
    words = FIND(lower(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    rows = documents()
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0]), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("seed", [564, 2257, 2653])
def test_similar_texts_with_unlike_sketches_are_linked(spark, seed):
    # 112 of 148 runs are shared, but only 11 of the 24 smallest.
    one = prose(seed, 134)
    rows = [(1, " ".join(one)), (2, " ".join([*one[:116], *prose(seed + 100_000, 18)]))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [1, 1]


def test_large_groups_are_compared_in_parts(spark):
    # A group of near copies, one of which ties in a chain that leads away from them, and texts that share a passage only.
    base, chain = prose(8, 120), prose(9, 120)
    near = [[*base[: i % 110], f"other{i}", *base[i % 110 + 1 :]] for i in range(60)]
    away = [[*base[k * 8 :], *chain[: k * 8]] for k in range(12)]
    apart = [[*base[:70], *prose(100 + i, 70)] for i in range(20)]
    rows = [(i, " ".join(t)) for i, t in enumerate([*near, *away, *apart])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 20
    for block in (3, 25):
        found = near_duplicate_groups(docs, block=block).collect()
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_links_over_several_steps():
    # Each set is similar to the next one only.
    sets = [np.arange(i * 10, i * 10 + 100).astype(np.uint64) for i in range(6)] + [np.arange(900, 950).astype(np.uint64)]
    assert exact_groups(sets, 75).tolist() == [0, 0, 0, 0, 0, 0, 6]
    assert exact_groups(sets, 90).tolist() == list(range(7))


def test_repeated_passages_match_a_scan(docs):
    rows = documents()
    first: dict[tuple, float] = {}
    words = [FIND(r[1] or "") for r in rows]
    ids = [float("inf") if r[0] is None else r[0] for r in rows]
    for i, w in zip(ids, words, strict=True):
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    expected = Counter()
    for r, i, w in zip(rows, ids, words, strict=True):
        gone = {k + n for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for n in range(13)}
        expected[r[0], len(w), len(gone), tuple(x for k, x in enumerate(w) if k not in gone), r[3]] += 1
    found = remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, tuple(FIND(r.text or "")), r.kept) for r in found) == expected


def test_longest_repeats_match_a_scan():
    draw = np.random.default_rng(5)
    for _ in range(100):
        n = int(draw.integers(1, 30))
        text, word = np.sort(draw.integers(0, 3, n)), draw.integers(0, 3, n).astype(np.uint64)
        seen = list(zip(text.tolist(), word.tolist(), strict=True))
        def common(i, j):
            k = 0
            while max(i, j) + k < n and seen[i + k] == seen[j + k] and text[i + k] == text[i]:
                k += 1
            return k
        expected = [max((common(i, j) for j in range(n) if j != i and text[i] == text[j]), default=0) for i in range(n)]
        assert longest_repeats(text, word).tolist() == expected


def test_repetition_verdicts(spark):
    calm, line = " ".join(prose(8, 200)), " ".join(prose(9, 30))
    rows = [(1, calm), (2, "\n".join([line] * 5)), (3, None), (4, "# $ x"), (5, f"{calm} {line} {' '.join(prose(10, 60))} {line}")]
    found = {r.doc_id: r for r in repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and not found[1].base_failed
    assert found[2].base_failed and found[2].n_dup_lines == 4 and found[2].longest_repeat == 120
    assert found[3].base_failed and found[3].n_words == 0
    assert (found[4].n_words, found[4].word_chars, found[4].n_symbols) == (3, 3, 2)
    assert not found[5].base_failed and not found[5].kept and found[5].covered_words == 60


def test_tokens_match_another_encoder_and_decode(docs):
    ranks = read_ranks(default_vocabulary())
    other = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == len(documents())
    for r in rows:
        assert list(r.ids) == other.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    word = "".join(prose(11, 40)).encode()
    assert merge_bytes(word, ranks, 2) == merge_bytes(word, ranks, 10_000) == other.encode_ordinary(word.decode())


def test_targets_stop_at_twice_the_source():
    assert weighted_targets({"b": 100, "a": 10, None: 100}) == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}
    assert weighted_targets({}) == {}


def test_flow_repeats_only_when_needed():
    # "both" can serve either quota; repeating it costs more than the words that are left elsewhere.
    supply = [(("a",), 10), (("a", "b"), 10), (("b",), 10)]
    assert cheapest_flow(supply, {"a": 15, "b": 15}, 2) == [10, 10, 10]
    assert sum(cheapest_flow(supply, {"a": 100, "b": 0}, 2)) == 40


def test_mix_comes_near_its_quotas(spark):
    rows = [(i, [f"s{i % 3}"], 50 + i % 7, i * 2654435761 % 2**63 * (-1) ** i) for i in range(3000)] + [(-1, None, 5, 1), (-2, ["s0"], 0, 2)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, sources array<string>, size long, order long"), {"s0": 20_000, "s1": 90_000, "s2": 0})
    taken = Counter()
    for r in mixed.collect():
        assert 0 <= r.copies <= 2
        taken[r.sources and r.sources[0]] += r.copies * r.size
    assert abs(taken["s0"] - 20_000) < 60 and abs(taken["s1"] - 90_000) < 60 and not taken["s2"] and not taken[None]


def test_toxicity_is_learnt_from_text(spark):
    # Made-up words stand for insults.
    rows = [(i, " ".join([*prose(i, 40), *(["zzgrob", "vexkuld"] if i % 4 == 0 else [])]), 1 if i % 4 == 0 else 0) for i in range(400)]
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*[(i, x) for i, _, x in rows if i % 5], (None, 1), (7, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(x) for i, _, x in rows if i % 5 == 0)
    assert scores[1000] == scores[1001] < 0.5
    unlabelled = fit_toxicity(docs, labels.filter("false"))
    assert {round(r.score, 3) for r in toxicity_scores(docs, unlabelled).collect()} == {0.333}


def test_empty_tables(nothing):
    ranks = read_ranks(default_vocabulary())
    for result in (near_duplicate_groups(nothing), remove_repeated_passages(nothing), repetition_rules(nothing), encode(nothing, ranks)):
        assert result.count() == 0
