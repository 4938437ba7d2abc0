"""Small tables for the tests; all texts are made up."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "ke", "mi", "no", "ru", "ta", "so", "li") for b in ("la", "ne", "ro", "ti", "mu", "ck", "st", "pe")]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


def documents() -> list[tuple]:
    """(doc_id, text, source, kept): unrelated, equal and near-equal texts, and odd rows."""
    base = prose(1, 120)
    near = [*base[:60], "other", *base[61:]]
    passage = prose(2, 30)
    texts = [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (4, " ".join(prose(3, 80))),
        (5, " ".join([*prose(4, 40), *passage, *prose(5, 40)])), (6, "\n".join([*prose(6, 50), *passage])), (7, None), (8, ""),
        (9, " \t\n"), (10, "one two"), (11, "One  two"), (12, "é 日本 \x00 x"), (None, " ".join(base)), (None, None),
        (13, "a " * 3000), (14, " ".join(prose(7, 60))), (14, " ".join(prose(7, 60))), (15, " ".join(passage)),
    ]
    return [(i, t, None if i in (4, None) else f"s{i % 3}", "extra") for i, t in texts]


SCHEMA = "doc_id long, text string, source string, kept string"
