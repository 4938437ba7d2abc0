"""Threshold ladders that turn a measure into a label, and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each ladder is (comparison, [(threshold, label), ...], label when no rung matches).
# Rungs are tried in order and the first match wins; the labels are published values.
INCOME_LADDER = ("<", [(4000, "Low income"), (13000, "Lower-middle"), (40000, "Upper-middle")], "High income")
INCOME_UNKNOWN = "Unknown"
RESPONSE_SPEED_LADDER = (
    "<",
    [(60, "Fast (< 2 months)"), (120, "Moderate (2-4 months)"), (180, "Slow (4-6 months)")],
    "Very slow (> 6 months)",
)
SPREAD_TIER_LADDER = (
    ">=",
    [(10, "Explosive (≥10x in 14 days)"), (5, "Rapid (5-10x in 14 days)"), (2, "Moderate (2-5x in 14 days)")],
    "Slow (< 2x in 14 days)",
)
VULNERABILITY_LADDER = (">=", [(0.75, "Critical"), (0.50, "High"), (0.25, "Medium")], "Low")
SCORECARD_LADDER = (">=", [(75, "Excellent"), (50, "Good"), (25, "Poor")], "Critical")

CONTINENTS = ["Africa", "Asia", "Europe", "North America", "Oceania", "South America"]


def ladder_labels(ladder, null_label: str | None = None) -> list[str]:
    """Every label a ladder can give, in rung order."""
    labels = [label for _, label in ladder[1]] + [ladder[2]]
    return ([null_label] if null_label is not None else []) + labels


def bucketize(c: Column | str, ladder, null_label: str | None = None) -> Column:
    """Searched CASE over a ladder; a NULL input gives ``null_label`` if one is set.

    Without ``null_label`` a NULL falls through every rung to the default
    label, as a SQL searched CASE does.
    """
    col = F.col(c) if isinstance(c, str) else c
    op, rungs, default = ladder
    expr = None
    if null_label is not None:
        expr = F.when(col.isNull(), F.lit(null_label))
    for threshold, label in rungs:
        cond = col < threshold if op == "<" else col >= threshold
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Text hashed in place of a NULL key part (the placeholder of a widely used
# surrogate-key macro), so that keys with NULL parts stay stable and distinct.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str | Sequence[str]) -> Column:
    """Lower-case hex MD5 of the key columns joined by ``-``.

    For a single non-NULL text column this is the MD5 of its UTF-8 bytes.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    joined = texts[0] if len(texts) == 1 else F.concat_ws("-", *texts)
    return F.md5(joined)
