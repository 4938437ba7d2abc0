"""Data checks. Each returns the violating rows; an empty result is a pass.

Row-level checks of one table are evaluated together in a single aggregate
pass where possible, so checking a table costs one scan, not one per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.filter(cond)


def check_unique(df: DataFrame, columns: Sequence[str], count_col: str = "n") -> DataFrame:
    """Value combinations of ``columns`` that occur more than once, with their count.

    Combinations with a NULL part are not reported. The count is a
    partial-then-final aggregate, so a value held by many rows is combined
    map-side before the shuffle.
    """
    not_null = None
    for c in columns:
        not_null = F.col(c).isNotNull() if not_null is None else not_null & F.col(c).isNotNull()
    return (
        df.filter(not_null)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str], count_col: str = "n") -> DataFrame:
    """Non-NULL values of ``column`` outside ``accepted``, with their count (exact, case-sensitive)."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str, count_col: str = "n", weight: str | None = None
) -> DataFrame:
    """Non-NULL child keys without a parent row, with the number of child rows holding each.

    A row of ``child`` stands for as many rows as its ``weight`` column says, if one is named.

    The child keys are counted first, so the anti-join sees one row per
    distinct key rather than every child row.
    """
    keys = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_key"))
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias(count_col))
    )
    parents = parent.select(F.col(field).alias("_key")).filter(F.col("_key").isNotNull())
    return keys.join(parents, "_key", "left_anti").withColumnRenamed("_key", column)


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL predicate passes."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


@dataclass(frozen=True)
class Rule:
    """A load rule: ``violation`` is true on an offending row."""

    name: str
    violation: Column


def not_null_rule(column: str) -> Rule:
    return Rule(f"{column}_not_null", F.col(column).isNull())


def max_length_rule(column: str, limit: int) -> Rule:
    """Text longer than ``limit`` characters (Unicode code points)."""
    return Rule(f"{column}_max_{limit}", F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False)))


def non_negative_rule(column: str) -> Rule:
    """Negative values offend; NULL passes."""
    return Rule(f"{column}_non_negative", F.coalesce(F.col(column) < 0, F.lit(False)))


def country_load_rules() -> list[Rule]:
    """Rules a country load must meet: keys present, name lengths, no negative daily counts."""
    return [
        not_null_rule("location"),
        not_null_rule("date"),
        max_length_rule("location", 100),
        max_length_rule("continent", 50),
        non_negative_rule("new_cases"),
        non_negative_rule("new_deaths"),
    ]


def state_load_rules() -> list[Rule]:
    """Rules a state load must meet: keys present, codes of at most five characters."""
    return [
        not_null_rule("state"),
        not_null_rule("date"),
        max_length_rule("state", 5),
    ]


def refuse_broken_rows(df: DataFrame, rules: list[Rule], table: str) -> DataFrame:
    """The same rows, lazily; reading fails on the first one that breaks a rule."""
    broken = F.coalesce(*[F.when(r.violation, F.lit(r.name)) for r in rules])
    checked = F.when(broken.isNotNull(), F.raise_error(F.concat(F.lit(f"load of {table} refused: "), broken)))
    # A filter (not a dropped column, which the optimizer would prune) keeps
    # the check evaluated on every row; it never removes a row.
    return df.filter(checked.isNull())


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Offending rows per rule, all rules in one aggregate pass (returns one small row)."""
    row = df.agg(*[F.count_if(r.violation).alias(r.name) for r in rules]).first()
    return {r.name: int(row[r.name]) for r in rules}


def violation_report(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """The rule counts as rows ``(table_name, rule, violations)``, zeros included, lazily."""
    counts = df.agg(*[F.count_if(r.violation).alias(r.name) for r in rules])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(r.name).cast("long").alias("violations")) for r in rules
    ]))
    return counts.select(F.lit(table_name).alias("table_name"), stacked.alias("v")).select(
        "table_name", "v.rule", "v.violations"
    )


class LoadRefused(RuntimeError):
    """A load broke its rules; nothing was published."""

    def __init__(self, table_name: str, counts: dict[str, int]):
        self.table_name = table_name
        self.counts = counts
        broken = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"load of {table_name} refused: {broken}")


def null_profile(df: DataFrame, columns: Sequence[str], total_col: str = "total_rows") -> DataFrame:
    """Row total and NULL count per column, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias(total_col),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )


def load_profile(df: DataFrame, table_name: str, entity: str, date: str) -> DataFrame:
    """Rows, columns, distinct entities and date range of a load, as one row."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("long").alias("n_cols"),
        F.count_distinct(F.col(entity)).alias("n_entities"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
    )


def approx_load_profile(df: DataFrame, entity: str, date: str, rsd: float = 0.01) -> DataFrame:
    """Like :func:`load_profile` but with HyperLogLog++ distinct counts.

    Exact distinct counts of a very large load need a shuffle of every
    distinct value; the sketches merge map-side and stay a few kilobytes.
    ``rsd`` is the target relative standard deviation of the estimates.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("long").alias("n_cols"),
        F.approx_count_distinct(F.col(entity), rsd).alias("approx_locations"),
        F.approx_count_distinct(F.struct(F.col(entity), F.col(date)), rsd).alias("approx_location_days"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
    )
