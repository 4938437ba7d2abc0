"""Conversations from quoted mail: each reply is linked to the message it quotes, and quotes are removed.

Lines that start with ``>`` signs are quotes, one level for each sign. Replies often
quote a part only, so texts are compared by passages: the sentences and the lines of each
paragraph, normalised and hashed. Every quoted passage, at any level, is looked up
among what earlier messages say at level zero, alone, together with the next passage, and
as part of a whole level. Each lookup names the latest such message. Of the messages
named, a reply answers the one that holds most of its quoted words.
Looking up goes span by span of the sending order, so a passage that a third of all messages
hold is dealt to as many tasks as there are spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.tables import written

#: Spans that the sending order is cut into, each with about as many messages.
SPANS = 200
_MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")
#: The line with which mail programs introduce a quote, such as "On Monday, A wrote:".
_INTRODUCTION = re.compile(r"^[^\n]{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)[^\n]{0,40}:\s*$", re.I)
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")


def quote_lines(text: str) -> list[tuple[int, str]]:
    """Quote level and content of each line, without the lines that only say who is quoted next."""
    lines: list[tuple[int, str]] = []
    before = 0
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if level > before:
            while lines and lines[-1][0] == before and not lines[-1][1].strip():
                lines.pop()
            if lines and lines[-1][0] == before and _INTRODUCTION.match(lines[-1][1]):
                lines.pop()
        lines.append((level, line[marks.end() :] if marks else line))
        before = level
    return lines


def _level(lines: list[tuple[int, str]], level: int) -> str:
    return "\n".join(line for at, line in lines if at == level).strip()


def split_levels(text: str) -> list[str]:
    """The text of each quote level, level zero (what the author wrote) first."""
    lines = quote_lines(text)
    return [_level(lines, level) for level in range(max((at for at, _ in lines), default=0) + 1)]


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def _key(*parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _passages(lines: list[tuple[int, str]]) -> tuple[list[tuple[int, int]], dict[tuple[int, int], tuple[int, int]]]:
    """(level, key) of each sentence in order, and the words of each distinct passage: as a sentence, and as a line."""
    order, words = [], {}
    for (level, some), paragraph in groupby(lines, lambda x: (x[0], bool(x[1].strip()))):
        if some:
            each = [_plain(line) for _, line in paragraph]
            sentences = _SENTENCE_END.split(" ".join(each))
            whole_lines, whole_sentences = set(each), set(sentences)
            keys = {x: _key(x) for x in whole_lines | whole_sentences}
            order += [(level, keys[x]) for x in sentences]
            for x, key in keys.items():
                known, n = words.get((level, key), (0, 0)), x.count(" ") + 1
                words[level, key] = (n if x in whole_sentences else known[0], n if x in whole_lines else known[1])
    return order, words


def _lookups(lines: list[tuple[int, str]], order: list[tuple[int, int]], words: dict[tuple[int, int], tuple[int, int]]) -> set[tuple[int, int]]:
    """(level, key) of all that is looked up: what is said at level zero, and quoted at the others.

    A key stands for the same text wherever its level lies.
    """
    found = set(words)
    levels = sorted({level for level, _ in words})
    whole: dict[int, str] = {level: _plain(_level(lines, level)) for level in levels}
    for level in levels:
        found |= {(level, _key("level", whole[level])), (level, _key("levels", whole[level], whole.get(level + 1, "")))}
        for (a, one), (b, two) in pairwise(order):
            if min(a, b) == level:
                found.add((level, _key("pair", a - level, one, b - level, two)))
        # Without the outer text, the pieces of an interrupted quote are neighbours again.
        order = [x for x in order if x[0] > level]
    return found


_PARSED = (
    "row long, message_id long, sent long, text string, whole long, lookups array<struct<level:int,key:long>>, "
    "held array<struct<level:int,key:long,sentence:int,line:int>>"
)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lookup = pa.list_(pa.struct({"level": pa.int32(), "key": pa.int64()}))
    holding = pa.list_(pa.struct({"level": pa.int32(), "key": pa.int64(), "sentence": pa.int32(), "line": pa.int32()}))
    for batch in batches:
        text, lookups, held = [], [], []
        for x in batch.column("text").to_pylist():
            lines = quote_lines(x or "")
            order, words = _passages(lines)
            text.append(_level(lines, 0))
            lookups.append([{"level": a, "key": k} for a, k in _lookups(lines, order, words)])
            held.append([{"level": a, "key": k, "sentence": n, "line": m} for (a, k), (n, m) in words.items()])
        whole = [_key("level", _plain(x)) for x in text]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("row", "message_id", "sent")], pa.array(text, pa.string()), pa.array(whole, pa.int64()),
             pa.array(lookups, lookup), pa.array(held, holding)],
            names=["row", "message_id", "sent", "text", "whole", "lookups", "held"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many quoted words of a reply its possible parent holds, and whether the parent's own text is quoted as a whole."""
    for batch in batches:
        shared, complete = [], []
        for r in batch.select(["level", "held", "lookups", "parent_held", "parent_whole"]).to_pylist():
            holds = {(x["level"] + r["level"], x["key"]) for x in r["parent_held"]}
            found = [x for x in r["held"] if (x["level"], x["key"]) in holds]
            # Sentences outlast new line breaks, and lines outlast cuts within a sentence.
            shared.append(max(sum(x["sentence"] for x in found), sum(x["line"] for x in found)))
            complete.append({"level": r["level"], "key": r["parent_whole"]} in r["lookups"])
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("row", "level", "sent", "parent_id")], pa.array(shared, pa.int64()), pa.array(complete, pa.bool_())],
            names=["row", "level", "sent", "parent_id", "shared", "complete"],
        )


def _answered(parsed: DataFrame) -> DataFrame:
    """(row, parent_id): the earlier message that holds most of what each row quotes."""
    cuts = sorted(set(parsed.approxQuantile("sent", [i / SPANS for i in range(1, SPANS)], 0.1 / SPANS)))
    span = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<long>"), lambda c: c < F.col("sent")))
    found = parsed.filter("message_id is not null and sent is not null").withColumn("span", span)
    found = found.select("row", "message_id", "sent", "span", F.inline("lookups"))
    said = F.max(F.when(F.col("level") == 0, F.struct("sent", "message_id", "row")))
    before = Window.partitionBy("key", "span").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    within = found.withColumn("inside", said.over(before)).filter("level > 0")
    # At most one row per span and passage.
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    latest = found.groupBy("key", "span").agg(said.alias("latest"))
    latest = latest.withColumn("outside", F.max("latest").over(earlier)).drop("latest")
    named = within.join(latest, ["key", "span"]).select("row", "level", F.coalesce("inside", "outside").alias("parent"))
    named = written(named.filter("parent is not null").distinct(), "possible-parents").select(
        "row", "level", F.col("parent.sent").alias("sent"), F.col("parent.message_id").alias("parent_id"), F.col("parent.row").alias("parent_row")
    )
    texts = parsed.select("row", "whole", "lookups", "held").dropDuplicates(["row"])
    parents = texts.select(F.col("row").alias("parent_row"), F.col("whole").alias("parent_whole"), F.col("held").alias("parent_held"))
    compared = named.join(parents, "parent_row").join(texts.drop("whole"), "row").mapInArrow(
        _compare, "row long, level int, sent long, parent_id long, shared long, complete boolean"
    )
    best = F.struct("shared", -F.col("level"), "complete", "sent", "parent_id")
    return compared.groupBy("row").agg(F.max_by("parent_id", best).alias("parent_id"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Build reply-ordered conversations from ``message_id``, ``sent`` (any order of sending, long) and ``text``.

    Returns one row per input row: ``message_id``, ``sent``, ``parent_id`` (the message it
    answers, or null), ``thread_id`` (the first message of its conversation), ``depth``
    (answers since then) and ``text`` without quotes. Sorted by thread, depth and sending
    order, a conversation reads from its start. Only earlier messages are answered: the one that
    holds most of the quoted words, else the one quoted at the outermost level, as a whole, or
    the latest. If the message quoted is missing, that may be one it quotes itself. Rows without an id or sending order are
    conversations of their own. Null texts count as empty, and nothing quotes those.
    Where an id repeats, the row sent first says which conversation it belongs to.
    """
    rows = messages.select(F.col("message_id").cast("long"), F.col("sent").cast("long"), "text")
    parsed = written(rows.withColumn("row", F.xxhash64("message_id", "sent", "text")).mapInArrow(_parse, _PARSED), "parsed-messages")
    linked = written(parsed.join(_answered(parsed), "row", "left").select("message_id", "sent", "text", "parent_id"), "replies")
    # Each round doubles how far a message sees towards the start of its conversation;
    # those that see it already take no part in later rounds.
    ends = linked.filter("message_id is not null").groupBy("message_id").agg(F.min(F.struct("sent", "parent_id"))["parent_id"].alias("up"))
    climbing = written(ends.filter("up is not null").withColumn("depth", F.lit(1)), "ancestors")
    arrived = climbing.limit(0)
    while not climbing.isEmpty():
        above = arrived.unionByName(climbing).select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        jumped = written(climbing.join(above, "up", "left").select(
            "message_id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        ), "ancestors")
        arrived = arrived.unionByName(jumped.filter("not moved").drop("moved"))
        climbing = jumped.filter("moved").drop("moved")
    ends = arrived
    return linked.join(ends, "message_id", "left").select(
        "message_id", "sent", "parent_id", F.coalesce("up", "message_id").alias("thread_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "text",
    )
