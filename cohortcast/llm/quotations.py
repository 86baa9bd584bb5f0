"""Conversations from messages that quote one another.

Mail and forum replies repeat what they answer behind quote marks. The quoted passages are
hashed, traced to the latest earlier messages that wrote them, and give each reply its parent; messages
linked by replies form a conversation, from which the quotes are dropped.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.operators.components import connected_components
from cohortcast.llm.rows import append_columns
from cohortcast.sources.locations import materialize

_MARKS = re.compile(r"(?:[ \t]?>)+")
#: The line by which mail programs introduce a quote, in English, German, French and Spanish.
_INTRODUCTION = re.compile(r"(?:\bwrote|\bschrieb\b.*|\ba écrit|\bescribió)\s*:\s*$", re.I)


#: How the first line of an introduction starts that a mail program broke in two.
_OPENING = re.compile(r"(?:On|Am|Le|El)\b.*\d.*[^.!?]$")


def _introduction_lines(lines: list[str]) -> int:
    """How many of the last lines introduce the quote that follows: one, two if it was broken, or none."""
    last = _INTRODUCTION.search(lines[-1])
    if len(lines) == 1:
        return int(bool(last))
    if last:
        return 2 if last.start() == 0 or _OPENING.match(lines[-2]) else 1
    return 2 if _OPENING.match(lines[-2]) and _INTRODUCTION.search(" ".join(lines[-2:])) else 0


def quote_levels(text: str) -> list[tuple[int, str]]:
    """The passages of a message with their quote level, 0 for its own words.

    A passage is a stretch of lines of one level without a blank line; introductions of quotes
    belong to none. Line breaks inside a passage stay.
    """
    passages: list[tuple[int, list[str]]] = []
    fresh = True
    for line in text.splitlines():
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        line = line[marks.end() :] if marks else line
        if not line.strip():
            fresh = True
            continue
        if passages and level > passages[-1][0] and (n := _introduction_lines(passages[-1][1])):
            del passages[-1][1][-n:]
            if not passages[-1][1]:
                passages.pop()
        if fresh or not passages or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(line.strip())
        fresh = False
    return [(level, "\n".join(lines)) for level, lines in passages]


def passage_hash(passage: str) -> int:
    """Equal for passages that differ only in case, spacing and line breaks; a signed long."""
    value = xxhash.xxh3_64_intdigest(" ".join(passage.casefold().split()).encode())
    return value - (1 << 64 if value >> 63 else 0)


def _origins(passages: DataFrame) -> DataFrame:
    """The quotes among ``passages`` that an earlier message wrote, with ``origin``, the latest such
    message, and ``writers``, their number.

    Passages are sorted by hash and id over all tasks, so one that very many messages share lies in
    several parts. Each part is searched by itself; what the parts before hold of a passage is added.
    """
    ordered = passages.orderBy("hash", "id").withColumn("part", F.spark_partition_id())
    placed = materialize(ordered, "passages").withColumn("own", F.when(F.col("level") == 0, F.col("id")))
    # quotes come before the own words of the same message, which are no origin of theirs
    above = Window.partitionBy("hash", "part").orderBy("id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumns({"last": F.max("own").over(above), "n": F.count("own").over(above)}).where("level > 0")
    parts = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = placed.groupBy("hash", "part").agg(F.max("own").alias("last"), F.count("own").alias("n"))
    # at most one passage goes on from one part to the next, so these are fewer than the parts
    before = held.select("hash", "part", F.max("last").over(parts).alias("last_before"), F.sum("n").over(parts).alias("n_before"))
    return (
        found.join(F.broadcast(before.where("last_before is not null")), ["hash", "part"], "left")
        .select("id", "level", "hash", "chars", F.coalesce("last", "last_before").alias("origin"), (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("writers"))
        .where("origin is not null")
    )


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``conversation_id``, ``parent_id``, ``n_quotes`` and ``text`` without quotes.

    Ids must grow with time. A quoted passage comes from the latest earlier message that has it as
    its own words. The parent of a reply is the message that its outermost quotes lead to, by the
    passage that the fewest earlier messages wrote where they lead to several, then by the longest;
    so a greeting that many messages share decides only if nothing rarer is quoted. ``conversation_id`` is the smallest id of the conversation,
    and the ids order it so that every reply follows what it answers. A message that quotes
    nothing known has no parent. Null texts are empty; rows without an id are conversations of
    their own with a null id; of repeated ids every row is returned, under one conversation.
    """
    quote = T.StructType([T.StructField("level", T.LongType()), T.StructField("hash", T.LongType()), T.StructField("chars", T.LongType())])
    fields = T.StructType([T.StructField("text", T.StringType()), T.StructField("quotes", T.ArrayType(quote))])

    def start():
        def one(text):
            passages = quote_levels((text or b"").decode())
            own = "\n\n".join(p for level, p in passages if not level)
            return own, [(level, passage_hash(p), len(p)) for level, p in passages]

        return lambda texts: list(zip(*map(one, texts))) or [[], []]

    plain = messages.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parsed = materialize(append_columns(plain, "text", fields, start, ["id"]), "messages")
    passages = parsed.where("id is not null").select("id", F.explode("quotes").alias("q")).select("id", "q.*").distinct()
    parents = materialize(
        _origins(passages).groupBy("id")
        .agg(F.min_by("origin", F.struct("level", "writers", -F.col("chars"), "hash")).alias("parent_id")),
        "replies",
    )
    conversations = connected_components(parents.select(F.col("id").alias("a"), F.col("parent_id").alias("b")))
    return (
        parsed.join(parents, "id", "left").join(conversations, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("component", "id").alias("conversation_id"),
            "parent_id",
            F.size(F.filter("quotes", lambda q: q["level"] > 0)).cast("long").alias("n_quotes"),
            "text",
        )
    )
