"""Conversations rebuilt from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, and what that answered behind ``>>``. Every
quoted sentence is looked up among the sentences that messages wrote themselves, which shows the
message it came from. The links make reply trees, and the quotes can go. All steps are built-in
functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import Scratch

def _lines(text: Column) -> Column:
    """The lines of a message with their quote level, without the marks."""
    def line(x: Column) -> Column:
        bare = F.ltrim(x, F.lit("> \t"))
        marks = F.left(x, F.length(x) - F.length(bare))
        level = F.length(marks) - F.length(F.replace(marks, F.lit(">")))
        return F.struct(level.alias("level"), F.when(level > 0, bare).otherwise(x).alias("body"))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), line)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once, however often it is named."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _sentences(lines: Column, level: Column) -> Column:
    """The sentences at one level in lower case, whatever the lines they were broken into."""
    text = F.lower(F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["body"]), " "))
    for blank in "\t\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    # Patterns are slow, and few texts hold runs of blanks.
    text = _let(text, lambda t: F.when(F.contains(t, F.lit("  ")), F.regexp_replace(t, " +", " ")).otherwise(t))
    for end in ".!?。！？":
        text = F.replace(text, F.lit(end + " "), F.lit(end + "\n"))
    return F.filter(F.transform(F.split(text, "\n"), F.trim), lambda s: s != "")


def _by_level(lines: Column) -> Column:
    """Each quote level with its sentences and a hash of those quoted a level deeper."""
    levels = F.reverse(F.array_sort(F.array_distinct(F.transform(lines, lambda x: x["level"]))))

    def add(done: Column, level: Column) -> Column:
        deeper = F.get(done, F.size(done) - 1)
        context = F.xxhash64(F.when(deeper["level"] == level + 1, deeper["sentences"]))
        return F.concat(done, F.array(F.struct(level.alias("level"), context.alias("context"), _sentences(lines, level).alias("sentences"))))
    return F.aggregate(levels, F.array().cast("array<struct<level: int, context: bigint, sentences: array<string>>>"), add)


def _own_text(lines: Column) -> Column:
    """What the author wrote: no quotes, and no line that introduces one (``... wrote:``)."""
    own = F.filter(lines, lambda x, i: (x["level"] == 0) & ~(
        F.endswith(F.rtrim(x["body"], F.lit(" \t\r")), F.lit(":")) & (F.coalesce(F.get(lines, i + 1)["level"], F.lit(0)) > 0)))
    return F.btrim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), F.lit(" \t\r\n"))


def quoted_sources(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """(message_id, level, source): the message that each quote level of a message comes from.

    A sentence belongs to the first message that wrote it above the same quote, as what is quoted a
    level deeper tells equal messages apart; without such a message, to the first that wrote it. The
    source is the one with the most quoted text. ``lines`` has message_id and the lines.
    """
    passages = (lines.where("message_id is not null").select("message_id", F.inline(_by_level(F.col("lines"))))
                .select("message_id", "level", "context", F.explode("sentences").alias("sentence"))
                .select("message_id", "level", "context", F.xxhash64("sentence").alias("passage"), F.length("sentence").alias("size")))
    passages = scratch.save(passages, "passages")
    written = passages.where("level = 0").groupBy("passage", "context").agg(F.min("message_id").alias("writer"))
    first = written.groupBy("passage").agg(F.min("writer").alias("first")).hint("rebalance")
    found = (passages.where("level > 0").join(first, "passage").where("first < message_id")
             .join(written.hint("rebalance"), ["passage", "context"], "left")
             .withColumn("source", F.when(F.col("writer") < F.col("message_id"), F.col("writer")).otherwise(F.col("first"))))
    shared = found.groupBy("message_id", "level", "source").agg(F.sum("size").alias("size"))
    return shared.groupBy("message_id", "level").agg(F.max_by("source", F.struct("size", -F.col("source"))).alias("source"))


def reply_links(sources: DataFrame) -> DataFrame:
    """(message_id, parent_id): what each message answers, from its own quotes or those of others.

    When a message quotes a second one at one level and a third at the next, the second answered
    the third, even if it quoted nothing itself. The closest level wins, then the latest parent.
    """
    chain = sources.groupBy("message_id").agg(F.sort_array(F.collect_list(F.struct("level", "source"))).alias("chain"))
    whole = F.concat(F.array(F.struct(F.lit(0).alias("level"), F.col("message_id").alias("source"))), "chain")
    steps = F.transform("chain", lambda x, i: F.struct(
        F.get(F.col("whole"), i)["source"].alias("message_id"), (x["level"] - F.get(F.col("whole"), i)["level"]).alias("gap"),
        x["source"].alias("parent_id")))
    links = chain.withColumn("whole", whole).select(F.inline(steps)).where("parent_id < message_id")
    return links.groupBy("message_id").agg(F.min_by("parent_id", F.struct("gap", -F.col("parent_id"))).alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Per row of ``messages`` (message_id, author, text): conversation_id, turn, message_id,
    parent_id, author and text without quotes.

    Ids grow with the time of sending. ``conversation_id`` is the message that a thread began with,
    ``turn`` the number of answers between the two, so order by turn and message_id puts every
    message behind the one it answers. Messages that quote nothing known, or have no id, begin
    a conversation. Null texts are empty; repeated rows are each returned, an empty table gives no
    rows, other columns are not read. Equal messages that quote the same count as one original, the
    first of them.
    """
    scratch = Scratch(messages.sparkSession, "quotations")
    lines = messages.select("message_id", "author", _lines(F.col("text")).alias("lines"))
    parents = scratch.save(reply_links(quoted_sources(lines.select("message_id", "lines"), scratch)), "parents")
    # Each round doubles the distance to the ancestor known, so long threads need few rounds, and
    # only messages whose ancestor may itself be an answer take part in the next.
    known = parents.select("message_id", F.col("parent_id").alias("ancestor"), F.lit(1).cast("long").alias("turn"), F.lit(True).alias("open"))
    while not known.where("open").isEmpty():
        further = known.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("beyond"), F.col("turn").alias("more"))
        moved = known.where("open").join(further, "ancestor", "left").select(
            "message_id", F.coalesce("beyond", "ancestor").alias("ancestor"), (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"),
            F.col("beyond").isNotNull().alias("open"))
        known = scratch.save(known.where("not open").union(moved), "ancestors")
    placed = known.join(parents, "message_id").select("message_id", "ancestor", "turn", "parent_id")
    return (lines.select("message_id", "author", _own_text(F.col("lines")).alias("text")).join(placed, "message_id", "left")
            .select(F.coalesce("ancestor", "message_id").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"),
                    "message_id", "parent_id", "author", "text"))
