"""Rebuild conversations from messages that quote each other.

Lines that start with ``>`` quote another message, ``>>`` what that one
quoted, and so on.  A message answers the one whose whole text it quotes.
Where several messages have that text, what they quoted themselves, level by
level, tells them apart, and then time: the latest one before the answer
counts.  Quotes of less than a whole message are looked up by paragraph and by
line, as answers may stand between quoted lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.checkpoints import materialize

QUOTE = r"^(?:[ \t]*>)+"
#: Introduces a quotation and belongs to no message.
ATTRIBUTION = r"(?i)^[ \t>]*on .*wrote:[ \t\r]*$"
#: Parts of the id range; only a key's rows of one part meet in a window.
SLICES = 256


def _lines(text: str) -> Column:
    """Each line with its quote level, and its text in lower case with single spaces."""

    def line(raw: Column) -> Column:
        marks = F.regexp_replace(F.regexp_extract(raw, QUOTE, 0), "[^>]", "")
        plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace(raw, QUOTE, ""), r"\s+", " ")))
        return F.struct(F.length(marks).alias("level"), plain.alias("plain"), raw.alias("raw"))

    return F.transform(F.filter(F.split(text, "\n"), lambda raw: ~raw.rlike(ATTRIBUTION)), line)


def _levels() -> Column:
    """The hashed text of each quote level that has any, from the message's own on."""
    filled = F.filter("_lines", lambda line: line["plain"] != "")

    def whole(level: Column) -> Column:
        own = F.filter(filled, lambda line: line["level"] == level)
        return F.struct(level.alias("level"), F.xxhash64(F.array_join(own["plain"], " ")).alias("hash"))

    return F.transform(F.array_sort(F.array_distinct(filled["level"])), whole)


def _parts() -> Column:
    """Lines and paragraphs with their level and length.

    A paragraph is a run of lines of one level without an empty one, so it is
    found again where its lines are broken elsewhere.
    """

    def joined(line: Column, i: Column) -> Column:
        before = F.get("_lines", i - 1)
        runs_on = (before["level"] == line["level"]) & (before["plain"] != "") & (line["plain"] != "")
        start = F.concat(F.lit("\n"), line["level"].cast("string"), F.lit("\t"))
        return F.concat(F.when(runs_on, " ").otherwise(start), line["plain"])

    lines = F.transform("_lines", lambda line: F.concat_ws("\t", line["level"].cast("string"), line["plain"]))
    paragraphs = F.split(F.array_join(F.transform("_lines", joined), ""), "\n")
    filled = F.filter(F.array_distinct(F.concat(lines, paragraphs)), lambda part: part.rlike("\t."))

    def part(text: Column) -> Column:
        plain = F.substring_index(text, "\t", -1)
        return F.struct(
            F.substring_index(text, "\t", 1).cast("int").alias("level"), F.length(plain).alias("size"),
            F.xxhash64(plain).alias("key"),
        )

    return F.transform(filled, part)


def _contexts(levels: Column) -> Column:
    """Keys for the first level's text alone, with the next level's, and so on; the last one for nothing more."""
    hashes = F.concat(levels["hash"], F.array(F.lit(0).cast("long")))
    return F.explode(F.transform(F.sequence(F.lit(1), F.size(hashes)), lambda n: F.struct(
        n.alias("rank"), F.xxhash64(F.slice(hashes, F.lit(1), n)).alias("key"))))


def _latest_before(known: DataFrame, asked: DataFrame, bounds: list[int]) -> DataFrame:
    """``asked`` with ``found``: the latest message before each that ``known`` has under its key.

    Both have key and message_id.  ``bounds`` cut the id range into slices, and
    each slice of a key starts from the latest message of the slices before it,
    so that a common key spreads over tasks.  Rows that find nothing are left out.
    """
    rows = known.select("key", "message_id", F.col("message_id").alias("own")).unionByName(
        asked.withColumn("own", F.lit(None).cast("long")), allowMissingColumns=True
    ).withColumn("slice", F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b <= F.col("message_id"))))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("key", "slice").agg(F.max("own").alias("last")).select(
        "key", "slice", F.max("last").over(earlier).alias("start"))
    # Questions come first among equal ids, so that no message finds itself.
    inside = (
        Window.partitionBy("key", "slice").orderBy("message_id", F.col("own").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("near", F.max("own").over(inside)).where("own IS NULL").join(starts, ["key", "slice"])
        .select(*asked.columns, F.coalesce("near", "start").alias("found")).where("found IS NOT NULL")
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """message_id, reply_to, conversation_id, depth and text without quotes, in reply order.

    ``messages`` has message_id, rising with time, and text.  A message answers
    an earlier one or none; ``conversation_id`` is the id of the first message
    of its chain of answers.  Of equal messages, the latest before the answer
    counts as quoted.  A message that quotes parts of several answers the one it
    quotes most of; where no message at the first level is known, the nearest
    level with a known one counts.  Null texts, and messages without quotes, start conversations.
    """
    own_lines = F.filter("_lines", lambda line: line["level"] == 0)
    parsed = materialize(
        messages.select(F.col("message_id").cast("long"), "text").dropDuplicates(["message_id"])
        .withColumn("_lines", _lines("text"))
        .select("message_id", F.trim(F.array_join(own_lines["raw"], "\n")).alias("text"),
                _levels().alias("levels"), _parts().alias("parts"))
    )
    cuts = parsed.select(F.percentile_approx("message_id", [i / SLICES for i in range(1, SLICES)])).first()[0] or []

    quoted = F.filter("levels", lambda level: level["level"] > 0)
    written = parsed.where("get(levels, 0).level = 0").select("message_id", _contexts(F.col("levels")).alias("k"))
    quoting = parsed.where(F.get(quoted, F.lit(0))["level"] == 1)
    whole = materialize(
        _latest_before(written.select("message_id", "k.key"),
                       quoting.select("message_id", _contexts(quoted).alias("k")).select("message_id", "k.*"), cuts)
        .groupBy("message_id").agg(F.max(F.struct("rank", "found")).alias("best"))
        .select("message_id", F.col("best.found").alias("reply_to"))
    )
    parts = parsed.select("message_id", F.explode("parts").alias("p")).select("message_id", "p.*")
    in_parts = (
        _latest_before(parts.where("level = 0").select("message_id", "key"),
                       parts.where("level > 0").join(whole, "message_id", "left_anti"), cuts)
        .groupBy("message_id", "level", "found").agg(F.sum("size").alias("size"))
        .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "size", "found")).alias("best"))
        .select("message_id", F.col("best.found").alias("reply_to"))
    )
    answered = materialize(whole.unionByName(in_parts))
    # Every step doubles how far up a message looks, until all have found their first one.
    above = materialize(answered.select("message_id", F.col("reply_to").alias("up"), F.lit(1).alias("depth")))
    while True:
        further = above.select(F.col("message_id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        next_above = materialize(above.join(further, "up", "left").select(
            "message_id", F.coalesce("top", "up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("top").isNotNull().alias("moved"),
        ))
        above = next_above.drop("moved")
        if next_above.where("moved").isEmpty():
            break
    return (
        parsed.select("message_id", "text").join(answered, "message_id", "left").join(above, "message_id", "left")
        .select("message_id", "reply_to", F.coalesce("up", "message_id").alias("conversation_id"),
                F.coalesce("depth", F.lit(0)).alias("depth"), "text")
        .orderBy("conversation_id", "depth", "message_id")
    )
