"""Link quotations in messages to the messages they quote, and order conversations by reply.

Quoted lines start with one ``>`` for each level.  The sentences of a quoted
passage are normalised and hashed, and joined to the latest earlier message of
the conversation that has them in its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.common import stored

# Marks at the start of a line, with or without spaces between them.
_MARKS = r"(?m)(?:^|\G)[ \t]*>"
# Lines in a row with equally many marks.
_PASSAGE = r"(?m)^(>+)(?!>)[^\n]*+(?:\n\1(?!>)[^\n]*+)*+"
_QUOTED_LINES = r"(?m)^>[^\n]*+\n?"
# Turns of a conversation that are searched together for a sentence.
_TURNS = 4096


def _sentences(text: Column) -> Column:
    """``hash`` and ``size`` of the sentences of a text, without regard to case, punctuation and line breaks."""
    plain = F.transform(F.split(text, r"(?<=[.!?])\s+"), lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))
    return F.array_distinct(F.transform(F.filter(plain, lambda s: s != ""), lambda s: F.struct(F.xxhash64(s, F.length(s)).alias("hash"), F.length(s).alias("size"))))


def _latest_before(said: DataFrame, quoted: DataFrame) -> DataFrame:
    """``conv_id``, ``hash``, ``turn`` of each quoted sentence, and ``original``: the latest earlier turn that said it.

    A sentence may be said in very many turns of a conversation, so its turns
    are searched in blocks, and only one row a block looks further back.
    """
    key = ["conv_id", "hash"]
    turns = (said.select(*key, "turn", F.lit(True).alias("said"), F.lit(False).alias("quoted"))
             .union(quoted.select(*key, "turn", F.lit(False), F.lit(True)))
             .groupBy(*key, "turn").agg(F.max("said").alias("said"), F.max("quoted").alias("quoted"))
             .withColumn("block", F.floor(F.col("turn") / _TURNS)).withColumn("own", F.when(F.col("said"), F.col("turn"))))
    earlier = (Window.unboundedPreceding, -1)
    blocks = turns.groupBy(*key, "block").agg(F.max("own").alias("last"), F.max("quoted").alias("any"))
    blocks = blocks.withColumn("before", F.max("last").over(Window.partitionBy(*key).orderBy("block").rowsBetween(*earlier))).where("any")
    near = F.max("own").over(Window.partitionBy(*key, "block").orderBy("turn").rowsBetween(*earlier))
    return (turns.withColumn("near", near).where("quoted").join(blocks, [*key, "block"])
            .select(*key, "turn", F.coalesce("near", "before").alias("original")))


def _threads(replies: DataFrame) -> DataFrame:
    """``thread`` (the first message) and ``depth`` of every message, from ``conv_id``, ``turn`` and ``reply_to``.

    Each round doubles how far a message has looked up its thread, so there are
    as many rounds as the logarithm of the longest thread.  Messages that have
    found its beginning rest.
    """
    at = replies.select("conv_id", "turn", F.coalesce("reply_to", "turn").alias("thread"),
                        F.col("reply_to").isNotNull().cast("long").alias("depth"), F.col("reply_to").isNull().alias("found"))
    while at.where("not found").take(1):
        above = at.select(F.col("conv_id").alias("c"), F.col("turn").alias("t"), F.col("thread").alias("next"),
                          F.col("depth").alias("more"), F.col("found").alias("ended"))
        moved = (at.where("not found").join(above, (F.col("conv_id") == F.col("c")) & (F.col("thread") == F.col("t")))
                 .select("conv_id", "turn", F.col("next").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"),
                         F.col("ended").alias("found")))
        at = stored(at.where("found").union(moved), "threads")
    return at.drop("found")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Messages (``conv_id``, ``turn``, ``role``, ``text``) without quotations, in reply order.

    Adds ``quotes`` (quoted passages), ``linked`` (those whose message was
    found), ``levels`` (deepest level), ``reply_to`` (turn of the message
    quoted at the outermost level found; the latest if there are several),
    ``thread`` (turn of the message that began the thread) and ``depth``
    (replies since).  Sorted by conversation, thread, depth and turn.

    All rows stay.  Rows that repeat a conversation and turn count as one
    message that says all they say.  Null and empty texts quote nothing; rows
    without conversation or turn are threads of their own.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _MARKS, ">")
    parsed = messages.select("conv_id", "turn", text.alias("text"))
    said = parsed.select("conv_id", "turn", F.inline(_sentences(F.regexp_replace("text", _QUOTED_LINES, "\n"))))
    found = F.regexp_extract_all("text", F.lit(_PASSAGE), F.lit(0))
    passages = parsed.select("conv_id", "turn", F.posexplode(found).alias("passage", "quoted"))
    passages = passages.withColumn("level", F.length(F.regexp_extract("quoted", "^>+", 0)))
    sentences = passages.select("conv_id", "turn", "passage", "level", F.inline_outer(_sentences(F.regexp_replace("quoted", r"(?m)^>+", ""))))
    key = ["conv_id", "turn", "passage", "level"]
    # Long sentences tell more than a word of thanks.
    votes = (sentences.join(_latest_before(said, sentences.where("hash is not null")), ["conv_id", "hash", "turn"], "left")
             .groupBy(*key, "original").agg(F.sum(F.when(F.col("original").isNotNull(), F.col("size"))).alias("votes")))
    linked = votes.groupBy(*key).agg(F.max(F.struct("votes", "original"))["original"].alias("original"))
    replies = stored(linked.groupBy("conv_id", "turn").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("original").alias("linked"), F.max("level").alias("levels"),
        F.max(F.when(F.col("original").isNotNull(), F.struct(-F.col("level"), "original")))["original"].alias("reply_to")), "replies")
    everyone = messages.select("conv_id", "turn").where("conv_id is not null and turn is not null").distinct()
    threads = _threads(everyone.join(replies, ["conv_id", "turn"], "left").select("conv_id", "turn", "reply_to"))
    none = F.lit(0).cast("long")
    # Rows that the join can't find count their own passages.
    marks = F.when(F.expr("conv_id is null or turn is null"), F.transform(
        F.regexp_extract_all(text, F.lit(_PASSAGE), F.lit(0)), lambda p: F.length(F.regexp_extract(p, "^>+", 0))))
    return (messages.select("conv_id", "turn", "role", F.trim(F.regexp_replace(text, _QUOTED_LINES, "")).alias("text"), marks.alias("marks"))
            .join(replies, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "text", F.coalesce("quotes", F.array_size("marks").cast("long"), none).alias("quotes"),
                    F.coalesce("linked", none).alias("linked"),
                    F.coalesce("levels", F.array_max("marks").cast("long"), none).alias("levels"), "reply_to", F.coalesce("thread", "turn").alias("thread"),
                    F.coalesce("depth", none).alias("depth"))
            .orderBy("conv_id", "thread", "depth", "turn"))
