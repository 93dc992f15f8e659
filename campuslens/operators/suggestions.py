"""Categories for reports that were filed without one, learned from the descriptions of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.sources.tables import Tables

# Likelihood ratios up to this are no more than chance brings about among very many words.
BY_CHANCE = 40
# One in so many categorised incidents is set aside to measure how often suggestions are right.
HELD_OUT = 10


def _words() -> Column:
    """Different words of a description: runs of letters and digits, and what stands between white space."""
    text = F.lower("description")
    runs = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), 1)
    return F.array_distinct(F.concat(runs, F.regexp_extract_all(text, F.lit(r"(\S+)"), 1)))


def telling_words(learned: DataFrame) -> DataFrame:
    """Words that don't occur in all categories alike: ``word``, and as ``best`` the ``share`` of its commonest ``category_id``.

    Differences that chance explains don't count, by the likelihood ratio of
    the word's own distribution to that of all incidents.  Equal descriptions
    are counted before they are split.
    """
    texts = learned.groupBy("category_id", "description").agg(F.count(F.lit(1)).alias("n"))
    sizes = learned.groupBy("category_id").agg(F.count(F.lit(1)).alias("size"))
    usual = sizes.select("category_id", (F.col("size") / F.sum("size").over(Window.partitionBy())).alias("usual"))
    counts = texts.select("category_id", "n", F.explode(_words()).alias("word")).groupBy("word", "category_id").agg(F.sum("n").alias("own"))
    total = F.sum("own")
    ratio = 2 * (F.sum(F.col("own") * F.log(F.col("own") / F.col("usual"))) - total * F.log(total))
    return (counts.join(usual, "category_id").groupBy("word")
            .agg(ratio.alias("ratio"), total.alias("total"), F.max(F.struct("own", "category_id")).alias("most"))
            .where(F.col("ratio") > BY_CHANCE)
            .select("word", F.struct((F.col("most.own") / (F.col("total") + 1)).alias("share"), "total", "most.category_id").alias("best")))


def suggest(learned: DataFrame, asked: DataFrame) -> DataFrame:
    """``id`` and ``category_id`` for every row of ``asked`` (``id``, ``description``).

    The word that speaks most clearly for a category decides.  Descriptions
    without such words get the commonest category, and none if there is
    nothing to learn from.
    """
    commonest = learned.groupBy("category_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max(F.struct("n", "category_id"))["category_id"])
    texts = asked.select("description").distinct()
    found = (texts.select("description", F.explode(_words()).alias("word")).join(telling_words(learned), "word")
             .groupBy("description").agg(F.max("best")["category_id"].alias("category_id")))
    return asked.join(found, "description", "left").select("id", F.coalesce("category_id", commonest.scalar()).alias("category_id"))


def _categorised(t: Tables) -> DataFrame:
    known = t.dim("category").select(F.col("id").alias("category_id"))
    return t.incidents.join(known, "category_id", "left_semi").select("id", "category_id", _plain().alias("description"))


def _plain() -> Column:
    return F.regexp_replace(F.lower("description"), r"^\s+|\s+$", "")


def suggest_category(t: Tables) -> DataFrame:
    """``id`` and suggested ``category_id`` of every incident without a category."""
    return suggest(_categorised(t), t.incidents.where("category_id is null").select("id", _plain().alias("description")))


def suggestion_accuracy(t: Tables) -> DataFrame:
    """How often suggestions are right on categorised incidents that were set aside: ``held_out, right, share``."""
    fold = F.crc32(F.col("id").cast("string")) % HELD_OUT == 0
    known = _categorised(t)
    aside = known.where(fold)
    return (suggest(known.where(~fold), aside.select("id", "description")).withColumnRenamed("category_id", "suggested").join(aside, "id")
            .agg(F.count(F.lit(1)).alias("held_out"), F.count_if(F.col("suggested") == F.col("category_id")).alias("right"))
            .withColumn("share", F.try_divide("right", "held_out")))
