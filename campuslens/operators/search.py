"""Full-text search over everything written about incidents, with a stored word index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.text import fold
from campuslens.sources.tables import Tables

SEARCH, TOP = "strong smell of gas near the clinic", 20
# The index is stored in parts by word, so that a search reads only those of its words.
PARTS = 64


def _words(text: Column) -> Column:
    """Runs of letters and digits, without case and accents."""
    return F.regexp_extract_all(fold(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def build_index(t: Tables, dest: str) -> None:
    """Write the word index of descriptions, messages and history comments to ``dest``, a new folder.

    ``dest/words`` has ``word, id, times`` and the ``length`` of the incident's
    text in words; ``dest/size`` the number of incidents and their mean length.
    """
    texts = (t.incidents.select("id", F.col("description").alias("text"))
             .unionByName(t.messages.select(F.col("incident_id").alias("id"), F.col("body").alias("text")))
             .unionByName(t.status_history.select(F.col("incident_id").alias("id"), F.col("comment").alias("text"))))
    counts = (texts.select("id", F.explode(_words(F.col("text"))).alias("word")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("times"))
              .join(t.incidents.select("id"), "id", "left_semi"))
    lengths = counts.groupBy("id").agg(F.sum("times").alias("length"))
    (counts.join(lengths, "id").withColumn("part", _part(F.col("word"))).repartitionByRange("part", "word", "id").sortWithinPartitions("part", "word")
     .write.partitionBy("part").parquet(f"{dest}/words"))
    total = t.spark.read.parquet(f"{dest}/words").agg(F.sum("times").alias("words"))
    (t.incidents.agg(F.count(F.lit(1)).alias("incidents")).withColumn("words", total.scalar())
     .select("incidents", F.try_divide("words", "incidents").alias("mean_length")).write.parquet(f"{dest}/size"))


def search_index(spark: SparkSession, index: str, search: str = SEARCH, top: int = TOP) -> DataFrame:
    """The ``top`` incidents that match ``search`` best: ``id, score``.

    Rare words count more than common ones, repeated words ever less, and long
    texts less than short ones.  Scores that are equal to nine decimals rank by
    the lowest id.
    """
    words = spark.range(1).select(F.array_distinct(_words(F.lit(search))).alias("w"))
    asked = words.select(F.explode("w").alias("word"), _part(F.col("word")).alias("part")).collect()
    if not asked:
        return spark.createDataFrame([], "id long, score double")
    found = spark.read.parquet(f"{index}/words").where(
        F.col("part").isin(sorted({r.part for r in asked})) & F.col("word").isin([r.word for r in asked]))
    size = spark.read.parquet(f"{index}/size").first()
    n = F.col("n")
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select("word", F.log(1 + (size.incidents - n + 0.5) / (n + 0.5)).alias("rarity"))
    times = F.col("times")
    score = F.sum(F.col("rarity") * 2.2 * times / (times + 0.3 + 0.9 * F.col("length") / size.mean_length))
    # No more rows than words that were searched for.
    return (found.join(F.broadcast(rarity), "word").groupBy("id").agg(score.alias("score"))
            .orderBy(F.desc(F.round("score", 9)), "id").limit(top))


SEARCH_INCIDENTS_SQL = f"""
WITH x AS (
  SELECT id, description AS text FROM incidents
  UNION ALL SELECT incident_id, body FROM messages WHERE incident_id IN (SELECT id FROM incidents)
  UNION ALL SELECT incident_id, comment FROM status_history WHERE incident_id IN (SELECT id FROM incidents)),
w AS (SELECT id, unnest(regexp_extract_all(strip_accents(lower(text)), '[\\p{{L}}\\p{{Nd}}]+')) AS word FROM x),
l AS (SELECT id, count(*) AS length FROM w GROUP BY id),
c AS (SELECT id, word, count(*) AS f FROM w WHERE word IN (SELECT unnest(string_split('{SEARCH}', ' '))) GROUP BY ALL),
s AS (SELECT count(*) AS n, (SELECT count(*) FROM w) / count(*) AS mean FROM incidents),
d AS (SELECT word, count(*) AS n FROM c GROUP BY word)
SELECT c.id, sum(ln(1 + (s.n - d.n + 0.5) / (d.n + 0.5)) * 2.2 * c.f / (c.f + 0.3 + 0.9 * l.length / s.mean)) AS score
FROM c JOIN d ON d.word = c.word JOIN l ON l.id = c.id CROSS JOIN s GROUP BY c.id ORDER BY round(score, 9) DESC, c.id LIMIT {TOP}
"""
