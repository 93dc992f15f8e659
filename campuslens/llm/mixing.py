"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each filled with a block of equally many words.
The i-th van der Corput point, looked up in the cumulative weights, names the
source of slot i, so every stretch of the mix is close to the weights.  A
source's r-th slot takes the r-th block of its shuffled documents, which start
again from the first when they are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.llm.common import SPACED_WORD, stored, table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
SEED = 17

# Parts that bound how many rows one window sorts: slots in a run that are ranked
# together, parts into which a source's documents are dealt, and cells of the
# lookup from points to sources.
_RUN_SLOTS = 65_536
_DOCUMENT_PARTS = 4096
_CELLS = 4096
_POINT_BITS = 52


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source_size`` (the sum of ``size``) and the ``target`` words of the mix.

    Sources in order of their names (by code point, null last) have the given
    weights, again and again, and share as many words as there are.  A target
    stops at ``max_repeats`` times its source's size and the excess goes to the
    others by weight.  That is: every target is the smaller of its limit and
    its weight times one level, the largest level that any number of the
    sources with the lowest limits leaves to the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    limits = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_repeats)
    every = Window.partitionBy()
    lower = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(lower), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(lower), F.lit(0)))
    return (limits.withColumn("level", level)
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target"))


def _point(slot: Column) -> Column:
    """The van der Corput point of a slot: its binary digits mirrored at the point, from 0 to 1."""
    mirrored = F.conv(F.reverse(F.lpad(F.bin(slot), _POINT_BITS, "0")), 2, 10)
    return mirrored.cast("double") / float(1 << _POINT_BITS)


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per slot of the mix: ``slot``, its ``source``, and ``rank``, which counts the source's slots from 0.

    Every source gets just as many slots as its target needs: those that its
    points give it beyond that are left out, and those that they owe it (a few
    at most) close the schedule.
    """
    spark = targets.sparkSession
    needs = targets.select("source", F.ceil(F.round("target") / block_words).alias("need")).where("need > 0")
    slots = needs.agg(F.coalesce(F.sum("need"), F.lit(0))).first()[0]
    order = Window.orderBy(F.col("source").asc_nulls_last())
    share = needs.select("source", "need", (F.sum("need").over(order) / slots).alias("high"),
                         ((F.sum("need").over(order) - F.col("need")) / slots).alias("low"))
    cells = share.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))))
    points = spark.range(slots).select(F.col("id").alias("slot"), _point(F.col("id")).alias("point"))
    drawn = (points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell")
             .where("point >= low and point < high")
             .select("slot", "source", "need", F.floor(F.col("slot") / _RUN_SLOTS).alias("run")))
    # Ranks within runs of slots, then the number of slots in earlier runs.
    counts = drawn.groupBy("source", "run").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("source").alias("of"), F.col("run").alias("at"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    in_run = Window.partitionBy("source", "run").orderBy("slot")
    ranked = (drawn.withColumn("place", F.row_number().over(in_run) - 1)
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at")))
              .select("slot", "source", (F.col("place") + F.col("offset")).alias("rank"), "need")
              .where("rank < need").drop("need"))
    got = counts.groupBy(F.col("source").alias("of")).agg(F.sum("n").alias("got"))
    owed = (needs.join(got, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("got", F.coalesce("got", F.lit(0))).where("got < need")
            .select("source", F.explode(F.sequence(F.col("got"), F.col("need") - 1)).alias("rank")))
    return ranked.unionByName(owed.select((F.lit(slots) + F.col("rank")).alias("slot"), "source", "rank"))


def _placed(sizes: DataFrame, targets: DataFrame, seed: int, row_key: tuple[str, ...] = ()) -> DataFrame:
    """Documents with ``at``, the word at which each starts in its source's shuffled documents,
    and ``part`` and ``place``, which tell apart rows that are alike."""
    # Rows without doc_id are drawn by their key, so that they spread over the parts as others do.
    drawn_by = [F.when(F.col("doc_id").isNull(), F.col(k)) for k in row_key[:1]]
    dealt = (sizes.withColumn("draw", F.xxhash64(F.lit(seed), F.col("doc_id"), *drawn_by))
             .withColumn("part", F.pmod(F.shiftright("draw", 20), F.lit(_DOCUMENT_PARTS))))
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("source").alias("of"), F.col("part").alias("in"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    shuffled = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size", *row_key)
    before = F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (dealt.withColumn("place", F.row_number().over(shuffled)).withColumn("before", before)
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
            .withColumn("at", F.col("before") + F.col("offset"))
            .select("doc_id", "source", "size", "source_size", "target", "part", "place", "at", *row_key))


def mix_pieces(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
               block_words: int = BLOCK_WORDS, seed: int = SEED, row_key: tuple[str, ...] = ()) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``): which words fill which slot.

    One row per slot and document in it: ``slot``, ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``start`` and ``end`` (words, end
    exclusive).  A document that the mix leaves out, or without words (null or
    empty text), has one row with null ``slot``.  Documents without a source
    are a source of their own.  Reruns give the same rows.  The columns
    ``row_key`` of ``docs``, if named, order rows of one ``doc_id`` and are kept.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACED_WORD)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size"), *row_key), "sizes")
    targets = source_targets(sizes, weights, max_repeats)
    placed = _placed(sizes, targets, seed, row_key)
    wanted = F.round("target").cast("long")
    # Each pass through a source's documents starts where the last one ended.
    passes = placed.withColumn("from", F.explode_outer(F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda p: p * F.col("source_size") + F.col("at")),
        lambda start: (start < wanted) & (F.col("size") > 0))))
    until = F.least(F.col("from") + F.col("size"), wanted)
    blocks = (passes.withColumn("until", until)
              .withColumn("block", F.explode_outer(F.sequence(
                  F.floor(F.col("from") / block_words), F.floor((F.col("until") - 1) / block_words)))))
    slots = schedule(targets, block_words).withColumnRenamed("source", "of")
    first = F.greatest(F.col("block") * block_words, F.col("from"))
    last = F.least((F.col("block") + 1) * block_words, F.col("until"))
    return (blocks.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("rank")), "left")
            .select("slot", "doc_id", "source", "size", "source_size", "target", "part", "place",
                    (first - F.col("from")).alias("start"), (last - F.col("from")).alias("end"), *row_key))


def mix_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``slot``, ``doc_id``, ``source``, ``start``, ``end`` and ``text``, the words
    of one document that fill (a part of) one slot.  Sort by ``slot`` to read it in order.
    Every row of ``docs`` is a document of its own, also those without ``doc_id`` or with that of another."""
    rows = stored(docs.select("doc_id", "source", "text", F.xxhash64("text").alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "keyed-texts")
    # The text orders rows of one id, whatever the order in which they are read; only equal texts are left to the row's number.
    pieces = (mix_pieces(rows, **options, row_key=("digest", "row")).where("slot is not null")
              .groupBy(F.col("row").alias("of"))
              .agg(F.collect_list(F.struct("slot", "start", "end")).alias("pieces")))
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    cut = F.transform("pieces", lambda p: F.struct(
        p["slot"].alias("slot"), p["start"].alias("start"), p["end"].alias("end"),
        F.array_join(F.slice("words", (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int")), " ").alias("text")))
    return (rows.join(pieces, F.col("row") == F.col("of"))
            .select("doc_id", "source", "pieces", words.alias("words"))
            .select("doc_id", "source", F.explode(cut).alias("piece"))
            .select("piece.slot", "doc_id", "source", "piece.start", "piece.end", "piece.text"))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and how many words the mix takes from it."""
    key = ["doc_id", "source", "size", "source_size", "target", "part", "place"]
    taken = F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("end") - F.col("start"))), F.lit(0))
    return (mix_pieces(table(spark, folder, "documents")).groupBy(*key).agg(taken.alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
