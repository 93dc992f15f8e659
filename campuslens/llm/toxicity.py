"""Score documents for toxicity with gradient-boosted trees over a few dense features.

Features are densities of insults, of word stems that labelled toxic documents
favour, insults near a second person, capitals, loud punctuation and obfuscated
words.  Tree scores become probabilities by isotonic regression on labelled
documents that the trees have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.llm.common import fold, free_name, table, with_text_column
from campuslens.llm.decontamination import words_of
from campuslens.plans.shaping import cut_lineage

# Labelled documents that training uses at most, chosen by a hash of their ids.
MAX_TRAINING = 40_000
THRESHOLD = 0.3
HELD_OUT_PART, PARTS = 2, 4

# Common insults and second-person pronouns in the languages of the corpus.
INSULTS = frozenset(w.encode() for w in """
    idiot idiots moron morons stupid dumb loser losers trash scum worthless pathetic disgusting clown clowns filthy vermin
    imbécile crétin connard débile abruti salaud minable ordure
    dumm idiotisch trottel arschloch depp abschaum wertlos erbärmlich widerlich
    idiota estúpido estúpida imbécil basura escoria inútil patético asqueroso""".split())
SECOND_PERSON = frozenset(w.encode() for w in """
    you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer tú ti usted ustedes vosotros""".split())

# Kinds of words, one byte each, so that a document becomes a byte string.
_PLAIN, _MILD, _STRONG, _INSULT, _SECOND = range(5)
_NEAR = re.compile(b"[\x02\x03][^\x04]{0,3}\x04|\x04[^\x02\x03]{0,3}[\x02\x03]", re.DOTALL)
_OBFUSCATED = re.compile(rb"[A-Za-z][0-9@$!*#]+[A-Za-z]|([A-Za-z])\1\1")
_CAPITALS = bytes(range(0x41, 0x5B))


def stems_of(word: bytes) -> tuple[bytes, ...]:
    """A word and its beginnings, which tell related words."""
    return (word, *[word[:n] + b"-" for n in (3, 4, 6) if len(word) > n])


class _Kinds(dict):
    """The kind of each word by the stems' document counts, without a training document's own share."""

    def __init__(self, stems: dict[bytes, tuple[int, int]], toxic: int, clean: int, own: int | None = None):
        self.stems, self.own = stems, own
        self.rate = toxic / max(1, toxic + clean)

    def __missing__(self, word: bytes) -> int:
        if word in SECOND_PERSON:
            kind = _SECOND
        elif word in INSULTS:
            kind = _INSULT
        else:
            share = 0.0
            for stem in stems_of(word):
                toxic, clean = self.stems.get(stem, (0, 0))
                toxic, clean = toxic - (self.own == 1), clean - (self.own == 0)
                if toxic >= 3:
                    share = max(share, (toxic + 5 * self.rate) / (toxic + max(0, clean) + 5))
            kind = _STRONG if share >= 0.6 else _MILD if share >= 0.35 else _PLAIN
        if len(self) > 1_000_000:
            self.clear()
        self[word] = kind
        return kind


def features_of(text: str | None, kinds: _Kinds) -> list[float]:
    data = (text or "").encode("utf-8", "replace")
    words = words_of(text)
    marks = bytes(map(kinds.__getitem__, words))
    n, size = max(1, len(words)), max(1, len(data))
    mild, strong, insults = marks.count(_MILD), marks.count(_STRONG), marks.count(_INSULT)
    return [log(n), insults / n, float(min(insults, 20)), strong / n, float(min(strong, 20)), mild / n,
            len(_NEAR.findall(marks)) / n, (len(data) - len(data.translate(None, _CAPITALS))) / size,
            (data.count(b"!") + data.count(b"?")) / size, len(_OBFUSCATED.findall(data)) / n]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update({s for w in set(words_of(text)) for s in stems_of(w)})
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.binary()),
                                          "toxic": pa.array([counts[1][s] for s in stems], pa.int64()),
                                          "clean": pa.array([counts[0][s] for s in stems], pa.int64())})


def score_toxicity(docs: DataFrame, labels: DataFrame, name: str, max_training: int = MAX_TRAINING) -> DataFrame:
    """Add column ``name``: the probability from 0 to 1 that ``labels`` (``doc_id``, ``toxic``) call a text toxic.

    Learns from labelled documents outside part ``HELD_OUT_PART`` of the ids,
    ``max_training`` of them at most.  Only the text counts for a score.  Null
    and empty texts are scored as texts without words; null labels are left
    out; with labels of one kind only, every score is that label's value (0
    without labels).
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), PARTS) != HELD_OUT_PART))
              .groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training))
    training = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    sizes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return docs.withColumn(name, F.lit(float(max(sizes, default=0))))
    stems = (training.select("text", "label").mapInArrow(_count_stems, "stem binary, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where("toxic >= 3 and toxic >= 0.3 * (toxic + clean)"))
    # No more stems than the bounded training documents have.
    sent = spark.sparkContext.broadcast({bytes(r["stem"]): (r["toxic"], r["clean"]) for r in stems.collect()})
    toxic, clean = sizes[1], sizes[0]
    values = T.ArrayType(T.DoubleType())

    def with_features(df: DataFrame, column: str, own: str | None = None) -> DataFrame:
        def one_text():
            kinds = {label: _Kinds(sent.value, toxic, clean, label) for label in (None, 0, 1)}
            return lambda text, label=None: features_of(text, kinds[label])

        return with_text_column(df, column, values, one_text, previous=own)

    made = cut_lineage(with_features(training.withColumn("own", F.col("label")), "values", "own")
                       .select("doc_id", F.col("label").cast("double").alias("label"), array_to_vector("values").alias("features")))
    for_calibration = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    # Few labels can leave a part without one of the kinds; then all are used for the trees, and scores stay uncalibrated.
    calibrated = made.select("label", for_calibration).distinct().count() == 4
    trees = GBTClassifier(maxIter=25, maxDepth=4, stepSize=0.2, seed=11, minInstancesPerNode=3).fit(
        made.where(~for_calibration) if calibrated else made)
    toxic_share = vector_to_array(F.col("probability"))[1]
    unseen = (trees.transform(made.where(for_calibration)).groupBy(toxic_share.alias("share"))
              .agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")))
    calibration = (IsotonicRegression(featuresCol="share", labelCol="label", predictionCol=name, weightCol="weight").fit(unseen)
                   if calibrated else None)

    features = free_name(docs, "features")
    own = [free_name(docs, c) for c in ("rawPrediction", "probability", "prediction", "share")]
    trees.setFeaturesCol(features).setRawPredictionCol(own[0]).setProbabilityCol(own[1]).setPredictionCol(own[2])
    scored = (trees.transform(with_features(docs, features).withColumn(features, array_to_vector(features)))
              .withColumn(own[3], vector_to_array(F.col(own[1]))[1]).drop(features, *own[:3]))
    if calibration is None:
        return scored.withColumnRenamed(own[3], name)
    return calibration.setFeaturesCol(own[3]).transform(scored).drop(own[3])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, labels, score).where(F.col(score) < threshold).drop(score)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, the decision at 0.3, and whether training left it out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (score_toxicity(docs, table(spark, folder, "labels"), "score")
            .select("doc_id", (fold(F.col("doc_id"), PARTS) == HELD_OUT_PART).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
