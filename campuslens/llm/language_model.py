"""Score texts with a log-bilinear language model trained on the corpus itself.

A token's probability is that of its class after the two tokens before it, by
a log-bilinear model over word classes, times that of the word in its class,
by counts over all training documents.  The bilinear model is trained with
noise-contrastive estimation on the counts of all class triples, a table whose
size the number of classes bounds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.common import fold, free_name, table
from campuslens.plans.shaping import cut_lineage

CLASSES = 128
# Tokens for which one task trains.
PART_TOKENS = 10_000_000
DIMENSIONS = 24
# Most frequent words whose counts every task holds; the counts of all others are joined.
HEAD_WORDS = 200_000
HELD_OUT_PART, PARTS = 2, 7

_END = b"\n"  # no word: ends each text and stands before it
_CHUNK_TOKENS = 1_000_000
_KEPT_WORDS = 1_000_000


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "replace").lower().split(), _END]


def word_class(word: bytes) -> int:
    """The end mark has class 0; words are put together by their endings."""
    return 0 if word == _END else 1 + xxhash.xxh32_intdigest(word[-2:]) % (CLASSES - 1)


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _contexts(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each token of several texts, the pair of classes before it as one number."""
    one, two = np.r_[0, classes[:-1]], np.r_[0, 0, classes[:-2]]
    one[starts] = two[starts] = 0
    second = starts + 1
    two[second[second < len(two)]] = 0
    return two * CLASSES + one


class _Words(dict):
    """Numbers words as they come and keeps what is known of each."""

    def __init__(self, head: dict[int, float]):
        self.head, self.keys_, self.classes, self.logs = head, [], [], []

    def __missing__(self, word: bytes) -> int:
        key = word_key(word)
        self.keys_.append(key)
        self.classes.append(word_class(word))
        self.logs.append(self.head.get(key, -1.0))
        self[word] = number = len(self.keys_) - 1
        return number


def _chunks(texts: Iterator, words: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbered tokens of several texts at a time, and where each text starts."""
    numbers, starts, n = [], [], 0
    for text in texts:
        one = np.fromiter(map(words.__getitem__, tokens_of(text.as_py())), np.int64)
        numbers.append(one)
        starts.append(n)
        n += len(one)
        if n >= _CHUNK_TOKENS:
            yield np.concatenate(numbers), np.array(starts)
            numbers, starts, n = [], [], 0
    if numbers:
        yield np.concatenate(numbers), np.array(starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (``class``, ``key``) and of class triples (class -1, the triple as one number)."""
    for batch in batches:
        words = _Words({})
        for numbers, starts in _chunks(batch.column("text"), words):
            classes = np.array(words.classes)[numbers]
            found, n = np.unique(numbers, return_counts=True)
            triples, m = np.unique(_contexts(classes, starts) * CLASSES + classes, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "class": np.r_[np.array(words.classes)[found], np.full(len(triples), -1)],
                "key": np.r_[np.array(words.keys_)[found], triples], "n": np.r_[n, m]})


def fit_bilinear(triples: np.ndarray, counts: np.ndarray, steps: int = 600, batch: int = 4096, noise: int = 16,
                 seed: int = 7, start: tuple[dict, dict] | None = None) -> tuple[dict, dict]:
    """Parameters of the model, and the sums of their squared slopes, from which a later call can go on.

    ``triples`` are numbers of class triples that occur ``counts`` times.
    Classes have vectors; the two before a token, each turned by a matrix of
    its place, add up to the vector that the token's class should resemble.
    Noise-contrastive estimation tells real classes from ``noise`` drawn ones.
    """
    rng = np.random.default_rng(seed)
    total = counts.sum()
    frequency = (np.bincount(triples % CLASSES, counts, CLASSES) + 1) / (total + CLASSES)
    if start:
        p, squares = ({k: v.copy() for k, v in part.items()} for part in start)
    else:
        p = {"vectors": rng.normal(0, 0.1, (CLASSES, DIMENSIONS)), "targets": rng.normal(0, 0.1, (CLASSES, DIMENSIONS)),
             "near": np.eye(DIMENSIONS), "far": np.eye(DIMENSIONS) * 0.5, "bias": np.log(frequency)}
        squares = {k: np.full_like(v, 1e-3) for k, v in p.items()}
    offset, upto = np.log(noise * frequency), np.cumsum(counts)
    steps = steps if total else 0
    for _ in range(steps):
        drawn = triples[np.searchsorted(upto, rng.random(batch) * total, side="right")]
        far, near, real = drawn // CLASSES ** 2, drawn // CLASSES % CLASSES, drawn % CLASSES
        v_near, v_far = p["vectors"][near], p["vectors"][far]
        expected = v_near @ p["near"] + v_far @ p["far"]
        is_real = 1 / (1 + np.exp(np.clip(offset - expected @ p["targets"].T - p["bias"], -30, 30)))
        drawn_noise = rng.multinomial(noise, frequency / frequency.sum(), batch)
        error = -drawn_noise * is_real
        rows = np.arange(batch)
        error[rows, real] += 1 - is_real[rows, real]
        back = error @ p["targets"]
        one_near, one_far = np.eye(CLASSES)[near], np.eye(CLASSES)[far]
        slopes = {"targets": error.T @ expected, "bias": error.sum(0), "near": v_near.T @ back, "far": v_far.T @ back,
                  "vectors": one_near.T @ (back @ p["near"].T) + one_far.T @ (back @ p["far"].T)}
        for k, slope in slopes.items():
            squares[k] += (slope / batch) ** 2
            p[k] += 0.1 * slope / batch / np.sqrt(squares[k])
    return p, squares


def class_shares(p: dict[str, np.ndarray]) -> np.ndarray:
    """log10 probabilities of each class after each pair of classes: (pairs, classes)."""
    pairs = np.arange(CLASSES ** 2)
    scores = (p["vectors"] @ p["near"])[pairs % CLASSES] + (p["vectors"] @ p["far"])[pairs // CLASSES]
    scores = scores @ p["targets"].T + p["bias"]
    scores -= scores.max(1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)).astype(np.float32)


def train_bilinear(spark: SparkSession, triples: np.ndarray, counts: np.ndarray, part_tokens: int = PART_TOKENS) -> np.ndarray:
    """The :func:`class_shares` of a model whose training grows with the corpus.

    After a common start, one task for each ``part_tokens`` tokens goes on with
    examples of its own, and the parameters of all tasks are averaged.
    """
    start = fit_bilinear(triples, counts)
    parts = int(counts.sum()) // part_tokens
    if parts < 2:
        return class_shares(start[0])
    # There are no more triples than the classes allow.
    sent = spark.sparkContext.broadcast((triples, counts, start))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("id").to_pylist():
                values = np.concatenate([v.ravel() for v in fit_bilinear(*sent.value[:2], seed=100 + part, start=sent.value[2])[0].values()])
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(values)), "value": values})

    means = spark.range(0, parts, 1, parts).mapInArrow(go_on, "at long, value double").groupBy("at").agg(F.avg("value").alias("value"))
    values = np.array([r.value for r in means.orderBy("at").collect()])
    cuts = np.cumsum([v.size for v in start[0].values()])[:-1]
    return class_shares({k: own.reshape(v.shape) for (k, v), own in zip(start[0].items(), np.split(values, cuts))})


def _score(sent):
    """For each text: its tokens, the sums for words of the head, and the keys of all other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, bilinear, in_class = sent.value
        words = _Words(head)
        for batch in batches:
            if len(words) > _KEPT_WORDS:
                words = _Words(head)
            parts, tail, tail_sizes = [], [], []
            for numbers, starts in _chunks(batch.column("text"), words):
                classes, logs = np.array(words.classes)[numbers], np.array(words.logs)[numbers]
                known = logs >= 0
                modelled = bilinear[_contexts(classes, starts), classes] - in_class[classes]
                add = np.add.reduceat
                parts.append((np.diff(np.r_[starts, len(numbers)]), add(known.astype(np.int64), starts),
                              add(np.where(known, logs, 0.0), starts), add(modelled.astype(np.float64), starts)))
                tail.append(np.array(words.keys_)[numbers[~known]])
                tail_sizes.append(add((~known).astype(np.int64), starts))
            if not parts:
                continue
            n, known, logs, modelled = map(np.concatenate, zip(*parts))
            ends = np.r_[0, np.concatenate(tail_sizes).cumsum()].astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "row": batch.column("row"),
                "n_tokens": n, "n_known": known, "logs": logs, "modelled": modelled,
                "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tail), pa.int64()))})

    return run


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """log10 probabilities of every text of ``docs`` (``doc_id``, ``text``), by a model of those rows
    for which the boolean column ``training`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (by word counts alone,
    plus one) and ``score`` (by the model).  Null and empty texts consist of
    the end mark.  Without training rows all words are unknown.
    """
    spark = docs.sparkSession
    counts = cut_lineage(docs.where(F.col(training)).select("text").mapInArrow(_count, "class long, key long, n long")
                         .groupBy("class", "key").agg(F.sum("n").alias("n")))
    words = counts.where("class >= 0")
    by_class = words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()
    total, distinct = sum(r["n"] for r in by_class), sum(r["distinct"] for r in by_class)
    in_class = np.zeros(CLASSES)
    for r in by_class:
        in_class[r["class"]] = np.log10(r["n"] + r["distinct"] + 1)
    triples = counts.where("class < 0").select("key", "n").toArrow()
    bilinear = train_bilinear(spark, triples["key"].to_numpy(), triples["n"].to_numpy().astype(np.float64))
    # The lowest count that leaves no more than HEAD_WORDS words, from how many words have each count.
    with_count = sorted(words.groupBy("n").count().collect(), reverse=True)
    held = np.cumsum([r["count"] for r in with_count])
    lowest = next((r["n"] + 1 for r, n in zip(with_count, held) if n > HEAD_WORDS), 0)
    head = words.where(F.col("n") >= lowest).select("key", F.log10(F.col("n") + 1).alias("log")).toArrow()
    sent = spark.sparkContext.broadcast((dict(zip(head["key"].to_pylist(), head["log"].to_pylist())), bilinear, in_class))

    scored = cut_lineage(
        docs.select("doc_id", (~F.col(training)).alias("held_out"), F.monotonically_increasing_id().alias("row"), "text")
        .mapInArrow(_score(sent), "doc_id long, held_out boolean, row long, n_tokens long, n_known long, "
                                  "logs double, modelled double, rare array<long>"))
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key")
            .groupBy(F.col("row").alias("of")).agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return (scored.drop("rare").join(rare, F.col("row") == F.col("of"), "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
                    (logs + F.col("modelled")).alias("score")))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; the others are marked as held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    training = free_name(docs, "training")
    return score_texts(docs.withColumn(training, fold(F.col("doc_id"), PARTS) != HELD_OUT_PART), training)
