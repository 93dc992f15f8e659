"""Phrases whose words keep company: counted in tries, scored by how much their parts occur apart.

A first pass finds out which pairs of neighbouring words can be frequent, and
sends that as a filter of bounded size.  A second pass counts words and phrases
made of such pairs in a shallow trie with hash containers.  A trie that grows
too large spills whole subtrees as sorted runs, and the runs of all tasks are
merged by the first words of their phrases.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens.llm.common import stored, table

MOST_WORDS, LEAST_COUNT, BEST = 4, 30, 2_000
SCALE, COVERED_PERCENT = 2_000_000, 80
NO_LANGUAGE = "und"
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
SEPARATOR = re.compile(rb"[.,;:!?\x0A-\x0D]")
TOKEN = re.compile(rb"[^\x20\x09.,;:!?\x0A-\x0D]+|[.,;:!?\x0A-\x0D]")

# Text that is worked on at a time, and hashes that are gathered before they are counted.
SEGMENT, GATHERED = 1 << 20, 3_000_000
# The filter has this many bits for each frequent word or pair, up to a limit of 128 MB.
BITS_EACH, LEAST_BITS, MOST_BITS = 32, 20, 30
BITMAP = 32768
# A packed phrase has this many bits for each word after the first.
WORD_BITS = 21
PHRASE_BITS = WORD_BITS * (MOST_WORDS - 1)
FULL_CONTAINER, FULL_TRIE, BRANCHINGS = 5_000, 600_000, 2


class Words(dict):
    """Numbers of the words met so far, from 1, with a hash of each; separators are 0."""

    def __init__(self, language: str) -> None:
        super().__init__({bytes([s]): 0 for s in SEPARATORS})
        self.seed, self.names, self.hashes = xxhash.xxh32_intdigest(language), [b""], np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        return number

    def numbers(self, text: bytes) -> np.ndarray:
        found = np.fromiter(map(self.__getitem__, TOKEN.findall(text)), np.int64)
        fresh = [xxhash.xxh64_intdigest(w, self.seed) for w in self.names[len(self.hashes):]]
        self.hashes = np.concatenate([self.hashes, np.array(fresh, np.uint64)])
        return found

    @property
    def full(self) -> bool:
        """Whether the next segment could bring more words than there are numbers."""
        return len(self.names) + SEGMENT // 2 >= 1 << WORD_BITS


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word with its next."""
    first = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    return (first ^ first >> np.uint64(31)) + hashes[1:]


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages and lower-case text of several documents, cut where a piece ends."""
    for batch in batches:
        texts = defaultdict(list)
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts[language].append(text)
        for language in list(texts):
            whole, start = b"\n".join(texts.pop(language)).lower(), 0
            while start < len(whole):
                cut = SEPARATOR.search(whole, start + SEGMENT)
                end = cut.end() if cut else len(whole)
                yield language, whole[start:end]
                start = end


def _hash_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes of words and pairs."""
    words, gathered, size = {}, [], 0

    def counted() -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "n": counts})

    for language, text in segments(batches):
        known = words.setdefault(language, Words(language))
        numbers = known.numbers(text)
        hashes, inside = known.hashes[numbers], numbers > 0
        gathered += [hashes[inside], pair_hashes(hashes)[inside[:-1] & inside[1:]]]
        size += 2 * len(numbers)
        if known.full:
            del words[language]
        if size > GATHERED:
            yield counted()
            gathered, size = [], 0
    if gathered:
        yield counted()


class Filter:
    """Which hashes may be those of frequent words or pairs: none of these is missed."""

    def __init__(self, bits: int, bitmaps: dict[int, bytes]) -> None:
        self.mask = np.uint64((1 << bits) - 1)
        empty = bytes(BITMAP // 8)
        self.bytes = np.frombuffer(b"".join(bitmaps.get(k, empty) for k in range((1 << bits) // BITMAP)), np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & self.mask
        return self.bytes[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def frequent_filter(texts: DataFrame, least: int) -> Filter:
    frequent = stored(texts.mapInArrow(_hash_counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
                      .where(F.col("n") >= least).select("hash"), "frequent-pairs")
    bits = min(max((frequent.count() * BITS_EACH).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))
    rows = (frequent.select(F.floor(place / BITMAP).alias("bitmap"), (place % BITMAP).alias("bit"))
            .groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    return Filter(bits, {r.bitmap: bytes(r.bits) for r in rows})


class Node:
    """Ends of phrases with their counts, in one hash container until that is full, then by their next word."""

    def __init__(self, branchings: int) -> None:
        self.ends, self.branches, self.branchings = Counter(), None, branchings

    def add(self, ends: np.ndarray, counts: np.ndarray | None = None) -> None:
        if self.branches is not None:
            branch(self.branches, ends >> PHRASE_BITS - WORD_BITS, ends << WORD_BITS & (1 << PHRASE_BITS) - 1, counts, self.branchings)
            return
        if counts is None:
            self.ends.update(ends.tolist())
        else:
            self.ends.update(dict(zip(ends.tolist(), counts.tolist())))
        if len(self.ends) > FULL_CONTAINER and self.branchings:
            burst, self.ends, self.branches = self.ends, Counter(), {}
            self.add(np.fromiter(burst.keys(), np.int64), np.fromiter(burst.values(), np.int64))

    def __len__(self) -> int:
        return len(self.ends) if self.branches is None else sum(map(len, self.branches.values()))

    def phrases(self, names: list[bytes], before: bytes) -> Iterator[tuple[bytes, int]]:
        """All phrases under the node, which stands for the words ``before``."""
        if self.branches is not None:
            for word, node in self.branches.items():
                yield from node.phrases(names, before + b" " + names[word] if word else before)
            return
        low = (1 << WORD_BITS) - 1
        for end, n in self.ends.items():
            phrase, shift = before, PHRASE_BITS - WORD_BITS
            while word := end >> shift & low:
                phrase += b" " + names[word]
                shift -= WORD_BITS
                if shift < 0:
                    break
            yield phrase, n


def branch(nodes: dict[int, Node], words: np.ndarray, ends: np.ndarray, counts: np.ndarray | None, branchings: int) -> None:
    """Add each end to the node of its word."""
    order = np.argsort(words, kind="stable")
    words, ends = words[order], ends[order]
    counts = None if counts is None else counts[order]
    starts = np.flatnonzero(np.diff(words, prepend=-1)).tolist()
    for word, a, b in zip(words[starts].tolist(), starts, [*starts[1:], len(words)]):
        node = nodes.get(word)
        if node is None:
            node = nodes[word] = Node(branchings - 1)
        node.add(ends[a:b], None if counts is None else counts[a:b])


class Trie:
    """Counts of the words and phrases of one language."""

    def __init__(self, language: str) -> None:
        self.language, self.words, self.nodes, self.total = language, Words(language), {}, 0

    def add(self, text: bytes, frequent: Filter) -> None:
        numbers = self.words.numbers(text)
        self.total += int((numbers > 0).sum())
        hashes = self.words.hashes[numbers]
        known = (numbers > 0) & frequent(hashes)
        pairs = known[:-1] & known[1:] & frequent(pair_hashes(hashes))
        starts, end = np.flatnonzero(known), np.zeros(len(numbers), np.int64)
        firsts, ends = [numbers[starts]], [end[starts]]
        for k in range(1, MOST_WORDS):
            # Phrases grow by a word where that makes a frequent pair with the last one.
            starts = starts[starts + k < len(numbers)]
            starts = starts[pairs[starts + k - 1]]
            end[starts] |= numbers[starts + k] << PHRASE_BITS - k * WORD_BITS
            firsts.append(numbers[starts])
            ends.append(end[starts])
        branch(self.nodes, np.concatenate(firsts), np.concatenate(ends), None, BRANCHINGS)

    def spill(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Sorted runs of whole subtrees, the largest first, until ``keep`` phrases are left."""
        sizes = {word: len(node) for word, node in self.nodes.items()}
        left, run = sum(sizes.values()), []
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if left <= keep:
                break
            run += self.nodes.pop(word).phrases(self.words.names, self.words.names[word])
            left -= sizes[word]
            if len(run) > 100_000:
                yield self.run(run)
                run = []
        if not keep:
            run.append((b"", self.total))
            self.total = 0
        yield self.run(run)

    def run(self, phrases: list[tuple[bytes, int]]) -> pa.RecordBatch:
        phrases.sort()
        return pa.RecordBatch.from_pydict({"lang": pa.array([self.language] * len(phrases), pa.string()),
                                           "phrase": pa.array([p for p, _ in phrases], pa.binary()).cast(pa.string()),
                                           "n": pa.array([n for _, n in phrases], pa.int64())})


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of words and phrases that occur at least ``least`` times; phrase '' counts all words."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent_filter(texts, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, since = {}, 0
        for language, text in segments(batches):
            trie = tries.setdefault(language, Trie(language))
            trie.add(text, sent.value)
            if trie.words.full:
                yield from tries.pop(language).spill()
            since += 1
            if since == 8:
                since = 0
                for each in tries.values():
                    if sum(map(len, each.nodes.values())) > FULL_TRIE // len(tries):
                        yield from each.spill(FULL_TRIE // len(tries) // 2)
        for trie in tries.values():
            yield from trie.spill()

    runs = texts.mapInArrow(count, "lang string, phrase string, n long").withColumn("prefix", F.substring_index("phrase", " ", 2))
    return stored(runs.repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= least) | (F.col("phrase") == "")).drop("prefix"), "phrase-counts")


def _whole(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def best_phrases(docs: DataFrame, most: int = BEST, least: int = LEAST_COUNT) -> DataFrame:
    """The ``most`` phrases of two to four words of each language that hold together best.

    Words are parted by spaces and tabs, and phrases don't run across
    punctuation or line ends; A-Z count as a-z.  ``a`` is the number of
    occurrences of a phrase, at least ``least``, ``l`` and ``r`` those of its
    two parts where it is cut at the weakest place, ``n`` the number of all
    words of the language, and ``score`` is ``2000000 a / (l + r)``, rounded
    down.  A phrase is left out if a longer one covers 80% of its occurrences.
    Ties: the first cut, then the larger ``a``, then the order of the text.

    Texts of a null language count as ``und``; null and empty texts have no
    words.  Repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.encode("text", "utf-8").alias("text")).where("text != ''")
    counts = phrase_counts(texts, least)
    size = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"cast(a as decimal(20,0)) * {SCALE} div (cast(l as decimal(20,0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    # A phrase that some longer one covers is also covered by one with a single word more.
    longer = phrases.where("size > 2").select("lang", F.col("a").alias("covered"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("covered").alias("covered"))
    alone = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("covered").isNull() | (_whole(F.col("covered")) * 100 < _whole(F.col("a")) * COVERED_PERCENT))

    # The best of each part of a language, then of the whole language.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", "part"], ["lang"]):
        alone = alone.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= most)
    words = counts.where("phrase = ''").select("lang", "n")
    return alone.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of the documents of a folder."""
    return best_phrases(table(spark, folder, "documents"))
