"""Find and remove passages of evaluation benchmarks in training documents.

The benchmark's windows of ten words form a hash set that is broadcast in
blocks of bounded size; every document is scanned once per block, in place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.llm.common import cut_spans, free_name, table, with_text_column

WINDOW = 10
# Windows in one broadcast block, about 150 MB in a Python worker.  A larger
# benchmark is scanned for in several blocks.
BLOCK_WINDOWS = 1_000_000
# A document with more of its words than this inside benchmark passages is dropped whole.
DROP_SHARE = 0.5

# Maps each byte of a UTF-8 text to lower case if it belongs to a word, else to a space.
# Words consist of letters a-z, digits and all characters beyond ASCII.
_FOLD = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
              for b in range(256))
_WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_RANGE = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("words", _RANGE),
    T.StructField("spans", _RANGE),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def windows_of(words: list[bytes], size: int = WINDOW) -> list[bytes]:
    """Every run of ``size`` words; all words together if there are fewer."""
    return [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def _grouped(rows: list[tuple[bytes, str | None]]) -> dict[int, tuple[frozenset, dict]]:
    """By window length: the words that occur in windows, and the items of each window."""
    by_length: dict[int, dict[bytes, set]] = {}
    for window, item in rows:
        by_length.setdefault(window.count(b" ") + 1, {}).setdefault(window, set()).add(item)
    return {n: (frozenset(w for x in found for w in x.split(b" ")), found) for n, found in by_length.items()}


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def scan(text: str | None, windows: dict[int, tuple[frozenset, dict]], before: dict | None = None) -> dict:
    """Where ``windows`` occur in a text, joined with what was found ``before``."""
    words = words_of(text)
    ranges, items = [], set()
    for size, (vocabulary, found) in windows.items():
        # Only runs of words that all occur in the benchmark can hold a window.
        known = bytes(map(vocabulary.__contains__, words))
        for run in re.finditer(b"\x01{%d,}" % size, known):
            for i in range(run.start(), run.end() - size + 1):
                hit = found.get(b" ".join(words[i:i + size]))
                if hit is not None:
                    ranges.append((i, i + size))
                    items |= hit
    if before:
        ranges += [(r["start"], r["end"]) for r in before["words"]]
        items |= set(before["items"])
    ranges = _merged(ranges)
    at = [m.span() for m in _WORD.finditer(text)] if ranges else []
    return {
        "n_words": len(words),
        "words": [{"start": a, "end": b} for a, b in ranges],
        "spans": [{"start": at[a][0], "end": at[b - 1][1]} for a, b in ranges],
        "items": sorted(x for x in items if x is not None),
    }


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, name: str, size: int = WINDOW,
                            block: int = BLOCK_WINDOWS) -> DataFrame:
    """Add struct column ``name``: ``n_words``, the ``words`` and character ``spans`` inside
    benchmark windows (start, end exclusive), and the ``items`` they come from.

    ``benchmark`` has ``item_id`` and ``text``.  Null and empty texts have no
    words; items without words have no windows; an item without an id is still
    searched for, but not listed; repeated items count once.
    """
    spark = docs.sparkSession
    binary = T.ArrayType(T.BinaryType())
    windows = (with_text_column(benchmark.select(F.col("item_id").cast("string").alias("item"), "text"),
                                "windows", binary, lambda: lambda text: windows_of(words_of(text), size))
               .select("item", F.explode("windows").alias("window")).distinct())
    blocks = max(1, -(-windows.count() // block))
    out, before = docs, None
    for k in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k) if blocks > 1 else windows
        sent = spark.sparkContext.broadcast(_grouped([(bytes(r.window), r.item) for r in part.collect()]))
        made = free_name(out, f"{name}_{k}")
        out = with_text_column(
            out, made, FOUND,
            lambda sent=sent: lambda text, found=None: scan(text, sent.value, found), previous=before)
        before = made
    return out.withColumnRenamed(before, name)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, drop_share: float = DROP_SHARE) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; documents that consist of them
    by more than ``drop_share`` of their words are dropped.  Other columns and documents stay."""
    found = free_name(docs, "found")
    marked = mark_benchmark_passages(docs, benchmark, found)
    hit = _hit_words(F.col(found))
    return (marked.where(hit <= drop_share * F.col(f"{found}.n_words"))
            .withColumn("text", F.when(hit > 0, cut_spans(F.col("text"), F.col(f"{found}.spans"), " "))
                        .otherwise(F.col("text")))
            .drop(found))


def _hit_words(found):
    return F.aggregate(found["words"], F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, and a digest of the items found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("found")
    return (mark_benchmark_passages(docs, table(spark, folder, "benchmark"), "found")
            .select("doc_id", found["n_words"].alias("n_words"), _hit_words(found).alias("n_hit"),
                    F.size(found["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
                    (F.size(found["words"]) > 0).alias("contaminated"),
                    found["items"].alias("items"), found["spans"].alias("spans")))
