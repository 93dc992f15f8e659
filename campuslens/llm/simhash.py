"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as 32 counts, the one-bits of each pair of bits.
Counts differ by no more than the bits do (Manhattan distance is a lower bound
of Hamming distance), so of 7 groups of counts of two fingerprints within 4 bits
at least 3 agree entirely.  Fingerprints that share such a cell of the grid are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.llm.common import free_name, stored, table, with_text_column
from campuslens.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Groups of counts that must agree in a shared cell.  More make cells smaller and
# every fingerprint visit more of them.
AGREEING = 3


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends[:-size]]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:] or ends[-1:])),
                         np.uint64, max(1, len(words) - size + 1))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[k:k + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def cells(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The grid cells of each fingerprint, one column for each choice of groups that agree."""
    x = prints.view(np.uint64)
    low = np.uint64(0x5555555555555555)
    counts = (x & low) + ((x >> np.uint64(1)) & low)  # 32 counts of two bits each
    groups = np.array_split(np.arange(32), max_bits + AGREEING)
    masks = [sum(3 << int(2 * i) for i in g) for g in groups]
    out = np.empty((len(x), len(list(combinations(masks, AGREEING)))), np.int64)
    for k, chosen in enumerate(combinations(masks, AGREEING)):
        # Odd multipliers permute the 64-bit numbers: no two cells meet, but for those of different choices.
        out[:, k] = ((counts & np.uint64(sum(chosen))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)).view(np.int64)
    return out


def links_within(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect every two fingerprints that steps of ``max_bits`` bits connect.

    Walks from each fingerprint to those not reached yet, so a dense group
    costs one comparison for each member and not one for each pair.
    """
    rest, out = prints, []
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            near = np.bitwise_count((rest ^ front[0]).view(np.uint64)) <= max_bits
            found = rest[near]
            out += [(int(front[0]), int(p)) for p in found]
            front = [*front[1:], *found]
            rest = rest[~near]
    return out


def _link_cells(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cells, held = np.empty(0, np.int64), np.empty(0, np.int64)

        def linked(cell: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(cell)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(cell)]
            several = ends - starts > 1
            pairs = [x for a, b in zip(starts[several], ends[several]) for x in links_within(prints[a:b], max_bits)]
            return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in pairs], pa.int64()),
                                               "b": pa.array([b for _, b in pairs], pa.int64())})

        for batch in batches:
            cell = np.r_[held_cells, batch.column("cell").to_numpy(zero_copy_only=False)]
            prints = np.r_[held, batch.column("print").to_numpy(zero_copy_only=False)]
            if not len(cell):
                continue
            last = np.searchsorted(cell, cell[-1])  # the last cell may go on in the next batch
            if last:
                yield linked(cell[:last], prints[:last])
            held_cells, held = cell[last:], prints[last:]
        if len(held):
            yield linked(held_cells, held)

    return run


def _with_cells(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy(zero_copy_only=False)
            found = cells(prints, max_bits)
            yield pa.RecordBatch.from_pydict({"cell": found.ravel(), "print": np.repeat(prints, found.shape[1])})

    return run


def _with_fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` with ``print`` in place of ``text``, stored."""
    from campuslens.plans.shaping import cut_lineage

    return cut_lineage(with_text_column(docs, "print", T.LongType(), lambda: lambda text: fingerprint(text, size)).drop("text"))


def _with_components(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (one row per ``print``) with ``component``, which steps of ``max_bits`` bits at most connect."""
    near = (distinct.select("print").mapInArrow(_with_cells(max_bits), "cell long, print long")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_link_cells(max_bits), "a long, b long"))
    return (distinct.join(components(near), F.col("print") == F.col("node"), "left")
            .select(*distinct.columns, F.coalesce("component", "print").alias("component")))


def near_duplicate_groups(docs: DataFrame, name: str = "component_id", size: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print`` (the fingerprint) and ``name``: the smallest ``doc_id`` that a document
    reaches by steps between fingerprints that differ in ``max_bits`` bits at most.

    One row per row of ``docs``.  Texts without words, null ones too, have
    fingerprint 0.  Equal fingerprints are compared as one, whatever their
    number.  A row without ``doc_id`` takes part, but names no group unless no
    member has an id.
    """
    prints = _with_fingerprints(docs.select("doc_id", "text"), size)
    known = _with_components(prints.groupBy("print").agg(F.min("doc_id").alias("first")), max_bits)
    smallest = known.groupBy(F.col("component").alias("of")).agg(F.min("first").alias(name))
    named = known.join(smallest, F.col("component") == F.col("of")).select(F.col("print").alias("key"), name)
    return prints.join(named, F.col("print") == F.col("key")).select("doc_id", "print", name)


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: that of the smallest ``doc_id``.

    Rows are told apart by keys of their own, so rows without ``doc_id`` and
    different texts under one ``doc_id`` stay, unless they are near duplicates.
    """
    key = free_name(docs, "row_key")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    # Null ids come last; the text decides between rows of one id, whatever the order in which they are read.
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("digest"), F.col(key).alias("kept"))
    prints = _with_fingerprints(rows.select(rank.alias("rank"), "text"), size)
    known = _with_components(prints.groupBy("print").agg(F.min("rank").alias("first")), max_bits)
    kept = known.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.kept").alias(key))
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and the smallest id among its near duplicates."""
    return (near_duplicate_groups(table(spark, folder, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
