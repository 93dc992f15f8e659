"""Reports that repeat an earlier report of the same problem."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.time import microseconds
from campuslens.sources.tables import Tables

WINDOW_HOURS, SHARE = 24, "0.75"
# Reports are compared in stretches of so many windows; each stretch also gets the last window of the one before.
STRETCH_WINDOWS = 4
# Entries of a table of words by reports that is held at a time.
TABLE_CELLS = 1 << 26


def first_repeated(ids: np.ndarray, at: np.ndarray, place: np.ndarray, starts: np.ndarray, words: np.ndarray, own: np.ndarray,
                   window: int, share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``own`` reports that repeat another, and of the earliest report that each repeats.

    Reports come in the order of ``at`` and ``ids``.  Report ``i`` has the word
    numbers ``words[starts[i]:starts[i + 1]]``; ``place`` is -1 if unknown.  The
    earlier reports are gone through block by block, and whoever has found one
    is done, so many equal reports cost little.
    """
    n, sizes, (part, whole) = len(ids), np.diff(starts), share
    since = np.searchsorted(at, at - window)
    new = np.ones(n, bool)
    new[1:] = (at[1:] != at[:-1]) | (ids[1:] != ids[:-1])
    until = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    found, pending = np.full(n, -1), np.flatnonzero(own & (since < until))
    block = max(64, min(1 << 14, TABLE_CELLS // (int(words.max(initial=0)) + 1)))
    for low in range(0, n, block):
        high = min(low + block, n)
        asking = pending[(since[pending] < high) & (until[pending] > low)]
        if not len(asking):
            continue
        has = np.zeros((int(words.max(initial=0)) + 1, high - low), np.uint8)
        has[words[starts[low]:starts[high]], np.repeat(np.arange(high - low), sizes[low:high])] = 1
        # Sets of a and b words with c in common have c / (a + b - c) of their words in common.
        enough = {int(a): -(-part * (a + sizes[low:high]) // (part + whole)) for a in np.unique(sizes[asking])}
        enough = {a: e.astype(np.uint8 if max(a, e.max()) < 256 else np.uint32) for a, e in enough.items()}
        for i in asking.tolist():
            a, b = max(since[i] - low, 0), min(until[i], high) - low
            least = enough[int(sizes[i])][a:b]
            near = np.flatnonzero(has[words[starts[i]:starts[i + 1]], a:b].sum(axis=0, dtype=least.dtype) >= least) + (a + low)
            if len(near) and place[i] >= 0:
                near = near[(place[near] == place[i]) | (place[near] < 0)]
            if len(near):
                found[i] = near[0]
        pending = pending[found[pending] < 0]
    repeats = np.flatnonzero(found >= 0)
    return repeats, found[repeats]


def duplicate_reports(t: Tables, window_hours: int = WINDOW_HOURS, share: str = SHARE) -> DataFrame:
    """``id, original_id``: reports that repeat another, with the earliest report that each repeats.

    A report repeats an earlier one, at most ``window_hours`` older, if their
    descriptions have ``share`` of their words in common and they don't name
    two different places.  Panic alerts take no part.

    In busy times each report resembles very many others, so pairs are never
    stored: each stretch of time is searched where its reports are, and only
    the earliest match of a report leaves it.
    """
    window = int(window_hours * 3_600_000_000)
    stretch = max(window * STRETCH_WINDOWS, 1)
    exact_share = Decimal(share).as_integer_ratio()
    words = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(r"([\p{L}\p{Nd}]+)"), 1))
    reports = (t.incidents.where(F.coalesce("is_panic", F.lit(0)) != 1)
               .select("id", "location_id", microseconds(F.col("created_at")).alias("at"), F.array_join(words, " ").alias("words"))
               .where((F.col("words") != "") & F.col("at").isNotNull()))
    own, last = (at - F.pmod(at, F.lit(stretch)) for at in (F.col("at"), F.col("at") + window))
    dealt = reports.withColumn("own", own).withColumn("stretch", F.explode(F.array_distinct(F.array("own", last))))

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by([("at", "ascending"), ("id", "ascending")]).combine_chunks()
        lists = pc.split_pattern(group["words"], " ").combine_chunks()
        numbers = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        places = group["location_id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        ids = group["id"].to_numpy()
        repeats, originals = first_repeated(
            ids, group["at"].to_numpy(), places, np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]), numbers,
            pc.equal(group["own"], group["stretch"]).to_numpy(), window, exact_share)
        return pa.table({"id": ids[repeats], "original_id": ids[originals]})

    # A fixed number of parts: there is more to compare than the size of the data tells.
    parts = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, "stretch").groupBy("stretch").applyInArrow(search, "id long, original_id long")


DUPLICATE_REPORTS_SQL = f"""
WITH r AS (
  SELECT id, created_at, location_id, list_distinct(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{Nd}}]+')) AS words
  FROM incidents WHERE coalesce(is_panic, 0) <> 1)
SELECT b.id, arg_min(a.id, (a.created_at, a.id)) AS original_id
FROM r a JOIN r b ON a.created_at <= b.created_at AND a.created_at >= b.created_at - INTERVAL {WINDOW_HOURS} HOUR
  AND (a.created_at < b.created_at OR a.id < b.id)
WHERE (a.location_id IS NULL OR b.location_id IS NULL OR a.location_id = b.location_id) AND len(a.words) > 0 AND len(b.words) > 0
  AND len(list_intersect(a.words, b.words)) >= {SHARE} * (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)))
GROUP BY b.id
"""
