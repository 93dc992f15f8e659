"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from campuslens.plans.shaping import scratch_dir

# A word for the operators that split on white space only.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once as Parquet to a new folder beside the session's checkpoints and read from there.

    Takes less space than a checkpoint, and survives lost executors as well.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, parts: int) -> Column:
    """The part, from 0 to ``parts`` - 1, that a document falls in; null ids fall in part 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0)).cast("int")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first variation of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"{wanted}_"
    return wanted


def with_text_column(df: DataFrame, name: str, kind, make: Callable[[], Callable[[str | None], object]],
                     text: str = "text", previous: str | None = None) -> DataFrame:
    """Add column ``name`` of Spark type ``kind``, computed in Python from each text.

    ``make`` is called once in every task and returns the function of one text
    (of the text and the value of column ``previous``, if that is named, which
    the new column then replaces).  Rows stay where they are.
    """
    kept = [f for f in df.schema.fields if f.name != previous]
    schema = StructType([*kept, StructField(name, kind)])
    arrow_kind = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            if previous:
                before = batch.column(batch.schema.get_field_index(previous)).to_pylist()
                made = [one(t, b) for t, b in zip(texts, before, strict=True)]
            else:
                made = [one(t) for t in texts]
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(made, arrow_kind)], [*[f.name for f in kept], name])

    return df.mapInArrow(run, schema)


def cut_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every span (``start``, ``end``: code points, sorted, apart) replaced by ``mark``."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    return F.array_join(
        F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), mark)
