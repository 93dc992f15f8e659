"""Jobs that apply the commands of one kind: decide, write what changes, keep the rejects, and notify."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators import notifications as N
from campuslens.plans.shaping import scratch_dir
from campuslens.sources.io import write_changes
from campuslens.sources.tables import Tables


def write_notices(t: Tables, notices: DataFrame, dest: str) -> None:
    """Add notifications with new ids under ``dest``, and the pushes for them to ``dest/outbox``."""
    write_changes(N.notification_rows(t, notices), dest)
    N.outbox(t, notices).write.mode("append").parquet(f"{dest}/outbox")


def apply_kind(t: Tables, kind: str, dest: str, decide: Callable[[Tables], DataFrame],
               changes: Callable[[Tables], dict[str, DataFrame]]) -> Tables:
    """Apply the commands of one kind and write the outcome under ``dest``, a new folder.

    ``decide`` tells which commands are accepted.  Its decisions are stored
    once, in ``dest/decisions``, and all else follows from them: the tables of
    ``changes`` (of a table that only grows, the new rows, which belong at its
    end; else the whole new table), ``rejects`` with their reasons, and, where
    people are to be told, ``notifications`` and the ``outbox`` of pushes.

    Returns the tables that were read, with the decisions settled.
    """
    own = t.replace(commands=t.commands.where(F.col("kind") == kind))
    decisions = own.settle(decide, f"{dest}/decisions")
    decisions.where("not accepted").select("seq", "reason").write.parquet(f"{dest}/rejects")
    write_changes(changes(own), dest)
    if kind in N.NOTIFYING:
        notices = own.settle(lambda own: N.notices(own, (kind,)), f"{dest}/notices")
        write_notices(own, notices, dest)
    return own


def command_job(kind: str, decide: Callable[[Tables], DataFrame], changes: Callable[[Tables], dict[str, DataFrame]],
                *columns: str, result: Callable[[Tables], DataFrame] | None = None) -> Callable[..., DataFrame]:
    """The job that applies the commands of one kind to the tables of a folder, see :func:`apply_kind`.

    It returns ``columns`` of ``result``, or else of the decisions.  Its
    argument ``dest`` defaults to a new folder under the shared checkpoint folder.
    """
    def job(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
        own = apply_kind(Tables(spark, root), kind, dest or scratch_dir(spark, f"commands-{kind}"), decide, changes)
        return (result or decide)(own).select(*columns)

    job.__name__, job.__doc__ = f"{(result or decide).__name__}_job", (result or decide).__doc__
    return job


def notice_job(kinds: tuple[str, ...], audience: str | None, *columns: str) -> Callable[..., DataFrame]:
    """The job that writes the notifications, and pushes, that follow from commands of ``kinds`` for one or both audiences."""
    def job(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
        t, dest = Tables(spark, root), dest or scratch_dir(spark, "notices")
        notices = t.settle(lambda t: N.notices(t, kinds, audience), f"{dest}/notices")
        write_notices(t, notices, dest)
        return (spark.read.parquet(f"{dest}/outbox") if "token" in columns else notices).select(*columns)

    return job
