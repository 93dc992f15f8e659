"""Archiving in the face of stops and reruns, and suggested categories."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from campuslens.operators import archive, suggestions
from campuslens.sources.tables import Tables
from tests.builders import incident, tables
from tests.conftest import assert_same, duck


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_row_is_archived_or_live(spark, data_dir, scale, monkeypatch):
    root, work = f"{data_dir}/{scale}", tempfile.mkdtemp(prefix="run-")
    t, kept = Tables(spark, root), f"{work}/archive"

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    for step in ("messages", "status_history"):  # runs that stop halfway leave nothing that counts
        with monkeypatch.context() as m, pytest.raises(Stopped):
            m.setattr(archive, "table_path", lambda base, name: stop() if name == step else f"{base}/{name}.parquet")
            archive.archive_incidents(t, kept, f"{work}/stopped-{step}")
        assert archive.read_archive(spark, kept, "incidents").count() == 0

    moved = archive.archive_incidents(t, kept, f"{work}/live")
    assert moved.count() > 0
    assert_same(moved, duck(root), archive.ARCHIVE_INCIDENTS_SQL)
    live = Tables(spark, f"{work}/live")

    def whole():
        for name in archive.KEYS:
            gone = archive.read_archive(spark, kept, name)
            assert same_rows(live.table(name).unionByName(gone.drop("year")), t.table(name)), name
        return archive.read_archive(spark, kept, "incidents").count()

    before = whole()
    assert archive.archive_incidents(live, kept, f"{work}/again").count() == 0
    assert archive.archive_incidents(t, kept, f"{work}/old-tables-again").count() == moved.count()
    assert whole() == before
    later = archive.archive_incidents(live, kept, f"{work}/later", before="2027-01-01 00:00:00")
    assert later.count() > 0 and archive.read_archive(spark, kept, "incidents").count() == before + later.count()


def test_suggestions_follow_a_word_of_their_own(spark):
    """Invented reports: each category has its own word among many common ones, and one category is much larger."""
    rng = random.Random(8)
    own = {1: "lámpara", 2: "leak", 3: "x-7", 7: "noise"}
    fill = [f"word{k}" for k in range(300)]

    def text(word):
        words = [*rng.choices(fill, k=rng.randrange(25)), word]
        rng.shuffle(words)
        return " ".join(words)

    rows = [incident(k, category=c, description=text(own[c])) for k, c in enumerate([1] * 5000 + [2] * 100 + [3] * 100 + [7] * 150)]
    asked = {10_000 + k: rng.choice(list(own)) for k in range(300)}
    rows += [incident(k, description=text(own[c])) for k, c in asked.items()]
    rows += [incident(1, category=99, description="unknown"), incident(20_000, description=" \tLEAK here"), incident(20_001, description="leak HERE\n"), incident(20_002, description="")]
    t = tables(spark, incidents=rows)
    got = {r.id: r.category_id for r in suggestions.suggest_category(t).collect()}
    assert got.keys() == asked.keys() | {20_000, 20_001, 20_002}
    assert sum(got[k] == c for k, c in asked.items()) >= 0.97 * len(asked)
    assert got[20_000] == got[20_001] == 2 and got[20_002] == 1
    assert suggestions.suggestion_accuracy(t).first().share > 0.95
    nothing = t.replace(incidents=t.incidents.where("category_id is null"))
    assert {r.category_id for r in suggestions.suggest_category(nothing).collect()} == {None}
    assert suggestions.suggestion_accuracy(nothing).first().held_out == 0


def test_suggestions_are_right_for_most_incidents_set_aside(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    commonest = t.incidents.where("category_id is not null").groupBy("category_id").count().agg(F.max("count") / F.sum("count")).first()[0]
    measured = suggestions.suggestion_accuracy(t).first()
    assert measured.held_out > 100 and measured.share > 0.8 * commonest
