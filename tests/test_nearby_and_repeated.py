"""The nearest support point and repeated reports, against plain recomputation."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest

from campuslens.operators import duplicates, support
from campuslens.sources.tables import Tables
from tests.builders import T0, incident, tables
from tests.conftest import duck


def place(k, lat, lon, kind="support_point", active=1):
    return (k, f"Place {k}", kind, None, lat, lon, active)


def metres(a, b):
    """Length of the arc between two points given in degrees, by the angle between their directions."""
    u, v = ([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))]
            for p, q in (a, b))
    cross = [u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0]]
    return support.EARTH_RADIUS * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v)))


@pytest.mark.parametrize("block", [1000, 2])
def test_nearest_support_point(spark, block, monkeypatch):
    from decimal import Decimal as D

    monkeypatch.setattr(support, "BLOCK_POINTS", block)
    points = {5: (D("-12.05"), D("-77.05")), 3: (D("-12.05"), D("-77.05")), 8: (D("-12.05000001"), D("-77.05")), 9: (D("12.05"), D("102.95"))}
    rows = [place(k, *p) for k, p in points.items()] + [place(1, D(0), D(0), active=0), place(2, D(0), D(0), active=None), place(4, D(0), D(0), "Support point")]
    at = [("-12.05", "-77.05"), ("-12.05000001", "-77.05000001"), ("0", "0"), ("12.05", "102.95"), ("12.05", "102.9499"), ("89.9", "10")]
    t = tables(spark, locations=rows, incidents=[incident(k, lat=a, lon=b) for k, (a, b) in enumerate(at)] + [incident(50, lat="1"), incident(51)])
    got = {r.id: r for r in support.nearest_support(t).collect()}
    assert got.keys() == set(range(len(at)))
    for k, here in enumerate(at):
        far = {p: metres([float(x) for x in here], [float(x) for x in q]) for p, q in points.items()}
        nearest = min(sorted(far), key=lambda p: round(far[p], 5))
        assert got[k].location_id == nearest and got[k].metres == pytest.approx(far[nearest], abs=1e-4)
    assert got[0].metres == 0 and got[0].location_id == 3 and got[1].metres == pytest.approx(0.00108744, abs=1e-7)
    assert support.nearest_support(t.replace(locations=t.locations.where("id = 1"))).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_support_matches_duckdb_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {r.id: (r.location_id, r.metres) for r in support.nearest_support(Tables(spark, root)).collect()}
    want = {i: (p, m) for i, p, m in duck(root).execute(support.NEAREST_SUPPORT_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(got[i][0] == p and got[i][1] == pytest.approx(m, abs=1e-3) for i, (p, m) in want.items())


def plain_duplicates(rows, hours, share):
    words = {r[0]: set(re.findall(r"[^\W_]+", r[1].lower())) for r in rows}
    kept = sorted((r for r in rows if r[9] != 1 and words[r[0]]), key=lambda r: (r[10], r[0]))
    for k, b in enumerate(kept):
        for a in kept[:k]:
            common = len(words[a[0]] & words[b[0]])
            if (b[10] - a[10] <= dt.timedelta(hours=hours) and (None in (a[6], b[6]) or a[6] == b[6])
                    and 100 * common >= share * (len(words[a[0]] | words[b[0]]))):
                yield b[0], a[0]
                break


def test_repeated_reports(spark):
    """Invented reports, many of them equal or at the borders of the window and the share."""
    rng = random.Random(3)
    texts = ["There is a broken lamp near the gate", "there is a BROKEN lamp, near the gate!", "There is a broken lamp near the old gate today",
             "a b c d", "a b c", "a b c e", "d c b a a", "lamp", "¿¡…!", "", "Está rota la lámpara número 5", "Esta rota la lampara numero 5", "x " * 3000]
    rows = []
    for k in range(400):
        created = T0 + dt.timedelta(hours=rng.randrange(60), seconds=rng.choice([0, 0, 0, 1, 1800]))
        rows.append(incident(k, description=rng.choice(texts), created=created, location=rng.choice([None, 1, 2, 3]), panic=rng.choice([0, 0, 0, None, 1])))
    rng.shuffle(rows)
    t = tables(spark, incidents=rows)
    for hours, share in ((24, 75), (1, 100), (30, 30)):
        got = sorted(map(tuple, duplicates.duplicate_reports(t, hours, str(share / 100)).collect()))
        assert got == sorted(plain_duplicates(rows, hours, share)) and len(got) > 50


def test_similar_reports_store_no_pairs(spark):
    """Reports of one hour that all resemble each other, made up for the test."""
    rows = [incident(k, description=f"There is a broken lamp near the main gate {k}", created=T0 + dt.timedelta(seconds=k), location=None) for k in range(500)]
    found = duplicates.duplicate_reports(tables(spark, incidents=rows))
    assert "Join" not in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == [(k, 0) for k in range(1, 500)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeated_reports_match_duckdb_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = sorted(map(tuple, duplicates.duplicate_reports(Tables(spark, root)).collect()))
    assert got == sorted(duck(root).execute(duplicates.DUPLICATE_REPORTS_SQL).fetchall())
