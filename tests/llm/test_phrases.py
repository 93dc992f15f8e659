"""Phrase mining against a plain recomputation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from campuslens.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase int"


def plain_phrases(rows, most=2000, least=30):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for (lang, *p), a in counts.items():
        if len(p) < 2 or a < least:
            continue
        cuts = [(counts[lang, *p[:k]], counts[lang, *p[k:]]) for k in range(1, len(p))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, p, a, l, r, total[lang], score))
    longer = {}
    for lang, p, a, *_ in found:
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                longer[lang, *p[i:i + k]] = max(a, longer.get((lang, *p[i:i + k]), 0))
    left = sorted(((f[0], -f[6], -f[2], " ".join(f[1]).encode(), f) for f in found if 100 * longer.get((f[0], *f[1]), 0) < 80 * f[2]),
                  key=lambda x: x[:4])
    ranks = Counter()
    for lang, *_, f in left:
        ranks[lang] += 1
        if ranks[lang] <= most:
            yield lang, ranks[lang], " ".join(f[1]), *f[2:]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: odd ones first, then words that often follow each other."""
    rng = random.Random(6)
    words = ["Ärger", "a", "b", "New", "york", "city", "hall", "x y", "é", "🙂", "the", "of"]
    odd = [(None, "en"), ("", "en"), (" \t ", None), ("!?", "en"), ("the the the the the " * 60, "en"), ("only " * 200, None),
           ("b\x0bB b\tB\x1cb " * 40, "de")]
    made = []
    for _ in range(400):
        text = []
        for _ in range(rng.randrange(60)):
            text += rng.choice([["New", "York", "City", "hall"], ["the", "end", "of"], [rng.choice(words)], [rng.choice(words)]])
            text[-1] += rng.choice(["", "", "", "", ".", ",", "\n", " \t"])
        made.append((" ".join(text), rng.choice(["en", "en", "de", None, "und"])))
    return odd + made


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_a_plain_recomputation(spark, rows, small, monkeypatch):
    if small:  # containers burst, tries spill, and texts are cut
        for name, value in {"FULL_CONTAINER": 3, "FULL_TRIE": 20, "SEGMENT": 200, "GATHERED": 100}.items():
            monkeypatch.setattr(phrases, name, value)
    docs = spark.createDataFrame([(k, *r, 1) for k, r in enumerate(rows)], DOCS).repartition(3)
    for most, least in ((2000, 30), (5, 30), (2000, 2)):
        want = list(plain_phrases(rows, most, least))
        got = sorted(map(tuple, phrases.best_phrases(docs, most, least).collect()))
        assert len(want) > 9 and got == sorted(want)


def test_no_phrases(spark):
    assert phrases.best_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.best_phrases(spark.createDataFrame([(1, None, None, 1), (2, "one two", "en", 1)], DOCS)).count() == 0


def test_large_counts_stay_exact(spark):
    a, l = 4_000_000_000_000_000_000, 4_000_000_000_000_000_001
    row = spark.createDataFrame([(a, l, l)], "a long, l long, r long").selectExpr(
        f"cast(a as decimal(20,0)) * {phrases.SCALE} div (cast(l as decimal(20,0)) + r) as score").first()
    assert row.score == phrases.SCALE * a // (2 * l)
