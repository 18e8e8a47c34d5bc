"""Phrase collocations against counting one phrase after the other.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from stratocost.llm import phrases


def plainly(rows, least=10, best=2000, share=50, longest=3):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i : i + size]] = max(within[p[i : i + size]], a)
        found = []
        for p, a in candidates.items():
            if 100 * within[p] >= share * a:
                continue
            value, cut = min((phrases.SCALE * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((value, a, " ".join(p), f[p[:cut]], f[p[cut:]]))
        found.sort(key=lambda x: (-x[0], -x[1], x[2].encode()))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p, a, l, r, n, value) for i, (value, a, p, l, r) in enumerate(found[:best])]
    return sorted(out)


def made_up(seed, size):
    draw = random.Random(seed)
    words = ["New", "york", "CITY", "ÉTÉ", "été", "the", "the", "of", "\x00", "A\x01", *(f"w{i}" for i in range(25))]
    stops = [" "] * 9 + ["  ", "\t", ". ", ",", "\n", "\x0b", "\xa0"]
    text = lambda: "".join(draw.choice([*words, "new york city", "la la la"]) + draw.choice(stops) for _ in range(draw.randint(0, 60)))
    return [(draw.choice(["en", "de", None, "und"]), text()) for _ in range(size)]


def test_equals_a_plain_count(spark, monkeypatch):
    rows = made_up(1, 600) + [("en", None), ("fr", ""), ("en", "of the " * 50_000), ("de", "Alone")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    assert sorted(map(tuple, phrases.mine_phrases(docs).collect())) == plainly(rows)
    # Nearly all bits set, few keys sent to every task, and a short list.
    monkeypatch.setattr(phrases, "MARKS", 64)
    monkeypatch.setattr("stratocost.llm.tables.HOT_KEYS", 4)
    assert sorted(map(tuple, phrases.mine_phrases(docs, best=30, least=5, share=80).collect())) == plainly(rows, 5, 30, 80)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_runs_of_four_words(monkeypatch):
    monkeypatch.setattr(phrases, "SIDE", 2)
    monkeypatch.setattr(phrases, "CROWDED", 150)  # some tiles are dense, some sparse
    words = np.random.default_rng(2).integers(0, 5, (4, 3000)) * 10**15
    found, n = phrases.count_runs(words)
    assert dict(zip(map(tuple, found.T.tolist()), n.tolist())) == Counter(map(tuple, words.T.tolist()))


def test_scores_are_exact(spark):
    draw = random.Random(3)
    rows = [(10**14 - 1,) * 3, (10, 10, 10), (3, 10**14 - 1, 10**14 - 1), (10**13 + 7, 10**13 + 7, 10**13 + 8)]
    rows += [(a, a + draw.randrange(10**k), a + draw.randrange(10**k)) for k in range(1, 14) for a in [draw.randrange(1, 10**k)] for _ in range(20)]
    out = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", phrases.score(*map(phrases.F.col, "alr")).alias("s")).collect()
    assert all(x.s == phrases.SCALE * x.a**2 // (x.l * x.r) for x in out)
