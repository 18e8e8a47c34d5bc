"""Lines shared by many documents, against a plain count.  All texts are made up for the tests."""

import random
from collections import defaultdict

from stratocost.llm import common_lines

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plainly(rows, documents):
    """Each row's lines, dropped lines and kept text, counting one row after the other."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id, text))
    out = []
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if not key(line) or len(holders[key(line)]) < documents]
        out.append((doc_id, len(every), len(every) - len(kept), "\n".join(kept)))
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_equals_a_plain_count(spark):
    draw = random.Random(5)
    lines = ["Subscribe now", " subscribe NOW\t", "ÉCOLE", "école", "École", "\r", "", "\x0bAll rights\xa0", "all rights\xa0", *(f"line {i}" for i in range(12))]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 9)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n"), (53, "\n" * 30), (54, "subscribe now\n" * 20), rows[0], rows[0], (None, "Subscribe now\nx"), (None, "école\ny"), (0, "line 1\nline 1")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, cuts string, n_lines int").repartition(5)
    for documents in (1, 4, 10):
        assert ordered(common_lines.without_common_lines(docs, documents).collect()) == ordered(plainly(rows, documents))


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "same line")] * 12 + [(2, "same line")], "doc_id long, text string")
    assert all(r.n_dropped == 0 for r in common_lines.without_common_lines(docs, 3).collect())
    assert all(r.text == "" and r.n_dropped == 1 for r in common_lines.without_common_lines(docs, 2).collect())


def test_long_text_and_empty_table(spark):
    own = "\n".join(f"own line {i}" for i in range(200_000))
    docs = spark.createDataFrame([(i, f"Shared\n{own}\nshared" if i == 3 else "shared") for i in range(10)], "doc_id long, text string")
    out = {r.doc_id: r for r in common_lines.without_common_lines(docs).collect()}
    assert (out[3].n_lines, out[3].n_dropped, out[3].text) == (200_002, 2, own)
    assert common_lines.without_common_lines(docs.limit(0)).count() == 0


def test_rare_keys_meet_in_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr("stratocost.llm.tables.HOT_KEYS", 2)
    rows = [(i, f"everywhere\nhere {i % 3}\nown {i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert ordered(common_lines.without_common_lines(docs, 4).collect()) == ordered(plainly(rows, 4))
