"""The training-text operators on small tables, against plain versions of the same rule.

All texts, labels and pages here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from stratocost.llm import fingerprints, language_id, language_model, near_duplicates, overlaps, packing, page_text, sentence_spans, url_rules
from stratocost.llm.words import split_column, split_words, utf8

DOCS = "doc_id long, text string, lang string, source string, n_chars long, range string"
ODD = [None, "", "   ", "!?", "a", "É", "the the the the the the the"]


def words_of(n, seed, vocabulary=300):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, words_of(60, 1) + ".", words_of(60, 1) + ".", words_of(9000, 2), *(words_of(40 + i, i) + ".\nIt ended. " + words_of(12, i + 50) for i in range(3, 30))]
    rows = [(i, t, "en" if i % 3 else None, "s", None if t is None else len(t), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id at all", None, None, None, None)], DOCS).repartition(3).cache()


def test_packing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    out = packing.pack_documents(docs, path, 512).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in out:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    filled = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512
    assert sum(r.length for r in out) == sum(len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())


def test_words_encode_like_whole_texts():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    # Made-up strings of letters, signs and marks that change with case, composition or place.
    draw = random.Random(3)
    texts = ["".join(draw.choice("aÉé İıΣσς'.,!#_1²\u0301\u0308가ǅẞK\u200d中") for _ in range(draw.randint(0, 14))) for _ in range(5000)]
    texts += ["", "It's the end. THE END!!", "a <|endoftext|> b", "a\x1cb c"]
    for _ in range(2):  # with an empty cache, then with a full one
        assert encoder.encode(texts) == [encoder.one(t) for t in texts]


def test_packing_fills(spark):
    rng = random.Random(4)
    histogram = dict(Counter(rng.randrange(1, 400) for _ in range(5000)))
    places = packing.plan_packs(histogram, 1000)
    assert sum(p[3] for p in places) == 5000
    packs = max(p[2] + p[3] for p in places)
    assert sum(k * n for k, n in histogram.items()) / (1000 * packs) > 0.98


def test_url_rules(spark):
    urls = ["http://a.Example.net/en/x", "http://example.net/de", "http://example.com/de/1", "http://x.org/fr/", "http://notnet/", "http://a.net?x", "http://my-casino.org/", None, "no scheme"]
    out = {r.page_id: r for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [out[i].rule for i in range(9)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert [out[i].verdict for i in range(9)] == ["allow", "block", "block", "allow", "allow", "allow", "block", "allow", "allow"]
    assert (out[0].host, out[0].path, out[5].path, out[8].host) == ("a.example.net", "/en/x", "", "")


def test_near_duplicates(spark, docs):
    base = words_of(200, 77).split()
    near = base[:100] + ["changed"] + base[101:]
    far = base[:100] + words_of(100, 78).split()
    more = spark.createDataFrame([(100, " ".join(base)), (101, " ".join(near)), (102, " ".join(far)), (103, " ".join(base).upper())], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(more)
    out = {r.doc_id: r.class_id for r in near_duplicates.classes(both).collect()}
    assert [out[i] for i in (100, 101, 102, 103)] == [100, 100, 102, 100]
    assert out[7] == out[8] == 7 and out[0] == 0 and out[1] == 1
    kept = Counter(r.doc_id for r in near_duplicates.keep_one(both).collect())
    assert kept[100] == 1 and not kept[101] and not kept[103] and kept[102] == 1 and not kept[8] and kept[None] == 1


def test_near_duplicates_in_a_crowd(spark):
    # All texts share a passage and are 0.73 alike; each and the next one are 0.81 alike.
    passage = " ".join(f"s{k}" for k in range(300))
    own = lambda i: " ".join([*(f"p{i // 2}x{k}" for k in range(18)), *(f"o{i}x{k}" for k in range(36))])
    texts = spark.createDataFrame([(i, f"{passage} {own(i)}") for i in range(600)], "doc_id long, text string")
    out = {r.doc_id: r.class_id for r in near_duplicates.classes(texts).collect()}
    assert out == {i: i - i % 2 for i in range(600)}


def test_signatures_estimate_similarity():
    doc, run = np.repeat([0, 1], 300), np.concatenate([np.arange(300), np.arange(60, 360)]).astype(np.uint64)
    a, b = near_duplicates.signatures(doc, run, np.ones(600), 2, 1024)
    assert abs((a == b).mean() - 240 / 360) < 0.06


def test_language_model(docs):
    out = {r.doc_id: r for r in language_model.score_texts(docs, docs).collect()}
    token = lambda t: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    count = Counter(w for r in docs.collect() for w in token(r.text))
    total = sum(count.values())
    for r in docs.collect():
        base = sum(log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in token(r.text))
        assert out[r.doc_id].base_score == pytest.approx(base)
        assert (out[r.doc_id].n_tokens, out[r.doc_id].train_tokens) == (len(token(r.text)), total)


def test_every_byte_run_counts(docs, monkeypatch):
    texts = [(r.doc_id, (r.text or "")[:300]) for r in docs.collect()]
    few = docs.sparkSession.createDataFrame(texts, "doc_id long, text string")
    learnt = few.where("doc_id % 4 > 0")
    end = bytes([language_model.END])
    after = {}
    for i, text in texts:
        if i is not None and i % 4:
            data = end * 6 + re.sub("[A-Z]", lambda m: m[0].lower(), text).encode() + end
            for at in range(6, len(data)):
                for k in range(3, 7):
                    if data[at - 1 : at + 1] != end * 2:
                        after.setdefault(data[at - k : at], Counter())[data[at]] += 1
    counted = language_model.byte_grams(*utf8(pa.array([t for i, t in texts if i is not None and i % 4])))
    trie = language_model.build_trie({k: (keys, n) for k, keys, n in counted if k <= language_model.SHORT})

    def cost(text):
        data, total = end * 6 + re.sub("[A-Z]", lambda m: m[0].lower(), text).encode() + end, 0.0
        for at in range(6, len(data)):
            p = language_model.short_probabilities(trie, np.array([int.from_bytes(data[at - 2 : at + 1])]))[0]
            for k in range(3, 7):
                seen = after.get(data[at - k : at])
                if seen:
                    p = (seen[data[at]] + len(seen) * p) / (seen.total() + len(seen))
            total += log10(p)
        return total

    for share in (1e-3, 1.0):  # some runs are common, then none
        monkeypatch.setattr(language_model, "GRAM_SHARE", share)
        out = {r.doc_id: r.score for r in language_model.score_texts(few, learnt).collect()}
        assert all(out[i] == pytest.approx(cost(text), rel=1e-5) for i, text in texts)


def test_trie_is_a_distribution():
    data, offsets = np.frombuffer(b"banana bandana", np.uint8), np.array([0, 6, 14])
    trie = language_model.build_trie({n: (k, c) for n, k, c in language_model.byte_grams(data, offsets)})
    of = np.ones(trie.width)
    of[-2:] = 255 - (trie.width - 2), 0
    assert np.allclose(10.0 ** trie.cost.reshape(-1, trie.width).astype(float) @ of, 1, atol=1e-4)


def test_languages(spark):
    words = {"en": "the cat and dog with this house", "de": "der Hund und die Katze nicht für", "fr": "le chat et la maison avec être"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(words[k].split()) for _ in range(20)), k) for i, k in enumerate(list(words) * 60)]
    seen = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = language_id.identify_languages(seen.where("doc_id % 5 = 0").union(spark.createDataFrame([(-1, None, "en"), (-2, "12 !", None)], seen.schema)), seen.where("doc_id % 5 > 0"))
    found = {r.doc_id: r.lang_pred for r in out.collect()}
    assert found[-1] == found[-2] == "und"
    assert np.mean([found[i] == k for i, _, k in rows if i in found]) > 0.95


def test_overlaps(spark):
    item = words_of(30, 5).split()
    items = spark.createDataFrame([(7, " ".join(item)), (11, "Rare pair"), (12, None)], "item_id long, text string")
    texts = ["x " + " ".join(item[3:20]).upper() + " y", " ".join(item[:9]), "a rare, pair! b", None, " ".join(item[:12] + item[5:16])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in overlaps.find_overlaps(docs, items).withColumn("hit", overlaps.covered_words()).collect()}
    assert [out[i].hit for i in range(5)] == [17, 0, 2, 0, 23]
    assert [(m.item, m.start, m.length) for m in out[0].matches] == [("7", 1, 17)]
    assert [r.doc_id for r in overlaps.remove_contaminated(docs, items).orderBy("doc_id").collect()] == [1, 3]


def test_split_column_equals_one_split():
    texts = pa.array(["one two", None, "", "Three, four. five", "x" * 50, " ", "six"], pa.string())
    whole, parts = split_words(*utf8(texts)), split_column(texts, size=8)
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(whole, parts))
    assert not len(split_column(texts[:0]).hashes)


def test_sentence_spans(spark, docs):
    passage = ". ".join(words_of(12, i) for i in range(5)) + "."
    rows = [(1, f"First one. {passage} Tail.", 9), (2, f"Second one.\n{passage}\nOther tail here.", 9), (3, "Short. Text.", 9), (4, None, None)]
    out = {r.doc_id: r for r in sentence_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()}
    assert out[1].text == rows[0][1] and out[3].text == "Short. Text." and out[4].text is None
    assert out[2].text == "Second one.\nOther tail here." and out[2].n_chars == len(out[2].text)
    assert sentence_spans.remove_repeats(docs).count() == docs.count()


def test_passages_that_begin_inside_a_sentence(spark):
    rng = random.Random(8)
    text = lambda: [f"w{rng.randrange(10**9)}" + "." * (k == n) for n in (rng.randrange(5, 29) for _ in range(12)) for k in range(1, n + 1)]
    first = [text() for _ in range(60)]
    later = [text()[:40] + a[i : i + 62] + text() for a in first for i in [rng.randrange(len(a) - 62)]]
    rows = [(i, " ".join(t)) for i, t in enumerate(first + later)]
    out = {r.doc_id: r.text.split() for r in sentence_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i] == t for i, t in enumerate(first))
    runs = lambda t: {tuple(t[i : i + 50]) for i in range(len(t) - 49)}
    for i, (a, b) in enumerate(zip(first, later)):
        assert set(b) - set(a) <= set(out[60 + i])
        # What 50-word repeats are left hold fewer than 20 words in whole sentences.
        for run in runs(a) & runs(out[60 + i]):
            ends = [k for k, w in enumerate(run) if w.endswith(".")]
            assert not ends or ends[-1] - ends[0] < 20


def test_page_text(spark):
    page = "<html><head><title>T</title></head><body><nav>Menu</nav>{}<div class='ad'>Buy</div><footer>F</footer>"
    pages = [
        ("http://a.org/1", page.format("<article><h1>Head</h1><p>A &amp; <b>b</b>\n c<br>d<p>e<div class=comments>no</div></article>")),
        ("http://b.org/1", page.format("<p>Site line<p>Own text one<p>Site end")),
        ("http://b.org/2", page.format("<p>Site line<p>Own text two<p>Site end")),
        (None, None),
        ("x", "<script>var a='<p>'"),
    ]
    out = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()}
    assert [out[i].text for i in range(5)] == ["Head A & b c d e", "Own text one", "Own text two", "", ""]


def test_fingerprints(docs):
    rows = sorted(((-r.doc_id if r.doc_id is not None else 2**63, r.doc_id, r.text or "") for r in docs.distinct().collect()), key=lambda r: r[0])
    out = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs.distinct()).collect()}
    assert len(out) == len(rows)
    for (_, i, text), (_, _, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        assert out[i].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert out[7].fingerprint == out[8].fingerprint and out[8].near_next == 1.0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.classes(none).count() == sentence_spans.remove_repeats(none).count() == 0
    assert language_model.score_texts(none, none).count() == language_id.identify_languages(docs, none).where("lang_pred <> 'und'").count() == 0
    assert fingerprints.fingerprint_edits(none).count() == overlaps.find_overlaps(none, none.selectExpr("doc_id item_id", "text")).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).count() == 0
