"""Token alignment against whole texts encoded at once.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from stratocost.llm import token_alignment

WORDS = ["the", "Tree", "naïve", "中文字", "😀", "it's", "end.", "3.14", "x" * 150, "<|endoftext|>", "<s>", "▁low", "á", "\x00", "\x1c", "　", " ", "don't!", "Ω≈ç"]
GAPS = [" ", " ", " ", " ", "  ", "   ", "\n", "\n ", " \n", "\n\n  ", "\t", "\r\n", "\x85 ", ""]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_MODEL)]


def plainly(texts):
    """Each text's groups of ids, found on whole texts by comparing byte ends; None without tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    vocabulary, model = files()
    ours, theirs = Tokenizer.from_file(vocabulary), SentencePieceProcessor(model_file=model)
    ours.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    out = []
    for text in texts:
        own = (" " + (text or "")).encode()
        a, b = ours.encode(own.decode(), add_special_tokens=False).ids, theirs.encode(text or "")
        a_bytes = [bytes(alphabet[c] for c in ours.id_to_token(i)) for i in a]
        pieces = map(theirs.id_to_piece, b)
        b_bytes = [bytes([int(p[3:5], 16)]) if theirs.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != own or b"".join(b_bytes) != own:
            out.append(None)
            continue
        groups, ends, i, j, at, to = [([], [])], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= to and i < len(a):
                groups[-1][0].append(a[i])
                at, i = at + len(a_bytes[i]), i + 1
            else:
                groups[-1][1].append(b[j])
                to, j = to + len(b_bytes[j]), j + 1
            if at == to and i < len(a):
                groups.append(([], []))
        out.append(groups)
    return out


def expected(rows):
    found = plainly([text for _, text in rows])
    links = [Counter((i, j) for a, b in groups or [] for i in a for j in b) for groups in found]
    documents = Counter(pair for own in links for pair in own)
    top = defaultdict(int)
    for (i, _), n in documents.items():
        top[i] = max(top[i], n)
    for (doc_id, _), groups, own in zip(rows, found, links):
        digest = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups or [])
        yield (
            doc_id,
            sum(len(a) for a, _ in groups or []),
            sum(len(b) for _, b in groups or []),
            len(groups or []),
            sum(own.values()),
            sum(n for pair, n in own.items() if documents[pair] == top[pair[0]]),
            sum(n * documents[pair] for pair, n in own.items()),
            hashlib.sha256(digest.encode()).hexdigest() if groups else "",
        )


def test_equals_whole_texts(spark, monkeypatch):
    draw = random.Random(9)
    rows = [(i, "".join(draw.choice(WORDS[: 8 if i % 3 else None]) + draw.choice(GAPS) for _ in range(draw.randint(1, 25)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, " "), (903, "  "), (904, "aaaa" * 3000), (905, "the end " * 20_000), rows[1], (None, "the end")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, pairs string").repartition(3)
    for keys in (1 << 18, 3):  # all pairs are sent to every task, or nearly none
        monkeypatch.setattr(token_alignment, "COMMON_PAIRS", keys)
        out = token_alignment.compare_tokens(docs, *files()).collect()
        assert sorted(map(tuple, out), key=repr) == sorted(expected(rows), key=repr)


def test_empty_table(spark):
    assert token_alignment.compare_tokens(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0


def test_forgotten_words_are_aligned_again(monkeypatch):
    monkeypatch.setattr(token_alignment, "CACHED_WORDS", 3)

    def found(aligner, words):
        places, links = aligner.learn(words)
        return {w: (links.groups[i], *links.sizes[i], *links.pairs[links.first[i] :][: links.size[i]]) for w in words for i in [places[w]]}

    aligner, long = token_alignment.Aligner(*files()), "b" * 500
    for words in ({"a", "b"}, {"c", "d", "a", long}, {"b", "e"}, {"a", "c", "f", long}):
        assert found(aligner, words) == {w: found(token_alignment.Aligner(*files()), {w})[w] for w in words}
