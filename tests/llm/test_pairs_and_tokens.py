"""Hard negatives, the Jaccard join and token alignment against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from searchpulse.llm import hard_negatives, jaccard_join, token_alignment


def _vectors():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(3)]
    rows = [(i, i % 3, [c + rng.gauss(0, 0.1) for c in centres[(i + (i % 5 == 0)) % 3]], "x") for i in range(260)]
    rows += [rows[10], rows[20]] + [(300 + i, 1, [0.5, 0.5], "tie") for i in range(9)]
    rows += [
        (320, None, [0.1] * 6, "x"), (321, 1, None, "x"), (322, 1, [0.1, None], "x"), (340, 2, [math.nan] * 6, "x"),
        (360, 0, [math.inf] * 6, "x"), (380, 0, [], "x"), (None, 1, [0.4] * 6, "x"), (400, 1, [0.2] * 9, "x"), (401, 1, [1e300], "x"),
    ]
    return rows


def _hard_negatives(rows):
    kept = {
        (i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v, _ in rows
        if None not in (i, label, v) and all(x is not None and abs(x) < 1e9 for x in v)
    }
    out = []
    for i, label, v in kept:
        if i % 20:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), j, other) for j, other, w in kept if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("bytes_at_once", [hard_negatives.ANCHOR_BYTES, 200])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, bytes_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", bytes_at_once)
    rows = _vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, anchor string").repartition(3)
    if bytes_at_once == 200:  # many passes, so fewer anchors
        rows = [r for r in rows if r[0] is None or r[0] < 60]
        vectors = vectors.filter("vec_id is null or vec_id < 60")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    want = _hard_negatives(rows)
    assert want and sorted(map(tuple, found.collect())) == want


def test_hard_negatives_without_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 20 == 0).count() == 0


def _shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _classes(rows, width, likeness):
    sets = [_shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))

    def root(a):
        while group[a] != a:
            a = group[a]
        return a

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= likeness * len(x | y):
                group[root(a)] = root(b)
    members = defaultdict(list)
    for a, (i, _) in enumerate(rows):
        members[root(a)].append(i)
    least = {g: min((i for i in m if i is not None), default=None) for g, m in members.items()}
    return Counter((i, len(sets[a]), least[root(a)]) for a, (i, _) in enumerate(rows))


def _texts():
    """Made-up texts of all sizes with near-copies, a passage that many share, and one large group of near-copies."""
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, base, rows = words(30), words(60), []
    for n in [*range(1, 30), 60, 150] * 4:
        text = words(n)
        rows += [text, [*text, "more"], text[:-1]]
    for _ in range(40):
        changed = list(base)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(60)] = "changed"
        rows += [changed, passage + words(20)]
    texts = [" ".join(r) for r in rows] + [None, "", " \n ", "One", "ONE", "É x", "é x", "y " * 70_000, "a" * 300_000 + " b"]
    return [(i * 2, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[5]), (None, "nameless"), (None, None)]


@pytest.mark.parametrize(("width", "likeness"), [(5, 80), (2, 60)])
def test_jaccard_classes_equal_brute_force(spark, monkeypatch, width, likeness):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "n", "k") for i, t in rows], "doc_id long, text string, n string, key string")
    found = jaccard_join.near_duplicate_classes(docs.repartition(3), width=width, likeness=likeness)
    assert Counter(map(tuple, found.collect())) == _classes(rows, width, likeness)


def test_jaccard_pairs_no_texts_that_only_repeat_a_passage(spark):
    # Made-up texts of 60 shingles, 51 of them in a passage that all repeat: 74 % alike.
    passage = " ".join(f"p{i}" for i in range(55))
    texts = [(t, " ".join(f"w{t}x{i}" for i in range(9)) + " " + passage) for t in range(40)]
    docs = spark.createDataFrame(texts, "id long, text string").coalesce(1)
    sets = jaccard_join._sets(docs, 5, 80).withColumn("set", F.col("id")).checkpoint()
    postings = jaccard_join._postings(sets, 80).withColumn("component", F.col("set"))
    assert postings.count() > 0
    assert jaccard_join._open_pairs(postings, 80).count() == 0


def test_jaccard_enumerates_small_sets_and_scans_large_ones(spark):
    sets = spark.createDataFrame([(6, 900), (6, 100), (50, 10)], "n int, scan long")
    assert jaccard_join.light_below(sets) == 7
    assert jaccard_join.light_below(sets, 60) == 0
    assert jaccard_join.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingle_hashes_do_not_depend_on_pieces(monkeypatch):
    text = "some words that repeat in some words that repeat in another order " * 3
    whole = jaccard_join.shingle_set(text)
    assert len(whole) == len(_shingles(text, 5))
    monkeypatch.setattr(jaccard_join, "_PIECE", 7)
    assert np.array_equal(jaccard_join.shingle_set(text), whole)


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return folder, a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def _aligned(a, b, text):
    """Groups and links of one text by byte ranges, from whole-text tokenisation."""
    letters = token_alignment.byte_letters()
    x, y = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    x_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in x]
    y_bytes = [
        bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in zip(y, map(b.id_to_piece, y), strict=True)
    ]
    if not b"".join(x_bytes) == f" {text}".encode() == b"".join(y_bytes):
        return [], []
    x_ends, y_ends = (list(accumulate(map(len, s))) for s in (x_bytes, y_bytes))
    links = [
        (i, j) for i, ie, il in zip(x, x_ends, map(len, x_bytes), strict=True)
        for j, je, jl in zip(y, y_ends, map(len, y_bytes), strict=True) if ie - il < je and je - jl < ie
    ]
    groups, start = [], 0
    for end in sorted(set(x_ends) & set(y_ends)):
        inside = lambda ids, ends, start=start, end=end: ",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end)
        groups.append(f"{inside(x, x_ends)}|{inside(y, y_ends)}")
        start = end
    return groups, links


@pytest.mark.parametrize("windows", [token_alignment.WINDOWS, 3])
def test_token_alignment_equals_brute_force(spark, monkeypatch, tokenizers, windows):
    monkeypatch.setattr(token_alignment, "WINDOWS", windows)
    monkeypatch.setattr(token_alignment, "KNOWN_PAIRS", 40)
    folder, a, b = tokenizers
    texts = [
        "Some words, and more words.\nA new line; it's the cats' tail", "words and words and words", None, "", " ", "\n", "two  spaces \n\n here ",
        "tab\there", "<|endoftext|> and <s> are plain", "Größe 漢字 🙂 naïve ½ a_b {x_1}", "x\r\ny", " lead", "▁ mark", "unbelievableness" * 50,
        "words and words and words",
    ]
    want, pairs = [_aligned(a, b, t) if t else ([], []) for t in texts], Counter()
    for _, links in want:
        pairs.update(set(links))
    best = Counter()
    for (i, _), n in pairs.items():
        best[i] = max(best[i], n)
    docs = spark.createDataFrame([(i // 2, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = token_alignment.align_documents(docs, folder)
    assert Counter((r.doc_id, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found.collect()) == Counter(
        (i // 2, len(g), len(k), sum(pairs[p] == best[p[0]] for p in k), sum(pairs[p] for p in k),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, (g, k) in enumerate(want)
    )
    assert token_alignment.align_documents(docs.limit(0), folder).count() == 0


def test_every_text_is_encoded_whole_by_both_tokenizers(tokenizers):
    aligner = token_alignment.Aligner(f"{tokenizers[0]}/byte_bpe_50k.json", f"{tokenizers[0]}/piece_bpe_32k.model")
    seen = {"a": [], "b": []}

    class Noted:
        def __init__(self, side, encode):
            self.encode = self.encode_ordinary = lambda text: seen[side].append(text) or encode(text)

    aligner.a, aligner.b = Noted("a", aligner.a.encode_ordinary), Noted("b", aligner.b.encode)
    texts = ["some words and more", "some words and more", "more words"]
    assert len(list(aligner.texts(texts))) == 3
    assert seen == {"a": [f" {t}" for t in texts], "b": texts}
