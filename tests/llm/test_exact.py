"""Operators with exact results, compared with brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from searchpulse.llm import decontamination, elias_fano, fingerprints, licenses, ngram_lm, packing, simhash, urls

SCHEMA = "doc_id long, text string, row string, id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with near-copies, copies, odd rows and columns whose names clash with working ones."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "ÉA", "The"]
    rows = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(80)]
    rows += [f"{t} extra" for t in rows[:25]] + rows[:10]
    rows += [None, "", " \n ", "...", "word", "a\tb", "x " * 9000, "one. Two. And three.\nfour\n\nfive"]
    return [(i * 3, t, "r", "i") for i, t in enumerate(rows)] + [(0, rows[0], "r", "i"), (None, "alone here", "r", "i")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def test_golay_keys_find_every_pair_within_three_bits():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**64, 4000, np.uint64)
    near = base.copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 4000).astype(np.uint64)
    index, lookup = simhash.golay_keys(base)[:, :, 0], simhash.golay_keys(near)
    assert (index[:, :, None] == lookup).any(axis=(1, 2)).all()


def _components(prints):
    group = {f: f for f in prints}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {f: root(f) for f in prints}


@pytest.mark.parametrize("dense", [256, 0])
def test_near_duplicate_components(docs, texts, monkeypatch, dense):
    monkeypatch.setattr(simhash, "DENSE_KEY", dense)
    mask = (1 << 64) - 1
    prints = {t: simhash.simhash64(t) & mask for _, t, *_ in texts}
    roots, least = _components(set(prints.values())), {}
    for i, t, *_ in texts:
        if i is not None:
            least[roots[prints[t]]] = min(i, least.get(roots[prints[t]], i))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint & mask, r.component_id) for r in found) == Counter(
        (i, prints[t], least.get(roots[prints[t]])) for i, t, *_ in texts
    )
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*least.values(), None])


def test_simhash_of_few_words():
    assert simhash.simhash64(None) == simhash.simhash64(" \n") == 0
    assert simhash.simhash64("One  TWO") == simhash.simhash64("one two") != 0


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    tokenizer, cache = Tokenizer.from_file(path), packing.WordCache(path)
    # Made-up texts: punctuation, digits, names of special tokens, combining marks, odd white space.
    for text in [
        "a.b, c,, d., (e), 10. 0 00 x0y, O'Neill's, it's.", "end.<|endoftext|>. <|ENDOFTEXT|>, A. 'S, 't.",
        "E\u0301t, e,\u0301 x \u0301a 0\u0338", "\u0130x. \u212b, \ufb1d. a, b.", "\uff10, a\u03a3. a,\x1cb. a.\x85", "...", "",
        " ".join(f"x{chr(c)}" for c in range(0xC0, 0x100)), "caf\u00e9\u0301 na\u00efve, \u00df.",
    ]:
        assert cache.ids(text) == b"".join(
            i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    whole = Counter(
        tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for _, t, *_ in texts
    )
    placed = packing.pack_documents(docs, path, "doc_id", "text", 512, F.col("ids")).collect()
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512
    total = sum(r.length for r in placed)
    assert total == sum(len(k) * n for k, n in whole.items())
    sizes = np.array([r.length for r in placed])
    assert len(bins) <= len(packing.Packer(sizes, 512, 0).best_fit([], range(len(sizes))))
    sequences = packing.packed_sequences(docs, path, length=512).collect()
    assert len(sequences) == len(bins) and sum(len(s.ids) for s in sequences) == total
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_crossover_keeps_every_document_once():
    sizes = np.random.default_rng(3).integers(1, 100, 200)
    packer = packing.Packer(sizes, 128, 1)
    one, other = packer.best_fit([], range(200)), packer.best_fit(packer.best_fit([], range(90)), range(90, 200))
    child = packer.cross(one, other)
    assert sorted(i for b in child for i in b) == list(range(200))
    assert max(map(packer.fill, child)) <= 128


def test_url_verdicts(spark):
    pages = spark.createDataFrame([
        (1, "https://A.Example.org/es/1?q", None), (2, "http://good.org", '<a href="http://friend.net/">'),
        (3, "x://shop.com/de/a#b", ""), (4, "http://friend.net/x", ""), (5, "http://foe.net/", '<a href="http://shop.com/de/">'),
        (6, None, None), (7, "no scheme", ""), (8, "http://friend.net/x", ""), (9, "http://good.org/a", ""),
    ], "page_id long, url string, html string").selectExpr("*", "'z' as host")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(pages).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("good.org", "", None, "allow"),
        3: ("shop.com", "/de/a", "com/de/", "block"), 4: ("friend.net", "/x", None, "allow"),
        5: ("foe.net", "/", None, "block"), 6: ("", "", None, "block"), 7: ("", "", None, "block"),
        8: ("friend.net", "/x", None, "allow"), 9: ("good.org", "/a", "org/", "allow"),
    }
    assert urls.judge_pages(pages.limit(0)).count() == 0


def test_contaminated_words(spark, docs, texts):
    items = [(1, " ".join(texts[0][1].split()[:14])), (2, "WORD"), (3, None), (4, "..."), (5, texts[3][1]), (6, "a b"), (7, "zz yy")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at : at + 10])].add(str(i))
    expected = []
    for i, t, *_ in texts:
        w, hit, owners = split(t), set(), set()
        for window, who in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    owners |= who
        expected.append((i, len(w), len(hit), tuple(sorted(owners))))
    found = decontamination.find_contamination(docs, benchmark)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()) == Counter(expected)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(e[2] == 0 for e in expected)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_sketch_likeness_equals_set_likeness(docs, texts):
    order = sorted((i is None, i or 0, t or "") for i, t, *_ in texts)
    cut = lambda t: set(re.split(fingerprints.CUTS, t))
    expected = []
    for k, (none, i, t) in enumerate(order):
        following = order[(k + 1) % len(order)][2]
        edited = t[: len(t) - len(t) // 2] + following[: len(t) // 2]
        near = [round(1 - len(cut(t) ^ cut(o)) / (len(cut(t)) + len(cut(o))), 9) for o in (edited, following)]
        expected.append((None if none else i, len(t), edited, *near))
    found = fingerprints.compare_versions(docs).collect()
    assert Counter(
        (r.doc_id, r.n_chars, r.edited, round(r.near_edited, 9), round(r.near_next, 9)) for r in found
    ) == Counter(expected)
    assert all((r.near_edited == 1) == (r.fingerprint == r.edited_fingerprint) for r in found)
    assert fingerprints.compare_versions(docs.limit(0)).count() == 0


def test_license_notices(spark):
    text = "Some words here.\nreleased under the  MIT license\nLicensed under CC BY-NC 4.0.\nLicensed under nothing at all"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (1, text)], "doc_id long, text string").selectExpr("*", "1 as licenses")
    found = [(r.doc_id, [(n.paragraph, n.license) for n in r.licenses]) for r in licenses.find_licenses(rows).collect()]
    notices = [(1, "MIT"), (2, "CC-BY-NC-4.0")]
    assert sorted(found) == [(1, notices), (1, notices), (2, []), (3, [])]


@pytest.mark.parametrize(("count", "top"), [(0, 1), (1, 9), (500, 40), (3000, 2**40)])
def test_elias_fano_round_trip(count, top):
    values = np.sort(np.random.default_rng(count).integers(0, top, count))
    assert (elias_fano.get(elias_fano.encode(values), np.arange(count)) == values).all()


def test_language_model_scores(docs, texts, spark):
    split = lambda t: [*(t or "").encode().lower().split(), b""]
    held = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 5 == 1
    seen = Counter(w for i, t, *_ in texts if not held(i) for w in split(t))
    total, kinds = sum(seen.values()), len(seen)
    found = ngram_lm.score_documents(docs, order=3)
    expected = Counter()
    for i, t, *_ in texts:
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in split(t))
        expected[i, held(i), len(split(t)), sum(seen[w] > 0 for w in split(t)), total, round(base, 6)] += 1
    rows = found.collect()
    assert Counter(
        (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows
    ) == expected
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert ngram_lm.score_documents(docs.limit(0)).count() == 0
    assert ngram_lm.score_texts(docs, ngram_lm.train(docs.limit(0).select("text"))).filter("score != 0").count() == 0


def test_next_word_probabilities_sum_to_one(spark):
    texts = spark.createDataFrame([("a b a b c",), ("a b c a c",), ("b a b c c",), ("a b d",)] * 3, "text string")
    trie = ngram_lm.train(texts, order=3, least=2).open()
    known = [xxhash.xxh64_intdigest(w) for w in "abcd"]
    total = 0
    for word in [*known, ngram_lm.EDGE, xxhash.xxh64_intdigest("unseen")]:
        hashes = np.array([ngram_lm.EDGE, known[0], known[1], word], np.uint64).view(np.int64)
        text = np.zeros(4, int)
        walk = ngram_lm.Walk.begin(trie, hashes, text)
        for level in (1, 2):
            walk.deepen(trie, level, text)
        total += walk.chance[-1]
    assert total == pytest.approx(1, abs=0.03)


def test_word_sequences_seen_once_are_stored(spark):
    texts = spark.createDataFrame([("a b c",), ("c a d",)], "text string")
    trie = ngram_lm.train(texts).open()
    # Pairs: .a ab bc c. .c ca ad d. and triples: .ab abc bc. .ca cad ad. (a dot is the mark at both ends).
    assert [sum(len(s.arrays["word"]) for s in level) for level in trie.levels[1:]] == [8, 6]


def test_language_model_is_read_from_the_shared_folder(spark):
    before = set(spark.sparkContext.listFiles)
    saved = ngram_lm.train(spark.createDataFrame([("a b c",)], "text string"))
    assert saved.open().tokens == 4
    assert set(spark.sparkContext.listFiles) == before


@pytest.mark.parametrize("text", [
    "the first. the second! more here? and so on. last words of it.", "Одно дело. Другое дело. Третье дело. Ещё одно дело.",
    "第一句话。第二句话！第三句话？最后一句话。", "جملة أولى. هل هذه ثانية؟ جملة ثالثة. جملة أخيرة.", "Ένα πράγμα. Άλλο πράγμα. Τρίτο πράγμα. Τέλος.",
])
def test_half_edited_line_keeps_some_likeness(spark, text):
    rows = spark.createDataFrame([(1, text), (2, "z" * len(text))], "doc_id long, text string")
    assert 0 < fingerprints.compare_versions(rows).filter("doc_id = 1").first().near_edited < 1


def test_distrust_reaches_hosts_many_labels_below(spark):
    pages = spark.createDataFrame(
        [(1, "http://bad.com/de/", ""), (2, "http://a.b.c.d.bad.com/x", "")], "page_id long, url string, html string"
    )
    assert {r.page_id: r.verdict for r in urls.judge_pages(pages).collect()} == {1: "block", 2: "block"}


def test_distrust_follows_long_chains_of_links(spark):
    chain = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">') for i in range(20)]
    pages = spark.createDataFrame(
        [*chain, (20, "http://h20.net/", '<a href="http://bad.com/de/">'), (21, "http://bad.com/de/", "")],
        "page_id long, url string, html string",
    )
    assert {r.verdict for r in urls.judge_pages(pages).collect()} == {"block"}


def test_small_host_graphs_take_one_partition_a_round(spark):
    ranks = spark.range(100).repartition(50)
    stored = urls._stored(ranks)
    assert stored.rdd.getNumPartitions() == 1 and stored.count() == 100


def test_digests_that_share_all_cells_are_counted(spark):
    # Made-up digests: the first two share cells, group and half, so peeling cannot tell them apart.
    rows = spark.createDataFrame([([1, 2, 1 << 9], [1 << 9, 1 << 13])], "a array<long>, b array<long>")
    assert rows.select(fingerprints._regrouped(F.col("a"), F.col("b"))).first()[0] == 3
