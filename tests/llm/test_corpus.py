"""The corpus operators against brute-force versions on small made-up tables with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import tiktoken

import corpus_pipeline
from beatline.llm import (archives, byte_pairs, exact_copies, fingerprints, languages, licenses, mixing, near_lines,
                          repeated_spans, set_join)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, size string, line string"
LINES = ["The quick brown fox jumps over the lazy dog near the old river bank.",
         "A second line that many documents of this made-up table share with others.",
         "Was kostet das schöne alte Haus am großen See hinter dem Wald?"]


def _rows():
    draw = random.Random(3)
    made = ["".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 9))) for _ in range(300)]
    rows = []
    for i in range(60):
        text = "\n".join([" ".join(draw.choice(made) for _ in range(draw.randint(1, 60))) for _ in range(3)] + [draw.choice(LINES)])
        rows.append((i, text, "en", f"s{i % 4}" if i % 5 else "s0"))
    rows += [(100 + i, rows[i][1].upper() if i % 2 else rows[i][1], "en", None) for i in range(6)]
    rows += [(200 + i, rows[20][1] + f" tail{i}", None, "s1") for i in range(6)]
    rows += [(300, None, "en", "s1"), (301, "", None, "s2"), (302, " \n\t", "de", "s2"), (303, "12 !?", "en", "s2"),
             (304, "x" * 5000, "en", "s2"), (305, LINES[0].replace("fox", "fix"), "en", "s2"), (None, LINES[2], "de", "s3")]
    return [(*r, 0, 1, "clash", "clash") for r in [*rows, rows[7]]]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, rows, none):
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(_fold(text), []).append(key)
    for row in exact_copies.mark_copies(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        keys = groups[_fold(row.text)]
        assert (row.keep_id, row.group_size, row.kept) == (max(keys), len(keys), row.doc_id == max(keys))
        assert row.text_sha256 == hashlib.sha256(_fold(row.text).encode()).hexdigest()
    assert exact_copies.drop_copies(docs).columns == docs.columns
    assert exact_copies.mark_copies(none).count() == 0


def test_mix_reaches_targets(docs, rows, none):
    mixed = mixing.mix_copies(docs, mixing.word_count(docs.text)).select("doc_id", "source", "mix.*").collect()
    assert len(mixed) == len(rows)
    taken, sizes, targets = {}, {}, {}
    for r in mixed:
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        sizes[r.source], targets[r.source] = r.source_size, r.target
        assert 0 <= r.copies <= 3
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    largest = max(r.size for r in mixed)
    assert all(abs(taken[s] - targets[s]) <= 2 * largest and targets[s] <= 3 * sizes[s] for s in sizes)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(none).count() == 0


def test_targets_stop_and_share_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 790)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30; b at 300 at most; the level then satisfies 30 + 2 v + v + 5 v = 1000 with b below its stop
    assert found["a"] == 30
    level = 970 / 8
    assert (found["b"], found["c"], found[None]) == pytest.approx((2 * level, level, 5 * level))


def test_repeated_lines(docs, rows, none):
    def near(a, b):
        if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 20:
            return False
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]

    lines, seen, want = [], [], {}
    for key, text in sorted({(k, t or "") for k, t, *_ in rows}, key=lambda r: (r[0] is None, r[0] or 0)):
        kept = []
        for line in text.split("\n"):
            gone = line.strip(" ") != "" and any(line == s or near(line, s) for s in seen)
            seen += [line] if line.strip(" ") else []
            kept += [] if gone else [line]
        want[key] = "\n".join(kept)
    found = near_lines.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines"]
    got = [(r.doc_id, r.text or "") for r in found.collect()]
    assert len(got) == len(rows) and all(text == want[key] for key, text in got)
    assert found.selectExpr("sum(lines.n_near)").first()[0] >= 1
    assert near_lines.drop_repeated_lines(none).count() == 0


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (2, 50)])
def test_jaccard_components(docs, rows, n, percent):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", _fold(text))
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = [(k, grams(t)) for k, t, *_ in rows if k is not None]
    low = {k: k for k, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and low[a] < low[b] and 100 * len(x & y) >= percent * len(x | y):
                    low[b] = low[a]
    found = set_join.similar_documents(docs, n=n, percent=percent).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted((k, len(s), low[k]) for k, s in sets)
    assert len(set(low.values())) < len(low)


def test_jaccard_empty(none):
    assert set_join.drop_near_duplicates(none).collect() == []


@pytest.mark.parametrize("length", [50, 21])
def test_repeated_passages(docs, rows, length):
    last, first = 2**63 - 1, {}
    data = [(last if k is None else k, (t or "").encode()) for k, t, *_ in rows]
    for key, text in data:
        for i in range(len(text) - length + 1):
            part = text[i:i + length]
            first[part] = min(first.get(part, last), key)
    want = []
    for key, text in data:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < key:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((key, spans, bytes(c for c, g in zip(text, gone) if not g)))
    found = repeated_spans.remove_repeated_passages(docs, length=length).collect()
    assert sorted((last if r.doc_id is None else r.doc_id, r.n_spans, bytes(r.kept)) for r in found) == sorted(want)


def test_passages_with_two_changes_differ(spark):
    # Made-up sequences that differ in two letters, eight places apart.
    one = "ACGTTGCAACGGTACTGACGTTAATCCGGATTACAGATCGATTACGCTAG"
    other = one[:16] + "T" + one[17:24] + "C" + one[25:]
    one = one[:16] + "G" + one[17:24] + "T" + one[25:]
    found = repeated_spans.remove_repeated_passages(spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string"))
    assert {r.doc_id: bytes(r.kept).decode() for r in found.collect()} == {1: one, 2: other}


def test_equal_ranks_are_confirmed():
    rows = repeated_spans._settle([(doc, False, tuple(np.array([v], np.uint64) for v in (5, 7, check)))
                                   for doc, check in ((1, 3), (2, 4), (3, 3))], ["anchor", "content", "check"])
    assert rows["settled"].tolist() == [False, False, True]


def test_byte_pairs(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    peer = tiktoken.Encoding("peer", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    coder = byte_pairs.Tokenizer(docs, path)
    for row in coder.decode(coder.encode(docs)).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == peer.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    one = byte_pairs.Coder(byte_pairs.read_ranks(path))
    for text in ["abc" * 2000, "\x00\x1c\x1f \x85　 9½Ⅷ x's 'S", " \n" * 1500, "é" * 1500, "we'll  see\t\n"]:
        packed = one.encode([text])
        assert np.frombuffer(packed[0], "<u4").tolist() == peer.encode_ordinary(text)
        assert one.decode(packed) == [text.encode()]
    # Between tasks only pieces that come again are kept.
    before = one.encode(["a rare zqxv", "so common"]), one.encode(["so common"])
    one.rest()
    assert set(one.pieces) == {"so", " common"}
    assert (one.encode(["a rare zqxv", "so common"]), one.encode(["so common"])) == before


def test_pipeline_decodes_what_it_encodes(spark, docs, rows):
    coded = corpus_pipeline.encode(spark, docs, "").collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted(r.decoded_sha256 for r in coded) == sorted(digest(text) for _, text, *_ in rows)


def test_languages(spark, docs, none):
    # Invented labels: two alphabets of syllables stand for two languages.
    draw = random.Random(1)
    speak = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(12))
    known = [(i, speak(["the", "ing", "er", "on"]), "xx") if i % 2 else (i, speak(["sch", "ein", "ü", "ge"]), "yy") for i in range(200)]
    table = spark.createDataFrame(known, "doc_id long, text string, lang string")
    model = languages.learn_languages(table.where("doc_id < 150"))
    scored = languages.identify_languages(table.where("doc_id >= 150"), model).collect()
    assert all(r.language.lang_pred == r.lang and 0.5 < r.language.score <= 1 for r in scored)
    odd = {r.doc_id: r.language for r in languages.identify_languages(docs, model).where("doc_id >= 300").collect()}
    assert [odd[k].lang_pred for k in (300, 301, 302, 303)] == ["und"] * 4
    unlearned = languages.learn_languages(none)
    assert {r.language.lang_pred for r in languages.identify_languages(docs, unlearned).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Invented labels: syllables stand for languages, one of them with 8 of 1,000 documents.
    draw = random.Random(2)
    speak = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(12))
    parts = {"xx": ["the", "ing", "er", "on"], "yy": ["sch", "ein", "ü", "ge"], "zz": ["ław", "czy", "ow", "prz"]}
    langs = ["zz" if i % 125 == 7 else "xx" if i % 2 else "yy" for i in range(1000)]
    table = spark.createDataFrame([(i, speak(parts[lang]), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    model = languages.learn_languages(table, sample=40)
    scored = languages.identify_languages(table, model).collect()
    assert all(r.language.lang_pred == r.lang and r.language.score > 0.5 for r in scored)


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Ein langer Text mit vielen Wörtern, 42 Zahlen und Zeichen."
    whole = languages.ngram_counts(text)
    monkeypatch.setattr(languages, "_CHUNK", 7)
    assert (languages.ngram_counts(text) == whole).all()


def test_fingerprints_estimate_similarity(docs, rows, none):
    from collections import Counter

    draw, errors = random.Random(5), []
    for _ in range(40):
        a = [draw.choice("abcdefghijklmnopqrst") for _ in range(60)]
        b = a[:draw.randint(0, 60)] + ["u", "v"]
        x, y = Counter(a), Counter(b)
        true = sum((x & y).values()) / sum((x | y).values())
        drawn = [fingerprints.draw_text(" ".join(t), 2048).fingerprint for t in (a, b)]
        errors.append(fingerprints.likeness(*drawn) - true)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03
    order = sorted(((k, t or "") for k, t, *_ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = []
    for i, (key, text) in enumerate(order):
        cut = len(text) // 2
        edited = text[:len(text) - cut] + order[(i + 1) % len(order)][1][:cut]
        want.append((str(key), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = fingerprints.compare_with_successors(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(want)
    assert fingerprints.compare_with_successors(none).count() == 0


def test_licenses(spark):
    table = spark.createDataFrame([
        (1, "Some words. Released under the MIT License. More."), (2, "this work is licensed under the gnu general public\nlicense version 3"),
        (3, "Licensed under CC BY-NC 4.0."), (4, "We license nothing under the sun."), (5, None), (6, "")], "doc_id long, text string")
    found = {r.doc_id: [(m.license, m.coverage) for m in r.licenses] for r in licenses.scan_licenses(table).collect()}
    assert found == {1: [("MIT", 1.0)], 2: [("GPL-3.0", 1.0)], 3: [("CC-BY-NC-4.0", 1.0)], 4: [], 5: [], 6: []}
    assert licenses.align("a b c d e".split(), "x a c b d e".split()) == [(0, 1), (1, 3), (3, 4), (4, 5)] or len(
        licenses.align("a b c d e".split(), "x a c b d e".split())) == 4


def test_license_texts_and_headers():
    known = licenses.known_licenses()
    notices = licenses.Notices(known, 0.9)
    for text, want in [
            ("This work is licensed under the MIT License.", "MIT"),
            ("it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3", "GPL-3.0"),
            ("the GNU General Public License as published by the Free Software Foundation, either version 1 of the License", "GPL-1.0"),
            ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause")]:
        assert [m[0] for m in notices.find(text)] == [want]
    bodies = {name: wordings[-1] for name, wordings in known.items() if len(wordings[-1]) > 1000}
    assert {"MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(bodies)
    for name, body in bodies.items():
        assert [m[:2] for m in notices.find(f"Some code. {body} More code.")] == [(name, 1.0)]


def test_every_license_notice_is_reported():
    notices = licenses.Notices(licenses.NOTICES, 0.9)
    found = lambda text: sorted((first, name) for name, _, first, _ in notices.find(text))
    assert found("Licensed under CC BY-SA 4.0. Text. Licensed under CC BY 4.0.") == [(0, "CC-BY-SA-4.0"), (8, "CC-BY-4.0")]
    lesser, general = (f"licensed under the GNU {kind} Public License, version 3" for kind in ("Lesser General", "General"))
    assert found(f"{lesser}; {general}") == [(0, "LGPL-3.0"), (10, "GPL-3.0")]
    assert found("Released under the MIT License. " * 3) == [(0, "MIT"), (5, "MIT"), (10, "MIT")]


def test_archives(spark):
    pages = [(1, "http://a.example/ä b", "<p>one</p>"), (2, None, "<p>two</p>" * 400), (3, "http://c.example", "<p>one</p>"),
             (4, "http://d.example", None), (5, "http://e.example", ""), (None, "http://f.example", "<p>ü</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = archives.write_archives(table, archives.archive_folder(table), "2020-01-01T00:00:00Z")
    found = {r.page_id: r for r in archives.read_archives(written).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: None, 3: 1, 4: None, 5: 4, None: None}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert found[key].payload_digest == archives.payload_digest(payload) and found[key].payload_bytes == len(payload)
        assert found[key].payload is None if found[key].refers_to else bytes(found[key].payload) == payload
    empty = archives.write_archives(table.where("page_id > 9"), archives.archive_folder(table), "2020-01-01T00:00:00Z")
    assert archives.read_archives(empty).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_sets_above_the_bound_share_one_of_their_rarest_runs(percent):
    random, bands = np.random.default_rng(percent), set_join.Bands(percent)
    ranks = random.integers(0, 9, set_join._BUCKETS).astype(np.uint8)
    draw = lambda n: random.integers(0, 2**63, n).astype(np.uint64)
    for size in np.exp(random.uniform(0, 6, 3000)).astype(int):
        both, changed = draw(size), int(size * (100 - percent) / percent)
        own = random.integers(0, changed + 1)
        a, b = np.unique(np.append(both, draw(own))), np.unique(np.append(both, draw(changed - own)))
        assert np.intersect1d(set_join.rarest(a, ranks, percent), set_join.rarest(b, ranks, percent)).size
        assert len(set_join.rarest(a, ranks, percent)) <= len(a) * (100 - percent) / 100 + 1
        assert abs(bands.of(len(a)) - bands.of(len(b))) <= 1


def test_sketches_let_every_link_pass_and_few_others():
    random = np.random.default_rng(5)
    draw = lambda n: np.unique(random.integers(0, 2**63, n).astype(np.uint64))
    sets = []
    for size in (300, 500, 520, 2000):
        base = draw(size)
        sets += [base, np.union1d(base[size // 20:], draw(size // 50)), draw(size)]
    found = set_join.walk_links(np.arange(len(sets)), np.array([len(s) for s in sets]), [set_join.sketch(s) for s in sets], 90)
    assert sorted(found) == [(0, 1), (3, 4), (6, 7), (9, 10)]


def test_counts_of_ngrams_stay_small_on_their_way():
    random = np.random.default_rng(6)
    texts = [" ".join(map(str, random.integers(0, 1000, 300))) for _ in range(200)]  # made up
    sent = pd.concat(set_join._count(iter([pd.DataFrame({"text": texts})]), 3))
    assert len(sent) <= 1000 and sent["counts"].map(len).sum() < 4 * 300 * 200
