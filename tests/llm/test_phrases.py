"""Collocations against counts of every phrase. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from beatline.llm import jobs, phrases
from tests.support import assert_same_rows


def _brute_force(rows, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    found = []
    for (lang, p), a in often.items():
        cuts = [(10**6 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        if len(p) == 2 and any(100 * b >= 50 * a for (other, q), b in often.items() if other == lang and len(q) == 3 and p in (q[:2], q[1:])):
            continue
        found.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    rows, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(rows)


def _rows():
    draw = random.Random(8)
    made = ["".join(draw.choice("etaß") for _ in range(draw.randint(1, 3))) for _ in range(25)]
    rows = [(draw.choice(["en", "de", None, "und"]),
             "".join(draw.choice(made) + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "!"]) for _ in range(draw.randint(0, 60))))
            for _ in range(120)]
    rows += [("en", "New York City is New York")] * 15 + [("en", "a a a a a a a a a a a a")] * 2
    return [(*r, 1, "clash") for r in [*rows, (None, None), ("en", ""), ("fr", None), ("de", " \t\r\n. "), ("de", "x" * 9000 + " y " * 4000)]]


SCHEMA = "lang string, text string, a long, phrase string"


def test_collocations_with_odd_rows(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = _brute_force(rows, 5, 40)
    assert sorted(map(tuple, phrases.collocations(docs.repartition(3), least=5, top=40).collect())) == expected
    # Many small chunks and tries give the same.
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 100)
    monkeypatch.setattr(phrases, "_CHUNK_TOKENS", 500)
    assert sorted(map(tuple, phrases.collocations(docs.repartition(2), least=5, top=40).collect())) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_pairs_with_a_rare_word_are_not_counted():
    codes = np.array([0, 5 << 60, 3 << 60, 9 << 60], np.uint64)  # the break, two frequent words and a rare one
    bitmap = np.zeros(1 << phrases._MAP_BITS - 3, np.uint8)
    for code in codes[1:3].tolist():
        bit = code >> 64 - phrases._MAP_BITS
        bitmap[bit >> 3] |= 1 << (bit & 7)
    tokens = np.array([1, 2, 3, 1, 0, 2, 1, 1, 3], np.int32)
    assert phrases._phrases(tokens, codes, {1: bitmap}, 2)[0].tolist() == [0, 5, 6]
    chunk = {"lang": ["en"], "words": [b"a\xffb\xffc"], "codes": [codes.tobytes()], "times": [np.array([4, 2, 2]).tobytes()]}
    kept = next(phrases._words([pd.DataFrame(chunk)], bitmap))
    assert list(zip(kept["word"], kept["n"])) == [("a", 4), ("b", 2)]


def test_trie_counts_every_occurrence():
    draw = np.random.default_rng(3)
    codes = np.append(np.uint64(0), draw.integers(1, 1 << 63, 500).astype(np.uint64))
    weights = 1 / np.arange(1, 502)
    tokens = draw.choice(501, 60_000, p=weights / weights.sum()).astype(np.int32)
    pairs = Counter(zip(tokens[:-1].tolist(), tokens[1:].tolist()))
    triples = Counter(zip(tokens[:-2].tolist(), tokens[1:-1].tolist(), tokens[2:].tolist()))
    wanted = [(*p, 0) for p in pairs if 0 not in p] + [p for i, p in enumerate(triples) if 0 not in p and i % 3]
    trie = phrases.PhraseTrie(codes[np.array(wanted)])
    assert trie.count(tokens, codes).tolist() == [triples[p] if p[2] else pairs[p[:2]] for p in wanted]


def test_job_equals_the_statement(spark, small_root):
    sql = jobs.sql_text("language_collocations")
    assert_same_rows(jobs.language_collocations(spark, small_root), sql, small_root)
