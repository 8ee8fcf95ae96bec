"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import numpy as np

from beatline.llm import jobs, ranked_search
from tests.support import assert_same_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, queries, k):
    counted = [(key, Counter(_terms(text))) for key, text, *_ in docs]
    counted = [(key, c) for key, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, query in asked.items():
        scores = []
        for key, c in counted:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in query if t in c)
            if score > 0 and key is not None:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_every_interval_leads_to_the_best_documents(monkeypatch):
    monkeypatch.setattr(ranked_search, "_SMALL", 6)
    draw = np.random.default_rng(2)
    for count in (1, 7, 300):
        # The second half of the documents are copies of one.
        has = draw.random((count, 9)) < np.linspace(0.05, 0.9, 9)
        has[count // 2:] = has[-1]
        document, term = np.nonzero(has)
        impact = draw.integers(1, 5, len(term)) if count < 8 else (document < count // 2) * draw.integers(0, 5, len(term)) + 3
        shard = ranked_search.Shard(np.arange(count) * 3, impact, document, term)
        for query in ([0], [2, 5], list(range(9))):
            weights = draw.integers(0, 4, len(query))
            scores = np.zeros(count, np.int64)
            for t, w in zip(query, weights):
                np.add.at(scores, document[term == t], w * impact[term == t])
            best = [i for i in np.lexsort((np.arange(count), -scores)) if scores[i] > 0][:10]
            found, gained = shard.search(np.array(query), weights, 10)
            assert found.tolist() == best and gained.tolist() == scores[best].tolist()


def test_odd_rows(spark):
    draw = random.Random(4)
    made = ["".join(draw.choice("etaoiñ") for _ in range(draw.randint(1, 4))) for _ in range(60)]
    docs = [(i, " ".join(draw.choice(made) for _ in range(draw.randint(1, 50))), i, "x") for i in range(150)]
    docs += [(200 + i, docs[3][1].upper(), 0, "x") for i in range(90)]
    docs += [(300, None, 0, "x"), (301, "", 0, "x"), (302, " .,;\n", 0, "x"), (303, (docs[5][1] + ", ") * 2000, 0, "x"),
             (None, docs[3][1], 0, "x"), docs[9]]
    table = spark.createDataFrame(docs, "doc_id long, text string, rank int, item string")
    queries = [(1, docs[3][1]), (2, made[0] + " " + made[1]), (3, None), (4, "..."), (None, made[2]), (5, made[2]), (5, made[3] * 1), (6, "unheardof")]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    for parts in (1, 5):
        out = ranked_search.rank_documents(table.repartition(parts), asked, k=20)
        assert sorted(map(tuple, out.collect())) == _brute_force(docs, queries, 20)
    assert ranked_search.rank_documents(table.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(table, asked.limit(0)).count() == 0


def test_queries_in_blocks_find_the_same(spark, small_root, monkeypatch):
    whole = sorted(map(tuple, jobs.benchmark_matches(spark, small_root).collect()))
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 7)
    assert sorted(map(tuple, jobs.benchmark_matches(spark, small_root).collect())) == whole


def test_benchmark_matches_equal_the_statement(spark, root, odd_root):
    sql = jobs.sql_text("benchmark_matches")
    for folder in (root, odd_root):
        assert_same_rows(jobs.benchmark_matches(spark, folder), sql, folder)
