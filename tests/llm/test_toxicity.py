"""Toxicity scores: term matches against edit distances, held-out accuracy and odd rows. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.llm import jobs, toxicity

INSULTS = ["dimwit", "blockhead", "numbskull", "nitwit"]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_matches_equal_edit_distances():
    draw = random.Random(5)
    word = lambda low, high: "".join(draw.choice("abcé") for _ in range(draw.randint(low, high)))
    terms = sorted({word(3, 7) for _ in range(25)} | {word(4, 6) + "*" for _ in range(5)})
    lexicon = toxicity.Lexicon(terms)
    words = [word(1, 9) for _ in range(3000)] + ["x" * 5000, "abc" * 400]
    found = {start: match for start, _, match in zip(*(h.tolist() for h in lexicon.match_words(
        np.frombuffer(" ".join(words).encode("utf-32-le"), np.uint32))))}
    at = 0
    for w in words:
        best = 0
        for i, term in enumerate(lexicon.terms):
            bare = term.rstrip("*")
            ends = [w[:n] for n in range(min(len(w), len(bare) + 1) + 1)] if term.endswith("*") else [w]
            edits = min(_distance(e, bare) for e in ends) if abs(len(w) - len(bare)) < 2 or term.endswith("*") else 9
            if edits == 0 or (edits == 1 and len(bare) >= toxicity.SHORTEST_MISSPELLED):
                best = max(best, 2 * i + 2 - edits)
        assert found.get(at, 0) == best, w
        at += len(w) + 1


def _table(spark):
    draw = random.Random(1)
    made = ["".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(800):
        text = [draw.choice(made) for _ in range(draw.randint(5, 80))]
        toxic = i % 4 == 0
        if toxic:
            text.insert(draw.randrange(len(text)), draw.choice(INSULTS))
        rows.append((i, " ".join(text), "clash"))
        labels.append((i, int(toxic) if i % 50 else None))
    rows += [(900, None, "x"), (901, "", "x"), (None, "you dimwit", "x"), (902, "Z" * 300_000, "x"), (0, rows[0][1], "x"),
             (903, "what a blockhed you are", "x"), (904, 'he said the word "blockhead" in a quote', "x")]
    return (spark.createDataFrame(rows, "doc_id long, text string, toxicity string"),
            spark.createDataFrame([*labels, (None, 1)], "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def scored(spark):
    docs, labels = _table(spark)
    model = toxicity.learn_toxicity(docs, labels.where(~toxicity.held_out()))
    return model, toxicity.score_toxicity(docs, model).select("doc_id", "toxicity.*").collect()


def test_unseen_documents_are_told_apart(scored):
    model, rows = scored
    assert set(model.terms) == set(INSULTS)
    assert len(rows) == 807
    for row in rows:
        assert 0 <= row.score <= 1
        if row.doc_id is not None and row.doc_id < 800:
            assert (row.score >= 0.5) == (row.doc_id % 4 == 0), row
    by_id = {r.doc_id: r for r in rows}
    assert by_id[900].score == by_id[901].score < 0.1 and not by_id[902].matches
    assert by_id[None].score > 0.5


def test_misspelled_terms_are_found_and_quotations_count_less(scored):
    model, rows = scored
    by_id = {r.doc_id: r for r in rows}
    match, = by_id[903].matches
    assert (match.start, match.length, match.term, match.edits) == (7, 8, "blockhead", 1)
    match, = by_id[904].matches
    assert match.quotation == 1 and by_id[904].score < by_id[None].score


def test_tables_without_rows_or_labels(spark):
    docs, labels = _table(spark)
    model = toxicity.learn_toxicity(docs.limit(0), labels)
    assert {round(r.score, 1) for r in toxicity.score_toxicity(docs, model).select("toxicity.score").collect()} == {0.2}
    model = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_job_scores_every_document(spark, root):
    out = jobs.document_toxicity(spark, root)
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = out.join(labels, "doc_id", "left").withColumn("crc", F.crc32(F.col("doc_id").cast("string").cast("binary"))).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(r.held_out == (r.crc % 5 == 0) and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.toxic is not None]
    assert sum(r.predicted == r.toxic for r in held) > 0.9 * len(held)
