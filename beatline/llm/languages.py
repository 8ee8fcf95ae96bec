"""Language of texts: sparse logistic regression on weighted character n-grams.

Features are hashed runs of one to three lower-case characters, with everything that is not a letter
read as a space. They weigh log(1 + count) times the inverse document frequency, counted over all
documents that may be learned from. The classifier is fitted on a bounded, repeatable sample of labelled
documents, in which every language has its part, by follow-the-regularised-leader, whose penalties keep most weights at zero, and its scores
are then flattened or sharpened by a temperature chosen on documents that took no part in the fit.
"""

from __future__ import annotations

import functools
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.workers import let_go
from beatline.session import ship_package

#: Hashed features; the corpus sends this many counts to the driver at most.
FEATURES = 1 << 15
LONGEST = 3
UNKNOWN = "und"
#: Characters of a text that are counted at a time.
_CHUNK = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each feature occurs in the whole text; None for a text without letters."""
    counts = None
    for start in range(0, len(text), _CHUNK):
        # Chunks overlap, so that no n-gram is lost; those that lie in the overlap belong to the chunk before.
        before = min(start, LONGEST - 1)
        part = text[start - before:start + _CHUNK].lower().encode("utf-32-le", "replace")
        codes = np.frombuffer(part, np.uint32)
        letters = _letters()[codes]
        if counts is None:
            if not letters.any():
                continue
            counts = np.zeros(FEATURES)
        codes = np.where(letters, codes, np.uint32(32))
        hashed = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST + 1):
            hashed = hashed[: len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1:] + np.uint32(n)
            fresh = hashed[max(0, before - n + 1):]
            spread = (fresh ^ (fresh >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            counts += np.bincount(spread >> np.uint32(17), minlength=FEATURES)
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features, scaled to length 1."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / (np.sqrt(values @ values) or 1.0)


@dataclass
class LanguageModel:
    """Weights by feature and language, with what is needed to score a text."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for null and for text without letters."""
        counts = ngram_counts(text) if text and self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        chance = _softmax(self.logits(*_weighted(counts, self.idf)) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max())
    return grown / grown.sum()


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray, rounds: int = 4, rate: float = 1.0,
        lasso: float = 1e-3, ridge: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Follow the regularised leader over the rows (indices, values, language), then set the temperature.

    Every fifth row of a language is kept for the temperature, so that each language is learned however few
    rows it has. Without rows the model knows no language.
    """
    languages = sorted({language for _, _, language in rows})
    pull, squares = np.zeros((len(idf), len(languages))), np.zeros((len(idf), len(languages)))
    model = LanguageModel(languages, idf, np.zeros_like(pull))
    learn, held, seen = [], [], Counter()
    for row in rows:
        seen[row[2]] += 1
        (learn if seen[row[2]] % 5 else held).append(row)
    order = np.random.default_rng(seed)
    for _ in range(rounds if len(languages) > 1 else 0):
        for i in order.permutation(len(learn)):
            at, values, language = learn[i]
            error = _softmax(model.logits(at, values))
            error[languages.index(language)] -= 1
            slope = values[:, None] * error
            old = squares[at]
            squares[at] = old + slope**2
            pull[at] += slope - (np.sqrt(squares[at]) - np.sqrt(old)) / rate * model.weights[at]
            # The elastic net: pulls below the lasso penalty give exact zeros, the ridge shrinks the rest.
            excess = np.maximum(np.abs(pull[at]) - lasso, 0)
            model.weights[at] = -np.sign(pull[at]) * excess / (ridge + (1 + np.sqrt(squares[at])) / rate)
    if held and len(languages) > 1:
        scored = [(model.logits(at, values), languages.index(language)) for at, values, language in held]
        loss = lambda t: -sum(np.log(_softmax(z / t)[k] + 1e-300) for z, k in scored)
        model.temperature = min(np.geomspace(0.05, 5, 40), key=loss)
    return model


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each feature the texts of this partition that have it; at -1 the number of texts."""
    let_go()
    having, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            if (counts := ngram_counts(text)) is not None:
                having += counts > 0
                texts += 1
    at = np.flatnonzero(having)
    yield pd.DataFrame({"feature": np.append(at, -1), "texts": np.append(having[at], texts)})


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    let_go()
    for batch in batches:
        packed = []
        for text, language in zip(batch["text"], batch["lang"]):
            if (counts := ngram_counts(text)) is not None:  # packed at once: few of the counts are not zero
                at = np.flatnonzero(counts)
                packed.append((language, at.astype(np.uint16).tobytes(), counts[at].astype(np.float32).tobytes()))
        yield pd.DataFrame(packed, columns=["lang", "at", "counts"])


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample: int = 4000, each: int = 50) -> LanguageModel:
    """Fit a model on the labelled rows of ``docs``.

    Document frequencies cover all rows. The fit uses the ``sample`` rows with the smallest hashes, and of
    every language at least the ``each`` rows with the smallest, so that rare languages are learned too. Rows
    without text, letters or language teach nothing, and equal rows teach once.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("draw"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    found = dict(known.select("text").mapInPandas(_document_frequencies, "feature int, texts long")
                 .groupBy("feature").agg(F.sum("texts")).collect())
    texts = found.pop(-1, 0)
    idf = np.log((1 + texts) / (1 + np.array([found.get(i, 0) for i in range(FEATURES)]))) + 1
    last = known.select("draw").orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    own = (known.select("lang", "draw").withColumn("nth", nth).where(F.col("nth") <= each)
           .groupBy("lang").agg(F.max("draw").alias("own")))
    drawn = (known.join(F.broadcast(own), "lang").where(F.col("draw") <= F.greatest("own", F.lit(last)))
             .dropDuplicates(["draw", "lang"]).orderBy("draw", "lang").select("text", "lang")
             .mapInPandas(_features, "lang string, at binary, counts binary").collect())
    rows = []
    for row in drawn:
        counts = np.zeros(FEATURES)
        counts[np.frombuffer(row["at"], np.uint16)] = np.frombuffer(row["counts"], np.float32)
        rows.append((*_weighted(counts, idf), row["lang"]))
    return fit(rows, idf)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in a struct column ``out``, in place of one of that name.

    Whole texts are scored. Null texts and those without letters get ``und`` with score 0, as does every
    text if the model has seen no labelled row.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        let_go()
        return pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn(out, language(F.col(text)))


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    crc = F.crc32(F.col(key).cast("string").cast("binary"))
    return F.coalesce(crc % 4 == 2, F.lit(False))
