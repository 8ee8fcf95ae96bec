"""Fingerprints of documents whose agreement estimates how alike their weighted words are.

Each word of a text weighs as often as it occurs. Consistent weighted sampling draws, for every place
of the fingerprint, one word and a level of its weight from gamma and uniform numbers that depend only
on the word and the place. Two texts draw the same pair with a probability equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.text import WORD, content
from beatline.session import ship_package

#: Samples of a fingerprint; each is kept as 16 bits, four hexadecimal digits.
SAMPLES = 64
_STEPS = 1 << 16
_WORDS_AT_ONCE = 4096
_WORDS = re.compile(WORD)


@functools.cache
def _levels() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles at the middles of 65,536 equal steps: the exponential law, and the logarithm of the gamma law of shape 2."""
    chance = (np.arange(_STEPS) + 0.5) / _STEPS
    low, high = np.zeros(_STEPS), np.full(_STEPS, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - np.exp(-middle) * (1 + middle) < chance
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (-np.log1p(-chance)).astype(np.float32), np.log((low + high) / 2).astype(np.float32)


@functools.cache
def _places(samples: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, samples, dtype=np.uint64) | np.uint64(1)


def _mixed(hashes: np.ndarray, samples: int) -> np.ndarray:
    """Sixty-four random bits for each word and place."""
    x = hashes[:, None] * _places(samples)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


class Draws:
    """The draws of a text's weighted words, kept so that texts that share words need not draw again.

    ``entries`` maps (word, count) to a row of ``scores`` and ``marks``; each place of the
    fingerprint takes the mark with the least score of its column.
    """

    def __init__(self, counts: dict[str, int], samples: int, *known: Draws):
        self.entries: dict[tuple[str, int], int] = {}
        best = [(np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint16))]
        left = list(counts.items())
        for other in known:
            rows = [other.entries.get(entry, -1) for entry in left]
            at = [row for row in rows if row >= 0]
            if at:
                best.append(_least(other.scores[at], other.marks[at]))
                left = [entry for entry, row in zip(left, rows) if row < 0]
        for start in range(0, len(left), _WORDS_AT_ONCE):
            part = left[start:start + _WORDS_AT_ONCE]
            scores, marks = _draw(part, samples)
            best.append(_least(scores, marks))
            if not start:  # longer texts draw the rest again where they need it, which bounds memory
                self.entries, self.scores, self.marks = dict(zip(part, range(len(part)))), scores, marks
        self.fingerprint = _least(np.stack([s for s, _ in best]), np.stack([m for _, m in best]))[1]
        if counts:
            self.fingerprint |= np.uint16(1)  # all zero is left to texts without words


def _least(scores: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = (scores.argmin(0), np.arange(scores.shape[1]))
    return scores[at], marks[at]


def _draw(entries: list[tuple[str, int]], samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and marks of each entry at each place.

    Two exponential numbers give the gamma step between levels (their sum) and its uniform shift (their
    ratio); a word that occurs once needs the first alone.
    """
    bits = _mixed(np.array([xxhash.xxh3_64_intdigest(word) for word, _ in entries], np.uint64), samples)
    parts = bits.view(np.uint16).reshape(*bits.shape, 4)
    exponential, log_gamma = _levels()
    first, marks = exponential.take(parts[..., 0]), parts[..., 3]
    scores = log_gamma.take(parts[..., 1]) - first
    counts = np.array([n for _, n in entries], np.float32)
    more = np.flatnonzero(counts > 1)
    step = first[more] + exponential.take(parts[more, :, 2])
    level = np.floor(np.log(counts[more, None]) / step + 1 - first[more] / step)
    scores[more] -= step * level
    marks[more] ^= (level.astype(np.int64) * 40503).astype(np.uint16)
    return scores, marks


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples."""
    return float((a == b).mean())


def draw_text(text: str, samples: int = SAMPLES, *known: Draws) -> Draws:
    """The draws and the fingerprint of a whole text; without words the fingerprint is all zero."""
    return Draws(Counter(_WORDS.findall(text)), samples, *known)


def fingerprint_documents(docs: DataFrame, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``docs`` with a hexadecimal ``fingerprint``; null counts as empty, and texts without words are all alike."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: draw_text(t, samples).fingerprint.tobytes().hex())

    return docs.withColumn("fingerprint", printed(content(F.col(text))))


def _follow(batches: Iterator[pd.DataFrame], samples: int) -> Iterator[pd.DataFrame]:
    """Compare each document with its successor in the same range and with an edit that borrows from it."""
    before = None
    for batch in batches:
        rows = []
        for at, closing, key, text in zip(batch["range"], batch["closing"], batch["id"], batch["text"]):
            drawn = draw_text(text, samples)
            if before is not None and before[0] == at:
                _, old_key, old, old_drawn = before
                cut = len(old) // 2
                edited = old[:len(old) - cut] + text[:cut]
                new = draw_text(edited, samples, old_drawn, drawn).fingerprint
                old_mark = old_drawn.fingerprint
                rows.append((old_key, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_mark.tobytes().hex(),
                             new.tobytes().hex(), likeness(old_mark, new), likeness(old_mark, drawn.fingerprint)))
            before = None if closing else (at, key, text, drawn)
        ids, *others = zip(*rows) if rows else [()] * 7
        yield pd.DataFrame({"id": pd.array(ids, batch["id"].dtype), "n_chars": others[0], "edited_sha256": others[1],
                            "fingerprint": others[2], "edited_fingerprint": others[3], "near_edited": others[4],
                            "near_next": others[5]})


def _ranges(rows: DataFrame, count: int) -> Column:
    """The range of a row: numbers rise as keys fall, and rows without a key come last."""
    keys = rows.where("id is not null").select(F.col("id").cast("double").alias("id"))
    cuts = sorted(set(keys.approxQuantile("id", [i / count for i in range(1, count)], 0.2 / count))) if count > 1 else []
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col("id"))) if cuts else F.lit(0)
    return F.when(F.col("id").isNull(), len(cuts) + 1).otherwise(above).cast("int")


def compare_with_successors(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text and an edit of it, whose last half comes from the head of the next document.

    Documents follow one another by falling key, null last, then by text; the last is followed by the first.
    ``near_edited`` and ``near_next`` tell how alike a text's fingerprint is to those of its edit and of the
    next document. Null counts as empty. A single document follows itself; an empty table gives no row.
    The key is a number. Whole texts cross the network once: each range of keys goes to one task in order,
    and only the first document of a range is sent again, to close the range before it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("id"), content(F.col(text)).alias("text"))
    rows = rows.withColumn("range", _ranges(rows, parts))
    # One number per range; there are as many ranges as shuffle partitions.
    tops = rows.groupBy("range").agg(F.max("id").alias("top"))
    present = sorted(r["range"] for r in tops.collect())
    before = F.create_map(*[F.lit(x) for i, at in enumerate(present) for x in (at, present[i - 1])]) if present else F.create_map()
    first = (rows.join(F.broadcast(tops.withColumnRenamed("range", "r")),
                       (F.col("range") == F.col("r")) & F.col("id").eqNullSafe(F.col("top")))
             .groupBy("range", "id").agg(F.min("text").alias("text")))
    closing = first.select("id", "text", F.element_at(before, F.col("range")).cast("int").alias("range"), F.lit(True).alias("closing"))
    every = rows.withColumn("closing", F.lit(False)).unionByName(closing)
    ordered = (every.repartitionById(parts, F.pmod("range", F.lit(parts)).cast("int"))
               .sortWithinPartitions("range", "closing", F.col("id").desc_nulls_last(), "text"))
    return ordered.mapInPandas(
        lambda batches: _follow(batches, samples),
        f"id {dict(rows.dtypes)['id']}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double").withColumnRenamed("id", key)
