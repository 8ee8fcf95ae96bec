"""Remove the passages that an earlier document already has, byte for byte.

The method is that of a suffix array built by prefix doubling. The rank of the bytes at a position is
made from the ranks of its two halves, and Spark brings equal ranks together, in two rounds:

1. In any run of as many bytes as a passage has, the half passage with the smallest rank is its anchor.
   Neighbouring positions with the same anchor form a stretch, and equal passages have equal anchors. Spark
   sorts the stretches by anchor and content. A stretch that an earlier document has too is settled as a
   whole, and one whose anchor no other document has cannot begin a repeated passage.
2. Only the others, mostly at the edges of copied passages, go on to the full length, position by position.

Ranks are 64-bit hashes of their bytes, so that tasks can make them without a global order. Passages of
different documents are equal only if a second hash, made from the bytes in another way, agrees too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.text import broadcast_if_small, content, stored
from beatline.session import ship_package

#: Key of rows that have none: they come after all others.
_LAST = 2**63 - 1


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x


def _scramble(x: np.ndarray) -> np.ndarray:
    """Let every bit of the values, which are changed in place, act on high and low bits; different ones stay different."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _words(data: bytes, size: int) -> np.ndarray:
    """The eight bytes at each position that has ``size``; a few zeros follow the text."""
    return np.ndarray(len(data) - size + 1, "<u8", data + bytes(8), strides=(1,))


def ranks(data: bytes, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes at each position, from pairs of ranks at doubled offsets.

    Up to eight bytes are scrambled as one number: small changes in two of them would cancel out in a pair
    otherwise. The last two halves may overlap.
    """
    count, size = len(data) - length + 1, min(length, 8)
    found = _scramble(_words(data, size) & np.uint64(2**(8 * size) - 1))
    while size * 2 <= length:
        found, size = _pair(found[:-size], found[size:]), size * 2
    return found if size == length else _pair(found[:count], found[length - size:])


def second_hashes(data: bytes, positions: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes at some positions, word after word."""
    size = min(length, 8)
    words, mask = _words(data, size), np.uint64(2**(8 * size) - 1)
    found = np.full(len(positions), 0x2545F4914F6CDD1D, np.uint64)
    for offset in [*range(0, length - size, size), length - size]:
        found *= np.uint64(0xA0761D6478BD642F)
        found ^= words[positions + offset] & mask
        found = _scramble(found)
    return found


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = pick(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


class Stretches:
    """The positions of a text at which a passage can begin, in stretches that share an anchor.

    ``passages`` has the rank of every position. For each stretch, ``first`` and ``last`` are its positions,
    ``anchor`` is the rank of its anchor and ``content`` that of all bytes that its passages cover.
    """

    def __init__(self, data: bytes, length: int):
        self.data, self.length = data, length
        half = (length + 1) // 2
        halves = ranks(data, half)
        count = len(data) - length + 1
        self.passages = _pair(halves[:count], halves[length - half:])
        least = _slide(halves, length - half + 1, np.minimum)
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        sizes = np.diff(first, append=count)
        # The first and last passage must cover a stretch, so the long ones of periodic texts are cut.
        pieces = -(-sizes // length)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.first = np.repeat(first, pieces) + nth * length
        self.last = np.append(self.first[1:], count) - 1
        self.anchor = least[self.first]
        ends = _pair(self.passages[self.first], self.passages[self.last])
        self.content = _pair(ends, (self.last - self.first).astype(np.uint64))

    def checks(self, chosen: np.ndarray) -> np.ndarray:
        """Second hashes of the chosen stretches, in 31 bits."""
        first, last = (second_hashes(self.data, at[chosen], self.length) for at in (self.first, self.last))
        return _scramble(first * np.uint64(0xE7037ED1A0B428DB) + last) >> np.uint64(33)

    def positions(self, chosen: np.ndarray) -> np.ndarray:
        """All positions of the chosen stretches."""
        change = np.zeros(len(self.passages) + 1, np.int8)
        change[self.first[chosen]] += 1
        change[self.last[chosen] + 1] -= 1
        return np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8))


#: Ranks that a task holds before it passes them on.
_HELD = 500_000


def _settle(held: list[tuple], names: list[str]) -> pd.DataFrame:
    """The ranks of several documents; those that a smaller document among them has too are settled.

    Settled rows leave their groups, so that a passage of very many documents does not fill one task.
    """
    counts = [len(found[0]) for _, _, found in held]
    rows = pd.DataFrame({name: np.concatenate([found[i] for _, _, found in held]).view(np.int64) for i, name in enumerate(names)})
    rows["doc"] = np.repeat(np.array([doc for doc, _, _ in held], np.int64), counts)
    rows["unnamed"] = np.repeat(np.array([unnamed for _, unnamed, _ in held], bool), counts)
    order = rows["doc"].where(~rows["unnamed"], _LAST)
    rows["settled"] = order > order.groupby([rows[name] for name in names[-2:]]).transform("min")
    return rows


def _together(found: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    held, count = [], 0
    for one in found:
        held.append(one)
        count += len(one[2][0])
        if count >= _HELD:
            yield _settle(held, names)
            held, count = [], 0
    if held:
        yield _settle(held, names)


def _stretches(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    def found():
        for batch in batches:
            for doc, unnamed, text in zip(batch["doc"], batch["unnamed"], batch["text"]):
                has = Stretches(text.encode(), length)
                content, at = np.unique(has.content, return_index=True)
                yield doc, unnamed, (has.anchor[at], content, has.checks(at))
    for rows in _together(found(), ["anchor", "content", "check"]):
        rows["anchor"] = rows["anchor"].where(~rows["settled"], rows["doc"])
        yield rows


def _passages(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Full ranks of all positions in open stretches."""
    def found():
        for batch in batches:
            for doc, unnamed, text, left in zip(batch["doc"], batch["unnamed"], batch["text"], batch["open"]):
                has = Stretches(text.encode(), length)
                near = has.positions(np.isin(has.content.view(np.int64), left))
                passages, at = np.unique(has.passages[near], return_index=True)
                yield doc, unnamed, (passages, second_hashes(has.data, near[at], length) >> np.uint64(33))
    return _together(found(), ["passage", "check"])


def cut(data: bytes, positions: np.ndarray, length: int) -> tuple[bytes, int]:
    """The bytes that no passage at ``positions`` covers, and the number of runs removed."""
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, positions, 1)
    np.add.at(change, positions + length, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_spans`` (runs removed) and the ``kept`` bytes.

    A byte goes if it lies in a run of ``length`` bytes that also begins in a document with a smaller key.
    Texts are judged in UTF-8 as they came in, and null counts as empty. The key is a whole number; rows with
    the same key take nothing from each other, and rows without one come last. A text that an earlier document
    has as a whole is removed whole without looking at its passages.
    """
    ship_package(docs.sparkSession)
    # Rows without a key are told apart by their texts.
    named = docs.select(F.col(key).alias("key"), content(F.col(text)).alias("text")).select(
        "key", "text", F.coalesce(F.col("key").cast("long"), F.xxhash64("text")).alias("doc"),
        F.col("key").isNull().alias("unnamed"), F.unhex(F.md5("text")).alias("digest"))
    order = F.when(F.col("unnamed"), _LAST).otherwise(F.col("doc"))
    owners = stored(named.groupBy("digest").agg(F.min(order).alias("owner"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", "owner"), "passage_owners")
    texts = named.join(broadcast_if_small(owners), "digest", "left").withColumn(
        "copy", F.coalesce(order > F.col("owner"), F.lit(False))).drop("digest", "owner")
    first = texts.where(~F.col("copy") & (F.octet_length("text") >= length)).select("doc", "unnamed", "text")

    # One shuffle and one sort by anchor serve both questions: who has the stretch, and who has its anchor.
    dealt = first.mapInPandas(lambda b: _stretches(b, length),
                              "anchor long, content long, check int, doc long, unnamed boolean, settled boolean").repartition("anchor")
    same, anchored = Window.partitionBy("anchor", "content", "check").orderBy(order), Window.partitionBy("anchor")
    marked = (dealt.withColumn("repeated", F.col("settled") | (order > F.min(order).over(same)))
              .withColumn("open", ~F.col("repeated") & ((F.min("content").over(anchored) < F.max("content").over(anchored))
                             | (F.min("check").over(anchored) < F.max("check").over(anchored)))
                          & (F.min(order).over(anchored) < F.max(order).over(anchored))))
    stretches = stored(marked.where("repeated or open").groupBy("doc").agg(
        F.collect_set(F.when(F.col("repeated"), F.col("content"))).alias("repeated"),
        F.collect_set(F.when(F.col("open"), F.col("content"))).alias("open")), "passage_stretches")

    ranked = (first.join(stretches.where(F.size("open") > 0).select("doc", "open"), "doc")
              .mapInPandas(lambda b: _passages(b, length), "passage long, check int, doc long, unnamed boolean, settled boolean"))
    lowest = F.min(order).over(Window.partitionBy("passage", "check", F.when(F.col("settled"), F.col("doc"))))
    passages = (ranked.withColumn("lowest", lowest).where(F.col("settled") | (order > F.col("lowest")))
                .groupBy("doc").agg(F.collect_set("passage").alias("passages")))
    found = stored(stretches.join(passages, "doc", "left").where("size(repeated) > 0 or passages is not null")
                   .select("doc", "repeated", "open", "passages"), "repeated_passages")

    @F.pandas_udf("kept binary, n_spans long")
    def remaining(whole_text: pd.Series, repeated: pd.Series, near: pd.Series, passages: pd.Series, copy: pd.Series) -> pd.DataFrame:
        rows = []
        for t, r, n, p, c in zip(whole_text, repeated, near, passages, copy):
            data = t.encode()
            if len(data) < length or (r is None and not c):
                rows.append((data, 0))
            elif c:
                rows.append((b"", 1))
            else:
                has = Stretches(data, length)
                known = has.positions(np.isin(has.content.view(np.int64), r))
                if p is not None:
                    at = has.positions(np.isin(has.content.view(np.int64), n))
                    known = np.union1d(known, at[np.isin(has.passages[at].view(np.int64), p)])
                rows.append(cut(data, known, length))
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    return (texts.join(found, "doc", "left").withColumn("left", remaining("text", "repeated", "open", "passages", "copy"))
            .select(F.col("key").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), "left.n_spans", "left.kept"))
