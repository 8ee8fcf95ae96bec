"""Ranked lexical search: the best documents of a corpus for each query of a stated set.

1. One pass over the corpus keeps, of every document, its length and how often it has each term of the queries.
2. Documents are searched in shards. In a shard every term has a posting list in order of documents, and over
   all lists lies a sparse table that finds the posting of greatest impact in any stretch of a list at once.
3. A query starts with the interval of all documents. No document of an interval can score more than the sum of
   the greatest impacts of its terms there. The interval with the highest such bound is split at the document
   of greatest impact, and small ones are added up, until no bound reaches the worst of the best documents.
4. The best documents of the shards are merged.

Impacts are whole numbers, so that scores do not depend on the order in which they are added.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.text import content, stored
from beatline.session import ship_package

#: Queries whose terms are looked up in one pass over the corpus.
QUERIES_AT_ONCE = 2000
#: A shard is closed at so many postings or documents.
SHARD_POSTINGS, SHARD_DOCUMENTS = 1 << 20, 1 << 17
#: Intervals with so few postings are added up instead of split.
_SMALL = 4096

#: ASCII letters in lower case, digits, and every byte of other characters; all else separates terms.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return text.encode("utf-8", "replace").translate(_BYTES).split()


class Shard:
    """Posting lists of some documents, in order of their keys, with a sparse table for the greatest impact."""

    def __init__(self, keys: np.ndarray, impacts: np.ndarray, document: np.ndarray, term: np.ndarray):
        """``impacts``, ``document`` and ``term`` describe the postings; documents are numbered in order of ``keys``."""
        order = np.lexsort((document, term))
        self.keys, self.impact = keys, impacts[order].astype(np.int64)
        self.document, term = document[order].astype(np.int64), term[order].astype(np.int64)
        self.place = term * len(keys) + self.document
        # Equal impacts are told apart by chance, so that splits stay balanced in a group of copies.
        chance = np.random.default_rng(1).integers(0, 1 << 32, len(order))
        self.weight = self.impact << 32 | chance
        longest = int(np.bincount(term).max(initial=1))
        self.greatest = [np.arange(len(order), dtype=np.int32)]
        while 2 << len(self.greatest) - 1 <= longest:
            below, half = self.greatest[-1], 1 << len(self.greatest) - 1
            left, right = below[:-half], below[half:]
            self.greatest.append(np.where(self.weight[left] >= self.weight[right], left, right))
        # All levels in one array: a level starts where its number says.
        self.starts = np.cumsum([0, *map(len, self.greatest)])[:-1]
        self.greatest = np.concatenate(self.greatest)
        self.levels = np.zeros(longest + 1, np.int64)
        for n in range(len(self.starts)):
            self.levels[1 << n:] = n

    def _bound(self, begin: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[int, int]:
        """The sum of the greatest impacts in stretches of posting lists, and the document of the greatest of all."""
        level = self.levels[end - begin]
        left, right = (self.greatest[self.starts[level] + at] for at in (begin, end - (1 << level)))
        best = np.where(self.weight[left] >= self.weight[right], left, right)
        gains = weights * self.impact[best]
        return int(gains.sum()), int(self.document[best[gains.argmax()]])

    def search(self, query: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best for the terms; equal scores in order of keys."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[tuple] = []

        def wait(low: int, high: int, begin: np.ndarray, end: np.ndarray, query: np.ndarray, weights: np.ndarray) -> None:
            some = end > begin
            if some.any():
                begin, end, query, weights = begin[some], end[some], query[some], weights[some]
                bound, middle = self._bound(begin, end, weights)
                heapq.heappush(waiting, (-bound, low, high, middle, begin, end, query, weights))

        def keep(documents: np.ndarray, gained: np.ndarray) -> None:
            nonlocal found, scores
            found, scores = np.append(found, documents), np.append(scores, gained)
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]

        count = len(self.keys)
        wait(0, count, np.searchsorted(self.place, query * count), np.searchsorted(self.place, (query + 1) * count), query, weights)
        while waiting:
            bound, low, high, middle, begin, end, query, weights = heapq.heappop(waiting)
            if len(found) == k and (-bound < scores[-1] or (-bound == scores[-1] and low > found[-1])):
                if -bound < scores[-1]:
                    break
                continue
            sizes = end - begin
            if sizes.sum() <= _SMALL:
                postings = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
                # Sums of whole numbers below 2^53 are exact in double precision.
                gained = np.bincount(self.document[postings] - low, np.repeat(weights, sizes) * self.impact[postings]).astype(np.int64)
                some = np.flatnonzero(gained >= (max(scores[-1], 1) if len(found) == k else 1))
                keep(some + low, gained[some])
                continue
            at = np.searchsorted(self.place, query * count + middle)
            has = (at < end) & (self.document[np.minimum(at, len(self.place) - 1)] == middle)
            score = (weights * self.impact[np.minimum(at, len(self.place) - 1)])[has].sum()
            if score > 0:
                keep(np.array([middle]), np.array([score]))
            wait(low, middle, begin, at, query, weights)
            wait(middle + 1, high, at + has, end, query, weights)
        return found, scores


def _postings(batches: Iterator[pd.DataFrame], known: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Length of each document, and the query terms in it with their counts."""
    for batch in batches:
        lengths, which, times = [], [], []
        for text in batch["text"]:
            words = terms(text)
            counts = Counter(filter(known.__contains__, words))
            lengths.append(len(words))
            which.append(np.array([known[w] for w in counts], np.int32).tobytes())
            times.append(np.array(list(counts.values()), np.int32).tobytes())
        yield pd.DataFrame({"id": batch["id"], "length": lengths, "terms": which, "times": times})


def _frequencies(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    having = np.zeros(size, np.int64)
    for batch in batches:
        having += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=size)
    some = np.flatnonzero(having)
    yield pd.DataFrame({"term": some, "documents": having[some]})


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The documents of a partition in frames of bounded size."""
    held, documents, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        documents, postings = documents + len(batch), postings + batch["terms"].str.len().sum() // 4
        if documents >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
            yield pd.concat(held)
            held, documents, postings = [], 0, 0
    if held:
        yield pd.concat(held)


def _search(batches: Iterator[pd.DataFrame], queries: list[tuple[int, np.ndarray]], weights: np.ndarray, corpus: int,
            total: int, k: int) -> Iterator[pd.DataFrame]:
    for shard in _shards(batches):
        shard = shard.sort_values("id", kind="stable")
        size = 50 + 50 * shard["length"].to_numpy(np.int64) * corpus // total
        document = np.repeat(np.arange(len(shard)), shard["terms"].str.len() // 4)
        term, times = (np.frombuffer(b"".join(shard[c]), np.int32).astype(np.int64) for c in ("terms", "times"))
        if not len(term):
            continue
        impacts = 1_000_000_000 * times // (1000 * times + 20 * size[document])
        lists, keys = Shard(shard["id"].to_numpy(), impacts, document, term), shard["id"].to_numpy()
        for item, query in queries:
            found, scores = lists.search(query, weights[query], k)
            yield pd.DataFrame({"item": item, "id": keys[found], "score": scores})


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   query: str = "text", k: int = 50) -> DataFrame:
    """For each query its ``k`` documents of highest score above 0: item, ``rank`` from 1, key and ``score``.

    A document gains from each term of the query, once, by how often it has the term, how long it is for this
    corpus, and how rare the term is. Equal scores go by the smaller key. Null texts have no terms, and queries
    without terms find nothing. Keys are whole numbers. Rows without a key count as documents of the corpus but
    are not found; rows that repeat a key are ranked one by one. Queries that share an item are one query, and
    those without an item are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), content(F.col(text)).alias("text"))
    asked = queries.select(F.col(item).alias("item"), content(F.col(query)).alias("text")).where("item is not null")
    blocks = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    parts = [_rank_block(rows, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), k) for block in range(blocks)]
    best = parts[0]
    for part in parts[1:]:
        best = best.unionByName(part)
    return best.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")


def _rank_block(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = rows.sparkSession
    items: dict = {}
    for row in asked.collect():
        items.setdefault(row["item"], set()).update(terms(row["text"]))
    known = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    names = sorted(items)
    sent = spark.sparkContext.broadcast((known, [(i, np.array(sorted(known[t] for t in items[name]), np.int64))
                                                 for i, name in enumerate(names) if items[name]]))
    postings = stored(rows.mapInPandas(lambda b: _postings(b, sent.value[0]), "id long, length long, terms binary, times binary"),
                      "search_postings")
    corpus, total = postings.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    size = len(known)
    having = np.zeros(size, np.int64)
    for row in (postings.select("terms").mapInPandas(lambda b: _frequencies(b, size), "term int, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):
        having[row["term"]] = row["documents"]
    weights = np.array([math.floor(1000 * math.log((2 * corpus + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    found = postings.where("id is not null and length > 0").mapInPandas(
        lambda b: _search(b, sent.value[1], weights, corpus, total, k), "item int, id long, score long")
    # First within parts of the keys, so that no task gets the finds of all shards for a query.
    order = [F.desc("score"), "id"]
    for groups in (["item", F.pmod("id", F.lit(64))], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)
    kind = asked.schema["item"].dataType
    named = spark.createDataFrame(list(enumerate(names)), f"item int, name {kind.simpleString()}")
    return found.join(F.broadcast(named), "item").select(F.col("name").alias("item"), "rank", "id", "score")
