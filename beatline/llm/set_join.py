"""Join documents whose sets of word n-grams have a Jaccard similarity above a bound, without missing a pair.

1. Documents with the same set are one member from here on.
2. All n-grams are counted in hash buckets of a fixed number, which puts them in one order, rare ones first. Two
   sets above the bound share an n-gram among the first few of each, since they cannot differ in all of them. Every
   member emits only these as keys, and members with a common key form a family. Widely quoted passages come last
   in the order, so they join no families.
3. Families hold only sets of similar size, and large ones are cut into tiles. A tile walks from link to link, compares
   only members that it has not reached yet, and reports the links it walked, which is enough to keep every component
   together.
4. This is done twice. At first families meet as sketches, hashed bitmaps of a few bits for each n-gram: the bits that
   one set has and the other lacks bound the overlap from above. What hangs together then is a much smaller family,
   and only these meet with all their n-grams, which decide.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from beatline.llm.components import connected_components
from beatline.llm.text import WORD, broadcast_if_small, content, packed, stored, unpacked
from beatline.llm.workers import give_back, let_go
from beatline.session import ship_package

_WORDS = re.compile(WORD)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: Bits of the smallest and the largest sketch. Longer sets share bits, which only lets more pairs pass.
_BITS, _MOST_BITS = 1 << 10, 1 << 16
#: Hash buckets in which n-grams are counted. Their number sets no bound on the corpus; it only makes the order finer.
_BUCKETS = 1 << 23
_SLICE = 1 << 16
#: Members of a tile side.
TILE = 512


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words; a shorter text is one run, one without words has none."""
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in _WORDS.findall(text.translate(_LOWER))], np.uint64)
    n = min(n, len(words))
    if not n:
        return words
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = _mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - n + 1 + i])
    return np.unique(runs)


class Bands:
    """Size bands such that the sets of a pair lie in the same band or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return bisect.bisect_right(self.starts, size) - 1


def rarest(runs: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams of which two sets share at least one if their similarity reaches the bound.

    Such sets have ``percent`` of either in common, so the first ones of each, in any common order, must meet.
    """
    first = len(runs) - -(-len(runs) * percent // 100) + 1 if len(runs) else 0
    # Equal ranks keep the order of the hashes.
    return runs[np.argsort(ranks[runs % np.uint64(_BUCKETS)], kind="stable")[:first]].view(np.int64)


def _few(batches: Iterator[pd.DataFrame], rows: int = 250) -> Iterator[pd.DataFrame]:
    """The same rows in small frames, so that a worker never holds the n-grams of a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def _count(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """In how many texts each bucket occurs, in compressed slices. Beyond 255 in a task the order is of no use."""
    let_go()
    counts = np.zeros(_BUCKETS, np.uint32)
    for batch in batches:
        for text in batch["text"]:
            counts[(shingles(text, n) % np.uint64(_BUCKETS)).astype(np.int64)] += np.uint32(1)
    for number, part in enumerate(counts.reshape(-1, _SLICE)):
        if part.any():
            yield pd.DataFrame({"slice": [number], "counts": [zlib.compress(np.minimum(part, 255).astype(np.uint8).tobytes(), 1)]})


def _bucket_ranks(rows: DataFrame, n: int) -> np.ndarray:
    """How frequent the n-grams of each bucket are, in steps of 9 %: one byte for each, whatever the corpus."""
    def add(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(_SLICE, np.int64)
        for packed_counts in part["counts"]:
            counts += np.frombuffer(zlib.decompress(packed_counts), np.uint8)
        ranks = np.minimum(255, 8 * np.log2(counts + 1)).astype(np.uint8)
        return pd.DataFrame({"slice": part["slice"].iloc[:1], "ranks": [ranks.tobytes()]})

    counts = rows.select("text").mapInPandas(lambda b: _count(b, n), "slice int, counts binary")
    ranks = np.zeros((_BUCKETS // _SLICE, _SLICE), np.uint8)
    for row in counts.groupBy("slice").applyInPandas(add, "slice int, ranks binary").collect():
        ranks[row["slice"]] = np.frombuffer(row["ranks"], np.uint8)
    return ranks.ravel()


def _describe(batches: Iterator[pd.DataFrame], ranks: np.ndarray, n: int, percent: int) -> Iterator[pd.DataFrame]:
    for batch in _few(batches):
        sets = [shingles(t, n) for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "n_shingles": [len(s) for s in sets],
                            "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                            "sketch": [sketch(s) for s in sets],
                            "keys": [rarest(s, ranks, percent) for s in sets]})
    give_back()


def _runs(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    for batch in _few(batches):
        yield pd.DataFrame({"id": batch["id"], "runs": [shingles(t, n).tobytes() for t in batch["text"]]})


def sketch(runs: np.ndarray) -> bytes:
    """A hashed bitmap with two to four bits for each n-gram."""
    size = min(_MOST_BITS, max(_BITS, 1 << (2 * len(runs)).bit_length()))
    bits = np.zeros(size, np.uint8)
    bits[(runs % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def _same_width(sketches: list[bytes]) -> np.ndarray:
    """The sketches as rows of numbers, the wider ones folded to the width of the narrowest."""
    width = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(s, np.uint64).reshape(-1, width)) for s in sketches])


def walk_links(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all members of each component of this tile; without ``sets``, links that the sketches allow."""
    maps, rest, links = _same_width(sketches), np.arange(len(ids)), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            both = sizes[at] + sizes[rest]
            # 100 * overlap >= percent * union, with union = both - overlap
            needed = -(-percent * both // (100 + percent))
            lost = np.bitwise_count(maps[at] & ~maps[rest]).sum(1)
            gained = np.bitwise_count(~maps[at] & maps[rest]).sum(1)
            hit = np.minimum(sizes[at] - lost.astype(np.int64), sizes[rest] - gained.astype(np.int64)) >= needed
            for i in np.flatnonzero(hit) if sets else ():
                a, b = sets[at], sets[rest[i]]
                place = np.searchsorted(a, b)
                hit[i] = (a[np.minimum(place, len(a) - 1)] == b).sum() >= needed[i]
            links += [(ids[at], ids[i]) for i in rest[hit]]
            reached += list(rest[hit])
            rest = rest[~hit]
    return links


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: key, ``n_shingles`` (size of its set) and ``component_id``.

    Documents are linked if their sets of ``n``-word runs have a Jaccard similarity of ``percent`` or more,
    in words of lower-case A to Z. ``component_id`` is the smallest key that links lead to. Texts with fewer
    words are one run; null texts and texts without words have an empty set and are linked with nothing. The
    key is a whole number; rows that share a key are one document, and rows without a key find no partner.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), content(F.col(text)).alias("text"))
    ranks = spark.sparkContext.broadcast(_bucket_ranks(rows, n))
    described = stored(rows.mapInPandas(lambda b: _describe(b, ranks.value, n, percent),
                                        "id long, n_shingles long, content binary, sketch binary, keys array<long>"), "ngram_sets")
    members = stored(described.where("n_shingles > 0 and id is not null").groupBy("content", "n_shingles")
                     .agg(F.min("id").alias("member")), "ngram_members")

    # Exact copies are left out by their narrow keys, so that the lists of keys need no shuffle of their own.
    copies = (described.where("id is not null").select("id", "content").join(members.select("member", "content"), "content")
              .where("id <> member").select("id", "content").distinct())
    # Narrow rows, one for each key: this shuffle is the largest of the join. Most keys have one member and end here.
    keys = (described.where("id is not null").join(broadcast_if_small(copies), ["id", "content"], "left_anti")
            .select("id", _band(described, percent).alias("own"), F.explode("keys").alias("run")).repartition("run"))
    shared = keys.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("run")
    # A set looks for partners in its own size band and as the smaller one in the next.
    side = F.explode(F.array(F.struct(F.col("own").alias("band"), F.lit(True).alias("larger")),
                             F.struct((F.col("own") + 1).alias("band"), F.lit(False).alias("larger"))))
    keys = (keys.join(shared, "run").select("id", "run", side.alias("side"))
            .select("id", (F.col("side.band") * 2 + F.col("side.larger").cast("int")).alias("side"),
                    F.xxhash64("run", "side.band").alias("key")).repartition("key"))
    lowest = (keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max(F.col("side") % 2).alias("larger"))
              .where("low < high and larger = 1").select("key", "low"))
    member = lambda key: F.struct(F.floor(F.col("side") / 2).cast("int").alias("band"), F.col(key).alias("id"))
    alike = keys.join(lowest, "key").where("id <> low").select(member("id").alias("a"), member("low").alias("b")).distinct()
    families = stored(connected_components(alike).select(F.col("node.id").alias("id"), "component"), "ngram_families")

    found = connected_components(_links(rows, families, described, n, percent))
    found = found.withColumnRenamed("component", "component_id")
    whole = members.join(found, F.col("member") == F.col("node"), "left").select(
        F.col("content").alias("c"), F.coalesce("component_id", "member").alias("component_id"))
    return (described.drop("keys", "sketch").join(whole, (F.col("content") == F.col("c")) & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def _band(described: DataFrame, percent: int) -> Column:
    """The size band of each set."""
    bands = Bands(percent)
    bands.of(described.agg(F.max("n_shingles")).first()[0] or 1)
    return F.size(F.filter(F.array(*map(F.lit, bands.starts)), lambda start: start <= F.col("n_shingles")))


def _links(rows: DataFrame, families: DataFrame, described: DataFrame, n: int, percent: int) -> DataFrame:
    """True links within families (``id, component``)."""
    # Only rows that share their key with others can repeat, so only they are compared and shuffled here.
    again = broadcast_if_small(described.where("id is not null").groupBy("id").count().where("count > 1").select("id"))

    def once(members: DataFrame, own: DataFrame, content: str) -> DataFrame:
        found = members.join(broadcast_if_small(own.select("id").distinct()), "id", "left_semi")
        return found.join(again, "id", "left_anti").unionByName(found.join(again, "id", "left_semi").dropDuplicates(["id", content]))

    def walk_sketches(tile: pd.DataFrame) -> pd.DataFrame:
        links = walk_links(tile["id"].to_numpy(), tile["n_shingles"].to_numpy(), list(tile["sketch"]), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def walk_sets(tile: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(r, np.uint64) for r in tile["runs"]]
        links = walk_links(tile["id"].to_numpy(), np.array([len(s) for s in sets]), [sketch(s) for s in sets], percent, sets)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    sketches = once(described.select("id", "content", "n_shingles", "sketch"), families, "content").drop("content")
    possible = _dealt(families, sketches).applyInPandas(walk_sketches, "a long, b long")
    near = stored(connected_components(possible).withColumnRenamed("node", "id"), "ngram_near")
    sets = stored(once(rows, near, "text").mapInPandas(lambda b: _runs(b, n), "id long, runs binary"), "ngram_runs")
    return _dealt(near, sets).applyInPandas(walk_sets, "a long, b long")


def _dealt(families: DataFrame, members: DataFrame) -> GroupedData:
    """The members of each family, grouped so that every two of them meet in a tile."""
    tiles = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    # A tile meets every tile of its family.
    meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    dealt = stored(families.join(tiles, "component").select("id", "component", F.explode(meets).alias("tile")), "ngram_tiles")
    return members.join(dealt, "id").groupBy("component", "tile")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest key of their component, with all their columns.

    Rows without a key, and rows that share the key that stays, all stay.
    """
    lost = (similar_documents(docs, key, text, n, percent).where(F.col(key) != F.col("component_id"))
            .select(F.col(key).alias("lost")).distinct())
    return unpacked(packed(docs, id=F.col(key)).join(lost, F.col("id") == F.col("lost"), "left_anti"), docs)
