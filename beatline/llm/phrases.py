"""Phrases of two or three words that occur together far more often than their parts would by chance.

1. Texts are read once and kept as numbers: in chunks of one language, each with the hashes of its words.
2. Candidates are found level by level. A phrase can only be frequent if its hash bucket is, a pair only if both
   its words are, and a phrase of three words only if both pairs in it are. Tasks count buckets, and what is left of
   them is a bitmap of fixed size, which lets every frequent word or phrase pass and few others.
3. The candidates in a chunk become double-array tries of bounded size, and all positions of the chunk take
   their next word in them at the same time. The states that end a candidate are counted, and the counts of all
   chunks summed. So every chunk is read once, however many candidates the whole corpus has.
4. Every phrase is scored by its worst cut, and phrases that live mostly inside a longer one are left out.

A word is a 6-bit digit sequence in a trie, so that a state has at most 64 ways on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.text import broadcast_if_small, content, stored
from beatline.session import COMPRESSION, ship_package

_CHUNK_TOKENS = 1 << 19
#: Size of the bitmaps that candidates must pass, as a power of two.
_MAP_BITS = 27
#: Candidates of one trie.
TRIE_PHRASES = 500_000

#: A to Z in lower case; marks that end a piece become 255, which UTF-8 never has, and tabs become spaces.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
_BREAK = b"\xff"


class _Numbers(dict):
    """Numbers words in the order in which they come; 0 is the break between pieces."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunk(lang: str, numbers: _Numbers, tokens: list[np.ndarray]) -> dict:
    words, own = list(numbers)[1:], lang.encode("utf-8", "replace") + _BREAK
    every = np.concatenate(tokens)
    return {"lang": lang, "tokens": every.tobytes(), "words": _BREAK.join(words),
            "codes": np.array([0, *(xxhash.xxh3_64_intdigest(own + w) or 1 for w in words)], np.uint64).tobytes(),
            "times": np.bincount(every, minlength=len(words) + 1)[1:].tobytes(), "n": int(np.count_nonzero(every))}


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts of each language as numbered words, in chunks."""
    held: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in held:
                held[lang] = _Numbers(), []
            numbers, tokens = held[lang]
            words = text.encode("utf-8", "replace").translate(_BYTES).replace(_BREAK, b" \xff ").split()
            tokens.append(np.fromiter((numbers[w] for w in words), np.int32, len(words)))
            tokens.append(np.zeros(1, np.int32))
            size += len(words) + 1
            if size >= _CHUNK_TOKENS:
                yield pd.DataFrame([_chunk(name, *chunk) for name, chunk in held.items()])
                held, size = {}, 0
    if held:
        yield pd.DataFrame([_chunk(name, *chunk) for name, chunk in held.items()])


def _opened(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and word hashes of each chunk."""
    for batch in batches:
        for tokens, codes in zip(batch["tokens"], batch["codes"]):
            yield np.frombuffer(tokens, np.int32), np.frombuffer(codes, np.uint64)


def _words(batches: Iterator[pd.DataFrame], bitmap: np.ndarray) -> Iterator[pd.DataFrame]:
    """The words of each chunk that pass the bitmap, and how often they occur there."""
    for batch in batches:
        for lang, words, codes, times in zip(batch["lang"], batch["words"], batch["codes"], batch["times"]):
            if len(times):
                codes, words = np.frombuffer(codes, np.uint64)[1:], words.split(_BREAK)
                passed = np.flatnonzero(_passes(bitmap, codes))
                yield pd.DataFrame({"lang": lang, "word": [words[i].decode() for i in passed],
                                    "code": codes[passed].view(np.int64), "n": np.frombuffer(times, np.int64)[passed]})


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of its beginning and that of its last word."""
    x = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _passes(bitmap: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    bit = phrases >> np.uint64(64 - _MAP_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _phrases(tokens: np.ndarray, codes: np.ndarray, bitmaps: dict[int, np.ndarray], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of so many words start that pass the bitmaps, which go by number of words, and their hashes."""
    if words == 1:
        at = np.flatnonzero(tokens)
        return at, codes[tokens[at]]
    going = tokens > 0
    if 1 in bitmaps:
        going &= _passes(bitmaps[1], codes)[tokens]
    at = np.flatnonzero(going[:-1] & going[1:])
    phrases = _join(codes[tokens[at]], codes[tokens[at + 1]])
    if 2 in bitmaps:
        passed = _passes(bitmaps[2], phrases)
        at, phrases = at[passed], phrases[passed]
    if words == 3:
        both = np.flatnonzero(at[1:] == at[:-1] + 1)
        at, phrases = at[both], _join(phrases[both], codes[tokens[at[both] + 2]])
        if 3 in bitmaps:
            passed = _passes(bitmaps[3], phrases)
            at, phrases = at[passed], phrases[passed]
    return at, phrases


def _count_buckets(batches: Iterator[pd.DataFrame], bitmaps: dict[int, np.ndarray], words: int, split: int) -> Iterator[pd.DataFrame]:
    """Partial counts of hash buckets, in ``2 ** split`` parts by the first bits of the hash."""
    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        ends = np.searchsorted(found >> np.uint64(64 - split), np.arange((1 << split) + 1, dtype=np.uint64))
        buckets = (found << np.uint64(split) >> np.uint64(32)).astype(np.uint32)
        times = np.minimum(times, 255).astype(np.uint8)
        return pd.DataFrame([(part, buckets[a:b].tobytes(), times[a:b].tobytes())
                             for part, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a], columns=["part", "buckets", "times"])

    held, size = [], 0
    for tokens, codes in _opened(batches):
        held.append(_phrases(tokens, codes, bitmaps, words)[1])
        size += len(held[-1])
        if size > 2 * _CHUNK_TOKENS:
            yield counted(held)
            held, size = [], 0
    if size:
        yield counted(held)


def _split(chunks: DataFrame) -> int:
    """Into how many parts counts are dealt, as a power of two: a few for each task."""
    return min(12, max(4, math.ceil(math.log2(4 * chunks.rdd.getNumPartitions()))))


def _bitmap(chunks: DataFrame, bitmaps: dict[int, np.ndarray], words: int, least: int) -> np.ndarray:
    """One bit for every range of hashes in which some bucket of phrases was counted ``least`` times or more."""
    split = _split(chunks)
    sent = chunks.sparkSession.sparkContext.broadcast(bitmaps)

    def frequent(part: pd.DataFrame) -> pd.DataFrame:
        buckets = np.concatenate([np.frombuffer(b, np.uint32) for b in part["buckets"]])
        times = np.concatenate([np.frombuffer(t, np.uint8) for t in part["times"]])
        order = np.argsort(buckets)
        buckets = buckets[order]
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        often = buckets[starts[np.add.reduceat(times[order].astype(np.int64), starts) >= least]]
        bits = np.zeros(1 << _MAP_BITS - split, np.uint8)
        bits[often >> np.uint32(32 - _MAP_BITS + split)] = 1
        return pd.DataFrame({"part": part["part"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    counts = chunks.select("tokens", "codes").mapInPandas(
        lambda b: _count_buckets(b, sent.value, words, split), "part int, buckets binary, times binary")
    whole = np.zeros(1 << _MAP_BITS - 3, np.uint8)
    size = len(whole) >> split
    for row in counts.groupBy("part").applyInPandas(frequent, "part int, bits binary").toLocalIterator():
        whole[row["part"] * size:(row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return whole


def _summed(counted: np.ndarray) -> np.ndarray:
    """Rows of first, second and third word and of counts: phrases in order, with the counts of equal ones added up."""
    counted = counted[:, np.lexsort(counted[2::-1])]
    starts = np.flatnonzero(np.append(True, (counted[:3, 1:] != counted[:3, :-1]).any(0))[:counted.shape[1]])
    return np.stack([*counted[:3, starts], np.add.reduceat(counted[3], starts)]) if len(starts) else counted


def _count_phrases(batches: Iterator[pd.DataFrame], bitmaps: dict[int, np.ndarray], split: int) -> Iterator[pd.DataFrame]:
    """How often each phrase that passes the bitmaps occurs in some chunks, in ``2 ** split`` parts by its hash.

    A part is kept as compressed columns. Its phrases are in order and share most of their words, so it takes much
    less room than rows would.
    """
    def packed(held: list[np.ndarray]) -> pd.DataFrame:
        counted = _summed(np.concatenate(held, 1))
        parts = _join(_join(counted[0], counted[1]), counted[2]) >> np.uint64(64 - split)
        counted = counted[:, np.argsort(parts, kind="stable")]
        ends = np.cumsum(np.bincount(parts.astype(np.int64), minlength=1 << split)).tolist()
        return pd.DataFrame([(part, pa.compress(data := counted[:, a:b].tobytes(), "zstd", asbytes=True), len(data))
                             for part, (a, b) in enumerate(zip([0, *ends], ends)) if b > a], columns=["part", "counted", "size"])

    held, size = [], 0
    for tokens, codes in _opened(batches):
        candidates = []
        for words in (2, 3):
            at, found = _phrases(tokens, codes, bitmaps, words)
            at = at[np.unique(found, return_index=True)[1]]
            third = codes[tokens[at + 2]] if words == 3 else np.zeros(len(at), np.uint64)
            candidates.append(np.stack([codes[tokens[at]], codes[tokens[at + 1]], third], 1))
        candidates = np.concatenate(candidates)
        for start in range(0, len(candidates), TRIE_PHRASES):
            part = candidates[start:start + TRIE_PHRASES]
            held.append(np.stack([*part.T, PhraseTrie(part).count(tokens, codes).astype(np.uint64)]))
            size += len(part)
        if size > 2 * _CHUNK_TOKENS:
            yield packed(held)
            held, size = [], 0
    if size:
        yield packed(held)


def _swap(masks: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """64-bit sets of digits, with every digit ``d`` turned into ``d ^ turn``."""
    for bit, low in enumerate((0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF,
                               0x0000FFFF0000FFFF, 0x00000000FFFFFFFF)):
        by, low = np.uint64(1 << bit), np.uint64(low)
        masks = np.where(turn >> np.uint64(bit) & np.uint64(1), (masks & low) << by | masks >> by & low, masks)
    return masks


class PhraseTrie:
    """A double-array trie over word hashes.

    From state ``s`` digit ``d`` leads to ``base[s] ^ d``, if ``check`` there names ``s``. States that end a
    phrase have its row in ``phrase``; all others have -1.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has one row of three word hashes per phrase; the last is 0 in phrases of two words."""
        self.phrases = phrases
        self.known = np.unique(phrases[phrases > 0])
        self.digits = max(1, math.ceil(len(self.known).bit_length() / 6))
        # Nodes, level by level, with the way that leads to each.
        node, ends, count = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64), 1
        parents, ways = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        for word in range(phrases.shape[1]):
            longer = np.flatnonzero(phrases[:, word] > 0)
            symbols = np.searchsorted(self.known, phrases[longer, word]) + 1
            for digit in range(self.digits):
                made, own = np.unique(node[longer] << 6 | symbols >> 6 * digit & 63, return_inverse=True)
                parents.append(made >> 6)
                ways.append(made & 63)
                node[longer] = count + own
                count += len(made)
            ends[longer] = node[longer]
        parent, way = np.concatenate(parents), np.concatenate(ways)
        base = self._place(parent[1:], way[1:], count)
        slot = base[parent] ^ way
        slot[0] = 0
        size = int(base.max(initial=0)) | 63
        self.base, self.check, self.phrase = np.zeros(size + 1, np.int32), np.full(size + 1, -1, np.int32), np.full(size + 1, -1, np.int32)
        self.base[slot], self.check[slot[1:]], self.phrase[slot[ends]] = base, slot[parent[1:]], np.arange(len(phrases))
        every = np.arange(len(self.known) + 1)
        self.start = self._walk(np.zeros(len(every), np.int64), every)

    @staticmethod
    def _place(parent: np.ndarray, way: np.ndarray, count: int) -> np.ndarray:
        """A base for every node such that no two children share a place: blocks of 64 places are filled in rounds."""
        masks = np.zeros(count, np.uint64)
        np.bitwise_or.at(masks, parent, np.uint64(1) << way.astype(np.uint64))
        draw, base = np.random.default_rng(1), np.zeros(count, np.int64)
        waiting = np.argsort(-np.bitwise_count(masks).astype(np.int64), kind="stable")
        waiting = waiting[masks[waiting] > 0]
        used = np.zeros(len(way) // 40 + 2, np.uint64)
        used[0] = ~np.uint64(0)  # place 0 is the root
        while len(waiting):
            blocks = draw.permutation(len(used))[:len(waiting)]
            tried, turn = waiting[:len(blocks)], draw.integers(0, 64, len(blocks)).astype(np.uint64)
            turned = _swap(masks[tried], turn)
            fits = turned & used[blocks] == 0
            used[blocks[fits]] |= turned[fits]
            base[tried[fits]] = blocks[fits] << 6 | turn[fits].astype(np.int64)
            waiting = np.concatenate([tried[~fits], waiting[len(blocks):]])
            if fits.mean() < 0.1:
                used = np.append(used, np.zeros(len(waiting) // 8 + 1, np.uint64))
        return base

    def _walk(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states after one more word; 0 where there is none."""
        alive = np.flatnonzero(symbols)
        reached, after = state[alive], np.zeros(len(state), np.int64)
        for digit in range(self.digits):
            place = self.base[reached] ^ symbols[alive] >> 6 * digit & 63
            leads = self.check[place] == reached
            alive, reached = alive[leads], place[leads]
        after[alive] = reached
        return after

    def count(self, tokens: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in a chunk."""
        place = np.searchsorted(self.known, codes)
        symbols = np.where(self.known[np.minimum(place, len(self.known) - 1)] == codes, place + 1, 0)[tokens]
        state, at, ended = self.start[symbols], np.arange(len(symbols)), []
        for word in range(1, self.phrases.shape[1]):
            going = (state > 0) & (at + word < len(symbols))
            at = at[going]
            state = self._walk(state[going], symbols[at + word])
            ended.append(self.phrase[state])
        ended = np.concatenate(ended)
        return np.bincount(ended[ended >= 0], minlength=len(self.phrases))


def frequent_words(chunks: DataFrame, least: int, bitmap: np.ndarray) -> DataFrame:
    """All words that occur ``least`` times or more in a language. Rare ones, which are most, stay where the bitmap stops them."""
    sent = chunks.sparkSession.sparkContext.broadcast(bitmap)
    found = chunks.select("lang", "words", "codes", "times").mapInPandas(
        lambda b: _words(b, sent.value), "lang string, word string, code long, n long")
    return found.groupBy("code", "lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(chunks: DataFrame, least: int, bitmap: np.ndarray) -> DataFrame:
    """All phrases of two and three words that occur ``least`` times or more: word hashes and count ``a``.

    ``bitmap`` is that of the frequent words.
    """
    bitmaps = {2: _bitmap(chunks, {1: bitmap}, 2, least)}
    bitmaps[3] = _bitmap(chunks, bitmaps, 3, least)
    sent, split = chunks.sparkSession.sparkContext.broadcast(bitmaps), _split(chunks)

    def frequent(part: pd.DataFrame) -> pd.DataFrame:
        every = [np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint64).reshape(4, -1)
                 for data, size in zip(part["counted"], part["size"])]
        counted = _summed(np.concatenate(every, 1))
        return pd.DataFrame(counted[:, counted[3] >= least].T.astype(np.int64), columns=["first", "second", "third", "a"])

    counts = chunks.select("tokens", "codes").mapInPandas(
        lambda b: _count_phrases(b, sent.value, split), "part int, counted binary, size long")
    return counts.groupBy("part").applyInPandas(frequent, "first long, second long, third long, a long")


def _association(left: str, right: str) -> Column:
    """floor(1,000,000 a² / (left right)), exact beyond 64 bits."""
    wide = "cast({} as decimal(38, 0))".format
    return F.expr(f"({wide(1_000_000)} * {wide('a')} * {wide('a')}) div ({wide(left)} * {wide(right)})")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, inside: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: lang, ``rank``, ``phrase`` and its counts.

    Words are separated by spaces and tabs, in lower-case A to Z; phrases do not go across the marks ``.,;:!?`` or
    line ends. A phrase has two or three words and occurs ``a`` times, ``least`` or more. It can be cut in two
    parts with ``l`` and ``r`` occurrences; its ``score`` is the smallest floor(1,000,000 a² / (l r)) of its cuts.
    Phrases that occur to ``inside`` percent or more within one longer phrase are left out. ``n`` is the number of
    words of the language. Equal scores go by ``a``, then by phrase. Null texts are empty, and null languages are
    ``und``. Repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), content(F.col(text)).alias("text"))
    chunks = stored(rows.mapInPandas(_read, "lang string, tokens binary, words binary, codes binary, times binary, n long"),
                    "phrase_chunks", COMPRESSION)
    common = _bitmap(chunks, {}, 1, least)
    words = stored(frequent_words(chunks, least, common), "phrase_words")
    found, words = frequent_phrases(chunks, least, common), broadcast_if_small(words)
    for place in ("first", "second", "third"):
        own = words.select(F.col("code").alias(place), F.struct("lang", "word", "n").alias(f"{place}_word"))
        found = found.join(own, place, "left")
    found = stored(found, "frequent_phrases")
    pairs, triples = found.where("third = 0"), found.where("third <> 0")

    # How often the most frequent longer phrase has the pair in it.
    longer = (triples.select(F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second"))))
                             .alias("pair"), "a").groupBy("pair.first", "pair.second").agg(F.max("a").alias("longer")))
    scored = (pairs.join(longer, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
              .select("*", F.col("first_word.n").alias("l"), F.col("second_word.n").alias("r")).drop("longer")
              .withColumn("score", _association("l", "r")))
    begin = pairs.select("first", "second", F.col("a").alias("l2"))
    rest = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("r1"))
    cut = (triples.join(begin, ["first", "second"]).join(rest, ["second", "third"])
           .select("*", F.col("first_word.n").alias("l1"), F.col("third_word.n").alias("r2")))
    cut = cut.withColumn("s1", _association("l1", "r1")).withColumn("s2", _association("l2", "r2"))
    early = F.col("s1") <= F.col("s2")
    cut = cut.select(*found.columns, F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                     F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score"))
    every = scored.unionByName(cut).select(
        F.col("first_word.lang").alias("lang"), F.concat_ws(" ", "first_word.word", "second_word.word", "third_word.word").alias("phrase"),
        "a", "l", "r", "score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = chunks.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select(F.col("lang").alias(lang), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
