"""Byte-level byte-pair encoding of texts, and its inverse, as DuckDB queries inside Spark tasks.

A text is cut into pieces by the split pattern; each piece is encoded on its own. The pieces a task has
not met before go to DuckDB as rows of (piece, position, token). A recursive query joins neighbouring
tokens with the merge table and contracts, in every piece, the leftmost pair of lowest rank, until no
pair is left. Decoding joins the ids with the vocabulary and strings their bytes together in order.

Token ids are packed as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.text import content
from beatline.llm.workers import give_back, kept
from beatline.session import ship_package

#: Contractions, letters, digits, other signs (each with a leading space), and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t\n\v\f\r "
#: The same for text that is all ASCII, where plain character ranges are much faster.
_ASCII = re.compile(rf"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^{_SPACE}A-Za-z0-9]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+""")
_UNICODE = regex.compile(PATTERN)

_ROWS_AT_ONCE = 1_000
_TEXT_AT_ONCE = 2 << 20
_PIECES_AT_ONCE = 10_000
#: Characters of the pieces that a worker remembers.
_CHARACTERS_KEPT = 5 << 20
_TOKENS_AT_ONCE = 100_000
#: Every round of the query reads a piece whole, so longer ones would take quadratic time.
_LONG_PIECE = 2_000

ENCODE = """
WITH RECURSIVE contracted(round, piece, position, token) AS (
  SELECT 0, piece, position, token FROM start
  UNION ALL
  SELECT round + 1, c.piece, c.position, CASE WHEN c.position = spot THEN merged ELSE token END
  FROM contracted c
  JOIN (
    SELECT piece, min(m.merged) AS merged,
           min(m.merged::BIGINT * 4294967296 + position) % 4294967296 AS spot,
           arg_min(next_position, m.merged::BIGINT * 4294967296 + position) AS absorbed
    FROM (SELECT piece, position, token,
                 lead(token) OVER along AS next_token, lead(position) OVER along AS next_position
          FROM contracted WINDOW along AS (PARTITION BY piece ORDER BY position)) p
    JOIN merges m ON m.head = p.token AND m.tail = p.next_token
    GROUP BY piece) best ON best.piece = c.piece
  WHERE c.position <> absorbed)
SELECT piece, list(token ORDER BY position) AS tokens
FROM contracted JOIN (SELECT piece, max(round) AS round FROM contracted GROUP BY piece) last USING (piece, round)
GROUP BY piece ORDER BY piece
"""

DECODE = """
SELECT sequence, string_agg(characters, '' ORDER BY position) AS characters, count(*) AS known
FROM tokens JOIN vocabulary USING (token) GROUP BY sequence
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token per line, in base64, and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_text(text: str) -> list[str]:
    return (_ASCII if text.isascii() else _UNICODE).findall(text)


class Coder:
    """Encodes and decodes with one vocabulary; it keeps a DuckDB connection and recent pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces: dict[str, bytes] = {}
        self.common: set[str] = set()  # pieces that came again in the last texts
        self.kept = 0
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        # Bytes are kept as the characters with the same numbers, so that text functions apply to them.
        self._load("merges", dict(zip(("head", "tail", "merged"), np.array(pairs, np.int32).reshape(-1, 3).T)))
        self._load("vocabulary", {"token": np.array(list(ranks.values()), np.int32),
                                  "characters": [t.decode("latin-1") for t in ranks]})

    def _load(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return found

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces; one that is a token as a whole is that token."""
        rest = []
        for piece in pieces:
            rank = self.ranks.get(data := piece.encode("utf-8", "replace"))
            if rank is not None:
                self.pieces[piece] = rank.to_bytes(4, "little")
            elif len(data) > _LONG_PIECE:
                self.pieces[piece] = np.array(self._contract(data), "<u4").tobytes()
            else:
                rest.append((piece, data))
        for i in range(0, len(rest), _PIECES_AT_ONCE):
            part = rest[i:i + _PIECES_AT_ONCE]
            sizes = np.array([len(data) for _, data in part])
            data = np.frombuffer(b"".join(data for _, data in part), np.uint8)
            starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = self._query(ENCODE, "start", {
                "piece": np.repeat(np.arange(len(part), dtype=np.int32), sizes),
                "position": np.arange(len(data)) - starts, "token": self.single[data]})
            tokens = found.column("tokens").combine_chunks()
            packed, ends = tokens.values.to_numpy().astype("<u4").tobytes(), tokens.offsets.to_numpy() * 4
            for (piece, _), a, b in zip(part, ends[:-1].tolist(), ends[1:].tolist()):
                self.pieces[piece] = packed[a:b]

    def _forget(self) -> None:
        """Keep only the common pieces."""
        self.pieces = {piece: self.pieces[piece] for piece in self.common}
        self.kept = sum(map(len, self.pieces))

    def rest(self) -> None:
        """Take little memory until the next task."""
        self._forget()
        give_back()

    def _contract(self, data: bytes) -> list[int]:
        """The tokens of one very long piece: the same contractions, with the pairs in a heap."""
        ends = list(range(1, len(data) + 1))  # where the token that starts here ends; 0 once it is absorbed
        starts = [0, *range(len(data))]  # where the token that ends here starts
        pairs = [(rank, i, i + 2) for i in range(len(data) - 1) if (rank := self.ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two tokens has changed since
            ends[start], ends[middle], starts[end] = end, 0, start
            if end < len(data) and (rank := self.ranks.get(data[start:ends[end]])) is not None:
                heapq.heappush(pairs, (rank, start, ends[end]))
            if start and (rank := self.ranks.get(data[starts[start]:end])) is not None:
                heapq.heappush(pairs, (rank, starts[start], end))
        return [self.ranks[data[i:end]] for i, end in enumerate(ends) if end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        done, at = [], 0
        while at < len(texts):
            group, held = [], 0
            while at < len(texts) and (not group or held < _TEXT_AT_ONCE):
                group.append(split_text(texts[at]))
                held += len(texts[at])
                at += 1
            needed = set().union(*group)
            self.common = needed.intersection(self.pieces)
            if self.kept > _CHARACTERS_KEPT:
                self._forget()
            new = list(needed.difference(self.pieces))
            self._learn(new)
            self.kept += sum(map(len, new))
            done += [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in group]
        return done

    def decode(self, sequences: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of packed ids stands for; an unknown id is an error."""
        done, at = [b""] * len(sequences), 0
        while at < len(sequences):
            start, held = at, 0
            while at < len(sequences) and (at == start or held < _TOKENS_AT_ONCE):
                held += len(sequences[at]) // 4
                at += 1
            ids = np.frombuffer(b"".join(sequences[start:at]), "<u4").astype(np.int32)
            sizes = [len(s) // 4 for s in sequences[start:at]]
            found = self._query(DECODE, "tokens", {
                "sequence": np.repeat(np.arange(start, at), sizes), "position": np.arange(len(ids)), "token": ids})
            if sum(found.column("known").to_pylist()) != len(ids):
                raise ValueError("a token id is not in the vocabulary")
            for i, characters in zip(found.column("sequence").to_pylist(), found.column("characters").to_pylist()):
                done[i] = characters.encode("latin-1")
        return done


class Tokenizer:
    """Column functions for one vocabulary, which is sent to the executors once."""

    def __init__(self, docs: DataFrame, ranks_path: str):
        ship_package(docs.sparkSession)
        ranks = read_ranks(ranks_path)
        sent = docs.sparkSession.sparkContext.broadcast(ranks)
        name = hashlib.sha256(b"\n".join(b"%d %b" % (rank, token) for token, rank in ranks.items())).hexdigest()

        def coder() -> Coder:
            return kept(name, lambda: Coder(sent.value))

        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            try:
                for batch in texts:
                    yield pd.Series(coder().encode(batch.tolist()), dtype=object)
            finally:
                coder().rest()

        def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in ids:
                yield pd.Series(coder().decode(batch.tolist()), dtype=object)

        def encode_and_decode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            try:
                for batch in texts:
                    for start in range(0, len(batch), _ROWS_AT_ONCE):
                        ids = coder().encode(batch.iloc[start:start + _ROWS_AT_ONCE].tolist())
                        yield pd.DataFrame({"token_ids": ids, "decoded": coder().decode(ids)}, dtype=object)
            finally:
                coder().rest()

        self._encode, self._decode = F.pandas_udf(encode, "binary"), F.pandas_udf(decode, "binary")
        self._both = F.pandas_udf(encode_and_decode, "token_ids binary, decoded binary")

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with the packed ``token_ids`` of every whole text; null and empty texts have none."""
        return docs.withColumn("token_ids", self._encode(content(F.col(text))))

    def decode(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the ``decoded`` bytes of ``token_ids``; null counts as no ids."""
        return docs.withColumn("decoded", self._decode(F.coalesce("token_ids", F.lit(b""))))

    def encode_and_decode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with a struct ``tokens`` of both, made by one Python worker instead of two."""
        return docs.withColumn("tokens", self._both(content(F.col(text))))
