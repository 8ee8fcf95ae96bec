"""How likely a text is abusive: misspelling-tolerant lexicon matches, weighed by their context.

1. Terms are learned from labelled documents: whole words, or stems that any ending may follow, that occur
   in far more toxic documents than chance allows.
2. The terms form a trie. Levenshtein automata of one edit are intersected with it, so that a word is read
   once, however many terms there are, and a misspelled term is still found.
3. The words around a match tell quotation from abuse: quotation marks and verbs of reporting lower its
   evidence, addressing somebody keeps it.
4. A logistic regression on the evidence of a document gives its score.

The states of the intersection are worked out when a text first needs them. All words of many texts take
their next character at the same time.
"""

from __future__ import annotations

import functools
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.text import content, stored, unit_draw
from beatline.session import ship_package

#: Shortest stem that any ending may follow, longest stem, and shortest term in which a misspelling counts.
SHORTEST_STEM, LONGEST_STEM, SHORTEST_MISSPELLED = 4, 10, 5
#: Most terms of a lexicon.
TERMS = 300
#: Words on either side of a match that tell how it is meant.
WINDOW = 8
#: Verbs and nouns of reporting, and words that address somebody, in English, German, French and Spanish.
REPORTING = set("""said says say wrote writes called calls calling word words term quote quoted quotes insult slur
    sagte sagt schrieb nannte nennt wort zitat beleidigung dit disait écrit appelé mot terme citation insulte
    dijo dice escribió llamó palabra término cita insulto""".split())
ADDRESS = set("you your yours u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split())
_OPENING, _CLOSING, _EITHER = "“«„‹", "”»“›", "\""
_WORD = re.compile(r"\w+")
_CHARACTERS_AT_ONCE = 1 << 21


@functools.cache
def _in_words() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def fold(text: str) -> str:
    """Lower case, with every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) != 1 else c.lower() for c in text)


class Lexicon:
    """Terms in a trie, intersected with the automata of all words within one edit of them.

    A term that ends in ``*`` is a stem. A match is numbered by term and edits: ``2 * i + 2`` is term ``i``
    as it is spelled, ``2 * i + 1`` the same term with one edit. Of several matches of a word the highest counts.
    """

    def __init__(self, terms: list[str]):
        # Longer terms have higher numbers, and so win.
        self.terms = sorted(set(terms), key=lambda t: (len(t), t))
        self.next: list[dict[int, int]] = [{}]
        self.whole, self.stem = {}, {}
        characters = sorted({c for t in self.terms for c in t.rstrip("*")})
        self.classes = np.zeros(sys.maxunicode + 1, np.uint16)
        self.classes[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        for i, term in enumerate(self.terms):
            node = 0
            for c in self.classes[[ord(c) for c in term.rstrip("*")]].tolist():
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            (self.stem if term.endswith("*") else self.whole)[node] = i
        # State 0 is the dead end, state 1 the start of a word.
        self.states, self.numbers = [frozenset()], {frozenset(): 0}
        self.table = np.full((1024, len(characters) + 1), -1, np.int32)
        self.table[0] = 0
        self.at_end, self.on_the_way = np.zeros(1024, np.int32), np.zeros(1024, np.int32)
        self._number(self._with_skips({0: 0}))

    def _with_skips(self, found: dict[int, int]) -> dict[int, int]:
        """Also the nodes that one character left out of the word leads to."""
        for node, edits in list(found.items()):
            if not edits:
                for child in self.next[node].values():
                    found.setdefault(child, 1)
        return found

    def _match(self, ends: dict[int, int], found: dict[int, int]) -> int:
        best = 0
        for node, edits in found.items():
            if node in ends and (not edits or len(self.terms[ends[node]].rstrip("*")) >= SHORTEST_MISSPELLED):
                best = max(best, 2 * ends[node] + 2 - edits)
        return best

    def _number(self, found: dict[int, int]) -> int:
        key = frozenset(found.items())
        if key not in self.numbers:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            if number == len(self.table):
                self.table = np.vstack([self.table, np.full_like(self.table, -1)])
                self.at_end, self.on_the_way = (np.append(a, np.zeros_like(a)) for a in (self.at_end, self.on_the_way))
            self.at_end[number], self.on_the_way[number] = self._match(self.whole, found), self._match(self.stem, found)
        return self.numbers[key]

    def _follow(self, state: int, character: int) -> int:
        found: dict[int, int] = {}
        for node, edits in self.states[state]:
            if character in self.next[node]:
                child = self.next[node][character]
                found[child] = min(edits, found.get(child, 1))
            if not edits:  # an extra character, or another one in place of the right one
                for other in (node, *self.next[node].values()):
                    found.setdefault(other, 1)
        return self._number(self._with_skips(found))

    def match_words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and match of every word in the characters that is near a term."""
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = _in_words()[codes]
        turns = np.diff(inside)
        starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        classes, best = self.classes[codes], np.zeros(len(starts), np.int32)
        word, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
        while len(word):
            read = classes[at]
            after = self.table[state, read]
            if (fresh := after < 0).any():
                for pair in np.unique(state[fresh].astype(np.int64) << 16 | read[fresh]).tolist():
                    reached = self._follow(pair >> 16, pair & 0xFFFF)
                    self.table[pair >> 16, pair & 0xFFFF] = reached
                after = self.table[state, read]
            at = at + 1
            last = at == ends[word]
            best[word] = np.maximum(best[word], np.maximum(self.on_the_way[after], np.where(last, self.at_end[after], 0)))
            going = ~last & (after > 0)
            word, state, at = word[going], after[going], at[going]
        hit = np.flatnonzero(best)
        return starts[hit], ends[hit], best[hit]


def quotation(text: str, start: int, end: int) -> float:
    """0 for plain use of the word at this place, up to 1 if its surroundings quote or report it."""
    before, after = text[max(0, start - 12 * WINDOW):start], text[end:end + 12 * WINDOW]
    line = before[before.rfind("\n") + 1:]
    rest = after.split("\n", 1)[0]
    opened = max(line.rfind(c) for c in _OPENING) > max(line.rfind(c) for c in _CLOSING if c not in _OPENING)
    marked = (opened and any(c in rest for c in _CLOSING)) or (line.count(_EITHER) % 2 == 1 and _EITHER in rest)
    near = _WORD.findall(before)[-WINDOW:] + _WORD.findall(after)[:WINDOW]
    cues = sum(w in REPORTING for w in near) - sum(w in ADDRESS for w in near)
    return min(1.0, max(0.0, 0.7 * marked + 0.3 * cues))


def find_terms(texts: list[str], lexicon: Lexicon) -> list[list[tuple[int, int, int, float]]]:
    """For each text the start, end, match and quotation score of every word that is near a term."""
    found, at = [[] for _ in texts], 0
    while at < len(texts):
        group, starts, held = [], [], 0
        while at < len(texts) and (not group or held + len(texts[at]) < _CHARACTERS_AT_ONCE):
            group.append(fold(texts[at]))
            starts.append(held)
            held += len(group[-1]) + 1
            at += 1
        codes = np.frombuffer("\n".join(group).encode("utf-32-le", "replace"), np.uint32)
        hits = lexicon.match_words(codes)
        for i, start, end, match in zip((np.searchsorted(starts, hits[0], "right") - 1).tolist(), *(h.tolist() for h in hits)):
            start, end = start - starts[i], end - starts[i]
            found[at - len(group) + i].append((start, end, match, quotation(group[i], start, end)))
    return found


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Terms, the evidence of each match, what is left of it in quotations, and the regression."""

    terms: list[str]
    evidence: np.ndarray
    quoted: float = 0.25
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(3))

    @functools.cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.terms)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "lexicon"}

    def features(self, hits: list[tuple[int, float]]) -> tuple[float, float, float]:
        """Of the matches (number, quotation score) of a text: 1, the strongest evidence, the logarithm of all."""
        weighed = [self.evidence[match] * (1 - (1 - self.quoted) * quote) for match, quote in hits]
        return 1.0, max(weighed, default=0.0), float(np.log1p(sum(weighed)))

    def score(self, hits: list[tuple[int, float]]) -> float:
        return float(_chance(np.array(self.features(hits)) @ self.coefficients))


def _prefixes(word: str) -> Iterator[str]:
    yield word
    for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
        yield word[:n] + "*"


def _count_terms(batches: Iterator[pd.DataFrame], at_once: int = 200_000) -> Iterator[pd.DataFrame]:
    """In how many texts of each label a word or stem occurs, in partial counts."""
    counts = {True: Counter(), False: Counter()}

    def partial() -> pd.DataFrame:
        made = [(term, n if toxic else 0, 0 if toxic else n) for toxic, c in counts.items() for term, n in c.items()]
        return pd.DataFrame(made, columns=["term", "toxic", "clean"])

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w for w in _WORD.findall(fold(text)) if len(w) <= 40}
            counts[bool(toxic)].update({p for w in words for p in _prefixes(w)})
            if len(counts[True]) + len(counts[False]) > at_once:
                yield partial()
                counts[True].clear(), counts[False].clear()
    yield partial()


def choose_terms(counted: list[tuple[str, int, int]], share: float, tried: int) -> list[str]:
    """Terms (term, toxic and clean texts) whose share of toxic texts is beyond chance, one of each family of stems.

    ``share`` is that of toxic texts among all, ``tried`` the number of terms that chance had; it passes one
    term in about twenty lexicons.
    """
    ranked = []
    for term, toxic, clean in counted:
        n = toxic + clean
        gain = toxic * np.log(toxic / (n * share)) + (clean * np.log(clean / (n * (1 - share))) if clean else 0)
        if toxic > n * share and gain > np.log(20 * max(tried, 2)) and toxic > clean:
            ranked.append((-gain, -len(term.rstrip("*")), term.endswith("*"), term))
    chosen: list[str] = []
    stems: set[str] = set()
    covered: set[str] = set()
    for *_, open_ended, term in sorted(ranked):
        bare = term.rstrip("*")
        if bare in covered or any(bare[:n] in stems for n in range(SHORTEST_STEM, len(bare) + 1)):
            continue  # a longer or shorter form is already there
        chosen.append(term)
        if open_ended:
            stems.add(bare)
        covered.update(bare[:n] for n in range(1, len(bare) + 1))
        if len(chosen) == TERMS:
            break
    return chosen


def fit(terms: list[str], found: list[tuple[bool, list[tuple[int, float]]]], weights: dict[bool, float]) -> ToxicityModel:
    """Weigh the matches by labelled texts (label, matches), then fit the regression on the weighed evidence."""
    lexicon = Lexicon(terms)
    seen, total = {True: np.zeros(2 * len(terms) + 1), False: np.zeros(2 * len(terms) + 1)}, Counter(t for t, _ in found)
    for toxic, hits in found:
        seen[toxic][list({match for match, _ in hits})] += 1
    odds = np.log((seen[True] + 0.5) / (total[True] + 1)) - np.log((seen[False] + 0.5) / (total[False] + 1))
    exact, near = odds[2::2], odds[1::2]
    # A misspelling that the labelled texts hardly show counts half as much as the term itself.
    rare = seen[True][1::2] + seen[False][1::2] < 3
    evidence = np.zeros_like(odds)
    evidence[2::2], evidence[1::2] = np.maximum(exact, 0), np.maximum(np.where(rare, exact / 2, near), 0)
    label = np.array([t for t, _ in found], float)
    weight = np.array([weights[t] for t, _ in found])
    best = None
    for quoted in (0.25, 0.5, 1.0, 0.0):
        model = ToxicityModel(lexicon.terms, evidence, quoted)
        x = np.array([model.features(hits) for _, hits in found]).reshape(-1, 3)
        b = np.zeros(3)
        for _ in range(30):
            p = _chance(x @ b)
            slope = x.T @ (weight * (p - label)) + 0.01 * b
            b = b - np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 0.01 * np.eye(3), slope)
        p = np.clip(_chance(x @ b), 1e-9, 1 - 1e-9)
        loss = -(weight * (label * np.log(p) + (1 - label) * np.log(1 - p))).sum() + 0.005 * b @ b
        model.coefficients = b
        # The first value stays unless the labelled texts clearly speak for another.
        if best is None or loss < best[0] - 3:
            best = loss, model
    return best[1]


def _likeness(text: Column) -> Column:
    """The smallest hash of three words in a row, which near copies of a text mostly share."""
    words = F.split(text, r"\s+")
    after = lambda n: F.slice(words, n, F.greatest(F.size(words), F.lit(1)))
    return F.array_min(F.transform(F.arrays_zip(words, after(2), after(3)), lambda run: F.xxhash64(run)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   sample: int = 6000) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (key, 0 or 1) names.

    Terms, their evidence and the regression are learned from at most ``sample`` documents of either label,
    drawn by hashes of their keys, of which near copies count once. Null labels and null keys teach nothing. Without documents of both labels
    the model has no terms, and every text gets the share of toxic labels.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(key).alias("id"), (F.col(toxic) == 1).alias("toxic")).where("id is not null and toxic is not null")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    # A draw thins the labels out first, so that no task ranks all of them.
    share = F.coalesce(*[F.when(F.col("toxic") == label, F.lit(2 * sample / n)) for label, n in sizes.items()], F.lit(1.0))
    nth = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id"))
    drawn = known.where(unit_draw("sample", F.col("id")) < share).withColumn("nth", nth).where(F.col("nth") <= sample).select("id", "toxic")
    rows = docs.select(F.col(key).alias("id"), content(F.col(text)).alias("text")).join(F.broadcast(drawn), "id")
    rows = rows.withColumn("likeness", _likeness(F.col("text"))).dropDuplicates(["toxic", "likeness"])
    rows = stored(rows.select("text", "toxic").repartition(16), "toxicity_sample")
    taken = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(taken) < 2:
        share = sizes.get(True, 0) / max(sum(sizes.values()), 1)
        return ToxicityModel([], np.zeros(1), coefficients=np.array([np.log((share + 1e-4) / (1 - share + 1e-4)), 0.0, 0.0]))
    counted = stored(rows.mapInPandas(_count_terms, "term string, toxic long, clean long").groupBy("term")
                     .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3"), "toxic_terms")
    likely = counted.where(F.col("toxic") > F.col("clean")).orderBy(F.desc(F.col("toxic") - F.col("clean")), "term").limit(20_000)
    share = taken[True] / (taken[True] + taken[False])
    terms = choose_terms([tuple(r) for r in likely.collect()], share, counted.count())
    lexicon = Lexicon(terms)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = find_terms(batch["text"].tolist(), lexicon)
            yield pd.DataFrame({"toxic": batch["toxic"], "match": [[h[2] for h in hs] for hs in found],
                                "quote": [[h[3] for h in hs] for hs in found]})

    found = [(r["toxic"], list(zip(r["match"], r["quote"])))
             for r in rows.mapInPandas(hits, "toxic boolean, match array<int>, quote array<double>").collect()]
    return fit(terms, found, {label: sizes[label] / taken[label] for label in taken})


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``toxicity``: ``score`` from 0 to 1, and the ``matches`` behind it.

    A match has the place of the word (``start`` and ``length`` in characters), the ``term`` it is near, the
    ``edits`` between them and ``quotation``, 0 for plain use and up to 1 for quoted or reported use. Whole texts
    are read. A null text counts as empty and has no match. A column named ``toxicity`` is replaced.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, matches array<struct<start int, length int, term string, edits int, quotation double>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = sent.value
        for texts in batches:
            found = find_terms(texts.tolist(), known.lexicon)
            yield pd.DataFrame({
                "score": [known.score([(match, quote) for _, _, match, quote in hits]) for hits in found],
                "matches": [[{"start": start, "length": end - start, "term": known.lexicon.terms[(match - 1) // 2],
                              "edits": match % 2, "quotation": quote} for start, end, match, quote in hits] for hits in found]})

    return docs.withColumn("toxicity", toxicity(content(F.col(text))))


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents whose labels no model learns from."""
    crc = F.crc32(F.col(key).cast("string").cast("binary"))
    return F.coalesce(crc % 5 == 0, F.lit(False))
