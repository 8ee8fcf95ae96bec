"""Find licence notices in texts by patience alignment.

A template is aligned with a stretch of text by the words that occur once in both: the longest series
of them that keeps its order holds the alignment, and the gaps between them are aligned the same way.
The share of the template's words that are matched is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.text import content
from beatline.session import ship_package

def _gnu(kind: str, short: str, version: str) -> list[str]:
    """How works under a GNU licence name it."""
    name, published = f"GNU {kind} License", f"GNU {kind} License as published by the Free Software Foundation"
    major = version.removesuffix(".0")
    return [f"licensed under the {name}, version {major}", f"{name}, version {major}", f"{name} v{major}", f"GNU {short} v{major}",
            f"GNU {short} version {major}", f"{short}v{major}", f"{short}-{version}",
            f"under the terms of the {published}; either version {major} of the License, or (at your option) any later version",
            f"{published}; either version {major} of the License", f"{published}; version {major}",
            f"{published}, version {major} of the License"]


def _commons(short: str, long: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0", f"CC {short} 4.0", f"Creative Commons {long} 4.0"]


#: Wordings of licence notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0", "Apache License 2.0",
                   "Apache 2.0 License", "Apache-2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "MIT License", "MIT licensed"],
    "GPL-3.0": _gnu("General Public", "GPL", "3.0"),
    "GPL-2.0": _gnu("General Public", "GPL", "2.0"),
    "GPL-1.0": _gnu("General Public", "GPL", "1.0"),
    "LGPL-3.0": _gnu("Lesser General Public", "LGPL", "3.0"),
    "LGPL-2.1": _gnu("Lesser General Public", "LGPL", "2.1"),
    "LGPL-2.0": _gnu("Library General Public", "LGPL", "2.0"),
    "AGPL-3.0": _gnu("Affero General Public", "AGPL", "3.0"),
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL-1.1"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "Artistic-1.0-Perl": [],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": _commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}


def known_licenses() -> dict[str, list[str]]:
    """By SPDX identifier, the wordings of notices, the identifier's own tag and the licence text as far as it is kept here.

    What follows the terms, such as advice on how to apply them, is often left out and not part of a text.
    """
    found = {name: [*wordings, f"SPDX-License-Identifier: {name}"] for name, wordings in NOTICES.items()}
    for file in (files("beatline.llm") / "license_texts").iterdir():
        found[file.name.removesuffix(".txt")].append(file.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0])
    return found


#: Templates from this many words on are licence texts, shorter ones are notices.
_TEXT = 100
_WORDS = re.compile(r"[^\W_]+")


def words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places in ``a`` and ``b`` that patience alignment matches, in order."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        often, there = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if there[b[j]] == 1}
        anchors = [(i, place[a[i]]) for i in range(a0, a1) if often[a[i]] == 1 and a[i] in place]
        # The longest rising series: each pile keeps its smallest end, each anchor the one before it.
        ends, piles, before = [], [], {}
        for n, (_, j) in enumerate(anchors):
            at = bisect_left(ends, j)
            before[n] = piles[at - 1] if at else None
            ends[at:at + 1], piles[at:at + 1] = [j], [n]
        series, n = [], piles[-1] if piles else None
        while n is not None:
            series.append(anchors[n])
            n = before[n]
        if series:
            pairs += series
            i0, j0 = a0, b0
            for i, j in [*reversed(series), (a1, b1)]:
                gaps.append((i0, i, j0, j))
                i0, j0 = i + 1, j + 1
    return sorted(pairs)


class Notices:
    """Templates, and for each the words of which a good match must have one.

    A licence has one template or several. Short ones must match in every number, as it tells versions apart.
    """

    def __init__(self, licenses: Mapping[str, str | Sequence[str]], least: float):
        self.least, self.marks = least, {}
        self.templates = [(name, split) for name, wordings in licenses.items()
                          for wording in ([wordings] if isinstance(wordings, str) else wordings) if (split := words(wording))]
        self.counts = [Counter(template) for _, template in self.templates]
        for n, (_, template) in enumerate(self.templates):
            # A match lacks at most this many of the words, so it has one of any larger number of them. Some
            # more are needed where places are skipped after one without a match.
            lacking = int(len(template) * (1 - least) + 1e-9)
            for word in _rarest(template, lacking + len(template) // 8 + 1):
                self.marks.setdefault(word, []).append((n, template.index(word)))

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Name, coverage, first and last word of every match that is covered well enough.

        Where matches overlap, only the one with the most words is reported.
        """
        there = words(text)
        hits: dict[int, list[tuple[int, int]]] = {}
        for at, word in enumerate(there):
            for n, place in self.marks.get(word, ()):
                hits.setdefault(n, []).append((at, place))
        have = Counter(there) if hits else {}
        found = []
        for n, places in hits.items():
            name, template = self.templates[n]
            if sum(min(count, have[word]) for word, count in self.counts[n].items()) >= self.least * len(template):
                found += [(size, name, size / len(template), first, last) for size, first, last in self._matches(template, there, places)]
        apart: list[tuple[str, float, int, int]] = []
        taken: list[tuple[int, int]] = []  # in order
        for _, name, cover, first, last in sorted(found, key=lambda f: (-f[0], -f[2], f[4] - f[3], f[1], f[3])):
            at = bisect_left(taken, (first, last))
            if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or last < taken[at][0]):
                taken.insert(at, (first, last))
                apart.append((name, cover, first, last))
        return apart

    def _matches(self, template: list[str], there: list[str], places: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """Matched words, first and last word of all matches of one template, which do not overlap."""
        found, free, size = [], 0, len(template)
        numbers = {i for i, word in enumerate(template) if word.isdigit()} if size < _TEXT else set()
        for at, place in places:
            if at < free:
                continue
            # A short stretch keeps out the next notice; a long one leaves room for words put in between. Very
            # short notices must stand as they are.
            best, start = None, found[-1][2] + 1 if found else 0
            for room in (size // 4, size) if size > 4 else (0,):
                low = max(start, at - place - room)
                match = _match(template, numbers, there, low, at - place + size + room)
                if match and (best is None or match[0] > best[0]):
                    best = match
                if best and best[0] == size:
                    break
            if best and best[0] >= self.least * size - 1e-9:
                found.append(best)
                free = best[2] + 1
            else:
                free = at + 1 + size // 8
        return found


def _match(template: list[str], needed: set[int], there: list[str], low: int, high: int) -> tuple[int, int, int] | None:
    """How many words of the template a stretch has in order, and the first and last of them.

    None if those at the ``needed`` places are not among them.
    """
    best = None
    while pairs := align(template, there[low:high]):
        if (best and len(pairs) < best[0]) or not needed.issubset(i for i, _ in pairs):
            break
        best = len(pairs), low + pairs[0][1], low + pairs[-1][1]
        if best[2] - best[1] < best[0]:
            break
        low, high = best[1] + 1, best[2] + 1  # the same words may stand closer together
    return best


def _rarest(template: list[str], count: int) -> list[str]:
    """Distinct words that together fill at least ``count`` places, longest first: long words are rare."""
    often, chosen, filled = Counter(template), [], 0
    for word in sorted(often, key=lambda w: (-len(w), w)):
        if filled >= count:
            break
        chosen.append(word)
        filled += often[word]
    return chosen


def scan_licenses(docs: DataFrame, text: str = "text", templates: Mapping[str, str | Sequence[str]] | None = None,
                  least: float = 0.9) -> DataFrame:
    """``docs`` with ``licenses``: an array of ``license``, ``coverage``, ``first_word`` and ``last_word``.

    Whole texts are read. The array holds every match of a template of which at least the share ``least`` is
    found, longest first, without those that overlap a longer one; it is empty for null, for empty texts and
    where nothing matches. ``templates`` has one or several wordings by licence, by default ``known_licenses()``.
    """
    ship_package(docs.sparkSession)
    notices = Notices(known_licenses() if templates is None else templates, least)

    @F.pandas_udf("array<struct<license: string, coverage: double, first_word: long, last_word: long>>")
    def licenses(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "first_word", "last_word")
        return texts.map(lambda t: [dict(zip(names, match)) for match in notices.find(t)])

    return docs.withColumn("licenses", licenses(content(F.col(text))))
