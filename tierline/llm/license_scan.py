"""Find licence texts in documents by patience alignment.

Words that occur once in the text and once in the template are anchors.  The
longest run of anchors in the same order on both sides is kept, and the gaps
between them are aligned in the same way.  The share of the template's words
that find a partner is its coverage.  Short notices of different licences are
alike in all but a word or two, so the words that tell licence and version apart
must all find a partner, whatever the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.license_texts import KINDS, LICENSES, NAMES

WORD = re.compile(r"\w+|(?<=\d)\+")  # "GPLv2+" also means later versions
_VERSION = re.compile(r"v?\d+")
#: Words of identifiers that name no licence.
_JOINING = frozenset("and or with license licence public software".split())


def _longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tops, piles, previous = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [i]
        previous.append(piles[pile - 1] if pile else -1)
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = previous[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions at which the aligned words are equal, in order."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        here, there = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {w: i for i, w in enumerate(text[a:a_end], a) if here[w] == 1}
        anchors = [(place[w], j) for j, w in enumerate(template[b:b_end], b) if there[w] == 1 and w in place]
        kept = [anchors[i] for i in _longest_increasing([i for i, _ in anchors])]
        pairs += kept
        if kept:
            edges = [(a - 1, b - 1), *kept, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(pairs)


class Templates:
    """Licence templates, and seeds: words of which every sufficient alignment holds one.

    Where a template names its licence, these names are its seeds.  Others have
    their longest words, one more than an alignment may miss.
    """

    def __init__(self, licenses: list[tuple[str, str]], least: float):
        self.least = least
        self.templates = [(name, WORD.findall(text.lower())) for name, text in licenses]
        self.names = NAMES | {w for name, _ in licenses for w in WORD.findall(name.lower()) if w.isalpha()} - KINDS - _JOINING
        self.seeds, self.telling = defaultdict(list), []
        for t, (_, words) in enumerate(self.templates):
            named = [j for j, word in enumerate(words) if word in self.names]
            self.telling.append([j for j, word in enumerate(words) if self._tells(word)] if named else [])
            spare = int((1 - least) * len(words) + 1e-9)
            for j in named or sorted(range(len(words)), key=lambda j: (-len(words[j]), j))[: spare + 1]:
                self.seeds[words[j]].append((t, j))

    def _tells(self, word: str) -> bool:
        """Whether the word tells a licence or version from others."""
        return word in self.names or word in KINDS or word == "+" or _VERSION.fullmatch(word) is not None

    def _same_license(self, t: int, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether all telling words of the template are aligned, with no other telling word between them."""
        if not self.telling[t]:
            return True
        partner = {j: i for i, j in pairs}
        places = [partner.get(j, -1) for j in self.telling[t]]
        if -1 in places or sum(map(self._tells, words[places[0] : places[-1] + 1])) > len(places):
            return False
        after = words[places[-1] + 1 : places[-1] + 3]
        return not (after[:1] in (["style"], ["like"]) and after[1:] in (["license"], ["licence"]))

    def _windows(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Stretches of the text where a template may lie: (template, first word, end)."""
        starts = defaultdict(set)
        for i, word in enumerate(words):
            for t, j in self.seeds.get(word, ()):
                starts[t].add(i - j)
        for t, found in starts.items():
            size = len(self.templates[t][1])
            slack, near = size // 4 + 2, []
            for start in [*sorted(found), None]:
                if near and (start is None or start - near[0] > slack):
                    yield t, max(0, near[0] - slack), min(len(words), near[-1] + size + slack)
                    near = []
                near.append(start)

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licences in the text: name, coverage, and the characters where each begins and ends.

        Where several overlap, the one with the most aligned words stays.
        """
        words = WORD.findall(text.lower())
        if self.seeds.keys().isdisjoint(words):
            return []
        found = set()
        for t, first, end in self._windows(words):
            name, template = self.templates[t]
            here = words[first:end]
            if (Counter(here) & Counter(template)).total() >= self.least * len(template) - 1e-9:
                pairs = align(here, template)
                if len(pairs) >= self.least * len(template) - 1e-9 and self._same_license(t, here, pairs):
                    found.add((len(pairs), len(pairs) / len(template), name, first + pairs[0][0], first + pairs[-1][0]))
        kept: list[tuple] = []  # by place; they don't overlap, so a match can only meet its neighbours
        for match in sorted(found, key=lambda m: (-m[0], -m[1], m[3], m[2])):
            place = bisect_left(kept, match[3], key=lambda k: k[3])
            if all(match[4] < k[3] or match[3] > k[4] for k in kept[max(0, place - 1) : place + 1]):
                kept.insert(place, match)
        spans = [m.span() for m in WORD.finditer(text)] if kept else []
        if kept and len(spans) != len(words):  # lower case may add characters that end a word
            spans = [m.span() for m in WORD.finditer(text.lower())]
        return [(name, coverage, spans[a][0], spans[b][1]) for _, coverage, name, a, b in kept]


def scan_licenses(docs: DataFrame, licenses: list[tuple[str, str]] = LICENSES, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every licence text in every document.

    Args:
        docs: Documents; every text is read whole.  Other columns are ignored.
        licenses: Pairs of a name and the wording to look for.
        least: Least share of a template's words that must be aligned.  The words that
            name a licence, its kind or its version must be aligned in any case.

    Returns:
        One row per licence found: ``key``, ``license``, ``coverage``, and ``start`` and
        ``end``, the characters it spans.  A licence that a text repeats is listed
        each time.  Null and empty texts have none.  Repeated rows give repeated
        results; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(licenses, least))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("key").to_pylist(), batch.column("text"), strict=True)
            made = [(k, *match) for k, t in pairs for match in shared.value.find(t.as_py())]
            columns = list(zip(*made, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [key, "license", "coverage", "start", "end"])

    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, f"{key} long, license string, coverage double, start long, end long")
