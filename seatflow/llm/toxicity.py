"""Toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits standing for
letters are replaced, everything else becomes a blank. The lexicon holds word
beginnings, each with the logarithm of how much more often it occurs in toxic
texts, and exceptions: harmless words or phrases that contain a term.
One Aho-Corasick automaton finds all of them in a single pass. The weight that
is found, less the exceptions, is normalised by the text's length and turned
into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.llm.samples import labelled_sample

#: Labelled rows of each label that the lexicon is learned from.
ROWS_PER_LABEL = 6_000
MIN_STEM, MAX_STEM = 3, 10
#: A term occurs in so many toxic texts of the sample, and in this share of them, at least ...
MIN_TEXTS, MIN_SHARE = 5, 0.015
#: ... and this many times as often as in other texts.
MIN_ODDS = 12.0
#: Most terms and exceptions that a lexicon holds, the weightiest first.
MAX_TERMS = 20_000

# Letters of other scripts that look like Latin ones, and digits used for letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
}


class _Folding(dict):
    """Translation table that fills itself, one entry for each character seen."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms
            char = chr(code - 0xFEE0)
        low = char.lower()
        low = LOOK_ALIKES.get(low, low)
        self[code] = low if low.isalpha() else " "
        return self[code]


_FOLDING = _Folding()
_BLANKS = re.compile("  +")


def fold_text(text: str | None) -> str:
    """The folded text between single blanks, so that " ab" finds words that begin with "ab"."""
    return _BLANKS.sub(" ", f" {(text or '').translate(_FOLDING)} ")


@dataclass(frozen=True)
class Lexicon:
    terms: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    #: intercept and slope of the probability over the normalised weight
    scale: tuple[float, float] = (-2.0, 4.0)
    automaton: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "automaton": []}

    def weight(self, folded: str) -> tuple[float, int]:
        """Summed weight of the terms that no exception covers, and their number."""
        if not self.terms:
            return 0.0, 0
        if not self.automaton:
            found = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                found.add_word(f" {term}", (len(term), weight))
            for phrase in map(fold_text, self.exceptions):
                if phrase.strip():
                    found.add_word(phrase.rstrip(), (len(phrase.rstrip()) - 1, None))
            found.make_automaton()
            self.automaton.append(found)
        hits: dict[int, tuple[int, float]] = {}
        harmless: dict[int, int] = {}
        for end, (length, weight) in self.automaton[0].iter(folded):
            if weight is None:
                harmless[end - length] = end
            else:
                hits.setdefault(end - length, (end, weight))
        total, n, reach = 0.0, 0, -1
        for start in sorted(hits.keys() | harmless.keys()):
            reach = max(reach, harmless.get(start, -1))
            end, weight = hits.get(start, (-1, 0.0))
            if end > reach:  # no exception holds the whole term
                total, n = total + weight, n + 1
        return total, n

    def score(self, text: str | None) -> tuple[float, int]:
        folded = fold_text(text)
        weight, hits = self.weight(folded)
        a, b = self.scale
        return 1 / (1 + math.exp(-min(max(a + b * normalised(weight, len(folded)), -30), 30))), hits


def normalised(weight: float, length: int) -> float:
    """Weight for each doubling of the text's length, so that long texts need more evidence."""
    return weight / math.log2(2 + length)


def _stems(folded: str) -> set[str]:
    out = set()
    for word in set(folded.split()):
        out.update(word[:n] for n in range(MIN_STEM, min(len(word), MAX_STEM) + 1))
    return out


def _tidy(strong: dict[str, tuple[int, float]]) -> dict[str, float]:
    """One term for each word beginning: the shortest, made as long as it can be
    without losing texts ("idi" becomes "idiot", if nothing else begins so)."""
    longer: dict[str, str] = {}
    for stem, (texts, _) in strong.items():
        head = stem[:-1]
        if head in strong and texts >= 0.97 * strong[head][0]:
            longer[head] = stem
    terms = {}
    for stem in strong:
        if not any(stem[:n] in strong for n in range(MIN_STEM, len(stem))):
            while stem in longer:
                stem = longer[stem]
            terms[stem] = strong[stem][1]
    return terms


def fit_lexicon(docs: DataFrame, labels: DataFrame, per_label: int = ROWS_PER_LABEL,
                exceptions: frozenset[str] = frozenset()) -> Lexicon:
    """Learn terms, exceptions and scale from ``labels`` (doc_id, toxic), at most
    ``per_label`` rows of each label. Without labelled rows the lexicon is empty.
    A term within one of the ``exceptions``, words or phrases in any spelling, does
    not count."""
    ids = labelled_sample(labels, "toxic", per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                (toxic if label else clean).update(_stems(fold_text(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(toxic) + list(clean), pa.string()),
             pa.array([*toxic.values()] + [0] * len(clean), pa.int64()),
             pa.array([0] * len(toxic) + [*clean.values()], pa.int64())], ["stem", "toxic", "clean"])

    sizes = {r["toxic"]: r["count"] for r in ids.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    odds = (F.col("toxic") + 0.1) / n_toxic / ((F.col("clean") + 0.1) / n_clean)
    stems = (sample.mapInArrow(count, "stem string, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .withColumn("odds", odds))
    strong = {r.stem: (r.toxic, math.log(r.odds)) for r in stems.where(
        (F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * n_toxic)) & (F.col("odds") >= MIN_ODDS))
        .orderBy(F.desc("odds"), "stem").limit(MAX_TERMS).collect()}
    terms = _tidy(strong)
    roots = F.array_join(F.array(*[F.substring("stem", 1, n) for n in range(MIN_STEM, MAX_STEM)]), " ")
    harmless = [r.stem for r in stems.where((F.col("clean") >= MIN_TEXTS) & (F.col("odds") < 2))
                .where(F.arrays_overlap(F.split(roots, " "), F.split(F.lit(" ".join(terms)), " ")))
                .orderBy(F.desc("clean"), "stem").limit(MAX_TERMS).collect()] if terms else []
    found = Lexicon(terms, exceptions | frozenset(h for h in harmless if h not in terms))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = [fold_text(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([normalised(found.weight(f)[0], len(f)) for f in folded], pa.float64()),
                 batch.column("toxic").cast(pa.float64())], ["x", "y"])
    points = sample.mapInArrow(weigh, "x double, y double").toPandas()
    return Lexicon(found.terms, found.exceptions, _logistic(points["x"].to_numpy(), points["y"].to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method with a slight pull towards 0."""
    if not len(x) or y.min() == y.max():
        return Lexicon.scale
    # both labels weigh the same, whatever their numbers in the sample
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (share * (p - y)) + 0.1 * beta
        curve = (design * (share * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta -= np.linalg.solve(curve, slope)
    return float(beta[0]), float(max(beta[1], 0.0))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and n_terms found.

    Only the text is looked at; null and empty texts get the score of a text
    without any term."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([n for _, n in found], pa.int64())], ["doc_id", "score", "n_terms"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, score double, n_terms long"))
