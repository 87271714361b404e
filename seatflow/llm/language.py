"""Language of texts as a mixture, found by expectation-maximisation.

Every known language has a frequency table of hashed four-byte sequences. A
text is cut into short runs of such sequences; a run's likelihood in each
language follows from the tables. Expectation-maximisation then estimates which
share of the runs each language wrote. This is repeated for the best one, two,
three ... languages, and the set with the best likelihood after a penalty for
each further language is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.llm.blocks import LOWER, text_blocks
from seatflow.llm.samples import labelled_sample

BUCKETS = 1 << 16
#: Labelled rows of each language that the tables are learned from.
ROWS_PER_LANGUAGE = 3_000
#: Sequences in one run; a run is taken to be of one language.
RUN = 48
STEPS = 12
MAX_LANGUAGES = 4
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: log frequency, one row for each bucket and one column for each language
    weights: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that start at each place but the last three."""
    x = LOWER[data].astype(np.uint32)
    key = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24
    return (key * np.uint32(2654435761)) >> np.uint32(16)


def fit_languages(docs: DataFrame, per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of ``docs`` (doc_id, text, lang) with a language, at most
    ``per_language`` of each. An empty input gives a model without languages."""
    ids = labelled_sample(docs, "lang", per_language)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, end, data, ends in text_blocks(batch.column("text")):
                for k in range(end - first):
                    body = data[ends[k]:ends[k + 1]]
                    if len(body) > 3:
                        total = sums.setdefault(langs[first + k], np.zeros(BUCKETS, np.int64))
                        total += np.bincount(_grams(body), minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])],
                ["lang", "bucket", "n"])

    counts = (sample.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((BUCKETS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _mixture(runs: np.ndarray, starts: np.ndarray, doc: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood."""
    top = runs.max(axis=1, keepdims=True)
    like = np.exp(runs - top)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        part = like * share[doc]
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-300)
        share = np.add.reduceat(part, starts, axis=0)
        share = (share + 1e-9) * allowed
        share /= share.sum(axis=1, keepdims=True)
    total = np.log(np.maximum((like * share[doc]).sum(axis=1), 1e-300)) + top[:, 0]
    return share, np.add.reduceat(total, starts)


def shares_of(data: np.ndarray, ends: np.ndarray, model: LanguageModel) -> np.ndarray:
    """One row for each text: the share of every language, 0 for those outside
    the chosen set. A text shorter than four bytes has equal shares."""
    n, k = len(ends) - 1, len(model.languages)
    out = np.full((n, k), 1 / k)
    length = np.diff(ends)
    used = np.flatnonzero(length > 3)
    if not len(used):
        return out
    grams = _grams(data)
    # runs start every RUN sequences of a text; the last one may be shorter
    count = length[used] - 3
    runs_of = -(-count // RUN)
    starts = np.concatenate([[0], np.cumsum(runs_of)[:-1]])
    doc = np.repeat(np.arange(len(used)), runs_of)
    within = np.arange(len(doc)) - starts[doc]
    first = ends[used][doc] + within * RUN
    last = np.minimum(first + RUN, (ends[used] + count)[doc])
    bounds = np.column_stack([first, last]).ravel()
    weights = np.concatenate([model.weights[grams], np.zeros((1, k), np.float32)])
    runs = np.add.reduceat(weights, bounds, axis=0)[::2].astype(np.float64)

    share, _ = _mixture(runs, starts, doc, np.ones((len(used), k)))
    place = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best = np.full(len(used), -np.inf)
    for size in range(1, min(k, MAX_LANGUAGES) + 1):
        found, like = _mixture(runs, starts, doc, (place < size).astype(float))
        like -= 0.5 * (size - 1) * np.log(count) + 5 * (size - 1)
        better = like > best
        best[better] = like[better]
        out[used[better]] = found[better]
    return out


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score (the share of that
    language, 0 to 1) and languages, a map of the chosen languages to shares.

    Only the text is looked at. A null text, or one without letters, is ``und``
    with score 0, and so is every text if the model knows no language."""
    languages = model.languages

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_letter = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, ends in text_blocks(batch.column("text")):
                known = has_letter[first:end] & bool(languages)
                share = shares_of(data, ends, model) if languages else np.zeros((end - first, 1))
                top = share.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first),
                    pa.array([languages[t] if ok else UNDETERMINED for t, ok in zip(top, known)], pa.string()),
                    pa.array(np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)),
                    pa.array([[(languages[j], float(row[j])) for j in np.flatnonzero(row > 0.001)] if ok else []
                              for row, ok in zip(share, known)], pa.map_(pa.string(), pa.float64())),
                ], ["doc_id", "lang_pred", "score", "languages"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
            .mapInArrow(detect, "doc_id long, lang_pred string, score double, languages map<string,double>"))
