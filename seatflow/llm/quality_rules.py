"""Rule-based quality of texts, in DataFrame expressions only.

Two kinds of rules decide. The base rules count words, symbols, repeated lines
and repeated three-word windows. The statistical rule compares each text with a
trusted part of the corpus: words and pairs of neighbouring words are hashed
into a fixed number of buckets, and every bucket has the logarithm of its
frequency ratio between the trusted multinomial and that of the whole corpus.
A text's score is the mean over its n-grams, so long and short texts are judged
alike, and a fixed threshold decides. Nothing is shuffled but bucket counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.llm.samples import labelled_sample

GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BUCKETS = 1 << 14
#: Rows of each label from which the trusted part is chosen.
TRUSTED_ROWS = 20_000
#: Mean log-likelihood ratio (nats per n-gram) below which a text is rejected.
MIN_RATIO = -0.07


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratio of every hashed n-gram bucket."""
    ratios: tuple[float, ...]

    def column(self) -> Column:
        text = ",".join(f"{r:.3f}" for r in self.ratios)
        return F.split(F.lit(text), ",").cast("array<double>")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text: maximal runs without blanks, tabs and line breaks."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAPS), lambda w: w != "")


def _buckets(words: Column, buckets: int) -> Column:
    """Buckets of all words and of all pairs of neighbouring words."""
    singles = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                        lambda w, i: F.pmod(F.xxhash64(F.get(words, i), w), F.lit(buckets)).cast("int"))
    return F.concat(singles, pairs)


def _repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Window hashes share a long with the window's place, so sorting plain longs
    brings equal windows together; the hash keeps all bits the places leave."""
    bits = F.length(F.bin(F.size(words).cast("long")))
    packed = F.sort_array(F.transform(
        F.slice(words, 3, F.greatest(F.size(words), F.lit(1))),
        lambda w, i: F.call_function("shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), w), bits)
        .bitwiseOR(i.cast("long"))))

    def covered(keys: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, F.lit(False))
        twice = F.filter(keys, lambda k, j: same(k, F.get(keys, j - 1)) | same(k, F.get(keys, j + 1)))
        places = F.sort_array(F.transform(
            twice, lambda k: k.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, j + 1) - x, F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda total, x: total + x))
    return _let(packed, covered)


def fit_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> RatioModel:
    """Learn the bucket ratios. ``docs`` (doc_id, text) is the raw corpus, all
    of which is counted; ``trusted`` holds the ids of trusted documents and must
    be bounded, since it is broadcast. Counts are summed before they are
    shuffled and the result has one number for each bucket."""
    marked = docs.join(F.broadcast(trusted.select("doc_id").distinct().withColumn("_trusted", F.lit(1))),
                       "doc_id", "left")
    grams = marked.select("_trusted", F.explode(_let(words_of(F.col("text")), lambda w: _buckets(w, buckets))).alias("b"))
    counts = {r.b: (r.n, r.t) for r in grams.groupBy("b").agg(
        F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("t")).collect()}
    raw, good = (sum(c[k] for c in counts.values()) for k in (0, 1))
    # a bucket's count in the trusted part against the count expected from the
    # whole corpus; one more on both sides leaves rare n-grams neutral
    return RatioModel(tuple(
        math.log((t + 1) / (n * good / raw + 1)) if good else 0.0
        for n, t in (counts.get(b, (0, 0)) for b in range(buckets))))


def quality(text: Column, model: RatioModel, min_ratio: float = MIN_RATIO) -> Column:
    """A struct with the counts, the ratio and the verdict for one text.

    A null or blank text has no words, fails the base rules and is not kept."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ratios = model.column()

    def ratio(words: Column) -> Column:
        total = F.aggregate(_buckets(words, len(model.ratios)), F.lit(0.0), lambda s, b: s + F.get(ratios, b))
        return total / F.greatest(2 * F.size(words) - 1, F.lit(1))

    counts = _let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated_window_words(w).alias("n_repeat_words"),
        ratio(w).alias("ratio")))
    dup_lines = _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))

    def verdict(c: Column) -> Column:
        failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
        return F.struct(
            c["n_words"].alias("n_words"),
            F.length(F.regexp_replace(body, GAPS, "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            dup_lines.alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            c["ratio"].alias("ratio"),
            (~failed & (c["ratio"] >= min_ratio)).alias("kept"))
    return _let(counts, verdict)


def trusted_ids(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Ids of at most ``rows`` documents that people labelled as good."""
    return labelled_sample(labels.where(F.col("quality") == 1), "quality", rows).select("doc_id")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the counts, the ratio and ``kept``."""
    narrow = docs.select("doc_id", "text")
    model = fit_ratios(narrow, trusted_ids(labels))
    return narrow.select("doc_id", quality(F.col("text"), model).alias("q")).select("doc_id", "q.*")
