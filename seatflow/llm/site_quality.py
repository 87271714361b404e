"""Quality of documents from their own evidence and that of their site.

A logistic classifier judges each text by a few proportions (symbols, capitals,
repeated words and the like). Its verdicts are summed by host and by path, and
hierarchical empirical Bayes turns the sums into priors: a path's rate of good
documents is drawn towards its host's rate, and the host's towards the global
one, the more so the fewer documents it has and the less the sites differ. A
document's final probability combines its own evidence with the rate of its
path, from which it is itself left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.llm.blocks import LOWER, range_hashes, text_blocks, word_places
from seatflow.llm.samples import labelled_sample
from seatflow.session import materialize

#: Labelled rows of each label that the classifier is fitted on.
ROWS_PER_LABEL = 5_000
#: Log-odds that a single document's text may contribute at most.
MOST_EVIDENCE = 8.0

_CLASSES = [np.isin(np.arange(256), list(chars)) for chars in (
    b"#*$%&|<>!{}[]=~^\\", bytes(range(65, 91)), b"0123456789", b".,;:?'\"-()", b" \t\n\r\v\f")]
N_FEATURES = len(_CLASSES) + 4


def features(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of proportions for each text of a block; zeros for empty texts."""
    length = np.diff(ends)
    out = np.zeros((len(length), N_FEATURES))
    for k, table in enumerate(_CLASSES):
        sums = np.concatenate([[0], np.cumsum(table[data])])
        out[:, k] = np.sqrt((sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(length, 1))
    starts, stops, first = word_places(data, ends)
    words = range_hashes(LOWER[data], starts, stops) if len(starts) else np.zeros(0, np.uint64)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        own = words[a:b]
        if len(own) > 1:
            out[i, -4] = (own[1:] == own[:-1]).mean()
            out[i, -3] = len(np.unique(own)) / len(own) ** 0.9
        out[i, -2] = np.log1p(len(own)) / 10
        out[i, -1] = length[i] / max(len(own), 1) / 20
    return out


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _fit(sample: DataFrame) -> np.ndarray:
    """Weights of a logistic model; the last one is the intercept."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, ends in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(list(features(data, ends)), pa.list_(pa.float64())),
                                                  batch.column("quality").slice(first, end - first).cast(pa.float64())], ["x", "y"])
    got = sample.mapInArrow(rows, "x array<double>, y double").toPandas()
    if got["y"].nunique() < 2:
        return np.zeros(N_FEATURES + 1)
    x, y = np.column_stack([np.stack(got["x"]), np.ones(len(got))]), got["y"].to_numpy()
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.01 * beta
        beta -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.01 * np.eye(len(beta)), slope)
    return beta


def _strength(rates: DataFrame) -> float:
    """How many documents a parent's rate is worth, by the method of moments:
    ``rates`` has n, good and the parent's rate of each group."""
    r = rates.where("n > 1").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("parent")) ** 2).alias("spread"),
        F.sum(F.col("n") * F.col("parent") * (1 - F.col("parent"))).alias("noise")).first()
    if not r.n or not r.noise:
        return 10.0
    within = r.noise / r.n  # variance of a single verdict
    between = max((r.spread - r.groups * within) / r.n, 1e-4)
    return float(min(max(within / between, 1.0), 1000.0))


def classify_quality(docs: DataFrame, sites: DataFrame, labels: DataFrame, per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, host, path,
    text_score and host_rate, path_rate and score (0 to 1), and kept (score of
    one half or more).

    ``sites`` (doc_id, host, path) places documents; one without a place has its
    source as host and no path, and a null source counts as "". ``labels``
    (doc_id, quality) trains the text classifier. An empty or null text is judged
    like any other, from its length 0."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source")
    ids = labelled_sample(labels, "quality", per_label)
    beta = _fit(texts.select("doc_id", "text").join(F.broadcast(ids), "doc_id"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, ends in text_blocks(batch.column("text")):
                odds = features(data, ends) @ beta[:-1] + beta[-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), batch.column("source").slice(first, end - first),
                     pa.array(np.clip(odds, -MOST_EVIDENCE, MOST_EVIDENCE))], ["doc_id", "source", "odds"])

    judged = texts.mapInArrow(judge, "doc_id long, source string, odds double")
    places = sites.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("host", "path")).alias("at"))
    judged = materialize(judged.join(places, "doc_id", "left").select(
        "doc_id", "odds", F.coalesce("at.host", "source", F.lit("")).alias("host"), F.coalesce("at.path", F.lit("")).alias("path"),
        (1 / (1 + F.exp(-F.col("odds")))).alias("good")), "judged")

    by_path = materialize(judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")), "paths")
    whole = by_path.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    base = min(max(whole.good / whole.n, 0.01), 0.99) if whole.n else 0.5
    by_host = by_path.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("parent", F.lit(base))
    k = _strength(by_host)
    by_host = by_host.select("host", ((F.col("good") + k * base) / (F.col("n") + k)).alias("host_rate"))
    by_path = by_path.join(by_host, "host")
    k = _strength(by_path.withColumn("parent", F.col("host_rate")))
    own_rate = (F.col("all_good") - F.col("good") + k * F.col("host_rate")) / (F.col("n") - 1 + k)
    # the classifier is fitted on balanced labels, so its odds are pure evidence
    odds = F.col("odds") + _logit(F.least(F.greatest("path_rate", F.lit(0.01)), F.lit(0.99)))
    return (judged.join(by_path.withColumnRenamed("good", "all_good"), ["host", "path"])
            .withColumn("path_rate", own_rate).withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "host", "path", F.col("good").alias("text_score"), "host_rate", "path_rate", "score",
                    (F.col("score") >= 0.5).alias("kept")))


def page_sites(pages: DataFrame) -> DataFrame:
    """(doc_id, host, path) of crawled pages whose address ends in a document's
    number, such as https://host/en/17.html; path is the part before it."""
    address = r"^[a-z]+://([^/?#]+)(?:/([^?#]*?))?/([0-9]{1,18})(?:\.html)?/?(?:[?#].*)?$"
    return pages.select(
        F.regexp_extract("url", address, 3).try_cast("long").alias("doc_id"), F.regexp_extract("url", address, 1).alias("host"),
        F.regexp_extract("url", address, 2).alias("path")).where("doc_id is not null")
