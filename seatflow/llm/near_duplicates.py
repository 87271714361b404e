"""Near-duplicate texts: sets of word shingles whose similarity is high.

Texts with equal shingle sets are one class from the start. Each class gets a
one-permutation MinHash signature: a single hash puts every shingle into one of
the signature's bins, which keeps its smallest; empty bins borrow from others in
a random but fixed order (optimal densification). Bands of the signature are
buckets. A bucket proposes stars, each member with two hubs, and never all its
pairs. Proposed pairs are confirmed on the full sets, in two rounds: the most
promising pair of every class first, then those that still join different
components. Alike texts may share a bucket whose hubs are unlike both. So
buckets that still hold different components are divided for the second round:
members that share two of them meet in a narrower bucket, with hubs of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.llm.blocks import mix, shingle_hashes, text_blocks
from seatflow.llm.graph import components
from seatflow.session import materialize

BINS = 128
BANDS, ROWS = 25, 5
SHINGLE_WORDS, MIN_PERCENT = 5, 80

#: For every bin, the order in which it looks for a filled one when empty.
_DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Densified one-permutation signature of sorted, distinct shingle hashes."""
    bins = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = hashes[first], True
    if len(first) < BINS:
        empty = np.flatnonzero(~filled)
        donors = _DONORS[empty]
        values[empty] = values[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return values


def _bands(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def sign_texts(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (distinct), shingle_set (a digest
    of the whole set, null without words) and bands (bucket keys)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, ends in text_blocks(batch.column("text")):
                hashes, places = shingle_hashes(data, ends, words)
                sizes, digests, bands = [], [], []
                for a, b in zip(places[:-1], places[1:]):
                    own = np.unique(hashes[a:b])
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    bands.append(_bands(signature(own)).view(np.int64) if len(own) else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "shingle_set", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, shingle_set binary, bands array<long>")


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, shared, fits) that buckets propose: every member with the
    bucket's smallest id, and with the one whose hash for this bucket is smallest.
    Pairs that do not fit differ too much in size to be alike. Members of one
    component need no pair."""
    members = classes.select("id", "n_shingles", "component", F.explode("bands").alias("band"))
    rank = F.struct(F.xxhash64("id", "band"), "id", "n_shingles", "component")
    hubs = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "n_shingles", "component")).alias("low"),
        F.min(rank).alias("any")).where("n > 1")
    hub = F.explode(F.array(F.col("low"), F.struct("any.id", "any.n_shingles", "any.component"))).alias("hub")
    pairs = members.join(hubs, "band").select("id", "n_shingles", "component", hub)
    small, large = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    return (pairs.where(F.col("component") != F.col("hub.component"))
            .select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b"), (100 * small >= percent * large).alias("fits"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.first("fits").alias("fits")))


def _divided(classes: DataFrame, joined: DataFrame) -> DataFrame:
    """``classes`` with narrower buckets in place of their own: one for every two
    buckets of a class that hold different components."""
    members = (classes.select("id", "n_shingles", F.explode("bands").alias("band"))
               .join(joined, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")))
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    # a class has at most BANDS buckets; in order, two classes pair them alike
    own = (members.join(mixed, "band", "left_semi").groupBy("id", "n_shingles", "component")
           .agg(F.sort_array(F.collect_list("band")).alias("own")).where("size(own) > 1"))
    two = F.transform("own", lambda x, i: F.transform(F.slice("own", i + 2, F.size("own")), lambda y: F.xxhash64(x, y)))
    return own.select("id", "n_shingles", "component", F.flatten(two).alias("bands"))


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, ends in text_blocks(batch.column("text_a")):
                rows = slice(first, end)
                left, at = shingle_hashes(data, ends, words)
                keep = np.zeros(end - first, bool)
                for start, stop, other, bounds in text_blocks(batch.column("text_b").slice(first, end - first)):
                    right, to = shingle_hashes(other, bounds, words)
                    for i in range(start, stop):
                        x = np.unique(left[at[i]:at[i + 1]])
                        y = np.unique(right[to[i - start]:to[i - start + 1]])
                        both = np.intersect1d(x, y, assume_unique=True).size
                        keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c)[rows].filter(pa.array(keep)) for c in ("a", "b")], ["a", "b"])

    joined = (pairs.select("a", "b").join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to) and kept.

    Two texts are linked if ``100 * intersection >= percent * union`` of their
    sets of ``words``-word shingles. A null, empty or blank text has no shingle
    and is linked with nothing. Rows that repeat a doc_id must repeat its text;
    they are kept or dropped together. Rows without a doc_id are kept unless a
    row with one has the same shingles."""
    signed = materialize(sign_texts(docs, words), "signatures")
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy("shingle_set").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    pairs = materialize(_candidates(classes.withColumn("component", F.col("id")), percent), "pairs")
    # the wanted ids grow with the corpus, so they are never broadcast
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    pairs = pairs.where("fits")
    texts = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                        .join(wanted.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                        .withColumnRenamed("doc_id", "id"), "texts")

    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
    links = materialize(_confirmed(best, texts, words, percent), "links")
    joined = components(links)
    narrower = _candidates(_divided(classes, joined), percent).where("fits")
    rest = pairs.select("a", "b").union(narrower.select("a", "b")).distinct().join(best, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        rest = rest.join(joined.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    open_pairs = rest.where("coalesce(of_a, a) <> coalesce(of_b, b)")
    more = materialize(_confirmed(open_pairs, texts, words, percent), "links")
    joined = components(links.union(more))

    found = classes.select("shingle_set", "id").join(joined, F.col("id") == F.col("node"), "left").select(
        "shingle_set", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "shingle_set").join(found, "shingle_set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
