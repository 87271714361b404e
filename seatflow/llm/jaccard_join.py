"""Similarity join of texts by the Jaccard similarity of their word shingles.

Filtering follows adaptive multi-match prefixes. All shingles have one global
order, rare ones first. Two similar texts must share at least ``m`` of the
shingles in their prefixes if these are ``m - 1`` longer than for one match.
Every text picks the ``m`` with the least estimated cost: a longer prefix reads
more posting lists but leaves fewer candidates.

Posting lists of a few texts propose their pairs. In a longer list, a family of
texts that share most of their words, pairs would grow with the square of its
size. There every member is compared with one central text, the hub, only. A
pair that is similar, but not linked through the hub, then either shares
shingles that the hub lacks, which gives new and much shorter lists, or has sizes
that allow it all the same. This leaves no similar pair out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.llm.blocks import shingle_hashes, text_blocks
from seatflow.llm.graph import components
from seatflow.session import materialize

SHINGLE_WORDS, MIN_PERCENT = 5, 80

#: Most shared prefix shingles that a text may ask for.
MOST_MATCHES = 8
#: Cost of comparing two texts, in entries of posting lists.
COMPARE_COST = 64
#: Posting lists with more texts than this go through a hub.
LONG_LIST = 24
#: The order of shingles rests on counts of this many slots (a power of two); it
#: affects the speed only.
SLOT_BITS = 18

#: Places in the marks that show which texts a comparison needs. They are as large
#: for any number of texts; a text marked without need costs its transport only.
MARKS = 1 << 24

_PREFIX = "doc_id long, n_shingles long, shingle_set binary, prefix array<long>, base int, matches int"


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, words: int = SHINGLE_WORDS) -> np.ndarray:
    """How many shingles of all texts fall into each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, _, data, ends in text_blocks(batch.column("text")):
                total += np.bincount(_slots(shingle_hashes(data, ends, words)[0]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    table = np.zeros(1 << SLOT_BITS, np.int64)
    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    table[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return table


def choose_prefix(own: np.ndarray, counts: np.ndarray, typical: int, percent: int) -> tuple[np.ndarray, int, int]:
    """The longest prefix of a text's distinct shingles, its length for one
    match, and the number of matches that costs least."""
    n = len(own)
    least = (percent * n + 99) // 100  # shingles shared with any similar text
    most, base = min(MOST_MATCHES, least), n - least + 1
    size = counts[_slots(own)]
    order = np.lexsort((own, size))[:n - least + MOST_MATCHES]
    entries = np.cumsum(np.maximum(size[order] - typical, 0) + 1)[base - 1:base - 1 + most]
    matches = np.arange(1, len(entries) + 1)
    # texts that share m prefix shingles take m entries each, so there are at most entries / m
    return own[order], base, int(np.argmin(entries * (1 + COMPARE_COST / matches))) + 1


def sign_texts(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, shingle_set (a digest of the whole
    set, null without words), prefix, base and matches."""
    typical = int(np.median(counts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, ends in text_blocks(batch.column("text")):
                hashes, places = shingle_hashes(data, ends, words)
                sizes, digests, prefixes, bases, matches = [], [], [], [], []
                for a, b in zip(places[:-1], places[1:]):
                    own = np.unique(hashes[a:b])
                    prefix, base, m = choose_prefix(own, counts, typical, percent) if len(own) else (own, 0, 0)
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    prefixes.append(prefix.view(np.int64))
                    bases.append(base)
                    matches.append(m)
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes))),
                     pa.array(bases, pa.int32()), pa.array(matches, pa.int32())],
                    ["doc_id", "n_shingles", "shingle_set", "prefix", "base", "matches"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, _PREFIX)


def _posting_lists(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, id, n_shingles, matches, level, weight, lone): who shares prefix
    shingles with whom. Shingles with the same members form one list of that
    weight; ``level`` is the number of matches from which on a member's prefix
    holds them, and ``lone`` counts its prefix shingles that no other text has. Texts
    that share fewer prefix shingles than they ask for are similar to none."""
    entries = signed.where("n_shingles > 0").select(F.col("doc_id").alias("id"), "base", F.posexplode("prefix").alias("at", "token")).select(
        "id", "token", F.greatest(F.lit(1), F.col("at") - F.col("base") + 2).cast("byte").alias("level"))
    # most shingles are in one text only, so little is left after this join; it is written
    # before copies of a text are left out, else Spark would move all prefixes for that
    often = entries.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    shared = materialize(entries.join(often, "token"), "entries")
    shared = materialize(shared.join(classes.select("id"), "id", "left_semi"), "shared")
    lists = shared.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id", "level")).alias("x"), F.bit_xor(F.xxhash64("level", "id")).alias("y")).where("n > 1")
    members = materialize(shared.join(lists, "token").groupBy(F.xxhash64("n", "x", "y").alias("key"), "id", "level").agg(F.count(F.lit(1)).alias("weight")), "members")
    lone = members.groupBy("id").agg(F.sum("weight").alias("n")).join(classes, "id").where("n >= matches").select(
        "id", "n_shingles", "matches", (F.col("length") - F.col("n")).alias("lone"))
    return members.join(lone, "id")


def _marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is among ``ids``, and a few others. They are
    found where they are read, so the other texts are never moved."""
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    marks = ids.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("at")) \
        .distinct().repartition("part").groupBy("part").agg(F.bitmap_construct_agg("at").alias("marks"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "part") \
        .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*texts.columns)


def _compare(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of the pairs (a, b, wide): adds n_a, both (how
    many they share), linked and, for wide pairs, other: the prefix of what only ``a``
    has, by hash. Texts that are similar to each other share some of it if they
    share anything that ``b`` lacks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wide = batch.column("wide").to_numpy(zero_copy_only=False)
            for first, end, data, ends in text_blocks(batch.column("text_a")):
                left, at = shingle_hashes(data, ends, words)
                for start, stop, more, bounds in text_blocks(batch.column("text_b").slice(first, end - first)):
                    right, to = shingle_hashes(more, bounds, words)
                    sizes, shared, linked, other = [], [], [], []
                    for i in range(start, stop):
                        x = np.unique(left[at[i]:at[i + 1]])
                        y = np.unique(right[to[i - start]:to[i - start + 1]])
                        common = np.isin(x, y, assume_unique=True)
                        both = int(common.sum())
                        sizes.append(len(x))
                        shared.append(both)
                        linked.append(100 * both >= percent * (len(x) + len(y) - both))
                        beside = x[~common]
                        # a similar text shares at least this many shingles beside b's, so one of the others too
                        need = max((percent * len(x) + 99) // 100 - both, 1)
                        other.append(beside[:max(len(beside) - need + 1, 0)].view(np.int64) if wide[first + i] else None)
                    rows = slice(first + start, first + stop)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("a")[rows], batch.column("b")[rows], batch.column("wide")[rows], pa.array(sizes, pa.int64()),
                         pa.array(shared, pa.int64()), pa.array(linked, pa.bool_()), pa.array(other, pa.list_(pa.int64()))],
                        ["a", "b", "wide", "n_a", "both", "linked", "other"])

    pairs = materialize(pairs, "pairs")
    joined = pairs
    for end in ("a", "b"):
        own = _marked(texts, pairs.select(F.col(end).alias("id")))
        joined = joined.join(own.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
    found = joined.select("a", "b", "wide", "text_a", "text_b").mapInArrow(
        compare, "a long, b long, wide boolean, n_a long, both long, linked boolean, other array<long>")
    return materialize(found, "compared")


def _with_component(rows: DataFrame, joined: DataFrame, column: str = "id") -> DataFrame:
    found = joined.select(F.col("node").alias(column), "component")
    return rows.join(found, column, "left").withColumn("component", F.coalesce("component", column))


def _hubs(lists: DataFrame) -> DataFrame:
    """Length and hub of every list that holds more than one component. The hub
    is the text with the fewest shingles of its own."""
    return lists.groupBy("key").agg(
        F.countDistinct("id").alias("n"), F.min(F.struct("lone", "id", "component", "n_shingles", "matches")).alias("hub"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key", "n", "hub")


def _stars(lists: DataFrame, percent: int) -> DataFrame:
    """Every text ``a`` with the hub ``b`` of each of its lists; ``wide`` if one of
    these is long. Other pairs are left out unless they may be similar."""
    small, large = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    return (lists.join(_hubs(lists), "key").where("id <> hub.id")
            .groupBy(F.col("id").alias("a"), F.col("hub.id").alias("b")).agg(
                F.sum("weight").alias("weight"), F.max(F.col("n") > LONG_LIST).alias("wide"),
                F.first(100 * small >= percent * large).alias("fits"), F.first(F.greatest("matches", "hub.matches")).alias("asked"))
            .where("wide or fits and weight >= asked"))


def _pairs_of_short_lists(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share as many prefix shingles as the
    choosier one asks for, and whose sizes allow them to be similar."""
    short = lists.join(_hubs(lists).where(F.col("n") <= LONG_LIST).select("key"), "key")
    a, b = short.alias("a"), short.alias("b")
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    asked = F.greatest("a.matches", "b.matches")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") > F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
                   & (100 * small >= percent * large) & (F.greatest("a.level", "b.level") <= asked))
            .groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.sum("a.weight").alias("shared"), F.max(asked).alias("asked"))
            .where("shared >= asked").select("a", "b"))


def _short_pairs(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs around a hub ``b`` that may be similar although they share nothing that
    the hub lacks. What they share is then at most what either shares with the
    hub, which limits the size of the other one."""
    limit = F.floor((100 + percent) * F.col("both") / F.lit(percent)).cast("long") - F.col("n_a")
    sized = stars.select("b", "a", "n_a", "component", "linked", limit.alias("limit"))
    least = sized.groupBy("b").agg(F.min("n_a").alias("least"))
    start = F.greatest("least", F.ceil(F.col("n_a") * percent / F.lit(100)).cast("long"))
    seeking = (sized.where("not linked").join(least, "b").where(F.col("limit") >= start)
               .select("b", F.col("a").alias("x"), F.col("n_a").alias("n_x"), F.col("component").alias("of_x"),
                       F.explode(F.sequence(start, F.col("limit"))).alias("n_a")))
    return (seeking.join(sized, ["b", "n_a"]).where("component <> of_x and n_x <= limit")
            .select(F.greatest("a", "x").alias("a"), F.least("a", "x").alias("b")))


def _pairs_beside_hub(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs around a hub ``b`` that share shingles which the hub lacks."""
    lacking = stars.select("b", "a", "component", F.explode("other").alias("token"))
    shared = lacking.groupBy("b", "token").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "a")).alias("y"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").drop("low", "high")
    lists = lacking.drop("component").join(shared, ["b", "token"]).select("b", F.xxhash64("n", "x", "y").alias("key"), "a").distinct()
    lists = lists.join(stars.select("b", "a", "n_a", "component"), ["b", "a"])
    x, y = lists.alias("x"), lists.alias("y")
    small, large = F.least("x.n_a", "y.n_a"), F.greatest("x.n_a", "y.n_a")
    return (x.join(y, (F.col("x.b") == F.col("y.b")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.a") > F.col("y.a"))
                   & (F.col("x.component") != F.col("y.component")) & (100 * small >= percent * large))
            .select(F.col("x.a").alias("a"), F.col("y.a").alias("b")))


def link_texts(signed: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) for all classes that are similar to another one.
    ``docs`` (id, text) holds their texts."""
    lists = materialize(_posting_lists(signed, classes), "lists")

    # the most promising hub of every text joins most of the similar ones at once
    stars = _stars(lists.withColumn("component", F.col("id")), percent)
    best = stars.groupBy("a").agg(F.max_by("b", F.struct("weight", "b")).alias("best"))
    compared = _compare(stars.join(best, "a").where("wide or b = best").select("a", "b", "wide"), docs, words, percent)
    links = compared.where("linked").select("a", "b")
    joined = components(links)

    around = _with_component(compared.where("wide"), joined, "a")
    pairs = (_pairs_of_short_lists(_with_component(lists, joined), percent)
             .union(_short_pairs(around, percent)).union(_pairs_beside_hub(around, percent)))
    more = _compare(pairs.distinct().withColumn("wide", F.lit(False)), docs, words, percent)
    return components(links.union(more.where("linked").select("a", "b")))


def join_similar(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, n_shingles (distinct runs of ``words`` words) and component_id, the
    smallest doc_id that links lead to.

    Texts are linked if ``100 * intersection >= percent * union`` of their sets. A
    text with fewer words has one shingle, all its words. A null, empty or blank
    text has none and is linked with nothing. Rows that repeat a doc_id must repeat
    its text. A row without a doc_id links nothing; it gets the component of texts
    with the same shingles, or null. A text is always compared as a whole,
    however long; one task holds the shingles of one pair."""
    signed = materialize(sign_texts(docs, shingle_counts(docs, words), words, percent), "signed")
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy("shingle_set").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("matches").alias("matches"), F.first(F.size("prefix")).alias("length")), "classes")
    joined = link_texts(signed, classes, docs.select(F.col("doc_id").cast("long").alias("id"), "text"), words, percent)
    found = _with_component(classes.select("shingle_set", "id"), joined).select("shingle_set", F.col("component").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "shingle_set").join(found, "shingle_set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
