"""Passages of benchmark items in a corpus.

Every text is compared, in windows as long as each item, with all items. A
window's words give a 64-bit SimHash. The fingerprint is cut into one block more
than the bits in which it may differ, so that an item within that radius agrees
in at least one block; looking up the blocks finds every such item. Candidates
are then confirmed by the exact similarity of weighted five-word shingles. Only
windows that share a shingle with some item are built, since no other could be
confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.llm.blocks import LOWER, range_hashes, shingle_hashes, text_blocks, word_places

SHINGLE_WORDS, MIN_SIMILARITY = 5, 0.8
#: Bits in which the fingerprints of a passage just above the least similarity may differ.
RADIUS = 16
#: Items that are looked for in one pass over the corpus; more take more passes.
ITEMS_PER_PASS = 20_000
_BOUNDS = np.linspace(0, 64, RADIUS + 2).astype(int)
_FILTER_BITS = 20


def fingerprints(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each range of word hashes: for every bit, whether most words have it."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0, dtype=np.int32)])
    return np.packbits(sums[ends] > sums[starts], axis=1).view(np.uint64)[:, 0]


def _blocks(prints: np.ndarray) -> list[np.ndarray]:
    """The blocks of fingerprints, of nearly equal width."""
    return [(prints >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1) for a, b in zip(_BOUNDS[:-1], _BOUNDS[1:])]


class ItemIndex:
    """Items by length, with their fingerprints and weighted shingles."""

    def __init__(self, ids: list[int], texts: list[str], shared: tuple[np.ndarray, np.ndarray]):
        data, sizes = "".join(texts).encode(), [len(t.encode()) for t in texts]
        data, ends = np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        starts, stops, first = word_places(data, ends)
        words = range_hashes(LOWER[data], starts, stops)
        hashes, places = shingle_hashes(data, ends, SHINGLE_WORDS)
        length = np.diff(first)
        self.ids = np.array(ids)
        self.shingles = [np.unique(hashes[a:b]) for a, b in zip(places[:-1], places[1:])]
        used = np.flatnonzero(length >= SHINGLE_WORDS)
        self.known = np.unique(np.concatenate([self.shingles[i] for i in used] or [np.zeros(0, np.uint64)]))
        # a shingle that many items share says less about any one of them
        self.shared, self.weights = shared[0], 1 / np.sqrt(shared[1])
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        prints = fingerprints(words, first[:-1], first[1:]) if len(words) else np.zeros(len(ids), np.uint64)
        self.by_length = {}
        for n in np.unique(length[used]):
            own = used[length[used] == n]
            tables = [(order := np.argsort(b, kind="stable"), b[order]) for b in _blocks(prints[own])]
            self.by_length[int(n)] = own, prints[own], tables
        #: for each known shingle, which of the lengths have an item with it
        self.in_length = np.zeros((len(self.known), len(self.by_length)), bool)
        for k, (own, _, _) in enumerate(self.by_length.values()):
            self.in_length[np.searchsorted(self.known, np.concatenate([self.shingles[i] for i in own])), k] = True

    def known_places(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the shingles that some item has."""
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        if not len(maybe) or not len(self.known):
            return maybe[:0]
        at = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        return maybe[self.known[at] == hashes[maybe]]

    def weight(self, hashes: np.ndarray) -> float:
        if not len(self.shared):
            return float(len(hashes))
        at = np.minimum(np.searchsorted(self.shared, hashes), len(self.shared) - 1)
        return float(np.where(self.shared[at] == hashes, self.weights[at], 1.0).sum())

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Shared weight over joint weight of two shingle sets."""
        window, own = np.unique(window), self.shingles[item]
        both = self.weight(np.intersect1d(window, own, assume_unique=True))
        return both / (self.weight(window) + self.weight(own) - both)

    def near(self, prints: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
        """(distance, window, item) of all items of a length within the radius, nearest first."""
        own, items, tables = self.by_length[length]
        pairs = []
        for blocks, (order, values) in zip(_blocks(prints), tables):
            low, high = np.searchsorted(values, blocks, "left"), np.searchsorted(values, blocks, "right")
            count = high - low
            window = np.repeat(np.arange(len(prints)), count)
            within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(window * len(own) + order[np.repeat(low, count) + within])
        pairs = np.unique(np.concatenate(pairs))
        window, item = pairs // len(own), pairs % len(own)
        distance = np.bitwise_count(prints[window] ^ items[item]).astype(int)
        for k in np.argsort(distance, kind="stable"):
            if distance[k] > RADIUS:
                return
            yield int(distance[k]), int(window[k]), int(own[item[k]])

    def search(self, words: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(item, first word, words, distance, similarity) of the items in one
        text, given its word hashes and shingle hashes; an item is reported once,
        at its nearest place."""
        known, n = self.known_places(hashes), len(words)
        shared = self.in_length[np.searchsorted(self.known, hashes[known])].any(axis=0)
        for length in np.array(list(self.by_length))[shared].tolist():
            # windows that hold a known shingle; a shorter text is one window
            reach = np.arange(-max(length - SHINGLE_WORDS, 0), 1)
            last = max(n - length, 0)
            edge = np.zeros(last + 2, np.int64)
            np.add.at(edge, np.clip(known + reach[0], 0, last), 1)
            np.add.at(edge, np.clip(known, 0, last) + 1, -1)
            starts = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            ends, found = np.minimum(starts + length, n), set()
            for distance, w, item in self.near(fingerprints(words, starts, ends), length):
                if item in found:
                    continue
                window = hashes[starts[w]:max(ends[w] - SHINGLE_WORDS + 1, starts[w] + 1)]
                similarity = self.similarity(window, item)
                if similarity >= MIN_SIMILARITY:
                    found.add(item)
                    yield item, int(starts[w]), int(ends[w] - starts[w]), distance, similarity


def shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several items have, in order, and how many items have each."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, ends in text_blocks(batch.column("text")):
                hashes, places = shingle_hashes(data, ends, SHINGLE_WORDS)
                used = np.flatnonzero(np.diff(word_places(data, ends)[2]) >= SHINGLE_WORDS)
                own = [np.unique(hashes[places[i]:places[i + 1]]) for i in used]
                if own:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view(np.int64))], ["shingle"])

    found = items.select("text").mapInArrow(split, "shingle long").groupBy("shingle").count().where("count > 1").toArrow()
    hashes = found.column("shingle").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found.column("count").to_numpy()[order]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row for each benchmark item found in a document: doc_id, item_id,
    first_word and n_words of the window, distance of the fingerprints and
    similarity.

    ``benchmark`` (item_id, text) may be of any size; it is searched for in
    passes of about ``items_per_pass`` items, whose number does not affect the
    result: shingles are weighted by the whole benchmark. Items with fewer than five words
    are too short to be recognised and null texts are empty: neither is ever
    found. An item that occurs several times in a document is reported once."""
    names = ["doc_id", "item_id", "first_word", "n_words", "distance", "similarity"]
    schema = "doc_id long, item_id long, first_word long, n_words long, distance long, similarity double"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    passes = -(-items.count() // items_per_pass)
    shared = shared_shingles(items)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def one_pass(rows: list) -> DataFrame:
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows], shared)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                for row, _, data, ends in text_blocks(batch.column("text")):
                    found, (hashes, places) = [], shingle_hashes(data, ends, SHINGLE_WORDS)
                    known = index.known_places(hashes)
                    for i in np.unique(np.searchsorted(places, known, "right") - 1):
                        body = data[ends[i]:ends[i + 1]]
                        starts, stops, _ = word_places(body, np.array([0, len(body)]))
                        words = range_hashes(LOWER[body], starts, stops)
                        found += [(ids[row + i], int(index.ids[item]), *rest)
                                  for item, *rest in index.search(words, hashes[places[i]:places[i + 1]])]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)
        return texts.mapInArrow(search, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        found = found.union(one_pass(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()))
    return found
