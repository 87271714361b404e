"""Removal of long passages that occurred before, by longest-previous-factor arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier in
the corpus: in a document with a smaller id, or further up in the same one. The
first occurrence stays.

Strings are brought together by content. Every string of that length has an
anchor, its sub-string of ``GRAM`` bytes with the smallest hash, so equal strings
have equal anchors. Neighbouring strings with the same anchor are one *piece*.
Pieces that are equal as a whole are settled by their hashes: the later ones go.
Where an anchor has different pieces, their text is fetched and a suffix array is
built over it. For each string, the previous and next smaller positions in suffix
order are the only earlier strings that can match it longest; if that match has
the full length, the string is a repetition. Whatever one block of texts can
settle by itself is settled before anything is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.llm.blocks import mix, prefix_hashes, range_hashes, string_bytes, text_blocks
from seatflow.session import materialize

LENGTH = 100
GRAM = 40
#: An anchor with more different pieces than this is split into single strings.
MOST_PIECES = 10_000
#: Bytes of text over which one suffix array is built, unless an anchor has more.
SUFFIX_BYTES = 1 << 20

PIECES = "key long, piece long, doc_id long, start long, n long"
RUNS = "key long, doc_id long, start long, n long"


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def pieces_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, hash of the whole piece, first string and number of strings of
    every piece in a block of texts."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none
    sums, down = prefix_hashes(data)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    # smallest hash first, then the leftmost place
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, size = LENGTH - GRAM + 1, 1
    while 2 * size <= width:
        order, size = np.minimum(order[:-size], order[size:]), 2 * size
    if size < width:
        order = np.minimum(order[:size - width], order[width - size:])
    anchors = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(len(anchors) + 1, bool)  # strings that lie in one text
    whole[-1] = False
    for end in ends[1:-1]:
        whole[max(end - LENGTH + 1, 0):end] = False
    change = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (whole[1:-1] != whole[:-2])]))
    stop = np.append(change[1:], len(anchors))
    change, stop = change[whole[change]], stop[whole[change]]
    last = stop + LENGTH - 1
    return grams[anchors[change]], mix((sums[last] - sums[change]) * down[change]), change, stop - change


def _later(ids: np.ndarray, starts: np.ndarray, *content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by content, then by document and place; which entries in this order
    are the first of their content, and which have an equal one at an earlier
    place. Entries of a repeated row are neither: their place is the same."""
    order = np.lexsort((starts, ids, *content))
    same = np.ones(max(len(order) - 1, 0), bool)
    for c in content:
        same &= c[order][1:] == c[order][:-1]
    new = np.concatenate([[True], ~same])[:len(order)]
    first = np.flatnonzero(new)
    first = np.repeat(first, np.diff(np.append(first, len(order))))
    return order, new, (ids[order] != ids[order][first]) | (starts[order] != starts[order][first])


def _joined(ids: np.ndarray, starts: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings, with those that follow each other joined."""
    order = np.lexsort((starts, ids))
    ids, starts, n = ids[order], starts[order], n[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + n[:-1])
    first = np.flatnonzero(new)
    return ids[first], starts[first], np.add.reduceat(n, first) if len(first) else n


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to pieces; runs of strings that repeat within a block have no key."""
    for batch in batches:
        doc_ids = batch.column("doc_id").to_numpy()
        for row, _, data, ends in text_blocks(batch.column("text")):
            key, piece, start, n = pieces_of(data, ends)
            text = np.searchsorted(ends, start, "right") - 1
            ids, start = doc_ids[row + text], start - ends[text]
            order, new, later = _later(ids, start, piece, key)
            gone = order[later]
            if len(gone):
                runs = _joined(ids[gone], start[gone], n[gone])
                nothing = pa.nulls(len(runs[0]), pa.int64())
                yield _batch(PIECES, nothing, nothing, *runs)
            kept = np.sort(order[new])
            yield _batch(PIECES, key[kept].view(np.int64), piece[kept].view(np.int64), ids[kept], start[kept], n[kept])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces to runs: those without a key repeat; those with one are first
    pieces of an anchor that has several. A negative n marks an anchor with many."""
    held = []
    for batch in batches:
        known = batch.column("key").is_null()
        runs = batch.filter(known)
        if len(runs):
            yield _batch(RUNS, *[runs.column(c) for c in ("key", "doc_id", "start", "n")])
        held.append([c.to_numpy() for c in batch.filter(pa.compute.invert(known)).columns])
    if not held:
        return
    key, piece, ids, start, n = (np.concatenate(c) for c in zip(*held))
    held.clear()
    order, new, later = _later(ids, start, piece, key)
    gone, rest = order[later], order[new]
    yield _batch(RUNS, pa.nulls(len(gone), pa.int64()), ids[gone], start[gone], n[gone])
    _, group, pieces = np.unique(key[rest], return_inverse=True, return_counts=True)
    pieces = pieces[group]
    several = pieces > 1
    rest = rest[several]
    yield _batch(RUNS, key[rest], ids[rest], start[rest], np.where(pieces[several] > MOST_PIECES, -n[rest], n[rest]))


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the text of every run; anchors with many pieces are split into strings,
    each with its own hash as key, of which a batch keeps the first."""
    for batch in batches:
        out: list[tuple[int, int, int, int, bytes]] = []
        seen: dict[int, tuple[int, int]] = {}
        for doc_id, text, runs in zip(*[batch.column(c) for c in ("doc_id", "text", "runs")]):
            doc_id, body = doc_id.as_py(), text.as_py().encode()
            for run in runs.as_py():
                start, n = run["start"], run["n"]
                if n > 0:
                    out.append((run["key"], doc_id, start, n, body[start:start + n + LENGTH - 1]))
                    continue
                data = np.frombuffer(body[start:start - n + LENGTH - 1], np.uint8)
                places = np.arange(-n)
                for at, key in enumerate(range_hashes(data, places, places + LENGTH).view(np.int64).tolist()):
                    before = seen.get(key)
                    if before is None or (doc_id, start + at) < before:
                        seen[key] = (doc_id, start + at)
                        out.append((key, doc_id, start + at, 1, body[start + at:start + at + LENGTH]))
                    elif before != (doc_id, start + at):
                        out.append((None, doc_id, start + at, 1, b""))
        if out:
            yield _batch(RUNS + ", text binary", *[pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])])


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the nearest one to the left with a smaller value, or -1."""
    left = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero((left >= 0) & (values[left] > values))
    while len(open_):
        left[open_] = left[left[open_]]
        now = left[open_]
        open_ = open_[(now >= 0) & (values[now] > values[open_])]
    return left


def repeats(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For the strings of ``length`` (8 or more) bytes at ``starts``, whether the
    longest match with one that stands earlier in ``starts`` has that length."""
    padded = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    order = np.zeros(len(data), np.uint64)
    for k in range(8):
        order = order << np.uint64(8) | padded[k:len(data) + k]
    rank, size = np.unique(order, return_inverse=True)[1].astype(np.uint64), 8
    while 2 * size <= length:  # ranks by twice as many bytes
        ahead = np.concatenate([rank[size:], np.zeros(size, np.uint64)])[:len(rank)]
        rank = np.unique(rank << np.uint64(32) | ahead, return_inverse=True)[1].astype(np.uint64)
        size *= 2
    prefix = rank[starts] << np.uint64(32) | rank[starts + length - size]
    suffixes = np.argsort(prefix, kind="stable")
    prefix = prefix[suffixes]
    before = _nearest_smaller(suffixes)
    after = len(suffixes) - 1 - _nearest_smaller(suffixes[::-1])[::-1]
    full = (before >= 0) & (prefix[before] == prefix)
    full |= (after < len(suffixes)) & (prefix[np.minimum(after, len(suffixes) - 1)] == prefix)
    out = np.zeros(len(starts), bool)
    out[suffixes] = full
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with text to the runs of repeated strings in them."""
    held = []
    for batch in batches:
        known = batch.column("key").is_null()
        runs = batch.filter(known)
        if len(runs):
            yield _batch(RUNS, *[runs.column(c) for c in ("key", "doc_id", "start", "n")])
        held.append(batch.filter(pa.compute.invert(known)))
    table = pa.Table.from_batches(held).combine_chunks() if held else None
    if table is None or not len(table):
        return
    table = table.sort_by([("key", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    # rows that repeat a document repeat its runs, at the same places
    places = [table.column(c).to_numpy() for c in ("key", "doc_id", "start")]
    table = table.filter(pa.array(np.concatenate([[True], np.any([p[1:] != p[:-1] for p in places], axis=0)]))).combine_chunks()
    key, ids, start, n = (table.column(c).to_numpy() for c in ("key", "doc_id", "start", "n"))
    data, ends = string_bytes(table.column("text").combine_chunks())
    groups = np.append(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), len(key))
    at = 0
    while at < len(groups) - 1:
        stop = max(at + 1, int(np.searchsorted(ends[groups], ends[groups[at]] + SUFFIX_BYTES, "right")) - 1)
        a, b = groups[at], groups[stop]
        run = np.repeat(np.arange(a, b), n[a:b])
        within = np.arange(len(run)) - np.repeat(np.cumsum(n[a:b]) - n[a:b], n[a:b])
        again = repeats(data[ends[a]:ends[b]], ends[run] - ends[a] + within)
        found = _joined(ids[run[again]], (start[run] + within)[again], np.ones(int(again.sum()), np.int64))
        yield _batch(RUNS, pa.nulls(len(found[0]), pa.int64()), *found)
        at = stop


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and their runs of repeated strings to the spans to remove."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        out = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            body, runs, kept, merged = (text.as_py() or "").encode(), runs.values, [], []
            if runs is not None and len(runs):
                start, n = (runs.field(c).to_numpy() for c in ("start", "n"))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate((start + n + LENGTH - 1)[order])
                first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                merged = list(zip(start[first].tolist(), reach[np.append(first[1:], len(start)) - 1].tolist()))
            at = 0
            for a, b in merged:
                kept.append(body[at:a])
                at = b
            kept = b"".join([*kept, body[at:]])
            out.append((len(body), [{"start": a, "end": b} for a, b in merged], hashlib.sha256(kept).hexdigest(), kept))
        sizes, removed, digests, kept = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(digests, pa.string()),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, removed (an
    array of the start and end of every removed span, in UTF-8 bytes), kept (the
    remaining bytes) and kept_sha256.

    Strings never cross documents, and are judged on the input. A null text is
    empty. Rows that repeat a doc_id must repeat its text and are one document;
    rows without a doc_id stay as they are."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long_texts = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    pieces = long_texts.mapInArrow(_cut, PIECES)
    runs = materialize(pieces.repartition(F.coalesce("key", F.xxhash64("doc_id", "start"))).mapInArrow(_settle, RUNS), "runs")
    by_doc = F.collect_list(F.struct("key", "start", "n")).alias("runs")
    unsettled = long_texts.join(runs.where("key is not null").groupBy("doc_id").agg(by_doc), "doc_id").select("doc_id", "text", "runs")
    compared = (unsettled.mapInArrow(_fetch, RUNS + ", text binary")
                .repartition(F.coalesce("key", F.xxhash64("doc_id", "start"))).mapInArrow(_compare, RUNS))
    gone = runs.where("key is null").union(compared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return texts.join(gone, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _strip, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept_sha256 string, kept binary")
