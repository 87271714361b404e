"""Alignment of two tokenizers: which tokens of one cover which of the other.

Both tokenizers cut the same bytes, so the places where tokens end are two
ascending lists. The shorter one drives a galloping search into the longer:
steps double from the last place found, then a binary search closes in. Ends in
both lists cut a text into groups that hold the same bytes, and the ranks found
for neighbouring ends give the tokens that overlap.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.session import materialize

#: Characters of text that are aligned at once, unless a single text is longer.
BLOCK_CHARS = 1 << 20

#: Links counted are broadcast up to this many different id pairs (about 100 MB).
MOST_BROADCAST = 2_000_000

#: How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ends that share one long search; the rest start where it arrived.
STRIDE = 32


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and number the
    others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE from a tokenizer file (JSON), without its special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        special = {t["content"] for t in found["added_tokens"] if t["special"]}
        letters = _byte_of_letter()
        self.tokens = {bytes(letters[c] for c in word): k for word, k in found["model"]["vocab"].items() if word not in special}
        self.sizes = np.zeros(max(self.tokens.values()) + 1, np.int64)
        for token, k in self.tokens.items():
            self.sizes[k] = len(token)
        self.encoding = tiktoken.Encoding("from-file", pat_str=SPLIT, mergeable_ranks=self.tokens, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids for each text with a space before it. They always cover its bytes."""
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) for text in texts]


class PieceTokenizer:
    """A piece model, which puts a space before a text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = []
        for k in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(k)
            self.bytes.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode())
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids for each text; none where they stand for other bytes than the text's."""
        found = self.model.encode(texts, num_threads=1)
        return [np.array(ids if b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode() else [], np.int64)
                for text, ids in zip(texts, found)]


def _gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For every ``wanted`` value the first index from ``start`` on with ``ends`` at
    least as high: steps double until they pass it, then halve."""
    low, high, step = start.copy(), start.copy(), 1
    open_ = np.flatnonzero(ends[high] < wanted)
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, len(ends) - 1)
        open_ = open_[ends[high[open_]] < wanted[open_]]
        step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def find_ends(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Rank in ``longer`` of every end of ``shorter``: the first one at least as
    high. Both ascend and have the same last end."""
    anchors = _gallop(longer, shorter[::STRIDE], np.zeros(len(shorter[::STRIDE]), np.int64))
    return _gallop(longer, shorter, np.repeat(anchors, STRIDE)[:len(shorter)])


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens (index in a, index in b), and the last token of every
    group in a and in b."""
    swap = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swap else (ends_a, ends_b)
    rank = find_ends(longer, shorter)
    common = longer[rank] == shorter
    # a token overlaps all from the one after its predecessor's end up to its own end
    first = np.concatenate([[0], rank[:-1] + common[:-1]])
    n = rank - first + 1
    one = np.repeat(np.arange(len(shorter)), n)
    other = np.arange(len(one)) - np.repeat(np.cumsum(n) - n - first, n)
    cuts = np.flatnonzero(common), rank[common]
    return (other, one, *cuts[::-1]) if swap else (one, other, *cuts)


_DIGITS = 6


def _written_ids(n: int) -> np.ndarray:
    """Decimal ids below ``n`` as rows of bytes, with room for a separator; 0 pads."""
    return np.array([f"{k}_" for k in range(n)], f"S{_DIGITS + 1}").view(np.uint8).reshape(n, _DIGITS + 1)


def write_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, written: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``a1,a2|b1;a3|b2,b3;`` and, for every group, where its part ends."""
    group_a = np.searchsorted(last_a, np.arange(len(a)))
    group_b = np.searchsorted(last_b, np.arange(len(b)))
    after_b = np.concatenate([[0], last_b + 1])
    at_a = np.arange(len(a)) + after_b[group_a]
    at_b = np.arange(len(b)) + last_a[group_b] + 1
    ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a, b
    mark[at_a[last_a]], mark[at_b[last_b]] = ord("|"), ord(";")
    rows = written[ids]
    rows = np.where(rows == ord("_"), mark[:, None], rows)
    used = rows != 0
    return rows[used], np.cumsum(used.sum(axis=1))[at_b[last_b]]


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def align_texts(docs: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links,
    groups_sha256, and pairs (id of a times 2 ** 32 plus id of b) with the times
    that they are linked in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytewise, pieces = ByteTokenizer(byte_bpe), PieceTokenizer(piece_model)
        written = _written_ids(max(len(bytewise.sizes), len(pieces.sizes)))

        def block(ids: list, texts: list[str]) -> pa.RecordBatch:
            found_b = pieces.encode(texts)
            found_a = bytewise.encode([t if len(b) else "" for t, b in zip(texts, found_b)])
            found_a = [a if len(b) else b for a, b in zip(found_a, found_b)]
            n_a, n_b = (np.array([len(x) for x in found], np.int64) for found in (found_a, found_b))
            n = len(texts)
            n_groups, n_links, digests, pairs, times = np.zeros(n, np.int64), np.zeros(n, np.int64), [""] * n, [[]] * n, [[]] * n
            if n_a.sum():
                a, b = np.concatenate(found_a), np.concatenate(found_b)
                # texts stand one after another, so each begins where both lists have an end
                one, other, last_a, last_b = align(np.cumsum(bytewise.sizes[a]), np.cumsum(pieces.sizes[b]))
                text, ends = write_groups(a, b, last_a, last_b, written)
                codes = (a[one] << 32) + b[other]
                cut = np.cumsum(n_a)
                groups, links = np.searchsorted(last_a, cut), np.searchsorted(one, cut)
                n_groups, n_links = np.diff(groups, prepend=0), np.diff(links, prepend=0)
                for k in np.flatnonzero(n_a):
                    start, stop = groups[k] - n_groups[k], groups[k]
                    digests[k] = hashlib.sha256(text[ends[start - 1] if start else 0:ends[stop - 1] - 1]).hexdigest()
                    pairs[k], times[k] = np.unique(codes[links[k] - n_links[k]:links[k]], return_counts=True)
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(t))) for x, t in ((pairs, np.int64), (times, np.int32))]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links),
                                               pa.array(digests, pa.string()), *lists],
                                              ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS:
                    yield block(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield block(ids, texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ALIGNED)


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored): doc_id,
    n_a, n_b (tokens of each tokenizer), n_groups, n_links (pairs of tokens whose
    bytes overlap), n_best, count_sum and groups_sha256.

    The count of a pair of ids is the number of rows that hold it linked. count_sum
    adds it up over the links of a text; n_best says how many links have the highest
    count of all with their id of the first tokenizer, ties included.

    A null or empty text, or one that the piece model cannot give back byte for byte,
    has no tokens: zeros, and '' as digest. A long text is aligned whole, in one task.
    Repeated rows count each time. ``byte_bpe`` and ``piece_model`` are paths of
    tokenizer files that every worker can read."""
    aligned = materialize(align_texts(docs, byte_bpe, piece_model).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts, size = materialize(counts, "pair-counts", pairs=F.count(F.lit(1)))
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    known = counts.withColumn("first", first).join(highest, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    if size["pairs"] <= MOST_BROADCAST:
        known = F.broadcast(known)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(known, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
