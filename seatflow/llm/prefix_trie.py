"""Prefix trie of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns. Turns stand in positional columns,
``WIDTH`` to a block, and one ROLLUP over these columns aggregates the prefixes
of all lengths together; ``grouping_id`` tells their length. A longer
conversation goes on in further blocks. The leading key of a block is the node
that its prior block ends in, so all blocks go through the same ROLLUP.

Every node belongs to its smallest member. A conversation then owns one unbroken
stretch of its own path, down to its end. Therefore what a whole subtree adds up
to is a sum over members again, and a second ROLLUP finds it without walking the
trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatflow.session import materialize

#: Turns in a block of columns.
WIDTH = 8

#: Ids that one row lists before they are hashed.
ID_BLOCK = 1 << 14

_TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]


def _mark(at: Column, turn: Column, salt: int) -> Column:
    """A hash of a turn at its position; those of a prefix are joined by XOR."""
    return F.xxhash64(F.lit(salt), at, turn)


def _blocks(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row for each block of each conversation: conv_id, block, prior_a and
    prior_b (the node before the block), t1 to t8 (digest and size of each turn) and
    length (of the whole conversation)."""
    said = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.concat(F.unhex(F.md5(F.concat_ws("\0", F.length("role").cast("string"), "role", "text"))),
                    F.unhex(F.lpad(F.hex(F.octet_length("text")), 8, "0")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = said.select("conv_id", turn.alias("id"), (F.row_number().over(order) - 1).alias("at"))
    blocks = placed.groupBy("conv_id", F.floor(F.col("at") / WIDTH).cast("int").alias("block")).agg(
        *[F.max(F.when(F.col("at") % WIDTH == k, F.col("id"))).alias(t) for k, t in enumerate(_TURNS)],
        *[F.bit_xor(_mark(F.col("at"), F.col("id"), salt)).alias(f"own_{name}") for salt, name in ((1, "a"), (2, "b"))],
        F.max("at").alias("last"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("conv_id")
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(f"own_{n}").over(earlier), F.lit(0)).alias(f"prior_{n}") for n in "ab"],
                           *_TURNS, (F.max("last").over(every) + 1).alias("length"))
    if ids is None:
        return blocks
    silent = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(
        blocks.where("block = 0"), "conv_id", "left_anti")
    return blocks.unionByName(silent.select(
        "conv_id", F.lit(0).alias("block"), F.lit(0).cast("long").alias("prior_a"), F.lit(0).cast("long").alias("prior_b"),
        *[F.lit(None).cast("binary").alias(t) for t in _TURNS], F.lit(0).alias("length")))


def _rolled_up(blocks: DataFrame, *sums: Column) -> DataFrame:
    """Aggregates of every prefix: node_a and node_b (its key), up_a and up_b (its
    parent's), depth, n_bytes (of the last turn) and ``sums``."""
    rolled = blocks.rollup("block", "prior_a", "prior_b", *_TURNS).agg(F.grouping_id().alias("gid"), *sums)
    # the last k turn columns are aggregated away if the lowest k bits are set
    used = F.lit(WIDTH) - F.bit_count("gid").cast("int")
    rows = rolled.where(F.col("gid") < 1 << WIDTH).withColumn("used", used)
    # a prefix that ends in a missing turn repeats a shorter one; that before a block belongs to the prior block
    last = F.element_at(F.array(*_TURNS), F.greatest(F.col("used"), F.lit(1)))
    rows = rows.withColumn("last", F.when(F.col("used") > 0, last)).where("last is not null or (used = 0 and block = 0)")

    def key(name: str, salt: int, less: int) -> Column:
        marks = [F.when(F.col("used") - less >= k, _mark(F.col("block") * WIDTH + k - 1, F.col(t), salt)).otherwise(0) for k, t in enumerate(_TURNS, 1)]
        out = F.col(f"prior_{name}")
        for mark in marks:
            out = out.bitwiseXOR(mark)
        return out

    return rows.select(
        key("a", 1, 0).alias("node_a"), key("b", 2, 0).alias("node_b"), key("a", 1, 1).alias("up_a"), key("b", 2, 1).alias("up_b"),
        (F.col("block") * WIDTH + F.col("used")).cast("long").alias("depth"),
        F.coalesce(F.conv(F.hex(F.substring("last", 17, 4)), 16, 10).cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
        *[F.col(c) for c in rolled.columns if c not in ("block", "prior_a", "prior_b", "gid", *_TURNS)])


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node_a, node_b, ends_sha256): SHA-256 of the ascending, comma-joined ids of
    the conversations that end in a node. However many there are, a task reads
    them in order and holds one row of them."""
    rows = ends.groupBy("node_a", "node_b", F.floor(F.col("conv_id") / ID_BLOCK).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = running = None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[batch.column(c).to_pylist() for c in ("node_a", "node_b", "ids")]):
                if (a, b) == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (a, b), hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                             ["node_a", "node_b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, running.hexdigest())], ["node_a", "node_b", "ends_sha256"])

    return rows.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "part").select(
        "node_a", "node_b", "ids").mapInArrow(digest, "node_a long, node_b long, ends_sha256 string")


def build_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, turn, role, text;
    other columns are ignored), the textless root included:

    conv_id (its smallest member: a conversation that starts with it), depth,
    parent_conv_id (conv_id of its parent, null for the root), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (summed over
    its subtree: members after the first times UTF-8 bytes of the last text) and
    ends_sha256 (of the comma-joined ids of the conversations that end here). A
    subtree includes its top.

    Turns are ordered by ``turn``, null first; equal ones by role, then text, and
    repeated rows are turns of their own. A null role or text is empty. Rows
    without a conv_id belong to no conversation. ``ids`` (conv_id) may name
    conversations without any turn; they end in the root. No conversation at all
    gives no node. One task orders a conversation's turns, without holding them."""
    blocks = materialize(_blocks(conversations, ids), "blocks")
    nodes = materialize(_rolled_up(blocks, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "nodes")
    key = ["node_a", "node_b"]
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("node_a"), F.col("up_b").alias("node_b")).agg(F.count(F.lit(1)).alias("n_children"))
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    value = (F.col("n_convs") - 1) * F.col("n_bytes")
    nodes = materialize(nodes.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                        .withColumn("value", value).withColumn("above", F.coalesce(F.sum("value").over(path), F.lit(0).cast("long"))), "nodes")

    # what each conversation's own nodes add to every subtree that it is in
    owned = nodes.groupBy("conv_id").agg(F.sum("value").alias("owned"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaf"))
    subtrees = _rolled_up(blocks.join(owned, "conv_id"), F.sum("owned").alias("below"), F.sum("leaf").alias("n_leaves")).select(*key, "below", "n_leaves")

    parents = nodes.where("n_children > 0").select(F.col("node_a").alias("up_a"), F.col("node_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    last = blocks.where(F.col("block") == F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / WIDTH))
    end = [F.col(f"prior_{n}") for n in "ab"]
    for k, t in enumerate(_TURNS):
        end = [e.bitwiseXOR(F.when(F.col(t).isNotNull(), _mark(F.col("block") * WIDTH + k, F.col(t), salt)).otherwise(0)) for salt, e in enumerate(end, 1)]
    digests = _end_digests(last.select("conv_id", end[0].alias("node_a"), end[1].alias("node_b")))
    return (nodes.join(subtrees, key).join(digests, key, "left")
            .join(parents, (nodes["up_a"] == parents["up_a"]) & (nodes["up_b"] == parents["up_b"]) & (nodes["depth"] > 0), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("below") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
