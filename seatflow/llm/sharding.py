"""Shards of equal size that keep linked documents together, by balanced label
propagation in DataFrame joins.

Documents of one group are linked. Each document starts in a shard chosen by a
hash. In every round a group's members are drawn to the shard that most of them
are in. A shard takes as many newcomers as its quota has room for, counting the
documents that leave it in the same round, so full shards exchange documents, and
a group larger than a shard spreads over several. Rounds go on until hardly any
document moves. A last step makes all counts equal, at most one apart, by moving
documents out of full shards: those without links first, then whole groups. Only
narrow rows (ids and sizes) take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.functions.ranking import ranked
from seatflow.session import materialize

SHARDS = 16
#: Propagation ends when a round would move no more than this share of the linked documents.
SETTLED = 0.001
#: Linked documents may exceed a shard's quota by this share until the last step.
SLACK = 0.02


def _pick(values: Sequence[int | float], shard: Column) -> Column:
    """The entry of a short list that belongs to a shard."""
    return F.get(F.array(*[F.lit(v) for v in values]), shard)


def _sizes(nodes: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r["count"] for r in nodes.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _shares(flows: dict[tuple[int, int], int], tied: list[int], quota: list[float]) -> list[float]:
    """The share of the documents drawn to each shard that it can take without
    more than its quota of linked ones. ``flows`` counts those drawn from one shard
    to another; what leaves a shard depends in turn on the shares of the others."""
    shards = range(len(quota))
    coming = [sum(n for (_, t), n in flows.items() if t == s) for s in shards]
    share = [1.0 if n else 0.0 for n in coming]
    for _ in range(20 * len(quota)):
        leaving = [sum(n * share[t] for (f, t), n in flows.items() if f == s) for s in shards]
        share = [min(share[s], max(0.0, quota[s] - tied[s] + leaving[s]) / coming[s]) if coming[s] else 0.0 for s in shards]
    return share


def _propagate(nodes: DataFrame, quota: list[int], turn: int) -> DataFrame | None:
    """One round: documents move to the shard that holds most of their group; of
    several such shards, each round prefers another. None if all is settled."""
    shards = len(quota)
    held = nodes.where("linked").groupBy("grp", "shard").agg(F.count(F.lit(1)).alias("n"))
    pull = held.groupBy("grp").agg(F.max_by("shard", F.struct("n", F.xxhash64("grp", "shard", F.lit(turn)))).alias("goal"))
    drawn = nodes.join(pull, "grp", "left").withColumn("goal", F.coalesce("goal", "shard"))
    flows = {(r.shard, r.goal): r["count"] for r in
             drawn.where("goal <> shard").groupBy("shard", "goal").count().collect()}
    # linked documents may push out as many without links; the last step moves those
    found = {r.shard: r.n for r in held.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    tied = [found.get(s, 0) for s in range(shards)]
    share = _shares(flows, tied, [q * (1 + SLACK) for q in quota])
    if sum(n * share[t] for (_, t), n in flows.items()) <= max(0.5, SETTLED * sum(tied)):
        return None
    lot = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
    return drawn.withColumn("shard", F.when(lot < _pick(share, F.col("goal")), F.col("goal")).otherwise(F.col("shard"))
                            ).select(*nodes.columns)


def _level(nodes: DataFrame, quota: list[int], sizes: list[int]) -> DataFrame:
    """Equal counts and gapless slots: each full shard gives its first documents,
    in an order that has those without links in front and groups together, to
    shards with room."""
    placed = ranked(nodes, [("linked", True), ("grp", True), ("doc_id", True)], ["shard"], "_place")
    surplus = [max(0, n - q) for n, q in zip(sizes, quota)]
    before = [sum(surplus[:s]) for s in range(len(quota))]
    moved = _pick(before, F.col("shard")) + F.col("_place") - 1
    stays = F.col("_place") > _pick(surplus, F.col("shard"))
    target, slot, given = F.lit(None), F.lit(None), 0
    for s, (n, q) in enumerate(zip(sizes, quota)):
        if n < q:  # takes the moved documents from number ``given`` on
            mine = moved.between(given, given + q - n - 1)
            target, slot = F.when(mine, s).otherwise(target), F.when(mine, moved - given + n).otherwise(slot)
            given += q - n
    return (placed.withColumn("slot", F.when(stays, F.col("_place") - 1 - _pick(surplus, F.col("shard"))).otherwise(slot).cast("long"))
            .withColumn("shard", F.when(stays, F.col("shard")).otherwise(target).cast("int")).drop("_place"))


def shard_documents(docs: DataFrame, group: Column | None = None, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, size (UTF-8 bytes of
    the text, plus 1), text_crc32, shard (0 to shards - 1) and slot (0, 1, 2 ...
    in each shard). Shards hold equally many rows, or one more.

    Documents are linked if ``group`` is equal, by default the whole text. A null
    text counts as empty; rows with a null group have no links. Repeated rows
    count and are placed each for itself. An empty table gives an empty result."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    nodes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                        F.crc32(data).alias("text_crc32"), (F.md5(data) if group is None else F.md5(group.cast("binary"))).alias("grp"))
    nodes = materialize(nodes.withColumn("shard", F.pmod(F.xxhash64("doc_id", "grp"), F.lit(shards)).cast("int")), "nodes")
    several = nodes.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and grp is not null").select("grp", F.lit(True).alias("linked"))
    nodes = materialize(nodes.join(several, "grp", "left").withColumn("linked", F.coalesce("linked", F.lit(False))), "nodes")

    sizes = _sizes(nodes, shards)
    total = sum(sizes)
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    turn = 0
    while (moved := _propagate(nodes, quota, turn)) is not None:
        nodes, turn = materialize(moved, "nodes"), turn + 1
    return _level(nodes, quota, _sizes(nodes, shards)).select("doc_id", "size", "text_crc32", "shard", "slot")
