"""Mixing sources to target weights by Pfair scheduling.

Every source's documents are cut into blocks. With weight w, block k of a source
may not start before slot floor(k / w) and is due at slot ceil((k + 1) / w). In
each slot the released block with the earliest deadline goes next. As long as
every source lasts, each has then had its share of any prefix of the mix, less
or more than one block. The order of blocks follows from the sizes of the
sources alone and is worked out in one pass; documents are joined to it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.functions.ranking import with_position
from seatflow.session import materialize

BLOCK_ROWS = 16
#: Default weights are source sizes to this power: small sources gain.
FLATTENING = 0.7
#: Blocks of the schedule that are held in memory at a time.
CHUNK = 1 << 20


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """(source, block, slot) of all blocks by slot: earliest deadline first among
    the released blocks. Slots in which none is released stay empty."""
    total = math.fsum(weights.values())
    every = {s: total / w for s, w in weights.items()}  # slots for each block
    coming, ready, slot = [(0, s, 0) for s in sorted(blocks)], [], 0
    while coming or ready:
        if not ready:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            _, s, k = heapq.heappop(coming)
            heapq.heappush(ready, (math.ceil((k + 1) * every[s]), s, k))
        _, s, k = heapq.heappop(ready)
        yield s, k, slot
        if k + 1 < blocks[s]:
            heapq.heappush(coming, (math.floor((k + 1) * every[s]), s, k + 1))
        slot += 1


def _schedule_table(spark, weights: dict[str, float], blocks: dict[str, int]) -> DataFrame:
    """The schedule as a table, written piece by piece."""
    order, table = schedule(weights, blocks), None
    for first in range(0, sum(blocks.values()), CHUNK):
        rows = [next(order) for _ in range(min(CHUNK, sum(blocks.values()) - first))]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))]
        piece = materialize(spark.createDataFrame(pa.table(columns, ["source", "block", "slot"])), "schedule")
        table = piece if table is None else table.union(piece)
    return table


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source): doc_id, source, block, slot
    and place; order by slot and place to read the mix.

    ``weights`` must name every source; by default they follow from the sizes. A
    null source is the source "". No document is left out or repeated: when a
    source has run out, the others go on at their own pace. An empty table gives
    an empty result."""
    narrow = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                     F.coalesce("source", F.lit("")).alias("source")), "sources")
    sizes = {r.source: r["count"] for r in narrow.groupBy("source").count().collect()}
    if not sizes:
        nothing = F.lit(0).cast("long")
        return narrow.select("doc_id", "source", *[nothing.alias(c) for c in ("block", "slot", "place")])
    if weights is not None and sizes.keys() - weights.keys():
        raise ValueError(f"no weight for {sorted(sizes.keys() - weights.keys())[:5]}")
    weights = {s: weights[s] if weights else n ** FLATTENING for s, n in sizes.items()}
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    order = _schedule_table(docs.sparkSession, weights, {s: -(-n // block_rows) for s, n in sizes.items()})

    placed = with_position(narrow, [("doc_id", True)], (F.lit(0), True), ["source"], "_at")
    return (placed.select("doc_id", "source", F.floor((F.col("_at") - 1) / block_rows).alias("block"),
                          F.pmod(F.col("_at") - 1, F.lit(block_rows)).cast("long").alias("place"))
            .join(order, ["source", "block"]).select("doc_id", "source", "block", "slot", "place"))
