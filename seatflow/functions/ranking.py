"""Gap-free 1-based positions without funnelling a whole order into one task.

A plain ``row_number()`` over an unpartitioned window sorts every row in a
single task. Here rows are cut into *fine buckets*: the order's leading
columns plus a block of the final, unique tie-breaking id, so that rows in
one bucket are contiguous in the order and a bucket never holds more than
``ID_BLOCK`` rows. Bucket sizes come from a map-side-combined aggregation;
a bucket's offset is the running sum of sizes before it, computed in two
levels: within its *coarse* key (a date, or a minute), partitioned by that
key, plus the running total of the coarse keys before it, over a table with
one row per coarse key. Rows are then numbered inside their own bucket. The
result equals ``row_number()`` over the full order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatflow.session import materialize

ID_BLOCK = 1 << 16


def _dir(c: Column | str, ascending: bool) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc() if ascending else c.desc()


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"{prefix}{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        term = left[c].eqNullSafe(renamed[f"{prefix}{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"{prefix}{c}" for c in keys])


def with_position(df: DataFrame, order: Sequence[tuple[str, bool]], coarse: tuple[Column, bool],
                  partition: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``partition`` by the
    columns of ``order`` (name, ascending). The last order column must be a
    numeric id unique within a partition; ``coarse`` is (expression,
    ascending), monotone in the order, e.g. the date of a leading date column."""
    partition = list(partition)
    lead, (tie, tie_asc) = list(order[:-1]), order[-1]
    keyed = df.withColumns({"_pos_coarse": coarse[0],
                            "_pos_block": F.floor(F.col(tie) / F.lit(ID_BLOCK))})
    fine = partition + ["_pos_coarse"] + [c for c, _ in lead] + ["_pos_block"]
    fine_order = [_dir(c, a) for c, a in lead] + [_dir("_pos_block", tie_asc)]

    sizes = keyed.groupBy(*fine).agg(F.count(F.lit(1)).alias("_pos_n"))
    in_coarse = Window.partitionBy(*partition, "_pos_coarse").orderBy(*fine_order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_pos_in", F.coalesce(F.sum("_pos_n").over(in_coarse), F.lit(0)))
    totals = sizes.groupBy(*partition, "_pos_coarse").agg(F.sum("_pos_n").alias("_pos_total"))
    before = (Window.partitionBy(*partition) if partition else Window).orderBy(_dir("_pos_coarse", coarse[1])) \
        .rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_pos_before", F.coalesce(F.sum("_pos_total").over(before), F.lit(0)))
    offsets = _null_safe_join(sizes, totals.drop("_pos_total"), partition + ["_pos_coarse"], "_t_") \
        .select(*fine, (F.col("_pos_before") + F.col("_pos_in")).alias("_pos_offset"))

    joined = _null_safe_join(keyed, offsets, fine, "_o_")
    inside = Window.partitionBy(*fine).orderBy(_dir(tie, tie_asc))
    out = joined.withColumn(name, F.col("_pos_offset") + F.row_number().over(inside))
    return out.drop("_pos_coarse", "_pos_block", "_pos_offset")


def event_listing_position(df: DataFrame, partition: Sequence[str] = (),
                           name: str = "position") -> DataFrame:
    """Listing order of events: date, then time as text, then id, ascending.
    Expects ``event_date``, ``event_time`` and ``event_id`` columns."""
    return with_position(df, [("event_date", True), ("event_time", True), ("event_id", True)],
                         (F.col("event_date"), True), partition, name)


def newest_first_position(df: DataFrame, ts: str = "created_at", tie: str = "reservation_id",
                          name: str = "position") -> DataFrame:
    """Newest-first order: ``ts`` descending, then ``tie`` descending."""
    return ranked(df, [(ts, False), (tie, False)], (), name)


#: Bits that number the rows of one task in ``monotonically_increasing_id``.
_TASK_BITS = 33


def ranked(df: DataFrame, order: Sequence[tuple[str, bool]], partition: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``partition`` by the
    columns of ``order`` (name, ascending).

    All rows are sorted once, by ranges that Spark balances whatever the values
    are; a rank is the place in the row's range plus the sizes of the ranges
    before. ``df`` is evaluated once and may be of any cost. Rows that are equal in
    ``order`` get ranks in any order."""
    by = [F.col(c).asc() for c in partition] + [_dir(c, a) for c, a in order]
    rows = materialize(df, "unranked")
    # written, so that every later use sees the same ranges
    placed = materialize(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()), "ranges")
    task = F.shiftrightunsigned("_at", _TASK_BITS)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = sizes.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    whole = placed.withColumn("_task", task).join(F.broadcast(starts), "_task").withColumn(
        name, F.col("_start") + F.col("_at").bitwiseAND((1 << _TASK_BITS) - 1) + 1).drop("_task", "_start", "_at")
    if not partition:
        return whole
    first = whole.groupBy(*partition).agg(F.min(name).alias("_first"))
    return _null_safe_join(whole, first, list(partition), "_p_").withColumn(name, F.col(name) - F.col("_first") + 1).drop("_first")
