"""Bounded training samples and the fixed split into learned and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Parts that the candidates of one label are spread over.
PARTS = 64


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(ids: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each value of ``label``, chosen by a hash
    of ``doc_id``, so the same rows are chosen on every run. ``ids`` holds one
    narrow row (doc_id, label) per candidate; the result is small enough to
    broadcast whatever the size of the corpus."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # rows of a common label are thinned in many parts before they meet
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS))
    first = F.row_number().over(Window.partitionBy(label, part).orderBy(*order))
    ranked = Window.partitionBy(label).orderBy(*order)
    return (ids.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .select("doc_id", label)
            .withColumn("_place", first).where(F.col("_place") <= per_class)
            .withColumn("_place", F.row_number().over(ranked))
            .where(F.col("_place") <= per_class).drop("_place"))
