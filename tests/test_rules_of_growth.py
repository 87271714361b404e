"""Rules that only show on data the stored tables lack: part files with other
columns, many code clashes, ids after a purge, and events with few bookers."""

import pytest
from pyspark.sql import functions as F

from seatflow.operators import  validation
from seatflow.session import scratch_path
from seatflow.sources.tables import load_tables, read_table


@pytest.mark.parametrize("full_first", [True, False])
def test_default_fills_only_files_without_the_column(spark, full_first):
    folder = scratch_path(spark, "parts")
    seats = spark.createDataFrame([(1, "A", 5, 20.0), (2, "A", 6, None)], "id long, row_label string, seat_number int, price double") \
        .withColumn("price", F.col("price").cast("decimal(12,2)"))
    short = spark.createDataFrame([(3, "A", 7)], "id long, row_label string, seat_number int")
    for part in (seats, short) if full_first else (short, seats):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/seats.parquet")
    got = {r.id: (r.price, r.sector) for r in read_table(spark, folder, "seats").collect()}
    assert {k: (None if p is None else float(p), s) for k, (p, s) in got.items()} == {1: (20.0, "A"), 2: (None, "A"), 3: (0.0, "A")}


def test_small_fractions_are_not_seats(spark):
    got = spark.range(1).select(validation.seat_number_list(
        F.array(*[F.lit(x) for x in ("5.00000000001", "5.0", "1e1", "9007199254740993")])).alias("x")).first().x
    assert got == [5, 10, 9007199254740993]
