"""Column expressions: row labels, Polish labels, trimming, LIKE terms and
the bucketed position helper."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from seatflow.functions.ranking import ranked, with_position
from seatflow.functions.text import date_pl, like_contains, money_label, row_label, utrim


def test_row_labels(spark):
    n = [1, 2, 26, 27, 52, 53, 702, 703, 18278, 18279]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in n], "n int").select(row_label("n")).collect()]
    assert got == ["A", "B", "Z", "AA", "AZ", "BA", "ZZ", "AAA", "ZZZ", "AAAA"]


def test_money_and_dates(spark):
    df = spark.createDataFrame([(Decimal("0.00"), dt.date(2026, 7, 20)), (Decimal("1234.50"), dt.date(2026, 1, 5)),
                                (Decimal("-5.00"), dt.date(2026, 12, 31))], "p decimal(12,2), d date")
    got = [tuple(r) for r in df.select(money_label("p"), date_pl("d")).collect()]
    assert got == [("Darmowe", "20 lipca 2026"), ("1234,50 zł", "5 stycznia 2026"), ("-5,00 zł", "31 grudnia 2026")]
    total = spark.createDataFrame([(Decimal("0.10"),), (Decimal("0.20"),)], "p decimal(12,2)").agg(F.sum("p").alias("s"))
    assert total.select(money_label("s")).first()[0] == "0,30 zł"


def test_trim_and_like(spark):
    df = spark.createDataFrame([("  Ab\t",)], "s string")
    assert df.select(utrim("s")).first()[0] == "Ab"
    rows = spark.createDataFrame([("łódź, hala",), ("50% off",), ("a\\b",)], "t string")

    def hits(term):
        return [r.t for r in rows.filter(like_contains(F.col("t"), F.lower(F.lit(term)))).collect()]
    assert hits("ŁÓDŹ") == ["łódź, hala"]
    assert hits("%") == ["łódź, hala", "50% off", "a\\b"]
    assert hits("\\") == ["a\\b"]
    assert hits("0_") == ["50% off"]


def test_position_equals_row_number(spark):
    random.seed(7)
    # Ids spread over several id blocks, most rows on one date and time.
    data = [(i * 997, dt.date(2026, 1, 1 + random.randrange(5)) if i % 3 else dt.date(2026, 1, 9),
             f"{random.randrange(3):02d}:00" if i % 3 else "10:00", random.choice("ab")) for i in range(1, 600)]
    df = spark.createDataFrame(data, "event_id bigint, event_date date, event_time string, grp string")
    got = with_position(df, [("event_date", True), ("event_time", True), ("event_id", True)],
                        (F.col("event_date"), True), ["grp"])
    w = Window.partitionBy("grp").orderBy("event_date", "event_time", "event_id")
    want = df.withColumn("want", F.row_number().over(w))
    bad = got.join(want, ["event_id", "grp"]).filter(F.col("position") != F.col("want")).count()
    assert bad == 0 and got.count() == df.count()
    desc = with_position(df, [("event_date", False), ("event_id", False)], (F.col("event_date"), False))
    w2 = Window.orderBy(F.col("event_date").desc(), F.col("event_id").desc())
    want2 = df.withColumn("want", F.row_number().over(w2))
    assert desc.join(want2, "event_id").filter(F.col("position") != F.col("want")).count() == 0


def test_ranks_of_sparse_ids(spark):
    ids = [(k % 3, (k * 0x9E3779B97F4A7C15) % (1 << 62)) for k in range(3000)]
    df = spark.createDataFrame(ids, "part int, id long").repartition(5)
    got = {r.id: r.position for r in ranked(df, [("id", False)]).collect()}
    assert got == {i: k for k, i in enumerate(sorted((i for _, i in ids), reverse=True), 1)}
    got = {(r.part, r.id): r.position for r in ranked(df, [("id", True)], ["part"]).collect()}
    assert got == {(p, i): k for p in range(3) for k, i in enumerate(sorted(i for q, i in ids if q == p), 1)}
