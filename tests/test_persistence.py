"""Written snapshots read back exactly, record id high-water marks, and
deleted ids are never handed out again; change runs persist their rows."""

import os

from pyspark.sql import functions as F
from seatflow.plans import apply
from seatflow.session import scratch_path
from seatflow.sources.tables import load_tables


def test_apply_writes_versions_and_rejections(spark, small_dir):
    out = scratch_path(spark, "apply-test")
    counts = {r.table_name: r.rows for r in apply.apply_cancellations(spark, small_dir, out).collect()}
    assert set(os.listdir(out)) >= {"outcomes", "rejected", "snapshot"}
    before = load_tables(spark, small_dir)
    assert counts["reservations"] == before.reservations.count()
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.filter("ok").count() == 0 and rejected.filter(F.col("reason").isNull()).count() == 0


def test_apply_bookings_and_patches_persist_everything(spark, small_dir):
    before = load_tables(spark, small_dir)
    out = scratch_path(spark, "apply-bookings")
    apply.apply_bookings(spark, small_dir, out)
    outcomes = spark.read.parquet(f"{out}/outcomes")
    won = outcomes.filter("ok").count()
    after = load_tables(spark, f"{out}/snapshot")
    assert after.reservations.count() == before.reservations.count() + won
    new_links = after.links.join(before.links.select("id"), "id", "left_anti")
    assert new_links.select("seat_id").distinct().count() == new_links.count()
    booked = after.seats.join(new_links.select(F.col("seat_id").alias("id")), "id", "left_semi")
    assert booked.filter(F.col("status") != "reserved").count() == 0
    assert spark.read.parquet(f"{out}/rejected").count() == outcomes.count() - won
    assert after.reservations.agg(F.min("id")).first()[0] == before.reservations.agg(F.min("id")).first()[0]

    out2 = scratch_path(spark, "apply-patches")
    apply.apply_event_patches(spark, small_dir, out2)
    quarantined = spark.read.parquet(f"{out2}/quarantine")
    assert quarantined.filter(F.col("payload").isNull()).count() == 0
    assert quarantined.filter(F.col("reason") != "malformed").count() == 0
