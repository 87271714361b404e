"""The streaming booking desk: equal to a one-by-one replay of bookings and
cancellations, and independent of how the logs are cut into micro-batches."""

import os

import duckdb
import pytest

from seatflow.session import scratch_path
from seatflow.sources.tables import load_tables, read_table
from seatflow.streaming import demand
from tests import replay
from tests.conftest import assert_matches_sql


def _expected(folder, own_cancels=False):
    con = duckdb.connect()
    cols = ["seq", "event_id", "seat_ids", "seat_id", "first_name", "last_name", "email", "phone"]
    reqs = [dict(zip(cols, r)) for r in con.execute(
        f"SELECT DISTINCT ON (seq) {', '.join(cols)} FROM '{folder}/booking_requests.parquet' ORDER BY seq").fetchall()]
    cancels = [dict(zip(["seq", "action", "reservation_code"], r)) for r in con.execute(
        f"SELECT DISTINCT ON (seq) seq, action, reservation_code FROM '{folder}/cancel_requests.parquet' ORDER BY seq")
        .fetchall()]
    if own_cancels:
        cancels += [dict(zip(["seq", "action", "booking_seq", "reservation_code"], r)) for r in con.execute(
            f"SELECT DISTINCT seq, action, booking_seq, NULL FROM '{folder}/new_booking_cancels.parquet'").fetchall()]
    seats = {}
    for i, e, st in con.execute(f"SELECT id, event_id, status FROM '{folder}/seats.parquet'").fetchall():
        seats[(i, e)] = seats.get((i, e), False) or st == "available"
    events = dict(con.execute(f"SELECT id, status FROM '{folder}/show_events.parquet'").fetchall())
    res = {}
    for i, code, st in con.execute(f"SELECT id, reservation_code, status FROM '{folder}/reservations.parquet' "
                                   f"ORDER BY id").fetchall():
        res.setdefault(code, (i, st))
    links = {}
    existing = {k[0] for k in seats}
    for rid, sid in con.execute(f"SELECT reservation_id, seat_id FROM '{folder}/reservation_seats.parquet'").fetchall():
        if sid in existing:
            links.setdefault(rid, []).append(sid)
    return replay.replay(reqs, cancels, seats, events, res, links)


def test_hourly_demand_counts_late_and_repeated_rows_once(spark, small_dir):
    log = read_table(spark, small_dir, "booking_requests")
    landing, work = scratch_path(spark, "demand-arrivals"), scratch_path(spark, "demand")
    for k, part in enumerate((log.filter("seq % 3 = 1"), log.filter("seq % 3 = 0"), log)):
        part.coalesce(1).write.parquet(f"{landing}/part={k}")
    demand.run_demand_monitor(spark, f"{landing}/part=*/*.parquet", work, files_per_batch=1)
    assert_matches_sql(demand.hourly_demand(spark, work), demand.HOURLY_DEMAND_SQL, small_dir)
