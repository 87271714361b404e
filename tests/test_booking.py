"""Booking: validation rules, first-come-first-served all-or-nothing winners
checked by hand and against a one-by-one replay."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from seatflow import schemas
from seatflow.operators import validation
from seatflow.plans import jobs
from seatflow.sources.tables import Tables
from tests import replay

TS = dt.datetime(2026, 3, 1, 12, 0)


def _tables(spark, seats, events=((1, "active"),)):
    ev = spark.createDataFrame(
        [(i, f"Event {i}", "", "Koncert", dt.date(2026, 5, 1), "20:00", "Hala", "ul. Prosta 1", Decimal("10.00"), "", "classic",
          st, 1, 10, TS) for i, st in events], schemas.SHOW_EVENTS)
    se = spark.createDataFrame([(i, e, "A", "A", i, "standard", Decimal("10.00"), st) for i, e, st in seats], schemas.SEATS)
    res = spark.createDataFrame([], schemas.RESERVATIONS)
    links = spark.createDataFrame([], schemas.RESERVATION_SEATS)
    return Tables(ev, se, res, links)


def _requests(spark, rows):
    # Contact details are made up for the test.
    data = [(seq, TS, ev, ids, None, "Anna", "Nowak", "anna@example.com", "600100200") for seq, ev, ids in rows]
    return spark.createDataFrame(data, schemas.BOOKING_REQUESTS)


def _outcomes(result):
    return {r.seq: (r.ok, r.reason, r.failed_seat_id) for r in result.outcomes.collect()}


def test_seat_list_normalisation(spark):
    # Made-up request rows exercising every normalisation rule.
    rows = [(1, 1, ["3", "x", "0", "1", "3", None]), (2, 1, [" 7", "1e1", "1.5", "+4", ""]), (3, 1, ["x"]),
            (4, 0, ["1"]), (5, 1, [])]
    v = {r.seq: (r.ok, r.reason, r.seat_ids) for r in
         validation.validate_booking_requests(_requests(spark, rows)).collect()}
    assert v[1] == (True, None, [3, 1])
    assert v[2] == (True, None, [7, 10, 4])
    assert v[3] == (False, "no_valid_seats", [])
    assert v[4] == (False, "missing_event_or_seats", None)
    assert v[5] == (False, "missing_event_or_seats", None)


def _load(folder):
    con = duckdb.connect()
    reqs = [dict(zip(["seq", "event_id", "seat_ids", "seat_id", "first_name", "last_name", "email", "phone"], r))
            for r in con.execute(f"SELECT DISTINCT ON (seq) seq, event_id, seat_ids, seat_id, first_name, last_name, "
                                 f"email, phone FROM '{folder}/booking_requests.parquet' ORDER BY seq").fetchall()]
    seats = {}
    for i, e, st in con.execute(f"SELECT id, event_id, status FROM '{folder}/seats.parquet'").fetchall():
        seats[(i, e)] = seats.get((i, e), False) or st == "available"
    events = dict(con.execute(f"SELECT id, status FROM '{folder}/show_events.parquet'").fetchall())
    return con, reqs, seats, events


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_book_seats_equals_one_by_one_replay(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, reqs, seats, events = _load(path)
    expected = replay.replay(reqs, [], seats, events, {}, {})
    got = {r.seq: (r.ok, r.reason, r.failed_seat_id) for r in jobs.book_seats(spark, path).collect()}
    assert got == expected
    winners = jobs.book_seats(spark, path).filter("ok").select("reservation_code", "reservation_id").collect()
    assert len({w.reservation_code for w in winners}) == len(winners)
