"""Offers and success of bookers, recomputed in Python from the one-by-one replay;
pseudonyms against the emails they stand for."""

from collections import defaultdict

import pytest

from seatflow.operators import privacy
from seatflow.plans import jobs
from seatflow.sources.tables import load_tables, read_log
from tests import replay
from tests.test_booking import _load


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def played(request):
    path = request.getfixturevalue(request.param)
    con, reqs, seats, events = _load(path)
    outcome = replay.replay(reqs, [], seats, events, {}, {})
    people = defaultdict(list)
    for r in sorted(reqs, key=lambda r: r["seq"]):
        reason, wanted = replay.check(r)
        if reason is None:
            people[r["event_id"], r["email"].strip(replay._SPACE).lower()].append((r["seq"], outcome[r["seq"]][0], wanted))
    return path, con, events, people


def test_seat_offers(spark, played):
    path, con, events, people = played
    booked = {s for tries in people.values() for _, won, wanted in tries if won for s in wanted}
    free = defaultdict(lambda: True)
    for i, event, row, number, status in con.execute(
            f"SELECT id, event_id, row_label, seat_number, status FROM '{path}/seats.parquet'").fetchall():
        free[event, row, number] &= status == "available" and i not in booked
    left = defaultdict(set)
    for (event, row, number), ok in free.items():
        if ok:
            left[event].add((len(row), row, number))
    expected = {}
    for (event, person), tries in sorted(people.items(), key=lambda x: x[1][0][0]):
        if events.get(event) != "active" or any(won for _, won, _ in tries):
            continue
        n = len(tries[-1][2])
        run = next(([(k, row, first + i) for i in range(n)] for k, row, first in sorted(left[event])
                    if all((k, row, first + i) in left[event] for i in range(n))), None)
        left[event] -= set(run or [])
        expected[event, person] = (n, run[0][1], run[0][2]) if run else (n, None, None)
    got = jobs.seat_offers(spark, path).collect()
    assert len(got) == len(expected) > 0
    assert {(r.event_id, r.email_key): (r.seats_wanted, r.row_label, r.first_seat) for r in got} == expected


def test_booker_success(spark, played):
    path, _, _, people = played
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (event, _), tries in people.items():
        kind = 1 if tries[0][1] else 2 if any(won for _, won, _ in tries) else 3
        expected[event][0] += 1
        expected[event][kind] += 1
    got = {r.event_id: [r.people, r.served_first, r.served_later, r.unserved] for r in jobs.booker_success(spark, path).collect()}
    assert got == dict(expected)


def test_pseudonyms_tell_people_apart_and_nothing_else(spark, small_dir):
    stored = load_tables(spark, small_dir).reservations
    asked, cancels = read_log(spark, small_dir, "booking_requests"), read_log(spark, small_dir, "cancel_requests")
    rows = {(r.source, r.row_id): r for r in privacy.pseudonymised_activity(stored, asked, cancels, "one").collect()}
    again = {(r.source, r.row_id): r for r in privacy.pseudonymised_activity(stored, asked, cancels, "one").collect()}
    other = {(r.source, r.row_id): r for r in privacy.pseudonymised_activity(stored, asked, cancels, "two").collect()}
    assert rows == again and len(rows) == stored.count() + asked.count() + cancels.count()

    by_code = {r.reservation_code: r for r in stored.orderBy("id", ascending=False).collect()}
    source = {("reservation", r.id): (r.event_id, r.email) for r in by_code.values()}
    source |= {("request", r.seq): (r.event_id, r.email) for r in asked.collect()}
    for r in cancels.collect():
        hit = by_code.get(r.reservation_code)
        source["cancel", r.seq] = (hit.event_id, hit.email) if hit else (None, None)
    email = {k: (v[1] or "").strip(replay._SPACE).lower() or None for k, v in source.items()}
    assert all(rows[k].event_id == source[k][0] and (rows[k].person is None) == (e is None) for k, e in email.items())
    pairs = {(e, rows[k].person) for k, e in email.items()}
    assert len(pairs) == len({e for e, _ in pairs}) == len({p for _, p in pairs})
    assert not {r.person for r in rows.values()} & {r.person for r in other.values()} - {None}
