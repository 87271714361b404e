"""Tickets and outcome counts of booking, computed in Python from the
one-by-one replay's winners and the snapshot's seats."""

from collections import Counter

import pytest

from seatflow.plans import jobs
from tests import replay
from tests.test_booking import _load

_SPACE = replay._SPACE


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tickets_and_summary(spark, request, folder):
    path = request.getfixturevalue(folder)
    con, reqs, seats, events = _load(path)
    outcome = replay.replay(reqs, [], seats, events, {}, {})
    by_seq = {r["seq"]: r for r in reqs}
    seat_rows = {i: (e, row, n, sector, price, st) for i, e, row, n, sector, price, st in con.execute(
        f"SELECT id, event_id, row_label, seat_number, sector, price, seat_type FROM '{path}/seats.parquet'").fetchall()}
    titles = dict(con.execute(f"SELECT id, title FROM '{path}/show_events.parquet'").fetchall())

    expected = {}
    for seq, (ok, _, _) in outcome.items():
        if not ok:
            continue
        r = by_seq[seq]
        ids = replay.check(r)[1]
        lines = sorted((seat_rows[i][1], seat_rows[i][2], i) for i in ids)
        seat_structs = [(i, row, n, seat_rows[i][3], seat_rows[i][4], seat_rows[i][5]) for row, n, i in lines]
        expected[seq] = ((r["first_name"] or "").strip(_SPACE), (r["last_name"] or "").strip(_SPACE),
                         r["email"].strip(_SPACE), r["phone"].strip(_SPACE), titles[r["event_id"]], "active",
                         seat_structs, len(ids), sum(seat_rows[i][4] for i in ids))
    got = {t.seq: (t.first_name, t.last_name, t.email, t.phone, t.event_title, t.status,
                   [tuple(s) for s in t.seats], t.seats_count, t.total_price)
           for t in jobs.booking_tickets(spark, path).collect()}
    assert got == expected

    counts = Counter()
    seats_won = Counter()
    for seq, (ok, reason, _) in outcome.items():
        key = (by_seq[seq]["event_id"], "won" if ok else reason)
        counts[key] += 1
        if ok:
            seats_won[key] += len(replay.check(by_seq[seq])[1])
    summary = {(r.event_id, r.outcome): (r.requests, r.seats) for r in jobs.booking_outcome_summary(spark, path).collect()}
    assert summary == {k: (v, seats_won.get(k, 0)) for k, v in counts.items()}
