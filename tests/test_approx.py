"""The approximate booking reports stay within their stated tolerances of
the exact figures."""

from collections import Counter, defaultdict

import pytest

from seatflow.plans import jobs
from tests import replay
from tests.test_booking import _load


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approximations_within_tolerance(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, reqs, seats, _ = _load(path)
    people = defaultdict(set)
    n_req = Counter()
    mentions = defaultdict(Counter)
    for r in reqs:
        reason, ids = replay.check(r)
        if reason:
            continue
        people[r["event_id"]].add(r["email"].strip(replay._SPACE).lower())
        n_req[r["event_id"]] += 1
        for i in ids:
            if (i, r["event_id"]) in seats:
                mentions[r["event_id"]][i] += 1

    for row in jobs.approx_distinct_bookers(spark, path).collect():
        exact = len(people[row.event_id])
        assert abs(row.bookers_estimate - exact) <= 0.05 * exact
        assert row.requests == n_req[row.event_id]
    assert {r.event_id for r in jobs.approx_distinct_bookers(spark, path).collect()} == set(n_req)

    top = defaultdict(list)
    for row in jobs.approx_top_requested_seats(spark, path).collect():
        top[row.event_id].append(row)
    for event, counts in mentions.items():
        m = sum(counts.values())
        rows = top[event]
        assert len(rows) == min(10, len(counts))
        tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        for row in rows:
            assert abs(row.count_estimate - counts[row.seat_id]) <= 0.005 * m
            assert counts[row.seat_id] >= tenth - 0.01 * m
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
