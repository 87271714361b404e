"""Event patches against a plain-Python replay of the patch rules, applied
one command at a time over the parsed administrator log."""

import pytest

from seatflow.plans import jobs
from seatflow.sources.tables import load_tables

FIELDS = ["title", "description", "category", "event_date", "event_time", "location", "address", "price",
          "image_url", "template", "status", "rows_count", "seats_per_row"]


def _blank(v):
    return v is None or v == ""


def replay_patches(events, live, patches):
    state = {e["id"]: dict(e) for e in events}
    out = {}
    for p in sorted(patches, key=lambda r: r["seq"]):
        cur = state.get(p["target_id"])
        if cur is None:
            out[p["seq"]] = (False, "malformed" if p["reason"] == "malformed" else "event_not_found")
            continue
        if p["reason"] == "malformed":
            out[p["seq"]] = (False, "malformed", cur["status"], cur["price"], cur["rows_count"], cur["seats_per_row"])
            continue
        status = cur["status"] if _blank(p["status"]) else p["status"]
        price = cur["price"] if p["price"] is None else p["price"]
        rows = cur["rows_count"] if p["rows_count"] is None else p["rows_count"]
        per_row = cur["seats_per_row"] if p["seats_per_row"] is None else p["seats_per_row"]
        layout = rows != cur["rows_count"] or per_row != cur["seats_per_row"]
        reason = None
        if not (1 <= rows <= 30 and 1 <= per_row <= 40):
            reason = "bad_size"
        elif layout and status != "draft":
            reason = "not_draft"
        elif layout and p["target_id"] in live:
            reason = "has_reservations"
        if reason is None:
            for f in ("title", "category", "event_time", "location", "address", "image_url", "template"):
                if not _blank(p[f]):
                    cur[f] = p[f]
            if p["description"] is not None:
                cur["description"] = p["description"]
            if p["event_date"] is not None:
                cur["event_date"] = p["event_date"]
            cur.update(status=status, price=price, rows_count=rows, seats_per_row=per_row)
        out[p["seq"]] = (reason is None, reason, cur["status"], cur["price"], cur["rows_count"], cur["seats_per_row"])
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_update_events_equals_replay(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = load_tables(spark, path)
    events = [r.asDict() for r in t.events.collect()]
    live = {r.event_id for r in t.reservations.filter("status IS NULL OR status <> 'cancelled'").collect()}
    patches = [r.asDict() for r in jobs.parse_admin_commands(spark, path).filter("kind = 'patch'").collect()]
    expected = replay_patches(events, live, patches)
    got = {}
    for r in jobs.update_events(spark, path).collect():
        got[r.seq] = (r.ok, r.reason) if r.status is None else (r.ok, r.reason, r.status, r.price, r.rows_count,
                                                                 r.seats_per_row)
    assert got == expected
