"""Plain-Python, one-command-at-a-time replays of booking and cancellation
logs, used as brute-force expectations for the distributed jobs."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

_SPACE = "".join(chr(c) for c in range(0x3000 + 1) if chr(c).isspace()) + "﻿"
_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def normalise(raw):
    out = []
    for x in raw:
        if x is None:
            continue
        x = x.strip(_SPACE)
        if not _NUMBER.fullmatch(x):
            continue
        try:
            v = Decimal(x)
        except InvalidOperation:
            continue
        if v == 0 or v != v.to_integral_value():
            continue
        v = int(v)
        if v not in out:
            out.append(v)
    return out


def check(r):
    """(reason, seat list) of the validation rules for one request dict."""
    raw = r["seat_ids"] if r["seat_ids"] is not None else ([r["seat_id"]] if r["seat_id"] not in (None, "") else [])
    if r["event_id"] in (None, 0) or not raw:
        return "missing_event_or_seats", None
    if not r["first_name"] or not r["last_name"]:
        return "missing_name", None
    if r["email"] is None or "@" not in r["email"]:
        return "invalid_email", None
    if r["phone"] is None or len(r["phone"]) < 7:
        return "invalid_phone", None
    s = normalise(raw)
    return ("no_valid_seats" if not s else None), s


def replay(requests, cancels, seats, events, reservations, links):
    """Apply bookings and cancellations in seq order. ``seats`` maps
    (seat_id, event_id) -> available?; ``events`` id -> status;
    ``reservations`` code -> (id, status); ``links`` reservation id -> seat ids.
    A cancellation may name the ``booking_seq`` that made a reservation instead
    of a code. Returns {seq: (ok, reason, failed_seat_id)}."""
    free = dict(seats)
    taken = set()
    status = {code: st for code, (_, st) in reservations.items()}
    ids = {code: i for code, (i, _) in reservations.items()}
    commands = [(r["seq"], "b", r) for r in requests] + [(c["seq"], "c", c) for c in cancels]
    out, made = {}, {}
    for seq, kind, r in sorted(commands, key=lambda x: x[0]):
        if kind == "c":
            code = r.get("booking_seq") or r["reservation_code"]
            if r["action"] != "cancel" or not code:
                out[seq] = (False, "bad_action", None)
            elif code not in status:
                out[seq] = (False, "not_found", None)
            elif status[code] == "cancelled":
                out[seq] = (False, "already_cancelled", None)
            else:
                status[code] = "cancelled"
                for sid in made.get(code) or links.get(ids.get(code), []):
                    for key in [k for k in free if k[0] == sid]:
                        free[key] = True
                    taken.discard(sid)
                out[seq] = (True, None, None)
            continue
        reason, s = check(r)
        if reason:
            out[seq] = (False, reason, None)
            continue
        if events.get(r["event_id"]) != "active":
            out[seq] = (False, "event_not_bookable", None)
            continue
        fail = None
        for x in s:
            if (x, r["event_id"]) not in free:
                fail = ("seat_not_found", x)
            elif x in taken:
                fail = ("seat_taken", x)
            elif not free[(x, r["event_id"])]:
                fail = ("seat_unavailable", x)
            if fail:
                break
        if fail:
            out[seq] = (False, fail[0], fail[1])
            continue
        for x in s:
            taken.add(x)
            for key in [k for k in free if k[0] == x]:
                free[key] = False
        status[seq], made[seq] = "active", s
        out[seq] = (True, None, None)
    return out
