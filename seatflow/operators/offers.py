"""Offers after an on-sale: seats side by side for people who got none."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.functions.ranking import ranked
from seatflow.functions.text import utrim
from seatflow.operators.booking import BookingResult
from seatflow.operators.seating import adjacent_free_blocks
from seatflow.operators.validation import with_booking_checks
from seatflow.sources.tables import Tables

_OFFER = "event_id bigint, email_key string, row_label string, first_seat int"


def people_without_seats(events: DataFrame, requests: DataFrame, result: BookingResult) -> DataFrame:
    """Per active event, the people (trimmed, lower-cased emails) whose requests all
    lost: the ``seq`` of their first request and the seats their last one named."""
    active = events.filter("status = 'active'").select(F.col("id").alias("event_id"))
    tries = with_booking_checks(requests).filter("ok").join(active, "event_id", "left_semi").select(
        "seq", "event_id", F.lower(utrim("email")).alias("email_key"), F.size("seat_list").alias("wanted"))
    return tries.join(result.outcomes.select("seq", F.col("ok").alias("won")), "seq").groupBy("event_id", "email_key").agg(
        F.min("seq").alias("first_seq"), F.max(F.struct("seq", "wanted"))["wanted"].alias("seats_wanted"),
        F.bool_or("won").alias("served")).filter("NOT served").drop("served")


def _serve(people: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    """Offers of one event. Runs shrink from their first seat, so the first run
    that fits a given number of seats only ever moves on."""
    free = sorted(([len(label), label, first, last] for label, first, last in
                   zip(runs["row_label"], runs["first_seat"], runs["last_seat"])))
    reached: dict[int, int] = {}
    offers = []
    for event, person, wanted in people.sort_values("first_seq")[["event_id", "email_key", "seats_wanted"]].itertuples(index=False):
        at = reached.get(wanted, 0)
        while at < len(free) and free[at][3] - free[at][2] + 1 < wanted:
            at += 1
        reached[wanted] = at
        if at < len(free):
            offers.append((event, person, free[at][1], free[at][2]))
            free[at][2] += wanted
    return pd.DataFrame(offers, columns=["event_id", "email_key", "row_label", "first_seat"])


def seat_offers(t: Tables, requests: DataFrame, result: BookingResult) -> DataFrame:
    """Offer everyone who left an active event with nothing as many free seats side
    by side as they last asked for, first come first served; those whom no run
    fits get nulls, and later people may still be served.

    ``t`` holds the tables before the booking ``result``. Free seats only become
    fewer: once a number of seats fits nowhere, nobody who wants as many is served
    any more. So of those who want w seats, only the first (free seats / w) can be
    served, and no event sends more people to one task than its venue can seat,
    for each size of party."""
    people = people_without_seats(t.events, requests, result)
    # only places with a label and a number can be offered
    runs = adjacent_free_blocks(result.tables.seats.dropna(subset=["event_id", "row_label", "seat_number"]))
    room = runs.groupBy("event_id").agg(F.sum("length").alias("room"), F.max("length").alias("longest"))
    hopeful = people.join(room, "event_id").filter("seats_wanted <= longest")
    first = ranked(hopeful, [("first_seq", True)], ["event_id", "seats_wanted"], "turn").filter("turn * seats_wanted <= room")
    offers = first.select("event_id", "email_key", "first_seq", "seats_wanted").groupBy("event_id").cogroup(
        runs.groupBy("event_id")).applyInPandas(_serve, _OFFER)
    return people.join(offers, ["event_id", "email_key"], "left").select(
        "event_id", "email_key", F.col("seats_wanted").cast("int").alias("seats_wanted"), "row_label", "first_seat")
