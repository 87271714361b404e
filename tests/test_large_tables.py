"""Joins of tables that grow with seats and bookings copy neither of them to all tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from seatflow.operators import seating
from seatflow.plans import jobs

JOBS = [
    "event_revenue",
    "event_sales_timeline",
    "ledger_search_terms",
    "recent_reservations",
    "reservations_without_seats",
    "search_reservations",
    "seat_link_history",
    "book_seats",
    "seat_offers",
    "ticket_lookup",
    "validate_seat_edits",
    "booker_success",
    "booking_codes",
    "booking_outcome_summary",
    "booking_tickets",
    "cancelled_event_refunds",
    "category_summary",
    "check_booking_availability",
    "customer_bookings",
    "dashboard_figures",
    "double_booked_seats",
    "edit_seats",
    "stream_bookings",
    "stream_availability",
]


#: In a printed plan, the counts for each event.
PER_EVENT = r"Aggregate\(keys=\[event_id#\d+L?\]"


def copied_parts(plan: str) -> list[str]:
    """The parts of a printed plan whose rows are copied to all tasks."""
    lines, found = plan.split("\n"), []
    for i, line in enumerate(lines):
        at = line.find("BroadcastExchange")
        if at < 0:
            continue
        below = []
        for other in lines[i + 1:]:
            if len(re.match(r"[\s:+-]*", other)[0]) <= at:
                break
            below.append(other)
        found.append("\n".join(below))
    return found


def copied_seats(plan: str) -> list[str]:
    """The parts of a printed plan that copy a row for each seat to all tasks."""
    # what is counted for each event, or joined and then found to be small, may be copied
    return [part for part in copied_parts(plan)
            if "/seats.parquet" in part and "Join" not in part and not re.search(PER_EVENT, part)]


def plans_of(spark, small_dir, monkeypatch, name: str) -> list[str]:
    """The printed plans of a job and of every table that it writes on the way."""
    plans = []
    write = DataFrameWriter.parquet

    def recorded(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plans.append(getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_seats_are_not_copied_to_all_tasks(spark, small_dir, monkeypatch, name):
    plans = plans_of(spark, small_dir, monkeypatch, name)
    assert any("/seats.parquet" in plan for plan in plans)
    assert [part for plan in plans for part in copied_seats(plan)] == []


@pytest.mark.parametrize("name, rows", [
    ("ticket_lookup", "/cancel_requests.parquet"),
    ("booking_codes", "/reservations.parquet"),
    ("seat_offers", "_booked#"),
    ("generate_seats_from_rules", "Generate explode"),
    ("booker_success", "seq#"),
    ("booking_outcome_summary", "seq#"),
    ("stream_availability", "seq#"),
])
def test_codes_and_new_seats_are_not_copied_to_all_tasks(spark, small_dir, monkeypatch, name, rows):
    plans = plans_of(spark, small_dir, monkeypatch, name)
    assert any(rows in plan for plan in plans)
    assert [part for plan in plans for part in copied_parts(plan)
            if rows in part and not re.search(PER_EVENT, part)] == []


def test_rules_make_seats_in_several_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(seating, "SEATS_PER_TASK", 20, raising=False)
    plan, = plans_of(spark, small_dir, monkeypatch, "generate_seats_from_rules")
    tasks = [int(n) for n in re.findall(r"RoundRobinPartitioning\((\d+)\)", plan)]
    assert len(tasks) == 2 and min(tasks) > 1
