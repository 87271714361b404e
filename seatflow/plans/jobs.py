"""One callable per job, taking ``(spark, path)`` where ``path`` is a folder
holding the tables as ``<name>.parquet``. Each reads its inputs with their
declared schemas and returns a lazy DataFrame; nothing is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.operators import booking, catalog, changes, integrity, offers, privacy, reports, seating, validation
from seatflow.session import scratch_path
from seatflow.sources import commands, documents, snapshot
from seatflow.sources.tables import load_tables, read_log, read_table
from seatflow.plans import replay
from seatflow.streaming import admin_stream, demand, desk


def event_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Public catalogue of active events with seat totals, in date order."""
    return catalog.event_catalog(load_tables(spark, path))


def catalog_search(spark: SparkSession, path: str) -> DataFrame:
    """Every stored catalogue search with its matching active events."""
    return catalog.catalog_search(load_tables(spark, path), read_table(spark, path, "catalog_searches"))


def event_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Admin overview of all events with seat counts, in date order."""
    return catalog.event_occupancy(load_tables(spark, path))


def classify_availability(spark: SparkSession, path: str) -> DataFrame:
    """Availability badge and bookable flag of every event."""
    return catalog.classify_availability(load_tables(spark, path))


def sold_out_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Active events with seats but none free."""
    return catalog.sold_out_candidates(load_tables(spark, path))


def listing_labels(spark: SparkSession, path: str) -> DataFrame:
    """Polish display labels of the public catalogue."""
    return catalog.listing_labels(load_tables(spark, path))


def classify_venues(spark: SparkSession, path: str) -> DataFrame:
    """Venue drawing chosen for every event."""
    return catalog.classify_venues(read_table(spark, path, "show_events"))


def event_layout_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Events whose seat count disagrees with their declared size."""
    return catalog.event_layout_mismatch(load_tables(spark, path))


# --- seat grids and seat maps -------------------------------------------------

def generate_seat_grid(spark: SparkSession, path: str) -> DataFrame:
    """Default seat grid of every event from its declared size and base price."""
    return seating.generate_seat_grid(read_table(spark, path, "show_events"))


def generate_seats_from_rules(spark: SparkSession, path: str) -> DataFrame:
    """Seat grids shaped by prioritised row and seat range rules."""
    return seating.generate_seats_from_rules(read_table(spark, path, "show_events"),
                                             read_table(spark, path, "seat_rules"))


def seat_map_positions(spark: SparkSession, path: str) -> DataFrame:
    """Place of every seat in its event's seat map."""
    return seating.seat_map_positions(read_table(spark, path, "seats"))


def classify_seats(spark: SparkSession, path: str) -> DataFrame:
    """Display class and selectability of every seat."""
    return seating.classify_seats(read_table(spark, path, "seats"))


def assign_stands(spark: SparkSession, path: str) -> DataFrame:
    """Stand of every seat of a sports event."""
    return seating.assign_stands(load_tables(spark, path)).drop("status")


def stand_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Seats and free seats per sports event and stand."""
    return seating.stand_occupancy(load_tables(spark, path))


def occupancy_by_row(spark: SparkSession, path: str) -> DataFrame:
    """Seat counts by status per event and row."""
    return seating.occupancy_by_row(read_table(spark, path, "seats"))


def adjacent_free_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Maximal runs of side-by-side free seats per row."""
    return seating.adjacent_free_blocks(read_table(spark, path, "seats"))


def duplicate_seat_positions(spark: SparkSession, path: str) -> DataFrame:
    """Seat positions held by more than one seat row."""
    return seating.duplicate_seat_positions(read_table(spark, path, "seats"))


def admin_seat_maps(spark: SparkSession, path: str) -> DataFrame:
    """Administrator seat view of every event."""
    return seating.admin_seat_maps(load_tables(spark, path))


def event_seat_maps(spark: SparkSession, path: str) -> DataFrame:
    """Public event pages for every event that open baskets refer to."""
    return seating.event_seat_maps(load_tables(spark, path), read_table(spark, path, "baskets"))


def event_pages(spark: SparkSession, path: str) -> DataFrame:
    """Public detail page of every stored event: counts and ordered seat map
    for active events, not found for hidden ones."""
    t = load_tables(spark, path)
    return seating.event_seat_maps(t, t.events.select(F.col("id").alias("event_id")))


# --- reservation reports ------------------------------------------------------

def reservation_lines(spark: SparkSession, path: str) -> DataFrame:
    """One line per reserved seat with reservation, event and seat fields."""
    return reports.reservation_lines(load_tables(spark, path))


def reservation_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Admin ledger, newest first."""
    return reports.reservation_ledger(load_tables(spark, path))


def reservation_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Nested ticket documents."""
    return reports.reservation_tickets(load_tables(spark, path))


def ticket_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Resolve every code typed into the cancellation log to its ticket."""
    typed = read_table(spark, path, "cancel_requests").select(F.col("reservation_code").alias("code"))
    return reports.ticket_lookup(load_tables(spark, path), typed)


SEARCH_TEXT = "ka a"


def search_reservations(spark: SparkSession, path: str, q: str = SEARCH_TEXT) -> DataFrame:
    """Ledger search for a typed text across name, email and event title."""
    return reports.search_reservations(load_tables(spark, path), q)


def ledger_search_terms(spark: SparkSession, path: str) -> DataFrame:
    """Matches of every stored ledger search, newest first."""
    return reports.ledger_search_terms(load_tables(spark, path), read_table(spark, path, "ledger_searches"))


def cancelled_event_refunds(spark: SparkSession, path: str) -> DataFrame:
    """Customers to tell and repay because their event was cancelled."""
    return reports.cancelled_event_refunds(load_tables(spark, path))


def recent_reservations(spark: SparkSession, path: str) -> DataFrame:
    """The five newest reservations."""
    return reports.recent_reservations(load_tables(spark, path), 5)


def dashboard_figures(spark: SparkSession, path: str) -> DataFrame:
    """The admin dashboard's five headline figures."""
    return reports.dashboard_figures(load_tables(spark, path))


def basket_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Price every open basket without booking it."""
    return reports.basket_quotes(read_table(spark, path, "seats"), read_table(spark, path, "baskets"))


def ledger_labels(spark: SparkSession, path: str) -> DataFrame:
    """Display fields of the admin ledger."""
    return reports.ledger_labels(load_tables(spark, path))


def ticket_labels(spark: SparkSession, path: str) -> DataFrame:
    """Printable seat lines of every ticket."""
    return reports.ticket_labels(load_tables(spark, path))


def attendee_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Door list per event."""
    return reports.attendee_manifest(load_tables(spark, path))


def seat_link_history(spark: SparkSession, path: str) -> DataFrame:
    """Reservation history and current holder of every linked seat."""
    return reports.seat_link_history(load_tables(spark, path))


def event_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Seats sold, reservations and revenue per event."""
    return reports.event_revenue(load_tables(spark, path))


def category_summary(spark: SparkSession, path: str) -> DataFrame:
    """Events, seats and revenue per stored category."""
    return reports.category_summary(load_tables(spark, path))


def customer_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Bookings, seats and amount due per customer email."""
    return reports.customer_bookings(load_tables(spark, path))


def event_sales_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Daily bookings per event with a running seat total."""
    return reports.event_sales_timeline(load_tables(spark, path))


# --- integrity ----------------------------------------------------------------

def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Breaches of declared keys, NOT NULLs, unique codes and references."""
    return integrity.check_constraints(load_tables(spark, path))


def double_booked_seats(spark: SparkSession, path: str) -> DataFrame:
    """Seats held by more than one active reservation."""
    return integrity.double_booked_seats(load_tables(spark, path))


def seat_reservation_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Seat status that disagrees with active reservations."""
    return integrity.seat_reservation_mismatches(load_tables(spark, path))


def reservations_without_seats(spark: SparkSession, path: str) -> DataFrame:
    """Reservations that no ticket or report can show."""
    return integrity.reservations_without_seats(load_tables(spark, path))


# --- validation and booking ---------------------------------------------------

SALT_KEY = "spark.seatflow.codeSalt"


def code_salt(spark: SparkSession) -> str | None:
    """The secret behind reservation codes, from the session configuration; where
    it names none, jobs draw one from the stored reservations."""
    return spark.conf.get(SALT_KEY, None)


def booking_log(spark: SparkSession, path: str) -> DataFrame:
    """The booking request log, typed, one row per seq."""
    return read_log(spark, path, "booking_requests")


def validate_booking_requests(spark: SparkSession, path: str) -> DataFrame:
    """Validation outcome and normalised seat list of every booking request."""
    return validation.validate_booking_requests(booking_log(spark, path))


def check_booking_availability(spark: SparkSession, path: str) -> DataFrame:
    """Each valid request checked alone against the snapshot."""
    checked = validation.with_booking_checks(booking_log(spark, path)).filter("ok")
    return booking.check_booking_availability(checked, load_tables(spark, path))


def apply_bookings(spark: SparkSession, path: str) -> booking.BookingResult:
    """Apply the whole booking log to the snapshot in ``path``."""
    return booking.book_seats(load_tables(spark, path), booking_log(spark, path), code_salt(spark))


def book_seats(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every booking request, first come, first served."""
    return apply_bookings(spark, path).outcomes


def booking_codes(spark: SparkSession, path: str) -> DataFrame:
    """Reservation id and code of every winning booking request."""
    return apply_bookings(spark, path).winners.select("seq", "event_id", "reservation_id", "reservation_code")


def booker_success(spark: SparkSession, path: str) -> DataFrame:
    """Per event, people served at once, later, or never."""
    return booking.booker_success(booking_log(spark, path), apply_bookings(spark, path))


def validate_event_forms(spark: SparkSession, path: str) -> DataFrame:
    """Verdict on every event form filled in by organisers."""
    return validation.validate_event_forms(read_table(spark, path, "event_forms"))


def booking_tickets(spark: SparkSession, path: str) -> DataFrame:
    """The ticket of every winning booking request."""
    t = load_tables(spark, path)
    result = booking.book_seats(t, booking_log(spark, path), code_salt(spark))
    return booking.booking_tickets(t, result).drop("reservation_code")


def booking_outcome_summary(spark: SparkSession, path: str) -> DataFrame:
    """Requests and booked seats per event and outcome."""
    log = booking_log(spark, path)
    result = booking.book_seats(load_tables(spark, path), log, code_salt(spark))
    return booking.booking_outcome_summary(log, result)


def seat_offers(spark: SparkSession, path: str) -> DataFrame:
    """Free seats side by side for everyone whom the on-sale left with nothing."""
    t, log = load_tables(spark, path), booking_log(spark, path)
    return offers.seat_offers(t, log, booking.book_seats(t, log, code_salt(spark)))


PERSON_SECRET_KEY = "spark.seatflow.personSecret"


def pseudonymised_activity(spark: SparkSession, path: str) -> DataFrame:
    """All booking activity with pseudonyms for people. Set the secret behind them
    in the session configuration to get the same ones on every run."""
    return privacy.pseudonymised_activity(load_tables(spark, path).reservations, booking_log(spark, path),
                                          read_log(spark, path, "cancel_requests"), spark.conf.get(PERSON_SECRET_KEY, None))


def event_demand_vs_capacity(spark: SparkSession, path: str) -> DataFrame:
    """Demand against free capacity per event."""
    return booking.event_demand_vs_capacity(load_tables(spark, path), booking_log(spark, path))


def seat_demand(spark: SparkSession, path: str) -> DataFrame:
    """Seat heat map of valid requests."""
    return booking.seat_demand(load_tables(spark, path), booking_log(spark, path))


def approx_distinct_bookers(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct people trying to book each event."""
    return booking.approx_distinct_bookers(booking_log(spark, path))


def approx_top_requested_seats(spark: SparkSession, path: str) -> DataFrame:
    """The ten most requested seats of each event."""
    return booking.approx_top_requested_seats(load_tables(spark, path), booking_log(spark, path))


# --- administrator commands ---------------------------------------------------

def admin_log(spark: SparkSession, path: str) -> DataFrame:
    """Administrator commands parsed into typed rows, one per seq."""
    return commands.parse_admin_commands(read_log(spark, path, "admin_commands"))


def parse_admin_commands(spark: SparkSession, path: str) -> DataFrame:
    """Typed administrator commands with malformed bodies flagged."""
    return admin_log(spark, path).select(*commands.PARSED_COLUMNS)


def validate_event_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Server-side check of event-creation commands."""
    return validation.validate_event_payloads(admin_log(spark, path)).select("seq", "ok", "reason")


def validate_seat_edits(spark: SparkSession, path: str) -> DataFrame:
    """Check of seat-edit commands against the seats table."""
    return validation.validate_seat_edits(admin_log(spark, path), read_table(spark, path, "seats")) \
        .select("seq", "ok", "reason")


def create_events(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every event-creation command."""
    return changes.create_events(load_tables(spark, path), admin_log(spark, path)).outcomes


def check_layout_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every event patch checked alone against the stored event."""
    return changes.check_layout_changes(load_tables(spark, path), admin_log(spark, path))


def update_events(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every event patch applied in arrival order."""
    return changes.update_events(load_tables(spark, path), admin_log(spark, path)).outcomes


def reprice_seats(spark: SparkSession, path: str) -> DataFrame:
    """Every seat priced from its event's current base price."""
    return changes.reprice_seats(load_tables(spark, path))


def rebuild_seats(spark: SparkSession, path: str) -> DataFrame:
    """Seats of every eligible draft event after rebuilding its layout."""
    return changes.rebuild_seats(load_tables(spark, path)).outcomes


def remove_events(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every removal command."""
    return changes.remove_events(load_tables(spark, path), admin_log(spark, path)).outcomes


def edit_seats(spark: SparkSession, path: str) -> DataFrame:
    """Final state of every seat changed by accepted seat edits."""
    return changes.edit_seats(load_tables(spark, path), admin_log(spark, path)).outcomes


def cancel_reservations(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every cancellation command."""
    return changes.cancel_reservations(load_tables(spark, path), read_log(spark, path, "cancel_requests")).outcomes


# --- snapshots and documents --------------------------------------------------

def load_ticketing_tables(spark: SparkSession, path: str) -> DataFrame:
    """Rows read per snapshot table with declared types and defaults."""
    return snapshot.load_report(spark, path)


def write_snapshot(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the snapshot in ``path`` as a new version (to ``out``, or a fresh
    folder below the checkpoint root) and report the rows read back."""
    target = out or scratch_path(spark, "snapshot")
    return snapshot.table_counts(snapshot.write_snapshot(load_tables(spark, path), target))


def export_documents(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Export listings, event pages and tickets as JSON documents."""
    target = out or scratch_path(spark, "documents")
    return documents.export_documents(load_tables(spark, path), target)


# --- streaming desk -----------------------------------------------------------

def stream_bookings(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Run the streaming booking desk over both logs of ``path`` and return
    every outcome it committed."""
    work = work or scratch_path(spark, "desk")
    desk.run_desk(spark, path, work, code_salt(spark))
    return desk.desk_outcomes(spark, work).drop("event_id")


def stream_availability(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Run the streaming desk and report free seats per event afterwards."""
    work = work or scratch_path(spark, "desk")
    desk.run_desk(spark, path, work, code_salt(spark))
    return desk.desk_availability(spark, load_tables(spark, path), work)


def stream_reservations(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Run the streaming desk with customers' cancellations of new bookings and
    return the reservation book it leaves."""
    work = work or scratch_path(spark, "desk")
    desk.run_desk(spark, path, work, code_salt(spark), own_cancels_path=desk.log_glob(path, "new_booking_cancels"))
    return desk.desk_reservations(spark, load_tables(spark, path), work)


def stream_hourly_demand(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Count booking requests and seats asked for per event and hour as the log
    streams in."""
    work = work or scratch_path(spark, "demand")
    demand.run_demand_monitor(spark, desk.log_glob(path, "booking_requests"), work)
    return demand.hourly_demand(spark, work)


# --- administrator stream and full replay --------------------------------------

def stream_admin_commands(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Apply the administrator log as a stream; one outcome per command."""
    work = work or scratch_path(spark, "admin")
    admin_stream.run_admin_stream(spark, path, work)
    return admin_stream.admin_outcomes(spark, work)


def stream_admin_state(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Apply the administrator log and the commands on events it creates as a
    stream; every event with its seats afterwards."""
    work = work or scratch_path(spark, "admin")
    admin_stream.run_admin_stream(spark, path, work, new_events_path=desk.log_glob(path, "new_event_commands"))
    return admin_stream.admin_state(spark, load_tables(spark, path), work)


def apply_all_commands(spark: SparkSession, path: str) -> DataFrame:
    """Replay all three command logs into the next snapshot; rows per table."""
    return replay.apply_all_commands(spark, path, salt=code_salt(spark))
