"""Apply one kind of change to a snapshot and persist everything it makes.

Each ``apply_*`` function reads the snapshot and the log in ``path``, runs
the change, and writes below the new folder ``out``:

* ``snapshot/`` — the next version of the four tables (with id high-water
  marks), never overwriting the input;
* ``outcomes/`` — one row per command;
* ``rejected/`` — the commands that failed a rule, with their reason;
* ``quarantine/`` — administrator commands whose body could not be parsed,
  kept with the raw body (administrator changes only).

It returns the rows per table of the written snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.operators import booking, changes, integrity
from seatflow.sources.commands import parse_admin_commands, quarantine
from seatflow.sources.snapshot import table_counts, write_snapshot
from seatflow.sources.tables import Tables, load_tables, read_log


def _persist(t: Tables, outcomes: DataFrame, out: str, parsed: DataFrame | None = None) -> DataFrame:
    out = out.rstrip("/")
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    written = outcomes.sparkSession.read.parquet(f"{out}/outcomes")
    written.filter(~F.col("ok")).write.mode("errorifexists").parquet(f"{out}/rejected")
    if parsed is not None:
        quarantine(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return table_counts(write_snapshot(t, f"{out}/snapshot"))


def apply_bookings(spark: SparkSession, path: str, out: str, salt: str | None = None) -> DataFrame:
    """Book every request of the log: new reservations, links and reserved seats."""
    result = booking.book_seats(load_tables(spark, path), read_log(spark, path, "booking_requests"), salt)
    return _persist(result.tables, result.outcomes, out)


def apply_cancellations(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Cancel by code: reservations and freed seats merged in by id; links kept."""
    c = changes.cancel_reservations(load_tables(spark, path), read_log(spark, path, "cancel_requests"))
    return _persist(c.tables, c.outcomes, out)


def _admin(spark: SparkSession, path: str, out: str, change) -> DataFrame:
    parsed = parse_admin_commands(read_log(spark, path, "admin_commands"))
    c = change(load_tables(spark, path), parsed)
    return _persist(c.tables, c.outcomes, out, parsed)


def apply_event_creations(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Add created events and their default grids as a new table version."""
    return _admin(spark, path, out, changes.create_events)


def apply_event_patches(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Merge patches into events by id, rebuilding or repricing seats."""
    return _admin(spark, path, out, changes.update_events)


def apply_event_removals(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Cancel or delete events with their seats, reservations and links."""
    return _admin(spark, path, out, changes.remove_events)


def apply_seat_edits(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Upsert edited seats into the seats table by id."""
    def edit(t, parsed):
        c = changes.edit_seats(t, parsed)
        from seatflow.operators.validation import validate_seat_edits
        outcomes = validate_seat_edits(parsed, t.seats).select("seq", "ok", "reason")
        return changes.Change(c.tables, outcomes)
    return _admin(spark, path, out, edit)


def audit_constraints(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write the constraint breaches of the snapshot for audit and return them."""
    breaches = integrity.check_constraints(load_tables(spark, path))
    breaches.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def apply_repricing(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write a seats version priced from each event's current base price."""
    t = load_tables(spark, path)
    repriced = changes.repriced_tables(t)
    return table_counts(write_snapshot(repriced, f"{out.rstrip('/')}/snapshot"))


def apply_rebuilds(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Rebuild every eligible draft event's layout and write the next version;
    purged reservations and links are gone from it, other seats carried over."""
    c = changes.rebuild_seats(load_tables(spark, path))
    return table_counts(write_snapshot(c.tables, f"{out.rstrip('/')}/snapshot"))
