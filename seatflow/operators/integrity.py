"""Integrity checks of a snapshot. Parquet enforces none of the declared
keys, NOT NULLs, unique codes or references, so these jobs report breaches
instead of refusing them; availability reports keep trusting seat status."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.session import materialize
from seatflow.sources.tables import Tables, large


#: References between the tables: table, its column, the rule's name, and the table referred to.
REFERENCES = [
    ("seats", "event_id", "fk_event", "show_events"),
    ("reservations", "event_id", "fk_event", "show_events"),
    ("reservations", "seat_id", "fk_seat", "seats"),
    ("reservation_seats", "seat_id", "fk_seat", "seats"),
    ("reservation_seats", "reservation_id", "fk_reservation", "reservations"),
]


def _key_faults(t: Tables) -> DataFrame:
    """Keys that several rows own, or that none owns though some refer to them:
    kind (a table, ``code`` or ``link``), the key as numbers a and b or as text s,
    and how many rows own it.

    Owned keys and references share one grouping. Each task first adds up its
    own rows, so an event that most rows refer to costs one row a task."""
    def keys(df: DataFrame, kind: str, own: int, a: str | None = None, b: str | None = None, s: str | None = None) -> DataFrame:
        return df.dropna(subset=[c for c in (a, b, s) if c]).select(
            F.lit(kind).alias("kind"), *[(F.col(c) if c else F.lit(None)).cast(kind_of).alias(name)
                                         for name, c, kind_of in (("a", a, "bigint"), ("b", b, "bigint"), ("s", s, "string"))],
            F.lit(own).cast("bigint").alias("own"))

    tables = t.by_name()
    parts = [keys(df, name, 1, "id") for name, df in tables.items()]
    parts += [keys(tables[table], target, 0, column) for table, column, _, target in REFERENCES]
    parts += [keys(t.reservations, "code", 1, s="reservation_code"), keys(t.links, "link", 1, "reservation_id", "seat_id")]
    return reduce(DataFrame.unionByName, parts).groupBy("kind", "a", "b", "s").agg(F.sum("own").alias("own")).filter("own <> 1")


def check_constraints(t: Tables) -> DataFrame:
    """One row per breach group of keys, NOT NULLs, unique codes and links,
    and references between the four tables; ``rows`` counts its rows."""
    faults = materialize(_key_faults(t), "key-faults")
    kind = F.col("kind")
    repeated = faults.filter("own > 1").select(
        F.when(kind == "code", "reservations").when(kind == "link", "reservation_seats").otherwise(kind).alias("table_name"),
        F.when(kind == "code", "code_duplicate").when(kind == "link", "link_duplicate").otherwise("pk_duplicate").alias("constraint"),
        F.lit(None).cast("string").alias("column"),
        F.coalesce("s", F.concat_ws(":", "a", "b")).alias("key_value"), F.col("own").alias("rows"))

    parts = []
    for name, df in t.by_name().items():
        found = df
        breaches = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("constraint"), F.lit(c).alias("column")))
                    for c in df.columns]
        for table, column, constraint, target in REFERENCES:
            if table == name:
                absent = f"_absent_{column}"
                missing = faults.filter((kind == target) & (F.col("own") == 0)).select(F.col("a").alias(absent))
                found = found.join(missing, F.col(column) == F.col(absent), "left")
                breaches.append(F.when(F.col(absent).isNotNull(), F.struct(
                    F.lit(constraint).alias("constraint"), F.lit(None).cast("string").alias("column"))))
        parts.append(found.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("key_value"),
                                  F.explode(F.array_compact(F.array(*breaches))).alias("breach")))
    rows = reduce(DataFrame.unionByName, parts).select("table_name", "breach.*", "key_value")
    return repeated.unionByName(rows.groupBy("table_name", "constraint", "column", "key_value").agg(F.count(F.lit(1)).alias("rows")))


def active_holders(t: Tables) -> DataFrame:
    """Per seat id: the distinct active reservations linking it."""
    active = t.reservations.filter(F.col("status") == "active").select(F.col("id").alias("reservation_id"))
    return t.links.select("reservation_id", "seat_id").join(large(active), "reservation_id") \
        .groupBy("seat_id").agg(F.array_sort(F.collect_set("reservation_id")).alias("holders_ids"))


def double_booked_seats(t: Tables) -> DataFrame:
    """Existing seats held by two or more distinct active reservations."""
    seats = t.seats.select(F.col("id").alias("seat_id"), "event_id")
    held = active_holders(t).join(large(seats), "seat_id")
    return held.select("seat_id", "event_id", F.size("holders_ids").cast("bigint").alias("holders"),
                       F.col("holders_ids").alias("reservation_ids")).filter(F.col("holders") >= 2)


def seat_reservation_mismatches(t: Tables) -> DataFrame:
    """Seats marked reserved that no active reservation holds, and seats held
    by an active reservation that are not marked reserved."""
    seats = t.seats.select(F.col("id").alias("seat_id"), "event_id", "status")
    held = active_holders(t).select("seat_id", F.size("holders_ids").cast("bigint").alias("n"))
    s = seats.join(held, "seat_id", "left").withColumn("active_holders", F.coalesce("n", F.lit(0).cast("bigint")))
    reserved = F.col("status") == "reserved"
    kind = (F.when(reserved & (F.col("active_holders") == 0), F.lit("reserved_not_held"))
            .when((F.col("active_holders") > 0) & ~F.coalesce(reserved, F.lit(False)), F.lit("held_not_reserved")))
    return s.withColumn("kind", kind).filter(F.col("kind").isNotNull()) \
        .select("seat_id", "event_id", "status", "kind", "active_holders")


def reservations_without_seats(t: Tables) -> DataFrame:
    """Reservations no ticket can show: event missing, no link, or links only
    to missing seats."""
    seats = t.seats.select(F.col("id").alias("seat_id"), F.lit(1).alias("seat_ok"))
    per = t.links.select("reservation_id", "seat_id").join(large(seats), "seat_id", "left") \
        .groupBy("reservation_id").agg(F.count(F.lit(1)).alias("n_links"),
                                       F.count("seat_ok").alias("n_seats"))
    ev = t.events.select(F.col("id").alias("event_id"), F.lit(True).alias("event_ok"))
    res = t.reservations.select(F.col("id").alias("reservation_id"), "reservation_code", "status", "event_id") \
        .join(ev, "event_id", "left").join(per, "reservation_id", "left")
    cause = (F.when(F.col("event_ok").isNull(), F.lit("no_event"))
             .when(F.coalesce("n_links", F.lit(0)) == 0, F.lit("no_links"))
             .when(F.col("n_seats") == 0, F.lit("no_seats")))
    return res.withColumn("cause", cause).filter(F.col("cause").isNotNull()) \
        .select("reservation_id", "reservation_code", "status", "cause")


_HOLDERS_SQL = """
h AS (SELECT l.seat_id, list(DISTINCT r.id ORDER BY r.id) AS ids
      FROM reservation_seats l JOIN reservations r ON r.id = l.reservation_id AND r.status = 'active'
      GROUP BY l.seat_id)
"""

# Expected result of double_booked_seats.
DOUBLE_BOOKED_SEATS_SQL = f"""
WITH {_HOLDERS_SQL}
SELECT s.id AS seat_id, s.event_id, len(h.ids) AS holders, h.ids AS reservation_ids
FROM seats s JOIN h ON h.seat_id = s.id WHERE len(h.ids) >= 2
"""

# Expected result of seat_reservation_mismatches.
SEAT_RESERVATION_MISMATCHES_SQL = f"""
WITH {_HOLDERS_SQL},
x AS (SELECT s.id AS seat_id, s.event_id, s.status, COALESCE(len(h.ids), 0) AS active_holders
      FROM seats s LEFT JOIN h ON h.seat_id = s.id)
SELECT seat_id, event_id, status,
       CASE WHEN status = 'reserved' AND active_holders = 0 THEN 'reserved_not_held' ELSE 'held_not_reserved' END AS kind,
       active_holders
FROM x WHERE (status = 'reserved' AND active_holders = 0) OR (active_holders > 0 AND status IS DISTINCT FROM 'reserved')
"""

# Expected result of reservations_without_seats.
RESERVATIONS_WITHOUT_SEATS_SQL = """
WITH per AS (SELECT l.reservation_id, count(*) AS n_links, count(s.id) AS n_seats
             FROM reservation_seats l LEFT JOIN seats s ON s.id = l.seat_id GROUP BY l.reservation_id),
x AS (SELECT r.id AS reservation_id, r.reservation_code, r.status,
             CASE WHEN e.id IS NULL THEN 'no_event' WHEN COALESCE(per.n_links, 0) = 0 THEN 'no_links'
                  WHEN per.n_seats = 0 THEN 'no_seats' END AS cause
      FROM reservations r LEFT JOIN show_events e ON e.id = r.event_id LEFT JOIN per ON per.reservation_id = r.id)
SELECT * FROM x WHERE cause IS NOT NULL
"""

_NOT_NULL_COLUMNS = {
    "show_events": ["id", "title", "description", "category", "event_date", "event_time", "location", "address",
                    "price", "image_url", "template", "status", "rows_count", "seats_per_row", "created_at"],
    "seats": ["id", "event_id", "sector", "row_label", "seat_number", "seat_type", "price", "status"],
    "reservations": ["id", "reservation_code", "event_id", "seat_id", "first_name", "last_name", "email", "phone",
                     "status", "created_at"],
    "reservation_seats": ["id", "reservation_id", "seat_id", "created_at"],
}


def _not_null_sql() -> str:
    parts = []
    for table, cols in _NOT_NULL_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null' AS \"constraint\", '{c}' AS \"column\", "
                         f"CAST(id AS VARCHAR) AS key_value, count(*) AS rows FROM {table} WHERE {c} IS NULL GROUP BY id")
    return "\nUNION ALL ".join(parts)


# Expected result of check_constraints.
CHECK_CONSTRAINTS_SQL = "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'pk_duplicate' AS \"constraint\", NULL AS \"column\", CAST(id AS VARCHAR) AS key_value, "
     f"count(*) AS rows FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1" for t in _NOT_NULL_COLUMNS]
    + [_not_null_sql(),
       "SELECT 'reservations', 'code_duplicate', NULL, reservation_code, count(*) FROM reservations "
       "WHERE reservation_code IS NOT NULL GROUP BY reservation_code HAVING count(*) > 1",
       "SELECT 'reservation_seats', 'link_duplicate', NULL, CAST(reservation_id AS VARCHAR) || ':' || CAST(seat_id AS VARCHAR), "
       "count(*) FROM reservation_seats WHERE reservation_id IS NOT NULL AND seat_id IS NOT NULL "
       "GROUP BY reservation_id, seat_id HAVING count(*) > 1",
       "SELECT 'seats', 'fk_event', NULL, CAST(id AS VARCHAR), count(*) FROM seats "
       "WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM show_events WHERE id IS NOT NULL) GROUP BY id",
       "SELECT 'reservations', 'fk_event', NULL, CAST(id AS VARCHAR), count(*) FROM reservations "
       "WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM show_events WHERE id IS NOT NULL) GROUP BY id",
       "SELECT 'reservations', 'fk_seat', NULL, CAST(id AS VARCHAR), count(*) FROM reservations "
       "WHERE seat_id IS NOT NULL AND seat_id NOT IN (SELECT id FROM seats WHERE id IS NOT NULL) GROUP BY id",
       "SELECT 'reservation_seats', 'fk_seat', NULL, CAST(id AS VARCHAR), count(*) FROM reservation_seats "
       "WHERE seat_id IS NOT NULL AND seat_id NOT IN (SELECT id FROM seats WHERE id IS NOT NULL) GROUP BY id",
       "SELECT 'reservation_seats', 'fk_reservation', NULL, CAST(id AS VARCHAR), count(*) FROM reservation_seats "
       "WHERE reservation_id IS NOT NULL AND reservation_id NOT IN (SELECT id FROM reservations WHERE id IS NOT NULL) GROUP BY id"])
