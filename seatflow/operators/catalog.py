"""Catalogue and availability: which events are listed, how many seats they
have and how many are free, and how they are labelled and drawn.

Seat counts are aggregated per event before they meet the events table, so
the seats table (the large side) is reduced by a map-side partial
aggregation and only one row per event takes part in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.functions.ranking import event_listing_position
from seatflow.functions.text import badge, date_pl, like_contains, money_label
from seatflow.operators.text_search import attribute, candidates, term_pieces, text_pieces
from seatflow.session import materialize
from seatflow.sources.tables import Tables

ACTIVE = "active"


def seat_counts(seats: DataFrame) -> DataFrame:
    """Per event id: all seat rows and those available, reserved and blocked."""
    st = F.col("status")
    return seats.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("seats_total"),
        F.count_if(st == "available").alias("seats_available"),
        F.count_if(st == "reserved").alias("seats_reserved"),
        F.count_if(st == "blocked").alias("seats_blocked"),
    )


def events_with_counts(t: Tables, events: DataFrame | None = None) -> DataFrame:
    """Events (renamed ``id`` to ``event_id``) with their seat counts; an event
    without seats gets zeros. Seats of unknown events are ignored."""
    ev = (events if events is not None else t.events).withColumnRenamed("id", "event_id")
    counts = seat_counts(t.seats)
    joined = ev.join(counts, "event_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
                               for c in ("seats_total", "seats_available",
                                         "seats_reserved", "seats_blocked")})


def active_events(t: Tables) -> DataFrame:
    return t.events.filter(F.col("status") == ACTIVE)


def event_catalog(t: Tables) -> DataFrame:
    """Public catalogue: active events with seat totals, in listing order."""
    ev = events_with_counts(t, active_events(t))
    ev = event_listing_position(ev)
    return ev.select("event_id", "title", "event_date", "event_time", "location", "price",
                     "seats_total", "seats_available", F.col("position").cast("int"))


def catalog_search(t: Tables, searches: DataFrame) -> DataFrame:
    """Run every stored search over the active events.

    A term matches when the Unicode-lower-cased title, location or category
    is ``LIKE '%term%'`` (wildcards kept, backslash literal). A category other
    than null, empty or ``all`` must equal the event category exactly.
    A search finds its events through a fixed part of its term or through its
    category, whichever fewer events have. Equal searches are matched once.
    """
    cat = F.col("category")
    asked = searches.select(
        "search_id", F.lower(F.coalesce(F.col("q"), F.lit(""))).alias("term"),
        F.when(cat.isNotNull() & ~cat.isin("", "all"), cat).alias("only"))
    fixed = term_pieces(F.split("term", "[%_]"))
    terms = asked.select("term", "only").distinct().withColumn(
        "pieces", F.when(F.col("only").isNull(), fixed).otherwise(F.array_append(fixed, attribute(F.col("only")))))

    fields = [F.lower(c) for c in ("title", "location", "category")]
    ev = materialize(events_with_counts(t, active_events(t)).select(
        "event_id", "event_date", "event_time", "seats_total", "seats_available", "category",
        *[c.alias(f"field_{k}") for k, c in enumerate(fields)],
        F.array_append(text_pieces(*fields), attribute(cat)).alias("pieces")), "listed")

    term = F.col("term")
    hit = (term == "") | like_contains(F.col("field_0"), term) | like_contains(F.col("field_1"), term) | like_contains(F.col("field_2"), term)
    found = candidates(ev, terms).filter(F.coalesce(F.col("only") == cat, F.col("only").isNull()) & hit)
    matched = found.join(asked, found["term"].eqNullSafe(asked["term"]) & found["only"].eqNullSafe(asked["only"])).select(
        "search_id", "event_id", "event_date", "event_time", "seats_total", "seats_available")
    # ranking reads its input several times; the text match runs once
    matched = event_listing_position(materialize(matched, "matches"), partition=["search_id"])
    return matched.select("search_id", "event_id", "seats_total", "seats_available",
                          badge("seats_available").alias("badge"),
                          F.col("position").cast("int"))


def event_occupancy(t: Tables) -> DataFrame:
    """Admin overview: every event with total, available and reserved seats."""
    ev = event_listing_position(events_with_counts(t))
    return ev.select("event_id", "status", "seats_total", "seats_available", "seats_reserved",
                     F.col("position").cast("int"))


def classify_availability(t: Tables) -> DataFrame:
    """Availability badge and whether the event can be booked now."""
    ev = events_with_counts(t)
    return ev.select(
        "event_id", "seats_available", badge("seats_available").alias("badge"),
        ((F.col("status") == ACTIVE) & (F.col("seats_available") >= 1)).alias("can_reserve"))


def sold_out_candidates(t: Tables) -> DataFrame:
    """Active events that have seats but none available."""
    ev = events_with_counts(t, active_events(t))
    return ev.filter((F.col("seats_total") > 0) & (F.col("seats_available") == 0)).select(
        "event_id", "seats_total", "seats_reserved", "seats_blocked")


def listing_labels(t: Tables) -> DataFrame:
    """Display labels of the public catalogue: price, date, free/total, title."""
    ev = events_with_counts(t, active_events(t))
    return ev.select(
        "event_id",
        money_label("price").alias("price_label"),
        date_pl("event_date").alias("date_label"),
        F.concat_ws("/", F.col("seats_available").cast("string"),
                    F.col("seats_total").cast("string")).alias("seats_label"),
        F.when(F.col("title").isNull() | (F.col("title") == ""), F.lit("-"))
        .otherwise(F.col("title")).alias("title_label"))


# Venue drawings: (substring of the lower-cased category, layout type, layout name),
# tried in this order; a template containing "concert" also selects the concert hall.
VENUE_RULES = [
    ("sport", "sport", "Układ sportowy"),
    ("konferencja", "conference", "Układ konferencyjny"),
    ("warsztat", "workshop", "Układ warsztatowy"),
    ("teatr", "theatre", "Układ teatralny"),
]
CONCERT_LAYOUT = ("concert", "Układ koncertowy")
DEFAULT_LAYOUT = ("concert", "Układ standardowy")


def venue_columns(category: str = "category", template: str = "template"):
    """(layout_type, layout_name) columns chosen from category and template."""
    c = F.lower(F.col(category))
    tpl = F.lower(F.col(template))
    concert = tpl.contains("concert") | c.contains("koncert")
    kind = F.when(concert, F.lit(CONCERT_LAYOUT[0])).otherwise(F.lit(DEFAULT_LAYOUT[0]))
    name = F.when(concert, F.lit(CONCERT_LAYOUT[1])).otherwise(F.lit(DEFAULT_LAYOUT[1]))
    for needle, k, n in reversed(VENUE_RULES):
        kind = F.when(c.contains(needle), F.lit(k)).otherwise(kind)
        name = F.when(c.contains(needle), F.lit(n)).otherwise(name)
    return kind, name


def classify_venues(events: DataFrame) -> DataFrame:
    """Venue drawing for every event."""
    kind, name = venue_columns()
    return events.select(F.col("id").alias("event_id"), kind.alias("layout_type"),
                         name.alias("layout_name"))


def expected_seats(rows: str = "rows_count", per_row: str = "seats_per_row"):
    r, p = F.col(rows), F.col(per_row)
    return F.when((r >= 1) & (p >= 1), r.cast("bigint") * p.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def event_layout_mismatch(t: Tables) -> DataFrame:
    """Events whose seat rows disagree with rows_count x seats_per_row."""
    ev = events_with_counts(t).withColumn("expected_seats", expected_seats())
    return ev.filter(F.col("expected_seats") != F.col("seats_total")).select(
        "event_id", "rows_count", "seats_per_row", "expected_seats",
        F.col("seats_total").alias("actual_seats"))


# Expected result of event_catalog in DuckDB SQL over the tables as views.
EVENT_CATALOG_SQL = """
SELECT e.id AS event_id, e.title, e.event_date, e.event_time, e.location, e.price,
       COALESCE(c.n, 0) AS seats_total, COALESCE(c.a, 0) AS seats_available,
       CAST(ROW_NUMBER() OVER (ORDER BY e.event_date, e.event_time, e.id) AS INTEGER) AS position
FROM show_events e
LEFT JOIN (SELECT event_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'available') AS a
           FROM seats GROUP BY event_id) c ON c.event_id = e.id
WHERE e.status = 'active'
"""

_SEAT_COUNTS_SQL = """
SELECT event_id, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE status = 'available') AS a,
       COUNT(*) FILTER (WHERE status = 'reserved') AS r,
       COUNT(*) FILTER (WHERE status = 'blocked') AS b
FROM seats GROUP BY event_id
"""

# Expected result of catalog_search.
CATALOG_SEARCH_SQL = f"""
WITH c AS ({_SEAT_COUNTS_SQL}),
e AS (SELECT e.*, COALESCE(c.n, 0) AS n, COALESCE(c.a, 0) AS a
      FROM show_events e LEFT JOIN c ON c.event_id = e.id WHERE e.status = 'active'),
s AS (SELECT search_id, lower(COALESCE(q, '')) AS t, category AS cat FROM catalog_searches),
m AS (SELECT s.search_id, e.id AS event_id, e.n, e.a, e.event_date, e.event_time
      FROM s JOIN e ON (s.t = '' OR lower(e.title) LIKE '%' || s.t || '%'
                        OR lower(e.location) LIKE '%' || s.t || '%'
                        OR lower(e.category) LIKE '%' || s.t || '%')
                   AND (s.cat IS NULL OR s.cat = '' OR s.cat = 'all' OR e.category = s.cat))
SELECT search_id, event_id, n AS seats_total, a AS seats_available,
       CASE WHEN a = 0 THEN 'bad' WHEN a <= 4 THEN 'warn' ELSE 'ok' END AS badge,
       CAST(ROW_NUMBER() OVER (PARTITION BY search_id ORDER BY event_date, event_time, event_id) AS INTEGER) AS position
FROM m
"""

# Expected result of event_occupancy.
EVENT_OCCUPANCY_SQL = f"""
WITH c AS ({_SEAT_COUNTS_SQL})
SELECT e.id AS event_id, e.status, COALESCE(c.n, 0) AS seats_total, COALESCE(c.a, 0) AS seats_available,
       COALESCE(c.r, 0) AS seats_reserved,
       CAST(ROW_NUMBER() OVER (ORDER BY e.event_date, e.event_time, e.id) AS INTEGER) AS position
FROM show_events e LEFT JOIN c ON c.event_id = e.id
"""

# Expected result of classify_availability.
CLASSIFY_AVAILABILITY_SQL = f"""
WITH c AS ({_SEAT_COUNTS_SQL})
SELECT e.id AS event_id, COALESCE(c.a, 0) AS seats_available,
       CASE WHEN COALESCE(c.a, 0) = 0 THEN 'bad' WHEN c.a <= 4 THEN 'warn' ELSE 'ok' END AS badge,
       (e.status = 'active' AND COALESCE(c.a, 0) >= 1) AS can_reserve
FROM show_events e LEFT JOIN c ON c.event_id = e.id
"""

# Expected result of sold_out_candidates.
SOLD_OUT_CANDIDATES_SQL = f"""
WITH c AS ({_SEAT_COUNTS_SQL})
SELECT e.id AS event_id, c.n AS seats_total, c.r AS seats_reserved, c.b AS seats_blocked
FROM show_events e JOIN c ON c.event_id = e.id
WHERE e.status = 'active' AND c.n > 0 AND c.a = 0
"""

# Expected result of listing_labels.
LISTING_LABELS_SQL = f"""
WITH c AS ({_SEAT_COUNTS_SQL})
SELECT e.id AS event_id,
       CASE WHEN e.price = 0 THEN 'Darmowe'
            ELSE replace(CAST(CAST(e.price AS DECIMAL(18, 2)) AS VARCHAR), '.', ',') || ' zł' END AS price_label,
       CAST(day(e.event_date) AS VARCHAR) || ' ' ||
       (['stycznia', 'lutego', 'marca', 'kwietnia', 'maja', 'czerwca', 'lipca', 'sierpnia',
         'września', 'października', 'listopada', 'grudnia'])[month(e.event_date)] || ' ' ||
       lpad(CAST(year(e.event_date) AS VARCHAR), 4, '0') AS date_label,
       CAST(COALESCE(c.a, 0) AS VARCHAR) || '/' || CAST(COALESCE(c.n, 0) AS VARCHAR) AS seats_label,
       CASE WHEN e.title IS NULL OR e.title = '' THEN '-' ELSE e.title END AS title_label
FROM show_events e LEFT JOIN c ON c.event_id = e.id
WHERE e.status = 'active'
"""

# Expected result of classify_venues.
CLASSIFY_VENUES_SQL = """
SELECT id AS event_id,
  CASE WHEN contains(lower(category), 'sport') THEN 'sport'
       WHEN contains(lower(category), 'konferencja') THEN 'conference'
       WHEN contains(lower(category), 'warsztat') THEN 'workshop'
       WHEN contains(lower(category), 'teatr') THEN 'theatre'
       ELSE 'concert' END AS layout_type,
  CASE WHEN contains(lower(category), 'sport') THEN 'Układ sportowy'
       WHEN contains(lower(category), 'konferencja') THEN 'Układ konferencyjny'
       WHEN contains(lower(category), 'warsztat') THEN 'Układ warsztatowy'
       WHEN contains(lower(category), 'teatr') THEN 'Układ teatralny'
       WHEN contains(lower(template), 'concert') OR contains(lower(category), 'koncert') THEN 'Układ koncertowy'
       ELSE 'Układ standardowy' END AS layout_name
FROM show_events
"""

# Expected result of event_layout_mismatch.
EVENT_LAYOUT_MISMATCH_SQL = f"""
WITH c AS ({_SEAT_COUNTS_SQL}),
x AS (SELECT e.id AS event_id, e.rows_count, e.seats_per_row,
             CASE WHEN e.rows_count >= 1 AND e.seats_per_row >= 1
                  THEN CAST(e.rows_count AS BIGINT) * e.seats_per_row ELSE 0 END AS expected_seats,
             COALESCE(c.n, 0) AS actual_seats
      FROM show_events e LEFT JOIN c ON c.event_id = e.id)
SELECT * FROM x WHERE expected_seats <> actual_seats
"""
