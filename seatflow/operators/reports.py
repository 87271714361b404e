"""Reservation reports: ticket lines, the admin ledger, nested tickets,
lookups, revenue, customer and timeline summaries, and display labels.

Per-reservation seat figures are aggregated from links and seats first
(``reservation_seat_totals``), and only then joined to reservations and
events, so every join past the first sees one row per reservation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatflow.functions.ranking import newest_first_position, ranked
from seatflow.functions.seatmap import ticket_key
from seatflow.functions.text import money_label, seat_code, seat_line, utrim
from seatflow.operators.catalog import seat_counts
from seatflow.operators.text_search import candidates, term_pieces, text_pieces
from seatflow.schemas import MONEY, MONEY_SUM
from seatflow.session import materialize
from seatflow.sources.tables import Tables, large

CONTACT = ["reservation_code", "first_name", "last_name", "email", "phone", "status", "created_at"]


def _event_fields():
    return [F.col("title").alias("event_title"), "event_date", "event_time", "location"]

TICKET_SEAT = T.StructType([
    T.StructField("seat_id", T.LongType()), T.StructField("row_label", T.StringType()),
    T.StructField("seat_number", T.IntegerType()), T.StructField("sector", T.StringType()),
    T.StructField("price", MONEY), T.StructField("seat_type", T.StringType()),
])


def _events_renamed(t: Tables) -> DataFrame:
    return t.events.select(F.col("id").alias("event_id"), *_event_fields())


def linked_seats(t: Tables) -> DataFrame:
    """Links whose seat exists, with the seat as it is now."""
    seats = t.seats.select(F.col("id").alias("seat_id"), "row_label", "seat_number", "sector",
                           "price", "seat_type", F.col("event_id").alias("seat_event_id"))
    return t.links.select(F.col("id").alias("link_id"), "reservation_id", "seat_id").join(large(seats), "seat_id")


def reservation_lines(t: Tables) -> DataFrame:
    """One line per link whose reservation, the reservation's event and the
    seat all exist; any reservation status; current seat prices."""
    res = t.reservations.select(F.col("id").alias("reservation_id"), "event_id", *CONTACT)
    lines = linked_seats(t).join(res, "reservation_id").join(_events_renamed(t), "event_id")
    return lines.select("link_id", "reservation_id", *CONTACT, "event_title", "event_date",
                        "event_time", "location", "seat_id", "row_label", "seat_number",
                        "sector", "price", "seat_type")


def reservation_seat_totals(t: Tables) -> DataFrame:
    """Per reservation id: number of linked existing seats, their exact price
    sum, the ``sector-row-number`` labels by link id, and the ticket seats."""
    ls = linked_seats(t)
    label = F.struct(F.col("link_id").alias("k"), seat_code("sector", "row_label", "seat_number").alias("v"))
    seat = F.struct(ticket_key().alias("k"),
                    F.struct(*[F.col(f.name) for f in TICKET_SEAT.fields]).alias("v"))
    agg = ls.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("seats_count"),
        F.sum("price").cast(MONEY_SUM).alias("total_price"),
        F.array_sort(F.collect_list(label)).alias("_labels"),
        F.array_sort(F.collect_list(seat)).alias("_seats"))
    return agg.select(
        "reservation_id", "seats_count", "total_price",
        F.array_join(F.transform("_labels", lambda x: x["v"]), ", ").alias("seats_label"),
        F.transform("_seats", lambda x: x["v"]).alias("seats"))


def _with_reservations(t: Tables, reservations: DataFrame, few: bool = False) -> Tables:
    """The tables cut down to some reservations and their links, so that nothing
    is totalled for the others. ``few`` of them may be copied to all tasks."""
    ids = reservations.select(F.col("id").alias("reservation_id"))
    ids = ids if few else large(ids)
    return t.replace(reservations=reservations.select(*t.reservations.columns),
                     links=t.links.join(ids, "reservation_id", "left_semi").select(*t.links.columns))


def ledger_rows(t: Tables) -> DataFrame:
    """Reservations with at least one line, with event fields and seat totals."""
    res = t.reservations.select(F.col("id").alias("reservation_id"), "event_id", *CONTACT)
    return (res.join(_events_renamed(t), "event_id")
            .join(reservation_seat_totals(t), "reservation_id"))


def reservation_ledger(t: Tables) -> DataFrame:
    """Admin ledger, one row per reservation, newest first."""
    led = newest_first_position(ledger_rows(t))
    return led.select("reservation_id", *CONTACT, "event_title", "event_date", "event_time",
                      "location", "seats_count", "total_price", "seats_label",
                      F.col("position").cast("bigint"))


def reservation_tickets(t: Tables) -> DataFrame:
    """Nested ticket per reservation: header, seats in ticket order, count, total."""
    return ledger_rows(t).select(
        "reservation_id", *CONTACT, "event_title", "event_date", "event_time", "location",
        "seats", F.size("seats").cast("int").alias("seats_count"), "total_price")


def ticket_lookup(t: Tables, typed_codes: DataFrame) -> DataFrame:
    """Resolve codes as customers typed them (column ``code``): trimmed of
    Unicode white space and upper-cased, then matched exactly; a ticket needs
    at least one line."""
    codes = typed_codes.select("code").filter(F.col("code").isNotNull()).distinct() \
        .withColumn("norm", F.upper(utrim("code")))
    wanted = t.reservations.join(large(codes.select(F.col("norm").alias("reservation_code")).distinct()), "reservation_code", "left_semi")
    led = ledger_rows(_with_reservations(t, wanted)).select(F.col("reservation_code").alias("norm"), "reservation_id",
                                "status", "seats_count", "total_price")
    out = codes.join(led, "norm", "left")
    return out.select("code", F.col("reservation_id").isNotNull().alias("found"), "reservation_id",
                      "status", "seats_count", "total_price")


def codes_not_found(lookups: DataFrame) -> DataFrame:
    return lookups.filter(~F.col("found")).select("code")


def search_reservations(t: Tables, q: str) -> DataFrame:
    """Ledger reservations whose 'first last email title' text contains ``q``
    literally, both lower-cased; a match may span fields."""
    led = ledger_rows(t)
    text = F.lower(F.concat_ws(" ", "first_name", "last_name", "email", "event_title"))
    return led.filter(text.contains(F.lower(F.lit(q)))).select("reservation_id")


def ledger_search_terms(t: Tables, searches: DataFrame) -> DataFrame:
    """``search_reservations`` for a stored list of texts (search_id, q) of any
    length: every match with its position in the search, newest first. A null text
    counts as empty and matches everything. Equal texts are searched once."""
    asked = searches.select("search_id", F.lower(F.coalesce("q", F.lit(""))).alias("term"))
    terms = asked.select("term").distinct().withColumn("pieces", term_pieces(F.array("term")))
    text = F.lower(F.concat_ws(" ", "first_name", "last_name", "email", "event_title"))
    led = materialize(ledger_rows(t).select("reservation_id", "created_at", text.alias("_text")), "ledger-texts")
    found = candidates(led.withColumn("pieces", text_pieces(F.col("_text"))), terms).filter(F.col("_text").contains(F.col("term")))
    found = found.join(asked, "term").select("search_id", "reservation_id", "created_at")
    return ranked(found, [("created_at", False), ("reservation_id", False)], ["search_id"]) \
        .select("search_id", "reservation_id", F.col("position").cast("bigint"))


def cancelled_event_refunds(t: Tables) -> DataFrame:
    """Per cancelled event and customer (trimmed, lower-cased email) with active
    reservations: their codes, seats and the seats' current prices to repay;
    name and phone come from the newest of these reservations."""
    events = t.events.filter(F.col("status") == "cancelled").select(F.col("id").alias("event_id")).distinct()
    held = t.reservations.filter(F.col("status") == "active").join(events, "event_id", "left_semi") \
        .withColumnRenamed("id", "reservation_id").withColumn("email_key", F.lower(utrim("email")))
    prices = t.seats.select(F.col("id").alias("seat_id"), "price")
    paid = t.links.select("reservation_id", "seat_id").join(held.select("reservation_id"), "reservation_id", "left_semi") \
        .join(large(prices), "seat_id").groupBy("reservation_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"))
    newest = F.max_by(F.struct("first_name", "last_name", "phone"), "reservation_id")
    return held.join(paid, "reservation_id", "left").groupBy("event_id", "email_key").agg(
        newest.alias("who"), F.array_sort(F.collect_list("reservation_code")).alias("reservation_codes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_SUM).alias("refund")) \
        .select("event_id", "email_key", "who.*", "reservation_codes", "seats", "refund")


def recent_reservations(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` newest ledger rows (ties in the same second: higher id first).

    Nearly every reservation is in the ledger, so the newest ones are looked at
    first. Only if too few of them are, for lack of an event or a seat, the search
    widens."""
    newest = [F.col("created_at").desc(), F.col("id").desc()]
    order = [F.col("created_at").desc(), F.col("reservation_id").desc()]
    looked_at, seen = 20 * k, 0
    while True:
        some = materialize(t.reservations.orderBy(*newest).limit(looked_at), "newest")
        top, found = materialize(ledger_rows(_with_reservations(t, some, few=True)).select("reservation_id", "reservation_code", "created_at")
                                 .orderBy(*order).limit(k), "recent", n=F.count(F.lit(1)))
        before, seen = seen, some.count()
        if found["n"] == k or seen == before or seen < looked_at:
            return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
        looked_at *= 100


def dashboard_figures(t: Tables) -> DataFrame:
    """Five headline figures in exactly one row, also on empty input. The
    three sources are tagged, unioned and reduced by one global aggregation."""
    zero = F.lit(0).cast("bigint")
    no_money = F.lit(0).cast(MONEY_SUM)
    ev = t.events.select(F.lit(1).cast("bigint").alias("e"),
                         (F.col("status") == "active").cast("bigint").alias("a"),
                         zero.alias("r"), zero.alias("f"), no_money.alias("m"))
    led = ledger_rows(t).select(zero.alias("e"), zero.alias("a"), F.lit(1).cast("bigint").alias("r"),
                                zero.alias("f"),
                                F.when(F.col("status") == "active", F.col("total_price"))
                                .otherwise(no_money).alias("m"))
    free = t.seats.filter(F.col("status") == "available") \
        .join(t.events.select(F.col("id").alias("event_id")), "event_id", "left_semi") \
        .select(zero.alias("e"), zero.alias("a"), zero.alias("r"), F.lit(1).cast("bigint").alias("f"),
                no_money.alias("m"))
    allrows = ev.unionByName(led).unionByName(free)
    return allrows.agg(
        F.coalesce(F.sum("e"), zero).alias("events_total"),
        F.coalesce(F.sum("a"), zero).alias("events_active"),
        F.coalesce(F.sum("r"), zero).alias("reservations_total"),
        F.coalesce(F.sum("f"), zero).alias("seats_free"),
        F.coalesce(F.sum("m"), no_money).cast(MONEY_SUM).alias("revenue"))


def basket_quotes(seats: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count, seat lines in seat-map order and total of every basket. Only
    seats of the basket's event count; repeats count once; status is ignored."""
    items = baskets.select("basket_id", "event_id",
                           F.explode(F.array_distinct("seat_ids")).alias("seat_id")) \
        .filter(F.col("seat_id").isNotNull())
    s = seats.select(F.col("id").alias("seat_id"), "event_id", "sector", "row_label", "seat_number", "price")
    hit = items.join(s, ["seat_id", "event_id"])
    entry = F.struct(F.struct(F.length("row_label").alias("a"), F.col("row_label").alias("b"),
                              F.col("seat_number").alias("c"), F.col("seat_id").alias("d")).alias("k"),
                     seat_line("sector", "row_label", "seat_number").alias("v"))
    agg = hit.groupBy("basket_id").agg(
        F.count(F.lit(1)).alias("seats_count"), F.sum("price").cast(MONEY_SUM).alias("total_price"),
        F.array_sort(F.collect_list(entry)).alias("_l"))
    out = baskets.select("basket_id").join(agg, "basket_id", "left")
    return out.select(
        "basket_id", F.coalesce("seats_count", F.lit(0).cast("bigint")).alias("seats_count"),
        F.coalesce("total_price", F.lit(0).cast(MONEY_SUM)).alias("total_price"),
        F.coalesce(F.transform("_l", lambda x: x["v"]), F.array().cast("array<string>")).alias("labels"))


def ledger_labels(t: Tables) -> DataFrame:
    """Display fields of the admin ledger table."""
    led = ledger_rows(t)
    return led.select(
        "reservation_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        money_label("total_price").alias("total_label"),
        (F.col("status") == "active").alias("can_cancel"),
        F.when(F.col("seats_label").isNull() | (F.col("seats_label") == ""), F.lit("-"))
        .otherwise(F.col("seats_label")).alias("seats_label"))


def ticket_labels(t: Tables) -> DataFrame:
    """Printable seat lines per ticket line, numbered in ticket order."""
    lines = reservation_lines(t)
    w = Window.partitionBy("reservation_id").orderBy("row_label", "seat_number", "seat_id")
    return lines.select(
        "link_id", "reservation_id", F.row_number().over(w).cast("int").alias("line_no"),
        seat_line("sector", "row_label", "seat_number").alias("seat_line"),
        F.concat(F.col("row_label"), F.col("seat_number").cast("string")).alias("short_label"),
        money_label("price").alias("price_label"))


def attendee_manifest(t: Tables) -> DataFrame:
    """Door list: seats held by active reservations, in seat-map order per event."""
    res = t.reservations.filter(F.col("status") == "active") \
        .select(F.col("id").alias("reservation_id"), "event_id", "reservation_code", "first_name", "last_name")
    lines = linked_seats(t).join(res, "reservation_id") \
        .join(t.events.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    w = Window.partitionBy("event_id").orderBy(F.length("row_label"), "row_label", "seat_number",
                                               "seat_id", "link_id")
    return lines.select(
        "link_id", "event_id", "reservation_code",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("holder"),
        seat_code("sector", "row_label", "seat_number").alias("seat_label"),
        F.row_number().over(w).cast("bigint").alias("position"))


def seat_link_history(t: Tables) -> DataFrame:
    """Per seat: every reservation that held it by link id, and the active
    reservation with the largest link id."""
    res = t.reservations.select(F.col("id").alias("reservation_id"), "status")
    seats = t.seats.select(F.col("id").alias("seat_id"))
    links = t.links.select(F.col("id").alias("link_id"), "reservation_id", "seat_id") \
        .join(large(res), "reservation_id").join(large(seats), "seat_id", "left_semi")
    agg = links.groupBy("seat_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.array_sort(F.collect_list(F.struct("link_id", "reservation_id"))).alias("_h"),
        F.max_by("reservation_id", F.when(F.col("status") == "active", F.col("link_id"))).alias("current_holder"))
    return agg.select("seat_id", "links", F.transform("_h", lambda x: x["reservation_id"]).alias("reservation_ids"),
                      "current_holder")


def _per_reservation(t: Tables) -> DataFrame:
    """Reservations with their line figures; reservations without lines get 0."""
    res = t.reservations.select(F.col("id").alias("reservation_id"), "event_id", "status", "email", "created_at")
    totals = reservation_seat_totals(t).select("reservation_id", "seats_count", "total_price")
    return res.join(large(totals), "reservation_id", "left")


def _event_sales(t: Tables) -> DataFrame:
    pr = _per_reservation(t).filter(F.col("seats_count").isNotNull())
    active = F.col("status") == "active"
    return pr.groupBy("event_id").agg(
        F.count_if(active).alias("reservations_active"),
        F.count_if(F.col("status") == "cancelled").alias("reservations_cancelled"),
        F.sum(F.when(active, F.col("seats_count")).otherwise(0)).cast("bigint").alias("seats_sold"),
        F.sum(F.when(active, F.col("total_price"))).cast(MONEY_SUM).alias("revenue"))


def event_revenue(t: Tables) -> DataFrame:
    """Per event: reservations by status, seats sold and active revenue."""
    ev = t.events.select(F.col("id").alias("event_id"))
    out = ev.join(_event_sales(t), "event_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("event_id",
                      F.coalesce("reservations_active", zero).alias("reservations_active"),
                      F.coalesce("reservations_cancelled", zero).alias("reservations_cancelled"),
                      F.coalesce("seats_sold", zero).alias("seats_sold"),
                      F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue"))


def category_summary(t: Tables) -> DataFrame:
    """Per stored category: events, active events, seats, free seats, revenue."""
    ev = t.events.select(F.col("id").alias("event_id"), "category", "status")
    per_event = ev.join(seat_counts(t.seats), "event_id", "left") \
        .join(_event_sales(t).select("event_id", "revenue"), "event_id", "left")
    zero = F.lit(0).cast("bigint")
    return per_event.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == "active").alias("events_active"),
        F.coalesce(F.sum("seats_total"), zero).cast("bigint").alias("seats_total"),
        F.coalesce(F.sum("seats_available"), zero).cast("bigint").alias("seats_available"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def customer_bookings(t: Tables) -> DataFrame:
    """Per customer (trimmed, lower-cased email): reservations, active ones,
    seats held by active ones, amount due and first and last booking time."""
    pr = _per_reservation(t).withColumn("email_key", F.lower(utrim("email")))
    active = F.col("status") == "active"
    return pr.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.count_if(active).alias("active"),
        F.coalesce(F.sum(F.when(active, F.col("seats_count"))), F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce(F.sum(F.when(active, F.col("total_price"))), F.lit(0)).cast(MONEY_SUM).alias("amount"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))


def event_sales_timeline(t: Tables) -> DataFrame:
    """Reservations and seats booked per event and day, with a running total."""
    pr = _per_reservation(t).withColumn("day", F.to_date("created_at"))
    n = F.coalesce(F.col("seats_count"), F.lit(0))
    daily = pr.groupBy("event_id", "day").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.sum(n).cast("bigint").alias("seats"),
        F.sum(F.when(F.col("status") == "active", n).otherwise(0)).cast("bigint").alias("still_active"))
    w = Window.partitionBy("event_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("seats_to_date", F.sum("seats").over(w).cast("bigint"))


# Unicode white space at either end of a text, as a DuckDB regular expression.
_EDGE_SPACE_SQL = r"'^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$'"

_LINES_SQL = """
lines AS (SELECT l.id AS link_id, r.id AS reservation_id, r.reservation_code, r.first_name, r.last_name,
                 r.email, r.phone, r.status, r.created_at, e.title AS event_title, e.event_date, e.event_time,
                 e.location, s.id AS seat_id, s.row_label, s.seat_number, s.sector, s.price, s.seat_type,
                 r.event_id
          FROM reservation_seats l JOIN reservations r ON r.id = l.reservation_id
          JOIN show_events e ON e.id = r.event_id JOIN seats s ON s.id = l.seat_id)
"""

_LEDGER_SQL = _LINES_SQL + """,
ledger AS (SELECT reservation_id, reservation_code, first_name, last_name, email, phone, status, created_at,
                  event_title, event_date, event_time, location, count(*) AS seats_count,
                  CAST(sum(price) AS DECIMAL(18, 2)) AS total_price,
                  string_agg(sector || '-' || row_label || '-' || CAST(seat_number AS VARCHAR), ', ' ORDER BY link_id) AS seats_label,
                  list({'seat_id': seat_id, 'row_label': row_label, 'seat_number': seat_number, 'sector': sector,
                        'price': price, 'seat_type': seat_type} ORDER BY row_label, seat_number, seat_id) AS seats
           FROM lines
           GROUP BY reservation_id, reservation_code, first_name, last_name, email, phone, status, created_at,
                    event_title, event_date, event_time, location)
"""

# Expected result of reservation_lines.
RESERVATION_LINES_SQL = f"""
WITH {_LINES_SQL}
SELECT link_id, reservation_id, reservation_code, first_name, last_name, email, phone, status, created_at,
       event_title, event_date, event_time, location, seat_id, row_label, seat_number, sector, price, seat_type
FROM lines
"""

# Expected result of reservation_ledger.
RESERVATION_LEDGER_SQL = f"""
WITH {_LEDGER_SQL}
SELECT reservation_id, reservation_code, first_name, last_name, email, phone, status, created_at, event_title,
       event_date, event_time, location, seats_count, total_price, seats_label,
       row_number() OVER (ORDER BY created_at DESC, reservation_id DESC) AS position
FROM ledger
"""

# Expected result of reservation_tickets.
RESERVATION_TICKETS_SQL = f"""
WITH {_LEDGER_SQL}
SELECT reservation_id, reservation_code, first_name, last_name, email, phone, status, created_at, event_title,
       event_date, event_time, location, seats, CAST(seats_count AS INTEGER) AS seats_count, total_price
FROM ledger
"""

# Expected result of ticket_lookup.
TICKET_LOOKUP_SQL = f"""
WITH {_LEDGER_SQL},
codes AS (SELECT DISTINCT reservation_code AS code FROM cancel_requests WHERE reservation_code IS NOT NULL)
SELECT c.code, l.reservation_id IS NOT NULL AS found, l.reservation_id, l.status, l.seats_count, l.total_price
FROM codes c LEFT JOIN ledger l ON l.reservation_code = upper(regexp_replace(c.code, {_EDGE_SPACE_SQL}, '', 'g'))
"""

# Expected result of search_reservations for the text 'ka a'.
SEARCH_RESERVATIONS_SQL = f"""
WITH {_LEDGER_SQL}
SELECT reservation_id FROM ledger
WHERE contains(lower(first_name || ' ' || last_name || ' ' || email || ' ' || event_title), lower('ka a'))
"""

# Expected result of recent_reservations.
RECENT_RESERVATIONS_SQL = f"""
WITH {_LEDGER_SQL}
SELECT reservation_id, reservation_code, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC, reservation_id DESC) AS INTEGER) AS position
FROM ledger ORDER BY created_at DESC, reservation_id DESC LIMIT 5
"""

# Expected result of dashboard_figures.
DASHBOARD_FIGURES_SQL = f"""
WITH {_LEDGER_SQL}
SELECT (SELECT count(*) FROM show_events) AS events_total,
       (SELECT count(*) FROM show_events WHERE status = 'active') AS events_active,
       (SELECT count(*) FROM ledger) AS reservations_total,
       (SELECT count(*) FROM seats WHERE status = 'available' AND event_id IN (SELECT id FROM show_events)) AS seats_free,
       (SELECT CAST(COALESCE(sum(total_price), 0) AS DECIMAL(18, 2)) FROM ledger WHERE status = 'active') AS revenue
"""

# Expected result of basket_quotes.
BASKET_QUOTES_SQL = """
WITH items AS (SELECT basket_id, event_id, unnest(list_distinct(seat_ids)) AS seat_id FROM baskets),
hit AS (SELECT i.basket_id, s.* FROM items i JOIN seats s ON s.id = i.seat_id AND s.event_id = i.event_id),
agg AS (SELECT basket_id, count(*) AS n, CAST(sum(price) AS DECIMAL(18, 2)) AS total,
               list('Sektor ' || sector || ', rząd ' || row_label || ', miejsce ' || CAST(seat_number AS VARCHAR)
                    ORDER BY length(row_label), row_label, seat_number, id) AS labels
        FROM hit GROUP BY basket_id)
SELECT b.basket_id, COALESCE(agg.n, 0) AS seats_count, COALESCE(agg.total, CAST(0 AS DECIMAL(18, 2))) AS total_price,
       COALESCE(agg.labels, []) AS labels
FROM baskets b LEFT JOIN agg ON agg.basket_id = b.basket_id
"""

# Expected result of ledger_labels.
LEDGER_LABELS_SQL = f"""
WITH {_LEDGER_SQL}
SELECT reservation_id, first_name || ' ' || last_name AS full_name,
       CASE WHEN total_price = 0 THEN 'Darmowe' ELSE replace(CAST(total_price AS VARCHAR), '.', ',') || ' zł' END AS total_label,
       status = 'active' AS can_cancel,
       CASE WHEN seats_label IS NULL OR seats_label = '' THEN '-' ELSE seats_label END AS seats_label
FROM ledger
"""

# Expected result of ticket_labels.
TICKET_LABELS_SQL = f"""
WITH {_LINES_SQL}
SELECT link_id, reservation_id,
       CAST(row_number() OVER (PARTITION BY reservation_id ORDER BY row_label, seat_number, seat_id) AS INTEGER) AS line_no,
       'Sektor ' || sector || ', rząd ' || row_label || ', miejsce ' || CAST(seat_number AS VARCHAR) AS seat_line,
       row_label || CAST(seat_number AS VARCHAR) AS short_label,
       CASE WHEN price = 0 THEN 'Darmowe'
            ELSE replace(CAST(CAST(price AS DECIMAL(18, 2)) AS VARCHAR), '.', ',') || ' zł' END AS price_label
FROM lines
"""

# Expected result of attendee_manifest.
ATTENDEE_MANIFEST_SQL = f"""
WITH {_LINES_SQL}
SELECT link_id, event_id, reservation_code, first_name || ' ' || last_name AS holder,
       sector || '-' || row_label || '-' || CAST(seat_number AS VARCHAR) AS seat_label,
       row_number() OVER (PARTITION BY event_id ORDER BY length(row_label), row_label, seat_number, seat_id, link_id) AS position
FROM lines WHERE status = 'active'
"""

# Expected result of seat_link_history.
SEAT_LINK_HISTORY_SQL = """
WITH l AS (SELECT l.id AS link_id, l.seat_id, r.id AS reservation_id, r.status
           FROM reservation_seats l JOIN reservations r ON r.id = l.reservation_id
           WHERE l.seat_id IN (SELECT id FROM seats))
SELECT seat_id, count(*) AS links, list(reservation_id ORDER BY link_id) AS reservation_ids,
       arg_max(reservation_id, link_id) FILTER (WHERE status = 'active') AS current_holder
FROM l GROUP BY seat_id
"""

_PER_RESERVATION_SQL = """
tot AS (SELECT l.reservation_id, count(*) AS n, sum(s.price) AS amount
        FROM reservation_seats l JOIN seats s ON s.id = l.seat_id GROUP BY l.reservation_id),
pr AS (SELECT r.*, tot.n, tot.amount FROM reservations r LEFT JOIN tot ON tot.reservation_id = r.id),
sales AS (SELECT event_id, count(*) FILTER (WHERE status = 'active') AS ra,
                 count(*) FILTER (WHERE status = 'cancelled') AS rc,
                 COALESCE(sum(n) FILTER (WHERE status = 'active'), 0) AS sold,
                 COALESCE(sum(amount) FILTER (WHERE status = 'active'), 0) AS revenue
          FROM pr WHERE n IS NOT NULL GROUP BY event_id)
"""

# Expected result of event_revenue.
EVENT_REVENUE_SQL = f"""
WITH {_PER_RESERVATION_SQL}
SELECT e.id AS event_id, COALESCE(ra, 0) AS reservations_active, COALESCE(rc, 0) AS reservations_cancelled,
       COALESCE(sold, 0) AS seats_sold, CAST(COALESCE(revenue, 0) AS DECIMAL(18, 2)) AS revenue
FROM show_events e LEFT JOIN sales ON sales.event_id = e.id
"""

# Expected result of category_summary.
CATEGORY_SUMMARY_SQL = f"""
WITH {_PER_RESERVATION_SQL},
c AS (SELECT event_id, count(*) AS n, count(*) FILTER (WHERE status = 'available') AS a FROM seats GROUP BY event_id)
SELECT e.category, count(*) AS events, count(*) FILTER (WHERE e.status = 'active') AS events_active,
       COALESCE(sum(c.n), 0) AS seats_total, COALESCE(sum(c.a), 0) AS seats_available,
       CAST(COALESCE(sum(sales.revenue), 0) AS DECIMAL(18, 2)) AS revenue
FROM show_events e LEFT JOIN c ON c.event_id = e.id LEFT JOIN sales ON sales.event_id = e.id
GROUP BY e.category
"""

# Expected result of customer_bookings.
CUSTOMER_BOOKINGS_SQL = f"""
WITH {_PER_RESERVATION_SQL}
SELECT lower(regexp_replace(email, {_EDGE_SPACE_SQL}, '', 'g')) AS email_key, count(*) AS reservations,
       count(*) FILTER (WHERE status = 'active') AS active,
       COALESCE(sum(n) FILTER (WHERE status = 'active'), 0) AS seats,
       CAST(COALESCE(sum(amount) FILTER (WHERE status = 'active'), 0) AS DECIMAL(18, 2)) AS amount,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM pr GROUP BY 1
"""

# Expected result of event_sales_timeline.
EVENT_SALES_TIMELINE_SQL = f"""
WITH {_PER_RESERVATION_SQL},
d AS (SELECT event_id, CAST(created_at AS DATE) AS day, count(*) AS reservations, COALESCE(sum(n), 0) AS seats,
             COALESCE(sum(n) FILTER (WHERE status = 'active'), 0) AS still_active
      FROM pr GROUP BY event_id, CAST(created_at AS DATE))
SELECT event_id, day, reservations, seats, still_active,
       sum(seats) OVER (PARTITION BY event_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seats_to_date
FROM d
"""

# Expected result of ledger_search_terms.
LEDGER_SEARCH_TERMS_SQL = """
WITH led AS (SELECT r.id, r.created_at, lower(concat_ws(' ', r.first_name, r.last_name, r.email, e.title)) AS txt
             FROM reservations r JOIN show_events e ON e.id = r.event_id
             WHERE r.id IN (SELECT reservation_id FROM reservation_seats WHERE seat_id IN (SELECT id FROM seats)))
SELECT search_id, led.id AS reservation_id,
       row_number() OVER (PARTITION BY search_id ORDER BY led.created_at DESC, led.id DESC) AS position
FROM ledger_searches s JOIN led ON contains(led.txt, lower(COALESCE(s.q, '')))
"""

# Expected result of cancelled_event_refunds.
CANCELLED_EVENT_REFUNDS_SQL = r"""
WITH h AS (SELECT *, lower(regexp_replace(email, '^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g')) AS k
           FROM reservations WHERE status = 'active' AND event_id IN (SELECT id FROM show_events WHERE status = 'cancelled')),
p AS (SELECT l.reservation_id, count(*) AS n, sum(s.price) AS price FROM reservation_seats l JOIN seats s ON s.id = l.seat_id GROUP BY 1)
SELECT event_id, k AS email_key, arg_max(first_name, h.id) AS first_name, arg_max(last_name, h.id) AS last_name,
       arg_max(phone, h.id) AS phone, list_sort(list(reservation_code)) AS reservation_codes,
       CAST(COALESCE(sum(n), 0) AS BIGINT) AS seats, COALESCE(sum(p.price), 0) AS refund
FROM h LEFT JOIN p ON p.reservation_id = h.id GROUP BY event_id, k
"""
