"""Declared schemas of the snapshot tables, the command logs and the lookup
inputs. Tables are always read with these types, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOW_EVENTS = _schema(
    ("id", T.LongType()), ("title", T.StringType()), ("description", T.StringType()),
    ("category", T.StringType()), ("event_date", T.DateType()),
    ("event_time", T.StringType()), ("location", T.StringType()),
    ("address", T.StringType()), ("price", MONEY), ("image_url", T.StringType()),
    ("template", T.StringType()), ("status", T.StringType()),
    ("rows_count", T.IntegerType()), ("seats_per_row", T.IntegerType()),
    ("created_at", T.TimestampNTZType()),
)

SEATS = _schema(
    ("id", T.LongType()), ("event_id", T.LongType()), ("sector", T.StringType()),
    ("row_label", T.StringType()), ("seat_number", T.IntegerType()),
    ("seat_type", T.StringType()), ("price", MONEY), ("status", T.StringType()),
)

RESERVATIONS = _schema(
    ("id", T.LongType()), ("reservation_code", T.StringType()), ("event_id", T.LongType()),
    ("seat_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("email", T.StringType()), ("phone", T.StringType()), ("status", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

RESERVATION_SEATS = _schema(
    ("id", T.LongType()), ("reservation_id", T.LongType()), ("seat_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
)

BOOKING_REQUESTS = _schema(
    ("seq", T.LongType()), ("ts", T.TimestampNTZType()), ("event_id", T.LongType()),
    ("seat_ids", T.ArrayType(T.StringType())), ("seat_id", T.StringType()),
    ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("email", T.StringType()), ("phone", T.StringType()),
)

CANCEL_REQUESTS = _schema(
    ("seq", T.LongType()), ("ts", T.TimestampNTZType()), ("action", T.StringType()),
    ("reservation_code", T.StringType()),
)

NEW_BOOKING_CANCELS = _schema(
    ("seq", T.LongType()), ("ts", T.TimestampNTZType()), ("booking_seq", T.LongType()),
    ("action", T.StringType()),
)

ADMIN_COMMANDS = _schema(
    ("seq", T.LongType()), ("ts", T.TimestampNTZType()), ("kind", T.StringType()),
    ("target_id", T.LongType()), ("payload", T.StringType()),
)

NEW_EVENT_COMMANDS = _schema(
    ("seq", T.LongType()), ("ts", T.TimestampNTZType()), ("create_seq", T.LongType()), ("kind", T.StringType()),
    ("row_label", T.StringType()), ("seat_number", T.IntegerType()), ("payload", T.StringType()),
)

BASKETS = _schema(
    ("basket_id", T.LongType()), ("event_id", T.LongType()),
    ("seat_ids", T.ArrayType(T.LongType())),
)

SEAT_RULES = _schema(
    ("rule_id", T.LongType()), ("event_id", T.LongType()), ("priority", T.IntegerType()),
    ("row_from", T.IntegerType()), ("row_to", T.IntegerType()),
    ("seat_from", T.IntegerType()), ("seat_to", T.IntegerType()),
    ("sector", T.StringType()), ("seat_type", T.StringType()), ("price", MONEY),
    ("status", T.StringType()),
)

CATALOG_SEARCHES = _schema(
    ("search_id", T.LongType()), ("q", T.StringType()), ("category", T.StringType()),
)

LEDGER_SEARCHES = _schema(("search_id", T.LongType()), ("q", T.StringType()))

EVENT_FORMS = _schema(
    ("form_id", T.LongType()), ("event_id", T.LongType()), ("title", T.StringType()),
    ("description", T.StringType()), ("category", T.StringType()), ("event_date", T.DateType()),
    ("event_time", T.StringType()), ("location", T.StringType()), ("address", T.StringType()), ("price", MONEY),
    ("image_url", T.StringType()), ("template", T.StringType()), ("status", T.StringType()),
    ("rows_count", T.IntegerType()), ("seats_per_row", T.IntegerType()),
)

# The four snapshot tables, in the order jobs report them.
SNAPSHOT = {
    "show_events": SHOW_EVENTS,
    "seats": SEATS,
    "reservations": RESERVATIONS,
    "reservation_seats": RESERVATION_SEATS,
}

# Command logs and lookup inputs.
INPUTS = {
    "booking_requests": BOOKING_REQUESTS,
    "cancel_requests": CANCEL_REQUESTS,
    "new_booking_cancels": NEW_BOOKING_CANCELS,
    "admin_commands": ADMIN_COMMANDS,
    "new_event_commands": NEW_EVENT_COMMANDS,
    "baskets": BASKETS,
    "seat_rules": SEAT_RULES,
    "catalog_searches": CATALOG_SEARCHES,
    "ledger_searches": LEDGER_SEARCHES,
    "event_forms": EVENT_FORMS,
}

# Declared column defaults, filled in when a column is absent from the files.
DEFAULTS = {
    "show_events": {"price": 0, "template": "classic", "status": "active",
                    "rows_count": 6, "seats_per_row": 10},
    "seats": {"sector": "A", "seat_type": "standard", "price": 0, "status": "available"},
    "reservations": {"status": "active"},
    "reservation_seats": {},
}

# Event defaults applied to falsy fields of a creation command.
CREATE_DEFAULTS = {
    "category": "Inne", "template": "classic", "status": "active", "price": 0,
    "description": "", "location": "", "address": "",
    "rows_count": 6, "seats_per_row": 10,
}

# Picture of a created event that names none: an empty address, so that each
# client shows its own placeholder.
DEFAULT_IMAGE_URL = ""

# Largest seat grid that an event may have.
MAX_ROWS = 30
MAX_SEATS_PER_ROW = 40

SEAT_STATUSES = ("available", "reserved", "blocked")
SEAT_TYPES = ("standard", "vip", "balcony")
