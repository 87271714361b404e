"""Validation of raw commands, in the service's rule order: the first
failing rule gives the row its ``reason``; a row without one is ``ok``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.functions.text import is_blank, utrim
from seatflow.schemas import MAX_ROWS, MAX_SEATS_PER_ROW, SEAT_STATUSES, SEAT_TYPES
from seatflow.sources.tables import large


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else null."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def seat_number_list(raw: Column) -> Column:
    """Normalise a list of seat-id texts: trim each element, read it as a
    decimal, signed or exponent-notation number, keep whole non-zero values
    as bigint, drop anything else, and keep the first of repeated ids."""
    def parse(e: Column) -> Column:
        d, n = utrim(e).try_cast("decimal(38,10)"), utrim(e).try_cast("double")
        # the decimal is exact for large ids, but rounds small fractions away
        return F.when((d != 0) & (n == F.rint(n)), d.try_cast("bigint"))
    return F.array_distinct(F.filter(F.transform(raw, parse), lambda x: x.isNotNull()))


def with_booking_checks(requests: DataFrame) -> DataFrame:
    """Booking requests (one row per ``seq``) with ``reason``, ``ok`` and the
    normalised ``seat_list`` (null when a rule before normalising failed)."""
    raw = (F.when(F.col("seat_ids").isNotNull(), F.col("seat_ids"))
           .when(F.col("seat_id").isNotNull() & (F.col("seat_id") != ""), F.array(F.col("seat_id")))
           .otherwise(F.array().cast("array<string>")))
    pre = first_reason(
        (F.col("event_id").isNull() | (F.col("event_id") == 0) | (F.size(raw) == 0), "missing_event_or_seats"),
        (is_blank("first_name") | is_blank("last_name"), "missing_name"),
        (F.col("email").isNull() | ~F.col("email").contains("@"), "invalid_email"),
        (F.col("phone").isNull() | (F.length("phone") < 7), "invalid_phone"),
    )
    r = requests.withColumn("_pre", pre)
    r = r.withColumn("seat_list", F.when(F.col("_pre").isNull(), seat_number_list(raw)))
    reason = F.coalesce(F.col("_pre"), F.when(F.size("seat_list") == 0, F.lit("no_valid_seats")))
    return r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull()).drop("_pre")


def validate_booking_requests(requests: DataFrame) -> DataFrame:
    """Accept or reject every booking request; ``seat_ids`` is the normalised list."""
    return with_booking_checks(requests).select("seq", "ok", "reason", F.col("seat_list").alias("seat_ids"))


def rejected(checked: DataFrame) -> DataFrame:
    """Rows that failed a rule, with their reason."""
    return checked.filter(~F.col("ok"))


def validate_event_payloads(parsed: DataFrame) -> DataFrame:
    """Creation commands: parseable body with title, date and time present."""
    c = parsed.filter(F.col("kind") == "create")
    reason = first_reason(
        (F.col("reason") == "malformed", "malformed"),
        (is_blank("title") | F.col("event_date").isNull() | is_blank("event_time"), "missing_fields"),
    )
    return c.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def validate_event_forms(forms: DataFrame) -> DataFrame:
    """Event forms before they are sent: texts have a least length once trimmed,
    date and time are set, price and sizes are in bounds (null or 0 passes), and
    a picture is a web address."""
    def text(c: str) -> Column:
        return F.coalesce(utrim(c), F.lit(""))
    reason = first_reason(
        (F.length(text("title")) < 3, "bad_title"),
        (F.col("event_date").isNull(), "missing_date"),
        (is_blank("event_time"), "missing_time"),
        (F.length(text("location")) < 2, "bad_location"),
        (F.length(text("address")) < 2, "bad_address"),
        (F.col("price") < 0, "negative_price"),
        (~F.col("rows_count").between(0, MAX_ROWS), "bad_rows"),
        (~F.col("seats_per_row").between(0, MAX_SEATS_PER_ROW), "bad_seats_per_row"),
        ((text("image_url") != "") & ~text("image_url").startswith("http"), "bad_image_url"),
    )
    return forms.select("form_id", reason.isNull().alias("ok"), reason.alias("reason"))


def validate_seat_edits(parsed: DataFrame, seats: DataFrame) -> DataFrame:
    """Seat edits: seat given, status and type in their domains, and the seat
    belongs to the event the command names."""
    edits = parsed.filter(F.col("kind") == "seat_edit")
    known = seats.select(F.col("id").alias("seat_id"), F.col("event_id").alias("target_id")) \
        .dropDuplicates(["seat_id", "target_id"]).withColumn("_seat_found", F.lit(True))
    e = edits.join(large(known), ["seat_id", "target_id"], "left")
    st, ty = F.col("seat_status"), F.col("seat_type")
    reason = first_reason(
        (F.col("reason") == "malformed", "malformed"),
        (F.col("seat_id").isNull() | (F.col("seat_id") == 0), "missing_seat"),
        (~is_blank(st) & ~st.isin(*SEAT_STATUSES), "bad_status"),
        (~is_blank(ty) & ~ty.isin(*SEAT_TYPES), "bad_type"),
        (F.col("_seat_found").isNull(), "seat_not_found"),
    )
    return e.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull()).drop("_seat_found")


# Unicode white space at either end of a text, as a DuckDB regular expression.
_EDGE_SPACE_SQL = r"'^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$'"

# Validated booking requests in DuckDB SQL: one row per seq with the reason
# and the normalised seat list (``seat_list``), as a reusable CTE body.
VALIDATED_REQUESTS_CTE = f"""
r AS (SELECT DISTINCT ON (seq) * FROM booking_requests ORDER BY seq),
x AS (SELECT *, CASE WHEN seat_ids IS NOT NULL THEN seat_ids
                     WHEN seat_id IS NOT NULL AND seat_id <> '' THEN [seat_id] ELSE CAST([] AS VARCHAR[]) END AS raw
      FROM r),
y AS (SELECT *, CASE WHEN event_id IS NULL OR event_id = 0 OR len(raw) = 0 THEN 'missing_event_or_seats'
                     WHEN first_name IS NULL OR first_name = '' OR last_name IS NULL OR last_name = '' THEN 'missing_name'
                     WHEN email IS NULL OR NOT contains(email, '@') THEN 'invalid_email'
                     WHEN phone IS NULL OR length(phone) < 7 THEN 'invalid_phone' END AS pre
      FROM x),
z AS (SELECT *, list_transform(raw, lambda e: TRY_CAST(regexp_replace(e, {_EDGE_SPACE_SQL}, '', 'g') AS DOUBLE)) AS nums
      FROM y),
w AS (SELECT *, list_filter(list_transform(nums, lambda v: CASE WHEN v <> 0 AND v = floor(v) THEN TRY_CAST(v AS BIGINT) END),
                            lambda v: v IS NOT NULL) AS whole
      FROM z),
validated AS (SELECT seq, ts, event_id, first_name, last_name, email, phone, pre,
                     CASE WHEN pre IS NULL THEN list_filter(whole, lambda v, i: list_position(whole, v) = i) END AS seat_list,
                     COALESCE(pre, CASE WHEN pre IS NULL AND len(list_filter(whole, lambda v, i: list_position(whole, v) = i)) = 0
                                        THEN 'no_valid_seats' END) AS reason
              FROM w)
"""

# Expected result of validate_booking_requests.
VALIDATE_BOOKING_REQUESTS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT seq, reason IS NULL AS ok, reason, seat_list AS seat_ids FROM validated
"""


# Expected result of validate_event_forms.
VALIDATE_EVENT_FORMS_SQL = f"""
WITH f AS (SELECT *, {", ".join(f"COALESCE(regexp_replace({c}, {_EDGE_SPACE_SQL}, '', 'g'), '') AS t_{c}"
                               for c in ("title", "location", "address", "image_url"))} FROM event_forms),
r AS (SELECT form_id, CASE WHEN length(t_title) < 3 THEN 'bad_title' WHEN event_date IS NULL THEN 'missing_date'
        WHEN event_time IS NULL OR event_time = '' THEN 'missing_time' WHEN length(t_location) < 2 THEN 'bad_location'
        WHEN length(t_address) < 2 THEN 'bad_address' WHEN price < 0 THEN 'negative_price'
        WHEN rows_count <> 0 AND rows_count NOT BETWEEN 1 AND 30 THEN 'bad_rows'
        WHEN seats_per_row <> 0 AND seats_per_row NOT BETWEEN 1 AND 40 THEN 'bad_seats_per_row'
        WHEN t_image_url <> '' AND NOT starts_with(t_image_url, 'http') THEN 'bad_image_url' END AS reason FROM f)
SELECT form_id, reason IS NULL AS ok, reason FROM r
"""


def _parsed_cte() -> str:
    from seatflow.sources.commands import PARSED_COMMANDS_CTE
    return PARSED_COMMANDS_CTE


# Expected result of validate_event_payloads.
VALIDATE_EVENT_PAYLOADS_SQL = f"""
WITH {_parsed_cte()},
r AS (SELECT seq, CASE WHEN NOT ok THEN 'malformed'
                       WHEN title IS NULL OR title = '' OR event_date IS NULL OR event_time IS NULL OR event_time = ''
                       THEN 'missing_fields' END AS reason
      FROM parsed WHERE kind = 'create')
SELECT seq, reason IS NULL AS ok, reason FROM r
"""

SEAT_EDIT_CHECK_SQL = """
se AS (SELECT p.*, s.id IS NOT NULL AS found FROM parsed p
       LEFT JOIN (SELECT DISTINCT id, event_id FROM seats) s ON s.id = p.seat_id AND s.event_id = p.target_id
       WHERE p.kind = 'seat_edit'),
sr AS (SELECT se.*, CASE WHEN NOT ok THEN 'malformed' WHEN seat_id IS NULL OR seat_id = 0 THEN 'missing_seat'
                         WHEN seat_status IS NOT NULL AND seat_status <> ''
                              AND seat_status NOT IN ('available', 'reserved', 'blocked') THEN 'bad_status'
                         WHEN seat_type IS NOT NULL AND seat_type <> ''
                              AND seat_type NOT IN ('standard', 'vip', 'balcony') THEN 'bad_type'
                         WHEN NOT found THEN 'seat_not_found' END AS why
       FROM se)
"""

# Expected result of validate_seat_edits.
VALIDATE_SEAT_EDITS_SQL = f"""
WITH {_parsed_cte()}, {SEAT_EDIT_CHECK_SQL}
SELECT seq, why IS NULL AS ok, why AS reason FROM sr
"""
