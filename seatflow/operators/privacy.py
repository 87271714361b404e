"""Activity for analysts, with a pseudonym in place of each person."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatflow.functions.text import utrim


def pseudonym(email: Column, secret: str) -> Column:
    """A stand-in for an email, equal for emails that differ only in case or outer
    white space; null if blank. The secret is hashed around the email twice, so
    trying out known emails does not help without it."""
    inner, outer = (hashlib.sha256(f"{part}:{secret}".encode()).hexdigest() for part in ("inner", "outer"))
    person = F.lower(utrim(email))
    digest = F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), person), 256)), 256)
    return F.when(person != "", digest)


def pseudonymised_activity(reservations: DataFrame, requests: DataFrame, cancels: DataFrame,
                           secret: str | None = None) -> DataFrame:
    """Every reservation, booking request and cancellation (logs with one row per
    ``seq``) with its event, time and person, and no contact or code.

    The same secret gives the same persons on every run, so that results can be
    joined later. Without one, a new secret is drawn and forgotten: persons then
    match within this result only. A cancellation takes event and person from the
    reservation with its code. Spark's plans and event logs hold values derived
    from the secret; keep them from the readers of the result."""
    secret = secret or secrets.token_hex(32)

    def rows(df: DataFrame, source: str, row_id: str, at: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(row_id).alias("row_id"), "event_id",
                         F.col(at).alias("at"), pseudonym(F.col("email"), secret).alias("person"))

    asked = cancels.select("reservation_code").distinct()
    named = reservations.join(asked, "reservation_code", "left_semi").groupBy("reservation_code").agg(
        F.min(F.struct("id", "event_id", "email")).alias("of")).select("reservation_code", "of.event_id", "of.email")
    return rows(reservations, "reservation", "id", "created_at") \
        .unionByName(rows(requests, "request", "seq", "ts")) \
        .unionByName(rows(cancels.join(named, "reservation_code", "left"), "cancel", "seq", "ts"))
