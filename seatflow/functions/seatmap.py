"""Orderings of seats. A seat map orders rows by label length and then label,
so Z precedes AA; a ticket lists rows in plain string order (AA before B)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seat_map_order(row: str = "row_label", number: str = "seat_number", seat_id: str = "id") -> list[Column]:
    """Sort columns of a seat map: label length, label, seat number, seat id."""
    return [F.length(row).asc(), F.col(row).asc(), F.col(number).asc(), F.col(seat_id).asc()]


def seat_map_key(row: str = "row_label", number: str = "seat_number", seat_id: str = "id") -> Column:
    """A struct whose natural ordering is the seat-map order, for ``array_sort``."""
    return F.struct(F.length(row).alias("k_len"), F.col(row).alias("k_row"),
                    F.col(number).alias("k_num"), F.col(seat_id).alias("k_id"))


def ticket_key(row: str = "row_label", number: str = "seat_number", seat_id: str = "seat_id") -> Column:
    """A struct whose natural ordering is the ticket order: label, number, id."""
    return F.struct(F.col(row).alias("k_row"), F.col(number).alias("k_num"),
                    F.col(seat_id).alias("k_id"))
