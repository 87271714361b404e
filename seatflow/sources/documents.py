"""JSON documents for downstream consumers: catalogue listings, event pages
and tickets, one JSON object per line, nulls written out explicitly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.operators.catalog import event_catalog
from seatflow.operators.reports import reservation_tickets
from seatflow.operators.seating import event_seat_maps
from seatflow.sources.tables import Tables


def documents(t: Tables) -> dict[str, DataFrame]:
    """The three document kinds as DataFrames."""
    public_ids = t.events.filter(F.col("status") == "active").select(F.col("id").alias("event_id"))
    pages = event_seat_maps(t, public_ids).drop("found")
    return {"listings": event_catalog(t), "event_pages": pages, "tickets": reservation_tickets(t)}


def export_documents(t: Tables, path: str) -> DataFrame:
    """Write each document kind below the new folder ``path`` as JSON lines
    and return, per kind, the number of documents read back."""
    spark = t.events.sparkSession
    counts = []
    for kind, df in documents(t).items():
        out = f"{path.rstrip('/')}/{kind}"
        df.write.mode("errorifexists").option("ignoreNullFields", "false").json(out)
        back = spark.read.schema(df.schema).json(out)
        counts.append(back.agg(F.count(F.lit(1)).alias("documents")).select(F.lit(kind).alias("kind"), "documents"))
    return reduce(DataFrame.unionByName, counts)


# Expected result of export_documents: documents per kind.
EXPORT_DOCUMENTS_SQL = """
WITH lines AS (SELECT r.id FROM reservation_seats l JOIN reservations r ON r.id = l.reservation_id
               JOIN show_events e ON e.id = r.event_id JOIN seats s ON s.id = l.seat_id)
SELECT 'listings' AS kind, count(*) AS documents FROM show_events WHERE status = 'active'
UNION ALL SELECT 'event_pages', count(DISTINCT id) FROM show_events WHERE status = 'active'
UNION ALL SELECT 'tickets', count(DISTINCT id) FROM lines
"""
