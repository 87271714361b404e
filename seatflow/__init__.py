"""seatflow: seat-inventory and ticketing analytics on Apache Spark.

The library works on whole tables and command logs of an event-booking
service: catalogue search, availability, seat-grid generation, pricing,
first-come-first-served all-or-nothing booking, cancellations, event
administration, reports, integrity checks and streaming booking desks.
Every job is a plain function over DataFrames; the ``plans.jobs`` module
exposes each as a ``(spark, path)`` callable that reads a folder of tables.
"""

__all__ = ["schemas", "session"]
