"""Typed scans of the snapshot tables and of the raw command logs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatflow import schemas
from seatflow.session import exists


@dataclass(frozen=True)
class Tables:
    """The four snapshot tables of the booking service."""

    events: DataFrame
    seats: DataFrame
    reservations: DataFrame
    links: DataFrame
    # Highest id ever handed out per table, as recorded with a snapshot; ids
    # of deleted rows stay used, so new ids start above max(mark, max(id)).
    marks: dict = field(default_factory=dict)
    # True right after with_current_marks: the marks already cover every id.
    marks_current: bool = False

    def mark(self, name: str) -> int:
        """High-water mark of table ``name`` (a snapshot table name)."""
        if self.marks_current and name in self.marks:
            return int(self.marks[name])
        df = self.by_name()[name]
        row = df.agg(F.max("id").alias("m")).first()
        current = int(row["m"]) if row and row["m"] is not None else 0
        return max(current, int(self.marks.get(name, 0)))

    def with_current_marks(self) -> "Tables":
        """The same tables with every mark raised to the current highest id,
        taken before a change deletes rows so their ids are never handed out again."""
        if self.marks_current:
            return self
        t = self.replace(marks={n: self.mark(n) for n in self.by_name()})
        return Tables(events=t.events, seats=t.seats, reservations=t.reservations, links=t.links,
                      marks=t.marks, marks_current=True)

    def by_name(self) -> dict[str, DataFrame]:
        return {"show_events": self.events, "seats": self.seats,
                "reservations": self.reservations, "reservation_seats": self.links}

    def replace(self, **changes: DataFrame) -> "Tables":
        fields = {"events": self.events, "seats": self.seats,
                  "reservations": self.reservations, "links": self.links, "marks": self.marks}
        fields.update(changes)
        return Tables(**fields)


def large(df: DataFrame) -> DataFrame:
    """``df`` for a join in which it is too large to be copied whole to every task.

    Spark goes by the size of the files, of which a column of ids takes next to
    nothing: millions of seats would count as a small table, and their ids would
    all pass through the driver. So whatever grows with seats or bookings is
    marked where it meets another such table; both are then sorted by their key."""
    return df.hint("merge")


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, location: str, schema, defaults=None) -> DataFrame:
    """Read Parquet at ``location`` into exactly the declared ``schema``.

    Nothing is inferred from the files. Where a part file lacks a column, its
    rows take the declared default (or null); nulls that a file stores stay.
    """
    defaults = defaults or {}
    fields = []
    for f in schema.fields:
        if f.name in defaults:
            # how Spark itself records the value of rows written before a column existed
            value = f"CAST('{defaults[f.name]}' AS {f.dataType.simpleString()})"
            f = T.StructField(f.name, f.dataType, f.nullable, {"CURRENT_DEFAULT": value, "EXISTS_DEFAULT": value})
        fields.append(f)
    return spark.read.schema(T.StructType(fields)).parquet(location).select(
        *[F.col(f.name).alias(f.name, metadata={}) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One snapshot table or input by name, from the folder ``path``."""
    schema = schemas.SNAPSHOT.get(name) or schemas.INPUTS[name]
    return read_typed(spark, table_path(path, name), schema, schemas.DEFAULTS.get(name))


MARKS_FILE = "_high_water.json"


def read_marks(spark: SparkSession, path: str) -> dict:
    """High-water marks recorded with a snapshot written by this library."""
    location = f"{path.rstrip('/')}/{MARKS_FILE}"
    if not exists(spark, location):
        return {}
    rows = spark.read.schema("table_name string, high_water bigint").json(location).collect()
    return {r["table_name"]: int(r["high_water"]) for r in rows if r["high_water"] is not None}


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Typed scan of the four snapshot tables below ``path``, with the id
    high-water marks recorded there, if any."""
    return Tables(
        events=read_table(spark, path, "show_events"),
        seats=read_table(spark, path, "seats"),
        reservations=read_table(spark, path, "reservations"),
        links=read_table(spark, path, "reservation_seats"),
        marks=read_marks(spark, path),
    )


def distinct_commands(log: DataFrame) -> DataFrame:
    """Collapse redelivered copies: rows equal in ``seq`` are one command.

    A redelivered row is an identical copy of the original, so dropping
    whole-row duplicates keeps exactly one row per ``seq``. Spark plans this
    as a hash aggregate over the row with a map-side partial step; keeping
    "any row per seq" instead would need a sort-based aggregate, since the
    rows carry strings and arrays.
    """
    return log.distinct()


def read_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw command log, typed with its declared schema, one row per ``seq``."""
    return distinct_commands(read_table(spark, path, name))
