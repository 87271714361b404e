"""Seat grids and seat maps: generating layouts, ordering seats as a seat map
shows them, classing seats for display, and sports-stand splits.

An event's seats form one venue, so per-event windows and per-event seat
lists stay bounded by the venue size whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatflow.functions.seatmap import seat_map_key, seat_map_order
from seatflow.functions.text import row_label
from seatflow.operators.catalog import events_with_counts
from seatflow.schemas import MONEY
from seatflow.sources.tables import Tables, large

VIP_SURCHARGE = 50
VIP_SEATS_IN_FIRST_ROW = 4

SEAT_STRUCT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("sector", T.StringType()),
    T.StructField("row_label", T.StringType()), T.StructField("seat_number", T.IntegerType()),
    T.StructField("seat_type", T.StringType()), T.StructField("price", MONEY),
    T.StructField("status", T.StringType()),
])


def grid_cells(events: DataFrame, rows: str = "rows_count", per_row: str = "seats_per_row") -> DataFrame:
    """One row per (event, row number, seat number) of each event's declared
    size; events with fewer than one row or seat get none."""
    r, p = F.col(rows), F.col(per_row)
    sized = events.filter((r >= 1) & (p >= 1))
    return (sized
            .withColumn("row_no", F.explode(F.sequence(F.lit(1), r)))
            .withColumn("seat_number", F.explode(F.sequence(F.lit(1), p))))


#: Seats that one task should make out of sizes or ranges.
SEATS_PER_TASK = 500_000


def spread(df: DataFrame, seats: F.Column) -> DataFrame:
    """``df`` dealt over as many tasks as suit the ``seats`` that each row will
    become. Spark goes by the size of the files, so a short table of sizes would
    grow into all its seats within one task."""
    n = df.agg(F.sum(seats).alias("n")).first()["n"] or 0
    return df.repartition(1 + n // SEATS_PER_TASK)


def default_seat_columns(base_price: str = "price", per_row: str = "seats_per_row"):
    """seat_type and price of the default grid: the first min(4, seats per
    row) seats of row 1 are vip at base + 50, the rest standard at base."""
    vip = (F.col("row_no") == 1) & (F.col("seat_number") <= F.least(F.lit(VIP_SEATS_IN_FIRST_ROW), F.col(per_row)))
    seat_type = F.when(vip, F.lit("vip")).otherwise(F.lit("standard"))
    price = F.when(vip, (F.col(base_price) + VIP_SURCHARGE).cast(MONEY)).otherwise(F.col(base_price).cast(MONEY))
    return seat_type, price


def generate_seat_grid(events: DataFrame) -> DataFrame:
    """Default grid of every event: sector A, all available, rows A, B, ... AA."""
    cells = grid_cells(events)
    seat_type, price = default_seat_columns()
    return cells.select(
        F.col("id").alias("event_id"), row_label("row_no").alias("row_label"),
        F.col("seat_number").cast("int").alias("seat_number"), F.lit("A").alias("sector"),
        seat_type.alias("seat_type"), price.alias("price"), F.lit("available").alias("status"))


def generate_seats_from_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Default grids of events that have rules, with sector, type, price and
    status set by the covering rule of highest (priority, rule_id) that gives
    a value for that attribute. Work grows with the seats that rules cover."""
    def length(first: F.Column, last: F.Column) -> F.Column:
        return F.greatest(F.lit(0), last.cast("bigint") - first + 1)

    ruled = events.join(rules.select("event_id").distinct().withColumnRenamed("event_id", "id"), "id", "left_semi")
    seat_type, price = default_seat_columns()
    grid = grid_cells(spread(ruled, length(F.lit(1), F.col("rows_count")) * length(F.lit(1), F.col("seats_per_row")))).select(
        F.col("id").alias("event_id"), "row_no", F.col("seat_number").cast("int").alias("seat_number"),
        F.lit("A").alias("d_sector"), seat_type.alias("d_seat_type"), price.alias("d_price"),
        F.lit("available").alias("d_status"))
    # A rule's ranges, cut to the size of its event, name the seats that it covers.
    sizes = ruled.groupBy(F.col("id").alias("event_id")).agg(F.max("rows_count").alias("rows_count"),
                                                             F.max("seats_per_row").alias("seats_per_row"))

    rows = F.greatest(F.lit(1), "row_from"), F.least("rows_count", "row_to")
    numbers = F.greatest(F.lit(1), "seat_from"), F.least("seats_per_row", "seat_to")

    def covered(first: F.Column, last: F.Column) -> F.Column:
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    hits = (spread(rules.join(sizes, "event_id"), length(*rows) * length(*numbers))
            .withColumn("row_no", covered(*rows))
            .withColumn("seat_number", covered(*numbers))
            .select("event_id", "row_no", "seat_number", "priority", "rule_id",
                    *[F.col(a).alias(f"r_{a}") for a in ("sector", "seat_type", "price", "status")]))
    rank = F.struct("priority", "rule_id")
    picked = hits.groupBy("event_id", "row_no", "seat_number").agg(*[
        F.max_by(F.col(f"r_{a}"), F.when(F.col(f"r_{a}").isNotNull(), rank)).alias(f"p_{a}")
        for a in ("sector", "seat_type", "price", "status")])
    out = grid.join(large(picked), ["event_id", "row_no", "seat_number"], "left")
    return out.select(
        "event_id", row_label("row_no").alias("row_label"), "seat_number",
        F.coalesce("p_sector", "d_sector").alias("sector"),
        F.coalesce("p_seat_type", "d_seat_type").alias("seat_type"),
        F.coalesce("p_price", "d_price").cast(MONEY).alias("price"),
        F.coalesce("p_status", "d_status").alias("status"))


def seat_map_positions(seats: DataFrame) -> DataFrame:
    """Place of every seat in its event's seat map (Z before AA, sector ignored)."""
    w = Window.partitionBy("event_id").orderBy(*seat_map_order())
    return seats.select(F.col("id").alias("seat_id"), "event_id",
                        F.row_number().over(w).cast("int").alias("position"))


def classify_seats(seats: DataFrame) -> DataFrame:
    """Display class and selectability of every seat."""
    available = F.col("status") == "available"
    cls = (F.when(available & (F.col("seat_type") == "vip"), F.lit("vip"))
           .when(available & (F.col("seat_type") == "balcony"), F.lit("balcony"))
           .otherwise(F.col("status")))
    return seats.select(F.col("id").alias("seat_id"), cls.alias("seat_class"),
                        F.coalesce(available, F.lit(False)).alias("selectable"))


# Share of a sports venue's seats placed in the top stand.
TOP_STAND_SHARE = 0.28


def assign_stands(t: Tables) -> DataFrame:
    """Split the seats of sports events, in seat-map order, into top, left,
    right and bottom stands."""
    sport = t.events.filter(F.lower("category").contains("sport")).select(F.col("id").alias("event_id"))
    seats = t.seats.join(sport, "event_id", "left_semi")
    by_event = Window.partitionBy("event_id")
    ordered = by_event.orderBy(*seat_map_order())
    s = seats.select("id", "event_id", "status",
                     F.row_number().over(ordered).alias("position"),
                     F.count(F.lit(1)).over(by_event).alias("n"))
    top = F.ceil(F.lit(TOP_STAND_SHARE) * F.col("n").cast("double"))
    side = F.greatest(F.lit(0), F.floor((F.col("n") - 2 * top) / F.lit(2.0)))
    pos = F.col("position")
    stand = (F.when(pos <= top, F.lit("top")).when(pos <= top + side, F.lit("left"))
             .when(pos <= top + 2 * side, F.lit("right")).otherwise(F.lit("bottom")))
    return s.select(F.col("id").alias("seat_id"), "event_id", pos.cast("int").alias("position"),
                    stand.alias("stand"), "status")


def stand_occupancy(t: Tables) -> DataFrame:
    """Seats and free seats per sports event and stand."""
    return assign_stands(t).groupBy("event_id", "stand").agg(
        F.count(F.lit(1)).alias("seats"),
        F.count_if(F.col("status") == "available").alias("available"))


def occupancy_by_row(seats: DataFrame) -> DataFrame:
    """Seat counts by status per event and row, rows in seat-map order."""
    st = F.col("status")
    rows = seats.groupBy("event_id", "row_label").agg(
        F.count(F.lit(1)).alias("seats"),
        F.count_if(st == "available").alias("available"),
        F.count_if(st == "reserved").alias("reserved"),
        F.count_if(st == "blocked").alias("blocked"))
    w = Window.partitionBy("event_id").orderBy(F.length("row_label"), F.col("row_label"))
    return rows.select("event_id", "row_label", F.row_number().over(w).cast("int").alias("row_position"),
                       "seats", "available", "reserved", "blocked")


def adjacent_free_blocks(seats: DataFrame) -> DataFrame:
    """Maximal runs of consecutive free seat numbers in each row of each event.

    A number is free when every seat row at that position is available; runs
    are found as islands where ``seat_number - rank`` stays constant.
    """
    places = seats.groupBy("event_id", "row_label", "seat_number").agg(
        F.bool_and(F.coalesce(F.col("status") == "available", F.lit(False))).alias("free"))
    free = places.filter("free")
    w = Window.partitionBy("event_id", "row_label").orderBy("seat_number")
    islands = free.withColumn("island", F.col("seat_number") - F.row_number().over(w))
    return islands.groupBy("event_id", "row_label", "island").agg(
        F.min("seat_number").alias("first_seat"), F.max("seat_number").alias("last_seat")
    ).select("event_id", "row_label", F.col("first_seat").cast("int"), F.col("last_seat").cast("int"),
             (F.col("last_seat") - F.col("first_seat") + 1).cast("int").alias("length"))


def duplicate_seat_positions(seats: DataFrame) -> DataFrame:
    """Seat positions (event, row label, number) held by two or more seat rows."""
    return (seats.groupBy("event_id", "row_label", "seat_number")
            .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("seat_ids"))
            .filter(F.col("copies") >= 2))


def seat_lists(seats: DataFrame) -> DataFrame:
    """Per event id, the full seat map as an ordered list of seat structs."""
    entry = F.struct(seat_map_key().alias("k"),
                     F.struct(*[F.col(f.name) for f in SEAT_STRUCT.fields]).alias("s"))
    return seats.groupBy("event_id").agg(F.array_sort(F.collect_list(entry)).alias("_entries")).select(
        "event_id", F.transform("_entries", lambda e: e["s"]).alias("seats"))


def _empty_seat_list():
    return F.array().cast(T.ArrayType(SEAT_STRUCT))


def admin_seat_maps(t: Tables) -> DataFrame:
    """Administrator seat view of every event, hidden ones included."""
    ev = events_with_counts(t).join(seat_lists(t.seats), "event_id", "left")
    return ev.select("event_id", "status", "seats_total", "seats_available",
                     F.coalesce(F.col("seats"), _empty_seat_list()).alias("seats"))


def event_seat_maps(t: Tables, ids: DataFrame) -> DataFrame:
    """Public event pages for the requested ids (column ``event_id``): counts
    and the ordered seat map of active events; others are not found."""
    wanted = ids.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
    public = t.events.filter(F.col("status") == "active").join(wanted.withColumnRenamed("event_id", "id"), "id", "left_semi")
    t = t.replace(seats=t.seats.join(wanted, "event_id", "left_semi").select(*t.seats.columns))
    found = events_with_counts(t, public).select("event_id", "seats_total", "seats_available") \
        .join(seat_lists(t.seats), "event_id", "left")
    out = wanted.join(found.withColumn("found", F.lit(True)), "event_id", "left")
    hit = F.coalesce(F.col("found"), F.lit(False))
    return out.select(
        "event_id", hit.alias("found"),
        F.when(hit, F.col("seats_total")).alias("seats_total"),
        F.when(hit, F.col("seats_available")).alias("seats_available"),
        F.when(hit, F.coalesce(F.col("seats"), _empty_seat_list())).alias("seats"))


def ids_not_found(pages: DataFrame) -> DataFrame:
    """The requested ids that no public event answers."""
    return pages.filter(~F.col("found")).select("event_id")


def _label_sql(r: str) -> str:
    """Bijective base-26 row label in DuckDB SQL, for rows up to 18,278."""
    return (f"CASE WHEN {r} <= 26 THEN chr(CAST(64 + {r} AS INTEGER)) "
            f"WHEN {r} <= 702 THEN chr(CAST(64 + ({r} - 1) // 26 AS INTEGER)) || chr(CAST(65 + ({r} - 1) % 26 AS INTEGER)) "
            f"ELSE chr(CAST(65 + (({r} - 703) // 676) % 26 AS INTEGER)) || chr(CAST(65 + (({r} - 703) // 26) % 26 AS INTEGER)) "
            f"|| chr(CAST(65 + ({r} - 703) % 26 AS INTEGER)) END")


_GRID_SQL = f"""
ev AS (SELECT * FROM show_events WHERE rows_count >= 1 AND seats_per_row >= 1),
rw AS (SELECT id, price, seats_per_row, unnest(generate_series(1, rows_count)) AS r FROM ev),
g AS (SELECT id, price, seats_per_row, r, unnest(generate_series(1, seats_per_row)) AS n FROM rw),
d AS (SELECT id AS event_id, r, CAST(n AS INTEGER) AS n, {_label_sql('r')} AS row_label, 'A' AS sector,
             CASE WHEN r = 1 AND n <= least(4, seats_per_row) THEN 'vip' ELSE 'standard' END AS seat_type,
             CAST(CASE WHEN r = 1 AND n <= least(4, seats_per_row) THEN price + 50 ELSE price END AS DECIMAL(12, 2)) AS price,
             'available' AS status
      FROM g)
"""

# Expected result of generate_seat_grid.
GENERATE_SEAT_GRID_SQL = f"""
WITH {_GRID_SQL}
SELECT event_id, row_label, n AS seat_number, sector, seat_type, price, status FROM d
"""

# Expected result of generate_seats_from_rules.
GENERATE_SEATS_FROM_RULES_SQL = f"""
WITH {_GRID_SQL},
dd AS (SELECT * FROM d WHERE event_id IN (SELECT event_id FROM seat_rules)),
h AS (SELECT dd.event_id, dd.r, dd.n, ru.rule_id, ru.priority, ru.sector, ru.seat_type, ru.price, ru.status
      FROM dd JOIN seat_rules ru ON ru.event_id = dd.event_id
       AND (ru.row_from IS NULL OR dd.r >= ru.row_from) AND (ru.row_to IS NULL OR dd.r <= ru.row_to)
       AND (ru.seat_from IS NULL OR dd.n >= ru.seat_from) AND (ru.seat_to IS NULL OR dd.n <= ru.seat_to)),
ps AS (SELECT event_id, r, n, sector AS v FROM h WHERE sector IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY event_id, r, n ORDER BY priority DESC, rule_id DESC) = 1),
pt AS (SELECT event_id, r, n, seat_type AS v FROM h WHERE seat_type IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY event_id, r, n ORDER BY priority DESC, rule_id DESC) = 1),
pp AS (SELECT event_id, r, n, price AS v FROM h WHERE price IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY event_id, r, n ORDER BY priority DESC, rule_id DESC) = 1),
pst AS (SELECT event_id, r, n, status AS v FROM h WHERE status IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY event_id, r, n ORDER BY priority DESC, rule_id DESC) = 1)
SELECT dd.event_id, dd.row_label, dd.n AS seat_number, COALESCE(ps.v, dd.sector) AS sector,
       COALESCE(pt.v, dd.seat_type) AS seat_type, CAST(COALESCE(pp.v, dd.price) AS DECIMAL(12, 2)) AS price,
       COALESCE(pst.v, dd.status) AS status
FROM dd
LEFT JOIN ps USING (event_id, r, n) LEFT JOIN pt USING (event_id, r, n)
LEFT JOIN pp USING (event_id, r, n) LEFT JOIN pst USING (event_id, r, n)
"""

# Expected result of seat_map_positions.
SEAT_MAP_POSITIONS_SQL = """
SELECT id AS seat_id, event_id,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY length(row_label), row_label, seat_number, id) AS INTEGER) AS position
FROM seats
"""

# Expected result of classify_seats.
CLASSIFY_SEATS_SQL = """
SELECT id AS seat_id,
       CASE WHEN status = 'available' AND seat_type = 'vip' THEN 'vip'
            WHEN status = 'available' AND seat_type = 'balcony' THEN 'balcony' ELSE status END AS seat_class,
       COALESCE(status = 'available', false) AS selectable
FROM seats
"""

_STANDS_SQL = """
s AS (SELECT s.id AS seat_id, s.event_id, s.status,
             row_number() OVER (PARTITION BY s.event_id ORDER BY length(row_label), row_label, seat_number, s.id) AS pos,
             count(*) OVER (PARTITION BY s.event_id) AS n
      FROM seats s WHERE s.event_id IN (SELECT id FROM show_events WHERE contains(lower(category), 'sport'))),
t AS (SELECT *, ceil(CAST(0.28 AS DOUBLE) * n) AS top FROM s),
u AS (SELECT *, greatest(0, floor((n - 2 * top) / 2.0)) AS side FROM t),
st AS (SELECT seat_id, event_id, status, CAST(pos AS INTEGER) AS position,
              CASE WHEN pos <= top THEN 'top' WHEN pos <= top + side THEN 'left'
                   WHEN pos <= top + 2 * side THEN 'right' ELSE 'bottom' END AS stand FROM u)
"""

# Expected result of assign_stands.
ASSIGN_STANDS_SQL = f"WITH {_STANDS_SQL} SELECT seat_id, event_id, position, stand FROM st"

# Expected result of stand_occupancy.
STAND_OCCUPANCY_SQL = f"""
WITH {_STANDS_SQL}
SELECT event_id, stand, count(*) AS seats, count(*) FILTER (WHERE status = 'available') AS available
FROM st GROUP BY event_id, stand
"""

# Expected result of occupancy_by_row.
OCCUPANCY_BY_ROW_SQL = """
WITH r AS (SELECT event_id, row_label, count(*) AS seats,
                  count(*) FILTER (WHERE status = 'available') AS available,
                  count(*) FILTER (WHERE status = 'reserved') AS reserved,
                  count(*) FILTER (WHERE status = 'blocked') AS blocked
           FROM seats GROUP BY event_id, row_label)
SELECT event_id, row_label,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY length(row_label), row_label) AS INTEGER) AS row_position,
       seats, available, reserved, blocked
FROM r
"""

# Expected result of adjacent_free_blocks.
ADJACENT_FREE_BLOCKS_SQL = """
WITH p AS (SELECT event_id, row_label, seat_number, bool_and(COALESCE(status = 'available', false)) AS free
           FROM seats GROUP BY event_id, row_label, seat_number),
f AS (SELECT *, seat_number - row_number() OVER (PARTITION BY event_id, row_label ORDER BY seat_number) AS isl
      FROM p WHERE free)
SELECT event_id, row_label, CAST(min(seat_number) AS INTEGER) AS first_seat, CAST(max(seat_number) AS INTEGER) AS last_seat,
       CAST(max(seat_number) - min(seat_number) + 1 AS INTEGER) AS length
FROM f GROUP BY event_id, row_label, isl
"""

# Expected result of duplicate_seat_positions.
DUPLICATE_SEAT_POSITIONS_SQL = """
SELECT event_id, row_label, seat_number, count(*) AS copies, list(id ORDER BY id) AS seat_ids
FROM seats GROUP BY event_id, row_label, seat_number HAVING count(*) >= 2
"""

_SEAT_LIST_SQL = """
sl AS (SELECT event_id, count(*) AS n, count(*) FILTER (WHERE status = 'available') AS a,
              list({'id': id, 'sector': sector, 'row_label': row_label, 'seat_number': seat_number,
                    'seat_type': seat_type, 'price': price, 'status': status}
                   ORDER BY length(row_label), row_label, seat_number, id) AS seats
       FROM seats GROUP BY event_id)
"""

# Expected result of admin_seat_maps.
ADMIN_SEAT_MAPS_SQL = f"""
WITH {_SEAT_LIST_SQL}
SELECT e.id AS event_id, e.status, COALESCE(sl.n, 0) AS seats_total, COALESCE(sl.a, 0) AS seats_available,
       COALESCE(sl.seats, []) AS seats
FROM show_events e LEFT JOIN sl ON sl.event_id = e.id
"""

# Expected result of event_seat_maps.
EVENT_SEAT_MAPS_SQL = f"""
WITH {_SEAT_LIST_SQL},
ids AS (SELECT DISTINCT event_id FROM baskets WHERE event_id IS NOT NULL),
pub AS (SELECT id FROM show_events WHERE status = 'active')
SELECT ids.event_id, pub.id IS NOT NULL AS found,
       CASE WHEN pub.id IS NOT NULL THEN COALESCE(sl.n, 0) END AS seats_total,
       CASE WHEN pub.id IS NOT NULL THEN COALESCE(sl.a, 0) END AS seats_available,
       CASE WHEN pub.id IS NOT NULL THEN COALESCE(sl.seats, []) END AS seats
FROM ids LEFT JOIN pub ON pub.id = ids.event_id LEFT JOIN sl ON sl.event_id = ids.event_id
"""

# Expected result of event_pages: the public page of every stored event id.
EVENT_PAGES_SQL = f"""
WITH {_SEAT_LIST_SQL},
ids AS (SELECT DISTINCT id AS event_id FROM show_events),
pub AS (SELECT DISTINCT id FROM show_events WHERE status = 'active')
SELECT ids.event_id, pub.id IS NOT NULL AS found,
       CASE WHEN pub.id IS NOT NULL THEN COALESCE(sl.n, 0) END AS seats_total,
       CASE WHEN pub.id IS NOT NULL THEN COALESCE(sl.a, 0) END AS seats_available,
       CASE WHEN pub.id IS NOT NULL THEN COALESCE(sl.seats, []) END AS seats
FROM ids LEFT JOIN pub ON pub.id = ids.event_id LEFT JOIN sl ON sl.event_id = ids.event_id
"""
