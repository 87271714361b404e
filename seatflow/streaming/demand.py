"""Live demand per event and hour as a Structured Streaming query.

Spark's streaming state drops requests that are delivered again and keeps the
counts. A request counts in the hour it was sent, however late it arrives: no
watermark closes an hour. Every micro-batch leaves the counts so far in a folder of
its own below ``<work>/counts``, and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow import schemas
from seatflow.operators.validation import VALIDATED_REQUESTS_CTE, with_booking_checks
from seatflow.session import exists
from seatflow.streaming.state import folder_names

COUNT_SCHEMA = "event_id bigint, hour timestamp_ntz, requests bigint, seats_requested bigint"


def count_requests(requests: DataFrame) -> DataFrame:
    """Valid requests and the seats they ask for, per event and hour; works on a
    table and on a stream."""
    valid = with_booking_checks(requests.dropDuplicates(["seq"])).filter("ok")
    hour = F.make_timestamp_ntz(F.year("ts"), F.month("ts"), F.day("ts"), F.hour("ts"), F.lit(0), F.lit(0))
    return valid.groupBy("event_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.size("seat_list")).cast("bigint").alias("seats_requested"))


def run_demand_monitor(spark: SparkSession, bookings_path: str, work: str, files_per_batch: int | None = None) -> None:
    """Count all available files of the booking log; a restart resumes after the
    last batch."""
    reader = spark.readStream.schema(schemas.BOOKING_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = count_requests(reader.parquet(bookings_path)).writeStream.outputMode("complete") \
        .foreachBatch(lambda counts, i: counts.write.mode("overwrite").parquet(f"{work}/counts/batch={i}")) \
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def hourly_demand(spark: SparkSession, work: str) -> DataFrame:
    """Requests and requested seats per event and hour so far."""
    for batch in sorted((int(name.split("=")[1]) for name in folder_names(spark, f"{work}/counts")), reverse=True):
        if exists(spark, f"{work}/counts/batch={batch}/_SUCCESS"):
            return spark.read.schema(COUNT_SCHEMA).parquet(f"{work}/counts/batch={batch}")
    return spark.createDataFrame([], COUNT_SCHEMA)


# Expected result of hourly_demand over a whole log.
HOURLY_DEMAND_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT event_id, date_trunc('hour', ts) AS hour, count(*) AS requests, sum(len(seat_list)) AS seats_requested
FROM validated WHERE reason IS NULL GROUP BY ALL
"""
