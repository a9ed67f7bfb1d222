"""Location pings from a Kafka-shaped record table: decoding, de-duplication and
per-client, per-cell and per-hour summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.geo import haversine_km
from eventlake.functions.json import as_number, as_text, decode_utf8, keep_last_of_repeated_keys, parse_fields, with_parsed
from eventlake.functions.time import epoch_to_second, utc_date, utc_hour
from eventlake.operators.relational import first_by_order
from eventlake.operators.sessions import consecutive_sum, sessionize
from eventlake.session import read_table

PING_FIELDS = ["lat", "lon", "timestamp", "client_id"]
APPROX_RSD = 0.02
LATE_SECONDS = 3600


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "location_pings")


def decode_pings(records: DataFrame) -> DataFrame:
    """Kafka-shaped ping records to ``(partition, offset, broker_time, lat, lon, timestamp, client_id)``.

    Values that are not one JSON object give all-NULL fields; a field that is no number
    (``client_id``: no string) is NULL alone. ``timestamp`` is the epoch truncated
    toward zero to a whole second, NULL when absent, NaN or out of range.
    """
    keep_last_of_repeated_keys(records.sparkSession)
    p = parse_fields(decode_utf8("value"), PING_FIELDS)
    values = records.select("partition", "offset", F.col("timestamp").alias("broker_time"), "value")
    return (with_parsed(values, "p", p)
                   .select("partition", "offset", "broker_time",
                           as_number(F.col("p.lat")).alias("lat"), as_number(F.col("p.lon")).alias("lon"),
                           epoch_to_second(as_number(F.col("p.timestamp"))).alias("timestamp"),
                           as_text(F.col("p.client_id")).alias("client_id")))


def first_seen_pings(decoded: DataFrame) -> DataFrame:
    """One complete ping per (client_id, second): earliest broker time, then partition, offset."""
    full = decoded.where(F.col("client_id").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return first_by_order(full, ["client_id", "timestamp"], ["broker_time", "partition", "offset"], ["lat", "lon"])


def distinct_pings(decoded: DataFrame) -> DataFrame:
    """Batch form of the streaming de-duplication: one row per (client_id, timestamp), NULLs equal."""
    return (decoded.select("lat", "timestamp", "lon", "client_id", "broker_time", "partition", "offset")
                   .transform(lambda d: first_by_order(d, ["client_id", "timestamp"],
                                                       ["broker_time", "partition", "offset"], ["lat", "lon"]))
                   .select("lat", "timestamp", "lon", "client_id"))


def latest_client_location(records: DataFrame) -> DataFrame:
    """Each client's complete ping with the greatest (timestamp, broker time, partition, offset)."""
    d = decode_pings(records).where(F.col("client_id").isNotNull() & F.col("timestamp").isNotNull()
                                    & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (first_by_order(d, ["client_id"], ["timestamp", "broker_time", "partition", "offset"],
                           ["timestamp", "lat", "lon"], latest=True)
            .select("client_id", "timestamp", "lat", "lon"))


def latest_client_location_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_client_location(_records(spark, tables_dir))


def client_daily_pings(records: DataFrame) -> DataFrame:
    """Distinct ping seconds per (client, UTC day)."""
    d = decode_pings(records).where(F.col("client_id").isNotNull() & F.col("timestamp").isNotNull())
    return (d.select("client_id", utc_date("timestamp").alias("day"), "timestamp")
             .groupBy("client_id", "day").agg(F.count_distinct("timestamp").alias("pings")))


def client_daily_pings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_daily_pings(_records(spark, tables_dir))


def _late(d: DataFrame):
    return F.col("timestamp").isNotNull() & (
        F.unix_micros("broker_time") - F.unix_micros("timestamp") > F.lit(LATE_SECONDS * 1_000_000))


def ping_quality_report(records: DataFrame) -> DataFrame:
    """Per UTC broker day: records, and those without client, time, position, or late."""
    d = decode_pings(records)
    return (d.groupBy(utc_date("broker_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("client_id").isNull(), 1)).alias("no_client"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("no_time"),
        F.count(F.when(F.col("lat").isNull() | F.col("lon").isNull(), 1)).alias("no_position"),
        F.count(F.when(_late(d), 1)).alias("late")))


def ping_quality_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ping_quality_report(_records(spark, tables_dir))


def ping_late_arrivals(records: DataFrame) -> DataFrame:
    """Records whose device second is more than an hour before their broker time."""
    d = decode_pings(records)
    lag = F.floor((F.unix_micros("broker_time") - F.unix_micros("timestamp")) / F.lit(1_000_000)).cast("long")
    return d.where(_late(d)).select("partition", "offset", "client_id", "timestamp", "broker_time",
                                    lag.alias("lag_seconds"))


def ping_late_arrivals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ping_late_arrivals(_records(spark, tables_dir))


def client_sessions(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each client's distinct ping seconds, split at gaps over ``gap_seconds``."""
    d = decode_pings(records).select("client_id", "timestamp")
    return sessionize(d, "client_id", "timestamp", gap_seconds).select(
        "client_id", "session_start", "session_end", "pings")


def client_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_sessions(_records(spark, tables_dir))


def ping_grid_density(records: DataFrame, cell_degrees: float = 0.1) -> DataFrame:
    """De-duplicated pings and distinct clients per (UTC day, lat/lon grid cell)."""
    kept = first_seen_pings(decode_pings(records))
    scale = round(1 / cell_degrees)

    def cell(c: str):
        # floor() returns BIGINT, which would turn NaN into 0; keep a NaN coordinate NaN.
        return F.when(F.isnan(c), F.col(c)).otherwise(F.floor(F.col(c) * F.lit(scale)) / F.lit(scale))

    cells = kept.select("client_id", utc_date("timestamp").alias("day"),
                        cell("lat").alias("cell_lat"), cell("lon").alias("cell_lon"))
    return cells.groupBy("day", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("client_id").alias("clients"))


def ping_grid_density_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ping_grid_density(_records(spark, tables_dir))


def client_daily_distance(records: DataFrame) -> DataFrame:
    """Great-circle km between consecutive de-duplicated pings per (client, UTC day)."""
    kept = first_seen_pings(decode_pings(records)).select(
        "client_id", utc_date("timestamp").alias("day"), "timestamp", "lat", "lon")

    def step(prev, cur):
        return haversine_km(prev["lat"], prev["lon"], cur["lat"], cur["lon"])

    out = consecutive_sum(kept, ["client_id", "day"], "timestamp", step)
    return out.select("client_id", "day", F.col("points").alias("pings"), F.col("total").alias("km"))


def client_daily_distance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_daily_distance(_records(spark, tables_dir))


def approx_active_clients(records: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per UTC broker hour."""
    d = decode_pings(records).where(F.col("client_id").isNotNull())
    return d.groupBy(utc_hour("broker_time").alias("hour")).agg(
        F.approx_count_distinct("client_id", rsd).alias("approx_clients"))


def approx_active_clients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_active_clients(_records(spark, tables_dir))


def distinct_pings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_pings(decode_pings(_records(spark, tables_dir)))


# Reference SQL (DuckDB). Values are decoded like Spark's JSON reader: bare NaN is a
# number, a field of the wrong JSON type is NULL alone, anything else unparsable gives
# all-NULL fields; the epoch is truncated toward zero and kept only inside years 1-9999.

_DECODED_CTE = r"""
raw AS (
  SELECT "partition", "offset", "timestamp" AS broker_time,
         try_cast(regexp_replace(decode(value), '(:\s*)NaN\b', '\1"NaN"', 'g') AS JSON) AS j
  FROM location_pings),
typed AS (
  SELECT "partition", "offset", broker_time,
         CASE WHEN json_type(j, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.lat') AS DOUBLE)
              WHEN json_extract_string(j, '$.lat') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS lat,
         CASE WHEN json_type(j, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.lon') AS DOUBLE)
              WHEN json_extract_string(j, '$.lon') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS lon,
         CASE WHEN json_type(j, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.timestamp') AS DOUBLE) END AS epoch,
         CASE WHEN json_type(j, '$.client_id') = 'VARCHAR' THEN json_extract_string(j, '$.client_id') END AS client_id
  FROM raw),
decoded AS (
  SELECT "partition", "offset", broker_time, lat, lon, client_id,
         CASE WHEN epoch > -62135596801 AND epoch < 253402300800
              THEN make_timestamp(CAST(trunc(epoch) AS BIGINT) * 1000000) END AS ts
  FROM typed)
"""

_FIRST_SEEN_CTE = """
, kept AS (
  SELECT client_id, ts, arg_min(lat, (broker_time, "partition", "offset")) AS lat,
         arg_min(lon, (broker_time, "partition", "offset")) AS lon
  FROM decoded WHERE client_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY client_id, ts)
"""

LATEST_CLIENT_LOCATION_SQL = "WITH " + _DECODED_CTE + """
SELECT client_id, arg_max(ts, (ts, broker_time, "partition", "offset")) AS "timestamp",
       arg_max(lat, (ts, broker_time, "partition", "offset")) AS lat,
       arg_max(lon, (ts, broker_time, "partition", "offset")) AS lon
FROM decoded WHERE client_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY client_id
"""

CLIENT_DAILY_PINGS_SQL = "WITH " + _DECODED_CTE + """
SELECT client_id, CAST(ts AS DATE) AS day, count(DISTINCT ts) AS pings
FROM decoded WHERE client_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

PING_QUALITY_REPORT_SQL = "WITH " + _DECODED_CTE + """
SELECT CAST(make_timestamp(epoch_us(broker_time)) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE client_id IS NULL) AS no_client,
       count(*) FILTER (WHERE ts IS NULL) AS no_time,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS no_position,
       count(*) FILTER (WHERE ts IS NOT NULL AND epoch_us(broker_time) - epoch_us(ts) > 3600000000) AS late
FROM decoded GROUP BY 1
"""

PING_LATE_ARRIVALS_SQL = "WITH " + _DECODED_CTE + """
SELECT "partition", "offset", client_id, ts AS "timestamp", broker_time,
       (epoch_us(broker_time) - epoch_us(ts)) // 1000000 AS lag_seconds
FROM decoded WHERE ts IS NOT NULL AND epoch_us(broker_time) - epoch_us(ts) > 3600000000
"""

CLIENT_SESSIONS_SQL = "WITH " + _DECODED_CTE + """
, p AS (SELECT DISTINCT client_id, ts FROM decoded WHERE client_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT client_id, ts, CASE WHEN lag(ts) OVER w IS NULL
                                   OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new_session
      FROM p WINDOW w AS (PARTITION BY client_id ORDER BY ts)),
s AS (SELECT client_id, ts, sum(new_session) OVER (PARTITION BY client_id ORDER BY ts) AS sid FROM g)
SELECT client_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS pings FROM s GROUP BY client_id, sid
"""

PING_GRID_DENSITY_SQL = "WITH " + _DECODED_CTE + _FIRST_SEEN_CTE + """
SELECT CAST(ts AS DATE) AS day, CAST(floor(lat * 10) AS DOUBLE) / 10 AS cell_lat,
       CAST(floor(lon * 10) AS DOUBLE) / 10 AS cell_lon,
       count(*) AS pings, count(DISTINCT client_id) AS clients
FROM kept GROUP BY 1, 2, 3
"""

CLIENT_DAILY_DISTANCE_SQL = "WITH " + _DECODED_CTE + _FIRST_SEEN_CTE + """
, k AS (SELECT client_id, CAST(ts AS DATE) AS day, ts, lat, lon,
               lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
        FROM kept WINDOW w AS (PARTITION BY client_id, CAST(ts AS DATE) ORDER BY ts)),
h AS (SELECT *, sqrt(pow(sin(radians(lat - plat) / 2), 2)
                     + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)) AS h FROM k)
SELECT client_id, day, count(*) AS pings,
       coalesce(sum(2 * 6371.0088 * asin(CASE WHEN isnan(h) THEN h WHEN h > 1 THEN 1.0 ELSE h END)), 0.0) AS km
FROM h GROUP BY client_id, day
"""
