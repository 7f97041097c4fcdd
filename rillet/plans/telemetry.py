"""Jobs over the enriched-event topic (country counters) and the device telemetry topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import countries, devices
from rillet.session import materialize, prepare
from rillet.sources.tables import distinct_records, read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    """Each record once, classified. Records are deduplicated after parsing: filters on
    ``reason`` then stay above the aggregate, so every value is parsed once, before the shuffle."""
    prepare(spark)
    return distinct_records(countries.classify_events(read_table(spark, root, "enriched_events")))


def country_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per minute and country from the enriched-event topic, each record counted once."""
    return countries.minute_country_counts(countries.accepted(_events(spark, root)))


def country_count_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Enriched-event records the country counter cannot use, with the reason."""
    return countries.rejected(_events(spark, root))


def country_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """The country counter table as rows: one per minute, countries as cells holding counts as text."""
    return countries.counts_as_rows(country_minute_counts(spark, root))


def _flat(spark: SparkSession, root: str) -> DataFrame:
    """Flattened records, repeated copies included: keyed picks are unaffected by copies."""
    prepare(spark)
    return devices.flatten_readings(read_table(spark, root, "device_records"))


def _flat_once(spark: SparkSession, root: str) -> DataFrame:
    """Each record once, flattened; deduplicated after parsing, as ``_events``."""
    return distinct_records(_flat(spark, root))


def _winners(spark: SparkSession, root: str) -> DataFrame:
    return devices.upsert_latest(_flat(spark, root))


def device_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Flat device readings upserted by device and time; the latest delivery wins."""
    return _winners(spark, root).select(*devices.READING_COLUMNS)


def device_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Flat device readings where the first delivery of a key is kept and later ones ignored."""
    return devices.insert_if_absent(_flat(spark, root)).select(*devices.READING_COLUMNS)


def device_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Device records that cannot be stored, with the first reason found."""
    return devices.rejected(_flat_once(spark, root))


def device_reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted reading as one flat row, nothing replaced."""
    return devices.accepted(_flat_once(spark, root)).select(
        "partition", "offset", "row_key", "deviceID", "temperature", "temperature_raw", "latitude", "longitude",
        "time", "reading_time", F.col("timestamp").alias("record_time"))


def device_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Readings and min/max/mean temperature per device and minute of reading time."""
    return devices.minute_stats(devices.known_devices(_winners(spark, root)))


def device_neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """Each device's hourly mean temperature against that of the devices within 250 km, to find sensors that measure wrongly."""
    return devices.neighbour_check(materialize(devices.known_devices(_winners(spark, root)), "readings"))


def device_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each device's reading with the latest reading time."""
    return devices.latest_state(devices.known_devices(_winners(spark, root)))


def device_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from their device's mean temperature."""
    return devices.temperature_anomalies(devices.known_devices(_winners(spark, root)))


def device_reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silences of more than 30 minutes between consecutive readings of a device."""
    return devices.reading_gaps(devices.known_devices(_winners(spark, root)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EVENTS_SQL = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS value_text
  FROM enriched_events
),
doc AS (
  SELECT *, CASE WHEN json_valid(value_text) AND json_type(value_text::JSON) = 'OBJECT' THEN value_text::JSON END AS j
  FROM rec
),
checked AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN coalesce(json_type(j, '$.geoip'), '') <> 'OBJECT' THEN 'no_geoip'
              WHEN coalesce(json_type(j, '$.rounded_timestamp'), '') <> 'VARCHAR' THEN 'no_minute' END AS reason
  FROM doc
),
events AS (
  SELECT j ->> '$.rounded_timestamp' AS rounded_timestamp,
         CASE WHEN json_type(j, '$.geoip.country_name') = 'VARCHAR' THEN j ->> '$.geoip.country_name'
              ELSE 'ALIEN' END AS country
  FROM checked WHERE reason IS NULL
)"""

COUNTRY_MINUTE_COUNTS_SQL = f"""
WITH {_EVENTS_SQL}
SELECT rounded_timestamp, country, count(*) AS visits FROM events GROUP BY ALL
"""

COUNTRY_COUNT_REJECTS_SQL = f"""
WITH {_EVENTS_SQL}
SELECT topic, "partition", "offset", value_text, reason FROM checked WHERE reason IS NOT NULL
"""

COUNTRY_COUNT_ROWS_SQL = f"""
WITH {_EVENTS_SQL},
c AS (SELECT rounded_timestamp, country, count(*) AS visits FROM events GROUP BY ALL)
SELECT rounded_timestamp AS row_key, map_from_entries(list((country, visits::VARCHAR))) AS cells,
       count(*)::INTEGER AS n_countries
FROM c GROUP BY rounded_timestamp
"""

_READINGS_SQL = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         try(decode(value)) AS text
  FROM device_records
),
doc AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text::JSON) = 'OBJECT'
                 THEN text::JSON END AS j
  FROM rec
),
typed AS (
  SELECT *, json_type(j, '$.data.temperature') AS temp_type, json_type(j, '$.data.time') AS time_type,
         TRY_CAST(trunc((j ->> '$.data.temperature')::DOUBLE) AS INTEGER) AS temp_int
  FROM doc
),
checked AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN coalesce(json_type(j, '$.data'), '') <> 'OBJECT' THEN 'no_data'
              WHEN coalesce(json_type(j, '$.data.location'), '') <> 'OBJECT' THEN 'no_location'
              WHEN temp_type IS NULL OR temp_type = 'NULL' THEN 'no_temperature'
              WHEN temp_type NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR temp_int IS NULL THEN 'bad_temperature'
              WHEN time_type IS NULL OR time_type = 'NULL' THEN 'no_time'
              WHEN time_type <> 'VARCHAR' OR NOT regexp_full_match(j ->> '$.data.time', '[0-9]{1,18}') THEN 'bad_time'
         END AS reason
  FROM typed
),
readings AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_type(j, '$.data.deviceId') = 'VARCHAR' THEN j ->> '$.data.deviceId' ELSE 'Weird' END AS device_id,
         j ->> '$.data.time' AS time_text,
         temp_int AS temperature,
         (j ->> '$.data.temperature')::DOUBLE AS temperature_raw,
         CASE WHEN coalesce(json_type(j, '$.data.location.latitude'), 'NULL') = 'NULL' THEN 'Weird'
              WHEN json_type(j, '$.data.location.latitude') = 'VARCHAR' THEN j ->> '$.data.location.latitude'
              ELSE (j -> '$.data.location.latitude')::VARCHAR END AS latitude,
         CASE WHEN coalesce(json_type(j, '$.data.location.longitude'), 'NULL') = 'NULL' THEN 'Weird'
              WHEN json_type(j, '$.data.location.longitude') = 'VARCHAR' THEN j ->> '$.data.location.longitude'
              ELSE (j -> '$.data.location.longitude')::VARCHAR END AS longitude,
         make_timestamp((j ->> '$.data.time')::BIGINT * 1000) AS reading_time
  FROM checked WHERE reason IS NULL
),
flat AS (
  SELECT "partition", "offset", "timestamp", device_id || '-' || time_text AS row_key, device_id AS "deviceID",
         temperature, temperature_raw, latitude, longitude,
         strftime(reading_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS "time", reading_time
  FROM readings
),
latest AS (
  SELECT row_key, arg_max(flat, ("timestamp", "partition", "offset")) AS r FROM flat GROUP BY row_key
),
winners AS (
  SELECT r.* FROM latest
),
known AS (SELECT * FROM winners WHERE "deviceID" <> 'Weird')"""

DEVICE_UPSERT_LATEST_SQL = f"""
WITH {_READINGS_SQL}
SELECT row_key, "deviceID", temperature, latitude, longitude, "time" FROM winners
"""

DEVICE_INSERT_IF_ABSENT_SQL = f"""
WITH {_READINGS_SQL},
first AS (SELECT row_key, arg_min(flat, ("timestamp", "partition", "offset")) AS r FROM flat GROUP BY row_key)
SELECT r.row_key, r."deviceID", r.temperature, r.latitude, r.longitude, r."time" FROM first
"""

DEVICE_READING_HISTORY_SQL = f"""
WITH {_READINGS_SQL}
SELECT "partition", "offset", row_key, "deviceID", temperature, temperature_raw, latitude, longitude, "time",
       reading_time, timezone('UTC', "timestamp") AS record_time
FROM flat
"""

DEVICE_MINUTE_STATS_SQL = f"""
WITH {_READINGS_SQL}
SELECT "deviceID", date_trunc('minute', reading_time) AS minute, count(*) AS readings,
       min(temperature_raw) AS min_temp, max(temperature_raw) AS max_temp, avg(temperature_raw) AS avg_temp
FROM known GROUP BY ALL
"""

DEVICE_NEIGHBOUR_CHECK_SQL = f"""
WITH {_READINGS_SQL},
l AS (SELECT "deviceID", arg_max(known, (reading_time, row_key)) AS r FROM known GROUP BY ALL),
d AS (SELECT "deviceID" AS d, radians(r.latitude::DOUBLE) AS lat, radians(r.longitude::DOUBLE) AS lon FROM l
      WHERE regexp_full_match(r.latitude, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(r.longitude, '-?[0-9]+(\\.[0-9]+)?')
        AND abs(try_cast(r.latitude AS DOUBLE)) <= 90 AND abs(try_cast(r.longitude AS DOUBLE)) <= 180),
near AS (SELECT a.d, b.d AS other FROM d a JOIN d b ON a.d != b.d
         AND 12742 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 250),
h AS (SELECT "deviceID" AS d, date_trunc('hour', reading_time) AS hour, avg(temperature_raw) AS t FROM known WHERE reading_time IS NOT NULL GROUP BY ALL)
SELECT h.d AS "deviceID", h.hour, h.t AS mean_temp, count(*) AS neighbours, avg(o.t) AS neighbour_temp, h.t - avg(o.t) AS deviation
FROM h JOIN near ON near.d = h.d JOIN h o ON o.d = near.other AND o.hour = h.hour GROUP BY h.d, h.hour, h.t
"""

DEVICE_LATEST_STATE_SQL = f"""
WITH {_READINGS_SQL},
l AS (SELECT "deviceID", arg_max(known, (reading_time, row_key)) AS r FROM known GROUP BY ALL)
SELECT "deviceID", r.reading_time, r.temperature_raw, r.latitude, r.longitude FROM l
"""

DEVICE_TEMPERATURE_ANOMALIES_SQL = f"""
WITH {_READINGS_SQL},
s AS (
  SELECT *, avg(temperature_raw) OVER (PARTITION BY "deviceID") AS device_mean,
         stddev_pop(temperature_raw) OVER (PARTITION BY "deviceID") AS device_sd
  FROM known
)
SELECT row_key, "deviceID", reading_time, temperature_raw, device_mean, device_sd
FROM s WHERE device_sd > 0 AND abs(temperature_raw - device_mean) > 3 * device_sd
"""

DEVICE_READING_GAPS_SQL = f"""
WITH {_READINGS_SQL},
o AS (
  SELECT "deviceID", lag(reading_time) OVER (PARTITION BY "deviceID" ORDER BY reading_time) AS gap_start,
         reading_time AS gap_end
  FROM known
)
SELECT "deviceID", gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM o WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
"""


def device_location_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Devices grouped into k clusters by their mean reported location (k-means until centres settle)."""
    from rillet.operators.clusters import cluster_devices, device_locations
    readings = devices.known_devices(devices.accepted(_flat_once(spark, root)))
    return cluster_devices(device_locations(readings), k=k)


COUNTER_FAMILY = "metrics"


def device_cells(spark: SparkSession, root: str) -> DataFrame:
    """The device table as stored: the winning reading of each row key as text cells of family
    ``data`` (qualifiers ``deviceID``, ``temperature``, ``latitude``, ``longitude``, ``time``)."""
    return devices.as_cells(_winners(spark, root))


def country_count_cells(spark: SparkSession, root: str) -> DataFrame:
    """The country counter table as stored cells: row = minute, family ``metrics``,
    qualifier = country, value = the count as decimal text."""
    counts = country_minute_counts(spark, root)
    return counts.select(F.col("rounded_timestamp").alias("row_key"), F.lit(COUNTER_FAMILY).alias("family"),
                         F.col("country").alias("qualifier"), F.col("visits").cast("string").alias("value"))


DEVICE_CELLS_SQL = f"""
WITH {_READINGS_SQL}
SELECT row_key, 'data' AS family, unnest(['deviceID', 'temperature', 'latitude', 'longitude', 'time']) AS qualifier,
       unnest(["deviceID", temperature::VARCHAR, latitude, longitude, "time"]) AS value
FROM winners
"""

COUNTRY_COUNT_CELLS_SQL = f"""
WITH {_EVENTS_SQL}
SELECT rounded_timestamp AS row_key, 'metrics' AS family, country AS qualifier, count(*)::VARCHAR AS value
FROM events GROUP BY rounded_timestamp, country
"""
