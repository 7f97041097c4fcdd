"""Device readings from the telemetry topic: validation, flattening, keyed upserts and
per-device analytics.

A reading is ``{"data": {"deviceId", "temperature", "location": {"latitude", "longitude"},
"time"}}`` with ``time`` in epoch milliseconds as text. Missing ``deviceId``, ``latitude``
or ``longitude`` become ``Weird``; other defects reject the record with the first reason.
The row key is ``<deviceID>-<raw time text>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.time import epoch_millis_to_timestamp, iso_millis, seconds_between
from rillet.operators.cells import PUT, to_cells

MISSING_TEXT = "Weird"
READING_COLUMNS = ["row_key", "deviceID", "temperature", "latitude", "longitude", "time"]
RECORD_ORDER = ["timestamp", "partition", "offset"]
FAMILY = "data"
# Columns of the device table: a cell's changes are ordered by their record's place in the topic.
CHANGE_COLUMNS = ("row_key STRING, family STRING, qualifier STRING, "
                  "seq STRUCT<timestamp: TIMESTAMP, partition: INT, offset: BIGINT>, op STRING, value STRING")


def _coordinate(location, name: str):
    """Text as given, a number as written; ``Weird`` when missing."""
    v = J.at(location, f"$.{name}")
    return (F.when(J.is_missing_or_null(v), F.lit(MISSING_TEXT))
            .when(J.is_number(v), J.number_as_written(v, name, F.col("value_text"))).otherwise(J.as_text(v)))


def flatten_readings(records: DataFrame) -> DataFrame:
    """Records plus ``value_text``, ``reason`` (NULL when accepted) and the flat reading columns:
    ``row_key``, ``deviceID``, ``temperature`` (truncated toward zero), ``temperature_raw``,
    ``latitude``, ``longitude``, ``time`` (ISO text) and ``reading_time``. A time of up to 18 digits is
    accepted; both time columns are NULL where it lies beyond the year 9999."""
    raw = F.col("value").cast("string")
    staged = records.select("*", F.make_valid_utf8(raw).alias("value_text"), F.is_valid_utf8(raw).alias("_utf8"))
    staged = staged.withColumn("_doc", F.when(F.col("_utf8"), J.parse_object(F.col("value_text"))))
    doc = F.col("_doc")
    data = J.at(doc, "$.data")
    location = J.at(doc, "$.data.location")
    temp = J.at(doc, "$.data.temperature")
    time = J.at(doc, "$.data.time")
    time_text = J.as_string(time)
    temp_int = J.as_double(temp).try_cast("int")
    reason = (F.when(doc.isNull(), F.lit("not_json"))
              .when(~J.is_object(data), F.lit("no_data"))
              .when(~J.is_object(location), F.lit("no_location"))
              .when(J.is_missing_or_null(temp), F.lit("no_temperature"))
              .when(~J.is_number(temp) | temp_int.isNull(), F.lit("bad_temperature"))
              .when(J.is_missing_or_null(time), F.lit("no_time"))
              .when(~J.is_string(time) | ~F.coalesce(time_text.rlike(r"^[0-9]{1,18}\z"), F.lit(False)),
                    F.lit("bad_time")))
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    device = J.at(doc, "$.data.deviceId")
    device_id = F.when(J.is_string(device), J.as_string(device)).otherwise(F.lit(MISSING_TEXT))
    reading_time = epoch_millis_to_timestamp(time_text.try_cast("long"))
    keep = list(records.columns)
    return staged.select(
        *keep, "value_text", "reason",
        F.when(ok, F.concat(device_id, F.lit("-"), time_text)).alias("row_key"),
        F.when(ok, device_id).alias("deviceID"),
        F.when(ok, temp_int).alias("temperature"),
        F.when(ok, J.as_double(temp)).alias("temperature_raw"),
        F.when(ok, _coordinate(location, "latitude")).alias("latitude"),
        F.when(ok, _coordinate(location, "longitude")).alias("longitude"),
        F.when(ok, iso_millis(reading_time)).alias("time"),
        F.when(ok, reading_time).alias("reading_time"))


def accepted(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("reason").isNull())


def rejected(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value_text", "reason")


def as_cells(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Five text cells of family ``data`` for each reading."""
    return to_cells(readings, F.col("row_key"), FAMILY, {q: F.col(q) for q in READING_COLUMNS[1:]}, keep)


def as_changes(readings: DataFrame) -> DataFrame:
    """Readings with their record's columns as puts to a table of ``CHANGE_COLUMNS``."""
    return as_cells(readings.withColumn("seq", F.struct(*RECORD_ORDER)), keep=("seq",)).withColumn("op", F.lit(PUT))


def key_slot(row_key: str = "row_key"):
    """The hour of the reading that a row key names, as one of 8,192 slots. Keys of readings taken about
    the same time share few slots, so a search for their keys can leave out most of a stored table."""
    hour = F.floor(F.substring_index(row_key, "-", -1).try_cast("long") / 3_600_000)
    return F.pmod(F.coalesce(hour, F.lit(0)), F.lit(8192)).cast("int")


def first_deliveries(readings: DataFrame) -> DataFrame:
    """The first record of each row key, with all its columns."""
    first = readings.groupBy("row_key").agg(F.min_by(F.struct(*readings.columns), F.struct(*RECORD_ORDER)).alias("r"))
    return first.select("r.*")


PICKED_COLUMNS = ["deviceID", "temperature", "temperature_raw", "latitude", "longitude", "time", "reading_time"]


def _pick(flat: DataFrame, latest: bool) -> DataFrame:
    """One accepted reading per row key, by record order.

    Takes all flattened records, rejects included: a rejected record has no ordering, so
    ``max_by``/``min_by`` never pick it, and the NULL-key group of rejects yields NULL and is
    dropped after the aggregate. Filtering rejects first would let Catalyst copy the whole
    validation expression into a pushed-down filter and parse every document twice.
    """
    order = F.when(F.col("reason").isNull(), F.struct(*RECORD_ORDER))
    chosen = (F.max_by if latest else F.min_by)(F.struct(*PICKED_COLUMNS), order)
    picked = flat.groupBy("row_key").agg(chosen.alias("r"))
    return picked.where(F.col("r").isNotNull()).select("row_key", "r.*")


def upsert_latest(flat: DataFrame) -> DataFrame:
    """One reading per row key: the delivery with the greatest (timestamp, partition, offset) wins."""
    return _pick(flat, latest=True)


def insert_if_absent(flat: DataFrame) -> DataFrame:
    """One reading per row key: the first delivery is kept and later ones ignored."""
    return _pick(flat, latest=False)


def known_devices(winners: DataFrame) -> DataFrame:
    return winners.where(F.col("deviceID") != F.lit(MISSING_TEXT))


def minute_stats(readings: DataFrame) -> DataFrame:
    """Readings and min, max and mean temperature per device and minute of reading time."""
    return (readings.where(F.col("reading_time").isNotNull())
            .groupBy("deviceID", F.date_trunc("minute", "reading_time").alias("minute"))
            .agg(F.count("*").alias("readings"), F.min("temperature_raw").alias("min_temp"),
                 F.max("temperature_raw").alias("max_temp"), F.avg("temperature_raw").alias("avg_temp")))


def latest_state(readings: DataFrame) -> DataFrame:
    """Each device's reading with the latest reading time (ties: greater row key)."""
    order = F.struct("reading_time", "row_key")
    r = F.max_by(F.struct("reading_time", "temperature_raw", "latitude", "longitude"), order)
    return readings.groupBy("deviceID").agg(r.alias("r")).select("deviceID", "r.*")


def temperature_anomalies(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their device's mean.

    Device statistics come from a grouped aggregate (partial sums per task, so a busy device
    is never gathered in one place) and are joined back on the device.
    """
    stats = (readings.groupBy("deviceID")
             .agg(F.avg("temperature_raw").alias("device_mean"), F.stddev_pop("temperature_raw").alias("device_sd")))
    joined = readings.join(stats, "deviceID")
    far = F.abs(F.col("temperature_raw") - F.col("device_mean")) > F.lit(sigmas) * F.col("device_sd")
    return joined.where(far & (F.col("device_sd") > F.lit(0.0))).select(
        "row_key", "deviceID", "reading_time", "temperature_raw", "device_mean", "device_sd")


EARTH_KM = 6371.0


def neighbour_check(readings: DataFrame, near_km: float = 250.0) -> DataFrame:
    """``deviceID, hour, mean_temp, neighbours, neighbour_temp, deviation``: each device's hourly mean temperature against
    the mean of the devices at most ``near_km`` away with a reading in the same hour.

    A device's place is that of its latest reading; devices without a valid one are left out. Places lie in cubes
    of ``near_km`` around the earth's centre. Near ones are in the same or a touching cube, at the poles and across
    the 180th meridian too, so each place is compared with those of 27 cubes.
    """
    def degrees(name: str, most: int):
        return F.when(F.col(name).rlike(r"^-?[0-9]+(\.[0-9]+)?\z") & (F.abs(F.col(name).try_cast("double")) <= most), F.radians(F.col(name).try_cast("double")))

    placed = latest_state(readings).select("deviceID", degrees("latitude", 90).alias("lat"), degrees("longitude", 180).alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")
    axes = {"x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat")}
    cubes = placed.select("*", *[F.floor(v * EARTH_KM / near_km).alias(axis) for axis, v in axes.items()])
    around = F.sequence(F.lit(-1), F.lit(1))
    spread = cubes
    for axis in axes:
        spread = spread.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    others = spread.select(F.col("deviceID").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *axes)
    arc = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
    near = cubes.join(others, list(axes)).where((F.col("deviceID") != F.col("other")) & (2 * EARTH_KM * F.asin(F.sqrt(F.least(arc, F.lit(1.0)))) <= near_km))
    hourly = (readings.where("reading_time IS NOT NULL").groupBy("deviceID", F.date_trunc("hour", "reading_time").alias("hour"))
              .agg(F.avg("temperature_raw").alias("mean_temp")))
    beside = hourly.select(F.col("deviceID").alias("other"), "hour", F.col("mean_temp").alias("other_temp"))
    compared = (hourly.join(near.select("deviceID", "other"), "deviceID").join(beside, ["other", "hour"])
                .groupBy("deviceID", "hour", "mean_temp").agg(F.count("*").alias("neighbours"), F.avg("other_temp").alias("neighbour_temp")))
    return compared.withColumn("deviation", F.col("mean_temp") - F.col("neighbour_temp"))


def reading_gaps(readings: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Consecutive readings of a device more than ``gap_seconds`` apart.

    Readings are first reduced to each device's minutes (first and last time); a gap longer
    than a minute can only fall between minutes, so the ordered window runs over at most
    1,440 rows per device and day instead of every reading.
    """
    timed = readings.where(F.col("reading_time").isNotNull())
    minutes = (timed.groupBy("deviceID", F.date_trunc("minute", "reading_time").alias("minute"))
               .agg(F.min("reading_time").alias("first_t"), F.max("reading_time").alias("last_t")))
    w = Window.partitionBy("deviceID").orderBy("minute")
    prev = minutes.select("deviceID", F.lag("last_t").over(w).alias("gap_start"), F.col("first_t").alias("gap_end"))
    gap = seconds_between(F.col("gap_end"), F.col("gap_start"))
    return (prev.where(F.col("gap_start").isNotNull() & (gap > F.lit(float(gap_seconds))))
            .select("deviceID", "gap_start", "gap_end", gap.alias("gap_seconds")))
