"""Country counters over the enriched-event topic.

A record counts when its value is one JSON object whose ``geoip`` is an object and whose
``rounded_timestamp`` is a string; the country is ``geoip.country_name`` when that is a
string, else ``ALIEN``. The minute stays opaque text. Other records are rejects, each with
the first failing check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.text import decode_utf8

UNKNOWN_COUNTRY = "ALIEN"


def classify_events(records: DataFrame) -> DataFrame:
    """Records plus ``value_text``, ``reason`` (NULL when accepted), ``rounded_timestamp`` and ``country``."""
    text = decode_utf8("value")
    with_doc = records.select("*", text.alias("value_text")).withColumn("_doc", J.parse_object(F.col("value_text")))
    doc = F.col("_doc")
    geoip = J.at(doc, "$.geoip")
    minute = J.at(doc, "$.rounded_timestamp")
    name = J.at(doc, "$.geoip.country_name")
    reason = (F.when(doc.isNull(), F.lit("not_json"))
              .when(~J.is_object(geoip), F.lit("no_geoip"))
              .when(~J.is_string(minute), F.lit("no_minute")))
    return with_doc.select(
        *[c for c in with_doc.columns if c != "_doc"], reason.alias("reason"),
        F.when(reason.isNull(), J.as_string(minute)).alias("rounded_timestamp"),
        F.when(reason.isNull(), F.when(J.is_string(name), J.as_string(name)).otherwise(F.lit(UNKNOWN_COUNTRY)))
        .alias("country"))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value_text", "reason")


def minute_country_counts(events: DataFrame) -> DataFrame:
    """Visits per (rounded_timestamp, country) among accepted events."""
    return events.groupBy("rounded_timestamp", "country").agg(F.count("*").alias("visits"))


def counts_as_rows(counts: DataFrame) -> DataFrame:
    """One row per minute: ``cells`` maps each country to its count as decimal text.

    A minute holds at most one entry per country, so each gathered map is small.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col("country"), F.col("visits").cast("string"))))
    return (counts.groupBy(F.col("rounded_timestamp").alias("row_key"))
            .agg(F.map_from_entries(entries).alias("cells"))
            .withColumn("n_countries", F.size("cells")))


def merge_counts(stored: DataFrame, delta: DataFrame, keys: tuple[str, ...] = ("rounded_timestamp", "country"),
                 count: str = "visits") -> DataFrame:
    """Stored totals plus a batch's counts: a key missing from ``stored`` takes the delta, an
    existing one becomes old + delta, the others are kept. One union and one grouped sum."""
    both = stored.select(*keys, count).unionByName(delta.select(*keys, count))
    return both.groupBy(*keys).agg(F.sum(count).alias(count))
