"""Access-log enrichment: parsed fields plus country, user-agent class and minute stamp, and
the JSON document published for each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.ip import ipv4_number
from rillet.functions.time import minute_stamp
from rillet.operators.geo import with_country
from rillet.operators.useragent import classify
from rillet.operators.weblogs import parse_access_log

PARSE_FAILURE_TAG = "_parsefailure"


def enrich(lines: DataFrame, ranges: DataFrame, rules: list, value: str = "value") -> DataFrame:
    """Every line, parsed, with ``iso_code``, ``country_name``, ``found``, ``browser``, ``os``,
    ``device`` and ``rounded_timestamp``. Lines that do not parse keep ``parsed`` false.

    The user-agent class is an expression and the range table is broadcast when small, so
    the whole enrichment runs in one scan stage without a shuffle.
    """
    parsed = parse_access_log(lines, value, keep=[c for c in lines.columns])
    with_number = parsed.withColumn("ip_number", ipv4_number(F.col("clientip")))
    located = with_country(with_number, "ip_number", ranges)
    # Classified after the join (measured faster than before it), and not wrapped in a test on
    # ``parsed``: inside a conditional branch Spark would not share the parsed agent between
    # the rules. A NULL agent (unparsed or common-format line) classifies as Other.
    agent = F.col("agent")
    return located.select(
        "*",
        *[classify(agent, rules, t).alias(t) for t in ("browser", "os", "device")],
        minute_stamp("event_time").alias("rounded_timestamp"))


def enriched_json(enriched: DataFrame, value: str = "value") -> DataFrame:
    """``enriched`` plus ``json``: the document for the enriched topic.

    A parsed line gives its fields, the minute stamp, user-agent class and ``geoip`` (an
    object with ``country_name`` and ``country_code2`` when a range with a country code holds
    the address, else ``{}``); ``extra_fields`` appears only when present. A line that does
    not parse gives ``message`` and ``tags: ["_parsefailure"]``.
    """
    base = [F.col(c) for c in ("clientip", "ident", "auth")] + [
        F.col("log_time").alias("timestamp"),
        *[F.col(c) for c in ("verb", "request", "httpversion", "response", "bytes", "referrer", "agent")]]
    tail = [F.col(c) for c in ("rounded_timestamp", "browser", "os", "device")]
    has_geo = F.col("found") & F.col("iso_code").isNotNull()
    geo_full = F.struct(F.col("country_name"), F.col("iso_code").alias("country_code2"))
    opts = {"ignoreNullFields": "false"}

    def doc(extra: bool, geo: bool):
        cols = base + ([F.col("extra_fields")] if extra else []) + tail
        cols.append((geo_full if geo else F.struct()).alias("geoip"))
        return F.to_json(F.struct(*cols), opts)

    failure = F.to_json(F.struct(F.col(value).alias("message"), F.array(F.lit(PARSE_FAILURE_TAG)).alias("tags")))
    has_extra = F.col("extra_fields").isNotNull()
    json = (F.when(~F.col("parsed"), failure)
            .when(has_extra & has_geo, doc(True, True))
            .when(has_extra, doc(True, False))
            .when(has_geo, doc(False, True))
            .otherwise(doc(False, False)))
    return enriched.withColumn("json", json)
