"""Apache access-log line parsing as Spark expressions.

Common format::

    CLIENT IDENT AUTH [dd/MMM/yyyy:HH:mm:ss +hhmm] "VERB REQUEST HTTP/VERSION" RESPONSE BYTES

Combined format adds `` "REFERRER" "AGENT"``. Either may be followed by a space and any rest
(response time, upstream and so on). Combined is tried first. One regular expression with an
optional combined part does both tries: the engine attempts the combined part before
skipping it, which is the same order. Patterns end in ``\\z``: Java's ``$`` would also accept a
line that ends in a line terminator such as a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import as_col
from rillet.functions.time import log_time_with_offset

# English month abbreviations, matched with their case.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

_FIELD = "([^ ]+)"
ACCESS_LOG_PATTERN = (
    "(?s)^"
    + _FIELD + " " + _FIELD + " " + _FIELD                                  # 1 client, 2 ident, 3 auth
    + r" \[(\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"  # 4 time
    + ' "' + _FIELD + " " + _FIELD + " HTTP/" + _FIELD + '"'                # 5 verb, 6 request, 7 version
    + r" (\d+) (\d+|-)"                                                     # 8 response, 9 bytes
    + '( "([^"]*)" "([^"]*)")?'                                             # 10 combined part: 11 referrer, 12 agent
    + r"(?: (.*))?\z"                                                       # 13 rest
)
_GROUPS = 13
# Separator for pulling every group out with a single regex pass. A line holding it falls
# back to one extraction per group, so results never depend on it.
_SEP = "\u0001"
_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))

# Growing prefixes of the common format, and the reason given when a line fails to reach each.
_PREFIX_CHECKS = [
    ("bad_time", "(?s)^" + _FIELD + " " + _FIELD + " " + _FIELD
     + r" \[\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]"),
    ("bad_request", ' "' + _FIELD + " " + _FIELD + " HTTP/" + _FIELD + '"'),
    ("bad_status", r" \d+ (?:\d+|-)"),
]


def parse_failure_reason(value: Column | str) -> Column:
    """Why a line matches neither log format: ``empty``, ``bad_time`` (the three leading fields
    and the bracketed time), ``bad_request`` (the quoted request), ``bad_status`` (status and
    bytes) or ``bad_tail`` (text after them not separated by a space); NULL for a line that parses.
    """
    v = as_col(value)
    chain = F.when(v == F.lit(""), F.lit("empty"))
    prefix = ""
    for reason, part in _PREFIX_CHECKS:
        prefix += part
        chain = chain.when(~v.rlike(prefix), F.lit(reason))
    return F.when(~F.coalesce(v.rlike(ACCESS_LOG_PATTERN), F.lit(False)), chain.otherwise(F.lit("bad_tail")))


def access_log_fields(value: Column | str) -> Column:
    """A struct of the line's fields; every field NULL when the line matches neither format.

    Fields: ``parsed``, ``combined``, ``clientip``, ``ident``, ``auth``, ``log_time``,
    ``event_time``, ``verb``, ``request``, ``httpversion``, ``response``, ``bytes``,
    ``referrer``, ``agent``, ``extra_fields``.
    """
    v = as_col(value)
    parsed = F.coalesce(v.rlike(ACCESS_LOG_PATTERN), F.lit(False))
    fast = F.split(F.regexp_replace(v, ACCESS_LOG_PATTERN, _REPLACEMENT), _SEP, _GROUPS)
    slow = F.array(*[F.regexp_extract(v, ACCESS_LOG_PATTERN, i) for i in range(1, _GROUPS + 1)])
    groups = F.when(parsed, F.when(v.contains(_SEP), slow).otherwise(fast))

    def g(i: int) -> Column:
        return F.get(groups, i - 1)

    combined = g(10) != F.lit("")
    rest = F.regexp_replace(g(13), "^ +", "")
    bytes_text = g(9)
    return F.struct(
        parsed.alias("parsed"),
        F.when(parsed, combined).alias("combined"),
        g(1).alias("clientip"),
        g(2).alias("ident"),
        g(3).alias("auth"),
        g(4).alias("log_time"),
        log_time_with_offset(g(4)).alias("event_time"),
        g(5).alias("verb"),
        g(6).alias("request"),
        g(7).alias("httpversion"),
        g(8).try_cast("int").alias("response"),
        F.when(bytes_text != F.lit("-"), bytes_text.try_cast("long")).alias("bytes"),
        F.when(combined, g(11)).alias("referrer"),
        F.when(combined, g(12)).alias("agent"),
        F.when(rest != F.lit(""), rest).alias("extra_fields"),
    )
