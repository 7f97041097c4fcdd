"""Access-log parsing and the per-line analytics built on it.

Sessions and page transitions avoid a window over a client's whole history: one client
address can make a large share of all lines. Lines are first reduced per (client, minute);
a 30-minute gap can only fall between minutes, so sessions are cut on the minute table,
which holds at most 1,440 rows per client and day, and rows are never gathered per client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.accesslog import access_log_fields
from rillet.functions.ip import ipv4_number
from rillet.functions.time import seconds_between
from rillet.session import materialize

SESSION_GAP_SECONDS = 30 * 60

PARSED_COLUMNS = ["parsed", "clientip", "ident", "auth", "log_time", "event_time", "verb", "request",
                  "httpversion", "response", "bytes", "referrer", "agent", "extra_fields"]


def parse_access_log(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per line with its typed fields; ``parsed`` is false (fields NULL) for other lines."""
    keep = keep if keep is not None else [c for c in lines.columns if c != value]
    f = access_log_fields(value)
    return lines.select(*keep, f.alias("_f")).select(*keep, *[F.col(f"_f.{c}").alias(c) for c in PARSED_COLUMNS])


def parsed_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Only the lines that parse."""
    return parse_access_log(lines, value, keep).where(F.col("parsed"))


def shareable(parsed: DataFrame, key: str, value: str = "value") -> DataFrame:
    """Parsed lines (with their text ``value``) fit to be passed on, and a pseudonym ``visitor`` for each client.

    An IPv4 address gets 0 as its last number, any other client becomes ``-`` and a user name ``user``; all else
    stays. Pseudonyms are SHA-256 keyed twice: who lacks ``key`` can't find them from a list of addresses.
    """
    client = F.when(ipv4_number(F.col("clientip")).isNotNull(), F.concat(F.substring_index("clientip", ".", 3), F.lit(".0"))).otherwise("-")
    auth = F.when(F.col("auth") == "-", "-").otherwise("user")
    rest = F.substring(F.col(value), F.length("clientip") + F.length("ident") + F.length("auth") + 3, F.length(value))
    visitor = F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), F.lit(":"), "clientip").cast("binary"), 256)).cast("binary"), 256)
    return parsed.withColumns({value: F.concat(client, F.lit(" "), "ident", F.lit(" "), auth, rest), "visitor": visitor})


# ---------------------------------------------------------------- sessions and transitions

def minute_sessions(minutes: DataFrame, client: str = "clientip", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """A (client, minute) table with ``first_t`` and ``last_t``, plus ``session_start`` and, when
    ``last_request`` is present, ``prev_request``: the previous minute's last request within
    the same session.

    A session ends where the next row is more than ``gap_seconds`` later; exactly the gap
    continues it. The window runs over minutes, at most 1,440 per client and day.
    """
    w = Window.partitionBy(client).orderBy("minute")
    prev_last = F.lag("last_t").over(w)
    new_session = prev_last.isNull() | (seconds_between(F.col("first_t"), prev_last) > F.lit(float(gap_seconds)))
    extra = [F.lag("last_request").over(w).alias("_prev_request")] if "last_request" in minutes.columns else []
    flagged = minutes.select("*", new_session.alias("_new"), *extra)
    numbered = flagged.withColumn(
        "_session_no", F.sum(F.col("_new").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy(client, "_session_no")
    prev = [F.when(~F.col("_new"), F.col("_prev_request")).alias("prev_request")] if extra else []
    return numbered.select("*", F.min("first_t").over(ws).alias("session_start"), *prev)


def sessions(rows: DataFrame, client: str = "clientip", time: str = "event_time", request: str = "request",
             gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: client, session_start, session_end, hits, distinct_requests.

    Rows are reduced once per (client, minute, request) and that reduction is written once;
    both the minute table and the distinct-request counts read it.
    """
    per_request = materialize(
        rows.groupBy(client, F.date_trunc("minute", time).alias("minute"), request)
        .agg(F.min(time).alias("first_t"), F.max(time).alias("last_t"), F.count("*").alias("hits")),
        "session-requests").where(F.col("minute").isNotNull())
    minutes = (per_request.groupBy(client, "minute")
               .agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.sum("hits").alias("hits")))
    mins = minute_sessions(minutes, client, gap_seconds)
    placed = per_request.join(mins.select(client, "minute", "session_start"), [client, "minute"])
    return (placed.groupBy(client, "session_start")
            .agg(F.max("last_t").alias("session_end"), F.sum("hits").alias("hits"),
                 F.count_distinct(request).alias("distinct_requests")))


def closed_sessions(rows: DataFrame, lateness: str = "10 minutes", client: str = "clientip", time: str = "event_time",
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of a stream: ``client, session_start, session_end, hits``, each sent once, when no row can join it any more.

    A row may come up to ``lateness`` after later ones. A pause of exactly ``gap_seconds`` continues a session
    and log times are whole seconds, so Spark's window, which is open at its end, is a second longer.
    """
    window = F.session_window(F.col(time), f"{gap_seconds + 1} seconds")
    return (rows.withWatermark(time, lateness).groupBy(client, window.alias("_window"))
            .agg(F.min(time).alias("session_start"), F.max(time).alias("session_end"), F.count("*").alias("hits"))
            .select(client, "session_start", "session_end", "hits"))


def page_transitions(rows: DataFrame, client: str = "clientip", time: str = "event_time",
                     request: str = "request", order: tuple[str, ...] = ("file_name", "line_no"),
                     gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Counts of (from_request, to_request) over consecutive rows of every session.

    An ordered window per (client, minute) gives the transitions inside each minute. A
    per-minute aggregate gives each minute's first and last request; transitions across
    minutes join a minute's first request to the previous minute's last one when both lie
    in the same session.
    """
    # Both branches below read the parsed rows; they are written once as a narrow table so the
    # raw lines are scanned and parsed a single time.
    timed = materialize(rows.select(client, time, request, *order, F.date_trunc("minute", time).alias("minute")),
                        "transition-rows").where(F.col(time).isNotNull())
    w = Window.partitionBy(client, "minute").orderBy(time, *order)
    # Every row has a request, so a NULL lag marks the first row of a minute only.
    inside = (timed.select(F.lag(request).over(w).alias("from_request"), F.col(request).alias("to_request"))
              .where(F.col("from_request").isNotNull()))
    key = F.struct(F.col(time), *[F.col(c) for c in order])
    minutes = (timed.groupBy(client, "minute")
               .agg(F.min(time).alias("first_t"), F.max(time).alias("last_t"),
                    F.min_by(request, key).alias("first_request"), F.max_by(request, key).alias("last_request")))
    mins = minute_sessions(minutes, client, gap_seconds)
    across = (mins.where(F.col("prev_request").isNotNull())
              .select(F.col("prev_request").alias("from_request"), F.col("first_request").alias("to_request")))
    return (inside.unionByName(across).groupBy("from_request", "to_request")
            .agg(F.count("*").alias("transitions")))


def request_path(request: str = "request") -> Column:
    """The request before its first question mark."""
    return F.substring_index(request, "?", 1)


def purchase_steps(rows: DataFrame, client: str = "clientip", time: str = "event_time", request: str = "request",
                   gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session with how far it came: ``viewed`` a product, then ``carted`` one, then ``paid``.
    Each step must lie at or after the first time of the one before.

    Log times are whole seconds, so a client's minute holds at most 60 times of each kind. What a minute
    adds to a visit follows from those alone; the order across minutes is settled on the minute table.
    """
    path, at = request_path(request), F.col(time)
    minutes = (rows.groupBy(client, F.date_trunc("minute", time).alias("minute"))
               .agg(F.min(time).alias("first_t"), F.max(time).alias("last_t"),
                    F.collect_set(F.when(path.startswith("/product/"), at)).alias("views"),
                    F.collect_set(F.when(path.startswith("/add_to_cart/"), at)).alias("carts"),
                    F.collect_set(F.when(path == "/checkout", at)).alias("payments"))
               .where(F.col("first_t").isNotNull()))
    view, cart, last_payment = F.array_min("views"), F.array_min("carts"), F.array_max("payments")
    cart_after_view = F.array_min(F.filter("carts", lambda t: t >= F.array_min("views")))
    steps = minutes.select(client, "minute", "first_t", "last_t", view.isNotNull().alias("view"), cart.isNotNull().alias("cart"),
                           last_payment.isNotNull().alias("payment"), cart_after_view.isNotNull().alias("view_cart"),
                           (last_payment >= cart).alias("cart_payment"), (last_payment >= cart_after_view).alias("view_cart_payment"))
    minute, session = F.col("minute"), Window.partitionBy(client, "session_start")
    viewed = minute_sessions(steps, client, gap_seconds).withColumn("_viewed", F.min(F.when(F.col("view"), minute)).over(session))
    in_cart = (minute > F.col("_viewed")) & F.col("cart") | (minute == F.col("_viewed")) & F.col("view_cart")
    carted = viewed.withColumn("_carted", F.min(F.when(in_cart, minute)).over(session))
    same_minute = F.when(F.col("_carted") == F.col("_viewed"), F.col("view_cart_payment")).otherwise(F.col("cart_payment"))
    paid = (minute > F.col("_carted")) & F.col("payment") | (minute == F.col("_carted")) & same_minute
    return carted.groupBy(client, "session_start").agg(
        (F.count("_viewed") > 0).alias("viewed"), (F.count("_carted") > 0).alias("carted"), F.coalesce(F.bool_or(paid), F.lit(False)).alias("paid"))


def search_term(request: str = "request") -> Column:
    """What a request searches for: NULL if it isn't a search, ``''`` for an empty term.

    A search has the path ``/search`` and a part ``q=`` in its query. The term is decoded (left as it is where that
    fails), in lower case, with single spaces and none at its ends.
    """
    query = F.when(F.col(request).contains("?"), F.substring(F.col(request), F.length(request_path(request)) + 2, F.length(request)))
    parts = F.filter(F.split(query, "&"), lambda part: part.startswith("q="))
    written = F.replace(F.substring(F.get(parts, F.lit(0)), 3, 2**31 - 1), F.lit("+"), F.lit(" "))
    # Decoding takes a plus for a space, and replaces invalid bytes by a mark that no valid text gains.
    decoded = F.try_url_decode(F.replace(written, F.lit("+"), F.lit("%2B")))
    mark = "\ufffd"
    sound = decoded.isNotNull() & (~decoded.contains(mark) | F.upper(written).contains("%EF%BF%BD") | written.contains(mark))
    return F.when(request_path(request) == "/search", F.trim(F.regexp_replace(F.lower(F.when(sound, decoded).otherwise(written)), " +", " ")))


def search_outcomes(rows: DataFrame, term: Column, client: str = "clientip", time: str = "event_time", request: str = "request",
                    order: tuple[str, ...] = ("file_name", "line_no"), gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``term, searches, viewed, carted``: how often each term is searched for, and how often a product view or a
    cart request follows in the session before the next search.

    Rows are put in order within a client's minute only. A minute's last search also owns what comes before the first
    search of later minutes, up to the next minute with one; that is settled on the minute table.
    """
    path = request_path(request)
    timed = materialize(rows.select(client, time, *order, F.date_trunc("minute", time).alias("minute"), term.alias("term"),
                                    path.startswith("/product/").alias("view"), path.startswith("/add_to_cart/").alias("cart")), "search-rows").where(F.col(time).isNotNull())
    in_minute = Window.partitionBy(client, "minute").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, 0)
    # Each search and the rows after it within the minute; number 0 is what comes before the first one.
    parts = (timed.withColumn("_no", F.count("term").over(in_minute)).groupBy(client, "minute", "_no")
             .agg(F.max("term").alias("term"), F.bool_or("view").alias("view"), F.bool_or("cart").alias("cart"), F.min(time).alias("first_t"), F.max(time).alias("last_t")))
    parts = materialize(parts, "search-parts")
    minutes = parts.groupBy(client, "minute").agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.max("_no").alias("_last"),
        F.coalesce(F.bool_or(F.when(F.col("_no") == 0, F.col("view"))), F.lit(False)).alias("head_view"),
        F.coalesce(F.bool_or(F.when(F.col("_no") == 0, F.col("cart"))), F.lit(False)).alias("head_cart"))
    visit = Window.partitionBy(client, "session_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    # How many minutes with a search the visit has had, with this one and before it.
    known = minute_sessions(minutes, client, gap_seconds).withColumn("_upto", F.count_if(F.col("_last") > 0).over(visit))
    later = (known.withColumn("_before", F.col("_upto") - (F.col("_last") > 0).cast("int")).groupBy(client, "session_start", F.col("_before").alias("_upto"))
             .agg(F.bool_or("head_view").alias("later_view"), F.bool_or("head_cart").alias("later_cart")))
    tails = (known.where("_last > 0").join(later, [client, "session_start", "_upto"], "left")
             .select(client, "minute", F.col("_last").alias("_no"), "later_view", "later_cart"))
    searches = parts.where("_no > 0 AND term != ''").join(tails, [client, "minute", "_no"], "left")
    return searches.groupBy("term").agg(F.count("*").alias("searches"), F.count_if(F.col("view") | F.coalesce("later_view", F.lit(False))).alias("viewed"),
                                        F.count_if(F.col("cart") | F.coalesce("later_cart", F.lit(False))).alias("carted"))


def visit_parts(rows: DataFrame, by: dict[str, Column], left_out: Column, sums: dict[str, Column] | None = None,
                client: str = "clientip", time: str = "event_time", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each session's rows summed up by the columns ``by``, without the sessions that have a row for which
    ``left_out`` is true: ``client, session_start``, the columns ``by`` and the ``sums``."""
    added = [F.sum(c).alias(name) for name, c in (sums or {}).items()]
    parts = materialize(
        rows.groupBy(client, F.date_trunc("minute", time).alias("minute"), *[c.alias(name) for name, c in by.items()])
        .agg(F.min(time).alias("first_t"), F.max(time).alias("last_t"), F.coalesce(F.bool_or(left_out), F.lit(False)).alias("left_out"), *added),
        "visit-parts").where("minute IS NOT NULL")
    minutes = (parts.groupBy(client, "minute")
               .agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.bool_or("left_out").alias("left_out")))
    session = Window.partitionBy(client, "session_start")
    kept = (minute_sessions(minutes, client, gap_seconds).withColumn("_left_out", F.bool_or("left_out").over(session))
            .where("NOT _left_out").select(client, "minute", "session_start"))
    return (parts.join(kept, [client, "minute"]).groupBy(client, "session_start", *by)
            .agg(F.max("last_t").alias("last_t"), *[F.sum(name).alias(name) for name in sums or {}]).drop("last_t"))


def visit_subtotals(parts: DataFrame, day: str, kind: str, place: str, sums: list[str], client: str = "clientip") -> DataFrame:
    """Rows of ``visit_parts`` summed up by ``day``, ``kind`` and ``place``, with every subtotal: these columns, the
    ``sums``, ``visitors`` and ``visits``. A column that a row isn't grouped by is NULL.

    Each visitor and visit is marked in its first row of a group and the marks are summed. So the rows are shuffled
    once, by client, and not once for each grouping and distinct count. This needs one ``place`` per client, and
    visits that follow each other in time: then ``day`` never falls from one row to the next.
    """
    marked = parts
    for by, rows in [("", Window.partitionBy(client).orderBy("session_start", day, kind)),
                     ("_kind", Window.partitionBy(client, kind).orderBy("session_start", day))]:
        visit_before, day_before = F.lag("session_start").over(rows), F.lag(day).over(rows)
        new_visit, new_day = ~F.col("session_start").eqNullSafe(visit_before), ~F.col(day).eqNullSafe(day_before)
        marked = marked.withColumns({f"_visitors{by}": visit_before.isNull(), f"_visitors_day{by}": new_day,
                                     f"_visits{by}": new_visit, f"_visits_day{by}": new_visit | new_day})
    by_day, by_kind = F.grouping(day) == 0, F.grouping(kind) == 0

    def total(mark: str) -> Column:
        return (F.when(by_day & by_kind, F.count_if(f"{mark}_day_kind")).when(by_day, F.count_if(f"{mark}_day"))
                .when(by_kind, F.count_if(f"{mark}_kind")).otherwise(F.count_if(mark)))

    return marked.cube(day, kind, place).agg(*[F.sum(c).alias(c) for c in sums], total("_visitors").alias("visitors"), total("_visits").alias("visits"))


def session_items(rows: DataFrame, item: Column, left_out: Column, **names) -> DataFrame:
    """``client, session_start, item``: the distinct items of each session that ``visit_parts`` keeps."""
    return visit_parts(rows, {"item": item}, left_out, **names).where("item IS NOT NULL")


def related_items(sets: DataFrame, group: list[str], k: int = 10, block: int = 256) -> DataFrame:
    """``item, rank, related_item, groups``: for each item, the ``k`` others found most often in the same group;
    ties by the other item in byte order. ``sets`` has each ``item`` of a group once.

    The items of a large group are dealt over blocks of about ``block``, and each pair of blocks is a join key
    of its own, so one long visit fills many tasks instead of one.
    """
    sets = materialize(sets, "item-sets")
    blocks = sets.groupBy(*group).agg(F.count("*").alias("_n")).where("_n > 1").select(*group, F.ceil(F.col("_n") / block).cast("int").alias("_blocks"))
    dealt = sets.join(blocks, group).withColumn("_own", F.pmod(F.xxhash64("item"), F.col("_blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select(*group, "item", F.col("_own").alias("_left"), others.alias("_right"))
    right = dealt.select(*group, F.col("item").alias("related_item"), others.alias("_left"), F.col("_own").alias("_right"))
    pairs = (left.join(right, [*group, "_left", "_right"]).where("item < related_item")
             .groupBy("item", "related_item").agg(F.count("*").alias("groups")))
    both = pairs.unionByName(pairs.select(F.col("related_item").alias("item"), F.col("item").alias("related_item"), "groups"))
    ranked = top_k(both, ["item"], [F.desc("groups"), F.asc("related_item")], k)
    return ranked.select("item", F.col("rank").cast("int").alias("rank"), "related_item", "groups")


# ---------------------------------------------------------------- per-line aggregates

def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_by_hits(rows: DataFrame, period: Column, period_name: str, item: str, k: int = 10) -> DataFrame:
    """Per period, the ``k`` items with most rows; ties by item in byte order."""
    counts = rows.groupBy(period.alias(period_name), F.col(item)).agg(F.count("*").alias("hits"))
    ranked = top_k(counts, [period_name], [F.col("hits").desc(), F.col(item).asc()], k)
    return ranked.select(period_name, F.col("rank").cast("int").alias("rank"), item, "hits")


def error_rate(rows: DataFrame, host: str = "host", time: str = "event_time") -> DataFrame:
    """Requests, server errors (status 500 and up) and their ratio per host and minute."""
    errors = F.sum(F.when(F.col("response") >= F.lit(500), 1).otherwise(0)).cast("long")
    return (rows.groupBy(host, F.date_trunc("minute", time).alias("minute"))
            .agg(F.count("*").alias("requests"), errors.alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("requests")))


def bytes_quantiles(rows: DataFrame, host: str = "host", time: str = "event_time",
                    accuracy: int = 1_000) -> DataFrame:
    """n and approximate 50th, 90th and 99th percentiles of response bytes per host and day.

    ``percentile_approx`` keeps a bounded sketch per group; with ``accuracy`` 1,000 the rank
    error is at most n / 1,000, a tenth of the 1% allowed.
    """
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    # NULL bytes are skipped by both aggregates; groups without any are dropped afterwards.
    return (rows.groupBy(host, F.to_date(time).alias("day"))
            .agg(F.count("bytes").alias("n"), q.alias("_q"))
            .where(F.col("n") > 0)
            .select(host, "day", "n", *[F.col("_q")[i].cast("double").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])]))


def late_lines(rows: DataFrame, file_name: str = "file_name", host: str = "host", time: str = "event_time") -> DataFrame:
    """Per (host, file), lines whose time is before the hour the file covers, and the largest lag.

    The hour is the ``yyyyMMddHH`` suffix after the file name's last dot; files without one
    are skipped.
    """
    suffix = F.substring_index(F.col(file_name), ".", -1)
    hour = F.when(F.col(file_name).contains(".") & suffix.rlike(r"^\d{10}\z"),
                  F.try_to_timestamp(suffix, F.lit("yyyyMMddHH")))
    staged = rows.select(host, file_name, time, hour.alias("file_hour"))
    is_late = F.coalesce(F.col(time) < F.col("file_hour"), F.lit(False))
    lag = F.when(is_late, seconds_between(F.col("file_hour"), F.col(time)))
    # Files without late lines are dropped after aggregating, not by a filter on the parsed
    # time, which the optimizer would push below the parsing and evaluate twice.
    return (staged.groupBy(host, file_name)
            .agg(F.count(lag).alias("late_lines"), F.max(lag).alias("max_lateness_seconds"))
            .where(F.col("late_lines") > 0))
