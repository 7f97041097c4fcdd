"""Topic records: decoding, replay, poll summaries, compaction, deduplication, audits and
the record shapes for publishing log lines (unkeyed, keyed by client, routed by country)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.ip import country_partition
from rillet.functions.text import decode_utf8, describe_record, first_token, token
from rillet.functions.time import log_time
from rillet.operators.numbering import global_row_number
from rillet.session import materialize

DEAD_LETTER_SUFFIX = "_invalid"
US_PARTITION = 2
PLACE = ["topic", "partition"]


def decoded(records: DataFrame) -> DataFrame:
    """Records with ``key_text`` and ``value_text`` (UTF-8, invalid bytes as U+FFFD)."""
    return records.select("*", decode_utf8("key").alias("key_text"), decode_utf8("value").alias("value_text"))


def describe(records: DataFrame) -> DataFrame:
    """Decoded records plus the console consumer's ``description`` line."""
    d = decoded(records)
    return d.withColumn("description", describe_record(F.col("key_text"), F.col("value_text"),
                                                       F.col("partition"), F.col("offset")))


def partition_replay(records: DataFrame, topic: str, partition: int) -> DataFrame:
    """One partition's records in offset order with their ``position`` from 1.

    Positions come from a range-partitioned numbering, not a single-task window.
    """
    one = records.where((F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(partition)))
    return global_row_number(decoded(one), ["offset"], "position")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's position per partition: its latest commit, even if an earlier one was higher."""
    return commits.groupBy("group_id", *PLACE).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed_offset"))


def group_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Where each group stands in every partition of the topics it reads: ``committed_offset``, and the
    partition's ``newest_offset`` and ``oldest_offset``.

    A partition is known from a record or from any group's commit.
    """
    latest = latest_commits(commits)
    ends = records.groupBy(*PLACE).agg(F.max("offset").alias("newest_offset"), F.min("offset").alias("oldest_offset"))
    partitions = ends.select(*PLACE).union(latest.select(*PLACE)).distinct()
    read = latest.select("group_id", "topic").distinct().join(partitions, "topic")
    return read.join(latest, ["group_id", *PLACE], "left").join(ends, PLACE, "left")


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group trails every partition of the topics it reads. Without a commit a group starts
    at the earliest record."""
    lag = F.col("newest_offset") + 1 - F.coalesce("committed_offset", "oldest_offset")
    return group_positions(commits, records).select("group_id", *PLACE, "committed_offset", "newest_offset", lag.alias("lag"))


def unread(commits: DataFrame, records: DataFrame) -> DataFrame:
    """``group_id`` and the record's columns for every record a group has not read yet, each once.

    A partition's offsets are cut into blocks of 65,536, and each position is listed under the blocks it has still to
    read. So records are dealt by partition and block: a busy partition fills many tasks, and records that
    every group has read meet no position. One shuffle serves both the removal of repeated rows and the join.
    """
    def block(offset: Column | str) -> Column:
        return F.shiftright(offset, 16)

    start = F.coalesce("committed_offset", "oldest_offset")
    behind = (group_positions(commits, records.select(*PLACE, "offset")).where(start <= F.col("newest_offset"))
              .select("group_id", *PLACE, start.alias("_start"),
                      F.explode(F.sequence(block(F.greatest(start, "oldest_offset")), block("newest_offset"))).alias("_block")))
    dealt = records.withColumn("_block", block("offset")).repartition(*PLACE, "_block")
    once = dealt.dropDuplicates([*PLACE, "_block", "offset"])
    return (once.join(behind, [*PLACE, "_block"]).where(F.col("offset") >= F.col("_start"))
            .select("group_id", *records.columns))


def reading_delays(commits: DataFrame, records: DataFrame) -> DataFrame:
    """``group_id, topic, hour, records, unread, mean_delay, max_delay``: how long after their timestamps each group
    had read the records of an hour, in seconds.

    A group has read a record once it has committed a higher offset; setting it back later changes nothing. Each
    commit that goes beyond all earlier ones thus covers a span of offsets, and what lies behind the last one is
    unread. Records find their span by partition and block of offsets, as in ``unread``.
    """
    def block(offset: Column | str) -> Column:
        return F.shiftright(offset, 16)

    places = ["group_id", *PLACE]
    known = group_positions(commits, records.select(*PLACE, "offset")).where("newest_offset IS NOT NULL").select(*places, "oldest_offset", "newest_offset")
    by_time = Window.partitionBy(*places).orderBy("commit_time", "committed_offset").rowsBetween(Window.unboundedPreceding, -1)
    steps = (commits.select(*places, "commit_time", "committed_offset").distinct()
             .withColumn("_from", F.max("committed_offset").over(by_time)).where("_from IS NULL OR committed_offset > _from"))
    read = steps.join(known, places).select(*places, F.coalesce("_from", "oldest_offset").alias("_from"), F.col("committed_offset").alias("_to"),
                                            F.col("commit_time").alias("read_at"), "oldest_offset", "newest_offset")
    furthest = commits.groupBy(*places).agg(F.max("committed_offset").alias("_from"))
    unread_ = known.join(furthest, places, "left").select(*places, F.coalesce("_from", "oldest_offset").alias("_from"), (F.col("newest_offset") + 1).alias("_to"),
                                                          F.lit(None).cast("timestamp").alias("read_at"), "oldest_offset", "newest_offset")
    first, last = F.greatest("_from", "oldest_offset"), F.least(F.col("_to") - 1, F.col("newest_offset"))
    spans = (read.unionByName(unread_).where(first <= last)
             .select(*places, first.alias("_first"), last.alias("_last"), "read_at", F.explode(F.sequence(block(first), block(last))).alias("_block")))
    once = records.select(*PLACE, "offset", "timestamp").dropDuplicates([*PLACE, "offset"]).withColumn("_block", block("offset"))
    found = once.join(spans, [*PLACE, "_block"]).where(F.col("offset").between(F.col("_first"), F.col("_last")))
    delay = F.unix_micros("read_at") - F.unix_micros("timestamp")
    return found.groupBy("group_id", "topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("records"), F.count_if(F.col("read_at").isNull()).alias("unread"), (F.sum(delay) / F.count(delay) / 1e6).alias("mean_delay"),
        (F.max(delay) / 1e6).alias("max_delay"))


def message_digest(key: Column | str, value: Column | str) -> Column:
    """SHA-256 of a message's key and value bytes, kept apart by the key's length; NULL if either is NULL."""
    key, value = (F.col(c) if isinstance(c, str) else c for c in (key, value))
    return F.sha2(F.concat(F.octet_length(key).cast("string").cast("binary"), F.lit(b":"), key.cast("binary"), value.cast("binary")), 256)


def lost_lines(lines: DataFrame, records: DataFrame, key: str = "host", value: str = "value") -> DataFrame:
    """The lines that no record holds: none has the line's ``key`` and ``value`` as its bytes.

    Records are reduced to distinct digests before the shuffle, so none of their text travels. A record
    without a key proves no line's arrival.
    """
    arrived = records.select(message_digest("key", "value").alias("_digest")).where("_digest IS NOT NULL").distinct()
    return lines.withColumn("_digest", message_digest(key, value)).join(arrived, "_digest", "left_anti").drop("_digest")


def poll_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records read, the highest offset and its value. A record's repeated rows count once.

    Counting needs the records' places only. The counts are written first: a row for each partition, which Spark
    then sends to the second pass, where only each partition's last record keeps its value.
    """
    counted = materialize(records.select(*PLACE, "offset").distinct().groupBy(*PLACE)
                          .agg(F.count("*").alias("records"), F.max("offset").alias("last_offset")), "poll-counts")
    last = records.select(*PLACE, F.col("offset").alias("last_offset"), "value").join(counted, [*PLACE, "last_offset"])
    return (last.groupBy(*PLACE, "records", "last_offset").agg(F.first("value").alias("_last"))
            .select(*PLACE, "records", "last_offset", decode_utf8("_last").alias("last_value")))


def compact(records: DataFrame) -> DataFrame:
    """What log compaction keeps: the latest record of each (topic, partition, key); a key whose
    latest record has a NULL value (a tombstone) is removed. Records without a key are dropped."""
    latest = (records.where(F.col("key").isNotNull())
              .withColumn("key_text", decode_utf8("key"))
              .groupBy("topic", "partition", "key_text")
              .agg(F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("r")))
    return (latest.where(F.col("r.value").isNotNull())
            .select("topic", "partition", "key_text", F.col("r.offset").alias("offset"),
                    F.col("r.timestamp").alias("timestamp"), decode_utf8("r.value").alias("value_text")))


def earliest_copies(records: DataFrame) -> DataFrame:
    """One record per message (equal key and value bytes, NULL keys equal): the copy with the
    smallest (timestamp, partition, offset).

    Digests show which messages occur more than once. Only those are grouped by their bytes; all others are
    passed on as they are read, as long as the list of repeated digests is small enough for Spark to send
    it to every task.
    """
    place = ["key", "value", "partition", "offset", "timestamp"]
    digest = F.sha2(F.concat(F.coalesce(F.octet_length("key"), F.lit(-1)).cast("string").cast("binary"), F.lit(b":"),
                             F.coalesce("key", F.lit(b"")), F.coalesce("value", F.lit(b"")), F.coalesce(F.octet_length("value"), F.lit(-1)).cast("string").cast("binary")), 256)
    marked = records.select(*place, digest.alias("_digest"))
    repeated = materialize(marked.groupBy("_digest").agg(F.count("*").alias("_n")).where("_n > 1").select("_digest"), "repeated-messages")
    first = (marked.join(repeated, "_digest", "left_semi").groupBy("key", "value")
             .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("r")))
    return (marked.join(repeated, "_digest", "left_anti").select(*place)
            .unionByName(first.select("key", "value", "r.partition", "r.offset", "r.timestamp")))


def first_copies(records: DataFrame) -> DataFrame:
    """``earliest_copies`` with key and value as text."""
    return earliest_copies(records).select("partition", "offset", "timestamp", decode_utf8("key").alias("key_text"),
                                           decode_utf8("value").alias("value_text"))


def audit(produced: DataFrame, consumed: DataFrame) -> DataFrame:
    """Per (host, minute): produced and consumed counts and their difference.

    Both sides are tagged and unioned, then grouped once, so NULL host and NULL minute are
    ordinary groups and there is no join.
    """
    p = produced.select("host", "minute", F.lit(1).alias("_p"), F.lit(0).alias("_c"))
    c = consumed.select("host", "minute", F.lit(0).alias("_p"), F.lit(1).alias("_c"))
    return (p.unionByName(c).groupBy("host", "minute")
            .agg(F.sum("_p").cast("long").alias("produced"), F.sum("_c").cast("long").alias("consumed"))
            .withColumn("missing", F.col("produced") - F.col("consumed")))


def line_minute(line: Column) -> Column:
    """Minute of the time written in a log line (offset ignored); NULL when unreadable."""
    return F.date_trunc("minute", log_time(token(line, " ", 3)))


def consolidate(feeds: dict[str, DataFrame], origin: str = "origin") -> DataFrame:
    """Merge local feeds into one aggregate feed tagged with each feed's name; duplicates stay.

    Works on batch and streaming DataFrames alike (a union of streams is a stream).
    """
    tagged = [df.select(F.lit(name).alias(origin), "*") for name, df in feeds.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- publishing shapes

def unkeyed(lines: DataFrame, topic: str, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Sink records with a NULL key: the producer spreads them over the topic's partitions."""
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                        F.col(value).alias("value"), *(keep or []))


def with_origin_headers(recs: DataFrame, origin: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Move origin columns into Kafka record ``headers`` (name, UTF-8 bytes)."""
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value"))
                        for c in origin])
    return recs.select(*[c for c in recs.columns if c not in origin], headers.alias("headers"))


def origin_from_headers(recs: DataFrame, origin: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Origin columns read back from record ``headers``."""
    entries = F.map_from_entries(F.col("headers"))
    cols = [F.decode(entries[c], "UTF-8").alias(c) for c in origin]
    return recs.select("*", *cols)


def keyed_by_client(lines: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Sink records keyed by the text before the first space: one client's lines share a partition."""
    return lines.select(F.lit(topic).alias("topic"), first_token(value).alias("key"), F.col(value).alias("value"))


def routed_by_country(located: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Sink records routed by country: ``US`` to partition 2, other codes by ``country_partition``,
    and everything else (no address, no range, no code) to ``<topic>_invalid`` with no key or partition.

    ``located`` carries ``ip`` and ``iso_code`` from the range lookup.
    """
    iso = F.col("iso_code")
    ok = iso.isNotNull() & F.col("found")
    partition = F.when(iso == F.lit("US"), F.lit(US_PARTITION)).otherwise(country_partition(iso))
    return located.select(
        F.when(ok, F.lit(topic)).otherwise(F.lit(topic + DEAD_LETTER_SUFFIX)).alias("topic"),
        F.when(ok, partition).cast("int").alias("partition"),
        F.when(ok, F.col("ip")).alias("key"),
        F.col(value).alias("value"))
