"""Document fingerprints from spot signatures: chains of content words after common words.

Common words such as articles and prepositions run through prose but hardly through menus or lists.
Each one anchors a signature, the next content words after it. So does a fixed share of all content
words, chosen by hash, for lists and other languages have no such common words. A document's
fingerprint is the set of its signatures, and the Jaccard similarity of two sets is the documents' likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Anchors: frequent function words of English, German, French and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
           "au aux ce dans du en est et la le les par pas pour que qui sur un une "
           "al con del el las lo los no para por se su y").split()
CHAIN = 3
# One in so many content words is an anchor too.
HASHED = 4
DOCS_PER_RANGE, MOST_RANGES = 5_000, 4_000


def signatures(text: Column) -> Column:
    """Sorted distinct signatures of a text; its start counts as an anchor, so only text without
    letters and digits has none."""
    plain = F.concat(F.lit(f" {ANCHORS[0]} "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    plain = F.regexp_replace(plain, " +", " ")
    # One match for each anchor: a repeated group would recurse once for each of thousands in a row.
    marked = F.regexp_replace(plain, f"(?<= )(?:{'|'.join(ANCHORS)}) ", "|")
    chains = F.regexp_extract_all(marked, F.lit(rf"\|(?=([^ |]+(?: \|*[^ |]+){{0,{CHAIN - 1}}}))"), F.lit(1))
    after_common = F.transform(chains, lambda chain: F.hash(F.translate(chain, "|", "")))

    def after_hashed(words: Column) -> Column:
        anchor = lambda word, i: (F.pmod(F.hash(word), F.lit(HASHED)) == 0) & (i < F.size(words) - 1)
        found = F.transform(words, lambda word, i: F.when(anchor(word, i), F.hash(F.array_join(F.slice(words, i + 2, F.lit(CHAIN)), " "))))
        return F.filter(found, lambda signature: signature.isNotNull())

    # The words are bound once; named in the inner function they would be split again for each word.
    words = F.split(F.trim(F.translate(marked, "|", "")), " ")
    return F.array_sort(F.array_distinct(F.concat(after_common, F.flatten(F.transform(F.array(words), after_hashed)))))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones."""
    shared = F.size(F.array_intersect(left, right))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(shared / (F.size(left) + F.size(right) - shared))


def fingerprint(found: Column) -> Column:
    return F.array_join(found.cast("array<string>"), ",")


def in_ranges(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Documents dealt into ranges of doc_id, and a window in which each one's successor follows it.

    Each range ends with a copy of the first document of the next range, marked ``guest``; after the
    last range comes the first again. So no range needs another, and none is larger than it must be.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    count = docs.count()
    n = min(max(count // DOCS_PER_RANGE, 1), MOST_RANGES)
    starts = docs.select(key.alias("key")).agg(F.percentile_approx("key", [i / n for i in range(n)], 100_000)).first()[0] or [0]
    starts = sorted({docs.select(F.min(key)).first()[0] or 0, *starts})
    bounds = F.array(*[F.lit(start).cast("long") for start in starts])
    at = F.size(F.filter(bounds, lambda start: start <= F.col("key")))
    before = F.when(F.col("key") == F.element_at(bounds, F.col("at")), F.when(F.col("at") == 1, len(starts)).otherwise(F.col("at") - 1))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).withColumn("at", at)
    ranges = F.array_compact(F.array(F.struct(F.col("at").alias("range"), F.lit(False).alias("guest")),
                                     F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("guest")))))
    return (placed.select("doc_id", "text", "key", F.inline(ranges)),
            Window.partitionBy("range").orderBy("guest", "key", "text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Every document against its successor by doc_id and against a text made half of each.

    Reads ``doc_id`` and ``text``. Returns ``doc_id, text, edited`` (the last half of the text replaced by
    as much of the successor's beginning), the signature sets ``found`` and ``edited_found``, and the
    likenesses ``near_edited`` and ``near_next``. A null text is empty; null doc_ids come first.
    """
    placed, order = in_ranges(docs)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next", F.lit(1), half))
    follows = placed.withColumn("next", F.lead("text").over(order)).withColumn("edited", F.coalesce(edited, "text")).drop("next")
    found = follows.withColumn("found", signatures(F.col("text"))).withColumn("next_found", F.lead("found").over(order))
    own = found.where("NOT guest").withColumn("edited_found", signatures(F.col("edited")))
    return own.select("doc_id", "text", "edited", "found", "edited_found", likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
                      likeness(F.col("found"), F.col("next_found")).alias("near_next"))
