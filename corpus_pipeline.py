"""From raw documents to packed training sequences, in stages that are each written as Parquet.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it kept,
and returns a table with the columns of ``docs``; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import packing, quality
from rillet.llm.near_duplicates import near_duplicates
from rillet.llm.queries import tokenizer
from rillet.llm.quality_rules import quality_rules
from rillet.session import materialize, new_run_dir
from rillet.sources.tables import read_table

LEAST_QUALITY = 0.3


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, for ids may repeat or be missing; written once, so that each row keeps its key."""
    return materialize(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def _by_key(rows: DataFrame) -> DataFrame:
    """Keyed documents with their key as ``doc_id``, so that operators judge each row on its own."""
    return rows.withColumn("doc_id", F.col("row_key")).drop("row_key")


def usual_statistics(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text statistics are outliers in their language and source."""
    rows = _keyed(docs)
    rejected = quality_rules(_by_key(rows)).where("NOT kept").select(F.col("doc_id").alias("row_key"))
    return rows.join(rejected, "row_key", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels, rejects."""
    scored = quality.score_quality(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates and copies: that with the smallest doc_id."""
    rows = _keyed(docs)
    found = near_duplicates(_by_key(rows)).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).row_key
    kept = rows.select("doc_id", "row_key").join(found, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", usual_statistics),
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data set folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
