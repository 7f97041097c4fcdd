"""Text preparation jobs over a data set folder: ``(spark, sf_dir) -> DataFrame``.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import near_duplicates as sketching
from rillet.llm import byte_tokens, language_model, lexical_search, licenses, packing, quality, spots, token_files, toxicity
from rillet.llm import page_text as article
from rillet.llm import quality_rules as rules
from rillet.session import new_run_dir
from rillet.sources.tables import read_table


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str = "doc_id", parts: int = 5) -> F.Column:
    """One of a few parts of the documents, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document, and the one document to keep of each."""
    return sketching.near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether they are usual for its language and source."""
    return rules.quality_rules(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learnt without the labels of a fifth of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality.train(docs.where(fold() != 0), read_table(spark, sf_dir, "labels").where(fold() != 0))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x, "<u2").astype("<u4") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([crc32(x.tobytes()) for x in ids], pa.int64()),
                 *(batch.column(c) for c in ("doc_tokens", "sequence_id", "offset"))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return pieces.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids to token files and list the documents as read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                            F.crc32("ids").alias("ids_crc32"))


def byte_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes decoded from them."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    tokens = byte_tokens.decode_ids(byte_tokens.encode_texts(read_table(spark, sf_dir, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return article.page_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    found = spots.compare_with_next(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        spots.fingerprint(F.col("found")).alias("fingerprint"), spots.fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents").withColumn("training", F.coalesce(fold() != 1, F.lit(True)))
    return language_model.score_texts(docs).select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learnt without the labels of a third of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    index = toxicity.train(docs.where(fold(parts=3) != 1), read_table(spark, sf_dir, "labels").where(fold(parts=3) != 1))
    scored = toxicity.score_toxicity(docs, index)
    return scored.select("doc_id", F.coalesce(fold(parts=3) == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_like")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
