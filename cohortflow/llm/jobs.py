"""Jobs over a folder of Parquet tables: documents, labels, benchmark, pages, conversations.

Each takes ``(spark, folder)``, covers the whole table and returns a DataFrame.
Work tables go to the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import byte_bpe, chat, decontaminate, html_text, line_quality, sharding, simhash, text_rules, token_store, toxicity, vector_groups
from cohortflow.llm.labelled import in_fold
from cohortflow.session import scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a passage of a benchmark item, and where it is."""
    return decontaminate.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def speaker_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text from each speaker's point of view."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and of the text decoded from them."""
    model = byte_bpe.model_bytes(byte_bpe.read_ranks(spark, tokenizer_file(RANK_FILE)))
    return (read_table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), model).alias("trip"))
            .select("doc_id", "trip.*"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to a token store and report what the files hold."""
    with open(tokenizer_file(WORD_TOKENIZER)) as file:
        tokenizer = file.read()
    path = scratch_path(spark, "token_store")
    token_store.write_token_store(read_table(spark, folder, "documents"), path, tokenizer)
    return token_store.read_token_store(spark, path).drop("ids")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    documents, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.train_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = line_quality.train_quality(documents, read_table(spark, folder, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), line_quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= line_quality.THRESHOLD).cast("int")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of nearly equal bytes, and a place in it, for every document."""
    return (sharding.assign_shards(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def text_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the compression verdict of every document."""
    return (read_table(spark, folder, "documents").select("doc_id", text_rules.text_rules(F.col("text")).alias("rules"))
            .select("doc_id", "rules.*"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector; one row of each group is kept."""
    return (vector_groups.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
