"""From raw documents to tokens: filter, remove near copies and benchmark passages, encode.

Each stage's result is stored as Parquet in the folder named by
``spark.checkpoint.dir`` and read again by the next, so a lost executor never
repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import byte_bpe, decontaminate, line_quality, simhash, toxicity
from cohortflow.llm.jobs import RANK_FILE, read_table, tokenizer_file
from cohortflow.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read as toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good text."""
    return line_quality.drop_poor(docs, line_quality.train_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, ids``: the token ids of every document."""
    model = byte_bpe.model_bytes(byte_bpe.read_ranks(spark, tokenizer_file(RANK_FILE)))
    return docs.select("doc_id", "lang", "source", byte_bpe.token_ids(F.col("text"), model).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
