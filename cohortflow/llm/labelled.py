"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the crc32 of the id's text leaves ``fold`` when divided by ``folds``; NULL ids are in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int, chars: int) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents of 1 to ``chars`` characters."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (documents.select("doc_id", "text").where(F.length("text").between(1, chars))
             .join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows
             .dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "label").collect())
    return [r["text"] for r in found], [r["label"] for r in found]
