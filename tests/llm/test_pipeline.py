"""The whole corpus pipeline over a small folder whose kept documents are known beforehand."""

import base64
import re

import tiktoken

import corpus_pipeline
from cohortflow.llm import byte_bpe
from cohortflow.llm.jobs import RANK_FILE, tokenizer_file
from test_text_jobs import DOCUMENTS, prose

CLEAN, TOXIC, POOR = range(0, 120), range(200, 240), range(300, 340)


def made_up_documents() -> dict[int, str]:
    """Clean texts, texts with an invented insult, and deliberately corrupted ones."""
    texts = {i: prose(i, 90) for i in CLEAN}
    texts |= {i: prose(i, 90) + " you grumbleface, you grumbleface." for i in TOXIC}
    texts |= {i: re.sub(r"\s", " ### | ", prose(i, 90)) for i in POOR}
    return texts


def test_kept_documents_and_their_tokens(spark, tmp_path):
    texts = made_up_documents()
    labels = [(i, int(i not in POOR), int(i in TOXIC)) for i in texts]
    item = prose(900, 40)
    texts |= {400: texts[3], 401: texts[3], 402: texts[5],              # exact copies
              410: f"{prose(910, 60)} {item} {prose(911, 60)}",         # a benchmark item inside
              420: prose(920, 90), 421: prose(921, 90) + " you grumbleface, you grumbleface.",
              422: re.sub(r"\s", " ### | ", prose(922, 90))}            # one of each kind without a label
    rows = [(i, text, "en", "made up", len(text), 1, "k") for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    ids = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}

    assert sorted(ids) == [*CLEAN, 420]
    ranks = {base64.b64decode(a): int(b) for a, b in
             (line.split() for line in open(tokenizer_file(RANK_FILE), "rb"))}
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(ids[i] == public.encode_ordinary(texts[i]) for i in ids)
