"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents left by the stage before and the folder of the landed
tables. Its result is written as Parquet and read again as the input of the next one. All stages
but the last return the columns of the documents they get. Null and empty texts pass every stage
as they are, an empty table gives an empty one, and columns beyond ``doc_id`` and ``text`` are kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.byte_pairs import encode_texts
from estatelens.llm.decontamination import remove_benchmark_passages
from estatelens.llm.near_duplicates import near_duplicate_groups
from estatelens.llm.secrets import redact_secrets
from estatelens.llm.storage import shared_folder
from estatelens.llm.toxicity import learn_toxicity, remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a model learned from the labelled ones finds toxic."""
    return remove_toxic(docs, learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies (shingles of five words, 0.8).

    Of rows that are equal in id and text one stays. Rows with one id and different texts are one document.
    """
    copies = near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id").distinct()
    # The ids of copies grow with the corpus, so they are never broadcast.
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of ten words of a benchmark item."""
    return remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mark; all documents stay. A column ``n_chars`` follows the new text."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers, and their number."""
    tokens = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; their results lie in a new folder that all executors share."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
