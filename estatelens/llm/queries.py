"""The corpus jobs: each takes the session and the folder of the landed tables and returns a table.

Every job covers all rows and whole texts of its tables. They return one row per document or
vector, with ids, counts and digests in place of long values, so that two runs can be compared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.byte_pairs import decode_tokens, encode_texts
from estatelens.llm.decontamination import find_benchmark_passages
from estatelens.llm.importance_sampling import draw_like_target
from estatelens.llm.near_duplicates import near_duplicate_groups
from estatelens.llm.repeated_passages import remove_repeated_passages
from estatelens.llm.repeated_strings import remove_repeated_strings
from estatelens.llm.secrets import RULES, find_secrets
from estatelens.llm.storage import shared_folder
from estatelens.llm.surrogates import replace_personal_data
from estatelens.llm.token_counts import count_tokens
from estatelens.llm.token_files import read_token_files, write_token_files
from estatelens.llm.toxicity import learn_toxicity, toxicity_scores
from estatelens.llm.vector_codes import codebook_digest, learn_codebooks, vector_codes, with_label_errors
from estatelens.llm.vector_links import vector_links

#: Longest document, in tokens, that fits a training context.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone in the folder that all executors share."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    decoded = decode_tokens(encode_texts(_table(spark, sf_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns where each document lies in them, read back."""
    path = _new_folder(spark, "token-files")
    write_token_files(_table(spark, sf_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training context."""
    counts = count_tokens(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by near-equal text, on shingles of four words."""
    return near_duplicate_groups(_table(spark, sf_dir, "documents"), shingle=4)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items those are."""
    found = find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of the documents that are not held out."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_toxicity(docs, labels.filter(~held_out))
    scores = toxicity_scores(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they are."""
    base = [rule.kind for rule in RULES[:3]]
    found = find_secrets(_table(spark, sf_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = found.withColumn("base", F.filter("spans", lambda s: s.kind.isin(base)))
    counts = [
        F.size(F.array_remove(F.array_compact(F.transform("base", lambda s: s.kind)), kind)) for kind in base
    ]
    counts = [(F.size("base") - other).cast("long").alias(f"n_{kind}") for other, kind in zip(counts, base, strict=True)]
    return found.select(
        "doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with made-up data of the same form in place of personal data.

    The key comes from the setting ``estatelens.surrogates.key``; whoever has it can tell which
    surrogate a known value gets, so set a secret one wherever that matters.
    """
    key = spark.conf.get("estatelens.surrogates.key", "not secret")
    return replace_personal_data(_table(spark, sf_dir, "documents"), key)


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-equal embeddings: links and components at a cosine of 0.95."""
    return vector_links(_table(spark, sf_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stays when passages of 13 words that earlier ones hold are removed."""
    found = remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def coded_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the error of that, and a digest of the codebooks learned for it."""
    vectors = _table(spark, sf_dir, "embeddings")
    codebooks = learn_codebooks(vectors)
    codes = with_label_errors(vector_codes(vectors, codebooks)).drop("label")
    return codes.withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts in their words."""
    return draw_like_target(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), percent=10, longest=1)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stays when all strings of 400 bytes that occur more than once are removed."""
    found = remove_repeated_strings(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
