"""Turn raw documents into a clean, deduplicated and tokenized training corpus.

STAGES names the steps in order. Each takes (spark, docs, data_dir) and returns a DataFrame, which is written
before the next step reads it; run() applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import byte_bpe, decontamination, quality, secret_scan, shingle_join
from daybook.llm.arrow_text import free_name
from daybook.llm.staging import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are of low quality or toxic."""
    judged = free_name(docs, "judged")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.judge_documents(docs, labels, name=judged).where(F.col(judged)["keep"]).drop(judged)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    If an id is missing or occurs twice, ids cannot tell the documents apart. Each row then gets a number of its own, and the
    row with the smallest number stays.
    """
    own = "doc_id"
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        own = free_name(docs, "number")
        docs = staged(docs.withColumn(own, F.monotonically_increasing_id()), "numbered-documents")
    groups = shingle_join.near_duplicate_groups(docs.select(F.col(own).alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(own))
    return docs.join(kept, own, "left_semi").select([c for c in docs.columns if c != own or own == "doc_id"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a telling share of benchmark text."""
    found = free_name(docs, "found")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_benchmark_text(docs, benchmark, name=found).where(~F.col(found)["contaminated"]).drop(found)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts, and restate their lengths."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"), byte_bpe.vocabulary_path(), name="encoded")
    return encoded.select("doc_id", "lang", "source", "encoded.n_tokens", F.col("encoded.ids").alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", mask_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir; each result is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
