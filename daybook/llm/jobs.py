"""Ready-made (spark, data_dir) jobs over the tables documents, benchmark, labels, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import byte_bpe, decontamination, html_extraction, lexical_search, masked_lm, quality, quality_rules, secret_scan, shingle_join, token_alignment, topk_search, url_rules

DOMAIN_RULES = (
    url_rules.DomainRule("block", "net"),
    url_rules.DomainRule("allow", "example.net", "/en/"),
    url_rules.DomainRule("block", "example.com", "/de/"),
    url_rules.DomainRule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, plain and encoded."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"), name="found")
    plain = F.filter("found.spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found.spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found.spans")).alias("spans"))


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip_digests(docs, byte_bpe.vocabulary_path(), name="found").select("doc_id", "found.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return shingle_join.near_duplicate_groups(_table(spark, data_dir, "documents"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, _table(spark, data_dir, "benchmark"), name="found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), "found.contaminated", "found.items",
    )


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages, name="main").select("page_id", "url", "main.text", F.length("main.text").cast("long").alias("n_chars"))


def top_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scoring vectors for every fiftieth one."""
    return topk_search.top_by_inner_product(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by its address."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), DOMAIN_RULES)


def likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document's words can be predicted from their neighbours."""
    scored = masked_lm.score_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), name="score")
    mean = F.when(F.col("score.n_words") > 0, F.col("score.log_likelihood") / F.col("score.n_words"))
    return scored.select("doc_id", "score.*", mean.alias("mean_log_likelihood"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every document is fit for training."""
    judged = quality.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), name="judged")
    return judged.select("doc_id", "judged.*")


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fall into common groups in every document, and how usual their links are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_texts(docs, *token_alignment.tokenizer_paths(), name="found")
    groups = F.when(F.col("found.groups") == "", "").otherwise(F.sha2("found.groups", 256)).alias("groups_sha256")
    return token_alignment.rate_links(aligned.select("doc_id", "found.n_a", "found.n_b", "found.n_groups", "found.n_links", groups, "found.links"))


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.top_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the statistics behind the verdicts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_by_rules(docs, _table(spark, data_dir, "labels"), name="found")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"found.{n}" for n in names))
