"""The text operators with production parameters, as functions of (spark, folder).

Each reads its whole table from ``folder``, runs one operator and returns one row
per document or page, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm import bpe, exact_dedup, minhash, mixing, phrases, pii, quality, search, secrets, simhash, substrings, toxicity, urls


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def span_digest(spans: Column, kinds: tuple[str, ...]) -> tuple[Column, ...]:
    """Counts of the base kinds, the digest of their spans, and all spans as text."""
    text = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    counts = (F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds)
    return *counts, F.sha2(text(base), 256).alias("base_sha256"), text(spans).alias("spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the smallest id among their near-duplicates."""
    return simhash.near_duplicates(_documents(spark, folder), shingle=3, distance=3)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them."""
    tokenizer = tokenizer_file()
    decoded = bpe.decode_documents(bpe.encode_documents(_documents(spark, folder), tokenizer), tokenizer)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_sources(_documents(spark, folder)).select("doc_id", "source", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.score_quality(_documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The block or allow rule that decides each page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return urls.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of each document, by a model fitted on the labelled ones."""
    docs = _documents(spark, folder)
    model = toxicity.fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.grade_toxicity(docs, model)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in each document."""
    found = pii.find_personal_data(_documents(spark, folder))
    return found.select("doc_id", *span_digest(F.col("spans"), ("email", "ip", "card", "phone")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because an earlier document holds the same passage."""
    cleaned = substrings.remove_repeated_passages(_documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in each document."""
    found = secrets.find_secrets(_documents(spark, folder))
    return found.select("doc_id", *span_digest(F.col("spans"), ("assign", "access", "hex")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 80 % of their word pairs, directly or over others, and the one of each group that stays."""
    return minhash.similar_documents(_documents(spark, folder), shingle=2, percent=80)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, by the terms they share."""
    return search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), top=20)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 most telling phrases of two or three words."""
    return phrases.mine_phrases(_documents(spark, folder), least=10, contained=50, top=2000)
