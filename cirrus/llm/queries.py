"""The text operators applied to whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cirrus.llm import (byte_bpe, chat_format, decontaminate, license_scan, mixing, quality_rules, repeats, simhash,
                        token_alignment, token_counts, url_filter, warc)
from cirrus.llm.batches import read_texts, stored
from cirrus.session import scratch_path

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY = "byte_bpe_50k"
OTHER_VOCABULARY = "piece_bpe_32k"
TOKEN_LIMIT = 1024
ARCHIVE_DATE = "2025-01-20T12:00:00Z"

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def ranks_path() -> str:
    return f"{TOKENIZER_DIR}/{VOCABULARY}.tiktoken"


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_texts(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier documents already have, and a digest of the rest."""
    return repeats.repeated_passages(read_texts(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts and tokeniser figures, and whether it is kept."""
    docs = read_texts(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    measured = stored(quality_rules.measure(docs, ranks_path()).drop("text"), "quality")
    judged = quality_rules.judge(measured)
    simple = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *[f"quality.{c}" for c in simple], "base_failed", "kept",
        "quality.n_tokens", *[f"quality.{c}" for c in quality_rules.LEAST_SPREAD])


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the token limit."""
    docs = read_texts(spark, tables_dir, "documents")
    tokens = token_counts.n_tokens(F.col("text"), f"{TOKENIZER_DIR}/{VOCABULARY}.json", ranks_path())
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    docs = read_texts(spark, tables_dir, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs).select("doc_id", "licenses.*")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back through the index."""
    folder = scratch_path(spark, "archives")
    index = warc.write_archives(read_texts(spark, tables_dir, "pages"), folder, ARCHIVE_DATE)
    return warc.read_records(index, folder).drop("payload")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontaminate.find_contained(
        read_texts(spark, tables_dir, "documents"), read_texts(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = read_texts(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages, rules).withColumnRenamed("url", "judged_url")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("judged_url"))).select(
        "page_id", "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words each document contributes to a mix with set source weights."""
    return mixing.mix_sources(read_texts(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    docs = read_texts(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks_path()).alias("ids"))
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks_path()).cast("binary"), 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies cut each document, and how common its linked tokens are."""
    return token_alignment.align_tokens(
        read_texts(spark, tables_dir, "documents"), f"{TOKENIZER_DIR}/{VOCABULARY}.json",
        f"{TOKENIZER_DIR}/{OTHER_VOCABULARY}.model", ranks_path())


def chat_digests(*data_sets: DataFrame) -> DataFrame:
    """Format chats of any known layout and digest what can be read back from the output."""
    turns = chat_format.canonical_turns(data_sets[0])
    for more in data_sets[1:]:
        turns = turns.unionByName(chat_format.canonical_turns(more))
    return chat_format.chat_digests(chat_format.format_turns(turns))
