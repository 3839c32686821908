"""The operators over whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    byte_bpe,
    contamination,
    html_text,
    language,
    near_duplicates,
    personal_data,
    quality,
    ranked_search,
    secret_scan,
    shards,
    token_counts,
    url_rules,
)
from tillroll.sources.tables import table_path

#: The site rules in force: host with all subdomains, start of the path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(name: str) -> str:
    """A public vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.token_report(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"), 4096)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of every document, with digests of the ids and of the decoded text."""
    return byte_bpe.round_trip(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL under ``SITE_RULES``."""
    rules = spark.createDataFrame(SITE_RULES, url_rules.RULES_SCHEMA)
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    return language.language_report(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_report(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the benchmark in every document."""
    return contamination.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, of 24 that follow each other and are equally large."""
    return shards.shard_report(read_table(spark, tables_dir, "documents"), 24)


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that suit each benchmark item best."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
