"""The text operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import (boilerplate, collocations, decontaminate, language_id, mixing, near_duplicates, passages,
                          secret_scan, url_filter)
from vidpulse.llm.common import documents

#: Site policy: (verdict, host with all its subdomains, beginning of the path).
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``, else by the shape of its address."""
    return url_filter.judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages that already stand earlier in the corpus."""
    return passages.drop_repeated_passages(documents(spark, tables_dir))


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that many sources share."""
    return boilerplate.drop_boilerplate(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal and nearly equal texts to which each document belongs."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by target weights."""
    return mixing.mix_sources(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document; each source is an owner, each document a repository."""
    return secret_scan.scan_secrets(documents(spark, tables_dir))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    hits = decontaminate.benchmark_hits(documents(spark, tables_dir), benchmark)
    return hits.select("doc_id", "n_words", "n_hit", "n_items",
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir)
    found = language_id.identify_languages(docs, language_id.learning_rows(docs))
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                        "lang_pred", "score", "bits", "accepted")


def best_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often beyond chance."""
    return collocations.collocations(documents(spark, tables_dir))
