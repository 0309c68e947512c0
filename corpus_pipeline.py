"""From raw documents to a training mix, in stages that each write their result.

Run it with ``run(spark, tables_dir)``. Each stage takes the session, the documents that the stage
before it kept and the folder of tables, and returns documents with the same columns; the last adds
how often each is taken. Stages meet only in written Parquet tables, so a failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.llm import boilerplate, decontaminate, language_id, mixing, near_duplicates
from vidpulse.llm.common import documents
from vidpulse.session import fresh_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents in a language that the labelled ones teach."""
    return language_id.drop_unknown_languages(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that many sources share."""
    return boilerplate.drop_boilerplate(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents that don't hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the training mix and how often each is taken."""
    return mixing.take_mix(docs)


STAGES = [
    ("language", known_languages),
    ("lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the folder and return the mix."""
    docs, work = documents(spark, tables_dir), fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{work}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
