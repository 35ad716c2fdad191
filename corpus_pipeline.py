"""From raw documents to a training mix.

STAGES names the steps in order. Each is a function of the session, the documents
that the step before kept, and the folder of the other tables. ``run`` applies
them to the table ``documents`` and stores what every stage returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wayfarer.llm.decontamination import without_benchmarks
from wayfarer.llm.jaccard_join import one_of_each
from wayfarer.llm.line_dedup import without_repeated_lines
from wayfarer.llm.quality import QualityFilter
from wayfarer.llm.source_mix import mixed_documents
from wayfarer.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the text labelled as good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return QualityFilter(docs, labels.where("quality = 1")).accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that repeat an earlier line of any document.
    Documents that consist of nothing else, such as exact copies, go as a whole."""
    return without_repeated_lines(docs).where(r"text rlike '\\S'")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return without_benchmarks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_text),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
