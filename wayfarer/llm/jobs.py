"""One job per operator: ``job(spark, source_dir)`` reads the Parquet tables it
needs from a folder and applies the operator with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wayfarer.llm.decontamination import contamination
from wayfarer.llm.hard_negatives import hard_negatives
from wayfarer.llm.importance import importance_ranks
from wayfarer.llm.jaccard_join import near_duplicates
from wayfarer.llm.language import context_trees, text_languages
from wayfarer.llm.line_dedup import without_repeated_lines
from wayfarer.llm.nearest_neighbours import nearest_neighbours
from wayfarer.llm.personal_data import KINDS, personal_data, train_tagger
from wayfarer.llm.quality import QualityFilter
from wayfarer.llm.source_mix import planned_copies
from wayfarer.llm.token_counts import read_pieces, token_counts
from wayfarer.llm.toxicity import toxicity_model, toxicity_scores
from wayfarer.llm.url_filter import Rule, judged_urls

#: Which pages of the crawl are wanted: host, start of path, verdict.
URL_RULES: list[Rule] = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    found = contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host and path, and whether the page is wanted."""
    return judged_urls(_table(spark, source_dir, "pages"), URL_RULES)


def line_deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier line."""
    return without_repeated_lines(_table(spark, source_dir, "documents"))


def source_mix_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source's target and how many words of each document the mix takes."""
    return planned_copies(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of word pieces of every document."""
    return token_counts(_table(spark, source_dir, "documents"), read_pieces())


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels; the
    others, marked held_out, serve to measure the scores."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity_scores(documents, toxicity_model(documents, labels))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a checksum of
    what the patterns alone find."""
    documents = _table(spark, source_dir, "documents")
    found = personal_data(documents, train_tagger(documents))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("patterns"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(_table(spark, source_dir, "embeddings"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the text labelled as good."""
    trusted = _table(spark, source_dir, "labels").where("quality = 1")
    return QualityFilter(_table(spark, source_dir, "documents"), trusted).verdicts()


def target_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which tenth of the documents looks most like the benchmark texts."""
    return importance_ranks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")).drop("n_words")


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh row moves to the next
    label first, so that labels are not simply the clusters of the vectors."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, source_dir, "embeddings").withColumn("label", moved))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents; the
    others, marked held_out, serve to measure the predictions."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    languages = text_languages(documents, context_trees(documents.where(~held_out)))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
