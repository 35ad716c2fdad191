"""Draw the documents that look most like a target distribution.

Features are runs of words, hashed into buckets by CRC-32. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the documents. A
document's weight is its features' mean gain, and with Gumbel noise added, the
highest scores are a sample without replacement in proportion to the weights
(Xie et al., 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wayfarer.llm.crc import joined_registers, length_constants, span_registers
from wayfarer.llm.storage import stored
from wayfarer.llm.words import BYTE_VALUES, text_slices

BUCKETS = 10_000
#: Gains and scores are whole numbers of this fraction.
SCALE = 1000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buckets(data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words and the text it is in;
    also the number of words of each text. A word is a maximal run of ASCII
    letters, digits and non-ASCII characters."""
    inside = BYTE_VALUES[data] != 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (border[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    sizes = ends - starts
    words = span_registers(LOWER[data], starts, ends)
    runs, lengths = words, sizes
    texts, buckets = [], []
    for n in range(longest):
        if n:
            runs = joined_registers(runs[:-1], words[n:], sizes[n:])
            lengths = lengths[:-1] + 1 + sizes[n:]
        whole = text[n:] == text[:len(text) - n]
        texts.append(text[n:][whole])
        buckets.append((runs ^ length_constants(lengths))[whole] % BUCKETS)
        if len(runs) < 2:
            break
    return np.concatenate(texts), np.concatenate(buckets), np.diff(first)


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in text_slices(batches):
            total += np.bincount(text_buckets(data, offsets, longest)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of smoothed frequencies."""
    s_all, t_all = int(documents.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1.0) * (s_all + BUCKETS) / ((s + 1.0) * (t_all + BUCKETS))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def importance_ranks(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     longest: int = 1, seed: int = 2024) -> DataFrame:
    """Per document doc_id, n_words, n_features, weight, score and rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn and
    ranked from 1 by score, ties by doc_id; the rank of others is null. Null and
    empty texts have no features and weight 0. Noise depends on ``seed`` and
    doc_id only, so repeated rows score alike and each counts. Rows without an id
    come last among equal scores.
    """
    gains = documents.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(documents, longest), bucket_counts(target, longest)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            text, buckets, n_words = text_buckets(data, offsets, longest)
            n = np.bincount(text, minlength=len(rows))
            total = np.zeros(len(rows), np.int64)
            np.add.at(total, text, gains.value[buckets])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))],
                names=["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    weights = documents.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scores = stored(weights.withColumn(
        "score", F.col("weight") + F.floor(-float(SCALE) * F.log(-F.log(uniform)))), "importance")

    # The scores are whole numbers in a range that does not grow with the table, so
    # their counts are few. They place each score's rows without sorting all rows.
    eligible = F.col("n_words") >= min_words
    falling = Window.orderBy(F.desc("score"))
    places = scores.where(eligible).groupBy("score").count().select(
        "score", (F.sum("count").over(falling) - F.col("count")).alias("before"),
        F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    within = F.row_number().over(Window.partitionBy("score", eligible).orderBy(F.asc_nulls_last("doc_id")))
    rank = F.when(eligible, F.col("before") + F.col("within"))
    return scores.withColumn("within", within).join(places, "score", "left").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))


def resampled(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
              longest: int = 1, seed: int = 2024) -> DataFrame:
    """The drawn documents, with all their columns. Rows without an id are left out."""
    drawn = importance_ranks(documents, target, percent, min_words, longest, seed).where("rank is not null")
    return documents.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi")
