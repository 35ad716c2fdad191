"""Toxicity scores from a sparse linear model of hashed word features.

Features of a text are its distinct words, pairs of neighbouring words, and
pairs with one word between them, hashed into 2 ** BITS places. The beginnings
of words are features too, so that the inflected forms of a word, many of which
no labelled text may have, share what is learned from any of them. Logistic
regression is trained with FTRL-proximal (McMahan et al., 2013): every
coordinate has its own learning rate, and the L1 term leaves most weights at
exactly zero, so few features of a text need looking at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wayfarer.llm.words import ODD, gram_hashes, mixed, text_slices, word_hashes

BITS = 20
#: Lengths, in bytes, of the beginnings.
BEGINNINGS = (4, 5, 6)
ALPHA, BETA, L1, L2 = 3.0, 1.0, 4.0, 0.1
#: Labelled documents that the model is trained on, at most, and how many steps
#: of one document it takes. Fewer documents are gone through more often.
MAX_TRAINING = 8_000
STEPS = 16_000


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All features of a slice of texts: (text, place)."""
    hashes, words, *begun = word_hashes(data, offsets, BEGINNINGS)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(words))
    skipped = mixed(hashes[:-2] * np.uint64(3) + hashes[2:]) if len(hashes) > 2 else hashes[:0]
    texts, places = [text] * (1 + len(begun)), [hashes, *[b + ODD << np.uint64(i) for i, b in enumerate(begun)]]
    for grams, reach in ((gram_hashes(hashes, 2), 1), (skipped, 2)):
        inside = text[reach:] == text[:len(text) - reach]
        texts.append(text[reach:][inside])
        places.append(grams[inside])
    return np.concatenate(texts), (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int32)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over all rows (text, label); returns the weights that are
    not zero. The bias has place -1."""
    examples: list[tuple[np.ndarray, int]] = []
    for rows, data, offsets in text_slices(batches):
        text, places = text_features(data, offsets)
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(len(rows) + 1))
        for i, label in enumerate(rows.column("label").to_pylist()):
            examples.append((np.unique(np.append(places[order[cuts[i]:cuts[i + 1]]], 1 << BITS)), label))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at) -> np.ndarray:
        size = np.maximum(np.abs(z[at]) - L1 * (at != 1 << BITS), 0)
        return -np.sign(z[at]) * size / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    random = np.random.default_rng(1)
    for _ in range(-(-STEPS // max(1, len(examples)))):
        for k in random.permutation(len(examples)):
            at, label = examples[k]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    w = weights(np.arange(len(z)))
    used = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], names=["place", "weight"])


def toxicity_model(documents: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> np.ndarray:
    """Train on documents whose doc_id is in ``labels`` (doc_id, label 0 or 1).

    At most ``max_training`` of them, drawn by a hash of their id, are used, so
    one task can train the model whatever the corpus size. Rows without an id
    or a label are left out. Returns all weights, with the bias at the end.
    """
    sample = labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "text", F.col("label").cast("int").alias("label"))
    trained = texts.repartition(1).sortWithinPartitions("doc_id").select("text", "label").mapInArrow(
        _train, "place bigint, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[trained["place"]] = trained["weight"]
    return weights


def toxicity_scores(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document doc_id and score, the probability that it is toxic. Null and
    empty texts get the probability of a text without features."""
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for rows, data, offsets in text_slices(batches):
            text, places = text_features(data, offsets)
            used = np.flatnonzero(w[places])
            distinct = np.unique(text[used].astype(np.int64) << BITS | places[used])
            total = np.bincount(distinct >> BITS, w[distinct & ((1 << BITS) - 1)], len(rows)) + w[-1]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))],
                                             names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
