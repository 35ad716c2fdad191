"""Find benchmark passages in training documents by winnowed fingerprints.

Texts are sequences of words (see ``words``). A window is 13 consecutive words
of a benchmark item, or the whole item if it is shorter; a document word is
hit when it lies inside any occurrence of a window.

Of every run of WINNOW consecutive k-grams of KGRAM words, both sides keep the
one with the smallest hash. Any shared span of KGRAM + WINNOW - 1 = 13 words
therefore has a fingerprint kept on both sides. Items shorter than that keep
the hash of all their words, and documents are read for every such length.
Hits of the fingerprint join are extended to the windows around them, which
are compared in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wayfarer.llm.storage import stored
from wayfarer.llm.words import gram_hashes, text_slices, word_hashes

WINDOW = 13
KGRAM = 7
WINNOW = WINDOW - KGRAM + 1
#: Bits of the filter that documents' fingerprints pass before any shuffle. Its
#: size is fixed: a larger benchmark lets more fingerprints through, no fewer.
FILTER_BITS = 1 << 24

SEEDS = "array<struct<fingerprint:bigint,start:int,windows:array<bigint>>>"


def winnowed(grams: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash among every WINNOW consecutive k-grams of
    a text, ties to the right. Text i has the k-grams first[i] to last[i] - 1."""
    count = len(grams) - WINNOW + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    best, at = grams[:count].copy(), np.arange(count)
    for i in range(1, WINNOW):
        lower = grams[i:i + count] <= best
        best[lower] = grams[i:i + count][lower]
        at[lower] = np.flatnonzero(lower) + i
    inside = np.zeros(len(grams) + 1, np.int64)
    runs = last - first >= WINNOW
    np.add.at(inside, first[runs], 1)
    np.add.at(inside, last[runs] - WINNOW + 1, -1)
    return np.unique(at[np.cumsum(inside)[:count] > 0])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of every item, and the fingerprints among them."""
    for rows, data, offsets in text_slices(batches):
        hashes, words = word_hashes(data, offsets)
        n = np.diff(words)
        for i, item in enumerate(rows.column("item_id").to_pylist()):
            if not n[i]:
                continue
            own, size = hashes[words[i]:words[i + 1]], min(int(n[i]), WINDOW)
            windows, marks = gram_hashes(own, size), gram_hashes(own, size)
            if size == WINDOW:
                grams = gram_hashes(own, KGRAM)
                marks = grams[winnowed(grams, np.array([0]), np.array([len(grams)]))]
            yield pa.RecordBatch.from_pydict({
                "item_id": pa.array([item], pa.string()), "size": pa.array([size], pa.int32()),
                "windows": pa.array([windows.view(np.int64)], pa.list_(pa.int64())),
                "fingerprints": pa.array([marks.view(np.int64)], pa.list_(pa.int64()))})


def _document_seeds(bits: np.ndarray, short: list[int]):
    """Word counts of all documents, with the fingerprints that pass the filter
    and the window hashes around them."""
    def passes(grams: np.ndarray) -> np.ndarray:
        at = grams & np.uint64(FILTER_BITS - 1)
        return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            hashes, words = word_hashes(data, offsets)
            first, found = words[:-1], [[] for _ in range(len(rows))]
            grams, windows = gram_hashes(hashes, KGRAM), gram_hashes(hashes, WINDOW)
            kept = winnowed(grams, first, np.maximum(words[1:] - KGRAM + 1, first))
            for at in kept[passes(grams[kept])]:
                text = int(np.searchsorted(words, at, "right")) - 1
                low, high = max(at - WINNOW + 1, words[text]), min(at, words[text + 1] - WINDOW)
                found[text].append({"fingerprint": int(grams[at].view(np.int64)), "start": int(low - words[text]),
                                    "windows": windows[low:high + 1].view(np.int64).tolist()})
            for size in short:
                grams = gram_hashes(hashes, size)
                for at in np.flatnonzero(passes(grams)):
                    text = int(np.searchsorted(words, at, "right")) - 1
                    if at + size <= words[text + 1]:
                        mark = int(grams[at].view(np.int64))
                        found[text].append({"fingerprint": mark, "start": int(at - words[text]), "windows": [mark]})
            seed = pa.struct([("fingerprint", pa.int64()), ("start", pa.int32()), ("windows", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(words)), pa.array(found, pa.list_(seed))],
                names=["doc_id", "n_words", "seeds"])
    return run


def contamination(documents: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, n_hit, item_ids (sorted as
    strings) and contaminated: at least one word, and one in ``one_in``, is hit.

    A null or empty text has no words and is clean. Items without words match
    nothing; an item without an id still hits words but is not listed. Repeated
    rows are judged each for itself.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _item_windows, "item_id string, size int, windows array<bigint>, fingerprints array<bigint>"), "benchmark")
    marks = items.select(F.explode("fingerprints").alias("fingerprint")).distinct()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    for row in marks.groupBy(F.expr(f"(fingerprint & {FILTER_BITS - 1}) >> 6").alias("at")).agg(
            F.expr("bit_or(shiftleft(1L, cast(fingerprint & 63 as int)))").alias("bits")).toLocalIterator():
        bits[row.at] = np.uint64(row.bits & 0xFFFFFFFFFFFFFFFF)
    short = sorted(r.size for r in items.where(f"size < {WINDOW}").select("size").distinct().collect())

    texts = stored(documents.select("doc_id", "text").mapInArrow(
        _document_seeds(bits, short), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
        f"n_words bigint, seeds {SEEDS}").withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    by_window = items.select("item_id", "size", F.explode("windows").alias("window")).groupBy(
        "window", "size").agg(F.collect_set("item_id").alias("item_ids"))
    hits = (texts.select("row", F.explode("seeds").alias("s")).select("row", "s.*")
            .join(marks, "fingerprint", "left_semi")
            .select("row", F.posexplode("windows").alias("i", "window"), "start")
            .select("row", "window", (F.col("start") + F.col("i")).alias("start")).distinct()
            .join(by_window, "window")
            .groupBy("row").agg(
                F.array_sort(F.collect_list(F.struct("start", "size"))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")))
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'reached', 0),
        (a, s) -> named_struct('n', a.n + greatest(0, s.start + s.size - greatest(a.reached, s.start)),
                               'reached', greatest(a.reached, s.start + s.size))).n""")
    n_hit = F.coalesce(covered, F.lit(0).cast("long"))
    return texts.join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def without_benchmarks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns. Rows
    that share a doc_id (nulls included) go together."""
    found = stored(contamination(documents, benchmark).where("contaminated").select(
        F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    return documents.join(found, documents["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
