"""Near-duplicate documents: Jaccard similarity of five-word shingles.

1. Every document becomes a set of shingle hashes and VALUES MinHash values.
   Documents with equal sets form one class and go on as one row.
2. Classes that agree on a band of MinHash values are candidates. Their values
   are compared STEP at a time; a pair is dropped as soon as the posterior
   probability of reaching the threshold, given the matches so far, falls below
   TOLERANCE (Satuluri and Parthasarathy, 2012). Surviving pairs join classes
   into neighbourhoods.
3. Within a neighbourhood every pair goes through the same pruning, and what
   survives is verified on the exact shingle sets.

Pairs never leave the tasks that compare them: a task returns how many links
each class has and one edge per linked class, so the output of a group grows
with its size and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wayfarer.llm.groups import dealt_pairs, pieces
from wayfarer.llm.storage import connected_groups, stored
from wayfarer.llm.words import gram_hashes, mixed, text_slices, word_hashes

SHINGLE = 5
VALUES = 128
BAND = 5
STEP = 16
#: A pair is dropped when it reaches the threshold with less than this chance.
TOLERANCE = 1e-4


def least_matches(threshold: float) -> list[int]:
    """The fewest matches among the first STEP, 2 STEP, ... MinHash values with
    which a pair stays, starting from a uniform prior on its similarity."""
    grid = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            density = np.exp(lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1)
                             + m * np.log(grid) + (n - m) * np.log(1 - grid)) / len(grid)
            if density[grid >= threshold].sum() >= TOLERANCE:
                break
        out.append(m)
    return out


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's sorted set of shingle hashes. A text of fewer words than a
    shingle has one shingle of them all; a text without words has none."""
    hashes, words = word_hashes(data, offsets)
    grams = gram_hashes(hashes, SHINGLE)
    for start, end in zip(words[:-1], words[1:]):
        if end - start >= SHINGLE:
            yield np.unique(grams[start:end - SHINGLE + 1])
        else:
            yield gram_hashes(hashes[start:end], int(end - start))[:1] if end > start else grams[:0]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mixed(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))[:, None] | np.uint64(1)
    for rows, data, offsets in text_slices(batches):
        keys, counts, values = [], [], []
        for grams in shingle_sets(data, offsets):
            least = np.full(VALUES, ~np.uint64(0))
            for at in range(0, len(grams), 1024):
                least = np.minimum(least, (grams[None, at:at + 1024] * factors).min(axis=1))
            keys.append(np.array([grams.sum(), mixed(grams).sum()], np.uint64).tobytes())
            counts.append(len(grams))
            values.append((least >> np.uint64(32)).astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_key"), pa.array(keys, pa.binary()), pa.array(counts, pa.int32()),
             pa.array(values, pa.binary())], names=["doc_key", "set_key", "n_shingles", "minhash"])


def _surviving(first: np.ndarray, second: np.ndarray, same: bool, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of rows of two MinHash matrices that are never pruned."""
    i, j = np.triu_indices(len(first), 1) if same else np.indices((len(first), len(second))).reshape(2, -1)
    matches = np.zeros(len(i), np.int32)
    for step, fewest in enumerate(least):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (first[i, part] == second[j, part]).sum(axis=1, dtype=np.int32)
        keep = matches >= fewest
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j


def _linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each of n rows is connected to by the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _edges(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    label = _linked(len(ids), i, j)
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _sides(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Row order with the first block in front, the ids and MinHash matrix in
    that order, the first block's length, and whether it is paired with itself."""
    block = np.asarray(rows.column("block"))
    order = np.argsort(block, kind="stable")
    return order, np.asarray(rows.column("id"))[order], int((block <= 0).sum()), not block[0]


def _pairs(rows: pa.Table, order: np.ndarray, cut: int, same: bool, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(rows.column("minhash").to_pylist()), np.uint32).reshape(-1, VALUES)[order]
    i, j = _surviving(values[:cut], values if same else values[cut:], same, least)
    return i, j if same else j + cut


def _neighbours(least: list[int]):
    """Edges between classes of a band that survive the pruning."""
    def work(rows: pa.Table) -> list[pa.RecordBatch]:
        order, ids, cut, same = _sides(rows)
        i, j = _pairs(rows, order, cut, same, least)
        a, b = _edges(ids, i, j)
        return [pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])] if len(a) else []
    return lambda batches: pieces(batches, work)


def _common(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections sets[i] & sets[j]. Shingles held by one set
    alone don't count; the others are columns of 0/1 matrices whose product
    counts all pairs at once."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    owner, column = owner[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total[i, j].astype(np.int64)


def _verified(least: list[int], threshold: float):
    """Exact links of a pair of blocks: for every class the number of documents
    linked to it, and one edge that ties it to the others."""
    def work(rows: pa.Table) -> list[pa.RecordBatch]:
        order, ids, cut, same = _sides(rows)
        i, j = _pairs(rows, order, cut, same, least)
        if not len(i):
            return []
        used, index = np.unique(np.concatenate((i, j)), return_inverse=True)
        column = rows.column("shingles")
        sets = [np.frombuffer(column[int(order[k])].as_py(), np.uint64) for k in used]
        sizes = np.array([len(s) for s in sets])
        a, b = index[:len(i)], index[len(i):]
        common = _common(sets, a, b)
        good = common >= threshold * (sizes[a] + sizes[b] - common) - 1e-9
        i, j = i[good], j[good]
        copies = np.asarray(rows.column("n_copies"))[order]
        links = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
        label = ids[_linked(len(ids), i, j)]
        some = links > 0
        return [pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(label[some]), pa.array(links[some])],
                                           names=["a", "b", "links"])]
    return lambda batches: pieces(batches, work)


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        sets = pa.array([s.tobytes() for s in shingle_sets(data, offsets)], pa.binary())
        yield pa.RecordBatch.from_arrays([*rows.columns[:-1], sets], names=[*rows.schema.names[:-1], "shingles"])


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of all
    documents connected by links) and n_links, the number of other documents
    whose similarity is ``threshold`` or more.

    Texts without words (also null ones) have no links. Rows without a doc_id
    take part, and their class has the smallest id that is known. Repeated rows
    count as documents of their own.
    """
    least = least_matches(threshold)
    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    sketches = stored(keyed.select(F.struct("doc_id", "doc_key").alias("doc_key"), "text").mapInArrow(
        _signatures, f"doc_key struct<doc_id:{kind},doc_key:bigint>, set_key binary, n_shingles int, minhash binary")
        .select("doc_key.*", "set_key", "n_shingles", "minhash"), "sketches")

    classes = stored(sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_key").alias("id"), F.count("*").alias("n_copies"), F.min("minhash").alias("minhash")), "classes")
    bands = classes.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("minhash", 4 * BAND * k + 1, 4 * BAND)) for k in range(VALUES // BAND)]))
        .alias("band"))
    crowded = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    candidates = bands.join(crowded, "band").join(classes.select("id", "minhash"), "id")
    near = dealt_pairs(candidates, "band", "size", F.col("id")).mapInArrow(_neighbours(least), "a bigint, b bigint")
    areas = connected_groups(near, "neighbourhoods").withColumnRenamed("node", "id").withColumnRenamed("group", "area")
    areas = stored(areas.join(areas.groupBy("area").agg(F.count("*").alias("size")), "area")
                   .join(classes.select("id", "minhash", "n_copies"), "id"), "areas")

    sets = (keyed.select(F.col("doc_key").alias("id"), "text").join(areas, "id").dropDuplicates(["id"])
            .select("id", "area", "size", "n_copies", "minhash", "text")
            .mapInArrow(_with_sets, "id bigint, area bigint, size bigint, n_copies bigint, minhash binary, shingles binary"))
    links = stored(dealt_pairs(sets, "area", "size", F.col("id")).mapInArrow(
        _verified(least, threshold), "a bigint, b bigint, links bigint"), "links")
    groups = connected_groups(links.select("a", "b"), "duplicates")

    found = (classes.select("set_key", "id", "n_copies")
             .join(links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("set_key", F.coalesce("group", "id").alias("group"),
                     (F.coalesce("links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links")))
    members = stored(sketches.select("doc_id", "doc_key", "set_key").join(found, "set_key", "left").select(
        "doc_id", "doc_key", F.coalesce("group", "doc_key").alias("group"),
        F.coalesce("n_links", F.lit(0)).alias("n_links")), "members")
    return members.join(members.groupBy("group").agg(F.min("doc_id").alias("class_id")), "group").select(
        "doc_id", "class_id", "n_links")


def one_of_each(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of every class the one with the
    smallest doc_id stays. Rows without a doc_id stay unless they copy another."""
    found = near_duplicates(documents, threshold)
    gone = stored(found.where("doc_id > class_id").select(F.col("doc_id").alias("gone")).distinct(), "copies")
    return documents.join(gone, documents["doc_id"] == gone["gone"], "left_anti")
