"""Nearest neighbours by inner product, along shifted space-filling curves.

Vectors are projected to a few dimensions, in CURVES different random ways and
with different shifts, and ordered along a Hilbert curve each time. Every order
is cut into ranges of about RANGE_ROWS vectors. A query is compared with the
vectors of its own and some neighbouring ranges of every curve. Queries near each
other on a curve are answered together by one task, which goes through the vectors
around them and keeps the best, so each curve gives a query k matches, however many
ranges it is compared with. The best of all curves are merged.

How many neighbouring ranges that takes depends on the data: few where vectors
form clusters, many where they point everywhere alike. It is therefore measured:
for a sample of queries the true neighbours are found by comparing with all
rows, and the window is made wide enough for ``recall`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wayfarer.llm.storage import stored

CURVES = 8
DIMENSIONS = 8
BITS = 6
RANGE_ROWS = 2048
#: Queries of neighbouring ranges that are answered together, about.
QUERY_ROWS = 4096
#: Matches that are held before the best are picked, besides twice the best so far.
HELD_ROWS = 200_000
#: Vectors from which the curves' scales and ranges are fitted, at most.
FIT_ROWS = 20_000
#: Queries whose true neighbours are found to choose the window, at most.
SAMPLE_QUERIES = 200


def hilbert_places(cells: np.ndarray) -> np.ndarray:
    """Places along the Hilbert curve of cells with BITS-bit coordinates
    (Skilling, 2004), as unsigned integers of BITS * DIMENSIONS bits."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(BITS - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[i] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(BITS - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    places = np.zeros(x.shape[1], np.uint64)
    for bit in range(BITS - 1, -1, -1):
        for row in x:
            places = places << np.uint64(1) | (row >> bit & 1).astype(np.uint64)
    return places


class Curves:
    """Curves fitted to a sample of vectors, each cut into ``ranges`` ranges.

    The largest inner product is the nearest point once every vector has one
    more coordinate that gives it the length of the longest, and queries, whose
    own length doesn't matter, are scaled to that length.
    """

    def __init__(self, sample: np.ndarray, longest: float, ranges: int):
        random = np.random.default_rng(1)
        self.longest = longest
        size = sample.shape[1] + 1
        self.axes = [np.linalg.qr(random.normal(size=(size, min(DIMENSIONS, size))))[0] for _ in range(CURVES)]
        self.shifts = random.random((CURVES, min(DIMENSIONS, size)))
        points = self._points(sample, query=False)
        self.low = [(points @ a).min(axis=0) for a in self.axes]
        self.width = [np.maximum(np.ptp(points @ a, axis=0), 1e-12) for a in self.axes]
        ids = np.arange(len(sample))
        self.cuts = [np.sort(self._keys(points, ids, c))[np.arange(1, ranges) * len(sample) // ranges] for c in range(CURVES)]

    def _points(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        length = np.linalg.norm(vectors, axis=1)
        if query:
            return np.column_stack((vectors * (self.longest / length)[:, None], np.zeros(len(vectors))))
        return np.column_stack((vectors, np.sqrt(np.maximum(self.longest ** 2 - length ** 2, 0))))

    def _keys(self, points: np.ndarray, ids: np.ndarray, curve: int) -> np.ndarray:
        """Places on a curve; a hash of the id spreads equal vectors over ranges."""
        share = (points @ self.axes[curve] - self.low[curve]) / self.width[curve]
        cells = np.clip((share + self.shifts[curve]) * (1 << BITS - 1), 0, (1 << BITS) - 1)
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        return hilbert_places(cells) << np.uint64(16) | spread

    def ranges(self, vectors: np.ndarray, ids: np.ndarray, query: bool) -> np.ndarray:
        """The range that every vector falls into, by vector and curve."""
        points = self._points(vectors, query)
        return np.column_stack([np.searchsorted(cuts, self._keys(points, ids, c), "right") for c, cuts in enumerate(self.cuts)])


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best vectors for every query, without the query's own row."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.finfo(float).max)
    q, v = np.nonzero(scores >= np.maximum(least - 1e-9 * np.abs(least), -np.finfo(float).max)[:, None])
    exact = np.einsum("ij,ij->i", queries[q], vectors[v])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q[first]]), pa.array(ids[v[first]]), pa.array(exact[first])],
                                      names=["query_id", "vec_id", "score"])


def _first(found: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """The k best of all that was found for every query."""
    query_ids, ids, scores = (np.concatenate([np.asarray(part.column(c)) for part in found]) for c in range(3))
    order = np.lexsort((ids, -scores, query_ids))
    ordered = query_ids[order]
    order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
    return pa.RecordBatch.from_arrays([pa.array(c[order]) for c in (query_ids, ids, scores)], names=["query_id", "vec_id", "score"])


def _searched(batches: Iterator[pa.RecordBatch], reach: int, k: int) -> Iterator[pa.RecordBatch]:
    """The k best vectors for every query of a piece, of those at most ``reach`` ranges away.

    The rows come sorted by piece, in it the queries first and then the vectors by
    range. Only the queries and their best so far are held, however many vectors follow.
    """
    piece, queries, found, kept = None, [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("piece", "candidate", "at")])
        starts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]))
        for start, end in zip(starts[:-1], starts[1:]):
            own_piece, candidate, at = keys[start]
            if own_piece != piece:
                if found:
                    yield _first(found, k)
                piece, queries, found, kept = own_piece, [], [], 0
            part = batch.slice(start, end - start)
            ids, matrix = np.asarray(part.column("vec_id")), _matrix(part.column("vector"))
            if not candidate:
                queries += [(at, ids[i:i + RANGE_ROWS], matrix[i:i + RANGE_ROWS]) for i in range(0, len(ids), RANGE_ROWS)]
                continue
            near = [query for query in queries if abs(query[0] - at) <= reach]
            found += [_best(asked, query_ids, matrix, ids, k) for _, query_ids, asked in near]
            if sum(map(len, found)) > 2 * kept + HELD_ROWS:
                found = [_first(found, k)]
                kept = len(found[0])
    if found:
        yield _first(found, k)


FOUND = "query_id bigint, vec_id bigint, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _all_compared(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """True neighbours of a few queries, by comparing them with every row."""
    few = queries.toPandas()
    query_ids, matrix = few["vec_id"].to_numpy(), np.array(few["vector"].tolist())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _best(matrix, query_ids, _matrix(batch.column("vector")), np.asarray(batch.column("vec_id")), k)
    return _ranked(vectors.mapInArrow(compare, FOUND), k)


def nearest_neighbours(embeddings: DataFrame, every: int = 20, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The k nearest rows found for each row whose vec_id is divisible by
    ``every``: query_id, rank from 1, vec_id and score, the inner product.

    Vectors that are null, zero, or have null or non-finite parts take no part,
    nor do those of another length than most, or without an id. Equal scores go
    by vec_id. A repeated row counts once.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    sound = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        "vec_id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x != 0)").withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    vectors = stored(sound.dropDuplicates(["vec_id"]), "vectors")
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = vectors.where(F.size("vector") == usual["size"])
    is_query = F.col("vec_id") % every == 0
    rows, n_queries, longest = vectors.agg(F.count("*"), F.count_if(is_query), F.max("length")).first()
    ranges = -(-rows // RANGE_ROWS)
    mark = F.xxhash64("vec_id")
    sample = vectors.orderBy(mark).limit(FIT_ROWS).select("vector").toPandas()["vector"]
    curves = Curves(np.array(sample.tolist()), longest, ranges)

    truth = _all_compared(vectors, vectors.where(is_query).orderBy(mark).limit(SAMPLE_QUERIES), k).toPandas()
    reach = 0
    if len(truth):
        wanted = vectors.join(F.broadcast(spark.createDataFrame(
            [(int(i),) for i in set(truth["vec_id"]) | set(truth["query_id"])], "vec_id bigint")), "vec_id").toPandas()
        ids, matrix = wanted["vec_id"].to_numpy(), np.array(wanted["vector"].tolist())
        order = np.argsort(ids)
        at, of = (order[np.searchsorted(ids[order], truth[c])] for c in ("vec_id", "query_id"))
        apart = np.abs(curves.ranges(matrix, ids, False)[at] - curves.ranges(matrix, ids, True)[of]).min(axis=1)
        reach = int(np.quantile(apart, recall, method="higher"))

    # So many ranges in a row have about QUERY_ROWS queries, which form a piece.
    width = min(max(1, QUERY_ROWS * ranges // max(1, n_queries)), ranges)
    groups = -(-ranges // width)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query to the piece of its range on every curve, each vector to all pieces with ranges around its own."""
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, matrix = np.asarray(batch.column("vec_id")), _matrix(batch.column("vector"))
            own, asking = curves.ranges(matrix, ids, False), np.flatnonzero(ids % every == 0)
            around = curves.ranges(matrix[asking], ids[asking], True)
            for curve in range(CURVES):
                at = own[:, curve]
                first, last = np.maximum(at - reach, 0) // width, np.minimum(at + reach, ranges - 1) // width
                sent = [(asking, around[:, curve], around[:, curve] // width, True)]
                for step in range((last - first).max() + 1):
                    row = np.flatnonzero(first + step <= last)
                    sent.append((row, at[row], first[row] + step, False))
                for row, at_range, group, query in sent:
                    part = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(curve * groups + group), pa.array(np.full(len(row), not query)), pa.array(at_range),
                         part.column("vec_id"), part.column("vector")], names=["piece", "candidate", "at", "vec_id", "vector"])

    dealt = vectors.select("vec_id", "vector").mapInArrow(
        deal, "piece bigint, candidate boolean, at bigint, vec_id bigint, vector array<double>")
    found = dealt.repartition("piece").sortWithinPartitions("piece", "candidate", "at").mapInArrow(
        lambda batches: _searched(batches, reach, k), FOUND)
    return _ranked(found, k)
