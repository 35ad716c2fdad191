"""Hard negatives: rows of another label that score almost as high as a positive.

Every anchor has to be compared with all rows, but not exactly. Anchors are linked
to a spanning tree of near neighbours. A row's score with an anchor differs from
its score with the anchor's parent by at most the distance of the two anchors times
the row's length. Only rows whose bounds reach into the range of scores that is
looked for are scored exactly.

Anchors are taken in blocks of bounded size. The rows are cut into as many slices
as the session has cores, however many rows there are, and each slice keeps a few
rows per anchor, so results grow with the number of anchors alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wayfarer.llm.storage import stored
from wayfarer.session import run_dir

#: Anchors that are searched for at once.
BLOCK = 1024
SOUND = ("vec_id is not null and label is not null and vector is not null and "
         "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
          "positive_score bigint, negative_score bigint")


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree that links all points: their order from the first one on,
    and the parent and the distance to it of each point."""
    squares = np.einsum("ij,ij->i", points, points)
    parent, order = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    nearest = np.full(len(points), np.inf)
    left = np.ones(len(points), bool)
    last = 0
    for step in range(1, len(points)):
        left[last] = False
        apart = squares + squares[last] - 2 * (points @ points[last])
        closer = left & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], last
        last = order[step] = int(np.argmin(np.where(left, nearest, np.inf)))
    return order, parent, np.linalg.norm(points - points[parent], axis=1)


class AnchorSearch:
    """The best rows of every anchor within given ranges of scores.

    ``lows`` and ``highs`` hold the ranges, one row per anchor; a range without
    scores has a low above its high. ``same`` asks for rows of the anchor's label,
    otherwise of other labels.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
                 lows: np.ndarray, highs: np.ndarray, k: int, same: bool):
        self.ids, self.labels, self.anchors = ids, labels, anchors
        self.lows, self.highs, self.k, self.same = lows, highs, k, same
        self.order, self.parent, self.edge = spanning_tree(anchors)

    def slice_best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows (anchor_id, vec_id, score) that a slice of the table adds."""
        lows = self.lows.copy()
        none = np.zeros(0, np.int64)
        held = [(none, none)] * len(self.ids)
        for batch in batches:
            if batch.num_rows:
                self._add(batch, lows, held)
        counts = [len(ids) for ids, _ in held]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, counts)), *[pa.array(np.concatenate([h[i] for h in held])) for i in (0, 1)]],
            names=["anchor_id", "vec_id", "score"])

    def _add(self, batch: pa.RecordBatch, lows: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]]) -> None:
        ids, labels = np.asarray(batch.column("vec_id")), np.asarray(batch.column("label"))
        rows = np.asarray(batch.column("vector").flatten(), np.float64).reshape(len(ids), -1)
        # A little more than the exact length, for rounding.
        lengths = np.linalg.norm(rows, axis=1) * (1 + 1e-9) + 1e-6
        at_most, at_least = np.empty((2, len(self.ids), len(ids)))
        for a in self.order:
            if a == self.order[0]:
                at_most[a] = at_least[a] = rows @ self.anchors[a]
            else:
                reach = self.edge[a] * lengths
                at_most[a], at_least[a] = at_most[self.parent[a]] + reach, at_least[self.parent[a]] - reach
            wanted = np.zeros(len(ids), bool)
            for low, high in zip(lows[a], self.highs[a]):
                if low <= high:
                    wanted |= (at_most[a] >= low) & (at_least[a] <= high)
            near = np.flatnonzero(wanted & ((labels == self.labels[a]) == self.same) & (ids != self.ids[a]))
            if not len(near):
                continue
            exact = rows[near] @ self.anchors[a]
            at_most[a, near] = at_least[a, near] = exact
            self._keep(a, ids[near], exact.astype(np.int64), lows, held)

    def _keep(self, a: int, ids: np.ndarray, scores: np.ndarray, lows: np.ndarray,
              held: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Merge rows into the anchor's best ones; a full range starts at its last."""
        ids, scores = np.append(held[a][0], ids), np.append(held[a][1], scores)
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        keep = np.zeros(len(ids), bool)
        for r, high in enumerate(self.highs[a]):
            best = np.flatnonzero((scores >= lows[a, r]) & (scores <= high))[:self.k]
            keep[best] = True
            if len(best) == self.k:
                lows[a, r] = scores[best[-1]]
        held[a] = ids[keep], scores[keep]


def hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, k: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the ``k`` best rows of other labels
    that score between ``low_percent`` and ``high_percent`` of the positive's score.

    ``embeddings`` has vec_id, embedding and a whole-number label. Vectors are
    rounded down to steps of 1 / ``scale``; scores are the inner products of the
    numbers of steps, which doubles hold exactly below 2 ** 53. Anchors are the rows
    whose vec_id is divisible by ``every``; their positives are the best other rows
    of their label. Equal scores go by vec_id.

    Rows without an id, a label or a vector, with null or non-finite parts, or of
    another length than most take no part. Of rows that share an id one counts.
    An anchor without other rows of its label has no result.
    """
    spark = embeddings.sparkSession
    vector = F.transform("embedding", lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(scale * x.cast("double")).cast("double")))
    rows = stored(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                    vector.alias("vector")).where(SOUND).dropDuplicates(["vec_id"]), "labelled_vectors")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("vector") == usual["size"])
    slices = rows.coalesce(spark.sparkContext.defaultParallelism)
    is_anchor = F.col("vec_id") % every == 0
    blocks = -(-rows.where(is_anchor).count() // BLOCK) or 1
    anchors = stored(rows.where(is_anchor).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "anchors")

    path = run_dir(spark, "hard_negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    found_rows = "anchor_id bigint, vec_id bigint, score bigint"
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        few = anchors.where(F.col("block") == block).orderBy("vec_id").toPandas()
        if few.empty:
            continue
        known = few["vec_id"].to_numpy(), few["label"].to_numpy(), np.array(few["vector"].tolist())
        everything = np.full((len(few), 1), np.inf)
        search = AnchorSearch(*known, -everything, everything, positives, same=True)
        found = slices.mapInArrow(search.slice_best, found_rows)
        near = found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= positives).toPandas()
        if near.empty:
            continue

        lows, highs = np.ones((len(few), positives)), np.zeros((len(few), positives))
        at = np.searchsorted(known[0], near["anchor_id"]), near["place"] - 1
        lows[at], highs[at] = -(-low_percent * near["score"] // 100), high_percent * near["score"] // 100
        search = AnchorSearch(*known, lows, highs, k, same=False)
        found = slices.mapInArrow(search.slice_best, found_rows)
        pairs = spark.createDataFrame(near[["anchor_id", "vec_id", "score"]], "anchor_id bigint, positive_id bigint, positive_score bigint")
        each = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
        (found.select("anchor_id", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
         .join(F.broadcast(pairs), "anchor_id")
         .where(F.expr(f"100 * negative_score between {low_percent} * positive_score and {high_percent} * positive_score"))
         .withColumn("rank", F.row_number().over(each)).where(F.col("rank") <= k)
         .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
         .write.mode("append").parquet(path))
    return spark.read.schema(RESULT).parquet(path)
