"""Groups of rows that share a key, as bounded pieces for Python tasks.

A group may hold a third of all rows. ``dealt_pairs`` cuts it into blocks and
sends every pair of blocks to a task of its own, so all pairs of the group can
be compared without any task holding the group. ``pieces`` then hands each pair
of blocks to a function; unlike a grouped pandas function it has next to no
cost for each of many small groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Rows of a block.
BLOCK = 256


def dealt_pairs(df: DataFrame, group: str, size: str, member: Column) -> DataFrame:
    """Rows of ``df`` once for every pair of blocks they take part in, with the
    columns piece (the pair) and block (-1 or 1: its first or second block, 0: a
    block paired with itself), partitioned and sorted by piece. ``size`` names the group's row count."""
    blocks = F.ceil(F.col(size) / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit(7)), blocks).cast("int")
    return (df.withColumn("_blocks", blocks).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("piece", F.concat_ws(":", F.col(group), F.least("_own", "_other"), F.greatest("_own", "_other")))
            .withColumn("block", F.signum(F.col("_own") - F.col("_other")).cast("int"))
            .drop("_blocks", "_own", "_other", size, group)
            .repartition("piece").sortWithinPartitions("piece"))


def pieces(batches: Iterator[pa.RecordBatch], work: Callable[[pa.Table], list[pa.RecordBatch]]
           ) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to the rows of each piece; the rows come sorted by piece."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        piece = batch.column("piece")
        cuts = np.flatnonzero(np.asarray(pa.compute.not_equal(piece[1:], piece[:-1]))) + 1
        if held and held[-1].column("piece")[-1].as_py() != piece[0].as_py():
            yield from work(pa.Table.from_batches(held))
            held = []
        start = 0
        for cut in cuts:
            yield from work(pa.Table.from_batches([*held, batch.slice(start, cut - start)]))
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield from work(pa.Table.from_batches(held))
