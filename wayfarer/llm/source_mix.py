"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A document is expected target /
source size times in the mix. Adding up these expected copies along a source,
from one offset on, a document is emitted once for every whole number
that the sum passes while it takes the document in.

The running sum needs each document's place in its source. The places come from
two levels, so that a source with a third of all rows is no single task's work:
documents are numbered within small bins, and bins follow one another by their
row counts. Bins follow document size, so every size is represented and a
source's words come close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wayfarer.llm.storage import stored

#: A word, for the size of a text: no space and none of the characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows of a bin, on average.
BIN_ROWS = 2000
#: Offsets tried for each source, evenly spaced from a random one. The one whose
#: words come closest to the target is used, which matters in small sources.
OFFSETS = 16


def text_size(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Target words of every source: rows (source, source_size, target).

    ``sizes`` has one row per source. Sources in code point order, null last,
    weigh 1, 2, 3, 1, 2, ... and share the words of all sources. No target is
    above ``max_copies`` times its source's size; what is left over is shared by
    weight among the others. The targets are therefore min(cap, level * weight)
    with one common level, found by taking sources in the order in which a
    rising level reaches their caps. This orders one row per source only.
    """
    weighted = sizes.withColumn("weight", F.pmod(F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(3)) + 1).withColumn(
        "cap", F.col("source_size") * max_copies)
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = weighted.select(
        "*", ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
              / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))).alias("level"))
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
        (F.col("cap") / F.col("weight")).alias("at"), (-F.col("level")).alias("below")))).over(everything)
    return levels.withColumn("level", -reached["below"]).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def planned_copies(documents: DataFrame, seed: int = 1, max_copies: int = 3) -> DataFrame:
    """Per document doc_id, size, source_size, target and copies, how often the
    mix takes it: at most ``max_copies`` times.

    Runs agree for one seed. Null sources are a source of their own; null and
    empty texts have size 0. Repeated rows take places of their own.
    """
    sized = stored(documents.select("doc_id", "source", text_size(F.col("text")).alias("size")), "sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(by_source.select("source", "source_size"), max_copies)
    spread = sized.agg(F.greatest(F.lit(1), F.ceil(F.count("*") / (64 * BIN_ROWS)))).first()[0]

    mark = F.xxhash64("doc_id", F.lit(seed))
    binned = sized.select("*", F.floor(F.log2(F.col("size") + 1) * 8).alias("band"),
                          F.pmod(mark, F.lit(spread)).alias("part"), mark.alias("mark"))
    bins = binned.groupBy("source", "band", "part").agg(F.count("*").alias("rows"))
    in_source = Window.partitionBy("source").orderBy("band", "part")
    starts = bins.select("source", "band", "part", (F.sum("rows").over(in_source) - F.col("rows")).alias("first"))
    starts = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    starts = starts.select(*[F.col(c).alias(f"{c}_") if c in ("source", "band", "part") else c for c in starts.columns])

    place = F.row_number().over(Window.partitionBy("source", "band", "part").orderBy("mark", "doc_id", "size"))
    placed = binned.withColumn("place", place).join(
        starts, F.col("source").eqNullSafe(F.col("source_")) & (F.col("band") == F.col("band_"))
        & (F.col("part") == F.col("part_"))).withColumn("place", F.col("first") + F.col("place"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = stored(placed.select("doc_id", "source", "size", "source_size", "target", "place", each.alias("each")), "places")

    def copies(offset: Column) -> Column:
        passed = F.floor(F.col("place") * F.col("each") + offset) - F.floor((F.col("place") - 1) * F.col("each") + offset)
        return F.least(passed, F.lit(max_copies)).cast("long")

    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    tried = [F.struct(F.abs(F.sum(F.col("size") * copies(start + k / OFFSETS)) - F.first("target")).alias("missed"),
                      F.lit(k / OFFSETS).alias("shift")) for k in range(OFFSETS)]
    offsets = placed.groupBy("source").agg(F.least(*tried)["shift"].alias("shift")).withColumnRenamed("source", "of")
    return placed.join(offsets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", copies(start + F.col("shift")).alias("copies"))


def mixed_documents(documents: DataFrame, seed: int = 1, max_copies: int = 3) -> DataFrame:
    """The documents of the mix, one row per copy, numbered from 1 in the column
    mix_copy. Rows that share a doc_id are taken alike."""
    copies = stored(planned_copies(documents, seed, max_copies).groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max("copies").alias("taken_copies")).where("taken_copies > 0"), "copies")
    return documents.join(copies, documents["doc_id"].eqNullSafe(copies["taken_id"])).select(
        *[documents[c] for c in documents.columns if c != "mix_copy"],
        F.explode(F.sequence(F.lit(1), copies["taken_copies"].cast("int"))).alias("mix_copy"))
