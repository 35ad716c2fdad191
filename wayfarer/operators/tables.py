"""Generic table operators: ranking, shares, domains, pivots and dimension joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.session import run_dir

def dimension(df: DataFrame) -> DataFrame:
    """A table to join to a larger one, written once under the shared folder and
    read back.

    The planner then knows its size in bytes and broadcasts it only below
    ``spark.sql.autoBroadcastJoinThreshold``. What the table is made from, which
    may be much larger, is read once however often the copy is used.
    """
    path = run_dir(df.sparkSession, "dimension")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group in ``order``, numbered 1..k without gaps.

    Ties must be broken by ``order`` itself; ties never extend the list.
    Spark plans this as a window group limit, so each task keeps only k rows
    per group before the final window.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table in ``order``, numbered 1..k.

    The limit runs first (a bounded top-k per task, then one merge of k rows per
    task), so the numbering window only ever sees k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def align_to_domain(spark: SparkSession, counts: DataFrame, key: str,
                    domain: Sequence[tuple], domain_cols: Sequence[str]) -> DataFrame:
    """Left-join ``counts`` to a fixed, ordered key list; a missing key gets
    nulls. The domain is built from literals inside the plan (``inline`` of
    an array of structs), and ``counts`` has at most one row per key."""
    rows = [F.struct(*[F.lit(v).alias(c) for v, c in zip(values, domain_cols)]) for values in domain]
    dom = spark.range(1).select(F.inline(F.array(*rows)))
    return dom.join(F.broadcast(counts), key, "left")


def share_of_total(n: Column, total: Column) -> Column:
    """Percentage of ``n`` in ``total``; null when the total is 0 or null."""
    return F.try_divide(n.cast("double") * F.lit(100.0), total.cast("double"))


def full_grid(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Every (row_key, col_key) combination of the non-null values in ``df``.

    The distinct column keys (themes, cities) are gathered into one sorted
    array inside the plan, and every distinct row key is exploded over it, so no
    fact row is multiplied and no cross join is planned.
    """
    keys = df.agg(F.array_sort(F.collect_set(col_key))).scalar()
    rows = df.select(row_key).where(F.col(row_key).isNotNull()).distinct()
    return rows.select(row_key, keys.alias("_keys")).select(row_key, F.explode("_keys").alias(col_key))
