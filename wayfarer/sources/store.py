"""Stored copies of tables: Parquet folders partitioned by a column.

Writing a clean table once and reading it back cuts the lineage of a long job
and lets later filters on the partition column skip whole folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.session import shared_dir
from wayfarer.sources.files import fingerprint, finished_writes

#: Part of every copy's folder name. Raise it when a cleaning rule changes, so that
#: copies made by the earlier rule are not used any more.
CLEANING_RULES = 1


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str] = "city",
                      mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    The rows are first rebalanced by the partition columns so that each task
    writes few files; unlike ``repartition(city)``, the rebalance lets
    adaptive execution split a very large city over many tasks (and merge
    small ones). ``mode='overwrite'`` replaces an earlier copy at ``path``.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *cols)
       .write.mode(mode)
       .partitionBy(*cols)
       .parquet(path))


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored copy back with the schema and column order of ``like``.

    Passing the schema keeps partition values as strings (a city named '2024'
    stays text) and avoids a schema-inference pass.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def materialize(spark: SparkSession, df: DataFrame, path: str,
                partition_by: str | list[str] = "city") -> DataFrame:
    """Write ``df`` partitioned and return the stored copy."""
    write_partitioned(df, path, partition_by)
    return read_stored(spark, path, df)


def clean_copy(spark: SparkSession, name: str, source: str, clean: DataFrame) -> DataFrame:
    """The stored copy of a clean table, partitioned by city.

    ``clean`` is made from the raw table at ``source``. A copy made from the same
    files, with the same sizes and times, is found again; otherwise one is written.
    A copy is never altered, so it can be read while another run stores a new one.
    The rows are written where removing repeats has left them, not moved once more.
    """
    folder = f"{shared_dir(spark)}/wayfarer/clean/{name}-{CLEANING_RULES}-{fingerprint(spark, source)}"
    copies = finished_writes(spark, folder)
    if copies:
        return read_stored(spark, copies[0], clean)
    path = f"{folder}/{uuid.uuid4().hex}"
    clean.write.partitionBy("city").parquet(path)
    return read_stored(spark, path, clean)


def store_clean_tables(spark: SparkSession, tables: dict[str, DataFrame], base_path: str) -> DataFrame:
    """Write each clean table to ``base_path/<name>`` partitioned by city
    (replacing an earlier copy), read the copies back, and report the stored
    rows per table and city."""
    counts = []
    for name, df in tables.items():
        stored = materialize(spark, df, f"{base_path.rstrip('/')}/{name}")
        counts.append(stored.groupBy("city").count()
                      .select(F.lit(name).alias("table_name"), "city", F.col("count").alias("n_rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
