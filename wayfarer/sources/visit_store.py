"""Landed visit rows, stored beside the clean visits they correct.

The table of landed rows is only ever added to. Every row keeps the ``src_file``
and ``line_no`` it came from, and reading takes each photo's last version by them.
So an update costs in proportion to its new rows, applying it again changes
nothing, and one that stopped midway is simply applied again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.plans.landing import merge_visits

LANDED_SCHEMA = ("city string, photo_id bigint, user_id string, taken_at timestamp_ntz, poi_id bigint, "
                 "poi_theme string, poi_freq bigint, seq_id bigint, src_file string, line_no int, batch_id bigint")


def add_landed_rows(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Add rows to the table at ``path``. Rows given again under the same
    ``batch_id`` replace those of before; by default the batch is a new one."""
    batch = time.time_ns() if batch_id is None else batch_id
    (rows.withColumn("batch_id", F.lit(batch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_landed_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path).drop("batch_id")


def current_visits(visits: DataFrame, landed_path: str) -> DataFrame:
    """One row per photo of the clean visits and the landed rows, in its last version."""
    return merge_visits(visits, read_landed_rows(visits.sparkSession, landed_path))
