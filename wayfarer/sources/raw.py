"""The raw input tables, stored as one Parquet table each in a source folder.

The raw tables keep the upstream files' shape: the city is only in the file
name (``src_file``), coordinates and times are text, and exact repeats occur.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS = {
    "pois": T.StructType([
        T.StructField("poi_id", T.LongType()),
        T.StructField("poi_name", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("theme", T.StringType()),
        T.StructField("src_file", T.StringType()),
    ]),
    "routes": T.StructType([
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("profit", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("src_file", T.StringType()),
    ]),
    "visits": T.StructType([
        T.StructField("photo_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date_taken", T.StringType()),
        T.StructField("poi_id", T.LongType()),
        T.StructField("poi_theme", T.StringType()),
        T.StructField("poi_freq", T.LongType()),
        T.StructField("seq_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
    ]),
    "photos": T.StructType([
        T.StructField("photo_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date_taken", T.LongType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("accuracy", T.IntegerType()),
    ]),
    "photo_claims": T.StructType([
        T.StructField("photo_id", T.LongType()),
        T.StructField("claimed_city", T.StringType()),
    ]),
    "landing_lines": T.StructType([
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table of ``source_dir`` with its fixed schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))
