"""Continuous ingestion of landed visit files.

Landed files arrive as Parquet files of raw lines (``src_file``, ``line_no``,
``line``), each landed file inside one arriving file. Every micro-batch is
parsed with the batch rules (``plans.landing``): accepted rows go to the
landed-visit store, the per-file status to the status table.

Exactly-once: both tables are partitioned by the micro-batch id and each
batch overwrites only its own partition, so a batch that is replayed after a
stop (Spark re-runs the last uncommitted batch from the checkpoint) replaces
its earlier partial output instead of adding to it. Files are read once by
the file source, whose progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.plans.landing import LANDED_COLUMNS, file_report, parse_accepted
from wayfarer.session import shared_dir
from wayfarer.sources.raw import RAW_SCHEMAS
from wayfarer.sources.visit_store import LANDED_SCHEMA, add_landed_rows

STATUS_COLUMNS = ["src_file", "n_lines", "n_data_lines", "status", "bad_line_no"]
STATUS_SCHEMA = "src_file string, n_lines bigint, n_data_lines bigint, status string, bad_line_no int, batch_id bigint"


def landing_stream(spark: SparkSession, lines_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw landed lines from the Parquet files in ``lines_dir``
    whose names match ``file_glob``; files are taken in arrival order."""
    reader = spark.readStream.schema(RAW_SCHEMAS["landing_lines"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(lines_dir)


def start_landing_ingest(lines: DataFrame, rows_path: str, status_path: str,
                         checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting the stream ``lines`` into the two tables."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        shared_dir(batch.sparkSession)
        batch = batch.persist()
        report = file_report(batch).checkpoint()
        add_landed_rows(report.select(*STATUS_COLUMNS), status_path, batch_id)
        add_landed_rows(parse_accepted(batch, report).select(*LANDED_COLUMNS), rows_path, batch_id)
        batch.unpersist()

    # The tables exist from the start, also if no file is ever accepted.
    spark = lines.sparkSession
    for path, schema in ((rows_path, LANDED_SCHEMA), (status_path, STATUS_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)
    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_file_status(spark: SparkSession, status_path: str) -> DataFrame:
    return spark.read.schema(STATUS_SCHEMA).parquet(status_path).select(*STATUS_COLUMNS)
