"""Reading the upstream per-city files: ';'-separated text with a header.

Two readers produce the raw-table shapes of ``sources.raw`` (the city stays
in ``src_file``), so the cleaning of ``plans.clean`` applies unchanged:

- ``read_csv_folder`` scans every ``.csv`` file directly in a folder and binds
  each file's columns by its own header, so files with reordered or missing
  columns line up by name (gaps are null). Files with a line holding more
  fields than the header are left out whole and reported. A strict mode uses
  Spark's CSV reader instead and fails on a header that differs from the
  expected one, rather than binding columns by position.
- ``read_zip_archives`` reads CSV members straight out of ZIP archives on
  the executors, one archive per task, and binds every member's columns by
  its own header, so any column order is accepted.
"""

from __future__ import annotations

import io
import itertools
import os
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.text import parse_decimal, parse_integer
from wayfarer.operators.tables import dimension
from wayfarer.plans.landing import fields_by_header, file_report

# Upstream header name and raw column of every table, in file order.
UPSTREAM_COLUMNS = {
    "pois": [("poiID", "poi_id"), ("poiName", "poi_name"), ("lat", "lat"), ("long", "lon"),
             ("theme", "theme")],
    "routes": [("from", "src"), ("to", "dst"), ("cost", "cost"), ("profit", "profit"),
               ("category", "category")],
    "visits": [("photoID", "photo_id"), ("userID", "user_id"), ("dateTaken", "date_taken"),
               ("poiID", "poi_id"), ("poiTheme", "poi_theme"), ("poiFreq", "poi_freq"),
               ("seqID", "seq_id")],
}

# The columns by which a file's header is recognised.
HEADER_KEYS = {"pois": ["poiID"], "routes": ["from", "to"], "visits": ["photoID"]}

# Raw column types; every other raw column is text.
INTEGER_COLUMNS = {"poi_id", "src", "dst", "profit", "photo_id", "poi_freq", "seq_id"}
DECIMAL_COLUMNS = {"cost"}

SPARE = "_spare_field"

# A field and the ';' before it: all in quotes, where a quote is doubled, or without ';'.
FIELD = r';("[^"]*+(?:""[^"]*+)*+"(?=;|$)|[^;]*+)'


def _raw_fields(line: F.Column) -> F.Column:
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), F.lit(1))


def quoted_fields(line: F.Column) -> F.Column:
    """The fields of a line, where those in quotes may hold ';'; empty ones as null."""
    return F.transform(_raw_fields(line), lambda f: F.nullif(
        F.when(f.rlike(r'^".*"$'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f), F.lit("")))


def quoted_field_count(line: F.Column) -> F.Column:
    return F.size(_raw_fields(line))


def _typed(col: str) -> F.Column:
    if col in INTEGER_COLUMNS:
        return parse_integer(F.col(col)).alias(col)
    if col in DECIMAL_COLUMNS:
        return parse_decimal(F.col(col)).alias(col)
    return F.col(col)


def _text_schema(table: str, spare: bool = False) -> T.StructType:
    fields = [T.StructField(up, T.StringType()) for up, _ in UPSTREAM_COLUMNS[table]]
    if spare:
        fields.append(T.StructField(SPARE, T.StringType()))
    return T.StructType(fields)


def _csv_reader(spark: SparkSession, enforce_schema: bool):
    return (spark.read.option("sep", ";").option("header", True).option("quote", '"')
            .option("pathGlobFilter", "*.csv").option("enforceSchema", enforce_schema)
            .option("mode", "PERMISSIVE"))


def overlong_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Files of ``folder`` with a line that has more fields than the header.

    The files are scanned once more with one spare column bound by position;
    a filled spare column marks an over-long line. (An empty extra field is
    read as null and so goes unnoticed.)"""
    spare = _csv_reader(spark, True).schema(_text_schema(table, spare=True)).csv(folder)
    return (spare.where(F.col(SPARE).isNotNull())
            .select(F.col("_metadata.file_name").alias("src_file")).distinct())


def read_csv_folder(spark: SparkSession, folder: str, table: str,
                    align_by_header: bool = True) -> tuple[DataFrame, DataFrame]:
    """The raw rows of every accepted ``.csv`` file directly in ``folder``,
    and the rejected files (``src_file``, ``reason``).

    Lines with fewer fields than the header stay, padded with nulls; a file
    with a line holding more fields than its header is left out whole.

    By default columns are bound by each file's own header, so files with
    reordered or missing columns line up by name (``read_text_folder``).
    With ``align_by_header=False`` Spark's CSV reader is used instead and a file whose header differs from the
    expected one makes the read fail.
    """
    if align_by_header:
        return read_text_folder(spark, folder, table)
    rows = _csv_reader(spark, False).schema(_text_schema(table)).csv(folder)
    names = [out for _, out in UPSTREAM_COLUMNS[table]]
    renamed = rows.select(*[F.col(up).alias(out) for up, out in UPSTREAM_COLUMNS[table]],
                          F.col("_metadata.file_name").alias("src_file"))
    bad = overlong_files(spark, folder, table)
    kept = renamed.join(F.broadcast(bad), "src_file", "left_anti")
    raw = kept.select(*[_typed(c) for c in names], "src_file")
    return raw, bad.withColumn("reason", F.lit("line with more fields than the header"))


# Which archive members hold which table, by the member's file name.
MEMBER_PATTERNS = {
    "pois": r"(^|/)POI-[^/]*\.csv$",
    "routes": r"(^|/)costProfCat-[^/]*\.csv$",
    "visits": r"(^|/)(?!POI-|costProfCat-)[^/]*\.csv$",
}

def _is_header(line: F.Column, table: str) -> F.Column:
    """A line that names the table's key columns among its fields, whatever
    further columns it has. Data lines hold ids there, so they never qualify."""
    return F.coalesce(F.forall(F.array(*map(F.lit, HEADER_KEYS[table])), lambda key: F.array_contains(quoted_fields(line), key)),
                      F.lit(False))


def read_text_folder(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Upstream CSV files read as text lines and bound by header name.

    Each file's header is recognised by its content (see ``_is_header``);
    the per-file status and header come from one small aggregate, and the data
    lines join a size-checked broadcast of the accepted headers, so the lines
    are read twice and never shuffled. Blank lines are skipped. Returns the raw
    rows and the rejected files (``src_file``, ``reason``).
    """
    text = (spark.read.option("pathGlobFilter", "*.csv").text(folder)
            .select(F.col("_metadata.file_name").alias("src_file"), F.col("value").alias("line"))
            .where(F.length(F.trim(F.col("line"))) > 0))
    # Header lines count as line 1 and data lines as later lines; the
    # parser needs only that distinction, not the positions.
    lines = text.withColumn("line_no", F.when(_is_header(F.col("line"), table), F.lit(1)).otherwise(F.lit(2)))
    report = file_report(lines, quoted_field_count)
    header_names = {up: out for up, out in UPSTREAM_COLUMNS[table]}
    fields = fields_by_header(lines, report.where(F.col("header_line").isNotNull()), header_names, quoted_fields)
    names = [out for _, out in UPSTREAM_COLUMNS[table]]
    raw = fields.select(*[_typed(c) for c in names], "src_file")
    bad = report.where((F.col("status") == "rejected") | F.col("header_line").isNull()).select(
        "src_file", F.when(F.col("header_line").isNull(), "no header with the key columns")
        .otherwise("line with more fields than the header").alias("reason"))
    return raw, bad


ZIP_LINE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def read_zip_lines(spark: SparkSession, archives: str) -> DataFrame:
    """Text lines of every CSV member of the ZIP archives matching the path
    or glob ``archives``, numbered from 1 per member. An archive is read
    whole by one task (ZIP is not splittable), so each must stay well under
    2 GB; many archives spread over many tasks. An archive that can't be read to its
    end has a row without a member, whose line says why."""
    # Defined here so that it is shipped to the Python workers by value.
    def _zip_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lines of every ``.csv`` member of every archive in the batch."""
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _archive_lines(path, content)
                except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as error:
                    yield pd.DataFrame({"archive": [path], "member": [None], "src_file": [None], "line_no": [0], "line": [str(error)]})

    def _archive_lines(path: str, content: bytes) -> Iterator[pd.DataFrame]:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in archive.namelist():
                if not member.endswith(".csv"):
                    continue
                # Text mode splits at line breaks only, and reads as it goes.
                with io.TextIOWrapper(archive.open(member), "utf-8", errors="replace") as text:
                    first = 1
                    while lines := [line.rstrip("\n") for line in itertools.islice(text, 50_000)]:
                        yield pd.DataFrame({
                            "archive": path,
                            "member": member,
                            "src_file": os.path.basename(member),
                            "line_no": range(first, first + len(lines)),
                            "line": lines,
                        }).astype({"line_no": "int32"})
                        first += len(lines)

    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    return files.mapInPandas(_zip_members, ZIP_LINE_SCHEMA)


def read_zip_archives(spark: SparkSession, archives: str, table: str,
                      member_pattern: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw rows of one table from ZIP archives, and the status of every member: see
    ``archived_table``. The archives are unpacked once and their lines stored."""
    return archived_table(dimension(read_zip_lines(spark, archives)), table, member_pattern)


def archived_table(everything: DataFrame, table: str, member_pattern: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw rows of one table from the stored lines of ``read_zip_lines``, and the
    status of every member (accepted or rejected, as for landed files). Archives that
    can't be read are left out whole and have the status 'unreadable'.

    The table's members are those whose path matches ``member_pattern``
    (by default ``MEMBER_PATTERNS[table]``). Members are told apart by archive and path, so the same file name may
    occur more than once."""
    pattern = member_pattern or MEMBER_PATTERNS[table]
    unreadable = dimension(everything.where("member is null").select("archive"))
    lines = everything.join(unreadable, "archive", "left_anti").where(F.col("member").rlike(pattern)).select(
        F.concat_ws("!", "archive", "member").alias("_key"), "src_file", "line_no", "line")
    keyed = lines.select(F.col("_key").alias("src_file"), "line_no", "line")
    report = file_report(keyed, quoted_field_count)
    header_names = {up: out for up, out in UPSTREAM_COLUMNS[table]}
    fields = fields_by_header(keyed, report, header_names, quoted_fields)
    names = [out for _, out in UPSTREAM_COLUMNS[table]]
    member = F.regexp_extract(F.col("src_file"), r"([^!/]*)\z", 1)
    raw = fields.select(*[_typed(c) for c in names], member.alias("src_file"))
    status = report.drop("header_line").unionByName(
        unreadable.select(F.col("archive").alias("src_file"), F.lit("unreadable").alias("status")), allowMissingColumns=True)
    return raw, status
