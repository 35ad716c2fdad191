"""Newly landed visit files, delivered as raw text lines.

Each file's line 1 is its header, naming the upstream columns in any order;
fields are separated by ';' and may be wrapped in double quotes. A file with
any line holding more fields than its header is rejected whole (the same
rule as for the original per-city files); a shorter line is padded with nulls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.text import city_from_visit_file, parse_integer
from wayfarer.functions.time import unix_text_to_timestamp
from wayfarer.operators.tables import dimension
from wayfarer.plans.clean import VISIT_COLUMNS
from wayfarer.plans.clean import CLEAN_TABLES_SQL, UNIX_TEXT_SQL

# Upstream header names of a visit file and the clean column each one fills.
HEADER_NAMES = {
    "photoID": "photo_id",
    "userID": "user_id",
    "dateTaken": "taken_at",
    "poiID": "poi_id",
    "poiTheme": "poi_theme",
    "poiFreq": "poi_freq",
    "seqID": "seq_id",
}

LANDED_COLUMNS = VISIT_COLUMNS + ["src_file", "line_no"]


def split_fields(line: Column) -> Column:
    """The ';'-separated fields of a line, unquoted, empty ones as null."""
    quoted = r'^"(.*)"$'
    return F.transform(F.split(line, ";", -1), lambda f: F.nullif(
        F.when(f.rlike(quoted), F.regexp_extract(f, quoted, 1)).otherwise(f), F.lit("")))


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of CSV files only (README files and the like are ignored)."""
    return lines.where(F.col("src_file").endswith(".csv"))


def _field_count(line: Column) -> Column:
    """One more than the number of ';' in the line."""
    return F.length(line) - F.length(F.regexp_replace(line, ";", "")) + F.lit(1)


def file_report(lines: DataFrame, field_count: Callable[[Column], Column] = _field_count) -> DataFrame:
    """Per landed CSV file: line counts, status, first over-long line and the
    header line (``header_line``), from one pass over the lines.

    The lines are first reduced to one row per (file, field count) with the
    smallest line number and the header text; everything else is worked out
    on that small table (a window per file sees only its few distinct field
    counts). So the lines are never shuffled, and a very large file is no hot
    task: its lines collapse in each task's partial aggregation.
    """
    lines = csv_lines(lines)
    is_header = F.col("line_no") == 1
    shapes = lines.groupBy("src_file", field_count(F.col("line")).alias("n_fields")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(~is_header, F.col("line_no"))).alias("first_line_no"),
        F.max(F.when(is_header, F.col("line"))).alias("header_line"))
    per_file = Window.partitionBy("src_file")
    header_fields = F.max(F.when(F.col("header_line").isNotNull(), F.col("n_fields"))).over(per_file)
    shapes = shapes.withColumn("header_fields", header_fields)
    too_long = F.col("n_fields") > F.col("header_fields")
    agg = shapes.groupBy("src_file").agg(
        F.sum("n").alias("n_lines"),
        F.min(F.when(too_long, F.col("first_line_no"))).alias("bad_line_no"),
        F.max("header_line").alias("header_line"))
    return agg.select(
        "src_file", "n_lines", (F.col("n_lines") - F.lit(1)).alias("n_data_lines"),
        F.when(F.col("bad_line_no").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.col("bad_line_no").cast("int"), "header_line")


def file_status(lines: DataFrame) -> DataFrame:
    """One row per landed CSV file: line counts, accepted or rejected, and the
    first line with more fields than the header (line 1). Short lines do not
    reject a file."""
    return file_report(lines).drop("header_line")


def fields_by_header(lines: DataFrame, status: DataFrame, header_names: dict[str, str],
                     split: Callable[[Column], Column] = split_fields) -> DataFrame:
    """The data lines of accepted files as text columns named by header.

    ``status`` is a ``file_report`` (it carries each file's header line).
    ``header_names`` maps upstream header names to output column names. A
    field is taken by the position of its name in the file's own header; a
    column the header lacks, or a missing trailing field, is null. Returns
    ``src_file``, ``line_no`` and one column per output name.

    The accepted headers (one row per file) are stored first. While they are small
    the data lines stream past them without a shuffle.
    """
    headers = dimension(status.where(F.col("status") == "accepted")
                        .select("src_file", split(F.col("header_line")).alias("names")))
    data = csv_lines(lines).where(F.col("line_no") > 1).join(headers, "src_file", "inner")
    data = data.select("src_file", "line_no", "names", split(F.col("line")).alias("vals"))

    def field(upstream: str) -> Column:
        pos = F.array_position(F.col("names"), upstream)
        return F.when(pos > 0, F.try_element_at(F.col("vals"), pos.cast("int")))

    return data.select("src_file", F.col("line_no").cast("int"),
                       *[field(up).alias(out) for up, out in header_names.items()])


def parse_accepted(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Clean visit rows of the data lines of accepted files (``status`` is a
    ``file_report``). The time follows the clean-visit rule and other numbers
    must be integers."""
    f = fields_by_header(lines, status, HEADER_NAMES)
    return f.select(
        city_from_visit_file(F.col("src_file")).alias("city"),
        parse_integer(F.col("photo_id")).alias("photo_id"),
        "user_id",
        unix_text_to_timestamp(F.col("taken_at")).alias("taken_at"),
        parse_integer(F.col("poi_id")).alias("poi_id"),
        "poi_theme",
        parse_integer(F.col("poi_freq")).alias("poi_freq"),
        parse_integer(F.col("seq_id")).alias("seq_id"),
        "src_file", "line_no")


def ingest_landing_files(lines: DataFrame) -> DataFrame:
    """Clean visit rows of every accepted landed CSV file, one per data line,
    keyed by (src_file, line_no)."""
    return parse_accepted(lines, file_report(lines))


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per photo id: its landed row with the greatest (src_file,
    line_no), or its original row (without a src_file) if none has landed."""
    rank = F.struct(F.col("src_file").isNotNull().alias("landed"), F.col("src_file"), F.col("line_no"))
    row = F.struct(*[F.col(c) for c in LANDED_COLUMNS])
    best = rows.groupBy("photo_id").agg(F.max_by(row, rank).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in LANDED_COLUMNS])


def merge_visits(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert landed rows into a visit table by ``photo_id``.

    ``current`` has the clean visit columns and optionally ``src_file`` and
    ``line_no`` of the landed row it came from (null for original rows).
    A photo present in ``landed`` takes its landed row with the greatest
    (src_file, line_no), unless ``current`` already holds a landed version
    with a greater one; any other photo keeps its row. Landed rows without a
    photo id are left out. Applying the same landed rows again changes
    nothing, so reruns and restarts are safe.

    Plan: one union and one aggregation by photo_id, keeping the row with
    the greatest (is_landed, src_file, line_no); partial aggregation runs in
    every task before the shuffle.
    """
    cur = current
    for c in ("src_file", "line_no"):
        if c not in cur.columns:
            cur = cur.withColumn(c, F.lit(None).cast("string" if c == "src_file" else "int"))
    return latest_versions(cur.select(*LANDED_COLUMNS).unionByName(
        landed.where(F.col("photo_id").isNotNull()).select(*LANDED_COLUMNS)))


# Reference SQL (DuckDB) of the analyses above, over the raw table
# landing_lines (and visits for the merge).
_LANDING_STATUS_CTE = """
, ll AS (SELECT * FROM landing_lines WHERE ends_with(src_file, '.csv')),
cnt AS (SELECT src_file, line_no, length(line) - length(replace(line, ';', '')) + 1 AS nf FROM ll),
hdr AS (SELECT src_file, nf AS hf FROM cnt WHERE line_no = 1),
st AS (SELECT c.src_file, count(*) AS n_lines,
              min(CASE WHEN c.line_no > 1 AND c.nf > h.hf THEN c.line_no END) AS bad
       FROM cnt c LEFT JOIN hdr h ON c.src_file = h.src_file GROUP BY 1)
"""

LANDING_REJECTS_SQL = CLEAN_TABLES_SQL + _LANDING_STATUS_CTE + """
SELECT src_file, n_lines, n_lines - 1 AS n_data_lines,
       CASE WHEN bad IS NULL THEN 'accepted' ELSE 'rejected' END AS status, CAST(bad AS INTEGER) AS bad_line_no
FROM st
"""

_FIELDS = ("list_transform(string_split({x}, ';'), lambda f: nullif(CASE WHEN regexp_matches(f, '^\"(.*)\"$') "
           "THEN regexp_extract(f, '^\"(.*)\"$', 1) ELSE f END, ''))")
_INT = "CASE WHEN regexp_matches({v}, '^[+-]?[0-9]+$') THEN TRY_CAST({v} AS BIGINT) END"


def _field(name: str) -> str:
    return f"CASE WHEN coalesce(list_position(names, '{name}'), 0) > 0 THEN vals[list_position(names, '{name}')] END"


_LANDED_CTE = _LANDING_STATUS_CTE + """
, hd AS (SELECT ll.src_file, FIELDS_NAMES AS names FROM ll JOIN st ON ll.src_file = st.src_file
         WHERE ll.line_no = 1 AND st.bad IS NULL),
dl AS (SELECT ll.src_file, ll.line_no, hd.names, FIELDS_VALS AS vals FROM ll JOIN hd ON ll.src_file = hd.src_file
       WHERE ll.line_no > 1),
landed AS (
    SELECT CASE WHEN len(string_split(regexp_replace(src_file, '\\.csv$', ''), '-')) >= 3
                THEN string_split(regexp_replace(src_file, '\\.csv$', ''), '-')[2]
                ELSE string_split(regexp_replace(src_file, '\\.csv$', ''), '-')[-1] END AS city,
           PHOTO AS photo_id, USER AS user_id, TAKEN AS taken_at, POI AS poi_id, THEME AS poi_theme,
           FREQ AS poi_freq, SEQ AS seq_id, src_file, CAST(line_no AS INTEGER) AS line_no
    FROM dl)
""".replace("FIELDS_NAMES", _FIELDS.format(x="ll.line")).replace("FIELDS_VALS", _FIELDS.format(x="ll.line")) \
    .replace("PHOTO", _INT.format(v=_field("photoID"))).replace("USER", _field("userID")) \
    .replace("TAKEN", UNIX_TEXT_SQL.format(x=_field("dateTaken"))) \
    .replace("POI AS", _INT.format(v=_field("poiID")) + " AS").replace("THEME", _field("poiTheme")) \
    .replace("FREQ", _INT.format(v=_field("poiFreq"))).replace("SEQ", _INT.format(v=_field("seqID")))

INGEST_LANDING_FILES_SQL = CLEAN_TABLES_SQL + _LANDED_CTE + "SELECT * FROM landed"

MERGE_LANDED_VISITS_SQL = CLEAN_TABLES_SQL + _LANDED_CTE + """
, lb AS (SELECT * FROM landed WHERE photo_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY src_file DESC, line_no DESC) = 1)
SELECT city, photo_id, user_id, taken_at, poi_id, poi_theme, poi_freq, seq_id FROM lb
UNION ALL
SELECT v.* FROM clean_visits v WHERE NOT EXISTS (SELECT 1 FROM lb WHERE lb.photo_id = v.photo_id)
"""
