"""Cleaning of the three raw tables into the clean POI, route and visit tables.

Clean schemas::

    pois    city, poi_id, poi_name, lat DOUBLE, lon DOUBLE, theme
    routes  city, src, dst, cost, profit, category
    visits  city, photo_id, user_id, taken_at TIMESTAMP_NTZ, poi_id,
            poi_theme, poi_freq, seq_id

Each is one projection over a de-duplicated scan; exact repeated rows are
kept once. The city comes from the file name of each row.

Upstream files repeat rows only as exact copies, and copies share their key
(``photo_id`` for visits and photos, ``(src_file, poi_id)`` for POIs and
``(src_file, src, dst)`` for routes). So de-duplicating on the key gives the
same rows as a whole-row ``distinct``, and Spark prunes the shuffle down to
the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.text import (city_from_poi_file, city_from_route_file,
                                     city_from_visit_file, decode_poi_name,
                                     parse_decimal, strip_space)
from wayfarer.functions.time import unix_text_to_timestamp

POI_COLUMNS = ["city", "poi_id", "poi_name", "lat", "lon", "theme"]
ROUTE_COLUMNS = ["city", "src", "dst", "cost", "profit", "category"]
POI_KEY = ["src_file", "poi_id"]
ROUTE_KEY = ["src_file", "src", "dst"]
VISIT_KEY = ["photo_id"]
VISIT_COLUMNS = ["city", "photo_id", "user_id", "taken_at", "poi_id", "poi_theme",
                 "poi_freq", "seq_id"]


def clean_pois(raw: DataFrame) -> DataFrame:
    """One row per distinct raw POI row: city from 'POI-<City>.csv' (else
    'Unknown'), the name decoded, coordinates as numbers (bad text gives
    null and the row stays). Themes are kept exactly as written."""
    return raw.dropDuplicates(POI_KEY).select(
        city_from_poi_file(F.col("src_file")).alias("city"),
        "poi_id",
        decode_poi_name(F.col("poi_name")).alias("poi_name"),
        parse_decimal(strip_space(F.col("lat"))).alias("lat"),
        parse_decimal(strip_space(F.col("lon"))).alias("lon"),
        "theme",
    )


def clean_routes(raw: DataFrame) -> DataFrame:
    """One row per distinct raw route row with its city from the file name."""
    return raw.dropDuplicates(ROUTE_KEY).select(
        city_from_route_file(F.col("src_file")).alias("city"),
        "src", "dst", "cost", "profit", "category",
    )


def visit_city_and_time(raw: DataFrame) -> DataFrame:
    """Raw visit rows with ``city`` and ``taken_at`` derived (no de-duplication)."""
    return raw.select(
        city_from_visit_file(F.col("src_file")).alias("city"),
        "photo_id", "user_id",
        unix_text_to_timestamp(F.col("date_taken")).alias("taken_at"),
        "poi_id", "poi_theme", "poi_freq", "seq_id",
    )


def clean_visits(raw: DataFrame, columns: list[str] | None = None, once: bool = True) -> DataFrame:
    """One row per distinct raw visit row (a file read twice adds nothing),
    with the city from the file name and Unix-second text as a timestamp.

    ``columns`` limits the result to the clean columns a caller needs (the
    photo id is always kept). De-duplication is by photo id, since copies
    share it. Rows are parsed first, which makes them smaller, and then dealt out
    by photo id, so that each task sorts only its part of them. With ``once=False`` repeated rows stay, for analyses whose
    result they cannot change; nothing is shuffled then.
    """
    wanted = VISIT_COLUMNS if columns is None else \
        [c for c in VISIT_COLUMNS if c in set(columns) or c in VISIT_KEY]
    rows = visit_city_and_time(raw).select(*wanted)
    return rows.repartition(*VISIT_KEY).dropDuplicates(VISIT_KEY) if once else rows


# Reference SQL (DuckDB dialect) of the cleaning rules, as a WITH prefix over
# the raw tables pois, routes and visits. Analyses append their own CTEs and
# final SELECT to it; tests compare each analysis with its SQL.
DECIMAL_NUMBER_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

# Unix-second text to a timestamp, for a SQL expression put in place of {x}.
UNIX_TEXT_SQL = ("(CASE WHEN regexp_matches({x}, " + DECIMAL_NUMBER_SQL + ") "
                 "AND abs(TRY_CAST({x} AS DOUBLE)) <= 9223372036 "
                 "THEN make_timestamp(CAST(TRY_CAST({x} AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END)")

CLEAN_TABLES_SQL = rf"""
WITH clean_pois AS (
    SELECT
        CASE WHEN regexp_matches(src_file, '^POI-(.*)\.csv$')
             THEN regexp_extract(src_file, '^POI-(.*)\.csv$', 1) ELSE 'Unknown' END AS city,
        poi_id,
        replace(url_decode(url_decode(poi_name)), '_', ' ') AS poi_name,
        CASE WHEN regexp_matches(regexp_replace(lat, '^\s+|\s+$', '', 'g'), {DECIMAL_NUMBER_SQL})
             THEN CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(regexp_replace(lon, '^\s+|\s+$', '', 'g'), {DECIMAL_NUMBER_SQL})
             THEN CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
        theme
    FROM (SELECT DISTINCT * FROM pois)
),
clean_routes AS (
    SELECT
        CASE WHEN regexp_matches(src_file, 'costProfCat-(.*?)POI-all')
             THEN regexp_extract(src_file, 'costProfCat-(.*?)POI-all', 1) ELSE 'Unknown' END AS city,
        src, dst, cost, profit, category
    FROM (SELECT DISTINCT * FROM routes)
),
raw_visits_tagged AS (
    SELECT
        CASE WHEN len(string_split(regexp_replace(src_file, '\.csv$', ''), '-')) >= 3
             THEN string_split(regexp_replace(src_file, '\.csv$', ''), '-')[2]
             ELSE string_split(regexp_replace(src_file, '\.csv$', ''), '-')[-1] END AS city,
        photo_id, user_id,
        {UNIX_TEXT_SQL.format(x="date_taken")} AS taken_at,
        poi_id, poi_theme, poi_freq, seq_id, date_taken, src_file
    FROM visits
),
clean_visits AS (
    SELECT DISTINCT city, photo_id, user_id, taken_at, poi_id, poi_theme, poi_freq, seq_id
    FROM (SELECT DISTINCT * FROM raw_visits_tagged)
)
"""

INGEST_POIS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_pois"
INGEST_ROUTES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_routes"
INGEST_VISITS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_visits"

STORE_CLEAN_TABLES_SQL = CLEAN_TABLES_SQL + """
SELECT 'pois' AS table_name, city, count(*) AS n_rows FROM clean_pois GROUP BY city
UNION ALL SELECT 'routes', city, count(*) FROM clean_routes GROUP BY city
UNION ALL SELECT 'visits', city, count(*) FROM clean_visits GROUP BY city
"""
