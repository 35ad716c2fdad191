"""Which places are popular: rankings, theme mixes and visit frequencies.

All functions take clean tables (see ``wayfarer.plans.clean``). Rankings break
ties explicitly so results never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.tables import dimension, full_grid, share_of_total, top_k_per_group
from wayfarer.plans.clean import CLEAN_TABLES_SQL

TOP_K = 10


def top_pois_by_visits(visits: DataFrame, pois: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per city, the ``k`` POI names with the most visit rows.

    Visits are joined to their POI by (city, poi_id); visits of unlisted POIs
    or of unnamed POIs drop out, and namesake POIs of one city are counted as
    one name. Ties go to the smaller name (code-point order).

    Plan: the POI list is a size-checked broadcast, so visit rows never
    shuffle; the count is partial per task, then one shuffle of
    (city, name, partial count) rows, then a per-city window limit.
    """
    names = dimension(pois.where(F.col("poi_name").isNotNull()).select("city", "poi_id", "poi_name"))
    counts = (visits.select("city", "poi_id")
              .join(names, ["city", "poi_id"], "inner")
              .groupBy("city", "poi_name")
              .agg(F.count(F.lit(1)).alias("visit_count")))
    ranked = top_k_per_group(counts, ["city"], [F.desc("visit_count"), F.asc("poi_name")], k)
    return ranked.select("city", F.col("rank").cast("int"), "poi_name", "visit_count")


def stored_frequencies(visits: DataFrame) -> DataFrame:
    """Distinct (city, poi_id, poi_freq) of visits with a stored frequency."""
    return (visits.where(F.col("poi_freq").isNotNull())
            .select("city", "poi_id", "poi_freq").distinct())


def top_pois_by_frequency(visits: DataFrame, pois: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per city, the ``k`` POIs with the highest stored frequency; a POI with
    two stored values is two candidates, and unlisted POIs stay with a null
    name. Ties go to the smaller id."""
    names = dimension(pois.select("city", "poi_id", "poi_name"))
    cand = stored_frequencies(visits)
    ranked = top_k_per_group(cand, ["city"], [F.desc("poi_freq"), F.asc("poi_id")], k)
    return (ranked.join(names, ["city", "poi_id"], "left")
            .select("city", F.col("rank").cast("int"), "poi_id", "poi_name", "poi_freq"))


def city_top_pois(visits: DataFrame, pois: DataFrame, city: str, k: int = TOP_K) -> DataFrame:
    """For one city, the ``k`` POIs with the highest stored frequency, with name
    and theme from the POI list (null when the POI is unlisted)."""
    cand = stored_frequencies(visits.where(F.col("city") == F.lit(city)))
    ranked = top_k_per_group(cand, ["city"], [F.desc("poi_freq"), F.asc("poi_id")], k)
    info = dimension(pois.where(F.col("city") == F.lit(city)).select("city", "poi_id", "poi_name", "theme"))
    return (ranked.join(info, ["city", "poi_id"], "left")
            .select("city", F.col("rank").cast("int"), "poi_id", "poi_name", "theme", "poi_freq"))


def theme_frequencies(visits: DataFrame) -> DataFrame:
    """Summed stored frequency per (city, poi_theme), each POI counted once per
    distinct (poi_id, poi_freq); null frequencies add nothing."""
    tuples = (visits.where(F.col("poi_theme").isNotNull())
              .select("city", "poi_theme", "poi_freq", "poi_id").distinct())
    return (tuples.groupBy("city", "poi_theme")
            .agg(F.coalesce(F.sum("poi_freq"), F.lit(0)).cast("long").alias("total_freq")))


def theme_mix(visits: DataFrame) -> DataFrame:
    """City-by-theme totals of stored frequency in long form, over the full
    grid of cities and themes present; an empty cell is 0. Themes compare
    exactly ('park' and 'Park' are two themes)."""
    # The totals (one row per city and theme present) are materialized once;
    # the grid's cities and themes are exactly those present in them, so the
    # visit table is read a single time.
    totals = dimension(theme_frequencies(visits))
    grid = full_grid(totals, "city", "poi_theme")
    return (grid.join(totals, ["city", "poi_theme"], "left")
            .select("city", "poi_theme",
                    F.coalesce(F.col("total_freq"), F.lit(0)).cast("long").alias("total_freq")))


def city_theme_share(visits: DataFrame) -> DataFrame:
    """Per city and theme, the summed stored frequency of timed visits and its
    percentage of the city's total (null when that total is 0)."""
    totals = theme_frequencies(visits.where(F.col("taken_at").isNotNull()))
    city_total = F.sum("total_freq").over(Window.partitionBy("city"))
    return totals.select("city", "poi_theme", "total_freq",
                         share_of_total(F.col("total_freq"), city_total).alias("pct"))


def enriched_visits(visits: DataFrame, pois: DataFrame) -> DataFrame:
    """Every clean visit with its POI's name, theme and coordinates (nulls for
    an unlisted POI). The POI key is unique, so the row count is unchanged."""
    info = dimension(pois.select("city", "poi_id", "poi_name", "theme", "lat", "lon"))
    return visits.join(info, ["city", "poi_id"], "left").select(
        "city", "photo_id", "user_id", "taken_at", "poi_id", "poi_theme", "poi_freq", "seq_id",
        "poi_name", "theme", "lat", "lon")


def unlisted_poi_visits(visits: DataFrame, pois: DataFrame) -> DataFrame:
    """Clean visits whose (city, poi_id) has no row in the POI list."""
    keys = dimension(pois.select("city", "poi_id"))
    return visits.join(keys, ["city", "poi_id"], "left_anti").select(*visits.columns)


def poi_visit_counts(visits: DataFrame) -> DataFrame:
    """Visit rows per (city, poi_id), counted partially in every task."""
    return visits.groupBy("city", "poi_id").agg(F.count(F.lit(1)).alias("poi_freq"))


def poi_frequency(visits: DataFrame) -> DataFrame:
    """Each clean visit with its POI's recomputed visit count.

    The counts (one row per POI) are joined back as a size-checked broadcast,
    so the visit rows are never shuffled and a very popular POI is no hot
    partition.
    """
    counts = dimension(poi_visit_counts(visits))
    return visits.select("photo_id", "city", "poi_id").join(counts, ["city", "poi_id"], "left") \
        .select("photo_id", "city", "poi_id", "poi_freq")


def poi_frequency_check(visits: DataFrame) -> DataFrame:
    """Per (city, poi_id): visit rows, the distinct stored frequencies and
    whether the stored value equals the recomputed count."""
    agg = visits.groupBy("city", "poi_id").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("poi_freq").alias("n_stored_values"),
        F.min("poi_freq").alias("stored_min"),
        F.max("poi_freq").alias("stored_max"),
    )
    consistent = F.coalesce((F.col("stored_min") == F.col("stored_max"))
                            & (F.col("stored_min") == F.col("n_visits")), F.lit(False))
    return agg.select("city", "poi_id", "n_visits", "n_stored_values", "stored_min",
                      "stored_max", consistent.alias("consistent"))


# Reference SQL (DuckDB) of the analyses above, over the raw tables.

TOP_POIS_BY_VISITS_SQL = CLEAN_TABLES_SQL + """
, counts AS (
    SELECT v.city, p.poi_name, count(*) AS visit_count
    FROM clean_visits v JOIN clean_pois p ON v.city = p.city AND v.poi_id = p.poi_id
    WHERE p.poi_name IS NOT NULL GROUP BY 1, 2)
SELECT city, CAST(rank AS INTEGER) AS rank, poi_name, visit_count FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY visit_count DESC, poi_name) AS rank
    FROM counts) WHERE rank <= 10
"""

TOP_POIS_BY_FREQUENCY_SQL = CLEAN_TABLES_SQL + """
, cand AS (SELECT DISTINCT city, poi_id, poi_freq FROM clean_visits WHERE poi_freq IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY poi_freq DESC, poi_id) AS rank FROM cand)
SELECT r.city, CAST(r.rank AS INTEGER) AS rank, r.poi_id, p.poi_name, r.poi_freq
FROM ranked r LEFT JOIN clean_pois p ON r.city = p.city AND r.poi_id = p.poi_id
WHERE r.rank <= 10
"""

CITY_TOP_POIS_SQL = CLEAN_TABLES_SQL + """
, cand AS (SELECT DISTINCT city, poi_id, poi_freq FROM clean_visits
           WHERE poi_freq IS NOT NULL AND city = 'Hollin'),
ranked AS (SELECT *, row_number() OVER (ORDER BY poi_freq DESC, poi_id) AS rank FROM cand)
SELECT r.city, CAST(r.rank AS INTEGER) AS rank, r.poi_id, p.poi_name, p.theme, r.poi_freq
FROM ranked r LEFT JOIN clean_pois p ON r.city = p.city AND r.poi_id = p.poi_id
WHERE r.rank <= 10
"""

THEME_MIX_SQL = CLEAN_TABLES_SQL + """
, t AS (SELECT * FROM clean_visits WHERE poi_theme IS NOT NULL),
tup AS (SELECT DISTINCT city, poi_theme, poi_freq, poi_id FROM t),
tot AS (SELECT city, poi_theme, CAST(coalesce(sum(poi_freq), 0) AS BIGINT) AS total_freq
        FROM tup GROUP BY 1, 2),
grid AS (SELECT c.city, th.poi_theme FROM (SELECT DISTINCT city FROM t) c
         CROSS JOIN (SELECT DISTINCT poi_theme FROM t) th)
SELECT g.city, g.poi_theme, coalesce(tot.total_freq, 0) AS total_freq
FROM grid g LEFT JOIN tot ON g.city = tot.city AND g.poi_theme = tot.poi_theme
"""

CITY_THEME_SHARE_SQL = CLEAN_TABLES_SQL + """
, tup AS (SELECT DISTINCT city, poi_id, poi_theme, poi_freq FROM clean_visits
          WHERE taken_at IS NOT NULL AND poi_theme IS NOT NULL),
tot AS (SELECT city, poi_theme, CAST(coalesce(sum(poi_freq), 0) AS BIGINT) AS total_freq
        FROM tup GROUP BY 1, 2)
SELECT city, poi_theme, total_freq,
       CASE WHEN sum(total_freq) OVER (PARTITION BY city) = 0 THEN NULL
            ELSE 100.0 * total_freq / sum(total_freq) OVER (PARTITION BY city) END AS pct
FROM tot
"""

ENRICHED_VISITS_SQL = CLEAN_TABLES_SQL + """
SELECT v.*, p.poi_name, p.theme, p.lat, p.lon
FROM clean_visits v LEFT JOIN clean_pois p ON v.city = p.city AND v.poi_id = p.poi_id
"""

UNLISTED_POI_VISITS_SQL = CLEAN_TABLES_SQL + """
SELECT v.* FROM clean_visits v
WHERE NOT EXISTS (SELECT 1 FROM clean_pois p WHERE p.city = v.city AND p.poi_id = v.poi_id)
"""

POI_FREQUENCY_SQL = CLEAN_TABLES_SQL + """
SELECT photo_id, city, poi_id, count(*) OVER (PARTITION BY city, poi_id) AS poi_freq FROM clean_visits
"""

POI_FREQUENCY_CHECK_SQL = CLEAN_TABLES_SQL + """
SELECT city, poi_id, count(*) AS n_visits, count(DISTINCT poi_freq) AS n_stored_values,
       min(poi_freq) AS stored_min, max(poi_freq) AS stored_max,
       coalesce(min(poi_freq) = max(poi_freq) AND min(poi_freq) = count(*), false) AS consistent
FROM clean_visits GROUP BY city, poi_id
"""
