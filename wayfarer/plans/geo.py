"""Map data: POI markers and city centres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.display import THEME_COLORS, poi_label, theme_color
from wayfarer.plans.clean import CLEAN_TABLES_SQL


def poi_map_points(pois: DataFrame, visits: DataFrame,
                   colors: dict[str, str] | None = None) -> DataFrame:
    """Every POI with coordinates, theme colour, stored frequency and a label.

    A POI's candidates are the distinct (poi_theme, poi_freq) of its city's
    timed visits with its id; it gets one row per candidate, or one row with
    frequency 0 when it has none. A null stored frequency also becomes 0.
    """
    cand = (visits.where(F.col("taken_at").isNotNull())
            .select("city", "poi_id", "poi_theme", "poi_freq").distinct()
            .select("city", "poi_id", F.col("poi_freq").alias("_freq")))
    # The preserved side (POIs) cannot be the broadcast side of a left join;
    # the candidates are one row per POI and frequency, and adaptive
    # execution broadcasts them once their real size is known.
    j = pois.join(cand, ["city", "poi_id"], "left")
    freq = F.coalesce(F.col("_freq"), F.lit(0)).cast("long")
    return j.select("city", "poi_id", "poi_name", "theme", "lat", "lon", freq.alias("poi_freq"),
                    theme_color(F.col("theme"), colors or THEME_COLORS).alias("color"),
                    poi_label(F.col("poi_name"), F.col("theme"), freq).alias("label"))


def city_center(pois: DataFrame) -> DataFrame:
    """Exact median latitude and longitude of each city's POIs, unweighted."""
    return pois.groupBy("city").agg(F.median("lat").alias("lat"), F.median("lon").alias("lon"))


# Reference SQL (DuckDB) of the analyses above, over the raw tables.
POI_MAP_POINTS_SQL = CLEAN_TABLES_SQL + """
, cand AS (SELECT DISTINCT city, poi_id, poi_theme, poi_freq FROM clean_visits WHERE taken_at IS NOT NULL),
colors AS (SELECT * FROM (VALUES COLOR_ROWS) t(theme, color)),
j AS (SELECT p.*, CAST(coalesce(c.poi_freq, 0) AS BIGINT) AS freq
      FROM clean_pois p LEFT JOIN cand c ON p.city = c.city AND p.poi_id = c.poi_id)
SELECT j.city, j.poi_id, j.poi_name, j.theme, j.lat, j.lon, j.freq AS poi_freq, k.color,
       '<b>' || j.poi_name || '</b><br>Theme: ' || j.theme || '<br>Visit Frequency: ' || CAST(j.freq AS VARCHAR) AS label
FROM j LEFT JOIN colors k ON j.theme = k.theme
""".replace("COLOR_ROWS", ", ".join(f"('{t}', '{c}')" for t, c in THEME_COLORS.items()))

CITY_CENTER_SQL = CLEAN_TABLES_SQL + """
SELECT city, median(lat) AS lat, median(lon) AS lon FROM clean_pois GROUP BY city
"""
