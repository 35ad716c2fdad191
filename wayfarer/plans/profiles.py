"""Headline figures and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.display import THEME_COLORS, theme_color
from wayfarer.plans.clean import CLEAN_TABLES_SQL
from wayfarer.plans.clean import VISIT_COLUMNS
from wayfarer.operators.tables import dimension, top_k

PREVIEW_ROWS = 5


def _one_row(spark: SparkSession, *parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates of different tables into one row.

    Each part is a scalar subquery returning a struct, evaluated once; the
    outer one-row relation only carries their fields, so no join is planned.
    """
    cols = []
    for part in parts:
        fields = part.columns
        sub = part.select(F.struct(*fields).alias("s")).scalar()
        cols.extend(sub[f].alias(f) for f in fields)
    return spark.range(1).select(*cols)


def headline_kpis(spark: SparkSession, visits: DataFrame, pois: DataFrame, routes: DataFrame) -> DataFrame:
    """Cities and POIs from the POI list, categories from routes, visits (rows
    with a city, POI and sequence) and users from the visit table."""
    p = pois.agg(F.count_distinct("city").alias("n_cities"), F.count(F.lit(1)).alias("n_pois"))
    r = routes.agg(F.count_distinct("category").alias("n_categories"))
    v = visits.agg(
        F.count_if(F.col("city").isNotNull() & F.col("poi_id").isNotNull()
                   & F.col("seq_id").isNotNull()).alias("n_visits"),
        F.count_distinct("user_id").alias("n_users"))
    return _one_row(spark, p, r, v)


def engagement_kpis(visits: DataFrame, city_scoped: bool = False) -> DataFrame:
    """Mean visits per POI, number of sequences and mean visits per user.

    By default POI and sequence ids are pooled across cities (POI 1 of every
    city is one id); ``city_scoped=True`` keys both by (city, id).
    """
    poi_key = F.struct("city", "poi_id") if city_scoped else F.col("poi_id")
    seq_key = F.struct("city", "seq_id") if city_scoped else F.col("seq_id")
    agg = visits.agg(
        F.count("poi_id").alias("_poi_rows"),
        F.count_distinct(F.when(F.col("poi_id").isNotNull(), poi_key)).alias("_pois"),
        F.count_distinct(F.when(F.col("seq_id").isNotNull(), seq_key)).alias("n_sequences"),
        F.count("user_id").alias("_user_rows"),
        F.count_distinct("user_id").alias("_users"))
    return agg.select(
        F.try_divide(F.col("_poi_rows").cast("double"), F.col("_pois")).alias("avg_visits_per_poi"),
        "n_sequences",
        F.try_divide(F.col("_user_rows").cast("double"), F.col("_users")).alias("avg_visits_per_user"))


def visits_profile(visits: DataFrame) -> DataFrame:
    """Distinct users, rows, and the first and last UTC date as 'yyyy-MM-dd'."""
    agg = visits.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows"),
                     F.min("taken_at").alias("_first"), F.max("taken_at").alias("_last"))
    return agg.select("n_users", "n_rows",
                      F.date_format(F.to_date("_first"), "yyyy-MM-dd").alias("first_date"),
                      F.date_format(F.to_date("_last"), "yyyy-MM-dd").alias("last_date"))


def pois_profile(pois: DataFrame) -> DataFrame:
    """Rows, distinct themes and distinct cities of the POI list."""
    return pois.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("theme").alias("n_themes"),
                    F.count_distinct("city").alias("n_cities"))


def routes_profile(routes: DataFrame) -> DataFrame:
    """Mean cost, mean profit and distinct categories of the route table."""
    return routes.agg(F.avg("cost").alias("avg_cost"), F.avg("profit").alias("avg_profit"),
                      F.count_distinct("category").alias("n_categories"))


def city_kpis(visits: DataFrame, pois: DataFrame) -> DataFrame:
    """Per city in either table: POIs, visits, users, sequences, visited listed
    POIs and the time range. Missing sides give 0 counts and null times."""
    p = pois.groupBy("city").agg(F.count(F.lit(1)).alias("n_pois"))
    listed = dimension(pois.select("city", "poi_id").distinct().withColumn("_listed", F.lit(True)))
    v = visits.join(listed, ["city", "poi_id"], "left").groupBy("city").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("seq_id").alias("n_sequences"),
        F.count_distinct(F.when(F.col("_listed"), F.col("poi_id"))).alias("n_visited_pois"),
        F.min("taken_at").alias("first_at"),
        F.max("taken_at").alias("last_at"))
    j = p.join(v, "city", "full")
    zero = F.lit(0).cast("long")
    return j.select("city",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ("n_pois", "n_visits", "n_users", "n_sequences", "n_visited_pois")],
                    "first_at", "last_at")


def user_city_activity(visits: DataFrame) -> DataFrame:
    """Per (user, city): visits, distinct POIs, distinct stored sequences and
    the first and last time."""
    return visits.groupBy("user_id", "city").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("poi_id").alias("n_pois"),
        F.count_distinct("seq_id").alias("n_sequences"),
        F.min("taken_at").alias("first_at"),
        F.max("taken_at").alias("last_at"))


def list_cities(pois: DataFrame, routes: DataFrame, visits: DataFrame) -> DataFrame:
    """The distinct cities of each clean table, tagged with the table name."""
    parts = [t.select(F.lit(name).alias("table_name"), "city").where(F.col("city").isNotNull()).distinct()
             for name, t in (("pois", pois), ("routes", routes), ("visits", visits))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def visits_preview(visits: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` visits in (city, photo_id) order, numbered in ``row_no``."""
    first = top_k(visits, [F.asc_nulls_last("city"), F.asc_nulls_last("photo_id")], n, rank_col="row_no")
    return first.select(*VISIT_COLUMNS, F.col("row_no").cast("int"))


def pois_preview(pois: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` POIs in (city, poi_id) order, numbered in ``row_no``."""
    return top_k(pois, [F.asc("city"), F.asc("poi_id")], n, rank_col="row_no").withColumn("row_no", F.col("row_no").cast("int"))


def routes_preview(routes: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` routes in (city, src, dst) order, numbered in ``row_no``."""
    return top_k(routes, [F.asc("city"), F.asc("src"), F.asc("dst")], n, rank_col="row_no").withColumn(
        "row_no", F.col("row_no").cast("int"))


def theme_colors(pois: DataFrame) -> DataFrame:
    """Every distinct theme of the POI list with its display colour."""
    return pois.where(F.col("theme").isNotNull()).select("theme").distinct() \
        .select("theme", theme_color(F.col("theme")).alias("color"))


def user_home_city(visits: DataFrame) -> DataFrame:
    """Per user, the city with most of their visits (ties to the smaller city
    name), its visit count, and how many cities the user visited; separates
    locals from travellers.

    The ranking window runs per user over the user's per-city counts, at most
    one row per city, never over the user's visit rows.
    """
    per_city = visits.groupBy("user_id", "city").agg(F.count(F.lit(1)).alias("n_visits"))
    w = Window.partitionBy("user_id")
    ranked = per_city.select(
        "user_id", "city", "n_visits", F.count(F.lit(1)).over(w).alias("n_cities"),
        F.row_number().over(w.orderBy(F.desc("n_visits"), F.asc("city"))).alias("_r"))
    return ranked.where(F.col("_r") == 1).select(
        "user_id", F.col("city").alias("home_city"), "n_visits", "n_cities")


# Reference SQL (DuckDB) of the analyses above, over the raw tables.
HEADLINE_KPIS_SQL = CLEAN_TABLES_SQL + """
SELECT (SELECT count(DISTINCT city) FROM clean_pois) AS n_cities,
       (SELECT count(*) FROM clean_pois) AS n_pois,
       (SELECT count(DISTINCT category) FROM clean_routes) AS n_categories,
       (SELECT count(*) FROM clean_visits WHERE city IS NOT NULL AND poi_id IS NOT NULL AND seq_id IS NOT NULL) AS n_visits,
       (SELECT count(DISTINCT user_id) FROM clean_visits) AS n_users
"""

ENGAGEMENT_KPIS_SQL = CLEAN_TABLES_SQL + """
SELECT CASE WHEN count(DISTINCT poi_id) > 0 THEN count(poi_id) / count(DISTINCT poi_id) END AS avg_visits_per_poi,
       count(DISTINCT seq_id) AS n_sequences,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(user_id) / count(DISTINCT user_id) END AS avg_visits_per_user
FROM clean_visits
"""

ENGAGEMENT_KPIS_CITY_SCOPED_SQL = CLEAN_TABLES_SQL + """
, a AS (SELECT count(poi_id) AS poi_rows,
               (SELECT count(*) FROM (SELECT DISTINCT city, poi_id FROM clean_visits WHERE poi_id IS NOT NULL)) AS pois,
               (SELECT count(*) FROM (SELECT DISTINCT city, seq_id FROM clean_visits WHERE seq_id IS NOT NULL)) AS n_sequences,
               count(user_id) AS user_rows, count(DISTINCT user_id) AS users FROM clean_visits)
SELECT CASE WHEN pois > 0 THEN poi_rows / pois END AS avg_visits_per_poi, n_sequences,
       CASE WHEN users > 0 THEN user_rows / users END AS avg_visits_per_user FROM a
"""

VISITS_PROFILE_SQL = CLEAN_TABLES_SQL + """
SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_rows,
       strftime(CAST(min(taken_at) AS DATE), '%Y-%m-%d') AS first_date,
       strftime(CAST(max(taken_at) AS DATE), '%Y-%m-%d') AS last_date
FROM clean_visits
"""

POIS_PROFILE_SQL = CLEAN_TABLES_SQL + """
SELECT count(*) AS n_rows, count(DISTINCT theme) AS n_themes, count(DISTINCT city) AS n_cities FROM clean_pois
"""

CITY_KPIS_SQL = CLEAN_TABLES_SQL + """
, p AS (SELECT city, count(*) AS n_pois FROM clean_pois GROUP BY 1),
v AS (SELECT v.city, count(*) AS n_visits, count(DISTINCT v.user_id) AS n_users,
             count(DISTINCT v.seq_id) AS n_sequences,
             count(DISTINCT CASE WHEN l.poi_id IS NOT NULL THEN v.poi_id END) AS n_visited_pois,
             min(v.taken_at) AS first_at, max(v.taken_at) AS last_at
      FROM clean_visits v LEFT JOIN (SELECT DISTINCT city, poi_id FROM clean_pois) l
        ON v.city = l.city AND v.poi_id = l.poi_id
      GROUP BY 1)
SELECT coalesce(p.city, v.city) AS city, coalesce(p.n_pois, 0) AS n_pois, coalesce(v.n_visits, 0) AS n_visits,
       coalesce(v.n_users, 0) AS n_users, coalesce(v.n_sequences, 0) AS n_sequences,
       coalesce(v.n_visited_pois, 0) AS n_visited_pois, v.first_at, v.last_at
FROM p FULL OUTER JOIN v ON p.city = v.city
"""

USER_CITY_ACTIVITY_SQL = CLEAN_TABLES_SQL + """
SELECT user_id, city, count(*) AS n_visits, count(DISTINCT poi_id) AS n_pois,
       count(DISTINCT seq_id) AS n_sequences, min(taken_at) AS first_at, max(taken_at) AS last_at
FROM clean_visits GROUP BY user_id, city
"""

LIST_CITIES_SQL = CLEAN_TABLES_SQL + """
SELECT DISTINCT 'pois' AS table_name, city FROM clean_pois WHERE city IS NOT NULL
UNION ALL SELECT DISTINCT 'routes', city FROM clean_routes WHERE city IS NOT NULL
UNION ALL SELECT DISTINCT 'visits', city FROM clean_visits WHERE city IS NOT NULL
"""

VISITS_PREVIEW_SQL = CLEAN_TABLES_SQL + """
SELECT *, CAST(row_number() OVER (ORDER BY city, photo_id) AS INTEGER) AS row_no
FROM clean_visits ORDER BY city, photo_id LIMIT 5
"""

THEME_COLORS_SQL = CLEAN_TABLES_SQL + """
, colors AS (SELECT * FROM (VALUES COLOR_ROWS) t(theme, color))
SELECT t.theme, c.color FROM (SELECT DISTINCT theme FROM clean_pois WHERE theme IS NOT NULL) t
LEFT JOIN colors c ON t.theme = c.theme
""".replace("COLOR_ROWS", ", ".join(f"('{t}', '{c}')" for t, c in THEME_COLORS.items()))

USER_HOME_CITY_SQL = CLEAN_TABLES_SQL + """
, pc AS (SELECT user_id, city, count(*) AS n_visits FROM clean_visits GROUP BY 1, 2),
r AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_cities,
             row_number() OVER (PARTITION BY user_id ORDER BY n_visits DESC, city) AS rn FROM pc)
SELECT user_id, city AS home_city, n_visits, n_cities FROM r WHERE rn = 1
"""
