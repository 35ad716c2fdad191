"""When people visit: months, weekdays and weekends (all in UTC).

Only visits with a readable time take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.time import is_weekend, month_start, start_of_year
from wayfarer.operators.tables import align_to_domain, share_of_total
from wayfarer.plans.clean import CLEAN_TABLES_SQL

MIN_YEAR = 2005

# Day index (Monday = 0) and full English day name.
WEEKDAYS = [(0, "Monday"), (1, "Tuesday"), (2, "Wednesday"), (3, "Thursday"),
            (4, "Friday"), (5, "Saturday"), (6, "Sunday")]


def timed(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("taken_at").isNotNull())


def monthly_visits(visits: DataFrame, cities: Sequence[str] | None = None,
                   min_year: int = MIN_YEAR) -> DataFrame:
    """Visits per city and calendar month from ``min_year`` on, for the chosen
    cities (all by default; an empty list gives no rows). Months without
    visits have no row."""
    v = visits.where(F.col("taken_at") >= start_of_year(min_year))
    if cities is not None:
        v = v.where(F.col("city").isin(list(cities)))
    return v.groupBy("city", month_start(F.col("taken_at")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("visit_count"))


def monthly_theme_visits(visits: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Visits per city, theme and calendar month from ``min_year`` on."""
    v = visits.where((F.col("taken_at") >= start_of_year(min_year)) & F.col("poi_theme").isNotNull())
    return v.groupBy("city", "poi_theme", month_start(F.col("taken_at")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("visit_count"))


def visits_by_weekday(spark: SparkSession, visits: DataFrame) -> DataFrame:
    """Always seven rows, Monday (0) to Sunday (6); a day without visits has a
    null count."""
    counts = timed(visits).groupBy(F.weekday("taken_at").alias("day_index")) \
        .agg(F.count(F.lit(1)).alias("visit_count"))
    aligned = align_to_domain(spark, counts, "day_index", WEEKDAYS, ["day_index", "day_name"])
    return aligned.select(F.col("day_index").cast("int"), "day_name", "visit_count")


def weekend_split(visits: DataFrame) -> DataFrame:
    """Timed visits split into weekday and weekend. ``weekend_visits`` counts
    weekend rows with a POI and the rest are weekday visits;
    ``weekend_row_pct`` is the weekend share of all rows."""
    weekend = is_weekend(F.col("taken_at"))
    agg = timed(visits).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(weekend & F.col("poi_id").isNotNull()).alias("weekend_visits"),
        F.count_if(weekend).alias("weekend_rows"))
    total = F.col("total")
    return agg.select(
        "total", (total - F.col("weekend_visits")).alias("weekday_visits"), "weekend_visits",
        share_of_total(total - F.col("weekend_visits"), total).alias("weekday_pct"),
        share_of_total(F.col("weekend_visits"), total).alias("weekend_pct"),
        share_of_total(F.col("weekend_rows"), total).alias("weekend_row_pct"))


def daily_average(visits: DataFrame) -> DataFrame:
    """Mean visits (rows with a POI) per active weekday date and per active
    weekend date over all cities, and weekend minus weekday."""
    per_date = timed(visits).groupBy(F.to_date("taken_at").alias("date")) \
        .agg(F.count("poi_id").alias("n"))
    weekend = F.weekday("date").isin(5, 6)
    agg = per_date.agg(F.avg(F.when(~weekend, F.col("n"))).alias("weekday_avg"),
                       F.avg(F.when(weekend, F.col("n"))).alias("weekend_avg"))
    return agg.select("weekday_avg", "weekend_avg",
                      (F.col("weekend_avg") - F.col("weekday_avg")).alias("delta"))


def theme_weekend_share(visits: DataFrame) -> DataFrame:
    """Per theme, the percentage of timed visits on weekdays and on weekends."""
    v = timed(visits).where(F.col("poi_theme").isNotNull())
    agg = v.groupBy("poi_theme").agg(
        (F.avg(is_weekend(F.col("taken_at")).cast("double")) * F.lit(100.0)).alias("weekend_pct"))
    return agg.select("poi_theme", (F.lit(100.0) - F.col("weekend_pct")).alias("weekday_pct"),
                      "weekend_pct")


def city_visit_share(visits: DataFrame) -> DataFrame:
    """Each city's share of timed visits with a POI, rounded to one decimal
    (ties to even), ranked from the most visited; ties by city."""
    counts = timed(visits).where(F.col("poi_id").isNotNull()) \
        .groupBy("city").agg(F.count(F.lit(1)).alias("visit_count"))
    # One row per city: the window below sees a handful of rows.
    everything = Window.partitionBy(F.lit(0))
    ranked = counts.select(
        "city", "visit_count",
        F.bround(share_of_total(F.col("visit_count"), F.sum("visit_count").over(everything)), 1).alias("pct"),
        F.row_number().over(everything.orderBy(F.desc("visit_count"), F.asc("city"))).alias("rank"))
    return ranked.select("city", "visit_count", "pct", F.col("rank").cast("int"))


def hourly_visits(visits: DataFrame) -> DataFrame:
    """Timed visits per city and UTC hour of day (0-23): the daily rhythm
    of each city. Hours without visits have no row."""
    return timed(visits).groupBy("city", F.hour("taken_at").cast("int").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("visit_count"))


def daily_active_users(visits: DataFrame) -> DataFrame:
    """Per city and UTC date with timed visits: distinct users and visits,
    the audience behind the daily averages."""
    return timed(visits).groupBy("city", F.to_date("taken_at").alias("date")).agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_visits"))


# Reference SQL (DuckDB) of the analyses above, over the raw tables.
MONTHLY_VISITS_SQL = CLEAN_TABLES_SQL + """
SELECT city, CAST(date_trunc('month', taken_at) AS DATE) AS month, count(*) AS visit_count
FROM clean_visits WHERE taken_at >= TIMESTAMP '2005-01-01 00:00:00' GROUP BY 1, 2
"""

MONTHLY_THEME_VISITS_SQL = CLEAN_TABLES_SQL + """
SELECT city, poi_theme, CAST(date_trunc('month', taken_at) AS DATE) AS month, count(*) AS visit_count
FROM clean_visits WHERE taken_at >= TIMESTAMP '2005-01-01 00:00:00' AND poi_theme IS NOT NULL GROUP BY 1, 2, 3
"""

VISITS_BY_WEEKDAY_SQL = CLEAN_TABLES_SQL + """
, days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                                 (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_index, day_name)),
c AS (SELECT isodow(taken_at) - 1 AS day_index, count(*) AS visit_count FROM clean_visits
      WHERE taken_at IS NOT NULL GROUP BY 1)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_name, c.visit_count
FROM days d LEFT JOIN c ON d.day_index = c.day_index
"""

WEEKEND_SPLIT_SQL = CLEAN_TABLES_SQL + """
, t AS (SELECT *, isodow(taken_at) IN (6, 7) AS wk FROM clean_visits WHERE taken_at IS NOT NULL),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE wk AND poi_id IS NOT NULL) AS weekend_visits,
             count(*) FILTER (WHERE wk) AS weekend_rows FROM t)
SELECT total, total - weekend_visits AS weekday_visits, weekend_visits,
       CASE WHEN total > 0 THEN 100.0 * (total - weekend_visits) / total END AS weekday_pct,
       CASE WHEN total > 0 THEN 100.0 * weekend_visits / total END AS weekend_pct,
       CASE WHEN total > 0 THEN 100.0 * weekend_rows / total END AS weekend_row_pct
FROM a
"""

DAILY_AVERAGE_SQL = CLEAN_TABLES_SQL + """
, d AS (SELECT CAST(taken_at AS DATE) AS day, count(poi_id) AS n FROM clean_visits
        WHERE taken_at IS NOT NULL GROUP BY 1),
a AS (SELECT avg(n) FILTER (WHERE isodow(day) NOT IN (6, 7)) AS weekday_avg,
             avg(n) FILTER (WHERE isodow(day) IN (6, 7)) AS weekend_avg FROM d)
SELECT weekday_avg, weekend_avg, weekend_avg - weekday_avg AS delta FROM a
"""

THEME_WEEKEND_SHARE_SQL = CLEAN_TABLES_SQL + """
, a AS (SELECT poi_theme, 100.0 * avg(CASE WHEN isodow(taken_at) IN (6, 7) THEN 1.0 ELSE 0.0 END) AS weekend_pct
        FROM clean_visits WHERE taken_at IS NOT NULL AND poi_theme IS NOT NULL GROUP BY 1)
SELECT poi_theme, 100.0 - weekend_pct AS weekday_pct, weekend_pct FROM a
"""

CITY_VISIT_SHARE_SQL = CLEAN_TABLES_SQL + """
, c AS (SELECT city, count(*) AS visit_count FROM clean_visits
        WHERE taken_at IS NOT NULL AND poi_id IS NOT NULL GROUP BY 1)
SELECT city, visit_count, round_even(100.0 * visit_count / sum(visit_count) OVER (), 1) AS pct,
       CAST(row_number() OVER (ORDER BY visit_count DESC, city) AS INTEGER) AS rank
FROM c
"""

HOURLY_VISITS_SQL = CLEAN_TABLES_SQL + """
SELECT city, CAST(hour(taken_at) AS INTEGER) AS hour, count(*) AS visit_count
FROM clean_visits WHERE taken_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = CLEAN_TABLES_SQL + """
SELECT city, CAST(taken_at AS DATE) AS date, count(DISTINCT user_id) AS n_users, count(*) AS n_visits
FROM clean_visits WHERE taken_at IS NOT NULL GROUP BY 1, 2
"""
