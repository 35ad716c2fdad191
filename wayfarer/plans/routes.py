"""Route analyses: cost (distance) and profit (destination popularity) of
the directed edges between the POIs of a city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.geo import haversine_m
from wayfarer.operators.quantiles import exact_quantiles
from wayfarer.operators.tables import dimension, full_grid, top_k_per_group
from wayfarer.plans.clean import CLEAN_TABLES_SQL

TOP_K = 10
IQR_FACTOR = 1.5


def cost_matrix(routes: DataFrame) -> DataFrame:
    """Mean cost per (category, city) over the full grid of categories and
    cities present; null where a city has no route of a category."""
    grid = full_grid(routes.where(F.col("category").isNotNull()), "category", "city")
    means = routes.groupBy("category", "city").agg(F.avg("cost").alias("avg_cost"))
    return grid.join(means, ["category", "city"], "left").select("category", "city", "avg_cost")


def fences_from_quartiles(q: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", (F.col("q1") - F.lit(factor) * iqr).alias("lower"),
                    (F.col("q3") + F.lit(factor) * iqr).alias("upper"))


def cost_inliers(routes: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    """Routes whose cost lies within ``factor`` interquartile ranges of the quartiles
    of all costs, limits included. The quartiles are exact (linear interpolation);
    see ``approx`` for approximate ones. Without costs there are no such routes."""
    q1, q3 = exact_quantiles(routes, "cost", [0.25, 0.75])
    if q1 is None:
        return routes.limit(0)
    return routes.where(F.col("cost").between(q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)))


def profit_by_category(routes: DataFrame) -> DataFrame:
    """Mean profit per category over all cities (a POI weighs as much as its
    number of incoming routes), ranked from the smallest; ties by category."""
    means = routes.where(F.col("category").isNotNull()) \
        .groupBy("category").agg(F.avg("profit").alias("avg_profit"))
    # One row per category: the ranking window sees a handful of rows.
    order = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("avg_profit"), F.asc("category"))
    return means.select("category", "avg_profit", F.row_number().over(order).cast("int").alias("rank"))


def top_profit_category(routes: DataFrame) -> DataFrame:
    """The category with the largest mean profit; a tie goes to the smaller name."""
    means = routes.where(F.col("category").isNotNull()) \
        .groupBy("category").agg(F.avg("profit").alias("avg_profit"))
    return means.orderBy(F.desc_nulls_last("avg_profit"), F.asc("category")).limit(1)


def _names(pois: DataFrame) -> DataFrame:
    return dimension(pois.select("city", F.col("poi_id").alias("id"), F.col("poi_name").alias("name")))


def name_endpoints(routes: DataFrame, pois: DataFrame) -> DataFrame:
    """Routes with ``src_name`` and ``dst_name`` from the POI list (null if absent)."""
    names = _names(pois)
    s = names.select("city", F.col("id").alias("src"), F.col("name").alias("src_name"))
    d = names.select("city", F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    return routes.join(s, ["city", "src"], "left").join(d, ["city", "dst"], "left")


def extreme_routes(routes: DataFrame, pois: DataFrame, longest: bool = True, k: int = TOP_K) -> DataFrame:
    """Per city, the ``k`` longest (or shortest) routes with both end names;
    ties by (src, dst), both directions of a pair counted, null costs last."""
    cost_order = F.desc_nulls_last("cost") if longest else F.asc_nulls_last("cost")
    top = top_k_per_group(routes, ["city"], [cost_order, F.asc("src"), F.asc("dst")], k)
    return name_endpoints(top, pois).select(
        "city", F.col("rank").cast("int"), "src", "dst", "src_name", "dst_name", "cost", "category")


def route_graph_edges(routes: DataFrame, pois: DataFrame) -> DataFrame:
    """The directed route graph keyed by POI name: an end without a named POI
    is 'POI <id>', namesakes share a node, and an edge's weight is the cost of
    its route with the largest (src, dst)."""
    named = name_endpoints(routes, pois).select(
        "city", "src", "dst", "cost",
        F.coalesce("src_name", F.concat(F.lit("POI "), F.col("src").cast("string"))).alias("src_name"),
        F.coalesce("dst_name", F.concat(F.lit("POI "), F.col("dst").cast("string"))).alias("dst_name"))
    return named.groupBy("city", "src_name", "dst_name").agg(
        F.max_by("cost", F.struct("src", "dst")).alias("weight"))


def route_graph_vertices(routes: DataFrame, pois: DataFrame) -> DataFrame:
    """Every distinct name at either end of an edge, per city."""
    edges = route_graph_edges(routes, pois)
    ends = edges.select("city", F.explode(F.array("src_name", "dst_name")).alias("name"))
    return ends.distinct()


def route_checks(routes: DataFrame, pois: DataFrame, tolerance_m: float = 1.0) -> DataFrame:
    """Each route checked against the POI list: are both ends known (with
    coordinates), does the stored cost match the haversine distance within
    ``tolerance_m``, and is the category the destination's theme."""
    located = dimension(pois.select("city", F.col("poi_id").alias("id"), "lat", "lon", "theme"))
    s = located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "city", F.col("id").alias("src"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    d = located.select("city", F.col("id").alias("dst"), F.col("lat").alias("d_lat"),
                       F.col("lon").alias("d_lon"), F.col("theme").alias("d_theme"),
                       F.lit(True).alias("d_row"))
    j = routes.join(s, ["city", "src"], "left").join(d, ["city", "dst"], "left")
    src_known = F.col("s_lat").isNotNull()
    dst_known = F.col("d_lat").isNotNull() & F.col("d_lon").isNotNull()
    dist = haversine_m(F.col("s_lat"), F.col("s_lon"), F.col("d_lat"), F.col("d_lon"))
    cost_ok = F.when(src_known & dst_known, F.abs(F.col("cost") - dist) <= F.lit(tolerance_m))
    category_ok = F.when(F.col("d_row").isNotNull() & F.col("d_theme").isNotNull(),
                         F.col("category") == F.col("d_theme"))
    return j.select("city", "src", "dst", src_known.alias("src_known"), dst_known.alias("dst_known"),
                    cost_ok.alias("cost_ok"), category_ok.alias("category_ok"))


def route_profit_check(routes: DataFrame, visits: DataFrame) -> DataFrame:
    """Each route's stored profit against its destination's visit count
    recomputed from the visit table (0 when the destination has no visits),
    with the difference; shows how far the route snapshot has drifted.

    The visit counts are one row per POI, counted partially in every task and
    joined to the routes as a size-checked broadcast."""
    counts = dimension(visits.groupBy("city", F.col("poi_id").alias("dst"))
                       .agg(F.count(F.lit(1)).alias("dst_visits")))
    j = routes.join(counts, ["city", "dst"], "left")
    n = F.coalesce(F.col("dst_visits"), F.lit(0)).cast("long")
    return j.select("city", "src", "dst", "profit", n.alias("dst_visits"),
                    (F.col("profit") - n).alias("difference"))


# Reference SQL (DuckDB) of the analyses above, over the raw tables.
COST_MATRIX_SQL = CLEAN_TABLES_SQL + """
, grid AS (SELECT c.category, t.city FROM (SELECT DISTINCT category FROM clean_routes WHERE category IS NOT NULL) c
           CROSS JOIN (SELECT DISTINCT city FROM clean_routes WHERE city IS NOT NULL) t),
m AS (SELECT category, city, avg(cost) AS avg_cost FROM clean_routes GROUP BY 1, 2)
SELECT g.category, g.city, m.avg_cost FROM grid g LEFT JOIN m ON g.category = m.category AND g.city = m.city
"""

COST_INLIERS_SQL = CLEAN_TABLES_SQL + """
, q AS (SELECT quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.75) AS q3 FROM clean_routes)
SELECT r.* FROM clean_routes r, q
WHERE r.cost BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""

PROFIT_BY_CATEGORY_SQL = CLEAN_TABLES_SQL + """
, m AS (SELECT category, avg(profit) AS avg_profit FROM clean_routes WHERE category IS NOT NULL GROUP BY 1)
SELECT category, avg_profit, CAST(row_number() OVER (ORDER BY avg_profit, category) AS INTEGER) AS rank FROM m
"""

TOP_PROFIT_CATEGORY_SQL = CLEAN_TABLES_SQL + """
SELECT category, avg(profit) AS avg_profit FROM clean_routes WHERE category IS NOT NULL
GROUP BY 1 ORDER BY avg_profit DESC, category LIMIT 1
"""

_EXTREME_ROUTES_SQL = CLEAN_TABLES_SQL + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY cost {direction} NULLS LAST, src, dst) AS rank
             FROM clean_routes)
SELECT r.city, CAST(r.rank AS INTEGER) AS rank, r.src, r.dst, s.poi_name AS src_name, d.poi_name AS dst_name,
       r.cost, r.category
FROM ranked r
LEFT JOIN clean_pois s ON s.city = r.city AND s.poi_id = r.src
LEFT JOIN clean_pois d ON d.city = r.city AND d.poi_id = r.dst
WHERE r.rank <= 10
"""
LONGEST_ROUTES_SQL = _EXTREME_ROUTES_SQL.replace("{direction}", "DESC")
SHORTEST_ROUTES_SQL = _EXTREME_ROUTES_SQL.replace("{direction}", "ASC")

ROUTE_GRAPH_EDGES_SQL = CLEAN_TABLES_SQL + """
, named AS (
    SELECT r.city, r.src, r.dst, r.cost,
           coalesce(s.poi_name, 'POI ' || CAST(r.src AS VARCHAR)) AS src_name,
           coalesce(d.poi_name, 'POI ' || CAST(r.dst AS VARCHAR)) AS dst_name
    FROM clean_routes r
    LEFT JOIN clean_pois s ON s.city = r.city AND s.poi_id = r.src
    LEFT JOIN clean_pois d ON d.city = r.city AND d.poi_id = r.dst)
SELECT city, src_name, dst_name, arg_max(cost, struct_pack(a := src, b := dst)) AS weight
FROM named GROUP BY 1, 2, 3
"""

ROUTE_GRAPH_VERTICES_SQL = ROUTE_GRAPH_EDGES_SQL.replace(
    "SELECT city, src_name, dst_name, arg_max", ", edges AS (SELECT city, src_name, dst_name, arg_max"
).rstrip() + """)
SELECT DISTINCT city, src_name AS name FROM edges
UNION SELECT DISTINCT city, dst_name AS name FROM edges
"""

ROUTES_PROFILE_SQL = CLEAN_TABLES_SQL + """
SELECT avg(cost) AS avg_cost, avg(profit) AS avg_profit, count(DISTINCT category) AS n_categories FROM clean_routes
"""

ROUTE_CHECKS_SQL = CLEAN_TABLES_SQL + """
SELECT r.city, r.src, r.dst,
       s.lat IS NOT NULL AND s.lon IS NOT NULL AS src_known,
       d.lat IS NOT NULL AND d.lon IS NOT NULL AS dst_known,
       CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL AND d.lat IS NOT NULL AND d.lon IS NOT NULL
            THEN abs(r.cost - HAVERSINE) <= 1.0 END AS cost_ok,
       CASE WHEN d.poi_id IS NOT NULL AND d.theme IS NOT NULL THEN r.category = d.theme END AS category_ok
FROM clean_routes r
LEFT JOIN clean_pois s ON s.city = r.city AND s.poi_id = r.src
LEFT JOIN clean_pois d ON d.city = r.city AND d.poi_id = r.dst
""".replace("HAVERSINE", "2 * 6378137.0 * asin(sqrt(least(1.0, pow(sin(radians(d.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - s.lon) / 2), 2))))")

ROUTE_PROFIT_CHECK_SQL = CLEAN_TABLES_SQL + """
, cnt AS (SELECT city, poi_id AS dst, count(*) AS n FROM clean_visits GROUP BY 1, 2)
SELECT r.city, r.src, r.dst, r.profit, coalesce(c.n, 0) AS dst_visits, r.profit - coalesce(c.n, 0) AS difference
FROM clean_routes r LEFT JOIN cnt c ON r.city = c.city AND r.dst = c.dst
"""
