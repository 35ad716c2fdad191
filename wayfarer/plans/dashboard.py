"""All panels of the visit dashboard, for the cities that a user picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.plans import geo, popularity, profiles, routes as route_plans, temporal

#: The columns that name a row of each panel.
PANEL_KEYS = {
    "headline_kpis": [], "engagement_kpis": [], "weekend_split": [], "daily_average": [], "top_profit_category": [],
    "top_pois_by_visits": ["city", "rank"], "theme_mix": ["city", "poi_theme"], "cost_matrix": ["category", "city"],
    "visits_by_weekday": ["day_index"], "theme_weekend_share": ["poi_theme"], "city_visit_share": ["city"],
    "profit_by_category": ["category"], "monthly_visits": ["city", "month"], "longest_routes": ["city", "rank"],
    "shortest_routes": ["city", "rank"], "poi_map_points": ["poi_id"], "city_theme_share": ["city", "poi_theme"],
    "city_top_pois": ["rank"],
}


def panels(spark: SparkSession, pois: DataFrame, routes: DataFrame, visits: DataFrame, city: str,
           trend_cities: Sequence[str], longest: bool = True) -> dict[str, DataFrame]:
    """Every panel as its own table. ``city`` picks the city of the map, the theme
    shares, the top POIs and the extreme routes, ``trend_cities`` those of the
    monthly trend; the other panels cover all cities."""
    here = F.col("city") == city
    return {
        "headline_kpis": profiles.headline_kpis(spark, visits, pois, routes),
        "engagement_kpis": profiles.engagement_kpis(visits),
        "top_pois_by_visits": popularity.top_pois_by_visits(visits, pois),
        "theme_mix": popularity.theme_mix(visits),
        "cost_matrix": route_plans.cost_matrix(routes),
        "visits_by_weekday": temporal.visits_by_weekday(spark, visits),
        "weekend_split": temporal.weekend_split(visits),
        "daily_average": temporal.daily_average(visits),
        "theme_weekend_share": temporal.theme_weekend_share(visits),
        "city_visit_share": temporal.city_visit_share(visits),
        "top_profit_category": route_plans.top_profit_category(routes),
        "profit_by_category": route_plans.profit_by_category(routes),
        "monthly_visits": temporal.monthly_visits(visits, list(trend_cities)),
        "longest_routes" if longest else "shortest_routes":
            route_plans.extreme_routes(routes.where(here), pois.where(here), longest),
        "poi_map_points": geo.poi_map_points(pois.where(here), visits.where(here)),
        "city_theme_share": popularity.city_theme_share(visits.where(here)),
        "city_top_pois": popularity.city_top_pois(visits, pois, city),
    }


def panel_figures(name: str, panel: DataFrame) -> DataFrame:
    """A panel in long form: one row (panel, item, figure, value) per row and number.
    ``item`` joins the row's key values with '|'."""
    key = PANEL_KEYS[name]
    numbers = [f.name for f in panel.schema if isinstance(f.dataType, T.NumericType) and f.name not in key]
    figures = F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in numbers])
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
    return panel.select(F.lit(name).alias("panel"), item.alias("item"), F.inline(figures))
