"""Approximate versions of analyses whose exact form needs all values of a
group in one place (distinct counts, medians, quantiles, top lists)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.tables import dimension, top_k_per_group
from wayfarer.plans.routes import IQR_FACTOR, fences_from_quartiles

# HyperLogLog++ relative standard deviation: 0.5% keeps 2% at four deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of percentile_approx: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# Names that the frequency sketch of a city keeps; counts err by far less than 0.1%.
TRACKED_NAMES = 10_000


def approx_distinct_users_per_city(visits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct users per city (HyperLogLog++ sketches, merged
    across tasks; memory per city is fixed by ``rsd``)."""
    return visits.groupBy("city").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users_approx"))


def approx_city_center(pois: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median latitude and longitude per city (quantile sketches).

    Each coordinate is the mean of the sketch's 49.5% and 50.5% points. For a
    small city these are the two middle values (so the result is the exact
    median); for a large one both lie within half a percent of the middle
    rank, well inside the 49%-51% band, and so does their mean.
    """
    def centre(c: str) -> Column:
        q = F.percentile_approx(c, [0.495, 0.505], accuracy)
        return ((q[0] + q[1]) / F.lit(2.0)).alias(c)
    return pois.groupBy("city").agg(centre("lat"), centre("lon"))


def approx_cost_quartiles(routes: DataFrame, factor: float = IQR_FACTOR,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate first and third quartiles of cost and the outlier fences."""
    q = routes.agg(F.percentile_approx("cost", [0.25, 0.75], accuracy).alias("q"))
    return fences_from_quartiles(q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")), factor)


def approx_top_pois_by_visits(visits: DataFrame, pois: DataFrame, k: int = 10,
                              tracked: int = TRACKED_NAMES) -> DataFrame:
    """Per city, the most visited POI names from a sketch that counts ``tracked``
    names at a time. With as many names or fewer in a city its counts are exact."""
    names = dimension(pois.where(F.col("poi_name").isNotNull()).select("city", "poi_id", "poi_name"))
    named = visits.select("city", "poi_id").join(names, ["city", "poi_id"], "inner")
    # Twice as many as wanted, so that names with equal counts are ranked by name.
    top = named.groupBy("city").agg(F.expr(f"approx_top_k(poi_name, {2 * k}, {tracked})").alias("top"))
    found = top.select("city", F.inline("top").alias("poi_name", "visit_count"))
    ranked = top_k_per_group(found, ["city"], [F.desc("visit_count"), F.asc("poi_name")], k)
    return ranked.select("city", F.col("rank").cast("int"), "poi_name", "visit_count")
