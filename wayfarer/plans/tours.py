"""Walking tours that suit a visitor.

A tour starts where the visitor last was and adds POIs of the city within a
walking distance. A stop is worth the visitor's interest in its theme plus its
popularity. Finding the best tour takes too long, so the best tour of one or two
further stops is found by trying all, and grown stop by stop.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.tables import dimension

# Ships CityMap to executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_WALK_M = 5_000.0
#: Visitors of a city that one task plans tours for, about.
PART = 5_000
TOURS = "user_id string, city string, stops array<struct<poi_id: bigint, walked_m: double>>"


class CityMap:
    """The POIs of a city with the distances between them."""

    def __init__(self, routes: pd.DataFrame):
        self.pois = np.unique(routes["dst"])
        at = np.searchsorted(self.pois, routes["src"]), np.searchsorted(self.pois, routes["dst"])
        self.metres = np.full((len(self.pois), len(self.pois)), np.inf)
        self.metres[at] = routes["cost"]
        self.popularity = np.zeros(len(self.pois))
        self.popularity[at[1]] = routes["profit"] / routes["profit"].max()
        self.categories = np.full(len(self.pois), None, object)
        self.categories[at[1]] = routes["category"]

    def worths(self, shares: dict[str, float]) -> np.ndarray:
        return self.popularity + np.array([shares.get(c) or 0.0 for c in self.categories])

    def tour(self, start: int, worth: np.ndarray, max_m: float) -> list[tuple[int, float]]:
        """Stops as (index, metres walked so far). What follows the first stop is
        worth at least as much as any one or two stops within ``max_m``, and no
        further stop fits at the end."""
        first = self.metres[start]
        pairs = np.where(first[:, None] + self.metres <= max_m, worth[:, None] + worth, -np.inf)
        pairs[:, start] = pairs[start] = -np.inf
        singles = np.where(first <= max_m, worth, -np.inf)
        singles[start] = -np.inf
        stops = [(start, 0.0)]
        if pairs.max() >= singles.max() > -np.inf:
            a, b = np.unravel_index(np.argmax(pairs), pairs.shape)
            stops += [(int(a), first[a]), (int(b), first[a] + self.metres[a, b])]
        elif singles.max() > -np.inf:
            stops.append((int(np.argmax(singles)), first[np.argmax(singles)]))
        free = np.ones(len(worth), bool)
        free[[s for s, _ in stops]] = False
        while True:
            last, walked = stops[-1]
            fits = free & (walked + self.metres[last] <= max_m)
            if not fits.any():
                return stops
            # The most worth for each metre.
            nearest = int(np.argmax(np.where(fits, (worth + 1e-9) / (self.metres[last] + 1.0), -1.0)))
            stops.append((nearest, walked + self.metres[last, nearest]))
            free[nearest] = False


def recommend_tours(routes: DataFrame, visits: DataFrame, interest: DataFrame, max_m: float = MAX_WALK_M) -> DataFrame:
    """One tour per user and city with a timed visit to a POI that has routes.

    ``routes`` are those of ``derive.build_routes`` and ``interest`` has each user's
    share per theme (``sequences.user_theme_interest``). Returns a row per stop; the
    first is the POI of the user's latest such visit, ties to the larger photo id.
    """
    routes = dimension(routes)
    linked = routes.select("city", F.col("src").alias("poi_id")).distinct()
    starts = visits.where("taken_at is not null").join(linked, ["city", "poi_id"]).groupBy("user_id", "city").agg(
        F.max_by("poi_id", F.struct("taken_at", "photo_id")).alias("start"))
    shares = interest.where("share is not null").groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("theme", "share"))).alias("shares"))
    asked = dimension(starts.join(shares, "user_id", "left"))
    parts = dimension(asked.groupBy("city").agg(F.ceil(F.count("*") / PART).alias("parts")))
    asked = asked.join(parts, "city").withColumn("part", F.pmod(F.xxhash64("user_id"), F.col("parts"))).drop("parts")
    maps = routes.join(parts, "city").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def plan(users: pd.DataFrame, city_routes: pd.DataFrame) -> pd.DataFrame:
        if users.empty:
            return pd.DataFrame({"user_id": [], "city": [], "stops": []})
        city = CityMap(city_routes)
        tours = [city.tour(int(np.searchsorted(city.pois, u.start)), city.worths(dict(u.shares or {})), max_m)
                 for u in users.itertuples()]
        return users[["user_id", "city"]].assign(
            stops=[[{"poi_id": int(city.pois[s]), "walked_m": float(m)} for s, m in tour] for tour in tours])

    tours = asked.groupBy("city", "part").cogroup(maps.groupBy("city", "part")).applyInPandas(plan, TOURS)
    return tours.select("user_id", "city", F.posexplode("stops").alias("place", "stop")).select(
        "user_id", "city", (F.col("place") + 1).cast("int").alias("stop_no"), "stop.poi_id", "stop.walked_m")
