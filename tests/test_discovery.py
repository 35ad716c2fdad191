"""New POIs and tours against brute force, and the dashboard against its queries."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from wayfarer import jobs
from wayfarer.plans.dashboard import PANEL_KEYS
from wayfarer.sources.files import finished_writes


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(min(1.0, h)))


def plain_new_pois(photos, pois):
    left = {}
    for photo_id, user, lat, lon in photos:
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0):
            if all(metres((lat, lon), p) > 200 for p in pois):
                left[photo_id] = (user, (lat, lon))
    counts = {}
    for i, (_, at) in left.items():
        near = [user for user, other in left.values() if metres(at, other) <= 100]
        counts[i] = (len(set(near)), len(near))
    return sorted((i, *left[i][1], *counts[i]) for i, (_, at) in left.items() if counts[i][0] >= 5 and not any(
        (counts[j][0], -j) > (counts[i][0], -i) and metres(at, other) <= 200 for j, (_, other) in left.items()))


def test_tours_keep_their_promises(spark, odd_dir):
    max_m = jobs.tours.MAX_WALK_M
    routes, best = {}, {}
    for r in jobs.build_routes(spark, odd_dir).collect():
        routes.setdefault(r.city, {})[r.src, r.dst] = r
        best[r.city] = max(best.get(r.city, 0), r.profit)
    shares = {(r.user_id, r.theme): r.share or 0.0 for r in jobs.user_theme_interest(spark, odd_dir).collect()}
    latest = {}
    for v in jobs.clean_visits(spark, odd_dir).where("taken_at is not null").collect():
        if any(src == v.poi_id for src, _ in routes.get(v.city, ())):
            latest[v.user_id, v.city] = max(latest.get((v.user_id, v.city), ()), (v.taken_at, v.photo_id, v.poi_id))
    tours = {}
    for s in jobs.recommend_tours(spark, odd_dir).orderBy("stop_no").collect():
        tours.setdefault((s.user_id, s.city), []).append(s)
    assert tours.keys() == latest.keys()
    for (user, city), stops in tours.items():
        roads, ids = routes[city], [s.poi_id for s in stops]
        worth = {d: shares.get((user, r.category), 0.0) + r.profit / best[city] for (_, d), r in roads.items()}
        assert [s.stop_no for s in stops] == list(range(1, len(ids) + 1)) and len(set(ids)) == len(ids)
        assert ids[0] == latest[user, city][2] and stops[0].walked_m == 0
        for a, b in zip(stops, stops[1:]):
            assert math.isclose(b.walked_m, a.walked_m + roads[a.poi_id, b.poi_id].cost, rel_tol=1e-12)
        assert stops[-1].walked_m <= max_m
        assert all(stops[-1].walked_m + roads[ids[-1], p].cost > max_m for p in worth if p not in ids)
        found = sum(worth[p] for p in ids[1:]) + 1e-9
        for p in worth.keys() - {ids[0]}:
            if (to_p := roads[ids[0], p].cost) <= max_m:
                assert found >= worth[p]
                assert all(found >= worth[p] + worth[q] for q in worth.keys() - {ids[0], p} if to_p + roads[p, q].cost <= max_m)


def test_dashboard_shows_its_queries(spark, odd_dir, tmp_path):
    rows = jobs.publish_dashboard(spark, odd_dir, out_dir=str(tmp_path)).collect()
    got = {(r.panel, r.item, r.figure): r.value for r in rows if r.panel != "poi_map_points"}
    city, trend = "Arvel", ["Arvel", "Galdena", "Istrava"]
    only = {"monthly_visits": F.col("city").isin(trend), "longest_routes": F.col("city") == city, "city_theme_share": F.col("city") == city}
    want = {}
    for name, key in PANEL_KEYS.items():
        if name in ("poi_map_points", "shortest_routes"):
            continue
        panel = jobs.city_top_pois(spark, odd_dir, city) if name == "city_top_pois" else getattr(jobs, name)(spark, odd_dir)
        for row in panel.where(only.get(name, F.lit(True))).collect():
            for figure, value in row.asDict().items():
                if isinstance(value, (int, float)) and figure not in key or name == "cost_matrix" and figure == "avg_cost":
                    want[name, "|".join(str(row[k]) for k in key), figure] = value
    assert got == pytest.approx(want, nan_ok=True)
    points = jobs.poi_map_points(spark, odd_dir).where(F.col("city") == city)
    assert sum(r.panel == "poi_map_points" for r in rows) == 3 * points.count()
    assert spark.read.parquet(f"{tmp_path}/poi_map_points").columns == points.columns


def test_clean_visits_are_moved_once_to_be_stored(spark, odd_dir, tmp_path):
    jobs.read_raw(spark, odd_dir, "visits").write.parquet(f"{tmp_path}/visits.parquet")
    spark.sparkContext.setJobGroup("storing", "one job for each shuffle and one that writes")
    jobs.clean_visits(spark, str(tmp_path))
    spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("storing")) == 2


def test_clean_copy_is_found_again_until_its_input_changes(spark, odd_dir, tmp_path):
    source = tmp_path / "source"
    for name in ("pois", "visits", "routes"):
        jobs.read_raw(spark, odd_dir, name).write.parquet(f"{source}/{name}.parquet")
    copies = f"{jobs.shared_dir(spark)}/wayfarer/clean"

    def stored():
        return sorted(c for name in ("pois", "visits", "routes") for c in finished_writes(spark, f"{copies}/{name}-*"))
    first = jobs.publish_dashboard(spark, str(source)).collect()
    before = stored()
    assert jobs.publish_dashboard(spark, str(source)).collect() == first and stored() == before
    count = jobs.clean_pois(spark, str(source)).count()
    extra = [(99_999, "New_Place", "1.5", "2.5", "Park", "POI-Arvel.csv")]
    spark.createDataFrame(extra, jobs.read_raw(spark, odd_dir, "pois").schema).write.mode("append").parquet(f"{source}/pois.parquet")
    assert jobs.clean_pois(spark, str(source)).count() == count + 1 and len(stored()) == len(before) + 1
