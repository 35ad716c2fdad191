"""A ten-visit example with answers worked out by hand.

All rows are made up for this test. In city Aa, POIs 2 and 3 share a name
and POI 4 is never visited; photo 2 follows photo 1 by a second under eight
hours and photo 3 follows photo 2 by exactly eight hours; photo 5 names an
unlisted POI, photo 6 has no time, and photos 7 and 8 straddle 1 January 2005.
"""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

from wayfarer.plans import (clean, geo, popularity, profiles, routes,
                            temporal)

POIS = [  # poi_id, poi_name, lat, lon, theme, src_file
    (1, "Caf%C3%A9_Nord", "0", "0", "Park", "POI-Aa.csv"),
    (2, "Old_Gate", "0", "0.01", "Museum", "POI-Aa.csv"),
    (3, "Old_Gate", "0", " 0.03", "Park", "POI-Aa.csv"),
    (4, "A+B_Hall", "0", "0.02", "Sport", "POI-Aa.csv"),
    (1, "100%_Park", "10", "0", "Park", "POI-Bb.csv"),
    (2, "Caf%25C3%25A9", "11", "0", "Zoo", "POI-Bb.csv"),
]


def _unix(text):
    if text is None:
        return None
    return str(calendar.timegm(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").timetuple()))


VISITS = [  # city, photo_id, user_id, taken_at, poi_id, poi_theme, poi_freq, seq_id
    ("Aa", 1, "u1", "2010-01-01 08:00:00", 1, "Park", 2, 1),
    ("Aa", 2, "u1", "2010-01-01 15:59:59", 2, "Museum", 2, 1),
    ("Aa", 3, "u1", "2010-01-01 23:59:59", 3, "Park", 1, 2),
    ("Aa", 4, "u2", "2010-01-02 00:00:00", 2, "Museum", 2, 3),
    ("Aa", 5, "u2", "2010-02-07 12:00:00", 9, "Beach", 1, 4),
    ("Aa", 6, "u3", None, 1, "Park", 2, None),
    ("Bb", 7, "u1", "2004-12-31 23:59:59", 1, "Park", 3, 1),
    ("Bb", 8, "u1", "2005-01-01 00:00:00", 1, "Park", 3, 1),
    ("Bb", 9, "u4", "2010-01-04 09:00:00", 1, "Park", 3, 2),
    ("Bb", 10, "u4", "2010-01-04 10:00:00", 2, "Zoo", 1, 2),
]

ROUTES = [  # city, src, dst, cost, profit, category
    ("Aa", 1, 2, 1113.19, 2, "Museum"), ("Aa", 1, 3, 3339.58, 1, "Park"),
    ("Aa", 2, 1, 1113.19, 2, "Park"), ("Aa", 2, 3, 2226.39, 1, "Park"),
    ("Aa", 3, 1, 3339.58, 2, "Park"), ("Aa", 3, 2, 2226.39, 2, "Museum"),
    ("Bb", 1, 2, 111319.49, 1, "Zoo"), ("Bb", 2, 1, 111319.49, 3, "Park"),
]


@pytest.fixture(scope="module")
def tables(spark):
    raw_pois = spark.createDataFrame(POIS, "poi_id long, poi_name string, lat string, lon string, "
                                           "theme string, src_file string")
    raw_visits = spark.createDataFrame(
        [(p, u, _unix(t), poi, th, f, s, f"userVisits-{c}.csv") for c, p, u, t, poi, th, f, s in VISITS],
        "photo_id long, user_id string, date_taken string, poi_id long, poi_theme string, "
        "poi_freq long, seq_id long, src_file string")
    raw_routes = spark.createDataFrame(
        [(s, d, c, p, k, f"costProfCat-{city}POI-all.csv") for city, s, d, c, p, k in ROUTES],
        "src long, dst long, cost double, profit long, category string, src_file string")
    return clean.clean_pois(raw_pois), clean.clean_visits(raw_visits), clean.clean_routes(raw_routes)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rankings_and_mix(tables):
    pois, visits, _ = tables
    top = popularity.top_pois_by_visits(visits, pois)
    assert _rows(top, "city", "poi_name", "visit_count") == [
        ("Aa", "Café Nord", 2), ("Aa", "Old Gate", 3), ("Bb", "100% Park", 3), ("Bb", "Café", 1)]
    freq = popularity.top_pois_by_frequency(visits, pois)
    assert _rows(freq, "city", "poi_id", "poi_freq") == [
        ("Aa", 1, 2), ("Aa", 2, 2), ("Aa", 3, 1), ("Aa", 9, 1), ("Bb", 1, 3), ("Bb", 2, 1)]
    mix = {(r.city, r.poi_theme): r.total_freq for r in popularity.theme_mix(visits).collect()}
    assert mix == {("Aa", "Beach"): 1, ("Aa", "Museum"): 2, ("Aa", "Park"): 3, ("Aa", "Zoo"): 0,
                   ("Bb", "Beach"): 0, ("Bb", "Museum"): 0, ("Bb", "Park"): 3, ("Bb", "Zoo"): 1}
    share = popularity.city_theme_share(visits).where("city = 'Bb'")
    assert _rows(share, "poi_theme", "total_freq", "pct") == [("Park", 3, 75.0), ("Zoo", 1, 25.0)]


def test_routes(tables):
    pois, _, r = tables
    matrix = {(x.category, x.city): x.avg_cost for x in routes.cost_matrix(r).collect()}
    assert matrix[("Museum", "Aa")] == pytest.approx(1669.79) and matrix[("Museum", "Bb")] is None
    assert matrix[("Park", "Aa")] == pytest.approx(2504.685) and matrix[("Zoo", "Aa")] is None
    inl = routes.cost_inliers(r)
    assert {x.city for x in inl.collect()} == {"Aa"} and inl.count() == 6
    prof = routes.profit_by_category(r)
    assert _rows(prof, "rank", "category", "avg_profit") == [(1, "Zoo", 1.0), (2, "Park", 1.8), (3, "Museum", 2.0)]
    assert routes.top_profit_category(r).first().category == "Museum"
    longest = routes.extreme_routes(r.where("city = 'Aa'"), pois, longest=True, k=3)
    assert _rows(longest, "rank", "src", "dst") == [(1, 1, 3), (2, 3, 1), (3, 2, 3)]
    edges = routes.route_graph_edges(r.where("city = 'Aa'"), pois)
    assert _rows(edges, "src_name", "dst_name", "weight") == [
        ("Café Nord", "Old Gate", 3339.58), ("Old Gate", "Café Nord", 3339.58), ("Old Gate", "Old Gate", 2226.39)]
    assert routes.route_graph_vertices(r.where("city = 'Aa'"), pois).count() == 2
    prof_row = profiles.routes_profile(r).first()
    assert prof_row.avg_cost == pytest.approx(29499.6625) and prof_row.avg_profit == 1.75
    assert prof_row.n_categories == 3


def test_time_analyses(spark, tables):
    _, visits, _ = tables
    monthly = temporal.monthly_visits(visits)
    assert _rows(monthly, "city", "month", "visit_count") == [
        ("Aa", dt.date(2010, 1, 1), 4), ("Aa", dt.date(2010, 2, 1), 1),
        ("Bb", dt.date(2005, 1, 1), 1), ("Bb", dt.date(2010, 1, 1), 2)]
    week = temporal.visits_by_weekday(spark, visits)
    assert [r.visit_count for r in week.orderBy("day_index").collect()] == [2, None, None, None, 4, 2, 1]
    split = temporal.weekend_split(visits).first()
    assert (split.total, split.weekday_visits, split.weekend_visits) == (9, 6, 3)
    daily = temporal.daily_average(visits).first()
    assert (daily.weekday_avg, daily.weekend_avg, daily.delta) == (2.0, 1.0, -1.0)
    share = {r.poi_theme: r.weekend_pct for r in temporal.theme_weekend_share(visits).collect()}
    assert share == {"Beach": 100.0, "Museum": 50.0, "Park": 20.0, "Zoo": 0.0}
    city = temporal.city_visit_share(visits)
    assert _rows(city, "city", "visit_count", "pct", "rank") == [("Aa", 5, 55.6, 1), ("Bb", 4, 44.4, 2)]


def test_maps_and_profiles(spark, tables):
    pois, visits, r = tables
    pts = geo.poi_map_points(pois, visits).where("city = 'Aa'")
    assert _rows(pts, "poi_id", "poi_freq") == [(1, 2), (2, 2), (3, 1), (4, 0)]
    centre = geo.city_center(pois).where("city = 'Aa'").first()
    assert (centre.lat, centre.lon) == (0.0, pytest.approx(0.015))
    head = profiles.headline_kpis(spark, visits, pois, r).first()
    assert tuple(head) == (2, 6, 3, 9, 4)
    eng = profiles.engagement_kpis(visits).first()
    assert tuple(eng) == (2.5, 4, 2.5)
    scoped = profiles.engagement_kpis(visits, city_scoped=True).first()
    assert scoped.avg_visits_per_poi == pytest.approx(10 / 6) and scoped.n_sequences == 6
    prof = profiles.visits_profile(visits).first()
    assert tuple(prof) == (4, 10, "2004-12-31", "2010-02-07")
    assert tuple(profiles.pois_profile(pois).first()) == (6, 4, 2)
