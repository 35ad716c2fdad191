"""Laws the analyses must obey, and approximate results within their bounds."""

from __future__ import annotations

import random
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import functions as F

from wayfarer import jobs
from wayfarer.functions.text import decode_poi_name
from wayfarer.plans import approx, popularity, routes, temporal


def test_name_decoding_matches_python(spark):
    # Made-up names: encoded once or twice, bare '%', '+', '#', and a long one.
    names = ["Caf%C3%A9_Nord", "Caf%25C3%25A9_Nord", "100%_Park", "a%5Fb", "%252520", "Green+Tower_#3",
             "%D0%92%D0%BE%D1%80%D0%BE%D1%82%D0%B0", "50%", "%zz%41", "x" * 3000 + "%20y", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
           .select(decode_poi_name(F.col("n"))).collect()]

    def reference(n):
        if n is None:
            return None
        return unquote(unquote(n)).replace("_", " ")
    assert got == [reference(n) for n in names]


def test_shares_sum_to_hundred(spark, small_dir):
    v = jobs.clean_visits(spark, small_dir)
    share = popularity.city_theme_share(v).groupBy("city").agg(F.sum("pct").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-6 for r in share)
    w = temporal.weekend_split(v).first()
    assert w.weekday_visits + w.weekend_visits == w.total
    assert abs(w.weekday_pct + w.weekend_pct - 100.0) < 1e-9
    t = temporal.theme_weekend_share(v).collect()
    assert all(abs(r.weekday_pct + r.weekend_pct - 100.0) < 1e-9 for r in t)


def test_approx_distinct_users_within_bounds(spark, small_dir):
    v = jobs.clean_visits(spark, small_dir)
    exact = {r.city: r.n for r in v.groupBy("city").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.city: r.n_users_approx for r in approx.approx_distinct_users_per_city(v).collect()}
    errors = [abs(got[c] - exact[c]) / exact[c] for c in exact]
    assert max(errors) <= 0.05 and sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_approx_quartiles_and_centres_within_bounds(spark, small_dir):
    r = jobs.clean_routes(spark, small_dir)
    costs = sorted(x.cost for x in r.select("cost").collect())
    q = approx.approx_cost_quartiles(r).first()

    def rank_q(p):
        return costs[int(round(p * (len(costs) - 1)))]
    assert rank_q(0.24) <= q.q1 <= rank_q(0.26) and rank_q(0.74) <= q.q3 <= rank_q(0.76)
    assert q.lower == q.q1 - 1.5 * (q.q3 - q.q1) and q.upper == q.q3 + 1.5 * (q.q3 - q.q1)
    p = jobs.clean_pois(spark, small_dir).toPandas()
    for row in approx.approx_city_center(jobs.clean_pois(spark, small_dir)).collect():
        for c in ("lat", "lon"):
            v = p[(p.city == row.city) & p[c].notna()][c]
            assert v.quantile(0.49) - 1e-9 <= row[c] <= v.quantile(0.51) + 1e-9


def test_approx_centre_of_large_skewed_group(spark):
    rnd = random.Random(3)
    # Made-up coordinates: one city with many points and a heavy tail.
    vals = [rnd.lognormvariate(0, 2) for _ in range(50_001)] + [5.0] * 20_000
    df = spark.createDataFrame([("A", v, -v) for v in vals], "city string, lat double, lon double")
    row = approx.approx_city_center(df).first()
    s = pd.Series(vals)
    assert s.quantile(0.49) <= row.lat <= s.quantile(0.51)
    assert (-s).quantile(0.49) <= row.lon <= (-s).quantile(0.51)


def test_approx_top_pois_of_a_long_tail(spark):
    rnd = random.Random(7)
    # Made-up visits: a few busy places and a long tail, more names than the sketch keeps.
    rows = [("A", min(int(rnd.paretovariate(1.2)), 3000)) for _ in range(40_000)] + [("B", 1), ("B", 2), (None, 1)]
    visits = spark.createDataFrame(rows, "city string, poi_id long").repartition(7)
    pois = spark.createDataFrame([(c, i, f"p{i}") for c in "AB" for i in range(1, 3001)], "city string, poi_id long, poi_name string")
    exact = pd.Series(rows).value_counts()
    got = approx.approx_top_pois_by_visits(visits, pois, k=5, tracked=600).collect()
    assert sorted((r.city, r.rank) for r in got) == [("A", i) for i in range(1, 6)] + [("B", 1), ("B", 2)]
    assert all(abs(r.visit_count - exact[r.city, int(r.poi_name[1:])]) <= 0.01 * 40_000 for r in got)
    assert [r.poi_name for r in got if r.city == "A"] == ["p1", "p2", "p3", "p4", "p5"]


def test_approx_top_pois_meets_its_guarantee(spark, small_dir):
    v, p = jobs.clean_visits(spark, small_dir), jobs.clean_pois(spark, small_dir)
    named = v.join(p.where(F.col("poi_name").isNotNull()), ["city", "poi_id"])
    exact = named.groupBy("city", "poi_name").count().toPandas()
    got = approx.approx_top_pois_by_visits(v, p).toPandas()
    for city, g in exact.groupby("city"):
        n = g["count"].sum()
        top = g.sort_values("count", ascending=False)["count"].tolist()
        tenth = top[min(9, len(top) - 1)]
        mine = got[got.city == city].merge(g, on=["city", "poi_name"])
        assert ((mine["count"] - mine["visit_count"]).abs() <= 0.01 * n).all()
        must = set(g[g["count"] > tenth + 0.01 * n].poi_name)
        assert must <= set(got[got.city == city].poi_name)


def test_repartitioning_changes_nothing(spark, small_dir):
    v = jobs.clean_visits(spark, small_dir)
    p = jobs.clean_pois(spark, small_dir)
    a = sorted(tuple(r) for r in popularity.top_pois_by_visits(v, p).collect())
    b = sorted(tuple(r) for r in popularity.top_pois_by_visits(v.repartition(13, "user_id"), p.repartition(3)).collect())
    assert a == b
    c = sorted(tuple(r) for r in routes.route_graph_edges(jobs.clean_routes(spark, small_dir).repartition(5), p).collect())
    d = sorted(tuple(r) for r in routes.route_graph_edges(jobs.clean_routes(spark, small_dir), p).collect())
    assert c == d


def test_dimension_is_broadcast_by_its_bytes(spark, capsys):
    from wayfarer.operators.tables import dimension

    facts = spark.range(1000).select((F.col("id") % 5).alias("k"), F.col("id").alias("v"))
    joined = facts.join(dimension(facts.groupBy("k").agg(F.sum("v").alias("w"))), "k")
    joined.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        joined.select("*").explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_grid_over_very_many_keys(spark):
    from wayfarer.operators.tables import full_grid

    facts = spark.range(120_000).select(F.when(F.col("id") > 0, F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    assert full_grid(facts, "k", "v").count() == 3 * 120_000

