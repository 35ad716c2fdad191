"""Revisit rates and previews of tables, worked by hand."""

from datetime import datetime

from wayfarer.plans.profiles import pois_preview, routes_preview


def test_previews_are_ordered_and_numbered(spark):
    pois = spark.createDataFrame([("b", 1, None), ("a", 10, "x"), ("a", 9, "y")], "city string, poi_id long, theme string")
    assert [tuple(r) for r in pois_preview(pois, 2).orderBy("row_no").collect()] == [("a", 9, "y", 1), ("a", 10, "x", 2)]
    routes = spark.createDataFrame([("a", 2, 1), ("a", 1, 3), ("a", 1, 2)], "city string, src long, dst long")
    assert [tuple(r) for r in routes_preview(routes).orderBy("row_no").collect()] == [("a", 1, 2, 1), ("a", 1, 3, 2), ("a", 2, 1, 3)]
