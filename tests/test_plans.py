"""Physical-plan checks: work stays in the JVM, nothing pairs all rows, no
window or exchange funnels a fact table into one task, scans are pruned."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from wayfarer import jobs

PURE_JOBS = [
    "top_pois_by_visits", "top_pois_by_frequency", "city_top_pois", "theme_mix", "city_theme_share",
    "poi_frequency", "poi_frequency_check", "visits_quality_report", "travel_sequences",
    "sequence_summary", "poi_transitions", "poi_visit_durations", "sequence_rule_violations",
    "theme_transitions", "match_photos_to_pois", "nearby_routes", "cost_matrix", "cost_inliers",
    "profit_by_category", "top_profit_category", "longest_routes", "shortest_routes",
    "route_graph_edges", "route_graph_vertices", "route_checks", "route_profit_check",
    "monthly_visits", "monthly_theme_visits", "hourly_visits", "visits_by_weekday",
    "weekend_split", "daily_average", "theme_weekend_share", "city_visit_share", "poi_map_points",
    "city_center", "headline_kpis", "engagement_kpis", "engagement_kpis_city_scoped",
    "visits_profile", "pois_profile", "routes_profile", "city_kpis", "user_city_activity",
    "list_cities", "visits_preview", "theme_colors", "ingest_landing_files", "landing_rejects",
    "approx_distinct_users_per_city", "approx_city_center", "approx_cost_quartiles",
    "approx_top_pois_by_visits", "user_home_city", "daily_active_users",
]

# One task sees only a handful of aggregated or already-limited rows here.
SINGLE_PARTITION_ALLOWED = {"city_visit_share", "profit_by_category", "top_profit_category",
                            "visits_preview", "headline_kpis", "engagement_kpis",
                            "engagement_kpis_city_scoped", "visits_profile", "pois_profile",
                            "routes_profile", "weekend_split", "daily_average", "cost_inliers",
                            "approx_cost_quartiles", "city_top_pois",
                            # The grids merge one set of distinct keys from every task.
                            "theme_mix", "cost_matrix"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_shape(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan


def test_flagship_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(jobs.top_pois_by_visits(spark, tiny_dir))
    assert "poi_id:bigint" in re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "BroadcastHashJoin" in plan


def test_sequences_never_window_by_user_alone(spark, tiny_dir):
    plan = _plan(jobs.travel_sequences(spark, tiny_dir))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        if "_seg_rn" in spec or "t_us" in spec:
            assert "_seg_bucket" in spec
