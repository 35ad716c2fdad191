"""End-to-end jobs: each runs one analysis over the raw tables of ``source_dir``,
returning a DataFrame. The clean tables are stored once under the session's
shared folder (``spark.checkpoint.dir``), and every job reads that copy until the
raw files change. Jobs whose output is a stored table write it there too.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wayfarer.functions.time import start_of_year
from wayfarer.operators.tables import dimension
from wayfarer.plans import (approx, audience, clean, dashboard, derive, discovery, geo, landing, movement,
                            popularity, profiles, quality, routes, sequences, temporal, tours)
from wayfarer.session import run_dir, shared_dir
from wayfarer.sources import visit_store
from wayfarer.sources.raw import read_raw, table_path
from wayfarer.sources.store import clean_copy, materialize

# Clean visit columns that travel sequences are computed from.
SEQ_COLUMNS = ["city", "user_id", "taken_at"]


def _clean(spark: SparkSession, source_dir: str, name: str, rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return clean_copy(spark, name, table_path(source_dir, name), rule(read_raw(spark, source_dir, name)))


def clean_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "pois", clean.clean_pois)


def clean_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "routes", clean.clean_routes)


def clean_visits(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean visits, limited to ``columns`` (plus the photo id) when given."""
    visits = _clean(spark, source_dir, "visits", clean.clean_visits)
    return visits if columns is None else visits.select("photo_id", *columns)


# ---------------------------------------------------------------- ingestion

def ingest_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean POI table, stored partitioned by city."""
    return clean_pois(spark, source_dir)


def ingest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean route table, stored partitioned by city."""
    return clean_routes(spark, source_dir)


def ingest_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean visit table, stored partitioned by city."""
    return clean_visits(spark, source_dir)


# ---------------------------------------------------------------- popularity

def top_pois_by_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return popularity.top_pois_by_visits(clean_visits(spark, source_dir, ["city", "poi_id"]), clean_pois(spark, source_dir))


def top_pois_by_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return popularity.top_pois_by_frequency(clean_visits(spark, source_dir, ["city", "poi_id", "poi_freq"]),
                                            clean_pois(spark, source_dir))


def city_top_pois(spark: SparkSession, source_dir: str, city: str = "Hollin") -> DataFrame:
    return popularity.city_top_pois(clean_visits(spark, source_dir, ["city", "poi_id", "poi_freq"]), clean_pois(spark, source_dir), city)


def theme_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return popularity.theme_mix(clean_visits(spark, source_dir, ["city", "poi_id", "poi_theme", "poi_freq"]))


def city_theme_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return popularity.city_theme_share(
        clean_visits(spark, source_dir, ["city", "poi_id", "poi_theme", "poi_freq", "taken_at"]))


def enriched_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits with POI details, stored partitioned by city."""
    df = popularity.enriched_visits(clean_visits(spark, source_dir), clean_pois(spark, source_dir))
    return materialize(spark, df, run_dir(spark, "enriched_visits"))


def unlisted_poi_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits of unlisted POIs, quarantined to their own stored table."""
    df = popularity.unlisted_poi_visits(clean_visits(spark, source_dir), clean_pois(spark, source_dir))
    return materialize(spark, df, run_dir(spark, "unlisted_poi_visits"))


def poi_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return popularity.poi_frequency(clean_visits(spark, source_dir, ["city", "poi_id"]))


def poi_frequency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return popularity.poi_frequency_check(clean_visits(spark, source_dir, ["city", "poi_id", "poi_freq"]))


def approx_top_pois_by_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_pois_by_visits(clean_visits(spark, source_dir, ["city", "poi_id"]), clean_pois(spark, source_dir))


# ---------------------------------------------------------------- quality

def visits_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.visits_quality_report(read_raw(spark, source_dir, "visits"), clean_pois(spark, source_dir))


# ---------------------------------------------------------------- sequences

def travel_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.travel_sequences(clean_visits(spark, source_dir, SEQ_COLUMNS))


def sequence_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.sequence_summary(clean_visits(spark, source_dir, SEQ_COLUMNS + ["poi_id"]))


def poi_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.poi_transitions(clean_visits(spark, source_dir, SEQ_COLUMNS + ["poi_id"]))


def poi_visit_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.poi_visit_durations(clean_visits(spark, source_dir, SEQ_COLUMNS + ["poi_id"]))


def sequence_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.sequence_rule_violations(clean_visits(spark, source_dir, SEQ_COLUMNS + ["seq_id"]))


# ---------------------------------------------------------------- derivations

def match_photos_to_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.match_photos_to_pois(read_raw(spark, source_dir, "photos"), clean_pois(spark, source_dir))


def derive_visits_from_photos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits derived from raw photos, stored partitioned by city."""
    df = derive.derive_visits_from_photos(read_raw(spark, source_dir, "photos"), clean_pois(spark, source_dir))
    return materialize(spark, df, run_dir(spark, "derived_visits"))


def build_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route table built from visited POIs, stored partitioned by city."""
    df = derive.build_routes(clean_pois(spark, source_dir), clean_visits(spark, source_dir, ["city", "poi_id"]))
    return materialize(spark, df, run_dir(spark, "built_routes"))


def nearby_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive.nearby_routes(clean_pois(spark, source_dir), clean_visits(spark, source_dir, ["city", "poi_id"]))


# ---------------------------------------------------------------- routes

def cost_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.cost_matrix(clean_routes(spark, source_dir))


def cost_inliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.cost_inliers(clean_routes(spark, source_dir))


def profit_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.profit_by_category(clean_routes(spark, source_dir))


def top_profit_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.top_profit_category(clean_routes(spark, source_dir))


def longest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.extreme_routes(clean_routes(spark, source_dir), clean_pois(spark, source_dir), longest=True)


def shortest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.extreme_routes(clean_routes(spark, source_dir), clean_pois(spark, source_dir), longest=False)


def route_graph_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_graph_edges(clean_routes(spark, source_dir), clean_pois(spark, source_dir))


def route_graph_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_graph_vertices(clean_routes(spark, source_dir), clean_pois(spark, source_dir))


def route_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_checks(clean_routes(spark, source_dir), clean_pois(spark, source_dir))


def approx_cost_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_cost_quartiles(clean_routes(spark, source_dir))


# ---------------------------------------------------------------- time

def monthly_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.monthly_visits(clean_visits(spark, source_dir, ["city", "taken_at"]))


def monthly_theme_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.monthly_theme_visits(clean_visits(spark, source_dir, ["city", "poi_theme", "taken_at"]))


def visits_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.visits_by_weekday(spark, clean_visits(spark, source_dir, ["taken_at"]))


def weekend_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.weekend_split(clean_visits(spark, source_dir, ["taken_at", "poi_id"]))


def daily_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.daily_average(clean_visits(spark, source_dir, ["taken_at", "poi_id"]))


def theme_weekend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.theme_weekend_share(clean_visits(spark, source_dir, ["taken_at", "poi_theme"]))


def city_visit_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.city_visit_share(clean_visits(spark, source_dir, ["city", "taken_at", "poi_id"]))


# ---------------------------------------------------------------- maps

def poi_map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.poi_map_points(clean_pois(spark, source_dir),
                              clean_visits(spark, source_dir, ["city", "poi_id", "poi_theme", "poi_freq", "taken_at"]))


def city_center(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.city_center(clean_pois(spark, source_dir))


def approx_city_center(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_city_center(clean_pois(spark, source_dir))


def theme_colors(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.theme_colors(clean_pois(spark, source_dir))


# ---------------------------------------------------------------- profiles

def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.headline_kpis(spark, clean_visits(spark, source_dir), clean_pois(spark, source_dir),
                                  clean_routes(spark, source_dir))


def engagement_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.engagement_kpis(clean_visits(spark, source_dir, ["city", "poi_id", "seq_id", "user_id"]))


def engagement_kpis_city_scoped(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.engagement_kpis(clean_visits(spark, source_dir, ["city", "poi_id", "seq_id", "user_id"]),
                                    city_scoped=True)


def visits_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.visits_profile(clean_visits(spark, source_dir, ["user_id", "taken_at"]))


def pois_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.pois_profile(clean_pois(spark, source_dir))


def routes_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.routes_profile(clean_routes(spark, source_dir))


def city_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.city_kpis(clean_visits(spark, source_dir), clean_pois(spark, source_dir))


def user_city_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.user_city_activity(clean_visits(spark, source_dir))


def list_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.list_cities(clean_pois(spark, source_dir), clean_routes(spark, source_dir),
                                clean_visits(spark, source_dir))


def visits_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.visits_preview(clean_visits(spark, source_dir))


def approx_distinct_users_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_users_per_city(clean_visits(spark, source_dir, ["city", "user_id"]))


# ---------------------------------------------------------------- landed files

def ingest_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.ingest_landing_files(read_raw(spark, source_dir, "landing_lines"))


def landing_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.file_status(read_raw(spark, source_dir, "landing_lines"))


def merge_landed_visits(spark: SparkSession, source_dir: str, landed_dir: str | None = None) -> DataFrame:
    """Adds the accepted landed rows to the table in ``landed_dir`` (a new one, if
    none is given) and returns the visits with all landed rows applied. The table
    may be the one that ``landing_stream_ingest`` fills."""
    landed = landed_dir or run_dir(spark, "landed_visits")
    visit_store.add_landed_rows(landing.ingest_landing_files(read_raw(spark, source_dir, "landing_lines")), landed)
    return visit_store.current_visits(clean_visits(spark, source_dir), landed).select(*clean.VISIT_COLUMNS)


# ---------------------------------------------------------------- streams
# A table is one Parquet file or a folder of them. A file stream takes only folders
# or patterns, so the paths below are written as patterns that match either.

def landing_stream_ingest(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streams the landed lines of ``source_dir`` into the table of landed visit
    rows, ``<work_dir>/rows``, and returns it; ``<work_dir>/status`` reports every
    file. A later call with the same ``work_dir`` goes on where the last one ended."""
    from wayfarer.streaming import landing as landing_streams
    base = work_dir or run_dir(spark, "landing_stream")
    q = landing_streams.start_landing_ingest(
        landing_streams.landing_stream(spark, f"{source_dir}/landing_lines.parque[t]"),
        f"{base}/rows", f"{base}/status", f"{base}/checkpoint")
    q.awaitTermination()
    return visit_store.read_landed_rows(spark, f"{base}/rows")


def photo_match_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streams the photos of ``source_dir`` through continuous POI matching and
    returns the stored matches. A later call with the same ``work_dir`` goes on."""
    from wayfarer.streaming import photos as photo_streams
    base = work_dir or run_dir(spark, "photo_match_stream")
    q = photo_streams.start_photo_matching(
        photo_streams.photo_stream(spark, f"{source_dir}/photos.parque[t]"), clean_pois(spark, source_dir),
        f"{base}/matches", f"{base}/checkpoint")
    q.awaitTermination()
    return photo_streams.read_matches(spark, f"{base}/matches")


def photo_sessions_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streams the photos of ``source_dir`` through continuous sessionization
    and returns the stored sessions. A later call with the same ``work_dir`` goes on."""
    from wayfarer.streaming import photos as photo_streams
    base = work_dir or run_dir(spark, "photo_sessions_stream")
    q = photo_streams.start_photo_sessions(
        photo_streams.photo_stream(spark, f"{source_dir}/photos.parque[t]"),
        f"{base}/photos", f"{base}/sessions", f"{base}/checkpoint")
    q.awaitTermination()
    return photo_streams.read_sessions(spark, f"{base}/sessions")


def live_city_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streams the photos of ``source_dir`` into daily counts per city. A later call
    with the same ``work_dir`` goes on where the last one ended."""
    from wayfarer.streaming import city_counts, photos as photo_streams
    base = work_dir or run_dir(spark, "city_counts")
    city_counts.start_city_counts(
        photo_streams.photo_stream(spark, f"{source_dir}/photos.parque[t]"), clean_pois(spark, source_dir),
        f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    return city_counts.read_city_counts(spark, f"{base}/counts")


def store_clean_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the three clean tables in ``out_dir``, partitioned by city, in place
    of an earlier copy, and reports the stored rows per table and city. The default
    folder is the same for every run on the same source."""
    from wayfarer.sources.store import store_clean_tables as store_tables
    tables = {"pois": clean_pois(spark, source_dir), "routes": clean_routes(spark, source_dir),
              "visits": clean_visits(spark, source_dir)}
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return dimension(store_tables(spark, tables, out_dir or f"{shared_dir(spark)}/wayfarer/clean_tables/{source}"))


def publish_dashboard(spark: SparkSession, source_dir: str, city: str = "Arvel",
                      trend_cities: Sequence[str] = ("Arvel", "Galdena", "Istrava"), longest: bool = True,
                      out_dir: str | None = None) -> DataFrame:
    """Builds all dashboard panels, stores each as a table of its own in
    ``out_dir`` and returns their figures in long form."""
    tables = [read(spark, source_dir) for read in (clean_pois, clean_routes, clean_visits)]
    base = out_dir or run_dir(spark, "dashboard")
    figures = []
    for name, panel in dashboard.panels(spark, *tables, city, trend_cities, longest).items():
        panel.write.mode("overwrite").parquet(f"{base}/{name}")
        figures.append(dashboard.panel_figures(name, spark.read.schema(panel.schema).parquet(f"{base}/{name}")))
    return reduce(DataFrame.unionByName, figures)


# ---------------------------------------------------------------- more analyses

def hourly_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.hourly_visits(clean_visits(spark, source_dir, ["city", "taken_at"]))


def theme_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.theme_transitions(clean_visits(spark, source_dir, SEQ_COLUMNS + ["poi_id", "poi_theme"]))


def route_profit_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_profit_check(clean_routes(spark, source_dir),
                                     clean_visits(spark, source_dir, ["city", "poi_id"]))


def user_home_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.user_home_city(clean_visits(spark, source_dir, ["user_id", "city"]))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.daily_active_users(clean_visits(spark, source_dir, ["city", "user_id", "taken_at"]))


def poi_revisit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.poi_revisit_rate(clean_visits(spark, source_dir, SEQ_COLUMNS + ["poi_id"]))


def user_theme_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences.user_theme_interest(clean_visits(spark, source_dir, SEQ_COLUMNS + ["poi_id"]), clean_pois(spark, source_dir))


def impossible_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.impossible_moves(read_raw(spark, source_dir, "photos"))


def pois_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.pois_preview(clean_pois(spark, source_dir))


def routes_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.routes_preview(clean_routes(spark, source_dir))


# ---------------------------------------------------------------- recommendations

def find_new_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    return discovery.find_new_pois(read_raw(spark, source_dir, "photos"), clean_pois(spark, source_dir))


def recommend_tours(spark: SparkSession, source_dir: str, max_m: float = tours.MAX_WALK_M) -> DataFrame:
    """A walking tour for every visitor of every city, at most ``max_m`` metres long."""
    pois, visits = clean_pois(spark, source_dir), clean_visits(spark, source_dir)
    return tours.recommend_tours(derive.build_routes(pois, visits), visits, sequences.user_theme_interest(visits, pois), max_m)


# ---------------------------------------------------------------- audience and movement

def period_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users of every 30-day period, from daily summaries that are stored
    first and can answer any other period too (``audience.users_between``)."""
    daily = dimension(audience.daily_users(clean_visits(spark, source_dir, ["city", "user_id", "taken_at"])))
    return audience.rolling_users(daily)


def travel_companions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience.travel_companions(clean_visits(spark, source_dir, ["city", "user_id", "poi_id", "taken_at"]))


def frequent_itineraries(spark: SparkSession, source_dir: str) -> DataFrame:
    return movement.frequent_itineraries(clean_visits(spark, source_dir, SEQ_COLUMNS + ["poi_id"]))


def poi_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return movement.poi_importance(poi_transitions(spark, source_dir))


def predict_next_poi(spark: SparkSession, source_dir: str, test_year: int = 2016) -> DataFrame:
    """Where visitors go next in sequences from ``test_year`` on, guessed from earlier
    ones. The share of moves that were guessed right is logged."""
    moves = dimension(movement.next_poi_moves(clean_visits(spark, source_dir, SEQ_COLUMNS + ["poi_id"])))
    guesses = dimension(movement.predict_next_poi(moves, start_of_year(test_year)))
    logging.getLogger(__name__).info("share of moves guessed right: %s", movement.hit_share(moves, guesses))
    return guesses


def check_photo_matches(spark: SparkSession, source_dir: str, disagreeing_dir: str | None = None) -> DataFrame:
    """How far photo matches agree with the cities that uploaders name. Photos whose
    uploader names only other cities are stored in ``disagreeing_dir``."""
    pois = clean_pois(spark, source_dir)
    checked = dimension(quality.claimed_cities(
        match_photos_to_pois(spark, source_dir), read_raw(spark, source_dir, "photo_claims"), pois))
    checked.where("city is not null and not array_contains(claimed, city)").write.mode("overwrite").parquet(
        disagreeing_dir or run_dir(spark, "disagreeing_photos"))
    return quality.check_photo_matches(checked, pois)
