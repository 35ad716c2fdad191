"""Landed rows give the same visits however often and in whatever order they come."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfarer import jobs
from wayfarer.plans import landing
from wayfarer.plans.clean import VISIT_COLUMNS
from wayfarer.sources.raw import read_raw
from wayfarer.sources.visit_store import add_landed_rows, current_visits


def _rows(df):
    return sorted(tuple(r) for r in df.select(*VISIT_COLUMNS).collect())


def test_updates_rerun_and_split_give_the_batch_merge(spark, odd_dir, tmp_path):
    visits = jobs.clean_visits(spark, odd_dir)
    landed = landing.ingest_landing_files(read_raw(spark, odd_dir, "landing_lines"))
    want = _rows(landing.merge_visits(visits, landed))
    assert len(want) == len({r[1] for r in want})

    once = str(tmp_path / "once")
    for _ in range(2):
        add_landed_rows(landed, once)
        assert _rows(current_visits(visits, once)) == want

    files = sorted(r.src_file for r in landed.select("src_file").distinct().collect())
    late, early = files[len(files) // 2:], files[:len(files) // 2]
    split = str(tmp_path / "split")
    for some in (late, early, late[:1]):
        add_landed_rows(landed.where(F.col("src_file").isin(some)), split)
    assert _rows(current_visits(visits, split)) == want


def test_a_repeated_batch_replaces_its_part(spark, odd_dir, tmp_path):
    landed = landing.ingest_landing_files(read_raw(spark, odd_dir, "landing_lines"))
    path = str(tmp_path / "rows")
    add_landed_rows(landed.limit(5), path, 0)  # stopped midway
    add_landed_rows(landed, path, 0)
    assert spark.read.parquet(path).count() == landed.count()


def test_the_job_updates_an_existing_table(spark, odd_dir, tmp_path):
    want = _rows(jobs.merge_landed_visits(spark, odd_dir, str(tmp_path / "rows")))
    assert _rows(jobs.merge_landed_visits(spark, odd_dir, str(tmp_path / "rows"))) == want
