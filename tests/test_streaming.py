"""Streaming jobs end with exactly the batch result, whatever the micro-batch
boundaries, after a stop and restart, and after a replayed batch."""

from __future__ import annotations

import glob
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from wayfarer import jobs
from wayfarer.plans import clean, landing
from wayfarer.sources.raw import read_raw
from wayfarer.sources import visit_store
from wayfarer.streaming import city_counts
from wayfarer.streaming import landing as landing_streams
from wayfarer.streaming import photos as photo_streams


def _split(df, folder, key, n):
    """Write ``df`` as about ``n`` Parquet files, all rows of a key in one file."""
    df.repartition(n, key).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "*.parquet")))


def _drop_last_commit(checkpoint):
    """Forget that the last micro-batch finished, so a restart replays it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_stream_equals_batch_after_restart(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="landing-stream-")
    lines = read_raw(spark, odd_dir, "landing_lines")
    files = _split(lines, os.path.join(base, "all"), "src_file", 12)
    arriving = os.path.join(base, "arriving")
    os.makedirs(arriving)
    rows, status, ck = (os.path.join(base, x) for x in ("rows", "status", "checkpoint"))

    def run():
        stream = landing_streams.landing_stream(spark, arriving, max_files_per_trigger=2)
        landing_streams.start_landing_ingest(stream, rows, status, ck).awaitTermination()

    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(arriving, os.path.basename(f)))
    run()
    _drop_last_commit(ck)
    for f in files[half:]:
        os.link(f, os.path.join(arriving, os.path.basename(f)))
    run()

    got = visit_store.read_landed_rows(spark, rows)
    assert _rows(got) == _rows(landing.ingest_landing_files(lines))
    assert _rows(landing_streams.read_file_status(spark, status)) == _rows(landing.file_status(lines))


def test_landing_stream_goes_on_and_feeds_the_visits(spark, odd_dir, tmp_path):
    source, work = tmp_path / "source", str(tmp_path / "work")
    lines = read_raw(spark, odd_dir, "landing_lines")
    rejected = landing.file_status(lines).where("status = 'rejected'").select("src_file")
    bad = lines.join(rejected, "src_file", "left_semi")
    bad.coalesce(1).write.parquet(f"{source}/landing_lines.parquet")
    assert bad.count() and jobs.landing_stream_ingest(spark, str(source), work).collect() == []
    lines.join(rejected, "src_file", "left_anti").coalesce(1).write.mode("append").parquet(f"{source}/landing_lines.parquet")
    assert _rows(jobs.landing_stream_ingest(spark, str(source), work)) == _rows(landing.ingest_landing_files(lines))
    merged = visit_store.current_visits(jobs.clean_visits(spark, odd_dir), f"{work}/rows")
    assert _rows(merged.select(*clean.VISIT_COLUMNS)) == _rows(jobs.merge_landed_visits(spark, odd_dir))


def _sessions_by_loop(photos: pd.DataFrame, gap_s: int) -> list[tuple]:
    """Plain sequential sessions of each user's distinct timed photos."""
    p = photos.dropna(subset=["date_taken"]).drop_duplicates("photo_id")
    out = []
    for user, g in p.sort_values(["user_id", "date_taken", "photo_id"]).groupby("user_id", sort=False):
        start = prev = None
        n = 0
        for t in g["date_taken"]:
            if prev is not None and t - prev >= gap_s:
                out.append((user, start, prev, n))
                start, n = None, 0
            if start is None:
                start = t
            prev, n = t, n + 1
        out.append((user, start, prev, n))
    return sorted(out)


def test_photo_sessions_stream_merges_late_uploads(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="session-stream-")
    photos = read_raw(spark, odd_dir, "photos")
    # Upload order puts late photos in later files than the sessions they belong to.
    by_upload = photos.withColumn("_part", F.ntile(5).over(Window.orderBy("uploaded_at", "photo_id")))
    _split(by_upload, os.path.join(base, "in"), "_part", 5)
    p, s, ck = (os.path.join(base, x) for x in ("photos", "sessions", "checkpoint"))

    def run():
        stream = photo_streams.photo_stream(spark, os.path.join(base, "in"), max_files_per_trigger=1)
        photo_streams.start_photo_sessions(stream, p, s, ck).awaitTermination()

    run()
    # A batch that stopped midway: not committed, and only some of its rows written.
    last = spark.read.schema(photo_streams.SESSION_SCHEMA).parquet(s).agg(F.max("batch")).first()[0]
    written = [os.path.join(d, f) for d, _, fs in os.walk(s) for f in fs if f.endswith(".parquet")]
    of_last = [f for f in written if pq.read_table(f, partitioning=None)["batch"].to_pylist()[:1] == [last]]
    for f in of_last[::2]:
        os.remove(f)
    _drop_last_commit(ck)
    run()
    got = photo_streams.read_sessions(spark, s).select(
        "user_id", F.unix_seconds(F.col("session_start").cast("timestamp")).alias("a"),
        F.unix_seconds(F.col("session_end").cast("timestamp")).alias("b"), "n_photos")
    want = _sessions_by_loop(photos.select("photo_id", "user_id", "date_taken").toPandas(), 8 * 3600)
    assert _rows(got) == want


def test_live_city_counts_equal_batch_counts(spark, odd_dir, tmp_path):
    """Whatever the batches, after a stop, and with photos delivered again later."""
    photos = read_raw(spark, odd_dir, "photos").toPandas()
    photos["uploaded_at"] = photos["uploaded_at"].astype("datetime64[us]")
    order = photos.drop_duplicates("photo_id").sort_values("uploaded_at")
    again = order.sample(80, random_state=3)
    parts = np.array_split(order, 6) + [again]
    source = tmp_path / "source"
    os.makedirs(source / "photos.parquet")
    (source / "pois.parquet").symlink_to(os.path.join(odd_dir, "pois.parquet"))
    schema = pq.read_schema(os.path.join(odd_dir, "photos.parquet"))

    def arrive(numbers):
        for i in numbers:
            pq.write_table(pa.Table.from_pandas(parts[i], schema, preserve_index=False), source / "photos.parquet" / f"part-{i}.parquet")
            jobs.live_city_counts(spark, str(source), str(tmp_path / "work"))
    arrive(range(3))
    _drop_last_commit(str(tmp_path / "work" / "checkpoint"))
    arrive(range(3, 7))
    got = _rows(jobs.live_city_counts(spark, str(source), str(tmp_path / "work")))
    counted = city_counts.counted_photos(read_raw(spark, odd_dir, "photos"), jobs.clean_pois(spark, odd_dir)).distinct()
    want = counted.groupBy("city", F.to_date("taken_at")).count()
    assert got == _rows(want) and got
    assert _rows(jobs.live_city_counts(spark, odd_dir)) == got
