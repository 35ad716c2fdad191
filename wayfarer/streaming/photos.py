"""Continuous processing of uploaded photos: matching to POIs and sessions.

Both jobs read raw photos as a stream of Parquet files (in upload order) and
write through ``foreachBatch`` into stores partitioned by a hash bucket of a
key, so that each micro-batch touches only a few partitions.

Repeated deliveries: a photo id already in the store is dropped by an
anti-join against the touched buckets of the store, so replaying a batch
after a stop adds nothing twice. Late uploads (taken long before upload)
need no watermark: matching is per photo, and a late photo re-forms only the
stored sessions within the session gap of it.

The session table only ever grows: a batch adds its new sessions, and a row
without photos for each session they replace, all marked with the batch's
number. The last batch's row of a session holds. A batch looks only at rows of
the batches before it, so one that stopped midway is repeated as if new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.time import epoch_micros, unix_seconds_to_timestamp
from wayfarer.operators.segments import gap_break, segment
from wayfarer.plans.derive import MATCH_RADIUS_M, match_photos_to_pois
from wayfarer.session import shared_dir
from wayfarer.sources.raw import RAW_SCHEMAS

DEFAULT_BUCKETS = 64
SESSION_GAP_SECONDS = 8 * 3600

MATCH_COLUMNS = ["photo_id", "city", "poi_id", "distance_m"]
SESSION_COLUMNS = ["user_id", "session_start", "session_end", "n_photos"]


def photo_stream(spark: SparkSession, photos_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw photos from the Parquet files in ``photos_dir``
    whose names match ``file_glob``; files are taken in arrival order."""
    reader = spark.readStream.schema(RAW_SCHEMAS["photos"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(photos_dir)


def _bucket(col: str, n: int) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(n)).cast("int")


def _touched(df: DataFrame) -> list[int]:
    # At most n_buckets small values: the partitions this batch may change.
    return [r[0] for r in df.select("bucket").distinct().collect()]


def _stored(spark: SparkSession, path: str, schema: T.StructType, buckets: list[int]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets))


def ensure_store(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty store at ``path`` if there is none (appending no rows
    leaves an existing store as it is)."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("bucket").parquet(path)


MATCH_SCHEMA = T.StructType([
    T.StructField("photo_id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("poi_id", T.LongType()), T.StructField("distance_m", T.DoubleType()),
    T.StructField("bucket", T.IntegerType()),
])

PHOTO_SCHEMA = T.StructType([
    T.StructField("photo_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("taken_at", T.TimestampNTZType()), T.StructField("bucket", T.IntegerType()),
])

SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("n_photos", T.LongType()),
    T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType()),
])


def start_photo_matching(photos: DataFrame, pois: DataFrame, store_path: str, checkpoint_path: str,
                         radius_m: float = MATCH_RADIUS_M, n_buckets: int = DEFAULT_BUCKETS,
                         available_now: bool = True) -> StreamingQuery:
    """Match each arriving photo to its nearest POI and append the matched
    photos (one row per photo id) to the store at ``store_path``."""
    ensure_store(photos.sparkSession, store_path, MATCH_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        matched = (match_photos_to_pois(batch, pois, radius_m)
                   .where(F.col("poi_id").isNotNull())
                   .select(*MATCH_COLUMNS).withColumn("bucket", _bucket("photo_id", n_buckets))
                   .checkpoint())
        buckets = _touched(matched)
        if not buckets:
            return
        known = _stored(spark, store_path, MATCH_SCHEMA, buckets).select("photo_id", "bucket")
        new = matched.join(known, ["bucket", "photo_id"], "left_anti")
        new.write.mode("append").partitionBy("bucket").parquet(store_path)

    writer = photos.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_matches(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(MATCH_SCHEMA).parquet(store_path).select(*MATCH_COLUMNS)


def sessions_of(photos: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each user's photos: a gap of ``gap_seconds`` or more between
    consecutive photos (by time, then photo id) starts a new one."""
    seg = segment(photos.select("photo_id", "user_id", "taken_at"), ["user_id"], "taken_at", "photo_id",
                  gap_break(gap_seconds), keep_untimed=False)
    return seg.groupBy("user_id", "seg_id").agg(
        F.min("taken_at").alias("session_start"), F.max("taken_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_photos")).select(*SESSION_COLUMNS)


DAY_US = 86_400 * 1_000_000


def _days(lo_us: F.Column, hi_us: F.Column) -> F.Column:
    """Every UTC day number from the one holding ``lo_us`` to the one
    holding ``hi_us`` (microseconds since the epoch)."""
    return F.sequence(F.floor(lo_us / F.lit(DAY_US)), F.floor(hi_us / F.lit(DAY_US)))


def update_sessions(batch_photos: DataFrame, stored_photos: DataFrame, stored_sessions: DataFrame,
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions that change when ``batch_photos`` arrive, and the sessions
    they replace.

    A stored session is affected when some arriving photo of its user lies
    less than ``gap_seconds`` before its start or after its end (or inside it).
    Its photos and the arriving photos are sessionized again; every other
    session is at least the gap away from all of them and stays as it is.
    Sessions and photos meet on (user, day) keys, never by pairing all of a
    user's sessions with all of the user's photos.

    Returns the new sessions (``SESSION_COLUMNS``) and the replaced ones
    (``user_id``, ``session_start``).
    """
    gap_us = int(gap_seconds) * 1_000_000
    shared_dir(batch_photos.sparkSession)

    arriving = batch_photos.select("photo_id", "user_id", "taken_at",
                                   epoch_micros(F.col("taken_at")).alias("t")).checkpoint()
    sess = stored_sessions.select("user_id", "session_start", "session_end",
                                  epoch_micros(F.col("session_start")).alias("s0"),
                                  epoch_micros(F.col("session_end")).alias("s1"))
    # Sessions register every day within the gap of their span; photos their day.
    reach = sess.select("*", F.explode(_days(F.col("s0") - F.lit(gap_us), F.col("s1") + F.lit(gap_us)))
                        .alias("day"))
    photo_days = arriving.select("user_id", "t", F.floor(F.col("t") / F.lit(DAY_US)).alias("day"))
    near = (reach.join(photo_days, ["user_id", "day"], "inner")
            .where((F.col("t") > F.col("s0") - F.lit(gap_us)) & (F.col("t") < F.col("s1") + F.lit(gap_us))))
    affected = near.select("user_id", "session_start", "s0", "s1").distinct().checkpoint()
    # The stored photos of the affected sessions, found by (user, day) again.
    spans = affected.select("user_id", "s0", "s1", F.explode(_days(F.col("s0"), F.col("s1"))).alias("day"))
    old = (stored_photos.select("photo_id", "user_id", "taken_at",
                                epoch_micros(F.col("taken_at")).alias("t"))
           .withColumn("day", F.floor(F.col("t") / F.lit(DAY_US)))
           .join(spans, ["user_id", "day"], "inner")
           .where(F.col("t").between(F.col("s0"), F.col("s1")))
           .select("photo_id", "user_id", "taken_at"))
    region = old.unionByName(arriving.select("photo_id", "user_id", "taken_at")).dropDuplicates(["photo_id"])
    return sessions_of(region, gap_seconds), affected.select("user_id", "session_start")


def _current_sessions(rows: DataFrame) -> DataFrame:
    """The sessions that hold, from the rows that all batches have added. Within
    one batch, a new session outranks the row that replaces its predecessor."""
    last = rows.groupBy("user_id", "session_start").agg(
        F.max(F.struct("batch", "n_photos", "session_end")).alias("last"))
    return last.where("last.n_photos > 0").select(
        "user_id", "session_start", "last.session_end", "last.n_photos")


def start_photo_sessions(photos: DataFrame, photos_path: str, sessions_path: str, checkpoint_path: str,
                         gap_seconds: int = SESSION_GAP_SECONDS, n_buckets: int = DEFAULT_BUCKETS,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-user sessions of the arriving photos up to date.

    Each batch stores its new photos (one row per photo id; photos without a
    time are ignored) and replaces only the sessions within the gap of an
    arriving photo (``update_sessions``), so a late photo that closes a gap
    merges two sessions, and a batch writes in proportion to the photos it
    brings and the sessions they touch. The affected sessions are found from the
    batch's input, not from what is new, so a replayed batch gives the same
    table. The stores belong to the checkpoint, which numbers the batches.
    """
    ensure_store(photos.sparkSession, photos_path, PHOTO_SCHEMA)
    ensure_store(photos.sparkSession, sessions_path, SESSION_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        timed = (batch.select("photo_id", "user_id",
                              unix_seconds_to_timestamp(F.col("date_taken")).alias("taken_at"))
                 .where(F.col("taken_at").isNotNull())
                 .dropDuplicates(["photo_id"])
                 .withColumn("bucket", _bucket("user_id", n_buckets))
                 .checkpoint())
        buckets = _touched(timed)
        if not buckets:
            return
        known = _stored(spark, photos_path, PHOTO_SCHEMA, buckets).select("photo_id", "bucket")
        new = timed.join(known, ["bucket", "photo_id"], "left_anti")
        new.write.mode("append").partitionBy("bucket").parquet(photos_path)
        stored_photos = _stored(spark, photos_path, PHOTO_SCHEMA, buckets)
        stored_sessions = _current_sessions(
            _stored(spark, sessions_path, SESSION_SCHEMA, buckets).where(F.col("batch") < batch_id))
        fresh, replaced = update_sessions(timed.drop("bucket"), stored_photos, stored_sessions, gap_seconds)
        gone = replaced.withColumns({"session_end": F.lit(None).cast("timestamp_ntz"), "n_photos": F.lit(0).cast("long")})
        (fresh.unionByName(gone)
         .withColumns({"batch": F.lit(batch_id).cast("long"), "bucket": _bucket("user_id", n_buckets)})
         .hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(sessions_path))

    writer = photos.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    return _current_sessions(spark.read.schema(SESSION_SCHEMA).parquet(sessions_path))
