"""A live count of each city's photos per day.

Photos arrive in upload order. One counts if it is uploaded within a week after
it was taken, so once photos of a later week arrive, a day can no longer change.
The watermark on the time taken lets Spark forget such days, and the ids of their
photos: a photo that is delivered again after that is too old to be looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.time import epoch_micros
from wayfarer.plans.derive import match_photos_to_pois

LATEST_UPLOAD_SECONDS = 7 * 86_400
#: A day more than uploads may take, as the watermark itself counts as too old.
WATERMARK = "8 days"
SCHEMA = "city string, day date, n_photos bigint, batch bigint"


def counted_photos(photos: DataFrame, pois: DataFrame) -> DataFrame:
    """City and time taken of the photos that count; photos delivered twice twice."""
    delay = epoch_micros(F.col("uploaded_at")) - F.col("date_taken") * 1_000_000
    prompt = photos.where(delay.between(0, LATEST_UPLOAD_SECONDS * 1_000_000))
    return match_photos_to_pois(prompt, pois, once=False).where("city is not null").select(
        "photo_id", "city", F.timestamp_seconds(F.floor(epoch_micros(F.col("taken_at")) / 1_000_000)).alias("taken_at"))


def city_days(photos: DataFrame) -> DataFrame:
    """Number of photos per city and UTC date."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_timestamp("window.start") / 86_400).cast("int"))
    return photos.groupBy("city", F.window("taken_at", "1 day")).agg(F.count("*").alias("n_photos")).select(
        "city", day.alias("day"), "n_photos")


def start_city_counts(photos: DataFrame, pois: DataFrame, counts_path: str, checkpoint_path: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep counting the arriving photos. Each batch stores the counts that it
    changed under its own number, so a batch that is repeated after a stop replaces
    what it wrote before."""
    counted = city_days(counted_photos(photos, pois).withWatermark("taken_at", WATERMARK).dropDuplicates(["photo_id", "taken_at"]))

    def store(changed: DataFrame, batch: int) -> None:
        (changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(counts_path))

    photos.sparkSession.createDataFrame([], SCHEMA).write.mode("append").partitionBy("batch").parquet(counts_path)
    writer = counted.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_city_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest count of every city and day."""
    return spark.read.schema(SCHEMA).parquet(counts_path).groupBy("city", "day").agg(
        F.max_by("n_photos", "batch").alias("n_photos"))
