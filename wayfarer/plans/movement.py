"""How people move through a city: central places and itineraries they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.tables import dimension, top_k_per_group
from wayfarer.plans.sequences import SEQUENCE_GAP_SECONDS, with_sequences

FOLLOW = 0.85
#: Largest change of any value, relative to it, in the last step.
TOLERANCE = 1e-5
#: Steps of the walk between two stored copies.
STEPS = 5

#: Moves that the city as a whole adds to what is known of each POI.
PRIOR_MOVES = 5.0

LEAST_USERS = 5
LEAST_SHARE = 0.01


def poi_importance(moves: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """How much of their time an endless walker spends at each POI of a city.

    ``moves`` has city, from_poi_id, to_poi_id and n_moves. The walker follows a move
    with probability ``follow``, in proportion to n_moves, and else jumps to any POI
    of the city; from a POI that no move leaves they always jump. The shares of a
    city sum to 1. They are carried along the moves until no value changes by more
    than ``tolerance`` of itself; every few steps they are stored.
    """
    total = F.sum("n_moves").over(Window.partitionBy("city", "from_poi_id"))
    links = dimension(moves.select("city", F.col("from_poi_id").alias("poi_id"), "to_poi_id",
                                   (F.col("n_moves") / total).alias("part")))
    ends = links.select("city", F.explode(F.array("poi_id", "to_poi_id")).alias("poi_id")).distinct()
    city = Window.partitionBy("city")
    pois = dimension(ends.withColumn("n", F.count("*").over(city)))
    shares = pois.withColumn("importance", 1 / F.col("n"))
    while True:
        for _ in range(STEPS):
            before = shares
            arriving = before.join(links, ["city", "poi_id"]).groupBy("city", F.col("to_poi_id").alias("poi_id")).agg(
                F.sum(F.col("importance") * F.col("part")).alias("arriving"))
            followed = follow * F.coalesce("arriving", F.lit(0.0))
            shares = pois.join(arriving, ["city", "poi_id"], "left").withColumn("followed", followed).select(
                "city", "poi_id", "n", (F.col("followed") + (1 - F.sum("followed").over(city)) / F.col("n")).alias("importance"))
        shares = dimension(shares.join(before.select("city", "poi_id", F.col("importance").alias("before")), ["city", "poi_id"]))
        change = shares.agg(F.max(F.abs(F.col("importance") / F.col("before") - 1))).first()[0]
        shares = shares.drop("before")
        if change is None or change <= tolerance:
            return shares.select("city", "poi_id", "importance")


def next_poi_moves(visits: DataFrame, gap_seconds: int = SEQUENCE_GAP_SECONDS) -> DataFrame:
    """Every move between two POIs within a travel sequence: the visit moved to
    (photo_id), city, from_poi_id, to_poi_id and when the sequence began."""
    seen = with_sequences(visits.select("photo_id", "city", "user_id", "taken_at", "poi_id"), gap_seconds,
                          carry=("poi_id",), keep_untimed=False)
    begun = seen.where("photo_id = seg_id").select("seg_id", F.col("taken_at").alias("begun_at"))
    return seen.where(~F.col("seg_start") & ~F.col("prev.poi_id").eqNullSafe(F.col("poi_id"))).select(
        "photo_id", "city", F.col("prev.poi_id").alias("from_poi_id"), F.col("poi_id").alias("to_poi_id"), "seg_id").join(
        begun, "seg_id").drop("seg_id")


def predict_next_poi(moves: DataFrame, test_from: Column, guesses: int = 3, prior: float = PRIOR_MOVES) -> DataFrame:
    """Guesses for each move of a sequence that began at ``test_from`` or later,
    learned from the moves of earlier sequences: photo_id, guess_no, poi_id.

    A POI's score is how many learning moves went there from the POI moved from,
    plus ``prior`` moves shared out as all moves of the city are. So popular POIs
    are guessed where little is known. Ties go to the smaller poi_id.
    """
    learned = moves.where(F.col("begun_at") < test_from).groupBy("city", "from_poi_id", "to_poi_id").agg(F.count("*").alias("n"))
    learned = dimension(learned)
    share = F.sum("n") / F.sum(F.sum("n")).over(Window.partitionBy("city"))
    goals = learned.groupBy("city", F.col("to_poi_id").alias("poi_id")).agg(share.alias("share"))
    asked = moves.where(F.col("begun_at") >= test_from).select("photo_id", "city", "from_poi_id")
    scored = (asked.select("city", "from_poi_id").distinct().join(dimension(goals), "city").where("from_poi_id != poi_id")
              .join(learned.withColumnRenamed("to_poi_id", "poi_id"), ["city", "from_poi_id", "poi_id"], "left")
              .withColumn("score", F.coalesce("n", F.lit(0)) + prior * F.col("share")))
    best = top_k_per_group(scored, ["city", "from_poi_id"], [F.desc("score"), F.asc("poi_id")], guesses, "guess_no")
    return asked.join(dimension(best.select("city", "from_poi_id", "guess_no", "poi_id")), ["city", "from_poi_id"]).select(
        "photo_id", "guess_no", "poi_id")


def hit_share(moves: DataFrame, guesses: DataFrame) -> float | None:
    """The share of guessed moves of which one guess is right."""
    found = guesses.join(moves.select("photo_id", "to_poi_id"), "photo_id").groupBy("photo_id").agg(
        F.bool_or(F.col("poi_id") == F.col("to_poi_id")).alias("hit"))
    return found.agg(F.avg(F.col("hit").cast("int"))).first()[0]


def frequent_itineraries(visits: DataFrame, least_users: int = LEAST_USERS, least_share: float = LEAST_SHARE,
                         gap_seconds: int = SEQUENCE_GAP_SECONDS) -> DataFrame:
    """Ordered lists of three or more different POIs that at least ``least_users``
    users and ``least_share`` of the city's users visit in that order within one
    travel sequence, whatever they visit in between.

    Lists grow by one POI at a time. Each sequence that contains a list is kept with
    the earliest place where it can end, and later visits of the sequence extend it.
    Part of a frequent list is frequent too, so a list is only extended to one whose
    parts without the first and without the last POI are frequent. Lists have numbers, so
    that what is kept for a sequence stays as small however long they grow.
    """
    seen = with_sequences(visits.select("photo_id", "city", "user_id", "taken_at", "poi_id"), gap_seconds, keep_untimed=False)
    steps = dimension(seen.select("city", "user_id", "seg_id", F.col("seg_pos").alias("at"), "poi_id"))
    enough = dimension(steps.groupBy("city").agg(
        F.greatest(F.lit(least_users), F.ceil(F.count_distinct("user_id") * least_share)).alias("enough")))

    def numbered(lists: DataFrame) -> DataFrame:
        return dimension(lists.withColumn("list_no", F.monotonically_increasing_id()))

    def frequent(lists: DataFrame, found: DataFrame) -> DataFrame:
        """The lists that enough users follow; ``found`` has a row for each sequence with a list."""
        users = found.groupBy("list_no").agg(F.count_distinct("user_id").alias("n_users"))
        return dimension(lists.join(users, "list_no").join(enough, "city").where("n_users >= enough").select(
            "list_no", "city", "list", "n_users"))

    pois = numbered(steps.select("city", "poi_id").distinct().withColumn("list", F.array("poi_id")))
    found = dimension(steps.join(pois.drop("list"), ["city", "poi_id"]).groupBy("list_no", "user_id", "seg_id").agg(F.min("at").alias("at")))
    kept = frequent(pois, found)
    later = dimension(steps.join(kept.select("city", F.col("list")[0].alias("poi_id")), ["city", "poi_id"], "left_semi").select(
        "seg_id", F.col("poi_id").alias("next"), F.col("at").alias("next_at")))
    results = pairs = None
    length = 1
    while True:
        # Two frequent lists that overlap in all but the first and the last POI make a longer one.
        begun = kept.select("city", F.col("list_no").alias("begun_no"), "list", F.slice("list", 2, length - 1).alias("shared"))
        ends = kept.select("city", F.slice("list", 1, length - 1).alias("shared"), F.element_at("list", -1).alias("next"))
        longer = begun.join(ends, ["city", "shared"]).where(~F.array_contains("list", F.col("next")))
        if pairs is not None:
            longer = longer.withColumn("first", F.col("list")[0]).join(pairs, ["city", "first", "next"], "left_semi")
        longer = numbered(longer.select("city", "begun_no", "next", F.array_append("list", F.col("next")).alias("list")))
        found = found.join(kept, "list_no", "left_semi").withColumnRenamed("list_no", "begun_no")
        found = dimension(found.join(later, "seg_id").where("next_at > at").join(longer.drop("city", "list"), ["begun_no", "next"])
                          .groupBy("list_no", "user_id", "seg_id").agg(F.min("next_at").alias("at")))
        kept = frequent(longer, found)
        length += 1
        if length == 2:
            pairs = kept.select("city", F.col("list")[0].alias("first"), F.col("list")[1].alias("next"))
            continue
        rows = kept.select("city", F.array_join(F.col("list").cast("array<string>"), ">").alias("itinerary"),
                           F.size("list").alias("n_pois"), "n_users")
        results = rows if results is None else results.unionByName(rows)
        if kept.isEmpty():
            return results
