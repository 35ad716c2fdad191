"""Quantiles, audience, itineraries and importance against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer import jobs
from wayfarer.operators import quantiles, tables
from wayfarer.plans import movement


@pytest.mark.parametrize("few", [10_000, 3])
def test_exact_quantiles(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW", few)  # 3: values between two bounds are looked at again
    random.seed(2)
    columns = [[5.0], [1.0, 2.0], [3.0] * 500 + [4.0] * 500, [random.choice([1.0, 2.0, random.gauss(0, 9)]) for _ in range(3001)]]
    for values in columns:
        df = spark.createDataFrame([(v,) for v in values + [None]], "cost double")
        shares = [0.0, 0.25, 0.5, 0.9, 1.0]
        assert quantiles.exact_quantiles(df, "cost", shares) == pytest.approx(df.agg(F.percentile("cost", shares)).first()[0])
    assert quantiles.exact_quantiles(df.limit(0), "cost", [0.5]) == [None]


def plain_itineraries(sequences, least_users, least_share):
    users = {}
    for city, user, _ in sequences:
        users.setdefault(city, set()).add(user)
    follow = {}
    for city, user, pois in sequences:
        for size in range(3, len(set(pois)) + 1):
            for chosen in itertools.combinations(pois, size):
                if len(set(chosen)) == size:
                    follow.setdefault((city, ">".join(map(str, chosen)), size), set()).add(user)
    return sorted((*k, len(v)) for k, v in follow.items() if len(v) >= max(least_users, least_share * len(users[k[0]])))


def test_itineraries_equal_brute_force(spark):
    random.seed(8)
    sequences, rows = [], []
    for i in range(150):
        city, user = random.choice("ab"), f"u{i % 60}"
        pois = [random.choice([1, 1, 2, 3, 4, 5, 6]) for _ in range(random.randint(1, 8))]
        sequences.append((city, user, pois))
        start = dt.datetime(2010, 1, 1) + dt.timedelta(days=2 * i)
        rows += [(len(rows) + j, city, user, start + dt.timedelta(minutes=j), p) for j, p in enumerate(pois)]
    visits = spark.createDataFrame(rows, "photo_id long, city string, user_id string, taken_at timestamp_ntz, poi_id long")
    for least_users, least_share in ((5, 0.01), (2, 0.12)):
        got = movement.frequent_itineraries(visits, least_users, least_share)
        want = plain_itineraries(sequences, least_users, least_share)
        assert sorted(map(tuple, got.collect())) == want and len(want) > 5
    assert movement.frequent_itineraries(visits.limit(0)).collect() == []


def test_itineraries_keep_small_rows_for_sequences(spark, monkeypatch):
    """What is kept for every sequence doesn't grow with the lists of POIs."""
    kept = []
    monkeypatch.setattr(movement, "dimension", lambda df: kept.append(df.schema) or tables.dimension(df))
    start = dt.datetime(2010, 1, 1)
    rows = [(10 * u + p, "a", f"u{u}", start + dt.timedelta(minutes=p), p) for u in range(6) for p in range(4)]
    visits = spark.createDataFrame(rows, "photo_id long, city string, user_id string, taken_at timestamp_ntz, poi_id long")
    assert movement.frequent_itineraries(visits).count() == 5
    of_sequences = [schema for schema in kept if "seg_id" in schema.names]
    assert of_sequences and not any(field.dataType.typeName() == "array" for schema in of_sequences for field in schema)


def test_importance_equals_matrix_solution(spark, odd_dir):
    moves = jobs.poi_transitions(spark, odd_dir)
    extra = spark.createDataFrame([("lone", 1, 2, 5, 1), ("lone", 3, 2, 1, 1)], moves.schema)
    table = moves.unionByName(extra)
    got = {(r.city, r.poi_id): r.importance for r in movement.poi_importance(table).collect()}
    rows = table.toPandas()
    want = {}
    for city, part in rows.groupby("city"):
        pois = sorted(set(part.from_poi_id) | set(part.to_poi_id))
        step = np.zeros((len(pois), len(pois)))
        for m in part.itertuples():
            step[pois.index(m.to_poi_id), pois.index(m.from_poi_id)] = m.n_moves
        leaving = step.sum(axis=0)
        step = np.where(leaving > 0, 0.85 * step / np.maximum(leaving, 1) + 0.15 / len(pois), 1 / len(pois))
        system = np.vstack([step - np.eye(len(pois)), np.ones(len(pois))])
        shares = np.linalg.lstsq(system, np.append(np.zeros(len(pois)), 1), rcond=None)[0]
        want |= {(city, p): s for p, s in zip(pois, shares)}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-4) for k in want)
    assert movement.poi_importance(moves.limit(0)).collect() == []


def test_next_pois_beat_the_most_popular_ones(spark, small_dir):
    moves = movement.next_poi_moves(jobs.clean_visits(spark, small_dir)).toPandas()
    guesses = jobs.predict_next_poi(spark, small_dir).toPandas()
    learning = moves[moves.begun_at < "2016-01-01"]
    test = moves[moves.begun_at >= "2016-01-01"].set_index("photo_id")
    counts = learning.groupby(["city", "to_poi_id"]).size().reset_index(name="n").sort_values(["n", "to_poi_id"], ascending=[False, True])
    popular = {city: part.to_poi_id.tolist() for city, part in counts.groupby("city")}
    made = guesses.sort_values("guess_no").groupby("photo_id").poi_id.agg(list)
    hits = plain = 0
    for photo_id, move in test.iterrows():
        others = [p for p in popular.get(move.city, []) if p != move.from_poi_id]
        mine = made.get(photo_id, [])
        assert len(set(mine)) == len(mine) == min(3, len(others)) and set(mine) <= set(others)
        hits += move.to_poi_id in mine
        plain += move.to_poi_id in others[:3]
    assert len(test) > 50 and hits >= 0.9 * plain
    table = spark.createDataFrame([(1, "a", 1, 2), (2, "a", 2, 1)], "photo_id long, city string, from_poi_id long, to_poi_id long")
    found = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (2, 1, 3)], "photo_id long, guess_no int, poi_id long")
    assert movement.hit_share(table, found) == 0.5


def test_companions_are_found_without_reading_visits_again(spark, odd_dir):
    found = jobs.travel_companions(spark, odd_dir)
    assert "taken_at" not in found._jdf.queryExecution().optimizedPlan().toString()
