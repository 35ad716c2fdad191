"""Exact quantiles without gathering a column's values in one place."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct values that are few enough to be counted and looked through at once.
FEW = 10_000
ACCURACY = 10_000


def _value_at(values: DataFrame, rank: int) -> float:
    """The value at a 0-based rank of the sorted column ``x``, which has no nulls.

    A sketch gives two values around the rank. A count of the values below finds
    where they lie, and only what lies between them is looked at again, until few
    different values are left. Each pass keeps about a thousandth of the values.
    """
    while True:
        counts = values.groupBy("x").agg(F.count("*").alias("n"))
        few = counts.orderBy("x").limit(FEW + 1).collect()
        if len(few) <= FEW:
            for x, n in few:
                if rank < n:
                    return x
                rank -= n
        total = values.count()
        aim, slack = rank / total, 2 / ACCURACY
        low, high = values.agg(F.percentile_approx("x", [max(0.0, aim - slack), min(1.0, aim + slack)], ACCURACY)).first()[0]
        below, between = values.agg(F.count_if(F.col("x") < low), F.count_if(F.col("x").between(low, high))).first()
        if below <= rank < below + between:
            if low == high:
                return low
            values, rank = values.where(F.col("x").between(low, high)), rank - below
        elif rank < below:
            values = values.where(F.col("x") < low)
        else:
            values, rank = values.where(F.col("x") > high), rank - below - between


def exact_quantiles(df: DataFrame, column: str, shares: Sequence[float]) -> list[float | None]:
    """The quantiles of a numeric column, interpolated between neighbouring values
    as Spark's ``percentile`` does. Nulls don't count; without values all are None."""
    values = df.select(F.col(column).cast("double").alias("x")).where("x is not null")
    total = values.count()
    if not total:
        return [None] * len(shares)
    found: dict[int, float] = {}
    out = []
    for share in shares:
        place = (total - 1) * share
        low, high = math.floor(place), math.ceil(place)
        for rank in (low, high):
            if rank not in found:
                found[rank] = _value_at(values, rank)
        out.append(found[low] if low == high else (high - place) * found[low] + (place - low) * found[high])
    return out
