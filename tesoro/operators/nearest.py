"""Distance from each place to the nearest point of another table, on cells that follow the local density.

Places and points are unit vectors in a cube that is cut into ever smaller cells. Each
round replaces a place's cells by their non-empty parts and drops those that lie farther
away than the far corner of another, which surely holds a point. A place so keeps a
handful of cells at any depth, and the rounds end when no kept cell holds more than
``LEAF_POINTS`` points. Only the points of those cells are measured, so thousands of
points in one city do not all meet each place near it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .knn import haversine_km

LEAF_POINTS = 32
#: Halvings of each side in one round, and in all; the last cells are about 12 metres wide.
STEP, DEEPEST = 2, 20
AXES = ("x", "y", "z")


def located(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Rows with both coordinates."""
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))


def _vectors(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(axis: str, level: int) -> Column:
    """Number of the cell along one axis of the cube from -1 to 1."""
    return F.least(F.floor((F.col(axis) + 1) * float(1 << level) / 2), F.lit((1 << level) - 1))


def _cells(points: DataFrame, level: int) -> DataFrame:
    """(cx, cy, cz, px, py, pz, points): non-empty cells of a level, their parents and how many points they hold."""
    counted = points.groupBy(*(_cell(a, level).alias(f"c{a}") for a in AXES)).agg(F.count(F.lit(1)).alias("points"))
    return counted.withColumns({f"p{a}": F.shiftright(f"c{a}", STEP) for a in AXES})


def _sum(parts) -> Column:
    return reduce(lambda a, b: a + b, parts)


def nearest_distance(places: DataFrame, points: DataFrame, key: str, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """(key, distance_km): great-circle distance from each place to the nearest point.

    ``key`` names a place once. Rows without coordinates have no place; without any point the result is empty.
    """
    points = materialize(_vectors(located(points, lat, lon).select(F.col(lat).alias("lat"), F.col(lon).alias("lon")).distinct()),
                         "points")
    places = materialize(_vectors(located(places, lat, lon).select(F.col(key).alias("key"), F.col(lat).alias("lat"),
                                                                  F.col(lon).alias("lon"))), "places")
    near = places.select("key", *AXES, *(F.lit(0).cast("long").alias(f"c{a}") for a in AXES))
    for level in range(STEP, DEEPEST + 1, STEP):
        parts = near.select("key", *AXES, *(F.col(f"c{a}").alias(f"p{a}") for a in AXES)).join(
            _cells(points, level), [f"p{a}" for a in AXES])
        side = 2.0 / (1 << level)
        low, high = ({a: (F.col(f"c{a}") + k) * side - 1 for a in AXES} for k in (0, 1))
        least = _sum(F.pow(F.greatest(low[a] - F.col(a), F.col(a) - high[a], F.lit(0.0)), 2) for a in AXES)
        most = _sum(F.pow(F.greatest(F.abs(F.col(a) - low[a]), F.abs(F.col(a) - high[a])), 2) for a in AXES)
        parts = parts.withColumns({"least": least, "most": most})
        reach = parts.groupBy("key").agg(F.min("most").alias("reach"))
        near = parts.join(reach, "key").where(F.col("least") <= F.col("reach") + 1e-12).select(
            "key", *AXES, *(f"c{a}" for a in AXES), "points")
        near = materialize(near, "near_cells")
        if near.where(F.col("points") > LEAF_POINTS).isEmpty():
            break
    inside = points.select(F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *(_cell(a, level).alias(f"c{a}") for a in AXES))
    measured = near.select("key", *(f"c{a}" for a in AXES)).join(inside, [f"c{a}" for a in AXES]).join(
        places.select("key", "lat", "lon"), "key")
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    return measured.groupBy(F.col("key").alias(key)).agg(F.min(distance).alias("distance_km"))
