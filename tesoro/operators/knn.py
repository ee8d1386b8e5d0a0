"""Exact k nearest neighbours on the sphere with a multi-resolution grid, no pair enumeration.

Points become unit vectors. At a level with cell size ``s``, each unresolved
query looks in the 27 grid cells around it, which hold every point within chord
distance ``s``. A query with at least k candidates within that distance has its
exact k nearest among them; the others move to a level with twice the cell
size. At cell size 2 (the sphere's diameter) every point is in range, so every
query ends. Work per query follows the local density, not the table size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance from coordinates in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _unit(lat: str, lon: str) -> dict[str, Column]:
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return {"_x": F.cos(la) * F.cos(lo), "_y": F.cos(la) * F.sin(lo), "_z": F.sin(la)}


def nearest_neighbours(points: DataFrame, id_col: str, lat: str, lon: str, k: int = 3,
                       start_cell: float = 0.01, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """(id, rank, neighbor_id, distance_km): the k nearest other points, ties by neighbour id."""
    pts = points.select(F.col(id_col).alias("_id"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"))
    pts = pts.withColumns(_unit("_lat", "_lon")).checkpoint()
    queries = pts
    results = []
    cell = start_cell
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    while True:
        final = cell >= 2.0
        cells = {"_cx": F.floor(F.col("_x") / cell), "_cy": F.floor(F.col("_y") / cell),
                 "_cz": F.floor(F.col("_z") / cell)}
        grid = pts.withColumns(cells).select(
            F.col("_id").alias("_nid"), F.col("_lat").alias("_nlat"), F.col("_lon").alias("_nlon"),
            "_cx", "_cy", "_cz")
        probes = (queries.withColumns(cells)
                  .withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
                  .withColumn("_dz", F.explode(offsets))
                  .select("_id", "_lat", "_lon", (F.col("_cx") + F.col("_dx")).alias("_cx"),
                          (F.col("_cy") + F.col("_dy")).alias("_cy"), (F.col("_cz") + F.col("_dz")).alias("_cz")))
        cand = (probes.join(grid, ["_cx", "_cy", "_cz"]).where(F.col("_id") != F.col("_nid"))
                .withColumn("_d", haversine_km(F.col("_lat"), F.col("_lon"), F.col("_nlat"), F.col("_nlon"), radius)))
        if not final:
            reach = 2 * radius * math.asin(min(1.0, cell / 2)) * (1 - 1e-9)
            cand = cand.where(F.col("_d") <= reach)
        cand = cand.select("_id", "_nid", "_d")
        found = cand.groupBy("_id").agg(F.count(F.lit(1)).alias("_n"))
        done = queries.select("_id") if final else found.where(F.col("_n") >= k).select("_id")
        w = Window.partitionBy("_id").orderBy(F.col("_d"), F.col("_nid"))
        top = (cand.join(done, "_id", "left_semi").withColumn("rank", F.row_number().over(w).cast("bigint"))
               .where(F.col("rank") <= k))
        results.append(top)
        if final:
            break
        queries = queries.join(done, "_id", "left_anti").checkpoint()
        if queries.limit(1).count() == 0:
            break
        cell *= 4
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("_id").alias(id_col), "rank", F.col("_nid").alias("neighbor_id"),
                      F.col("_d").alias("distance_km"))
