"""The territory outline: validation, areas and extents of its polygon parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.functions.geo import ring_is_closed, ring_signed_area


def ring_checks(boundary: DataFrame) -> DataFrame:
    """One row per ring with its absolute area, vertex count (closing vertex
    not counted), extent and validity (closed, at least 4 vertices)."""
    r = F.col("ring")
    closed = ring_is_closed(r)
    xs = F.transform(r, lambda p: p["x"])
    ys = F.transform(r, lambda p: p["y"])
    return boundary.select(
        "part_id",
        "ring_id",
        "is_hole",
        F.abs(ring_signed_area(r)).alias("area_m2"),
        (F.size(r) - F.when(closed, 1).otherwise(0)).cast("bigint").alias("n_vertices"),
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
        (closed & (F.size(r) >= 4)).alias("valid"),
    )


def invalid_rings(boundary: DataFrame) -> DataFrame:
    """Rings that are not closed or have fewer than 4 vertices."""
    return ring_checks(boundary).where(~F.col("valid")).select("part_id", "ring_id", "is_hole", "n_vertices")


def scan_boundary(boundary: DataFrame) -> DataFrame:
    """Per polygon part: outer area minus hole area, holes, vertices, extent of
    its outer rings and whether every ring is valid."""
    rings = ring_checks(boundary)
    outer = ~F.col("is_hole")
    return rings.groupBy("part_id").agg(
        F.sum(F.when(outer, F.col("area_m2")).otherwise(-F.col("area_m2"))).alias("area_m2"),
        F.count_if(F.col("is_hole")).cast("int").alias("n_holes"),
        F.sum("n_vertices").alias("n_vertices"),
        F.min(F.when(outer, F.col("xmin"))).alias("xmin"),
        F.min(F.when(outer, F.col("ymin"))).alias("ymin"),
        F.max(F.when(outer, F.col("xmax"))).alias("xmax"),
        F.max(F.when(outer, F.col("ymax"))).alias("ymax"),
        F.bool_and("valid").alias("valid"),
    )
