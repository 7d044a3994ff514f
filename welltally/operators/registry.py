"""The well registry: network wells, manual number corrections, positions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from welltally.functions.geo import has_position, lonlat_to_xy, xy_to_lonlat
from welltally.functions.text import clean_text, parse_decimal

REGISTRY_COLUMNS = ["sys_id", "tag", "obs_number", "obs_number_value", "details_url", "geom"]


def merge_registry_patches(registry: DataFrame, patches: DataFrame) -> DataFrame:
    """Every registry row, with the patch's observation number where a patch
    names its system id. Idempotent: patching a patched table changes nothing."""
    p = patches.select(F.col("sys_id").alias("_p_sys_id"), F.col("obs_number").alias("_p_obs"))
    joined = registry.join(p, F.col("sys_id") == F.col("_p_sys_id"), "left")
    return joined.select(
        "sys_id",
        "tag",
        F.coalesce("_p_obs", "obs_number").alias("obs_number"),
        "details_url",
        "geom",
        F.col("_p_sys_id").isNotNull().alias("patched"),
    )


def unmatched_patches(registry: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches naming a system id the registry does not have."""
    return patches.join(registry.select("sys_id"), "sys_id", "left_anti")


def load_registry(
    registry: DataFrame,
    patches: DataFrame,
    allow_tags: Sequence[int] = (),
    deny_tags: Sequence[int] = (),
) -> DataFrame:
    """Network wells of the registry with corrected numbers and positions.

    Corrections apply first. A row is kept when it has an observation number
    or its tag is allow-listed, and then dropped when its tag is deny-listed;
    a row without a tag is never denied.
    """
    patched = merge_registry_patches(registry, patches)
    keep = F.col("obs_number").isNotNull()
    if allow_tags:
        keep = keep | F.col("tag").isin(list(allow_tags))
    if deny_tags:
        keep = keep & ~(F.col("tag").isNotNull() & F.col("tag").isin(list(deny_tags)))
    return patched.where(keep).select(
        "sys_id",
        "tag",
        "obs_number",
        parse_decimal(clean_text("obs_number")).alias("obs_number_value"),
        "details_url",
        "geom",
    )


def shared_positions(loaded: DataFrame) -> DataFrame:
    """Exact positions held by two or more kept registry rows (nested wells)."""
    return (
        loaded.where(has_position("geom"))
        .groupBy(F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
        .agg(
            F.count(F.lit(1)).alias("n_wells"),
            F.array_sort(F.collect_set("obs_number")).alias("obs_numbers"),
        )
        .where(F.col("n_wells") > 1)
    )


def _hull(points: np.ndarray) -> np.ndarray:
    """Convex hull vertices (Andrew's monotone chain); all points when fewer than 3."""
    pts = np.unique(points, axis=0)
    if len(pts) < 3:
        return pts

    def half(seq: np.ndarray) -> list:
        out: list = []
        for p in seq:
            while len(out) >= 2:
                (ax, ay), (bx, by) = out[-2], out[-1]
                if (bx - ax) * (p[1] - ay) - (by - ay) * (p[0] - ax) <= 0:
                    out.pop()
                else:
                    break
            out.append(tuple(p))
        return out

    lower = half(pts)
    upper = half(pts[::-1])
    return np.array(lower[:-1] + upper[:-1])


_HULL_SCHEMA = T.StructType(
    [
        T.StructField("obs_number_value", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)


def _partial_hulls(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    df = pd.concat(frames, ignore_index=True)
    out = []
    for key, grp in df.groupby("obs_number_value", sort=False):
        hull = _hull(grp[["x", "y"]].to_numpy(dtype=float))
        out.append(pd.DataFrame({"obs_number_value": key, "x": hull[:, 0], "y": hull[:, 1]}))
    yield pd.concat(out, ignore_index=True)


def _diameter(pdf: pd.DataFrame) -> pd.DataFrame:
    pts = _hull(pdf[["x", "y"]].to_numpy(dtype=float))
    if len(pts) < 2:
        dist = np.nan
    else:
        diff = pts[:, None, :] - pts[None, :, :]
        dist = float(np.sqrt((diff**2).sum(axis=2)).max())
    return pd.DataFrame({"obs_number_value": [pdf["obs_number_value"].iloc[0]], "max_distance_m": [dist]})


def position_spread(points: DataFrame, key: str = "obs_number_value") -> DataFrame:
    """Largest distance between two positions of each key, without pairing rows.

    The farthest pair of a point set lies on its convex hull, and the hull of a
    union is the hull of the parts' hulls. Each task first reduces its rows to
    per-key hull vertices (Arrow batches), so the per-key step only sees hull
    vertices, however many rows share a key.
    """
    pts = points.where(has_position("geom")).select(
        F.col(key).alias("obs_number_value"), F.col("geom.x").alias("x"), F.col("geom.y").alias("y")
    )
    partial = pts.mapInPandas(_partial_hulls, _HULL_SCHEMA)
    out_schema = "obs_number_value double, max_distance_m double"
    return partial.groupBy("obs_number_value").applyInPandas(_diameter, out_schema).withColumnRenamed(
        "obs_number_value", key
    )


def registry_duplicate_numbers(loaded: DataFrame) -> DataFrame:
    """Observation numbers held by two or more kept registry rows, with how far
    apart their positions lie."""
    numbered = loaded.where(F.col("obs_number_value").isNotNull())
    dup = (
        numbered.groupBy("obs_number_value")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_list("sys_id")).alias("sys_ids"),
            F.count_if(has_position("geom")).alias("_n_pos"),
        )
        .where(F.col("n_rows") > 1)
    )
    dup_rows = numbered.join(dup.select("obs_number_value"), "obs_number_value", "left_semi")
    spread = position_spread(dup_rows)
    # Two rows at one exact position are 0 m apart; fewer than two positions give NULL.
    distance = F.when(F.col("_n_pos") >= 2, F.coalesce(F.nanvl("max_distance_m", F.lit(0.0)), F.lit(0.0)))
    return dup.join(spread, "obs_number_value", "left").select(
        "obs_number_value", "n_rows", "sys_ids", distance.alias("max_distance_m")
    )


def load_point_list(lonlat: DataFrame) -> DataFrame:
    """Fallback registry from the older list in degrees: well number from the
    'OW' code, position projected to the report's metres."""
    rest = F.regexp_replace("obswellcode", r"^OW", "")
    return lonlat.select(
        "obswellcode",
        F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint")).alias("well_id"),
        lonlat_to_xy("lon", "lat").alias("geom"),
    )


def project_registry_to_lonlat(loaded: DataFrame) -> DataFrame:
    ll = xy_to_lonlat(F.col("geom.x"), F.col("geom.y"))
    return loaded.select("sys_id", "obs_number", ll["lon"].alias("lon"), ll["lat"].alias("lat"))
