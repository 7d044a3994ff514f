"""Nearest-site cells and territory pieces on small invented layouts with known answers."""

import numpy as np
import pytest
from welltally.operators.boundary import scan_boundary

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
CONCAVE = [(0, 0), (10, 0), (10, 6), (6, 6), (6, 10), (0, 10), (0, 0)]
ISLAND = [(11, 0), (12, 0), (12, 1), (11, 1), (11, 0)]
HOLE = [(4, 1), (6, 1), (6, 2), (4, 2), (4, 1)]
SITES = {"a": (2.0, 2.0), "b": (8.0, 2.0), "c": (2.0, 8.0), "d": (8.0, 8.0)}


def boundary_df(spark, rings):
    rows = [
        (part, ring_id, hole, [{"x": float(x), "y": float(y)} for x, y in ring])
        for part, ring_id, hole, ring in rings
    ]
    return spark.createDataFrame(
        rows, "part_id int, ring_id int, is_hole boolean, ring array<struct<x:double,y:double>>"
    )


def sites_df(spark, names=SITES):
    return spark.createDataFrame([SITES[n] for n in names], "x double, y double")


def by_site(df, col):
    inv = {v: k for k, v in SITES.items()}
    return {inv[(r.x, r.y)]: r[col] for r in df.collect()}


def test_scan_boundary(spark):
    rings = [(1, 1, False, CONCAVE), (2, 1, False, ISLAND), (1, 2, True, HOLE), (3, 1, False, [(0, 0), (1, 1)])]
    got = {r.part_id: r for r in scan_boundary(boundary_df(spark, rings)).collect()}
    assert got[1].area_m2 == pytest.approx(84.0 - 2.0)
    assert got[1].n_holes == 1 and got[1].n_vertices == 10 and got[1].valid
    assert (got[1].xmin, got[1].ymin, got[1].xmax, got[1].ymax) == (0.0, 0.0, 10.0, 10.0)
    assert got[2].area_m2 == pytest.approx(1.0)
    assert not got[3].valid


def test_registry_duplicate_numbers_distance(spark):
    from welltally.operators.registry import registry_duplicate_numbers

    rows = [
        (1, "001", 1.0, {"x": 0.0, "y": 0.0}),
        (2, "1", 1.0, {"x": 3.0, "y": 4.0}),
        (3, "001", 1.0, {"x": 1.0, "y": 1.0}),
        (4, "7", 7.0, {"x": 5.0, "y": 5.0}),
        (5, "07", 7.0, {"x": 5.0, "y": 5.0}),
        (6, "9", 9.0, None),
        (7, "09", 9.0, {"x": 2.0, "y": 2.0}),
        (8, "5", 5.0, {"x": 2.0, "y": 2.0}),
    ]
    loaded = spark.createDataFrame(
        rows, "sys_id bigint, obs_number string, obs_number_value double, geom struct<x:double,y:double>"
    )
    got = {r.obs_number_value: (r.n_rows, r.sys_ids, r.max_distance_m) for r in registry_duplicate_numbers(loaded).collect()}
    assert got == {1.0: (3, [1, 2, 3], 5.0), 7.0: (2, [4, 5], 0.0), 9.0: (2, [6, 7], None)}


def test_boundary_scan_takes_unclosed_and_empty_rings(spark):
    from welltally.operators.boundary import ring_checks

    square = [(100.0, 100.0), (110.0, 100.0), (110.0, 110.0), (100.0, 110.0)]
    rows = [(1, 1, False, square), (1, 2, False, [*square, square[0]]), (2, 1, False, [])]
    rings = spark.createDataFrame(rows, "part_id int, ring_id int, is_hole boolean, ring array<struct<x:double,y:double>>")
    found = {(r.part_id, r.ring_id): (r.area_m2, r.n_vertices, r.valid) for r in ring_checks(rings).collect()}
    assert found == {(1, 1): (100.0, 4, False), (1, 2): (100.0, 4, True), (2, 1): (0.0, 0, False)}
