"""Planar geometry and map projection as column arithmetic.

Positions are ``struct<x:double,y:double>`` in projected metres: the Albers
equal-area conic on the GRS80 ellipsoid with standard parallels 50 and
58.5 degrees north, origin 45 N 126 W, false easting 1,000,000 m and false
northing 0. The forward and inverse formulas follow Snyder, "Map
Projections: A Working Manual" (1987), using the authalic-latitude series
for the inverse so no iteration is needed. Rings are arrays of positions,
closed (last vertex equals the first).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from welltally.functions.text import col_of


@dataclass(frozen=True)
class AlbersSpec:
    """Parameters of an ellipsoidal Albers equal-area conic projection."""

    semi_major: float = 6378137.0
    inverse_flattening: float = 298.257222101
    parallel_1: float = 50.0
    parallel_2: float = 58.5
    origin_lat: float = 45.0
    origin_lon: float = -126.0
    false_easting: float = 1_000_000.0
    false_northing: float = 0.0

    @property
    def e2(self) -> float:
        f = 1.0 / self.inverse_flattening
        return 2 * f - f * f

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def q_of(self, phi: float) -> float:
        e, e2, s = self.e, self.e2, math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, C, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.parallel_1, self.parallel_2, self.origin_lat))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self.q_of(p1), self.q_of(p2), self.q_of(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        rho0 = self.semi_major * math.sqrt(c - n * q0) / n
        return n, c, rho0


PROVINCIAL_ALBERS = AlbersSpec()


def _q_col(phi: Column, spec: AlbersSpec) -> Column:
    e, e2 = spec.e, spec.e2
    s = F.sin(phi)
    return F.lit(1 - e2) * (
        s / (F.lit(1.0) - F.lit(e2) * s * s)
        - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
    )


def lonlat_to_xy(lon: Column | str, lat: Column | str, spec: AlbersSpec = PROVINCIAL_ALBERS) -> Column:
    """Degrees to a projected ``struct<x,y>``; NULL when either input is NULL."""
    lon, lat = col_of(lon), col_of(lat)
    n, c, rho0 = spec.constants
    a = spec.semi_major
    rho = F.lit(a / n) * F.sqrt(F.lit(c) - F.lit(n) * _q_col(F.radians(lat), spec))
    theta = F.lit(n) * F.radians(lon - F.lit(spec.origin_lon))
    x = F.lit(spec.false_easting) + rho * F.sin(theta)
    y = F.lit(spec.false_northing + rho0) - rho * F.cos(theta)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def xy_to_lonlat(x: Column | str, y: Column | str, spec: AlbersSpec = PROVINCIAL_ALBERS) -> Column:
    """Projected metres to ``struct<lon,lat>`` in degrees; NULL when x or y is NULL."""
    x, y = col_of(x), col_of(y)
    n, c, rho0 = spec.constants
    a, e2 = spec.semi_major, spec.e2
    dx = x - F.lit(spec.false_easting)
    dy = F.lit(rho0) - (y - F.lit(spec.false_northing))
    rho = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    q = (F.lit(c) - rho * rho * F.lit(n * n / (a * a))) / F.lit(n)
    qp = spec.q_of(math.pi / 2)
    ratio = F.least(F.greatest(q / F.lit(qp), F.lit(-1.0)), F.lit(1.0))
    beta = F.asin(ratio)
    e4, e6 = e2 * e2, e2 * e2 * e2
    phi = (
        beta
        + F.lit(e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(beta * 2)
        + F.lit(23 * e4 / 360 + 251 * e6 / 3780) * F.sin(beta * 4)
        + F.lit(761 * e6 / 45360) * F.sin(beta * 6)
    )
    lon = F.lit(spec.origin_lon) + F.degrees(theta / F.lit(n))
    return F.when(
        x.isNotNull() & y.isNotNull(),
        F.struct(lon.alias("lon"), F.degrees(phi).alias("lat")),
    )


def ring_to_lonlat(ring: Column | str, spec: AlbersSpec = PROVINCIAL_ALBERS) -> Column:
    """Reproject every vertex of a ring, inside the JVM."""
    return F.transform(col_of(ring), lambda p: xy_to_lonlat(p["x"], p["y"], spec))


def ring_signed_area(ring: Column | str) -> Column:
    """Shoelace area of a ring (positive when counter-clockwise). The edge from
    the last vertex back to the first counts, so an unclosed ring has the area
    of the closed one; an empty ring has none."""
    r = col_of(ring)
    tails = F.concat(F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0))), F.slice(r, 1, 1))
    terms = F.zip_with(r, tails, lambda a, b: a["x"] * b["y"] - b["x"] * a["y"])
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v) / 2


def ring_is_closed(ring: Column | str) -> Column:
    r = col_of(ring)
    first, last = F.try_element_at(r, F.lit(1)), F.try_element_at(r, F.lit(-1))
    return F.coalesce((first["x"] == last["x"]) & (first["y"] == last["y"]), F.lit(False))


def planar_distance(a: Column | str, b: Column | str) -> Column:
    a, b = col_of(a), col_of(b)
    return F.sqrt((a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2)


def has_position(geom: Column | str) -> Column:
    g = col_of(geom)
    return g.isNotNull() & g["x"].isNotNull() & g["y"].isNotNull()
