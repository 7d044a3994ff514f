"""Whitens embeddings: projects them on their strongest directions, each scaled
to unit variance.

The directions are found by Chebyshev-filtered subspace iteration. The
covariance matrix V of the vectors is never formed; a pass over the table gives
V Q for a narrow block Q. A filter is a polynomial of V, applied by a three-term
recurrence of such passes, which shrinks all directions with eigenvalues in the
unwanted range. QR and Rayleigh-Ritz then take the best directions from the
block, until one more pass certifies them: V q differs from e q by rounding only.

Entries are put on a grid of whole numbers first, so sums over the table are exact.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Directions carried along beside the wanted ones; more of them mean fewer passes.
SPARE = 24
DEGREE = 12
PROBE_STEPS = 12
MAX_FILTERS = 60
TOLERANCE = 1e-14  # of the largest eigenvalue


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(_id, x) of the vectors on the grid, without those that are null or have
    null or non-finite entries."""
    v = F.col(vector_col)
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    on_grid = F.transform(v, lambda c: F.floor(F.lit(float(SCALE)) * c.cast("double")) + SHIFT)
    return vectors.where(v.isNotNull() & ~bad).select(F.col(id_col).alias("_id"), on_grid.alias("x"))


def matrix(column: pa.ListArray, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


class Centre:
    """Subtracts the mean of n vectors with sums ``total``. The mean is kept as
    whole and broken part, so that centred entries lose no digits."""

    def __init__(self, n: int, total: list[int]):
        self.whole = np.array([s // n for s in total], np.int64)
        self.rest = np.array([s % n / n for s in total])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest


class Passes:
    """``V @ q`` for a table of n vectors, one Spark job each."""

    def __init__(self, table: DataFrame, n: int, centre: Centre):
        self.table, self.n, self.centre, self.count = table, n, centre, 0

    def __call__(self, q: np.ndarray) -> np.ndarray:
        d, k, centred = *q.shape, self.centre

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((d, k))
            for batch in batches:
                y = centred(matrix(batch.column(0), d))
                total += y.T @ (y @ q)
            columns = [pa.array(np.arange(d)), *(pa.array(total[:, j]) for j in range(k))]
            yield pa.RecordBatch.from_arrays(columns, ["row", *(f"q{j}" for j in range(k))])

        names = [f"q{j}" for j in range(k)]
        parts = self.table.select("x").mapInArrow(partial, "row long, " + ", ".join(f"{c} double" for c in names))
        rows = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).collect()  # one row per dimension
        self.count += 1
        out = np.empty((d, k))
        for r in rows:
            out[r[0]] = r[1:]
        return out / self.n


def spectrum_bounds(times_v: Callable[[np.ndarray], np.ndarray], d: int, rng: np.random.Generator) -> tuple[float, float]:
    """Bounds of V's eigenvalues from a few Lanczos steps."""
    basis, alpha, beta = [], [], []
    q = rng.normal(size=(d, 1))
    q /= np.linalg.norm(q)
    for _ in range(min(PROBE_STEPS, d)):
        basis.append(q)
        w = times_v(q)
        alpha.append(float((q.T @ w).item()))
        for _ in range(2):
            for b in basis:
                w = w - b * (b.T @ w)
        beta.append(float(np.linalg.norm(w)))
        if beta[-1] <= 1e-12 * max(map(abs, alpha)):
            beta[-1] = 0.0
            break
        q = w / beta[-1]
    ritz = np.linalg.eigvalsh(np.diag(alpha) + np.diag(beta[:-1], 1) + np.diag(beta[:-1], -1))
    return max(ritz[0] - beta[-1] / 4, 0.0), ritz[-1] + beta[-1]


def chebyshev_filter(
    times_v: Callable[[np.ndarray], np.ndarray], q: np.ndarray, low: float, high: float, top: float, degree: int = DEGREE
) -> np.ndarray:
    """The Chebyshev polynomial that is small on [low, high], applied to ``q``
    and scaled to about one at ``top``."""
    centre, half = (high + low) / 2, (high - low) / 2
    sigma = first = half / (top - centre)
    before, now = q, (times_v(q) - centre * q) * (sigma / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - sigma)
        now, before = 2 * (following / half) * (times_v(now) - centre * now) - sigma * following * before, now
        sigma = following
    return now


def principal_directions(times_v: Callable[[np.ndarray], np.ndarray], d: int, n_components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(e, Q, V Q): the largest eigenvalues of V in falling order and their unit
    vectors, certified by a last product with V."""
    k, rng = min(d, n_components + SPARE), np.random.default_rng(0)
    q = np.linalg.qr(rng.normal(size=(d, k)))[0]
    low, top = spectrum_bounds(times_v, d, rng) if k < d else (0.0, 0.0)
    best = np.inf
    for _ in range(MAX_FILTERS):
        vq = times_v(q)
        e, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        order = np.argsort(-e)
        e, q, vq = e[order], q @ turn[:, order], vq @ turn[:, order]
        errors = np.linalg.norm(vq - q * e, axis=0)[:n_components]
        worst = errors.max() / max(e[0], 1e-300)
        logger.info("largest residual %.2g of the largest eigenvalue", worst)
        # Certified, or as near as rounding lets it come.
        if k == d or worst <= TOLERANCE or (worst < 1e-12 and worst > best / 2):
            break
        best = min(best, worst)
        high = max(e[-1], low + 1e-9 * max(top, e[0]))
        q = np.linalg.qr(chebyshev_filter(times_v, q, low, high, max(e[0], high * (1 + 1e-9))))[0]
    else:
        raise RuntimeError(f"directions are not certified after {MAX_FILTERS} filters: residual {worst:.2g}")
    return e[:n_components], q[:, :n_components], vq[:, :n_components]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_components: int = COMPONENTS) -> DataFrame:
    """Every usable vector on every component: id, ``component`` (from 1, by
    falling variance), ``n`` (number of vectors), ``deviation`` (exact squared
    distance of n times the vector from the sums of all), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest entry by which the covariance of the whitened
    values differs from the identity).

    Vectors that are null or have null or non-finite entries are left out; so
    are those of another length than most, with a warning. Repeated rows count
    as often as they occur. Directions without variance give no component: a
    table of equal vectors, or an empty one, gives no rows.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    table = usable(vectors, id_col, vector_col)
    lengths = table.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").collect()
    if not lengths or lengths[0].d == 0:
        return spark.createDataFrame([], schema)
    if len(lengths) > 1:
        logger.warning("vectors of other lengths than %d are left out: %s", lengths[0].d, lengths[1:])
    d, n = lengths[0].d, lengths[0]["count"]
    # Read by every pass; lost blocks are made again from the table.
    table = table.where(F.size("x") == d).persist(StorageLevel.MEMORY_AND_DISK)
    summed = table.select(F.posexplode("x").alias("i", "c")).groupBy("i")
    rows = summed.agg(F.sum(F.col("c").cast("decimal(28,0)")).alias("s"), F.sum(F.col("c").cast("decimal(28,0)") * F.col("c").cast("decimal(9,0)")).alias("ss"))
    sums = {r.i: (int(r.s), int(r.ss)) for r in rows.collect()}  # one row per dimension
    total = [sums[i][0] for i in range(d)]
    trace = sum(n * ss - s * s for s, ss in sums.values()) / n**2
    if not trace:
        return spark.createDataFrame([], schema)

    centred = Centre(n, total)
    passes = Passes(table, n, centred)
    e, q, vq = principal_directions(passes, d, n_components)
    real = e > 1e-12 * e[0]
    e, q, vq = e[real], q[:, real], vq[:, real]
    error = float(np.abs((q.T @ vq) / np.sqrt(np.outer(e, e)) - np.eye(len(e))).max())
    logger.info("%d directions after %d passes, identity error %.2g", len(e), passes.count, error)
    weights, share = q / np.sqrt(e), e / trace
    exact_total = np.array(total, object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(e)
        for batch in batches:
            x = matrix(batch.column(1), d)
            # Whole numbers of any size: n times an entry may outgrow 64 bits.
            small = n * (int(np.abs(x - centred.whole).max(initial=0)) + 1) < 1 << 31 and d < 1 << 31 and n < 1 << 40
            far = n * (x - centred.whole) - np.array([s % n for s in total]) if small else n * x.astype(object) - exact_total
            wide = far.astype(object) if not small or float(np.square(far.astype(float)).sum(axis=1).max(initial=0)) > 2**62 else far
            squares = [Decimal(int(s)) for s in (wide * wide).sum(axis=1)]
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), n)),
                    pa.array(squares, pa.decimal128(38, 0)).take(pa.array(rows)),
                    pa.array((centred(x) @ weights).ravel()),
                    pa.array(np.tile(share, len(x))),
                    pa.array(np.full(len(rows), error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return table.mapInArrow(project, schema)
