"""Exact and approximate order statistics per group.

The exact quantiles are linear interpolations between order statistics at
position (n - 1) p (Hyndman and Fan's type 7). Rather than buffering every
value of a group in one task, rows are first counted per distinct value (an
aggregate that combines map-side), and a running count over the sorted
distinct values locates the two order statistics each quantile needs. Memory
per task is bounded by the distinct values of a group, and the sort behind
the running count spills to disk when it must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIVE_NUMBER = (("age_min", 0.0), ("age_q1", 0.25), ("age_median", 0.5), ("age_q3", 0.75), ("age_max", 1.0))


def exact_quantiles(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[tuple[str, float]]
) -> DataFrame:
    """One row per group with a column per (name, p): the type-7 quantile of
    the non-NULL values of ``value_col``. Repeated values each count."""
    groups = list(group_cols)
    counts = rows.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_k"))
    upto = Window.partitionBy(*groups).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    ranked = counts.withColumns({"_end": F.sum("_k").over(upto), "_n": F.sum("_k").over(whole)})
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_k"))

    def covers(rank):
        # 0-based rank r falls on this distinct value when start <= r < end.
        return (F.col("_start") <= rank) & (rank < F.col("_end"))

    picks = []
    for name, p in probs:
        h = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        picks += [
            F.max(F.when(covers(lo), F.col(value_col))).alias(f"_{name}_lo"),
            F.max(F.when(covers(hi), F.col(value_col))).alias(f"_{name}_hi"),
            F.max(h - lo).alias(f"_{name}_frac"),
        ]
    agg = ranked.groupBy(*groups).agg(*picks)
    out = []
    for name, _ in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo + frac * (hi - lo)).alias(name))
    return agg.select(*groups, *out)


def five_number_summary(rows: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Minimum, quartiles and maximum per group."""
    return exact_quantiles(rows, group_cols, value_col, FIVE_NUMBER)


def approx_five_number_summary(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, accuracy: int = 10000
) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch (rank error at most
    n / ``accuracy``, each a value present in the group); exact extremes."""
    v = F.col(value_col)
    sketch = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        rows.where(v.isNotNull())
        .groupBy(*group_cols)
        .agg(F.min(v).alias("age_min"), sketch.alias("_q"), F.max(v).alias("age_max"))
        .select(
            *group_cols,
            "age_min",
            F.col("_q")[0].alias("age_q1"),
            F.col("_q")[1].alias("age_median"),
            F.col("_q")[2].alias("age_q3"),
            "age_max",
        )
    )


def group_extremes(rows: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows whose value equals their group's minimum or maximum, ties included.

    Extremes come from a grouped aggregate (partial before the shuffle) joined
    back on the group, not from a window that would put a whole group in one
    task. ``extreme`` is 'min', 'max', or 'both' when they are equal.
    """
    groups = list(group_cols)
    v = F.col(value_col)
    present = rows.where(v.isNotNull())
    bounds = present.groupBy(*groups).agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
    renamed = bounds.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_min", "_max")
    cond = None
    for g in groups:
        c = F.col(g).eqNullSafe(F.col(f"_g_{g}"))
        cond = c if cond is None else cond & c
    joined = present.join(renamed, cond, "inner").where((v == F.col("_min")) | (v == F.col("_max")))
    extreme = (
        F.when(F.col("_min") == F.col("_max"), F.lit("both"))
        .when(v == F.col("_min"), F.lit("min"))
        .otherwise(F.lit("max"))
    )
    return joined.withColumn("extreme", extreme).drop("_min", "_max", *[f"_g_{g}" for g in groups])
