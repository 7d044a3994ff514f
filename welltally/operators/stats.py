"""Timeliness statistics per region and snapshot, and what the report draws from them.

Shares and means are rounded half-even (``bround``), the rule the report's
tables follow. A region's active-well count is the number of distinct registry
numbers among its active rows, with every unmatched row counting as one value
together; the overdue and graded counts are row counts, so a share can exceed
100 and is never clamped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.operators.regions import attach_rank

# Validation older than this many months is overdue (strictly greater).
TARGET_MONTHS = 7

REGION_STATS_COLUMNS = [
    "region",
    "report_date",
    "region_rank",
    "n_active",
    "n_overdue",
    "months_avg",
    "months_sd",
    "months_total",
    "n_graded",
    "pct_overdue",
    "pct_graded",
]
NETWORK_STATS_COLUMNS = ["report_date", "n_active", "n_overdue", "months_avg", "pct_graded", "pct_overdue"]


def share(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """numerator / denominator * 100, rounded half-even."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.bround(F.try_divide(n.cast("double"), d) * 100, digits)


def overdue_colour(months: Column | str, target: float = TARGET_MONTHS) -> Column:
    """'red' when older than the target, 'cyan' when not, NULL when unknown."""
    m = F.col(months) if isinstance(months, str) else months
    return F.when(m > target, F.lit("red")).when(m <= target, F.lit("cyan"))


def active_rows(located: DataFrame) -> DataFrame:
    return located.where(F.col("inactive") == "N")


def region_stats(
    located: DataFrame,
    levels: DataFrame,
    target: float = TARGET_MONTHS,
    count_column: str = "obs_number",
) -> DataFrame:
    """One row per (region, snapshot) with at least one active row.

    ``count_column`` is what distinct active wells are counted by. Wrapping it
    in a struct makes NULL one countable value. Spark plans the single
    distinct aggregate in two levels (first by group and number, then by
    group), so a large region is combined map-side rather than in one task.
    """
    m = F.col("months_since")
    agg = (
        active_rows(located)
        .groupBy("region", "report_date")
        .agg(
            F.count_distinct(F.struct(F.col(count_column))).alias("n_active"),
            F.count_if(m > target).alias("n_overdue"),
            F.bround(F.avg(m), 1).alias("months_avg"),
            F.bround(F.stddev_samp(m), 1).alias("months_sd"),
            F.bround(F.coalesce(F.sum(m), F.lit(0.0)), 1).alias("months_total"),
            F.bround(F.coalesce(F.sum("graded"), F.lit(0.0)), 0).cast("bigint").alias("n_graded"),
        )
        .withColumns(
            {
                "pct_overdue": share("n_overdue", "n_active", 1),
                "pct_graded": share("n_graded", "n_active", 1),
            }
        )
    )
    return attach_rank(agg, levels).select(*REGION_STATS_COLUMNS)


def _mean_of_tenths(c: str, digits: int) -> Column:
    """Mean of values held to one decimal, rounded half-even to ``digits``.

    The values are summed as whole tenths, so the result does not depend on
    the order in which partial sums meet, and exact ties round to even.
    """
    tenths = F.sum(F.round(F.col(c) * 10).cast("bigint"))
    n = F.count(c)
    scale = 10 ** (1 - digits)
    return F.bround(tenths.cast("double") / (n * scale), 0) / (10**digits)


def network_stats(stats: DataFrame) -> DataFrame:
    """Per snapshot, re-aggregated from the regional rows (all regions, unknown
    and NULL ones too): summed counts, unweighted means of the regional mean
    age (1 decimal) and graded share (whole percent), overdue share recomputed
    from the sums. A well counted in two regions counts twice."""
    return (
        stats.groupBy("report_date")
        .agg(
            F.sum("n_active").alias("n_active"),
            F.sum("n_overdue").alias("n_overdue"),
            _mean_of_tenths("months_avg", 1).alias("months_avg"),
            _mean_of_tenths("pct_graded", 0).alias("pct_graded"),
        )
        .withColumn("pct_overdue", share("n_overdue", "n_active", 0))
        .select(*NETWORK_STATS_COLUMNS)
    )


def latest_date(stats: DataFrame) -> DataFrame:
    """One row: the newest snapshot with an active well (NULL if none)."""
    return stats.agg(F.max("report_date").alias("latest_date"))


def at_latest(df: DataFrame, stats: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Rows of ``df`` at the newest snapshot of ``stats``, via a one-row
    broadcast join instead of collecting the date to the driver."""
    newest = F.broadcast(latest_date(stats))
    return df.join(newest, F.col(date_col) == F.col("latest_date"), "left_semi")


def latest_status(located: DataFrame, stats: DataFrame, target: float = TARGET_MONTHS) -> DataFrame:
    """Active located rows of the newest snapshot, coloured by overdue status."""
    rows = at_latest(active_rows(located), stats)
    return rows.withColumn("map_colour", overdue_colour("months_since", target))


def latest_region_table(stats: DataFrame) -> DataFrame:
    return at_latest(stats, stats)


def active_trend(stats: DataFrame) -> DataFrame:
    return stats.groupBy("report_date").agg(F.sum("n_active").alias("n_active"))


def region_target_trend(stats: DataFrame) -> DataFrame:
    """On-target share per region and snapshot, in report order (rank, NULL
    last, then region, then date)."""
    order = [F.asc_nulls_last("region_rank"), F.asc_nulls_last("region"), F.asc("report_date")]
    out = stats.select(
        "region",
        "region_rank",
        "report_date",
        (F.lit(100.0) - F.col("pct_overdue")).alias("pct_on_target"),
        "n_active",
    )
    return out.orderBy(*order)


def network_target_trend(net: DataFrame) -> DataFrame:
    return net.select("report_date", (F.lit(100.0) - F.col("pct_overdue")).alias("pct_on_target"), "n_active")


def network_age_trend(net: DataFrame, target: float = TARGET_MONTHS) -> DataFrame:
    return net.select(
        "report_date",
        "months_avg",
        F.bround("months_avg", 0).cast("bigint").alias("months_label"),
        F.lit(float(target)).alias("target"),
    )


def graded_trend(stats: DataFrame, after_year: int = 2019) -> DataFrame:
    """Regional graded shares for snapshots in years after ``after_year``."""
    start = F.make_date(F.lit(after_year + 1), F.lit(1), F.lit(1))
    return stats.where(F.col("report_date") >= start).select(
        "region", "region_rank", "report_date", F.year("report_date").alias("year"), "pct_graded", "n_graded"
    )


def region_age_trend(stats: DataFrame, target: float = TARGET_MONTHS) -> DataFrame:
    m = F.col("months_avg")
    return stats.select(
        "region",
        "report_date",
        "months_avg",
        F.lit(float(target)).alias("target"),
        F.when(m > target, F.lit(True)).when(m <= target, F.lit(False)).alias("over_target"),
    )


def spread_between_regions(stats: DataFrame) -> DataFrame:
    """Per snapshot, sample standard deviation of the regional mean ages."""
    return stats.groupBy("report_date").agg(
        F.count("months_avg").alias("n_regions"),
        F.bround(F.stddev_samp("months_avg"), 1).alias("months_avg_sd"),
    )


def region_series(stats: DataFrame) -> DataFrame:
    """On-target share and active count per region and snapshot."""
    return stats.select(
        "region", "report_date", (F.lit(100.0) - F.col("pct_overdue")).alias("pct_on_target"), "n_active"
    )


def approx_active_wells(located: DataFrame, relative_error: float = 0.004) -> DataFrame:
    """HyperLogLog estimate of distinct registry numbers per region and snapshot.

    NULL numbers count as one value, as in the exact statistic: the sketch
    ignores NULLs, so one is added where any is present.
    """
    has_null = F.max(F.when(F.col("obs_number").isNull(), 1).otherwise(0))
    return (
        active_rows(located)
        .groupBy("region", "report_date")
        .agg(
            (F.approx_count_distinct("obs_number", relative_error) + has_null).cast("bigint").alias("n_active_approx"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def well_status_history(located: DataFrame, target: float = TARGET_MONTHS) -> DataFrame:
    """Per active registered well, snapshot and region: its oldest recorded age
    and whether that is overdue."""
    return (
        active_rows(located)
        .where(F.col("obs_number").isNotNull())
        .groupBy("obs_number", "report_date", "region")
        .agg(F.max("months_since").alias("months_since"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("status", overdue_colour("months_since", target))
        .select("obs_number", "report_date", "region", "months_since", "status", "n_rows")
    )
