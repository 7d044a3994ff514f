"""Past reports rerun with the registry of their day and with today's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.functions.text import clean_text, parse_decimal
from welltally.operators.layouts import written_out
from welltally.operators.locate import locate_observations
from welltally.operators.observations import count_column
from welltally.operators.registry_history import with_corrected_numbers
from welltally.operators.stats import TARGET_MONTHS, region_stats
from welltally.session import broadcast_if_small

COMPARED = ["n_active", "n_overdue", "months_avg", "pct_overdue"]


def extracts_as_registry(extracts: DataFrame, patches: DataFrame) -> DataFrame:
    """Network wells of every extract with corrected numbers, as the loaded registry has them."""
    corrected = with_corrected_numbers(extracts, patches).where(F.col("obs_number").isNotNull())
    return corrected.withColumn("obs_number_value", parse_decimal(clean_text("obs_number")))


def revised_statistics(
    observations: DataFrame, registry: DataFrame, aliases: DataFrame, levels: DataFrame, target: float = TARGET_MONTHS
) -> DataFrame:
    """Regional figures per snapshot as the registry of that day gives them
    (``_then``) and as the newest one does (``_now``), and whether they differ.

    The registry of a report's day is the first extract made on or after it,
    or the newest one where there is none yet.
    """
    days = registry.select("extract_date").distinct()
    newest = days.agg(F.max("extract_date")).scalar()
    dates = observations.select("report_date").distinct()
    # Snapshots and extracts are a few rows each.
    calendar = (
        dates.join(broadcast_if_small(days), F.col("extract_date") >= F.col("report_date"), "left")
        .groupBy("report_date")
        .agg(F.min("extract_date").alias("on_or_after"))
        .select("report_date", F.coalesce("on_or_after", newest).alias("then_extract"), newest.alias("newest"))
    )
    dated = observations.join(F.broadcast(calendar), "report_date")

    def figures(extract: str, suffix: str) -> DataFrame:
        rows = dated.withColumn("extract_date", F.col(extract))
        located = locate_observations(rows, registry, aliases, "extract_date")
        located = written_out(located) if count_column(located) else located
        stats = region_stats(located, levels, target)
        return stats.select(F.col("region").alias(f"region{suffix}"), F.col("report_date").alias(f"date{suffix}"), *[F.col(c).alias(c + suffix) for c in COMPARED])

    same_group = F.col("region_then").eqNullSafe(F.col("region_now")) & (F.col("date_then") == F.col("date_now"))
    both = figures("then_extract", "_then").join(figures("newest", "_now"), same_group)
    changed = F.lit(False)
    for c in COMPARED:
        changed = changed | ~F.col(f"{c}_then").eqNullSafe(F.col(f"{c}_now"))
    pairs = [f"{c}{suffix}" for c in COMPARED for suffix in ("_then", "_now")]
    return both.join(F.broadcast(calendar), F.col("date_then") == F.col("report_date")).select(
        F.col("region_then").alias("region"), "report_date", "then_extract", *pairs, changed.alias("changed")
    )
