"""One well-by-snapshot observation table from all sheet layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.functions.dates import elapsed_months
from welltally.functions.text import grade_value
from welltally.operators.layouts import N_ALIKE
from welltally.operators.regions import apply_aliases, impute_regions

OBSERVATION_COLUMNS = [
    "sheet_seq",
    "source_file",
    "row_no",
    "report_date",
    "well_id",
    "location",
    "region",
    "date_validated",
    "months_since",
    "months_computed",
    "initial_cost",
    "comment",
    "fte",
    "inactive",
    "graded",
]


def count_column(rows: DataFrame) -> list[str]:
    """The column that tells how many equal rows a row stands for, where there is one."""
    return [N_ALIKE] if N_ALIKE in rows.columns else []


def resolve_regions(
    stacked: DataFrame, location_regions: DataFrame, aliases: DataFrame, firsts: DataFrame | None = None
) -> DataFrame:
    """Missing regions from the site lookup, then from the first row at the
    same site; then the alias table. For audits, ``region_in`` and
    ``region_out`` keep the region before and after filling, both as typed,
    and ``region_source`` names the step that gave it."""
    resolved = impute_regions(stacked.withColumn("region_in", F.col("region")), location_regions, firsts)
    return apply_aliases(resolved.withColumn("region_out", F.col("region")), aliases, "region")


def inactive_flag() -> Column:
    """A well never validated counts as inactive, whatever its sheet says."""
    return F.when(F.col("date_validated").isNull(), F.lit("Y")).otherwise(F.lit("N"))


def to_observations(resolved: DataFrame) -> DataFrame:
    """Derived measures: recomputed age, inactive flag and grade value. Rows
    that stand for several keep their number."""
    return resolved.withColumns(
        {
            "months_computed": elapsed_months("date_validated", "report_date"),
            "inactive": inactive_flag(),
            "graded": grade_value("grade_code"),
        }
    ).select(*OBSERVATION_COLUMNS, *count_column(resolved))


def sheet_outcomes(ingested: DataFrame, observations: DataFrame) -> DataFrame:
    """Per sheet of each file: rows ingested, observation rows produced, and
    ingested rows that produced none (labels, subtotals, filler, bad ids)."""
    read = ingested.groupBy("source_file", "sheet_seq").agg(F.count(F.lit(1)).alias("n_rows_in"))
    produced = observations.groupBy("source_file", "sheet_seq").agg(
        F.count(F.lit(1)).alias("n_observations"), F.count_distinct("row_no").alias("n_rows_kept")
    )
    return (
        read.join(produced, ["source_file", "sheet_seq"], "left")
        .fillna(0, ["n_observations", "n_rows_kept"])
        .withColumn("n_rows_dropped", F.col("n_rows_in") - F.col("n_rows_kept"))
    )
