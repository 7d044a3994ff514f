"""Audits of the report's inputs and intermediate tables.

Each audit is a grouped aggregate that combines map-side before its shuffle;
none collects a group into one task beyond the small sets it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltally.functions.dates import month_label, year_label
from welltally.functions.geo import has_position
from welltally.functions.text import clean_text, grade_value, is_decimal_text, parse_decimal, parse_well_id
from welltally.operators.regions import FROM_LOOKUP, FROM_SITE, GIVEN


def audit_row_counts(stacked: DataFrame) -> DataFrame:
    """Rows per snapshot and region; NULL region is its own group."""
    return stacked.groupBy("report_date", "region").agg(F.count(F.lit(1)).alias("n_rows"))


def region_counts_after_imputation(resolved: DataFrame) -> DataFrame:
    """Rows per snapshot and region once missing regions are filled, and how
    many of them each step gave their region. Regions are counted as typed,
    so ``n_given`` is the count before filling."""
    source = F.col("region_source")
    return resolved.groupBy("report_date", F.col("region_out").alias("region")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(source == GIVEN).alias("n_given"),
        F.count_if(source == FROM_LOOKUP).alias("n_from_lookup"),
        F.count_if(source == FROM_SITE).alias("n_from_site"),
    )


def audit_duplicates(located: DataFrame) -> DataFrame:
    """(well, snapshot) pairs with more than one located row, and their
    distinct positions sorted by x then y. Nothing is removed."""
    return (
        located.groupBy("well_id", "report_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("geom")).alias("positions"),
        )
        .where(F.col("n_rows") > 1)
        .select("well_id", "report_date", "n_rows", F.size("positions").cast("bigint").alias("n_positions"), "positions")
    )


def audit_completeness(observations: DataFrame) -> DataFrame:
    """Per snapshot: rows, inactive rows, rows with and without a region, rows without a location."""
    return observations.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("inactive") == "Y").alias("n_inactive"),
        F.count_if(F.col("region").isNotNull()).alias("n_with_region"),
        F.count_if(F.col("region").isNull()).alias("n_without_region"),
        F.count_if(F.col("location").isNull()).alias("n_no_location"),
    )


def unmatched_observations(located: DataFrame) -> DataFrame:
    """Observed wells with a number but no registry entry, per snapshot and region."""
    return (
        located.where(F.col("well_id").isNotNull() & F.col("obs_number").isNull())
        .groupBy("report_date", "region", "well_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.when(F.max(F.col("inactive") == "Y"), F.lit("Y")).otherwise(F.lit("N")).alias("inactive"),
        )
    )


def grade_code_counts(ingested: DataFrame) -> DataFrame:
    """How each typed grade reads, with its row count per snapshot (sheets with grades only)."""
    return (
        ingested.where(F.col("layout") != "legacy")
        .groupBy("report_date", "grade_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("report_date", "grade_code", grade_value("grade_code").alias("graded"), "n_rows")
    )


def future_validation_dates(observations: DataFrame) -> DataFrame:
    """Rows validated after their own snapshot date."""
    return observations.where(F.col("date_validated") > F.col("report_date")).select(
        "source_file",
        "sheet_seq",
        "row_no",
        "well_id",
        "report_date",
        "date_validated",
        F.datediff("date_validated", "report_date").alias("days_ahead"),
    )


def age_discrepancies(observations: DataFrame) -> DataFrame:
    """Rows whose recorded age differs from the age computed from their dates."""
    m, c = F.col("months_since"), F.col("months_computed")
    return observations.where(m.isNotNull() & F.col("date_validated").isNotNull() & (m != c)).select(
        "source_file",
        "sheet_seq",
        "row_no",
        "well_id",
        "report_date",
        "date_validated",
        "months_since",
        "months_computed",
        (m - c).alias("diff"),
    )


def snapshot_calendar(manifest: DataFrame) -> DataFrame:
    """Snapshot dates in order with axis labels. The manifest has one row per
    snapshot sheet, a fixed handful, so ordering it in one partition is fine."""
    dates = manifest.select("report_date").distinct()
    position = F.row_number().over(Window.orderBy("report_date"))
    return dates.select(
        "report_date",
        position.cast("int").alias("position"),
        month_label("report_date").alias("month_label"),
        year_label("report_date").alias("year_label"),
    )


def parse_well_ids(snapshot_rows: DataFrame, well_keys: DataFrame) -> DataFrame:
    """Every distinct typed well number (trimmed; empty is NULL) over sheets
    and key sheet, how it reads, and how many rows carry it."""
    texts = snapshot_rows.select(clean_text("well_id").alias("raw_id")).unionByName(
        well_keys.select(clean_text("well_id").alias("raw_id"))
    )
    return (
        texts.groupBy("raw_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("raw_id", parse_well_id("raw_id").alias("well_id"), "n_rows")
    )


def parse_numeric_text(ingested: DataFrame) -> DataFrame:
    """Per sheet of each file: typed ages and costs, how many could not be read
    as numbers, and the total of the readable costs."""
    age, cost = F.col("months_since"), F.col("initial_cost")
    return ingested.groupBy("source_file", "sheet_seq").agg(
        F.count(age).alias("n_age_text"),
        F.count_if(age.isNotNull() & ~is_decimal_text(age)).alias("n_age_bad"),
        F.count(cost).alias("n_cost_text"),
        F.count_if(cost.isNotNull() & ~is_decimal_text(cost)).alias("n_cost_bad"),
        F.sum(parse_decimal(cost)).alias("cost_total"),
    )


def office_issues(ingested: DataFrame, registry: DataFrame) -> DataFrame:
    """What field offices have to fix: one row per sheet row and issue.

    Rows with a well number or a site are checked for a missing or unreadable
    number, a number the registry lacks, a well listed twice in one snapshot,
    unreadable ages and costs, and validation dates after the snapshot.

    The two checks that look beyond the row are made once per well number and
    snapshot; only the numbers at fault are joined back, so a number on very
    many rows costs one small row per task.
    """
    checked = ingested.where(F.col("well_id").isNotNull() | F.col("location").isNotNull()).withColumn(
        "number", parse_well_id("well_id")
    )
    registered = registry.select(F.col("obs_number_value").alias("_registered")).where("_registered IS NOT NULL").distinct()
    wells = checked.where(F.col("number").isNotNull()).groupBy("report_date", "number").agg(F.count(F.lit(1)).alias("n"))
    faults = (
        wells.join(registered, F.col("number").cast("double") == F.col("_registered"), "left")
        .select("report_date", "number", (F.col("n") > 1).alias("repeated"), F.col("_registered").isNull().alias("unregistered"))
        .where(F.col("repeated") | F.col("unregistered"))
    )
    rows = checked.join(faults, ["report_date", "number"], "left")
    well, age, cost = F.col("well_id"), F.col("months_since"), F.col("initial_cost")
    checks = {
        "missing_id": (well.isNull(), F.lit(None).cast("string")),
        "bad_id": (well.isNotNull() & F.col("number").isNull(), well),
        "unregistered": (F.col("unregistered"), well),
        "repeated_well": (F.col("repeated"), well),
        "bad_age": (age.isNotNull() & ~is_decimal_text(age), age),
        "bad_cost": (cost.isNotNull() & ~is_decimal_text(cost), cost),
        "future_date": (F.col("date_validated") > F.col("report_date"), F.date_format("date_validated", "yyyy-MM-dd")),
    }
    found = [F.when(bad, F.struct(F.lit(issue).alias("issue"), value.alias("value"))) for issue, (bad, value) in checks.items()]
    return rows.select(
        "source_file", "sheet_seq", "row_no", F.explode(F.array_compact(F.array(*found))).alias("i"), "report_date", "location"
    ).select("source_file", "sheet_seq", "row_no", "i.issue", "report_date", "location", "i.value")


def distinct_sites(located: DataFrame) -> DataFrame:
    """Distinct exact well positions over all snapshots, with the regions labelling them."""
    return (
        located.where(has_position("geom"))
        .groupBy(F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
        .agg(F.array_sort(F.collect_set("region")).alias("regions"), F.count(F.lit(1)).alias("n_rows"))
    )
