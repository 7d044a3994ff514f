"""The key sheet: which region and location each well number belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.functions.text import clean_text, parse_well_id
from welltally.operators.regions import apply_aliases


def scan_well_keys(well_keys: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per key-sheet row (the header-like row too): trimmed text,
    parsed well number and canonical region. Repeated wells are kept."""
    cleaned = well_keys.select(
        "row_no",
        clean_text("region").alias("region"),
        parse_well_id(clean_text("well_id")).alias("well_id"),
        clean_text("location").alias("location"),
    )
    return apply_aliases(cleaned, aliases, "region").select("row_no", "region", "well_id", "location")


def key_regions_by_id(well_keys: DataFrame) -> DataFrame:
    """Distinct (well number, region as typed) pairs of the key sheet, with
    the first key row giving each pair.

    Matching a sheet row to every key row with its number and then merging
    identical results gives one row per distinct region, so collapsing the
    key first gives the same rows while bounding the fan-out by the number
    of regions a number is listed under, not by how often it is listed.
    """
    return (
        well_keys.select(
            parse_well_id(clean_text("well_id")).alias("well_id"),
            clean_text("region").alias("region"),
            "row_no",
        )
        .groupBy("well_id", "region")
        .agg(F.min("row_no").alias("key_row"))
    )


def well_key_conflicts(keys: DataFrame) -> DataFrame:
    """Wells listed with two or more distinct regions or locations."""
    return (
        keys.where(F.col("well_id").isNotNull())
        .groupBy("well_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("region")).alias("regions"),
            F.array_sort(F.collect_set("location")).alias("locations"),
        )
        .where((F.size("regions") > 1) | (F.size("locations") > 1))
        .select("well_id", "n_rows", "regions", "locations")
    )
