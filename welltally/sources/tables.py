"""Readers for the report's raw inputs.

Every input is a Parquet table named after what it holds, in one folder.
Schemas are declared, not inferred, so a drifting file fails loudly instead of
silently changing a column's type, and Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    # One row per sheet row of every submitted workbook.
    "snapshot_rows": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("sheet_seq", T.IntegerType()),
            T.StructField("row_no", T.LongType()),
            T.StructField("region", T.StringType()),
            T.StructField("grade_code", T.StringType()),
            T.StructField("fte", T.StringType()),
            T.StructField("inactive", T.StringType()),
            T.StructField("well_id", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("date_validated", T.DateType()),
            T.StructField("months_since", T.StringType()),
            T.StructField("initial_cost", T.StringType()),
            T.StructField("comment", T.StringType()),
        ]
    ),
    # One row per snapshot sheet: its date, layout and age unit.
    "snapshot_manifest": T.StructType(
        [
            T.StructField("sheet_seq", T.IntegerType()),
            T.StructField("sheet", T.StringType()),
            T.StructField("cell_range", T.StringType()),
            T.StructField("report_date", T.DateType()),
            T.StructField("layout", T.StringType()),
            T.StructField("age_unit", T.StringType()),
        ]
    ),
    # The key sheet: region and location of each well, not unique per well.
    "well_keys": T.StructType(
        [
            T.StructField("row_no", T.LongType()),
            T.StructField("region", T.StringType()),
            T.StructField("well_id", T.StringType()),
            T.StructField("location", T.StringType()),
        ]
    ),
    "well_registry": T.StructType(
        [
            T.StructField("sys_id", T.LongType()),
            T.StructField("tag", T.LongType()),
            T.StructField("obs_number", T.StringType()),
            T.StructField("details_url", T.StringType()),
            T.StructField("geom", POINT),
        ]
    ),
    # The registry as extracted on several days.
    "registry_extracts": T.StructType(
        [
            T.StructField("extract_date", T.DateType()),
            T.StructField("sys_id", T.LongType()),
            T.StructField("tag", T.LongType()),
            T.StructField("obs_number", T.StringType()),
            T.StructField("geom", POINT),
        ]
    ),
    "registry_patches": T.StructType(
        [T.StructField("sys_id", T.LongType()), T.StructField("obs_number", T.StringType())]
    ),
    "well_lonlat": T.StructType(
        [
            T.StructField("obswellcode", T.StringType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
        ]
    ),
    "location_regions": T.StructType(
        [T.StructField("location", T.StringType()), T.StructField("region", T.StringType())]
    ),
    "region_aliases": T.StructType(
        [T.StructField("alias", T.StringType()), T.StructField("region", T.StringType())]
    ),
    "region_levels": T.StructType(
        [T.StructField("region", T.StringType()), T.StructField("rank", T.IntegerType())]
    ),
    "boundary_rings": T.StructType(
        [
            T.StructField("part_id", T.IntegerType()),
            T.StructField("ring_id", T.IntegerType()),
            T.StructField("is_hole", T.BooleanType()),
            T.StructField("ring", T.ArrayType(POINT)),
        ]
    ),
}

def table_path(data_dir: str, name: str) -> str:
    """Path of a table: ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class ReportInputs:
    """The raw inputs of one report run, read lazily from ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def snapshot_rows(self) -> DataFrame:
        return self.table("snapshot_rows")

    @property
    def manifest(self) -> DataFrame:
        return self.table("snapshot_manifest")

    @property
    def well_keys(self) -> DataFrame:
        return self.table("well_keys")

    @property
    def registry(self) -> DataFrame:
        return self.table("well_registry")

    @property
    def registry_extracts(self) -> DataFrame:
        return self.table("registry_extracts")

    @property
    def patches(self) -> DataFrame:
        return self.table("registry_patches")

    @property
    def point_list(self) -> DataFrame:
        return self.table("well_lonlat")

    @property
    def location_regions(self) -> DataFrame:
        return self.table("location_regions")

    @property
    def aliases(self) -> DataFrame:
        return self.table("region_aliases")

    @property
    def levels(self) -> DataFrame:
        return self.table("region_levels")

    @property
    def boundary(self) -> DataFrame:
        return self.table("boundary_rings")
