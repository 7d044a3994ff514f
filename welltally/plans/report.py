"""The report's pipeline as one lazily built set of DataFrames.

``Report`` wires the operators together from the raw inputs of one folder.
Nothing runs until a table is written or collected; each property returns the
same DataFrame object on every access, so a job that needs several tables
builds one plan per table and Catalyst prunes whatever a table does not use.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.text import mask_subtotal_label
from welltally.operators import ingest as ingest_ops
from welltally.operators import observations as obs_ops
from welltally.operators import quantiles, registry, stats
from welltally.operators.keys import scan_well_keys
from welltally.operators.layouts import FILLED_LAYOUTS, counted_layout_rows, with_filled_labels, written_out
from welltally.operators.locate import locate_observations
from welltally.sources.stages import StageStore
from welltally.sources.tables import ReportInputs


class Report:
    """All tables of one report run over the inputs in ``data_dir``.

    With a ``store``, the intermediate tables named in ``staged_tables``
    (any of ``ingested``, ``layout_rows``, ``resolved``, ``region_stats``) are
    written once as stage tables on shared storage and read back, and a stopped
    run resumes from the last committed stage. By default the regional
    statistics, a few rows that several tables start from, and the conformed
    layout rows are staged: region resolution reads them three times in different shapes
    (first row per site, rows with and without a region), and reading files
    is cheaper than repeating the key-sheet join; measured at the 0.1 scale,
    this beat staging every table and staging none. Without a store
    everything stays one lazy plan, which suits small inputs and tests.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        block_rows: int = ingest_ops.BLOCK_ROWS,
        allow_tags: tuple[int, ...] = (),
        deny_tags: tuple[int, ...] = (),
        target_months: float = stats.TARGET_MONTHS,
        snapshot_rows: DataFrame | None = None,
        store: StageStore | None = None,
        filled: DataFrame | None = None,
        staged_tables: tuple[str, ...] = ("layout_rows", "region_stats"),
        located: DataFrame | None = None,
    ):
        self.spark = spark
        self.inputs = ReportInputs(spark, data_dir)
        self.block_rows = block_rows
        self.allow_tags = allow_tags
        self.deny_tags = deny_tags
        self.target = target_months
        self._rows = snapshot_rows
        self.store = store
        self._filled = filled
        self.staged_tables = staged_tables
        if located is not None:  # a table made before stands in for the property
            self.located = located

    def _staged(self, name: str, build: DataFrame, partition_by: tuple[str, ...] = ("report_date",)) -> DataFrame:
        if self.store is None or name not in self.staged_tables:
            return build
        return self.store.stage(name, lambda: build, partition_by, columns=build.columns)

    # -- raw inputs -----------------------------------------------------------
    @property
    def snapshot_rows(self) -> DataFrame:
        return self._rows if self._rows is not None else self.inputs.snapshot_rows

    # -- ingest and conform -----------------------------------------------------
    @cached_property
    def filled(self) -> DataFrame:
        """Ingested rows plus section labels and staff counts carried down.

        Removing re-deliveries and carrying labels down share one shuffle, by
        sheet and block of rows. A table already ingested (for example
        maintained snapshot by snapshot) can be given instead."""
        if self._filled is not None:
            return self._filled
        args = self.snapshot_rows, self.inputs.manifest, self.block_rows
        blocks, delivered = ingest_ops.ingest_with_blocks(*args), ingest_ops.conformed_blocks(*args)
        return self._staged("ingested", with_filled_labels(blocks, self.block_rows, delivered))

    @cached_property
    def _layout_input(self) -> DataFrame:
        """Sheet rows for the layouts. Where nothing else needs the ingested
        table, only sheets with values to carry down are put in row order;
        rows of the others may repeat until equal rows are merged."""
        if "filled" in self.__dict__ or self._filled is not None or (self.store and "ingested" in self.staged_tables):
            return self.filled
        delivered = ingest_ops.conformed_blocks(self.snapshot_rows, self.inputs.manifest, self.block_rows)
        carries = F.col("layout").isin(*FILLED_LAYOUTS)
        in_order = delivered.where(carries)
        filled = with_filled_labels(ingest_ops.drop_redeliveries(in_order), self.block_rows, in_order)
        return filled.unionByName(delivered.where(~carries), allowMissingColumns=True)

    @cached_property
    def ingested(self) -> DataFrame:
        return self.filled.select(*ingest_ops.INGESTED_COLUMNS)

    @cached_property
    def quarantined(self) -> DataFrame:
        return ingest_ops.quarantined_rows(self.snapshot_rows, self.inputs.manifest)

    @cached_property
    def ingest_counts(self) -> DataFrame:
        return ingest_ops.ingest_counts(self.snapshot_rows, self.ingested, self.inputs.manifest)

    @cached_property
    def keys(self) -> DataFrame:
        return scan_well_keys(self.inputs.well_keys, self.inputs.aliases)

    @cached_property
    def fill_down_labels(self) -> DataFrame:
        return self.filled.where(F.col("layout") == "sectioned").select(
            "source_file",
            "sheet_seq",
            "row_no",
            mask_subtotal_label("region").alias("raw_label"),
            F.col("filled_region").alias("filled_label"),
        )

    @cached_property
    def counted_layout_rows(self) -> DataFrame:
        """Layout rows with equal ones counted. Tables named ``counted_`` hold
        these; what is returned or summed up is written out from them."""
        return self._staged("layout_rows", counted_layout_rows(self._layout_input, self.inputs.well_keys))

    @cached_property
    def layout_rows(self) -> DataFrame:
        return written_out(self.counted_layout_rows)

    @cached_property
    def well_rows(self) -> DataFrame:
        """Observation rows with their inactive flag but unresolved regions:
        enough, and cheaper, where only wells and dates matter."""
        return self.counted_layout_rows.withColumn("inactive", obs_ops.inactive_flag())

    @cached_property
    def counted_resolved(self) -> DataFrame:
        rows = obs_ops.resolve_regions(self.counted_layout_rows, self.inputs.location_regions, self.inputs.aliases)
        return self._staged("resolved", rows)

    @cached_property
    def resolved(self) -> DataFrame:
        return written_out(self.counted_resolved)

    @cached_property
    def counted_observations(self) -> DataFrame:
        return obs_ops.to_observations(self.counted_resolved)

    @cached_property
    def observations(self) -> DataFrame:
        return written_out(self.counted_observations)

    @cached_property
    def sheet_outcomes(self) -> DataFrame:
        return obs_ops.sheet_outcomes(self.ingested, self.observations)

    # -- registry and location --------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return registry.load_registry(self.inputs.registry, self.inputs.patches, self.allow_tags, self.deny_tags)

    @cached_property
    def located(self) -> DataFrame:
        return written_out(locate_observations(self.counted_observations, self.registry, self.inputs.aliases))

    # -- statistics -------------------------------------------------------------
    @cached_property
    def region_stats(self) -> DataFrame:
        return self._staged("region_stats", stats.region_stats(self.located, self.inputs.levels, self.target), ())

    @cached_property
    def network_stats(self) -> DataFrame:
        return stats.network_stats(self.region_stats)

    @cached_property
    def latest_status(self) -> DataFrame:
        return stats.latest_status(self.located, self.region_stats, self.target)

    def age_rows(self, as_of: date | None = None) -> DataFrame:
        """Observation rows with a recorded age at one snapshot (default: the
        newest with an active well), inactive wells included."""
        rows = self.observations.where(F.col("months_since").isNotNull())
        if as_of is not None:
            return rows.where(F.col("report_date") == F.lit(as_of))
        # A well is active at a snapshot if it has a validation date.
        return stats.at_latest(rows, self.counted_layout_rows.where(F.col("date_validated").isNotNull()))

    def age_distribution(self, as_of: date | None = None) -> DataFrame:
        return quantiles.five_number_summary(self.age_rows(as_of), ["region"], "months_since")
