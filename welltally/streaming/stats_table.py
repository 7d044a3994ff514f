"""Regional statistics kept current while sheets arrive, one snapshot at a time.

A delivery changes the rows of its own snapshots. It can also change other
snapshots, because a row without a region takes that of the first row at its
site, whatever its snapshot. So the first row of every site is kept per
snapshot; where a delivery changes a site's overall first row, the snapshots
with rows that depend on it are computed again, and no others.

Tables are partitioned by snapshot date and replaced partition by partition.
The sites are written last: an update that was stopped before finds them as
they were and does the same work again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.operators import stats
from welltally.operators.layouts import written_out
from welltally.operators.observations import resolve_regions, to_observations
from welltally.operators.locate import locate_observations
from welltally.operators.regions import fill_from_lookup, first_rows_at_sites, merge_first_rows
from welltally.plans.report import Report
from welltally.session import materialize, path_exists
from welltally.sources.tables import SCHEMAS


class RegionStatsTable:
    """The statistics table under ``folder`` and what it needs to stay current."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.spark, self.data_dir, self.folder = spark, data_dir, folder

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.folder}/{name}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _replace(self, name: str, rows: DataFrame) -> None:
        """Write the snapshots in ``rows`` and leave the files of all others alone."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("report_date").parquet(f"{self.folder}/{name}")

    def update(self, rows: DataFrame, dates: Sequence[date]) -> list[date]:
        """Bring the statistics up to date after rows of the snapshots ``dates``
        arrived. ``rows`` is the whole table of conformed sheet rows. Returns
        the snapshots whose statistics were computed again."""
        if not dates:
            return []
        delivered = rows.where(F.col("report_date").isin(list(dates)))
        r = Report(self.spark, self.data_dir, snapshot_rows=delivered.select(*SCHEMAS["snapshot_rows"].fieldNames()))
        self._replace("layout_rows", r.counted_layout_rows)
        layouts = self._read("layout_rows").select(*r.counted_layout_rows.columns)

        new = first_rows_at_sites(
            fill_from_lookup(layouts.where(F.col("report_date").isin(list(dates))), r.inputs.location_regions)
        )
        new = materialize(new, "site-firsts")
        before = self._read("site_firsts")
        kept = None if before is None else before.where(~F.col("report_date").isin(list(dates))).select(*new.columns)
        by_date = new if kept is None else kept.unionByName(new)
        firsts = materialize(merge_first_rows(by_date), "site-firsts")
        affected = set(dates)
        if kept is not None:
            old = merge_first_rows(before).select(F.col("location").alias("_site"), F.struct("region").alias("_was"))
            same_site = F.col("location").eqNullSafe(F.col("_site"))
            changed = firsts.join(old, same_site, "left").where(~F.struct("region").eqNullSafe(F.col("_was"))).select("_site", "location")
            depends = kept.where("n_missing > 0").select("report_date", F.col("location").alias("_at"))
            again = depends.join(changed, F.col("_at").eqNullSafe(F.col("location")), "left_semi").select("report_date").distinct()
            affected |= {row.report_date for row in again.collect()}  # a few snapshots

        stale = layouts.where(F.col("report_date").isin(sorted(affected)))
        observations = to_observations(resolve_regions(stale, r.inputs.location_regions, r.inputs.aliases, firsts))
        located = written_out(locate_observations(observations, r.registry, r.inputs.aliases))
        self._replace("region_stats", stats.region_stats(located, r.inputs.levels, r.target))
        self._replace("site_firsts", new)
        return sorted(affected)

    def table(self) -> DataFrame:
        return self._read("region_stats").select(*stats.REGION_STATS_COLUMNS)
