"""Every query of the report as a job: a function of (spark, data_dir) -> DataFrame.

``data_dir`` holds the raw input tables. Jobs whose output is a table of
record also write it, under a fresh run folder in the cluster's checkpoint
folder (``spark.checkpoint.dir``), and return what they wrote, read back.
Heavy intermediate tables are staged there too (see ``Report``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.geo import xy_to_lonlat
from welltally.functions.text import na_text
from welltally.operators import audits, changes, field_offices, ingest, quantiles, registry, stats
from welltally.operators.keys import well_key_conflicts as key_conflicts
from welltally.operators.layouts import layout_view
from welltally.operators.locate import full_registry_match as full_match
from welltally.operators.locate import unobserved_registry_wells as unobserved
from welltally.operators.observations import OBSERVATION_COLUMNS, sheet_outcomes
from welltally.operators.regions import canonical_region_names as region_names
from welltally.operators.registry_history import RegistryHistory, position_changes
from welltally.operators.revisions import extracts_as_registry, revised_statistics
from welltally.plans.report import Report
from welltally.sources.stages import StageStore


def staged_report(spark: SparkSession, data_dir: str, run_name: str | None = None, **kwargs) -> Report:
    """A report whose heavy intermediates are staged under one run folder."""
    return Report(spark, data_dir, store=StageStore.for_run(spark, run_name), **kwargs)


def _written(report: Report, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table of record into the report's run folder and read it back."""
    return report.store.stage(name, lambda: df, partition_by, columns=df.columns)


# -- ingest and conform ---------------------------------------------------------


def ingest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed sheet rows, one per (file, sheet, row), partitioned by snapshot
    date; rows of unknown sheets quarantined; per-sheet counts of rows read,
    repeated and quarantined."""
    r = staged_report(spark, data_dir)
    ingested = _written(r, "ingested", r.ingested, ("report_date",))
    r.store.write("quarantine", r.quarantined)
    r.store.write("ingest_counts", ingest.ingest_counts(r.snapshot_rows, ingested, r.inputs.manifest))
    return ingested


def sheet_outcomes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet of each file: rows ingested, observation rows produced and
    rows the layout rules dropped (labels, subtotals, filler, bad numbers)."""
    r = staged_report(spark, data_dir, staged_tables=("ingested", "layout_rows"))
    return sheet_outcomes(r.ingested, r.observations)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: rows read, rows that were re-deliveries, rows quarantined."""
    return Report(spark, data_dir).ingest_counts


def fill_down_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Report(spark, data_dir).fill_down_labels


def sectioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_view(Report(spark, data_dir).layout_rows, "sectioned")


def staffed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_view(Report(spark, data_dir).layout_rows, "staffed")


def graded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_view(Report(spark, data_dir).layout_rows, "graded")


def legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_view(Report(spark, data_dir).layout_rows, "legacy")


def impute_region_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_report(spark, data_dir).resolved.select(
        "source_file", "sheet_seq", "row_no", "well_id", "location", "region_in", "region_out"
    )


def build_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations written partitioned by snapshot date, with per-sheet counts
    of rows kept and dropped."""
    r = staged_report(spark, data_dir, staged_tables=("ingested", "layout_rows"))
    obs = _written(r, "observations", r.observations.select(*OBSERVATION_COLUMNS), ("report_date",))
    r.store.write("sheet_outcomes", sheet_outcomes(r.ingested, obs))
    return obs


def scan_well_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Report(spark, data_dir).keys


def canonical_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Report(spark, data_dir).inputs
    return region_names(i.snapshot_rows, i.well_keys, i.location_regions, i.aliases, i.levels)


def parse_well_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Report(spark, data_dir).inputs
    return audits.parse_well_ids(i.snapshot_rows, i.well_keys)


def parse_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.parse_numeric_text(Report(spark, data_dir).ingested)


# -- registry ---------------------------------------------------------------------


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    r = staged_report(spark, data_dir)
    return _written(r, "registry", r.registry)


def merge_registry_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with corrections merged by system id; patches that matched
    no registry row are written alongside."""
    r = staged_report(spark, data_dir)
    merged = _written(r, "registry_merged", registry.merge_registry_patches(r.inputs.registry, r.inputs.patches))
    r.store.write("unmatched_patches", registry.unmatched_patches(r.inputs.registry, r.inputs.patches))
    return merged


def registry_duplicate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_duplicate_numbers(Report(spark, data_dir).registry)


def shared_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.shared_positions(Report(spark, data_dir).registry)


def load_point_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.load_point_list(Report(spark, data_dir).inputs.point_list)


def project_registry_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.project_registry_to_lonlat(Report(spark, data_dir).registry)


def well_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_conflicts(Report(spark, data_dir).keys)


# -- location and statistics ----------------------------------------------------


def locate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    r = staged_report(spark, data_dir)
    return _written(r, "located", r.located, ("report_date",))


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    r = staged_report(spark, data_dir)
    return _written(r, "region_stats", r.region_stats)


def network_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    r = staged_report(spark, data_dir)
    return _written(r, "network_stats", r.network_stats)


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    r = staged_report(spark, data_dir)
    return _written(r, "latest_status", r.latest_status)


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.latest_date(staged_report(spark, data_dir).region_stats)


def latest_region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.latest_region_table(staged_report(spark, data_dir).region_stats)


def active_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.active_trend(staged_report(spark, data_dir).region_stats)


def region_target_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.region_target_trend(staged_report(spark, data_dir).region_stats)


def network_target_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.network_target_trend(staged_report(spark, data_dir).network_stats)


def network_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.network_age_trend(staged_report(spark, data_dir).network_stats)


def graded_trend(spark: SparkSession, data_dir: str, after_year: int = 2019) -> DataFrame:
    return stats.graded_trend(staged_report(spark, data_dir).region_stats, after_year)


def region_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.region_age_trend(staged_report(spark, data_dir).region_stats)


def spread_between_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.spread_between_regions(staged_report(spark, data_dir).region_stats)


def approx_active_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_active_wells(staged_report(spark, data_dir).located)


def well_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.well_status_history(staged_report(spark, data_dir).located)


def age_distribution(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    return staged_report(spark, data_dir).age_distribution(as_of)


def age_distribution_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = staged_report(spark, data_dir).observations
    return quantiles.five_number_summary(obs, ["region", "report_date"], "months_since")


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = staged_report(spark, data_dir).observations
    return quantiles.approx_five_number_summary(obs, ["region", "report_date"], "months_since")


def region_extremes(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    rows = staged_report(spark, data_dir).age_rows(as_of)
    return quantiles.group_extremes(rows, ["region"], "months_since").select(
        "region", "well_id", "location", "months_since", "extreme"
    )


def well_status_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_status_layer_of(staged_report(spark, data_dir))


def well_status_layer_of(r: Report) -> DataFrame:
    """Newest active wells for the map: position in degrees, colour, label and displayed age."""
    rows = r.latest_status.where(F.col("geom").isNotNull())
    ll = xy_to_lonlat(F.col("geom.x"), F.col("geom.y"))
    m = F.col("months_since")
    shown = F.regexp_replace(m.cast("string"), r"\.0$", "")
    label = F.concat(
        F.lit("Region: "), na_text("region"), F.lit(" "), na_text("location"), F.lit(" (#"), na_text("obs_number"), F.lit(")")
    )
    return rows.select(
        "obs_number",
        "well_id",
        "region",
        "location",
        ll["lon"].alias("lon"),
        ll["lat"].alias("lat"),
        "map_colour",
        label.alias("label"),
        F.when(m < stats.TARGET_MONTHS, F.lit("<7")).when(m.isNotNull(), shown).alias("age_label"),
    )


# -- audits -----------------------------------------------------------------------


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_row_counts(Report(spark, data_dir).layout_rows)


def resolved_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per snapshot and region once missing regions are filled in; beside
    ``audit_row_counts`` it tells how many rows each region gained."""
    return region_counts_after_imputation(spark, data_dir).select("report_date", "region", "n_rows")


def region_counts_after_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts with their provenance: given in the sheets, from the
    site lookup, or from the first row at the site."""
    return audits.region_counts_after_imputation(staged_report(spark, data_dir).resolved)


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_duplicates(staged_report(spark, data_dir).located)


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_completeness(staged_report(spark, data_dir).observations)


def unmatched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmatched_observations(staged_report(spark, data_dir).located)


def unobserved_registry_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    r = staged_report(spark, data_dir)
    return unobserved(r.registry, r.observations)


def grade_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.grade_code_counts(Report(spark, data_dir).ingested)


def future_validation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.future_validation_dates(staged_report(spark, data_dir).observations)


def age_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.age_discrepancies(staged_report(spark, data_dir).observations)


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.snapshot_calendar(Report(spark, data_dir).inputs.manifest)


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.distinct_sites(staged_report(spark, data_dir).located)


def registry_full_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located observation and every registry well, matched where both know the number."""
    r = staged_report(spark, data_dir, staged_tables=("layout_rows", "resolved"))
    return full_match(r.located, r.registry)


def office_issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row by row, what each field office has to fix before the report is run."""
    r = staged_report(spark, data_dir, staged_tables=("ingested",))
    return audits.office_issues(r.ingested, r.registry)


def staff_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wells each staff block of a field office looks after, against its staff."""
    return field_offices.staff_workload(staged_report(spark, data_dir, staged_tables=("ingested",)).ingested)


def well_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely well numbers for sheet rows whose number is missing or unreadable."""
    return field_offices.well_id_suggestions(staged_report(spark, data_dir, staged_tables=("ingested",)).ingested)


# -- changes between snapshots -------------------------------------------------------


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many wells fell overdue, caught up, joined, left or went inactive since the snapshot before."""
    return changes.status_changes(changes.well_states(Report(spark, data_dir).well_rows))


def overdue_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells that stay overdue from snapshot to snapshot, for how long, and how it ended."""
    return changes.overdue_spells(changes.well_states(Report(spark, data_dir).well_rows))


def validation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much record each region validated since the snapshot before."""
    return changes.validation_progress(staged_report(spark, data_dir).observations)


# -- the registry over time -----------------------------------------------------------


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each registry well: the history is built from the older
    extracts and the newest one is then added to it."""
    extracts = Report(spark, data_dir).inputs.registry_extracts
    history = RegistryHistory(StageStore.for_run(spark))
    newest = extracts.agg(F.max("extract_date")).first()[0]
    if newest is not None:
        history.start(extracts.where(F.col("extract_date") < F.lit(newest)))
        history.add(extracts, newest)
    return history.table()


def registry_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells whose registry position moved between extracts."""
    i = Report(spark, data_dir).inputs
    return position_changes(i.registry_extracts, i.patches)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional figures with the registry of each report's day beside those with today's."""
    r = staged_report(spark, data_dir, staged_tables=("layout_rows", "resolved"))
    registry = extracts_as_registry(r.inputs.registry_extracts, r.inputs.patches)
    return revised_statistics(r.counted_observations, registry, r.inputs.aliases, r.inputs.levels, r.target)


# -- exports ----------------------------------------------------------------------
