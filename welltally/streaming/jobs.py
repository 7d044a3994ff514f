"""Structured Streaming jobs: sheet rows arriving as field offices deliver them.

Both jobs read delivered sheet rows as a file stream and merge each
micro-batch into a conformed row table keyed by (source_file, sheet_seq,
row_no), partitioned by snapshot date:

* rows of unknown sheets go to a quarantine table instead;
* a row already in the table (a re-delivery, or a replay of a batch after a
  restart) is not written again, so the merge is idempotent and the table
  holds each row once whatever the batching;
* a run takes in everything delivered since the last one as one batch, unless
  told to go on in smaller steps, and looks for known rows only in the
  snapshots that the batch has rows of, so its cost follows the delivery;
* progress is kept in the stream's checkpoint folder, so a restarted job
  resumes after the last committed batch.

``stream_region_stats`` then brings the regional statistics up to date for the
snapshots that the batch affects (see :mod:`stats_table`). Earlier figures may
so be revised by later batches; the final state equals a batch run over
everything delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.operators.ingest import INGESTED_COLUMNS, SHEET_KEY, conform_text, manifest_fields
from welltally.session import broadcast_if_small, is_file, path_exists, stage_root
from welltally.sources.stages import new_stamp
from welltally.sources.tables import SCHEMAS, read_table, table_path
from welltally.streaming.stats_table import RegionStatsTable


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its table, quarantine and progress."""

    rows: str
    quarantine: str
    progress: str
    stats: str

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        return cls(f"{root}/rows", f"{root}/quarantine", f"{root}/progress", f"{root}/stats")

    @classmethod
    def fresh(cls, spark: SparkSession) -> StreamPaths:
        return cls.under(f"{stage_root(spark)}/welltally/streams/stream-{new_stamp()}")


def _merge_new(
    df: DataFrame, target: str, key: list[str], partition_by: tuple[str, ...] = (), dates: Sequence[date] | None = None
) -> None:
    """Append the rows of ``df`` whose key is not yet in ``target``, where
    ``dates`` may name the only snapshots that ``df`` has rows of."""
    spark = df.sparkSession
    fresh = df.dropDuplicates(key)
    if path_exists(spark, target):
        # With the schema given, a table that has no rows yet can be read too.
        have = spark.read.schema(df.schema).parquet(target)
        have = (have if dates is None else have.where(F.col("report_date").isin(list(dates)))).select(*key)
        fresh = fresh.join(have, key, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def merged_rows(spark: SparkSession, manifest: DataFrame, paths: StreamPaths) -> DataFrame:
    """The conformed table as it stands, also before its first row."""
    empty = conform_text(spark.createDataFrame([], SCHEMAS["snapshot_rows"]))
    schema = empty.join(manifest_fields(manifest), "sheet_seq").select(*INGESTED_COLUMNS).schema
    return spark.read.schema(schema).parquet(paths.rows).select(*INGESTED_COLUMNS)


def merge_delivery(batch: DataFrame, manifest: DataFrame, paths: StreamPaths) -> list[date]:
    """Merge one delivered batch of raw sheet rows into the conformed table.
    Returns the snapshots it has rows of."""
    days = batch.join(manifest_fields(manifest), "sheet_seq").select("report_date").distinct()
    dates = sorted(r.report_date for r in days.collect())
    cleaned = conform_text(batch)
    known = cleaned.join(manifest_fields(manifest), "sheet_seq", "inner").select(*INGESTED_COLUMNS)
    unknown = cleaned.join(broadcast_if_small(manifest.select("sheet_seq")), "sheet_seq", "left_anti")
    _merge_new(known, paths.rows, [*SHEET_KEY, "report_date"], ("report_date",), dates)
    _merge_new(unknown, paths.quarantine, SHEET_KEY)
    return dates


def _row_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    """Delivered files under the folder ``source``; a single file is streamed
    from its folder, filtered to its name."""
    reader = spark.readStream.schema(SCHEMAS["snapshot_rows"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_row_stream(
    spark: SparkSession,
    data_dir: str,
    source: str,
    paths: StreamPaths,
    files_per_batch: int | None = None,
    with_stats: bool = False,
) -> None:
    """Process everything delivered to ``source`` so far, then stop.

    ``data_dir`` holds the static inputs (manifest, key sheet, registry, ...).
    Restarting with the same ``paths`` resumes after the last committed batch.
    ``files_per_batch`` commits the work in steps of so many files.
    """
    manifest = read_table(spark, data_dir, "snapshot_manifest")
    stats = RegionStatsTable(spark, data_dir, paths.stats) if with_stats else None

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dates = merge_delivery(batch, manifest, paths)
        if stats is not None:
            stats.update(merged_rows(spark, manifest, paths), dates)

    query = (
        _row_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", paths.progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_snapshot_rows(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Conformed rows merged from a stream of deliveries (by default the
    sheet-row table itself, read as a stream)."""
    paths = StreamPaths.fresh(spark)
    run_row_stream(spark, data_dir, source or table_path(data_dir, "snapshot_rows"), paths)
    return merged_rows(spark, read_table(spark, data_dir, "snapshot_manifest"), paths)


def stream_region_stats(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Regional statistics kept current while sheet rows stream in; returns
    the statistics after the last batch."""
    paths = StreamPaths.fresh(spark)
    run_row_stream(spark, data_dir, source or table_path(data_dir, "snapshot_rows"), paths, with_stats=True)
    return RegionStatsTable(spark, data_dir, paths.stats).table()
