"""Stage tables resume and replace atomically; streams merge deliveries exactly once."""

import os

from pyspark.sql import functions as F

from welltally.operators.ingest import INGESTED_COLUMNS
from welltally.plans.report import Report
from welltally.sources.stages import StageStore
from welltally.sources.tables import SCHEMAS, read_table
from welltally.streaming.jobs import StreamPaths, merged_rows, run_row_stream
from welltally.streaming.stats_table import RegionStatsTable


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stage_commits_and_resumes(spark, scratch):
    store = StageStore(spark, os.path.join(scratch, "run"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("sq", F.col("id") * F.col("id"))

    first = rows_of(store.stage("squares", build))
    again = rows_of(store.stage("squares", build))
    assert first == again and len(calls) == 1
    store.write("squares", spark.range(2).withColumn("sq", F.lit(0)))
    assert rows_of(store.read("squares")) == [(0, 0), (1, 0)]


def test_stream_merges_each_row_once_and_resumes(spark, sf0001, scratch):
    raw = spark.read.schema(SCHEMAS["snapshot_rows"]).parquet(os.path.join(sf0001, "snapshot_rows.parquet"))
    source = os.path.join(scratch, "deliveries")
    # Deliveries made up for the test: the rows split into three files, the
    # last one repeating part of the first, plus a row of an unknown sheet.
    parts = raw.randomSplit([0.4, 0.4, 0.2], seed=3)
    stray = raw.limit(1).withColumn("sheet_seq", F.lit(99))
    for i, part in enumerate([parts[0], parts[1], parts[2].unionByName(parts[0].limit(50)).unionByName(stray)]):
        part.coalesce(1).write.parquet(os.path.join(source, f"batch={i}"))
    paths = StreamPaths.under(os.path.join(scratch, "stream"))
    run_row_stream(spark, sf0001, source, paths, files_per_batch=1)
    merged = spark.read.parquet(paths.rows).select(*INGESTED_COLUMNS)
    expected = Report(spark, sf0001).ingested
    assert merged.count() == expected.count()
    assert rows_of(merged.exceptAll(expected)) == []
    assert spark.read.parquet(paths.quarantine).count() == 1
    # A restart with nothing new changes nothing.
    run_row_stream(spark, sf0001, source, paths, files_per_batch=1)
    assert spark.read.parquet(paths.rows).count() == expected.count()


def test_stream_takes_in_all_that_was_delivered_at_once(spark, sf0001, scratch, monkeypatch):
    from welltally.streaming import jobs

    raw = spark.read.schema(SCHEMAS["snapshot_rows"]).parquet(os.path.join(sf0001, "snapshot_rows.parquet"))
    source, paths, merged = os.path.join(scratch, "deliveries"), StreamPaths.under(os.path.join(scratch, "stream")), []
    merge = jobs.merge_delivery
    monkeypatch.setattr(jobs, "merge_delivery", lambda *args: merged.append(merge(*args)) or merged[-1])
    raw.where("sheet_seq in (1, 2, 3)").repartition(5).write.parquet(os.path.join(source, "batch=0"))
    run_row_stream(spark, sf0001, source, paths)
    assert [len(dates) for dates in merged] == [3]
    raw.where("sheet_seq = 3").repartition(2).write.parquet(os.path.join(source, "batch=1"))  # delivered again
    run_row_stream(spark, sf0001, source, paths)
    known = raw.where("sheet_seq in (1, 2, 3)").dropDuplicates(["source_file", "sheet_seq", "row_no"])
    assert [len(dates) for dates in merged] == [3, 1] and spark.read.parquet(paths.rows).count() == known.count()


def test_stream_starts_with_a_delivery_of_unknown_sheets_only(spark, sf0001, scratch):
    raw = spark.read.schema(SCHEMAS["snapshot_rows"]).parquet(os.path.join(sf0001, "snapshot_rows.parquet"))
    source = os.path.join(scratch, "deliveries")
    paths = StreamPaths.under(os.path.join(scratch, "stream"))
    # Made up for the test: rows of a sheet that no manifest names come first.
    raw.limit(20).withColumn("sheet_seq", F.lit(99)).coalesce(1).write.parquet(os.path.join(source, "batch=0"))
    run_row_stream(spark, sf0001, source, paths)
    known = raw.where("sheet_seq = 3").dropDuplicates(["source_file", "sheet_seq", "row_no"])
    known.coalesce(1).write.parquet(os.path.join(source, "batch=1"))
    run_row_stream(spark, sf0001, source, paths)
    assert spark.read.parquet(paths.rows).count() == known.count()


def test_statistics_change_only_for_snapshots_that_a_delivery_affects(spark, sf0001, scratch):
    raw = spark.read.schema(SCHEMAS["snapshot_rows"]).parquet(os.path.join(sf0001, "snapshot_rows.parquet"))
    source, paths = os.path.join(scratch, "deliveries"), StreamPaths.under(os.path.join(scratch, "stream"))

    def files():
        return {d: sorted(os.listdir(f"{paths.stats}/region_stats/{d}")) for d in os.listdir(f"{paths.stats}/region_stats") if "=" in d}

    def deliver(name, rows):
        rows.coalesce(1).write.parquet(os.path.join(source, name))
        run_row_stream(spark, sf0001, source, paths, with_stats=True)

    deliver("batch=0", raw.where("sheet_seq in (2, 3)"))
    first = files()
    # Made up for the test: a well at a site no other sheet has, so no region depends on it.
    one = raw.where("sheet_seq = 3 and well_id is not null").limit(1)
    deliver("batch=1", one.withColumns({"row_no": F.lit(900_000).cast("long"), "location": F.lit("Nowhere Else")}))
    second = files()
    assert len(first) == 2 and sum(first[d] != second[d] for d in first) == 1
    deliver("batch=2", raw.where("sheet_seq = 1"))  # sheet 1 comes first, so its rows may give others their region
    merged = merged_rows(spark, read_table(spark, sf0001, "snapshot_manifest"), paths)
    whole = Report(spark, sf0001, snapshot_rows=merged.select(*SCHEMAS["snapshot_rows"].fieldNames())).region_stats
    assert rows_of(RegionStatsTable(spark, sf0001, paths.stats).table()) == rows_of(whole)
