"""Small invented sheets run through the layouts, region resolution and statistics."""

import datetime as dt

from pyspark.sql import functions as F

from welltally.operators import ingest, stats
from welltally.operators.layouts import (
    all_layout_rows,
    conform_sheet_rows,
    counted_layout_rows,
    with_filled_labels,
    written_out,
)
from welltally.operators.observations import resolve_regions, to_observations
from welltally.operators.quantiles import five_number_summary, group_extremes
from welltally.plans.queries import staged_report
from welltally.plans.report import Report
from welltally.sources.tables import SCHEMAS

D = dt.date(2021, 7, 1)
MANIFEST = [
    (1, "Sec", "A2:J9", D, "sectioned", "months"),
    (2, "Staff", "E2:O9", D, "staffed", "months"),
    (3, "Graded", "B2:J9", D, "graded", "months"),
    (4, "Old", "B2:I9", dt.date(2015, 2, 1), "legacy", "years"),
]


def sheet_row(seq, row_no, region=None, grade=None, well=None, location=None, validated=None, months=None, fte=None):
    return ("f.xlsx", seq, row_no, region, grade, fte, None, well, location, validated, months, None, None)


def frames(spark, rows, keys=(), lookup=(), aliases=()):
    sr = spark.createDataFrame(rows, SCHEMAS["snapshot_rows"])
    man = spark.createDataFrame(MANIFEST, SCHEMAS["snapshot_manifest"])
    wk = spark.createDataFrame(list(keys), SCHEMAS["well_keys"])
    lr = spark.createDataFrame(list(lookup), SCHEMAS["location_regions"])
    al = spark.createDataFrame(list(aliases), SCHEMAS["region_aliases"])
    return sr, man, wk, lr, al


def test_sectioned_labels_fill_down_then_rows_filter(spark):
    rows = [
        sheet_row(1, 2, None, "G", "#9"),
        sheet_row(1, 3, "North", None, None),
        sheet_row(1, 4, None, "G", "#1"),
        sheet_row(1, 5, "50%", "NG", "#2"),
        sheet_row(1, 6, "Total", None, None),
        sheet_row(1, 7, "West", "Y", "new"),
        sheet_row(1, 8, None, None, "new"),
        sheet_row(1, 8, None, None, "new"),  # delivered twice
    ]
    sr, man, *_ = frames(spark, rows)
    # A block of 2 rows makes the label cross block boundaries.
    filled = with_filled_labels(ingest.ingest_with_blocks(sr, man, block_rows=2), block_rows=2)
    got = sorted((r.row_no, r.region, r.well_id) for r in conform_sheet_rows(filled).collect())
    assert got == [(2, None, 9), (4, "North", 1), (5, "North", 2), (7, "West", None)]


def test_region_resolution_cases(spark):
    rows = [
        sheet_row(2, 2, grade="G", well="1", location="Alder", fte="1"),
        sheet_row(2, 3, grade="G", well="2", location="Birch"),
        sheet_row(4, 2, well="1", location="Aldr", months="0.5"),
        sheet_row(4, 3, well="3", location="Cedar", months="0.375"),
        sheet_row(4, 4, well="4", location="Pine", months="x"),
        sheet_row(4, 5, well="5", location="Pine", months="1"),
    ]
    keys = [
        (1, "North", "1", "Alder"),
        (2, "North", "1", "Alder Deep"),
        (3, "North", "2", "Birch"),
        (4, "West", "2", "Birch Road"),
        (5, "South", "5", "Pine"),
    ]
    lookup = [("Cedar", "South"), ("Alder", "South")]
    sr, man, wk, lr, al = frames(spark, rows, keys, lookup)
    filled = with_filled_labels(ingest.ingest_with_blocks(sr, man))
    stacked = all_layout_rows(filled, wk)
    obs = to_observations(resolve_regions(stacked, lr, al))
    got = sorted((r.sheet_seq, r.well_id, r.location, r.region, r.months_since) for r in obs.collect())
    assert got == [
        (2, 1, "Alder", "North", None),
        (2, 2, "Birch", "North", None),
        (2, 2, "Birch", "West", None),
        (4, 1, "Aldr", None, 6.0),
        (4, 3, "Cedar", "South", 4.0),
        (4, 4, "Pine", None, None),  # the first row at Pine has no region itself
        (4, 5, "Pine", "South", 12.0),
    ]


def test_first_row_at_site_keeps_missing_first_region(spark):
    rows = [
        sheet_row(1, 2, "North", None, None),
        sheet_row(1, 3, None, "G", "1", "Oak"),
        sheet_row(1, 4, None, "G", "2", "Elm"),
    ]
    rows2 = [sheet_row(4, 2, well="7", location="Elm"), sheet_row(4, 3, well="8", location="Oak")]
    sr, man, wk, lr, al = frames(spark, rows + rows2)
    filled = with_filled_labels(ingest.ingest_with_blocks(sr, man))
    obs = to_observations(resolve_regions(all_layout_rows(filled, wk), lr, al))
    got = sorted((r.well_id, r.region) for r in obs.collect())
    assert got == [(1, "North"), (2, "North"), (7, "North"), (8, "North")]


LOCATED = [
    ("North", dt.date(2021, 2, 1), 1, "001", "N", 2.0, 0.0),
    ("North", D, 1, "001", "N", 3.0, 1.0),
    ("North", D, 2, "002", "N", 7.0, 0.0),
    ("North", D, 3, "003", "N", 8.0, 1.0),
    ("North", D, 4, "004", "N", 15.0, 0.0),
    ("North", D, 5, "005", "Y", 40.0, 1.0),
    ("West", D, 6, None, "N", 9.0, None),
    ("West", D, 7, None, "N", 10.0, None),
    ("West", D, 8, "008", "N", 11.0, None),
    ("South", D, 9, "009", "N", None, 1.0),
]
LOCATED_SCHEMA = (
    "region string, report_date date, well_id bigint, obs_number string, inactive string, "
    "months_since double, graded double"
)


def test_region_and_network_stats(spark):
    located = spark.createDataFrame(LOCATED, LOCATED_SCHEMA)
    levels = spark.createDataFrame([("North", 1), ("West", 2)], "region string, rank int")
    rs = stats.region_stats(located, levels)
    got = {(r.region, r.report_date): tuple(r)[2:] for r in rs.collect()}
    assert got[("North", dt.date(2021, 2, 1))] == (1, 1, 0, 2.0, None, 2.0, 0, 0.0, 0.0)
    assert got[("North", D)] == (1, 4, 2, 8.2, 5.0, 33.0, 2, 50.0, 50.0)
    assert got[("South", D)] == (None, 1, 0, None, None, 0.0, 1, 0.0, 100.0)
    assert got[("West", D)] == (2, 2, 3, 10.0, 1.0, 30.0, 0, 150.0, 0.0)
    net = {r.report_date: tuple(r)[1:] for r in stats.network_stats(rs).collect()}
    assert net[dt.date(2021, 2, 1)] == (1, 0, 2.0, 0.0, 0.0)
    assert net[D] == (7, 5, 9.1, 50.0, 71.0)


def test_five_number_summary_and_extremes(spark):
    located = spark.createDataFrame(LOCATED, LOCATED_SCHEMA).where(F.col("report_date") == D)
    five = {r.region: tuple(r)[1:] for r in five_number_summary(located, ["region"], "months_since").collect()}
    assert five == {"North": (3.0, 7.0, 8.0, 15.0, 40.0), "West": (9.0, 9.5, 10.0, 10.5, 11.0)}
    ext = sorted((r.region, r.well_id, r.extreme) for r in group_extremes(located, ["region"], "months_since").collect())
    assert ext == [("North", 1, "min"), ("North", 5, "max"), ("West", 6, "min"), ("West", 8, "max")]


def test_full_registry_match_keeps_both_sides(spark):
    from welltally.operators.locate import full_registry_match

    located = spark.createDataFrame(
        [(1, "Alder", 10, "001"), (1, "Alder", 11, "0001"), (2, "Birch", None, None), (None, "Cedar", None, None)],
        "well_id bigint, location string, sys_id bigint, obs_number string",
    )
    registry = spark.createDataFrame(
        [(10, "001", 1.0, None), (11, "0001", 1.0, None), (12, "009", 9.0, None), (13, None, None, None)],
        "sys_id bigint, obs_number string, obs_number_value double, geom struct<x:double,y:double>",
    )
    rows = full_registry_match(located, registry).collect()
    assert sorted(((r.match, r.location, r.sys_id, r.well_number) for r in rows), key=repr) == sorted([
        ("both", "Alder", 10, 1.0), ("both", "Alder", 11, 1.0), ("observation", "Birch", None, 2.0),
        ("observation", "Cedar", None, None), ("registry", None, 12, 9.0), ("registry", None, 13, None),
    ], key=repr)


def test_layout_filter_passes_below_the_windows(spark):
    sr, man, *_ = frames(spark, [sheet_row(1, 2, "North", "G", "1"), sheet_row(2, 2, None, "G", "2", fte="1")])
    filled = with_filled_labels(ingest.ingest_with_blocks(sr, man)).where("layout = 'sectioned'")
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("= sectioned)")  # plans are printed from the result down
    assert [r.row_no for r in filled.collect()] == [2]


def test_regions_stay_as_typed_until_missing_ones_are_filled(spark):
    from welltally.operators import audits

    rows = [
        sheet_row(3, 2, grade="G", well="1", location="Alder"),
        sheet_row(3, 3, grade="G", well="2", location="Cedar"),
        sheet_row(3, 4, grade="G", well="3", location="Alder"),
        sheet_row(3, 5, grade="G", well="4", location="Oak"),
    ]
    keys, lookup, aliases = [(1, " Nrth ", "1", "Alder")], [("Cedar", "South")], [("Nrth", "North")]
    sr, man, wk, lr, al = frames(spark, rows, keys, lookup, aliases)
    stacked = all_layout_rows(with_filled_labels(ingest.ingest_with_blocks(sr, man)), wk)
    assert {r.region: r.n_rows for r in audits.audit_row_counts(stacked).collect()} == {"Nrth": 1, None: 3}
    resolved = resolve_regions(stacked, lr, al)
    got = {tuple(r)[1:] for r in audits.region_counts_after_imputation(resolved).collect()}
    assert got == {("Nrth", 2, 1, 0, 1), ("South", 1, 0, 1, 0), (None, 1, 0, 0, 0)}
    assert sorted(str(r.region) for r in to_observations(resolved).collect()) == ["None", "North", "North", "South"]


def test_office_issues(spark):
    from welltally.operators import audits

    rows = [
        sheet_row(3, 2, well="#12", location="Alder", months="7d", validated=dt.date(2021, 8, 1)),
        sheet_row(3, 3, well="012", location="Alder", months="7"),
        sheet_row(3, 3, well="012", location="Alder", months="7"),  # delivered twice
        sheet_row(3, 4, location="Oak"),
        sheet_row(3, 5, well="TBD"),
        sheet_row(3, 6, well="99", months=" "),
        sheet_row(3, 7, region="North"),  # not a well
        sheet_row(4, 2, well="12"),  # another snapshot
    ]
    sr, man, *_ = frames(spark, rows)
    registry = spark.createDataFrame([(12.0,), (12.0,), (None,)], "obs_number_value double")
    got = sorted((r.sheet_seq, r.row_no, r.issue, r.value) for r in audits.office_issues(ingest.ingest_snapshot_rows(sr, man), registry).collect())
    assert got == [
        (3, 2, "bad_age", "7d"), (3, 2, "future_date", "2021-08-01"), (3, 2, "repeated_well", "#12"),
        (3, 3, "repeated_well", "012"), (3, 4, "missing_id", None), (3, 5, "bad_id", "TBD"), (3, 6, "unregistered", "99"),
    ]


def test_rows_alike_stay_counted_until_they_are_written_out(spark):
    from welltally.operators.locate import locate_observations

    rows = [sheet_row(3, n, grade="G", well="new", location="Alder") for n in range(2, 32)]
    keys = [(n, "North" if n % 3 else "West", "", "Alder") for n in range(1, 31)]
    sr, man, wk, lr, al = frames(spark, rows, keys)
    filled = with_filled_labels(ingest.ingest_with_blocks(sr, man))
    registry = spark.createDataFrame([], "obs_number_value double, obs_number string, sys_id long, geom struct<x:double,y:double>")
    counted = locate_observations(to_observations(resolve_regions(counted_layout_rows(filled, wk), lr, al)), registry, al)
    assert sorted((r.region, r.n_alike) for r in counted.collect()) == [("North", 20)] * 30 + [("West", 10)] * 30
    whole = locate_observations(to_observations(resolve_regions(all_layout_rows(filled, wk), lr, al)), registry, al)
    assert {(r.region, r["count"]) for r in whole.groupBy("region").count().collect()} == {("North", 600), ("West", 300)}


def test_merging_and_matching_layout_rows_share_a_shuffle(spark):
    rows = [sheet_row(2, 2, well="1", location="Alder"), sheet_row(4, 2, well="1", location="Alder")]
    sr, man, wk, *_ = frames(spark, rows, [(1, "North", "1", "Alder")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = counted_layout_rows(with_filled_labels(ingest.ingest_with_blocks(sr, man)), wk)._jdf.queryExecution()
        shuffles = [s for s in plan.executedPlan().toString().splitlines() if "Exchange hashpartitioning" in s]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Equal rows are found where they match key rows, not after a shuffle by all their columns.
    assert shuffles and not any("comment#" in s for s in shuffles)


def test_layout_rows_are_the_same_from_delivered_rows_as_from_ingested_ones(spark, sf0001):
    delivered = Report(spark, sf0001).inputs.snapshot_rows
    twice = Report(spark, sf0001, snapshot_rows=delivered.unionByName(delivered))
    got = twice.layout_rows
    expected = written_out(counted_layout_rows(Report(spark, sf0001).filled, twice.inputs.well_keys)).select(*got.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_missing_numbers_and_locations_match_only_missing_ones(spark):
    rows = [
        sheet_row(3, 2, grade="G", well="new", location="Alder"),
        sheet_row(3, 3, grade="G", well="0", location="Alder"),
        sheet_row(3, 4, grade="G", well="new"),
        sheet_row(2, 5, grade="G", well="new", location="Birch"),
    ]
    keys = [(1, "North", None, "Alder"), (2, "South", "0", "Alder"), (3, "West", None, None)]
    sr, man, wk, *_ = frames(spark, rows, keys)
    got = all_layout_rows(with_filled_labels(ingest.ingest_with_blocks(sr, man)), wk).collect()
    assert sorted((r.row_no, r.region) for r in got) == [(2, "North"), (3, "South"), (4, "West"), (5, "North"), (5, "West")]


def test_regional_statistics_are_written_once_for_all_that_start_from_them(spark, sf0001):
    report = staged_report(spark, sf0001)
    assert "Join" not in report.region_stats._jdf.queryExecution().optimizedPlan().toString()
    assert report.store.is_complete("region_stats")
