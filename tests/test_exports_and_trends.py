"""Exports and the report's trend tables on a few made-up regional figures."""

import csv
import datetime as dt
import os
from pathlib import Path

import pytest

from welltally.functions.dates import month_label, year_label
from welltally.operators import audits, stats
from welltally.operators.registry import load_point_list

OLD, NEW = dt.date(2019, 7, 1), dt.date(2021, 7, 1)
SCHEMA = (
    "region string, report_date date, region_rank int, n_active bigint, n_overdue bigint, months_avg double, months_sd double, "
    "months_total double, n_graded bigint, pct_overdue double, pct_graded double"
)
ROWS = [
    ("West", OLD, 2, 4, 1, 7.0, 1.0, 28.0, 2, 25.0, 50.0),
    ("North", NEW, 1, 10, 4, 8.5, 2.0, 85.0, 5, 40.0, 50.0),
    ("West", NEW, 2, 5, 1, 6.5, 1.0, 32.5, 0, 20.0, 0.0),
    (None, NEW, None, 1, 1, None, None, 0.0, 0, 100.0, 0.0),
]


@pytest.fixture()
def regions(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_trends_per_region(regions):
    assert [tuple(r) for r in stats.region_target_trend(regions).collect()] == [  # in report order
        ("North", 1, NEW, 60.0, 10), ("West", 2, OLD, 75.0, 4), ("West", 2, NEW, 80.0, 5), (None, None, NEW, 0.0, 1),
    ]
    assert {(r.region, r.year, r.pct_graded) for r in stats.graded_trend(regions, 2019).collect()} == {
        ("North", 2021, 50.0), ("West", 2021, 0.0), (None, 2021, 0.0)
    }
    over = {(r.region, r.report_date): r.over_target for r in stats.region_age_trend(regions).collect()}
    assert over == {("West", OLD): False, ("North", NEW): True, ("West", NEW): False, (None, NEW): None}
    assert {r.region for r in stats.latest_region_table(regions).collect()} == {"North", "West", None}


def test_trends_of_the_network(regions):
    assert rows_of(stats.active_trend(regions)) == [(OLD, 4), (NEW, 16)]
    assert rows_of(stats.spread_between_regions(regions)) == [(OLD, 1, None), (NEW, 2, 1.4)]
    network = stats.network_stats(regions)
    assert rows_of(stats.network_target_trend(network)) == [(OLD, 75.0, 4), (NEW, 62.0, 16)]
    assert rows_of(stats.network_age_trend(network)) == [(OLD, 7.0, 7, 7.0), (NEW, 7.5, 8, 7.0)]


def test_calendar_and_completeness(spark, regions):
    assert [tuple(r) for r in audits.snapshot_calendar(regions).orderBy("position").collect()] == [
        (OLD, 1, "Jul-19", "2019"), (NEW, 2, "Jul-21", "2021")
    ]
    assert tuple(regions.select(month_label("report_date"), year_label("report_date")).first()) == ("Jul-19", "2019")
    rows = [(NEW, "N", "West", "Oak"), (NEW, "Y", None, None), (OLD, "Y", None, "Elm")]
    table = spark.createDataFrame(rows, "report_date date, inactive string, region string, location string")
    assert rows_of(audits.audit_completeness(table)) == [(OLD, 1, 1, 0, 1, 0), (NEW, 2, 1, 1, 1, 1)]


def test_point_list_reads_numbers_from_codes(spark):
    rows = [("OW012", -123.0, 49.0), ("OWx", None, 49.0)]
    got = load_point_list(spark.createDataFrame(rows, "obswellcode string, lon double, lat double")).collect()
    assert [r.well_id for r in got] == [12, None]
    assert got[0].geom.x is not None
