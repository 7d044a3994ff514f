"""Golden cases for the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from welltally.functions import (
    clean_text,
    elapsed_months,
    grade_value,
    lonlat_to_xy,
    mask_subtotal_label,
    parse_decimal,
    parse_well_id,
    slug_region,
    xy_to_lonlat,
)
from welltally.operators.stats import overdue_colour


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_well_id(spark):
    got = one_col(spark, ["#12", "007", "12.7", "1e2", "##12", "12A", "12F", "", None, "-3.9"], parse_well_id)
    assert got == [12, 7, 12, 100, None, None, None, None, None, -3]


def test_parse_decimal(spark):
    got = one_col(spark, ["3.5", "$1,200", "n/a", "NaN", "12d", ".5", "1e3", "Inf"], parse_decimal)
    assert got == [3.5, None, None, None, None, 0.5, 1000.0, None]


def test_clean_text(spark):
    assert one_col(spark, ["  a b ", "", "   ", None, "\tx\n"], clean_text) == ["a b", None, None, None, "x"]


def test_elapsed_months_uses_real_month_lengths(spark):
    end = dt.date(2021, 7, 1)
    starts = [dt.date(2021, 6, 16), dt.date(2021, 4, 16), dt.date(2021, 2, 16), dt.date(2021, 8, 16), None]
    df = spark.createDataFrame([(s, end) for s in starts], "s date, e date")
    got = [r[0] for r in df.select(elapsed_months("s", "e")).collect()]
    assert got == [0.0, 2.0, 4.0, -2.0, None]


def test_round_half_even(spark):
    got = one_col(spark, [0.25, 8.25, 0.35], lambda c: F.bround(c, 1), "double")
    assert got == [0.2, 8.2, 0.4]


def test_subtotal_labels(spark):
    got = one_col(spark, ["Total wells", "85%", "total", "North"], mask_subtotal_label)
    assert got == [None, None, "total", "North"]


def test_grade_value(spark):
    got = one_col(spark, ["G", "Y", "NG", "N", "sort of", "2", "not available", "-", "g", None], grade_value)
    assert got == [1.0, 1.0, 0.0, 0.0, 0.0, 2.0, None, None, None, None]


def test_slug(spark):
    assert one_col(spark, ["A/B", "Lakes/Uplands", None], slug_region) == ["A_B", "Lakes_Uplands", None]


def test_overdue_colour(spark):
    got = one_col(spark, [6.0, 7.0, 7.5, None], overdue_colour, "double")
    assert got == ["cyan", "cyan", "red", None]


def test_albers_forward_values(spark):
    pts = [(-126.0, 45.0), (-126.0, 54.0), (-123.0, 49.0), (-130.0, 58.0)]
    want = [(1000000.00, 0.00), (1000000.00, 999610.61), (1219731.77, 447290.50), (763752.61, 1452611.79)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [(round(r.g.x, 2), round(r.g.y, 2)) for r in df.select(lonlat_to_xy("lon", "lat").alias("g")).collect()]
    assert got == want


def test_albers_round_trip(spark):
    pts = [(-126.0 + i * 0.7, 48.0 + i * 0.5) for i in range(12)] + [(None, 50.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    back = df.select("lon", "lat", lonlat_to_xy("lon", "lat").alias("g")).select(
        "lon", "lat", xy_to_lonlat(F.col("g.x"), F.col("g.y")).alias("ll")
    )
    for r in back.collect():
        if r.lon is None:
            assert r.ll is None
        else:
            assert abs(r.ll.lon - r.lon) < 1e-7 and abs(r.ll.lat - r.lat) < 1e-7


def test_text_is_trimmed_and_numbers_read_without_slow_patterns(spark):
    from welltally.functions.text import clean_text, parse_well_id

    texts = ["", " ", "\t\x0b", "a", " a", "a\r\n", "\x0ca b ", "\x01a", "!a!", "é ", "\u00a0a", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(clean_text("t")).collect()]
    assert got == [None, None, None, "a", "a", "a", "a b", "\x01a", "!a!", "é", "\u00a0a", None]

    numbers = ["#12", "##12", "#", "12#", "007", None]
    rows = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert [r[0] for r in rows.select(parse_well_id("t")).collect()] == [12, None, None, None, 7, None]
    assert "regexp_replace" not in str(parse_well_id("t"))
