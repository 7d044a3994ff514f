"""Staff blocks, suggested well numbers and the map file, on made-up rows with plain-Python answers."""

import datetime as dt
import json
import random
from pathlib import Path

import pytest

from welltally.operators import field_offices
from welltally.operators.ingest import INGESTED_COLUMNS

DAYS = [dt.date(2020, 1, 1), dt.date(2020, 7, 1), dt.date(2021, 1, 1)]
TYPES = {"sheet_seq": "int", "row_no": "bigint", "report_date": "date", "date_validated": "date"}
INGESTED = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in INGESTED_COLUMNS)
NUMBERS = {"1": 1, "#2": 2, "03": 3, "4": 4, "5.0": 5, "6": 6, "12A": None, None: None}


def sheet_rows(seed, layout):
    rng = random.Random(seed)
    rows = []
    for seq, day in enumerate(DAYS, 1):
        for source in ("a", "b"):
            for row_no in range(2, rng.choice([12, 30])):
                row = dict.fromkeys(INGESTED_COLUMNS)
                row.update(
                    source_file=source, sheet_seq=seq, row_no=row_no, report_date=day, layout=layout,
                    fte=rng.choice([None] * 6 + ["2", "0", "0.5", "half", "-", "A-B"]) if row_no > 4 else None,
                    well_id=rng.choice(list(NUMBERS)), location=rng.choice([None, "Ford", "ford", "Mill", "Hill", "Lake", "Bay"]),
                    date_validated=rng.choice([None, day]), months_since=rng.choice([None, "7", "7.5", "30", "old"]),
                )
                rows.append(row)
    return rows


def table(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in INGESTED_COLUMNS) for r in rows], INGESTED)


@pytest.mark.parametrize("block_rows", [4, 65536])
def test_staff_blocks_match_a_walk_down_each_sheet(spark, block_rows):
    rows = sheet_rows(1, "staffed")
    other = [{**r, "layout": "graded", "sheet_seq": 9} for r in rows[:5]]
    want, block, sheet = {}, None, None
    for r in rows:
        starts = r["fte"] is not None and "-" not in r["fte"]
        if (r["source_file"], r["sheet_seq"]) != sheet or starts:
            sheet = r["source_file"], r["sheet_seq"]
            block = want.setdefault((*sheet, r["row_no"]), {"fte": r["fte"] if starts else None, "wells": {}})
        active = r["date_validated"] is not None
        seen = block["wells"].setdefault(NUMBERS[r["well_id"]], [False, False])
        seen[0] |= active
        seen[1] |= active and r["months_since"] in ("7.5", "30")
    for key, b in want.items():
        fte = {"2": 2.0, "0": 0.0, "0.5": 0.5}.get(b["fte"])
        wells = [v for n, v in b["wells"].items() if n is not None]
        active = sum(a for a, _ in wells)
        want[key] = fte, len(wells), active, sum(o for _, o in wells), active / fte if fte else None
    got = field_offices.staff_workload(table(spark, rows + other), block_rows=block_rows).drop("report_date").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_suggested_numbers_match_a_search_of_the_neighbouring_snapshots(spark):
    rows = [r for r in sheet_rows(2, "graded") if r["row_no"] < 9]
    site = lambda r: r["location"] and r["location"].lower()
    unread = [r for r in rows if r["location"] and NUMBERS[r["well_id"]] is None]
    want = {}
    for r in unread:
        day = DAYS.index(r["report_date"])
        around = [d for i, d in enumerate(DAYS) if abs(i - day) == 1]
        here = {NUMBERS[o["well_id"]] for o in rows if o["report_date"] == r["report_date"]}
        found = {NUMBERS[o["well_id"]] for o in rows if o["report_date"] in around and site(o) == site(r)} - here - {None}
        n_open = sum(o["report_date"] == r["report_date"] and site(o) == site(r) for o in unread)
        suggested = min(found) if len(found) == n_open == 1 else None
        want[r["source_file"], r["sheet_seq"], r["row_no"]] = r["location"], r["well_id"], n_open, len(found), suggested
    got = field_offices.well_id_suggestions(table(spark, rows)).drop("report_date").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_one_missing_number_is_found_and_two_are_left_open(spark):
    def row(day, number, place, row_no):
        return {**dict.fromkeys(INGESTED_COLUMNS), "source_file": "a", "sheet_seq": day, "row_no": row_no,
                "report_date": DAYS[day], "layout": "graded", "well_id": number, "location": place}

    rows = [row(0, "1", "Ford", 1), row(0, "2", "Mill", 2), row(0, "3", "Mill", 3), row(1, None, "FORD", 1), row(1, "x", "Mill", 2)]
    got = field_offices.well_id_suggestions(table(spark, rows)).collect()
    assert {r.location: (r.n_candidates, r.suggested_well_id) for r in got} == {"FORD": (1, 1), "Mill": (2, None)}
    assert field_offices.well_id_suggestions(table(spark, rows[:0])).count() == 0
    assert field_offices.staff_workload(table(spark, rows)).count() == 0
