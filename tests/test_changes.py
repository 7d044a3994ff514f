"""Well changes between snapshots, the registry over time, and polygons, on small made-up tables with plain-Python answers."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from welltally.operators import changes
from welltally.operators.registry_history import RegistryHistory, as_of, position_changes, registry_versions
from welltally.operators.revisions import extracts_as_registry, revised_statistics
from welltally.sources.stages import StageStore

DAYS = [dt.date(2020, 1, 1), dt.date(2020, 7, 1), dt.date(2021, 1, 1), dt.date(2021, 7, 1), dt.date(2022, 1, 1)]
OBSERVATION = "well_id bigint, report_date date, region string, inactive string, months_since double, date_validated date"


def random_observations(seed):
    rng = random.Random(seed)
    rows = []
    for well in [*range(60), None]:
        for day in DAYS:
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                active = rng.random() < 0.8
                validated = day - dt.timedelta(days=rng.choice([10, 100, 300])) if active else None
                months = rng.choice([None, 1.0, 7.0, 8.0, 20.0])
                rows.append((well, day, rng.choice(["North", "West", None]), "N" if active else "Y", months, validated))
    return rows


def plain_states(rows):
    """{(well, day): (state, greatest age)} by looking at each well's rows one by one."""
    out = {}
    for well, day in {(r[0], r[1]) for r in rows if r[0] is not None}:
        active = [r[4] for r in rows if r[:2] == (well, day) and r[3] == "N"]
        known = [m for m in active if m is not None]
        state = "inactive" if not active else "unknown" if not known else "overdue" if max(known) > 7 else "on_target"
        out[well, day] = state, max(known, default=None)
    return out


def test_status_changes_and_spells_match_a_plain_count(spark):
    rows = random_observations(1)
    states = changes.well_states(spark.createDataFrame(rows, OBSERVATION))
    plain = plain_states(rows)
    want = Counter()
    for before, now in zip(DAYS, DAYS[1:]):
        for well in range(60):
            pair = plain.get((well, before), ("absent",))[0], plain.get((well, now), ("absent",))[0]
            want[now, *pair] += pair != ("absent", "absent")
    got = {tuple(r)[:3]: r.n_wells for r in changes.status_changes(states).collect()}
    assert got == {k: n for k, n in want.items() if n}

    spells = {}
    for well in range(60):
        run = []
        for i, day in enumerate([*DAYS, None]):
            state = plain.get((well, day), ("absent", None))
            if state[0] == "overdue":
                run.append((day, state[1]))
            elif run:
                spells[well, run[0][0]] = (run[-1][0], len(run), max(m for _, m in run), state[0] if i < len(DAYS) else None)
                run = []
    assert {(r.well_id, r.first_date): tuple(r)[2:] for r in changes.overdue_spells(states).select(
        "well_id", "first_date", "last_date", "n_snapshots", "months_max", "ended_as").collect()} == spells


def test_validation_progress_matches_a_plain_count(spark):
    rows = random_observations(2)
    latest, want = {}, {}
    for well, day, *_, validated in rows:
        if well is not None and validated is not None:
            latest[well, day] = max(validated, latest.get((well, day), validated))
    for before, now in zip(DAYS, DAYS[1:]):
        for well, region in {(r[0], r[2]) for r in rows if r[1] == now and r[0] is not None}:
            if (well, before) in latest and (well, now) in latest:
                gain = (latest[well, now] - latest[well, before]).days
                group = want.setdefault((now, region), [0] * 6)
                for i, x in enumerate((1, gain > 0, gain == 0, gain < 0, gain, (now - before).days)):
                    group[i] += x
    got = changes.validation_progress(spark.createDataFrame(rows, OBSERVATION)).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == want


def test_changes_of_an_empty_table(spark):
    states = changes.well_states(spark.createDataFrame([], OBSERVATION))
    assert changes.status_changes(states).count() == changes.overdue_spells(states).count() == 0


EXTRACT = "extract_date date, sys_id bigint, tag bigint, obs_number string, geom struct<x:double,y:double>"


def random_extracts(seed):
    rng = random.Random(seed)
    return [
        (day, well, rng.choice([None, 5]), rng.choice(["012", "12"]), rng.choice([None, (1.0, None), (1.0, 2.0)]))
        for day in DAYS
        for well in range(40)
        if rng.random() < 0.8
    ]


def test_history_gives_back_every_extract_and_grows_as_if_built_at_once(spark, scratch):
    rows = random_extracts(3)
    extracts = spark.createDataFrame(rows, EXTRACT)
    at_once = registry_versions(extracts)
    for day in DAYS:
        want = {(r[1], r[2], r[3], *(r[4] or (None, None))) for r in rows if r[0] == day}
        assert {tuple(r)[:1] + tuple(r)[3:] for r in as_of(at_once, day).collect()} == want

    history = RegistryHistory(StageStore(spark, scratch))
    assert history.table().count() == 0
    history.start(extracts.where(F.col("extract_date") <= F.lit(DAYS[1])))
    for day in DAYS[2:]:
        history.add(extracts, day)
    whole = sorted(map(tuple, at_once.collect()), key=repr)
    assert sorted(map(tuple, history.table().collect()), key=repr) == whole
    history.add(extracts, DAYS[-1])  # once more
    assert sorted(map(tuple, history.table().collect()), key=repr) == whole
    assert len(history.extracts()) == len(DAYS)
    with pytest.raises(ValueError):
        history.add(extracts, dt.date(2020, 3, 1))


def test_position_changes_compare_with_the_last_extract_that_lists_the_well(spark):
    rows = [
        (DAYS[0], 1, None, "012", (0.0, 0.0)), (DAYS[2], 1, None, "012", (3.0, 4.0)),  # missing in between
        (DAYS[0], 2, None, None, (1.0, 1.0)), (DAYS[1], 2, None, None, (1.0, 1.5)),
        (DAYS[0], 3, None, "7", None), (DAYS[1], 3, None, "7", (1.0, 1.0)),  # gained, not moved
        (DAYS[2], 4, None, "x", (5.0, 5.0)),
    ]
    patches = spark.createDataFrame([(4, "12")], "sys_id bigint, obs_number string")
    got = sorted(map(tuple, position_changes(spark.createDataFrame(rows, EXTRACT), patches).collect()))
    assert got == [
        (1, DAYS[0], DAYS[2], "012", 0.0, 0.0, 3.0, 4.0, 5.0, 2),
        (2, DAYS[0], DAYS[1], None, 1.0, 1.0, 1.0, 1.5, 0.5, None),
    ]


def test_revisions_use_the_first_extract_on_or_after_the_report(spark):
    columns = (
        "sheet_seq int, source_file string, row_no bigint, report_date date, well_id bigint, location string, region string, "
        "date_validated date, months_since double, months_computed double, initial_cost double, comment string, fte string, "
        "inactive string, graded double"
    )
    rows = [
        (1, "f", i, day, well, None, "North", day, 8.0, 8.0, None, None, None, "N", 1.0)
        for day in (DAYS[0], DAYS[2]) for i, well in enumerate((1, 2))
    ]
    # Well 2 was registered only for the later report.
    extracts = [(DAYS[0], 10, None, "1", None), (DAYS[1], 10, None, "1", None), (DAYS[1], 11, None, "2", None), (DAYS[1], 12, None, "02", None)]
    registry = extracts_as_registry(
        spark.createDataFrame(extracts, EXTRACT), spark.createDataFrame([], "sys_id bigint, obs_number string")
    )
    aliases = spark.createDataFrame([], "alias string, region string")
    levels = spark.createDataFrame([("North", 1)], "region string, rank int")
    got = {r.report_date: r for r in revised_statistics(spark.createDataFrame(rows, columns), registry, aliases, levels).collect()}
    first, later = got[DAYS[0]], got[DAYS[2]]
    assert (first.then_extract, first.n_active_then, first.n_active_now, first.changed) == (DAYS[0], 2, 3, True)
    assert (first.n_overdue_then, first.n_overdue_now) == (2, 3)
    assert (later.then_extract, later.n_active_then, later.changed) == (DAYS[1], 3, False)


def ring(*points):
    return [(float(x), float(y)) for x, y in [*points, points[0]]]


def square(x, y, size, hole=False):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
    return ring(*(corners[::-1] if hole else corners))
