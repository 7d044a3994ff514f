"""Spark jobs against the reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from welltally.plans import report_sql as sql
from welltally.plans.report import Report

TABLES = [
    "snapshot_rows", "snapshot_manifest", "well_keys", "well_registry", "registry_patches",
    "location_regions", "region_aliases", "region_levels",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def compare(spark_df, con, query):
    cols = spark_df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in spark_df.collect()), key=repr)
    rel = con.sql(query)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root, spark):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return Report(spark, folder, block_rows=64), con


@pytest.mark.parametrize(
    "table, query",
    [
        ("ingested", sql.INGEST_SNAPSHOT_ROWS_SQL),
        ("fill_down_labels", sql.FILL_DOWN_LABELS_SQL),
        ("observations", sql.OBSERVATIONS_SQL),
        ("region_stats", sql.REGION_STATS_SQL),
        ("network_stats", sql.NETWORK_STATS_SQL),
    ],
)
def test_table_matches_sql(case, table, query):
    report, con = case
    compare(getattr(report, table), con, query)


def test_layout_counts_match_sql(case):
    from welltally.operators.audits import audit_row_counts

    report, con = case
    compare(audit_row_counts(report.layout_rows), con, sql.AUDIT_ROW_COUNTS_SQL)


def test_quantiles_match_sql(case):
    from welltally.operators.quantiles import five_number_summary

    report, con = case
    five = five_number_summary(report.observations, ["region", "report_date"], "months_since")
    compare(five, con, sql.AGE_DISTRIBUTION_ALL_SNAPSHOTS_SQL)


def _norm_deep(v):
    if hasattr(v, "asDict"):
        return _norm_deep(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_deep(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm_deep(x) for x in v)
    return norm(v)


@pytest.mark.parametrize(
    "job, query",
    [
        ("audit_duplicates", sql.AUDIT_DUPLICATES_SQL),
        ("unmatched_observations", sql.UNMATCHED_OBSERVATIONS_SQL),
        ("well_status_history", sql.WELL_STATUS_HISTORY_SQL),
        ("load_registry", sql.LOAD_REGISTRY_SQL),
        ("shared_positions", sql.SHARED_POSITIONS_SQL),
        ("unobserved_registry_wells", sql.UNOBSERVED_REGISTRY_WELLS_SQL),
        ("grade_code_counts", sql.GRADE_CODE_COUNTS_SQL),
        ("parse_well_ids", sql.PARSE_WELL_IDS_SQL),
        ("parse_numeric_text", sql.PARSE_NUMERIC_TEXT_SQL),
        ("region_extremes", sql.REGION_EXTREMES_SQL),
        ("latest_status", sql.LATEST_STATUS_SQL),
        ("age_distribution", sql.AGE_DISTRIBUTION_SQL),
        ("well_key_conflicts", sql.WELL_KEY_CONFLICTS_SQL),
    ],
)
def test_jobs_on_odd_tables_match_sql(spark, data_root, job, query):
    from welltally.plans import queries

    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{folder}/{t}.parquet'")
    df = getattr(queries, job)(spark, folder)
    cols = df.columns
    got = sorted((tuple(_norm_deep(r[c]) for c in cols) for r in df.collect()), key=repr)
    rel = con.sql(query)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(_norm_deep(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
    assert got == want
