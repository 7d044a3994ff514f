"""Reference SQL for the report's tabular queries, written for DuckDB.

Each constant is one self-contained statement over the raw tables registered
as views under their own names. They restate, in plain single-machine SQL
with ordinary windows, what the Spark jobs compute with skew-safe plans; the
tests run both on small tables and compare the results.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DEC = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"


def _clean(c: str) -> str:
    return f"nullif(trim({c}, {_WS}), '')"


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, {_DEC}) THEN TRY_CAST({c} AS DOUBLE) END)"


def _wid(c: str) -> str:
    s = f"regexp_replace({c}, '^#', '')"
    return f"TRY_CAST(trunc({_num(s)}) AS BIGINT)"


def _masked(c: str) -> str:
    return f"(CASE WHEN strpos({c}, '%') > 0 OR strpos({c}, 'Total') > 0 THEN NULL ELSE {c} END)"


# Conformed rows of known sheets, one per (source_file, sheet_seq, row_no).
INGESTED_CTE = f"""
ingested AS (
  SELECT DISTINCT ON (r.source_file, r.sheet_seq, r.row_no)
    {_clean('r.source_file')} AS source_file, r.sheet_seq, r.row_no,
    m.report_date, m.layout, m.age_unit,
    {_clean('r.region')} AS region, {_clean('r.grade_code')} AS grade_code,
    {_clean('r.fte')} AS fte, {_clean('r.inactive')} AS inactive,
    {_clean('r.well_id')} AS well_id, {_clean('r.location')} AS location,
    r.date_validated, {_clean('r.months_since')} AS months_since,
    {_clean('r.initial_cost')} AS initial_cost, {_clean('r.comment')} AS comment
  FROM snapshot_rows r JOIN snapshot_manifest m ON r.sheet_seq = m.sheet_seq
)"""

_KEYS_CTE = f"""
keys AS (
  SELECT k.row_no, coalesce(a.region, {_clean('k.region')}) AS region,
    {_wid(_clean('k.well_id'))} AS well_id, {_clean('k.location')} AS location
  FROM well_keys k LEFT JOIN region_aliases a ON {_clean('k.region')} = a.alias
)"""

_FILLED_CTE = f"""
filled AS (
  SELECT *,
    last_value(CASE WHEN layout = 'sectioned' THEN {_masked('region')} END IGNORE NULLS) OVER w AS filled_region,
    last_value(CASE WHEN layout = 'staffed' AND strpos(fte, '-') = 0 THEN fte END IGNORE NULLS) OVER w AS filled_fte
  FROM ingested
  WINDOW w AS (PARTITION BY source_file, sheet_seq ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
parsed AS (
  SELECT source_file, sheet_seq, row_no, report_date, layout, age_unit, well_id AS raw_id,
    {_wid('well_id')} AS well_id, location, filled_region, grade_code, date_validated,
    CASE WHEN age_unit = 'years' THEN round_even({_num('months_since')} * 12, 0) ELSE {_num('months_since')} END
      AS months_since,
    {_num('initial_cost')} AS initial_cost, comment, filled_fte, inactive
  FROM filled
),
key_rows AS (
  SELECT row_no, {_clean('region')} AS region, {_wid(_clean('well_id'))} AS well_id, {_clean('location')} AS location
  FROM well_keys
),
keys_by_id AS (
  SELECT {_wid(_clean('well_id'))} AS well_id, {_clean('region')} AS region, min(row_no) AS key_row
  FROM well_keys GROUP BY ALL
),
sectioned AS (
  SELECT source_file, sheet_seq, row_no, report_date, age_unit, well_id, location, filled_region AS region,
    grade_code, date_validated, months_since, initial_cost, comment,
    NULL::VARCHAR AS fte, NULL::VARCHAR AS inactive, NULL::BIGINT AS key_row
  FROM parsed WHERE layout = 'sectioned' AND (well_id IS NOT NULL OR grade_code IS NOT NULL)
),
staffed_joined AS (
  SELECT p.source_file, p.sheet_seq, p.row_no, p.report_date, p.age_unit, p.well_id, p.location, k.region,
    p.grade_code, p.date_validated, p.months_since, p.initial_cost, p.comment, p.filled_fte AS fte, p.inactive,
    k.key_row
  FROM parsed p LEFT JOIN keys_by_id k ON p.well_id IS NOT DISTINCT FROM k.well_id
  WHERE p.layout = 'staffed' AND p.raw_id IS NOT NULL AND (p.well_id IS NOT NULL OR p.grade_code IS NOT NULL)
),
staffed AS (
  SELECT source_file, sheet_seq, min(row_no) AS row_no, report_date, age_unit, well_id, location, region,
    grade_code, date_validated, months_since, initial_cost, comment, fte, inactive,
    arg_min(key_row, row_no) AS key_row
  FROM staffed_joined
  GROUP BY source_file, sheet_seq, report_date, age_unit, well_id, location, region, grade_code,
    date_validated, months_since, initial_cost, comment, fte, inactive
),
graded AS (
  SELECT p.source_file, p.sheet_seq, p.row_no, p.report_date, p.age_unit, p.well_id, p.location, k.region,
    p.grade_code, p.date_validated, p.months_since, p.initial_cost, p.comment,
    NULL::VARCHAR AS fte, NULL::VARCHAR AS inactive, k.row_no AS key_row
  FROM parsed p LEFT JOIN key_rows k
    ON p.well_id IS NOT DISTINCT FROM k.well_id AND p.location IS NOT DISTINCT FROM k.location
  WHERE p.layout = 'graded' AND p.raw_id IS NOT NULL AND (p.well_id IS NOT NULL OR p.grade_code IS NOT NULL)
),
legacy AS (
  SELECT p.source_file, p.sheet_seq, p.row_no, p.report_date, p.age_unit, p.well_id, p.location, k.region,
    NULL::VARCHAR AS grade_code, p.date_validated, p.months_since, p.initial_cost, p.comment,
    NULL::VARCHAR AS fte, NULL::VARCHAR AS inactive, k.row_no AS key_row
  FROM parsed p LEFT JOIN key_rows k
    ON p.well_id IS NOT DISTINCT FROM k.well_id AND p.location IS NOT DISTINCT FROM k.location
  WHERE p.layout = 'legacy' AND p.raw_id IS NOT NULL AND p.well_id IS NOT NULL
),
stacked AS (
  SELECT * FROM sectioned UNION ALL BY NAME SELECT * FROM staffed
  UNION ALL BY NAME SELECT * FROM graded UNION ALL BY NAME SELECT * FROM legacy
)"""

_OBSERVATIONS_CTE = f"""
looked_up AS (
  SELECT s.*, s.region AS region_in, coalesce(s.region, lr.region) AS region1
  FROM stacked s LEFT JOIN location_regions lr ON s.location = lr.location
),
imputed AS (
  SELECT *, coalesce(region1, first_value(region1) OVER (PARTITION BY location
    ORDER BY sheet_seq, source_file, row_no, key_row NULLS FIRST)) AS region_out
  FROM looked_up
),
resolved AS (
  SELECT i.*, coalesce(a.region, i.region_out) AS region_final
  FROM imputed i LEFT JOIN region_aliases a ON i.region_out = a.alias
),
months AS (
  SELECT *, (year(report_date) - year(date_validated)) * 12 + month(report_date) - month(date_validated) AS k0
  FROM resolved
),
months2 AS (
  SELECT *, CASE WHEN CAST(date_validated + to_months(CAST(k0 AS INTEGER)) AS DATE) > report_date
    THEN k0 - 1 ELSE k0 END AS k
  FROM months
),
observations AS (
  SELECT sheet_seq, source_file, row_no, report_date, well_id, location, region_final AS region,
    date_validated, months_since,
    round_even(k + date_diff('day', CAST(date_validated + to_months(CAST(k AS INTEGER)) AS DATE), report_date)
      / date_diff('day', CAST(date_validated + to_months(CAST(k AS INTEGER)) AS DATE),
                         CAST(date_validated + to_months(CAST(k + 1 AS INTEGER)) AS DATE)), 0) AS months_computed,
    initial_cost, comment, fte,
    CASE WHEN date_validated IS NULL THEN 'Y' ELSE 'N' END AS inactive,
    CASE WHEN grade_code IN ('G', 'Y') THEN 1.0 WHEN grade_code IN ('NG', 'N', 'sort of') THEN 0.0
      WHEN grade_code IN ('not available', '-') THEN NULL ELSE {_num('grade_code')} END AS graded
  FROM months2
)"""

_REGISTRY_ONLY_CTE = f"""
registry AS (
  SELECT r.sys_id, r.tag, coalesce(p.obs_number, r.obs_number) AS obs_number,
    {_num(_clean('coalesce(p.obs_number, r.obs_number)'))} AS obs_number_value, r.details_url, r.geom
  FROM well_registry r LEFT JOIN registry_patches p ON r.sys_id = p.sys_id
  WHERE coalesce(p.obs_number, r.obs_number) IS NOT NULL
)"""

_REGISTRY_CTE = f"""
{_REGISTRY_ONLY_CTE},
slugged AS (
  SELECT o.* REPLACE (coalesce(a.region, replace(o.region, '/', '_')) AS region)
  FROM observations o LEFT JOIN region_aliases a ON replace(o.region, '/', '_') = a.alias
),
located AS (
  SELECT s.*, g.obs_number, g.sys_id, g.geom
  FROM slugged s LEFT JOIN registry g ON CAST(s.well_id AS DOUBLE) = g.obs_number_value
)"""

_STATS_CTE = """
region_stats AS (
  SELECT region, report_date, n_active, n_overdue, months_avg, months_sd, months_total, n_graded,
    round_even(n_overdue / n_active * 100, 1) AS pct_overdue,
    round_even(n_graded / n_active * 100, 1) AS pct_graded
  FROM (
    SELECT region, report_date,
      CAST(count(DISTINCT obs_number) + max(CASE WHEN obs_number IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_active,
      CAST(count(*) FILTER (WHERE months_since > 7) AS BIGINT) AS n_overdue,
      round_even(avg(months_since), 1) AS months_avg,
      round_even(stddev_samp(months_since), 1) AS months_sd,
      round_even(coalesce(sum(months_since), 0), 1) AS months_total,
      CAST(round_even(coalesce(sum(graded), 0), 0) AS BIGINT) AS n_graded
    FROM located WHERE inactive = 'N' GROUP BY region, report_date
  )
),
ranked_stats AS (
  SELECT s.region, s.report_date, l.rank AS region_rank, s.n_active, s.n_overdue, s.months_avg, s.months_sd,
    s.months_total, s.n_graded, s.pct_overdue, s.pct_graded
  FROM region_stats s LEFT JOIN region_levels l ON s.region = l.region
)"""

_LOCATED_WITH = "WITH " + ",".join([INGESTED_CTE, _FILLED_CTE, _OBSERVATIONS_CTE, _REGISTRY_CTE])
_STATS_WITH = _LOCATED_WITH + "," + _STATS_CTE
_OBSERVATIONS_WITH = "WITH " + ",".join([INGESTED_CTE, _FILLED_CTE, _OBSERVATIONS_CTE])

OBSERVATIONS_SQL = _OBSERVATIONS_WITH + "\nSELECT * FROM observations"

LOCATED_SQL = _LOCATED_WITH + "\nSELECT * FROM located"

REGION_STATS_SQL = _STATS_WITH + "\nSELECT * FROM ranked_stats"

NETWORK_STATS_SQL = (
    _STATS_WITH
    + """
SELECT report_date, n_active, n_overdue, months_avg, pct_graded,
  round_even(n_overdue / n_active * 100, 0) AS pct_overdue
FROM (
  -- Means of one-decimal regional values are taken over whole tenths, so an
  -- exact tie (x.x5) rounds to even whatever the summation order.
  SELECT report_date, CAST(sum(n_active) AS BIGINT) AS n_active, CAST(sum(n_overdue) AS BIGINT) AS n_overdue,
    round_even(sum(CAST(round(months_avg * 10) AS BIGINT)) / count(months_avg), 0) / 10 AS months_avg,
    round_even(sum(CAST(round(pct_graded * 10) AS BIGINT)) / (count(pct_graded) * 10), 0) AS pct_graded
  FROM region_stats GROUP BY report_date
)"""
)

AGE_DISTRIBUTION_ALL_SNAPSHOTS_SQL = (
    _OBSERVATIONS_WITH
    + """
SELECT region, report_date,
  min(months_since) AS age_min,
  quantile_cont(months_since, 0.25) AS age_q1,
  quantile_cont(months_since, 0.5) AS age_median,
  quantile_cont(months_since, 0.75) AS age_q3,
  max(months_since) AS age_max
FROM observations WHERE months_since IS NOT NULL GROUP BY region, report_date"""
)

AUDIT_ROW_COUNTS_SQL = (
    "WITH "
    + ",".join([INGESTED_CTE, _FILLED_CTE])
    + "\nSELECT report_date, region, CAST(count(*) AS BIGINT) AS n_rows FROM stacked GROUP BY report_date, region"
)

FILL_DOWN_LABELS_SQL = (
    "WITH "
    + INGESTED_CTE
    + f"""
SELECT source_file, sheet_seq, row_no, {_masked('region')} AS raw_label,
  last_value({_masked('region')} IGNORE NULLS) OVER (PARTITION BY source_file, sheet_seq ORDER BY row_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_label
FROM ingested WHERE layout = 'sectioned'"""
)

INGEST_SNAPSHOT_ROWS_SQL = "WITH " + INGESTED_CTE + "\nSELECT * FROM ingested"

_OBS = _OBSERVATIONS_WITH + "\n"
_LOC = _LOCATED_WITH + "\n"
_STATS = _STATS_WITH + "\n"

AUDIT_COMPLETENESS_SQL = _OBS + """SELECT report_date, count(*) AS n_rows,
  count(*) FILTER (WHERE inactive = 'Y') AS n_inactive,
  count(*) FILTER (WHERE region IS NOT NULL) AS n_with_region,
  count(*) FILTER (WHERE region IS NULL) AS n_without_region,
  count(*) FILTER (WHERE location IS NULL) AS n_no_location
FROM observations GROUP BY report_date"""

FUTURE_VALIDATION_DATES_SQL = _OBS + """SELECT source_file, sheet_seq, row_no, well_id, report_date, date_validated,
  CAST(date_diff('day', report_date, date_validated) AS INTEGER) AS days_ahead
FROM observations WHERE date_validated > report_date"""

AGE_DISCREPANCIES_SQL = _OBS + """SELECT source_file, sheet_seq, row_no, well_id, report_date, date_validated,
  months_since, months_computed, months_since - months_computed AS diff
FROM observations
WHERE months_since IS NOT NULL AND date_validated IS NOT NULL AND months_since <> months_computed"""

IMPUTE_REGION_BY_LOCATION_SQL = "WITH " + ",".join([INGESTED_CTE, _FILLED_CTE, _OBSERVATIONS_CTE]) + """
SELECT source_file, sheet_seq, row_no, well_id, location, region_in, region_out FROM resolved"""

GRADE_CODE_COUNTS_SQL = "WITH " + INGESTED_CTE + f"""
SELECT report_date, grade_code,
  CASE WHEN grade_code IN ('G', 'Y') THEN 1.0 WHEN grade_code IN ('NG', 'N', 'sort of') THEN 0.0
    WHEN grade_code IN ('not available', '-') THEN NULL ELSE {_num('grade_code')} END AS graded,
  count(*) AS n_rows
FROM ingested WHERE layout <> 'legacy' GROUP BY report_date, grade_code"""

PARSE_NUMERIC_TEXT_SQL = "WITH " + INGESTED_CTE + f"""
SELECT source_file, sheet_seq,
  count(months_since) AS n_age_text,
  count(*) FILTER (WHERE months_since IS NOT NULL AND NOT regexp_full_match(months_since, {_DEC})) AS n_age_bad,
  count(initial_cost) AS n_cost_text,
  count(*) FILTER (WHERE initial_cost IS NOT NULL AND NOT regexp_full_match(initial_cost, {_DEC})) AS n_cost_bad,
  sum({_num('initial_cost')}) AS cost_total
FROM ingested GROUP BY source_file, sheet_seq"""

PARSE_WELL_IDS_SQL = f"""
WITH texts AS (
  SELECT {_clean('well_id')} AS raw_id FROM snapshot_rows
  UNION ALL SELECT {_clean('well_id')} FROM well_keys
)
SELECT raw_id, {_wid('raw_id')} AS well_id, count(*) AS n_rows FROM texts GROUP BY raw_id"""

SNAPSHOT_CALENDAR_SQL = """
SELECT report_date, CAST(row_number() OVER (ORDER BY report_date) AS INTEGER) AS position,
  strftime(report_date, '%b-%y') AS month_label, strftime(report_date, '%Y') AS year_label
FROM (SELECT DISTINCT report_date FROM snapshot_manifest)"""

SCAN_WELL_KEYS_SQL = "WITH " + _KEYS_CTE + "\nSELECT row_no, region, well_id, location FROM keys"

WELL_KEY_CONFLICTS_SQL = SCAN_WELL_KEYS_SQL.replace(
    "\nSELECT row_no, region, well_id, location FROM keys",
    """
SELECT well_id, count(*) AS n_rows,
  list_sort(list_distinct(list(region) FILTER (WHERE region IS NOT NULL))) AS regions,
  list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))) AS locations
FROM keys WHERE well_id IS NOT NULL GROUP BY well_id
HAVING count(DISTINCT region) > 1 OR count(DISTINCT location) > 1""",
)

LOAD_REGISTRY_SQL = "WITH " + _REGISTRY_ONLY_CTE + """
SELECT sys_id, tag, obs_number, obs_number_value, details_url, geom FROM registry"""

MERGE_REGISTRY_PATCHES_SQL = """
SELECT r.sys_id, r.tag, coalesce(p.obs_number, r.obs_number) AS obs_number, r.details_url, r.geom,
  p.sys_id IS NOT NULL AS patched
FROM well_registry r LEFT JOIN registry_patches p ON r.sys_id = p.sys_id"""

SHARED_POSITIONS_SQL = LOAD_REGISTRY_SQL.replace(
    "\nSELECT sys_id, tag, obs_number, obs_number_value, details_url, geom FROM registry",
    """
SELECT geom.x AS x, geom.y AS y, count(*) AS n_wells,
  list_sort(list_distinct(list(obs_number) FILTER (WHERE obs_number IS NOT NULL))) AS obs_numbers
FROM registry WHERE geom IS NOT NULL AND geom.x IS NOT NULL AND geom.y IS NOT NULL
GROUP BY geom.x, geom.y HAVING count(*) > 1""",
)

UNOBSERVED_REGISTRY_WELLS_SQL = _LOC + """SELECT sys_id, tag, obs_number, geom FROM registry
WHERE obs_number_value IS NULL
   OR obs_number_value NOT IN (SELECT CAST(well_id AS DOUBLE) FROM observations WHERE well_id IS NOT NULL)"""

UNMATCHED_OBSERVATIONS_SQL = _LOC + """SELECT report_date, region, well_id, count(*) AS n_rows,
  CASE WHEN bool_or(inactive = 'Y') THEN 'Y' ELSE 'N' END AS inactive
FROM located WHERE well_id IS NOT NULL AND obs_number IS NULL GROUP BY report_date, region, well_id"""

WELL_STATUS_HISTORY_SQL = _LOC + """SELECT obs_number, report_date, region, months_since,
  CASE WHEN months_since > 7 THEN 'red' WHEN months_since <= 7 THEN 'cyan' END AS status, n_rows
FROM (SELECT obs_number, report_date, region, max(months_since) AS months_since, count(*) AS n_rows
      FROM located WHERE inactive = 'N' AND obs_number IS NOT NULL GROUP BY obs_number, report_date, region)"""

AUDIT_DUPLICATES_SQL = _LOC + """SELECT well_id, report_date, count(*) AS n_rows,
  CAST(count(DISTINCT geom) AS BIGINT) AS n_positions,
  coalesce(list_sort(list_distinct(list(geom) FILTER (WHERE geom IS NOT NULL))), []) AS positions
FROM located GROUP BY well_id, report_date HAVING count(*) > 1"""

LATEST_DATE_SQL = _STATS + "SELECT max(report_date) AS latest_date FROM region_stats"

LATEST_REGION_TABLE_SQL = _STATS + """SELECT * FROM ranked_stats
WHERE report_date = (SELECT max(report_date) FROM region_stats)"""

ACTIVE_TREND_SQL = _STATS + "SELECT report_date, sum(n_active) AS n_active FROM region_stats GROUP BY report_date"

REGION_TARGET_TREND_SQL = _STATS + """SELECT region, region_rank, report_date, 100 - pct_overdue AS pct_on_target,
  n_active FROM ranked_stats"""

GRADED_TREND_SQL = _STATS + """SELECT region, region_rank, report_date, CAST(year(report_date) AS INTEGER) AS year,
  pct_graded, n_graded FROM ranked_stats WHERE report_date >= DATE '2020-01-01'"""

REGION_AGE_TREND_SQL = _STATS + """SELECT region, report_date, months_avg, 7.0 AS target,
  CASE WHEN months_avg > 7 THEN true WHEN months_avg <= 7 THEN false END AS over_target FROM region_stats"""

SPREAD_BETWEEN_REGIONS_SQL = _STATS + """SELECT report_date, count(months_avg) AS n_regions,
  round_even(stddev_samp(months_avg), 1) AS months_avg_sd FROM region_stats GROUP BY report_date"""

NETWORK_TARGET_TREND_SQL = NETWORK_STATS_SQL.replace(
    "SELECT report_date, n_active, n_overdue, months_avg, pct_graded,\n  round_even(n_overdue / n_active * 100, 0) AS pct_overdue",
    "SELECT report_date, 100 - round_even(n_overdue / n_active * 100, 0) AS pct_on_target, n_active",
)

NETWORK_AGE_TREND_SQL = NETWORK_STATS_SQL.replace(
    "SELECT report_date, n_active, n_overdue, months_avg, pct_graded,\n  round_even(n_overdue / n_active * 100, 0) AS pct_overdue",
    "SELECT report_date, months_avg, CAST(round_even(months_avg, 0) AS BIGINT) AS months_label, 7.0 AS target",
)

LATEST_STATUS_SQL = _STATS + """SELECT l.*, CASE WHEN months_since > 7 THEN 'red' WHEN months_since <= 7 THEN 'cyan' END
  AS map_colour
FROM located l WHERE inactive = 'N' AND report_date = (SELECT max(report_date) FROM region_stats)"""

AGE_DISTRIBUTION_SQL = _STATS + """SELECT region, min(months_since) AS age_min,
  quantile_cont(months_since, 0.25) AS age_q1, quantile_cont(months_since, 0.5) AS age_median,
  quantile_cont(months_since, 0.75) AS age_q3, max(months_since) AS age_max
FROM observations
WHERE months_since IS NOT NULL AND report_date = (SELECT max(report_date) FROM region_stats)
GROUP BY region"""

REGION_EXTREMES_SQL = _STATS + """SELECT region, well_id, location, months_since,
  CASE WHEN lo = hi THEN 'both' WHEN months_since = lo THEN 'min' ELSE 'max' END AS extreme
FROM (SELECT *, min(months_since) OVER (PARTITION BY region) AS lo, max(months_since) OVER (PARTITION BY region) AS hi
      FROM observations
      WHERE months_since IS NOT NULL AND report_date = (SELECT max(report_date) FROM region_stats))
WHERE months_since = lo OR months_since = hi"""

APPROX_ACTIVE_WELLS_EXACT_SQL = _STATS + """SELECT region, report_date, n_active FROM region_stats"""
