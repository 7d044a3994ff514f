"""What the sheets tell about the field offices behind them: the wells each
staff block looks after, and likely well numbers for rows that lack one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltally.functions.text import mask_dash, parse_decimal, parse_well_id
from welltally.operators.filldown import DEFAULT_BLOCK_ROWS, fill_down
from welltally.operators.stats import TARGET_MONTHS
from welltally.session import broadcast_if_small

SHEET = ["source_file", "sheet_seq"]


def staff_workload(ingested: DataFrame, target: float = TARGET_MONTHS, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per staff block of a staffed sheet: its wells, and how many of
    them are active and overdue, against its staff.

    A staff count opens a block that runs down to the next count. Rows above a
    sheet's first count form a block without staff. Rows are reduced to one per
    well before blocks are counted, so one huge block needs no task of its own.
    """
    sheets = ingested.where(F.col("layout") == "staffed")
    opens = F.when(mask_dash("fte").isNotNull(), F.col("row_no"))
    rows = fill_down(sheets, {"opened_at": opens}, SHEET, "row_no", block_rows)
    active = F.col("date_validated").isNotNull()
    wells = rows.groupBy(*SHEET, "report_date", "opened_at", parse_well_id("well_id").alias("number")).agg(
        F.min("row_no").alias("row_no"),
        F.max(F.when(F.col("row_no") == F.col("opened_at"), parse_decimal("fte"))).alias("fte"),
        F.max(active).alias("active"),
        F.max(active & F.coalesce(parse_decimal("months_since") > target, F.lit(False))).alias("overdue"),
    )
    known = F.col("number").isNotNull()
    return (
        wells.groupBy(*SHEET, "report_date", "opened_at")
        .agg(
            F.min("row_no").alias("first_row"),
            F.max("fte").alias("fte"),
            F.count("number").alias("n_wells"),
            F.count_if(known & F.col("active")).alias("n_active"),
            F.count_if(known & F.col("overdue")).alias("n_overdue"),
        )
        .select(
            *SHEET, "first_row", "report_date", "fte", "n_wells", "n_active", "n_overdue",
            F.when(F.col("fte") != 0, F.col("n_active") / F.col("fte")).alias("wells_per_fte"),
        )
    )


def _neighbouring_dates(rows: DataFrame) -> DataFrame:
    """(report_date, neighbours): one small row per snapshot, so a single ordered window is fine."""
    in_order = Window.orderBy("report_date")
    around = F.array_compact(F.array(F.lag("report_date").over(in_order), F.lead("report_date").over(in_order)))
    return broadcast_if_small(rows.select("report_date").distinct().select("report_date", around.alias("neighbours")))


def well_id_suggestions(ingested: DataFrame) -> DataFrame:
    """One row per sheet row that names a site but no readable well number,
    with the number it probably should have.

    Candidates are wells listed at the same site in the snapshot just before or
    after and nowhere in this one. A number is suggested only if there is one
    candidate and one such row at the site; anything else would be a guess.
    Candidates are counted per site and snapshot, never paired with rows.
    """
    rows = ingested.withColumns({"number": parse_well_id("well_id"), "site": F.lower("location")})
    unread = rows.where(F.col("site").isNotNull() & F.col("number").isNull())
    wells = rows.where(F.col("number").isNotNull())
    place = ["site", "report_date"]
    open_sites = unread.groupBy(*place).agg(F.count(F.lit(1)).alias("n_open"))
    nearby = (
        wells.where(F.col("site").isNotNull())
        .select("number", *place)
        .distinct()
        .join(_neighbouring_dates(rows), "report_date")
        .select("number", "site", F.explode("neighbours").alias("report_date"))
        .join(open_sites, place, "left_semi")
        .distinct()
    )
    dropped_out = nearby.join(wells.select("number", "report_date").distinct(), ["number", "report_date"], "left_anti")
    candidates = dropped_out.groupBy(*place).agg(F.count(F.lit(1)).alias("n_candidates"), F.min("number").alias("candidate"))
    sites = open_sites.join(candidates, place, "left").withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)))
    sure = (F.col("n_candidates") == 1) & (F.col("n_open") == 1)
    return unread.join(sites, place).select(
        *SHEET, "row_no", "report_date", "location", F.col("well_id").alias("raw_id"), "n_open",
        F.col("n_candidates").cast("bigint").alias("n_candidates"), F.when(sure, F.col("candidate")).alias("suggested_well_id"),
    )
