"""The four sheet layouts, each conformed to observation rows.

Layouts changed over the years:

* sectioned: region comes from section label rows above the data rows;
* staffed: a staff count is written once per block and carried down, region
  comes from the key sheet by well number, duplicate lines are merged;
* graded: region comes from the key sheet by well number and location;
* legacy: like graded but without grades, and a valid number is required;
  one old sheet records ages in years.

Labels and staff counts are filled down once for every sheet, reusing the
shuffle that removed re-delivered rows. All four layouts are then conformed
in one pass with one join to the key sheet: each row carries a match mode
(none, by number, or by number and location), and the key table holds both
kinds of key rows, so the rows are read, shuffled and joined once whatever
the mix of layouts. Equal rows match the same key rows, so merging them needs
no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.functions.text import clean_text, mask_dash, mask_subtotal_label, parse_decimal, parse_well_id
from welltally.operators.filldown import fill_down
from welltally.operators.ingest import BLOCK_COL, BLOCK_ROWS
from welltally.operators.keys import key_regions_by_id

LAYOUT_COLUMNS = [
    "source_file",
    "sheet_seq",
    "row_no",
    "report_date",
    "well_id",
    "location",
    "region",
    "grade_code",
    "date_validated",
    "months_since",
    "initial_cost",
    "comment",
]
STAFFED_COLUMNS = [*LAYOUT_COLUMNS, "fte", "inactive"]
# Internal columns carried to region resolution: the key-sheet row that gave
# the region (orders fan-out rows) and the sheet's age unit.
CARRIED = ["key_row", "age_unit"]
# How many equal rows a row stands for. A sheet row gets one row for every key
# row that it matches. Rows without a number at a large site match all keys
# without one there, so written out they grow with the square of the network.
N_ALIKE = "n_alike"


def with_filled_labels(
    ingested: DataFrame, block_rows: int = BLOCK_ROWS, delivered: DataFrame | None = None
) -> DataFrame:
    """Add ``filled_region`` (section labels, sectioned sheets) and
    ``filled_fte`` (staff counts, staffed sheets), each carried down its sheet.

    ``delivered`` may give the conformed rows before re-deliveries were
    dropped; labels crossing a block are then looked up there."""
    region_label = F.when(F.col("layout") == "sectioned", mask_subtotal_label("region"))
    fte_label = F.when(F.col("layout") == "staffed", mask_dash("fte"))
    block_col = BLOCK_COL if BLOCK_COL in ingested.columns else None
    return fill_down(
        ingested,
        {"filled_region": region_label, "filled_fte": fte_label},
        ["source_file", "sheet_seq", "layout"],
        "row_no",
        block_rows,
        block_col,
        delivered,
    )


# Layouts whose rows take values from rows above them.
FILLED_LAYOUTS = ("sectioned", "staffed")

# What a row and the key rows that it matches have in common.
MATCH = ["_id", "_location", "_mode"]
# Match modes of the key-sheet join.
_NO_MATCH = "none"
_BY_ID = "id"
_BY_ID_AND_LOCATION = "id+location"


def _match(mode: Column, well_id: Column, location: Column) -> list[Column]:
    """The ``MATCH`` columns, never null: ``_mode`` also tells what is missing,
    as a missing number or location equals a missing one."""
    location = F.when(mode != _BY_ID, location)
    missing = F.when(well_id.isNull(), "-").otherwise(""), F.when(location.isNull(), "-").otherwise("")
    values = F.coalesce(well_id, F.lit(0)), F.coalesce(location, F.lit("")), F.concat(missing[0], mode, missing[1])
    return [value.alias(name) for name, value in zip(MATCH, values, strict=True)]


def unified_keys(well_keys: DataFrame) -> DataFrame:
    """Key rows for both match modes: distinct (number, region) for staffed
    sheets, distinct (number, location, region) with their number of key rows
    for graded and legacy sheets. Regions are the key sheet's own trimmed text;
    spelling fixes wait until missing regions are filled, so that counts before
    and after filling compare."""
    by_id = key_regions_by_id(well_keys).select(
        *_match(F.lit(_BY_ID), F.col("well_id"), F.lit(None).cast("string")),
        F.col("region").alias("_k_region"),
        "key_row",
        F.lit(1).cast("long").alias(N_ALIKE),
    )
    by_id_loc = (
        well_keys.select(
            *_match(F.lit(_BY_ID_AND_LOCATION), parse_well_id(clean_text("well_id")), clean_text("location")),
            clean_text("region").alias("_k_region"),
            "row_no",
        )
        .groupBy(*MATCH, "_k_region")
        .agg(F.min("row_no").alias("key_row"), F.count(F.lit(1)).alias(N_ALIKE))
    )
    return by_id.unionByName(by_id_loc)


def conform_sheet_rows(filled: DataFrame) -> DataFrame:
    """Every layout's kept rows, parsed, with the layout's own region (section
    label) and the key-sheet match mode; no key-sheet region yet."""
    layout = F.col("layout")
    raw_id = F.col("well_id")
    wid = parse_well_id("well_id")
    grade = F.col("grade_code")
    known = (grade.isNotNull() & (layout != "legacy")) | wid.isNotNull()
    keep = layout.isin("sectioned", "staffed", "graded", "legacy") & ((layout == "sectioned") | raw_id.isNotNull()) & known
    return filled.where(keep).select(
        "source_file",
        "sheet_seq",
        "row_no",
        "report_date",
        "layout",
        "age_unit",
        wid.alias("well_id"),
        "location",
        F.when(layout == "sectioned", F.col("filled_region")).alias("region"),
        F.when(layout != "legacy", grade).alias("grade_code"),
        "date_validated",
        _age().alias("months_since"),
        parse_decimal("initial_cost").alias("initial_cost"),
        "comment",
        F.when(layout == "staffed", F.col("filled_fte")).alias("fte"),
        F.when(layout == "staffed", F.col("inactive")).alias("inactive"),
    )


def merge_staffed_duplicates(rows: DataFrame) -> DataFrame:
    """Staffed rows equal in everything but the sheet row collapse to the first.

    This runs before the key-sheet join: duplicates share a well number and so
    fan out to the same regions, and the staffed region comes only from the
    key sheet, so merging first gives the same rows as merging after, with
    less to join. Rows of other layouts are grouped with their row number,
    which keeps all but re-delivered ones apart, so one pass over the rows
    serves all layouts. Rows already together by ``MATCH`` stay where they are.
    """
    same = [c for c in rows.columns if c != "row_no"]
    own_row = F.when(F.col("layout") != "staffed", F.col("row_no")).alias("_own_row")
    return rows.groupBy(*same, own_row).agg(F.min("row_no").alias("row_no")).select(*rows.columns)


def by_match(rows: DataFrame) -> DataFrame:
    """Conformed rows with what they match key rows by, those with the same together."""
    layout = F.col("layout")
    mode = (
        F.when(layout == "staffed", _BY_ID).when(layout.isin("graded", "legacy"), _BY_ID_AND_LOCATION).otherwise(_NO_MATCH)
    )
    return rows.select("*", *_match(mode, F.col("well_id"), F.col("location"))).repartition(*MATCH)


def join_key_regions(rows: DataFrame, well_keys: DataFrame) -> DataFrame:
    """Region from the key sheet, in one join for all layouts.

    A staffed row gets one row per distinct region listed for its number (a
    missing number matches key rows without one); graded and legacy rows get
    one per key row with the same number and location (NULL matching NULL), of
    which those with the same region are one row with their number in
    ``n_alike``; sectioned rows keep their section label. ``key_row`` records
    the first key row that gave the region.
    """
    joined = rows.join(unified_keys(well_keys), MATCH, "left")
    return joined.withColumns({"region": F.coalesce("region", "_k_region"), N_ALIKE: F.coalesce(N_ALIKE, F.lit(1))}).drop(
        *MATCH, "_k_region"
    )


def _age():
    parsed = parse_decimal("months_since")
    return F.when(F.col("age_unit") == "years", F.bround(parsed * 12, 0)).otherwise(parsed)


def counted_layout_rows(filled: DataFrame, well_keys: DataFrame) -> DataFrame:
    """The four conformed layouts in one table, regions as the layouts give
    them, with ``layout``, ``age_unit`` and ``key_row`` kept for region
    resolution. Equal rows are one row with their number in ``n_alike``.
    ``filled`` is ingested rows with labels and staff counts carried down."""
    merged = merge_staffed_duplicates(by_match(conform_sheet_rows(filled)))
    return join_key_regions(merged, well_keys).select(*STAFFED_COLUMNS, "layout", *CARRIED, N_ALIKE)


def written_out(rows: DataFrame) -> DataFrame:
    """Every row as often as its ``n_alike`` says. It comes last, after joins
    and shuffles, which then handle one row for all that are alike."""
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col(N_ALIKE)))
    return rows.withColumn("_each", each).drop("_each", N_ALIKE)


def all_layout_rows(filled: DataFrame, well_keys: DataFrame) -> DataFrame:
    """``counted_layout_rows`` with every row written out."""
    return written_out(counted_layout_rows(filled, well_keys))


def layout_view(stacked: DataFrame, layout: str) -> DataFrame:
    """One layout's rows in its conformed columns."""
    cols = STAFFED_COLUMNS if layout == "staffed" else LAYOUT_COLUMNS
    return stacked.where(F.col("layout") == layout).select(*cols)
