"""Ingest of submitted sheet rows: de-duplicate re-deliveries, conform text,
stamp each row with its snapshot's date, layout and age unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltally.functions.text import clean_text
from welltally.session import broadcast_if_small

SHEET_KEY = ["source_file", "sheet_seq", "row_no"]
TEXT_COLUMNS = [
    "region",
    "grade_code",
    "fte",
    "inactive",
    "well_id",
    "location",
    "months_since",
    "initial_cost",
    "comment",
]
INGESTED_COLUMNS = [
    "source_file",
    "sheet_seq",
    "row_no",
    "report_date",
    "layout",
    "age_unit",
    "region",
    "grade_code",
    "fte",
    "inactive",
    "well_id",
    "location",
    "date_validated",
    "months_since",
    "initial_cost",
    "comment",
]

# Rows of one sheet are handled in blocks of this many consecutive row
# numbers, so no window partition grows with the size of a workbook.
BLOCK_ROWS = 65536
# Internal column holding a row's block; windows partition on it so the
# shuffle that removes re-deliveries is reused by the fill-down of labels.
BLOCK_COL = "row_block"


def sheet_window() -> Window:
    """Rows of one block of one sheet, in sheet order. A sheet has one layout;
    naming it lets a filter on the layout reach the rows before the shuffle."""
    return Window.partitionBy("source_file", "sheet_seq", "layout", BLOCK_COL).orderBy("row_no")


def conform_text(rows: DataFrame) -> DataFrame:
    """Trim every text column; empty text becomes NULL. Case and accents are kept."""
    return rows.withColumns({c: clean_text(c) for c in ["source_file", *TEXT_COLUMNS]})


def drop_redeliveries(rows: DataFrame) -> DataFrame:
    """Keep one row per (source_file, sheet_seq, row_no).

    Re-delivered rows are identical copies, so after sorting a block of a
    sheet by row number a copy is simply a row whose predecessor has the same
    number. The shuffle this needs, by (file, sheet, block), is the same one
    the fill-down of section labels uses, so it is paid once.
    """
    prev = F.lag("row_no").over(sheet_window())
    return rows.withColumn("_prev_row", prev).where(
        F.col("_prev_row").isNull() | (F.col("_prev_row") != F.col("row_no"))
    ).drop("_prev_row")


def manifest_fields(manifest: DataFrame) -> DataFrame:
    """The per-sheet fields stamped on every row; one row per sheet, broadcast
    after a size check."""
    return broadcast_if_small(manifest.select("sheet_seq", "report_date", "layout", "age_unit"))


def conformed_blocks(rows: DataFrame, manifest: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Conformed rows of known sheets as delivered, repeats included, each with its ``row_block``."""
    known = rows.join(manifest_fields(manifest), "sheet_seq", "inner")
    return conform_text(known).withColumn(BLOCK_COL, F.floor(F.col("row_no") / F.lit(block_rows)))


def ingest_with_blocks(rows: DataFrame, manifest: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Ingested rows plus the internal ``row_block`` column later windows share."""
    return drop_redeliveries(conformed_blocks(rows, manifest, block_rows)).select(*INGESTED_COLUMNS, BLOCK_COL)


def ingest_snapshot_rows(rows: DataFrame, manifest: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Conformed rows of known sheets: one per (source_file, sheet_seq, row_no).

    Label, subtotal and blank rows stay, because later steps read the order.
    """
    return ingest_with_blocks(rows, manifest, block_rows).drop(BLOCK_COL)


def quarantined_rows(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows whose sheet is not in the manifest, kept apart as delivered."""
    return rows.join(broadcast_if_small(manifest.select("sheet_seq")), "sheet_seq", "left_anti")


def ingest_counts(rows: DataFrame, ingested: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per sheet: rows read, rows that were repeated deliveries, rows quarantined."""
    read = rows.groupBy("sheet_seq").agg(F.count(F.lit(1)).alias("n_read"))
    kept = ingested.groupBy("sheet_seq").agg(F.count(F.lit(1)).alias("n_distinct"))
    known = broadcast_if_small(manifest.select("sheet_seq", F.lit(True).alias("_known")))
    return (
        read.join(kept, "sheet_seq", "left")
        .join(known, "sheet_seq", "left")
        .select(
            "sheet_seq",
            "n_read",
            F.when(F.col("_known").isNotNull(), F.col("n_read") - F.coalesce("n_distinct", F.lit(0)))
            .otherwise(F.lit(0))
            .alias("n_repeated"),
            F.when(F.col("_known").isNull(), F.col("n_read")).otherwise(F.lit(0)).alias("n_quarantined"),
        )
    )
