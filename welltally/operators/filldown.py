"""Carry the last present value down an ordered sheet, without one task per sheet.

A plain ``last(ignorenulls=True)`` window partitioned by sheet puts a whole
sheet into one task; one workbook may hold a large share of all rows. Here
each sheet is cut into blocks of ``block_rows`` consecutive row numbers:

1. a window over (sheet, block) fills within the block, so a window
   partition never exceeds ``block_rows`` rows;
2. a per-block summary (one row per block, with the block's last present
   value) is filled across blocks with a window over the sheet, which holds
   only ``rows / block_rows`` small rows;
3. each row takes its in-block value, else the value carried into its block.

The block summary is joined back on (sheet, block); Spark shuffles only that
small table (or broadcasts it once its measured size allows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 65536

_BLOCK = "_fill_block"


def fill_down(
    df: DataFrame,
    columns: dict[str, Column | str],
    partition_cols: Sequence[str],
    order_col: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    block_col: str | None = None,
    labels_from: DataFrame | None = None,
) -> DataFrame:
    """Add one column per entry of ``columns``: the value of the given
    expression on the nearest row at or above this one (by ``order_col``,
    within ``partition_cols``) where it is not NULL; NULL above the first.

    ``order_col`` must be an integral row number, unique within a partition.
    When ``df`` already carries the block of each row in ``block_col``
    (``floor(order_col / block_rows)``), windows partition on that column and
    reuse whatever shuffle produced it.

    The block summary is taken from ``labels_from`` when given: the rows that
    ``df`` was made from, with the same columns and possibly repeated rows.
    Reading only their order and labels again costs less than running
    whatever made ``df`` twice.
    """
    parts = list(partition_cols)
    raw = {name: (F.col(expr) if isinstance(expr, str) else expr) for name, expr in columns.items()}
    blk = block_col or _BLOCK
    staged = df if block_col else df.withColumn(_BLOCK, F.floor(F.col(order_col) / F.lit(block_rows)))
    staged = staged.withColumns({f"_raw_{n}": e for n, e in raw.items()})

    in_block = Window.partitionBy(*parts, blk).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    staged = staged.withColumns({f"_local_{n}": F.last(f"_raw_{n}", ignorenulls=True).over(in_block) for n in raw})

    source = staged if labels_from is None else labels_from.withColumns({f"_raw_{n}": e for n, e in raw.items()})
    summary = source.groupBy(*parts, blk).agg(
        *[
            F.max_by(f"_raw_{n}", F.when(F.col(f"_raw_{n}").isNotNull(), F.col(order_col))).alias(f"_last_{n}")
            for n in raw
        ]
    )
    before = Window.partitionBy(*parts).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *parts,
        blk,
        *[F.last(f"_last_{n}", ignorenulls=True).over(before).alias(f"_carry_{n}") for n in raw],
    ).where(F.coalesce(*[f"_carry_{n}" for n in raw]).isNotNull())

    joined = staged.join(carried, on=[*parts, blk], how="left")
    out = joined.withColumns({n: F.coalesce(f"_local_{n}", f"_carry_{n}") for n in raw})
    drop = ([] if block_col else [_BLOCK]) + [f"_{k}_{n}" for n in raw for k in ("raw", "local", "carry")]
    return out.drop(*drop)
