"""Column expressions that read the text typed into validation sheets.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the sheets spell it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent. Hex, "Inf",
# "NaN", thousands separators and suffixes such as "12d" are not numbers.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Characters stripped from both ends of typed text.
WHITESPACE = " \t\r\n\f\u000b"

# A region label containing either of these marks a subtotal or a share,
# not a section heading (matched case-sensitively, anywhere in the text).
SUBTOTAL_MARKS = ("%", "Total")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; text that ends up empty becomes NULL.

    Trimming a set of characters is slow, so only text that starts or ends
    below '!', the first character after the space, is trimmed."""
    c = col_of(c)
    t = F.btrim(c, F.lit(WHITESPACE))
    return F.when((c < "!") | (F.substring(c, -1, 1) < "!"), F.when(t != "", t)).otherwise(c)


def is_decimal_text(c: Column | str) -> Column:
    """True when the (already trimmed) text is a plain decimal number."""
    return col_of(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to double; anything else (including NULL) to NULL."""
    c = col_of(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def parse_well_id(c: Column | str) -> Column:
    """Typed well number to a long.

    One leading '#' is dropped, the rest must be decimal text, and fractions
    are truncated toward zero ('#12' -> 12, '007' -> 7, '12.7' -> 12,
    '1e2' -> 100, '##12' and '12A' -> NULL).
    """
    c = col_of(c)
    stripped = F.when(c.startswith("#"), F.substr(c, F.lit(2))).otherwise(c)
    return parse_decimal(stripped).try_cast("bigint")


def mask_subtotal_label(c: Column | str) -> Column:
    """NULL for labels that are subtotals ('Total', 'Total wells') or shares ('85%')."""
    c = col_of(c)
    hit = F.lit(False)
    for mark in SUBTOTAL_MARKS:
        hit = hit | c.contains(mark)
    return F.when(~hit, c)


def mask_dash(c: Column | str) -> Column:
    """NULL for staff-count text containing '-' ('-', 'A-B', '2 - vacant')."""
    c = col_of(c)
    return F.when(~c.contains("-"), c)


def slug_region(c: Column | str) -> Column:
    """Region display name to its slug: every '/' becomes '_'."""
    return F.translate(col_of(c), "/", "_")


def grade_value(c: Column | str) -> Column:
    """Validation grade text to a number.

    'G' and 'Y' are graded (1), 'NG', 'N' and 'sort of' are not (0),
    'not available' and '-' are unknown, and any other text is read as a
    decimal number when it is one. Case matters: 'g' is unknown.
    """
    c = col_of(c)
    return (
        F.when(c.isin("G", "Y"), F.lit(1.0))
        .when(c.isin("NG", "N", "sort of"), F.lit(0.0))
        .when(c.isin("not available", "-"), F.lit(None).cast("double"))
        .otherwise(parse_decimal(c))
    )


def na_text(c: Column | str) -> Column:
    """Text for labels: a missing part prints as 'NA'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("NA"))
