"""Column-level building blocks: parsing, dates, geometry and projection."""

from welltally.functions.dates import elapsed_months, month_label, year_label
from welltally.functions.geo import (
    PROVINCIAL_ALBERS,
    AlbersSpec,
    has_position,
    lonlat_to_xy,
    planar_distance,
    ring_signed_area,
    xy_to_lonlat,
)
from welltally.functions.text import (
    DECIMAL_PATTERN,
    clean_text,
    grade_value,
    is_decimal_text,
    mask_dash,
    mask_subtotal_label,
    na_text,
    parse_decimal,
    parse_well_id,
    slug_region,
)

__all__ = [
    "DECIMAL_PATTERN",
    "PROVINCIAL_ALBERS",
    "AlbersSpec",
    "clean_text",
    "elapsed_months",
    "grade_value",
    "has_position",
    "is_decimal_text",
    "lonlat_to_xy",
    "mask_dash",
    "mask_subtotal_label",
    "month_label",
    "na_text",
    "parse_decimal",
    "parse_well_id",
    "planar_distance",
    "ring_signed_area",
    "slug_region",
    "xy_to_lonlat",
    "year_label",
]
