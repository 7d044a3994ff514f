"""Region names: aliases, slugs, report order and filling missing regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.functions.text import clean_text, mask_subtotal_label, slug_region
from welltally.session import broadcast_if_small

# Order in which rows are "first" at a site: sheet stacking order, then file,
# then sheet row, then the key row that gave the region.
FIRST_ROW_ORDER = ["sheet_seq", "source_file", "row_no", "key_row"]


# Which step gave a row its region: the sheet or its key, the fixed site
# lookup, or the first row at the same site.
GIVEN, FROM_LOOKUP, FROM_SITE = "given", "lookup", "site"


def apply_aliases(df: DataFrame, aliases: DataFrame, column: str) -> DataFrame:
    """Replace names found in the alias table (exact text); others pass through.

    The alias table is a handful of spelling fixes, broadcast after a size check.
    """
    table = broadcast_if_small(aliases.select(F.col("alias").alias("_alias"), F.col("region").alias("_alias_to")))
    joined = df.join(table, F.col(column) == F.col("_alias"), "left")
    return joined.withColumn(column, F.coalesce("_alias_to", column)).drop("_alias", "_alias_to")


def slug_and_alias(df: DataFrame, aliases: DataFrame, column: str = "region") -> DataFrame:
    """Slug a region name ('/' to '_') and apply the aliases again."""
    return apply_aliases(df.withColumn(column, slug_region(column)), aliases, column)


def attach_rank(df: DataFrame, levels: DataFrame, column: str = "region", rank_col: str = "region_rank") -> DataFrame:
    """Report rank of an exactly equal level name, else NULL. Levels are a few
    rows, broadcast after a size check."""
    table = broadcast_if_small(levels.select(F.col("region").alias("_level"), F.col("rank").alias(rank_col)))
    return df.join(table, F.col(column) == F.col("_level"), "left").drop("_level")


def fill_from_lookup(rows: DataFrame, location_regions: DataFrame) -> DataFrame:
    """Missing region from the fixed site lookup (exact location text)."""
    lookup = broadcast_if_small(
        location_regions.select(F.col("location").alias("_lk_location"), F.col("region").alias("_lk_region"))
    )
    joined = rows.join(lookup, F.col("location") == F.col("_lk_location"), "left")
    found = F.when(F.col("region").isNotNull(), GIVEN).when(F.col("_lk_region").isNotNull(), FROM_LOOKUP)
    return joined.withColumns({"region_source": found, "region": F.coalesce("region", "_lk_region")}).drop(
        "_lk_location", "_lk_region"
    )


def first_rows_at_sites(rows: DataFrame) -> DataFrame:
    """Per snapshot and site, its first row's ``place`` and region, and how many
    of its rows lack a region (``n_missing``)."""
    place = F.struct(*[F.col(c) for c in FIRST_ROW_ORDER])
    return rows.groupBy("report_date", "location").agg(
        F.min(place).alias("place"), F.min_by("region", place).alias("region"), F.count_if(F.col("region").isNull()).alias("n_missing")
    )


def merge_first_rows(firsts: DataFrame) -> DataFrame:
    """(location, region) of each site's first row over all snapshots."""
    return firsts.groupBy("location").agg(F.min_by("region", "place").alias("region"))


def fill_from_first_at_site(rows: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Missing region from the first row at the same location.

    "First" follows ``FIRST_ROW_ORDER`` and that row's region may itself be
    missing; NULL locations form one site. The first row per site is found
    with ``min_by``, which aggregates partially before the shuffle, so a site
    holding a large share of all rows costs one small row per task. Only the
    rows still missing a region take part in the join back. ``firsts`` gives
    the sites' first regions where ``rows`` are only a part of all.
    """
    if firsts is None:
        order = F.struct(*[F.col(c) for c in FIRST_ROW_ORDER])
        firsts = rows.groupBy("location").agg(F.min_by("region", order).alias("region"))
    firsts = firsts.select(F.col("location").alias("_site"), F.col("region").alias("_first_region"))
    known = rows.where(F.col("region").isNotNull())
    missing = rows.where(F.col("region").isNull())
    filled = (
        missing.join(firsts, F.col("location").eqNullSafe(F.col("_site")), "left")
        .withColumns({"region": F.col("_first_region"), "region_source": F.when(F.col("_first_region").isNotNull(), FROM_SITE)})
        .drop("_site", "_first_region")
    )
    return known.unionByName(filled)


def impute_regions(rows: DataFrame, location_regions: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Site lookup first, then the first row at the same site. A region already
    present is never overridden. Adds ``region_source``."""
    return fill_from_first_at_site(fill_from_lookup(rows, location_regions), firsts)


def canonical_region_names(
    snapshot_rows: DataFrame,
    well_keys: DataFrame,
    location_regions: DataFrame,
    aliases: DataFrame,
    levels: DataFrame,
) -> DataFrame:
    """Every region spelling met in sheets, key sheet and site lookup, with its
    display name, slug and report rank, and how many rows carry it."""
    texts = (
        snapshot_rows.select(clean_text("region").alias("raw_region"))
        .unionByName(well_keys.select(clean_text("region").alias("raw_region")))
        .unionByName(location_regions.select(clean_text("region").alias("raw_region")))
    )
    counted = (
        texts.where(F.col("raw_region").isNotNull() & mask_subtotal_label("raw_region").isNotNull())
        .groupBy("raw_region")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    shown = apply_aliases(counted.withColumn("display", F.col("raw_region")), aliases, "display")
    slugged = slug_and_alias(shown.withColumn("slug", F.col("display")), aliases, "slug")
    ranked = attach_rank(slugged, levels, "slug", "rank")
    return ranked.select("raw_region", "display", "slug", "rank", "n_rows")
