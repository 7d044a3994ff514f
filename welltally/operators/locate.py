"""Attach registry numbers and positions to observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.operators.observations import OBSERVATION_COLUMNS, count_column
from welltally.operators.regions import slug_and_alias

LOCATED_COLUMNS = [*OBSERVATION_COLUMNS, "obs_number", "sys_id", "geom"]


def locate_observations(
    observations: DataFrame, registry: DataFrame, aliases: DataFrame, extract_col: str | None = None
) -> DataFrame:
    """Every observation, left-joined to the loaded registry on the numeric
    observation number. A number registered twice gives two rows; no match
    gives NULL number and position; a missing well number matches nothing.
    Region names are slugged and canonical.

    ``extract_col`` names a column that both tables have when the registry
    holds several extracts: a row then matches wells of its own extract only.

    Adaptive execution broadcasts the registry side only when its measured
    size allows, and otherwise sort-merge joins, splitting skewed numbers.
    """
    extract = F.col(extract_col) if extract_col else F.lit(None).cast("date")
    reg = registry.select(
        F.col("obs_number_value").alias("_reg_no"), extract.alias("_extract"), "obs_number", "sys_id", "geom"
    ).where(F.col("_reg_no").isNotNull())
    slugged = slug_and_alias(observations, aliases, "region")
    matches = F.col("well_id").cast("double") == F.col("_reg_no")
    if extract_col:
        matches = matches & (F.col(extract_col) == F.col("_extract"))
    joined = slugged.join(reg, matches, "left")
    return joined.select(*LOCATED_COLUMNS, *count_column(observations))


def unobserved_registry_wells(registry: DataFrame, observations: DataFrame) -> DataFrame:
    """Registry rows whose number no snapshot ever observed.

    This is the registry-only side of a full outer match of registry and
    observations, computed as an anti join so the observed side is never
    widened.
    """
    observed = observations.where(F.col("well_id").isNotNull()).select(
        F.col("well_id").cast("double").alias("_obs_no")
    )
    return registry.join(observed, F.col("obs_number_value") == F.col("_obs_no"), "left_anti").select(
        "sys_id", "tag", "obs_number", "geom"
    )


def full_registry_match(located: DataFrame, registry: DataFrame) -> DataFrame:
    """Located observations and the registry wells that none of them names, in
    one table: ``match`` tells whether a row has both sides, only the
    ``observation`` or only the ``registry`` entry, and ``well_number`` is the
    number of whichever side there is.

    ``located`` already holds the matched pairs, so only the registry's own
    wells are added. Those without a number can't match and skip the join,
    which would send them all to one task.
    """
    observed = located.select(F.col("well_id").cast("double").alias("obs_number_value")).where(
        F.col("obs_number_value").isNotNull()
    )
    numbered = registry.where(F.col("obs_number_value").isNotNull()).join(observed, "obs_number_value", "left_anti")
    rest = registry.where(F.col("obs_number_value").isNull()).select(numbered.columns).unionByName(numbered)
    matched = F.when(F.col("sys_id").isNotNull(), "both").otherwise("observation")
    pairs = located.select(matched.alias("match"), F.col("well_id").cast("double").alias("well_number"), *located.columns)
    added = rest.select(
        F.lit("registry").alias("match"), F.col("obs_number_value").alias("well_number"), "sys_id", "obs_number", "geom"
    )
    return pairs.unionByName(added, allowMissingColumns=True)
