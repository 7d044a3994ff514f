"""How wells change from one snapshot to the next: state changes, overdue
spells, and how much record was validated.

Each well is first reduced to one row per snapshot it appears in. Snapshots
are numbered in date order, so a window over one well's few rows sees both its
neighbouring snapshots and the gaps between them; wells are never multiplied
by snapshots they have no row in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltally.operators.stats import TARGET_MONTHS
from welltally.session import broadcast_if_small

ABSENT, INACTIVE, OVERDUE, ON_TARGET, UNKNOWN = "absent", "inactive", "overdue", "on_target", "unknown"


def _snapshots(rows: DataFrame) -> DataFrame:
    """(report_date, snapshot, next_date): the distinct dates, numbered from 1.
    One small row per snapshot, so a single ordered window is fine."""
    in_order = Window.orderBy("report_date")
    return broadcast_if_small(
        rows.select("report_date")
        .distinct()
        .select("report_date", F.row_number().over(in_order).alias("snapshot"), F.lead("report_date").over(in_order).alias("next_date"))
    )


def _neighbour(value: Column | str, step: int) -> Column:
    """The well's value in the snapshot just before (-1) or after (1); NULL
    when the well has no row there."""
    well = Window.partitionBy("well_id").orderBy("snapshot")
    return F.when(F.lag("snapshot", -step).over(well) == F.col("snapshot") + step, F.lag(value, -step).over(well))


def well_states(observations: DataFrame, target: float = TARGET_MONTHS) -> DataFrame:
    """One row per well and snapshot it appears in, with its ``state`` there.

    A well is inactive if all its rows are; otherwise the greatest recorded
    age of its active rows (``months_max``) tells whether it is overdue, on
    target, or unknown when no age is recorded.
    """
    wells = observations.where(F.col("well_id").isNotNull())
    active = F.col("inactive") == "N"
    per_well = wells.groupBy("well_id", "report_date").agg(
        F.max(active).alias("active"), F.max(F.when(active, F.col("months_since"))).alias("months_max")
    )
    m = F.col("months_max")
    state = (
        F.when(~F.col("active"), INACTIVE).when(m > target, OVERDUE).when(m <= target, ON_TARGET).otherwise(UNKNOWN)
    )
    return per_well.join(_snapshots(wells), "report_date").select(
        "well_id", "report_date", "snapshot", "next_date", state.alias("state"), "months_max"
    )


def status_changes(states: DataFrame) -> DataFrame:
    """Wells per snapshot and pair of states before and now. A well that was or
    has become absent counts; one absent from both snapshots doesn't."""
    before = _neighbour("state", -1)
    seen = states.select(
        "report_date",
        "next_date",
        F.when(F.col("snapshot") > 1, F.coalesce(before, F.lit(ABSENT))).alias("before"),
        "state",
        _neighbour("state", 1).isNull().alias("leaves"),
    )
    arrivals = F.struct("report_date", F.col("before").alias("state_before"), F.col("state").alias("state_now"))
    departures = F.struct(
        F.col("next_date").alias("report_date"), F.col("state").alias("state_before"), F.lit(ABSENT).alias("state_now")
    )
    changes = F.array(
        F.when(F.col("before").isNotNull(), arrivals), F.when(F.col("leaves") & F.col("next_date").isNotNull(), departures)
    )
    pairs = seen.select(F.explode(F.array_compact(changes)).alias("change")).select("change.*")
    return pairs.groupBy("report_date", "state_before", "state_now").agg(F.count(F.lit(1)).alias("n_wells"))


def overdue_spells(states: DataFrame) -> DataFrame:
    """Longest unbroken runs of snapshots in which a well is overdue, and the
    state that ended each (NULL while it lasts to the newest snapshot)."""
    following = F.when(F.col("next_date").isNotNull(), F.coalesce(_neighbour("state", 1), F.lit(ABSENT)))
    # Successive overdue snapshots keep the same distance to their count.
    place = F.row_number().over(Window.partitionBy("well_id", "state").orderBy("snapshot"))
    runs = (
        states.withColumn("following", following)
        .where(F.col("state") == OVERDUE)
        .withColumn("run", F.col("snapshot") - place)
    )
    return runs.groupBy("well_id", "run").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max("months_max").alias("months_max"),
        F.max_by("following", "snapshot").alias("ended_as"),
    ).drop("run")


def validation_progress(observations: DataFrame) -> DataFrame:
    """Per snapshot and region, how far wells' validated-to dates moved since
    the snapshot before. The backlog shrinks where ``days_gained`` exceeds
    ``days_passed``. Wells in two regions count in both."""
    wells = observations.where(F.col("well_id").isNotNull())
    per_well = (
        wells.groupBy("well_id", "report_date")
        # In a struct, a missing region is a member of the set as well.
        .agg(F.max("date_validated").alias("validated"), F.collect_set(F.struct("region")).alias("regions"))
        .join(_snapshots(wells), "report_date")
    )
    compared = (
        per_well.select(
            "report_date",
            "regions",
            F.datediff("validated", _neighbour("validated", -1)).cast("bigint").alias("gained"),
            F.datediff("report_date", _neighbour("report_date", -1)).cast("bigint").alias("passed"),
        )
        .where(F.col("gained").isNotNull())
        .select("report_date", F.explode("regions").alias("r"), "gained", "passed")
    )
    return compared.groupBy("report_date", F.col("r.region").alias("region")).agg(
        F.count(F.lit(1)).alias("n_wells"),
        F.count_if(F.col("gained") > 0).alias("n_advanced"),
        F.count_if(F.col("gained") == 0).alias("n_unchanged"),
        F.count_if(F.col("gained") < 0).alias("n_set_back"),
        F.sum("gained").alias("days_gained"),
        F.sum("passed").alias("days_passed"),
    )
