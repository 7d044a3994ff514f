"""The well registry over time: versions of each well, positions that moved,
and the registry as it stood on a given day.

An extract lists the whole registry on one day. Wells rarely change, so the
history keeps one row per version, a run of extracts that list the well alike,
instead of one per extract.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltally.functions.text import clean_text, parse_decimal
from welltally.session import broadcast_if_small
from welltally.sources.stages import StageStore

FACTS = ["tag", "obs_number", "x", "y"]
VERSION_COLUMNS = ["sys_id", "valid_from", "valid_to", *FACTS]
VERSION_SCHEMA = "sys_id bigint, valid_from date, valid_to date, tag bigint, obs_number string, x double, y double"


def extract_facts(extracts: DataFrame) -> DataFrame:
    """What a version is made of: tag, number as text, and coordinates."""
    return extracts.select(
        "extract_date", "sys_id", "tag", "obs_number", F.col("geom.x").alias("x"), F.col("geom.y").alias("y")
    )


def _same_facts(a: str, b: str) -> Column:
    same = F.lit(True)
    for c in FACTS:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def registry_versions(extracts: DataFrame) -> DataFrame:
    """Every version of each well over all ``extracts``.

    ``valid_to`` is the first extract that no longer lists the well as it was,
    NULL if the newest one still does. A well that vanishes and returns starts
    a new version.
    """
    in_order = Window.orderBy("extract_date")  # one small row per extract
    days = extracts.select("extract_date").distinct()
    calendar = days.select(
        "extract_date", F.row_number().over(in_order).alias("n"), F.lead("extract_date").over(in_order).alias("next_date")
    )
    well = Window.partitionBy("sys_id").orderBy("n")
    rows = extract_facts(extracts).join(broadcast_if_small(calendar), "extract_date").withColumn("now", F.struct(*FACTS))
    rows = rows.withColumn("before", F.lag("now").over(well)).withColumn("n_before", F.lag("n").over(well))
    goes_on = (F.col("n_before") == F.col("n") - 1) & _same_facts("now", "before")
    numbered = rows.withColumn("version", F.count_if(~F.coalesce(goes_on, F.lit(False))).over(well))
    return (
        numbered.groupBy("sys_id", "version")
        .agg(
            F.min("extract_date").alias("valid_from"),
            F.max_by("next_date", "n").alias("valid_to"),
            *[F.max(c).alias(c) for c in FACTS],
        )
        .select(*VERSION_COLUMNS)
    )


def as_of(history: DataFrame, day: date) -> DataFrame:
    """The versions that were current on ``day``."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


class RegistryHistory:
    """A stored history that grows by one extract at a time.

    Closed versions never change again, so each extract gets a table of its
    own with the versions it closed and those it leaves open; only the open
    ones of the newest table are read for the next. The list of extracts is
    committed last and switches readers to the new state, so a stopped update
    leaves the old history in place.
    """

    def __init__(self, store: StageStore):
        self.store = store

    def extracts(self) -> list[date]:
        """Days of the extracts taken in so far, oldest first."""
        if not self.store.is_complete("extracts"):
            return []
        return sorted(r.extract_date for r in self.store.read("extracts").collect())

    def _commit(self, versions: DataFrame, days: list[date]) -> None:
        is_open = F.col("valid_to").isNull()
        self.store.write(f"versions-{days[-1]}", versions.withColumn("is_open", is_open), ("is_open",))
        self.store.write("extracts", self.store.spark.createDataFrame([(d,) for d in days], "extract_date date"))

    def _versions(self, day: date) -> DataFrame:
        # The schema is given because a table may have no rows.
        reader = self.store.spark.read.schema(VERSION_SCHEMA + ", is_open boolean")
        return reader.parquet(self.store.committed_attempt(f"versions-{day}"))

    def start(self, extracts: DataFrame) -> None:
        """Build the history from all ``extracts`` at once."""
        days = sorted(r.extract_date for r in extracts.select("extract_date").distinct().collect())
        if days:
            self._commit(registry_versions(extracts), days)

    def add(self, extract: DataFrame, day: date) -> None:
        """Take in the extract of ``day``. One taken in before changes nothing;
        one older than the newest can't be put in afterwards."""
        days = self.extracts()
        if day in days:
            return
        if days and day < days[-1]:
            raise ValueError(f"the history already reaches {days[-1]}; rebuild it to add the extract of {day}")
        listed = extract_facts(extract.where(F.col("extract_date") == F.lit(day)))
        if not days:
            self._commit(registry_versions(extract.where(F.col("extract_date") == F.lit(day))), [day])
            return
        known = self._versions(days[-1]).where("is_open")
        both = known.alias("old").join(listed.alias("new"), "sys_id", "full")
        is_same = F.col("old.valid_from").isNotNull() & F.col("new.extract_date").isNotNull() & _same_facts("old", "new")
        old = F.struct(
            "sys_id",
            F.col("old.valid_from").alias("valid_from"),
            F.when(~is_same, F.lit(day)).alias("valid_to"),
            *[F.col(f"old.{c}").alias(c) for c in FACTS],
        )
        new = F.struct(
            "sys_id",
            F.lit(day).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
            *[F.col(f"new.{c}").alias(c) for c in FACTS],
        )
        kept = F.when(F.col("old.valid_from").isNotNull(), old)
        opened = F.when(F.col("new.extract_date").isNotNull() & ~is_same, new)
        self._commit(both.select(F.explode(F.array_compact(F.array(kept, opened))).alias("v")).select("v.*"), [*days, day])

    def table(self) -> DataFrame:
        """The whole history."""
        days = self.extracts()
        if not days:
            return self.store.spark.createDataFrame([], VERSION_SCHEMA)
        history = self._versions(days[-1])
        # One table per extract; those the history was started with share the last one's.
        for day in (d for d in days[:-1] if self.store.is_complete(f"versions-{d}")):
            history = history.unionByName(self._versions(day).where("not is_open"))
        return history.select(*VERSION_COLUMNS)


def with_corrected_numbers(extracts: DataFrame, patches: DataFrame) -> DataFrame:
    """``extracts`` with the manual number corrections in place."""
    fixes = patches.select("sys_id", F.col("obs_number").alias("_fixed"))
    joined = extracts.join(fixes, "sys_id", "left")
    return joined.withColumn("obs_number", F.coalesce("_fixed", "obs_number")).drop("_fixed")


def position_changes(extracts: DataFrame, patches: DataFrame) -> DataFrame:
    """Wells whose position differs from that in the extract before which
    lists them, with how many wells of the later extract share their number.

    A position gained or lost is no move. Numbers are corrected first and
    compared as numbers ('012' is '12').
    """
    rows = with_corrected_numbers(extracts, patches).select(
        "sys_id",
        "extract_date",
        "obs_number",
        parse_decimal(clean_text("obs_number")).alias("number"),
        F.col("geom.x").alias("x"),
        F.col("geom.y").alias("y"),
    )
    well = Window.partitionBy("sys_id").orderBy("extract_date")
    moved = rows.select(
        "sys_id",
        F.lag("extract_date").over(well).alias("from_date"),
        F.col("extract_date").alias("to_date"),
        "obs_number",
        "number",
        F.lag("x").over(well).alias("x_before"),
        F.lag("y").over(well).alias("y_before"),
        F.col("x").alias("x_after"),
        F.col("y").alias("y_after"),
    ).where("x_before + x_after + y_before + y_after IS NOT NULL AND (x_before <> x_after OR y_before <> y_after)")
    shared = rows.where(F.col("number").isNotNull()).groupBy(F.col("extract_date").alias("to_date"), "number").agg(
        F.count(F.lit(1)).alias("n_same_number")
    )
    distance = F.hypot(F.col("x_after") - F.col("x_before"), F.col("y_after") - F.col("y_before"))
    return moved.join(shared, ["to_date", "number"], "left").select(
        "sys_id", "from_date", "to_date", "obs_number", "x_before", "y_before", "x_after", "y_after",
        distance.alias("distance_m"), "n_same_number",
    )
