"""Stage tables: named Parquet outputs of a report run that a later run can resume from.

Layout under a run folder::

    <run>/<stage>/attempt-<stamp>-<id>/...      one folder per write attempt
    <run>/<stage>/_commits/<stamp>-<id>         small file naming the attempt
    <run>/together/attempt-<stamp>-<id>/part=.. attempts of several stages written in one pass

A stage is complete once a commit file names a finished attempt. Attempts are
never changed after they are committed and nothing is deleted: a newer commit
simply supersedes an older one, so readers switch tables atomically and a run
stopped half-way leaves only an uncommitted attempt behind. Restarting with
the same run folder reuses every committed stage; running again changes
nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.session import stage_root


def new_stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class StageStore:
    """Writes and resumes named stage tables under one run folder."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.run_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def for_run(cls, spark: SparkSession, run_name: str | None = None) -> StageStore:
        """A store under the cluster's checkpoint folder; a fresh run when no name is given."""
        name = run_name or f"run-{new_stamp()}"
        return cls(spark, f"{stage_root(spark)}/welltally/{name}")

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def committed_attempt(self, name: str) -> str | None:
        """Folder of the newest committed attempt of a stage, or None."""
        commits = self._Path(f"{self.path(name)}/_commits")
        if not self._fs.exists(commits):
            return None
        names = sorted(
            s.getPath().getName() for s in self._fs.listStatus(commits) if not s.getPath().getName().startswith(".")
        )
        if not names:
            return None
        stream = self._fs.open(self._Path(f"{commits.toString()}/{names[-1]}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            attempt = reader.readLine()
        finally:
            stream.close()
        return f"{self.path(name)}/{attempt}"

    def is_complete(self, name: str) -> bool:
        return self.committed_attempt(name) is not None

    def _commit(self, name: str, attempt: str) -> None:
        commits = f"{self.path(name)}/_commits"
        stamp = new_stamp()
        tmp = self._Path(f"{commits}/.{stamp}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(attempt.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._Path(f"{commits}/{stamp}")):
            raise RuntimeError(f"could not commit stage {name}")

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
        """Write a new attempt of a stage and commit it; returns its folder."""
        attempt = f"attempt-{new_stamp()}"
        target = f"{self.path(name)}/{attempt}"
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        self._commit(name, attempt)
        return target

    def write_each(self, df: DataFrame, column: str, names: Mapping[int, str]) -> None:
        """Write a stage for every value of ``column`` in ``names``, all in one
        pass over ``df``, then commit them. A value without rows gets an empty table."""
        together = f"together/attempt-{new_stamp()}"
        df.withColumn("part", F.col(column)).write.mode("errorifexists").partitionBy("part").parquet(self.path(together))
        for value, name in names.items():
            attempt = f"{together}/part={value}"
            if self._fs.exists(self._Path(self.path(attempt))):
                self._commit(name, f"../{attempt}")
            else:
                self.write(name, df.limit(0))

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        attempt = self.committed_attempt(name)
        if attempt is None:
            raise FileNotFoundError(f"stage {name} has no committed attempt under {self.run_dir}")
        return self.spark.read.format(fmt).load(attempt)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        refresh: bool = False,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Reuse the committed stage, or build, write and commit it, then read it back.

        Reading back cuts the lineage: later stages start from files on shared
        storage, not from a recomputation of everything before them.
        """
        if refresh or not self.is_complete(name):
            self.write(name, build(), partition_by)
        df = self.read(name)
        # Partition columns come back last; restore the stage's own order.
        return df.select(*columns) if columns else df
