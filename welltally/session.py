"""Session settings the report's jobs rely on, and the shared stage folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# SQL settings that suit these jobs at any scale: adaptive execution re-plans
# joins from runtime sizes (turning a small side into a broadcast only once
# its size is measured), coalesces small shuffle partitions and splits skewed
# ones. The session time zone is pinned so dates never shift.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "welltally", master: str | None = None, **conf: str) -> SparkSession:
    """A session for running the report from the command line or a notebook."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SQL_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def stage_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stage tables and lineage cuts go there so they survive lost executors.
    The setting belongs to whoever runs the cluster; jobs only read it.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # Set at run time with SparkContext.setCheckpointDir instead.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
            "(for example an HDFS or object-store path) before running staged jobs"
        )
    return root.rstrip("/")


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and
    read it back, cutting the lineage. Used between rounds of iterative jobs
    so each round starts from files, not from a replay of every earlier round."""
    import uuid

    spark = df.sparkSession
    path = f"{stage_root(spark)}/welltally/rounds/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Largest estimated size (bytes) a lookup may have and still be broadcast by
# name; beyond it the join is left to adaptive execution.
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``: file sizes for a table read
    from storage, scaled by the columns kept. No job runs."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a lookup for broadcast when its estimated size is within
    ``limit``; a larger one is returned unmarked, so the join is planned from
    measured sizes (a shuffle join if it stays large)."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
