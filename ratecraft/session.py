"""Spark session settings and the shared folder used to cut lineage.

Long chains (split, then five dependent fitting stages) are cut with
``DataFrame.checkpoint()``, which writes to the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
that survives the loss of an executor, so it is read from the session and
never invented there.  Only a ``local[...]`` session without the setting gets
a private temporary folder, which is what tests and laptops want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings a production session should carry; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A zip archive is one row; keep Arrow batches of archives small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ratecraft",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of this session.

    Order: the folder already set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting.  A local-mode session with neither gets
    a fresh temporary folder; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratecraft-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "so that lineage cuts survive the loss of an executor")
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The checkpointed plan keeps its output partitioning, so a table that was
    hash-partitioned before the cut can still feed joins and aggregations on
    that key without another shuffle.  The rows are persisted while the
    checkpoint is written, so the plan runs once rather than twice (once to
    count, once to write).
    """
    checkpoint_dir(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()


def materialize(df: DataFrame, label: str = "table",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet under the shared checkpoint folder and read it back.

    This cuts lineage like ``reliable_checkpoint`` and survives executor loss,
    but the copy is columnar: later stages read only the columns they use,
    and the measured file sizes let adaptive execution pick broadcast joins
    for small results on facts rather than on estimates.  ``partition_by``
    writes one folder per value, so a later filter on it reads only its
    folders.
    """
    path = scratch_path(df.sparkSession, label)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the parquet table ``name`` of ``out_dir`` and read it back.

    ``read_table`` finds it there, so one job's output folder can feed another.
    An existing table is an error: nothing is replaced.
    """
    df.write.parquet(table_path(out_dir, name))
    return read_table(df.sparkSession, out_dir, name)


def merge_rows(df: DataFrame, out_dir: str, name: str, part: Column) -> DataFrame:
    """Add the distinct rows of ``df`` that the table ``name`` lacks, and return the table.

    ``part`` is an integer worked out from a row that takes few values, such as
    its year.  The table has a folder for each, and only folders that ``df``
    has rows for are compared with it, so the cost of a delivery doesn't grow
    with all that came before.  Rows must not hold nulls.  A repeated or
    interrupted run adds only what is still missing.
    """
    spark, path = df.sparkSession, table_path(out_dir, name)
    rows = df.withColumn("part", part.cast("int"))
    rows.limit(0).write.mode("ignore").partitionBy("part").parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    concerned = [r.part for r in rows.select("part").distinct().collect()]
    new = rows.distinct().join(table.where(F.col("part").isin(concerned)), rows.columns, "left_anti")
    new.repartition("part", *df.columns[:1]).write.mode("append").partitionBy("part").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).drop("part")
