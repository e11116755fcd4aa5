"""Tables of finished stages, kept in shared storage and found again by later runs.

A chain of stages (clean, split, fit) starts from the same input in many
reports.  A ``StageStore`` writes the result of each stage once, in a folder
named by a fingerprint of the input files and settings.  Another report, or a
job started again after a stop, reads what is there and builds only the rest.
Changed files or settings give another folder, so nothing goes stale; old
folders stay until their owner removes them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.session import checkpoint_dir


def input_fingerprint(spark: SparkSession, paths: Sequence[str], settings: dict) -> str:
    """Digest of the names, sizes and times of all files under ``paths`` and of the settings.

    Contents are not read, and only one row reaches the driver however many files there are.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    total = files.agg(F.count("*"), F.sum("file")).first()
    return hashlib.sha256(json.dumps([*map(str, total), settings], sort_keys=True).encode()).hexdigest()[:32]


class StageStore:
    """Written stages of one input.

    The list of finished stages is itself a table.  A stage enters it after
    its own table is complete, so an interrupted one is built again, and two
    jobs that build the same stage at once don't disturb each other.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str], settings: dict, root: str | None = None):
        root = root or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/stages/{input_fingerprint(spark, paths, settings)}"
        listed = spark.createDataFrame([], "stage string, path string")
        listed.write.mode("ignore").parquet(f"{self.folder}/finished")
        rows = spark.read.schema(listed.schema).parquet(f"{self.folder}/finished").collect()
        self._finished = {r.stage: r.path for r in sorted(rows, reverse=True)}

    def table(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table of a stage; ``build`` is only called if no run has finished it."""
        if stage not in self._finished:
            path = f"{self.folder}/{stage}-{uuid.uuid4().hex}"
            build().write.parquet(path)
            self.spark.createDataFrame([(stage, path)], "stage string, path string").coalesce(1).write.mode(
                "append").parquet(f"{self.folder}/finished")
            self._finished[stage] = path
        return self.spark.read.parquet(self._finished[stage])
