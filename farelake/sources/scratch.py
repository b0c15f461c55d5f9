"""Temporary tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage and lets it survive executor loss. It also gives Spark size
statistics for deciding whether to broadcast the table in later joins.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.files import TemporaryFolder


class ScratchFolder(TemporaryFolder):
    """A private scratch directory. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, shared_folder(spark))

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads the written files."""
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_location(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    return ScratchFolder(spark).path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a temporary table that is deleted on application exit."""
    return ScratchFolder(df.sparkSession).table(df)
