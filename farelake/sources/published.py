"""Versioned outputs that are replaced atomically, such as dashboard tables."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.sources.files import Folder
from farelake.sources.inputs import create_empty_table

_COMMIT_MARKER = "_PUBLISHED"
_CURRENT_VERSION_FILE = "_CURRENT"


@dataclass(frozen=True)
class Version:
    """A directory of tables that are published together."""

    spark: SparkSession
    path: str

    @property
    def number(self) -> int:
        """The version's sequence number, in publication order."""
        return int(self.path.rsplit("-", 2)[1])

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table from this version."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.path}/{name}")

    def replace_parts(
        self, name: str, df: DataFrame, partition_expr: Column, previous: Version | None
    ) -> None:
        """Write the numbered partitions present in ``df`` and inherit the rest from ``previous``.

        Inherited partitions aren't copied. A manifest maps each partition to the version directory containing it.
        """
        table_dir = Folder(self.spark, f"{self.path}/{name}")
        df.withColumn("part", partition_expr).hint(
            "rebalance", "part"
        ).write.partitionBy("part").parquet(table_dir.path)
        partition_versions = previous._manifest(name)["holders"] if previous else {}
        partition_versions |= {
            path.rpartition("=")[2]: self.path.rpartition("/")[2]
            for path in table_dir.glob("part=*")
        }
        table_dir.write_note(
            "_MANIFEST",
            json.dumps(
                {"schema": df.schema.jsonValue(), "holders": partition_versions}
            ),
        )

    def part_folders(self, name: str) -> dict[int, str]:
        """Return the path of each partition of a table written by :meth:`replace_parts`."""
        root = self.path.rpartition("/")[0]
        partition_versions = self._manifest(name)["holders"]
        return {
            int(partition): f"{root}/{version}/{name}/part={partition}"
            for partition, version in partition_versions.items()
        }

    def read_parts(
        self, name: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given ``partitions`` (all by default) of a table written by :meth:`replace_parts`."""
        schema = StructType.fromJson(self._manifest(name)["schema"])
        paths = [
            path
            for partition, path in self.part_folders(name).items()
            if partitions is None or partition in partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_table(self.spark, schema)
        )

    def _manifest(self, name: str) -> dict:
        return json.loads(
            Folder(self.spark, f"{self.path}/{name}").read_note("_MANIFEST")
        )


class VersionedOutput:
    """An output location that serves its latest committed version. Assumes a single writer at a time.

    A version is committed by writing a marker file after its last table. Readers therefore switch to all new
    tables atomically, and a failed refresh leaves the previous version current. Older versions are kept for
    in-flight readers and left to the storage's own retention policy to expire.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = self.folder.glob(f"version-*/{_COMMIT_MARKER}")
        return [Version(self.spark, marker.rpartition("/")[0]) for marker in markers]

    def current(self) -> Version | None:
        """Return the current version, if any. Lists versions only if the pointer file is missing or empty."""
        if version_name := self.folder.read_note(_CURRENT_VERSION_FILE):
            return Version(self.spark, f"{self.folder.path}/{version_name}")
        versions = self.versions()
        return versions[-1] if versions else None

    def in_force(self) -> Version:
        """Return the current version, or raise ``FileNotFoundError`` if there is none."""
        if version := self.current():
            return version
        raise FileNotFoundError(
            f"Nothing has been published in {self.folder.path} yet."
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table from the current version."""
        return self.in_force().read(name, schema)

    @contextmanager
    def new_version(self, version_number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write tables into, and commit it if the block exits without an error."""
        if version_number is None:
            current = self.current()
            version_number = current.number + 1 if current else 0
        version_name = f"version-{version_number:012d}-{uuid4().hex}"
        yield Version(self.spark, f"{self.folder.path}/{version_name}")
        self.folder.touch(f"{version_name}/{_COMMIT_MARKER}")
        self.folder.write_note(_CURRENT_VERSION_FILE, version_name, replace=True)
