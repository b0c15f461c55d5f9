"""Readers for input data. Schemas are declared, never inferred."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from farelake.history import FareHistory
from farelake.schemas import (
    DATE,
    DATE_PARTITION_COLUMN,
    INPUT_TABLES,
    STORE_TABLES,
    TEXT,
)
from farelake.sources.files import Folder

# Holds the path of the base history that a store extends without copying.
BASE_METADATA_FILE = "_BASE"
# Holds the date of a non-empty partition of a date-partitioned table, normally the latest.
LATEST_DAY_METADATA_FILE = "_NEWEST_DAY"
# Holds a table's current generation ID. Only present once rows have been retired (logically deleted).
GENERATION_METADATA_FILE = "_GENERATION"


@dataclass(frozen=True)
class InputTables:
    """A directory of tables named ``NAME.parquet``, each a file or a directory. Stores use this layout too.

    Set ``suffix`` to ``csv`` or ``jsonl`` to query a database export or copy it into a store.
    """

    spark: SparkSession
    folder: str
    suffix: str = "parquet"

    @cached_property
    def base(self) -> InputTables | None:
        """The base history that this directory's routes, searches, snapshots and runs extend, if any."""
        base_path = Folder(self.spark, self.folder).read_note(BASE_METADATA_FILE)
        return InputTables(self.spark, base_path) if base_path else None

    def path(self, name: str) -> str:
        """Return the table's path in this directory, which excludes any base history."""
        return f"{self.folder}/{name}.{self.suffix}"

    def read(self, name: str, also: Iterable[StructField] = ()) -> DataFrame:
        """Read a table with its declared schema. See :func:`read_table`."""
        return _union_by_name(
            read_table(self.spark, name, path, also) for path in self._parts(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a Parquet table's existing rows, including retired ones, followed by later appends."""
        # A path may be a single file, which the file stream source only accepts through a glob pattern.
        patterns = (
            path.removesuffix("parquet") + "{parquet}"
            for path in self._parts(name, with_retired=True)
        )
        return _union_by_name(
            stream_table(self.spark, name, pattern) for pattern in patterns
        )

    def as_written(self, name: str) -> DataFrame:
        """Read a Parquet table with the schema in its files, for comparison with the declared schema."""
        non_empty_paths = [
            path
            for path in self._parts(name)
            if not Folder(self.spark, path).is_empty()
        ]
        if not non_empty_paths or any(
            get_generation(Folder(self.spark, path)) for path in non_empty_paths
        ):
            return self.read(name)
        return _union_by_name(map(self.spark.read.parquet, non_empty_paths))

    def history(self) -> FareHistory:
        """Load the fare history: snapshots with their search configs and routes."""
        latest_day = get_latest_day(Folder(self.spark, self.path("fare_snapshots")))
        if latest_day is None:
            return self.history_of(self.read("fare_snapshots"))
        snapshots = self.read(
            "fare_snapshots", also=[StructField(DATE_PARTITION_COLUMN, DATE)]
        )
        return replace(
            self.history_of(snapshots),
            recent=snapshots.where(
                isnull(DATE_PARTITION_COLUMN)
                | (col(DATE_PARTITION_COLUMN) >= latest_day)
            ),
        )

    def history_of(self, snapshots: DataFrame) -> FareHistory:
        """Build a fare history from the given ``snapshots`` and this directory's search configs and routes."""
        return FareHistory(snapshots, self.read("search_configs"), self.read("routes"))

    def _parts(self, name: str, with_retired: bool = False) -> list[str]:
        table_path = self.path(name)
        include_base = (
            name in STORE_TABLES
            and self.base
            and (with_retired or not get_generation(Folder(self.spark, table_path)))
        )
        return (
            [*self.base._parts(name, with_retired), table_path]
            if include_base
            else [table_path]
        )


def read_table(
    spark: SparkSession, name: str, path: str, also: Iterable[StructField] = ()
) -> DataFrame:
    """Read files with the declared schema of the input table ``name``, failing on values that don't match it.

    Paths ending in ``.csv`` are read as CSV with a header, ``.jsonl`` as JSON Lines, and all others as Parquet.
    Parquet reads also include the extra columns in ``also``, which are null where the files lack them.
    """
    path, schema = str(path), INPUT_TABLES[name]
    if path.endswith(".csv"):
        # Multiline CSV files aren't splittable. Snapshots have no free-text columns, so they don't need multiLine.
        raw_df = spark.read.csv(
            path,
            header=True,
            multiLine=name != "fare_snapshots",
            escape='"',
            mode="FAILFAST",
        )
        # Casting accepts database export formats that the CSV reader rejects, such as t and f for booleans.
        return raw_df.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )
    if path.endswith(".jsonl"):
        return spark.read.schema(schema).json(path, mode="FAILFAST")
    return read_parquet(spark, StructType([*schema, *also]), path)


def read_parquet(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read exactly the columns in ``schema``, dropping any extras added by partition discovery.

    For a stored table with retired rows, return the rows retained by its current generation plus later appends.
    """
    generation = get_generation(Folder(spark, path))
    if not generation:
        return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
    loads_df = spark.read.schema(
        StructType([*schema, StructField("load", TEXT)])
    ).parquet(path)
    appended_df = loads_df.where(col("load").startswith(generation)).selectExpr(
        *schema.names
    )
    return read_parquet(spark, schema, get_retained_folder(path, generation)).union(
        appended_df
    )


def get_generation(table_dir: Folder) -> str:
    """Return a stored table's generation ID, or an empty string if no rows have been retired yet."""
    return table_dir.read_note(GENERATION_METADATA_FILE) or ""


def get_retained_folder(table_path: str, generation: str) -> str:
    """Return the path of a generation's retained rows. Streams skip it, so those rows aren't reprocessed."""
    return f"{table_path}/_kept/{generation}"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark ignores those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession, name: str, source_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving anywhere under ``source_dir``, limiting micro-batches to ``batch_bytes``."""
    reader = create_file_stream_reader(spark).schema(INPUT_TABLES[name])
    if batch_bytes:
        if name == "search_responses":
            raise ValueError(
                "Responses can't be streamed in bounded batches, which could cut a run in two."
            )
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(str(source_dir), recursiveFileLookup=True)


def get_latest_day(table_dir: Folder) -> str | None:
    """Return a lower bound on a stored table's latest partition date, if known, without listing files."""
    return table_dir.read_note(LATEST_DAY_METADATA_FILE) or None


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
