"""Append-only Parquet tables whose writes can be retried safely after a failure."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property, reduce
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from farelake.functions.times import to_naive_utc, timestamp_literal
from farelake.schemas import DATE, DATE_PARTITION_COLUMN, STORE_TABLES, columns
from farelake.sources.files import Folder
from farelake.sources.inputs import (
    GENERATION_METADATA_FILE,
    LATEST_DAY_METADATA_FILE,
    InputTables,
    create_empty_table,
    get_generation,
    get_retained_folder,
    get_latest_day,
    read_parquet,
)


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and sort order of a stored table.

    ``extra`` columns record lineage and are null in externally loaded rows. A ``daily`` table is
    partitioned by the date of ``collected_at``. ``sort_by`` sorts each file, so Parquet statistics
    can be used for data skipping in place of an index.
    """

    schema: StructType
    extra: StructType = field(default_factory=StructType)
    daily: bool = False
    sort_by: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> StructType:
        """The full read schema, including lineage and partition columns."""
        return StructType(
            [
                *self.schema,
                *self.extra,
                *(columns(**{DATE_PARTITION_COLUMN: DATE}) if self.daily else ()),
            ]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the stored schema, filling missing columns with null."""
        if self.daily:
            df = df.withColumn(DATE_PARTITION_COLUMN, to_date("collected_at"))
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f.name if f.name in input_cols else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.stored_schema
            )
        )


class AppendOnlyTable:
    """A table whose data files are never modified or deleted. Assumes a single writer.

    Each append goes to its own ``load=`` directory, so partial output from a failed write is never
    committed by the next one. If the store is built on top of base tables, the base table supplies the
    initial rows and is read-only.
    """

    def __init__(self, tables: InputTables, name: str, layout: TableLayout):
        self.spark = tables.spark
        self.name = name
        self.folder = Folder(tables.spark, tables.path(name))
        self.layout = layout
        self._base = tables.base if name in STORE_TABLES else None
        self._label = ""

    def labelled(self, label: str) -> AppendOnlyTable:
        """Return a view of the table scoped to the appends made under ``label``. Reading it scans no other files."""
        view = copy(self)
        view._label = f"{sha256(label.encode()).hexdigest()[:32]}-"
        return view

    def read(self) -> DataFrame:
        """Read all rows. A table that was never written gives an empty DataFrame with the stored schema."""
        if self._label:
            return reduce(
                DataFrame.union,
                map(self._open, self.folder.glob(f"load={self._label}*")),
                self.empty(),
            )
        appended_df = (
            self.empty() if self.folder.is_empty() else self._open(self.folder.path)
        )
        return (
            self._base_rows.unionByName(appended_df)
            if self._base and not get_generation(self.folder)
            else appended_df
        )

    def is_recent(self) -> Column:
        """Return a predicate that matches at least the latest rows and prunes older date partitions."""
        latest_day = get_latest_day(self.folder)
        return col(DATE_PARTITION_COLUMN) >= latest_day if latest_day else lit(True)

    def append(self, df: DataFrame, *, many_days: bool = False) -> DataFrame:
        """Append ``df`` and return the written rows, read back from storage.

        Set ``many_days`` to repartition before writing when the data spans more than a few days.
        """
        path = f"{self.folder.path}/load={self._label or get_generation(self.folder)}{uuid4()}"
        self._write(df, path, many_days)
        self._note_newest_day(path)
        return self._open(path)

    def keep_only(self, df: DataFrame) -> None:
        """Write ``df`` as a new generation and switch to it atomically. Old files remain but are no longer read."""
        generation = uuid4().hex
        path = get_retained_folder(self.folder.path, generation)
        self._write(df, path, many_days=True)
        self.folder.write_note(LATEST_DAY_METADATA_FILE, "", replace=True)
        self.folder.write_note(GENERATION_METADATA_FILE, generation, replace=True)
        self._note_newest_day(path)

    def missing(
        self, df: DataFrame, key_cols: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet.

        ``predicate`` limits the scan for existing keys. It usually matches nothing, which avoids shuffling ``df``.
        """
        existing_df = self.read() if predicate is None else self.read().where(predicate)
        keys_df = existing_df.select(*key_cols).where(col(key_cols[0]).isNotNull())
        return (
            df if keys_df.isEmpty() else df.join(keys_df, list(key_cols), "left_anti")
        )

    def append_missing(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        predicate: Column | None = None,
        *,
        many_days: bool = False,
    ) -> DataFrame:
        """Append only the rows with new keys. This is idempotent, so a retry completes a partial write."""
        return self.append(self.missing(df, key_cols, predicate), many_days=many_days)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_table(self.spark, self.layout.stored_schema)

    def _write(self, df: DataFrame, path: str, many_days: bool) -> None:
        df = self.layout.conform(df)
        partition_cols = [DATE_PARTITION_COLUMN] if self.layout.daily else []
        if many_days and partition_cols:
            df = repartition_by_day(df, self.layout.sort_by)
        if self.layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.layout.sort_by)
        df.write.partitionBy(*partition_cols).parquet(path)

    def _note_newest_day(self, output_path: str) -> None:
        max_day = max(
            (
                path.rpartition("=")[2]
                for path in Folder(self.spark, output_path).glob(
                    f"{DATE_PARTITION_COLUMN}=[0-9]*"
                )
            ),
            default="",
        )
        if max_day > (get_latest_day(self.folder) or ""):
            self.folder.write_note(LATEST_DAY_METADATA_FILE, max_day, replace=True)

    def _open(self, path: str) -> DataFrame:
        return read_parquet(self.spark, self.layout.stored_schema, path)

    @cached_property
    def _base_rows(self) -> DataFrame:
        return self.layout.conform(self._base.read(self.name))


def repartition_by_day(
    df: DataFrame,
    secondary_cols: Sequence[str],
    hash_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition by date so that tasks don't each write a small file to every date partition.

    Large days are split further by ``secondary_cols``, and skewed values of those by ``hash_col``, which
    defaults to a hash of the row. If ``num_partitions`` is omitted, Spark chooses the partition count.
    """
    range_cols = (
        DATE_PARTITION_COLUMN,
        *secondary_cols,
        hash_col or F.hash(*df.columns),
    )
    return (
        df.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else df.repartitionByRange(*range_cols)
    )


def collected_between(start_date: date, end_date: date) -> Column:
    """Return a partition filter on a daily table for an inclusive date range."""
    return col(DATE_PARTITION_COLUMN).between(lit(start_date), lit(end_date))


def collected_at(timestamp: datetime) -> Column:
    """Return a filter for one collection timestamp that scans only its partition of a daily table."""
    day = to_naive_utc(timestamp).date()
    return collected_between(day, day) & (
        col("collected_at") == timestamp_literal(timestamp)
    )


def collected_in_range_of(df: DataFrame) -> Column:
    """Return a partition filter on a daily table for the range of collection dates in ``df``."""
    day = to_date("collected_at")
    return col(DATE_PARTITION_COLUMN).between(
        df.agg(F.min(day)).scalar(), df.agg(F.max(day)).scalar()
    )
