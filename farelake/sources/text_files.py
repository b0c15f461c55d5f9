"""Readers for directories with one document per file: archived JSON and hand-written watchlists."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    pandas_udf,
    replace,
    substr,
    substring_index,
    url_decode,
    xxhash64,
)

from farelake.schemas import WATCHLISTS
from farelake.sources.files import Folder
from farelake.sources.inputs import create_file_stream_reader
from farelake.sources.scratch import ScratchFolder


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a directory into one row of ``file_name`` and ``content``."""
    return _read_whole_files(spark, folder).unionByName(
        read_skipped_files(spark, folder)
    )


def stream_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new files in a directory as ``file_name`` and ``content``. Spark skips empty and hidden files."""
    files_df = create_file_stream_reader(spark).text(str(folder), wholetext=True)
    return files_df.select(_file_name(), make_valid_utf8("value").alias("content"))


def read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files that Spark's readers skip: empty files, and JSON files whose names start with _ or a dot."""
    empty_files_df = _find_empty_files(_read_whole_files(spark, folder))
    hidden_paths = Folder(spark, folder).glob("[_.]*.json")
    if not hidden_paths:
        return empty_files_df
    # The archive never generates such names, so they are rare enough to read from temp copies with a prefix.
    temp_dir = ScratchFolder(spark)
    for path in hidden_paths:
        temp_dir.copy_in(path, f"x{path.rpartition('/')[2]}")
    prefixed_df = read_archive_folder(spark, temp_dir.path)
    return empty_files_df.unionByName(
        prefixed_df.withColumn("file_name", substr("file_name", lit(2)))
    )


def read_watchlist_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one watchlist per YAML file. The YAML keys are the columns of the watchlist table.

    ``path`` may be a file, a directory or a glob. ``watchlist_id`` defaults to a hash of the full file path.
    """
    try:
        import yaml
    except ImportError as exc:
        raise ImportError(
            "Reading YAML watchlists needs PyYAML, which the extra farelake[yaml] adds."
        ) from exc

    def yaml_to_json(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: json.dumps(yaml.safe_load(text) or {}, default=str)
        )

    parsed = from_json(
        pandas_udf(yaml_to_json, "string")("value"), WATCHLISTS, {"mode": "FAILFAST"}
    )
    return (
        spark.read.text(str(path), wholetext=True)
        .select("_metadata.file_path", parsed.alias("watchlist"))
        .select("file_path", "watchlist.*")
        .withColumn("watchlist_id", coalesce("watchlist_id", xxhash64("file_path")))
        .drop("file_path")
    )


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(str(folder))
    return files_df.select(
        _file_name(), make_valid_utf8(col("content").cast("string")).alias("content")
    )


def _find_empty_files(non_empty_df: DataFrame) -> DataFrame:
    """Return the files that Spark listed but produced no row for. The file listing never leaves the JVM."""
    spark = non_empty_df.sparkSession
    jvm = non_empty_df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        non_empty_df._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return listing_df.select(_file_name("value"), lit("").alias("content")).join(
        non_empty_df, "file_name", "left_anti"
    )


def _file_name(uri_col: str = "_metadata.file_path") -> Column:
    # Escape literal plus signs, which url_decode would turn into spaces.
    encoded = replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")
