"""Readers for the Parquet tables the jobs work on.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame; callers select the columns they need so the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream.

    A table stored as a single file is picked out of its folder with a glob
    filter, since a file stream source watches folders. Spark tells which it is, on any file system.
    """
    path = table_path(root, name)
    table = spark.read.parquet(path)
    schema, files = table.schema, table.inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if [os.path.basename(file) for file in files] != [os.path.basename(path)]:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def read_publications(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "publications", columns)


def read_stop_word_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words", ["word"])


def read_purchase_lines(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "purchase_lines", columns)


def read_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_lines", ["line_id", "file_name", "line_no", "line"])


def read_trade_text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_text_lines", ["line_id", "file_name", "line_no", "line"])


def read_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_requests", ["request_seq", "received_at", "client", "line"])
