"""Tables that are replaced as a whole: each version is a folder of its own.

A version counts from the moment Spark marks its folder as complete, so readers see either the old table or the
new one. Older versions stay for readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, table: str, inside: str = "") -> list[int]:
    """Numbers of the table's version folders, or of those that hold the file ``inside``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*{inside}")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    return [int(file.getPath().toString().rsplit("version=", 1)[1].split("/")[0]) for file in found or []]


def current_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a table, or None if it has none yet."""
    complete = _versions(spark, table, "/_SUCCESS")
    return spark.read.parquet(f"{table}/version={max(complete)}") if complete else None


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows``, which may derive from the current version, as the next one and read it back."""
    number = max(_versions(rows.sparkSession, table), default=0) + 1
    rows.write.mode("errorifexists").parquet(f"{table}/version={number}")
    return current_version(rows.sparkSession, table)
