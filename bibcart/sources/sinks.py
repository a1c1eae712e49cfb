"""Writers for the jobs' outputs. Every writer takes an explicit save mode;
the default refuses to write over an existing output, so reruns never append
to earlier results by accident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_ranking_lines(ranking: DataFrame, path: str, key_col: str, value_col: str,
                        mode: str = "errorifexists") -> None:
    """Write ``key : value`` lines in rank order as one text file (a ranking is short)."""
    lines = ranking.orderBy("rank").select(
        F.concat_ws(" : ", F.col(key_col), F.col(value_col).cast("string")).alias("value"))
    lines.coalesce(1).write.mode(mode).text(path)


def write_hit_rate_csv(report_rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with header ``vip,type,correct rate`` (rows from ``prediction.rate_report_rows``)."""
    report_rows.select("vip", "type", "correct rate").write.mode(mode).option("header", True).csv(path)


def write_mean_rate(mean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with header ``n_customers,mean_rate`` (the row from ``prediction.mean_rate``)."""
    mean.coalesce(1).write.mode(mode).option("header", True).csv(path)


def write_new_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table; fails when ``path`` already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column frame of strings as text files."""
    lines.write.mode(mode).text(path)
