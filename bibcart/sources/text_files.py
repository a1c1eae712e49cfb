"""Text files read by path, with each line's place in its file.

Large files are read in splits by many tasks, so no task sees how many lines lie before its own. Lines are therefore
counted per split first; a running sum over this small table gives the number at which each split begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibcart.session import stored


def read_numbered_lines(spark: SparkSession, path: str, first: int = 0) -> DataFrame:
    """``file_name`` (the file's full path), ``line_no`` (counted from ``first``) and ``line`` of all files below ``path``.

    Lines end with a line feed; blank lines count. How files are split for reading changes nothing. The lines are stored once, so
    their order within a split is fixed before they are numbered.
    """
    raw = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
           .select("_metadata.file_path", "_metadata.file_block_start", F.col("value").alias("line")))
    lines = stored(raw.withColumn("place", F.monotonically_increasing_id()), "file-lines")
    split = ["file_path", "file_block_start"]
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy(*split).agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
              .select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start") + first).alias("shift")))
    name = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    return lines.join(splits, split).select(name.alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"), "line")
