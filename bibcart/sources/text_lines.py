"""Purchase histories stored as text lines (one customer or transaction per line).

A line's file is ``<folder>/<kind>_<level>.txt``. Lines arrive as rows
``(line_id, file_name, line_no, line)``, so a customer is (folder, line_no)
and lines of paired files are matched by an equi-join, never by position in
a collected list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_PATTERN = r"^(.*)/([a-z_]+)_(product|category|brand)\.txt$"
# Short level codes written in the hit-rate reports.
LEVEL_CODES = {"product": "plu", "category": "dpt", "brand": "bnd"}
COMMA_KINDS = ("baskets", "baskets_train", "baskets_test")
SEQUENCE_KINDS = ("sequences", "sequences_train", "sequences_test")
SPACE_KIND = "single_items"


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Add ``folder``, ``kind`` and ``level`` parsed from ``file_name``."""
    return (lines.withColumn("folder", F.regexp_extract("file_name", FILE_PATTERN, 1))
            .withColumn("kind", F.regexp_extract("file_name", FILE_PATTERN, 2))
            .withColumn("level", F.regexp_extract("file_name", FILE_PATTERN, 3)))


def _ordered_distinct(items: Column) -> Column:
    # array_distinct keeps the first occurrence of each element, in order
    return F.array_distinct(items)


def comma_items(line: Column | str) -> Column:
    """Comma form: delete spaces and tabs, split on ``,``, drop empty pieces (repeats kept)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(F.regexp_replace(c, "[ \t]", ""), ","), lambda x: x != "")


def space_items(line: Column | str) -> Column:
    """Space form: split on runs of spaces and tabs, drop empty pieces (repeats kept)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(c, "[ \t]+"), lambda x: x != "")


def basket_items(line: Column | str, kind: Column | str) -> Column:
    """Distinct items of a basket line in order of first appearance; blank gives []."""
    k = F.col(kind) if isinstance(kind, str) else kind
    return _ordered_distinct(F.when(k == SPACE_KIND, space_items(line)).otherwise(comma_items(line)))


def sequence_baskets(line: Column | str) -> Column:
    """Split on ``;`` into baskets (comma form each), dropping empty baskets; repeats kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.transform(F.split(c, ";"), lambda b: comma_items(b)), lambda b: F.size(b) > 0)


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, items)`` for basket-kind files (comma forms and single_items)."""
    parts = with_file_parts(lines).where(F.col("kind").isin(*COMMA_KINDS, SPACE_KIND))
    return parts.select("file_name", "line_no", basket_items("line", "kind").alias("items"))


def parse_sequence_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, sequence)`` for sequence-kind files; a trailing ``;`` adds nothing."""
    parts = with_file_parts(lines).where(F.col("kind").isin(*SEQUENCE_KINDS))
    return parts.select("file_name", "line_no", sequence_baskets("line").alias("sequence"))


def lines_of(lines: DataFrame, kind: str, level: str | None = None) -> DataFrame:
    """Rows of one file kind (and level), with folder, kind and level columns."""
    parts = with_file_parts(lines).where(F.col("kind") == kind)
    return parts.where(F.col("level") == level) if level else parts


def pair_train_test(lines: DataFrame) -> DataFrame:
    """Training and test baskets of each customer (folder, level, line number), outer-joined."""
    train = lines_of(lines, "baskets_train").select(
        "folder", "level", F.col("line_no").alias("customer"), _ordered_distinct(comma_items("line")).alias("train_items"))
    test = lines_of(lines, "baskets_test").select(
        "folder", "level", F.col("line_no").alias("customer"), comma_items("line").alias("test_items"))
    return train.join(test, ["folder", "level", "customer"], "full").select(
        "folder", "level", "customer", "train_items", "test_items")
