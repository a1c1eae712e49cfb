"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on purpose. Above it the
# join is left to the planner (sort-merge or adaptive broadcast by size).
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking its row count against ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_group_total(rows: DataFrame, total_col: str) -> DataFrame:
    """Add the number of rows as ``total_col`` on every row.

    The total is a one-row aggregate broadcast to the rows, so the rows are
    never gathered into a single partition.
    """
    total = rows.agg(F.count(F.lit(1)).alias(total_col)).withColumn("_one", F.lit(1))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def join_single_row(rows: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (an aggregate) to every row of ``rows``."""
    return (rows.withColumn("_one", F.lit(1))
            .join(F.broadcast(single.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def one_row_when_empty(rows: DataFrame, total_col: str, keep_cols: list[str]) -> DataFrame:
    """Rows with their total; when there are none, one row with total 0 and null columns."""
    schema = {f.name: f.dataType for f in rows.schema.fields}
    total = rows.agg(F.count(F.lit(1)).alias(total_col))
    empty_row = total.where(F.col(total_col) == 0).select(
        *[F.lit(None).cast(schema[c]).alias(c) if c != total_col else F.col(total_col) for c in keep_cols])
    return with_group_total(rows, total_col).select(*keep_cols).unionByName(empty_row)


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered (per-partition top-k, then a
    merge of at most k rows per partition), never a full sort.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    A ``row_number() <= k`` filter lets the optimizer insert a partial group
    limit before the shuffle, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
