"""Ranked and top-k outputs without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.lineage import materialize

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit(k)`` is planned as a distributed top-k (each task keeps
    its own best k), so only k rows per task travel; the rank is then numbered
    over those k rows alone."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row by its position in ``order`` (which must be total).

    The rows are range-partitioned and sorted; each row's position is its
    index inside its sorted partition plus the row count of all earlier
    partitions. Those counts form a table with one row per partition, so the
    only data brought together is that small table.

    The numbered rows are read twice, for the counts and for the rows. They are
    stored first, since both reads must see the same partitions."""
    tagged = materialize(df.sort(*order).withColumn("__mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__mid"), _PART_BITS)
    local = F.col("__mid") - F.shiftleft(part, _PART_BITS)
    counts = tagged.groupBy(part.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    # One row per shuffle partition: bounded by the partition count, so broadcast.
    ranked = tagged.join(F.broadcast(offsets), part == F.col("__pid"), "inner")
    return (ranked.withColumn(rank_col, (F.col("__offset") + local + 1).cast("int"))
            .drop("__mid", "__pid", "__offset"))


def label_rank(column: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of the column's value in ``labels``; NULL when absent."""
    c = F.col(column) if isinstance(column, str) else column
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), c).cast("int")
    return F.when(pos > 0, pos)


def ordinal_order(df: DataFrame, column: str, labels: Sequence[str], then: Sequence[str] = (),
                  rank_col: str = "ordinal", position_col: str = "position") -> DataFrame:
    """Order rows by a business label sequence (labels outside it last), then by
    ``then`` ascending; emit the label's ordinal and each row's position."""
    ranked = df.withColumn(rank_col, label_rank(column, labels))
    order = [F.col(rank_col).asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in then]]
    return global_rank(ranked, order, rank_col=position_col)
