"""Skew-proof ordered windows.

A window partitioned only by an entity (a bidding zone, a country, a busy
substation) puts all of that entity's rows in one task. When one entity holds
a large share of the data that task becomes the job. The helpers below cut
each entity's ordered rows into bounded chunks and copy the few rows a frame
needs from the previous chunk (a halo), so the window runs per
(entity, chunk) and gives exactly the result of the unchunked window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import utc_date
from gridlake.functions.lineage import materialize

GRANK = "__grank"
CHUNK = "__chunk"
HALO = "__halo"
DEFAULT_CHUNK_ROWS = 200_000


def chunk_by_rank(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                  ts_col: str, lookback_rows: int,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number each row within its partition in ``order_cols`` order and assign
    it to a chunk of ``chunk_rows`` consecutive rows.

    The rank is computed without a per-entity window: rows are counted per
    (entity, UTC day of ``ts_col``), the small count table gives each day its
    starting offset, and rows are ranked only inside their day. The last
    ``lookback_rows`` rows of every chunk are also emitted into the next chunk
    with ``__halo`` set, so a frame of ``rowsBetween(-lookback_rows, 0)`` (or a
    ``lag``) evaluated per (entity, chunk) sees every row it needs.

    ``order_cols`` must order rows totally within a partition and start with
    ``ts_col`` so that days are contiguous in that order.
    """
    part = list(partition_cols)
    day = "__day"
    # Read twice below (day counts and rows): computed once when a checkpoint folder is set.
    with_day = materialize(df.withColumn(day, utc_date(ts_col)))
    counts = with_day.groupBy(*part, day).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(
            Window.partitionBy(*part).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))).drop("__n")
    keys = [f"__k{i}" for i in range(len(part))]
    offsets = offsets.select(*[F.col(c).alias(k) for c, k in zip(part, keys)],
                             F.col(day).alias("__kday"), "__offset")
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(part, keys)] + [F.col(day) == F.col("__kday")]
    in_day = Window.partitionBy(*part, day).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    ranked = (with_day.join(offsets, on=cond, how="inner")
              .drop(*keys, "__kday")
              .withColumn(GRANK, F.col("__offset") + F.row_number().over(in_day) - 1)
              .drop("__offset", day))
    own_chunk = F.floor(F.col(GRANK) / F.lit(chunk_rows))
    in_tail = F.pmod(F.col(GRANK), F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback_rows)
    targets = F.when(in_tail, F.array(own_chunk, own_chunk + 1)).otherwise(F.array(own_chunk))
    return (ranked.withColumn(CHUNK, F.explode(targets))
            .withColumn(HALO, F.col(CHUNK) != own_chunk))


def chunk_by_time(df: DataFrame, seconds_col: str, range_seconds: int,
                  bucket_seconds: int = 7 * 86_400) -> DataFrame:
    """Assign rows to time buckets of ``bucket_seconds`` and copy the rows in the
    last ``range_seconds`` of each bucket into the next one as a halo, so a frame
    of ``rangeBetween(-range_seconds, 0)`` evaluated per (entity, bucket) is exact."""
    if bucket_seconds < range_seconds:
        raise ValueError("bucket_seconds must be at least range_seconds")
    s = F.col(seconds_col)
    own = F.floor(s / F.lit(bucket_seconds))
    in_tail = (own + 1) * F.lit(bucket_seconds) - s <= F.lit(range_seconds)
    targets = F.when(in_tail, F.array(own, own + 1)).otherwise(F.array(own))
    return df.withColumn(CHUNK, F.explode(targets)).withColumn(HALO, F.col(CHUNK) != own)


def rows_frame(partition_cols: Sequence[str], lookback_rows: int | None = None):
    """Window over (entity, chunk) in rank order; optionally a trailing row frame."""
    w = Window.partitionBy(*partition_cols, CHUNK).orderBy(GRANK)
    if lookback_rows is not None:
        w = w.rowsBetween(-lookback_rows, 0)
    return w


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col(HALO)).drop(HALO, CHUNK, GRANK)
