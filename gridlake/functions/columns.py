"""Column-expression helpers used by every job.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero on its decimal value.

    Rounding a double directly disagrees between engines on values such as
    1.005; going through ``decimal(28,8)`` rounds what the number prints as.
    """
    return F.round(col(c).cast("decimal(28,8)"), digits).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL instead of failing on a zero or NULL divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def clamp01(c: str | Column) -> Column:
    """Clamp to [0, 1] while keeping NULL as NULL (least/greatest skip NULLs)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def first_match(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """A CASE chain: the first true condition wins; NULL conditions fall through."""
    expr = None
    for cond, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)


def synonym_map(c: str | Column, table: Iterable[tuple[str, Sequence[str]]],
                default: object = None) -> Column:
    """Map a value to the label whose synonym list contains it."""
    c = col(c)
    return first_match([(c.isin(list(values)), label) for label, values in table], default)


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


# --- UTC calendar -------------------------------------------------------
# Dates and hours are computed from epoch microseconds so that they are UTC
# whatever the session time zone is.

def utc_date(ts: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_day_start(ts: str | Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))


def epoch_seconds(ts: str | Column) -> Column:
    return F.floor(F.unix_micros(col(ts)) / F.lit(1_000_000))


# --- Deduplication ------------------------------------------------------

def keep_latest(df: DataFrame, keys: Sequence[str], version_col: str = "last_updated_ts",
                drop_null_keys: bool = True) -> DataFrame:
    """Keep one row per key: the newest ``version_col``, ties to the smallest
    remaining columns (table order, NULLs first).

    Written as one aggregate of ``min(struct(...))`` rather than a window, so
    Spark combines duplicates map-side before the shuffle and never sorts a
    whole key group; a hot key costs one aggregation buffer, not one task.
    """
    if drop_null_keys:
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        df = df.where(cond)
    rest = [c for c in df.columns if c not in keys and c != version_col]
    order_fields = []
    if version_col in df.columns:
        # Newest first: negate the epoch; a NULL version sorts after every real one.
        order_fields.append(
            F.coalesce(-F.unix_micros(F.col(version_col)), F.lit(2**62)).alias("__newest"))
        rest_with_version = rest + [version_col]
    else:
        rest_with_version = rest
    packed = F.struct(*order_fields, *[F.col(f"`{c}`") for c in rest_with_version])
    winners = df.groupBy(*keys).agg(F.min(packed).alias("__row"))
    # Unpack the winning row in one projection (the struct carries the column names).
    return winners.select(*keys, "__row.*").drop("__newest").select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the smallest by ``order`` (NULLs first), then by the
    remaining columns. Same aggregate shape as :func:`keep_latest`."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in list(order) + rest])
    winners = df.groupBy(*keys).agg(F.min(packed).alias("__row"))
    return winners.select(*keys, "__row.*").select(*df.columns)


def drop_if_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df
