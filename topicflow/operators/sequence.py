"""Ordered scans within groups that may be huge or skewed.

A window partitioned only by the group (a topic partition, a hot entity)
would put the whole group into one task.  These helpers instead cut each group
into ordered buckets (a bucket expression that never decreases along the
order, e.g. `offset div 2^18` or the minute of a timestamp), run the window
inside (group, bucket), and carry what crosses a bucket boundary through a
per-bucket summary table whose size is rows / bucket width.  The summary is
taken from the window's own output, so the input is shuffled once (the
second reader reuses that exchange when the input holds just the group, order
and value columns), and the window output is already partitioned by (group,
bucket), so joining the summary back moves only the summary.  Group columns
must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"

OFFSET_BUCKET = 1 << 18        # offsets per bucket of a topic partition
MINUTE_MICROS = 60_000_000     # timestamp bucket width


def offset_bucket(col: str = "offset", width: int = OFFSET_BUCKET) -> Column:
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def time_bucket(col: str = "timestamp", width_micros: int = MINUTE_MICROS) -> Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width_micros)).cast("bigint")


def _join_summary(rows: DataFrame, summary: DataFrame, on: list[str]) -> DataFrame:
    """Left-join a per-bucket summary back onto the rows.

    The condition is null-safe so the optimizer infers no `isnotnull` filter
    for the summary side; both sides then read the same input exchange.
    """
    renamed = summary.select(*[F.col(c).alias(f"__s_{c}") for c in on],
                             *[c for c in summary.columns if c not in on])
    cond = [rows[c].eqNullSafe(renamed[f"__s_{c}"]) for c in on]
    return rows.join(renamed, cond, "left").drop(*[f"__s_{c}" for c in on])


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                bucket: Column, name: str = "rank") -> DataFrame:
    """Add the 0-based position of each row within its group, in `order` order."""
    keys = list(keys)
    b = df.withColumn(_B, bucket)
    counts = b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, _B, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    inside = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    ranked = b.withColumn("__rn", F.row_number().over(inside))
    return (
        ranked.join(bases, [*keys, _B])
        .withColumn(name, (F.col("__base") + F.col("__rn") - 1).cast("bigint"))
        .drop(_B, "__base", "__rn")
    )


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    bucket: Column, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add `<prefix><col>` from the previous row of the group and `<prefix>exists`."""
    keys, cols = list(keys), list(cols)
    b = df.withColumn(_B, bucket)
    inside = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*[F.col(c) for c in cols])
    lagged = b.select(
        "*",
        F.lag(values).over(inside).alias("__lag"),
        (F.row_number().over(inside) == F.count(F.lit(1)).over(whole)).alias("__is_last"),
    )
    last = lagged.filter("__is_last").select(*keys, _B, values.alias("__last"))
    buckets = Window.partitionBy(*keys).orderBy(_B)
    carried = last.select(*keys, _B, F.lag("__last").over(buckets).alias("__carry"))
    prev = F.coalesce(F.col("__lag"), F.col("__carry"))
    out = _join_summary(lagged, carried, [*keys, _B])
    return out.select(
        *[F.col(c) for c in df.columns],
        *[prev[c].alias(prefix + c) for c in cols],
        prev.isNotNull().alias(prefix + "exists"),
    )


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               bucket: Column, col: str, name: str) -> DataFrame:
    """Add `name` = greatest `col` over the earlier rows of the group (null for the first)."""
    keys = list(keys)
    b = df.withColumn(_B, bucket)
    inside = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    earlier_rows = inside.rowsBetween(Window.unboundedPreceding, -1)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = b.select("*", F.max(col).over(earlier_rows).alias("__in"),
                     F.max(col).over(whole).alias("__bmax"),
                     (F.row_number().over(inside) == 1).alias("__is_first"))
    per_bucket = local.filter("__is_first").select(*keys, _B, "__bmax")
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, _B, F.max("__bmax").over(earlier).alias("__carry"))
    return (
        _join_summary(local, carried, [*keys, _B])
        .withColumn(name, F.greatest("__in", "__carry"))
        .drop(_B, "__in", "__carry", "__bmax", "__is_first")
    )


def sum_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               bucket: Column, col: str, name: str) -> DataFrame:
    """Add `name` = the sum of `col` over the earlier rows of the group (0 for the first)."""
    keys = list(keys)
    b = df.withColumn(_B, bucket)
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = b.groupBy(*keys, _B).agg(F.sum(col).alias("__sum")).select(*keys, _B, F.sum("__sum").over(earlier).alias("__carry"))
    inside = Window.partitionBy(*keys, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return (
        _join_summary(b.withColumn("__in", F.sum(col).over(inside)), carried, [*keys, _B])
        .withColumn(name, F.coalesce("__in", zero) + F.coalesce("__carry", zero))
        .drop(_B, "__in", "__carry")
    )


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column,
               col: str) -> DataFrame:
    """Add `before` and `after`: the greatest `col` of the group's earlier rows and the smallest of its later ones.

    Null values are passed over, so a row can look up the nearest row that has
    a value when `col` rises along the order.  Later rows are seen as earlier
    ones of the reverse order: Spark computes a frame that ends at the last row
    anew for every row, but keeps a running value for one that starts at the first.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys, _B).orderBy(*(c.desc() for c in _cols(order))).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = df.withColumn(_B, bucket).select(
        "*", F.max(col).over(earlier).alias("__before"), F.min(col).over(later).alias("__after"),
        F.max(col).over(whole).alias("__high"), F.min(col).over(whole).alias("__low"),
        (F.row_number().over(inside) == 1).alias("__is_first"))
    per_bucket = local.filter("__is_first").select(*keys, _B, "__low", "__high")
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.desc(_B)).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, _B, F.max("__high").over(before).alias("__carry_before"),
                                F.min("__low").over(after).alias("__carry_after"))
    return _join_summary(local, carried, [*keys, _B]).select(
        *[F.col(c) for c in df.columns],
        F.coalesce("__before", "__carry_before").alias("before"),
        F.coalesce("__after", "__carry_after").alias("after"))
