"""Latest row per key: the keyed table's overwrite rule as an aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest `order_by` tuple.

    Planned as a partial (map-side) and a final aggregate, so a hot key is
    reduced inside each task before the shuffle and never gathered whole.
    Rows with equal ordering are identical copies in every use here, so ties
    cannot change the result.  Null values are kept when they win.
    """
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if values is None:
        values = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("__w")).select(*keys, *[F.col(f"__w.{v}").alias(v) for v in values])
