"""Message identity: a stored message is one (topic, partition, offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_messages(df: DataFrame, with_topic: bool = False) -> DataFrame:
    """Keep each stored message once.

    Rows sharing (topic,) partition and offset are identical copies left by
    replayed reads, so any one of them stands for the message.  In batch the
    rows, which the caller narrows to the columns it needs, are grouped by all
    columns but doubles, of which the first is taken: a hash aggregate with
    map-side combine that keeps every double's bits (as a grouping key, -0.0
    would become 0.0).  On a stream the seen identities are kept in the state
    store, so a copy arriving in a later micro-batch is dropped too.
    """
    if df.isStreaming:
        return df.dropDuplicates(["topic", "partition", "offset"] if with_topic else ["partition", "offset"])
    doubles = [name for name, kind in df.dtypes if kind == "double"]
    if not doubles:
        return df.distinct()
    keys = [c for c in df.columns if c not in doubles]
    return df.groupBy(*keys).agg(*(F.first(c).alias(c) for c in doubles)).select(*df.columns)
