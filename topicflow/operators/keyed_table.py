"""A keyed table with one visible row per key, kept in Parquet.

Offline stand-in for a database table with a primary key.  Each write adds
its rows, reduced to one per key, to the current generation folder together
with a `_version` (the ordering that decides which write wins: message
time and position for a topic ingest, write number and sequence for plain
upserts).  Reading applies the same latest-by-key rule, so:

* an upsert costs in proportion to its batch, not to the table;
* replaying a batch changes nothing (same rows, same versions, and the batch
  folder is overwritten rather than appended);
* any split of the input into batches gives the same table.

`replace_table` starts a new generation folder, which discards earlier
contents without touching their files; `compact_table` rewrites the visible
rows into a new generation to bound read cost.  A generation counts once its
description is written, so a stopped rewrite leaves the table as it was.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.operators.latest import latest_by_key
from topicflow.operators.sinks import BATCH_COL, write_batch
from topicflow.sources.tables import list_dirs, path_exists, read_text_file, remove_folder, write_text_file

VERSION = "_version"
_SCHEMA_FILE = "_table_schema.json"


def _values(df: DataFrame, keys: Sequence[str], values: Sequence[str] | None) -> list[str]:
    chosen = list(values) if values is not None else [c for c in df.columns if c not in keys and c != VERSION]
    return chosen + [VERSION]


def _generations(spark: SparkSession, table: str) -> list[int]:
    return sorted((int(d.split("=", 1)[1]) for d in list_dirs(spark, table) if d.startswith("gen=")), reverse=True)


def current_generation(spark: SparkSession, table: str) -> int | None:
    complete = (g for g in _generations(spark, table) if path_exists(spark, f"{_gen_path(table, g)}/{_SCHEMA_FILE}"))
    return next(complete, None)


def _gen_path(table: str, gen: int) -> str:
    return f"{table.rstrip('/')}/gen={gen}"


def replace_table(df: DataFrame, table: str, keys: Sequence[str], version: Column,
                  values: Sequence[str] | None = None, reset: int | None = None) -> int:
    """Discard the table's contents and fill it with `df` (latest row per key).

    Empty input leaves an empty table with the same columns.  Returns the new
    generation number.  `reset` is the number of the reset the rows belong to,
    by default a new one.
    """
    spark = df.sparkSession
    gen = max(_generations(spark, table), default=0) + 1
    rows = latest_by_key(df.withColumn(VERSION, version), keys, [VERSION], _values(df, keys, values))
    path = _gen_path(table, gen)
    write_batch(rows, path, "initial")
    schema = rows.schema.add(T.StructField(BATCH_COL, T.StringType()))
    write_text_file(spark, f"{path}/{_SCHEMA_FILE}",
                    json.dumps({"keys": list(keys), "reset": gen if reset is None else reset, "schema": json.loads(schema.json())}))
    return gen


def _table_meta(spark: SparkSession, table: str) -> tuple[str, list[str], T.StructType, int]:
    gen = current_generation(spark, table)
    if gen is None:
        raise FileNotFoundError(f"keyed table {table} does not exist")
    path = _gen_path(table, gen)
    meta = json.loads(read_text_file(spark, f"{path}/{_SCHEMA_FILE}"))
    return path, meta["keys"], T.StructType.fromJson(meta["schema"]), meta["reset"]


def upsert_table(df: DataFrame, table: str, keys: Sequence[str], version: Column,
                 batch_id: str | None = None, values: Sequence[str] | None = None,
                 watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Insert new keys and overwrite existing ones; keys not in `df` keep their rows.

    Within the batch the row with the greatest version wins per key; against
    the table, the greater version wins.  `batch_id` makes the write
    idempotent (`<query id>-<micro-batch id>` for a stream); by default the
    next free write number.  `watch` is handed the rows as they are written, one
    per key, and may observe them.
    """
    spark = df.sparkSession
    path, *_ = _table_meta(spark, table)
    if batch_id is None:
        names = [d.split("=", 1)[1] for d in list_dirs(spark, path) if d.startswith(f"{BATCH_COL}=w")]
        batch_id = f"w{max((int(n[1:]) for n in names if n[1:].isdigit()), default=0) + 1:08d}"
    rows = latest_by_key(df.withColumn(VERSION, version), keys, [VERSION], _values(df, keys, values))
    write_batch(watch(rows), path, batch_id)


def read_table(spark: SparkSession, table: str, with_version: bool = False, where: Column | None = None) -> DataFrame:
    """The visible table: one row per key, from the write with the greatest version.

    `where` chooses among the stored rows, of which `batch` names the write,
    before the latest is taken.
    """
    path, keys, schema, _ = _table_meta(spark, table)
    stored = spark.read.schema(schema).parquet(path)
    stored = (stored if where is None else stored.filter(where)).drop(BATCH_COL)
    values = [c for c in stored.columns if c not in keys]
    visible = latest_by_key(stored, keys, [VERSION], values)
    return visible if with_version else visible.drop(VERSION)


def compact_table(spark: SparkSession, table: str, where: Column | None = None) -> int:
    """Rewrite the visible rows into a new generation (same versions, same reset); `where` as in `read_table`."""
    _, keys, _, reset = _table_meta(spark, table)
    visible = read_table(spark, table, with_version=True, where=where)
    values = [c for c in visible.columns if c not in keys and c != VERSION]
    return replace_table(visible, table, keys, F.col(VERSION), values, reset)


def last_reset(spark: SparkSession, table: str) -> int:
    """The number of the table's last reset; compaction keeps it."""
    return _table_meta(spark, table)[3]


def stored_batches(spark: SparkSession, table: str) -> int:
    """How many writes a read of the table has to merge."""
    return sum(d.startswith(f"{BATCH_COL}=") for d in list_dirs(spark, _table_meta(spark, table)[0]))


def drop_generation(spark: SparkSession, table: str, gen: int) -> None:
    """Remove a superseded generation; only for a generation that the caller itself wrote."""
    if gen == current_generation(spark, table):
        raise ValueError("the current generation is in use")
    remove_folder(spark, _gen_path(table, gen))


def compacting_upserts(spark: SparkSession, table: str, keys: Sequence[str], version: Column,
                       values: Sequence[str] | None = None, compact_after: int = 100) -> Callable[..., None]:
    """Upserts named by their batch that keep the number of writes a read has to merge bounded.

    A compaction leaves out what an earlier, stopped attempt at the same batch
    wrote.  It leaves the generation before to those still reading it and
    removes the one before that, if this run made it.  Options go to `upsert_table`.
    """
    made: list[int] = []

    def write(rows: DataFrame, batch: str, **options) -> None:
        if stored_batches(spark, table) > compact_after:
            made.append(compact_table(spark, table, F.col(BATCH_COL) != batch))
            if len(made) > 2:
                drop_generation(spark, table, made.pop(0))
        upsert_table(rows, table, keys, version, batch_id=batch, values=values, **options)

    return write


def table_exists(spark: SparkSession, table: str) -> bool:
    return path_exists(spark, table) and current_generation(spark, table) is not None
