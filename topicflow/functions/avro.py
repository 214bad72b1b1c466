"""Bare Avro datums for flat records of `string` and `double` fields.

Spark's own `from_avro` / `to_avro` need the spark-avro package on the
classpath.  Where it is absent these functions do the same work on the
executors: `mapInArrow` hands each task Arrow batches of the message column and
the codec below decodes or encodes a whole batch at once with numpy array
operations (no per-row Python).  Text fields leave the codec as raw bytes and
are turned into strings inside the JVM with `make_valid_utf8`, so every
invalid UTF-8 sequence becomes U+FFFD exactly as Spark defines it.

Wire form of one datum: fields in schema order; a string is the zigzag varint
of its UTF-8 byte length followed by the bytes; a double is 8 little-endian
IEEE-754 bytes.  No header, no trailing bytes on write; trailing bytes are
ignored on read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.schemas import TRANSACTION_FIELDS

# The task-side code of this module travels with each task by value, so
# executors need only numpy, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

# Failure reasons, in the order a reader meets them.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_NEGATIVE_LENGTH = "negative_length"
REASON_BAD_VARINT = "bad_varint"
REASON_TRUNCATED = "truncated"
_REASONS = np.array(
    [None, REASON_NULL, REASON_EMPTY, REASON_NEGATIVE_LENGTH, REASON_BAD_VARINT, REASON_TRUNCATED],
    dtype=object,
)
_OK, _NULL, _EMPTY, _NEG, _BADVAR, _TRUNC = range(6)

_RAW = "__raw_"  # prefix of the byte columns handed back to the JVM


def _binary_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, data) views of a binary/string Arrow array, plus validity."""
    n = len(arr)
    bufs = arr.buffers()
    off_type = np.int64 if pa.types.is_large_binary(arr.type) or pa.types.is_large_string(arr.type) else np.int32
    offsets = np.frombuffer(bufs[1], dtype=off_type, count=arr.offset + n + 1)[arr.offset:].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None and bufs[2].size else np.zeros(1, np.uint8)
    return offsets[:-1], offsets[1:], data


def _validity(arr: pa.Array) -> np.ndarray:
    if arr.null_count == 0:
        return np.ones(len(arr), dtype=bool)
    return arr.is_valid().to_numpy(zero_copy_only=False)


def _binary_array(starts: np.ndarray, lens: np.ndarray, data: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Gather byte ranges of `data` into a new binary array (null where not valid)."""
    lens = np.where(valid, lens, 0).astype(np.int64)
    out_off = np.zeros(len(lens) + 1, dtype=np.int64)
    np.cumsum(lens, out=out_off[1:])
    total = int(out_off[-1])
    if total:
        idx = np.repeat(starts.astype(np.int64) - out_off[:-1], lens) + np.arange(total, dtype=np.int64)
        out_data = data[idx]
    else:
        out_data = np.zeros(0, np.uint8)
    return _make_binary(out_off, out_data, valid)


def _make_binary(out_off: np.ndarray, out_data: np.ndarray, valid: np.ndarray) -> pa.Array:
    n = len(valid)
    if out_off[-1] < 2**31:
        typ, offs = pa.binary(), out_off.astype(np.int32)
    else:
        typ, offs = pa.large_binary(), out_off
    null_count = int(n - valid.sum())
    bitmap = pa.py_buffer(np.packbits(valid, bitorder="little")) if null_count else None
    arr = pa.Array.from_buffers(typ, n, [bitmap, pa.py_buffer(offs), pa.py_buffer(out_data)], null_count)
    return arr.cast(pa.binary()) if typ != pa.binary() else arr


def decode_batch(values: pa.Array, fields: list[tuple[str, str]],
                 only: Collection[str] | None = None) -> dict[str, pa.Array]:
    """Decode a batch of bare Avro datums.

    All fields are walked, as each starts where the one before it ends, but
    only those named in `only` (default all) are built.  Returns one array per
    such field (binary for strings, float64 for doubles; null where the datum
    fails), an `ok` flag, the first failure `reason` and `left_over`, the number
    of bytes after the datum.
    """
    n = len(values)
    start, end, data = _binary_parts(values)
    valid = _validity(values)
    status = np.full(n, _OK, dtype=np.int8)
    status[~valid] = _NULL
    status[valid & (end == start)] = _EMPTY
    alive = status == _OK
    pos = start.copy()
    maxpos = len(data) - 1
    parts: dict[str, tuple] = {}
    for name, ftype in fields:
        if ftype == "string":
            acc = np.zeros(n, dtype=np.uint64)
            pending = alive.copy()
            for i in range(10):
                if not pending.any():
                    break
                have = pos < end
                short = pending & ~have
                status[short] = _TRUNC
                pending &= have
                b = data[np.minimum(pos, maxpos)].astype(np.uint64)
                acc = np.where(pending, acc | ((b & np.uint64(0x7F)) << np.uint64(7 * i)), acc)
                pos = np.where(pending, pos + 1, pos)
                more = pending & (b >= 0x80)
                if i == 9:
                    status[more] = _BADVAR
                    more[:] = False
                pending = more
            alive = status == _OK
            length = (acc >> np.uint64(1)).astype(np.int64) ^ -((acc & np.uint64(1)).astype(np.int64))
            neg = alive & (length < 0)
            status[neg] = _NEG
            alive = status == _OK
            short = alive & (length > (end - pos))
            status[short] = _TRUNC
            alive = status == _OK
            length = np.where(alive, length, 0)
            if only is None or name in only:
                parts[name] = ("string", pos.copy(), length)
            pos = pos + length
        else:
            short = alive & ((end - pos) < 8)
            status[short] = _TRUNC
            alive = status == _OK
            if only is None or name in only:
                idx = np.where(alive, pos, 0)[:, None] + np.arange(8, dtype=np.int64)
                raw = data[np.minimum(idx, maxpos)] if len(data) else np.zeros((n, 8), np.uint8)
                parts[name] = ("double", np.ascontiguousarray(raw).view("<f8").reshape(n))
            pos = pos + 8
    ok = status == _OK
    out: dict[str, pa.Array] = {}
    for name, part in parts.items():
        if part[0] == "string":
            out[_RAW + name] = _binary_array(part[1], part[2], data, ok)
        else:
            out[name] = pa.array(part[1], type=pa.float64(), mask=~ok)
    out["ok"] = pa.array(ok, type=pa.bool_())
    out["reason"] = pa.array(_REASONS[status], type=pa.string())
    out["left_over"] = pa.array(end - pos, type=pa.int64(), mask=~ok)
    return out


def _varint_size(zz: np.ndarray) -> np.ndarray:
    size = np.ones(len(zz), dtype=np.int64)
    for k in range(1, 10):
        size += zz >= (np.uint64(1) << np.uint64(7 * k))
    return size


def encode_batch(columns: list[pa.Array], fields: list[tuple[str, str]]) -> tuple[pa.Array, np.ndarray]:
    """Encode one batch of records; rows with any null field get a null datum."""
    n = len(columns[0]) if columns else 0
    ok = np.ones(n, dtype=bool)
    for col in columns:
        ok &= _validity(col)
    pieces = []
    sizes = np.zeros(n, dtype=np.int64)
    for col, (_, ftype) in zip(columns, fields):
        if ftype == "string":
            s, e, d = _binary_parts(col)
            blen = np.where(ok, e - s, 0)
            zz = (blen.astype(np.uint64) << np.uint64(1))
            vsize = _varint_size(zz)
            pieces.append(("string", zz, vsize, s, blen, d))
            sizes += np.where(ok, vsize + blen, 0)
        else:
            vals = col.to_numpy(zero_copy_only=False)
            raw = np.ascontiguousarray(vals.astype("<f8")).view(np.uint8).reshape(n, 8)
            pieces.append(("double", raw))
            sizes += np.where(ok, 8, 0)
    out_off = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=out_off[1:])
    out = np.zeros(int(out_off[-1]), dtype=np.uint8)
    cur = out_off[:-1].copy()
    rows = np.nonzero(ok)[0]
    for piece in pieces:
        if piece[0] == "string":
            _, zz, vsize, s, blen, d = piece
            for j in range(int(vsize[rows].max()) if len(rows) else 0):
                m = rows[vsize[rows] > j]
                byte = (zz[m] >> np.uint64(7 * j)) & np.uint64(0x7F)
                cont = (vsize[m] > j + 1).astype(np.uint64) << np.uint64(7)
                out[cur[m] + j] = (byte | cont).astype(np.uint8)
            cur = cur + np.where(ok, vsize, 0)
            total = int(blen.sum())
            if total:
                inner = np.arange(total, dtype=np.int64) - np.repeat(np.cumsum(blen) - blen, blen)
                out[np.repeat(cur, blen) + inner] = d[np.repeat(s, blen) + inner]
            cur = cur + blen
        else:
            raw = piece[1]
            out[cur[rows, None] + np.arange(8)] = raw[rows]
            cur = cur + np.where(ok, 8, 0)
    return _make_binary(out_off, out, ok), ok


def _decoded_schema(keep: T.StructType, fields, with_reason: bool, with_left_over: bool) -> T.StructType:
    out = list(keep.fields)
    for name, ftype in fields:
        out.append(T.StructField(_RAW + name if ftype == "string" else name,
                                 T.BinaryType() if ftype == "string" else T.DoubleType()))
    out.append(T.StructField("ok", T.BooleanType(), False))
    if with_reason:
        out.append(T.StructField("reason", T.StringType()))
    if with_left_over:
        out.append(T.StructField("left_over", T.LongType()))
    return T.StructType(out)


def decode_avro(
    df: DataFrame,
    value_col: str = "value",
    fields: list[tuple[str, str]] = TRANSACTION_FIELDS,
    keep: list[str] | None = None,
    mode: str = "PERMISSIVE",
    with_reason: bool = False,
    keep_value: bool = False,
    with_left_over: bool = False,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Decode a binary column of bare Avro datums into typed columns.

    Columns named in `keep` pass through.  PERMISSIVE mode sets `ok` false and
    every field null for a payload that cannot be read (null, empty, negative
    or malformed length, too few bytes); FAILFAST stops the job at the first
    such payload.  `with_reason` adds the first failure met, `keep_value` keeps
    the payload itself (for quarantine) and `with_left_over` adds the number of
    bytes that follow the record.  `only` names the fields wanted, by default all;
    a payload is judged by the whole record either way.  Works on batch and
    streaming DataFrames alike.
    """
    keep = list(keep or [])
    mode = mode.upper()
    if mode not in ("PERMISSIVE", "FAILFAST"):
        raise ValueError(f"unknown mode {mode}")
    src = df.select(*keep, F.col(value_col).alias("__value"))
    keep_schema = T.StructType([src.schema[c] for c in keep])
    if keep_value:
        keep_schema = keep_schema.add(T.StructField("__value", T.BinaryType()))
    wanted = [(name, ftype) for name, ftype in fields if only is None or name in only]
    out_schema = _decoded_schema(keep_schema, wanted, with_reason, with_left_over)
    names = [f.name for f in out_schema.fields]
    n_keep = len(keep_schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dec = decode_batch(batch.column(len(keep)), fields, only)
            cols = [batch.column(i) for i in range(n_keep)]
            cols += [dec[name] for name in names[n_keep:]]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    raw = src.mapInArrow(run, out_schema)
    if mode == "FAILFAST":
        raw = raw.withColumn(
            "ok",
            F.when(F.col("ok"), F.lit(True)).otherwise(
                F.raise_error(F.lit("Malformed Avro payload in FAILFAST mode"))
            ),
        )
    select = [F.col(c) for c in keep]
    if keep_value:
        select.append(F.col("__value").alias(value_col))
    for name, ftype in wanted:
        if ftype == "string":
            select.append(F.make_valid_utf8(F.col(_RAW + name).cast("string")).alias(name))
        else:
            select.append(F.col(name))
    select.append(F.col("ok"))
    if with_reason:
        select.append(F.col("reason"))
    if with_left_over:
        select.append(F.col("left_over"))
    return raw.select(*select)


def encode_avro(
    df: DataFrame,
    fields: list[tuple[str, str]] = TRANSACTION_FIELDS,
    keep: list[str] | None = None,
    value_col: str = "value",
) -> DataFrame:
    """Encode the record columns of `df` into one bare Avro datum per row.

    Adds `value` (binary, null when any field is null, since every field is
    required) and `ok`.  Doubles keep their bits, NaN payloads and -0.0 included.
    """
    keep = list(keep or [])
    names = [n for n, _ in fields]
    src = df.select(*keep, *[F.col(n) for n in names])
    out_schema = T.StructType(
        [src.schema[c] for c in keep]
        + [T.StructField(value_col, T.BinaryType()), T.StructField("ok", T.BooleanType(), False)]
    )
    out_names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, ok = encode_batch([batch.column(len(keep) + i) for i in range(len(fields))], fields)
            cols = [batch.column(i) for i in range(len(keep))] + [value, pa.array(ok, type=pa.bool_())]
            yield pa.RecordBatch.from_arrays(cols, names=out_names)

    return src.mapInArrow(run, out_schema)

