"""Schemas shared by the topics, message codecs and keyed tables."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The envelope a stream source hands to a job: one row per stored message.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Avro record `transaction`, fields in wire order (all required, no defaults).
TRANSACTION_SCHEMA_JSON = json.dumps(
    {
        "type": "record",
        "name": "transaction",
        "fields": [
            {"name": "Entity", "type": "string"},
            {"name": "Country", "type": "string"},
            {"name": "Address", "type": "string"},
            {"name": "PostCode", "type": "string"},
            {"name": "Latitude", "type": "double"},
            {"name": "Longitude", "type": "double"},
            {"name": "Amount", "type": "double"},
            {"name": "Currency", "type": "string"},
        ],
    },
    separators=(",", ":"),
)

# Text layout of a page-visit message: `<epoch ms>,<site>,<ip>`.
PAGE_VISIT_LAYOUT = "ts_ms BIGINT, site STRING, ip STRING"

ENTITY_AMOUNT = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("amount", T.DoubleType())]
)

# Avro primitive types the offline codec handles, with their Spark types.
AVRO_TYPES = {"string": T.StringType(), "double": T.DoubleType()}
# Column types a delimited text layout may declare.
TEXT_TYPES = {"BIGINT": T.LongType(), "STRING": T.StringType()}


class UnsupportedSchema(ValueError):
    """A topic declares a value layout this library cannot read or write."""


def avro_record_fields(schema_json: str) -> list[tuple[str, str]]:
    """Parse a flat Avro record schema into (name, type) pairs in wire order.

    Only records whose fields are all `string` or `double` are supported;
    anything else (unions, nested records, logical types, defaults that change
    the wire form) is refused before a job starts.
    """
    try:
        schema = json.loads(schema_json)
    except (TypeError, ValueError) as exc:
        raise UnsupportedSchema(f"value schema is not JSON: {exc}") from exc
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise UnsupportedSchema("value schema must be an Avro record")
    fields = schema.get("fields")
    if not isinstance(fields, list) or not fields:
        raise UnsupportedSchema("Avro record has no fields")
    out = []
    for f in fields:
        if not isinstance(f, dict) or not isinstance(f.get("name"), str):
            raise UnsupportedSchema(f"malformed Avro field: {f!r}")
        ftype = f.get("type")
        if not isinstance(ftype, str) or ftype not in AVRO_TYPES:
            raise UnsupportedSchema(f"field {f['name']} has unsupported type {ftype!r}")
        out.append((f["name"], ftype))
    return out


def text_layout_fields(layout: str) -> list[tuple[str, str]]:
    """Parse a `name TYPE, ...` text layout; only BIGINT and STRING are allowed."""
    out = []
    for part in (layout or "").split(","):
        words = part.split()
        if len(words) != 2:
            raise UnsupportedSchema(f"malformed layout column: {part!r}")
        name, ftype = words[0], words[1].upper()
        if ftype not in TEXT_TYPES:
            raise UnsupportedSchema(f"column {name} has unsupported type {ftype}")
        out.append((name, ftype))
    if not out:
        raise UnsupportedSchema("empty text layout")
    return out


def record_struct(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, AVRO_TYPES[t]) for n, t in fields])


TRANSACTION_FIELDS = avro_record_fields(TRANSACTION_SCHEMA_JSON)
