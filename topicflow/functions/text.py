"""Text payloads: UTF-8 decoding, delimited layouts and printable report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicflow.functions.numbers import java_double_text
from topicflow.schemas import text_layout_fields

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def utf8_text(col: Column | str) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes one U+FFFD.

    A null stays null and empty bytes give the empty string.  Nothing is
    trimmed or normalised.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8_bytes(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates
    or code points above U+10FFFF); null bytes give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, _UPPER, _LOWER)


def parse_delimited(text: Column, layout: str, prefix: str = "") -> tuple[Column, dict[str, Column]]:
    """Split text at every comma and type the fields by a `name TYPE, ...` layout.

    A line fits when it has exactly as many fields as the layout and every
    BIGINT field is 1 to 18 ASCII digits (so it always fits a long).  Returns
    (fits, {name: typed column, null unless the line fits}).  STRING fields are
    kept exactly as written, including spaces and a trailing CR.
    """
    fields = text_layout_fields(layout)
    parts = F.split(text, ",", -1)
    fits = text.isNotNull() & (F.size(parts) == F.lit(len(fields)))
    for i, (_, ftype) in enumerate(fields):
        if ftype == "BIGINT":
            fits = fits & F.coalesce(F.get(parts, i).rlike(r"^[0-9]{1,18}\z"), F.lit(False))
    out = {}
    for i, (name, ftype) in enumerate(fields):
        raw = F.get(parts, i)
        typed = raw.cast("bigint") if ftype == "BIGINT" else raw
        out[name] = F.when(fits, typed)
    return fits, out


def thread_line(partition: Column, text: Column) -> Column:
    """`Thread <n>: <text>`, the consumer-thread report form, tagged by partition."""
    return F.concat(F.lit("Thread "), partition.cast("string"), F.lit(": "), text)


def entity_amount_line(entity: Column, amount: Column) -> Column:
    """`Entity = <e>, Amount = <a>`, the amount printed as Java prints a double."""
    return F.concat(F.lit("Entity = "), entity, F.lit(", Amount = "), java_double_text(amount))
