"""Word splitting on UTF-8 bytes, shared by the text operators.

Working on bytes keeps lower-casing and the word classes to ASCII: bytes from
0x80 up belong to other scripts and always count as parts of words.
"""

from __future__ import annotations

import pyarrow as pa

_DIGITS, _LOWER, _UPPER = range(0x30, 0x3A), range(0x61, 0x7B), range(0x41, 0x5B)

#: Upper-case ASCII letters to lower case; every other ASCII sign but digits and letters to a space.
PLAIN = bytes(c + 32 if c in _UPPER else c if c in _DIGITS or c in _LOWER or c >= 0x80 else 32
              for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(PLAIN).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than the space and the control characters 0x09 to 0x0D."""
    return text.split() if text else []


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of an Arrow string column, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
