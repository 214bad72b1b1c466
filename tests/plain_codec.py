"""A plain row-at-a-time reader of bare Avro `transaction` datums and a double printer, used only to check the jobs."""

from __future__ import annotations

import math
import struct

FIELDS = ["Entity", "Country", "Address", "PostCode", "Latitude", "Longitude", "Amount", "Currency"]
KINDS = ["s", "s", "s", "s", "d", "d", "d", "s"]


def read(value):
    """(record dict or None, reason or None)."""
    if value is None:
        return None, "null"
    b = bytes(value)
    if not b:
        return None, "empty"
    pos = 0
    rec = {}
    for name, kind in zip(FIELDS, KINDS):
        if kind == "s":
            acc = 0
            for i in range(10):
                if pos >= len(b):
                    return None, "truncated"
                byte = b[pos]
                pos += 1
                acc |= (byte & 0x7F) << (7 * i)
                if byte < 0x80:
                    break
                if i == 9:
                    return None, "bad_varint"
            acc &= (1 << 64) - 1
            n = (acc >> 1) ^ -(acc & 1)
            if n < 0:
                return None, "negative_length"
            if pos + n > len(b):
                return None, "truncated"
            rec[name] = b[pos:pos + n].decode("utf-8", "replace")
            pos += n
        else:
            if pos + 8 > len(b):
                return None, "truncated"
            rec[name] = struct.unpack_from("<d", b, pos)[0]
            pos += 8
    return rec, None


def java_double(x: float) -> str:
    """Java's printed form with the shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    r = repr(abs(x))
    if len(r.split("e")[0].replace(".", "").strip("0")) == 1:  # two digits are printed, so the nearest two
        r = f"{abs(x):.1e}"
    if "e" in r:
        m, e = r.split("e")
        digits, e10 = m.replace(".", ""), int(e) + (len(m.split(".")[0]) - 1)
    else:
        ip, _, fp = r.partition(".")
        alld = (ip + fp).lstrip("0")
        lead = len(ip + fp) - len((ip + fp).lstrip("0"))
        digits = alld
        e10 = len(ip) - 1 - lead if ip != "0" else -(lead - len(ip)) - 1 + 0
        if ip == "0":
            e10 = -(len(fp) - len(fp.lstrip("0"))) - 1
    digits = digits.rstrip("0") or "0"
    if -3 <= e10 <= 6:
        if e10 >= 0:
            ipart = digits[: e10 + 1].ljust(e10 + 1, "0")
            fpart = digits[e10 + 1:] or "0"
            return f"{sign}{ipart}.{fpart}"
        return f"{sign}0.{'0' * (-e10 - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e10}"


def encode_plain(r):
    """Plain encoder: zigzag varint byte length + UTF-8 for strings, 8 little-endian bytes for doubles."""
    out = bytearray()
    for f, kind in zip(FIELDS, ["s", "s", "s", "s", "d", "d", "d", "s"]):
        if kind == "s":
            b = r[f].encode("utf-8")
            n = len(b) << 1
            while True:
                byte = n & 0x7F
                n >>= 7
                out.append(byte | (0x80 if n else 0))
                if not n:
                    break
            out += b
        else:
            out += struct.pack("<d", r[f])
    return bytes(out)
