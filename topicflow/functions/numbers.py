"""Doubles printed as Java prints them, with the fewest digits that read back exactly."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# executors run this code without having the package installed
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

_SURE_BELOW = 17  # a cast's text under this length has at most 15 digits and is already the right one,
_SMALLEST_NORMAL = 2.0 ** -1022  # unless the value is below this one


def _shortest(x: float | None) -> str | None:
    """A finite double in Java's notation, from the nearest shortest digits."""
    if x is None or x != x:
        return None
    shortest = Decimal(repr(x))
    if len(shortest.as_tuple().digits) == 1:  # two digits are printed anyway, so they are the nearest two
        shortest = Decimal(f"{x:.1e}")
    sign, digits, exponent = shortest.as_tuple()
    power = len(digits) + exponent - 1
    text = "".join(map(str, digits)).rstrip("0")
    if -3 <= power < 0:
        body = f"0.{'0' * (-power - 1)}{text}"
    elif 0 <= power < 7:
        body = f"{text[:power + 1].ljust(power + 1, '0')}.{text[power + 1:] or '0'}"
    else:
        body = f"{text[0]}.{text[1:] or '0'}E{power}"
    return f"-{body}" if sign else body


@F.pandas_udf(T.StringType())
def _shortest_text(x: pd.Series) -> pd.Series:
    return x.astype(object).map(_shortest)


def java_double_text(x: Column) -> Column:
    """The double as Java prints it.

    Plain notation with at least one decimal when 1e-3 <= |x| < 1e7 (`5.0`,
    `6.023`) or zero, otherwise `d.dddE<exp>` (`1.0E7`, `1.0E-4`); `NaN`,
    `Infinity`.  Spark's own cast gives this form, but on older Java versions a
    text of 16 or more digits, or of a subnormal value, can be too long or not
    the nearest one.  Only those values are sent to Python; for all others the
    cast stands.
    """
    text = x.cast("string")
    subnormal = (x != 0) & (F.abs(x) < _SMALLEST_NORMAL)
    unsure = ((F.length(text) >= _SURE_BELOW) | subnormal) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(_shortest_text(F.when(unsure, x)), text)
