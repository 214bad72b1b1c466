"""Normalised spelling of entity keys, to find keys that differ only in form."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The task-side code of this module travels with each task by value, so
# executors need only numpy, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

# Unicode White_Space characters, the set trimmed and collapsed in keys.
_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_RUNS = re.compile(f"[{_WHITE_SPACE}]+")


def normalize_key(s: str | None) -> str | None:
    """NFC, full default case folding, trimmed, inner white-space runs as one space."""
    if s is None:
        return None
    folded = unicodedata.normalize("NFC", s).casefold()
    return _RUNS.sub(" ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def normalized_key(keys: pd.Series) -> pd.Series:
    """Vectorised over an Arrow batch of distinct keys."""
    return keys.map(normalize_key)
