"""Tokens that stand for values, made with a secret."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The task-side code of this module travels with each task by value, so
# executors need only numpy, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def keyed_token(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal; null stays null.

    Equal texts have equal tokens.  Without the secret, trying all texts does
    not lead back to one.  The secret travels inside the function, so it shows
    neither in query plans nor in event logs.
    """
    if not secret:
        raise ValueError("a secret is needed, or anybody could make the tokens")

    @F.pandas_udf(T.StringType())
    def token(texts: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(texts)
        made = [hmac.new(secret, text.encode(), hashlib.sha256).hexdigest() for text in distinct]
        return pd.Series([made[c] if c >= 0 else None for c in codes], dtype=object)

    return token(value)
