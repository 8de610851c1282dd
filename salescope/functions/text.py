"""Text clean-up helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def normalize_nfc(c: str | Column) -> Column:
    """The text in Unicode NFC (Arrow-batched pandas; Spark has no built-in)."""
    col = F.col(c) if isinstance(c, str) else c
    return _nfc(col)


def strip_white_space(c: str | Column) -> Column:
    """The text without leading and trailing white space of any kind (tabs,
    line breaks, no-break spaces), where ``trim`` removes plain spaces only."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_city(c: str | Column) -> Column:
    """Unicode NFC, trimmed of white space, lower-cased.

    Spark has no Unicode normalization built in, so the NFC step is an
    Arrow-batched pandas function.  It runs on the profile dimension only,
    one value per customer, never on the fact table.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_white_space(_nfc(col)))


def lower_trim(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_white_space(col))
