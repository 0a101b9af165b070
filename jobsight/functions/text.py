"""Text cleaning expressions.

Everything here is a JVM-side Column expression except ``nfkc``, which is an
Arrow-batched pandas function: Spark has no Unicode compatibility
normalisation of its own.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# White space as Python's str.strip() sees it: the Unicode White_Space set
# plus the four information separators U+001C to U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+\z"

# Apostrophe look-alikes folded to the ASCII apostrophe in credential text:
# left and right single quotes, single high-reversed-9 quote, prime,
# modifier letter apostrophe and full-width apostrophe.
APOSTROPHE_LOOKALIKES = "‘’‛′ʼ＇"

# The curly single quotes straightened in summary labels.
CURLY_SINGLE_QUOTES = "‘’"


def strip_ws(col: Column) -> Column:
    """Remove white space (any Unicode white space) at both ends."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def empty_to_null(col: Column) -> Column:
    """Exactly '' becomes null; every other value passes unchanged."""
    return F.when(col != F.lit(""), col)


def clean_token(col: Column) -> Column:
    """Strip, lower-case, and turn an empty result into null."""
    return empty_to_null(F.lower(strip_ws(col)))


def fold_apostrophes(col: Column, chars: str = APOSTROPHE_LOOKALIKES) -> Column:
    """Replace each apostrophe look-alike by the ASCII apostrophe."""
    return F.translate(col, chars, "'" * len(chars))


@pandas_udf(StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation, one Arrow batch at a time."""
    return values.map(
        lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v
    )


def nfkc_non_ascii(col: Column) -> Column:
    """NFKC of ``col``, sending only non-ASCII values to Python.

    NFKC leaves ASCII text unchanged, so ASCII values (nearly all of them)
    cross to the Python worker as nulls and are taken back from the JVM side.
    """
    return F.coalesce(nfkc(F.when(col.rlike(r"[^\x{00}-\x{7F}]"), col)), col)


def clean_education(col: Column) -> Column:
    """NFKC, apostrophe folding, strip, lower-case; empty becomes null."""
    return clean_token(fold_apostrophes(nfkc_non_ascii(col)))
