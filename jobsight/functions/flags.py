"""Boolean flags from mixed spellings, and work-mode keyword flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from jobsight.functions.numbers import decimal_value
from jobsight.functions.text import strip_ws

# Spellings that mark a ghost job (compared trimmed and lower-cased).
GHOST_WORDS = ["1", "true", "yes", "y"]

# Spellings that mark a remote job (compared trimmed and lower-cased).
REMOTE_WORDS = ["1", "true", "yes", "remote"]

# Work-mode keywords, matched as plain case-blind substrings.
REMOTE_KEYWORDS = ["remote", "work from home", "telecommute", "telework", "virtual"]
ONSITE_KEYWORDS = ["onsite", "on-site", "in person", "in-office", "office"]


def _word_flag(col: Column, dtype: DataType, words: list[str], numeric_one: bool) -> Column:
    if isinstance(dtype, BooleanType):
        flag = col
    elif isinstance(dtype, NumericType):
        flag = col == F.lit(1)
    else:
        text = F.lower(strip_ws(col.cast(StringType())))
        flag = text.isin(words)
        if numeric_one:
            flag = flag | (decimal_value(text) == F.lit(1.0))
    return F.coalesce(flag, F.lit(False))


def ghost_flag(col: Column, dtype: DataType = StringType()) -> Column:
    """True for true, the number 1 (also as text such as '1.0'), or a ghost word.

    Everything else, null and '' included, is false.  Never null.
    """
    return _word_flag(col, dtype, GHOST_WORDS, numeric_one=True)


def remote_flag(col: Column, dtype: DataType = StringType()) -> Column:
    """True for true, the number 1, or a remote word ('y' does not count)."""
    return _word_flag(col, dtype, REMOTE_WORDS, numeric_one=False)


def contains_any(col: Column, keywords: list[str]) -> Column:
    """Case-blind substring search; null text matches nothing."""
    text = F.lower(col)
    hit = F.lit(False)
    for word in keywords:
        hit = hit | F.contains(text, F.lit(word))
    return F.coalesce(hit, F.lit(False))
