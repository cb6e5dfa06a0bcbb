"""Text functions: Unicode-aware stripping, list splitting and name comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adlake.schema import NAME_COLLATION

# Java regular expressions in Unicode mode: \s then also matches tabs, no-break
# spaces and the other white space characters, which trim() leaves in place.
_LEADING_WS = r"(?U)^\s+"
_TRAILING_WS = r"(?U)\s+$"

# Spellings that a feed uses for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(F.regexp_replace(_col(c), _LEADING_WS, ""), _TRAILING_WS, "")


def folded(c: Column | str) -> Column:
    """The value under the name collation: equal when equal ignoring case and accents."""
    return F.collate(_col(c), NAME_COLLATION)


def _without_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text).casefold()
    return "".join(c for c in unicodedata.normalize("NFD", decomposed) if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(StringType())
def plain_letters(names: pd.Series) -> pd.Series:
    """Names case-folded and without the marks that canonical decomposition splits off.

    Stricter than the collation, which also equates letters that do not decompose
    and different white space. Runs in Python: apply it to distinct names.
    """
    return names.map(_without_marks, na_action="ignore")


def names_match(left: Column | str, right: Column | str) -> Column:
    """Join condition for two name columns under the name collation."""
    return folded(left) == folded(right)


def split_list(c: Column | str) -> Column:
    """Split comma-separated text into an array, keeping empty pieces."""
    return F.split(_col(c), ",", -1)


def missing_to_null(c: Column | str) -> Column:
    """NULL for the usual spellings of a missing value, else the text unchanged."""
    col = _col(c)
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def char_length(c: Column | str) -> Column:
    return F.char_length(_col(c))
