"""Comparing people's names as different sources spell them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import col_of, collapse_ws


def _folded(names: pd.Series) -> pd.Series:
    one = lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).casefold())
    return names.map(one, na_action="ignore")


def name_key(name: Column | str) -> Column:
    """Equal for names that differ only in case, white space, or composed and decomposed accents.

    Spark has no function that composes accents, and its collations also equate
    different letters such as æ and ae, so this part is Python.  Apply it to
    distinct names, of which there are few.
    """
    return F.pandas_udf(_folded, "string")(collapse_ws(col_of(name)))
