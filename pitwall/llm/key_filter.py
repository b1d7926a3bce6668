"""Which rows may have one of many keys, told without moving the rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has 32 to 64 bits a key, but never more than 2 ** MOST_BITS.
BITS_A_KEY, MOST_BITS = 32, 28


def key_filter(keys: DataFrame, most_bits: int = MOST_BITS) -> Callable[[Column | str], Column]:
    """A test for the values of ``keys`` (one column): true for all of them, and for few others.

    It is a bitmap of at most ``2 ** most_bits`` bits, whatever the number of keys.
    Rows that fail it need not be shuffled to a join with ``keys``; beyond that
    size other rows pass more and more often.  Null is never a key.  ``keys`` is
    read twice and should be stored.
    """
    bits = min(max((BITS_A_KEY * keys.count()).bit_length(), 10), most_bits)
    place = lambda column: F.shiftrightunsigned(F.xxhash64(column), 64 - bits)
    key = F.col(keys.columns[0])
    word, bit = F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))")
    found = keys.where(key.isNotNull()).select(place(key).alias("place")).groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << bits - 6, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    shared = keys.sparkSession.sparkContext.broadcast(words)

    def test(places: pd.Series) -> pd.Series:
        at = places.to_numpy().view(np.uint64)
        return pd.Series((shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool))

    holds = F.pandas_udf(test, "boolean")
    return lambda column: holds(place(column))
