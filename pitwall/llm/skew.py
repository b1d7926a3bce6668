"""Joins whose keys may be very unequally common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key counts as common when it holds over one in this many rows, so there are never more such keys.
MOST_COMMON = 10_000


def join_by_group(rows: DataFrame, groups: DataFrame, key: str, n_rows: str = "n_rows", how: str = "inner") -> DataFrame:
    """Join (``inner`` or ``left``) of ``rows`` with ``groups``, which has one row per key and the key's row count ``n_rows``.

    Rows of common keys stay where they are and get their group by broadcast: at
    most ``MOST_COMMON`` groups, whatever the data.  All others are shuffled by
    key, where no key is large.  ``groups`` is read three times and should be stored.
    Null keys match nothing.
    """
    total = groups.agg(F.sum(n_rows)).first()[0] or 0
    is_common = F.col(n_rows) * MOST_COMMON > total
    common = F.broadcast(groups.where(is_common).drop(n_rows))
    rare = groups.where(~is_common).drop(n_rows)
    return rows.join(common, key).unionByName(rows.join(common.select(key), key, "left_anti").join(rare, key, how))
