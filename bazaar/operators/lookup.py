"""Left joins for keys that very many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that may meet in one task.
SHARED_ROWS = 50_000


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Each row of ``rows`` with the columns of ``table``, which has one row for a key at most; NULL where it has none.

    Rows of a key that more than ``SHARED_ROWS`` have stay where they are and
    get its columns by broadcast; there can only be few such keys. All other
    rows are joined as usual. ``rows`` is read more than once, so it should be
    stored or cheap, and its keys must not be NULL.
    """
    shared = rows.groupBy(key).count().where(F.col("count") > SHARED_ROWS).select(key)
    found = F.broadcast(shared.join(table, key, "left"))
    return rows.join(found, key).unionByName(rows.join(F.broadcast(shared), key, "left_anti").join(table, key, "left"))
