"""Dropping documents by id without moving the texts of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

# So many ids, 8 bytes each, are sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``; rows with a null id stay."""
    gone = stored(ids.select(id_col).where(F.col(id_col).isNotNull()).distinct(), "ids")
    if gone.count() <= BROADCAST_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
