"""Upsert of staged rows into a stored table, as one set-based statement.

Staged rows replace every attribute of an existing row with the same key
(NULLs overwrite stored values) and add new keys; untouched rows stay; the
first-insert stamp ``created_at`` of an existing row never changes.  Applying
the same staged rows twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_into(stored: DataFrame, staged: DataFrame, key: str, attributes: list[str],
               stamp: str = "created_at") -> DataFrame:
    """The table after merging ``staged`` (key, attributes, stamp) into ``stored``."""
    s = stored.select(key, *[F.col(a).alias(f"_old_{a}") for a in attributes],
                      F.col(stamp).alias("_old_stamp"))
    n = staged.select(key, *[F.col(a).alias(f"_new_{a}") for a in attributes],
                      F.col(stamp).alias("_new_stamp"), F.lit(True).alias("_staged"))
    j = s.join(n, key, "full_outer")
    hit = F.col("_staged").isNotNull()
    cols = [F.when(hit, F.col(f"_new_{a}")).otherwise(F.col(f"_old_{a}")).alias(a)
            for a in attributes]
    first = F.coalesce(F.col("_old_stamp").cast("timestamp"), F.col("_new_stamp").cast("timestamp"))
    return j.select(key, *cols, first.alias(stamp))
