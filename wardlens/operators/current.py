"""Current versions of the fact feed.

The feed repeats rows and re-delivers corrected versions of a segment with a
later ``loaded_at``.  Rows equal in (fact_key, loaded_at) are copies, so the
current fact is the row with the greatest ``loaded_at`` of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(raw: DataFrame, key: str = "fact_key", version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Nearly every row of the feed is the only version of its key.  So rows are
    shuffled as they are: an aggregate before the shuffle would hold whole input
    files in memory and leave out next to nothing.
    """
    newest_first = Window.partitionBy(key).orderBy(F.desc(version))
    placed = raw.repartition(key).withColumn("_place", F.row_number().over(newest_first))
    return placed.filter(F.col("_place") == 1).select(*raw.columns)


def latest_versions_for_days(
    raw: DataFrame,
    date_keys: Sequence[int],
    key: str = "fact_key",
    version: str = "loaded_at",
    day: str = "date_key",
) -> DataFrame:
    """Current rows whose current version lies on one of ``date_keys``.

    Only the two narrow columns (key, version) of the whole feed are shuffled
    to find each key's newest version; the full rows read are those of the
    chosen days, whose date filter reaches the scan.
    """
    newest = raw.select(key, version).groupBy(key).agg(F.max(version).alias("_newest"))
    rows = raw.filter(F.col(day).isin(list(date_keys)))
    current = rows.join(newest, on=key).filter(F.col(version) == F.col("_newest")).drop("_newest")
    return current.dropDuplicates([key]).select(*raw.columns)
