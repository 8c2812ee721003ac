"""Values carried along the rows of a key, for keys of any size.

A window over a key needs all its rows in one task. Here rows are put in order over all tasks first, so that a large key
is cut into neighbouring parts. Each part carries values along by itself. What a part takes over from the parts before
it is found from one row for each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.sources.store import TableStore


def last_before(df: DataFrame, key: str, order: Sequence[Column], value: Column, store: TableStore, name: str, *,
                with_current: bool = False) -> DataFrame:
    """``df`` with ``name``: the last non-NULL ``value`` among the rows of the same key before this one in ``order``.

    ``with_current`` lets a row's own value count too. Rows without a key get NULL. ``order`` should tell all rows of a
    key apart; where many are equal, they stay in one part.
    """
    placed = store.publish(f"ordenado_{name}", df.withColumn("_value", value).repartitionByRange(key, *order)
                           .sortWithinPartitions(key, *order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    # Only the first key of a part can have rows in the parts before it.
    split = placed.groupBy("_part").agg(F.min_by(key, "_at").alias(key)).select(key).distinct()
    ends = (placed.join(F.broadcast(split), key, "left_semi").groupBy(key, "_part")
            .agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_end")))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_part", F.last("_end", ignorenulls=True).over(before).alias("_carried")).where("_carried is not null")
    within = Window.partitionBy("_part", key).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)
    found = placed.withColumn("_found", F.last("_value", ignorenulls=True).over(within)).join(F.broadcast(carried), [key, "_part"], "left")
    return found.select(*df.columns, F.coalesce("_found", "_carried").alias(name))


def asof_join(left: DataFrame, right: DataFrame, key: str, left_at: str, right_at: str, values: Sequence[str], tie: str,
              store: TableStore, name: str) -> DataFrame:
    """``left`` with the ``values`` of the last row of ``right`` that has the same key and isn't later, else NULL.

    ``right`` must hold no key twice at one time. ``tie`` is a column of ``left`` that tells its rows apart.
    """
    none = F.lit(None)
    rows = left.withColumns({"_time": F.col(left_at), "_given": none.cast(right.select(F.struct(*values).alias("v")).schema["v"].dataType)})
    known = right.select(F.col(key), F.col(right_at).alias("_time"), F.struct(*values).alias("_given"))
    both = rows.withColumn("_left", F.lit(True)).unionByName(known.withColumn("_left", F.lit(False)), allowMissingColumns=True)
    found = last_before(both, key, [F.col("_time"), F.col("_left"), F.col(tie)], F.col("_given"), store, name, with_current=True)
    return found.where("_left").select(*left.columns, *(F.col(name)[v].alias(v) for v in values))
