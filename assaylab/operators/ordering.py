"""Distributed global ordering helpers.

A window without ``partitionBy`` sorts everything in one task.  These helpers
range-partition instead, number rows inside each sorted partition and add the
row counts of the partitions before it.  Only one count per partition reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_global_index(df: DataFrame, order_cols: list[Column | str], name: str,
                      start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based (or ``start``-based) position of each row in ``order_cols`` order.

    ``order_cols`` must order the rows totally (add a unique tie-breaker), so
    that a recomputed partition numbers its rows the same way.
    """
    spark = df.sparkSession
    n = num_partitions or max(1, spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).persist()
    pid = F.shiftright(F.col("_mid"), _PID_SHIFT)
    counts = sorted((r["_pid"], r["count"]) for r in
                    tagged.groupBy(pid.alias("_pid")).count().collect())
    offsets: list[Column] = []
    acc = 0
    for p, c in counts:
        offsets += [F.lit(int(p)), F.lit(int(acc))]
        acc += int(c)
    if not offsets:
        return tagged.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    offset = F.element_at(F.create_map(*offsets), pid)
    local = F.col("_mid") - F.shiftleft(pid, _PID_SHIFT)
    return tagged.withColumn(name, local + offset + F.lit(start)).drop("_mid")
