"""Probes whose link with response depends on the treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .significance import f_p_value


def arm_differences(rows: DataFrame) -> DataFrame:
    """Each probe's mean difference between responders and others per treatment arm, and a test of whether it varies.

    ``rows``: ``probe_id, treatment_arm, x, y`` without nulls. An arm that lacks responders or others is left out for
    that probe. ``f_score`` compares the spread of the arms' differences with the spread of values within arm and
    response; it and its ``p_value`` are null with one arm, too few rows or no spread within.
    """
    def of(y: int, agg):
        return agg(F.when(F.col("y") == y, F.col("x")))

    arms = rows.groupBy("probe_id", "treatment_arm").agg(
        of(1, F.count).alias("n1"), of(0, F.count).alias("n0"), (of(1, F.avg) - of(0, F.avg)).alias("difference"),
        (of(1, F.var_pop) * of(1, F.count) + of(0, F.var_pop) * of(0, F.count)).alias("within")).where("n1 > 0 and n0 > 0")
    probe = Window.partitionBy("probe_id")
    weight = F.col("n1") * F.col("n0") / (F.col("n1") + F.col("n0"))
    arms = arms.select("*", weight.alias("w"), (F.sum(weight * F.col("difference")).over(probe) / F.sum(weight).over(probe)).alias("usual"))
    apart = F.sum(F.col("w") * (F.col("difference") - F.col("usual")) ** 2).over(probe)
    tested = arms.select("*", apart.alias("apart"), F.sum("within").over(probe).alias("all_within"),
                         (F.count("*").over(probe) - 1).alias("between"), (F.sum(F.col("n1") + F.col("n0") - 2).over(probe)).alias("rest"))
    f = F.when((F.col("between") > 0) & (F.col("rest") > 0) & (F.col("all_within") > 0),
               F.try_divide(F.try_divide("apart", "between"), F.try_divide("all_within", "rest")))
    return (tested.withColumn("f_score", f).withColumn("p_value", f_p_value(F.col("f_score"), F.col("between"), F.col("rest")))
            .select("probe_id", "treatment_arm", "n1", "n0", "difference", "f_score", "p_value"))
