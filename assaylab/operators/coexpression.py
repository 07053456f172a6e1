"""Probes whose expression moves with that of a few chosen ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import clamp_unit, pearson_from_moments
from ..session import bounded_broadcast


def partners(values: DataFrame, chosen: DataFrame, top: int) -> DataFrame:
    """The ``top`` probes with the largest absolute Pearson r for each chosen one: ``probe_id, rank, partner_id, n, r``.

    Both inputs have ``sample_id, probe_id, value``. A pair counts the ``n`` samples in which both have a value;
    pairs with fewer than three, or with a probe that is constant over them, are left out.

    The chosen values are few and go to every task, where each value of the catalogue meets
    those of its sample. Sums are formed there per pair, and no table of all pairs is kept.
    """
    known = lambda df: df.where("value is not null")
    beside = known(chosen).groupBy("sample_id").agg(F.collect_list(F.struct("probe_id", F.col("value").alias("x"))).alias("chosen"))
    pairs = (known(values).select("sample_id", F.col("probe_id").alias("partner_id"), F.col("value").alias("y"))
             .join(bounded_broadcast(beside), "sample_id").select("partner_id", "y", F.explode("chosen").alias("c"))
             .where("c.probe_id != partner_id").select("c.probe_id", "partner_id", "c.x", "y"))
    sums = pairs.groupBy("probe_id", "partner_id").agg(
        F.count("*").alias("n"), F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    r = clamp_unit(pearson_from_moments(F.col("n"), F.col("cxy"), F.col("vx"), F.col("vy")))
    best = Window.partitionBy("probe_id").orderBy(F.desc(F.abs("r")), "partner_id")
    return (sums.where("n >= 3 and varies").select("probe_id", "partner_id", "n", r.alias("r")).where("r is not null")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("probe_id", "rank", "partner_id", "n", "r"))
