"""Sample metadata: labels, constant columns, the gender dictionary, label upserts,
and the feature catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import activity_score, response_label
from ..session import bounded_broadcast
from .ordering import with_global_index

# Columns the preparation never drops, whatever their contents.
PROTECTED_COLUMNS = ("sample_id", "das28", "response_status", "gender")

COVARIATES = ("das", "gender")


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()),
                             "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def constant_columns(sample_meta: DataFrame) -> DataFrame:
    """Columns holding exactly one distinct non-NULL value, with that value and counts.

    One pass computes ``min``, ``max`` and the non-NULL count of every column;
    a column is constant when it has a value and ``min = max`` (exact
    comparison, so case and white space matter).
    """
    fields = sample_meta.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        aggs += [F.min(F.col(f.name)).alias(f"_min{i}"), F.max(F.col(f.name)).alias(f"_max{i}"),
                 F.count(F.col(f.name)).alias(f"_cnt{i}"),
                 F.min(_as_text(f)).alias(f"_txt{i}")]
    stats = sample_meta.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.col(f"_txt{i}").alias("value"),
                     F.col(f"_cnt{i}").alias("n_non_null"),
                     (F.col("_n") - F.col(f"_cnt{i}")).alias("n_null"),
                     ((F.col(f"_cnt{i}") > 0) & (F.col(f"_min{i}") == F.col(f"_max{i}"))).alias("constant"))
            for i, f in enumerate(fields)]
    return (stats.select(F.explode(F.array(*rows)).alias("c")).select("c.*")
            .where("constant").drop("constant"))


def droppable_columns(sample_meta: DataFrame) -> list[str]:
    """Names of constant metadata columns the preparation may drop."""
    return [r["column_name"] for r in constant_columns(sample_meta).collect()
            if r["column_name"] not in PROTECTED_COLUMNS]


def gender_dictionary(sample_meta: DataFrame) -> DataFrame:
    """Each raw gender value (exact text, NULL included), its code and its sample count.

    Non-NULL values are numbered from 0 in code-point order; NULL takes the
    number after the largest.  The dictionary is small (one row per distinct
    spelling), so its ordering window runs on a handful of rows.
    """
    counts = sample_meta.groupBy("gender").agg(F.count(F.lit(1)).alias("n_samples"))
    from pyspark.sql.window import Window
    w = Window.orderBy(F.col("gender").asc_nulls_last())
    return counts.select("gender", (F.row_number().over(w) - 1).cast("int").alias("code"), "n_samples")


def encode_gender(df: DataFrame, dictionary: DataFrame, column: str = "gender",
                  out: str = "gender_code") -> DataFrame:
    """Replace a raw gender column by its code from a saved dictionary (NULL-safe match)."""
    d = bounded_broadcast(dictionary.select(F.col("gender").alias("_g"), F.col("code").alias(out)))
    return df.join(d, df[column].eqNullSafe(d["_g"]), "left").drop("_g")


def labelled_metadata(sample_meta: DataFrame) -> DataFrame:
    """``sample_id``, binary ``y``, ``das`` (``-9`` as NULL) and the raw ``gender``."""
    return sample_meta.select("sample_id", response_label("response_status").alias("y"),
                              activity_score("das28").alias("das"), "gender")


def preprocess_metadata(sample_meta: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """One row per sample: ``y``, ``das`` and the coded gender.

    Constant columns would be dropped here, but the protected columns never
    are and no other metadata column reaches the output, so the result does
    not depend on them.
    """
    dictionary = dictionary if dictionary is not None else gender_dictionary(sample_meta)
    return (encode_gender(labelled_metadata(sample_meta), dictionary)
            .select("sample_id", "y", "das", F.col("gender_code").cast("int")))


def upsert_labels(sample_meta: DataFrame, label_updates: DataFrame) -> DataFrame:
    """Current label and activity score of every sample after its late updates.

    Updates apply in ``(assessed_at, received_at, update_id)`` order and a
    non-NULL field replaces the current one, so the final value of each
    field is that of its last non-NULL update: a ``max`` over an ordered
    struct, which is associative and needs no sort.  Exact repeats count once.
    """
    updates = (label_updates.dropDuplicates(["update_id"])
               .join(sample_meta.select("sample_id"), "sample_id", "left_semi"))
    order = [F.col("assessed_at"), F.col("received_at"), F.col("update_id")]

    def last_non_null(c: str):
        return F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v"))))["v"]

    merged = updates.groupBy("sample_id").agg(
        last_non_null("response_status").alias("upd_status"),
        last_non_null("das28").alias("upd_das28"),
        F.max(F.when(F.col("response_status").isNotNull() | F.col("das28").isNotNull(),
                     F.struct(*order)))["update_id"].alias("last_update_id"),
        F.count(F.lit(1)).alias("n_updates"),
    )
    return merge_label_state(sample_meta, merged)


def merge_label_state(sample_meta: DataFrame, merged: DataFrame) -> DataFrame:
    """Combine sample metadata with per-sample update results into the label table."""
    cur = (sample_meta.select("sample_id", "response_status", "das28")
           .join(merged, "sample_id", "left"))
    status = F.coalesce(F.col("upd_status"), F.col("response_status"))
    das28 = F.coalesce(F.col("upd_das28"), F.col("das28"))
    return cur.select(
        "sample_id",
        status.alias("response_status"),
        response_label(status).alias("y"),
        activity_score(das28).alias("das"),
        F.col("last_update_id").cast("long"),
        F.coalesce(F.col("n_updates"), F.lit(0)).cast("long").alias("n_updates"),
    )


def feature_catalogue(probes: DataFrame) -> DataFrame:
    """Model features in fixed order: catalogue probes by id, then ``das`` and ``gender``.

    Probe positions come from a distributed global index, so a large
    catalogue is not sorted in a single task.
    """
    ids = probes.select("probe_id", "is_control").dropDuplicates(["probe_id"])
    indexed = with_global_index(ids, [F.col("probe_id")], "position")
    probe_rows = indexed.select(
        F.col("probe_id").alias("feature"), F.col("position").cast("int"),
        F.when(F.col("is_control"), F.lit("control")).otherwise(F.lit("probe")).alias("kind"))
    n = indexed.count()
    spark = probes.sparkSession
    covs = spark.createDataFrame(
        [(name, n + 1 + i, "covariate") for i, name in enumerate(COVARIATES)],
        "feature string, position int, kind string")
    return probe_rows.unionByName(covs)
