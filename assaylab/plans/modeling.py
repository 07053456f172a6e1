"""Model jobs on a chosen probe list: fit, predict, save and reload, train and score."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import evaluate, models, scaling, shapley, splits
from ..session import bounded_broadcast, cut_lineage, new_run_dir
from ..sources.sinks import write_json, write_parquet
from . import results
from .cohort import DEFAULT_PANEL, Cohort
from .prepare import scaler_statistics

MAX_PARALLEL_FITS = 8


def panel_rows(c: Cohort, panel_name: str = DEFAULT_PANEL, labelled: bool = True) -> tuple[DataFrame, list[str]]:
    """Kept samples with every panel z present: ``sample_id, y, x`` and the probe list."""
    probes = c.panel_probes(panel_name)
    rows = models.panel_matrix(c.panel_z(probes), c.kept.select("sample_id", "y"), probes, require_label=labelled)
    return cut_lineage(rows), probes


def fit_many(names: list[str], rows: DataFrame, n_features: int,
             boosted_rounds: int = models.BOOSTED_ROUNDS, settings: dict[str, float] | None = None) -> dict[str, models.Fitted]:
    """Fit several named models concurrently (independent Spark jobs from driver threads)."""
    n = rows.count()
    with ThreadPoolExecutor(min(MAX_PARALLEL_FITS, len(names))) as pool:
        fitted = list(pool.map(lambda name: models.fit(name, rows, n_features, n, boosted_rounds, (settings or {}).get(name)), names))
    return dict(zip(names, fitted))


def fit_logistic(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """L2 logistic model (C = 1) on the panel: one coefficient per probe, then the intercept."""
    c = Cohort.read(spark, root)
    rows, probes = panel_rows(c)
    f = models.fit(models.LOGISTIC, rows, len(probes))
    f.save(spark, f"{out_dir or new_run_dir(spark, 'models')}/{models.LOGISTIC}")
    coefs = list(f.model.coefficients.toArray())
    data = [(p, float(w)) for p, w in zip(probes, coefs)] + [("(intercept)", float(f.model.intercept))]
    return spark.createDataFrame(data, "feature string, coefficient double")


def _importances(spark: SparkSession, root: str, name: str, out_dir: str | None,
                 boosted_rounds: int = models.BOOSTED_ROUNDS) -> DataFrame:
    c = Cohort.read(spark, root)
    rows, probes = panel_rows(c)
    f = models.fit(name, rows, len(probes), boosted_rounds=boosted_rounds)
    f.save(spark, f"{out_dir or new_run_dir(spark, 'models')}/{name}")
    imp = f.model.featureImportances.toArray()
    return spark.createDataFrame([(p, float(v)) for p, v in zip(probes, imp)],
                                 "feature string, importance double")


def fit_forest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Random forest on the panel: feature importances."""
    return _importances(spark, root, models.FOREST, out_dir)


def fit_boosted(spark: SparkSession, root: str, out_dir: str | None = None,
                boosted_rounds: int = models.BOOSTED_ROUNDS) -> DataFrame:
    """Boosted trees on the panel: feature importances."""
    return _importances(spark, root, models.BOOSTED, out_dir, boosted_rounds)


def fit_network(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The dense network on the panel: mean training loss per epoch; weights saved."""
    c = Cohort.read(spark, root)
    rows, probes = panel_rows(c)
    f = models.fit(models.NETWORK, rows, len(probes))
    f.save(spark, f"{out_dir or new_run_dir(spark, 'models')}/{models.NETWORK}")
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(f.model.losses)],
                                 "epoch int, loss double")


def predict(spark: SparkSession, root: str) -> DataFrame:
    """Every kept sample with the panel scored by the logistic model."""
    c = Cohort.read(spark, root)
    everyone, probes = panel_rows(c, labelled=False)
    f = models.fit(models.LOGISTIC, everyone.where("y is not null"), len(probes))
    return f.score(everyone).select("sample_id", "y_pred", "y_pred_prob")


def predict_network(spark: SparkSession, root: str) -> DataFrame:
    """Every kept sample with the panel scored by the network (dropout off)."""
    c = Cohort.read(spark, root)
    everyone, probes = panel_rows(c, labelled=False)
    f = models.fit(models.NETWORK, everyone.where("y is not null"), len(probes))
    s = f.score(everyone)
    return s.select("sample_id", "y_pred", "y_pred_prob",
                    F.greatest("y_pred_prob", F.lit(1.0) - F.col("y_pred_prob")).alias("confidence"))


def model_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None,
                    boosted_rounds: int = models.BOOSTED_ROUNDS) -> DataFrame:
    """Fit, save, reload by name and path, and score with the reloaded models.

    Raises if a reloaded model scores differently from the one saved.
    """
    c = Cohort.read(spark, root)
    everyone, probes = panel_rows(c, labelled=False)
    out = out_dir or new_run_dir(spark, "models")
    fitted = fit_many(list(models.MODEL_NAMES), everyone.where("y is not null"), len(probes), boosted_rounds)
    scored = []
    for name, f in fitted.items():
        before = f.score(everyone).select("sample_id", F.col("y_pred_prob").alias("before"))
        path = f.save(spark, f"{out}/{name}")
        again = models.load(spark, name, path).score(everyone)
        diff = again.join(before, "sample_id").where(F.col("before") != F.col("y_pred_prob")).limit(1).count()
        if diff:
            raise RuntimeError(f"reloaded {name} scores differently from the saved model")
        scored.append(again.select("sample_id", F.lit(name).alias("model"), "y_pred", "y_pred_prob"))
    out_df = scored[0]
    for r in scored[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def train_models(c: Cohort, out: str, panel_name: str = DEFAULT_PANEL, test_size: float = 0.2,
                 seed: int = 42, names: tuple[str, ...] = models.MODEL_NAMES,
                 boosted_rounds: int = models.BOOSTED_ROUNDS, settings: dict[str, float] | None = None) -> tuple[DataFrame, dict]:
    """The training job: split, fit, save and validate each named model; returns the metrics.

    ``settings`` gives models another value of their tunable setting, such as the tuning job's best.
    """
    for name in names:
        models.check_name(name)
    rows, probes = panel_rows(c, panel_name)
    split = splits.holdout_split(rows.select("sample_id"), test_size, seed)
    train = cut_lineage(rows.join(split.where(~F.col("is_test")).select("sample_id"), "sample_id"))
    test = rows.join(split.where("is_test").select("sample_id"), "sample_id")
    write_parquet(scaler_statistics(c, scaling.probe_statistics(c.panel_values(probes))), f"{out}/scaler")
    write_parquet(c.gender_dictionary, f"{out}/gender_dictionary")
    spark = c.spark
    spark.createDataFrame([(i + 1, p) for i, p in enumerate(probes)], "rank int, probe_id string") \
        .write.mode("overwrite").parquet(f"{out}/features")
    fitted = fit_many(list(names), train, len(probes), boosted_rounds, settings)
    metrics = []
    paths = {}
    for name, f in fitted.items():
        paths[name] = f.save(spark, f"{out}/models/{name}")
        pred = f.score(test).join(test.select("sample_id", "y"), "sample_id").withColumn("model", F.lit(name))
        r = evaluate.rates(evaluate.confusion(pred, ["model"]), ["model"])
        metrics.append(r.select("model", F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in ("tn", "fp", "fn", "tp", "accuracy", "sensitivity", "specificity")])).alias("mv"))
            .select("model", "mv.metric", "mv.value"))
    result = metrics[0]
    for m in metrics[1:]:
        result = result.unionByName(m)
    write_parquet(result, f"{out}/validation")
    return spark.read.parquet(f"{out}/validation"), {"models": paths, "features": f"{out}/features",
                                                    "scaler": f"{out}/scaler"}


def trained(spark: SparkSession, root: str, panel_name: str = DEFAULT_PANEL, test_size: float = 0.2,
            seed: int = 42) -> tuple[DataFrame, dict]:
    """The training job's saved models and metrics, reused when the same inputs were trained before."""
    out = results.result_path(spark, root, "train", {"panel": panel_name, "test_size": test_size, "seed": seed})
    artefacts = {"models": {n: f"{out}/models/{n}" for n in models.MODEL_NAMES},
                 "features": f"{out}/features", "scaler": f"{out}/scaler"}
    if results.is_complete(spark, f"{out}/validation"):
        return spark.read.parquet(f"{out}/validation"), artefacts
    return train_models(Cohort.read(spark, root), out, panel_name, test_size, seed)


def train_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole training job on the chosen panel; validation metrics per model."""
    if out_dir:
        return train_models(Cohort.read(spark, root), out_dir)[0]
    return trained(spark, root)[0]


def scoring_rows(spark: SparkSession, c: Cohort, artefacts: dict) -> tuple[DataFrame, list[str]]:
    """Every sample with metadata and all of the saved features, scaled by the saved statistics, and the features."""
    probes = [r["probe_id"] for r in sorted(spark.read.parquet(artefacts["features"]).collect(),
                                            key=lambda r: r["rank"])]
    stats = spark.read.parquet(artefacts["scaler"])
    vals = (c.matrix_of(probes).where(F.col("value").isNotNull())
            .join(c.tables.sample_meta.select("sample_id"), "sample_id", "left_semi"))
    s = bounded_broadcast(stats.select("probe_id", "mean", "std_pop"))
    z = vals.join(s, "probe_id").select(
        "sample_id", "probe_id",
        F.when(F.col("std_pop") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("std_pop")).alias("z"))
    meta = c.tables.sample_meta.select("sample_id", F.lit(None).cast("int").alias("y"))
    return models.panel_matrix(z, meta, probes, require_label=False), probes


def score_batch(spark: SparkSession, c: Cohort, artefacts: dict) -> DataFrame:
    """Score every sample with metadata and all listed probes, using saved statistics and models."""
    rows, _ = scoring_rows(spark, c, artefacts)
    outs = []
    for name, path in artefacts["models"].items():
        f = models.load(spark, name, path)
        outs.append(f.score(rows).select(
            "sample_id", F.lit(name).alias("model"), "y_pred", "y_pred_prob",
            F.greatest("y_pred_prob", F.lit(1.0) - F.col("y_pred_prob")).alias("confidence")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def score_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole scoring job: score every measured sample with the models saved by the training job."""
    c = Cohort.read(spark, root)
    out = out_dir or new_run_dir(spark, "score")
    _, artefacts = trained(spark, root)
    preds = score_batch(spark, c, artefacts)
    write_json(preds, f"{out}/predictions", partition_by=["model"])
    return spark.read.json(f"{out}/predictions",
                           schema="sample_id long, y_pred int, y_pred_prob double, confidence double, model string") \
        .select("sample_id", "model", "y_pred", "y_pred_prob", "confidence")


def explained(c: Cohort, artefacts: dict) -> DataFrame:
    """Each saved model's prediction for every sample, shared out among its features."""
    rows, probes = scoring_rows(c.spark, c, artefacts)
    rows = cut_lineage(rows)
    subsets = shapley.subset_rows(rows, len(probes))
    shares = None
    for name, path in artefacts["models"].items():
        scored = models.load(c.spark, name, path).score(subsets)
        one = shapley.contributions(scored, len(probes)).withColumn("model", F.lit(name))
        shares = one if shares is None else shares.union(one)
    features = F.arrays_zip(F.array(*map(F.lit, probes)).alias("probe_id"), F.col("x").alias("z"), F.col("contributions").alias("moved"))
    long = rows.join(shares, "sample_id").select("sample_id", "model", "base", F.explode(features).alias("f")).select(
        "sample_id", "model", "f.probe_id", "f.z", "base", F.when(F.col("f.z") == 0, 0.0).otherwise(F.col("f.moved")).alias("contribution"))
    genes = c.tables.probes.where(F.col("probe_id").isin(probes)).groupBy("probe_id").agg(F.min("gene_symbol").alias("gene_symbol"))
    order = Window.partitionBy("sample_id", "model").orderBy(F.abs("contribution").desc(), "probe_id")
    return long.join(F.broadcast(genes), "probe_id", "left").select(
        "sample_id", "model", "probe_id", "gene_symbol", "z", "base", "contribution", F.row_number().over(order).alias("rank"))


def explain_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Which genes drive each sample's predicted response, for every model saved by the training job."""
    return explained(Cohort.read(spark, root), trained(spark, root)[1])
