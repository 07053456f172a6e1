"""The four named classifiers: fitting, scoring, saving and reloading by name.

Logistic regression, random forest and boosted trees are MLlib estimators;
the network is :mod:`assaylab.operators.network`.  All of them score into
``(sample_id, y_pred, y_pred_prob)`` with ``y_pred_prob = P(y = 1)``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bounded_broadcast
from .network import LEARNING_RATE, NetworkModel, train_network

LOGISTIC = "LogisticRegression"
FOREST = "RandomForest"
BOOSTED = "BoostedTrees"
NETWORK = "NeuralNetwork"
MODEL_NAMES = (LOGISTIC, FOREST, BOOSTED, NETWORK)

#: The setting of each model that can be tuned; its usual value is in the constants below.
TUNABLE = {LOGISTIC: "C", FOREST: "max_depth", BOOSTED: "learning_rate", NETWORK: "learning_rate"}

SEED = 42
FOREST_TREES = 100
FOREST_MAX_DEPTH = 30  # the engine's limit; the forest is otherwise unbounded
BOOSTED_ROUNDS = 100
BOOSTED_DEPTH = 6
BOOSTED_STEP = 0.3


def check_name(name: str) -> str:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model name {name!r}; expected one of {', '.join(MODEL_NAMES)}")
    return name


def panel_matrix(z: DataFrame, labels: DataFrame, probes: list[str], require_label: bool = True) -> DataFrame:
    """``sample_id, y, x array<double>`` over ``probes`` in order, for samples with every z present.

    ``labels``: ``sample_id, y`` (y may be NULL when ``require_label`` is false).
    """
    sel = F.broadcast(z.sparkSession.createDataFrame([(p,) for p in probes], "probe_id string"))
    per = (z.where(F.col("z").isNotNull()).join(sel, "probe_id", "left_semi")
           .groupBy("sample_id").agg(F.map_from_entries(F.collect_list(F.struct("probe_id", "z"))).alias("m")))
    x = F.array(*[F.col("m")[F.lit(p)] for p in probes])
    lab = labels.where(F.col("y").isNotNull()) if require_label else labels
    return (per.where(F.size("m") == len(probes))
            .join(bounded_broadcast(lab.select("sample_id", F.col("y").cast("int"))), "sample_id")
            .select("sample_id", "y", x.alias("x")))


def catalogue_matrix(z: DataFrame, labels: DataFrame, positions: DataFrame, p: int) -> DataFrame:
    """``sample_id, y, x``: dense z over all ``p`` catalogue probes, a missing z counting as 0.

    The rows are laid out in one pass over the values that are there.
    """
    pos = bounded_broadcast(positions.select(F.col("feature").alias("probe_id"), F.col("position").cast("int")))
    per = (z.where(F.col("z").isNotNull()).join(pos, "probe_id")
           .groupBy("sample_id").agg(F.collect_list(F.struct("position", "z")).alias("m")))

    def dense(batches):
        for batch in batches:
            rows = []
            for found in batch["m"]:
                x = np.zeros(p)
                for cell in found if found is not None else ():
                    x[cell["position"] - 1] = cell["z"]
                rows.append(x)
            yield batch[["sample_id", "y"]].assign(x=rows)

    return (labels.where(F.col("y").isNotNull()).select("sample_id", F.col("y").cast("int"))
            .join(per, "sample_id", "left").mapInPandas(dense, "sample_id long, y int, x array<double>"))


ROWS_PER_FIT_PARTITION = 50_000
CELLS_PER_FIT_PARTITION = 1_000_000


def fit_partitions(n_rows: int, n_features: int) -> int:
    """Partitions for a training set, of about ``ROWS_PER_FIT_PARTITION`` rows or ``CELLS_PER_FIT_PARTITION`` values at most.

    Training sets are sample-level tables.  Few, fuller partitions keep the
    per-iteration job of an iterative solver cheap.  Rows over the whole
    catalogue are wide, so there the values decide how many tasks share them.
    """
    return max(1, -(-n_rows // ROWS_PER_FIT_PARTITION), -(-n_rows * n_features // CELLS_PER_FIT_PARTITION))


def _mllib_frame(rows: DataFrame, n_rows: int, n_features: int) -> DataFrame:
    out = rows.select("sample_id", F.col("y").cast("double").alias("label"),
                      array_to_vector("x").alias("features"))
    return _ordered(out, n_rows, n_features)


def _ordered(rows: DataFrame, n_rows: int, n_features: int) -> DataFrame:
    """Training rows in an order that depends on their ids alone, as bootstraps and sums follow it."""
    return rows.repartition(fit_partitions(n_rows, n_features), "sample_id").sortWithinPartitions("sample_id")


@dataclass
class Fitted:
    name: str
    model: object
    n_features: int

    def score(self, rows: DataFrame) -> DataFrame:
        """``sample_id, y_pred, y_pred_prob`` for ``rows`` (``sample_id, x``)."""
        if self.name == NETWORK:
            out = self.model.transform(rows.select("sample_id", "x"))
            prob = F.col("p1")
            return out.select("sample_id", (prob > 0.5).cast("int").alias("y_pred"),
                              prob.alias("y_pred_prob"), F.col("p0"))
        frame = rows.select("sample_id", array_to_vector("x").alias("features"))
        out = self.model.transform(frame)
        prob = vector_to_array("probability")[1]
        return out.select("sample_id", (prob > 0.5).cast("int").alias("y_pred"), prob.alias("y_pred_prob"))

    def save(self, spark: SparkSession, path: str) -> str:
        if self.name == NETWORK:
            self.model.save(spark, path)
        else:
            self.model.write().overwrite().save(path)
        return path


def estimator(name: str, n_rows: int, boosted_rounds: int = BOOSTED_ROUNDS, setting: float | None = None):
    """The MLlib estimator behind a model name; ``setting`` is the value of its :data:`TUNABLE`.

    ``regParam = 1 / (C n)`` with ``standardization=False`` makes MLlib's mean
    loss plus penalty proportional to C times the summed loss plus ``0.5 |w|^2``
    (C = 1 by default); the intercept is not penalised.
    """
    reg = 1.0 / (max(1, n_rows) * (setting or 1.0))
    if name == LOGISTIC:
        return LogisticRegression(regParam=reg, elasticNetParam=0.0, standardization=False,
                                  maxIter=1000, tol=1e-10, fitIntercept=True)
    if name == FOREST:
        return RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=int(setting or FOREST_MAX_DEPTH), impurity="gini",
                                      featureSubsetStrategy="sqrt", bootstrap=True, seed=SEED)
    if name == BOOSTED:
        return GBTClassifier(maxIter=boosted_rounds, maxDepth=BOOSTED_DEPTH, stepSize=setting or BOOSTED_STEP,
                             lossType="logistic", seed=SEED)
    raise ValueError(f"{name!r} is not an MLlib model")


def lasso(n_rows: int) -> LogisticRegression:
    """L1 logistic model with strength C = 1 (summed loss plus the L1 norm)."""
    return LogisticRegression(regParam=1.0 / max(1, n_rows), elasticNetParam=1.0, standardization=False,
                              maxIter=300, tol=1e-8, fitIntercept=True)


def fit(name: str, rows: DataFrame, n_features: int, n_rows: int | None = None,
        boosted_rounds: int = BOOSTED_ROUNDS, setting: float | None = None) -> Fitted:
    """Fit the named model on ``rows`` (``sample_id, y, x``), which are cached for as long as it takes."""
    check_name(name)
    n_rows = n_rows if n_rows is not None else rows.count()
    data = (_ordered(rows, n_rows, n_features) if name == NETWORK else _mllib_frame(rows, n_rows, n_features)).cache()
    try:
        model = (train_network(data, n_features, lr=setting or LEARNING_RATE) if name == NETWORK
                 else estimator(name, n_rows, boosted_rounds, setting).fit(data))
    finally:
        data.unpersist()
    return Fitted(name, model, n_features)


def load(spark: SparkSession, name: str, path: str, n_features: int | None = None) -> Fitted:
    """Reload a saved model by name and path; an unknown name is rejected."""
    check_name(name)
    if name == NETWORK:
        m = NetworkModel.load(spark, path)
        return Fitted(name, m, m.params[0].shape[0])
    cls = {LOGISTIC: LogisticRegressionModel, FOREST: RandomForestClassificationModel,
           BOOSTED: GBTClassificationModel}[name]
    m = cls.load(path)
    return Fitted(name, m, m.numFeatures)
