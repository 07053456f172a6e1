"""A small dense classifier trained with full-batch Adam as one Spark job per epoch.

Architecture: inputs, then dense layers of 256, 128 and 64 units with ReLU
and dropout 0.3, then 2 outputs with one softmax; cross-entropy loss.

Each epoch broadcasts the weights.  Each task runs the forward and backward
pass on its rows with NumPy and returns one row of summed loss and
gradients.  The driver adds the per-task sums (one model-sized vector each)
and takes the Adam step, with weight decay added to the gradient.  Full-batch
training makes the sum exact whatever the partitioning.  Dropout masks come
from a counter hash of ``(seed, epoch, sample_id, layer, unit)``, so a
recomputed task draws the same masks.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIDDEN = (256, 128, 64)
N_CLASSES = 2
DROPOUT = 0.3
LEARNING_RATE = 0.001
WEIGHT_DECAY = 1e-4
EPOCHS = 10
SEED = 42
BETAS = (0.9, 0.999)
EPS = 1e-8


def init_weights(n_inputs: int, seed: int = SEED) -> list[np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, seeded."""
    rng = np.random.default_rng(seed)
    sizes = (n_inputs, *HIDDEN, N_CLASSES)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        params.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, size=(fan_out,)))
    return params


def _splitmix(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    x = ((x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)).astype(np.uint64)
    x = ((x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)).astype(np.uint64)
    return x ^ (x >> np.uint64(31))


def dropout_keep(sample_ids: np.ndarray, seed: int, epoch: int, layer: int, units: int) -> np.ndarray:
    """Deterministic keep mask (True with probability 1 - DROPOUT) per sample and unit."""
    with np.errstate(over="ignore"):
        base = _splitmix(sample_ids.astype(np.uint64) ^ np.uint64(seed * 1_000_003 + epoch * 7919 + layer))
        grid = base[:, None] + np.arange(units, dtype=np.uint64)[None, :] * np.uint64(0x632BE59BD9B4E019)
        u = (_splitmix(grid) >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return u >= DROPOUT


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def forward(params: list[np.ndarray], x: np.ndarray, masks: list[np.ndarray] | None = None):
    """Class probabilities and the cached activations; ``masks`` turns dropout on."""
    acts = [x]
    h = x
    n_hidden = len(HIDDEN)
    for i in range(n_hidden):
        h = h @ params[2 * i] + params[2 * i + 1]
        h = np.maximum(h, 0.0)
        if masks is not None:
            h = h * masks[i] / (1.0 - DROPOUT)
        acts.append(h)
    logits = h @ params[2 * n_hidden] + params[2 * n_hidden + 1]
    return softmax(logits), acts


def loss_and_grads(params, x, y, masks):
    """Summed cross-entropy and its gradient over the rows of one batch."""
    probs, acts = forward(params, x, masks)
    n = x.shape[0]
    loss = -np.log(np.clip(probs[np.arange(n), y], 1e-300, None)).sum()
    d = probs.copy()
    d[np.arange(n), y] -= 1.0
    grads = [None] * len(params)
    n_hidden = len(HIDDEN)
    grads[2 * n_hidden] = acts[-1].T @ d
    grads[2 * n_hidden + 1] = d.sum(axis=0)
    g = d @ params[2 * n_hidden].T
    for i in range(n_hidden - 1, -1, -1):
        if masks is not None:
            g = g * masks[i] / (1.0 - DROPOUT)
        g = g * (acts[i + 1] > 0)
        grads[2 * i] = acts[i].T @ g
        grads[2 * i + 1] = g.sum(axis=0)
        if i > 0:
            g = g @ params[2 * i].T
    return loss, grads


def _flatten(arrays) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _unflatten(vec: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, k = [], 0
    for a in like:
        out.append(vec[k:k + a.size].reshape(a.shape))
        k += a.size
    return out


def _epoch_sums(params_b, seed: int, epoch: int):
    def run(batches):
        params = params_b.value
        n_tot, loss_tot, grad_tot = 0, 0.0, None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(np.float64)
            y = pdf["y"].to_numpy().astype(np.int64)
            ids = pdf["sample_id"].to_numpy()
            masks = [dropout_keep(ids, seed, epoch, i, u) for i, u in enumerate(HIDDEN)]
            loss, grads = loss_and_grads(params, x, y, masks)
            flat = _flatten(grads)
            grad_tot = flat if grad_tot is None else grad_tot + flat
            n_tot += len(pdf)
            loss_tot += loss
        if n_tot:
            yield pd.DataFrame({"n": [n_tot], "loss": [loss_tot], "grad": [grad_tot.tolist()]})

    return run


class NetworkModel:
    """Trained network weights; scores with dropout off."""

    def __init__(self, params: list[np.ndarray], losses: list[float] | None = None):
        self.params = params
        self.losses = losses or []

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        probs, _ = forward(self.params, x)
        return probs

    def transform(self, df: DataFrame, features: str = "x") -> DataFrame:
        """Adds ``p0``, ``p1`` (class probabilities) to ``df`` via Arrow batches."""
        spark = df.sparkSession
        pb = spark.sparkContext.broadcast(self.params)
        cols = df.columns
        schema = df.select(*cols).schema.add("p0", "double").add("p1", "double")

        def run(batches):
            params = pb.value
            for pdf in batches:
                if pdf.empty:
                    yield pdf.assign(p0=[], p1=[])
                    continue
                x = np.vstack(pdf[features].to_numpy()).astype(np.float64)
                probs, _ = forward(params, x)
                yield pdf.assign(p0=probs[:, 0], p1=probs[:, 1])

        return df.mapInPandas(run, schema)

    def save(self, spark: SparkSession, path: str) -> str:
        rows = [(i, json.dumps(list(p.shape)), p.ravel().tolist()) for i, p in enumerate(self.params)]
        (spark.createDataFrame(rows, "idx int, shape string, values array<double>")
         .coalesce(1).write.mode("overwrite").parquet(path))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NetworkModel":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["idx"])
        return cls([np.asarray(r["values"], dtype=np.float64).reshape(json.loads(r["shape"])) for r in rows])


def train_network(rows: DataFrame, n_inputs: int, epochs: int = EPOCHS, lr: float = LEARNING_RATE,
                  weight_decay: float = WEIGHT_DECAY, seed: int = SEED) -> NetworkModel:
    """Full-batch Adam over ``rows`` (``sample_id, x array<double>, y int``); one job per epoch."""
    spark = rows.sparkSession
    params = init_weights(n_inputs, seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2 = BETAS
    losses = []
    data = rows.select("sample_id", "x", F.col("y").cast("int").alias("y"))
    for epoch in range(1, epochs + 1):
        pb = spark.sparkContext.broadcast(params)
        parts = data.mapInPandas(_epoch_sums(pb, seed, epoch), "n long, loss double, grad array<double>").collect()
        pb.unpersist()
        n = sum(r["n"] for r in parts)
        if n == 0:
            raise ValueError("no training rows for the network")
        grad = _unflatten(np.sum([np.asarray(r["grad"]) for r in parts], axis=0) / n, params)
        losses.append(sum(r["loss"] for r in parts) / n)
        for i, p in enumerate(params):
            g = grad[i] + weight_decay * p
            m[i] = b1 * m[i] + (1 - b1) * g
            v[i] = b2 * v[i] + (1 - b2) * g * g
            mhat = m[i] / (1 - b1 ** epoch)
            vhat = v[i] / (1 - b2 ** epoch)
            params[i] = p - lr * mhat / (np.sqrt(vhat) + EPS)
    return NetworkModel(params, losses)
