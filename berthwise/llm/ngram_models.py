"""Linear text classifiers over n-gram indicators scaled by naive Bayes ratios.

A text is the set of its n-grams, hashed into a fixed number of buckets.  Each
indicator is scaled by how much likelier its n-gram is in one class than in
the other (the log-count ratio), which lets a linear model start from what
naive Bayes knows.  The model is a support vector machine with hinge loss,
fitted by dual coordinate descent; a logistic curve turns its margin into a
score from 0 to 1.

Fitting uses a bounded sample of labelled documents, as many of each class as
``per_class`` says, chosen by a hash of their ids.  Its size doesn't depend on
the corpus, so one task fits the model; scoring runs over all documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.llm.arrow_tasks import map_batches

BUCKET_BITS = 18
PER_CLASS = 3000
PASSES = 12
#: Most a single document may pull on the weights; lower means smoother.
PENALTY = 0.1

Features = Callable[[str | None], np.ndarray]


@dataclass
class LinearModel:
    """Weights by n-gram bucket, and the curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum()) + self.bias

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(buckets) + self.shift, -30, 30))))


def into_buckets(hashes: np.ndarray) -> np.ndarray:
    """Distinct buckets of 64-bit hashes, in rising order."""
    seen = np.zeros(1 << BUCKET_BITS, bool)
    seen[hashes >> np.uint64(64 - BUCKET_BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


def log_count_ratios(texts: list[np.ndarray], positive: np.ndarray) -> np.ndarray:
    """Per bucket, log of its smoothed share in positive texts over that in negative ones."""
    shares = []
    for wanted in (True, False):
        counts = np.ones(1 << BUCKET_BITS)
        for buckets, label in zip(texts, positive):
            if label == wanted:
                counts[buckets] += 1
        shares.append(counts / (1 + np.count_nonzero(positive == wanted)))
    return np.log(shares[0]) - np.log(shares[1])


def fit_support_vectors(
    texts: list[np.ndarray], positive: np.ndarray, passes: int = PASSES, penalty: float = PENALTY
) -> LinearModel:
    """Hinge-loss linear model over ratio-scaled indicators by dual coordinate descent."""
    ratios = log_count_ratios(texts, positive)
    scaled = [ratios[buckets] for buckets in texts]
    norms = [float(values @ values) + 1 for values in scaled]  # the bias is a feature that is always 1
    signs = np.where(positive, 1.0, -1.0)
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(texts))
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(texts)):
            margin = signs[i] * (weights[texts[i]] @ scaled[i] + bias)
            dual = min(max(duals[i] + (1 - margin) / norms[i], 0.0), penalty)
            if step := (dual - duals[i]) * signs[i]:
                weights[texts[i]] += step * scaled[i]
                bias += step
                moved = max(moved, abs(1 - margin))
                duals[i] = dual
        if moved < 1e-3:
            break
    return LinearModel((weights * ratios).astype(np.float32), bias)


def calibrate(model: LinearModel, margins: np.ndarray, positive: np.ndarray, share: float) -> LinearModel:
    """Fit slope and shift by Newton steps on held-back margins.

    ``share`` is the share of positives in the population; the sample's classes
    are weighted to match it.  Targets are smoothed, which keeps the curve
    finite where the classes separate.
    """
    n_positive, n_negative = int(positive.sum()), int((~positive).sum())
    if not n_positive or not n_negative:
        return model
    targets = np.where(positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2))
    importance = np.where(positive, share / n_positive, (1 - share) / n_negative) * len(margins)
    inputs = np.stack([margins, np.ones_like(margins)], 1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (importance * (chance - targets)) + 1e-3 * curve
        bend = (inputs * (importance * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.clip(np.linalg.solve(bend, slope), -2, 2)
        curve -= step
        if np.abs(step).max() < 1e-6:
            break
    model.slope, model.shift = float(max(curve[0], 1e-3)), float(curve[1])
    return model


def train(texts: list[np.ndarray], positive: np.ndarray, share: float) -> LinearModel:
    """Calibrate on a fifth of the texts that a first fit left out, then fit on all.

    With one class only, every text gets that class's label as its score;
    without any labels, 0.5.
    """
    if not positive.any() or positive.all():
        known = len(positive) > 0
        return LinearModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 0.0, (30.0 if positive.any() else -30.0) if known else 0.0)
    held = np.zeros(len(texts), bool)
    for wanted in (True, False):
        held[np.flatnonzero(positive == wanted)[::5]] = True
    first = fit_support_vectors([t for t, h in zip(texts, held) if not h], positive[~held]) if 0 < positive[~held].sum() < (~held).sum() else None
    model = fit_support_vectors(texts, positive)
    judge = first or model
    margins = np.array([judge.margin(t) for t, h in zip(texts, held) if h])
    return calibrate(model, margins, positive[held], share)


def train_on(
    documents: DataFrame, labels: DataFrame, label: str, learn_from: Column, features: Features, per_class: int = PER_CLASS
) -> LinearModel:
    """Fit a model for ``labels[label]`` on labelled documents where ``learn_from`` holds.

    ``labels`` has (doc_id, label column of 0, 1 or null).  An id labelled
    twice counts with its lower label.
    """
    known = (
        labels.filter(F.col(label).isin(0, 1) & learn_from)
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
    )
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    classes = [
        known.filter(F.col("label") == wanted).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for wanted in (0, 1)
    ]
    chosen = F.broadcast(classes[0].unionByName(classes[1]))  # at most 2 * per_class ids

    def extract(batch: pa.RecordBatch) -> dict[str, list]:
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "buckets": [features(text) for text in batch["text"].to_pylist()],
        }

    sample = documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))

    def fit(found: pa.Table) -> pa.Table:
        found = found.sort_by("doc_id")
        model = train([buckets.values.to_numpy() for buckets in found["buckets"]], found["label"].to_numpy().astype(bool), share)
        return pa.table({"model": [pickle.dumps(model)]})

    rows = map_batches(sample, extract, "doc_id long, label int, buckets array<int>")
    fitted = rows.groupBy(F.lit(0).alias("all")).applyInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train([], np.empty(0, bool), share)


def score_documents(documents: DataFrame, model: LinearModel, features: Features, held_out: Column, cutoff: float) -> DataFrame:
    """Score every row of (doc_id, text); a null text is scored as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def score(batch: pa.RecordBatch) -> dict[str, list]:
        scores = [shared.value.score(features(text)) for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores, "predicted": [int(s >= cutoff) for s in scores]}

    return map_batches(
        documents.select("doc_id", "text", held_out.alias("held_out")),
        score,
        "doc_id long, held_out boolean, score double, predicted int",
    )


def filter_documents(documents: DataFrame, model: LinearModel, features: Features, cutoff: float) -> DataFrame:
    """The rows of ``documents`` that score below ``cutoff``; texts aren't shuffled."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = documents.columns

    def keep(batch: pa.RecordBatch) -> dict[str, list]:
        low = pa.array([shared.value.score(features(text)) < cutoff for text in batch["text"].to_pylist()], pa.bool_())
        return {name: batch[name].filter(low) for name in columns}

    return map_batches(documents, keep, documents.schema)
