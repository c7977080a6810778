"""Fit and calibrate binary text classifiers on labelled documents, in shards or in memory."""

from collections.abc import Callable, Sequence
from copy import deepcopy
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import sigmoid
from tillbook.llm.selection import bounded_sample
from tillbook.llm.sparse import SparseRows
from tillbook.llm.tasks import Batches, Columns, map_groups, sum_over_shards
from tillbook.operators.joins import fits_broadcast
from tillbook.session import materialize

_NUM_FOLDS = 3
_BATCH_SIZE = 32
_NUM_EPOCHS = 3
_MIN_STEPS = 150
_ADAGRAD_EPSILON = 0.01
_MAX_LOG_ODDS = 20.0
_MARGIN_HISTOGRAM_RESOLUTION = 4096

# Converts one shard's examples into features and labels.
ExampleReader = Callable[[Batches], tuple[SparseRows, np.ndarray]]


class Model(Protocol):
    """A model that scores sparse rows. ``parameters`` has one column per feature."""

    parameters: np.ndarray

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds of each row."""

    def slopes(self, features: SparseRows) -> np.ndarray:
        """Return the gradient of the row margin for each parameter layer and sparse entry."""


@dataclass(frozen=True)
class CalibratedModel:
    """A cross-validation ensemble with a linear calibration from mean margin to log-odds."""

    models: Sequence[Model]
    slope: float
    intercept: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        margin_sum = sum(
            (model.margins(features) for model in self.models), np.zeros(len(features))
        )
        return sigmoid(
            self.slope * margin_sum / max(len(self.models), 1) + self.intercept
        )


def join_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join ``df`` to its labels on ``doc_id``, adding a ``label`` column.

    Labels other than 0 and 1 are ignored, and conflicting labels for a ``doc_id`` resolve to the
    minimum. Rows are deduplicated by ``doc_id``.
    """
    valid_labels = materialize(_clean_labels(labels, label_col))
    if fits_broadcast(valid_labels, valid_labels.count()):
        valid_labels = F.broadcast(valid_labels)
    return (
        df.join(valid_labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct(*df.columns, "label")).alias("example"))
        .select("example.*")
    )


def collect_labelled_sample(
    df: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_text_bytes: int,
) -> pa.Table:
    """Collect a sample of labelled rows within both limits, in a deterministic random order.

    Labels other than 0 and 1 are ignored, and conflicting labels for a ``doc_id`` resolve to the
    minimum. Rows are deduplicated by ``doc_id``. Texts larger than an eighth of
    ``max_text_bytes`` are excluded so that no single document dominates the byte budget.
    """
    valid_labels = _clean_labels(labels, label_col).join(
        df.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = bounded_sample(
        materialize(valid_labels), F.col("doc_id"), max_examples
    )
    examples = materialize(
        df.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("turn"))
        .agg(F.min(F.struct(*df.columns, "label")).alias("example"))
        .select("turn", "example.*")
        .filter(F.octet_length("text") <= max_text_bytes // 8)
    )
    sizes = (
        examples.select("turn", F.octet_length("text").alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    selected_hashes = sizes["turn"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_text_bytes
    ]
    max_hash = int(selected_hashes[-1]) if len(selected_hashes) else None
    return examples.filter(F.col("turn") <= max_hash).toArrow().sort_by("turn")


def get_constant_model(labels: np.ndarray) -> CalibratedModel | None:
    """Return a model predicting the only class (1 if no labels), or None if both classes occur."""
    if labels.all() or not labels.any():
        return CalibratedModel(
            (), 0.0, _MAX_LOG_ODDS if labels.all() else -_MAX_LOG_ODDS
        )
    return None


def fit_calibrated(
    model_factory: Callable[[], Model],
    features: SparseRows,
    labels: np.ndarray,
    learning_rates: np.ndarray | float,
) -> CalibratedModel:
    """Fit one model per fold and calibrate the ensemble on the out-of-fold margins.

    Calibration is skipped if a class is too rare to appear in every fold.
    """
    folds = _assign_stratified_folds(labels)
    models, margins = [], np.empty(len(labels))
    for fold in range(_NUM_FOLDS):
        model = model_factory()
        holdout_idx = np.flatnonzero(folds == fold)
        _train_adagrad(
            model, features, labels, np.flatnonzero(folds != fold), learning_rates
        )
        margins[holdout_idx] = model.margins(features.take(holdout_idx))
        models.append(model)
    if np.bincount(labels).min() < _NUM_FOLDS:
        return CalibratedModel(models, 1.0, 0.0)
    return CalibratedModel(models, *fit_platt_scaling(margins, labels))


def fit_in_shards(
    model_factory: Callable[[], Model],
    examples: DataFrame,
    read_examples: ExampleReader,
    learning_rates: np.ndarray | float,
    num_shards: int,
) -> CalibratedModel:
    """Run a distributed ``fit_calibrated`` on a materialized DataFrame, one shard at a time per task.

    ``doc_id`` must be unique. The per-shard models are averaged after every epoch. With a single
    shard, all epochs run in one job.
    """
    models = [model_factory() for _ in range(_NUM_FOLDS)]
    for epochs in [1] * _NUM_EPOCHS if num_shards > 1 else [_NUM_EPOCHS]:
        _train_and_average_shards(
            models, examples, read_examples, learning_rates, num_shards, epochs
        )
    folds, labels, margins, counts = _compute_out_of_fold_margins(
        models, examples, read_examples, num_shards
    )
    if len(np.unique(2 * folds + labels)) < 2 * _NUM_FOLDS:
        return CalibratedModel(models, 1.0, 0.0)
    return CalibratedModel(models, *fit_platt_scaling(margins, labels, counts))


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets and return its slope and intercept.

    ``counts`` is the number of examples each margin represents, used as a sample weight.
    """
    num_pos = (counts * labels).sum()
    num_neg = (counts * (1 - labels)).sum()
    targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coef: np.ndarray) -> float:
        return (counts * np.logaddexp(0, design @ coef)).sum() - (
            counts * targets
        ) @ design @ coef

    coef = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coef)
        hessian = (design.T * counts * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - probs)))
        coef = min(
            (coef + step_size * step for step_size in (1, 0.5, 0.1, 0)), key=loss
        )
    return float(coef[0]), float(coef[1])


def _clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    return (
        labels.select(
            F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )


def _assign_stratified_folds(labels: np.ndarray, shard: int = 0) -> np.ndarray:
    """Assign each class's rows to folds round-robin, offset by shard to spread out rare classes."""
    folds = np.empty(len(labels), np.int64)
    folds[np.argsort(labels, kind="stable")] = (
        shard + np.arange(len(labels))
    ) % _NUM_FOLDS
    return folds


def _train_and_average_shards(
    models: list[Model],
    examples: DataFrame,
    read_examples: ExampleReader,
    learning_rates: np.ndarray | float,
    num_shards: int,
    epochs: int,
) -> None:
    """Continue training each fold's model on every shard, then average the parameters in place.

    Each feature is averaged only over the shards that updated it, so rare words are not diluted.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(
        (models, learning_rates)
    )
    num_layers, num_features = models[0].parameters.shape
    shape = (_NUM_FOLDS, num_layers + 1, num_features)

    def train_shard(batches: Batches) -> np.ndarray:
        first_batch = next(batches := iter(batches))
        features, labels = read_examples(chain([first_batch], batches))
        folds = _assign_stratified_folds(labels, first_batch["shard"][0].as_py())
        initial_models, local_rates = broadcast_state.value
        updates = np.zeros(shape, np.float32)
        for fold, initial_model in enumerate(initial_models):
            if len(train_idx := np.flatnonzero(folds != fold)):
                model = deepcopy(initial_model)
                _train_adagrad(model, features, labels, train_idx, local_rates, epochs)
                is_changed = (model.parameters != initial_model.parameters).any(axis=0)
                updates[fold, :-1], updates[fold, -1] = (
                    model.parameters * is_changed,
                    is_changed,
                )
        return updates

    totals = sum_over_shards(
        examples, F.xxhash64("doc_id"), num_shards, train_shard, shape
    )
    broadcast_state.destroy()
    for model, total in zip(models, totals):
        np.divide(total[:-1], total[-1], out=model.parameters, where=total[-1] > 0)


def _compute_out_of_fold_margins(
    models: list[Model],
    examples: DataFrame,
    read_examples: ExampleReader,
    num_shards: int,
) -> list[np.ndarray]:
    """Compute a fine-grained histogram of the out-of-fold margins of all examples.

    Returns:
        The fold, label, mean margin and example count of each bin.
    """
    broadcast_models = examples.sparkSession.sparkContext.broadcast(models)

    def score_shard(shard: pa.Table) -> Columns:
        features, labels = read_examples(shard.to_batches())
        order = np.argsort(shard["place"].to_numpy())
        folds = _assign_stratified_folds(labels[order], shard["shard"][0].as_py())
        margins = np.empty(len(labels))
        for fold, model in enumerate(broadcast_models.value):
            margins[folds == fold] = model.margins(features.take(order[folds == fold]))
        return {"fold": folds, "label": labels[order], "margin": margins}

    row_hash = F.xxhash64("doc_id")
    sharded_df = examples.withColumns(
        {"place": row_hash, "shard": F.pmod(row_hash, F.lit(num_shards))}
    )
    bins = (
        map_groups(
            sharded_df, ["shard"], score_shard, "fold int, label int, margin double"
        )
        .groupBy(
            "fold", "label", F.floor(F.asinh("margin") * _MARGIN_HISTOGRAM_RESOLUTION)
        )
        .agg(F.avg("margin").alias("margin"), F.count("*").alias("count"))
        .select("fold", "label", "margin", "count")
        .toArrow()
    )
    broadcast_models.destroy()
    bins = bins.sort_by([(name, "ascending") for name in bins.column_names])
    return [column.to_numpy() for column in bins.columns]


def _train_adagrad(
    model: Model,
    features: SparseRows,
    labels: np.ndarray,
    train_idx: np.ndarray,
    learning_rates: np.ndarray | float,
    epochs: int = _NUM_EPOCHS,
) -> None:
    """Minimize log loss on the ``train_idx`` rows by AdaGrad, at a scalar or per-parameter rate."""
    rng = np.random.default_rng(0)
    learning_rates = np.broadcast_to(learning_rates, model.parameters.shape)
    grad_sq_sum = np.full(model.parameters.shape, _ADAGRAD_EPSILON, np.float32)
    num_batches = -(-len(train_idx) // _BATCH_SIZE)
    for _ in range(max(epochs, _MIN_STEPS // num_batches)):
        for batch_idx in np.array_split(rng.permutation(train_idx), num_batches):
            batch = features.take(batch_idx)
            errors = np.repeat(
                sigmoid(model.margins(batch)) - labels[batch_idx], batch.lengths
            )
            feature_idx, inverse = np.unique(batch.columns, return_inverse=True)
            for layer, margin_grads in enumerate(model.slopes(batch)):
                gradient = np.bincount(inverse, errors * margin_grads)
                grad_sq_sum[layer, feature_idx] += gradient**2
                step = (
                    learning_rates[layer, feature_idx]
                    * gradient
                    / np.sqrt(grad_sq_sum[layer, feature_idx])
                )
                model.parameters[layer, feature_idx] -= step
