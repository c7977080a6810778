"""Score document quality with a factorisation machine.

The features are hashed words, structural text statistics, and any metadata columns specified by
the caller. Pairwise feature interactions are modelled as dot products of latent factors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillbook.llm.arrays import to_binary_array, lengths_to_offsets, segment_sums
from tillbook.llm.sparse import SparseRows
from tillbook.llm.tasks import (
    Batches,
    Columns,
    add_text_columns,
    releasing_shuffles,
    slice_text_batches,
    sanitize_text,
)
from tillbook.llm.training import (
    CalibratedModel,
    get_constant_model,
    fit_in_shards,
    join_labels,
)
from tillbook.llm.words import PADDING_BYTES, Symbols, Texts
from tillbook.session import materialize

_WORD_HASH_BITS = 17
_METADATA_HASH_BITS = 10
_CHARACTER_GROUPS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    "aeiou",
    ".",
    ",;:",
    "!?",
    "#*$%&|<>",
    "{}[]()=_/\\@^~`+",
)
_STD_SMOOTHING = 0.01
_MAX_Z_SCORE = 6
_WORD_RATE = 1.0
_OTHER_RATE = 0.2
_FACTOR_SHARE = 0.05
_FEATURES_SCHEMA = "words binary, weights binary, statistics array<double>"


@dataclass(frozen=True)
class FactorisationMachine:
    """``parameters[0]`` holds the linear weights; each remaining row holds one latent factor."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rank: int) -> "FactorisationMachine":
        """Initialise a model with zero linear weights and small random factors."""
        parameters = 0.01 * np.random.default_rng(0).standard_normal(
            (1 + rank, n_features), np.float32
        )
        parameters[0] = 0
        return cls(parameters)

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute the log-odds of each row.

        Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2.
        """
        margins = rows.dot(self.parameters[0])
        for factor in self.parameters[1:]:
            terms = factor.take(rows.columns) * rows.values
            margins += (
                segment_sums(terms, rows.bounds) ** 2
                - segment_sums(terms**2, rows.bounds)
            ) / 2
        return margins

    def slopes(self, rows: SparseRows) -> np.ndarray:
        """Compute the gradient of the margin with respect to each stored entry's parameters.

        For a linear weight this is the feature value. For a factor it is the feature value
        multiplied by the sum of the row's other terms.
        """
        other_term_sums = [
            np.repeat(rows.dot(factor), rows.lengths)
            - factor.take(rows.columns) * rows.values
            for factor in self.parameters[1:]
        ]
        return rows.values * np.stack([np.ones(len(rows.values)), *other_term_sums])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model with its metadata column names and feature standardisation parameters."""

    machine: CalibratedModel | None
    metadata: Sequence[str]
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        metadata: Sequence[str] = (),
        rank: int = 4,
        shard_examples: int = 10_000,
        shard_bytes: int = 16 << 20,
    ) -> "QualityClassifier":
        """Train on all documents labelled 0 or 1 in column ``label`` of ``labels``.

        Examples are split into shards of about ``shard_examples`` rows or ``shard_bytes`` of hashed
        words, whichever is smaller, and the shards are trained in parallel. Feature scaling and
        calibration also use all examples.

        Numeric ``metadata`` is bucketed by order of magnitude, other types are categorical, and
        null is its own category. If the labels contain a single class, the model always predicts
        that class. If there are no labels, every document passes.
        """
        inputs = docs.select(
            F.col("doc_id").cast("bigint"),
            sanitize_text(),
            _hash_metadata(docs, metadata).alias("facts"),
        )
        features = add_text_columns(
            join_labels(inputs, labels, label),
            _extract_feature_columns,
            _FEATURES_SCHEMA,
            F.col("text"),
        )
        with releasing_shuffles(docs.sparkSession):
            examples = materialize(features.drop("text"))
        n_examples, total_bytes, classes = examples.selectExpr(
            "count(*)",
            "sum(octet_length(words) + octet_length(weights))",
            "collect_set(label)",
        ).first()
        if constant_model := get_constant_model(np.array(classes)):
            return cls(constant_model, metadata)

        means, stds = _compute_mean_and_std(examples)
        classifier = cls(None, metadata, means, stds + _STD_SMOOTHING)
        n_features = (
            (1 << _WORD_HASH_BITS) + len(means) + (1 << _METADATA_HASH_BITS) + 1
        )
        learning_rates = np.full((1 + rank, n_features), _OTHER_RATE, np.float32)
        learning_rates[:, : 1 << _WORD_HASH_BITS] = _WORD_RATE
        learning_rates[1:] *= _FACTOR_SHARE
        n_shards = math.ceil(
            max(n_examples / shard_examples, total_bytes / shard_bytes)
        )
        model_factory = partial(FactorisationMachine.untrained, n_features, rank)
        model = fit_in_shards(
            model_factory, examples, classifier._read_shard, learning_rates, n_shards
        )
        return replace(classifier, machine=model)

    def score(self, docs: DataFrame, *, into: str = "score") -> DataFrame:
        """Add the probability of label 1 to every row as column ``into``, without a shuffle.

        Null text is treated as empty, and identical rows get identical scores. An existing column
        named ``into`` is replaced; all other columns are preserved.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array, metadata_hashes: pa.Array) -> Columns:
            return {
                into: broadcast_model.value.machine.probabilities(
                    broadcast_model.value.features(texts, metadata_hashes)
                )
            }

        return add_text_columns(
            docs,
            score_batch,
            f"`{into}` double",
            sanitize_text(),
            _hash_metadata(docs, self.metadata),
        )

    def features(self, texts: pa.Array, metadata_hashes: pa.Array) -> SparseRows:
        """Build features from hashed words, standardised statistics, metadata and an intercept."""
        return self._assemble(*_extract_text_features(texts), metadata_hashes)

    def _read_shard(self, batches: Batches) -> tuple[SparseRows, np.ndarray]:
        """Load the features and labels of examples serialised by ``_extract_feature_columns``."""
        features, labels = [], []
        for batch in slice_text_batches(batches, column="words"):
            words, weights = (
                b"".join(batch[name].to_pylist()) for name in ("words", "weights")
            )
            word_features = SparseRows(
                np.frombuffer(words, np.int32),
                np.frombuffer(weights, np.float32),
                lengths_to_offsets(pc.binary_length(batch["words"]).to_numpy() // 4),
                1 << _WORD_HASH_BITS,
            )
            statistics = (
                batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
            )
            features.append(self._assemble(word_features, statistics, batch["facts"]))
            labels += batch["label"].to_pylist()
        return SparseRows.stacked(features), np.array(labels)

    def _assemble(
        self,
        word_features: SparseRows,
        statistics: np.ndarray,
        metadata_hashes: pa.Array,
    ) -> SparseRows:
        z_scores = ((statistics - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        metadata_symbols = Symbols(
            metadata_hashes.flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(metadata_hashes.value_lengths().to_numpy()),
        )
        return SparseRows.beside(
            [
                word_features,
                SparseRows.dense(z_scores / np.sqrt(z_scores.shape[1])),
                SparseRows.bag(metadata_symbols, _METADATA_HASH_BITS),
                SparseRows.dense(np.ones((len(word_features), 1))),
            ]
        )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Return an array column with one hash per metadata column."""

    def to_category(name: str) -> Column:
        if isinstance(docs.select(name).schema[0].dataType, NumericType):
            value = F.col(name).cast("double")
            return F.signum(value) * F.round(F.log2(1 + F.abs(value)))
        return F.col(name)

    hashes = [
        F.xxhash64(F.lit(index), to_category(name))
        for index, name in enumerate(metadata)
    ]
    return F.array(*hashes).cast("array<bigint>")


def _compute_mean_and_std(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population standard deviation of each text statistic."""
    moments = (
        examples.selectExpr("posexplode(statistics) AS (place, value)")
        .groupBy("place")
        .agg(F.avg("value"), F.stddev_pop("value"))
    )
    _, means, stds = np.array(sorted(moments.collect())).T
    return means, stds


def _extract_feature_columns(texts: pa.Array) -> Columns:
    """Precompute the feature columns so that training passes do not have to re-read the text."""
    word_features, statistics = _extract_text_features(texts)
    return {
        "words": to_binary_array(word_features.columns, word_features.bounds),
        "weights": to_binary_array(word_features.values, word_features.bounds),
        "statistics": list(statistics),
    }


def _extract_text_features(column: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return a lowercased bag of words and a row of structural statistics for each text."""
    texts = Texts.of(column)
    words = texts.lower().words()
    n_bytes = np.maximum(np.diff(texts.bounds) - PADDING_BYTES, 1)
    n_words = np.maximum(words.counts, 1)

    bin_indices = (
        np.repeat(np.arange(len(texts)) << 8, np.diff(texts.bounds)) | texts.data
    )
    byte_counts = np.bincount(bin_indices, minlength=len(texts) << 8).reshape(-1, 256)
    group_counts = [
        byte_counts[:, list(group.encode())].sum(axis=1) for group in _CHARACTER_GROUPS
    ]
    bigram_starts = words.gram_starts(2)
    repeated_word_rows = words.texts[
        bigram_starts[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]]
    ]
    n_lines = byte_counts[:, ord("\n")] - PADDING_BYTES + 1
    ratios = [
        *(counts / n_bytes for counts in group_counts),
        byte_counts[:, 128:].sum(axis=1) / n_bytes,
        n_lines / n_bytes,
        texts.repeated_lines() / n_lines,
        segment_sums(words.is_repeat(), words.bounds) / n_words,
        words.in_repeated_grams(3) / n_words,
        np.bincount(repeated_word_rows, minlength=len(texts)) / n_words,
    ]
    statistics = np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.sqrt(ratios)]
    )
    return SparseRows.bag(words, _WORD_HASH_BITS), statistics
