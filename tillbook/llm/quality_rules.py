"""Filter documents using fixed thresholds on simple counts and a predicted quality probability.

The probability comes from a calibrated logistic regression over hashed word and character n-grams.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.sparse import SparseRows
from tillbook.llm.tasks import (
    Columns,
    add_text_columns,
    select_id_and_text,
    slice_text_batches,
    sanitize_text,
)
from tillbook.llm.training import (
    CalibratedModel,
    get_constant_model,
    fit_calibrated,
    collect_labelled_sample,
)
from tillbook.llm.words import Symbols, Texts, build_byte_mask

_WORD_NGRAM_SIZES = (1, 2)
_CHAR_NGRAM_SIZES = (2, 3)
_HASH_BITS = 16
_LEARNING_RATE = 1.0
_IS_SYMBOL = build_byte_mask("#*$%&|<>")
_QUALITY_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, probability double
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class LogisticRegression:
    """``parameters[0]`` holds one weight per feature."""

    parameters: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute the log-odds of each row."""
        return rows.dot(self.parameters[0])

    def slopes(self, rows: SparseRows) -> np.ndarray:
        """Return the gradient of the margin with respect to each weight, i.e. the feature value."""
        return rows.values[np.newaxis]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 10_000,
    max_text_bytes: int = 12 << 20,
) -> CalibratedModel:
    """Train on a sample of the documents labelled 0 or 1 in column ``label`` of ``labels``.

    The sample is capped at ``max_examples`` rows and ``max_text_bytes`` of text in total. If it
    contains a single class, the model always predicts that class. If there are no labels, the
    model always predicts 1.
    """
    sample = collect_labelled_sample(
        select_id_and_text(docs), labels, label, max_examples, max_text_bytes
    )
    targets = sample["label"].to_numpy()
    if constant_model := get_constant_model(targets):
        return constant_model
    text_batches = (
        Texts.of(batch["text"]) for batch in slice_text_batches(sample.to_batches())
    )
    features = SparseRows.stacked(
        [_extract_features(texts, texts.words()) for texts in text_batches]
    )
    return fit_calibrated(
        lambda: LogisticRegression(np.zeros((1, features.width), np.float32)),
        features,
        targets,
        _LEARNING_RATE,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: CalibratedModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to every row, without a shuffle.

    Null or empty text has no words and therefore fails. Identical rows get identical results, and
    thresholds are inclusive. Input columns are preserved unless an output column has the same name.

    Returns:
        ``docs`` with these additional columns:

        - ``n_words``: number of words.
        - ``word_chars``: number of code points in words.
        - ``n_symbols``: number of characters from ``#*$%&|<>``.
        - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
        - ``n_repeat_words``: number of words in trigrams that occur more than once.
        - ``base_failed``: whether the text has too few words or is too repetitive.
        - ``probability``: the model's predicted probability.
        - ``kept``: whether all thresholds are met.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def evaluate_batch(column: pa.Array) -> Columns:
        texts = Texts.of(column)
        words = texts.words()
        n_repeat_words = words.in_repeated_grams(3)
        base_failed = (words.counts < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_percent * words.counts
        )
        probability = broadcast_model.value.probabilities(
            _extract_features(texts, words)
        )
        return {
            "n_words": words.counts,
            "word_chars": texts.count(texts.in_word() & texts.starts_character()),
            "n_symbols": texts.count(_IS_SYMBOL.take(texts.data)),
            "n_dup_lines": texts.repeated_lines(),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= thresholds.min_probability),
            "probability": probability,
        }

    return add_text_columns(
        docs, evaluate_batch, _QUALITY_RESULT_SCHEMA, sanitize_text()
    )


def _extract_features(texts: Texts, words: Symbols) -> SparseRows:
    characters = texts.characters()
    ngram_groups = [
        *map(words.grams, _WORD_NGRAM_SIZES),
        *map(characters.grams, _CHAR_NGRAM_SIZES),
    ]
    intercept = SparseRows.dense(np.ones((len(texts), 1)))
    return SparseRows.beside(
        [*(SparseRows.bag(ngrams, _HASH_BITS) for ngrams in ngram_groups), intercept]
    )
