"""Tests for the language model: exact unigram scores, normalization and gains on held-out text."""

import math
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.brute_force import compute_unigram_scores
from tillbook.llm import maxent
from tillbook.llm.arrays import group_columns_by_value
from tillbook.llm.language_model import LanguageModel
from tillbook.llm.tasks import sum_over_shards
from tillbook.llm.words import Symbols


def generate_skipgram_text(rng: random.Random) -> str:
    """Generate word triples where the first word determines the third and the second is random."""
    pair_ids = rng.choices(range(20), k=30)
    return " ".join(f"open{n} {rng.choice(corpus.WORDS)} close{n}" for n in pair_ids)


def mix_with_frequent_words(rng: random.Random, phrases: list[str]) -> list[str]:
    """Return 40 copies of each phrase, plus filler texts made of 600 higher-frequency words."""
    common_words = [f"common{n}" for n in range(600)]
    return phrases * 40 + [" ".join(rng.sample(common_words, 600)) for _ in range(100)]


def compute_score_margins(
    spark, model: LanguageModel, positives: list[str], negatives: list[str]
) -> np.ndarray:
    """Return the score of each positive text minus the score of its paired negative text."""
    rows = sorted(
        model.score(corpus.create_docs_df(spark, positives + negatives)).collect()
    )
    return np.subtract(*np.reshape([row.score for row in rows], (2, -1)))


def test_unigram_scores_are_exact_when_most_counts_are_joined(spark, large_data_plans):
    rng = random.Random(9)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_prose(rng, n) for n in [*range(1, 80), 30_000]),
    ]
    train_texts = texts[::2] + texts[:10]
    options = {"hash_bits": 8, "steps": 1, "max_frequent": 20}
    model = LanguageModel.fit(corpus.create_docs_df(spark, train_texts), **options)
    assert 0 < len(model.frequent) <= 20

    rows = [*enumerate(texts), (None, "no id"), (3, "the same id the"), (3, texts[3])]
    docs = corpus.add_conflicting_columns(
        corpus.frame(spark, rows), "row", "score", "rare"
    )
    actual = sorted(
        model.score(docs).collect(), key=lambda row: (str(row.doc_id), row.n_tokens)
    )
    expected = zip(
        rows, compute_unigram_scores(train_texts, [text for _, text in rows])
    )
    expected = [(doc_id, *scores) for (doc_id, _), scores in expected]
    assert [row[:4] for row in actual] == sorted(
        expected, key=lambda row: (str(row[0]), row[1])
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_skipgram_features_trained_across_shards_generalize_to_unseen_text(spark):
    rng = random.Random(10)
    train_df = corpus.create_docs_df(
        spark, [generate_skipgram_text(rng) for _ in range(1500)]
    )
    options = {"hash_bits": 14, "steps": 2, "shard_tokens": 25_000}
    model = LanguageModel.fit(train_df, **options)
    fluent = generate_skipgram_text(rng)
    shuffled = " ".join(rng.sample(fluent.split(), 90))
    fluent_row, shuffled_row = (
        model.score(corpus.create_docs_df(spark, [fluent, shuffled]))
        .sort("doc_id")
        .collect()
    )
    assert fluent_row.base_score == pytest.approx(shuffled_row.base_score)
    assert fluent_row.score > fluent_row.base_score + 30 > shuffled_row.score + 30

    repartitioned_model = LanguageModel.fit(train_df.repartition(3), **options)
    assert np.array_equal(repartitioned_model.maxent.weights, model.maxent.weights)


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    history = maxent.tokenize(pa.array(["some history"])).hashes[:2]
    word_counts = pd.Series([50.0, 7.0], history)
    shared_counts = rng.random(maxent.SHARED_OUTPUTS)
    model = maxent.MaxEnt.unigram(word_counts, shared_counts, bits=10)
    model.weights[...] = rng.normal(size=model.weights.shape)

    next_tokens = np.append(history, np.arange(maxent.SHARED_OUTPUTS, dtype=np.uint64))
    sequences = np.column_stack([np.tile(history, (len(next_tokens), 1)), next_tokens])
    lifts = model.log10_lift(
        Symbols(sequences.ravel(), 3 * np.arange(len(sequences) + 1))
    )[2::3]
    assert np.average(
        10**lifts, weights=np.append(word_counts, shared_counts)
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("max_frequent", [500_000, 610])
def test_context_disambiguates_rare_words_with_same_suffix(spark, max_frequent):
    positives = [f"common{n} rare{n}ing" for n in range(50)]
    negatives = [f"common{n} rare{(n + 1) % 50}ing" for n in range(50)]
    train_df = corpus.create_docs_df(
        spark, mix_with_frequent_words(random.Random(14), positives)
    )
    model = LanguageModel.fit(train_df, steps=1, max_frequent=max_frequent)
    assert len(model.frequent) == (601 if max_frequent == 610 else 651)
    assert compute_score_margins(spark, model, positives, negatives).min() > 0.5


@pytest.mark.parametrize("between", ["", "common599"])
def test_rare_words_with_same_suffix_are_distinct_contexts(spark, between):
    positives = [f"rare{n}ing {between} common{n}" for n in range(50)]
    negatives = [f"rare{n}ing {between} common{(n + 1) % 50}" for n in range(50)]
    train_df = corpus.create_docs_df(
        spark, mix_with_frequent_words(random.Random(16), positives)
    )
    model = LanguageModel.fit(train_df, steps=1, max_frequent=610)
    assert compute_score_margins(spark, model, positives, negatives).min() > 0.5


def test_word_probabilities_are_normalized_across_groups(spark):
    rng = random.Random(15)
    words = [f"word{n}ing" for n in range(300)]
    texts = [" ".join(rng.choices(words, range(1, 301), k=5)) for _ in range(600)]
    train_df = corpus.create_docs_df(spark, [" ".join(words), *texts])
    options = {"hash_bits": 10, "steps": 1, "max_frequent": 40, "group_tokens": 1000}
    model = LanguageModel.fit(train_df, **options)
    assert model.maxent.groups > maxent.SHARED_OUTPUTS

    # Zero the top-level weights so the end-of-text token and each group keep their unigram probability.
    model.maxent.weights[...] = 0
    unseen_words = [f"unseen{n}ing" for n in range(100)]
    groups = maxent.tokenize(pa.array(unseen_words)).hashes[::2] % model.maxent.groups
    docs = corpus.create_docs_df(
        spark, [*words, *dict(zip(groups, unseen_words)).values()]
    )
    rows = sorted(model.score(docs).collect())
    smoothed_total = model.train_tokens + 0.5 * (
        model.distinct_tokens + model.maxent.groups
    )
    word_mass = model.train_tokens - 601 + 0.5 * len(rows)
    assert sum(10**row.score for row in rows) == pytest.approx(
        word_mass * 601.5 / smoothed_total**2, rel=1e-4
    )
    assert np.std([row.score - row.base_score for row in rows]) > 0.05
    assert sorted(replace(model, group_tokens=10).score(docs).collect()) == rows


@pytest.mark.parametrize("large", [9, (1 << 30) - 1, 1 << 30])
def test_group_columns_by_value_handles_large_values(large):
    actual = group_columns_by_value(np.array([[large, 0, large], [5, large, 0]]))
    assert [part.tolist() for part in actual] == [
        [0, 5, large],
        [2, 1, 3],
        [1, 2, 0, 0, 1, 2],
    ]


def test_training_step_does_not_allocate_extra_copy_of_weights(spark):
    model = maxent.MaxEnt.unigram(
        pd.Series([1.0], [np.uint64(7)]), np.ones(512), bits=18
    )
    shape = (len(model.weights), model.weights.shape[1] + 1)
    df = spark.range(1)
    tracemalloc.start()
    try:
        shard_sums = sum_over_shards(
            df, df.id, 1, lambda _: np.ones(shape, np.float32), shape
        )
        _, fetch_peak_bytes = tracemalloc.get_traced_memory()
        updated_model = model.updated(shard_sums)
        _, update_peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (updated_model.weights == 1).all()
    assert fetch_peak_bytes < 1.5 * shard_sums.nbytes
    assert update_peak_bytes < 2.5 * shard_sums.nbytes


def test_model_trained_on_empty_input_has_empty_vocabulary(spark):
    empty_df = corpus.create_docs_df(spark, [])
    model = LanguageModel.fit(empty_df)
    assert model.score(empty_df).collect() == []
    assert model.score(corpus.create_docs_df(spark, ["two words"])).first()[:4] == (
        0,
        3,
        0,
        0,
    )
