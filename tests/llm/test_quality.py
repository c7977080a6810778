"""Tests for the quality classifier and rules, using held-out accuracy and reference counts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.brute_force import plain_counts
from tillbook.llm.arrays import sigmoid
from tillbook.llm.quality_classifier import FactorisationMachine, QualityClassifier
from tillbook.llm.quality_rules import apply_quality_rules, fit_quality_model
from tillbook.llm.sparse import SparseRows
from tillbook.llm.tasks import select_id_and_text
from tillbook.llm.training import collect_labelled_sample, fit_platt_scaling


def create_labels_df(spark, labels: list):
    return spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, quality int"
    ).coalesce(1)


def test_factorisation_machine_matches_pairwise_sum_and_finite_differences():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 6))
    values = rng.normal(size=(1, 6)).astype(np.float32)
    rows = SparseRows.dense(values)
    terms = parameters[1:] * values
    pairwise_sum = sum(terms[:, i] @ terms[:, j] for i, j in combinations(range(6), 2))
    model = FactorisationMachine(parameters)
    assert model.margins(rows) == pytest.approx(values @ parameters[0] + pairwise_sum)

    perturbation = 1e-6 * rng.normal(size=parameters.shape)
    margin_delta = FactorisationMachine(parameters + perturbation).margins(
        rows
    ) - model.margins(rows)
    assert margin_delta == pytest.approx(
        (model.slopes(rows) * perturbation).sum(), rel=1e-3
    )


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 10, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.2 * margins + 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.2, 1), rel=0.1)


def test_weighted_platt_scaling_matches_repeated_samples():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 3, 200)
    counts = rng.integers(1, 9, 200)
    labels = rng.random(len(margins)) < sigmoid(margins)
    expected = fit_platt_scaling(margins.repeat(counts), labels.repeat(counts))
    assert fit_platt_scaling(margins, labels, counts) == pytest.approx(expected)


def test_classifier_is_accurate_on_held_out_documents(spark):
    texts, labels = corpus.generate_labelled_texts(500)
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, texts + corpus.EDGE_CASE_TEXTS), "score", "label"
    )
    classifier = QualityClassifier.fit(
        docs, create_labels_df(spark, [*labels[:300], None, 7])
    )
    scores = [row.score for row in classifier.score(docs).orderBy("doc_id").collect()]
    assert np.mean((np.array(scores[300:500]) >= 0.7) == labels[300:]) >= 0.97
    assert all(0 <= score <= 1 for score in scores)
    assert scores[500] == scores[501]


def test_classifier_learns_word_metadata_interaction(spark):
    rng = random.Random(6)
    rows = [
        (i, rng.choice(["red", "blue"]), rng.choice(["shop", None])) for i in range(600)
    ]
    labels = [int((text == "red") == (site is None)) for _, text, site in rows]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, site string"
    ).coalesce(1)
    classifier = QualityClassifier.fit(
        docs, create_labels_df(spark, labels[:400]), metadata=["site"]
    )
    scored = classifier.score(docs).orderBy("doc_id").collect()
    assert [int(row.score >= 0.7) for row in scored] == labels


def test_pipeline_trains_on_every_labelled_document(spark, tmp_path, monkeypatch):
    fitted_classifiers = []
    original_score = QualityClassifier.score

    def score_spy(classifier, *args, **kwargs):
        fitted_classifiers.append(classifier)
        return original_score(classifier, *args, **kwargs)

    monkeypatch.setattr(QualityClassifier, "score", score_spy)
    texts = [f"word{number}" for number in range(12_000)]
    create_labels_df(spark, [0, 1] * 6_000).write.parquet(f"{tmp_path}/labels.parquet")
    corpus_pipeline.keep_good(spark, corpus.create_docs_df(spark, texts), str(tmp_path))

    [classifier] = fitted_classifiers
    rows = classifier.features(pa.array(texts), pa.array([[0]] * len(texts)))
    word_indices = rows.columns[rows.bounds[:-1]]
    models_per_word = sum(
        model.parameters[0, word_indices] != 0 for model in classifier.machine.models
    )
    assert np.count_nonzero(models_per_word >= 2) == len(texts)
    log_lengths = np.log(list(map(len, texts)))
    assert classifier.centre[1] == pytest.approx(log_lengths.mean(), rel=1e-9)


def test_classifier_trains_on_very_long_text(spark):
    docs = corpus.create_docs_df(spark, ["$$$ ### " * 600_000, "Some plain words."])
    scored = QualityClassifier.fit(docs, create_labels_df(spark, [0, 1])).score(docs)
    bad_score, good_score = (
        row.score for row in scored.orderBy("doc_id").select("score").collect()
    )
    assert bad_score < 0.5 < good_score


def test_sharded_training_learns_interaction_regardless_of_partitioning(spark):
    rng = random.Random(8)
    rows = [
        (i, rng.choice(["red", "blue"]), rng.choice(["shop", None]))
        for i in range(1500)
    ]
    labels = [int((text == "red") == (site is None)) for _, text, site in rows]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, site string"
    ).coalesce(1)

    def fit_and_score(train_df) -> list[float]:
        labels_df = create_labels_df(spark, labels[:1200])
        classifier = QualityClassifier.fit(
            train_df, labels_df, metadata=["site"], shard_examples=200
        )
        return [row.score for row in classifier.score(docs).orderBy("doc_id").collect()]

    baseline_scores = fit_and_score(docs)
    assert [int(score >= 0.7) for score in baseline_scores] == labels
    assert fit_and_score(docs.union(docs).repartition(5)) == pytest.approx(
        baseline_scores
    )


def test_handles_empty_and_single_example_shards(spark):
    docs = corpus.create_docs_df(spark, ["$$$ ### $$$ ###", "Some plain words."] * 3)
    classifier = QualityClassifier.fit(
        docs, create_labels_df(spark, [0, 1] * 3), shard_examples=1
    )
    scored = classifier.score(docs).orderBy("doc_id").collect()
    assert [round(row.score) for row in scored] == [0, 1] * 3


def test_rules_are_accurate_on_held_out_documents(spark):
    texts, labels = corpus.generate_labelled_texts(500)
    docs = corpus.create_docs_df(spark, texts)
    model = fit_quality_model(docs, create_labels_df(spark, labels[:300]))
    held_out_rows = apply_quality_rules(docs, model).orderBy("doc_id").collect()[300:]
    assert np.mean([row.kept == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    assert (
        np.mean([(row.probability - labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.02
    )


def test_rule_counts_match_reference(spark):
    rng = random.Random(7)
    fragments = ["a", "A", "é", "b#", " ", " ", "\n", "\n", "\r\n", "\t", "<&>", " "]
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(200)),
        *(" ".join(corpus.WORDS[:count]) for count in (49, 50)),
        *(
            " ".join(corpus.WORDS[:45] + corpus.WORDS[:n_repeated])
            for n_repeated in (15, 16)
        ),
        corpus.generate_prose(rng, 150_000),
    ]
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, texts), "kept", "N_WORDS"
    )
    result_df = apply_quality_rules(
        docs, fit_quality_model(docs, create_labels_df(spark, []))
    )
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    rows = result_df.orderBy("doc_id").select(columns).collect()
    assert [row[:-1] for row in rows] == list(map(plain_counts, texts))
    assert all(row.kept != row.base_failed for row in rows)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = select_id_and_text(
        corpus.frame(spark, list(enumerate(["ten bytes."] * 200)) * 2)
    )
    labels = create_labels_df(spark, [0, 1] * 200)
    assert collect_labelled_sample(docs, labels, "quality", 1000, 305).num_rows == 30
    assert (
        30 < collect_labelled_sample(docs, labels, "quality", 50, 10_000).num_rows <= 50
    )


def test_classifier_ranks_correctly_with_one_example_per_class(spark):
    docs = corpus.create_docs_df(spark, ["$$$ ### $$$ ###", "Some plain words."])
    scored = QualityClassifier.fit(docs, create_labels_df(spark, [0, 1])).score(docs)
    bad_score, good_score = (row.score for row in scored.orderBy("doc_id").collect())
    assert bad_score < good_score


def test_handles_single_class_labels_and_empty_input(spark):
    docs = corpus.create_docs_df(spark, ["some text", None])
    labels = create_labels_df(spark, [0, 0])
    classifier = QualityClassifier.fit(docs, labels)
    assert [round(row.score) for row in classifier.score(docs).collect()] == [0, 0]
    empty_df = corpus.create_docs_df(spark, [])
    assert QualityClassifier.fit(empty_df, labels).score(empty_df).collect() == []
    assert (
        apply_quality_rules(empty_df, fit_quality_model(empty_df, labels)).collect()
        == []
    )
