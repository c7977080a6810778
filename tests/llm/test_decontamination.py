"""Tests for decontamination on injected leaks, and for retrieval against exact cosine similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tests.llm import corpus
from tillbook.llm import latent
from tillbook.llm.decontamination import (
    BenchmarkIndex,
    LeakCriteria,
    common_subsequence_length,
    drop_leaks,
    find_leaks,
)
from tillbook.session import materialize


def benchmark(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "item_id bigint, text string, solution string"
    ).coalesce(1)


def embed_in_prose(rng: random.Random, passage: str, words: int = 100) -> str:
    return f"{corpus.generate_prose(rng, rng.randint(0, words))} {passage} {corpus.generate_prose(rng, words)}"


def paraphrase(rng: random.Random, text: str) -> str:
    """Replace a sixth of the words and swap the two halves of the text."""
    words = corpus.replace_random_words(rng, text, len(text.split()) // 6).split()
    return " ".join(words[len(words) // 2 :] + words[: len(words) // 2])


def compute_tfidf_vectors(passages: latent.Passages, idf: np.ndarray) -> np.ndarray:
    counts = np.array(
        [np.bincount(row, minlength=latent.NUM_TERMS) for row in passages.terms], "f"
    )
    return counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)


@settings(database=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
    assert common_subsequence_length(first, second) == row[-1]


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    rng = random.Random(11)
    items = [corpus.generate_prose(rng, length) for length in [*range(12, 70), 400]]
    copies = [embed_in_prose(rng, item.upper().replace(" ", ",\n")) for item in items]
    copies[0] = embed_in_prose(rng, items[0], words=30_000)
    copies[-1] = embed_in_prose(rng, " ".join(items[-1].split()[150:250]))
    copies[-2] = embed_in_prose(rng, " ".join(items[-2].split()[20:40]))
    paraphrases = [embed_in_prose(rng, paraphrase(rng, item)) for item in items]
    clean_texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_prose(rng, 300) for _ in range(300)),
        *(embed_in_prose(rng, " ".join(item.split()[:4] * 9)) for item in items),
    ]
    docs = corpus.create_docs_df(spark, copies + paraphrases + clean_texts)
    rows = [(i, item, None) for i, item in enumerate([*items, None, "", "the"])]
    leaks = find_leaks(docs, benchmark(spark, rows * 2), block_bytes=12_000).collect()
    detected_pairs = {(row.doc_id, row.item_id) for row in leaks}

    num_items = len(items)
    copy_pairs, paraphrase_pairs = (
        {(offset + i, i) for i in range(num_items)} for offset in (0, num_items)
    )
    assert len(detected_pairs) == len(leaks)
    assert copy_pairs <= detected_pairs <= copy_pairs | paraphrase_pairs
    assert len(detected_pairs & paraphrase_pairs) >= 0.9 * num_items


def test_detects_short_copies_regardless_of_surrounding_text(spark):
    rng = random.Random(17)

    def sample_rare_words(count: int) -> list[str]:
        return rng.sample(corpus.WORDS[1000:], count)

    # Each synthetic n-gram has only three distinct words, so it adds little to cosine similarity.
    lengths = [*range(5, 13), *[13] * 20]
    ngrams = [
        [f"run{i}word{n % 3}" for n in range(length)]
        for i, length in enumerate(lengths)
    ]
    items = [
        (
            ngram
            if len(ngram) < 13
            else sample_rare_words(5 * i) + ngram + sample_rare_words(20)
        )
        for i, ngram in enumerate(ngrams)
    ]
    copies = [
        sample_rare_words(3 * i) + ngram + sample_rare_words(i % 3 * 20)
        for i, ngram in enumerate(ngrams)
    ]
    split_copies = [
        part
        for ngram in ngrams[8:]
        for part in (
            sample_rare_words(30) + ngram[:-1],
            ngram[-1:] + sample_rare_words(30),
        )
    ]
    clean_texts = [corpus.generate_prose(rng, 300) for _ in range(100)]
    docs = corpus.create_docs_df(
        spark, [*map(" ".join, copies + split_copies), *clean_texts]
    )
    rows = [(i, " ".join(item), None) for i, item in enumerate([*items, items[-1]])]
    detected_pairs = {
        row[:2] for row in find_leaks(docs, benchmark(spark, rows)).collect()
    }
    assert detected_pairs == {(i, i) for i in range(len(ngrams))} | {
        (len(ngrams) - 1, len(ngrams))
    }


@pytest.mark.parametrize(
    ("min_words", "leaked"), [(5, [2]), (3, [1, 2]), (1, [0, 1, 2])]
)
def test_detects_full_copies_of_at_least_min_words_without_cosine_similarity(
    min_words, leaked
):
    items = ["one", "two three four", "five five five five five", ""]
    table = pa.table({"item_id": range(4), "text": items, "answer": [""] * 4})
    index = BenchmarkIndex.of(
        table, np.ones(latent.NUM_TERMS, "f"), np.zeros((latent.NUM_TERMS, 2), "f")
    )
    leaks = index.leaks(
        pa.array([" and ".join(items)]), LeakCriteria(min_words=min_words)
    )
    assert {pair: list(row) for pair, row in leaks.items()} == {
        (0, i): [0, 1, 1] for i in leaked
    }


def test_drops_paraphrase_only_when_answer_is_present(spark):
    rng = random.Random(12)
    question = corpus.generate_prose(rng, 40)
    paraphrased = paraphrase(rng, question)
    passages = [
        question,
        f"{paraphrased} It is Mount Nowhere.",
        paraphrased,
        "Mount Nowhere",
    ]
    docs = corpus.create_docs_df(
        spark, [*(embed_in_prose(rng, passage) for passage in passages), None]
    )
    docs = corpus.add_conflicting_columns(docs.union(docs), "item_id", "cosine")
    benchmark_df = benchmark(spark, [(None, question, "mount nowhere")])
    clean_df = drop_leaks(docs, benchmark_df, answer="solution")
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 2, 3, 3, 4, 4]


def test_low_rank_retrieval_has_high_recall_against_exact_cosine(spark, monkeypatch):
    monkeypatch.setattr(latent, "_SHARD_PASSAGES", 100)
    rng = random.Random(13)
    items = [corpus.generate_prose(rng, 30) for _ in range(300)]
    texts = [
        embed_in_prose(rng, corpus.replace_random_words(rng, item, 4), words=10)
        for item in items[:150]
    ]
    idf, _ = latent.compute_idf(corpus.create_docs_df(spark, texts))
    tfidf_df = materialize(
        latent.build_tfidf_rows(corpus.create_docs_df(spark, items), idf)
    )
    vectors = latent.latent_term_vectors(tfidf_df, idf, rank=64)
    table = pa.table({"item_id": range(300), "text": items, "answer": [""] * 300})
    index = BenchmarkIndex.of(table, idf, vectors)

    matrix = compute_tfidf_vectors(index.passages, idf)
    optimal_energy = np.linalg.eigvalsh(matrix @ matrix.T)[-64:].sum()
    assert (
        0.75
        < np.square(index.passages.project(idf, vectors)).sum() / optimal_energy
        <= 1
    )

    passages = latent.Passages.of(latent.tokenize_words(pa.array(texts)))
    exact_pairs = set(
        zip(*np.nonzero(compute_tfidf_vectors(passages, idf) @ matrix.T >= 0.4))
    )
    batches = index.candidates(passages, LeakCriteria().min_cosine)
    retrieved_pairs = {
        pair
        for query_rows, index_rows, _ in batches
        for pair in zip(query_rows, index_rows)
    }
    assert len(exact_pairs & retrieved_pairs) >= 0.95 * len(exact_pairs) > 0


@pytest.fixture
def spaces(monkeypatch) -> list[np.ndarray]:
    """Record the term vectors of every latent space fitted during the test."""
    fitted_vectors = []
    original_fit = latent.latent_term_vectors

    def fit_and_record(*args) -> np.ndarray:
        fitted_vectors.append(original_fit(*args))
        return fitted_vectors[-1]

    monkeypatch.setattr(latent, "latent_term_vectors", fit_and_record)
    return fitted_vectors


def generate_texts_with_markers(count: int, words: int) -> tuple[list[str], np.ndarray]:
    """Return texts that each repeat a unique marker word, and the term IDs of those markers."""
    markers = [f"mark{n} " for n in range(count)]
    terms = latent.hashes_to_terms(latent.tokenize_words(pa.array(markers)).hashes)
    return [marker * words for marker in markers], terms


def test_fits_latent_space_on_all_documents_of_large_corpus(spark, spaces):
    texts, terms = generate_texts_with_markers(60, 16_000)
    benchmark_df = benchmark(
        spark, [(1, "an item that is long enough to be found", None)]
    )
    assert find_leaks(corpus.create_docs_df(spark, texts), benchmark_df).collect() == []
    assert np.linalg.norm(spaces[0][terms], axis=1).min() > 1


def test_pipeline_fits_latent_space_on_all_documents(spark, spaces, tmp_path):
    texts, terms = generate_texts_with_markers(60, 16_000)
    item = "an item that is long enough to be found"
    benchmark(spark, [(1, item, None)]).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus.create_docs_df(spark, [*texts, item])
    clean_df = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == list(
        range(60)
    )
    assert np.linalg.norm(spaces[0][terms], axis=1).min() > 1


def test_sharded_fit_matches_exact_singular_values(spark, monkeypatch):
    monkeypatch.setattr(latent, "_SHARD_PASSAGES", 10)
    rng = random.Random(18)
    texts = [
        "",
        *(corpus.generate_prose(rng, n) for n in (1, 16, 17, 32, 33, 100, 400)),
        "...",
    ]
    docs = corpus.create_docs_df(spark, texts)
    idf, _ = latent.compute_idf(docs)
    passages = latent.Passages.of(latent.tokenize_words(pa.array(texts)))
    expected = np.linalg.svd(compute_tfidf_vectors(passages, idf), compute_uv=False)[
        :-5
    ]
    tfidf_df = materialize(latent.build_tfidf_rows(docs, idf))
    vectors = latent.latent_term_vectors(tfidf_df, idf, rank=len(expected))
    assert np.linalg.norm(passages.project(idf, vectors), axis=0) == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("texts", [[], ["a text that is long enough to be found"]])
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts):
    items = [] if texts else [(1, "an item that is long enough to be found", None)]
    assert (
        find_leaks(
            corpus.create_docs_df(spark, texts), benchmark(spark, items)
        ).collect()
        == []
    )
