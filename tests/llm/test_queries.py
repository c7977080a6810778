"""Integration tests for the predefined corpus queries and the corpus pipeline."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force, corpus
from tests.llm.brute_force import (
    decode_token_ids,
    expected_token_ids,
    plain_counts,
    compute_unigram_scores,
)
from tillbook.llm import queries, queries_sql


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return read_column_by_id(folder, "documents", "text")


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_page_texts(spark, folder):
    pages = read_column_by_id(folder, "pages", "html")
    rows = sorted(queries.page_texts(spark, folder).collect())
    assert [row.page_id for row in rows] == list(pages)
    for row in rows:
        assert row.n_chars == len(row.text)
        assert row.text.count("\n\n") == pages[row.page_id].count("<p>")


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.personal_data_spans, brute_force.personal_spans),
        (queries.secret_spans, brute_force.secret_spans),
    ],
)
def test_span_reports(spark, folder, texts, query, plain_spans):
    report_df = query(spark, folder)
    span_types = [name.removeprefix("n_") for name in report_df.columns[1:-2]]
    for row, (doc_id, text) in zip(
        sorted(report_df.collect()), texts.items(), strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        counts = [
            sum(span.startswith(span_type) for span in expected_spans)
            for span_type in span_types
        ]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(row.spans.split(","))


def test_near_duplicate_groups(spark, folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    assert sorted(queries.near_duplicate_groups(spark, folder).collect()) == sorted(
        expected
    )


def test_packed_sequences_and_stored_tokens(spark, folder, texts):
    token_ids = {doc_id: expected_token_ids(text) for doc_id, text in texts.items()}
    segments = queries.packed_sequences(spark, folder).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    for segment in segments:
        assert segment.ids_crc32 == checksum(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )

    offset = 0
    stored_rows = sorted(queries.stored_tokens(spark, folder).collect())
    for row, doc_id in zip(stored_rows, token_ids, strict=True):
        assert row == (
            doc_id,
            offset,
            len(token_ids[doc_id]),
            checksum(token_ids[doc_id]),
        )
        offset += row.n_tokens


def test_language_model_scores(spark, folder, texts):
    rows = sorted(queries.language_model_scores(spark, folder).collect())
    train_texts = [text for doc_id, text in texts.items() if get_fold(doc_id, 5) != 1]
    assert [row.held_out for row in rows] == [
        get_fold(doc_id, 5) == 1 for doc_id in texts
    ]
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert actual == compute_unigram_scores(train_texts, list(texts.values()))
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_quality_scores_and_verdicts(spark, folder, texts):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = sorted(queries.quality_scores(spark, folder).collect())
    assert [row.held_out for row in rows] == [
        get_fold(doc_id, 4) == 2 for doc_id in texts
    ]
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.9

    verdicts = sorted(queries.quality_verdicts(spark, folder).collect())
    assert [row[1:7] for row in verdicts] == list(map(plain_counts, texts.values()))


def test_benchmark_leaks(spark, folder, texts):
    benchmark_items = [
        " ".join(item.split())
        for item in read_column_by_id(folder, "benchmark", "text").values()
    ]
    expected = [
        any(item in " ".join(text.split()) for item in benchmark_items)
        for text in texts.values()
    ]
    rows = sorted(queries.benchmark_leaks(spark, folder).collect())
    assert [row.contaminated for row in rows] == expected
    assert any(expected)


def write_corpus(
    folder, rows: list[tuple], labels: list[int], benchmark_items: list[str]
) -> str:
    def write(name: str, **columns: tuple) -> None:
        table = pa.table(
            {column: pa.array(*array_args) for column, array_args in columns.items()}
        )
        pq.write_table(table, folder / f"{name}.parquet")

    write(
        "documents",
        doc_id=([doc_id for doc_id, _ in rows], "int64"),
        text=([text for _, text in rows], "string"),
        n_chars=([None if text is None else len(text) for _, text in rows], "int64"),
        **dict.fromkeys(
            ("lang", "source", "score", "secrets"), ([None] * len(rows), "string")
        ),
    )
    write("labels", doc_id=(range(len(labels)), "int64"), quality=(labels, "int32"))
    write(
        "benchmark",
        item_id=(range(len(benchmark_items)), "int64"),
        text=(benchmark_items, "string"),
    )
    return str(folder)


def test_pipeline_filters_deduplicates_decontaminates_and_redacts(spark, tmp_path):
    rng = random.Random(21)
    texts, labels = corpus.generate_labelled_texts(200)
    texts, labels = [*texts, *[None, ""] * 5], [*labels, *[0] * 10]
    high_quality_texts = {
        doc_id: text for doc_id, text in enumerate(texts) if labels[doc_id]
    }
    original_id = max(
        high_quality_texts, key=lambda doc_id: len(high_quality_texts[doc_id])
    )
    benchmark_item = corpus.generate_prose(rng, 30)
    base_text = corpus.generate_prose(rng, 190)
    injected_rows = [
        (original_id, high_quality_texts[original_id]),
        (300, high_quality_texts[original_id]),
        (301, high_quality_texts[original_id] + " The end."),
        (302, f"{corpus.generate_prose(rng, 100)}\n{benchmark_item}"),
        # Dummy password, not a real credential.
        (303, f"{base_text} password: madeup"),
    ]
    folder = write_corpus(
        tmp_path, [*enumerate(texts), *injected_rows], labels, [benchmark_item]
    )

    packed_token_ids = defaultdict(list)
    for segment in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        packed_token_ids[segment.doc_id] += decode_token_ids(segment.ids)
    expected_texts = high_quality_texts | {303: f"{base_text} [REDACTED]"}
    assert packed_token_ids == {
        doc_id: expected_token_ids(text) for doc_id, text in expected_texts.items()
    }


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(22)
    benchmark_item = corpus.generate_prose(rng, 30)
    clean_rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, corpus.generate_prose(rng, 50_000)),
        (None, None),
    ]
    clean_rows += [(21, "sent twice"), (None, "no id"), (None, "no id")]
    # Dummy password, not a real credential.
    contaminated_row = (None, benchmark_item)
    secret_row = (None, "passwd=madeup")
    redacted_row = (None, "[REDACTED]")
    rows = [*clean_rows, contaminated_row, secret_row, (21, "sent twice")]
    folder = write_corpus(tmp_path, rows, [], [benchmark_item, None])

    docs_df = corpus.add_conflicting_columns(
        queries.read_table(spark, folder, "documents"), "row", "count"
    )
    expected_by_stage = [
        rows,
        [*clean_rows, contaminated_row, secret_row],
        [*clean_rows, secret_row],
        [*clean_rows, redacted_row],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        result_df = spark.read.parquet(f"{folder}/{name}")
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(result_df.select("doc_id", "text").collect()) == Counter(
            expected
        )
        docs_df = result_df
    segments = corpus_pipeline.pack(spark, docs_df, folder).collect()
    n_tokens = sum(len(expected_token_ids(text)) for _, text in expected_by_stage[-1])
    assert sum(segment.length for segment in segments) == n_tokens


def test_stages_preserve_schema_for_empty_corpus(spark, tmp_path):
    folder = write_corpus(tmp_path, [], [], [])
    docs_df = queries.read_table(spark, folder, "documents")
    result_dfs = [stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert [result_df.dtypes for result_df in result_dfs[:-1]] == [docs_df.dtypes] * 4
    assert all(result_df.isEmpty() for result_df in result_dfs)
