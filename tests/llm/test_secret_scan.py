"""Tests for the secret scanner against a Python regex reference. All credentials are fake."""

import random

from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.brute_force import secret_spans
from tillbook.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    read_ledger,
    redact,
    scan_secrets,
    update_ledger,
)


def test_spans_match_reference_regexes(spark, tmp_path, large_data_plans):
    rng = random.Random(8)
    fragments = [
        *"token API_KEY Passwd ſecret AKIA ABCDEFGH 0123456789ab 😀 é = = : ' x".split(),
        " ",
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)),
        *["token=token: abcdefgh", "secret=abcde", "secret=abcdef"] * 50,
        f"é {'ab' * 12} " * 20_000,
    ]
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, texts), "secrets", "blob_id", "missing"
    )
    rows = (
        scan_secrets(docs, str(tmp_path / "ledger"), BASE_RULES)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.secrets for row in rows] == list(map(secret_spans, texts))
    assert {row.blob_id for row in rows} == {"clash"}


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger_path = str(tmp_path / "ledger")
    schema = "path string, revision int, text string"
    history = [
        ("a", 1, "token = first1"),
        ("a", 2, "clean"),
        ("b", 1, "token = first1"),
    ]
    assert (
        update_ledger(spark.createDataFrame(history, schema), ledger_path, BASE_RULES)
        == 2 * 3
    )

    history += [(None, None, "pin 1234"), ("c", 1, "clean")]
    versions_df = spark.createDataFrame(history, schema)
    assert update_ledger(versions_df, ledger_path, BASE_RULES) == 3
    assert update_ledger(versions_df, ledger_path, BASE_RULES) == 0

    revised_rules = (*BASE_RULES[:2], SecretRule("hex", "[0-9]{4}"))
    rows = scan_secrets(versions_df, ledger_path, revised_rules).collect()
    assert spark.read.parquet(ledger_path).count() == 3 * 3 + 3
    assert {(row.path, row.revision): row.secrets for row in rows} == {
        ("a", 1): [("assign", 0, 14)],
        ("a", 2): [],
        ("b", 1): [("assign", 0, 14)],
        ("c", 1): [],
        (None, None): [("hex", 4, 8)],
    }

    read_ledger(spark, ledger_path, revised_rules).write.mode("append").parquet(
        ledger_path
    )
    assert scan_secrets(versions_df, ledger_path, revised_rules).collect() == rows


def test_detects_and_redacts_additional_credential_types(spark, tmp_path):
    credentials = {
        "pem": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "google": "AIza" + "X" * 35,
        "stripe": "sk_live_" + "X" * 24,
        "jwt": ".".join(["eyJ" + "X" * 9] * 3),
        "bearer": "Bearer " + "X" * 30,
        "login": "://someone:madeup@",
        "assign": "token=" + "a" * 30,
    }
    texts = [f"é {value} and {value}" for value in credentials.values()]
    scanned_df = scan_secrets(
        corpus.create_docs_df(spark, [*texts, None, "clean"]), str(tmp_path), RULES
    )
    result_df = scanned_df.orderBy("doc_id").select(
        "secrets", redact(F.col("text"), F.col("secrets"))
    )
    spans, redacted = zip(*result_df.collect())
    assert [doc_spans[0].kind for doc_spans in spans if doc_spans] == list(credentials)
    assert list(redacted) == ["é [REDACTED] and [REDACTED]"] * len(texts) + [
        None,
        "clean",
    ]


def test_redact_merges_overlapping_spans_and_preserves_remaining_text(spark):
    rows = [
        ("0123456789", [(1, 8), (2, 3), (4, 9)]),
        ("0123", [(2, 4), (0, 2)]),
        ("\ufeff😀ab\ufeffé", [(2, 4)]),
    ]
    spans_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    redacted_df = spans_df.select(redact(F.col("text"), F.col("spans"), "#"))
    assert redacted_df.collect() == [("0#9",), ("##",), ("\ufeff😀#\ufeffé",)]


def test_redact_handles_large_number_of_spans(spark):
    spans_df = spark.range(1).selectExpr(
        "repeat('é key ', int(id) + 500000) AS text",
        "transform(sequence(id, 499999), i -> struct(6 * i + 2 AS start, 6 * i + 5 AS end)) spans",
    )
    [redacted] = spans_df.select(redact(F.col("text"), F.col("spans"), "#")).first()
    assert redacted == "é # " * 500_000


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        scan_secrets(
            corpus.create_docs_df(spark, []), str(tmp_path / "ledger")
        ).collect()
        == []
    )
