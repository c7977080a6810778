"""Tests for the personal data (PII) tagger. All names, addresses and numbers are fictitious."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.brute_force import personal_spans
from tillbook.llm import personal_data
from tillbook.llm.crf import ChainModel
from tillbook.llm.personal_data import SPANS_SCHEMA, PersonalDataTagger, base_spans
from tillbook.llm.personal_data_examples import generate_labelled_examples


@pytest.fixture(scope="module")
def tagger(spark) -> PersonalDataTagger:
    rng = random.Random(14)
    docs = corpus.create_docs_df(
        spark,
        [
            *corpus.EDGE_CASE_TEXTS,
            *(corpus.generate_prose(rng, 50) for _ in range(900)),
        ],
    )
    return PersonalDataTagger.fit(generate_labelled_examples(docs))


def test_base_spans_match_reference_regexes():
    rng = random.Random(15)
    fragments = [
        *"a _ @ @ . . . - + +1 ( ) 0 255 .255 .256 .007 1.2 .3.4 4111 1111".split(),
        " ",
    ]
    fragments += ["é", "٣", "x.org"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(20_000)
    ]
    texts += [
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "4111 1111 1111 1111",
        "4111 1111 1111 1111 2020",
    ]
    actual = list(map(base_spans, texts))
    assert actual == list(map(personal_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_character_runs_are_scanned_in_linear_time():
    assert base_spans("a" * 500_000 + "@ " + ".".join(["9" * 100_000] * 4)) == []


def test_viterbi_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    model = ChainModel(rng.normal(size=(10, 3)), rng.normal(size=(3, 3)))
    model.transitions[0, 2] = -np.inf
    features = np.arange(10)[np.newaxis]
    bounds = np.array([0, 1, 6, 10])
    decoded = model.decode(model.emissions(features), bounds)
    errors, _ = model.errors(model.emissions(features), decoded, bounds)
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        prev_states = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
        potentials = np.exp(
            (
                model.weights[range(start, end), paths]
                + model.transitions[prev_states, paths]
            )
        )
        potentials = potentials.prod(axis=1)
        assert decoded[start:end].tolist() == paths[potentials.argmax()].tolist()
        marginals = np.average(np.eye(3)[paths], axis=0, weights=potentials)
        assert errors[start:end] == pytest.approx(
            marginals - np.eye(3)[decoded[start:end]]
        )


@pytest.mark.parametrize(
    ("lead", "value", "kind"),
    [
        ("said Mrs.", "Quenby Arkwright", "name"),
        ("call", "(202) 555-0143", "phone"),
        ("", "202-555-0178", "phone"),
        ("SSN", "000-12-3456", "identity"),
        ("born on", "March 3, 1981", "birthdate"),
        ("lives at", "221 Nowhere Street", "address"),
        ("", "someone [at] example [dot] org", "email"),
        ("", "1234 5678 9012 3456", "card"),
    ],
)
def test_crf_detects_unseen_values_anywhere_in_long_line(tagger, lead, value, kind):
    rng = random.Random(16)
    fillers = [" ".join(corpus.words(rng, count)) for count in range(100, 200)]
    texts = [f"😀 {filler} {lead} {value} {filler}" for filler in fillers]
    actual = tagger.spans(pa.array(texts))
    expected = [
        [(kind, text.index(value), text.index(value) + len(value))] for text in texts
    ]
    assert sum(map(list.__eq__, actual, expected)) >= 95


def test_chunked_decoding_preserves_all_spans(tagger, monkeypatch):
    rng = random.Random(17)
    text = " é 202-555-0178 ".join(" ".join(corpus.words(rng, 9)) for _ in range(400))
    texts = pa.array(["", text, "short"])
    unchunked_spans = tagger.spans(texts)
    monkeypatch.setattr(personal_data, "_PART_CHARACTERS", 500)
    assert tagger.spans(texts) == unchunked_spans
    assert len(unchunked_spans[1]) == 399


def test_tag_handles_clean_text_and_edge_cases(spark, tagger):
    rng = random.Random(17)
    clean_texts = [
        *corpus.EDGE_CASE_TEXTS,
        "Version 2.0 cost $1,200 in 2019.",
        corpus.generate_prose(rng, 50_000),
    ]
    pii_text = "é +1 (202) 555-0100, a.b@example.org or 192.0.2.1; ask Dr. Jane Doe"
    docs = corpus.frame(
        spark, [*enumerate(clean_texts), (None, pii_text), (None, pii_text)]
    )
    rows = (
        tagger.tag(corpus.add_conflicting_columns(docs, "spans"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in rows[2:]] == [[]] * len(clean_texts)
    assert rows[0] == rows[1]
    assert rows[0].base_spans == personal_spans(pii_text)
    assert rows[0].spans == [
        *personal_spans(pii_text),
        ("name", len(pii_text) - 8, len(pii_text)),
    ]


def test_untrained_tagger_returns_only_regex_matches(spark):
    untrained = PersonalDataTagger.fit(
        spark.createDataFrame([], f"text string, spans {SPANS_SCHEMA}")
    )
    [row] = untrained.tag(
        corpus.create_docs_df(spark, ["Dr. Jane Doe, jane@example.org"])
    ).collect()
    assert row.spans == [("email", 14, 30)]
    assert untrained.tag(corpus.create_docs_df(spark, [])).collect() == []
