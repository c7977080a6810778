"""Brute-force reference implementations of the corpus operators, processing one text at a time."""

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tillbook.llm.tokenizing import get_tokenizer_path

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
WORD_BPE_PATH = get_tokenizer_path("word_bpe_49k.json")
_load_reference_tokenizer = cache(Tokenizer.from_file)


def expected_token_ids(text: str | None, path: str = WORD_BPE_PATH) -> list[int]:
    return [
        *_load_reference_tokenizer(path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def decode_token_ids(payload: bytes) -> list[int]:
    return np.frombuffer(payload, "<u4").tolist()


def personal_spans(text: str | None) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(char) for char in candidate if char.isdigit()]

    def is_valid_card(candidate: str) -> bool:
        luhn_terms = (
            digit << index % 2
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return (
            16 <= len(extract_digits(candidate)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    detectors = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secret_spans(text: str | None) -> list[tuple]:
    detectors = (
        (
            "assign",
            re.compile(SECRET_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE),
            2,
            6,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token
        for text in train_texts
        for token in [*corpus.split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = []
    for text in texts:
        token_counts = [
            counts[token] for token in [*corpus.split_lowercase_words(text), None]
        ]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        scores.append(
            (
                len(token_counts),
                sum(map(bool, token_counts)),
                pytest.approx(score, rel=1e-9, abs=1e-9),
            )
        )
    return scores


def plain_counts(text: str | None) -> tuple:
    words = corpus.split_words(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if corpus.split_words(line)
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        line_counts.total() - len(line_counts),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )
