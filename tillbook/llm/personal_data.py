"""Detect personal data (PII) with strict regexes and a conditional random field over word shapes.

The regexes produce the base spans: well-formed email and IP addresses, card numbers and
international phone numbers. The conditional random field (CRF) adds what they miss, such as names,
street addresses and numbers in other formats.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import value_counts
from tillbook.llm.crf import ChainModel
from tillbook.llm.selection import bounded_sample
from tillbook.llm.tasks import Columns, add_text_columns, sanitize_text
from tillbook.llm.word_shapes import Tokens, feature_count

Span = tuple[str, int, int]
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# A match counts only if it captures group 1. Making that group optional lets the search consume a
# failed candidate in one step instead of retrying at each of its characters.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
BASE_KINDS = tuple(_PATTERNS)
_REQUIRED_CHARS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+"}
_CUE_WINDOW = 3
_MIN_CUE_COUNT = 4
_PART_CHARACTERS = 1 << 18
_CONTEXT_CHARS = 256


@dataclass(frozen=True)
class PersonalDataTagger:
    """A trained CRF with BIO labels: ``2k + 1`` begins kind ``k`` and ``2k + 2`` continues it.

    Words are represented only by their shape, except for ``cues``: words that mostly occur near
    personal data.
    """

    kinds: tuple[str, ...]
    cues: pd.Index
    field: ChainModel
    caution: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        max_examples: int = 5000,
        max_example_bytes: int = 1000,
        epochs: int = 9,
        caution: float = 3.0,
    ) -> "PersonalDataTagger":
        """Train on a DataFrame of ``text`` and its ``spans`` of ``kind``, ``start`` and ``end``.

        Samples at most ``max_examples`` rows whose text fits in ``max_example_bytes``. Null text
        and null spans are treated as empty. With no examples, the CRF adds no spans.

        Personal data is far rarer in a real corpus than in the training examples, so ``caution``
        is subtracted from the log-odds of every span.
        """
        eligible_examples = examples.select(sanitize_text(), "spans").where(
            F.octet_length("text") <= max_example_bytes
        )
        table = bounded_sample(eligible_examples, F.col("text"), max_examples).toArrow()
        spans = [
            (text_index, span["kind"], span["start"], span["end"])
            for text_index, text_spans in enumerate(table["spans"].to_pylist())
            for span in text_spans or ()
            if span and None not in span.values()
        ]
        kinds = tuple(dict.fromkeys([*BASE_KINDS, *sorted(span[1] for span in spans)]))
        tokens = Tokens.of(table["text"].combine_chunks())
        labels = _label_tokens(tokens, spans, kinds)

        context_indices = np.flatnonzero(labels)[:, np.newaxis] + np.arange(
            -_CUE_WINDOW, _CUE_WINDOW + 1
        )
        words, context_counts = value_counts(
            tokens.words.take(np.unique(context_indices), mode="clip")
        )
        is_predictive = (
            2 * context_counts
            > pd.Series(tokens.words).value_counts()[words].to_numpy()
        )
        cues = pd.Index(
            words[(context_counts >= _MIN_CUE_COUNT) & is_predictive & (words != 0)]
        )

        prev_label, label = np.indices((2 * len(kinds) + 1,) * 2)
        is_inside = (label > 0) & (label % 2 == 0)
        allowed_transitions = (
            ~is_inside | (prev_label == label) | (prev_label == label - 1)
        )
        chains = tokens.chains(
            np.column_stack([labels == 0, is_inside[0, labels]]).astype(float)
        )
        labels[chains[:-1]] -= is_inside[0, labels[chains[:-1]]]
        crf = ChainModel.fit(
            tokens.features(cues),
            labels,
            chains,
            feature_count(cues),
            allowed_transitions,
            epochs,
        )
        return cls(kinds, cues, crf, caution)

    def tag(self, docs: DataFrame) -> DataFrame:
        """Add ``base_spans`` and ``spans`` columns without a shuffle.

        ``spans`` contains the base spans plus any CRF spans that do not overlap them. Both columns
        use end-exclusive code point offsets and are sorted by kind (base kinds first), then by
        start. A null or empty text has no spans, and identical rows get identical spans. Existing
        columns with either name are replaced, and all others are preserved.
        """
        broadcast_tagger = docs.sparkSession.sparkContext.broadcast(self)

        def find_spans(texts: pa.Array) -> Columns:
            tagger = broadcast_tagger.value
            regex_spans = [base_spans(text) for text in texts.to_pylist()]
            merged_spans = list(map(tagger._merge, regex_spans, tagger.spans(texts)))
            return {"base_spans": regex_spans, "spans": merged_spans}

        return add_text_columns(
            docs,
            find_spans,
            f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
            sanitize_text(),
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans predicted by the CRF for each text.

        To bound memory, long texts are decoded in chunks with overlapping context on both sides.
        """
        full_texts = texts.to_pylist()
        spans_by_text: list[list[Span]] = [[] for _ in full_texts]
        for chunk_start in range(
            0, max(map(len, full_texts), default=0), _PART_CHARACTERS
        ):
            offset, chunk_end = (
                max(chunk_start - _CONTEXT_CHARS, 0),
                chunk_start + _PART_CHARACTERS,
            )
            chunks = pa.array(
                [text[offset : chunk_end + _CONTEXT_CHARS] for text in full_texts]
            )
            for text_index, kind, start, end in self._decode(chunks):
                if chunk_start <= offset + start < chunk_end:
                    spans_by_text[text_index].append(
                        (kind, offset + start, offset + end)
                    )
        return spans_by_text

    def _decode(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        tokens = Tokens.of(texts)
        emissions = self.field.emissions(tokens.features(self.cues))
        emissions[:, 1::2] -= self.caution
        emissions[tokens.is_line_break, 1:] = -np.inf
        labels = self.field.decode(emissions, tokens.chains(emissions))

        first_tokens = np.flatnonzero(labels & 1)
        boundaries = np.flatnonzero((labels == 0) | (labels & 1 == 1))
        last_tokens = boundaries[np.searchsorted(boundaries, first_tokens, "right")] - 1
        text_indices, offsets = tokens.places(
            np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
        )
        kinds = (self.kinds[label // 2] for label in labels[first_tokens])
        return zip(text_indices[0], kinds, *offsets.tolist())

    def _merge(self, regex_spans: list[Span], crf_spans: list[Span]) -> list[Span]:
        if not crf_spans:
            return regex_spans
        is_covered = np.zeros(max((end for _, _, end in regex_spans), default=0), bool)
        for _, start, end in regex_spans:
            is_covered[start:end] = True
        new_spans = [
            span for span in crf_spans if not is_covered[span[1] : span[2]].any()
        ]
        return sorted(
            regex_spans + new_spans,
            key=lambda span: (self.kinds.index(span[0]), span[1]),
        )


def base_spans(text: str) -> list[Span]:
    """Return the regex matches that pass validation, ordered by kind and then by start."""
    return [
        (kind, start, end)
        for kind, start, end in find_well_formed_spans(text)
        if kind != "card" or passes_luhn(_extract_digits(text[start:end]))
    ]


def find_well_formed_spans(text: str) -> Iterator[Span]:
    """Yield each pattern's leftmost non-overlapping matches that pass range and length checks."""
    for kind, pattern in _PATTERNS.items():
        if any(character in text for character in _REQUIRED_CHARS[kind]):
            for match in pattern.finditer(text):
                if match.lastindex and _is_well_formed(kind, match[0]):
                    yield kind, *match.span()


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    odd_digits = map(int, digits[::-2])
    even_digits = map(int, digits[-2::-2])
    return (
        sum(odd_digits) + sum(2 * digit - 9 * (digit > 4) for digit in even_digits)
    ) % 10 == 0


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "ip":
            octets = (octet.lstrip("0") or "0" for octet in value.split("."))
            return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        case "card":
            return 16 <= len(_extract_digits(value)) <= 19
        case "phone":
            return 8 <= len(_extract_digits(value)) <= 15
    return True


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _label_tokens(
    tokens: Tokens, spans: list[tuple], kinds: tuple[str, ...]
) -> np.ndarray:
    """Return each token's BIO label. If spans overlap, the first one listed takes precedence."""
    text_indices, starts = tokens.places(tokens.starts)
    positions = text_indices << 32 | starts
    labels = np.zeros(len(positions), np.int64)
    for text_index, kind, start, end in spans:
        first, stop = np.searchsorted(
            positions, (text_index << 32) + np.clip([start, end], 0, 1 << 31)
        )
        if first < stop and not labels[first:stop].any():
            labels[first:stop] = 2 * kinds.index(kind) + 2
            labels[first] -= 1
    return labels * ~tokens.is_line_break
