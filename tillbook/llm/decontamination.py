"""Find documents that copy or paraphrase benchmark items, using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
space. Candidate pairs are then verified at the word level, by their longest common subsequence
(LCS) and by whether the item's answer appears nearby. Surrounding text can lower the similarity of
a short copy, so n-grams and entire short items are also looked up by exact match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import latent
from tillbook.llm.latent import PASSAGE_WORDS, Passages, tokenize_words, hashes_to_terms
from tillbook.llm.selection import filter_by_keys
from tillbook.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_partitions,
    slice_text_batches,
    make_temp_column_name,
    sanitize_text,
)
from tillbook.llm.verbatim import RunIndex
from tillbook.llm.words import Symbols
from tillbook.session import materialize

_SCORE_COLUMNS = ("cosine", "common_share", "answer_share")
_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, " + ", ".join(
    f"{name} double" for name in _SCORE_COLUMNS
)
_EXCERPT_WORDS = 2 * PASSAGE_WORDS
_COSINE_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 4096
# The weight of the corpus in the SVD, relative to a benchmark weight of 1.
_CORPUS_WEIGHT = 0.5

# Document passage indices, benchmark passage indices, cosines and exact match length (0 if unknown).
_CandidatePairs = tuple[np.ndarray, np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding that a document span leaks an item, or a 64-word excerpt of a longer one.

    Attributes:
        min_cosine: Minimum latent cosine similarity for a candidate passage pair. An exact match of
            ``copy_run`` words, or of an entire shorter item, is found regardless of similarity.
        min_words: Minimum LCS length in words. Shorter items never match.
        copy_share: Fraction of the item's words that the LCS must cover to count as a copy.
        copy_run: Number of consecutive matching words that counts as a copy, for any item length.
        paraphrase_share: Fraction of the item's words that the LCS must cover to count as a
            paraphrase. The same fraction of the item's IDF weight must be present, as must the answer.
        answer_share: Fraction of the answer's IDF weight that must be present for a paraphrase.
    """

    min_cosine: float = 0.25
    min_words: int = 5
    copy_share: float = 0.7
    copy_run: int = 13
    paraphrase_share: float = 0.35
    answer_share: float = 0.6


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index over one block of a benchmark, projected into a latent space.

    ``queries`` holds the projected passages, each divided by its squared norm. This compensates for
    the magnitude lost in projection, so an exact copy has a cosine similarity of 1.
    """

    idf: np.ndarray
    term_vectors: np.ndarray
    item_ids: pa.Array
    items: Symbols
    answers: Symbols
    passages: Passages
    queries: np.ndarray
    _runs: dict[LeakCriteria, list[RunIndex]] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def of(
        cls, items: pa.Table, idf: np.ndarray, term_vectors: np.ndarray
    ) -> "BenchmarkIndex":
        """Build an index from a table of ``item_id``, ``text`` and ``answer``."""
        item_ids, texts, answers = (column.combine_chunks() for column in items.columns)
        words = tokenize_words(texts)
        passages = Passages.of(words)
        queries = passages.project(idf, term_vectors)
        queries /= np.maximum(np.square(queries).sum(axis=1, keepdims=True), 1e-6)
        return cls(
            idf,
            term_vectors,
            item_ids,
            words,
            tokenize_words(answers),
            passages,
            queries,
        )

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of similar pairs as (document passage indices, query indices, cosines)."""
        vectors = passages.project(self.idf, self.term_vectors)
        batch_size = max(_COSINE_BATCH_SIZE // len(self.queries), 1)
        for start in range(0, len(vectors), batch_size):
            cosines = (vectors[start : start + batch_size] @ self.queries.T).ravel()
            matches = np.flatnonzero(cosines >= min_cosine)
            for flat_idx in np.split(
                matches, range(_PAIR_BATCH_SIZE, len(matches), _PAIR_BATCH_SIZE)
            ):
                passage_idx, query_idx = np.divmod(flat_idx, len(self.queries))
                yield start + passage_idx, query_idx, cosines[flat_idx]

    def leaks(
        self, texts: pa.Array, criteria: LeakCriteria
    ) -> dict[tuple[int, int], np.ndarray]:
        """Return the maximum scores for each leaking (text index, item index) pair."""
        words = tokenize_words(texts)
        passages = Passages.of(words)
        best_scores, check_cache = {}, {}
        pairs = chain(
            self._similar(passages, criteria), self._copies(words, passages, criteria)
        )
        for passage_idx, query_idx, cosines, exact_match_len in pairs:
            item_idx = self.passages.texts[query_idx]
            max_excerpt_starts = np.maximum(
                self.items.counts[item_idx] - _EXCERPT_WORDS, 0
            )
            excerpt_starts = (
                self.passages.first_words[query_idx] - latent.STRIDE
            ).clip(0, max_excerpt_starts)
            doc_offsets = (
                passages.first_words[passage_idx] // _EXCERPT_WORDS * _EXCERPT_WORDS
            )
            locations = np.column_stack(
                [passages.texts[passage_idx], item_idx, excerpt_starts, doc_offsets]
            )
            for location, cosine in zip(map(tuple, locations.tolist()), cosines):
                if (key := (location, exact_match_len)) not in check_cache:
                    doc_words = _get_word_hashes(words, location[0])
                    check_cache[key] = self._check(
                        doc_words, *location[1:], exact_match_len, criteria
                    )
                if overlap_scores := check_cache[key]:
                    scores = (min(cosine, 1), *overlap_scores)
                    best_scores[location[:2]] = np.maximum(
                        best_scores.get(location[:2], 0), scores
                    )
        return best_scores

    def _similar(
        self, passages: Passages, criteria: LeakCriteria
    ) -> Iterator[_CandidatePairs]:
        """Yield the similar pairs that share enough terms to be worth verifying."""
        for passage_idx, query_idx, cosines in self.candidates(
            passages, criteria.min_cosine
        ):
            item_terms = self.passages.terms[query_idx]
            doc_terms = passages.terms[passage_idx]
            is_shared = (item_terms[:, :, np.newaxis] == doc_terms[:, np.newaxis]).any(
                axis=2
            ) & (item_terms > 0)
            has_overlap = is_shared.sum(axis=1) >= criteria.min_words
            yield passage_idx[has_overlap], query_idx[has_overlap], cosines[
                has_overlap
            ], 0

    def _copies(
        self, words: Symbols, passages: Passages, criteria: LeakCriteria
    ) -> Iterator[_CandidatePairs]:
        """Yield the pairs where an exact match of ``copy_run`` words, or an entire shorter item, starts."""
        for ngram_index in self._run_indexes(criteria):
            for doc_positions, item_positions in ngram_index.matches(words):
                flat_idx = _find_passages_at(words, passages, doc_positions) * len(
                    self.queries
                )
                flat_idx += _find_passages_at(self.items, self.passages, item_positions)
                passage_idx, query_idx = np.divmod(
                    np.unique(flat_idx), len(self.queries)
                )
                vectors = passages.take(passage_idx).project(
                    self.idf, self.term_vectors
                )
                yield passage_idx, query_idx, np.einsum(
                    "ij,ij->i", vectors, self.queries[query_idx]
                ), ngram_index.width

    def _run_indexes(self, criteria: LeakCriteria) -> list[RunIndex]:
        """Return a cached n-gram index for each match length that counts as a leak of some item."""
        if criteria not in self._runs:
            ngram_sizes = np.minimum(
                self.items.counts, max(criteria.copy_run, criteria.min_words)
            )
            self._runs[criteria] = [
                RunIndex.of(self.items, np.flatnonzero(ngram_sizes == size), size)
                for size in np.unique(
                    ngram_sizes[ngram_sizes >= max(criteria.min_words, 1)]
                ).tolist()
            ]
        return self._runs[criteria]

    def _check(
        self,
        doc_words: np.ndarray,
        item_idx: int,
        excerpt_start: int,
        doc_offset: int,
        exact_match_len: int,
        criteria: LeakCriteria,
    ) -> tuple[float, float] | None:
        """Return the LCS ratio and answer coverage if the text near ``doc_offset`` leaks the excerpt.

        An exact match there (``exact_match_len`` > 0) always counts as a leak. Return None if there
        is no leak.
        """
        item_suffix = _get_word_hashes(self.items, item_idx)[excerpt_start:]
        excerpt = item_suffix[:_EXCERPT_WORDS]
        start = max(doc_offset - len(excerpt), 0)
        context = doc_words[
            start : doc_offset + _EXCERPT_WORDS + PASSAGE_WORDS + len(excerpt)
        ]

        # A long text yields a long LCS by chance, so only use the window with the densest matches.
        window_size = min(3 * len(excerpt) // 2 + 2, len(context))
        match_weights = _isin(context, excerpt) * self.idf[hashes_to_terms(context)]
        start += int(np.convolve(match_weights, np.ones(window_size), "valid").argmax())
        window = doc_words[start : start + window_size]
        lcs_length = max(
            common_subsequence_length(excerpt.tolist(), window.tolist()),
            exact_match_len,
        )
        lcs_ratio = min(lcs_length / len(excerpt), 1.0)
        if lcs_length < criteria.min_words:
            return None
        is_copy = exact_match_len > 0 or lcs_ratio >= criteria.copy_share

        answer_coverage = excerpt_coverage = self._share_present(excerpt, window)
        if len(answer := _get_word_hashes(self.answers, item_idx)):
            end = start + window_size + len(item_suffix) + len(answer) + PASSAGE_WORDS
            answer_coverage = self._share_present(answer, doc_words[start:end])
        is_similar = min(lcs_ratio, excerpt_coverage) >= criteria.paraphrase_share
        if is_copy or (is_similar and answer_coverage >= criteria.answer_share):
            return lcs_ratio, answer_coverage
        return None

    def _share_present(self, target_words: np.ndarray, words: np.ndarray) -> float:
        return float(
            np.average(
                _isin(target_words, words),
                weights=self.idf[hashes_to_terms(target_words)],
            )
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    *,
    answer: str | None = None,
    rank: int = 128,
    block_bytes: int = 256 << 10,
) -> DataFrame:
    """Search all documents for the items of ``benchmark``, which has ``item_id`` and ``text``.

    IDF is computed over all documents. The SVD is fitted on every passage of the benchmark and of
    the deduplicated corpus. The benchmark is broadcast in blocks of about ``block_bytes``, each with
    its own latent space and its own passes over the corpus. Only hashed terms are shuffled.

    ``answer`` is the name of the benchmark's answer column. For an item without an answer, the
    answer check uses the IDF-weighted coverage of the item's own words, in any order.

    Null and empty texts never match, on either side. Null ids are preserved. Duplicate rows produce
    one result row, extra columns are ignored, and an empty input produces an empty result.

    Returns:
        One row per ``doc_id`` and ``item_id``, with the maximum ``cosine``, ``common_share`` and
        ``answer_share``.
    """
    docs = select_id_and_text(docs)
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("bigint"),
            sanitize_text(),
            (sanitize_text(answer) if answer else F.lit("")).alias("answer"),
        ).distinct()
    )
    [total_bytes] = items.selectExpr(
        "sum(octet_length(text) + octet_length(answer) + 1)"
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    idf, _ = latent.compute_idf(docs)
    corpus_tfidf = materialize(latent.build_tfidf_rows(docs, idf).distinct())

    block_id_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    leak_dfs = [
        materialize(
            _search_partitions(
                docs,
                items.filter(block_id_col == block_id),
                corpus_tfidf,
                idf,
                rank,
                criteria,
            )
        )
        for block_id in range(n_blocks)
    ]
    max_scores = [F.max(name).alias(name) for name in _SCORE_COLUMNS]
    return (
        reduce(DataFrame.union, leak_dfs).groupBy("doc_id", "item_id").agg(*max_scores)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows whose ``doc_id`` leaks a benchmark item, keeping all columns. See ``find_leaks``.

    Rows with a null id are keyed by a 64-bit hash of their text instead.
    """
    join_key = make_temp_column_name()
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(sanitize_text()))
    leaks = find_leaks(
        docs.select(doc_key.alias("doc_id"), "text"), benchmark, **options
    )
    contaminated_keys = leaks.select(F.col("doc_id").alias(join_key))
    return filter_by_keys(
        docs.withColumn(join_key, doc_key), contaminated_keys, "anti"
    ).drop(join_key)


def common_subsequence_length(first: list[int], second: list[int]) -> int:
    """Return the LCS length, using a bit-parallel algorithm that updates one DP row per step."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()


def _search_partitions(
    docs: DataFrame,
    items: DataFrame,
    corpus_tfidf: DataFrame,
    idf: np.ndarray,
    rank: int,
    criteria: LeakCriteria,
) -> DataFrame:
    item_tfidf = materialize(latent.build_tfidf_rows(items, idf))
    if not (n_item_passages := latent.count_passages(item_tfidf)):
        return docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    weight = _CORPUS_WEIGHT * math.sqrt(
        n_item_passages / max(latent.count_passages(corpus_tfidf), n_item_passages)
    )
    combined_tfidf = item_tfidf.union(
        corpus_tfidf.withColumn("weight", F.lit(weight).cast("float"))
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkIndex.of(
            items.toArrow(), idf, latent.latent_term_vectors(combined_tfidf, idf, rank)
        )
    )

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            if leak_scores := broadcast_index.value.leaks(batch["text"], criteria):
                doc_idx, item_idx = np.array(list(leak_scores)).T
                yield {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "item_id": broadcast_index.value.item_ids.take(item_idx),
                    **dict(zip(_SCORE_COLUMNS, np.array(list(leak_scores.values())).T)),
                }

    return map_partitions(docs, search_partition, _LEAKS_SCHEMA)


def _get_word_hashes(words: Symbols, text_idx: int) -> np.ndarray:
    return words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]


def _find_passages_at(
    words: Symbols, passages: Passages, positions: np.ndarray
) -> np.ndarray:
    text_idx = words.texts[positions]
    return passages.holding(text_idx, positions - words.bounds[text_idx])


def _isin(target_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.fromiter(
        map(set(words.tolist()).__contains__, target_words.tolist()),
        bool,
        len(target_words),
    )
