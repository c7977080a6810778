"""Build TF-IDF vectors for text passages and fit a latent space by distributed randomised SVD."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    CACHE_BLOCK_BYTES,
    to_binary_array,
    lengths_to_offsets,
    group_columns_by_value,
    segment_ids,
    concat_ranges,
    sum_row_groups,
    top_bits,
)
from tillbook.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    sum_over_shards,
    compute_task_count,
    slice_text_batches,
)
from tillbook.llm.words import Symbols, Texts, build_byte_mask

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
TERM_BITS = 15
NUM_TERMS = 1 << TERM_BITS

_IS_LETTER = build_byte_mask("abcdefghijklmnopqrstuvwxyz0123456789") | (
    np.arange(256) >= 0x80
)
# UTF-8 lead byte and sequence length for Latin-1 symbols, and for general punctuation and symbols.
_UTF8_SYMBOL_PREFIXES = ((0xC2, 2), (0xE2, 3))
_OVERSAMPLING = 12
_SHARD_PASSAGES = 1 << 19

# Batches of matrix rows: the passages, each row's scale factor, and the rows projected on a basis.
_Projections = Iterator[tuple["Passages", np.ndarray, np.ndarray]]


def tokenize_words(column: pa.Array) -> Symbols:
    """Split each text into lowercase alphanumeric words."""
    texts = Texts.of(pc.utf8_lower(column))
    in_word = _IS_LETTER.take(texts.data)
    for lead_byte, length in _UTF8_SYMBOL_PREFIXES:
        in_word[
            np.flatnonzero(texts.data == lead_byte)[:, np.newaxis] + np.arange(length)
        ] = False
    return texts.words(in_word)


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids. Term 0 is reserved for padding."""
    return np.maximum(top_bits(hashes, TERM_BITS), 1)


@dataclass(frozen=True)
class Passages:
    """Sliding-window passages that overlap by 50% and fully cover their texts.

    Attributes:
        halves: One row of distinct terms per ``STRIDE`` words. A term's frequency in a passage is
            the number of the passage's halves that contain it.
        first_halves: The index in ``halves`` at which each passage starts.
        bounds: Passage offsets; text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.
    """

    halves: np.ndarray
    first_halves: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Symbols) -> "Passages":
        """Split tokenized texts into passages. Every text with words gets at least one."""
        n_halves = np.maximum(-(-words.counts // STRIDE), 2 * (words.counts > 0))
        row_offsets = lengths_to_offsets(n_halves)
        halves = np.zeros((row_offsets[-1], STRIDE), np.int32)
        halves.ravel()[concat_ranges(row_offsets[:-1] * STRIDE, words.counts)] = (
            hashes_to_terms(words.hashes)
        )
        halves.sort(axis=1)
        halves[:, 1:][halves[:, 1:] == halves[:, :-1]] = 0
        n_passages = np.maximum(n_halves - 1, 0)
        return cls(
            halves,
            concat_ranges(row_offsets[:-1], n_passages),
            lengths_to_offsets(n_passages),
        )

    @cached_property
    def terms(self) -> np.ndarray:
        """Term ids, with one row per passage."""
        return np.hstack(
            [self.halves[self.first_halves], self.halves[self.first_halves + 1]]
        )

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each passage belongs to."""
        return segment_ids(self.bounds)

    @cached_property
    def first_words(self) -> np.ndarray:
        """The word offset of each passage within its text."""
        return STRIDE * concat_ranges(0, np.diff(self.bounds))

    def take(self, indices: np.ndarray) -> "Passages":
        """Select passages by index, treating each as a separate text."""
        bounds = np.arange(len(indices) + 1)
        return Passages(
            self.terms[indices].reshape(-1, STRIDE), 2 * bounds[:-1], bounds
        )

    def holding(self, text_indices: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the last passage in each text that contains the given word offset."""
        return np.minimum(
            self.bounds[text_indices] + word_offsets // STRIDE,
            self.bounds[text_indices + 1] - 1,
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        terms = np.sort(self.terms, axis=1)
        squared_idf = np.square(idf).take(terms)
        repeated_term_sums = np.einsum(
            "ij,ij->i", squared_idf[:, 1:], terms[:, 1:] == terms[:, :-1]
        )
        return np.sqrt(np.einsum("ij->i", squared_idf) + 2 * repeated_term_sums)

    def project(self, idf: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        half_vectors = _sum_term_vectors(term_vectors, self.halves)
        vectors = half_vectors[self.first_halves] + half_vectors[self.first_halves + 1]
        return vectors / self.norms(idf)[:, np.newaxis]


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all half passages, and the number of half passages."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(NUM_TERMS, np.int64)
        for batch in slice_text_batches(batches):
            halves = Passages.of(tokenize_words(batch["text"])).halves
            counts[1:] += np.bincount(halves.ravel(), minlength=NUM_TERMS)[1:]
            counts[0] += len(halves)
        yield {"term": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_partitions(
        texts.select("text"), count_terms, "term int, count bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(
        totals["term"].to_numpy(), totals["count"].to_numpy(), NUM_TERMS
    )
    idf = np.log1p((counts[0] + 1) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def build_tfidf_rows(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Build the TF-IDF matrix, encoded in about two bytes per word.

    Each text with words produces one row: its ``halves``, the ``scales`` that normalise its
    passages to unit length, and a ``weight`` multiplier for all its passages, initially 1.
    """

    def encode_rows(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            passages = Passages.of(tokenize_words(batch["text"]))
            bounds = np.unique(passages.bounds)
            halves = passages.halves.astype(np.uint16).ravel()
            yield {
                "halves": to_binary_array(
                    halves, STRIDE * lengths_to_offsets(np.diff(bounds) + 1)
                ),
                "scales": to_binary_array(
                    (1 / passages.norms(idf)).astype(np.float32), bounds
                ),
                "weight": np.ones(len(bounds) - 1, np.float32),
            }

    return map_partitions(
        texts.select("text"), encode_rows, "halves binary, scales binary, weight float"
    )


def count_passages(rows: DataFrame) -> int:
    """Count the passages in the output of ``build_tfidf_rows``."""
    return rows.selectExpr("zeroifnull(sum(octet_length(scales))) DIV 4").first()[0]


def latent_term_vectors(
    rows: DataFrame, idf: np.ndarray, rank: int, power_steps: int = 1
) -> np.ndarray:
    """Return the top right singular vectors of the TF-IDF matrix ``A``, scaled by each term's IDF.

    A random basis is multiplied by ``A'A`` and orthonormalised ``power_steps`` times. A final pass
    computes the small Gram matrix whose eigenvectors rotate the basis (Halko, Martinsson and
    Tropp, 2011).
    """
    n_shards = max(
        compute_task_count(rows.sparkSession, count_passages(rows), _SHARD_PASSAGES), 1
    )
    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(power_steps):
        basis *= idf[:, np.newaxis]
        basis = _aggregate_projections(
            rows, basis, n_shards, _sum_projections_by_term, basis.shape
        )
        basis *= idf[:, np.newaxis]
        # Orthonormalise twice: the second pass removes the rounding error left by the first.
        basis = _orthonormalise(basis)
        basis = _orthonormalise(basis)
    basis *= idf[:, np.newaxis]
    _, rotation = np.linalg.eigh(
        _aggregate_projections(rows, basis, n_shards, _gram_matrix, basis.shape[1:] * 2)
    )
    return basis @ rotation[:, ::-1][:, :rank].copy()


def _aggregate_projections(
    rows: DataFrame,
    term_vectors: np.ndarray,
    n_shards: int,
    aggregate_fn: Callable[[_Projections, tuple[int, ...]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Project all passages in ``rows``, apply ``aggregate_fn`` per shard and sum the results."""
    vectors_broadcast = rows.sparkSession.sparkContext.broadcast(term_vectors)

    def project_batches(batches: Batches) -> _Projections:
        for batch in slice_text_batches(batches, column="halves"):
            halves, scales = (
                b"".join(batch[name].to_pylist()) for name in ("halves", "scales")
            )
            halves = (
                np.frombuffer(halves, np.uint16).reshape(-1, STRIDE).astype(np.int64)
            )
            n_passages = pc.binary_length(batch["scales"]).to_numpy() // 4
            scale_factors = np.frombuffer(scales, np.float32) * batch[
                "weight"
            ].to_numpy().repeat(n_passages)
            first_halves = concat_ranges(
                lengths_to_offsets(n_passages + 1)[:-1], n_passages
            )
            vectors = _sum_term_vectors(vectors_broadcast.value, halves)
            vectors = (
                vectors[first_halves] + vectors[first_halves + 1]
            ) * scale_factors[:, np.newaxis]
            yield Passages(
                halves, first_halves, lengths_to_offsets(n_passages)
            ), scale_factors, vectors

    shard_key = F.xxhash64(*rows.columns)
    total = sum_over_shards(
        rows,
        shard_key,
        n_shards,
        lambda batches: aggregate_fn(project_batches(batches), shape),
        shape,
    )
    vectors_broadcast.destroy()
    return total


def _sum_projections_by_term(
    images: _Projections, shape: tuple[int, ...]
) -> np.ndarray:
    """For each term, sum the projections of the passages containing it, weighted by scale factor."""
    totals = np.zeros(shape, np.float32)
    for passages, scale_factors, vectors in images:
        vectors *= scale_factors[:, np.newaxis]
        half_vectors = np.zeros((len(passages.halves), shape[1]), np.float32)
        half_vectors[passages.first_halves] = vectors
        half_vectors[passages.first_halves + 1] += vectors
        terms, counts, half_indices = group_columns_by_value(passages.halves.T)
        totals[terms] += sum_row_groups(half_vectors, half_indices, counts)
    return totals


def _gram_matrix(images: _Projections, shape: tuple[int, ...]) -> np.ndarray:
    return sum((vectors.T @ vectors for _, _, vectors in images), np.zeros(shape))


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, computed from the small Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh((matrix.T @ matrix).astype(np.float64))
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    return matrix @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ).astype(np.float32)


def _sum_term_vectors(table: np.ndarray, terms: np.ndarray) -> np.ndarray:
    total = np.empty((len(terms), table.shape[1]), np.float32)
    chunk_size = max(CACHE_BLOCK_BYTES // (terms.shape[1] * table.strides[0]), 1)
    for start in range(0, len(terms), chunk_size):
        chunk = slice(start, start + chunk_size)
        table.take(terms[chunk].T, axis=0).sum(axis=0, out=total[chunk])
    return total
