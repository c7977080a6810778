"""Pack documents into training sequences by Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tillbook.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_groups,
    map_partitions,
    slice_text_batches,
)
from tillbook.llm.tokenizing import TOKEN_ID_DTYPE, encode_documents

_PIECE_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"
_PACKED_PIECE_SCHEMA = (
    f"{_PIECE_SCHEMA}, length bigint, sequence_id bigint, offset bigint"
)
_GROUP_TEXT_BYTES = 16 << 20
_MIN_SPLIT_TOKENS = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 4096,
    end_id: int = 2,
    max_padding: float = 0.01,
    group_docs: int = 2048,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence of at most ``capacity`` tokens.

    Each document is tokenized, terminated with ``end_id`` and split every ``capacity`` tokens. The
    pieces are hash-partitioned into groups of about ``group_docs`` documents, regardless of source
    or duplicate count, and each group is packed into sequences of near-equal length. Pieces are
    split further only if a group would otherwise exceed the minimum number of sequences for its
    tokens by a fraction greater than ``max_padding``.

    A null or empty text yields only the end id. A null ``doc_id`` is preserved, duplicate rows are
    each packed, other columns are ignored, and empty input yields empty output. Ties are broken by
    ``doc_id``, so the result is independent of the input partitioning unless one id has more rows
    than a group holds. In that case the hash is salted with the partition id to spread duplicates.

    Returns:
        One row per piece: ``doc_id``; ``start``, its token offset in the document; ``doc_tokens``;
        ``ids``, as little-endian unsigned 32-bit integers; ``length``; ``sequence_id``, unique but
        not consecutive; and ``offset``, contiguous from 0 within the sequence.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    docs = select_id_and_text(docs)

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            ids, doc_tokens = encode_documents(batch["text"], tokenizer_path, end_id)
            doc_indices, start, length = _split_runs(doc_tokens, capacity)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": start,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, lengths_to_offsets(length)),
            }

    pieces = map_partitions(docs, tokenize, _PIECE_SCHEMA).withColumn(
        "group", _group(docs, group_docs)
    )
    return map_groups(
        pieces,
        ["group"],
        lambda rows: _pack_group(rows, capacity, max_padding),
        _PACKED_PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``ids``, ``n_tokens``, ``doc_offsets``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("doc_offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded_bytes = (
        F.expr(f"int(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
        * TOKEN_ID_DTYPE.itemsize
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.withColumn("ids", F.rpad("ids", padded_bytes, padding))


def karmarkar_karp_partition(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign each item to one of at most ``num_windows`` windows of near-equal total length.

    Each item starts as its own partial partition. The two partitions with the greatest imbalance
    are repeatedly merged, pairing the smallest windows of one with the largest of the other, until
    one remains. A partition stores only its non-empty windows, each packed into an integer with
    the window's sum in the high bits (for sorting) and its representative item in the low bits.
    """
    item_bits = len(lengths).bit_length()
    item_mask = (1 << item_bits) - 1
    parents = np.arange(len(lengths))
    heap = [
        (-size, item, [size << item_bits | item])
        for item, size in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, merged = heapq.heappop(heap)
        other = heap[0][2]
        # The largest windows pair with empty ones, so only the smallest few need to be combined.
        overlap = max(len(merged) + len(other) - num_windows, 0)
        for i, window in enumerate(reversed(other[:overlap])):
            parents[window & item_mask] = merged[i] & item_mask
            merged[i] += window & ~item_mask
        merged += other[overlap:]
        merged.sort()
        min_sum = merged[0] >> item_bits if len(merged) == num_windows else 0
        heapq.heapreplace(
            heap, (min_sum - (merged[-1] >> item_bits), tiebreaker, merged)
        )

    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def assign_windows(
    lengths: np.ndarray, capacity: int, max_padding: float
) -> np.ndarray | None:
    """Return each item's window index, adding windows until none exceeds ``capacity``.

    Returns None if the extra windows would exceed a ``max_padding`` fraction of the minimum count.
    """
    num_windows = min_windows = math.ceil(lengths.sum() / capacity)
    max_windows = math.ceil(
        min(lengths.sum() / capacity * (1 + max_padding), len(lengths))
    )
    while True:
        window_ids = karmarkar_karp_partition(lengths, num_windows)
        if np.bincount(window_ids, lengths).max() <= capacity:
            return window_ids
        if num_windows >= max_windows:
            return None
        num_windows = min(2 * num_windows - min_windows + 1, max_windows)


def _group(docs: DataFrame, group_docs: int) -> Column:
    """Build the expression that hashes each piece of ``docs`` to a packing group."""
    num_rows, text_bytes, max_rows_per_id = (
        docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes"))
        .agg(*map(F.zeroifnull, (F.sum("rows"), F.sum("bytes"), F.max("rows"))))
        .first()
    )
    num_groups = max(
        1, math.ceil(num_rows / group_docs), text_bytes // _GROUP_TEXT_BYTES
    )
    salt = [F.spark_partition_id()] if max_rows_per_id > num_rows / num_groups else []
    return F.pmod(
        F.xxhash64("doc_id", "start", F.crc32("ids"), *salt), F.lit(num_groups)
    )


def _pack_group(group: pa.Table, capacity: int, max_padding: float) -> Columns:
    group = group.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids")])
    ids = np.frombuffer(b"".join(group["ids"].to_pylist()), TOKEN_ID_DTYPE)
    sizes = (
        pc.binary_length(group["ids"]).to_numpy().astype(np.int64)
        // TOKEN_ID_DTYPE.itemsize
    )

    max_length, window_ids = capacity, None
    while window_ids is None:
        row_indices, start, length = _split_runs(sizes, max_length)
        window_ids = assign_windows(
            length, capacity, max_padding if max_length > _MIN_SPLIT_TOKENS else np.inf
        )
        max_length //= 2

    order = np.argsort(window_ids, kind="stable")
    group_offsets = lengths_to_offsets(length[order])[:-1]
    offset = np.empty_like(group_offsets)
    offset[order] = (
        group_offsets
        - group_offsets[np.searchsorted(window_ids[order], window_ids[order])]
    )
    return {
        "doc_id": group["doc_id"].take(row_indices),
        "start": group["start"].to_numpy()[row_indices] + start,
        "doc_tokens": group["doc_tokens"].take(row_indices),
        "ids": to_binary_array(ids, lengths_to_offsets(length)),
        "length": length,
        "sequence_id": (group["group"][0].as_py() << 32) + window_ids,
        "offset": offset,
    }


def _split_runs(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs every ``max_length`` tokens and return each piece's run, start and length."""
    piece_counts = -(-sizes // max_length)
    run_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    start = concat_ranges(0, piece_counts) * max_length
    return run_indices, start, np.minimum(sizes[run_indices] - start, max_length)
