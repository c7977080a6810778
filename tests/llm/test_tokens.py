"""Tests for tokenization, packing and the token store against per-text tokenizer library output."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.brute_force import WORD_BPE_PATH, decode_token_ids, expected_token_ids
from tillbook.llm import perfect_hash, tokenizing
from tillbook.llm.packing import (
    assemble_sequences,
    karmarkar_karp_partition,
    assign_windows,
    pack_documents,
)
from tillbook.llm.token_store import TokenStore, write_token_store
from tillbook.llm.tokenizing import encode_documents, get_tokenizer_path


def assert_matches_reference_tokenizer(
    texts: list[str], tokenizer_path: str = WORD_BPE_PATH
) -> None:
    ids, counts = encode_documents(pa.array(texts, pa.string()), tokenizer_path, 2)
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [expected_token_ids(text, tokenizer_path) for text in texts]


def generate_sample_texts(count: int) -> list[str | None]:
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(3, 1)) + 1 for _ in range(count)]
    return [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_prose(rng, length) for length in [*lengths, 20_000]),
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=255)), min_size=1, max_size=5
    )
)
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_matches_reference_tokenizer(texts)


def test_encoding_matches_reference_for_all_latin_1_pairs():
    characters = list(map(chr, range(256)))
    assert_matches_reference_tokenizer(
        [" ".join(a + b for b in characters) for a in characters]
    )


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 500)
    monkeypatch.setattr(tokenizing, "_CACHE_BITS", 4)
    tokenizing._get_encoder.cache_clear()
    try:
        for text in generate_sample_texts(40):
            assert_matches_reference_tokenizer([text or ""])
    finally:
        tokenizing._get_encoder.cache_clear()


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts():
    texts = [text or "" for text in generate_sample_texts(5)]
    assert_matches_reference_tokenizer(texts, get_tokenizer_path("byte_bpe_50k.json"))


def test_karmarkar_karp_matches_known_partitions():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(karmarkar_karp_partition(lengths, 2), lengths)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(karmarkar_karp_partition(lengths, 3), lengths)) == [
        8,
        11,
        11,
    ]


def test_adds_windows_until_none_exceeds_capacity():
    lengths = np.array([8, 7, 6, 5, 4])
    assert assign_windows(lengths, 16, np.inf).max() + 1 == 2
    assert assign_windows(lengths, 15, np.inf).max() + 1 == 3
    assert assign_windows(lengths, 15, 0) is None


def validate_packed_sequences(segments: list, capacity: int) -> tuple[Counter, float]:
    """Assert that sequences have no gaps and fit within capacity.

    Return the token counts keyed by document and position, and the padding ratio.
    """
    sequence_lengths = defaultdict(int)
    tokens = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        assert segment.length == len(decode_token_ids(segment.ids)) > 0
        sequence_lengths[segment.sequence_id] += segment.length
        indexed_tokens = enumerate(decode_token_ids(segment.ids), segment.start)
        tokens.update(
            (segment.doc_id, segment.doc_tokens, *token) for token in indexed_tokens
        )
    assert max(sequence_lengths.values()) <= capacity
    return tokens, 1 - sum(sequence_lengths.values()) / (
        capacity * len(sequence_lengths)
    )


def expected_tokens(rows: list[tuple]) -> Counter:
    encoded = [(doc_id, expected_token_ids(text)) for doc_id, text in rows]
    return Counter(
        (key, len(ids), *token) for key, ids in encoded for token in enumerate(ids)
    )


def test_packs_every_token_once_regardless_of_partitioning(spark):
    rows = [
        *enumerate(generate_sample_texts(600)),
        (None, "no id"),
        (3, "one"),
        (3, "another text"),
    ]
    docs = corpus.add_conflicting_columns(
        corpus.frame(spark, rows), "start", "group", "ids", "offset"
    )
    options = {"capacity": 256, "group_docs": 300}
    segments = pack_documents(docs, WORD_BPE_PATH, **options).collect()
    tokens, padding_ratio = validate_packed_sequences(segments, 256)
    assert tokens == expected_tokens(rows)
    assert padding_ratio < 0.02
    repartitioned_segments = pack_documents(
        docs.repartition(5), WORD_BPE_PATH, **options
    ).collect()
    assert Counter(repartitioned_segments) == Counter(segments)


def test_duplicate_rows_are_distributed_across_groups(spark):
    docs = spark.range(800, numPartitions=16).selectExpr(
        "NULL AS doc_id", "'a b c' AS text"
    )
    segments = pack_documents(docs, WORD_BPE_PATH, capacity=64, group_docs=50).collect()
    assert validate_packed_sequences(segments, 64)[0] == expected_tokens(
        [(None, "a b c")] * 800
    )
    assert (
        max(Counter(segment.sequence_id >> 32 for segment in segments).values()) <= 250
    )


def test_splits_documents_just_over_half_capacity_to_limit_padding(spark):
    rows = list(enumerate(["a " * 135] * 400))
    segments = pack_documents(
        corpus.frame(spark, rows), WORD_BPE_PATH, capacity=256
    ).collect()
    tokens, padding_ratio = validate_packed_sequences(segments, 256)
    assert tokens == expected_tokens(rows)
    assert padding_ratio < 0.02


@pytest.mark.parametrize(
    ("texts", "padding"), [(["a b", "c d e f"], 0), (["a b", "c d e"], 9)]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, texts, padding):
    segments = pack_documents(
        corpus.create_docs_df(spark, texts), WORD_BPE_PATH, capacity=16
    )
    [sequence] = assemble_sequences(segments, capacity=16, pad_id=7).collect()
    assert (
        decode_token_ids(sequence.ids)
        == expected_token_ids(texts[0]) + expected_token_ids(texts[1]) + [7] * padding
    )
    assert sequence.doc_offsets == [0, 3]


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(corpus.create_docs_df(spark, []), WORD_BPE_PATH).collect() == []
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 100, 20_000])
def test_hash_is_perfect_and_minimal(count):
    keys = np.arange(count, dtype=np.uint64) * np.uint64(1 << 40)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.get_buckets(keys, count)]
    assert sorted(perfect_hash.get_slots(keys, pilots, count)) == list(range(count))


def test_token_store_round_trip(spark, tmp_path):
    texts = generate_sample_texts(300)
    doc_ids = [
        -(2**63),
        2**63 - 1,
        *random.Random(2).sample(range(-999, 999, 2), len(texts) - 2),
    ]
    texts_by_id = dict(zip(doc_ids, texts))
    extra_rows = [(None, "no key"), (doc_ids[3], texts[3]), (doc_ids[3], "sorts later")]
    docs = corpus.add_conflicting_columns(
        corpus.frame(spark, [*extra_rows, *texts_by_id.items()]), "shard", "part"
    )
    location = str(tmp_path / "a store")
    write_token_store(docs, location, WORD_BPE_PATH, shard_docs=70, index_part_docs=100)

    store = TokenStore.open(location)
    expected, token_stream = [], []
    for doc_id in sorted(texts_by_id):
        ids = expected_token_ids(texts_by_id[doc_id])
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids
        assert store.get(doc_id).tolist() == ids
    rows = store.read(store.keys(spark)).collect()
    assert sorted((*row[:3], decode_token_ids(row.ids)) for row in rows) == expected

    shards = sorted(
        (tmp_path / "a store/ids").glob("*.bin"), key=lambda path: int(path.stem)
    )
    assert len(shards) == 5
    assert (
        np.concatenate([np.fromfile(path, "<u2") for path in shards]).tolist()
        == token_stream
    )

    assert all(store.get(missing_id) is None for missing_id in range(0, 400, 2))
    lookup_df = corpus.frame(
        spark, [(doc_ids[4], ""), (doc_ids[4], ""), (0, ""), (None, "")]
    )
    assert [decode_token_ids(row.ids) for row in store.read(lookup_df).collect()] == [
        expected_token_ids(texts[4])
    ] * 2


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    location = (tmp_path / "store").as_uri()
    store = write_token_store(corpus.create_docs_df(spark, []), location, WORD_BPE_PATH)
    assert store.get(1) is None
    assert store.read(store.keys(spark).union(spark.range(2))).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            corpus.create_docs_df(spark, ["text"]), location, WORD_BPE_PATH
        )
