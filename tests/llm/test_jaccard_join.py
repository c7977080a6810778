"""Tests for the Jaccard join and connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tillbook.llm import jaccard_join, prefixes
from tillbook.llm.components import connected_components
from tillbook.llm.jaccard_join import JaccardJoin, drop_near_duplicates


def get_shingles(text: str | None, width: int) -> frozenset:
    words = corpus.split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    shingle_sets: list[frozenset], percent: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def compute_component_labels(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate exact and near-threshold duplicates, a chain of edits, and texts sharing a passage."""
    rng = random.Random(3)
    base = corpus.generate_prose(rng, 120)
    passage = corpus.generate_prose(rng, 60)
    chain = [corpus.generate_prose(rng, 90)]
    for _ in range(25):
        chain.append(corpus.replace_random_words(rng, chain[-1], 1))
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *["ONE", "two\nWORDS", "É", "é"],
        *[base] * 150,
        *(
            corpus.replace_random_words(rng, base, rng.randint(1, 4))
            for _ in range(200)
        ),
        *(" ".join(base.split()[: rng.randint(60, 119)]) for _ in range(20)),
        *(
            f"{corpus.generate_prose(rng, rng.randint(1, 12))} {passage}"
            for _ in range(60)
        ),
        *chain,
        *(corpus.generate_prose(rng, rng.randint(1, 200)) for _ in range(40)),
        long_text := corpus.generate_prose(rng, 20_000),
        corpus.replace_random_words(rng, long_text, 200),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 50, 67, 75, 80, 85, 100])
def test_similar_sets_share_signature_regardless_of_shingle_frequencies(percent):
    rng = random.Random(percent)
    for _ in range(30):
        base = rng.sample(corpus.WORDS[:60], rng.randint(1, 40))
        texts = [
            " ".join(rng.sample(base, max(len(base) - rng.randint(0, 4), 1)))
            + "".join(
                f" {word}" for word in rng.sample(corpus.WORDS[:60], rng.randint(0, 4))
            )
            for _ in range(25)
        ]
        shingle_sets = prefixes.build_shingle_sets(pa.array(texts), 1)
        unique_hashes = np.unique(shingle_sets.hashes)
        counts = rng.choices(
            rng.sample([1, 5, 20, 100, 300, 9000], 3), k=len(unique_hashes)
        )
        profiles = prefixes.profile_shingle_sets(
            shingle_sets,
            prefixes.get_frequency_classes(unique_hashes, np.array(counts)),
            percent,
        )
        signatures = list(map(set, profiles["signatures"].to_pylist()))
        for a, b in find_similar_pairs(
            [get_shingles(text, 1) for text in texts], percent
        ):
            assert signatures[a] & signatures[b]


def test_components_are_exact_with_salted_joins_and_small_tiles(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 40)
    texts = generate_near_duplicate_texts()
    shingle_sets = [get_shingles(text, 4) for text in texts]
    labels = compute_component_labels(len(texts), find_similar_pairs(shingle_sets, 85))
    docs = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, texts), "size", "signature", "component"
    )
    actual = JaccardJoin.of(docs, shingle_words=4, percent=85).components().collect()
    assert sorted(actual) == list(
        zip(range(len(texts)), map(len, shingle_sets), labels)
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicate_texts()
    shingle_sets = [get_shingles(text, 5) for text in texts]
    representative_ids = set(map(shingle_sets.index, shingle_sets))
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in find_similar_pairs(shingle_sets, 80)
        if {a, b} <= representative_ids
    ]
    join = JaccardJoin.of(corpus.create_docs_df(spark, texts), max_frequent=150)
    assert sorted(join.links().collect()) == expected


def test_keeps_one_document_per_duplicate_group(spark):
    words = corpus.WORDS[:24]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20])),
        (3, " ".join(words[5:])),
        *[(4, "sent twice"), (4, "sent again")] * 2,
        *[(5, "first text"), (6, "second text"), (7, "first text"), (7, "second text")],
        *[(8, None), (9, ""), (None, "first text"), (None, "first text")],
    ]
    docs = corpus.add_conflicting_columns(
        corpus.frame(spark, rows), "component_id", "count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # Document 2 has exactly 80% of document 1's shingles, and document 3 has 75%.
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 3, 4, 5, 8, 9, None, None]
    )
    assert [row.text for row in rows if row.doc_id == 4] == ["sent again"]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin.of(corpus.create_docs_df(spark, [])).components().collect() == []


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(70, 100)), (100, 100)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(71, 100), 70)
    assert dict(components_df.collect()) == expected
