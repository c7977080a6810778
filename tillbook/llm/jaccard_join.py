"""An exact Jaccard self-join of documents on their word shingles.

Documents with identical shingle sets are deduplicated to one representative. Representatives are
indexed by token-combination prefixes (see ``prefixes``). Pairs that share a signature must pass a
size filter and a parity filter, neither of which has false negatives, and are then verified
against their texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import prefixes
from tillbook.llm.arrays import segment_sums, value_counts
from tillbook.llm.components import connected_components
from tillbook.llm.selection import (
    filter_by_keys,
    collect_most_frequent,
    materialize_by_row_count,
)
from tillbook.llm.tasks import (
    Batches,
    Columns,
    add_text_columns,
    coalesce_arrays,
    select_id_and_text,
    map_partitions,
    slice_text_batches,
    sanitize_text,
)
from tillbook.operators.joins import join_lookup
from tillbook.session import materialize

_COUNT_BATCH_SIZE = 1 << 21
_MIN_FREQUENT_COUNT = 4
_TILE_SETS = 2048
_CHEAP_WORK_PER_ENTRY = 64
# Run another pruning round only if the last one left at most this fraction of the work.
_WORTHWHILE = 0.75

# Hamming distance between the sketches of sets a and b. The wider sketch is XOR-folded to match.
_SKETCH_DISTANCE = " + ".join(
    f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
    for word in range(prefixes.SKETCH_BITS // 64)
)
_WIDE_DISTANCE = """aggregate(sequence(0, width - 1), 0, (bits, word) -> bits + bit_count(
    aggregate(sequence(word, size(words) - 1, width), 0L, (folded, i) -> folded ^ words[i])))"""


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus index for finding similar document pairs (links) and their connected components.

    Two documents are linked if ``100 * intersection >= percent * union`` for their shingle sets.
    Shingles are identified by a 64-bit hash.

    A null or empty text has an empty set and no links. A row with a null ``doc_id`` has no links
    and no component. Rows with the same ``doc_id`` are treated as one document, which has the links
    of all its texts. Other columns are ignored, and empty input produces empty output.

    Attributes:
        members: The ``doc_id``, set ``size`` and ``representative`` of each input row. The
            representative is the smallest id with the same set.
        sketches: The parity ``sketch`` of each representative, plus a wider one for long texts.
        entries: Inverted index rows for each ``signature`` that representatives may share.
    """

    docs: DataFrame
    shingle_words: int
    percent: int
    members: DataFrame
    sketches: DataFrame
    entries: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        percent: int = 80,
        max_frequent: int = 500_000,
    ) -> "JaccardJoin":
        """Index all documents in two passes, without shuffling any text.

        At most ``max_frequent`` frequent shingles are broadcast. The choice of shingles affects
        the number of candidate pairs, but never the resulting links.
        """
        if not 0 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )
        docs = select_id_and_text(docs)
        frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
            _count_frequent_shingles(docs, shingle_words, max_frequent)
        )

        def profile_texts(texts: pa.Array) -> Columns:
            shingle_sets = prefixes.build_shingle_sets(texts, shingle_words)
            return prefixes.profile_shingle_sets(
                shingle_sets, frequent_broadcast.value, percent
            )

        profiled_docs = add_text_columns(
            docs, profile_texts, prefixes.PROFILE_SCHEMA, F.col("text")
        )
        profiles = materialize(profiled_docs.drop("text"))
        n_docs = docs.count()
        duplicate_groups = materialize_by_row_count(
            profiles.where("size > 0 AND doc_id IS NOT NULL")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("representative"), F.count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies"),
            n_docs,
        )
        assigned = join_lookup(
            profiles, duplicate_groups, "fingerprint", "left", duplicate_groups.count()
        ).withColumn(
            "representative",
            F.expr("nvl2(doc_id, coalesce(representative, doc_id), NULL)"),
        )
        representatives = assigned.where("doc_id = representative")
        sketches = representatives.select("doc_id", "size", "sketch", "wide_sketch")
        return cls(
            docs,
            shingle_words,
            percent,
            members=materialize(assigned.select("doc_id", "size", "representative")),
            sketches=materialize_by_row_count(sketches.distinct(), n_docs),
            entries=materialize(_build_signature_index(representatives)),
        )

    def links(self) -> DataFrame:
        """Return all links between representatives: ``doc_a < doc_b``, ``intersection``, ``union``.

        A cluster of near-duplicates can have quadratically many links; ``components`` avoids
        enumerating them.
        """
        singletons = self.entries.withColumn("component", F.col("doc_id"))
        buckets = _find_cross_component_buckets(singletons, singletons.count())
        pairs = self._screen(self._tile_candidates(singletons, buckets))
        return self._verify(pairs, self._texts_of(pairs)).selectExpr(
            "least(doc_a, doc_b) doc_a",
            "greatest(doc_a, doc_b) doc_b",
            "intersection",
            "union",
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component. Each signature's least
        edited set (its pivot) is first compared with the others, which connects most of a
        near-duplicate cluster in linear time. All candidate pairs still in different components
        are then checked too, so no link is missed.
        """
        entries = self.entries
        n_entries = self.entries.count()
        previous_cost = np.inf
        roots = entries.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
        while True:
            candidates, entries = self._pivot_candidates(entries, n_entries)
            pairs = self._screen(candidates, n_entries)
            roots = self._connect(roots, pairs, self._texts_of(pairs))
            labelled_entries = materialize(_with_component(entries, roots, "doc_id"))
            buckets = _find_cross_component_buckets(labelled_entries, n_entries)
            n_entries, cost = buckets.selectExpr(
                "sum(n_all)", "sum(double(n_open) * n_all)"
            ).first()
            if (
                not n_entries
                or cost <= _CHEAP_WORK_PER_ENTRY * n_entries
                or cost > _WORTHWHILE * previous_cost
            ):
                break
            previous_cost = cost
            entries = materialize_by_row_count(
                entries.join(buckets, "signature", "semi"), entries.count()
            )

        if n_entries:
            roots = self._connect_closest_first(
                roots, self._tile_candidates(labelled_entries, buckets)
            )
        roots = self._with_aliases(roots)
        return _with_component(self.members, roots, "representative").selectExpr(
            "doc_id", "bigint(size) AS n_shingles", "component AS component_id"
        )

    def _with_aliases(self, roots: DataFrame) -> DataFrame:
        """Merge the components of different texts that share a ``doc_id``."""
        representative_ranges = self.members.groupBy("doc_id").agg(
            F.min("representative").alias("first"),
            F.max("representative").alias("last"),
        )
        aliased_ids = materialize(representative_ranges.where("first < last"))
        if aliased_ids.isEmpty():
            return roots
        alias_edges = self.members.join(aliased_ids, "doc_id").select(
            "representative", "first"
        )
        return connected_components(roots.union(alias_edges))

    def _pivot_candidates(
        self, entries: DataFrame, size: int
    ) -> tuple[DataFrame, DataFrame]:
        """Pair each set with its signatures' pivots; return the pairs and the non-pivot entries."""
        pivot_key = F.struct(
            "n_private", F.xxhash64("doc_id").alias("draw"), "doc_id", "size", "room"
        )
        pivots = materialize_by_row_count(
            entries.groupBy("signature").agg(F.min(pivot_key).alias("b")), size
        )
        with_pivots = join_lookup(entries, pivots, "signature")
        non_pivots = materialize_by_row_count(
            with_pivots.where(pivot_key != F.col("b")), size
        )
        pairs = (
            non_pivots.select(F.struct("doc_id", "size", "room").alias("a"), "b")
            .where(self._have_room())
            .selectExpr("b.doc_id AS doc_a", "a.doc_id AS doc_b")
        )
        return pairs, non_pivots.drop("b")

    def _tile_candidates(
        self, labelled_entries: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        """Return the cross-component pairs that share a signature and pass both filters.

        Only sets outside a signature's largest component are on the probe side. Large buckets are
        split into tiles to limit skew, which bounds the sets a task sees on either side of the join.
        """
        unresolved = labelled_entries.join(buckets, "signature").join(
            self.sketches, ["doc_id", "size"]
        )
        bucket_members = materialize(
            unresolved.selectExpr(
                "signature",
                "struct(doc_id, size, room, component, sketch, component = main AS is_main) AS set",
                f"int(ceil(n_open / {_TILE_SETS})) AS n_rows",
                f"int(ceil(n_all / {_TILE_SETS})) AS n_columns",
            )
        )
        probes = bucket_members.where("NOT set.is_main").selectExpr(
            "signature",
            "pmod(hash(set.doc_id), n_rows) AS tile_row",
            "explode(sequence(0, n_columns - 1)) AS tile_column",
            "set AS a",
        )
        targets = bucket_members.selectExpr(
            "signature",
            "explode(sequence(0, n_rows - 1)) AS tile_row",
            "pmod(hash(set.doc_id), n_columns) AS tile_column",
            "set AS b",
        )
        return (
            probes.join(targets, ["signature", "tile_row", "tile_column"])
            .where("a.component != b.component AND (b.is_main OR a.doc_id < b.doc_id)")
            .where(self._have_room() & self._may_differ_by(_SKETCH_DISTANCE))
            .selectExpr("a.doc_id AS doc_a", "b.doc_id AS doc_b")
        )

    def _have_room(self) -> Column:
        """Check that ``a`` and ``b`` can overlap enough if this is their first shared signature."""
        min_overlap_sql = f"{self.percent}L * (a.size + b.size)"
        return F.expr(
            f"{100 + self.percent}L * least(a.room, b.room) >= {min_overlap_sql}"
        )

    def _may_differ_by(self, distance_sql: str) -> Column:
        max_distance_sql = f"{100 - self.percent}L * (a.size + b.size)"
        return F.expr(f"{100 + self.percent}L * ({distance_sql}) <= {max_distance_sql}")

    def _screen(self, candidates: DataFrame, max_rows: float = np.inf) -> DataFrame:
        """Deduplicate pairs, filter them on their widest sketches and add the sketch ``distance``."""
        pairs = materialize_by_row_count(candidates.distinct(), max_rows)
        return materialize_by_row_count(
            _join_pair_attributes(pairs, self.sketches)
            .selectExpr(
                "*",
                "least(size(a.wide_sketch), size(b.wide_sketch)) AS width",
                "concat(a.wide_sketch, b.wide_sketch) AS words",
                f"IF(width > 0, {_WIDE_DISTANCE}, {_SKETCH_DISTANCE}) AS distance",
            )
            .where(self._may_differ_by("distance"))
            .select("doc_a", "doc_b", "distance"),
            pairs.count() + self.sketches.count(),
        )

    def _connect_closest_first(
        self, roots: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Verify each component's closest candidate first, then only pairs still unconnected.

        One link is enough to merge two components, so other pairs between them can be skipped.
        """
        pairs = self._screen(candidates)
        texts = self._texts_of(pairs)
        previous_n_pairs = np.inf
        while True:
            with_component_a = _with_component(pairs, roots, "doc_a").withColumnRenamed(
                "component", "own"
            )
            cross_pairs = materialize(
                _with_component(with_component_a, roots, "doc_b").where(
                    "own != component"
                )
            )
            n_pairs, n_components = cross_pairs.selectExpr(
                "count(*)", "count(DISTINCT own)"
            ).first()
            if n_pairs <= 4 * n_components or n_pairs > _WORTHWHILE * previous_n_pairs:
                return self._connect(roots, cross_pairs, texts) if n_pairs else roots
            min_by_distance = F.min(F.struct("distance", "doc_a", "doc_b")).alias(
                "best"
            )
            closest = materialize_by_row_count(
                cross_pairs.groupBy("own").agg(min_by_distance).select("best.*"),
                n_pairs,
            )
            roots = self._connect(roots, closest, texts)
            pairs = cross_pairs.select(pairs.columns).join(
                closest, pairs.columns, "anti"
            )
            previous_n_pairs = n_pairs

    def _connect(
        self, roots: DataFrame, pairs: DataFrame, texts: DataFrame
    ) -> DataFrame:
        links = self._verify(pairs, texts).select("doc_a", "doc_b")
        return connected_components(roots.union(links), roots.count() + pairs.count())

    def _texts_of(self, pairs: DataFrame) -> DataFrame:
        doc_ids = pairs.selectExpr("explode(array(doc_a, doc_b)) AS doc_id")
        return materialize(filter_by_keys(self.docs, doc_ids, "semi").distinct())

    def _verify(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        shingle_words = self.shingle_words

        def compute_overlap(texts_a: pa.Array, texts_b: pa.Array) -> Columns:
            a = prefixes.build_shingle_sets(texts_a, shingle_words)
            b = prefixes.build_shingle_sets(texts_b, shingle_words)
            intersection = segment_sums(
                a.within_texts().isin(b.within_texts()), a.bounds
            )
            return {
                "intersection": intersection,
                "union": a.counts + b.counts - intersection,
            }

        schema = "intersection bigint, union bigint"
        text_pairs = _join_pair_attributes(pairs, texts)
        return (
            add_text_columns(
                text_pairs, compute_overlap, schema, F.col("a.text"), F.col("b.text")
            )
            .where(f"100 * intersection >= {self.percent} * union")
            .select("doc_a", "doc_b", "intersection", "union")
        )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its columns.

    If that id has several rows, the one whose text sorts first is kept, with ties broken by the
    other columns. Rows with a null id are always kept.
    """
    components = JaccardJoin.of(
        docs, shingle_words=shingle_words, percent=percent
    ).components()
    duplicate_ids = materialize(
        components.dropna()
        .groupBy("doc_id", "component_id")
        .count()
        .where("doc_id != component_id OR count > 1")
    )
    unique_docs = filter_by_keys(docs, duplicate_ids.select("doc_id"), "anti")
    repeated_root_ids = duplicate_ids.where("doc_id = component_id").select("doc_id")
    if repeated_root_ids.isEmpty():
        return unique_docs
    first_row = F.min_by(
        F.struct("*"), F.struct(sanitize_text(), F.struct("*").cast("string"))
    )
    deduplicated = (
        filter_by_keys(docs, repeated_root_ids, "semi")
        .groupBy("doc_id")
        .agg(first_row.alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _count_frequent_shingles(
    docs: DataFrame, shingle_words: int, max_frequent: int
) -> pd.Series:
    """Count shingles across all documents. Each task emits only those it saw more than once."""

    def count_repeated_shingles(batches: Batches) -> Iterator[Columns]:
        hash_arrays = (
            prefixes.build_shingle_sets(batch["text"], shingle_words).hashes
            for batch in slice_text_batches(batches)
        )
        for hashes in coalesce_arrays(hash_arrays, _COUNT_BATCH_SIZE):
            shingles, counts = value_counts(hashes.view(np.int64))
            yield {"shingle": shingles[counts > 1], "count": counts[counts > 1]}

    counts = (
        map_partitions(
            docs.select("text"), count_repeated_shingles, "shingle bigint, count bigint"
        )
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= _MIN_FREQUENT_COUNT)
    )
    top_shingles = collect_most_frequent(materialize(counts), max_frequent)
    return prefixes.get_frequency_classes(
        top_shingles["shingle"].to_numpy(), top_shingles["count"].to_numpy()
    )


def _build_signature_index(profiles: DataFrame) -> DataFrame:
    """Build one row per set and signature, dropping single shingles indexed by only one set.

    ``room`` is an upper bound on the overlap with any set that has none of this set's earlier
    single-shingle signatures. Combination signatures can be heavily skewed, so they are salted by
    ``doc_id`` and are not counted here.
    """
    entries = profiles.selectExpr(
        "*", "posexplode(signatures) AS (place, signature)"
    ).selectExpr(
        "signature",
        "doc_id",
        "size",
        "size - least(place, n_singles) AS room",
        "n_private",
        "IF(place < n_singles, NULL, doc_id) AS spread",
    )
    bucket_size = F.count("*").over(Window.partitionBy("signature", "spread"))
    shared_entries = entries.withColumn("sharers", bucket_size).where(
        "sharers > 1 OR spread IS NOT NULL"
    )
    return shared_entries.drop("sharers", "spread")


def _find_cross_component_buckets(labelled_entries: DataFrame, size: int) -> DataFrame:
    """Return the signatures that span several components.

    Each row has the largest component (``main``), the total number of sets (``n_all``) and the
    number outside that component (``n_open``).
    """
    return materialize_by_row_count(
        labelled_entries.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.expr("max(struct(count, component)).component AS main"),
            F.expr("sum(count) AS n_all"),
            F.expr("sum(count) - max(count) AS n_open"),
        )
        .where("n_open > 0"),
        size,
    )


def _with_component(rows: DataFrame, roots: DataFrame, key: str) -> DataFrame:
    joined = join_lookup(rows, roots.toDF(key, "root"), key, "left", roots.count())
    return joined.withColumn("component", F.coalesce("root", key)).drop("root")


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join the ``attributes`` of ``doc_a`` and ``doc_b`` as struct columns ``a`` and ``b``."""
    attributes_a, attributes_b = (
        attributes.selectExpr(f"doc_id doc_{side}", f"struct(*) {side}")
        for side in "ab"
    )
    return join_lookup(pairs, attributes_a, "doc_a").join(attributes_b, "doc_b")
