"""Train a hashed maximum-entropy language model on a whole corpus, and score texts with it."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    segment_sums,
    value_counts,
)
from tillbook.llm.maxent import SHARED_OUTPUTS, MaxEnt, tokenize, trigrams
from tillbook.llm.selection import collect_most_frequent
from tillbook.llm.softmax_tree import BRANCHING_FACTOR
from tillbook.llm.tasks import (
    Batches,
    Columns,
    add_text_columns,
    coalesce_arrays,
    select_id_and_text,
    map_cogroups,
    map_groups,
    map_partitions,
    sum_over_shards,
    compute_task_count,
    slice_text_batches,
)
from tillbook.session import materialize

SMOOTHING = 0.5
_COUNT_BATCH_SIZE = 1 << 22
_GROUP_SLICES = 8
_TRIGRAM_COLUMNS = ("token", "last", "skipped")
_TRIGRAM_FIELDS = ", ".join(f"{name} bigint" for name in _TRIGRAM_COLUMNS)
_GROUP_MODEL_SCHEMA = "group bigint, tokens binary, counts binary, weights binary"
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, evidence double, lift double, "
    f"rare array<struct<{_TRIGRAM_FIELDS}>>"
)
# Rare-token terms are summed in fixed point so that scores do not depend on summation order.
_FIXED_POINT_SCALE = 2.0**36


@dataclass(frozen=True)
class LanguageModel:
    """Exact token counts, plus a model of how a token's context changes its probability.

    Tokens are whitespace-separated words with ASCII letters lowercased, plus one end token per
    text. They are identified by a 64-bit hash.

    Attributes:
        frequent: Counts of a bounded number of the most frequent tokens, broadcast to tasks.
        maxent: Predicts each frequent token directly, and the group of any other token.
        rare: The tokens, counts and model weights of each rare-token group. It grows with the
            corpus, so it is never collected to the driver.
        group_tokens: Approximate number of rare-token occurrences a task holds at once.
    """

    frequent: pd.Series
    train_tokens: int
    distinct_tokens: int
    maxent: MaxEnt
    rare: DataFrame
    group_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        hash_bits: int = 18,
        steps: int = 3,
        shard_tokens: int = 3_000_000,
        max_frequent: int = 500_000,
        group_tokens: int = 500_000,
    ) -> "LanguageModel":
        """Train on every token of every row.

        Documents are hash-partitioned into ``steps`` splits, processed in sequence. Within a split,
        shards of about ``shard_tokens`` tokens train in parallel from the current weights, and
        their updates are averaged. The shard count is capped at the number of shuffle partitions;
        beyond that, shards get larger.

        Tokens outside the top ``max_frequent`` are hashed into groups of up to about
        ``group_tokens`` occurrences, and each group trains a model over its own tokens.

        A null or empty text counts as one end token, and duplicate rows count once per copy. If
        the input is empty, every token is unknown.
        """
        docs = select_id_and_text(docs)
        counts = materialize(
            map_partitions(
                docs.select("text"), _count_tokens, "token bigint, count bigint"
            )
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )
        top_tokens = collect_most_frequent(counts, max_frequent)
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        frequent = pd.Series(
            top_tokens["count"].to_numpy(),
            top_tokens["token"].to_numpy().view(np.uint64),
        )

        n_groups = SHARED_OUTPUTS
        group_counts, group_vocab_sizes = _count_rare_tokens(counts, frequent, n_groups)
        if group_counts.max() > group_tokens:
            n_groups <<= math.ceil(math.log2(group_counts.max() / group_tokens))
            group_counts, group_vocab_sizes = _count_rare_tokens(
                counts, frequent, n_groups
            )
        n_tokens = int(group_counts.sum() + frequent.sum())
        vocab_size = int(group_vocab_sizes.sum()) + len(frequent)

        # Each group also reserves probability mass for one unseen token.
        maxent = MaxEnt.unigram(
            frequent + SMOOTHING,
            group_counts + SMOOTHING * (group_vocab_sizes + 1),
            hash_bits,
        )
        group_models = materialize(
            _train_groups(
                maxent, docs if group_counts.any() else docs.limit(0), hash_bits
            )
        )

        n_shards = compute_task_count(docs.sparkSession, n_tokens / steps, shard_tokens)
        for step in range(steps if n_shards else 0):
            maxent = _train(
                maxent, docs.where(f"pmod(hash(doc_id), {steps}) = {step}"), n_shards
            )
        return cls(frequent, n_tokens, vocab_size, maxent, group_models, group_tokens)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row independently, even if its ``doc_id`` is null or duplicated.

        Only tokens outside ``frequent`` are shuffled, along with their context, to be cogrouped
        with their group's counts and weights. Other columns are ignored.

        Returns:
            ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
            ``base_score``, the log10 probability from smoothed counts alone; and ``score``, the
            log10 probability under the full model.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, self.maxent)
        )

        def compute_partial_scores(texts: pa.Array) -> Columns:
            frequent, maxent = model_broadcast.value
            tokens = tokenize(texts)
            vocab_indices = frequent.index.get_indexer(tokens.hashes)
            is_rare = vocab_indices < 0
            n_rare = segment_sums(is_rare, tokens.bounds)
            evidence = np.log10(
                1 + frequent.to_numpy()[vocab_indices[~is_rare]] / SMOOTHING
            )
            ngrams = trigrams(tokens)
            rare_ngrams = pa.StructArray.from_arrays(
                list(ngrams[:, is_rare].view(np.int64)), _TRIGRAM_COLUMNS
            )
            return {
                "n_tokens": tokens.counts,
                "n_known": tokens.counts - n_rare,
                "evidence": segment_sums(
                    evidence, lengths_to_offsets(tokens.counts - n_rare)
                ),
                "lift": segment_sums(maxent.trigram_lifts(ngrams), tokens.bounds),
                "rare": to_list_array(rare_ngrams, lengths_to_offsets(n_rare)),
            }

        partial_scores = materialize(
            add_text_columns(
                select_id_and_text(docs),
                compute_partial_scores,
                _PARTIAL_SCORE_SCHEMA,
                F.col("text"),
            )
            .drop("text")
            .withColumn("row", F.monotonically_increasing_id())
        )
        rare_scores = self._score_rare(partial_scores.selectExpr("row", "inline(rare)"))
        evidence = (
            F.col("evidence") + F.zeroifnull("rare_evidence") / _FIXED_POINT_SCALE
        )
        base_score = evidence + F.col("n_tokens") * self._log10_unseen(1)
        lift = F.col("lift") + F.zeroifnull("rare_lift") / _FIXED_POINT_SCALE
        score = (
            evidence + F.col("n_tokens") * self._log10_unseen(self.maxent.groups) + lift
        )
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
        )

    def _score_rare(self, ngrams: DataFrame) -> DataFrame:
        """Score rare tokens with their group models and sum the results per ``row``.

        Skewed groups are salted, and the group's model is replicated for each salt value.
        """
        ngrams = ngrams.withColumn("group", _token_group(self.maxent.groups))
        n_salts = F.ceil(F.count("*") / self.group_tokens).alias("pieces")
        salt_counts = F.broadcast(materialize(ngrams.groupBy("group").agg(n_salts)))
        salt = F.pmod(F.xxhash64("row", *_TRIGRAM_COLUMNS), "pieces")
        all_salts = F.expr("explode(sequence(0, pieces - 1))")
        token_scores = map_cogroups(
            ngrams.join(salt_counts, "group").withColumn("piece", salt).drop("pieces"),
            self.rare.join(salt_counts, "group").withColumn("piece", all_salts),
            ["group", "piece"],
            _score_group,
            "row bigint, count bigint, lift double",
        )

        def sum_fixed_point(term: Column) -> Column:
            return F.sum(
                F.rint(term * _FIXED_POINT_SCALE).cast("bigint").cast("decimal(18,0)")
            )

        return token_scores.groupBy("row").agg(
            F.count_if(F.col("count") > 0).alias("n_rare"),
            sum_fixed_point(F.log10(1 + F.col("count") / SMOOTHING))
            .cast("double")
            .alias("rare_evidence"),
            sum_fixed_point(F.col("lift")).cast("double").alias("rare_lift"),
        )

    def _log10_unseen(self, n_unseen_types: int) -> float:
        """Return the unigram log10 probability of one of ``n_unseen_types`` unseen token types."""
        smoothed_total = self.train_tokens + SMOOTHING * (
            self.distinct_tokens + n_unseen_types
        )
        return math.log10(SMOOTHING / smoothed_total)


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    hash_arrays = (
        tokenize(batch["text"]).hashes.view(np.int64)
        for batch in slice_text_batches(batches)
    )
    for hashes in coalesce_arrays(hash_arrays, _COUNT_BATCH_SIZE):
        yield dict(zip(("token", "count"), value_counts(hashes)))


def _train(maxent: MaxEnt, docs: DataFrame, n_shards: int) -> MaxEnt:
    model_broadcast = docs.sparkSession.sparkContext.broadcast(maxent)

    def train_shard(batches: Batches) -> np.ndarray:
        token_batches = (
            tokenize(batch["text"]) for batch in slice_text_batches(batches)
        )
        return model_broadcast.value.learn(map(trigrams, token_batches))

    shape = (len(maxent.weights), BRANCHING_FACTOR + 1)
    updates = sum_over_shards(
        docs, F.xxhash64("doc_id", "text"), n_shards, train_shard, shape
    )
    model_broadcast.destroy()
    return maxent.updated(updates)


def _token_group(n_groups: int) -> Column:
    return F.col("token").bitwiseAND(n_groups - 1)


def _count_rare_tokens(
    counts: DataFrame, frequent: pd.Series, n_groups: int
) -> np.ndarray:
    """Return the total and distinct counts of tokens outside ``frequent`` for each group."""
    rare_counts = (
        counts.where(F.col("count") < int(frequent.min())) if len(frequent) else counts
    )
    group_stats = (
        rare_counts.groupBy(_token_group(n_groups))
        .agg(F.sum("count"), F.count("*"))
        .toArrow()
    )
    group_ids, *columns = (column.to_numpy() for column in group_stats.columns)
    totals = np.zeros((2, n_groups), np.int64)
    totals[:, group_ids] = columns
    return totals


def _train_groups(maxent: MaxEnt, docs: DataFrame, max_bits: int) -> DataFrame:
    """Train one model for each group of tokens outside the vocabulary of ``maxent``."""
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(maxent.known)

    def extract_rare_trigrams(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            ngrams = trigrams(tokenize(batch["text"]))
            is_rare = vocab_broadcast.value.get_indexer(ngrams[0]) < 0
            yield dict(zip(_TRIGRAM_COLUMNS, ngrams[:, is_rare].view(np.int64)))

    def train_group(group: pa.Table) -> Columns:
        ngrams = _extract_trigrams(group)
        # Sort so that the weights do not depend on input row order.
        ngrams = ngrams[:, np.lexsort(ngrams)]
        tokens, counts = value_counts(ngrams[0])
        hash_bits = min(max(len(group).bit_length() - 4, 8), max_bits)
        model = _build_group_model(
            tokens, counts, np.zeros(BRANCHING_FACTOR << hash_bits, np.float32)
        )
        n_slices = min(len(group), _GROUP_SLICES)
        model = model.updated(
            model.learn(ngrams[:, offset::n_slices] for offset in range(n_slices))
        )
        return {
            "group": group["group"][:1],
            "tokens": [tokens.tobytes()],
            "counts": [counts.tobytes()],
            "weights": [model.weights.tobytes()],
        }

    rare_ngrams = map_partitions(
        docs.select("text"), extract_rare_trigrams, _TRIGRAM_FIELDS
    )
    rare_ngrams = rare_ngrams.withColumn("group", _token_group(maxent.groups))
    return map_groups(rare_ngrams, ["group"], train_group, _GROUP_MODEL_SCHEMA)


def _score_group(uses: pa.Table, stored: pa.Table) -> Columns:
    """Return the training count and within-group log10 lift of each token occurrence in a group."""
    if not len(stored):
        zeros = np.zeros(len(uses), np.int64)
        return {"row": uses["row"], "count": zeros, "lift": zeros}
    [model_row] = stored.to_pylist()
    tokens = np.frombuffer(model_row["tokens"], np.uint64)
    counts = np.frombuffer(model_row["counts"], np.int64)
    model = _build_group_model(
        tokens, counts, np.frombuffer(model_row["weights"], np.float32)
    )
    ngrams = _extract_trigrams(uses)
    vocab_indices = model.known.get_indexer(ngrams[0])
    return {
        "row": uses["row"],
        "count": np.where(vocab_indices < 0, 0, counts[vocab_indices]),
        "lift": model.trigram_lifts(ngrams),
    }


def _build_group_model(
    tokens: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> MaxEnt:
    smoothed_counts = pd.Series(counts + SMOOTHING, tokens)
    return MaxEnt.of_group(
        smoothed_counts, SMOOTHING, weights.reshape(-1, BRANCHING_FACTOR)
    )


def _extract_trigrams(table: pa.Table) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in _TRIGRAM_COLUMNS]).view(
        np.uint64
    )
