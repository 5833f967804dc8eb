"""A Katz backoff language model trained on a full corpus and stored in partitioned tables.

N-grams are sharded by the most recent word of their context, so each n-gram is colocated with its
backoff chain. Scoring routes each token to that one shard and returns only per-document sums.
Skew is handled in three ways:

- Ordinary words are range-partitioned by cumulative frequency.
- A hot word, whose count exceeds the target shard size, gets a family of shards, salted by the predicted word.
- A shard still skewed by one very frequent bigram is replicated for scoring; each replica is called a lane.

Tokens are pre-aggregated before the shuffle and packed into compressed columns, one row per text block and shard.
A model is a directory with the tables ``vocabulary``, ``ngrams`` and ``contexts``. No pruning is applied.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from aquifer.llm import katz
from aquifer.llm.arrays import combine_by_key, pack_columns, sum_by_key, unpack_columns
from aquifer.llm.katz import SmoothingParams, NgramTable
from aquifer.llm.tasks import (
    Batches,
    select_id_and_text,
    rebatch_by_size,
    map_batches,
    choose_task_count,
)
from aquifer.llm.vocabulary import (
    BLOCK_BYTES,
    CountHistogram,
    VocabularyIndex,
    Vocabulary,
)
from aquifer.sources.artifacts import read_artifact, writing_artifact
from aquifer.sources.storage import require_empty_dir, write_table

# Each additional order roughly doubles the table and shuffle sizes.
ORDER = 2

MIN_SHARD_TOKENS = 100_000
MAX_SHARD_TOKENS = 2_000_000
SHARDS_PER_TASK = 4

# Maximum number of skewed shards to replicate, largest first. Like sharding, this only affects load balancing.
MAX_SKEWED_SHARDS = 10_000

# Number of tokens per batched lookup in a shard.
LOOKUP_BATCH_TOKENS = 500_000

# Record types that a scoring task receives, in the order it must process them.
COUNTS, CONTEXTS, TOKENS, DOCUMENTS = range(4)

PACKED_COUNT_SCHEMA = pa.schema({"shard": pa.int64(), "packed": pa.binary()})
NGRAM_SCHEMA = pa.schema(
    [*PACKED_COUNT_SCHEMA, ("n_tokens", pa.int64()), ("spectra", pa.list_(pa.int64()))]
)
CONTEXT_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "n_shards": pa.int64(),
        "order": pa.int64(),
        "packed": pa.binary(),
    }
)
SCORING_INPUT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("shard", "lane", "kind", "order"), pa.int64()),
        "packed": pa.binary(),
        "doc_ids": pa.binary(),
    }
)
SCORE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "n_tokens", "n_known"), pa.int64()),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Sharding:
    """Assigns n-grams to shards. ``lanes`` maps each skewed shard to its number of scoring replicas."""

    frequencies: CountHistogram
    shard_tokens: int
    lanes: dict[int, int] = field(default_factory=dict)

    @property
    def n_shards(self) -> int:
        return int(self.of(np.full((2, 1), self.frequencies.n_words))[0]) + 1

    @property
    def n_salted(self) -> int:
        """The number of salted shards, which have the lowest shard ids."""
        return int(self._first_of_family[-1])

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        offsets = self._first_of_family
        prev_words = ngrams[0]
        cumulative_tokens = self.frequencies.tokens_before(
            prev_words
        ) - self.frequencies.tokens_before(np.array(len(offsets) - 1))
        shards = offsets[-1] + cumulative_tokens // self.shard_tokens
        is_hot = prev_words < len(offsets) - 1
        shards[is_hot] = (
            offsets[prev_words[is_hot]]
            + ngrams[-1, is_hot] % np.diff(offsets)[prev_words[is_hot]]
        )
        return shards

    def family(self, shard: int) -> tuple[int, int]:
        """Return the first shard id and the size of the group of shards that share this shard's contexts."""
        offsets = self._first_of_family
        word_id = np.searchsorted(offsets, shard, side="right") - 1
        return (
            (int(offsets[word_id]), int(offsets[word_id + 1] - offsets[word_id]))
            if shard < offsets[-1]
            else (shard, 1)
        )

    @cached_property
    def _first_of_family(self) -> np.ndarray:
        is_hot = self.frequencies.counts > self.shard_tokens
        family_sizes = -(-self.frequencies.counts[is_hot] // self.shard_tokens)
        return np.cumulative_sum(
            np.repeat(family_sizes, self.frequencies.n_words_with[is_hot]),
            include_initial=True,
        )


@dataclass(frozen=True)
class KatzModel:
    """A persisted n-gram model. See :class:`aquifer.llm.vocabulary.TokenizedBatch` for the tokenization rules."""

    location: str
    order: int
    vocabulary: Vocabulary
    sharding: Sharding
    smoothing: SmoothingParams

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        location: str,
        order: int = ORDER,
        id: str = "doc_id",
        text: str = "text",
        shard_tokens: int | None = None,
    ) -> Self:
        """Train on all rows with a non-null id, including duplicates, and write the model to a new directory.

        Null or empty text contributes only the end token.
        """
        if order < 2:
            raise ValueError(
                f"a backoff model needs an order of at least 2, got {order}"
            )
        spark = docs.sparkSession
        text_df = select_id_and_text(docs, id, text)
        state = {"order": order}
        require_empty_dir(spark, location)
        with writing_artifact(spark, location, state):
            vocabulary = Vocabulary.fit(text_df, f"{location}/vocabulary")
            frequencies = vocabulary.frequencies
            target_size = frequencies.n_tokens // (
                2 * spark.sparkContext.defaultParallelism
            )
            sharding = Sharding(
                frequencies,
                shard_tokens
                or min(max(target_size, MIN_SHARD_TOKENS), MAX_SHARD_TOKENS),
            )
            n_tasks = choose_task_count(spark, sharding.n_shards, SHARDS_PER_TASK)

            count_fn = partial(_count_ngrams, vocabulary.numbering, sharding, order)
            partial_counts = map_batches(
                vocabulary.with_rare_words(text_df), count_fn, PACKED_COUNT_SCHEMA
            )
            ngrams = map_batches(
                _repartition_and_sort(partial_counts, n_tasks, "shard", "shard"),
                _merge_counts,
                NGRAM_SCHEMA,
            )
            ngrams = write_table(ngrams, f"{location}/ngrams")

            smoothing = SmoothingParams(
                frequencies, _compute_discounts(ngrams, frequencies, order)
            )
            write_table(
                _compute_backoff_weights(
                    ngrams.select("shard", "packed"), sharding, smoothing
                ),
                f"{location}/contexts",
            )

            skewed_shards = ngrams.selectExpr(
                "shard", f"n_tokens div {sharding.shard_tokens} AS lanes"
            ).where("lanes > 1")
            state["lanes"] = (
                skewed_shards.orderBy(desc("lanes"), "shard")
                .limit(MAX_SKEWED_SHARDS)
                .collect()
            )
            state["shard_tokens"] = sharding.shard_tokens
            state["discounts"] = [
                factors.tolist() for factors in smoothing.discounts.values()
            ]
        return cls._of_state(location, vocabulary, state)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load a model saved by :meth:`fit`. Raises ``ValueError`` if it is missing or incomplete."""
        if (state := read_artifact(spark, location)) is None:
            raise ValueError(f"{location} holds no finished language model")
        return cls._of_state(
            location, Vocabulary.load(spark, f"{location}/vocabulary"), state
        )

    @classmethod
    def _of_state(cls, location: str, vocabulary: Vocabulary, state: dict) -> Self:
        sharding = Sharding(
            vocabulary.frequencies, state["shard_tokens"], dict(state["lanes"])
        )
        smoothing = SmoothingParams(
            vocabulary.frequencies,
            dict(enumerate(map(np.array, state["discounts"]), 1)),
        )
        return cls(location, state["order"], vocabulary, sharding, smoothing)

    def score(
        self, docs: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` per ``doc_id``.

        ``score`` is the log10 probability of the text, including its end token, and is always finite.
        ``base_score`` is the same under a unigram model with add-0.5 smoothing. Null or empty text is scored
        as the end token alone. Rows with the same id are summed, and rows with a null id are dropped. A model
        trained on an empty corpus scores every text as 0.
        """
        spark, sharding = docs.sparkSession, self.sharding
        emit_fn = partial(
            _emit_ngram_lookups,
            self.vocabulary.numbering,
            sharding,
            self.smoothing,
            self.order,
        )
        lookups = map_batches(
            self.vocabulary.with_rare_words(select_id_and_text(docs, id, text)),
            emit_fn,
            SCORING_INPUT_SCHEMA,
        )
        ngrams = spark.read.schema(from_arrow_schema(NGRAM_SCHEMA)).parquet(
            f"{self.location}/ngrams"
        )
        contexts = spark.read.schema(from_arrow_schema(CONTEXT_SCHEMA)).parquet(
            f"{self.location}/contexts"
        )
        model_df = ngrams.selectExpr(
            "shard", f"{COUNTS}L AS kind", f"{self.order}L AS order", "packed"
        ).union(
            contexts.selectExpr(
                "explode(sequence(family, family + n_shards - 1))",
                f"{CONTEXTS}L",
                "order",
                "packed",
            )
        )
        map_args = ", ".join(
            f"{value}L" for pair in {0: 1, **sharding.lanes}.items() for value in pair
        )
        replicas = model_df.withColumn(
            "lane",
            expr(f"explode(sequence(0L, coalesce(map({map_args})[shard], 1) - 1))"),
        )
        n_tasks = choose_task_count(
            spark, sharding.n_shards + sum(sharding.lanes.values()), SHARDS_PER_TASK
        )
        scoring_input = _repartition_and_sort(
            lookups.unionByName(replicas, True),
            n_tasks,
            "shard + lane",
            "shard",
            "lane",
            "kind",
        )
        partial_scores = map_batches(
            scoring_input, partial(_score_partition, self.smoothing), SCORE_SCHEMA
        )
        return partial_scores.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in SCORE_SCHEMA.names[1:])
        )


def _repartition_and_sort(
    df: DataFrame, n_tasks: int, partition_expr: str, *order: str
) -> DataFrame:
    return df.repartitionById(
        n_tasks, expr(f"int(({partition_expr}) % {n_tasks})")
    ).sortWithinPartitions(*order)


def _compute_discounts(
    ngrams: DataFrame, frequencies: CountHistogram, order: int
) -> dict[int, np.ndarray]:
    count_of_counts = np.zeros((order, katz.MAX_DISCOUNTED_COUNT + 1))
    count_of_counts[0] = katz.count_of_counts(
        frequencies.counts, frequencies.n_words_with
    )
    for pos, total in (
        ngrams.select(posexplode("spectra")).groupBy("pos").sum("col").collect()
    ):
        count_of_counts[1:].flat[pos] = total
    return dict(enumerate(map(katz.good_turing_discounts, count_of_counts), 1))


def _compute_backoff_weights(
    ngrams: DataFrame, sharding: Sharding, smoothing: SmoothingParams
) -> DataFrame:
    """Compute backoff weights. Unsalted shards hold complete contexts, so only salted shards' sums are shuffled."""

    def sum_contexts(batches: Batches) -> Iterator[dict]:
        for record in _cells(batches):
            for order, table in smoothing.context_sums(
                katz.counts_by_order(record["packed"])
            ):
                yield dict(
                    zip(
                        CONTEXT_SCHEMA.names,
                        (
                            *sharding.family(record["shard"]),
                            order,
                            katz.pack_contexts(table),
                        ),
                    )
                )

    def compute_weights(rows: Iterator[dict]):
        for family, family_rows in groupby(rows, itemgetter("family", "n_shards")):
            prev_weights = None
            for order, records in groupby(family_rows, itemgetter("order")):
                merged_sums = katz.merge_tables(
                    katz.unpack_contexts(record["packed"], record["order"])
                    for record in records
                )
                prev_weights = smoothing.backoff_weights(merged_sums, prev_weights)
                yield zip((*family, order, katz.pack_contexts(prev_weights)))

    is_salted = col("shard") < sharding.n_salted
    unsalted_weights = map_batches(
        ngrams.where(~is_salted),
        lambda batches: compute_weights(sum_contexts(batches)),
        CONTEXT_SCHEMA,
    )
    partial_sums = map_batches(
        ngrams.where(is_salted),
        lambda batches: (zip(r.values()) for r in sum_contexts(batches)),
        CONTEXT_SCHEMA,
    )
    sums_by_family = partial_sums.repartition("family").sortWithinPartitions(
        "family", "order"
    )
    return unsalted_weights.union(
        map_batches(
            sums_by_family,
            lambda batches: compute_weights(_cells(batches)),
            CONTEXT_SCHEMA,
        )
    )


def _extract_ngrams(
    ids: np.ndarray, lengths: np.ndarray, order: int, end_id: int
) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each text with end tokens."""
    ngrams = np.empty((order, len(ids)), np.int64)
    ngrams[-1] = ids
    for context_pos in range(order - 1):
        ngrams[context_pos, 1:] = ngrams[context_pos - 1, :-1]
        ngrams[context_pos, np.cumsum(lengths) - lengths] = end_id
    return ngrams


def _split_by_key(
    keys: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group rows by key, preserving their order within each group."""
    sort_indices = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1))
    return zip(
        keys[sort_indices[starts]].tolist(),
        np.split(columns.take(sort_indices, axis=1), starts[1:], axis=1),
    )


def _cells(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _count_ngrams(
    numbering: VocabularyIndex, sharding: Sharding, order: int, batches: Batches
):
    for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
        ids, lengths = numbering.ids(batch)
        ngrams, counts = sum_by_key(
            _extract_ngrams(ids, lengths, order, numbering.end_id), np.ones_like(ids)
        )
        counts_by_shard = _split_by_key(
            sharding.of(ngrams), np.vstack([ngrams, counts])
        )
        yield zip(
            *(
                (shard, pack_columns(shard_counts))
                for shard, shard_counts in counts_by_shard
            )
        )


def _merge_counts(batches: Batches):
    for shard, records in groupby(_cells(batches), itemgetter("shard")):
        partial_counts = (unpack_columns(record["packed"]) for record in records)
        packed = pack_columns(
            np.vstack(
                katz.merge_tables(
                    NgramTable(part[:-1], part[-1]) for part in partial_counts
                )
            )
        )
        tables = katz.counts_by_order(packed)
        count_of_counts = np.concatenate(
            [katz.count_of_counts(tables[order].values) for order in sorted(tables)]
        )
        yield [shard], [packed], [tables[2].values.sum()], [count_of_counts]


def _emit_ngram_lookups(
    numbering: VocabularyIndex,
    sharding: Sharding,
    smoothing: SmoothingParams,
    order: int,
    batches: Batches,
):
    frequencies = smoothing.frequencies
    log_normalizer = math.log10(frequencies.n_tokens + 0.5 * (frequencies.n_words + 1))
    for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
        (ids, lengths), doc_ids = numbering.ids(batch), batch["doc_id"].to_numpy()
        ngrams = _extract_ngrams(ids, lengths, order, numbering.end_id)
        doc_indices = np.repeat(np.arange(len(batch)), lengths)

        # Contexts never contain unknown words, so a token that follows one backs off directly to its unigram.
        counts = frequencies.count(ids)
        follows_unknown = ngrams[0] == numbering.unknown_id
        local_scores = np.bincount(
            doc_indices[follows_unknown],
            np.log10(smoothing.unigram_probability(ids[follows_unknown])),
            len(batch),
        )
        base_scores = np.bincount(doc_indices, np.log10(counts + 0.5) - log_normalizer)
        doc_sums = np.vstack(
            [lengths, np.bincount(doc_indices, counts > 0), base_scores, local_scores]
        )
        records = [
            (
                shard,
                0,
                DOCUMENTS,
                order,
                doc_sums[:, indices].tobytes(),
                doc_ids[indices].tobytes(),
            )
            for shard, (indices,) in _split_by_key(
                doc_ids % sharding.n_shards, np.arange(len(batch))[None]
            )
        ]

        tokens = np.vstack([ngrams, doc_indices])[:, ~follows_unknown]
        tokens = np.vstack(sum_by_key(tokens, np.ones(tokens.shape[1], np.int64)))
        for shard, shard_lookups in _split_by_key(sharding.of(tokens[:order]), tokens):
            for replica, lookups in _split_by_key(
                doc_ids[shard_lookups[order]] % sharding.lanes.get(shard, 1),
                shard_lookups,
            ):
                is_present = np.bincount(lookups[order], minlength=len(batch)) > 0
                lookups[order] = np.cumsum(is_present)[lookups[order]] - 1
                records.append(
                    (
                        shard,
                        replica,
                        TOKENS,
                        order,
                        pack_columns(lookups),
                        doc_ids[is_present].tobytes(),
                    )
                )
        yield zip(*records)


def _score_partition(smoothing: SmoothingParams, batches: Batches):
    for doc_ids, (n_tokens, n_known, base_score, score) in combine_by_key(
        _compute_partial_scores(smoothing, batches)
    ):
        yield doc_ids, n_tokens.astype(np.int64), n_known.astype(
            np.int64
        ), base_score, score


def _compute_partial_scores(
    smoothing: SmoothingParams, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, replica_records in groupby(_cells(batches), itemgetter("shard", "lane")):
        counts, contexts = {}, {}
        for kind, records in groupby(replica_records, itemgetter("kind")):
            if kind == COUNTS:
                counts = katz.counts_by_order(next(records)["packed"])
            elif kind == CONTEXTS:
                contexts = {
                    record["order"]: katz.unpack_contexts(
                        record["packed"], record["order"]
                    )
                    for record in records
                }
            elif kind == TOKENS:
                for doc_ids, tokens in _batch_lookups(records):
                    log_probs = np.log10(
                        smoothing.probability(tokens[:-2], counts, contexts)
                    )
                    yield doc_ids, np.vstack(
                        [
                            np.zeros((3, len(doc_ids))),
                            np.bincount(tokens[-2], tokens[-1] * log_probs),
                        ]
                    )
            else:
                for record in records:
                    yield np.frombuffer(record["doc_ids"], np.int64), np.frombuffer(
                        record["packed"]
                    ).reshape(4, -1)


def _batch_lookups(records: Iterator[dict]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate records into lookup batches: document ids, plus columns of n-gram, document index and count."""
    doc_ids, chunks, n_docs, n_tokens = [], [], 0, 0
    for record in records:
        doc_ids.append(np.frombuffer(record["doc_ids"], np.int64))
        chunks.append(unpack_columns(record["packed"]))
        chunks[-1][-2] += n_docs
        n_docs = n_docs + len(doc_ids[-1])
        n_tokens = n_tokens + chunks[-1].shape[1]
        if n_tokens >= LOOKUP_BATCH_TOKENS:
            yield np.concatenate(doc_ids), np.hstack(chunks)
            doc_ids, chunks, n_docs, n_tokens = [], [], 0, 0
    if chunks:
        yield np.concatenate(doc_ids), np.hstack(chunks)
