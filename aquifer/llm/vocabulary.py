"""Corpus vocabulary with word counts and ids assigned in descending order of frequency.

Frequency-ordered ids compress well, and let any task derive an id's count from the count histogram
alone. N tokens have fewer than sqrt(2N) distinct counts, so the histogram is always small.
Words are identified by their 64-bit hash, regardless of length.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from xxhash import xxh64_digest

from aquifer.llm.arrays import combine_by_key
from aquifer.llm.tasks import Batches, rebatch_by_size, map_batches
from aquifer.operators.sequences import with_row_index
from aquifer.settings import BROADCAST_BYTES
from aquifer.sources.storage import checkpoint

# Target bytes of text to tokenize at a time.
BLOCK_BYTES = 2 << 20

# The end-of-text token is the hash of the empty string, which can never be a word.
END_TOKEN_HASH = int.from_bytes(xxh64_digest(b""), "little", signed=True)

# Broadcast size per word: an 8-byte hash and a 4-byte id.
BYTES_PER_WORD = 12

WORD_COUNT_SCHEMA = pa.schema({"word": pa.int64(), "count": pa.int64()})
RARE_WORD_SCHEMA = pa.schema({"doc_id": pa.int64(), "word": pa.int64()})


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``words`` holds the distinct word hashes, ``places`` each token's index into ``words``, and ``lengths``
    each text's token count.
    """

    words: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters, split on ASCII whitespace, and append an end token to each text."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        lengths = np.bincount(
            word_lists.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.append(
            np.frombuffer(b"".join(map(xxh64_digest, distinct_words)), "<i8"),
            END_TOKEN_HASH,
        )
        return cls(
            hashes,
            np.insert(
                encoded.indices.to_numpy(), np.cumsum(lengths), len(distinct_words)
            ),
            lengths + 1,
        )


@dataclass(frozen=True)
class CountHistogram:
    """The distinct word ``counts`` in descending order, and the number of words with each count."""

    counts: np.ndarray
    n_words_with: np.ndarray

    @property
    def n_words(self) -> int:
        """The vocabulary size, which is also the id of out-of-vocabulary words."""
        return int(self._first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.n_words_with)

    def count(self, ids: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[self._classes(ids)]

    def tokens_before(self, ids: np.ndarray) -> np.ndarray:
        """Return, for each id, the total count of all words with smaller ids."""
        bins = self._classes(ids)
        bin_offsets = np.cumulative_sum(
            self.counts * self.n_words_with, include_initial=True
        )
        return (
            bin_offsets[bins]
            + (ids - self._first_ids[bins]) * np.append(self.counts, 0)[bins]
        )

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return np.cumulative_sum(self.n_words_with, include_initial=True)

    def _classes(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_ids, ids, side="right") - 1


@dataclass(frozen=True)
class VocabularyIndex:
    """The broadcast part of a vocabulary: the sorted hashes of its most frequent words, and their ids."""

    common: Broadcast
    unknown_id: int
    end_id: int

    def ids(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-row token counts for rows from :meth:`Vocabulary.with_rare_words`."""
        tokens = TokenizedBatch.of(rows["text"])
        rare_words = rows["rare"].flatten()
        ids = self._look_up(tokens.words, *self.common.value)
        if len(rare_words):
            rare_hashes, first_indices = np.unique(
                rare_words.field("word").to_numpy(), return_index=True
            )
            ids = np.minimum(
                ids,
                self._look_up(
                    tokens.words,
                    rare_hashes,
                    rare_words.field("id").to_numpy()[first_indices],
                ),
            )
        ids[-1] = self.end_id
        return ids[tokens.places], tokens.lengths

    def uncommon_words(self, batches: Batches):
        for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
            tokens = TokenizedBatch.of(batch["text"])
            is_uncommon = (
                self._look_up(tokens.words, *self.common.value) == self.unknown_id
            )
            is_uncommon[-1] = False
            token_mask = is_uncommon[tokens.places]
            yield np.repeat(batch["doc_id"].to_numpy(), tokens.lengths)[
                token_mask
            ], tokens.words[tokens.places[token_mask]]

    def _look_up(
        self, query_hashes: np.ndarray, sorted_hashes: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        result = np.full(len(query_hashes), self.unknown_id)
        order = np.argsort(query_hashes)
        if len(sorted_hashes):
            indices = np.minimum(
                np.searchsorted(sorted_hashes, query_hashes[order]),
                len(sorted_hashes) - 1,
            )
            is_match = sorted_hashes[indices] == query_hashes[order]
            result[order[is_match]] = ids[indices[is_match]]
        return result


@dataclass(frozen=True)
class Vocabulary:
    """A persisted ``table`` of every ``word`` with its ``count`` and ``id``.

    The most frequent words are broadcast, up to the broadcast size limit. The rest are joined to the
    documents that contain them; because they are rare, the join has no hot keys.
    """

    table: DataFrame
    frequencies: CountHistogram
    numbering: VocabularyIndex
    n_common: int

    @classmethod
    def fit(cls, docs: DataFrame, location: str) -> Self:
        """Count the tokens in the ``text`` column and write the vocabulary to ``location``."""
        partial_counts_df = map_batches(
            docs.select("text"), _count_words, WORD_COUNT_SCHEMA
        )
        counts_df = checkpoint(
            partial_counts_df.groupBy("word").agg((-F.sum("count")).alias("rarity"))
        )
        indexed_df = with_row_index(counts_df, "id", ["rarity", "word"]).selectExpr(
            "word", "-rarity AS count", "id"
        )
        indexed_df.write.option("compression", "zstd").parquet(location)
        return cls.load(docs.sparkSession, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        table = spark.read.schema("word long, count long, id long").parquet(location)
        end_id = F.max(when(col("word") == END_TOKEN_HASH, col("id")).otherwise(-1))
        histogram_rows = sorted(
            table.groupBy("count").agg(F.count("*"), end_id).collect(), reverse=True
        )
        counts, words_per_count, end_ids = (
            np.array(histogram_rows, np.int64).reshape(-1, 3).T
        )
        frequencies = CountHistogram(counts, words_per_count)
        n_common = min(BROADCAST_BYTES.read(spark) // BYTES_PER_WORD, 2**31 - 1)
        common_words = (
            table.filter(col("id") < n_common)
            .selectExpr("word", "int(id)")
            .toArrow()
            .sort_by("word")
        )
        broadcast = spark.sparkContext.broadcast(
            [column.to_numpy() for column in common_words.columns]
        )
        return cls(
            table,
            frequencies,
            VocabularyIndex(
                broadcast, frequencies.n_words, int(end_ids.max(initial=0))
            ),
            n_common,
        )

    def with_rare_words(self, docs: DataFrame) -> DataFrame:
        """Add a ``rare`` array of each text's in-vocabulary words that are not broadcast. Requires ``doc_id`` and ``text``."""
        if self.frequencies.n_words <= self.n_common:
            return docs.withColumn(
                "rare", expr("CAST(NULL AS array<struct<word: long, id: long>>)")
            )
        uncommon_df = map_batches(docs, self.numbering.uncommon_words, RARE_WORD_SCHEMA)
        matched_df = uncommon_df.join(
            self.table.filter(col("id") >= self.n_common), "word"
        )
        return docs.join(
            matched_df.groupBy("doc_id").agg(expr("collect_set((word, id)) AS rare")),
            "doc_id",
            "left",
        )


def _count_words(batches: Batches):
    tokenized_batches = (
        TokenizedBatch.of(batch["text"])
        for batch in rebatch_by_size(batches, "text", BLOCK_BYTES)
    )
    return combine_by_key(
        (tokens.words, np.bincount(tokens.places)) for tokens in tokenized_batches
    )
