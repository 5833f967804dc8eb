"""Word-based language identification with n-gram backoff, following Jauhiainen, Lindén and Jauhiainen (HeLI, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its longest character n-grams seen in any language, backing off to single
characters. The predicted language is the one with the highest total score over the text's words.

Words and n-grams are represented as 64-bit polynomial hashes so that an entire batch can be scored with
vectorized operations.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from aquifer.functions.sql_text import quoted
from aquifer.llm.arrays import concat_ranges
from aquifer.llm.characters import (
    SPACE,
    STRETCH_CHARS,
    CharacterNormalizer,
    iter_text_chunks,
)
from aquifer.llm.tasks import (
    Batches,
    TextProcessor,
    rebatch_by_size,
    filter_by_text,
    map_batches,
    sanitize_text,
    with_text_columns,
)
from aquifer.operators.joins import LookupTable

UNDETERMINED = "und"
MIN_SCORE = 0.3

# Size of the labelled training sample in characters, split equally across languages. This bounds the
# model size, since the model stores every word and n-gram in the sample.
MAX_TRAINING_CHARS = 12_000_000

# Feature types in backoff order: whole words, then character n-grams of these lengths.
WHOLE_WORD = 0
BACKOFF_ORDER = (WHOLE_WORD, 5, 4, 3, 2, 1)

# A feature unseen in a language is scored as if it had this count in the language with the most training data.
UNSEEN_PSEUDOCOUNT = 0.1

HASH_BASE = 0x9E3779B97F4A7C15

FEATURE_COUNT_SCHEMA = pa.schema(
    {"language": pa.string(), "kind": pa.int8(), "key": pa.int64(), "count": pa.int64()}
)
PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})

_normalizer = CharacterNormalizer(
    lambda character: (
        character.lower() if unicodedata.category(character)[0] in "LM" else " "
    )
)


class FeatureTable(NamedTuple):
    """Sparse table for one feature type. Each key maps to a slice of languages and their log-frequency gains over unseen."""

    keys: np.ndarray
    first: np.ndarray
    n_languages: np.ndarray
    language: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model with sorted ``languages`` and a broadcast feature table for each feature type."""

    languages: tuple[str, ...]
    tables: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        max_training_chars: int = MAX_TRAINING_CHARS,
    ) -> Self:
        """Fit on a deterministic, deduplicated random sample of whole texts with non-null labels.

        Each language's sample exceeds its share of ``max_training_chars`` by at most one text.
        """
        training_df = docs.select(
            col(quoted(label)).cast("string").alias("language"),
            sanitize_text(text).alias("text"),
        )
        sample_df = _balanced_sample(
            training_df.where("language IS NOT NULL AND text != ''"), max_training_chars
        )
        grouped_counts = map_batches(
            sample_df, _count_features, FEATURE_COUNT_SCHEMA
        ).groupBy("language", "kind", "key")
        counts = (
            grouped_counts.agg(F.sum("count").alias("count"))
            .toArrow()
            .to_pandas(strings_to_categorical=True)
        )
        languages = tuple(sorted(counts.language.cat.categories))
        counts["language"] = counts.language.cat.reorder_categories(languages).cat.codes
        tables = {
            kind: _build_feature_table(counts[counts.kind == kind])
            for kind in BACKOFF_ORDER
        }
        return cls(languages, docs.sparkSession.sparkContext.broadcast(tables))

    def with_language(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, which is lower for ambiguous text or unknown letters.

        Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is
        empty. Ties go to the language that sorts first.
        """
        return with_text_columns(docs, text, self._open_reader, PREDICTION_SCHEMA)

    def keep_identified(
        self,
        docs: DataFrame,
        wanted: Sequence[str] | None = None,
        min_score: float = MIN_SCORE,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score`` in a ``wanted`` language (any language by default).

        All columns are preserved. An empty model cannot classify anything, so it keeps every row.
        """
        if not self.languages:
            return docs
        is_target_language = col("lang_pred").isin(
            list(self.languages if wanted is None else wanted)
        )
        return filter_by_text(
            docs,
            text,
            self._open_reader,
            PREDICTION_SCHEMA,
            is_target_language & (col("score") >= min_score),
        )

    def _open_reader(self) -> TextProcessor:
        tables = {
            kind: table._replace(keys=pd.Index(table.keys))
            for kind, table in self.tables.value.items()
        }
        return partial(_predict_languages, self.languages or (UNDETERMINED,), tables)


class _WordHasher:
    """Tokenize a batch of texts and hash its words and character n-grams using prefix sums."""

    def __init__(self, texts: Sequence[str]):
        codes, self.per_text = _normalizer.codes(texts)
        self._gaps = np.flatnonzero(codes == SPACE)
        self._sums = np.cumulative_sum(
            codes * _powers(HASH_BASE, len(codes)), include_initial=True
        )
        self._inverses = _powers(pow(HASH_BASE, -1, 2**64), len(codes))
        self.all = np.arange(len(self._gaps) - 1)

    def features(
        self, word_indices: np.ndarray, kind: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature hashes of the given words and, for each hash, its word's position in ``word_indices``."""
        # N-grams include the spaces around a word, except for unigrams, since a space alone carries no signal.
        trim = int(kind == 1)
        starts = self._gaps[word_indices] + trim
        stops = self._gaps[word_indices + 1] + 1 - trim
        word_positions = np.arange(len(word_indices))
        if kind != WHOLE_WORD:
            ngram_counts = np.maximum(stops - starts - kind + 1, 0)
            starts = concat_ranges(starts, ngram_counts)
            word_positions = np.repeat(word_positions, ngram_counts)
            stops = starts + kind
        return ((self._sums[stops] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        ), word_positions


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _balanced_sample(rows: DataFrame, max_chars: int) -> DataFrame:
    ranked_df = rows.withColumn(
        "rank", expr("shiftrightunsigned(xxhash64(text), 11) / pow(2, 53)")
    )
    agg_exprs = expr("sum(length(text)) AS size"), expr("min(rank) AS low")
    language_stats = LookupTable.build(ranked_df.groupBy("language").agg(*agg_exprs))
    char_quota = max_chars / max(language_stats.n_rows, 1)
    # Pre-filter to about twice the quota before the shuffle, which bounds each language's window partition.
    candidates_df = (
        language_stats.attach(ranked_df, ["language"], "inner")
        .where(f"rank <= greatest(low, {2 * char_quota} / size)")
        .distinct()
    )
    preceding_chars_sql = (
        "sum(length(text)) OVER (PARTITION BY language ORDER BY rank) - length(text)"
    )
    return (
        candidates_df.withColumn("before", expr(preceding_chars_sql))
        .where(col("before") < char_quota)
        .select("language", "text")
    )


def _count_features(batches: Batches):
    for batch in rebatch_by_size(batches, "text"):
        for language, group in groupby(batch.to_pylist(), itemgetter("language")):
            for _, hasher in _iter_word_chunks([row["text"] for row in group]):
                for kind in BACKOFF_ORDER:
                    keys, counts = np.unique(
                        hasher.features(hasher.all, kind)[0], return_counts=True
                    )
                    yield pa.repeat(language, len(keys)), np.full(
                        len(keys), kind, np.int8
                    ), keys, counts


def _build_feature_table(counts: pd.DataFrame) -> FeatureTable:
    counts = counts.sort_values(["key", "language"])
    totals = counts.groupby("language")["count"].transform("sum")
    gain = np.log(counts["count"] / totals * totals.max() / UNSEEN_PSEUDOCOUNT)
    keys, offsets, n_languages = np.unique(
        counts.key, return_index=True, return_counts=True
    )
    offsets_and_lengths = offsets.astype(np.int32), n_languages.astype(np.int32)
    return FeatureTable(
        keys,
        *offsets_and_lengths,
        counts.language.to_numpy(),
        gain.to_numpy(np.float32),
    )


def _iter_word_chunks(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, _WordHasher]]:
    """Split the texts into bounded batches, yielding each word's text index and a hasher for each batch."""
    text_indices, chunks, n_chars = [], [], 0
    for text_idx, text in enumerate(texts):
        for chunk in iter_text_chunks(text):
            text_indices.append(text_idx)
            chunks.append(chunk)
            n_chars += len(chunk)
            if n_chars >= STRETCH_CHARS:
                yield np.repeat(
                    text_indices, (hasher := _WordHasher(chunks)).per_text
                ), hasher
                text_indices, chunks, n_chars = [], [], 0
    if chunks:
        yield np.repeat(text_indices, (hasher := _WordHasher(chunks)).per_text), hasher


def _predict_languages(
    languages: Sequence[str], tables: dict[int, FeatureTable], texts: list[str]
):
    log_scores = np.zeros((len(texts), len(languages)))
    n_words = np.zeros(len(texts))
    n_scored = np.zeros(len(texts))
    for text_indices, hasher in _iter_word_chunks(texts):
        unscored_words = hasher.all
        for kind, table in tables.items():
            keys, word_positions = hasher.features(unscored_words, kind)
            key_indices = table.keys.get_indexer(keys)
            key_indices, word_positions = (
                key_indices[key_indices >= 0],
                word_positions[key_indices >= 0],
            )
            n_matches = np.bincount(word_positions, minlength=len(unscored_words))
            run_lengths = table.n_languages[key_indices]
            entries = concat_ranges(table.first[key_indices], run_lengths)
            word_positions = np.repeat(word_positions, run_lengths)
            flat_indices = (
                text_indices[unscored_words[word_positions]] * len(languages)
                + table.language[entries]
            )
            log_scores += np.bincount(
                flat_indices,
                table.gain[entries] / n_matches[word_positions],
                log_scores.size,
            ).reshape(log_scores.shape)
            unscored_words = unscored_words[n_matches == 0]
        n_words += np.bincount(text_indices, minlength=len(texts))
        n_scored += np.bincount(
            np.delete(text_indices, unscored_words), minlength=len(texts)
        )
    # Words in a text are not independent, so use the square root of the scored word count as the softmax temperature.
    odds = np.exp(
        (log_scores - log_scores.max(axis=1, keepdims=True))
        / np.sqrt(np.maximum(n_scored, 1))[:, None]
    )
    scores = n_scored / np.maximum(n_words, 1) / odds.sum(axis=1)
    for text, best_idx, score in zip(
        texts, log_scores.argmax(axis=1).tolist(), scores.tolist()
    ):
        yield (
            (languages[best_idx], score)
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0)
        )
