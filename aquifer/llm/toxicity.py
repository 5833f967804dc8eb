"""Toxicity scoring with a weighted lexicon.

A text's density is the total weight of its lexicon matches, normalised by text length. A logistic
calibration curve maps the density to a probability. The terms, weights and curve are learned from
labelled texts in any language, with a short English seed list as a fallback.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log, xxhash64

from aquifer.functions.sql_text import quoted
from aquifer.llm.lexicon import Lexicon, fold
from aquifer.llm.shingles import shingle_hashes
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
from aquifer.operators.sampling import sample_exact
from aquifer.sources.storage import checkpoint

THRESHOLD = 0.3

# Maximum number of labelled rows to fit on. This also bounds the size of the lexicon, which keeps every
# term that the training data supports.
MAX_TRAINING_ROWS = 250_000

# Common English insults, included in the lexicon unless the labels contradict them.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "halfwit",
    "idiot",
    "idiots",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "morons",
    "scum",
    "scumbag",
    "stupid",
    "go to hell",
    "kill yourself",
)
SEED_WEIGHT = 5.0

# Harmless phrases containing a word that is abusive in other contexts.
ALLOWLIST_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "garbage collect*",
    "idiot proof",
    "loser bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Random matches grow with text length and their standard deviation with its square root, so density divides
# by the square root. This pseudo-count of words stops a single match from dominating a very short text.
LENGTH_PRIOR_WORDS = 50

# The default intercept and slope of the calibration curve, and the strength of regularisation towards them.
DEFAULT_CALIBRATION = (-4.0, 6.0)
CALIBRATION_PRIOR_STRENGTH = 0.5

# Candidate terms are whole words, and prefixes of these lengths shared by at least MIN_STEM_WORDS words.
STEM_LENGTHS = range(4, 9)
MIN_STEM_WORDS = 3

# A learned term must multiply the odds of toxicity by at least exp(MIN_WEIGHT), and pass a significance
# threshold that admits only about EXPECTED_FALSE_POSITIVE_TERMS harmless terms.
MIN_WEIGHT = 2.5
EXPECTED_FALSE_POSITIVE_TERMS = 30

# Texts with the same minimum shingle hash are mostly near-duplicates, and form a cluster with a total weight of 1.
SHINGLE_SIZE = 5

# One in this many clusters is held out from the trial lexicon, so that the curve is fitted on unseen texts.
CALIBRATION_MODULUS = 3

SCORE_SCHEMA = pa.schema(
    {"score": pa.float64(), "density": pa.float64(), "n_matches": pa.int64()}
)
CLUSTER_SCHEMA = pa.schema({"family": pa.int64()})
WORD_WEIGHT_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "is_spare": pa.bool_(),
        "toxic": pa.float64(),
        "clean": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon (see :class:`Lexicon`) and a calibration curve that maps match density to a probability."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    )
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    curve: tuple[float, float] = DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        text: str = "text",
        label: str = "toxic",
        exceptions: Sequence[str] = ALLOWLIST_PHRASES,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> Self:
        """Fit on the rows with a non-null label, deterministically sampled down to ``max_training_rows``.

        Any non-zero label means toxic. Duplicates and near-duplicates are weighted to count as one example.
        Return the default model if either class has no words.
        """
        examples_df = labelled.select(
            sanitize_text(text).alias("text"),
            (col(quoted(label)).cast("int") != 0).alias("is_toxic"),
        )
        keyed_df = examples_df.filter("is_toxic IS NOT NULL").withColumn(
            "key", xxhash64("text")
        )
        weighted_df = _with_class_weights(
            sample_exact(keyed_df, max_training_rows, "key")
        )
        counts_df = checkpoint(_term_counts(weighted_df))
        trial_model = cls(
            _select_terms(counts_df, "trial_toxic", "trial_clean"), exceptions
        )
        holdout_df = trial_model.with_toxicity(weighted_df.filter("is_spare"))
        histogram_df = holdout_df.groupBy(expr("round(least(density, 10), 2)")).agg(
            F.sum("toxic"), F.sum("clean")
        )
        curve = _fit_calibration_curve(
            *np.array(sorted(histogram_df.collect())).reshape(-1, 3).T
        )
        return replace(
            trial_model, weights=_select_terms(counts_df, "toxic", "clean"), curve=curve
        )

    def with_toxicity(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` from 0 to 1, ``density`` and ``n_matches``. Null and empty texts get the lowest score."""
        return with_text_columns(docs, text, self._open_reader, SCORE_SCHEMA)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold, with their original columns."""
        return filter_by_text(
            docs, text, self._open_reader, SCORE_SCHEMA, col("score") < threshold
        )

    def _open_reader(self) -> TextProcessor:
        lexicon, (intercept, slope) = Lexicon(self.weights, self.exceptions), self.curve

        def score_text(text: str) -> tuple[float, float, int]:
            normalized = fold(text)
            matches = lexicon.matches(normalized)
            density = sum(weight for _, weight in matches) / math.sqrt(
                normalized.count(" ") - 1 + LENGTH_PRIOR_WORDS
            )
            return _sigmoid(intercept + slope * density), density, len(matches)

        return lambda texts: map(score_text, texts)


def _with_class_weights(keyed_df: DataFrame) -> DataFrame:
    """Weight each text by 1 / cluster size in ``toxic`` or ``clean``, and flag holdout rows with ``is_spare``."""
    clustered_df = with_text_columns(
        keyed_df, "text", lambda: _compute_cluster_ids, CLUSTER_SCHEMA
    )
    key_counts_df = checkpoint(clustered_df.groupBy("key", "family").count())
    cluster_sizes = LookupTable.build(
        key_counts_df.groupBy("family")
        .agg(F.sum("count").alias("size"))
        .filter("size > 1")
    )
    clusters_by_key = LookupTable.build(
        cluster_sizes.attach(key_counts_df, ["family"], "inner").drop("count")
    )
    return clusters_by_key.attach(keyed_df, ["key"]).selectExpr(
        "text",
        f"pmod(coalesce(family, key), {CALIBRATION_MODULUS}) = 0 AS is_spare",
        "double(is_toxic) / coalesce(size, 1) AS toxic",
        "double(NOT is_toxic) / coalesce(size, 1) AS clean",
    )


def _compute_cluster_ids(texts: list[str]):
    for text in texts:
        yield (
            min(
                (
                    int(hashes.min())
                    for hashes in shingle_hashes(text.encode(), SHINGLE_SIZE)
                ),
                default=0,
            )
            >> 1,
        )


def _count_words(batches: Batches):
    for batch in rebatch_by_size(batches, "text", 4 << 20):
        words = pa.array(
            (list(set(fold(text).split())) for text in batch["text"].to_pylist()),
            pa.list_(pa.string()),
        )
        weights = pa.table(
            batch.drop_columns("text").take(words.value_parent_indices())
        )
        grouped = weights.append_column("word", words.flatten()).group_by(
            ["word", "is_spare"], use_threads=False
        )
        for output_batch in grouped.aggregate(
            [("toxic", "sum"), ("clean", "sum")]
        ).to_batches():
            yield output_batch.columns


def _term_counts(weighted_df: DataFrame) -> DataFrame:
    """Sum the class weights of the texts containing each candidate term, with and without the holdout set.

    The row for the empty term holds the totals over all words.
    """
    classes = ("toxic", "clean")
    words_df = (
        map_batches(weighted_df, _count_words, WORD_WEIGHT_SCHEMA)
        .groupBy("word")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in classes),
            *(
                expr(f"sum(if(is_spare, 0, {name})) AS trial_{name}")
                for name in classes
            ),
        )
    )
    stem_exprs = ", ".join(
        f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in STEM_LENGTHS
    )
    terms_df = words_df.selectExpr(
        "*", f"explode(array('', word, {stem_exprs})) AS term"
    ).filter("term IS NOT NULL")
    counts_df = terms_df.groupBy("term").agg(
        count("*").alias("n_words"),
        *(F.sum(name).alias(name) for name in words_df.columns[1:]),
    )
    return counts_df.filter(f"n_words >= {MIN_STEM_WORDS} OR NOT endswith(term, '*')")


def _select_terms(
    counts_df: DataFrame, toxic_col: str, clean_col: str
) -> dict[str, float]:
    """Weight terms by their log odds ratio, and keep those that pass a likelihood-ratio test."""
    weights = dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    totals = (
        counts_df.filter("term = ''").select(toxic_col, clean_col, "n_words").collect()
    )
    if not totals or not all(totals[0]):
        return weights
    ((n_toxic, n_clean, n_words),) = totals
    base_rate = n_toxic / (n_toxic + n_clean)
    smoothed_rate = (col(toxic_col) + base_rate) / (col(toxic_col) + col(clean_col) + 1)
    toxic_log_ratio = log(smoothed_rate / base_rate)
    clean_log_ratio = log((1 - smoothed_rate) / (1 - base_rate))
    weight = F.round(toxic_log_ratio - clean_log_ratio, 6).alias("weight")
    evidence = F.round(
        col(toxic_col) * toxic_log_ratio + col(clean_col) * clean_log_ratio, 6
    ).alias("evidence")
    scored_df = counts_df.select("term", weight, evidence, clean_col)
    rejected_seeds_df = scored_df.filter(
        col("term").isin(*SEED_TERMS)
        & (col(clean_col) >= 3)
        & (col("weight") < MIN_WEIGHT)
    )
    for row in rejected_seeds_df.collect():
        del weights[row.term]
    min_evidence = max(math.log(n_words / EXPECTED_FALSE_POSITIVE_TERMS), MIN_WEIGHT)
    significant_df = scored_df.filter(
        (col("weight") >= MIN_WEIGHT) & (col("evidence") >= min_evidence)
    )
    return weights | {row.term: row.weight for row in significant_df.collect()}


def _fit_calibration_curve(
    density: np.ndarray, toxic: np.ndarray, clean: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to a histogram, using a fixed Hessian bound to guarantee monotonic convergence."""
    design = np.column_stack([np.ones_like(density), density])
    prior = np.array(DEFAULT_CALIBRATION)
    inverse_hessian = np.linalg.inv(
        design.T * (toxic + clean) @ design / 4 + CALIBRATION_PRIOR_STRENGTH * np.eye(2)
    )
    coefficients = prior.copy()
    for _ in range(5000 if toxic.any() and clean.any() else 0):
        residuals = toxic - (toxic + clean) * _sigmoid(design @ coefficients)
        coefficients += inverse_hessian @ (
            design.T @ residuals + CALIBRATION_PRIOR_STRENGTH * (prior - coefficients)
        )
    return round(float(coefficients[0]), 6), round(max(float(coefficients[1]), 0.0), 6)


def _sigmoid(value):
    return (1 + np.tanh(value / 2)) / 2
