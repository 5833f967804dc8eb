"""Per-shard computations for Katz backoff ("Estimation of probabilities from sparse data", 1987).

A seen n-gram has probability d(c) * c / C: its Good-Turing discounted count divided by its context count.
An unseen n-gram has the probability of the next lower-order n-gram times the context's backoff weight, which
redistributes exactly the mass reserved by discounting. The reserved unigram mass goes to the unknown word.

Each n-gram is stored as a column of word ids: the context in reverse order, followed by the predicted word.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from aquifer.llm.arrays import find_rows, pack_columns, sum_by_key, unpack_columns
from aquifer.llm.vocabulary import CountHistogram

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


class NgramTable(NamedTuple):
    """Sorted, distinct ``keys`` and their corresponding ``values``."""

    keys: np.ndarray
    values: np.ndarray


def good_turing_discounts(spectrum: Sequence[int]) -> np.ndarray:
    """Compute the discount factor for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    ``spectrum`` is the count of counts: the number of n-grams that occur 1, 2, ... times. If it is irregular
    and yields factors outside (0, 1], the discount cutoff is lowered. If a cutoff of 2 also fails, only
    singletons are discounted, by 0.5.
    """
    n_with_count = np.array([0, *spectrum], np.float64)
    factors = np.ones(MAX_DISCOUNTED_COUNT + 2)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            n_with_count[1 : cutoff + 2].all()
            and (
                correction := (cutoff + 1) * n_with_count[cutoff + 1] / n_with_count[1]
            )
            < 1
        ):
            ratios = (
                (counts + 1)
                * n_with_count[counts + 1]
                / (counts * n_with_count[counts])
                - correction
            ) / (1 - correction)
            if ((ratios > 0) & (ratios <= 1)).all():
                factors[counts] = ratios
                return factors
    factors[1] = 0.5
    return factors


def count_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of n-grams that occur 1, 2, ... ``MAX_DISCOUNTED_COUNT + 1`` times."""
    return np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2), weights, MAX_DISCOUNTED_COUNT + 3
    )[1:-1]


def to_lower_order(ngrams: np.ndarray) -> np.ndarray:
    """Drop the most distant context word from each n-gram."""
    return np.delete(ngrams, -2, axis=0)


def counts_by_order(packed: bytes) -> dict[int, NgramTable]:
    """Unpack a shard's highest-order n-gram counts and aggregate them into each lower order, down to bigrams."""
    columns = unpack_columns(packed)
    tables = {len(columns) - 1: NgramTable(columns[:-1], columns[-1])}
    for order in range(len(columns) - 2, 1, -1):
        tables[order] = NgramTable(
            *sum_by_key(
                to_lower_order(tables[order + 1].keys), tables[order + 1].values
            )
        )
    return tables


def pack_contexts(table: NgramTable) -> bytes:
    return pack_columns(
        np.vstack([table.keys, np.ascontiguousarray(table.values).view(np.int64)])
    )


def unpack_contexts(packed: bytes, order: int) -> NgramTable:
    columns = unpack_columns(packed)
    return NgramTable(columns[: order - 1], columns[order - 1 :].view(np.float64))


def merge_tables(
    tables: Iterable[NgramTable], merge_rows: int = 2_000_000
) -> NgramTable:
    """Sum tables by key, merging incrementally so that memory scales with the number of distinct keys."""

    def merge_batch(batch: list[NgramTable]) -> NgramTable:
        return NgramTable(
            *sum_by_key(*(np.concatenate(arrays, axis=-1) for arrays in zip(*batch)))
        )

    pending, n_new_rows = [], 0
    for table in tables:
        pending.append(table)
        n_new_rows += table.keys.shape[1]
        if n_new_rows >= merge_rows:
            pending, n_new_rows = [merge_batch(pending)], 0
    return merge_batch(pending)


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters shared by all shards: word frequencies and per-order discount factors."""

    frequencies: CountHistogram
    discounts: dict[int, np.ndarray]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return (
            counts * self.discounts[order][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
        )

    def unigram_probability(self, words: np.ndarray) -> np.ndarray:
        counts, (total, reserved_mass) = (
            self.frequencies.count(words),
            self._unigram_mass,
        )
        return np.where(counts > 0, self.discounted(1, counts), reserved_mass) / total

    def context_sums(
        self, counts: dict[int, NgramTable]
    ) -> Iterator[tuple[int, NgramTable]]:
        """Yield each context's count, reserved mass and its words' discounted lower-order count, lowest order first.

        These are partial aggregates: summing them across the shards that share a context gives its totals.
        """
        for order, (ngrams, ngram_counts) in sorted(counts.items()):
            if order == 2:
                lower_counts = self.frequencies.count(ngrams[-1])
            else:
                lower_counts = counts[order - 1].values[
                    find_rows(counts[order - 1].keys, to_lower_order(ngrams))
                ]
            stats = np.vstack(
                [
                    ngram_counts,
                    ngram_counts - self.discounted(order, ngram_counts),
                    self.discounted(order - 1, lower_counts),
                ]
            )
            yield order, NgramTable(*sum_by_key(ngrams[:-1], stats))

    def backoff_weights(
        self, sums: NgramTable, lower_order: NgramTable | None
    ) -> NgramTable:
        """Compute each context's denominator and backoff weight, given those of the next lower order (None for bigrams)."""
        total, reserved_mass = _reserve_backoff_mass(*sums.values[:2])
        lower_total = (
            lower_order.values[0, find_rows(lower_order.keys, sums.keys[:-1])]
            if lower_order
            else self._unigram_mass[0]
        )
        return NgramTable(
            sums.keys,
            np.vstack(
                [
                    total,
                    reserved_mass
                    / total
                    * lower_total
                    / (lower_total - sums.values[2]),
                ]
            ),
        )

    def probability(
        self,
        ngrams: np.ndarray,
        counts: dict[int, NgramTable],
        contexts: dict[int, NgramTable],
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's predicted word given its context."""
        order = len(ngrams)
        if order not in counts:
            return (
                self.unigram_probability(ngrams[-1])
                if order == 1
                else self._backed_off(ngrams, counts, contexts)
            )
        indices = find_rows(counts[order].keys, ngrams)
        is_seen = indices >= 0
        probs = np.empty(len(indices))
        totals = contexts[order].values[
            0, find_rows(contexts[order].keys, ngrams[:-1, is_seen])
        ]
        probs[is_seen] = (
            self.discounted(order, counts[order].values[indices[is_seen]]) / totals
        )
        probs[~is_seen] = self._backed_off(ngrams[:, ~is_seen], counts, contexts)
        return probs

    def _backed_off(
        self,
        ngrams: np.ndarray,
        counts: dict[int, NgramTable],
        contexts: dict[int, NgramTable],
    ) -> np.ndarray:
        probs = self.probability(to_lower_order(ngrams), counts, contexts)
        if table := contexts.get(len(ngrams)):
            indices = find_rows(table.keys, ngrams[:-1])
            probs *= np.where(indices >= 0, table.values[1, indices], 1.0)
        return probs

    @cached_property
    def _unigram_mass(self) -> tuple[np.ndarray, np.ndarray]:
        counts = self.frequencies.counts
        reserved_mass = (
            counts - self.discounted(1, counts)
        ) @ self.frequencies.n_words_with
        return _reserve_backoff_mass(
            np.float64(self.frequencies.n_tokens), reserved_mass
        )


def _reserve_backoff_mass(
    total: np.ndarray, reserved_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount of one to contexts with no discounted counts, which would otherwise have no backoff mass."""
    return total + (reserved_mass == 0), reserved_mass + (reserved_mass == 0)
