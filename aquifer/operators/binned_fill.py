"""Sequential imputation of columns from rows in the same bins of other columns.

A later rule may bin a column that an earlier rule has imputed, but all rules can still be fitted in one
scan. An imputed value depends only on the row's bins, so rows with the same bins and null pattern are
imputed identically. The table is aggregated to sums and counts per bin combination, a summary whose
size is bounded by the bin edges alone, and the rules are fitted in order on that summary.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from aquifer.functions.bins import Bins
from aquifer.functions.sql_text import array_of, double_literal, quoted, text_literal
from aquifer.operators.columns import create_literal_df, nan_to_null
from aquifer.operators.frequencies import MAJORITY_THRESHOLD

# Sentinel bin indices in the summary. A missing value (GAP) may later be imputed into a bin; an outlier cannot.
GAP, OUTLIER = -1, -2

# The summary is collected to the driver, so rules with more possible bin combinations than this are rejected.
MAX_SUMMARY_ROWS = 1_000_000


@dataclass(frozen=True)
class FillRule:
    """Impute ``target`` with the mean of its non-null values in the same cell (combination of the ``by`` bins).

    With ``majority``, the target is a 0/1 flag and is imputed as 1 if that mean exceeds 0.5, otherwise 0.
    """

    target: str
    by: tuple[Bins, ...]
    majority: bool = False

    @property
    def shape(self) -> tuple[int, ...]:
        return tuple(len(bins.lower_edges) for bins in self.by)

    def cell_names(self) -> list[str]:
        """Return each cell's lower bin edges joined by ``|``, in cell index order."""
        return [
            "|".join(map(str, edges))
            for edges in product(*(bins.lower_edges for bins in self.by))
        ]

    def cell_sql(self) -> str:
        """Return SQL for a row's cell index, which is null if any of its bin indices is null."""
        index_sql = "0"
        for bins, size in zip(self.by, self.shape):
            index_sql = f"({index_sql}) * {size} + {bins.number_sql()}"
        return index_sql

    def fill_value(self, total: float, n_known: int) -> float | None:
        if self.majority:
            return float(total > MAJORITY_THRESHOLD * n_known)
        return total / n_known if n_known and not math.isnan(total) else None


class CellStatistics(NamedTuple):
    """A rule's fitted statistics for one bin combination."""

    n_known: int
    fill_value: float | None


@dataclass(frozen=True)
class BinnedFill:
    """A fitted imputer: the rules in application order, and the cell statistics for each rule's target."""

    rules: tuple[FillRule, ...]
    cells: dict[str, list[CellStatistics]]

    @classmethod
    def fit(cls, df: DataFrame, rules: Sequence[FillRule]) -> Self:
        """Fit all rules in one scan. Each rule must have a distinct target."""
        if len({rule.target for rule in rules}) < len(rules):
            raise ValueError("a column can be the target of one rule only")
        summary = _BinSummary.scan(df, rules)
        return cls(tuple(rules), {rule.target: summary.play(rule) for rule in rules})

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the target columns. Fitted values are inlined as literals, so no join or shuffle is needed."""
        df, pending = nan_to_null(df, _referenced_columns(self.rules)), {}
        for rule in self.rules:
            # Batch rules into one projection until a rule depends on a column imputed in that batch.
            if any(bins.column in pending for bins in rule.by):
                df, pending = df.withColumns(pending), {}
            pending[rule.target] = expr(
                f"coalesce({quoted(rule.target)}, {self._estimate_sql(rule)})"
            )
        return df.withColumns(pending)

    def errors(self, df: DataFrame, baselines: Mapping[str, float]) -> DataFrame:
        """Evaluate each rule's estimates against the observed values in ``df``, in one scan.

        For each ``column_name``, return ``n_known`` (non-null values) and ``n_tested`` (those with an estimate),
        plus two mean absolute errors over the tested values: ``repair_error`` for the rule and ``constant_error``
        for the column's constant in ``baselines``. A column's bins never depend on the column itself, so no
        values need to be masked for evaluation.
        """
        actuals = {rule: f"_truth_{i}" for i, rule in enumerate(self.rules)}
        df = nan_to_null(df, _referenced_columns(self.rules))
        filled = self.transform(
            df.withColumns(
                {actual: col(quoted(rule.target)) for rule, actual in actuals.items()}
            )
        )
        structs = []
        for rule, actual in actuals.items():
            filter_sql = f"FILTER (WHERE {actual}_estimate IS NOT NULL)"
            structs.append(
                f"""struct(
                {text_literal(rule.target)} AS column_name, count({actual}) AS n_known,
                count({actual}) {filter_sql} AS n_tested, avg(abs({actual}_estimate - {actual})) AS repair_error,
                avg(abs({double_literal(baselines.get(rule.target))} - {actual})) {filter_sql} AS constant_error)"""
            )
        estimates = (
            f"{self._estimate_sql(rule)} AS {actual}_estimate"
            for rule, actual in actuals.items()
        )
        comparison_df = filled.selectExpr(*actuals.values(), *estimates)
        return comparison_df.selectExpr(f"{array_of(structs)} AS entries").selectExpr(
            "inline(entries)"
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the non-null count and fill value for every cell of every rule, including empty cells."""
        rows = [
            (rule.target, name, *cell)
            for rule in self.rules
            for name, cell in zip(rule.cell_names(), self.cells[rule.target])
        ]
        return create_literal_df(
            spark,
            rows,
            "column_name string, cell string, n_known bigint, fill_value double",
        )

    def _estimate_sql(self, rule: FillRule) -> str:
        values = array_of(
            double_literal(cell.fill_value) for cell in self.cells[rule.target]
        )
        return f"get({values}, {rule.cell_sql()})"


@dataclass
class _BinSummary:
    """The bin indices and per-target sums and counts of each observed bin combination."""

    bin_numbers: dict[Bins, np.ndarray]
    sums: dict[str, np.ndarray]
    counts: dict[str, np.ndarray]

    @classmethod
    def scan(cls, df: DataFrame, rules: Sequence[FillRule]) -> Self:
        all_bins = list(dict.fromkeys(bins for rule in rules for bins in rule.by))
        if math.prod(len(bins.lower_edges) + 2 for bins in all_bins) > MAX_SUMMARY_ROWS:
            raise ValueError(
                "these rules combine too many bins; fit them as several shorter cascades"
            )
        group_keys = {
            f"bin_{i}": f"coalesce({bins.number_sql()}, if({quoted(bins.column)} IS NULL, {GAP}, {OUTLIER}))"
            for i, bins in enumerate(all_bins)
        }
        targets = [rule.target for rule in rules]
        table = (
            nan_to_null(df, _referenced_columns(rules))
            .groupBy(
                *(expr(f"{bin_sql} AS {name}") for name, bin_sql in group_keys.items())
            )
            .agg(
                *(
                    expr(f"coalesce(sum({quoted(name)}), 0D) AS sum_{i}")
                    for i, name in enumerate(targets)
                ),
                *(
                    expr(f"count({quoted(name)}) AS count_{i}")
                    for i, name in enumerate(targets)
                ),
            )
            .toArrow()
            .sort_by([(name, "ascending") for name in group_keys])
        )

        def to_arrays(prefix: str, keys: Sequence) -> dict:
            return {
                key: table[f"{prefix}_{i}"].to_numpy().copy()
                for i, key in enumerate(keys)
            }

        return cls(
            to_arrays("bin", all_bins),
            to_arrays("sum", targets),
            to_arrays("count", targets),
        )

    def play(self, rule: FillRule) -> list[CellStatistics]:
        """Fit a rule's cell statistics, and update the summary in place with the bins of the imputed values."""
        binned = np.flatnonzero(
            np.all([self.bin_numbers[bins] >= 0 for bins in rule.by], axis=0)
        )
        cell_ids = np.ravel_multi_index(
            [self.bin_numbers[bins][binned] for bins in rule.by], rule.shape
        )
        n_cells = math.prod(rule.shape)
        sums = np.bincount(
            cell_ids, weights=self.sums[rule.target][binned], minlength=n_cells
        )
        counts = np.bincount(
            cell_ids, weights=self.counts[rule.target][binned], minlength=n_cells
        )
        cells = [
            CellStatistics(int(n), rule.fill_value(float(total), int(n)))
            for total, n in zip(sums, counts)
        ]
        for bins, bin_ids in self.bin_numbers.items():
            if bins.column == rule.target:
                imputed_bin_ids = np.array(
                    [bins.number_of(cell.fill_value, outside=OUTLIER) for cell in cells]
                )
                bin_ids[binned] = np.where(
                    bin_ids[binned] == GAP, imputed_bin_ids[cell_ids], bin_ids[binned]
                )
        return cells


def _referenced_columns(rules: Sequence[FillRule]) -> set[str]:
    return {
        name
        for rule in rules
        for name in (rule.target, *(bins.column for bins in rule.by))
    }
