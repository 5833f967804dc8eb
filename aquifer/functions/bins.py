"""Half-open bins over a numeric column."""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from aquifer.functions.sql_text import array_of, double_literal, quoted


@dataclass(frozen=True)
class Bins:
    """Half-open intervals [low, high) over a column, defined by strictly increasing ``edges``.

    Null, NaN, values below the first edge and values at or above the last edge are not assigned a bin.
    """

    column: str
    edges: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                f"bins of {self.column} need two or more rising edges, got {self.edges}"
            )

    @property
    def lower_edges(self) -> tuple[float, ...]:
        return self.edges[:-1]

    def number_of(self, value: float | None, outside: int | None = None) -> int | None:
        """Return the zero-based bin index of ``value``, or ``outside`` if it is missing or out of range."""
        if value is None or not self.edges[0] <= value < self.edges[-1]:
            return outside
        return bisect_right(self.edges, value) - 1

    def number_sql(self) -> str:
        """Return a SQL expression for each row's zero-based bin index."""
        bin_indices = ["NULL", *range(len(self.lower_edges))]
        when_clauses = (
            f"WHEN {quoted(self.column)} < {double_literal(edge)} THEN {bin_index}"
            for edge, bin_index in zip(self.edges, bin_indices)
        )
        return f"CASE {' '.join(when_clauses)} END"

    def label(self) -> Column:
        """Return each row's bin label, formatted as ``low-high`` (for example ``0.2-1``)."""
        labels = array_of(f"'{low}-{high}'" for low, high in pairwise(self.edges))
        return expr(f"get({labels}, {self.number_sql()})")
