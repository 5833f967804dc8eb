"""Helpers for building SQL expression strings.

Projections over dozens of columns are written as SQL because a string is sent to the JVM once,
while the Column API makes a round trip for every expression node.
"""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Backtick-quote and escape a column name for use in SQL and ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Return a SQL double literal with no loss of precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def text_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded so that quotes, backslashes and ``${name}`` are not interpreted."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array_of(expressions: Iterable[str]) -> str:
    """Return a SQL array of the given expressions."""
    return f"array({', '.join(expressions)})"
