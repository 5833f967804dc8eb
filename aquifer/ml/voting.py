"""Join per-feature statistics from a tree ensemble to feature names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from aquifer.operators.columns import create_literal_df


def with_feature_values(
    names_df: DataFrame, rows: Iterable[Sequence], schema: str, defaults: Sequence
) -> DataFrame:
    """Left join ``rows`` on ``feature_position`` to add the ``schema`` columns. Unused features get ``defaults``."""
    stats = create_literal_df(
        names_df.sparkSession, rows, f"feature_position int, {schema}"
    )
    return names_df.join(broadcast(stats), "feature_position", "left").fillna(
        dict(zip(stats.columns[1:], defaults))
    )
