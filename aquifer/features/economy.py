"""Commune-level economic features, most of which arrive as strings."""

from pyspark.sql import Column

from aquifer.functions.numbers import to_number
from aquifer.schema import ECONOMY, POPULATION


def economy_columns() -> dict[str, Column]:
    """Parse the string columns as doubles, keeping their names. Non-numeric text and decimal commas become null."""
    return {name: to_number(name) for name in ECONOMY if name != POPULATION}
