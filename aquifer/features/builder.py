"""Assemble feature blocks into a single feature table.

Blocks are projections of the same rows, so no join is needed. Only the recent-weather block
requires a shuffle; without it, the builder also supports streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum, auto
from typing import Self

from pyspark.sql import DataFrame

from aquifer.features.economy import economy_columns
from aquifer.features.stations import STATION_FEATURES
from aquifer.features.time_series import (
    WEATHER_LAG_FEATURES,
    SEASONALITY_FEATURES,
    seasonality_columns,
    with_calendar_features,
    with_weather_lags,
)
from aquifer.features.weather import WEATHER_FEATURES, WeatherRepair
from aquifer.features.withdrawal import USAGE, usage_labels, withdrawal_columns
from aquifer.functions.dates import CALENDAR_PARTS
from aquifer.operators.columns import nan_to_null
from aquifer.schema import DISTANCES, ECONOMY, KEY


class FeatureBlock(StrEnum):
    """A group of related features."""

    WEATHER = auto()
    STATION = auto()
    WITHDRAWAL = auto()
    USAGES = auto()
    SEASONALITY = auto()
    ECONOMY = auto()
    DISTANCES = auto()
    CALENDAR = auto()
    RECENT_WEATHER = auto()


BASE_BLOCKS = (
    FeatureBlock.WEATHER,
    FeatureBlock.STATION,
    FeatureBlock.WITHDRAWAL,
    FeatureBlock.USAGES,
)
STANDARD_BLOCKS = (*BASE_BLOCKS, FeatureBlock.SEASONALITY)
ALL_BLOCKS = tuple(FeatureBlock)


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds the selected feature blocks, using a fitted imputer for the weather block."""

    blocks: tuple[FeatureBlock, ...]
    weather: WeatherRepair | None

    @classmethod
    def fit(
        cls, observations: DataFrame, blocks: Sequence[FeatureBlock] = STANDARD_BLOCKS
    ) -> Self:
        return cls(
            tuple(blocks),
            WeatherRepair.fit(observations) if FeatureBlock.WEATHER in blocks else None,
        )

    def transform(
        self, observations: DataFrame, keep: Sequence[str] = (KEY,)
    ) -> DataFrame:
        """Return the ``keep`` columns followed by each block's features, preserving all rows."""
        rows = nan_to_null(observations)
        feature_names = []
        if FeatureBlock.RECENT_WEATHER in self.blocks:
            # Lags use the raw readings, so compute them before weather imputation.
            rows = with_weather_lags(rows)
        for block in self.blocks:
            rows, block_features = self._add(block, rows)
            feature_names += block_features
        return rows.selectExpr(*dict.fromkeys([*keep, *feature_names]))

    def to_state(self) -> dict:
        weather_state = self.weather and self.weather.to_state()
        return {"blocks": self.blocks, "weather": weather_state}

    @classmethod
    def from_state(cls, state: dict) -> Self:
        imputer = state["weather"] and WeatherRepair.from_state(state["weather"])
        return cls(tuple(map(FeatureBlock, state["blocks"])), imputer)

    def _add(
        self, block: FeatureBlock, rows: DataFrame
    ) -> tuple[DataFrame, Sequence[str]]:
        match block:
            case FeatureBlock.WEATHER:
                return self.weather.transform(rows), WEATHER_FEATURES
            case FeatureBlock.STATION:
                return rows, STATION_FEATURES
            case FeatureBlock.WITHDRAWAL:
                columns = withdrawal_columns()
                return rows.withColumns(columns), list(columns)
            case FeatureBlock.USAGES:
                return rows.withColumn(USAGE, usage_labels()), [USAGE]
            case FeatureBlock.SEASONALITY:
                return rows.withColumns(seasonality_columns()), SEASONALITY_FEATURES
            case FeatureBlock.ECONOMY:
                return rows.withColumns(economy_columns()), ECONOMY
            case FeatureBlock.DISTANCES:
                return rows, DISTANCES
            case FeatureBlock.CALENDAR:
                return with_calendar_features(rows), list(CALENDAR_PARTS)
            case FeatureBlock.RECENT_WEATHER:
                return rows, WEATHER_LAG_FEATURES
