"""Weather features, with missing values imputed in stages from related readings."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from aquifer.functions.bins import Bins
from aquifer.operators.binned_fill import BinnedFill, CellStatistics, FillRule
from aquifer.operators.filters import (
    all_not_null,
    equals,
    filter_without_pushdown,
    overwrite_where,
)
from aquifer.operators.impute import fill_from_range_identity
from aquifer.schema import WEATHER

RAIN = "meteo_rain_height"
EVAPOTRANSPIRATION = "meteo_evapotranspiration_grid"
MEAN_TEMPERATURE = "meteo_temperature_avg"
MIN_TEMPERATURE = "meteo_temperature_min"
MAX_TEMPERATURE = "meteo_temperature_max"
AMPLITUDE = "meteo_amplitude_tn_tx"
PRESSURE = "meteo_pressure_avg"
FROST = "meteo_frost_duration"
DIRECT_RADIATION = "meteo_radiation_direct"
RADIATION = "meteo_radiation"
SNOW_FLAG = "meteo_if_snow"
SNOW_DEPTHS = ("meteo_snow_height", "meteo_snow_thickness_max")

# Columns that are too sparse to impute or are redundant with other columns.
UNUSED_WEATHER_COLUMNS = (
    "meteo_radiation_ir",
    "meteo_cloudiness",
    "meteo_wetting_duration",
    AMPLITUDE,
    "meteo_snow_thickness_6h",
)
WEATHER_FEATURES = tuple(name for name in WEATHER if name not in UNUSED_WEATHER_COLUMNS)

# Predictor columns from which the other weather columns are imputed.
REQUIRED_WEATHER_COLUMNS = (
    RAIN,
    MIN_TEMPERATURE,
    MAX_TEMPERATURE,
    FROST,
    EVAPOTRANSPIRATION,
)

# Bin edges, in the units of each reading.
MIN_TEMPERATURE_BINS = Bins(MIN_TEMPERATURE, (-30, 5, 10, 15, 20, 40))
MAX_TEMPERATURE_BINS = Bins(MAX_TEMPERATURE, (-10, 20, 30, 40, 60))
EVAPOTRANSPIRATION_BINS = Bins(EVAPOTRANSPIRATION, (0, 2, 4, 6, 8, 10))
FROST_BINS = Bins(FROST, (0, 100, 1000, 1500))
RADIATION_BINS = Bins(RADIATION, (0, 500, 1000, 1500, 3500))
DIRECT_RADIATION_BINS = Bins(DIRECT_RADIATION, (0, 700, 1000, 2000, 5000))
RAIN_BINS = Bins(RAIN, (0, 0.2, 1, 250))

BINS_BY_RANGE_COLUMN = {
    "temp_range_min": MIN_TEMPERATURE_BINS,
    "temp_range_max": MAX_TEMPERATURE_BINS,
    "evapotranspiration_range": EVAPOTRANSPIRATION_BINS,
    "frost_range": FROST_BINS,
    "radiation_range": RADIATION_BINS,
    "radiation_direct_range": DIRECT_RADIATION_BINS,
    "rain_height_range": RAIN_BINS,
}

# Order matters: radiation and then direct radiation are imputed before later rules bin on them.
IMPUTATION_RULES = (
    FillRule(MEAN_TEMPERATURE, (MIN_TEMPERATURE_BINS, MAX_TEMPERATURE_BINS)),
    FillRule(RADIATION, (EVAPOTRANSPIRATION_BINS, MAX_TEMPERATURE_BINS)),
    FillRule(SNOW_FLAG, (FROST_BINS, MAX_TEMPERATURE_BINS), majority=True),
    FillRule(DIRECT_RADIATION, (RADIATION_BINS,)),
    FillRule("meteo_sunshine_pct", (DIRECT_RADIATION_BINS,)),
    FillRule(PRESSURE, (RAIN_BINS,)),
    FillRule("meteo_humidity_min", (RADIATION_BINS,)),
    FillRule("meteo_humidity_duration_below_40pct", (RADIATION_BINS,)),
    FillRule("meteo_humidity_duration_above_80pct", (RADIATION_BINS,)),
    FillRule("meteo_humidity_avg", (RADIATION_BINS,)),
)


@dataclass(frozen=True)
class WeatherRepair:
    """Weather imputer that is fitted on one table and can be applied to any batch or streaming DataFrame."""

    fill: BinnedFill

    @classmethod
    def fit(cls, observations: DataFrame) -> Self:
        return cls(BinnedFill.fit(impute_temperatures(observations), IMPUTATION_RULES))

    def transform(self, observations: DataFrame) -> DataFrame:
        """Impute the weather columns row by row. Values stay missing when a required predictor has no bin.

        Existing values are preserved, except snow depths, which are set to 0 on days without snow.
        """
        imputed_df = self.fill.transform(impute_temperatures(observations))
        return overwrite_where(imputed_df, equals(SNOW_FLAG, 0), SNOW_DEPTHS, 0.0)

    def to_state(self) -> dict:
        return self.fill.cells

    @classmethod
    def from_state(cls, state: dict) -> Self:
        cells = {
            target: [CellStatistics(*cell) for cell in cell_stats]
            for target, cell_stats in state.items()
        }
        return cls(BinnedFill(IMPUTATION_RULES, cells))


def impute_temperatures(observations: DataFrame) -> DataFrame:
    """Derive a missing temperature minimum, maximum or amplitude from the other two."""
    return fill_from_range_identity(
        observations, MIN_TEMPERATURE, MAX_TEMPERATURE, AMPLITUDE
    )


def bin_label_columns() -> dict[str, Column]:
    """Return the bin label expression for each binned reading, keyed by range column name."""
    return {name: bins.label() for name, bins in BINS_BY_RANGE_COLUMN.items()}


def filter_required_weather(observations: DataFrame) -> DataFrame:
    """Impute temperatures, then keep the rows where all required weather columns are non-null."""
    return impute_temperatures(observations).filter(
        all_not_null(REQUIRED_WEATHER_COLUMNS)
    )


def filter_complete_cases(imputed_df: DataFrame) -> DataFrame:
    """Keep the imputed rows with no null weather features and no readings outside their bin ranges."""
    in_range = expr(
        " AND ".join(
            f"{bins.number_sql()} IS NOT NULL" for bins in BINS_BY_RANGE_COLUMN.values()
        )
    )
    return filter_without_pushdown(
        imputed_df, all_not_null(WEATHER_FEATURES) & in_range
    )
