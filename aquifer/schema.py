"""Column names and declared schemas of the groundwater tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "row_index"
LABEL = "piezo_groundwater_level_category"

STATION_CODE = "piezo_station_bss_code"
UPDATE_DATE = "piezo_station_update_date"
DEPTH = "piezo_station_investigation_depth"
ALTITUDE = "piezo_station_altitude"
LONGITUDE = "piezo_station_longitude"
LATITUDE = "piezo_station_latitude"
MEASUREMENT_DATE = "piezo_measurement_date"
OBTENTION_MODE = "piezo_obtention_mode"
STATUS = "piezo_status"
QUALIFICATION = "piezo_qualification"
CONTINUITY = "piezo_continuity_code"
PRODUCER = "piezo_producer_name"
NATURE_CODE = "piezo_measure_nature_code"
NATURE_NAME = "piezo_measure_nature_name"

# The continuity code of a measurement that follows a break in its series.
CONTINUITY_BREAK_CODE = 1

STATION_PREFIX = "piezo_"
COORDINATE_COLUMNS = (LONGITUDE, LATITUDE)
STATION_CATEGORICAL_COLUMNS = (
    OBTENTION_MODE,
    STATUS,
    QUALIFICATION,
    PRODUCER,
    NATURE_CODE,
    NATURE_NAME,
)

# Daily weather columns, in schema order.
WEATHER = (
    "meteo_rain_height",
    "meteo_evapotranspiration_grid",
    "meteo_sunshine_pct",
    "meteo_temperature_avg",
    "meteo_temperature_min",
    "meteo_temperature_max",
    "meteo_amplitude_tn_tx",
    "meteo_humidity_avg",
    "meteo_humidity_min",
    "meteo_pressure_avg",
    "meteo_cloudiness",
    "meteo_frost_duration",
    "meteo_wetting_duration",
    "meteo_humidity_duration_below_40pct",
    "meteo_humidity_duration_above_80pct",
    "meteo_radiation_direct",
    "meteo_radiation",
    "meteo_radiation_ir",
    "meteo_if_snow",
    "meteo_snow_height",
    "meteo_snow_thickness_6h",
    "meteo_snow_thickness_max",
)


def _slot_columns(prefix: str) -> tuple[str, ...]:
    """Return the column names for one attribute of an observation's three withdrawal sites."""
    return tuple(f"{prefix}_{slot}" for slot in range(3))


SITE_VOLUMES = _slot_columns("prelev_volume")
OTHER_VOLUME = "prelev_other_volume_sum"
SITE_USAGES = _slot_columns("prelev_usage_label")
SITE_LONGITUDE_COLUMNS = _slot_columns("prelev_longitude")
SITE_LATITUDE_COLUMNS = _slot_columns("prelev_latitude")
SITE_METHOD_COLUMNS = _slot_columns("prelev_volume_obtention_mode_label")
SITE_COMMUNE_COLUMNS = _slot_columns("prelev_commune_code_insee")

POPULATION = "insee_pop_commune"
ECONOMY = (
    "insee_pct_agri",
    POPULATION,
    "insee_med_living_level",
    "insee_pct_ind",
    "insee_pct_const",
)
DISTANCES = ("distance_piezo_hydro", "distance_piezo_meteo")

MESSAGE_ID = "message_id"
SENT_AT = "sent_at"
# Versions of an observation are ordered by these columns; the highest is the current version.
VERSION_COLUMNS = (SENT_AT, MESSAGE_ID)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


OBSERVATION_SCHEMA = StructType(
    _fields(LongType(), KEY)
    + _fields(StringType(), STATION_CODE, UPDATE_DATE)
    + _fields(DoubleType(), DEPTH, ALTITUDE, LONGITUDE, LATITUDE)
    + _fields(StringType(), MEASUREMENT_DATE, OBTENTION_MODE, STATUS, QUALIFICATION)
    + _fields(LongType(), CONTINUITY)
    + _fields(StringType(), PRODUCER, NATURE_CODE, NATURE_NAME)
    + _fields(DoubleType(), *WEATHER, *SITE_VOLUMES, OTHER_VOLUME)
    + _fields(StringType(), *SITE_USAGES)
    + _fields(DoubleType(), *SITE_LONGITUDE_COLUMNS, *SITE_LATITUDE_COLUMNS)
    + _fields(StringType(), *SITE_METHOD_COLUMNS, *SITE_COMMUNE_COLUMNS)
    + [
        StructField(name, DoubleType() if name == POPULATION else StringType())
        for name in ECONOMY
    ]
    + _fields(DoubleType(), *DISTANCES)
    + _fields(StringType(), LABEL)
)
SCORING_SCHEMA = StructType(
    [field for field in OBSERVATION_SCHEMA if field.name != LABEL]
)
FEED_SCHEMA = StructType(
    _fields(LongType(), MESSAGE_ID)
    + _fields(TimestampNTZType(), SENT_AT)
    + OBSERVATION_SCHEMA.fields
)

# Substring replacements that normalize raw CSV headers to table column names.
HEADER_REPLACEMENTS = {"%": "pct", "radiation_IR": "radiation_ir"}


def normalize_column_name(header: str) -> str:
    """Convert a CSV header to its column name, e.g. ``meteo_sunshine_%`` to ``meteo_sunshine_pct``."""
    for substring, replacement in HEADER_REPLACEMENTS.items():
        header = header.replace(substring, replacement)
    return header


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``source``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
