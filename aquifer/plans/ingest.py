"""Queries that validate, ingest, export and upsert observations."""

from pyspark.sql import DataFrame, SparkSession

from aquifer.features.weather import (
    EVAPOTRANSPIRATION,
    MAX_TEMPERATURE,
    MEAN_TEMPERATURE,
    MIN_TEMPERATURE,
    PRESSURE,
    RAIN,
)
from aquifer.jobs.ingest import (
    apply_feed,
    check_headers,
    export_csv,
    ingest_csv,
    quarantine_csv,
    scan_csv,
)
from aquifer.schema import (
    DISTANCES,
    ECONOMY,
    KEY,
    LABEL,
    MESSAGE_ID,
    OBSERVATION_SCHEMA,
    OTHER_VOLUME,
    SITE_COMMUNE_COLUMNS,
    SITE_METHOD_COLUMNS,
    SITE_USAGES,
    STATION_PREFIX,
    WEATHER,
)
from aquifer.sources.csv_lines import infer_columns, parse_lines, find_duplicate_keys
from aquifer.sources.storage import new_scratch_dir
from aquifer.sources.tables import read_lines, get_table_location

STATION_COLUMNS = tuple(
    name
    for name in OBSERVATION_SCHEMA.names
    if name.startswith(STATION_PREFIX) and name != LABEL
)

# Projection for queries that return observations: all station and string columns, plus some numeric ones.
# The tables written by the jobs still contain every column.
SUMMARY_COLUMNS = (
    KEY,
    *STATION_COLUMNS,
    RAIN,
    EVAPOTRANSPIRATION,
    MEAN_TEMPERATURE,
    PRESSURE,
    "meteo_cloudiness",
    "prelev_volume_1",
    OTHER_VOLUME,
    *SITE_USAGES,
    *SITE_METHOD_COLUMNS,
    *SITE_COMMUNE_COLUMNS,
    *ECONOMY,
    "distance_piezo_hydro",
    LABEL,
)

# Projection for files with other layouts, covering more of the columns that senders reorder or spell differently.
DELIVERY_SUMMARY_COLUMNS = (
    KEY,
    *STATION_COLUMNS,
    RAIN,
    "meteo_sunshine_pct",
    MEAN_TEMPERATURE,
    MIN_TEMPERATURE,
    MAX_TEMPERATURE,
    PRESSURE,
    "meteo_humidity_duration_below_40pct",
    "meteo_radiation_ir",
    "prelev_volume_1",
    OTHER_VOLUME,
    SITE_USAGES[0],
    SITE_METHOD_COLUMNS[1],
    SITE_COMMUNE_COLUMNS[2],
    *ECONOMY[:3],
    *DISTANCES,
    LABEL,
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered file using its own header and return every record with its status."""
    records = scan_csv(
        spark,
        get_table_location(data_dir, "delivery_lines"),
        new_scratch_dir(spark, "scan"),
    )
    return records.selectExpr(
        "file_name", "line_number", "status", *DELIVERY_SUMMARY_COLUMNS
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivered file's header differs from the observation schema."""
    return check_headers(
        spark,
        get_table_location(data_dir, "delivery_lines"),
        new_scratch_dir(spark, "headers"),
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw archive into a typed table with one row per valid line."""
    ingested_df = ingest_csv(
        spark,
        _archive_location(data_dir),
        new_scratch_dir(spark, "ingest"),
        bad_headers="warn",
    )
    return ingested_df.selectExpr(*SUMMARY_COLUMNS)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line of the raw archive with its rejection reason."""
    rejected_df = quarantine_csv(
        spark, _archive_location(data_dir), new_scratch_dir(spark, "quarantine")
    )
    return rejected_df.select("line_id", "file_name", "reason", "column_name")


def csv_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the key and weather columns of the raw archive, ignoring invalid values in other columns."""
    return parse_lines(
        read_lines(spark, _archive_location(data_dir)), OBSERVATION_SCHEMA, WEATHER
    ).accepted


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw archive's column names with their inferred data types and roles."""
    return infer_columns(
        read_lines(spark, _archive_location(data_dir)), KEY, len(OBSERVATION_SCHEMA)
    )


def csv_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row keys in the raw archive."""
    return find_duplicate_keys(
        read_lines(spark, _archive_location(data_dir)), OBSERVATION_SCHEMA
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observations to CSV and read them back."""
    return export_csv(
        spark, get_table_location(data_dir), new_scratch_dir(spark, "export")
    ).selectExpr(*SUMMARY_COLUMNS)


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected measurements into the observations."""
    base_path = get_table_location(data_dir)
    feed_path = get_table_location(data_dir, "observation_feed")
    return apply_feed(
        spark, base_path, feed_path, new_scratch_dir(spark, "upsert")
    ).selectExpr(*SUMMARY_COLUMNS, MESSAGE_ID)


def _archive_location(data_dir: str) -> str:
    return get_table_location(data_dir, "observation_lines")
