"""Tests that every named query with an exact result matches its DuckDB reference SQL."""

import pytest

from aquifer.plans import (
    encoding,
    encoding_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
    rows,
    rows_sql,
    stations,
    stations_sql,
    time_series,
    time_series_sql,
    weather,
    weather_sql,
)
from tests.support import assert_matches_sql, get_physical_plan

SQL_BY_PLAN = {
    weather.temperature_identity_fill: weather_sql.TEMPERATURE_IDENTITY_FILL,
    weather.weather_bins: weather_sql.WEATHER_BINS,
    weather.weather_features: weather_sql.WEATHER_FEATURES,
    weather.weather_features_scoring: weather_sql.WEATHER_FEATURES_SCORING,
    weather.weather_fill_statistics: weather_sql.WEATHER_FILL_STATISTICS,
    weather.weather_fill_error: weather_sql.WEATHER_FILL_ERROR,
    weather.imputation_audit: weather_sql.IMPUTATION_AUDIT,
    weather.weather_complete_cases: weather_sql.WEATHER_COMPLETE_CASES,
    weather.weather_correlation_strength: weather_sql.WEATHER_CORRELATION_STRENGTH,
    weather.summer_station_weather: weather_sql.SUMMER_STATION_WEATHER,
    features.withdrawal_features: features_sql.WITHDRAWAL_FEATURES,
    features.seasonality_features: features_sql.SEASONALITY_FEATURES,
    features.economy_features: features_sql.ECONOMY_FEATURES,
    features.station_distance_features: features_sql.STATION_DISTANCE_FEATURES,
    features.scoring_feature_table: features_sql.SCORING_FEATURE_TABLE,
    features.usage_counts: features_sql.USAGE_COUNTS,
    features.commune_counts: features_sql.COMMUNE_COUNTS,
    features.feature_checkpoint: features_sql.FEATURE_CHECKPOINT,
    features.feature_names: features_sql.FEATURE_NAMES,
    features.preprocess_matrix: features_sql.PREPROCESS_MATRIX,
    ingest.csv_ingest: ingest_sql.CSV_INGEST,
    ingest.csv_quarantine: ingest_sql.CSV_QUARANTINE,
    ingest.csv_scan_columns: ingest_sql.CSV_SCAN_COLUMNS,
    ingest.csv_schema_inference: ingest_sql.CSV_SCHEMA_INFERENCE,
    ingest.csv_repeated_keys: ingest_sql.CSV_REPEATED_KEYS,
    ingest.csv_export: ingest_sql.CSV_EXPORT,
    ingest.observation_upsert: ingest_sql.OBSERVATION_UPSERT,
    encoding.fill_median: encoding_sql.FILL_MEDIAN,
    encoding.fill_most_frequent: encoding_sql.FILL_MOST_FREQUENT,
    encoding.label_encode: encoding_sql.LABEL_ENCODE,
    encoding.label_map_store: encoding_sql.LABEL_MAP_STORE,
    encoding.one_hot: encoding_sql.ONE_HOT,
    encoding.factorize_stations: encoding_sql.FACTORIZE_STATIONS,
    profiling.profile_columns: profiling_sql.PROFILE_COLUMNS,
    profiling.missing_report: profiling_sql.MISSING_REPORT,
    profiling.first_missing_columns: profiling_sql.FIRST_MISSING_COLUMNS,
    profiling.describe_numeric: profiling_sql.DESCRIBE_NUMERIC,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.value_frequencies: profiling_sql.VALUE_FREQUENCIES,
    profiling.station_correlation_matrix: profiling_sql.STATION_CORRELATION_MATRIX,
    profiling.correlated_pairs: profiling_sql.CORRELATED_PAIRS,
    profiling.train_scoring_comparison: profiling_sql.TRAIN_SCORING_COMPARISON,
    stations.station_profile_repair: stations_sql.STATION_PROFILE_REPAIR,
    stations.scoring_gap_review: stations_sql.SCORING_GAP_REVIEW,
    stations.station_screen_encode: stations_sql.STATION_SCREEN_ENCODE,
    stations.continuity_summary: stations_sql.CONTINUITY_SUMMARY,
    stations.station_observation_counts: stations_sql.STATION_OBSERVATION_COUNTS,
    stations.station_identity_groups: stations_sql.STATION_IDENTITY_GROUPS,
    stations.station_month_gaps: stations_sql.STATION_MONTH_GAPS,
    stations.station_month_depth: stations_sql.STATION_MONTH_DEPTH,
    stations.station_snow_months: stations_sql.STATION_SNOW_MONTHS,
    time_series.filter_season: time_series_sql.FILTER_SEASON,
    time_series.season_class_balance: time_series_sql.SEASON_CLASS_BALANCE,
    time_series.usual_class_baseline: time_series_sql.USUAL_CLASS_BASELINE,
    time_series.calendar_features: time_series_sql.CALENDAR_FEATURES,
    time_series.lag_features: time_series_sql.LAG_FEATURES,
    time_series.backfill_by_station: time_series_sql.BACKFILL_BY_STATION,
    time_series.lag_backfill_whole_table: time_series_sql.LAG_BACKFILL_WHOLE_TABLE,
    time_series.time_series_features: time_series_sql.TIME_SERIES_FEATURES,
    rows.head_rows: rows_sql.HEAD_ROWS,
    rows.row_chunks: rows_sql.ROW_CHUNKS,
    rows.row_filters: rows_sql.ROW_FILTERS,
}


@pytest.mark.parametrize("query", SQL_BY_PLAN, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    result_df = query(spark, tables)
    plan = get_physical_plan(result_df)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result_df, SQL_BY_PLAN[query], tables)
