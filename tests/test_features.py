"""Tests for the feature blocks and their query plans."""

import json
import re

import pytest

from aquifer.features.builder import ALL_BLOCKS, STANDARD_BLOCKS, FeatureBuilder
from aquifer.features.stations import filter_by_update_season
from aquifer.features.time_series import (
    DAY_FEATURES,
    WEATHER_LAG_FEATURES,
    build_time_series_features,
)
from aquifer.features.weather import (
    RAIN,
    SNOW_DEPTHS,
    WEATHER_FEATURES,
    WeatherRepair,
    filter_complete_cases,
)
from aquifer.features.withdrawal import usage_column_names
from aquifer.functions.dates import Season
from aquifer.plans import rows, time_series, weather
from aquifer.schema import KEY, LABEL, COORDINATE_COLUMNS, UPDATE_DATE, WEATHER
from aquifer.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    column,
    make_observations_df,
    get_physical_plan,
    session_settings,
)


def test_imputer_preserves_rows_and_non_null_values_except_snow_depths(
    spark, awkward_dir
):
    observations = load_table(spark, awkward_dir)
    imputed_df = WeatherRepair.fit(observations).transform(observations)
    before, after = (
        df.toArrow().to_pandas().set_index(KEY).sort_index()
        for df in (observations, imputed_df)
    )
    preserved_columns = [name for name in WEATHER_FEATURES if name not in SNOW_DEPTHS]
    assert (
        after[preserved_columns]
        .where(before[preserved_columns].notna())
        .equals(before[preserved_columns])
    )
    assert (
        after[preserved_columns].count().sum() > before[preserved_columns].count().sum()
    )


def test_complete_case_filter_drops_row_on_upper_bin_edge(spark):
    complete_row = dict.fromkeys(WEATHER, 1.0)
    df = make_observations_df(
        spark,
        complete_row,
        complete_row | {RAIN: 250.0},
        complete_row | {"meteo_cloudiness": None},
    )
    assert column(filter_complete_cases(WeatherRepair.fit(df).transform(df)), KEY) == [
        0,
        2,
    ]


@pytest.mark.parametrize(
    ("season", "expected"),
    [(Season.SUMMER, [0]), (Season.WINTER, [1]), (Season.SPRING, [])],
)
def test_season_filter_uses_update_date(spark, season, expected):
    df = make_observations_df(
        spark,
        *({UPDATE_DATE: text} for text in ("Sun Jul 14", "Tue Dec 03", None, "?"))
    )
    assert column(filter_by_update_season(df, season), KEY) == expected


def test_usage_column_names_are_unique_when_labels_differ_only_in_case():
    names = usage_column_names(
        ["", "EAU POTABLE", "Eau potable", "Eau turbinée (barrage)"]
    ).values()
    assert list(names) == [
        "usage_0_",
        "usage_1_eau_potable",
        "usage_2_eau_potable",
        "usage_3_eau_turbinee_barrage",
    ]


def test_time_series_block_lags_measurements_but_not_key_time_or_trend_columns(spark):
    df = make_observations_df(spark, {}).selectExpr(
        "*", "1 AS month", "1.5D AS level_trend"
    )
    features = build_time_series_features(df)
    assert features.columns[:8] == [KEY, *DAY_FEATURES] and len(features.columns) == 88


def test_builder_state_round_trips_and_plan_has_no_shuffle_or_python_udf(
    spark, awkward_dir
):
    builder = FeatureBuilder.fit(load_table(spark, awkward_dir), STANDARD_BLOCKS)
    restored = FeatureBuilder.from_state(json.loads(json.dumps(builder.to_state())))
    assert restored == builder
    plan = get_physical_plan(
        restored.transform(load_table(spark, awkward_dir, "scoring_observations"))
    )
    assert not re.search("Exchange|Join|Python", plan)


def test_all_blocks_use_raw_lags_and_do_not_require_label(spark, awkward_dir):
    observations = load_table(spark, awkward_dir)
    features = FeatureBuilder.fit(observations, ALL_BLOCKS).transform(
        observations.drop(LABEL)
    )
    assert len(set(features.columns)) == len(features.columns)
    assert_same_rows(
        features.select(KEY, *WEATHER_LAG_FEATURES),
        time_series.lag_features(spark, awkward_dir),
    )


@pytest.mark.parametrize(
    ("query", "allowed"),
    [
        (weather.weather_features, {KEY, *WEATHER_FEATURES, "meteo_amplitude_tn_tx"}),
        (
            time_series.lag_backfill_whole_table,
            {KEY, *COORDINATE_COLUMNS, RAIN, "meteo_radiation"},
        ),
        (rows.row_chunks, {KEY}),
    ],
)
def test_scans_prune_unused_columns(spark, tables, checkpointed_plans, query, allowed):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        read_schemas = re.findall(
            "ReadSchema: struct<(.*)>",
            "\n".join([get_physical_plan(query(spark, tables)), *checkpointed_plans]),
        )
    assert read_schemas and all(
        set(re.findall(r"(\w+):", schema)) <= allowed for schema in read_schemas
    )
