"""Station profiling: row counts, entity resolution, continuity breaks and reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lead,
    lit,
    trunc,
)

from aquifer.functions.dates import parse_date
from aquifer.operators.components import with_connected_component
from aquifer.operators.filters import all_not_null, equals
from aquifer.operators.frequencies import count_distinct_with_null
from aquifer.operators.joins import LookupTable
from aquifer.operators.sequences import with_count_rank
from aquifer.schema import (
    CONTINUITY_BREAK_CODE,
    CONTINUITY,
    DEPTH,
    KEY,
    MEASUREMENT_DATE,
    COORDINATE_COLUMNS,
    STATION_CODE,
)
from aquifer.sources.storage import checkpoint


def summarize_continuity(observations: DataFrame) -> DataFrame:
    """Return one row with the table shape and station and date counts, overall and for continuity breaks."""
    is_break = equals(CONTINUITY, CONTINUITY_BREAK_CODE)
    return observations.withColumn("_date", parse_date(MEASUREMENT_DATE)).agg(
        count("*").alias("n_rows"),
        lit(len(observations.columns)).alias("n_columns"),
        count_distinct_with_null(COORDINATE_COLUMNS).alias("n_stations"),
        count_distinct_with_null(["_date"]).alias("n_dates"),
        count_if(is_break).alias("n_break_rows"),
        count_distinct_with_null(COORDINATE_COLUMNS, is_break).alias(
            "n_break_stations"
        ),
        count_distinct_with_null(["_date"], is_break).alias("n_break_dates"),
    )


def summarize_date_quality(observations: DataFrame) -> DataFrame:
    """Return one row with the counts of valid, missing and unparseable measurement dates."""
    n_valid = count(parse_date(MEASUREMENT_DATE))
    n_non_null = count(MEASUREMENT_DATE)
    return observations.agg(
        n_valid.alias("n_valid"),
        (count("*") - n_non_null).alias("n_missing"),
        (n_non_null - n_valid).alias("n_invalid"),
    )


def count_observations_by_location(observations: DataFrame) -> DataFrame:
    """Return the minimum key, row count, distinct station code count and row-count rank per coordinate pair."""
    stations_df = observations.groupBy(*COORDINATE_COLUMNS).agg(
        F.min(KEY).alias("first_row_index"),
        count("*").alias("n_rows"),
        count_distinct(STATION_CODE).alias("n_codes"),
    )
    ranked_df = with_count_rank(checkpoint(stations_df), "station_rank", "n_rows")
    return ranked_df.select(
        "first_row_index", *COORDINATE_COLUMNS, "n_rows", "n_codes", "station_rank"
    )


def group_stations_by_shared_location(observations: DataFrame) -> DataFrame:
    """Assign each station code to a connected component of codes linked by shared coordinates.

    Each component is identified by its smallest code and has ``n_codes`` codes at ``n_positions`` locations.
    """
    locations_df = (
        observations.filter(isnotnull(STATION_CODE))
        .select(STATION_CODE, *COORDINATE_COLUMNS)
        .distinct()
    )
    components_df = with_connected_component(
        checkpoint(locations_df), STATION_CODE, COORDINATE_COLUMNS, "_group"
    )
    groups_df = components_df.groupBy("_group").agg(
        F.min(STATION_CODE).alias("group_code"),
        count_distinct(STATION_CODE).alias("n_codes"),
        count_distinct(*COORDINATE_COLUMNS).alias("n_positions"),
    )
    codes_df = components_df.select(STATION_CODE, "_group").distinct()
    return LookupTable.build(groups_df).attach(codes_df, ["_group"]).drop("_group")


def find_monthly_gaps(observations: DataFrame) -> DataFrame:
    """Return the months with no depth reading between each station's first and last measurement date.

    ``n_rows`` is 0 for a month with no observations. A month is ``fillable`` if the station has a depth
    in the same month of another year. The window functions run over monthly aggregates, so they are
    not affected by skew in the number of observations per station.
    """
    monthly_df = (
        observations.groupBy(
            STATION_CODE, trunc(parse_date(MEASUREMENT_DATE), "month").alias("reported")
        )
        .agg(count("*").alias("n_reported"), (count(DEPTH) > 0).alias("has_depth"))
        .filter(all_not_null([STATION_CODE, "reported"]))
    )
    station_window = Window.partitionBy(STATION_CODE)
    month_before_next_report = add_months(
        lead("reported").over(station_window.orderBy("reported")), -1
    )
    intervals_df = monthly_df.withColumns(
        {
            "until": coalesce(month_before_next_report, "reported"),
            "months_with_depth": expr(
                "collect_set(if(has_depth, month(reported), NULL))"
            ).over(station_window),
        }
    )
    return (
        intervals_df.withColumn(
            "month_start", expr("explode(sequence(reported, until, INTERVAL 1 MONTH))")
        )
        .filter("month_start > reported OR NOT has_depth")
        .selectExpr(
            STATION_CODE,
            "month_start",
            "if(month_start = reported, n_reported, 0) AS n_rows",
            "array_contains(months_with_depth, month(month_start)) AS fillable",
        )
    )
