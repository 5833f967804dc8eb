"""Incremental per-station monthly mean depths and lag features, with support for corrections.

A correction can move an observation to another station or date, and a streaming aggregation cannot
retract the old value. These jobs instead store the few columns they need from each current version.
Each batch looks up the versions it supersedes, then updates only the affected sums or stations.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    isnotnull,
    lit,
    row_number,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from aquifer.features.weather import MEAN_TEMPERATURE, RAIN
from aquifer.functions.dates import parse_date
from aquifer.operators.filters import all_not_null
from aquifer.operators.joins import LookupTable
from aquifer.operators.sequences import lag_column_names, with_lags
from aquifer.operators.versions import get_latest_per_key
from aquifer.schema import (
    DEPTH,
    KEY,
    MEASUREMENT_DATE,
    COORDINATE_COLUMNS,
    STATION_CODE,
    VERSION_COLUMNS,
)
from aquifer.sources.storage import checkpoint
from aquifer.streaming.keyed_table import KeyedTable
from aquifer.streaming.runtime import start

STATION_MONTH_KEYS = (STATION_CODE, "month")
DEFAULT_LAG_COLUMNS = (RAIN, MEAN_TEMPERATURE)

# Depths below this limit are summed as decimals, so that retracting one leaves no rounding error.
# Larger values are faulty readings and are summed separately as doubles.
EXACT_DEPTH_LIMIT = 1e9

# Each version's contribution to the sums for its station and month.
DEPTH_SUM_EXPRESSIONS = {
    "n_rows": "1L",
    "n_known": f"bigint({DEPTH} IS NOT NULL)",
    "exact_total": f"CAST(if(abs({DEPTH}) < {EXACT_DEPTH_LIMIT}, {DEPTH}, 0) AS DECIMAL(38, 18))",
    "n_large": f"bigint(coalesce(abs({DEPTH}) >= {EXACT_DEPTH_LIMIT}, false))",
    "large_total": f"if(abs({DEPTH}) >= {EXACT_DEPTH_LIMIT}, {DEPTH}, 0D)",
}

# Updates a derived table, given the new (``_is_new``) and superseded versions and the batch ID.
RefreshCallback = Callable[[DataFrame, int], None]


def read_depth_means(spark: SparkSession, output: str) -> DataFrame:
    """Return ``n_rows``, ``n_known`` (non-null depths) and ``mean_depth`` per station code and month of the year."""
    mean_sql = "try_divide(double(exact_total) + large_total, n_known) AS mean_depth"
    return (
        _depth_sums_table(spark, output)
        .read()
        .selectExpr(*STATION_MONTH_KEYS, "n_rows", "n_known", mean_sql)
    )


def start_depth_means(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Keep :func:`read_depth_means` in sync with the current versions, deleting groups that become empty."""
    month = F.month(parse_date(MEASUREMENT_DATE)).alias("month")

    def update_depth_sums(changes_df: DataFrame, batch_id: int) -> None:
        table = _depth_sums_table(changes_df.sparkSession, output)
        changes_df = changes_df.filter(all_not_null(STATION_MONTH_KEYS))
        signed_exprs = (
            f"if(_is_new, {term}, -{term}) AS {name}"
            for name, term in DEPTH_SUM_EXPRESSIONS.items()
        )
        terms_df = changes_df.selectExpr(*STATION_MONTH_KEYS, *signed_exprs)
        if (stored_df := table.read(batch_id - 1, among=changes_df)) is not None:
            terms_df = terms_df.unionByName(stored_df)
        sums_df = terms_df.groupBy(*STATION_MONTH_KEYS).agg(
            *(F.sum(name).alias(name) for name in DEPTH_SUM_EXPRESSIONS)
        )
        sums_df = sums_df.withColumn(
            "large_total", expr("if(n_large > 0, large_total, 0D)")
        )
        retracted_keys_df = (
            changes_df.filter("NOT _is_new").select(*STATION_MONTH_KEYS).distinct()
        )
        table.merge(batch_id, sums_df.filter("n_rows > 0"), remove=retracted_keys_df)

    return _start_version_tracking(
        feed.select(KEY, *VERSION_COLUMNS, STATION_CODE, month, DEPTH),
        update_depth_sums,
        output,
        interval,
    )


def lags_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of lagged readings for each dated observation, grouped by coordinates and ordered by date and key."""
    return KeyedTable(spark, f"{output}/lags", (KEY,))


def start_station_lags(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    value_columns: Sequence[str] = DEFAULT_LAG_COLUMNS,
    n_lags: int = 2,
) -> StreamingQuery:
    """Maintain :func:`lags_table`, recomputing each affected station from its earliest change onwards."""
    sort_key = struct("date", KEY)
    needs_recompute = sort_key >= col("since")

    def update_lags(changes_df: DataFrame, batch_id: int) -> None:
        spark = changes_df.sparkSession
        dated_df = changes_df.filter("date IS NOT NULL").drop(*VERSION_COLUMNS)
        history_table = KeyedTable(
            spark, f"{output}/histories", ("station", "date", KEY), n_leading=1
        )
        history_table.merge(
            batch_id,
            dated_df.filter("_is_new").drop("_is_new"),
            remove=dated_df.filter("NOT _is_new"),
        )
        affected_stations = LookupTable.build(
            dated_df.groupBy("station").agg(F.min(sort_key).alias("since"))
        )
        history_df = affected_stations.attach(
            history_table.read(batch_id, among=affected_stations.table),
            ["station"],
            "inner",
        )
        # Spark also applies this row limit before the shuffle, so long histories are not shuffled in full.
        recency_rank = row_number().over(
            Window.partitionBy("station").orderBy(sort_key.desc())
        )
        lookback_df = (
            history_df.filter(~needs_recompute)
            .withColumn("_back", recency_rank)
            .filter(col("_back") <= n_lags)
        )
        lag_input_df = checkpoint(
            history_df.filter(needs_recompute).unionByName(lookback_df.drop("_back"))
        )
        lagged_df = with_lags(
            lag_input_df, value_columns, n_lags, order=["date", KEY], group=["station"]
        )
        updates_df = lagged_df.filter(needs_recompute).select(
            KEY, *lag_column_names(value_columns, n_lags)
        )
        lags_table(spark, output).merge(
            batch_id, updates_df, remove=changes_df.filter("date IS NULL")
        )

    station = struct(*COORDINATE_COLUMNS).alias("station")
    date = parse_date(MEASUREMENT_DATE).alias("date")
    return _start_version_tracking(
        feed.select(KEY, *VERSION_COLUMNS, station, date, *value_columns),
        update_lags,
        output,
        interval,
    )


def _depth_sums_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/depth_sums", STATION_MONTH_KEYS)


def _start_version_tracking(
    messages: DataFrame, refresh: RefreshCallback, output: str, interval: str | None
) -> StreamingQuery:
    """Upsert each key's current version into ``<output>/versions``, and call ``refresh`` after every batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_table = KeyedTable(batch_df.sparkSession, f"{output}/versions", (KEY,))
        incoming_df = checkpoint(get_latest_per_key(batch_df, [KEY], VERSION_COLUMNS))
        changes_df = _get_version_changes(
            incoming_df, versions_table.read(batch_id - 1, among=incoming_df)
        )
        versions_table.merge(batch_id, changes_df.filter("_is_new").drop("_is_new"))
        refresh(changes_df, batch_id)

    writer = messages.filter(isnotnull(KEY)).writeStream.foreachBatch(upsert_batch)
    return start(writer, messages.sparkSession, output, interval)


def _get_version_changes(
    incoming_df: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Return the incoming versions newer than the stored ones, flagged ``_is_new``, and the versions they supersede.

    Each input has at most one row per key. The stored version wins ties, so a redelivery produces no changes.
    """
    incoming_df = incoming_df.withColumn("_is_new", lit(True))
    if stored_df is None:
        return incoming_df
    candidates_df = incoming_df.unionByName(stored_df.withColumn("_is_new", lit(False)))
    latest_first_window = Window.partitionBy(KEY).orderBy(
        *map(desc, VERSION_COLUMNS), "_is_new"
    )
    flagged_df = candidates_df.withColumn(
        "_new_wins", first("_is_new").over(latest_first_window)
    )
    return checkpoint(flagged_df.filter("_new_wins").drop("_new_wins"))
