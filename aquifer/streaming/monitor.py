"""Streaming monitor for the daily rate of missing weather readings in a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from aquifer.operators.columns import slot_to_column_name, unpivot_columns
from aquifer.schema import MESSAGE_ID, SENT_AT, WEATHER
from aquifer.streaming.keyed_table import KeyedTable
from aquifer.streaming.runtime import deduplicate_messages, start


def daily_missing_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of ``n_messages``, ``n_missing`` and ``missing_share`` per send date and weather column."""
    return KeyedTable(spark, f"{output}/daily_gaps", ("sent_day", "column_name"))


def start_missing_value_monitor(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`daily_missing_counts_table`. Each message is counted once, however late it arrives."""
    messages_df = deduplicate_messages(
        feed.selectExpr(MESSAGE_ID, f"date({SENT_AT}) AS sent_day", *WEATHER)
    )
    daily_counts_df = (
        unpivot_columns(messages_df, WEATHER, keep=["sent_day"])
        .groupBy("sent_day", slot_to_column_name(WEATHER).alias("column_name"))
        .agg(
            count("*").alias("n_messages"), count_if(isnull("value")).alias("n_missing")
        )
        .withColumn("missing_share", expr("n_missing / n_messages"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_missing_counts_table(batch_df.sparkSession, output).merge(
            batch_id, batch_df
        )

    return start(
        daily_counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        feed.sparkSession,
        output,
        interval,
    )
