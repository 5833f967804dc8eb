"""Streaming upsert of the latest version of each observation in a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from aquifer.operators.versions import get_latest_per_key
from aquifer.schema import (
    FEED_SCHEMA,
    KEY,
    MESSAGE_ID,
    OBSERVATION_SCHEMA,
    VERSION_COLUMNS,
)
from aquifer.sources.storage import checkpoint, write_table
from aquifer.streaming.keyed_table import KeyedTable
from aquifer.streaming.runtime import deduplicate_messages, start


def current_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each observation's latest version, with its source ``message_id`` and ``n_versions``."""
    return KeyedTable(spark, f"{output}/observations", (KEY,))


def start_upsert(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the feed into :func:`current_table`, and append messages with a null key to ``keyless``.

    Redelivered messages are ignored, and a late-arriving older version never overwrites a newer one.
    """
    # Give each null-key message its own group so that they are not all aggregated under a single null key.
    messages_df = deduplicate_messages(feed).withColumn(
        "_alone", when(isnull(KEY), col(MESSAGE_ID))
    )
    latest_df = get_latest_per_key(
        messages_df, [KEY, "_alone"], VERSION_COLUMNS, count("*").alias("n_versions")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(batch_df)
        keyed_df = updates_df.filter(isnotnull(KEY)).selectExpr(
            *OBSERVATION_SCHEMA.names, MESSAGE_ID, "n_versions"
        )
        current_table(batch_df.sparkSession, output).merge(batch_id, keyed_df)
        null_key_df = updates_df.filter(isnull(KEY)).selectExpr(*FEED_SCHEMA.names)
        write_table(null_key_df, f"{output}/keyless/batch_id={batch_id}")

    writer = latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, feed.sparkSession, output, interval)
