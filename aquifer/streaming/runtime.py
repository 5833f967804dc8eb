"""Stream readers and helpers for starting resumable streaming queries.

Messages can arrive arbitrarily late, so no job uses a watermark and state is never evicted. State is
therefore stored on disk in RocksDB, unless the session configures its own state store.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from aquifer.operators.columns import nan_to_null
from aquifer.schema import FEED_SCHEMA, MESSAGE_ID
from aquifer.session import WIDE_TABLE_DEFAULTS, is_local_mode, set_defaults
from aquifer.sources.csv_lines import LINE_TEXT
from aquifer.sources.tables import source_file_name

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from the Parquet files in a landing directory."""
    return nan_to_null(
        _build_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(landing_dir)
    )


def read_line_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from the text files in a landing directory.

    With ``partitioned``, each file arrives as any number of part files in a ``file_name=<name>`` subdirectory.
    """
    reader = _build_stream_reader(spark, files_per_batch).format("text")
    if partitioned:
        return (
            reader.schema(f"{LINE_TEXT} string, file_name string")
            .load(landing_dir)
            .select("file_name", LINE_TEXT)
        )
    return (
        reader.schema(f"{LINE_TEXT} string")
        .load(landing_dir)
        .select(source_file_name(), LINE_TEXT)
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ID, keeping the first delivery.

    Spark shuffles all duplicates of a message to one task before dropping any, so a producer that keeps
    resending one message would cause severe skew. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[MESSAGE_ID], return_index=True)
            yield batch.take(first_indices)

    return messages.mapInArrow(
        deduplicate_within_batches, messages.schema
    ).dropDuplicates([MESSAGE_ID])


def start(
    writer: DataStreamWriter, spark: SparkSession, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints to ``<output>/checkpoint`` and resumes from there.

    The query triggers every ``interval``, such as ``"1 minute"``. Without an interval, it processes all
    available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = STATE_STORE_DEFAULTS | WIDE_TABLE_DEFAULTS
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is sized for clusters.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config when it starts, so these defaults can be unset afterwards.
    applied_keys = set_defaults(spark, defaults)
    try:
        return (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
