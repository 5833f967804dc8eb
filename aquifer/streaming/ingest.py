"""Exactly-once streaming ingestion of observation CSV files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from aquifer.operators.columns import create_literal_df
from aquifer.schema import OBSERVATION_SCHEMA
from aquifer.sources.csv_lines import IS_VALID, parse_lines
from aquifer.sources.storage import exists, write_table
from aquifer.streaming.runtime import start

FILE_COUNTS_SCHEMA = "file_name string, n_loaded bigint, n_rejected bigint"


def start_csv_ingest(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of lines and append to the ``observations``, ``rejected`` and ``tally`` tables in ``output``.

    Each micro-batch overwrites its own ``batch_id`` partition of each table, so retries are idempotent.
    """
    parsed = parse_lines(lines, OBSERVATION_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_batch = replace(parsed, records=batch_df.persist())
        file_counts_df = batch_df.groupBy("file_name").agg(
            count_if(IS_VALID).alias("n_loaded"),
            count_if(~col(IS_VALID)).alias("n_rejected"),
        )
        tables = {
            "observations": parsed_batch.accepted,
            "rejected": parsed_batch.rejected,
            "tally": file_counts_df,
        }
        try:
            for name, df in tables.items():
                write_table(df, f"{output}/{name}/batch_id={batch_id}")
        finally:
            batch_df.unpersist()

    return start(
        parsed.records.writeStream.foreachBatch(write_batch),
        lines.sparkSession,
        output,
        interval,
    )


def read_file_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the cumulative counts of loaded and rejected lines for each file."""
    if not exists(spark, f"{output}/tally"):
        return create_literal_df(spark, [], FILE_COUNTS_SCHEMA)
    totals = (F.sum(name).alias(name) for name in ("n_loaded", "n_rejected"))
    return (
        spark.read.schema(FILE_COUNTS_SCHEMA)
        .parquet(f"{output}/tally")
        .groupBy("file_name")
        .agg(*totals)
    )
