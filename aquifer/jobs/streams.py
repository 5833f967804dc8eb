"""Streaming jobs that read from landing directories.

Each job processes the available files and stops, or keeps polling if given a trigger ``interval`` such
as ``"1 minute"``. Restarting a job with the same ``output`` resumes from its checkpoint.
"""

from pyspark.sql import SparkSession

from aquifer.features.weather import WeatherRepair
from aquifer.jobs.scoring import job_classifier
from aquifer.sources.artifacts import read_artifact, writing_artifact
from aquifer.sources.tables import read_input
from aquifer.streaming.current import start_upsert
from aquifer.streaming.enrich import start_scoring, start_weather_repair
from aquifer.streaming.ingest import start_csv_ingest
from aquifer.streaming.monitor import start_missing_value_monitor
from aquifer.streaming.runtime import read_feed_stream, read_line_stream
from aquifer.streaming.stations import start_depth_means, start_station_lags


def stream_csv(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Ingest incoming observation CSV files exactly once, recording row counts per file."""
    start_csv_ingest(
        read_line_stream(spark, landing, files_per_batch), output, interval
    ).awaitTermination()


def stream_upsert(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Upsert the feed into a table holding the latest version of each observation."""
    start_upsert(
        read_feed_stream(spark, landing, files_per_batch), output, interval
    ).awaitTermination()


def stream_gaps(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Track the daily missing-value rate of each weather column in the feed."""
    start_missing_value_monitor(
        read_feed_stream(spark, landing, files_per_batch), output, interval
    ).awaitTermination()


def stream_depths(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Update each station's monthly mean depth as measurements and corrections arrive."""
    start_depth_means(
        read_feed_stream(spark, landing, files_per_batch), output, interval
    ).awaitTermination()


def stream_lags(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Update each station's lag features as late and corrected measurements arrive."""
    start_station_lags(
        read_feed_stream(spark, landing, files_per_batch), output, interval
    ).awaitTermination()


def stream_weather(
    spark: SparkSession,
    landing: str,
    history: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Impute weather values in incoming messages, using an imputer fitted on the observations in ``history``.

    The imputer is fitted once and saved to ``<output>/fills``, so a restart uses the same fill values.
    """
    if (state := read_artifact(spark, f"{output}/fills")) is None:
        with writing_artifact(spark, f"{output}/fills", state := {}):
            state |= WeatherRepair.fit(
                read_input(spark, history, staging=f"{output}/parsed")
            ).to_state()
    imputer = WeatherRepair.from_state(state)
    start_weather_repair(
        read_feed_stream(spark, landing, files_per_batch), imputer, output, interval
    ).awaitTermination()


def stream_scores(
    spark: SparkSession,
    landing: str,
    model: str,
    output: str,
    training: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> None:
    """Classify incoming messages with the saved ``model``, training it on ``training`` if it does not exist."""
    classifier = job_classifier(spark, model, training, output)
    start_scoring(
        read_feed_stream(spark, landing, files_per_batch), classifier, output, interval
    ).awaitTermination()
