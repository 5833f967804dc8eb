"""Shared storage utilities for checkpoints, scratch tables and small files.

All I/O goes through Spark or the Hadoop FileSystem API, so a location can be a local path or any
URI that the cluster can access.
"""

import tempfile
import uuid
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from aquifer.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = Path(tempfile.mkdtemp(prefix="aquifer-")).as_uri()
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path``, ``modificationTime`` and ``length`` of every data file under a location."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
        .drop("content")
    )


def get_content_summary(spark: SparkSession, location: str) -> dict[str, int]:
    """Return the file count and total size in bytes of a location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    summary = file_system.getContentSummary(path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_bytes(spark: SparkSession, location: str, limit: int | None = None) -> bytes:
    """Read a small file, or the first ``limit`` bytes of any file. Raise ``ValueError`` if it is corrupt."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            raise ValueError(f"{location} does not match its checksum") from error
        raise
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def require_no_input_overlap(spark: SparkSession, output: str, *sources: str) -> None:
    """Raise ``ValueError`` if the output directory contains an input, which the job could overwrite."""
    output_prefix = f"{qualify_path(spark, output)}/"
    for source in sources:
        if f"{qualify_path(spark, source)}/".startswith(output_prefix):
            raise ValueError(
                f"the input {source} lies inside the output location {output}"
            )


def require_empty_dir(spark: SparkSession, directory: str) -> None:
    """Raise ``FileExistsError`` if a directory is not empty. Use for outputs that must not be overwritten."""
    if list_names(spark, directory):
        raise FileExistsError(f"{directory} is not empty")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so that it resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
