"""Persistence for artifacts that later runs can reuse and for reports written alongside job output."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aquifer.session import map_concurrently
from aquifer.sources.storage import (
    get_content_summary,
    list_data_files,
    exists,
    list_names,
    read_bytes,
    write_bytes,
    write_table,
)

MANIFEST = "manifest.json"

ReportBuilder = Callable[[], DataFrame]


def fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    digest_sql = (
        "concat(count(*), '-', hex(bit_xor(xxhash64(path, length, modificationTime))))"
    )
    ((digest,),) = list_data_files(spark, location).selectExpr(digest_sql).collect()
    return digest


@contextmanager
def writing_artifact(spark: SparkSession, folder: str, state: dict) -> Iterator[None]:
    """Mark ``folder`` as incomplete while the block writes to it, then commit a manifest containing ``state``."""
    manifest_path = f"{folder}/{MANIFEST}"
    write_bytes(spark, manifest_path, b"{}")
    yield
    write_bytes(
        spark,
        manifest_path,
        json.dumps({"parts": _parts(spark, folder), "state": state}).encode(),
    )


def read_artifact(spark: SparkSession, folder: str) -> dict | None:
    """Return the state from the manifest, or ``None`` if the artifact is missing, incomplete or corrupt."""
    if not exists(spark, f"{folder}/{MANIFEST}"):
        return None
    try:
        manifest = json.loads(read_bytes(spark, f"{folder}/{MANIFEST}"))
    except ValueError:
        return None
    return manifest["state"] if manifest.get("parts") == _parts(spark, folder) else None


def write_reports(
    spark: SparkSession, output_dir: str, reports: Mapping[str, ReportBuilder]
) -> dict[str, DataFrame]:
    """Build the reports concurrently, write each to ``<output_dir>/reports/<name>`` and return the stored tables."""

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name](), f"{output_dir}/reports/{name}")

    return dict(zip(reports, map_concurrently(spark, write_report, reports)))


def _parts(spark: SparkSession, folder: str) -> dict[str, dict[str, int]]:
    names = (name for name in list_names(spark, folder) if name != MANIFEST)
    return {name: get_content_summary(spark, f"{folder}/{name}") for name in names}
