"""Helpers for running this package's code in Spark tasks on size-bounded Arrow batches."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, inline
from pyspark.sql.pandas.types import from_arrow_schema

import aquifer
from aquifer.functions.sql_text import quoted
from aquifer.sources.storage import qualify_path, new_scratch_dir, write_bytes

Batches = Iterator[pa.RecordBatch]
TextProcessor = Callable[[list[str]], Iterable[tuple]]
TextProcessorFactory = Callable[[], TextProcessor]

# Target bytes of text that a task converts to Python objects at a time.
SLICE_BYTES = 1 << 20

_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per application, so they do not need it installed."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(aquifer.__file__).parent
    archive = io.BytesIO()
    # If imported from an archive, the library was submitted with the application and is already on the executors.
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for path in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        location = f"{new_scratch_dir(spark, 'library')}.zip"
        write_bytes(spark, location, archive.getvalue())
        context.addPyFile(qualify_path(spark, location))
    _shipped_contexts.add(context)


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 as the replacement character."""
    return expr(f"coalesce(make_valid_utf8(string({quoted(name)})), '')")


def select_id_and_text(
    docs: DataFrame, id: str, text: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and any extra columns, dropping rows without an integer id."""
    selected_df = docs.select(
        col(quoted(id)).cast("long").alias("doc_id"),
        sanitize_text(text).alias("text"),
        *extra_columns,
    )
    return selected_df.where("doc_id IS NOT NULL")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield the columns of ``schema`` for each output batch."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        with _manage_task_memory():
            for columns in func(batches):
                yield pa.record_batch(list(columns), schema=schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def with_text_columns(
    docs: DataFrame,
    text: str,
    processor_factory: TextProcessorFactory,
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns of ``schema`` using a text processor that returns one tuple per text.

    The processor is created once per task. Only the text column is sent to Python, and there is no shuffle.
    """
    processed_df, original_columns = _apply_text_processor(
        docs, text, processor_factory, schema
    )
    output_names = {name.lower() for name in schema.names}
    passthrough_columns = (
        column
        for name, column in zip(docs.columns, original_columns)
        if name.lower() not in output_names
    )
    return processed_df.select(*passthrough_columns, *schema.names)


def filter_by_text(
    docs: DataFrame,
    text: str,
    processor_factory: TextProcessorFactory,
    schema: pa.Schema,
    condition: Column,
) -> DataFrame:
    """Filter rows by a condition on the text processor's output, returning only the original columns."""
    processed_df, original_columns = _apply_text_processor(
        docs, text, processor_factory, schema
    )
    return processed_df.where(condition).select(*original_columns)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split and merge batches to about ``target_bytes`` of ``column`` each, exceeding it by at most one row."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that long runs of empty texts are split too.
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 16, dtype=np.int64
        )
        start = 0
        while start < len(cumulative_bytes):
            consumed_bytes = cumulative_bytes[start - 1] if start else 0
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(cumulative_bytes),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever an integer key column changes, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        keys = batch[column].to_numpy()
        boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, stop in zip(boundaries, boundaries[1:]):
            if start < stop:
                yield int(keys[start]), batch.slice(start, stop - start)


def choose_task_count(
    spark: SparkSession, n_units: int, units_per_task: int = 1
) -> int:
    """Return a task count that keeps every core busy, capped at the number of work units."""
    return max(
        1,
        min(
            n_units,
            max(
                2 * spark.sparkContext.defaultParallelism,
                math.ceil(n_units / units_per_task),
            ),
        ),
    )


@contextmanager
def _manage_task_memory() -> Iterator[None]:
    """Disable NumPy huge pages for a task, and release unused Arrow memory when it ends."""
    # On virtual machines, huge page overhead outweighs the computation on short-lived arrays.
    np._core.multiarray._set_madvise_hugepage(False)
    yield
    # Workers are reused, so memory retained by Arrow's pool would add to the next task's footprint.
    pa.default_memory_pool().release_unused()


def _apply_text_processor(
    docs: DataFrame,
    text: str,
    processor_factory: TextProcessorFactory,
    schema: pa.Schema,
) -> tuple[DataFrame, list[Column]]:
    """Append the processor's output, renaming the input columns by position to avoid name collisions.

    Return the DataFrame and the column expressions that restore the original names.
    """
    ship_library(docs.sparkSession)

    @arrow_udf(from_arrow_schema(schema))
    def process_text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _manage_task_memory():
            processor = processor_factory()
            for batch in rebatch_by_size(
                (pa.record_batch({"text": column}) for column in columns), "text"
            ):
                yield pa.array(
                    list(processor(batch["text"].to_pylist())), pa.struct(list(schema))
                )

    temp_names = [f"_{i}" for i in range(len(docs.columns))]
    # Wrap the UDF in a generator so that a filter on the new columns cannot make Spark evaluate it twice.
    processed_df = docs.select(
        "*", inline(array(process_text(sanitize_text(text))))
    ).toDF(*temp_names, *schema.names)
    return processed_df, [
        col(temp_name).alias(name) for temp_name, name in zip(temp_names, docs.columns)
    ]
