"""Readers for the library's input tables.

Every reader converts NaN to null, so missing values have a single representation. Readers also set the
code generation limit that wide tables need, unless the session already configures it.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import StructType

from aquifer.functions.sql_text import quoted
from aquifer.operators.columns import nan_to_null
from aquifer.operators.joins import LookupTable
from aquifer.operators.sequences import with_row_index, with_exclusive_cumsum
from aquifer.schema import (
    FEED_SCHEMA,
    KEY,
    OBSERVATION_SCHEMA,
    SCORING_SCHEMA,
    normalize_column_name,
    require_columns,
)
from aquifer.session import WIDE_TABLE_DEFAULTS, set_defaults
from aquifer.sources.csv_lines import LINE_TEXT
from aquifer.sources.csv_records import MALFORMED, CsvFiles
from aquifer.sources.storage import (
    checkpoint,
    list_data_files,
    qualify_path,
    read_bytes,
    new_scratch_dir,
    write_table,
)

logger = logging.getLogger(__name__)

LINES_SCHEMA = f"line_id bigint, file_name string, {LINE_TEXT} string"

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "scoring_observations": SCORING_SCHEMA,
    "observation_feed": FEED_SCHEMA,
    "observation_lines": LINES_SCHEMA,
    "scoring_lines": LINES_SCHEMA,
    "delivery_lines": LINES_SCHEMA,
}

PARQUET_MAGIC = b"PAR1"


def get_table_location(data_dir: str, name: str = "observations") -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(
    spark: SparkSession, data_dir: str, name: str = "observations"
) -> DataFrame:
    """Load a table from a data directory using its declared schema."""
    set_defaults(spark, WIDE_TABLE_DEFAULTS)
    return nan_to_null(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            get_table_location(data_dir, name)
        )
    )


def read_input(
    spark: SparkSession,
    location: str,
    schema: StructType = OBSERVATION_SCHEMA,
    staging: str | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet table, or from CSV files by header name.

    If the input has no row key column, rows get a zero-based index in file order; any other column missing
    from all files is an error. Jobs scan their input several times, so CSV is parsed once and staged in
    ``<staging>/rows``. Unparseable numeric values become null. Malformed lines are quarantined in
    ``<staging>/rejected`` and a warning is logged.
    """
    set_defaults(spark, WIDE_TABLE_DEFAULTS)
    required_columns = schema.names[1:] if schema.names[0] == KEY else schema.names
    if not _is_parquet_location(spark, location):
        csv_files = CsvFiles.of(read_lines(spark, location, spread=False))
        require_columns(
            source_columns := csv_files.names_among(schema.names),
            required_columns,
            location,
        )
        return _stage_records(
            csv_files.records(schema),
            schema,
            source_columns,
            staging or new_scratch_dir(spark, "parsed-input"),
        )
    source_df = spark.read.parquet(location)
    if schema.names[0] == KEY and KEY not in source_df.columns:
        with_metadata_df = source_df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
        )
        source_df = with_row_index(with_metadata_df, KEY, ["_file", "_place"])
    source_columns = {
        normalize_column_name(name): quoted(name) for name in source_df.columns
    }
    require_columns(source_columns, schema.names, location)
    cast_exprs = (
        f"CAST({source_columns[f.name]} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in schema
    )
    return nan_to_null(source_df.selectExpr(*cast_exprs))


def read_parquet_column_names(spark: SparkSession, location: str) -> list[str]:
    """Return the column names of a Parquet table, or an empty list if the location is not Parquet."""
    return (
        spark.read.parquet(location).columns
        if _is_parquet_location(spark, location)
        else []
    )


def read_lines(spark: SparkSession, location: str, spread: bool = True) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line_text`` from text files or a Parquet archive of lines.

    For text files, ``line_id`` is the one-based line number and ``file_name`` is relative to ``location``.
    Validating a line costs far more than shuffling it, so an input with too few partitions to use the
    available cores is repartitioned unless ``spread`` is false.
    """
    set_defaults(spark, WIDE_TABLE_DEFAULTS)
    is_archive = _is_parquet_location(spark, location)
    source_df = (
        spark.read.schema(LINES_SCHEMA).parquet(location)
        if is_archive
        else spark.read.text(location)
    )
    lines_df = (
        source_df
        if is_archive
        else _add_line_numbers(source_df, qualify_path(spark, location))
    )
    n_cores = spark.sparkContext.defaultParallelism
    if not spread or 2 * source_df.rdd.getNumPartitions() > n_cores:
        return lines_df
    # The checkpoint stops Catalyst from pushing the expensive filters down below the shuffle.
    return checkpoint(lines_df.repartition(n_cores, "line_id"))


def source_file_name() -> Column:
    """Return each row's source ``file_name``, with Spark's URL encoding removed."""
    return expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name")


def _add_line_numbers(text_df: DataFrame, base_path: str) -> DataFrame:
    """Number the lines within each file split, offset by the line counts of the file's preceding splits."""
    path = expr(
        "replace(url_decode(replace(_metadata.file_path, '+', '%2B')), ':///', ':/')"
    )
    relative_path = when(path == base_path, source_file_name()).otherwise(
        replace(path, lit(f"{base_path}/"))
    )
    split_keys = ["file_name", "split"]
    split_start = expr("_metadata.file_block_start AS split")
    row_id = monotonically_increasing_id().alias("serial")
    # File splits can differ between scans, so checkpoint the result of a single scan.
    lines_df = checkpoint(
        text_df.select(
            relative_path.alias("file_name"),
            split_start,
            row_id,
            col("value").alias(LINE_TEXT),
        )
    )
    splits_df = checkpoint(
        lines_df.groupBy(split_keys).agg(
            count("*").alias("n_lines"), F.min("serial").alias("first")
        )
    )
    offsets = LookupTable.build(
        with_exclusive_cumsum(
            splits_df, "n_before", "n_lines", ["split"], ["file_name"]
        )
    )
    joined_df = lines_df.join(offsets.join_side, split_keys)
    return joined_df.selectExpr(
        "n_before + serial - first + 1 AS line_id", "file_name", LINE_TEXT
    )


def _stage_records(
    records_df: DataFrame, schema: StructType, source_columns: list[str], staging: str
) -> DataFrame:
    records_df = write_table(records_df, f"{staging}/rows")
    is_malformed = col("status") == MALFORMED
    rejected_df = write_table(
        records_df.filter(is_malformed).drop(*schema.names), f"{staging}/rejected"
    )
    if n_rejected := rejected_df.count():
        logger.warning(
            "%d malformed lines were set aside in %s/rejected", n_rejected, staging
        )
    accepted_df = records_df.filter(~is_malformed)
    if KEY in schema.names and KEY not in source_columns:
        accepted_df = checkpoint(
            with_row_index(accepted_df.drop(KEY), KEY, ["file_name", "line_number"])
        )
    elif KEY in schema.names and (
        n_null_keys := accepted_df.filter(isnull(KEY)).count()
    ):
        logger.warning(
            "%s has %d records without a readable %s; they are kept",
            staging,
            n_null_keys,
            KEY,
        )
    return accepted_df.select(*map(quoted, schema.names))


def _is_parquet_location(spark: SparkSession, location: str) -> bool:
    if location.rstrip("/").endswith(".parquet"):
        return True
    first_file = list_data_files(spark, location).first()
    return (
        first_file is not None
        and read_bytes(spark, first_file.path, len(PARQUET_MAGIC)) == PARQUET_MAGIC
    )
