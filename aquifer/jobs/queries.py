"""Run a named query as a job."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aquifer import plans
from aquifer.sources.storage import require_no_input_overlap, write_table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules in :mod:`aquifer.plans`, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith("_sql"):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: f
                for name, f in members
                if f.__module__ == module.name and not name.startswith("_")
            }
    return queries


def run_query(
    spark: SparkSession, query: Query, data_dir: str, output: str
) -> DataFrame:
    """Run a named query, such as profile_columns or model_comparison, on the tables in a data directory.

    Writes and returns ``<output>/<query name>``.
    """
    require_no_input_overlap(spark, output, data_dir)
    return write_table(query(spark, data_dir), f"{output}/{query.__name__}")
