"""Water withdrawal features: volume, location, usage and measurement method of the three nearby sites."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, struct, when

from aquifer.functions.geodesy import Point, nearest_distance_km
from aquifer.functions.slots import (
    any_not_null,
    count_matches,
    match_ratio,
    row_mean,
    row_share,
    row_sum,
    row_variance,
)
from aquifer.functions.sql_text import text_literal
from aquifer.schema import (
    OTHER_VOLUME,
    SITE_LATITUDE_COLUMNS,
    SITE_LONGITUDE_COLUMNS,
    SITE_METHOD_COLUMNS,
    SITE_USAGES,
    SITE_VOLUMES,
)

# Count columns that are always generated, mapped to the exact usage label they match.
STANDARD_USAGES = {
    "drinking_water_count": "Eau potable",
    "irrigation_count": "Irrigation",
    "industry_count": "Industrie et activités économiques",
    "energy_count": "Energie",
    "channels_count": "Canaux",
    "turbined_water_count": "Eau turbinée (barrage)",
}

# Struct column holding the usage labels of a row's sites, which the model encodes as counts.
USAGE = "usage"

# Default volume measurement method for the ``measurement_type_ratio`` feature.
TRACKED_METHOD = "Specific Type"


def withdrawal_columns(
    method: str = TRACKED_METHOD, origin: Point | None = None
) -> dict[str, Column]:
    """Return the withdrawal features that need no fitting, including ``min_distance`` if ``origin`` is given."""
    volume_cols = (*SITE_VOLUMES, OTHER_VOLUME)
    columns = {
        "total_volume": row_sum(volume_cols),
        "largest_ratio": row_share(SITE_VOLUMES[0], volume_cols),
        "volume_mean": row_mean(SITE_VOLUMES),
        "volume_variance": row_variance(SITE_VOLUMES),
        "mean_longitude": row_mean(SITE_LONGITUDE_COLUMNS),
        "mean_latitude": row_mean(SITE_LATITUDE_COLUMNS),
        "measurement_type_ratio": match_ratio(SITE_METHOD_COLUMNS, method),
        **{
            name: count_matches(SITE_USAGES, label)
            for name, label in STANDARD_USAGES.items()
        },
    }
    if origin is not None:
        columns["min_distance"] = nearest_site_km(origin)
    return columns


def nearest_site_km(origin: Point) -> Column:
    """Return the distance from ``origin`` to the row's nearest withdrawal site with valid coordinates."""
    return nearest_distance_km(
        origin,
        [Point(*site) for site in zip(SITE_LATITUDE_COLUMNS, SITE_LONGITUDE_COLUMNS)],
    )


def usage_labels() -> Column:
    """Return the row's site usage labels as a struct, or null if all of them are null."""
    return when(any_not_null(SITE_USAGES), struct(*SITE_USAGES))


def usage_column_names(labels: Sequence[str]) -> dict[str, str]:
    """Map each usage label to a unique column name.

    Names include an index because labels may differ only in case and Spark column names are case-insensitive.
    """
    return {
        label: f"usage_{index}_{_slugify(label)}" for index, label in enumerate(labels)
    }


def usage_count_columns(labels: Sequence[str]) -> dict[str, Column]:
    """Count the sites with each label in the :func:`usage_labels` struct. Counts are null if the struct is null."""

    def count_sites(label: str) -> Column:
        return expr(
            " + ".join(
                f"int({USAGE}.{field} <=> {text_literal(label)})"
                for field in SITE_USAGES
            )
        )

    return {
        name: when(isnotnull(USAGE), count_sites(label))
        for label, name in usage_column_names(labels).items()
    }


def _slugify(label: str) -> str:
    ascii_label = (
        unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
    )
    return "_".join(re.findall("[a-z0-9]+", ascii_label.lower()))
