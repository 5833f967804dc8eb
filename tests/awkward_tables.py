"""Small edge-case tables with only the real data's guarantees: keys are unique and redeliveries are exact copies.

All data here, including the corrupted lines, is synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType, StructType

from aquifer import schema
from aquifer.features.weather import BINS_BY_RANGE_COLUMN
from tests.support import NAN, make_arrow_table

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "😀",
    'say "hi", \\',
    "two\nlines",
    "NA",
    "${x}'`",
]
DATES = [
    *(f"{year}-{month:02d}-15" for year in (2019, 2020) for month in (1, 4, 7, 8, 10)),
    *(
        "2020-7-1",
        "2020-07-01",
        "2020-02-29",
        "2021-01-03",
        "2019-12-31",
        "2021-02-30",
        "2020-13-01",
    ),
    *(
        "0000-01-01",
        "01/02/2020",
        "2020-07-01 00:00:00",
        " 2020-07-01",
        "2020-07-01\n",
        "2020-07",
        "lost",
        "",
    ),
]
UPDATE_DATES = [
    *(
        "Sun Jul 10 13:00:02 UTC 2022",
        " sat\tJUN",
        "Mon  aug 1",
        "Tue Dec 03",
        "Wed Apr 1",
        "Thu Oct 1",
    ),
    *("Sat August 02", "dim. juil. 03", "Jul", "x Jul,", ""),
]
USAGES = [
    "Eau potable",
    "EAU POTABLE",
    "Irrigation",
    "Irrigation ",
    "Eau turbinée (barrage)",
    "a.b`c",
    "",
]
NUMERIC_STRINGS = [
    " 12.5 ",
    "+3",
    ".5",
    "5.",
    "2.250e+04",
    "\t7\n",
    "12,5",
    "1d",
    "7 %",
    "-",
    "NaN",
    "inf",
    "0x1",
    "",
]
MALFORMED_NUMBERS = [
    "12,5",
    "1d",
    "inf",
    " ",
    "1 2",
    " NA",
    "9" * 25,
    "1.0",
    " 7 ",
    "+.5e1",
    "#N/A",
    "\t1",
]

VALUES_BY_COLUMN = {
    schema.STATION_CODE: ["hot"] * 10
    + ["HOT", "", "é", *(f"code-{number}" for number in range(12))],
    schema.UPDATE_DATE: UPDATE_DATES,
    schema.MEASUREMENT_DATE: DATES,
    schema.CONTINUITY: [1, 2],
    schema.ALTITUDE: [0.1],
    schema.LABEL: ["Low", "Low", "High", "High", "Average", "Very High", "low", ""],
    "meteo_if_snow": [0.0, 1.0],
    "meteo_cloudiness": [None],
    schema.QUALIFICATION: [None],
    schema.SITE_LONGITUDE_COLUMNS[2]: [None],
    **{
        bins.column: [*bins.edges, *(edge + 0.125 for edge in bins.edges[:-1] * 3)]
        for bins in BINS_BY_RANGE_COLUMN.values()
    },
    **dict.fromkeys(
        (*schema.SITE_VOLUMES, schema.OTHER_VOLUME), [0.0, 0.0, 0.0, 10.0, 2.5e6]
    ),
    **dict.fromkeys(schema.SITE_USAGES, USAGES),
    **dict.fromkeys(
        schema.SITE_METHOD_COLUMNS, ["Specific Type", "specific type", "Compteur"]
    ),
    **dict.fromkeys(schema.SITE_COMMUNE_COLUMNS, ["01001", "1001", "2A004", ""]),
    **{name: NUMERIC_STRINGS for name in schema.ECONOMY if name != schema.POPULATION},
}


def write_edge_case_tables(output_dir: Path, n_rows: int = 400, seed: int = 7) -> None:
    """Write all six tables to a data directory as Parquet files."""
    rng = random.Random(seed)
    keys = [-5, 2**40, *rng.sample(range(5 * n_rows), n_rows)][:n_rows]
    scoring_records = [generate_observation(rng, key) for key in keys[: n_rows // 4]]
    for record in scoring_records[::7]:
        record.update(
            dict.fromkeys(
                (schema.STATION_CODE, schema.OBTENTION_MODE, schema.SITE_USAGES[1]),
                "new",
            )
        )
    tables = {
        "observations": make_arrow_table(
            [generate_observation(rng, key) for key in keys], schema.OBSERVATION_SCHEMA
        ),
        "scoring_observations": make_arrow_table(
            scoring_records, schema.SCORING_SCHEMA
        ),
        "observation_feed": make_arrow_table(
            messages(rng, keys[:30], n_rows // 2), schema.FEED_SCHEMA
        ),
        "observation_lines": _generate_lines_table(
            rng, schema.OBSERVATION_SCHEMA, n_rows // 2
        ),
        "scoring_lines": _generate_lines_table(rng, schema.SCORING_SCHEMA, n_rows // 4),
        "delivery_lines": _generate_deliveries_table(rng, n_rows // 8),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def generate_observation(rng: random.Random, key: int | None) -> dict:
    """Generate a random observation. About a third share one station, and a few contain only the key."""
    if rng.random() < 0.02:
        return {schema.KEY: key}
    record = {}
    for field in schema.OBSERVATION_SCHEMA:
        is_double = isinstance(field.dataType, DoubleType)
        default_values = [rng.randrange(-8, 80) / 4] if is_double else TEXTS
        missing_value = rng.choice([None, NAN]) if is_double else None
        record[field.name] = (
            missing_value
            if rng.random() < 0.15
            else rng.choice(VALUES_BY_COLUMN.get(field.name, default_values))
        )
    station_code = record[schema.STATION_CODE]
    if station_code == "hot":
        coordinates = (rng.choice([0.0, -0.0]), 45.0)
    elif station_code and station_code.startswith("code-"):
        station_number = int(station_code.removeprefix("code-"))
        coordinates = (
            float(station_number + station_number // 8 + rng.randrange(2)),
            46.0,
        )
    else:
        coordinates = (rng.choice([None, NAN, 1.0]), rng.choice([None, NAN, 50.0]))
    return record | {
        schema.KEY: key,
        **dict(zip(schema.COORDINATE_COLUMNS, coordinates)),
    }


def messages(
    rng: random.Random, existing_keys: list[int], n_messages: int
) -> list[dict]:
    """Generate feed messages in arrival order, with corrections, timestamp ties, redeliveries and null keys."""
    keys = [
        *existing_keys,
        *range(10**6, 10**6 + n_messages // 3),
        *[None] * 5,
        *[10**6] * 20,
    ]
    sent = [
        {
            schema.MESSAGE_ID: message_id,
            schema.SENT_AT: datetime(2023, 3, 25, 23, 30)
            + timedelta(hours=3 * rng.randrange(20)),
            **generate_observation(rng, rng.choice(keys)),
        }
        for message_id in range(n_messages)
    ]
    delivered = sent + rng.sample(sent, n_messages // 5)
    rng.shuffle(delivered)
    return delivered


def _generate_lines_table(
    rng: random.Random, record_schema: StructType, n_records: int
) -> pa.Table:
    header = ",".join(record_schema.names).replace("pct", "%")
    lines = [
        ("empty.csv", "row_index,cut short"),
        ("empty.csv", header),
        ("empty.csv", ""),
    ]
    for file_name in ("first.csv", "second file=2.csv"):
        texts = [
            _generate_csv_line(rng, record_schema.names) for _ in range(n_records // 2)
        ]
        lines += [(file_name, text) for text in (header, *texts, *texts[:3], "", " ")]
    file_names, texts = zip(*lines)
    return pa.table(
        {"line_id": range(len(lines)), "file_name": file_names, "line_text": texts}
    )


def _generate_deliveries_table(rng: random.Random, n_records: int) -> pa.Table:
    column_names = schema.OBSERVATION_SCHEMA.names
    columns_by_file = {
        "usual.csv": column_names,
        "shuffled.csv": rng.sample(column_names, len(column_names)),
        "keyless.csv": column_names[1:-1],
        "extra.csv": ["", *column_names, "ROW_INDEX", schema.DEPTH],
    }
    lines = [
        ("bare.csv", '\N{BOM}"row_index","a,b"'),
        ("bad header.csv", 'row_index,"cut'),
        ("bad header.csv", "1,2"),
    ]
    for file_name, columns in columns_by_file.items():
        header = (
            ",".join(columns)
            .replace("pct", "%")
            .replace("radiation_ir", "radiation_IR")
        )
        content = "\n".join(
            [
                header,
                *(_generate_csv_line(rng, columns, "\n") for _ in range(n_records)),
                "",
            ]
        )
        lines += [(file_name, text) for text in content.split("\n")]
    file_names, texts = zip(*lines)
    return pa.table(
        {
            "line_id": range(0, 3 * len(lines), 3),
            "file_name": file_names,
            "line_text": texts,
        }
    )


def _generate_csv_line(
    rng: random.Random, columns: list[str], newline_replacement: str = " "
) -> str:
    record = generate_observation(rng, rng.randrange(150))
    values = [
        (
            ""
            if record.get(name) is None
            else str(record[name]).replace("\n", newline_replacement)
        )
        for name in columns
    ]
    for _ in range(rng.choice([0, 0, 1, 2])):
        values[rng.choice([0, 3, 11, 15, 20, 37])] = rng.choice(MALFORMED_NUMBERS)
    line = ",".join(
        (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(',"') or rng.random() < 0.05
            else value
        )
        for value in values
    )
    corrupted_lines = [
        line + ",extra",
        line[: len(line) // 2],
        line + '"',
        line.replace(",", ',x"y', 1),
        '"' + line,
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.15 else line
