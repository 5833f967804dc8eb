"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from aquifer.features.builder import ALL_BLOCKS, BASE_BLOCKS, STANDARD_BLOCKS
from aquifer.functions.dates import Season
from aquifer.jobs import cleaning, features, ingest, queries, scoring, streams, training
from aquifer.ml.learners import LEARNERS
from aquifer.ml.tuning import Grid
from aquifer.session import build_session

JOBS = (
    ingest.ingest_csv,
    ingest.quarantine_csv,
    ingest.check_headers,
    ingest.scan_csv,
    ingest.export_csv,
    ingest.apply_feed,
    cleaning.clean_weather,
    cleaning.repair_station_table,
    cleaning.review_gaps,
    cleaning.screen_stations,
    features.extract_season,
    features.build_time_series,
    features.checkpoint_features,
    training.train_evaluate,
    training.evaluate_unseen_groups,
    training.train_model,
    training.tune_forest,
    training.train_tune_score,
    scoring.score_table,
    scoring.score_csv_files,
    scoring.score_deliveries,
    streams.stream_csv,
    streams.stream_upsert,
    streams.stream_gaps,
    streams.stream_depths,
    streams.stream_lags,
    streams.stream_weather,
    streams.stream_scores,
    queries.run_query,
)

GRID_FORMAT = "tree counts by depths, such as 100,150x30,3,10,15"


def _choice_option(choices: Mapping[str, object]) -> dict:
    def parse_choice(name: str) -> object:
        if name not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[name]

    return {"type": parse_choice, "metavar": "|".join(choices)}


def _grid(text: str) -> Grid:
    try:
        tree_counts, depths = (
            tuple(map(int, part.split(","))) for part in text.split("x")
        )
    except ValueError:
        raise argparse.ArgumentTypeError(f"expected {GRID_FORMAT}") from None
    return Grid(tree_counts, depths)


# argparse settings for job parameters that are not free-form strings.
OPTIONS = {
    "blocks": _choice_option(
        {"base": BASE_BLOCKS, "standard": STANDARD_BLOCKS, "all": ALL_BLOCKS}
    ),
    "learner": _choice_option(LEARNERS),
    "query": _choice_option(queries.discover_queries()) | {"metavar": "NAME"},
    "season": _choice_option({season.name.lower(): season for season in Season}),
    "bad_headers": {"choices": ["fail", "warn"]},
    "categorical": {"nargs": "+", "metavar": "COLUMN"},
    "fill": {"choices": ["none", "group", "table"]},
    "grid": {"type": _grid, "help": GRID_FORMAT},
    **dict.fromkeys(
        ["files_per_batch", "first_rows", "n_lags", "sample_size"], {"type": int}
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aquifer", description="Run a groundwater job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aquifer").setLevel(logging.INFO)
    job = arguments.pop("job")
    job(build_session(), **arguments)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **OPTIONS.get(parameter.name, {}),
        )
