"""Command-line interface. Each command wraps a library function and exposes its parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.people import UserLabels
from tillhouse.jobs import batch, exports, live, repairs, serving, training, upkeep
from tillhouse.operators.changes import CANAL, MAXWELL
from tillhouse.operators.dashboard import HOURLY_METRICS
from tillhouse.operators.dimensions import ALL_DIMENSIONS, Dimension
from tillhouse.operators.search import SORT_DIRECTIONS
from tillhouse.operators.waiting import SLIDING_JOIN_WINDOW, Wait
from tillhouse.plans import (
    brands,
    databases,
    devices,
    dimensions,
    intake,
    models,
    orders,
    privacy,
    revenue,
    sales,
    search,
)
from tillhouse.session import build_session
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import ShopInputs
from tillhouse.sources.jdbc import Database
from tillhouse.sources.kafka import Kafka, KafkaInputs
from tillhouse.streaming.progress import Progress
from tillhouse.streaming.runtime import DEFAULT_TRIGGER_INTERVAL, Job
from tillhouse.warehouse import Warehouse

_QUERY_MODULES = (
    intake,
    dimensions,
    devices,
    orders,
    sales,
    revenue,
    brands,
    search,
    databases,
    models,
    privacy,
)

_COMMAND_GROUPS = {
    "stream": ("run a streaming job", (live,)),
    "batch": (
        "rebuild, repair, maintain, export or train",
        (batch, repairs, upkeep, exports, training),
    ),
    "serve": ("answer a dashboard's question from the warehouse", (serving,)),
    "query": ("run a ready-made query straight from the inputs", _QUERY_MODULES),
}


def _labels(day: str) -> UserLabels:
    return UserLabels(date.fromisoformat(day))


def _wait(text: str) -> Wait:
    return SLIDING_JOIN_WINDOW if text == "window" else Wait(int(text))


def _dimension(name: str) -> Dimension:
    return ALL_DIMENSIONS[[dimension.name for dimension in ALL_DIMENSIONS].index(name)]


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _positions(text: str) -> dict[int, int]:
    return dict(map(int, _pair(pair)) for pair in text.split(",") if pair)


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_TIMESTAMP_OPTION = {
    "type": datetime.fromisoformat,
    "help": "an ISO time, UTC unless it has an offset",
}
_KEY_VALUE_OPTION = {"type": _pair, "nargs": "+", "default": (), "metavar": "KEY=VALUE"}
_INPUT_OPTION = {
    "flag": "--input",
    "metavar": "FOLDER",
    "help": "where the shop's tables are",
}

# argparse settings by parameter name. Unlisted parameters become string options with a matching flag.
_OPTIONS = {
    "inputs": _INPUT_OPTION,
    "data_dir": _INPUT_OPTION,
    "warehouse": {
        "metavar": "FOLDER",
        "help": "where the jobs keep their tables and topics",
    },
    "source": {
        "metavar": "FOLDER",
        "help": "the warehouse that publishes the sales (default: the same)",
    },
    "progress": {
        "metavar": "FOLDER",
        "help": "where this job keeps what it needs to resume",
    },
    "database": {"metavar": "JDBC_URL"},
    "labels": {
        "flag": "--ages-at",
        "type": _labels,
        "default": UserLabels(),
        "metavar": "YYYY-MM-DD",
        "help": "the day on which users' ages are taken (default: that of each order)",
    },
    "wait": {
        "type": _wait,
        "help": "seconds that rows wait for each other, or 'window'",
    },
    "dimensions": {"type": _dimension, "nargs": "+", "metavar": "DIM_NAME"},
    "positions": {"type": _positions, "default": "", "metavar": "PARTITION=SEQ,..."},
    "min_share": {"type": float},
    "feed": {"choices": (MAXWELL, CANAL)},
    "metrics": {"choices": HOURLY_METRICS, "nargs": "+"},
    "direction": {"choices": tuple(SORT_DIRECTIONS)},
    **dict.fromkeys(("day", "before", "since", "first_open_day"), _DATE_OPTION),
    **dict.fromkeys(("start", "end", "read_before"), _TIMESTAMP_OPTION),
    **dict.fromkeys(("page", "size", "offset", "connections"), {"type": int}),
    **dict.fromkeys(("years", "ids"), {"type": int, "nargs": "+"}),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each public function in the job and query modules."""
    parser = argparse.ArgumentParser(
        "tillhouse", description="A real-time warehouse for a shop."
    )
    groups = parser.add_subparsers(required=True, metavar="GROUP")
    for group, (help_text, modules) in _COMMAND_GROUPS.items():
        commands = groups.add_parser(group, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in (
            f for module in modules for f in _get_public_functions(module)
        ):
            description = inspect.getdoc(function)
            name = function.__name__.replace("_", "-")
            summary = description.splitlines()[0]
            _add_options(
                commands.add_parser(name, help=summary, description=description),
                function,
            )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Execute a parsed command."""
    option_values = vars(options)
    factories = {
        "spark": lambda _: spark,
        "inputs": lambda path: _build_inputs(spark, path, option_values),
        "warehouse": lambda path: Warehouse(
            spark, path, _build_kafka_config(option_values)
        ),
        "source": lambda path: path
        and Warehouse(spark, path, _build_kafka_config(option_values)),
        "progress": lambda path: Progress(Folder(spark, path)),
        "database": lambda url: Database(spark, url, dict(options.jdbc)),
    }
    kwargs = {
        name: (
            factories[name](option_values.get(name))
            if name in factories
            else option_values[name]
        )
        for name in inspect.signature(options.function).parameters
    }
    result = options.function(**kwargs)
    if isinstance(result, Job):
        _run_job(
            spark, result.only(*options.stages) if options.stages else result, options
        )
    elif result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start Spark and run the command."""
    options = build_parser().parse_args(argv)
    run(build_session(), options)


def _build_inputs(spark: SparkSession, path: str, option_values: dict) -> ShopInputs:
    if not option_values.get("kafka_inputs"):
        return ShopInputs(spark, path, option_values.get("files_per_batch"))
    if not option_values["kafka"]:
        raise ValueError("--kafka-inputs needs --kafka")
    return KafkaInputs(
        spark,
        path,
        kafka=_build_kafka_config(option_values),
        topics=dict(option_values["kafka_inputs"]),
    )


def _build_kafka_config(option_values: dict) -> Kafka | None:
    option_names = ("kafka", "kafka_group", "kafka_offsets", "records_per_batch")
    return (
        Kafka(*map(option_values.get, option_names))
        if option_values.get("kafka")
        else None
    )


def _get_public_functions(module: ModuleType) -> list[Callable]:
    module_functions = (
        f
        for f in vars(module).values()
        if inspect.isfunction(f) and f.__module__ == module.__name__
    )
    return [
        function
        for function in module_functions
        if not function.__name__.startswith("_")
    ]


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    command.set_defaults(function=function)
    for name, parameter in signature.parameters.items():
        if name == "spark":
            continue
        option = {"flag": f"--{name.replace('_', '-')}", **_OPTIONS.get(name, {})}
        if parameter.default is not parameter.empty:
            option["default"] = parameter.default
        command.add_argument(
            option.pop("flag"), dest=name, required="default" not in option, **option
        )
    if "database" in signature.parameters:
        command.add_argument("--jdbc", **_KEY_VALUE_OPTION, help="connection settings")
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
    if signature.return_annotation is Job:
        _add_stream_options(command)


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--mode",
        choices=("live", "catch-up", "finish"),
        default="live",
        help="keep running; stop after the present input; or also release all waiting rows",
    )
    command.add_argument("--stages", nargs="+", help="run only these stages of the job")
    command.add_argument(
        "--interval", default=DEFAULT_TRIGGER_INTERVAL, help="time between live batches"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    command.add_argument(
        "--kafka", metavar="SERVERS", help="keep the topics between jobs on Kafka"
    )
    command.add_argument(
        "--kafka-inputs",
        **_KEY_VALUE_OPTION,
        help="the Kafka topics of app_log, maxwell or canal",
    )
    command.add_argument(
        "--kafka-group", metavar="NAME", help="the name under which the job consumes"
    )
    command.add_argument(
        "--kafka-offsets",
        type=lambda text: text if text in ("earliest", "latest") else json.loads(text),
        default="earliest",
        help='where a job without progress starts: earliest, latest or {"topic": {"partition": offset}}',
    )
    command.add_argument(
        "--records-per-batch", type=int, help="work off a backlog on Kafka in steps"
    )
    command.add_argument(
        "--max-delay",
        type=int,
        metavar="SECONDS",
        help="promise that rows land this soon after arriving, so quiet streams need not wait",
    )


def _run_job(spark: SparkSession, job: Job, options: argparse.Namespace) -> None:
    if options.stages and options.max_delay:
        raise ValueError(
            "--max-delay needs all stages in one application, to see when they have caught up"
        )
    if options.mode == "catch-up":
        job.catch_up()
    elif options.mode == "finish":
        job.finish()
    else:
        active_queries = job.start(options.interval)
        is_rate_limited = bool(options.files_per_batch or options.records_per_batch)
        while options.max_delay and not spark.streams.awaitAnyTermination(
            options.max_delay
        ):
            job.keep_time(
                active_queries, timedelta(seconds=options.max_delay), is_rate_limited
            )
        spark.streams.awaitAnyTermination()
