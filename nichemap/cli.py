"""The command line: the weekly job and the streams on real locations, and every job on a folder of tables."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nichemap import plans
from nichemap.models.classifier import Classifier
from nichemap.models.fine_tuning import Tuning
from nichemap.models.neural import CPU_ONLY
from nichemap.models.saving import export_model, load_model
from nichemap.models.subwords import SubwordTokenizer
from nichemap.operators.services import Pace
from nichemap.plans.accounts import categorize_feed
from nichemap.plans.inputs import AccountSources, read_chat_calls, load_supplied_model
from nichemap.plans.weekly import category_table, run_backfill, run_weekly_job
from nichemap.session import build_session
from nichemap.sources.database import Database, DatabaseTable
from nichemap.sources.schemas import WEEKLY_POSTS, WEEKLY_PROFILES
from nichemap.sources.tables import TableFolder, read_table
from nichemap.sources.weekly import MAIN_FEED, WeekFolders
from nichemap.streaming import accounts as account_streams
from nichemap.streaming import posts as post_streams
from nichemap.streaming.runner import read_post_stream

# How a job's parameter is read from the command line, by its name or else by its type.
# Parameters that are not covered keep their defaults.
_OBJECT_REFERENCE_OPTION = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
_OPTIONS = {
    "client": _OBJECT_REFERENCE_OPTION,
    "corrector": _OBJECT_REFERENCE_OPTION,
    "tokenizer": {
        "metavar": "FILE",
        "help": "a tokenizer.json or a SentencePiece model",
    },
    "tokenizers": {"metavar": "FILE", "nargs": "+"},
    "model_dirs": {
        "metavar": "FOLDER",
        "nargs": "+",
        "help": "saved or exported models",
    },
    "encoder_dirs": {"metavar": "FOLDER", "nargs": "+", "help": "pretrained networks"},
    str: {},
    str | None: {},
    int: {"type": int},
    Sequence[str]: {"nargs": "*"},
    Pace: {
        "type": lambda text: Pace(*map(int, text.split("x"))),
        "metavar": "TASKSxTHREADS",
    },
    Tuning: {
        "type": Tuning.of_text,
        "metavar": "NAME=VALUE,...",
        "help": "such as learning_rate=0.01,stretches=20",
    },
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. An error ends the process with a traceback and a non-zero status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nichemap").setLevel(logging.INFO)
    options.run(build_session(), options)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets `run`, a function of the session and the parsed options."""
    parser = argparse.ArgumentParser(
        prog="nichemap", description="Work out what creator accounts post about."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def command(
        name: str, run: Callable, described: Callable | None = None
    ) -> argparse.ArgumentParser:
        text = inspect.getdoc(described or run)
        subparser = commands.add_parser(
            name, help=text.splitlines()[0], description=text
        )
        subparser.set_defaults(run=run)
        return subparser

    weekly = command("weekly", _weekly)
    backfill = command("backfill", _backfill)
    feed = command("feed", _feed)
    for subparser in (weekly, backfill, feed):
        _add_location_options(subparser)
    weekly.add_argument(
        "--target",
        help="folder of the category table (default: the table in the database)",
    )
    backfill.add_argument(
        "--target", required=True, help="folder of the category table"
    )
    weekly.add_argument(
        "--feed",
        default=MAIN_FEED,
        help="several feeds may run into one --target at the same time",
    )
    feed.add_argument("--feed", required=True)
    for subparser in (weekly, feed):
        _add_run_date_option(subparser)
        _add_save_option(subparser)

    audit = command("audit-files", _audit_files)
    audit.add_argument("kind", choices=["profiles", "posts"])
    audit.add_argument("root", help="root of the folders FEED/year=Y/week=W")
    _add_save_option(audit)

    export = command("export-model", _export_model)
    export.add_argument("model", help="folder of a fine-tuned model")
    export.add_argument("target", help="new folder for the export")

    stream = command("stream", _stream)
    stream.add_argument(
        "kind", choices=["land", "dedup", "queue", "classify", "categories"]
    )
    stream.add_argument(
        "--inbox", required=True, help="folder in which post files arrive"
    )
    stream.add_argument(
        "--output-dir", required=True, help="folder of the result and the checkpoint"
    )
    stream.add_argument(
        "--tables",
        help="folder with the profiles, chat replies or model weights that are needed",
    )
    _add_model_options(stream)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )

    for job in discover_table_jobs():
        _add_job_options(
            command(job.__name__.replace("_", "-"), partial(_table_job, job), job), job
        )
    return parser


def discover_table_jobs() -> Iterator[Callable[..., DataFrame]]:
    """The public functions of `nichemap.plans` that work on a folder of tables and return rows."""
    for found in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if found.name.endswith(".inputs"):
            continue
        for name, function in vars(pkgutil.resolve_name(found.name)).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == found.name
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                if (
                    "data_dir" in signature.parameters
                    and signature.return_annotation is DataFrame
                ):
                    yield function


def _add_location_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--profiles",
        required=True,
        help="root of the profile folders FEED/year=Y/week=W",
    )
    parser.add_argument(
        "--posts", required=True, help="root of the post folders FEED/year=Y/week=W"
    )
    parser.add_argument(
        "--tables", help="folder with the connected, member and model tables"
    )
    parser.add_argument(
        "--database", type=Path, help="JSON settings of a database with the first two"
    )
    _add_model_options(parser)


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        help="folder of a saved model (default: the supplied model in --tables)",
    )
    parser.add_argument(
        "--providers",
        nargs="+",
        default=CPU_ONLY,
        help="what a neural model runs on, best first",
    )


def _add_run_date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )


def _add_save_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        help="new folder for the result as Parquet (default: show its first rows)",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "data_dir", help="folder of the tables, each as NAME.parquet or NAME.csv"
    )
    _add_save_option(parser)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        reading = _OPTIONS.get(name, _OPTIONS.get(parameter.annotation))
        if name == "run_date":
            _add_run_date_option(parser)
        elif reading is not None:
            required = parameter.default is inspect.Parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                **reading,
            )


def _table_job(job: Callable, spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(job).parameters
    arguments = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if "tokenizer" in arguments:
        arguments["tokenizer"] = SubwordTokenizer.of_file(spark, options.tokenizer)
    if "tokenizers" in arguments:
        arguments["tokenizers"] = [
            SubwordTokenizer.of_file(spark, path) for path in options.tokenizers
        ]
    _save_or_show(job(spark, **arguments), options)


def _weekly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Categorise the accounts of one week and upsert them into the category table.

    The result lists each written account as inserted or updated.
    """
    sources = _build_account_sources(spark, options)
    if options.target:
        target = category_table(spark, options.target)
    else:
        _require_option(options, "database", "target")
        target = DatabaseTable(sources.tables, "account_categories", "acnt_id")
    run = run_weekly_job(
        sources, _resolve_model(spark, options), target, options.run_date, options.feed
    )
    _save_or_show(run.upsert.actions, options)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the weekly job for every collected week that the category table has not had yet."""
    run_backfill(
        _build_account_sources(spark, options),
        _resolve_model(spark, options),
        category_table(spark, options.target, dated=True),
    )


def _feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Categorise one week of any feed, without fallbacks and without writing to the category table."""
    model = _resolve_model(spark, options)
    _save_or_show(
        categorize_feed(
            *_get_week_folders(spark, options), model, options.feed, options.run_date
        ),
        options,
    )


def _audit_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count each collected week's files and rows, and those that are damaged, of other types or incomplete."""
    schema = WEEKLY_POSTS if options.kind == "posts" else WEEKLY_PROFILES
    _save_or_show(WeekFolders(spark, options.root, schema).audit(), options)


def _export_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a fine-tuned model out as ONNX, which scores faster and also runs outside Spark."""
    export_model(spark, options.model, options.target)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the post files that have arrived since the last run."""
    if options.kind in ("classify", "categories"):
        lookups = [
            read_table(spark, _require_option(options, "tables"), "weekly_profiles"),
            _resolve_model(spark, options),
        ]
    elif options.kind == "queue":
        lookups = [read_chat_calls(spark, _require_option(options, "tables"), "label")]
    else:
        lookups = []
    start = {
        "land": post_streams.land_posts,
        "dedup": post_streams.dedup_posts,
        "queue": post_streams.queue_captions,
        "classify": post_streams.classify_posts,
        "categories": account_streams.track_categories,
    }[options.kind]
    posts = read_post_stream(spark, options.inbox, options.files_per_batch)
    start(posts, *lookups, options.output_dir, options.interval).awaitTermination()


def _get_week_folders(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[WeekFolders, WeekFolders]:
    return WeekFolders(spark, options.profiles, WEEKLY_PROFILES), WeekFolders(
        spark, options.posts, WEEKLY_POSTS
    )


def _build_account_sources(
    spark: SparkSession, options: argparse.Namespace
) -> AccountSources:
    if options.database:
        tables = Database(
            spark, **json.loads(options.database.read_text(encoding="utf-8"))
        )
    else:
        tables = TableFolder(spark, _require_option(options, "tables", "database"))
    return AccountSources(*_get_week_folders(spark, options), tables)


def _resolve_model(spark: SparkSession, options: argparse.Namespace) -> Classifier:
    if options.model:
        return load_model(spark, options.model, providers=options.providers)
    return load_supplied_model(spark, _require_option(options, "tables", "model"))


def _require_option(options: argparse.Namespace, name: str, *alternatives: str) -> str:
    if getattr(options, name) is None:
        raise SystemExit(f"This command needs --{' or --'.join((name, *alternatives))}")
    return getattr(options, name)


def _save_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(30)
