"""Command-line interface: run the study or a single job, and print or save the result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ebbline.jobs import JOBS
from ebbline.operators.versions import SubscriberHistory
from ebbline.plans.browsing import register_tables
from ebbline.plans.ingestion import publish_subscribers
from ebbline.plans.study import run_study, read_study_reports
from ebbline.plans.training import score_accounts
from ebbline.session import build_session
from ebbline.sources.exports import read_csv_inferring_schema, read_export_lines
from ebbline.sources.tables import read_table
from ebbline.sources.upserts import list_expired_folders
from ebbline.sources.workspace import job_folder, publish
from ebbline.streaming.loading import load_new_exports

# Free-text notes can be thousands of characters long. Truncation only affects printed output.
_CELL_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    result = args.action(args)
    if result is not None:
        result = publish(result, args.save) if args.save else result
        result.show(args.rows, truncate=_CELL_WIDTH)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs available to the "run" command."""
    for name, job in JOBS.items():
        print(f"{name:32}{_docstring_summary(job)}")


def _run(args: argparse.Namespace) -> DataFrame:
    """Run a single job on a data directory."""
    job = JOBS[args.job]
    options = {"output_dir": args.output_dir} if args.output_dir else {}
    if options and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} keeps no tables of its own; store its result with --save."
        )
    return job(build_session(), args.data_dir, **options)


def _run_study(args: argparse.Namespace) -> DataFrame:
    """Run the full study on CSV exports and print its reports."""
    spark = build_session()
    study_dir = job_folder(spark, "attrition_study", args.output_dir)
    confusion_df = run_study(spark, args.exports_dir, study_dir)
    print(f"The study's tables are in {study_dir}.")
    for title, report_df in read_study_reports(spark, study_dir):
        print(title)
        report_df.show(args.rows, truncate=_CELL_WIDTH)
    print("confusion_matrix")
    return confusion_df


def _publish(args: argparse.Namespace) -> DataFrame:
    """Publish CSV exports as a data directory's subscribers table, for use by individual jobs."""
    return publish_subscribers(build_session(), args.exports_dir, args.data_dir)


def _query_as_of(args: argparse.Namespace) -> DataFrame:
    """Query customer records as of a UTC timestamp from a subscriber_history output directory."""
    return SubscriberHistory(build_session(), args.history_dir).as_of(args.time)


def _load_incremental(args: argparse.Namespace) -> DataFrame:
    """Incrementally load and clean new exports from an inbox directory, and print the load log."""
    return load_new_exports(build_session(), args.inbox, args.output_dir)


def _list_expired(args: argparse.Namespace) -> None:
    """List the expired directories of a table stored as changes/ and snapshots/."""
    for expired_dir in list_expired_folders(build_session(), args.table_dir):
        print(expired_dir)


def _lines(args: argparse.Namespace) -> DataFrame:
    """Read CSV exports as numbered raw lines; save them to create the subscriber_lines table."""
    return read_export_lines(build_session(), args.exports_dir)


def _score(args: argparse.Namespace) -> DataFrame:
    """Score the open accounts in a data directory with a saved model."""
    accounts_df = read_table(build_session(), args.data_dir, "open_accounts")
    return score_accounts(accounts_df, args.model_dir)


def _sql(args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query on a data directory's tables and cleaning stages."""
    spark = build_session()
    register_tables(spark, args.data_dir)
    return spark.sql(args.query)


def _preview_csv(args: argparse.Namespace) -> DataFrame:
    """Print the inferred schema and the first rows of any CSV with a header."""
    df = read_csv_inferring_schema(build_session(), args.path)
    df.printSchema()
    return df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbline", description="Subscriber-attrition analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help=_docstring_summary(_list_jobs)).set_defaults(
        action=_list_jobs
    )

    def add_command(
        name: str, action: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--rows", type=int, default=25, help="how many rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        for arg_name in arg_names:
            choices = JOBS if arg_name == "job" else None
            subparser.add_argument(arg_name, metavar=arg_name.upper(), choices=choices)
        return subparser

    for job_parser in add_command("study", _run_study, "exports_dir"), add_command(
        "run", _run, "job", "data_dir"
    ):
        job_parser.add_argument(
            "--output-dir", help="where to keep tables, models and checkpoints"
        )
    add_command("publish", _publish, "exports_dir", "data_dir")
    add_command("as-of", _query_as_of, "history_dir", "time")
    add_command("expired", _list_expired, "table_dir")
    add_command("load", _load_incremental, "inbox", "output_dir")
    add_command("lines", _lines, "exports_dir")
    add_command("score", _score, "model_dir", "data_dir")
    add_command("sql", _sql, "data_dir", "query")
    add_command("peek", _preview_csv, "path")
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
