"""Command-line interface for the corpus jobs: ``python -m ebbline.llm``."""

import argparse
import inspect
from collections.abc import Sequence

from ebbline.llm import jobs
from ebbline.llm.archives import convert_arc_to_warc
from ebbline.session import build_session
from ebbline.sources.workspace import publish

COMMANDS = (
    jobs.url_verdicts,
    jobs.main_texts,
    jobs.quality_verdicts,
    jobs.near_duplicate_classes,
    jobs.license_findings,
    jobs.secret_findings,
    jobs.nearest_vectors,
    jobs.token_round_trips,
    jobs.packed_sequences,
    convert_arc_to_warc,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and print and optionally save its result."""
    parser = argparse.ArgumentParser(
        prog="ebbline.llm", description="Training-data preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        help_text = (
            inspect.getdoc(job).splitlines()[0].replace("``", "").replace("%", "%%")
        )
        subparser = subparsers.add_parser(job.__name__, help=help_text)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(
                    "folders", metavar=param.name.upper(), action="append"
                )

    args = parser.parse_args(argv)
    result = args.job(build_session(), *args.folders)
    (publish(result, args.save) if args.save else result).show(truncate=40)


if __name__ == "__main__":
    main()
