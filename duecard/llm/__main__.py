"""Command-line entry point: `python -m duecard.llm JOB FOLDER OUTPUT`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from duecard.llm import queries
from duecard.session import build_session

JOBS = (
    queries.url_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.toxicity_grades,
    queries.filter_interactions,
    queries.pseudonymized_texts,
    queries.exact_duplicates,
    queries.texts_without_repeats,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.byte_pair_round_trip,
    queries.packed_token_ids,
    queries.compressed_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="duecard.llm",
        description="Spark jobs that prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "folder", help="the folder with one NAME.parquet per table"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
