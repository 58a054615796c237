"""Run one corpus query over a data folder and write its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from kerbline.llm import queries
from kerbline.runtime.scratch import released_afterwards
from kerbline.session import build_session

_QUERIES = (
    queries.archive_round_trip,
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_scores,
    queries.boilerplate_lines,
    queries.repeated_passages,
    queries.near_duplicate_documents,
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus CLI. See ``python -m kerbline.llm --help``."""
    parser = argparse.ArgumentParser(prog="kerbline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="a folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    with released_afterwards():
        options.query(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
