"""Run one operator over a folder of tables: ``python -m shoptrail.llm QUERY FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from shoptrail.llm import queries
from shoptrail.session import build_session

QUERIES = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.near_duplicate_documents,
    queries.near_duplicate_vectors,
    queries.repeated_passages,
    queries.document_token_counts,
    queries.sampled_segmentations,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shoptrail.llm", description=inspect.getdoc(queries).replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("folder", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
