"""``python -m marmita.llm``: run one of the text queries on a directory of tables."""

import argparse
from collections.abc import Sequence

from marmita.llm import queries
from marmita.session import build_session
from marmita.sources.snapshots import replace_snapshot

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.token_round_trip,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="marmita.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="query", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("--data", required=True, help="the folder of tables")
        subparser.add_argument("--output", help="store the result here as Parquet")
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(f"marmita.llm {args.query}"), args.data)
    if args.output:
        replace_snapshot(result, args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
