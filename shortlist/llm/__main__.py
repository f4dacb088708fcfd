"""Run one corpus query on a data folder, and write its rows to a new folder as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shortlist.llm import queries
from shortlist.session import build_session

_QUERIES = [
    queries.html_extraction,
    queries.language_id,
    queries.toxicity_scores,
    queries.exact_dedup,
    queries.line_dedup,
    queries.simhash_dedup,
    queries.source_mix,
    queries.piece_round_trip,
    queries.byte_shards,
    queries.nearest_neighbours,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="shortlist.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--inputs", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--out", required=True, help="a new folder for the rows")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(local_cores=args.local)
    args.query(spark, args.inputs).write.parquet(args.out)


if __name__ == "__main__":
    main()
