"""``python -m gridstar.llm QUERY TABLES OUTPUT`` runs one query over a folder of tables and writes Parquet."""

import argparse
from collections.abc import Sequence
from inspect import getmembers, getmodule, isfunction

from gridstar.llm import queries
from gridstar.session import build_session
from gridstar.storage import releasing_scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gridstar.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in getmembers(queries, isfunction):
        if getmodule(query) is queries and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("tables", help="the folder of input tables")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    with releasing_scratch(spark):
        args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
