"""Run a query against a data folder and write the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from marketsignals.llm.queries import QUERIES
from marketsignals.session import build_session
from marketsignals.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and write the query result as Parquet."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m marketsignals.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument(
        "--data", required=True, help="a folder of tables named <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="the folder for the result")
    args = parser.parse_args(argv)
    write_table(queries[args.query](build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
