"""Run a single corpus query: `python -m boxwatch.llm QUERY DATA_DIR OUTPUT`."""

import argparse

from boxwatch import catalog
from boxwatch.llm import queries
from boxwatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="boxwatch.llm", description="Apply a corpus operator to a whole table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in catalog.get_module_jobs(queries).items():
        query_parser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        query_parser.add_argument("data_dir", help="folder with the input tables")
        query_parser.add_argument("output", help="new folder for the result")
        query_parser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
