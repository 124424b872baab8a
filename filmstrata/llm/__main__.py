"""Run one corpus query on a folder of input tables, and store its result."""

import argparse

from filmstrata.cli import get_module_queries
from filmstrata.llm import queries
from filmstrata.session import build_session

if __name__ == "__main__":
    named = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="filmstrata.llm", description=__doc__)
    parser.add_argument("name", choices=named)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    arguments = parser.parse_args()
    named[arguments.name](build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )
