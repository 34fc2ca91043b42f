"""Run one corpus query on a folder of tables."""

import argparse
import inspect

from shelfmill.llm import queries
from shelfmill.session import build_session


def main() -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="shelfmill.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    parser.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )
    args = parser.parse_args()
    result = queries_by_name[args.name](build_session(args.local_cores), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
