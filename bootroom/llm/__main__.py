"""Apply one corpus operator to the tables in a directory and write the result as a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from bootroom.llm import queries
from bootroom.session import build_session
from bootroom.sources.scratch import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="bootroom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    write_table(
        queries_by_name[args.query](
            build_session(f"bootroom {args.query}"), args.data_dir
        ),
        args.output,
    )


if __name__ == "__main__":
    main()
