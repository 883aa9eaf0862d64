"""Run a corpus query on a data directory: ``python -m marketbars.llm NAME --data PATH [--output PATH]``."""

import argparse
from collections.abc import Sequence

from marketbars.llm.queries import QUERIES
from marketbars.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line, and write its result as Parquet or show its first rows."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="marketbars.llm", description="Corpus jobs on Spark."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data",
        metavar="PATH",
        required=True,
        help="a folder that holds documents or embeddings",
    )
    parser.add_argument("--output", metavar="PATH", help="where to write the result")
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](
        build_session(f"marketbars {args.name}"), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
