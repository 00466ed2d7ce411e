"""Run one corpus query over a folder of tables, and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from hygrolake import runtime
from hygrolake.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected query."""
    parser = ArgumentParser(prog="python -m hygrolake.llm", description=__doc__)
    parser.add_argument(
        "query", choices=list(QUERIES), metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with <table>.parquet for the tables that it reads",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    QUERIES[options.query](
        runtime.session(f"hygrolake {options.query}"), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
