"""Run a corpus query over a directory of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from driftline.llm import queries
from driftline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m driftline.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of tables"
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the rows to this new folder instead of printing some",
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](
        build_session(f"driftline {args.name}"), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
