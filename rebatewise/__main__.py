"""Command line: run a job or a named query over a folder of feed tables.

    python -m rebatewise silver-load --input DATA --output OUT
    python -m rebatewise gold-load --silver OUT --output GOLD
    python -m rebatewise marts-build --input DATA --output MARTS
    python -m rebatewise feed-export --input DATA --output EXPORT
    python -m rebatewise query decline_flags --input DATA [--show 20] [--output DIR]

`--master` picks the Spark master (default: whatever spark-submit provides).
"""

from __future__ import annotations

import argparse
import sys

from rebatewise.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rebatewise")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("silver-load", "marts-build", "feed-export"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    g = sub.add_parser("gold-load")
    g.add_argument("--silver", required=True)
    g.add_argument("--output", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--output", default=None, help="write the result as Parquet and CSV here")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    from rebatewise.plans import jobs, queries
    from rebatewise.sources.sinks import write_dual

    if args.command == "silver-load":
        result = jobs.silver_load(spark, args.input, args.output)
    elif args.command == "gold-load":
        result = jobs.gold_load(spark, args.silver, args.output)
    elif args.command == "marts-build":
        result = jobs.marts_build(spark, args.input, args.output)
    elif args.command == "feed-export":
        result = jobs.feed_export(spark, args.input, args.output)
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            print(f"unknown query {args.name!r}", file=sys.stderr)
            return 2
        result = fn(spark, args.input)
        if args.output:
            write_dual(result, args.output, args.name)
    result.show(args.show if args.command == "query" else 50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
