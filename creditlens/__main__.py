"""Run one query over a data folder and write its result as Parquet.

    spark-submit --py-files creditlens.zip --conf spark.checkpoint.dir=<shared folder> \\
        creditlens/__main__.py top_entities_by_usage /data/usage /out/top_entities

``python -m creditlens --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from creditlens.plans import billing_queries, history_queries, ingest_queries, insight_queries, response_queries, stream_queries, usage_queries

MODULES = (usage_queries, billing_queries, response_queries, history_queries, ingest_queries, insight_queries, stream_queries)


def available() -> dict:
    """Query name -> function of (spark, data_dir), from the public functions of the plan modules."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="creditlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the query names")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.data_dir or not args.output:
        parser.error("give a known query, a data folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"creditlens-{args.query}").getOrCreate()
    queries[args.query](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
