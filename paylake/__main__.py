"""Command line: run the generation, cleaning and analytics stages, or all of them, in one session.

    python -m paylake generate --rows 100000 --out data/raw
    python -m paylake etl --raw data/raw --out data/processed
    python -m paylake analytics --processed data/processed --out data/analytics
    python -m paylake all --root data --rows 100000

Works the same under ``spark-submit``; the session takes its settings from there.
"""

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("paylake").getOrCreate()


def _read_raw(spark, path: str, fmt: str):
    from paylake.sources.csv import read_raw
    from paylake.sources.parquet import read_table
    from paylake.schema import RAW_SCHEMA

    return read_raw(spark, path) if fmt == "csv" else read_table(spark, path, RAW_SCHEMA)


def _generate(spark, args) -> None:
    from paylake.plans.generate import generate

    _, written = generate(spark, args.rows, args.out, seed=args.seed)
    print(f"wrote {written} raw rows to {args.out}")


def _etl(spark, args) -> None:
    from paylake.plans.etl import run_etl

    result = run_etl(spark, _read_raw(spark, args.raw, args.format), args.out)
    for name, value in result.audit.items():
        print(f"{name}: {value}")
    for stage, rows in result.funnel:
        print(f"rows after {stage}: {rows}")
    print(f"processed table: {result.verification.rows} rows, schema {result.verification.schema.simpleString()}")


def _analytics(spark, args) -> None:
    from paylake.plans.publish import publish

    for name, path in publish(spark.read.parquet(args.processed), args.out).items():
        print(f"{name}: {path}")


def _all(spark, args) -> None:
    from paylake.plans.end_to_end import run_end_to_end
    from paylake.plans.generate import generate

    raw_path = f"{args.root.rstrip('/')}/raw"
    generate(spark, args.rows, raw_path, seed=args.seed)
    for row in run_end_to_end(spark, _read_raw(spark, raw_path, "csv"), f"{args.root.rstrip('/')}/out").collect():
        print(f"{row.output}: {row.rows} rows")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="paylake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    g = sub.add_parser("generate", help="write seeded dirty transactions as CSV")
    g.add_argument("--rows", type=int, default=100_000)
    g.add_argument("--seed", type=int, default=42)
    g.add_argument("--out", required=True)
    e = sub.add_parser("etl", help="audit, clean, enrich and write the processed table")
    e.add_argument("--raw", required=True)
    e.add_argument("--format", choices=("csv", "parquet"), default="csv")
    e.add_argument("--out", required=True)
    a = sub.add_parser("analytics", help="write the six summaries of a processed table")
    a.add_argument("--processed", required=True)
    a.add_argument("--out", required=True)
    everything = sub.add_parser("all", help="generate, then run the restartable end-to-end job")
    everything.add_argument("--root", required=True)
    everything.add_argument("--rows", type=int, default=100_000)
    everything.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    spark = _session()
    {"generate": _generate, "etl": _etl, "analytics": _analytics, "all": _all}[args.command](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
