"""Run one consolidation job from the command line and write its result.

    python -m scanfold list
    python -m scanfold run medium_high_hosts --tables /data/scans --out /data/reports/mhh
    python -m scanfold run export_csv --tables /data/scans --out /data/reports/list --format csv

The session is created with the usual ``spark-submit`` settings (master,
``spark.checkpoint.dir`` and the rest come from the submit command or the
cluster defaults). The result is written to ``--out``, which must not exist.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.plans import assets_jobs, consolidation, export_jobs, files_jobs, findings_jobs, insight_jobs, ports_jobs, uploads

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes (session, tables folder) and returns its result table."""
    found: dict[str, Job] = {}
    for module in (findings_jobs, assets_jobs, insight_jobs, ports_jobs, files_jobs, consolidation, export_jobs, uploads):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scanfold", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", required=True, help="folder to write the result to (must not exist)")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    # No web UI for a batch job; progress and timings go to the event log if configured.
    spark = SparkSession.builder.appName(f"scanfold-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.format == "csv":
        flat_csv(result).write.option("header", True).option("escape", '"').csv(args.out)
    else:
        result.write.parquet(args.out)
    return 0


def flat_csv(df: DataFrame) -> DataFrame:
    """``df`` with lists joined by commas and bytes as base64, which CSV can hold."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), ",").alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.base64(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


if __name__ == "__main__":
    sys.exit(main())
