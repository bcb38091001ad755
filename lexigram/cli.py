"""Command line: run one job over a folder of tables and save its result.

    python -m lexigram trigram_model /data/corpus /data/out/model
    python -m lexigram --list

The result is written as Parquet (or CSV with --format csv) and the target
must not exist.  Intermediate tables and checkpoints go under the session's
spark.checkpoint.dir and are removed at the end.
"""

from __future__ import annotations

import argparse
import sys

from lexigram.plans import corpus_jobs, decade_flow, ingest, model_flow, model_store, summaries, text_flows
from lexigram.session import build_session, temporary_tables
from lexigram.streaming import jobs as streaming_jobs

JOB_MODULES = (corpus_jobs, model_flow, model_store, decade_flow, text_flows, summaries, ingest, streaming_jobs)
SUFFIX = "_job"


def available_jobs() -> dict:
    """Job name -> function(spark, tables_dir) for every ``*_job`` function."""
    jobs = {}
    for module in JOB_MODULES:
        for name, value in vars(module).items():
            if name.endswith(SUFFIX) and callable(value) and value.__module__ == module.__name__:
                jobs[name[: -len(SUFFIX)]] = value
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="lexigram", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), help="job to run")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    spark = build_session(args.master)
    with temporary_tables(spark):
        writer = jobs[args.job](spark, args.tables_dir).write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
