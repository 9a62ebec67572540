"""Command line: list the jobs, or run one over a folder of raw tables.

    python -m cohortflow list
    python -m cohortflow run JOB DATA_DIR [--out FOLDER] [--show N]
    python -m cohortflow mortality DATA_DIR OUTPUT_DIR

``run`` writes the job's result as Parquet to ``--out`` or shows its first
rows. ``mortality`` runs the whole flow and writes extracts, vectors, the
model and the metrics table under OUTPUT_DIR. Session settings (master,
memory, ``spark.checkpoint.dir``) come from ``spark-submit`` or the
environment as usual; the web UI stays off unless ``spark.ui.enabled`` is set.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to show without --out")
    whole = sub.add_parser("mortality", help="run the whole flow")
    whole.add_argument("data_dir")
    whole.add_argument("output_dir")
    args = parser.parse_args(argv)

    from cohortflow.plans.catalog import JOBS

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"cohortflow {args.command}")
    if SparkConf().get("spark.ui.enabled", None) is None:
        # Batch runs need no web UI; a setting from spark-submit still wins.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.command == "run":
        df = JOBS[args.job](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        from cohortflow.plans.jobs import run_mortality_models

        run_mortality_models(spark, args.data_dir, args.output_dir).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
