"""Run one catalogue job from the command line.

    python -m filmlytics JOB TABLES_DIR [--show N] [--output PATH] [--format parquet]
    python -m filmlytics report TABLES_DIR --output FOLDER

TABLES_DIR holds the Parquet tables (films.parquet, responses.parquet, ...).
Without --output the first N rows are printed; with it the whole result is
written.  ``report`` writes every film analysis under FOLDER, de-duplicating
the collection once for all of them.  Shuffle partitions and file splits are sized to the input (about
128 MB each) unless --keep-settings is given.  Jobs that write files need ``spark.checkpoint.dir`` set to a folder
every executor can reach (``--conf spark.checkpoint.dir=...`` with
spark-submit).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from filmlytics.plans.registry import JOBS
from filmlytics.plans.report import write_catalogue_report
from filmlytics.session import apply_scale_settings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="filmlytics", description="Film-catalogue analytics on Spark")
    parser.add_argument("job", choices=sorted(JOBS) + ["report"])
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument(
        "--keep-settings", action="store_true", help="do not size shuffle partitions and file splits to the input"
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"filmlytics-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if not args.keep_settings:
        apply_scale_settings(spark, args.tables_dir)
    if args.job == "report":
        if not args.output:
            parser.error("report needs --output")
        for name, path in write_catalogue_report(spark, args.tables_dir, args.output).items():
            print(f"{name}\t{path}")
        return 0
    df = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        df.write.format(args.format).mode("errorifexists").save(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
