"""Run a survey job from the command line.

    python -m surveylens cohort_report /data/survey --output /shared/reports/2019
    spark-submit --py-files surveylens.zip surveylens/__main__.py clean_survey /data/survey

The job reads the survey tables in the given folder, writes its outputs
(under ``--output``, or a new run folder under ``spark.checkpoint.dir``) and
prints where they went and how many rows its main table has.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from surveylens.plans import deliveries, ingest, quality, reports

JOBS = {
    "clean_survey": reports.clean_survey,
    "cohort_report": reports.cohort_report,
    "raw_cohort_report": reports.raw_cohort_report,
    "dedup_respondents": quality.dedup_respondents,
    "invalid_category_rows": quality.invalid_category_rows,
    "malformed_survey_lines": deliveries.malformed_survey_lines,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="surveylens", description="Run a survey job.")
    parser.add_argument("job", choices=[*JOBS, "ingest_survey_files"])
    parser.add_argument("folder", help="folder holding respondents, survey_lines and category_codes")
    parser.add_argument("--output", help="output folder (a store folder for ingest_survey_files)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"surveylens {args.job}").getOrCreate()
    if args.job == "ingest_survey_files":
        table = ingest.ingest_survey_files(spark, args.folder, store=args.output)
    else:
        table = JOBS[args.job](spark, args.folder, output=args.output)
    print(f"{args.job}: {table.count()} rows; written under {args.output or spark.conf.get('spark.checkpoint.dir', 'spark.checkpoint.dir')}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
