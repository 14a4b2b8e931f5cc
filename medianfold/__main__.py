"""Command line: python -m medianfold INPUT ZIP_OUT DATE_OUT

Reads the pipe-delimited contribution files at INPUT (a file, folder or glob), writes the ZIP
report to the folder ZIP_OUT and the date report to the folder DATE_OUT as headerless
pipe-delimited text, and prints how many rows each report has and the sum of its total column.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from medianfold.plans.jobs import write_both_reports_from_text


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    # A batch run needs no web UI.
    spark = SparkSession.builder.appName("medianfold").config("spark.ui.enabled", "false").getOrCreate()
    for row in write_both_reports_from_text(spark, *argv).collect():
        print(f"{row['report']}\t{row['rows']}\t{row['total']}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
