"""The command line: run one corpus report on a folder of tables, and write it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotematch.llm import queries
from quotematch.session import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    reports = {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if func.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="quotematch.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("folder", help="the folder with the corpus's tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("quotematch").getOrCreate()
    with temporary_scratch(spark):
        reports[args.report](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
