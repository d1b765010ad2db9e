"""Command line for the two batch jobs, for use with ``spark-submit``.

    spark-submit -m textmill.plans.cli featurise <dump_chunks path> <output base>
    spark-submit -m textmill.plans.cli featurise --xml <XML dump files> <output base>
    spark-submit -m textmill.plans.cli matrix-size <docs-bagsOfWords folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from textmill.plans.feature_queries import feature_matrix_size_job
from textmill.plans.jobs import featurise_dump_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="textmill")
    sub = parser.add_subparsers(dest="command", required=True)
    f = sub.add_parser("featurise", help="dictionary, encoded documents and bags for all four analysers")
    f.add_argument("dump")
    f.add_argument("out")
    f.add_argument("--df-threshold", type=int, default=50)
    f.add_argument("--xml", action="store_true", help="the dump is XML files, not a chunk table")
    m = sub.add_parser("matrix-size", help="number of documents of a bag-of-words folder")
    m.add_argument("bags")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"textmill-{args.command}").getOrCreate()
    if args.command == "featurise":
        featurise_dump_job(spark, args.dump, args.out, df_threshold=args.df_threshold, xml=args.xml).groupBy("analyser").count().show()
    else:
        print(feature_matrix_size_job(spark, args.bags).first().n_docs)


if __name__ == "__main__":
    main()
