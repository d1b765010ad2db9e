"""Named input tables of a table folder and the page records derived from them.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from textmill.sources.chunks import read_chunks
from textmill.sources.records import scan_records

RECORD_KEYS = ["dump_file", "end_offset"]

PAGE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
    ]
)
FILE_ROWS = [T.StructField("file_name", T.StringType()), T.StructField("row_no", T.LongType())]
ENCODED_FILES_SCHEMA = T.StructType(
    FILE_ROWS
    + [T.StructField("doc_id", T.LongType()), T.StructField("term_ids", T.ArrayType(T.IntegerType()))]
)
BAG_FILES_SCHEMA = T.StructType(
    FILE_ROWS + [T.StructField("doc_id", T.LongType()), T.StructField("pairs", T.ArrayType(T.IntegerType()))]
)
DICT_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def chunks(spark: SparkSession, folder: str) -> DataFrame:
    return read_chunks(spark, table_path(folder, "dump_chunks"))


def records(spark: SparkSession, folder: str, start: str = "<page>", end: str = "</page>") -> DataFrame:
    """Complete tag-delimited records of the dump: ``dump_file, end_offset, record``."""
    return scan_records(chunks(spark, folder), start, end)


def page_store(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PAGE_STORE_SCHEMA).parquet(table_path(folder, "page_store"))


def encoded_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ENCODED_FILES_SCHEMA).parquet(table_path(folder, "encoded_files"))


def bag_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BAG_FILES_SCHEMA).parquet(table_path(folder, "bag_files"))


def dict_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DICT_LINES_SCHEMA).parquet(table_path(folder, "dict_lines"))
