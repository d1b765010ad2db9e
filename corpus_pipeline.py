"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, as a table with the columns of
``documents``; the last returns the packed pieces.  Every stage's result is written before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm import line_quality, packing, toxicity
from textmill.llm.near_duplicates import near_duplicate_groups
from textmill.llm.queries import tokenizer_json
from textmill.llm.supervision import DECISION
from textmill.llm.tables import saved, unused_name


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; rows without text stay."""
    return docs.where(toxicity.toxicity(docs, _labels(spark, sf_dir)) < DECISION)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality by their lines; rows without text go."""
    return docs.where(line_quality.quality(docs, _labels(spark, sf_dir)) >= DECISION)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a key of their own, so those without an id and those that share one are
    judged by their texts alone.  Rows without words stay.
    """
    row = unused_name(docs, "row")
    keyed = saved(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    ids = keyed.select(F.col(row).alias("key"), F.col("doc_id").alias("name"))
    groups = near_duplicate_groups(keyed.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key")
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "key"))["key"]
    kept = groups.groupBy("component_id").agg(first.alias(row)).select(row)
    return keyed.join(kept, row, "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents in sequences of at most 4096 tokens."""
    return packing.packed_sequences(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
