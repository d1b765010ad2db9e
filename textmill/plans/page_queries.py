"""Queries over the page records of a dump: fields, categories, authors, revisions.

Every function takes a session and the folder holding the input tables and
returns a DataFrame; records are keyed by ``dump_file, end_offset``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions import pages as P
from textmill.functions.bags import value_counts
from textmill.plans import inputs
from textmill.plans.inputs import RECORD_KEYS


def tagged_record_scan(spark: SparkSession, folder: str, start: str = "<page>", end: str = "</page>") -> DataFrame:
    """Records between a literal start and end tag, tags included."""
    return inputs.records(spark, folder, start, end)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ``<page>`` records of the dump, the input of every page job."""
    return inputs.records(spark, folder)


def page_ids(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.records(spark, folder).select(*RECORD_KEYS, P.page_id("record").alias("doc_id"))


def page_titles(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.records(spark, folder).select(*RECORD_KEYS, P.page_title("record").alias("title"))


def page_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.records(spark, folder).select(*RECORD_KEYS, P.page_timestamp("record").alias("timestamp"))


def page_authors(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.records(spark, folder).select(*RECORD_KEYS, P.page_author("record").alias("author"))


def page_categories(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category link occurrence: ``dump_file, end_offset, pos, category``."""
    return inputs.records(spark, folder).select(
        *RECORD_KEYS, F.posexplode(P.page_categories("record")).alias("pos", "category")
    )


def page_fields(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.records(spark, folder).select(*RECORD_KEYS, *P.page_fields("record"))


def first_match_extract(spark: SparkSession, folder: str, pattern: str = r"<ns>(\d+)</ns>") -> DataFrame:
    """Group 1 of the first match of ``pattern`` in each record, or ``""``."""
    return inputs.records(spark, folder).select(*RECORD_KEYS, P.first_match("record", pattern).alias("value"))


def multi_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Number of records holding more than one ``<revision>``."""
    return (
        inputs.records(spark, folder)
        .where(P.revision_count("record") > 1)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def revision_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return (
        inputs.records(spark, folder)
        .groupBy(P.revision_count("record").alias("revisions"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def category_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: records carrying it and its total occurrences.

    Occurrences are counted inside each record first, so one row per record and
    category reaches the shuffle.
    """
    per_record = inputs.records(spark, folder).select(F.explode(value_counts(P.page_categories("record"))).alias("c"))
    return per_record.groupBy(F.col("c.value").alias("category")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("c.n").cast("bigint").alias("occurrences")
    )


def author_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per author (``""`` for anonymous): records and distinct page ids."""
    rows = inputs.records(spark, folder).select(
        P.page_author("record").alias("author"), P.page_id("record").alias("doc_id")
    )
    return rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("doc_id").alias("distinct_pages")
    )


def top_authors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` named authors with the most records."""
    counts = author_page_counts(spark, folder).where(F.col("author") != "")
    top = counts.orderBy(F.col("records").desc(), F.col("author").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("author").asc())).cast("int").alias("rank"),
        "author",
        "records",
    )


def pages_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct page ids per calendar month of the timestamp text."""
    rows = inputs.records(spark, folder).select(
        P.page_timestamp("record").alias("ts"), P.page_id("record").alias("doc_id")
    )
    parsed = F.try_to_timestamp(F.col("ts"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    month = F.when(parsed.isNotNull(), F.make_date(F.substring("ts", 1, 4).cast("int"), F.substring("ts", 6, 2).cast("int"), F.lit(1)))
    return rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("doc_id").alias("distinct_pages")
    )


def quarantine_pages_without_id(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose page id cannot be read."""
    return (
        inputs.records(spark, folder)
        .where(P.page_id("record").isNull())
        .select(*RECORD_KEYS, P.page_title("record").alias("title"), "record")
    )


def _text_key(col: str = "record"):
    """A compact exact key of a text: its SHA-256 and byte length."""
    return F.struct(F.sha2(F.col(col), 256).alias("h"), F.octet_length(col).alias("n"))


def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record texts found more than once; grouped by a digest so texts never shuffle."""
    rows = inputs.records(spark, folder).select(
        *RECORD_KEYS, _text_key().alias("k"), P.page_id("record").alias("doc_id")
    )
    return (
        rows.groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("dump_file", "end_offset")).alias("first"),
            F.min("doc_id").alias("doc_id"),
        )
        .where(F.col("copies") >= 2)
        .select("doc_id", "copies", F.col("first.dump_file").alias("first_file"), F.col("first.end_offset").alias("first_offset"))
    )


def duplicate_page_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Page ids found in two or more records."""
    rows = inputs.records(spark, folder).select(
        P.page_id("record").alias("doc_id"), _text_key().alias("k"), P.page_timestamp("record").alias("ts")
    ).where(F.col("doc_id").isNotNull())
    return (
        rows.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("k").alias("distinct_texts"),
            F.max("ts").alias("newest_timestamp"),
        )
        .where(F.col("records") >= 2)
    )


def latest_revisions(pages: DataFrame) -> DataFrame:
    """One row per page id: the record with the greatest timestamp text, ties to the
    greatest ``(dump_file, end_offset)``.  The max of a struct is a partial aggregate,
    so a page id found in many records costs one row per map task."""
    best = F.max(
        F.struct("timestamp", "dump_file", "end_offset", "title", "author", "text", "categories")
    ).alias("b")
    return (
        pages.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(best)
        .select("doc_id", "b.*")
    )


def latest_values(recs: DataFrame, **values: Column) -> DataFrame:
    """``doc_id`` and ``values``, computed from the newest record of each page id.

    The values are worked out first, so that only they travel and not the whole records.
    """
    rows = recs.select(
        P.page_id("record").alias("doc_id"), F.struct(P.page_timestamp("record").alias("timestamp"), *RECORD_KEYS).alias("age"),
        F.struct(*(value.alias(name) for name, value in values.items())).alias("v"),
    ).where(F.col("doc_id").isNotNull())
    return rows.groupBy("doc_id").agg(F.max_by("v", "age").alias("v")).select("doc_id", "v.*")


def latest_page_revision(spark: SparkSession, folder: str) -> DataFrame:
    pages = inputs.records(spark, folder).select(
        *RECORD_KEYS,
        P.page_id("record").alias("doc_id"),
        P.page_timestamp("record").alias("timestamp"),
        P.page_title("record").alias("title"),
        P.page_author("record").alias("author"),
        F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("array<string>").alias("categories"),
    )
    return latest_revisions(pages).select("doc_id", "dump_file", "end_offset", "timestamp", "title", "author")


def revision_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``<revision>`` block of each record, with its id, time and contributor."""
    rows = inputs.records(spark, folder).select(
        *RECORD_KEYS,
        P.page_id("record").alias("doc_id"),
        F.posexplode(P.tagged_blocks("record", "<revision>", "</revision>")).alias("rev_pos", "block"),
    )
    return rows.select(
        *RECORD_KEYS,
        F.col("rev_pos").cast("int").alias("rev_pos"),
        "doc_id",
        P.page_id("block").alias("rev_id"),
        P.page_timestamp("block").alias("timestamp"),
        P.page_author("block").alias("author"),
    )
