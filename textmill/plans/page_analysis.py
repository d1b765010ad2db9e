"""What the newest revisions of the dump's pages say together: link rank and suggested categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import analysis as A
from textmill.functions import pages as P
from textmill.functions.bags import value_counts
from textmill.operators.link_rank import link_rank
from textmill.operators.naive_bayes import suggest_categories
from textmill.plans import inputs
from textmill.plans.page_queries import latest_values
from textmill.session import shared_dir

# A wiki link; group 1 is its target.
LINK_PATTERN = r"\[\[([^\[\]|#\n]+)(?:[|#][^\[\]\n]*)?\]\]"
# Greek letters with an iota subscript: their one-character capitals are those of title case.
_SUBSCRIPT = [chr(b + i) for b in (0x1F80, 0x1F90, 0x1FA0) for i in range(8)] + ["ᾳ", "ῃ", "ῳ"]
_CAPITAL = [chr(ord(c) + (8 if ord(c) < 0x1FB0 else 9)) for c in _SUBSCRIPT]


def page_name(name: Column) -> Column:
    """A title or link target as the wiki compares it: no spaces at the ends, the first letter a capital.

    A letter without a capital of one character, such as the German sharp s, stays as it is.
    """
    name = F.trim(name)
    first = F.translate(F.substring(name, 1, 1), "".join(_SUBSCRIPT), "".join(_CAPITAL))
    capital = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
    return F.concat(capital, name.substr(F.lit(2), F.length(name)))


def page_links(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages (id, title) of the newest records and the links (src, dst) between their ids.

    Records that share a title are one page.  Links to categories, to missing pages and to the page itself
    are left out, and repeated ones count once.
    """
    targets = F.array_distinct(F.transform(F.regexp_extract_all("record", F.lit(LINK_PATTERN), 1), page_name))
    shared_dir(recs.sparkSession)
    newest = latest_values(recs, title=page_name(P.page_title("record")), targets=targets).where("title <> ''").checkpoint(eager=True)
    pages = newest.select("title").distinct().select(F.monotonically_increasing_id().alias("id"), "title").checkpoint(eager=True)
    named = newest.select("title", F.explode("targets").alias("target")).where(~F.col("target").startswith("Category:")).distinct()
    links = named.join(pages.select(F.col("id").alias("dst"), F.col("title").alias("target")), "target").join(
        pages.select(F.col("id").alias("src"), "title"), "title")
    return pages, links.where("src <> dst").select("src", "dst")


def page_link_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The wiki's pages with the number of pages they link to and their PageRank."""
    pages, links = page_links(inputs.records(spark, folder))
    return link_rank(pages, links).select("title", "links", "score")


def category_names(categories: Column) -> Column:
    """Distinct category names of the links' targets, without sort keys, outer spaces and empty names."""
    names = F.transform(categories, lambda c: F.trim(F.substring_index(c, "|", 1)))
    return F.array_distinct(F.filter(names, lambda c: c != ""))


def suggest_page_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest category of every page without one, learnt from the texts of the others."""
    shared_dir(spark)
    newest = latest_values(
        inputs.records(spark, folder), categories=category_names(P.page_categories("record")), tokens=A.default_tokens("record"))
    return suggest_categories(newest.select("doc_id", "categories", value_counts("tokens").alias("bag")).checkpoint(eager=True))
