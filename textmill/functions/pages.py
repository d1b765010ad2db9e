"""Column functions that read page fields out of a raw ``<page>`` record.

Each field is the first match of a fixed, case-sensitive regular expression in
the raw record; ``.`` does not cross a line end and entities stay undecoded.
A missing field is ``""``; only the page id can be null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns of the page record (group 1 is the value).
CATEGORY_PATTERN = r"\[\[Category\:(.+?)\]\]"
TITLE_PATTERN = r"<title>(.+?)</title>"
ID_PATTERN = r"<id>(\d+)</id>"
AUTHOR_PATTERN = r"<username>(.+?)</username>"
TIMESTAMP_PATTERN = r"<timestamp>(.+?)</timestamp>"
REVISION_TAG = "<revision>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(text: Column | str, pattern: str) -> Column:
    """Group 1 of the leftmost match of ``pattern``, or ``""`` when there is none."""
    return F.regexp_extract(_col(text), pattern, 1)


def page_id(text: Column | str) -> Column:
    """Digits of the first ``<id>`` element as BIGINT; null when absent or too large."""
    digits = first_match(text, ID_PATTERN)
    return F.when(digits != "", digits.try_cast("bigint"))


def page_title(text: Column | str) -> Column:
    return first_match(text, TITLE_PATTERN)


def page_timestamp(text: Column | str) -> Column:
    return first_match(text, TIMESTAMP_PATTERN)


def page_author(text: Column | str) -> Column:
    return first_match(text, AUTHOR_PATTERN)


def page_categories(text: Column | str) -> Column:
    """Every category link target in order, repeats and sort keys kept."""
    return F.regexp_extract_all(_col(text), F.lit(CATEGORY_PATTERN), 1)


def revision_count(text: Column | str) -> Column:
    """Occurrences of the literal ``<revision>`` tag."""
    return F.regexp_count(_col(text), F.lit(REVISION_TAG)).cast("int")


def page_fields(text: Column | str = "record") -> list[Column]:
    """The page row: doc_id, title, timestamp, author, text and categories."""
    t = _col(text)
    return [
        page_id(t).alias("doc_id"),
        page_title(t).alias("title"),
        page_timestamp(t).alias("timestamp"),
        page_author(t).alias("author"),
        t.alias("text"),
        page_categories(t).alias("categories"),
    ]


def tagged_blocks(text: Column | str, start: str, end: str) -> Column:
    """Blocks of one string from a literal start tag to the first following end tag,
    with no other start inside, in order; tags included."""
    from textmill.sources.records import java_quote

    parts = F.split(_col(text), java_quote(start), -1)
    blocks = F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda p: F.when(
            F.call_function("locate", F.lit(end), p, F.lit(1)) > 0,
            F.concat(
                F.lit(start),
                F.substring(p, F.lit(1), F.call_function("locate", F.lit(end), p, F.lit(1)) - 1 + len(end)),
            ),
        ),
    )
    return F.filter(blocks, lambda b: b.isNotNull())
