"""Reference statements in DuckDB's SQL for queries whose result SQL can state.

Each ``<name>.sql`` beside this module is the statement for one query.  Page
statements refer to ``records``, ``pages`` and friends from the prelude in
``dump_records.sql``; file statements refer to ``valid``, ``matrix_entries``
and friends from ``published_dictionary.sql``.  Tables are read as views
named after them.
"""

from __future__ import annotations

from pathlib import Path

from textmill.functions.analysis import TOKEN_PATTERN

_HERE = Path(__file__).parent

PAGE_STATEMENTS = (
    "page_records", "page_ids", "page_titles", "page_timestamps", "page_authors", "page_categories",
    "page_fields", "first_match_extract", "multi_revision_audit", "revision_count_distribution",
    "category_page_counts", "author_page_counts", "top_authors", "pages_per_month",
    "quarantine_pages_without_id", "exact_duplicate_records", "duplicate_page_ids", "latest_page_revision",
    "tokens_default", "tokens_stop", "tokens_custom", "tokens_long_form", "distinct_terms_per_page",
    "document_frequency", "frequent_terms", "build_dictionary", "dictionary_tsv_write", "in_vocabulary_tokens",
    "encode_documents", "term_frequency", "bags_flat", "pages_without_known_terms", "ingest_dump_pages",
    "featurise_dump_default", "top_terms_per_category", "dump_file_scan_report", "store_tokens_default",
    "revision_rows", "suggest_page_categories",
)
FILE_STATEMENTS = (
    "dictionary_tsv_read", "encoded_roundtrip", "bags_roundtrip", "feature_matrix_doc_count",
    "feature_document_frequency", "decode_bags", "top_terms_per_document", "feature_vectors",
    "encoded_validation", "encoded_to_bags", "compact_bag_files", "bag_validation",
    "tfidf_vectors",
)
BOTH_STATEMENTS = (
    "encoded_bag_consistency", "upsert_page_store", "store_dump_divergence", "featurise_with_existing_dictionary",
    "dictionary_diff", "remap_encoded_ids", "refresh_feature_matrix",
)
ALIASES = {"tagged_record_scan": "page_records", "stream_ingest_dump_pages": "ingest_dump_pages",
           "stream_document_frequency": "document_frequency", "stream_dictionary": "build_dictionary",
           "stream_featurise_new_dumps": "featurise_with_existing_dictionary"}


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().replace("{token_pattern}", TOKEN_PATTERN.replace("'", "''"))


def statement(name: str) -> str:
    """The full DuckDB statement for a query name."""
    name = ALIASES.get(name, name)
    body = _read(name)
    if name in PAGE_STATEMENTS:
        prelude = _read("dump_records")
    elif name in FILE_STATEMENTS:
        prelude = _read("published_dictionary")
    else:
        prelude = _read("dump_records").rstrip() + ",\n" + _read("published_dictionary")
    return f"WITH {prelude}\n{body}"


def statements() -> dict[str, str]:
    names = list(PAGE_STATEMENTS) + list(FILE_STATEMENTS) + list(BOTH_STATEMENTS) + list(ALIASES)
    return {n: statement(n) for n in names}
