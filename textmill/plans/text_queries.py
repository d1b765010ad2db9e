"""Queries over the tokens of page records: analysers, vocabularies, encoding, bags.

Every function takes a session and the folder holding the input tables.  The
vocabulary of an analyser holds the terms found in more than ``df_threshold``
records, ranked by df descending and then by term, with dense ids from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import analysis as A
from textmill.functions import pages as P
from textmill.functions.bags import count_values, flat_bag, value_counts
from textmill.operators import dictionary as D
from textmill.operators.encoding import encode, keep_known, mapped
from textmill.operators.ranking import top_k_per_group
from textmill.plans import inputs
from textmill.plans.inputs import RECORD_KEYS
from textmill.session import output_path, shared_dir
from textmill.sources import files


def tokenized(spark: SparkSession, folder: str, analyser: str = "default") -> DataFrame:
    """``dump_file, end_offset, doc_id, tokens`` for every record."""
    return inputs.records(spark, folder).select(
        *RECORD_KEYS, P.page_id("record").alias("doc_id"), A.analyse("record", analyser).alias("tokens")
    )


def token_table(spark: SparkSession, folder: str, analyser: str = "default") -> DataFrame:
    """:func:`tokenized`, materialised once in the shared folder for queries that
    read the tokens twice (to fit a dictionary and then to encode with it)."""
    shared_dir(spark)
    return tokenized(spark, folder, analyser).checkpoint(eager=True)


def _tokens_only(spark: SparkSession, folder: str, analyser: str) -> DataFrame:
    return tokenized(spark, folder, analyser).select(*RECORD_KEYS, "tokens")


def tokens_default(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens_only(spark, folder, "default")


def tokens_stem(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens_only(spark, folder, "stem")


def tokens_stop(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens_only(spark, folder, "stop")


def tokens_stem_stop(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens_only(spark, folder, "stemStop")


def tokens_custom(spark: SparkSession, folder: str, pattern: str = "[a-z]+", lower: bool = True) -> DataFrame:
    """Tokens given by a caller's pattern and lower-casing choice."""
    return inputs.records(spark, folder).select(
        *RECORD_KEYS, A.pattern_tokens("record", pattern, lower).alias("tokens")
    )


def tokens_long_form(spark: SparkSession, folder: str, analyser: str = "default") -> DataFrame:
    """One row per token with its 0-based position."""
    # Exploding a named column of tokens would have Spark tokenise once more to drop empty records first.
    return inputs.records(spark, folder).select(
        *RECORD_KEYS, F.posexplode(A.analyse("record", analyser)).alias("pos", "term")
    ).select(*RECORD_KEYS, F.col("pos").cast("int").alias("pos"), "term")


def distinct_terms_per_page(spark: SparkSession, folder: str, analyser: str = "default") -> DataFrame:
    return D.distinct_terms(_tokens_only(spark, folder, analyser), RECORD_KEYS)


def document_frequency(spark: SparkSession, folder: str, analyser: str = "default") -> DataFrame:
    return D.document_frequency(_tokens_only(spark, folder, analyser))


def frequent_terms(
    spark: SparkSession, folder: str, analyser: str = "default", df_threshold: int = D.DEFAULT_DF_THRESHOLD
) -> DataFrame:
    return D.frequent_terms(document_frequency(spark, folder, analyser), df_threshold)


def dictionary_of(tokens: DataFrame, df_threshold: int = D.DEFAULT_DF_THRESHOLD) -> DataFrame:
    """The ranked vocabulary of a token table (materialised once in the shared folder)."""
    return D.build_dictionary(tokens, "tokens", df_threshold)


def build_dictionary(
    spark: SparkSession,
    folder: str,
    analyser: str = "default",
    df_threshold: int = D.DEFAULT_DF_THRESHOLD,
    out: str | None = None,
) -> DataFrame:
    """The ranked vocabulary of the dump; also written as ``dict-df.txt`` under ``out``."""
    dictionary = dictionary_of(_tokens_only(spark, folder, analyser), df_threshold)
    out = out or output_path(spark, f"build_dictionary/{analyser}")
    files.write_dictionary_tsv(dictionary, f"{out}/dict-df.txt")
    return dictionary


def dictionary_tsv_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the default dictionary as tab-separated lines and read the lines back."""
    out = out or output_path(spark, "dictionary_tsv_write")
    dictionary = dictionary_of(_tokens_only(spark, folder, "default"))
    files.write_dictionary_tsv(dictionary, f"{out}/dict-df.txt")
    lines = files.read_text_lines(spark, f"{out}/dict-df.txt")
    from textmill.operators.ranking import dense_ids

    return dense_ids(lines, [F.col("_order")], "line_no").select("line_no", "line")


def in_vocabulary_tokens(spark: SparkSession, folder: str, analyser: str = "default") -> DataFrame:
    """Each record's tokens that are dictionary terms, order and repeats kept."""
    tokens = token_table(spark, folder, analyser).select(*RECORD_KEYS, "tokens")
    dictionary = dictionary_of(tokens)
    return keep_known(tokens, dictionary, RECORD_KEYS)


def encoded_records(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``dump_file, end_offset, doc_id, term_ids`` for the records that have a page id."""
    with_id = tokens.where(F.col("doc_id").isNotNull())
    return encode(with_id, dictionary, RECORD_KEYS + ["doc_id"])


def encode_documents(
    spark: SparkSession, folder: str, analyser: str = "default", out: str | None = None
) -> DataFrame:
    """Encode every record that has a page id with the dump's own dictionary.

    Writes ``docs-encoded`` (doc_id, term_ids) and ``quarantine`` (records without
    a page id) under ``out``.
    """
    out = out or output_path(spark, f"encode_documents/{analyser}")
    shared_dir(spark)
    recs = inputs.records(spark, folder)
    tokens = recs.select(
        *RECORD_KEYS, P.page_id("record").alias("doc_id"), A.analyse("record", analyser).alias("tokens")
    ).checkpoint(eager=True)
    dictionary = dictionary_of(tokens)
    encoded = encoded_records(tokens, dictionary).checkpoint(eager=True)
    files.write_encoded(encoded, f"{out}/docs-encoded")
    write_quarantine(recs, f"{out}/quarantine")
    return encoded


def write_quarantine(recs: DataFrame, path: str) -> None:
    """Write the records without a readable page id: dump_file, end_offset, text."""
    (
        recs.where(P.page_id("record").isNull())
        .select(*RECORD_KEYS, F.col("record").alias("text"))
        .write.mode("overwrite")
        .parquet(path)
    )


def _encoded_default(spark: SparkSession, folder: str) -> DataFrame:
    tokens = token_table(spark, folder, "default")
    return encoded_records(tokens, dictionary_of(tokens))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """One row per encoded record and distinct term id with its count."""
    return _encoded_default(spark, folder).select(
        *RECORD_KEYS, "doc_id", F.explode(count_values("term_ids")).alias("c")
    ).select(*RECORD_KEYS, "doc_id", F.col("c.term_id").alias("term_id"), F.col("c.tf").alias("tf"))


def bags_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Flat bag of words of each encoded record, ascending term ids."""
    return _encoded_default(spark, folder).select(*RECORD_KEYS, "doc_id", flat_bag("term_ids").alias("bag"))


def pages_without_known_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a page id whose encoding is empty, with their token counts."""
    tokens = token_table(spark, folder, "default")
    encoded = encoded_records(tokens, dictionary_of(tokens))
    empty = encoded.where(F.size("term_ids") == 0).select(*RECORD_KEYS)
    sizes = tokens.select(*RECORD_KEYS, "doc_id", F.size("tokens").cast("bigint").alias("tokens"))
    return sizes.join(empty, RECORD_KEYS, "left_semi")


def stem_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Stems reached from two or more distinct default terms, with the records containing any."""
    shared_dir(spark)
    found = tokenized(spark, folder).select(F.array_distinct("tokens").alias("terms")).checkpoint(eager=True)
    terms = found.select(F.explode("terms").alias("term")).distinct()
    stems = terms.select("term", F.element_at(A.stem_tokens(F.array("term")), 1).alias("stem"))
    groups = (
        stems.groupBy("stem")
        .agg(F.array_sort(F.collect_list("term")).alias("terms"))
        .where(F.size("terms") >= 2)
    )
    stem_df = D.document_frequency(found.select(A.stem_tokens("terms").alias("tokens")))
    return groups.join(stem_df.withColumnRenamed("term", "stem"), "stem").select("stem", "terms", "df")


def profile_tokens(tokens: DataFrame, whole: str, stopped: str, df_threshold: int = D.DEFAULT_DF_THRESHOLD) -> DataFrame:
    """Two profile rows of a token table ``dump_file, end_offset, doc_id, tokens``: analyser ``whole`` keeps
    all its tokens and ``stopped`` drops the stop words.

    Dropping some terms changes nothing about the others, so both rows come from the same counts.
    """
    zero, one, has_id = F.lit(0), F.lit(1), F.col("doc_id").isNotNull().cast("int")
    found = tokens.select(F.explode("tokens").alias("term"), zero.alias("df"), one.alias("total"), has_id.alias("total_id"))
    first = tokens.select(F.explode(F.array_distinct("tokens")).alias("term"), one.alias("df"), zero.alias("total"), zero.alias("total_id"))
    stats = found.union(first).groupBy("term").agg(*(F.sum(c).alias(c) for c in ("df", "total", "total_id")))
    stop, frequent = F.col("term").isin(A.STOP_WORDS), F.col("df") > df_threshold
    stats = stats.select("*", stop.alias("stop"), frequent.alias("frequent")).checkpoint(eager=True)

    # Whether each known token is a stop word.
    known = mapped(tokens.where("doc_id is not null"), stats.where("frequent").select("term", F.col("stop").cast("int")), RECORD_KEYS, "tokens", "stops")
    filled = known.agg(F.count_if(F.size("stops") > 0).alias(whole), F.count_if(F.array_contains("stops", 0)).alias(stopped))
    records = tokens.agg(F.count(one).alias("records"), F.count("doc_id").alias("with_id")).crossJoin(filled).checkpoint(eager=True)

    def row(analyser: str, terms: DataFrame) -> DataFrame:
        summary = terms.agg(
            F.coalesce(F.sum("total"), zero).alias("tokens"),
            F.count(one).alias("distinct_terms"),
            F.count_if("frequent").alias("dictionary_terms"),
            F.coalesce(F.sum(F.when(F.col("frequent"), F.col("total_id"))), zero).alias("kept_tokens"),
        )
        return records.crossJoin(summary).select(
            F.lit(analyser).alias("analyser"), "records", "tokens", "distinct_terms", "dictionary_terms", "kept_tokens",
            (F.col("with_id") - F.col(analyser)).alias("empty_records"),
        )

    return row(whole, stats).unionByName(row(stopped, stats.where("not stop")))


def default_token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Default tokens and their stems for every record, materialised once so that
    the four analysers derive from them without tokenising or stemming again."""
    shared_dir(spark)
    return with_stems(tokenized(spark, folder, "default")).checkpoint(eager=True)


def with_stems(tokens: DataFrame) -> DataFrame:
    """Add ``stems``, the Porter stems of ``tokens``."""
    return tokens.withColumn("stems", A.stem_tokens("tokens"))


def analyser_tokens(base: DataFrame, analyser: str):
    """One analyser's tokens from a table holding default ``tokens`` and ``stems``."""
    if analyser not in A.ANALYSERS:
        raise ValueError(f"unknown analyser {analyser!r}")
    col = F.col("stems") if analyser in ("stem", "stemStop") else F.col("tokens")
    return A.drop_stop_words(col) if analyser in ("stop", "stemStop") else col


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records, tokens, distinct terms, dictionary size and encoding yield per analyser."""
    base = default_token_table(spark, folder)
    default = profile_tokens(base.select(*RECORD_KEYS, "doc_id", "tokens"), "default", "stop")
    return default.unionByName(profile_tokens(base.select(*RECORD_KEYS, "doc_id", F.col("stems").alias("tokens")), "stem", "stemStop"))


def top_terms_per_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per category, the ``k`` default terms found in the most of its records."""
    rows = inputs.records(spark, folder).select("record", F.array_distinct(P.page_categories("record")).alias("cats"))
    # The terms are exploded as they are made: for a named column of them Spark would tokenise once more.
    terms = rows.where(F.size("cats") > 0).select("cats", F.explode(F.array_distinct(A.default_tokens("record"))).alias("term"))
    pairs = terms.select(F.explode("cats").alias("category"), "term")
    counts = pairs.groupBy("category", "term").agg(F.count(F.lit(1)).alias("df"))
    ranked = top_k_per_group(counts, ["category"], [F.col("df").desc(), F.col("term").asc()], k, F.col("term"))
    return ranked.select("category", "rank", "term", "df")


def store_tokens_default(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The default dictionary of an already loaded page table; writes ``dict-df.txt``."""
    out = out or output_path(spark, "store_tokens_default")
    store = inputs.page_store(spark, folder).select(A.default_tokens("text").alias("tokens"))
    dictionary = dictionary_of(store)
    files.write_dictionary_tsv(dictionary, f"{out}/dict-df.txt")
    return dictionary
