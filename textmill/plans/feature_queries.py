"""Queries over the files of an earlier run: dictionary lines, encoded documents and
bags of words, and the feature matrix loaded from the bags.

Listing order of the files is name order; within a file, ``row_no`` orders the
records.  Where a document id occurs in several records, the one last in that
order wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.bags import count_values, flat_bag, flatten_bag, let, summed_pairs
from textmill.operators.encoding import mapped, side_table
from textmill.plans import inputs
from textmill.session import output_path, shared_dir
from textmill.sources import files

FILE_KEYS = ["file_name", "row_no"]
MAX_INT = 2**31 - 1
MAX_BIGINT = 2**63 - 1


# ---------------------------------------------------------------- dictionary lines


def parse_dictionary_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split dictionary text lines into ``(valid, quarantine)``.

    A line, without one trailing carriage return, is well formed when it has
    exactly three tab-separated fields: an id in 0..2^31-1, a non-empty term and
    a df in 1..2^63-1, both ids in decimal digits.  A well-formed line is valid
    unless its id or its term also occurs on another well-formed line.  The
    quarantine holds every other line unchanged.
    """
    line = F.col("line")
    body = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    parts = F.split(body, "\t", -1)
    f0, f1, f2 = F.element_at(parts, 1), F.element_at(parts, 2), F.element_at(parts, 3)
    id_num = f0.try_cast("decimal(38,0)")
    df_num = f2.try_cast("decimal(38,0)")
    well = (
        (F.size(parts) == 3)
        & f0.rlike(r"^[0-9]{1,38}\z")
        & f2.rlike(r"^[0-9]{1,38}\z")
        & (F.length(f1) > 0)
        & (id_num <= F.lit(MAX_INT))
        & (df_num >= F.lit(1))
        & (df_num <= F.lit(MAX_BIGINT).cast("decimal(38,0)"))
    )
    parsed = lines.select(
        "line",
        F.coalesce(well, F.lit(False)).alias("well"),
        F.when(well, id_num.cast("int")).alias("term_id"),
        F.when(well, f1).alias("term"),
        F.when(well, df_num.cast("bigint")).alias("df"),
    )
    wf = parsed.where("well")
    id_counts = wf.groupBy("term_id").agg(F.count(F.lit(1)).alias("n_id"))
    term_counts = wf.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    checked = wf.join(id_counts, "term_id").join(term_counts, "term")
    valid = checked.where((F.col("n_id") == 1) & (F.col("n_term") == 1)).select("term_id", "term", "df")
    rejected_well = checked.where((F.col("n_id") > 1) | (F.col("n_term") > 1)).select("line")
    quarantine = parsed.where(~F.col("well")).select("line").unionByName(rejected_well)
    return valid, quarantine


def published_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The valid dictionary of ``dict_lines``, materialised in the shared folder."""
    shared_dir(spark)
    valid, _ = parse_dictionary_lines(inputs.dict_lines(spark, folder))
    return valid.checkpoint(eager=True)


def dictionary_size(dictionary: DataFrame) -> DataFrame:
    """One row ``v``: 1 + the greatest term id, 0 for an empty dictionary."""
    return dictionary.agg(F.coalesce(F.max("term_id") + 1, F.lit(0)).cast("int").alias("v"))


def dictionary_tsv_read(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse ``dict_lines``; malformed and conflicting lines go to ``quarantine``."""
    out = out or output_path(spark, "dictionary_tsv_read")
    valid, quarantine = parse_dictionary_lines(inputs.dict_lines(spark, folder))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid


def _with_v(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach the one-row dictionary size ``v`` (a broadcast of a single row)."""
    size = F.broadcast(dictionary_size(dictionary).withColumn("_k", F.lit(1)))
    return df.withColumn("_k", F.lit(1)).join(size, "_k").drop("_k")


# ---------------------------------------------------------------- round trips


def encoded_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write encoded documents to a folder and read them back with a declared schema."""
    out = out or output_path(spark, "encoded_roundtrip")
    src = inputs.encoded_files(spark, folder).withColumnRenamed("file_name", "src_file").withColumnRenamed(
        "row_no", "src_row"
    )
    path = f"{out}/docs-encoded"
    files.write_encoded(src, path, extra=["src_file", "src_row"])
    from pyspark.sql import types as T

    back = files.read_encoded(
        spark, path, T.StructType([T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType())])
    )
    return back.select(
        F.col("src_file").alias("file_name"), F.col("src_row").alias("row_no"), "doc_id", "term_ids"
    )


def bags_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write flat bags to a ``docs-bagsOfWords`` folder and read every file of it back."""
    out = out or output_path(spark, "bags_roundtrip")
    src = inputs.bag_files(spark, folder).withColumnRenamed("file_name", "src_file").withColumnRenamed(
        "row_no", "src_row"
    )
    path = f"{out}/docs-bagsOfWords"
    files.write_bags(src, path, extra=["src_file", "src_row"])
    from pyspark.sql import types as T

    back = files.read_bags(
        spark, path, T.StructType([T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType())])
    )
    return back.select(F.col("src_file").alias("file_name"), F.col("src_row").alias("row_no"), "doc_id", "pairs")


# ---------------------------------------------------------------- bags and the feature matrix


def bags_unflatten(spark: SparkSession, folder: str) -> DataFrame:
    """Each flat bag as a map from term id to summed count."""
    return inputs.bag_files(spark, folder).select(
        *FILE_KEYS, "doc_id", F.map_from_entries(summed_pairs("pairs")).alias("features")
    )


def last_per_doc(df: DataFrame, value: str) -> DataFrame:
    """``doc_id, value`` of the record last in listing order for each doc id.

    ``max_by`` is a partial aggregate, so a doc id repeated across many files
    costs one row per map task in the shuffle.
    """
    return df.groupBy("doc_id").agg(
        F.max_by(F.col(value), F.struct("file_name", "row_no")).alias(value)
    )


def feature_matrix(bags: DataFrame) -> DataFrame:
    """``doc_id, features``: the last record's summed pairs as a map per doc id."""
    last = last_per_doc(bags, "pairs")
    return last.select("doc_id", F.map_from_entries(summed_pairs("pairs")).alias("features"))


def load_feature_matrix_from(spark: SparkSession, path: str) -> DataFrame:
    """Load every bag-of-words file of a folder into the feature matrix."""
    return feature_matrix(files.with_load_order(files.read_bags(spark, path)))


def load_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return feature_matrix(inputs.bag_files(spark, folder))


def feature_matrix_doc_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of documents of the loaded feature matrix."""
    return inputs.bag_files(spark, folder).agg(F.count_distinct("doc_id").alias("n_docs"))


def feature_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per term id, the documents of the matrix with a non-zero count of it."""
    entries = load_feature_matrix(spark, folder).select(F.explode("features").alias("term_id", "tf"))
    return entries.where(F.col("tf") != 0).groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse vectors sized by the published dictionary, ids outside it dropped."""
    matrix = _with_v(load_feature_matrix(spark, folder), published_dictionary(spark, folder))
    kept = F.array_sort(
        F.filter(
            F.map_entries("features"),
            lambda e: (e["key"] >= 0) & (e["key"] < F.col("v")) & (e["value"] != 0),
        )
    )
    parts = let(
        kept,
        lambda k: F.struct(
            F.transform(k, lambda e: e["key"]).alias("indices"),
            F.transform(k, lambda e: e["value"].cast("double")).alias("values"),
        ),
    )
    return matrix.select("doc_id", F.col("v").alias("size"), parts.alias("p")).select("doc_id", "size", "p.*")


def lookup_side(dictionary: DataFrame) -> DataFrame:
    return side_table(dictionary.select("term_id", "term"))


def decode_bags(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix's term ids with their published terms (null when unknown)."""
    entries = load_feature_matrix(spark, folder).select("doc_id", F.explode("features").alias("term_id", "tf"))
    return entries.join(lookup_side(published_dictionary(spark, folder)), "term_id", "left").select(
        "doc_id", "term_id", "term", "tf"
    )


def top_terms_per_document(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each document's ``k`` most frequent known terms."""
    known = decode_bags(spark, folder).where(F.col("term").isNotNull())
    w = Window.partitionBy("doc_id").orderBy(F.col("tf").desc(), F.col("term_id").asc())
    return (
        known.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("doc_id", "rank", "term_id", "term", "tf")
    )


# ---------------------------------------------------------------- validation


def bag_defects(pairs: str = "pairs", v: str = "v") -> list[Column]:
    """The six defect flags of a flat bag against a dictionary of ``v`` ids."""

    def flags(a: Column) -> Column:
        n = F.size(a)
        ids = F.filter(
            F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.when((i <= n) & (i % 2 == 1), F.element_at(a, i))),
            lambda x: x.isNotNull(),
        )
        counts = F.filter(
            F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.when((i <= n) & (i % 2 == 0), F.element_at(a, i))),
            lambda x: x.isNotNull(),
        )

        def with_ids(ids_: Column) -> Column:
            k = F.size(ids_)
            return F.struct(
                F.coalesce(n % 2 == 1, F.lit(False)).alias("odd_length"),
                (F.size(F.array_distinct(ids_)) < k).alias("repeated_id"),
                F.exists(
                    F.sequence(F.lit(2), F.greatest(k, F.lit(2))),
                    lambda i: (i <= k) & (F.element_at(ids_, i) < F.element_at(ids_, i - 1)),
                ).alias("unsorted"),
                F.exists(ids_, lambda x: (x < 0) | (x >= F.col(v))).alias("out_of_range"),
                F.exists(counts, lambda c: c < 1).alias("bad_count"),
            )

        return let(ids, with_ids)

    f = let(F.coalesce(F.col(pairs), F.array().cast("array<int>")), flags)
    return [
        F.col(pairs).isNull().alias("is_null"),
        f["odd_length"].alias("odd_length"),
        f["repeated_id"].alias("repeated_id"),
        f["unsorted"].alias("unsorted"),
        f["out_of_range"].alias("out_of_range"),
        f["bad_count"].alias("bad_count"),
    ]


def bag_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Bag-of-words records with at least one defect, and which."""
    bags = _with_v(inputs.bag_files(spark, folder), published_dictionary(spark, folder))
    flagged = bags.select(*FILE_KEYS, "doc_id", F.struct(*bag_defects()).alias("f")).select(
        *FILE_KEYS, "doc_id", "f.*"
    )
    any_flag = F.col("is_null") | F.col("odd_length") | F.col("repeated_id") | F.col("unsorted") | F.col(
        "out_of_range"
    ) | F.col("bad_count")
    return flagged.where(any_flag)


def encoded_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded records that are null, hold ids outside the dictionary, or repeat a doc id."""
    enc = _with_v(inputs.encoded_files(spark, folder), published_dictionary(spark, folder))
    repeats = enc.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = enc.join(repeats, "doc_id").select(
        *FILE_KEYS,
        "doc_id",
        F.col("term_ids").isNull().alias("is_null"),
        F.coalesce(
            F.size(F.filter("term_ids", lambda x: (x < 0) | (x >= F.col("v")))), F.lit(0)
        ).cast("bigint").alias("bad_ids"),
        (F.col("_n") > 1).alias("repeated_doc"),
    )
    rows = rows.withColumn("bad_ids", F.when(F.col("is_null"), F.lit(0).cast("bigint")).otherwise(F.col("bad_ids")))
    return rows.where(F.col("is_null") | F.col("repeated_doc") | (F.col("bad_ids") > 0))


def encoded_bag_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """For doc ids in both inputs, whether the encoded counts equal the bag counts."""
    enc = last_per_doc(inputs.encoded_files(spark, folder), "term_ids")
    bag = last_per_doc(inputs.bag_files(spark, folder), "pairs")
    both = enc.join(bag, "doc_id")
    enc_counts = count_values("term_ids")
    bag_counts = summed_pairs("pairs")
    return both.select(
        "doc_id",
        (enc_counts == bag_counts).alias("matches"),
        F.coalesce(F.size("term_ids"), F.lit(0)).cast("bigint").alias("encoded_tokens"),
        F.aggregate(bag_counts, F.lit(0).cast("bigint"), lambda acc, e: acc + e["tf"]).alias("bag_tokens"),
    )


# ---------------------------------------------------------------- conversions


def encoded_to_bags_job(spark: SparkSession, in_path: str, out_path: str) -> DataFrame:
    """Convert an encoded-document folder into a bag-of-words folder, one row per record."""
    enc = files.with_load_order(files.read_encoded(spark, in_path))
    bags = enc.select(*FILE_KEYS, "doc_id", flat_bag("term_ids").alias("pairs"))
    files.write_bags(bags, out_path)
    return bags


def encoded_to_bags(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bags of words of the encoded files; written as ``docs-bagsOfWords``."""
    out = out or output_path(spark, "encoded_to_bags")
    bags = inputs.encoded_files(spark, folder).select(*FILE_KEYS, "doc_id", flat_bag("term_ids").alias("bag"))
    files.write_bags(bags, f"{out}/docs-bagsOfWords", pairs="bag", extra=FILE_KEYS)
    return bags


def compact_bags(bags: DataFrame) -> DataFrame:
    """doc_id and the canonical flat bag of its last record: ids ascending, zero counts left out."""
    last = last_per_doc(bags, "pairs")
    return last.select("doc_id", flatten_bag(F.filter(summed_pairs("pairs"), lambda e: e["tf"] != 0)).alias("pairs"))


def compact_bag_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One canonical flat bag per doc id, last record winning, zero counts left out."""
    out = out or output_path(spark, "compact_bag_files")
    compact = compact_bags(inputs.bag_files(spark, folder))
    files.write_bags(compact, f"{out}/docs-bagsOfWords")
    return compact


def remap_ids(encoded: DataFrame, old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Re-express ``term_ids`` from the ``old`` dictionary's ids in the ``new`` one's.

    Ids whose term is not in the new dictionary, ids absent from the old one and
    negative ids are dropped; order and repeats are kept; a null array stays null.
    """
    mapping = old.select(F.col("term_id").alias("old_id"), "term").join(
        new.select(F.col("term_id").cast("int").alias("new_id"), "term"), "term"
    ).select("old_id", "new_id")
    remapped = mapped(encoded.withColumn("_null", F.col("term_ids").isNull()), mapping, [*keys, "doc_id", "_null"], "term_ids", "term_ids")
    return remapped.select(*keys, "doc_id", F.when(~F.col("_null"), F.col("term_ids")).alias("term_ids"))


def remap_encoded_ids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Encoded files re-expressed in the ids of the dictionary newly built from the dump."""
    from textmill.plans.text_queries import dictionary_of, tokenized

    out = out or output_path(spark, "remap_encoded_ids")
    old = published_dictionary(spark, folder)
    new = dictionary_of(tokenized(spark, folder, "default").select("tokens"))
    remapped = remap_ids(inputs.encoded_files(spark, folder), old, new, FILE_KEYS).checkpoint(eager=True)
    files.write_encoded(remapped, f"{out}/docs-encoded", extra=FILE_KEYS)
    return remapped


def dictionary_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Terms added, removed, renumbered or with a changed df between the published
    dictionary and the one newly built from the dump."""
    from textmill.plans.text_queries import dictionary_of, tokenized

    old = published_dictionary(spark, folder).select(
        "term", F.col("term_id").alias("old_id"), F.col("df").alias("old_df")
    )
    new = dictionary_of(tokenized(spark, folder, "default")).select(
        "term", F.col("term_id").alias("new_id"), F.col("df").alias("new_df")
    )
    both = old.join(new, "term", "full_outer")
    change = (
        F.when(F.col("old_id").isNull(), "added")
        .when(F.col("new_id").isNull(), "removed")
        .when(F.col("old_id") != F.col("new_id"), "renumbered")
        .when(F.col("old_df") != F.col("new_df"), "df_changed")
    )
    return both.select("term", "old_id", "new_id", "old_df", "new_df", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def feature_matrix_size_job(spark: SparkSession, path: str) -> DataFrame:
    """Load a bag-of-words folder and report the number of documents of its matrix."""
    return load_feature_matrix_from(spark, path).agg(F.count(F.lit(1)).alias("n_docs"))
