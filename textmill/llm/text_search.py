"""Exact top-k search by BM25 with an inverted index and block-max pruning.

The index is written once.  Each of its rows is a shard: the postings of some documents, dealt into
blocks, with the largest weight of every term in every block.  Documents whose most frequent word is
the same lie side by side, so texts of one language share blocks and blocks differ in their terms.

A search adds up the block maxima of a query's terms, which bounds every score in the block.  Only
where the bound reaches the query's k-th best score so far are the block's postings read, as in
block-max WAND, for all queries of a pass together.  Document frequencies and the mean length are
those of the whole table, so the shards' results merge into the exact answer.

Queries are taken in passes of bounded size, each broadcast to the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.llm.packing import gathered
from textmill.llm.tables import saved
from textmill.session import scratch_path
from textmill.llm.wordbatch import batch_mapper, hash_strings, split_by_bytes, split_words, text_column

K1, B = 1.2, 0.75
PASS_TERMS = 2_000_000
# Shards that a task holds at once; each is a few megabytes.
SHARDS_READ = 2
# Sums of the same weights in another order differ by less.
ROUNDING = 6
# An entry is a term in a block.  Entries lie by block, then term; the postings of an entry lie together.
SHARD = ("doc_ids array<long>, terms array<long>, block_start array<int>, entry_term array<int>, entry_max array<double>, "
         "posting_start array<int>, place array<int>, weight array<double>")

HITS = "query_id long, doc_id long, score double"


def _term_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every distinct word of each text; the terms' hashes; the texts' lengths."""
    words = split_words(text_column(batch), lower=True)
    kinds = max(len(words.distinct), 1)
    key, n = np.unique(words.text_of() * kinds + words.codes, return_counts=True)
    return key // kinds, key % kinds, n, hash_strings(words.distinct), words.counts


def _frequencies(docs: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, term, _, hashes, length = _term_counts(batch)
        n = np.bincount(term, minlength=len(hashes))
        # The row without a term has the number of texts and of their words.
        return pa.record_batch({
            "term": pa.array(np.append(hashes.view(np.int64), 0), mask=np.arange(len(n) + 1) == len(n)),
            "documents": np.append(n, len(length)).astype(np.int64), "words": np.append(n * 0, length.sum()).astype(np.int64)})

    counted = docs.select("text").mapInArrow(batch_mapper("text", work), "term long, documents long, words long")
    return saved(counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")), "frequencies")


def _query_terms(queries: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, term, _, hashes, _ = _term_counts(batch)
        return pa.record_batch({"query_id": batch.column("query_id").take(pa.array(text)), "term": hashes[term].view(np.int64)})

    return queries.mapInArrow(batch_mapper("text", work), "query_id long, term long").distinct()


def inverted_index(docs: DataFrame, mean_length: float, block_rows: int = 64) -> DataFrame:
    """The postings of ``docs`` (doc_id, text, ...) in shards of about 2 MB of text, with block maxima.

    A posting's weight is the term's share of a BM25 score before the weight for its rarity.  Rows
    without an id or a word have no postings.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_by_bytes(batch.filter(batch.column("doc_id").is_valid()), "text"):
                doc, term, n, hashes, length = _term_counts(part)
                if not len(doc):
                    continue
                weight = n * (K1 + 1) / (n + K1 * (1 - B + B * length[doc] / mean_length))
                full = np.flatnonzero(length)
                most = np.lexsort((n, doc))[np.cumsum(np.bincount(doc, minlength=len(length)))[full] - 1]
                order = full[np.lexsort((length[full], hashes[term[most]]))]
                row = np.zeros(len(length), np.int64)
                row[order] = np.arange(len(order))
                block, place = row[doc] // block_rows, row[doc] % block_rows
                entry = block * len(hashes) + term
                by_entry = np.argsort(entry * block_rows + place)
                entry, weight = entry[by_entry], weight[by_entry]
                start = np.flatnonzero(np.diff(entry, prepend=-1))
                blocks = np.arange(-(-len(order) // block_rows) + 1)
                columns = [
                    part.column("doc_id").to_numpy()[order], hashes.view(np.int64),
                    np.searchsorted(entry[start], blocks * len(hashes)).astype(np.int32), (entry[start] % len(hashes)).astype(np.int32),
                    np.maximum.reduceat(weight, start), np.append(start, len(entry)).astype(np.int32),
                    place[by_entry].astype(np.int32), weight,
                ]
                names = [field.split()[0] for field in SHARD.split(", ")]
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns], names)

    return docs.select("doc_id", "text").mapInArrow(work, SHARD)


def top_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 64, common_terms: int = 1024, pass_queries: int = 4096
) -> DataFrame:
    """query_id, rank, doc_id and score of the ``k`` best rows of ``docs`` (doc_id, text, ...) for each
    query (query_id, text, ...).

    A query is its distinct words, A-Z lower-cased; rows of one query_id are one query.  Only documents
    that share a word with a query are found.  Equal scores rank by doc_id; repeated rows are found one
    by one.  Null and empty texts and null ids find nothing and are not found, though such
    documents count in the statistics.  Other columns are ignored.

    The result is the same for any ``block_rows`` (documents in a block), ``common_terms`` (terms of a
    pass whose weights are held for every query) and ``pass_queries`` (queries broadcast at once).
    """
    spark = docs.sparkSession
    frequencies = _frequencies(docs)
    total = frequencies.where("term is null").first()
    terms = saved(_query_terms(queries.where("query_id is not null").select("query_id", "text"))
                  .join(frequencies.select("term", "documents"), "term"), "query-terms")
    size = terms.agg(F.countDistinct("query_id"), F.count("*")).first()
    if not size[0]:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    path = scratch_path(spark, "postings")
    inverted_index(docs, total["words"] / total["documents"], block_rows).write.parquet(path)
    index = _stored_index(spark, path)
    passes = max(-(-size[0] // pass_queries), -(-size[1] // PASS_TERMS))
    results = []
    for number in range(passes):
        part = terms.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number).toArrow()
        if part.num_rows:
            hits = scratch_path(spark, "hits")
            _searched(index, _queries(part, total["documents"], common_terms), k, block_rows).write.parquet(hits)
            results.append(spark.read.schema(HITS).parquet(hits))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def _stored_index(spark: SparkSession, path: str) -> DataFrame:
    """The index at ``path``, read a few shards at a time; a session of its own keeps that from other queries."""
    reader = spark.newSession()
    reader.conf.set("spark.sql.parquet.columnarReaderBatchSize", SHARDS_READ)
    reader.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", SHARDS_READ)
    return reader.read.schema(SHARD).parquet(path)


@dataclass
class Queries:
    """The queries of a pass.  ``dense`` has their weights for the common terms; query numbers
    ``having[having_start[i]:having_start[i + 1]]`` have the ``i``-th other term, whose weight is ``rare_weight[i]``."""

    ids: np.ndarray
    common: np.ndarray
    dense: np.ndarray
    rare: np.ndarray
    having: np.ndarray
    having_start: np.ndarray
    rare_weight: np.ndarray


def _queries(terms: pa.Table, documents: int, common_terms: int) -> Queries:
    ids, query = np.unique(terms["query_id"].to_numpy(), return_inverse=True)
    kinds, first, term = np.unique(terms["term"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    frequency = terms["documents"].to_numpy()[first]
    weight = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
    common = np.zeros(len(kinds), bool)
    common[np.argsort(-frequency, kind="stable")[:common_terms]] = True
    column = np.cumsum(common) - 1
    dense = np.zeros((len(ids), int(common.sum())))
    at = common[term]
    dense[query[at], column[term[at]]] = weight[term[at]]
    order = np.argsort(term[~at], kind="stable")
    start = np.searchsorted(term[~at][order], np.append(np.flatnonzero(~common), len(kinds)))
    return Queries(ids, kinds[common], dense, kinds[~common], query[~at][order], start, weight[~common])


def _places(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``terms`` is in the sorted array ``wanted``; -1 if it isn't."""
    if not len(wanted):
        return np.full(len(terms), -1)
    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    return np.where(wanted[at] == terms, at, -1)


def _search_shard(shard: dict[str, np.ndarray], asked: Queries, block_rows: int, best: np.ndarray, names: np.ndarray) -> int:
    """Update the best scores and their documents of every query; returns how many times a query read a block."""
    entry_term, block_start, posting_start = shard["entry_term"], shard["block_start"], shard["posting_start"]
    terms, blocks, queries = shard["terms"].view(np.uint64), len(block_start) - 1, len(asked.ids)
    block = np.repeat(np.arange(blocks), np.diff(block_start))
    column, other = _places(terms, asked.common)[entry_term], _places(terms, asked.rare)[entry_term]
    highest = np.zeros((len(asked.common), blocks))
    known = column >= 0
    highest[column[known], block[known]] = shard["entry_max"][known]
    # Every query with every entry of its rare terms, in the order of blocks.
    entry = np.flatnonzero(other >= 0)
    query, begin = gathered(asked.having, asked.having_start, other[entry])
    entry = np.repeat(entry, np.diff(begin))
    rarity = asked.rare_weight[other[entry]]
    bound = asked.dense @ highest + np.bincount(
        query * blocks + block[entry], shard["entry_max"][entry] * rarity, queries * blocks).reshape(queries, blocks)
    pair_start = np.searchsorted(block[entry], np.arange(blocks + 1))
    visits = 0
    for b in np.argsort(-bound.max(axis=0)).tolist():
        rows = np.flatnonzero((bound[:, b] > 0) & (bound[:, b] >= best[:, -1] - 10.0**-ROUNDING))
        if not len(rows):
            continue
        visits += len(rows)
        entries = np.arange(block_start[b], block_start[b + 1])
        entries = entries[known[entries]]
        place, begin = gathered(shard["place"], posting_start, entries)
        weights = np.zeros((len(entries), block_rows))
        weights[np.repeat(np.arange(len(entries)), np.diff(begin)), place] = gathered(shard["weight"], posting_start, entries)[0]
        score = asked.dense[np.ix_(rows, column[entries])] @ weights
        number = np.full(queries, -1)
        number[rows] = np.arange(len(rows))
        pairs = np.arange(pair_start[b], pair_start[b + 1])
        pairs = pairs[number[query[pairs]] >= 0]
        place, begin = gathered(shard["place"], posting_start, entry[pairs])
        each = np.repeat(pairs, np.diff(begin))
        score += np.bincount(number[query[each]] * block_rows + place, gathered(shard["weight"], posting_start, entry[pairs])[0] * rarity[each],
                             score.size).reshape(score.shape)
        score = np.round(score, ROUNDING)
        better = (score.max(axis=1) > 0) & (score.max(axis=1) >= best[rows, -1])
        rows, score = rows[better], score[better]
        here = np.full(block_rows, np.iinfo(np.int64).max)
        ids = shard["doc_ids"][b * block_rows : (b + 1) * block_rows]
        here[: len(ids)] = ids
        score = np.concatenate((best[rows], score), axis=1)
        name = np.concatenate((names[rows], np.broadcast_to(here, (len(rows), block_rows))), axis=1)
        order = np.lexsort((name, -score), axis=1)[:, : best.shape[1]]
        best[rows], names[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(name, order, 1)
    return visits


def _searched(index: DataFrame, asked: Queries, k: int, block_rows: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(asked)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = np.zeros((len(asked.ids), k))
        names = np.full((len(asked.ids), k), np.iinfo(np.int64).max)
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}
                _search_shard(shard, asked, block_rows, best, names)
        row, column = np.nonzero(best > 0)
        yield pa.record_batch({"query_id": asked.ids[row], "doc_id": names[row, column], "score": best[row, column]})

    return index.mapInArrow(work, HITS)
