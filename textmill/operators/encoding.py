"""Dictionary encoding of token lists.

Unknown tokens are dropped without a placeholder; a record with no known token keeps a row
with an empty array.  A dictionary of up to ``BROADCAST_BYTES`` goes to every task, which looks
up whole Arrow batches of token lists, so no token leaves its record and nothing is shuffled.

A larger dictionary is joined: each record's distinct tokens, with the list of their places, meet the
dictionary by shuffle, where adaptive execution splits the partitions of very frequent terms, and are put
back in order for each record.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.bags import let

# Ship this module's functions by value, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BROADCAST_BYTES = 64 << 20


def fits_broadcast(table: DataFrame, limit: int | None = None) -> bool:
    """Whether the values of a table of terms and ids take at most ``limit`` bytes, ``BROADCAST_BYTES`` unless given."""
    kinds = dict(table.dtypes)
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) + 4 if kinds[c] == "string" else F.lit(8) for c in table.columns), F.lit(0))
    return (table.agg(F.sum(size.cast("long"))).first()[0] or 0) <= (BROADCAST_BYTES if limit is None else limit)


def side_table(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast when its checked size allows."""
    return F.broadcast(table) if fits_broadcast(table) else table


def replaced(lists: pa.Array, known: pa.Array, values: pa.Array) -> pa.Array:
    """Each list with every element found in ``known`` replaced by the value at its place, the others dropped."""
    place = pc.index_in(lists.flatten(), value_set=known)
    offsets = np.asarray(lists.offsets, np.int64)
    kept = np.concatenate(([0], np.cumsum(np.asarray(place.is_valid()))))
    return pa.ListArray.from_arrays(pa.array(kept[offsets - offsets[0]], pa.int32()), values.take(place.drop_null()))


def lookup(lists: Column | str, mapping: DataFrame, kind: str) -> Column:
    """Array column ``lists`` mapped through ``mapping``, a table of two columns (element, value) that fits a broadcast.

    Order and repeats are kept, elements without a value are dropped, and a null array becomes an empty one.
    """
    table = mapping.toArrow().combine_chunks()
    known, values = (table.column(i).combine_chunks() for i in range(2))
    shared = mapping.sparkSession.sparkContext.broadcast((known, values))

    def run(lists: pa.Array) -> pa.Array:
        return replaced(lists, *shared.value)

    run.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, f"array<{kind}>")(F.coalesce(lists, F.array().cast(f"array<{mapping.dtypes[0][1]}>")))


def places(tokens: Column | str) -> Column:
    """``array<struct<term, at>>``: each distinct token with the ascending list of its places."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    placed = F.array_sort(F.transform(tokens, lambda t, i: F.struct(t.alias("term"), i.alias("at"))))

    def runs(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(s)), lambda i: (i == 1) | (
            F.element_at(s, i)["term"] != F.element_at(s, F.greatest(i - 1, F.lit(1)))["term"]))
        return let(starts, lambda b: F.transform(b, lambda p, j: F.struct(
            F.element_at(s, p)["term"].alias("term"),
            F.transform(F.slice(s, p, F.coalesce(F.try_element_at(b, j + 2), F.size(s) + 1) - p), lambda x: x["at"]).alias("at"))))

    return F.when(F.size(tokens) > 0, let(placed, runs))


def _joined(df: DataFrame, mapping: DataFrame, keys: list[str], tokens: str, out: str) -> DataFrame:
    element, value = mapping.columns
    side = mapping.select(F.col(element).alias("_t"), F.col(value).alias("_v"))
    exploded = df.select(*keys, F.explode_outer(places(tokens)).alias("_p"))
    joined = exploded.join(side, F.col("_p.term") == F.col("_t"), "left")
    known = F.when(F.col("_v").isNotNull(), F.transform("_p.at", lambda i: F.struct(i.alias("i"), F.col("_v").alias("v"))))
    grouped = joined.groupBy(*keys).agg(F.array_sort(F.flatten(F.collect_list(known))).alias("_p"))
    return grouped.select(*keys, F.transform("_p", lambda x: x["v"]).alias(out))


def mapped(df: DataFrame, mapping: DataFrame, keys: list[str], tokens: str, out: str, broadcast_bytes: int | None = None) -> DataFrame:
    """``*keys, out``: array column ``tokens`` mapped through ``mapping`` (element, value), by the way that its size allows.

    ``keys`` must identify a row; rows with equal keys may be merged.
    """
    if fits_broadcast(mapping, broadcast_bytes):
        return df.select(*keys, lookup(tokens, mapping, mapping.dtypes[1][1]).alias(out))
    return _joined(df, mapping, keys, tokens, out)


def encode(
    df: DataFrame, dictionary: DataFrame, keys: list[str], tokens: str = "tokens", out: str = "term_ids", broadcast_bytes: int | None = None
) -> DataFrame:
    """``*keys, out``: each row's known tokens replaced by their ids, order and repeats kept."""
    return mapped(df, dictionary.select("term", F.col("term_id").cast("int").alias("term_id")), keys, tokens, out, broadcast_bytes)


def keep_known(df: DataFrame, dictionary: DataFrame, keys: list[str], tokens: str = "tokens", broadcast_bytes: int | None = None) -> DataFrame:
    """``*keys, tokens``: only the tokens that are dictionary terms, order and repeats kept."""
    return mapped(df, dictionary.select("term", F.col("term").alias("same")), keys, tokens, tokens, broadcast_bytes)
