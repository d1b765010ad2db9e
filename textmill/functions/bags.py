"""Array functions for bags of words.

A bag of words is stored flat, ``[term_id, count, term_id, count, ...]``.
Counting and summing use a sort followed by run boundaries, so each array is
handled in O(n log n) inside the JVM instead of a quadratic scan.  Nulls are left
out first, and ``sort_array`` compares values directly, where ``array_sort`` would
evaluate an expression for each comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` evaluated once.

    Spark re-evaluates an expression each time a lambda refers to it, so an
    array that a lambda indexes into is bound to a lambda variable first.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _run_starts(sorted_arr: Column, key=lambda x: x) -> Column:
    """1-based positions where a new run of equal keys begins in a sorted array."""
    n = F.size(sorted_arr)
    return F.when(n <= 0, F.array().cast("array<int>")).otherwise(
        F.filter(
            F.sequence(F.lit(1), n),
            lambda i: (i == 1) | (key(F.element_at(sorted_arr, i)) != key(F.element_at(sorted_arr, i - 1))),
        )
    )


def count_values(ids: Column | str) -> Column:
    """``array<struct<term_id, tf>>``: each distinct value with its count, ascending."""
    sorted_ids = F.sort_array(F.filter(F.coalesce(_col(ids), F.array().cast("array<int>")), lambda x: x.isNotNull()))
    return let(
        sorted_ids,
        lambda s: let(
            _run_starts(s),
            lambda starts: F.transform(
                starts,
                lambda p, j: F.struct(
                    F.element_at(s, p).alias("term_id"),
                    (F.coalesce(F.try_element_at(starts, j + 2), F.size(s) + 1) - p).cast("int").alias("tf"),
                ),
            ),
        ),
    )


def flatten_bag(bag: Column | str) -> Column:
    """``array<struct<term_id, tf>>`` to the flat ``[id, tf, id, tf, ...]`` form."""
    return F.flatten(F.transform(_col(bag), lambda e: F.array(e["term_id"], e["tf"])))


def flat_bag(ids: Column | str) -> Column:
    """Flat bag of an encoded document: its distinct ids ascending, each with its count."""
    return flatten_bag(count_values(ids))


def pairs_of(flat: Column | str) -> Column:
    """``array<struct<term_id, tf>>`` read two by two from a flat array; an odd last
    element is ignored and a null array gives an empty one."""

    def body(a: Column) -> Column:
        half = F.floor(F.size(a) / 2).cast("int")
        return F.when(half <= 0, F.array().cast("array<struct<term_id:int,tf:int>>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), half - 1),
                lambda i: F.struct(
                    F.element_at(a, 2 * i + 1).alias("term_id"), F.element_at(a, 2 * i + 2).alias("tf")
                ),
            )
        )

    return let(F.coalesce(_col(flat), F.array().cast("array<int>")), body)


def summed_pairs(flat: Column | str) -> Column:
    """Pairs of a flat array with repeated ids summed, ascending by id (null ids left out)."""
    sorted_pairs = F.sort_array(F.filter(pairs_of(flat), lambda e: e["term_id"].isNotNull()))
    return let(
        sorted_pairs,
        lambda s: let(
            _run_starts(s, key=lambda e: e["term_id"]),
            lambda starts: F.transform(
                starts,
                lambda p, j: F.struct(
                    F.element_at(s, p)["term_id"].alias("term_id"),
                    F.aggregate(
                        F.slice(s, p, F.coalesce(F.try_element_at(starts, j + 2), F.size(s) + 1) - p),
                        F.lit(0),
                        lambda acc, e: acc + F.coalesce(e["tf"], F.lit(0)),
                    ).alias("tf"),
                ),
            ),
        ),
    )


def bag_to_map(flat: Column | str) -> Column:
    """Flat array to ``map<int,int>`` of summed counts."""
    return F.map_from_entries(summed_pairs(flat))


def value_counts(values: Column | str) -> Column:
    """``array<struct<value, n>>``: each distinct non-null element with its count, ascending."""
    sorted_values = F.sort_array(F.filter(_col(values), lambda x: x.isNotNull()))
    return let(
        sorted_values,
        lambda s: let(
            _run_starts(s),
            lambda starts: F.transform(
                starts,
                lambda p, j: F.struct(
                    F.element_at(s, p).alias("value"),
                    (F.coalesce(F.try_element_at(starts, j + 2), F.size(s) + 1) - p).cast("bigint").alias("n"),
                ),
            ),
        ),
    )
