"""Dense 0-based ids in a total order, without a single-partition window.

The rows are range-partitioned and sorted by Spark; each row's id is the
number of rows in earlier partitions plus its position in its own partition.
The sorted rows are checkpointed first so that partition numbers and positions
are fixed even when a task is retried.  Only one count per partition travels
back, so the broadcast side is bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import shared_dir


def dense_ids(df: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` = 0-based position in ``order`` (which must be total)."""
    shared_dir(df.sparkSession)
    cols = df.columns
    tagged = (
        df.orderBy(*order)
        .select(*cols, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + local).alias(id_col)
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, spread: Column, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be total), with ``rank``.

    Each group is first cut to its top ``k`` within ``buckets`` sub-groups chosen
    by a hash of ``spread``, so a very large group is ranked by many tasks; the
    final ranking sees at most ``buckets * k`` rows per group.
    """
    salted = df.withColumn("_b", F.pmod(F.xxhash64(spread), F.lit(buckets)))
    first = Window.partitionBy(*group, "_b").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_b")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
