"""Table helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a table in the shared folder: the plan before it runs once,
    and a lost executor costs no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, parts: int, part: int) -> Column:
    """True for keys whose CRC-32 of the decimal text leaves ``part`` when divided by ``parts``;
    false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
