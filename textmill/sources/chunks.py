"""Reading page-dump files stored as ordered text chunks.

A dump file arrives as rows ``(dump_file, chunk_no, loaded_at, content)``; its
text is the ``content`` of its chunks joined in ascending ``chunk_no``.  Rows
repeated on ``(dump_file, chunk_no)`` are copies of one chunk.  Dump files as they
are published, plain or compressed, are read as the same kind of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("chunk_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read a chunk table with its declared schema."""
    return spark.read.schema(CHUNK_SCHEMA).parquet(path)


# Lines of a dump file that make one chunk.
CHUNK_LINES = 512


def read_xml(spark: SparkSession, path: str) -> DataFrame:
    """The XML dump files under ``path`` as chunks; ``dump_file`` is a file's whole path.

    Large files are read in splits by many tasks.  A chunk is a run of lines of one split, numbered
    from the byte where the split begins, so numbers ascend through the file without any task
    knowing the others.  A line end is added to a file that ends without one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("dump_file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("loaded_at"), "value",
    )
    return lines.mapInArrow(_joined_lines, CHUNK_SCHEMA)


def _joined_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, number = None, 0
    for batch in batches:
        name, split, loaded, text = (batch.column(c) for c in ("dump_file", "split", "loaded_at", "value"))
        moves = (np.diff(split.to_numpy()) != 0) | (np.diff(name.dictionary_encode().indices.to_numpy()) != 0)
        cuts = np.union1d(np.flatnonzero(moves) + 1, np.arange(0, batch.num_rows + CHUNK_LINES, CHUNK_LINES).clip(max=batch.num_rows))
        numbers, contents = [], []
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            here = name[begin].as_py(), split[begin].as_py()
            number = number + 1 if here == last else here[1]
            last = here
            numbers.append(number)
            contents.append("\n".join(text[begin:end].to_pylist()) + "\n")
        first = pa.array(cuts[:-1])
        yield pa.RecordBatch.from_arrays(
            [name.take(first), pa.array(numbers, pa.int64()), loaded.take(first), pa.array(contents, pa.string())],
            CHUNK_SCHEMA.fieldNames(),
        )
