"""Tag-delimited record scan over chunked files.

A record is the text from an occurrence of a literal start tag to the first
following end tag, tags included, with no other start tag inside it.  Text
between records is skipped, and a start tag with no end before the end of its
file gives nothing.  ``end_offset`` is the UTF-8 byte offset just past the end
tag in the file text.

The scan never gathers a whole file in one task.  Chunks are grouped into
blocks of ``block_size`` consecutive chunk numbers.  A small summary of every
block gives its byte offset in the file and the first characters after it, so a
task joins the chunks of one block, finds the tags that begin there and cuts
out the records between them.  The text is shuffled once, by block, and the
findings are written once to the shared folder.  Only a record that spans blocks
is assembled from one piece per block, grouped by the block where it starts.
What is carried along a file goes in groups of blocks, so no window ever spans
a whole file.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import scratch_path

# Ship this module's functions by value, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chunks whose text a task holds at once.
DEFAULT_BLOCK_SIZE = 1024

# A row is a record (``end_offset``, ``content``) or sums up a block (the other columns).
FINDINGS = (
    "dump_file string, end_offset bigint, content string, blk bigint, open boolean, head_end bigint, head_content string, "
    "tail_content string, first_start bigint, first_end bigint, last_start bigint, frontier_chunk bigint, frontier_byte bigint"
)


def java_quote(literal: str) -> str:
    """Quote a literal for a Java regular expression, as ``Pattern.quote`` does."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _with_block(chunks: DataFrame, block_size: int) -> DataFrame:
    return (
        chunks.select("dump_file", "chunk_no", "content")
        .where("content <> ''")
        .withColumn("blk", F.floor(F.col("chunk_no") / F.lit(block_size)).cast("bigint"))
    )


def _carry_blocks(
    blocks: DataFrame,
    tail_len: int,
    group_size: int,
    bytes_col: str | None = None,
    head_col: str | None = None,
    state_col: str | None = None,
) -> DataFrame:
    """Carry per-block values along a file in two levels.

    For each ``(dump_file, blk)`` row: ``offset``, the sum of ``bytes_col`` over
    earlier blocks; ``follow``, the first ``tail_len`` characters of the text
    after the block, given each block's leading characters in ``head_col``; and
    ``carry``, the last non-null ``state_col`` of an earlier block.  Blocks are
    grouped ``group_size`` at a time; windows run inside a group, and one row
    per group is carried across groups, so no window holds a whole file.
    """
    t = max(tail_len, 1)
    g = blocks.withColumn("grp", F.floor(F.col("blk") / F.lit(group_size)).cast("bigint"))
    w = Window.partitionBy("dump_file", "grp").orderBy("blk")
    wg = Window.partitionBy("dump_file").orderBy("grp")
    before = (Window.unboundedPreceding, -1)
    inner = [F.col("dump_file"), F.col("blk"), F.col("grp")] + [F.col(c) for c in (bytes_col, head_col, state_col) if c]
    per_group = []
    outer = [F.col("dump_file"), F.col("grp")]
    if bytes_col:
        inner.append(F.coalesce(F.sum(bytes_col).over(w.rowsBetween(*before)), F.lit(0)).alias("_pre"))
        per_group.append(F.sum(bytes_col).alias("_g_bytes"))
        outer.append(F.coalesce(F.sum("_g_bytes").over(wg.rowsBetween(*before)), F.lit(0)).alias("_g_pre"))
    if head_col:
        fol = F.array_join(F.collect_list(F.substring(head_col, 1, t)).over(w.rowsBetween(1, t)), "")
        inner.append(fol.alias("_fol"))
        per_group.append(
            F.min_by(F.substring(F.concat(F.substring(head_col, 1, t), "_fol"), 1, t), "blk").alias("_g_head")
        )
        outer.append(F.array_join(F.collect_list("_g_head").over(wg.rowsBetween(1, t)), "").alias("_g_fol"))
    if state_col:
        inner.append(F.last(state_col, ignorenulls=True).over(w.rowsBetween(*before)).alias("_st"))
        per_group.append(
            F.max_by(state_col, F.when(F.col(state_col).isNotNull(), F.col("blk"))).alias("_g_state")
        )
        outer.append(F.last("_g_state", ignorenulls=True).over(wg.rowsBetween(*before)).alias("_g_carry"))
    windowed = g.select(*inner)
    groups = windowed.groupBy("dump_file", "grp").agg(*per_group).select(*outer)
    joined = windowed.join(groups, ["dump_file", "grp"])
    out = [F.col("dump_file"), F.col("blk")]
    if bytes_col:
        out.append((F.col("_pre") + F.col("_g_pre")).cast("bigint").alias("offset"))
    if head_col:
        follow = F.substring(F.concat("_fol", "_g_fol"), 1, tail_len) if tail_len > 0 else F.lit("")
        out.append(follow.alias("follow"))
    if state_col:
        out.append(F.coalesce("_st", "_g_carry").alias("carry"))
    return joined.select(*out)


def _block_info(chunks: DataFrame, tail_len: int, block_size: int) -> DataFrame:
    """Per block: its byte offset in the file and the first characters after it.

    Built from a projection without the chunk text, so only chunk numbers,
    lengths and a few leading characters are shuffled.
    """
    head = F.substring("content", 1, max(tail_len, 1))
    heads = _with_block(chunks, block_size).select("dump_file", "blk", F.struct("chunk_no", F.octet_length("content").alias("nbytes"), head.alias("head")).alias("c"))
    # Copies of a chunk are equal, so a set has each chunk once.
    blocks = heads.groupBy("dump_file", "blk").agg(F.array_sort(F.collect_set("c")).alias("cs")).select(
        "dump_file",
        "blk",
        F.aggregate("cs", F.lit(0).cast("bigint"), lambda n, c: n + c["nbytes"]).alias("blk_bytes"),
        F.array_join(F.transform(F.slice("cs", 1, max(tail_len, 1)), lambda c: c["head"]), "").alias("blk_text"),
    )
    return _carry_blocks(blocks, tail_len, block_size, bytes_col="blk_bytes", head_col="blk_text").select(
        "dump_file", "blk", F.col("offset").alias("blk_offset"), F.col("follow").alias("blk_follow")
    )


def _positions(tag: bytes, text: bytes, size: int) -> np.ndarray:
    """Where ``tag`` begins in the first ``size`` bytes of ``text``."""
    found, at = [], text.find(tag)
    while 0 <= at < size:
        found.append(at)
        at = text.find(tag, at + len(tag))
    return np.array(found, np.int64)


def _block_scanner(start: bytes, end: bytes) -> Callable:
    never = np.iinfo(np.int64).max
    kinds = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in FINDINGS.split(", "))])

    def work(key: tuple, chunks: pa.Table, info: pa.Table) -> pa.Table:
        numbers, first = np.unique(chunks["chunk_no"].to_numpy(), return_index=True)
        contents = chunks["content"].take(pa.array(first)).cast(pa.binary())
        text = b"".join(contents.to_pylist())
        size, offset = len(text), info["blk_offset"][0].as_py()
        text += info["blk_follow"][0].as_py().encode()

        starts, ends = _positions(start, text, size), _positions(end, text, size)
        stops = np.append(ends, never)[np.searchsorted(ends, starts + len(start))]
        whole = stops < np.append(starts[1:], never)
        past = stops[whole] + len(end)
        records = [text[a:b] for a, b in zip(starts[whole].tolist(), past.tolist())]

        block = {"blk": key[1].as_py()}
        if len(starts) or len(ends):
            block["open"] = bool(len(starts) and stops[-1] == never)
        else:
            block["head_content"] = text[:size]
        if len(ends) and (not len(starts) or ends[0] < starts[0]):
            block["head_content"] = text[: ends[0] + len(end)]
            block["head_end"] = offset + ends[0] + len(end)
        if block.get("open"):
            block["tail_content"] = text[starts[-1] : size]
        if len(starts):
            block["first_start"], block["last_start"] = offset + starts[0], offset + starts[-1]
        if len(ends):
            block["first_end"] = offset + ends[0]
        # A tag may have begun in the last bytes.
        unsettled = starts[-1] if block.get("open") else max(0, size - max(len(start), len(end)) + 1)
        begins = np.append(0, np.cumsum(pc.binary_length(contents).to_numpy())[:-1])
        at = np.searchsorted(begins, unsettled, "right") - 1
        block["frontier_chunk"], block["frontier_byte"] = numbers[at], offset + begins[at]

        found = {"dump_file": [key[0].as_py()] * (len(records) + 1), "end_offset": [*(offset + past).tolist(), None], "content": [*records, None]}
        none = [None] * len(records)
        return pa.table([pa.array(found.get(f.name) or [*none, block.get(f.name)], f.type) for f in schema], schema=schema)

    return work


def annotate_chunks(
    chunks: DataFrame,
    start: str = "<page>",
    end: str = "</page>",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """The records that lie in one block, and a summary of every block.

    The findings are written once to a table in the shared folder.  The row of a
    record has ``dump_file``, ``end_offset`` and its text as ``content``.  The row of a block has

    * ``open``: whether a record is open at its end; null when no tag begins in it;
    * ``head_content``: its text up to the end tag that comes before any start tag, with
      ``head_end`` as the offset past that tag, or its whole text when it has no tag;
    * ``tail_content``: its text from the start tag that is open at its end;
    * ``first_start``, ``first_end``, ``last_start``: offsets of tags that begin in it;
    * ``frontier_chunk``, ``frontier_byte``: the chunk, and its offset, from which text
      that follows the block may complete a record or a tag;
    * ``entering``: the same for a record that is open where the block begins, with the
      block (``blk``) where it starts; null when there is none.

    What enters a block is one small row without text, so it is sent to every task.
    """
    if not start or not end:
        raise ValueError("start and end tags must be non-empty")
    key = ["dump_file", "blk"]
    # The scan's own columns are never null, so rows without a file or number have no place in a text.
    blocks = _with_block(chunks, block_size).where("dump_file is not null and blk is not null")
    info = _block_info(chunks, max(len(start), len(end)) - 1, block_size).select(
        F.col("dump_file").alias("file"), F.col("blk").alias("number"), "blk_offset", "blk_follow")
    path = scratch_path(chunks.sparkSession, "records")
    blocks.groupBy(*key).cogroup(info.groupBy("file", "number")).applyInArrow(
        _block_scanner(start.encode(), end.encode()), FINDINGS).write.parquet(path)
    found = chunks.sparkSession.read.schema(FINDINGS).parquet(path)

    state = F.when(F.col("open").isNotNull(), F.struct("open", "blk", "frontier_chunk", "frontier_byte"))
    states = found.where("blk is not null").select(*key, state.alias("state"))
    carry = _carry_blocks(states, 0, block_size, state_col="state").where("carry.open")
    return found.join(F.broadcast(carry.select(*key, F.col("carry").alias("entering"))), key, "left")


def records_from_annotated(ann: DataFrame) -> DataFrame:
    """Complete records from annotated chunks: ``dump_file, end_offset, record``."""
    inside = ann.where("content is not null").select("dump_file", "end_offset", F.col("content").alias("record"))

    # Records that cross blocks: one piece per block, grouped by the block where they start.
    def piece(first: str, text: str, past: Column) -> Column:
        return F.struct(F.col(first).alias("first"), "blk", F.col(text).alias("piece"), past.alias("end_offset"))

    carried = F.when(F.col("entering").isNotNull() & F.col("head_content").isNotNull(), piece("entering.blk", "head_content", F.col("head_end")))
    opened = F.when(F.col("open"), piece("blk", "tail_content", F.lit(None).cast("bigint")))
    pieces = ann.where("blk is not null").select(
        "dump_file", F.explode(F.filter(F.array(carried, opened), lambda p: p.isNotNull())).alias("p")
    ).select("dump_file", "p.*")
    # Only pieces of records that close are gathered, so a start tag followed by
    # a long stretch without tags never collects that stretch in one group.
    key = ["dump_file", "first"]
    closing = ann.where("entering is not null and head_end is not null").select("dump_file", F.col("entering.blk").alias("first"))
    crossing = (
        pieces.join(closing, key, "left_semi")
        .groupBy(*key)
        .agg(
            F.max("end_offset").alias("end_offset"),
            F.array_sort(F.collect_list(F.struct("blk", "piece"))).alias("ps"),
        )
        .select(
            "dump_file",
            "end_offset",
            F.array_join(F.transform("ps", lambda x: x["piece"]), "").alias("record"),
        )
    )
    return inside.unionByName(crossing)


def scan_records(
    chunks: DataFrame,
    start: str = "<page>",
    end: str = "</page>",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Split chunked files into tag-delimited records: ``dump_file, end_offset, record``."""
    return records_from_annotated(annotate_chunks(chunks, start, end, block_size))
