"""Near-duplicate groups of documents by fast similarity sketching.

Each document is the set of its distinct word shingles.  Its sketch has 128
coordinates, filled in rounds: round ``i`` throws every shingle into one hashed
bin, a bin keeps its smallest value of the earliest round that reached it, and
after 128 rounds each still empty bin gets the smallest of all shingles.  So every
coordinate is filled, most documents need a round or two, and the share of equal
coordinates concentrates around the Jaccard similarity at least as tightly as with
independent permutations.

Documents with equal sets form one class.  Classes that agree on four neighbouring
coordinates (one of 32 bands) meet in a bucket.  Links are confirmed on the full sets
in two passes:

1. every class against one centre of each of its buckets, chosen anew per band;
2. within buckets that still hold several components, all pairs of classes of
   different components whose sketches leave a similarity at the threshold possible.

A pair of one component needs no test, so a large group of near copies costs about
one test per member, not one per pair.  Buckets are compared in blocks of bounded
size, and components are found by label propagation on tables; nothing is gathered
for all documents in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.tables import saved
from textmill.llm.wordbatch import batch_mapper, distinct_per_text, mix, split_words, text_column, window_hashes

COORDINATES, BAND = 128, 4
# Sketches estimate similarity with a standard error of at most 0.036; five errors below
# the threshold no true link is left.
ESTIMATE_SLACK = 0.18
BLOCK = 512

_EMPTY = np.uint64(2**64 - 1)


def sketch(shingles: np.ndarray, start: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of 16-bit coordinates per set; ``start`` bounds each set.  Empty sets stay all ones."""
    sets = len(start) - 1
    values = np.full(sets * coordinates, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(start))
    for step in range(2 * coordinates):
        if not len(shingles):
            break
        h = mix(shingles, step + 7)
        bin_ = (h % np.uint64(coordinates)).astype(np.int64) if step < coordinates else step - coordinates
        at = owner * coordinates + bin_
        value = (np.uint64(step) << np.uint64(56)) | (h >> np.uint64(8))
        open_ = values[at] >= np.uint64(step) << np.uint64(56)
        np.minimum.at(values, at[open_], value[open_])
        more = (values.reshape(sets, coordinates) == _EMPTY).any(axis=1)[owner]
        shingles, owner = shingles[more], owner[more]
    return (mix(values) >> np.uint64(48)).astype(np.uint16).reshape(sets, coordinates)


def _set_ids(shingles: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles, 3), dtype=np.uint64)))
    return mix(total[start[1:]] - total[start[:-1]], 4).view(np.int64)


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(text_column(batch), lower=True)
    return distinct_per_text(*window_hashes(words, size), batch.num_rows)


def sketched(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_id (null without words) and bands, the sketch as one long per band."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, start = _sets(batch, size)
        count = np.diff(start)
        bands = sketch(shingles, start).view(np.int64)
        offsets = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1])
        return pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(count.astype(np.int64)),
            "set_id": pa.array(_set_ids(shingles, start), mask=count == 0),
            "bands": pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
        })

    return docs.select("doc_id", "text").mapInArrow(
        batch_mapper("text", work), "doc_id long, n_shingles long, set_id long, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """set_id and the whole shingle set as bytes, for every document with words."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, start = _sets(batch, size)
        raw, full = shingles.tobytes(), np.flatnonzero(np.diff(start))
        return pa.record_batch({
            "set_id": pa.array(_set_ids(shingles, start)[full]),
            "shingles": pa.array([raw[8 * start[i] : 8 * start[i + 1]] for i in full], pa.binary()),
        })

    return docs.select("text").mapInArrow(batch_mapper("text", work), "set_id long, shingles binary")


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets, as arrays without repeats, are at least ``percent`` per cent similar."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    merged = np.concatenate((x, y))
    merged.sort()
    common = int((merged[1:] == merged[:-1]).sum())
    return 100 * common >= percent * (len(merged) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of set ids whose full sets are at least ``percent`` per cent similar."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [linked(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair), percent)
                    for pair in zip(batch.column("left"), batch.column("right"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(work, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """node and label, the smallest node reachable over the links (a, b), for every linked node.

    Each round gives every node the smallest label among its neighbours' and its own, then
    the label of that label, until nothing changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("label").alias("far"))
        step = step.join(jump, "new").select("node", "old", F.least("new", "far").alias("label"))
        step = saved(step, "labels")
        labels = step.select("node", "label")
        if step.where("old <> label").isEmpty():
            return labels


def _late_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes of one bucket with different labels, confirmed on the full sets.

    A bucket is dealt into blocks of about ``BLOCK`` members, and each pair of blocks is compared
    by itself, so the largest bucket is spread over many tasks.  Sets are compared where they lie: only
    links leave a task, and none between components that the same blocks have joined already.  Two
    classes that meet in several bands are compared in the first.
    """
    cut = percent / 100 - ESTIMATE_SLACK
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.hash("set_id"), blocks)
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = members.withColumn("own", own).withColumn("other", other).select(
        "band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "set_id", "label", "bands", "shingles")
    group = ["band", "key", "low", "high"]

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch | None:
        table = pa.Table.from_batches(rows).combine_chunks()
        ids, labels = (table[c].to_numpy() for c in ("set_id", "label"))
        if (labels == labels[0]).all():
            return None
        coords = np.asarray(table["bands"].combine_chunks().flatten()).view(np.uint16).reshape(len(ids), -1)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
        band, pairs = table["band"][0].as_py(), []
        labels = labels.copy()
        for i in range(len(ids) - 1):
            same = coords[i + 1 :] == coords[i]
            hits = np.flatnonzero((same.mean(axis=1) >= cut) & (labels[i + 1 :] != labels[i]))
            first = same[hits].reshape(len(hits), COORDINATES // BAND, BAND).all(axis=2).argmax(axis=1)
            for j in (i + 1 + hits[first == band]).tolist():
                if labels[i] != labels[j] and linked(sets[i], sets[j], percent):
                    pairs.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    labels[labels == labels[j]] = labels[i]
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*pairs)], names=["a", "b"]) if pairs else None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in group])
            cuts = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [batch.num_rows]))
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if end == begin:
                    continue
                key = tuple(keys[:, begin])
                if key != last and held:
                    if (found := compare(held)) is not None:
                        yield found
                    held = []
                last = key
                held.append(batch.slice(int(begin), int(end - begin)))
        if held and (found := compare(held)) is not None:
            yield found

    spread = dealt.repartition(*group).sortWithinPartitions(*group)
    return spread.mapInArrow(work, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, one row per row of ``docs`` (doc_id, text, ...).

    Two documents are linked when the Jaccard similarity of their sets of distinct
    ``shingle_words``-word shingles is at least ``percent`` per cent; component_id is the smallest
    doc_id reachable over links, and kept marks the rows whose doc_id it is.  A-Z are lower-cased.
    A text with fewer words is one shingle.  A null, empty or blank text has no shingles and stays
    by itself.  Rows that repeat a doc_id share its fate when their texts are equal.  A null doc_id
    never names a group that has another; a group of only null ids has a null component and is not
    kept.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = saved(sketched(docs, shingle_words), "sketches")
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    classes = saved(classes, "classes")

    placed = classes.select("set_id", F.posexplode("bands").alias("band", "key"))
    centre = F.min(F.struct(F.xxhash64("set_id", "band").alias("draw"), "set_id"))["set_id"]
    buckets = placed.groupBy("band", "key").agg(F.count("*").alias("size"), centre.alias("centre")).where("size > 1")
    members = saved(placed.join(buckets, ["band", "key"]), "members")

    stars = members.where("set_id <> centre").select(
        F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b")).distinct()
    wanted = members.select("set_id").distinct().join(classes.select("set_id", "first_id"), "set_id")
    # Classes of rows without an id are found again among all such rows.
    sources = docs.join(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi").union(docs.where("doc_id is null"))
    sets = saved(_full_sets(sources, shingle_words).groupBy("set_id").agg(F.first("shingles").alias("shingles")), "sets")
    links = saved(_confirmed(stars, sets, percent), "star-links")
    labels = components(links)

    label = F.coalesce("label", "set_id").alias("label")
    labelled = members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "band", "key", "size", "set_id", label)
    mixed = labelled.groupBy("band", "key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_ = labelled.join(mixed.select("band", "key"), ["band", "key"], "left_semi").join(
        classes.select("set_id", "bands"), "set_id").join(sets, "set_id")
    late = saved(_late_links(open_, percent), "late-links")
    if not late.isEmpty():
        labels = components(links.union(late))

    grouped = classes.select("set_id", "first_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first_id", label)
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    of_set = grouped.join(smallest, "label").select("set_id", "component_id")
    return sketches.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
