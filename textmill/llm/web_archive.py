"""Web pages in seekable, Zstandard-compressed WARC bundles.

A bundle is a sequence of independent Zstandard frames, each holding whole WARC records,
followed by a skippable frame with a seek table (the compressed and plain size of every
frame).  The index maps a record to its bundle, frame and offset inside the plain frame,
so one record costs one frame to read.

Equal payloads are stored once: the page with the smallest id holds the response, the
others are revisit records that point to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.tables import saved
from textmill.session import scratch_path

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 128 << 20
# Shorter payloads are always stored in full.
REVISIT_BYTES = 100
# Digests shared by more than one in this many pages are joined by broadcast; so there are fewer
# than this many of them, and no other digest is frequent enough to weigh on one task.
FREQUENT = 10_000

# Magic numbers of a skippable frame and of a seek table's footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, bundle string, frame int, offset long, length long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record with an HTTP block; a revisit has the block's header only."""
    kind = "response" if refers_to is None else "revisit"
    body = b"" if refers_to is not None else payload
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + body
    target = "".join(c for c in url or "" if c not in "\r\n")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(plain: bytes, offset: int) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """The WARC header, HTTP header and payload of the record at ``offset``, and where the next begins."""
    def fields(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    head_end = plain.index(b"\r\n\r\n", offset)
    head = fields(plain[offset:head_end])
    begin = head_end + 4
    end = begin + int(head["Content-Length"])
    http_end = plain.index(b"\r\n\r\n", begin)
    return head, fields(plain[begin:http_end]), plain[http_end + 4 : end], end + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The skippable frame that closes a bundle; ``sizes`` are (compressed, plain) by frame."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def frame_sizes(file, size: int) -> list[tuple[int, int]]:
    """Read the seek table at the end of an open bundle."""
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(size - 9 - 8 * frames)
    return list(struct.iter_unpack("<II", file.read(8 * frames)))


def first_pages(pages: DataFrame) -> DataFrame:
    """page_id, digest and first_id of every page whose payload a page with a smaller id has too."""
    payload = F.coalesce("html", F.lit(""))
    narrow = saved(pages.where(F.octet_length(payload) >= REVISIT_BYTES).select("page_id", F.sha2(payload, 256).alias("digest")), "digests")
    shared = saved(narrow.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1"), "shared")
    limit = narrow.count() / FREQUENT
    frequent = shared.where(F.col("pages") > limit).drop("pages")
    rare = shared.where(F.col("pages") <= limit).drop("pages")
    found = narrow.join(F.broadcast(frequent), "digest").unionByName(
        narrow.join(F.broadcast(frequent), "digest", "left_anti").join(rare, "digest"))
    return found.where("page_id > first_id").select("page_id", "digest", "first_id").distinct()


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, ...) as bundles under ``folder`` and return the index:
    page_id, bundle, frame, offset and length, one row per page row.

    A null html is an empty payload.  Rows that repeat a page_id with the same payload are all
    responses, as none has a smaller id.  The index lists only bundles of tasks that succeeded; what a
    lost task left behind is in no index.  Other columns are ignored.
    """
    firsts = first_pages(pages)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.cast("binary").alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows = rows.join(firsts, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "first_id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        compressor = zstandard.ZstdCompressor(level=3)
        out, name, written, sizes, index = None, "", 0, [], []
        plain, waiting = bytearray(), []

        def close_frame() -> None:
            nonlocal plain, waiting, written
            if waiting:
                data = compressor.compress(bytes(plain))
                out.write(data)
                index.extend((page, name, len(sizes), offset, length) for page, offset, length in waiting)
                sizes.append((len(data), len(plain)))
                written += len(data)
                plain, waiting = bytearray(), []

        def close_bundle() -> pa.RecordBatch:
            nonlocal out, written, sizes, index
            close_frame()
            out.write(seek_table(sizes))
            out.close()
            columns = [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))]
            out, written, sizes, index = None, 0, [], []
            return pa.RecordBatch.from_arrays(columns, ["page_id", "bundle", "frame", "offset", "length"])

        for batch in batches:
            for page, url, content, digest, first in zip(*(batch.column(c) for c in batch.schema.names)):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                data = record(page.as_py(), url.as_py(), content.as_py(), digest.as_py(), first.as_py())
                waiting.append((page.as_py(), len(plain), len(data)))
                plain += data
                if len(plain) >= FRAME_BYTES:
                    close_frame()
                if written >= BUNDLE_BYTES:
                    yield close_bundle()
        if out is not None:
            yield close_bundle()

    return saved(rows.mapInArrow(work, _INDEX), "archive-index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload (null for a
    revisit) of every record that ``index`` lists, read frame by frame.  A stored payload that does
    not have its digest is an error."""
    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        decompressor = zstandard.ZstdDecompressor()
        name, file, sizes = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    if file is not None:
                        file.close()
                    name = row["bundle"]
                    file = store.open_input_file(f"{base}/{name}")
                    sizes = frame_sizes(file, file.size())
                file.seek(sum(s for s, _ in sizes[: row["frame"]]))
                packed, size = sizes[row["frame"]]
                plain = decompressor.decompress(file.read(packed), max_output_size=size)
                yield _pages(plain, row["offsets"])
        if file is not None:
            file.close()

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    # As many tasks as bundles: the index is small, so its size says nothing about the work.
    bundles = index.select("bundle").distinct().count()
    return frames.repartition(max(bundles, 1), "bundle").sortWithinPartitions("bundle", "frame").mapInArrow(work, schema)


def _pages(plain: bytes, offsets: list[int]) -> pa.RecordBatch:
    def number(urn: str | None) -> int | None:
        digits = (urn or "")[len("<urn:page:") : -1]
        return int(digits) if digits else None

    rows = []
    for offset in offsets:
        head, http, payload, _ = parsed(plain, offset)
        digest, whole = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"] == "response"
        if whole and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
        rows.append((number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], number(head.get("WARC-Refers-To")),
                     int(http["Content-Length"]), digest, payload if whole else None))
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for bundles in the shared folder of the session, as an address with a scheme."""
    path = scratch_path(pages.sparkSession, "warc")
    return path if ":" in path.split("/")[0] else f"file://{path}"
