"""Published dump files give the records of their text, however Spark splits them."""

from __future__ import annotations

import bz2

import pytest

from tests.test_records import FILES, expected_records
from textmill.sources.chunks import read_xml
from textmill.sources.records import scan_records

# Made-up dumps: those of the record scan, and a longer one cut in mid-page.
DUMPS = FILES | {"long.xml": "".join(f"<page>\n<id>{i}</id>\r\n<text>é {i}\n\n</text></page>\n" for i in range(1500)) + "<page>\ncut"}


@pytest.mark.parametrize("split", ["61", "5000", "128m"])
def test_records_of_files(spark, tmp_path, split):
    for name, text in DUMPS.items():
        if split != "61" or name != "long.xml":
            (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.xml.bz2").write_bytes(bz2.compress(FILES["a.xml"].encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = {(r.dump_file.rsplit("/", 1)[1], r.end_offset, r.record) for r in scan_records(read_xml(spark, str(tmp_path))).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    there = {n: t for n, t in DUMPS.items() if (tmp_path / n).exists()} | {"packed.xml.bz2": FILES["a.xml"]}
    assert got == expected_records(there, "<page>", "</page>")
