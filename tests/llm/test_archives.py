"""Test ZIP directory parsing against the standard library, and page archive round trips.

The pages are synthetic, and some packages are deliberately corrupted.
"""

import gzip
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from gridcast.llm import archive_reader, queries, queries_sql, zip_directory
from gridcast.llm.archive_reader import locate_records, read_records, resolve_revisits
from gridcast.llm.archive_writer import write_packages
from gridcast.llm.zip_directory import BadPackageError
from tests.helpers import assert_same_rows, run_sql, values
from tests.llm.corpus import generate_text, with_colliding_columns

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:x\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
)


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content, method in members:
            package.writestr(name, content, method)
    return buffer.getvalue()


def build_index_line(offset, length=len(RECORD)):
    entry = {
        "url": "urn:x",
        "filename": "a.warc",
        "offset": str(offset),
        "length": str(length),
    }
    return f"x)/ 20240101000000 {json.dumps(entry)}".encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    members = [
        ("empty", b"", 0),
        ("été/b", b"b" * 3_000_000, 0),
        ("c", b"c" * 5000, 8),
        ("d", b"d", 0),
    ]
    data = build_zip(
        members, comment=b"PK\x05\x06 is only a comment, however long it goes on"
    )
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    entries = list(zip_directory.read_directory(file))
    assert [
        (m.name, b"".join(zip_directory.stream_member(file, m)), m.method)
        for m in entries
    ] == members
    assert [m.size for m in entries] == [len(content) for _, content, _ in members]
    assert list(zip_directory.read_directory(pa.BufferReader(build_zip([])))) == []


def test_reads_directory_with_more_than_65535_members():
    data = build_zip((str(i), b"", 0) for i in range(66_000))
    assert sum(1 for _ in zip_directory.read_directory(pa.BufferReader(data))) == 66_000


VALID_MEMBERS = [
    ("archive/a.warc", RECORD, 0),
    ("indexes/i.cdxj", build_index_line(0), 0),
]
CORRUPT_ARCHIVES = {
    "no ZIP end record": build_zip(VALID_MEMBERS)[:-5],
    "not within this file": build_zip(VALID_MEMBERS)[40:],
    "checksum": build_zip(VALID_MEMBERS).replace(b"2024", b"2025"),
    "no index": build_zip(VALID_MEMBERS[:1]),
    "not stored": build_zip([("a.warc", RECORD, 8), VALID_MEMBERS[1]]),
    "points outside": build_zip([VALID_MEMBERS[0], ("i.cdxj", build_index_line(1), 0)]),
}


@pytest.mark.parametrize("complaint", CORRUPT_ARCHIVES)
def test_corrupt_package_error_includes_filename_and_reason(tmp_path, complaint):
    (tmp_path / "bad.zip").write_bytes(CORRUPT_ARCHIVES[complaint])
    with pytest.raises(BadPackageError, match=f"bad.zip.*{complaint}"):
        list(archive_reader._read_package_ranges(str(tmp_path / "bad.zip")))


def test_reads_only_indexed_byte_ranges_of_third_party_package(spark, tmp_path):
    junk = b"not a record " * 20_000
    index_parts = b"!meta 0 {}\n" + build_index_line(0) + b"\n", build_index_line(
        len(RECORD + junk)
    )
    index = b"".join(map(gzip.compress, index_parts))
    path = tmp_path / "foreign.wacz"
    path.write_bytes(
        build_zip(
            [
                ("indexes/index.cdx.gz", index, 0),
                ("archive/a.warc", RECORD + junk + RECORD, 0),
            ]
        )
    )
    packages_df = spark.createDataFrame(
        [(str(path),), (str(path),), (None,)], "path string"
    )
    records_df = read_records(locate_records(packages_df))
    assert (
        values(records_df, "page_id url record_type payload")
        == [(None, "urn:x", "resource", b"hi")] * 2
    )


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    edge_case_text = "é🙂\r\n\r\nWARC/1.1\r\n\r\n"
    long_text = generate_text(300_000, 1)
    rows = [(n, f"http://hot.example/{n}", "the same page") for n in range(40)]
    rows += [
        (50, None, None),
        (51, "http://a.example/ü b\r\nX: y", ""),
        (52, "", edge_case_text),
        (-3, "x", edge_case_text),
    ]
    rows += [(53, "x", long_text), (53, "x", long_text), (None, "x", "the same page")]
    pages_df = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    packages_df = write_packages(
        pages_df, tmp_path / "a folder", min_revisit_bytes=1, package_bytes=2000
    )
    records_df = resolve_revisits(
        read_records(locate_records(packages_df), split_bytes=1000)
    )
    assert values(records_df, "page_id record_type refers_to payload") == [
        (-3, "revisit", 52, edge_case_text.encode()),
        *[(n, "revisit", 39, b"the same page") for n in range(39)],
        (39, "response", None, b"the same page"),
        (50, "response", None, b""),
        (51, "response", None, b""),
        (52, "response", None, edge_case_text.encode()),
        *[(53, "response", None, long_text.encode())] * 2,
        (None, "response", None, b"the same page"),
    ]
    assert values(records_df.filter("page_id = 51"), "url") == [
        ("http://a.example/%C3%BC%20b%0D%0AX:%20y",)
    ]

    zip_paths = list(Path(tmp_path, "a folder").glob("*.zip"))
    assert len(zip_paths) == packages_df.count() > 4
    warc_bytes = b"".join(
        gzip.decompress(zipfile.ZipFile(p).read("archive/data.warc.gz"))
        for p in zip_paths
    )
    assert (
        warc_bytes.count(b"WARC-Type: ") == len(rows)
        and warc_bytes.count(b"the same page") == 2
    )


def test_archive_pages_matches_reference_sql(spark, large_dir):
    expected = run_sql(large_dir, queries_sql.ARCHIVE_PAGES)
    assert_same_rows(queries.archive_pages(spark, large_dir), expected)
