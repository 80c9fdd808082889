"""Write web pages to WACZ-style ZIP packages, each with a stored WARC file and its index."""

import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.grouping import with_group_aggregates
from gridcast.llm.warc_records import (
    PAGE_ID_FIELD,
    REVISIT_PROFILE,
    format_record,
    payload_digest,
)
from gridcast.llm.workspace import Store, materialize, scratch_tables

ARCHIVE_NAME = "data.warc.gz"
# Characters allowed unescaped in a URI, in addition to letters, digits and "_.-~".
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"


def _with_revisits(pages: DataFrame, min_revisit_bytes: int, store: Store) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with the same payload, if that is another page."""
    html = F.coalesce("html", F.lit(""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        html.cast("binary").alias("payload"),
        F.unhex(F.sha2(html, 256)).alias("content"),
    )
    candidates = hashed_pages.filter(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    references = with_group_aggregates(
        store(candidates), ["content"], "page_id", refers_to=(F.max, "page_id")
    )
    return hashed_pages.join(
        store(references.filter("page_id != refers_to").distinct()),
        candidates.columns,
        "left",
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _surt_key(uri: str) -> str:
    """Return the SURT key used to sort indexes: the reversed host labels, then the path."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path.partition('#')[0]}"


def _format_page_record(page: dict, uri: str, date: str) -> bytes:
    digest = payload_digest(page["payload"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["page_id"],
    }
    if page["refers_to"] is not None:
        headers["WARC-Type"], headers["WARC-Profile"] = "revisit", REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
    return format_record(headers, page["payload"])


def _write_package(
    path: str, pages: Iterator[dict], captured_at: datetime, max_bytes: int
) -> int:
    """Stream pages into one package until it reaches ``max_bytes``, and return the record count."""
    file_system, fs_path = FileSystem.from_uri(path)
    date, timestamp = (captured_at.strftime(fmt) for fmt in ("%FT%TZ", "%Y%m%d%H%M%S"))
    index_lines, offset = [], 0
    with (
        file_system.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as sink,
        zipfile.ZipFile(sink, "w") as package,
    ):
        with package.open(f"archive/{ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for page in pages:
                uri = quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)
                length = archive.write(_format_page_record(page, uri, date))
                entry = {
                    "url": uri,
                    "filename": ARCHIVE_NAME,
                    "offset": offset,
                    "length": length,
                }
                index_lines.append(
                    f"{_surt_key(uri)} {timestamp} {json.dumps(entry)}\n"
                )
                if (offset := offset + length) >= max_bytes:
                    break
        package.writestr(
            "indexes/index.cdxj", "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED
        )
    return len(index_lines)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 128 << 20,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``; return ``path`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the
    response, and the others are revisits that refer to it. Each task streams its own packages of
    about ``package_bytes`` to ``output_dir``, which must be accessible to PyArrow on the executors.
    Retried tasks write under new names, and the result lists only packages from successful tasks,
    so use the returned paths instead of listing the directory.

    Null html becomes an empty payload and a null URL ``about:blank``; URLs are percent-encoded. A
    row without an id is always a response. Duplicate rows each get a record, other columns are
    ignored, and empty input writes nothing.
    """
    spark = pages.sparkSession
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    output_path = spark._jvm.org.apache.hadoop.fs.Path(str(output_dir))
    file_system = output_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(output_path)
    output_uri = file_system.makeQualified(output_path).toUri().toASCIIString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in rows:
            path = f"{output_uri}/{uuid.uuid4().hex}.zip"
            record_count = _write_package(
                path, chain([first_row], rows), captured_at_utc, package_bytes
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    with scratch_tables(spark) as store:
        records = _with_revisits(pages, min_revisit_bytes, store).drop("content")
        return materialize(
            records.mapInArrow(write_partition, "path string, records long"),
            "package-list",
        )
