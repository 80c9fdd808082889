"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

WARC files are *stored* (uncompressed) ZIP members, so a record's offset in the package is the
member's offset plus the offset from the package's CDXJ index. ``locate_records`` builds a table of
these byte ranges, and ``read_records`` reads any subset of it. This lets many tasks read one large
package in parallel, and a filter on the URL avoids reading the other records.
"""

import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from gzip import BadGzipFile
from itertools import batched, chain
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.llm import zip_directory
from gridcast.llm.arrays import to_record_batch, find_runs
from gridcast.llm.warc_records import PAGE_ID_FIELD, parse_record, payload_digest
from gridcast.llm.workspace import materialize
from gridcast.llm.zip_directory import BadPackageError, Member
from gridcast.operators.skew import repartition_for_compute

# Records at most this far apart are coalesced into a single range read.
MAX_GAP_BYTES = 64 << 10

_ARCHIVE_PATTERN = re.compile(r"\.warc(\.gz)?$")
_INDEX_PATTERN = re.compile(r"\.cdxj?(\.gz)?$")
_RANGE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, adding its path to any parsing or decompression error."""
    file_system, fs_path = FileSystem.from_uri(path)
    with file_system.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, BadGzipFile, zlib.error) as error:
            raise BadPackageError(f"{path}: {error}") from error


def _read_index_entries(file: pa.NativeFile, index: Member) -> Iterator[dict]:
    """Yield the parsed JSON block of each line in a CDXJ index."""
    chunks = zip_directory.stream_member(file, index)
    if index.name.endswith(".gz"):
        chunks = zip_directory.inflate(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if line.strip() and not line.startswith(b"!"):
                yield json.loads(line.split(b" ", 2)[-1])


def _read_package_ranges(path: str) -> Iterator[tuple]:
    with _open_package(path) as file:
        members = list(zip_directory.read_directory(file))
        archives = {
            basename(m.name): m for m in members if _ARCHIVE_PATTERN.search(m.name)
        }
        indexes = [member for member in members if _INDEX_PATTERN.search(member.name)]
        if archives and not indexes:
            raise BadPackageError("The archives have no index.")
        if any(member.method != zip_directory.STORED for member in archives.values()):
            raise BadPackageError("An archive is compressed as a whole, not stored.")
        data_offsets = {
            name: zip_directory.read_data_offset(file, m)
            for name, m in archives.items()
        }
        for index in indexes:
            for entry in _read_index_entries(file, index):
                name = basename(entry["filename"])
                offset, length = int(entry["offset"]), int(entry["length"])
                if not 0 <= offset < offset + length <= archives[name].size:
                    raise BadPackageError(f"The index points outside {name}.")
                yield path, entry.get("url"), data_offsets[name] + offset, length


def _parse_record_row(data: bytes) -> tuple:
    headers, payload = parse_record(data)
    page_id = headers.get(PAGE_ID_FIELD.lower(), "")
    record_type = headers.get("warc-type")
    payload_values = (
        (None,) * 3
        if record_type == "revisit"
        else (len(payload), payload_digest(payload), payload)
    )
    return (
        int(page_id) if page_id.removeprefix("-").isdigit() else None,
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        record_type,
        headers.get("warc-record-id"),
        headers.get("warc-refers-to"),
        *payload_values,
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return ``path``, ``url``, ``offset`` and ``length`` for each indexed record in the packages.

    ``packages`` needs a ``path`` column. Only ZIP directories and indexes are read. Null paths are
    ignored, paths are deduplicated, and empty input gives no rows. A corrupt package fails the job
    with an error that includes its path.
    """

    def locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                for rows in batched(_read_package_ranges(path), 10_000):
                    yield to_record_batch(rows, _RANGE_SCHEMA)

    paths = repartition_for_compute(
        packages.select("path").dropna(), ["path"]
    ).distinct()
    return paths.mapInArrow(locate_partition, from_arrow_schema(_RANGE_SCHEMA))


def read_records(ranges: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the records at the byte ranges from ``locate_records``, about ``split_bytes`` at a time.

    ``payload_bytes`` and ``payload_digest`` are computed from the ``payload`` as read; all three
    are null for revisit records. ``page_id`` is null if the record does not have one.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_numpy(zero_copy_only=False)
            starts = batch["offset"].to_numpy()
            ends = starts + batch["length"].to_numpy()
            group_ids = np.cumsum(starts - np.roll(ends, 1) > MAX_GAP_BYTES)
            for first, count in zip(
                *find_runs(paths, starts // split_bytes, group_ids)
            ):
                run_rows = slice(first, first + count)
                base_offset = starts[first]
                with _open_package(paths[first]) as file:
                    data = file.read_at(ends[run_rows].max() - base_offset, base_offset)
                    spans = map(
                        slice,
                        starts[run_rows] - base_offset,
                        ends[run_rows] - base_offset,
                    )
                    yield to_record_batch(
                        (_parse_record_row(data[span]) for span in spans),
                        _RECORD_SCHEMA,
                    )

    byte_ranges = ranges.select("path", "offset", "length")
    splits = repartition_for_compute(
        byte_ranges, ["path", F.floor(F.col("offset") / split_bytes)]
    )
    sorted_splits = splits.sortWithinPartitions("path", "offset")
    return sorted_splits.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their responses to fill payload columns and ``refers_to`` (the page id).

    Drop ``payload`` first if only its length and digest are needed. These columns stay null for
    revisits with no matching response.
    """
    payload_columns = [
        name
        for name in _RECORD_SCHEMA.names
        if "payload" in name and name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max(F.struct("page_id", *payload_columns)).alias("response")
    )
    resolved_columns = {name: F.col("response")[name] for name in payload_columns}
    revisits = (
        records.where(is_revisit)
        .join(materialize(responses, "responses"), "refers_to_record", "left")
        .withColumns({**resolved_columns, "refers_to": F.col("response.page_id")})
        .drop("response")
    )
    return non_revisits.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits
    )
