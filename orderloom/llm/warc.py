"""Write pages to WARC files (ISO 28500) and read records back, tolerating corrupt files."""

import gzip
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.sources.files import list_names

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_INFLATE_BYTES = 2**14
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


class Record(NamedTuple):
    """A WARC record and its byte range. Header names are lowercased. Corrupt ranges have no headers or block."""

    offset: int
    length: int
    headers: dict[str, str] | None
    block: bytes | None


def _parse_record(data: bytes, offset: int) -> Record | None:
    """Parse the uncompressed record at ``offset``. Return None if it is malformed or truncated."""
    if not (match := _HEADER_PATTERN.match(data, offset)):
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", match[1].decode(errors="replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n") if line]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not re.fullmatch(
        r"[0-9]{1,18}", content_length := headers.get("content-length", "")
    ):
        return None
    end = match.end() + int(content_length)
    if not data.startswith(_BLANK_LINE, end):
        return None
    return Record(
        offset, end + len(_BLANK_LINE) - offset, headers, data[match.end() : end]
    )


def _read_record_at(data: bytes, offset: int) -> Record | None:
    """Read the uncompressed record or single-record gzip member at ``offset``. Return None if it is corrupt."""
    if not data.startswith(_GZIP_MAGIC, offset):
        return _parse_record(data, offset)
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    end = offset
    while not decompressor.eof and end < len(data):
        try:
            chunks.append(decompressor.decompress(data[end : end + _INFLATE_BYTES]))
        except zlib.error:
            return None
        end = min(end + _INFLATE_BYTES, len(data))
    member = b"".join(chunks)
    if not (
        decompressor.eof
        and (record := _parse_record(member, 0))
        and record.length == len(member)
    ):
        return None
    return record._replace(
        offset=offset, length=end - len(decompressor.unused_data) - offset
    )


def scan_records(data: bytes) -> Iterator[Record]:
    """Yield every record and corrupt byte range in a file, resuming at the next valid record after corruption."""
    last_end = search_pos = 0
    while match := _RECORD_START.search(data, search_pos):
        search_pos = match.start() + 1
        if record := _read_record_at(data, match.start()):
            if last_end < record.offset:
                yield Record(last_end, record.offset - last_end, None, None)
            yield record
            last_end = search_pos = record.offset + record.length
    if last_end < len(data):
        yield Record(last_end, len(data) - last_end, None, None)


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the name (``file``) and ``content`` of each ``.warc`` or ``.warc.gz`` file, up to 2 GB per file."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(str(directory))
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield each file's name and content from Arrow batches of ``read_files`` output within a task."""
    for batch in batches:
        for name, content in zip(batch["file"], batch["content"], strict=True):
            yield name.as_py(), content.as_py()


def read_records(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``file``, ``offset``, ``length``, ``headers`` and ``block`` of every WARC record in ``directory``.

    Corrupt or truncated byte ranges produce a row with null headers and block.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, data in iter_files(batches):
            records = (
                {"file": name, **record._asdict()} for record in scan_records(data)
            )
            while batch_rows := list(itertools.islice(records, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)

    return read_files(spark, directory).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def publish_file(directory: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file and rename it on completion, so task failures and retries are safe."""
    file_system, path = FileSystem.from_uri(directory)
    file_system.create_dir(path)
    temp_path = f"{path}/_{uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, f"{path}/{name}")


def _build_resource_record(page: dict, date: str) -> bytes:
    block = (page["html"] or "").encode()
    digest = hashlib.sha256(block).hexdigest()
    id_hash = hashlib.sha256(
        f"{page['page_id']} {page['url']} {digest}".encode()
    ).digest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:uuid:{UUID(bytes=id_hash[:16], version=5)}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]",
            lambda match: f"%{ord(match[0]):02X}",
            page["url"] or "about:blank",
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{field}: {value}" for field, value in headers.items() if value is not None],
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        4,
        mtime=0,
    )


def write_pages(
    pages: DataFrame,
    directory: str,
    captured_at: datetime,
    file_bytes: int = 64 * 2**20,
) -> int:
    """Write each ``page_id``, ``url`` and ``html`` as a gzip member in a new directory and return the record count.

    ``directory`` must be an absolute path or URI that Arrow can access from every executor, and ``captured_at`` must
    be in UTC. Each task writes its own files of about ``file_bytes`` to avoid a shuffle. Null html becomes an empty
    block, a null URL becomes ``about:blank``, and a null id is omitted. Rows are not deduplicated, and empty input
    produces no files.
    """
    directory, date = str(directory), captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    if list_names(pages.sparkSession, directory):
        raise FileExistsError(directory)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_records = n_bytes = 0

        def assign_file_index(member: bytes) -> int:
            nonlocal n_records, n_bytes
            n_records, n_bytes = n_records + 1, n_bytes + len(member)
            return (n_bytes - len(member)) // file_bytes

        members = (
            _build_resource_record(page.as_py(), date)
            for batch in batches
            for page in batch.to_struct_array()
        )
        for file_index, chunks in itertools.groupby(members, assign_file_index):
            publish_file(
                directory,
                f"pages-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz",
                chunks,
            )
        yield pa.record_batch({"n_records": [n_records]})

    file_system, path = FileSystem.from_uri(directory)
    file_system.create_dir(path)
    # Sort within partitions so that a retried task writes identical files.
    sorted_pages = pages.select("page_id", "url", "html").sortWithinPartitions(
        "page_id", "url", "html"
    )
    return (
        sorted_pages.mapInArrow(write_partition, "n_records long")
        .agg(F.sum("n_records"))
        .first()[0]
        or 0
    )
