"""Write pages to WARC files, read WARC files, and locate their records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
)

RECORDS_PER_FILE = 1000

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_PLAIN_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = re.compile(b"|".join(map(re.escape, (_PLAIN_START, _GZIP_START))))
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: *(\d{1,18})(?:\r|$)", re.IGNORECASE)
_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID: *(\S+)", re.IGNORECASE)
_INFLATE_BYTES = 1 << 14


class RecordSpan(NamedTuple):
    """A byte range in a WARC file. ``record_id`` is None if the range is not a valid record."""

    offset: int
    length: int
    record_id: str | None


def write_archives(
    pages_df: DataFrame,
    path: str,
    capture_time: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write each page as a WARC 1.1 resource record to a new directory, without a shuffle.

    ``capture_time`` is an ISO 8601 timestamp. A NULL ``html`` produces an empty record and a NULL
    ``url`` becomes ``about:blank``. Duplicate rows produce duplicate records with the same id.
    """
    html = coalesce(col("html").cast("string"), lit(""))
    url = regexp_replace(coalesce("url", lit("about:blank")), r"\s", "%20")
    digest = sha2(html, 256)
    record_hash = md5(concat_ws(" ", "page_id", url, digest))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4})(.{4})(.{4})(.*)", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
    header_fields: dict[str, Column] = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": record_id,
        "WARC-Date": lit(capture_time),
        "WARC-Target-URI": url,
        "WARC-Block-Digest": concat(lit("sha256:"), digest),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(html).cast("string"),
    }
    header_lines = (
        concat(lit(f"{name}: "), value) for name, value in header_fields.items()
    )
    records_df = pages_df.select(
        concat_ws(_LINE_END, lit("WARC/1.1"), *header_lines, lit(""), html)
    )
    writer = records_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, lineSep=2 * _LINE_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file in a directory: its name as ``archive`` and ``content`` (under 2 GB)."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(col("_metadata.file_name").alias("archive"), "content")


def iter_record_spans(content: bytes) -> Iterator[RecordSpan]:
    """Yield spans for plain or individually gzipped WARC records and any gaps between them.

    Every byte belongs to exactly one span. After corrupt data, parsing resumes at the next record.
    """
    offset = 0
    while offset < len(content):
        parse = (
            _parse_gzip_record
            if content.startswith(_GZIP_START, offset)
            else _parse_plain_record
        )
        if record := parse(content, offset):
            end, header = record
        else:
            next_match = _RECORD_START.search(content, offset + 1)
            end = next_match.start() if next_match else len(content)
            header = b""
        id_match = _RECORD_ID.search(header)
        yield RecordSpan(
            offset,
            end - offset,
            id_match[1].decode(errors="replace") if id_match else None,
        )
        offset = end


def _parse_plain_record(content: bytes, offset: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the record at ``offset``, or None if invalid or truncated."""
    if not content.startswith(_PLAIN_START, offset):
        return None
    header = content[offset : max(content.find(_BLANK_LINE, offset), offset)]
    if not (length_match := _CONTENT_LENGTH.search(header)):
        return None
    end = offset + len(header) + len(_BLANK_LINE) + int(length_match[1])
    return (
        (end + len(_BLANK_LINE), header)
        if content.startswith(_BLANK_LINE, end)
        else None
    )


def _parse_gzip_record(content: bytes, offset: int) -> tuple[int, bytes] | None:
    """Return the end offset and WARC header of the gzip member at ``offset``, or None if invalid."""
    decompressor = zlib.decompressobj(wbits=31)
    first_chunk = b""
    try:
        while not decompressor.eof and (
            chunk := content[offset : offset + _INFLATE_BYTES]
        ):
            decompressed = decompressor.decompress(chunk)
            first_chunk, offset = first_chunk or decompressed, offset + len(chunk)
    except zlib.error:
        return None
    header = first_chunk.partition(_BLANK_LINE)[0]
    return (
        (offset - len(decompressor.unused_data), header) if decompressor.eof else None
    )
