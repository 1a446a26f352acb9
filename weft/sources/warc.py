"""Web-archive (WARC) files -> one row per record.

A file is read as a stream: ``.gz`` files are gunzipped member by member
while reading, and records are cut by their ``Content-Length``, never by
searching for the version line (a payload may contain it).  Damage (a record
cut short, a missing or invalid length, a broken gzip stream) ends the file:
earlier records are kept and the damage is reported with its byte offset in
the uncompressed stream.

Parsing runs in ``mapInArrow`` over rows ``(path, data)``.  Arrow input
batches are bounded in bytes (``spark.sql.execution.arrow.maxBytesPerBatch``,
64 MiB by default), so a batch holds a few files at most and a larger file
arrives alone; output batches are cut at 256 records or 4 MiB of payload.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Version lines that start a record.
VERSION_LINES = (b"WARC/0.18", b"WARC/1.0", b"WARC/1.1")

# Headers lifted into columns; the rest are not kept.
NAMED_HEADERS = {
    "WARC-Type": "warc_type",
    "WARC-Date": "warc_date",
    "WARC-Record-ID": "record_id",
    "Content-Type": "content_type",
    "WARC-Target-URI": "target_uri",
    "WARC-TREC-ID": "trec_id",
}

RECORD_SCHEMA = (
    "path string, record_no bigint, warc_version string, warc_type string, "
    "warc_date string, record_id string, content_type string, target_uri string, "
    "trec_id string, content_length bigint, payload binary, "
    "damage_offset bigint, damage_reason string, damage_kind string"
)

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("record_no", pa.int64()), ("warc_version", pa.string()),
    ("warc_type", pa.string()), ("warc_date", pa.string()), ("record_id", pa.string()),
    ("content_type", pa.string()), ("target_uri", pa.string()), ("trec_id", pa.string()),
    ("content_length", pa.int64()), ("payload", pa.binary()),
    ("damage_offset", pa.int64()), ("damage_reason", pa.string()), ("damage_kind", pa.string()),
])

_BLANKS = bytes(range(33))


_DIGITS = re.compile(r"[0-9]+")


def _line_body(line: bytes) -> bytes:
    """A line without its LF or CRLF end."""
    if line.endswith(b"\n"):
        line = line[:-1]
        if line.endswith(b"\r"):
            line = line[:-1]
    return line


def _text(b: bytes) -> str:
    return b.strip(_BLANKS).decode("utf-8", "replace")


class _Gunzip(io.RawIOBase):
    """Gunzips concatenated members while reading, without raising on damage.

    ``source`` is any binary stream (an open file, or ``BytesIO`` over the
    bytes of a file).  A corrupt or cut-short member ends the stream;
    ``broken`` then says why.  Everything decompressed before the damage is
    still delivered.
    """

    CHUNK = 1 << 16

    def __init__(self, source):
        self._src = source
        self._in = b""
        self._z = None
        self._out = b""
        self._out_pos = 0
        self.broken: str | None = None

    def readable(self) -> bool:
        return True

    def _more(self) -> bool:
        chunk = self._src.read(self.CHUNK)
        self._in += chunk
        return bool(chunk)

    def _refill(self) -> bool:
        while self._out_pos >= len(self._out):
            if self.broken is not None:
                return False
            if self._z is None:
                while len(self._in) < 2 and self._more():
                    pass
                if not self._in:
                    return False
                if self._in[:2] != b"\x1f\x8b":
                    self.broken = "bytes after the last gzip member"
                    return False
                self._z = zlib.decompressobj(31)
            if not self._in and not self._more():
                self.broken = "gzip member cut short"
                return False
            try:
                out = self._z.decompress(self._in)
            except zlib.error as e:
                self.broken = f"corrupt gzip member: {e}"
                return False
            if self._z.eof:
                self._in = self._z.unused_data
                self._z = None
            else:
                self._in = b""
            self._out, self._out_pos = out, 0
        return True

    def readinto(self, b) -> int:
        if not self._refill():
            return 0
        n = min(len(b), len(self._out) - self._out_pos)
        b[:n] = self._out[self._out_pos:self._out_pos + n]
        self._out_pos += n
        return n


def iter_records(stream, gz: _Gunzip | None = None, payloads: bool = True) -> Iterator[dict]:
    """Records of one uncompressed WARC stream, then at most one damage entry.

    Yields dicts with ``warc_version``, ``headers``, ``payload`` and ``offset``.
    Without ``payloads`` their bytes are passed over and the payload is None.  A
    damage entry has ``damage_offset``, where the damaged record starts,
    ``damage_reason`` and ``damage_kind``: ``length`` (no valid Content-Length),
    ``truncated`` (headers or payload run past the end) or ``gzip`` (the same
    because the gzip stream is broken).
    """

    def damaged(reason: str, at: int, kind: str = "truncated") -> dict:
        if gz is not None and gz.broken and kind == "truncated":
            reason, kind = f"broken gzip stream ({gz.broken}); {reason}", "gzip"
        return {"damage_reason": reason, "damage_offset": at, "damage_kind": kind}

    offset = 0
    line = stream.readline()
    while line and _line_body(line) not in VERSION_LINES:
        offset += len(line)
        line = stream.readline()
    while line:
        start = offset
        version = _line_body(line)[5:].decode("ascii")
        offset += len(line)
        headers: dict[str, str] = {}
        while True:
            h = stream.readline()
            if not h or not h.endswith(b"\n"):
                yield damaged("headers cut short", start)
                return
            offset += len(h)
            body = _line_body(h)
            if body == b"":
                break
            name, sep, value = body.partition(b":")
            headers[_text(name)] = _text(value) if sep else ""
        length = headers.get("Content-Length", "")
        if not _DIGITS.fullmatch(length):
            yield damaged("invalid Content-Length", start, "length")
            return
        # no file is longer than a 19-digit length
        n = int(length) if len(length.lstrip("0")) < 20 else 10**19
        size, payload = _read(stream, n, payloads)
        if size < n:
            yield damaged("payload cut short", start)
            return
        offset += n
        yield {"warc_version": version, "headers": headers, "payload": payload,
               "content_length": n, "offset": start}
        line = stream.readline()
        while line and _line_body(line) not in VERSION_LINES:
            offset += len(line)
            line = stream.readline()
    if gz is not None and gz.broken:
        yield {"damage_reason": f"broken gzip stream ({gz.broken})", "damage_offset": offset, "damage_kind": "gzip"}


def _read(stream, n: int, keep: bool) -> tuple[int, bytes | None]:
    """How many of the next ``n`` bytes there are, and those bytes if they are to be kept.

    Memory follows the file, not the stated length.
    """
    parts, size = [], 0
    while size < n and (part := stream.read(min(n - size, 1 << 20))):
        size += len(part)
        if keep:
            parts.append(part)
    return size, b"".join(parts) if keep else None


def open_archive(path: str, raw):
    """``(stream, gunzip)``: a buffered binary stream over the uncompressed
    content of one file, and the gunzip reader for ``.gz`` files (else None).
    ``raw`` is the file's bytes or an open binary stream."""
    if isinstance(raw, (bytes, bytearray, memoryview)):
        raw = io.BytesIO(raw)
    if path.endswith(".gz"):
        gz = _Gunzip(raw)
        return io.BufferedReader(gz, 1 << 16), gz
    return io.BufferedReader(raw, 1 << 16) if not isinstance(raw, io.BytesIO) else raw, None


def file_rows(path: str, raw, payloads: bool = True) -> Iterator[dict]:
    """Output rows (records and at most one damage row) of one archive file,
    given its bytes or an open binary stream."""
    record_no = 0
    stream, gz = open_archive(path, raw)
    for rec in iter_records(stream, gz, payloads):
        if "damage_reason" in rec:
            yield {"path": path, **rec}
            return
        row = {"path": path, "record_no": record_no, "warc_version": rec["warc_version"],
               "content_length": rec["content_length"], "payload": rec["payload"]}
        for header, col in NAMED_HEADERS.items():
            row[col] = rec["headers"].get(header)
        yield row
        record_no += 1


def _parse_batches(payloads: bool, max_rows: int = 256, max_bytes: int = 4 << 20):
    schema = _ARROW_SCHEMA if payloads else _ARROW_SCHEMA.remove(_ARROW_SCHEMA.get_field_index("payload"))
    if not payloads:
        max_rows *= 16

    def parse(batches):
        buf: list[dict] = []
        size = 0
        for batch in batches:
            paths = batch.column("path").to_pylist()
            datas = batch.column("data")
            for i, path in enumerate(paths):
                if not datas[i].is_valid:
                    continue
                for row in file_rows(path, pa.BufferReader(datas[i].as_buffer()), payloads):
                    buf.append(row)
                    size += len(row.get("payload") or b"")
                    if len(buf) >= max_rows or size >= max_bytes:
                        yield pa.RecordBatch.from_pylist(buf, schema=schema)
                        buf, size = [], 0
        if buf:
            yield pa.RecordBatch.from_pylist(buf, schema=schema)

    return parse


def parse_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Rows ``(path, data)`` of whole archive files -> records and damage rows.

    A record row has a null ``damage_reason``; a damage row has only ``path`` and
    the damage columns.  Without ``payloads`` that column is missing and only
    headers leave the Python worker.

    Files are parsed where they are read.  Only when the scan yields fewer
    partitions than the cluster has cores (a few large row groups) are the
    files spread by a shuffle on ``path``; a large input is never shuffled
    as raw bytes.
    """
    from weft.session import ship_package

    spark = files.sparkSession
    ship_package(spark)
    spread = files.select("path", "data")
    if spread.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        spread = spread.repartition("path")
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.replace("payload binary, ", "")
    return spread.mapInArrow(_parse_batches(payloads), schema)


def records(parsed: DataFrame) -> DataFrame:
    """Only the record rows, without the damage columns."""
    return parsed.where(F.col("damage_reason").isNull()).drop("damage_offset", "damage_reason", "damage_kind")


def damage(parsed: DataFrame) -> DataFrame:
    """``path, damage_offset, damage_reason, damage_kind`` of damaged files."""
    return parsed.where(F.col("damage_reason").isNotNull()).select(
        "path", "damage_offset", "damage_reason", "damage_kind"
    )
