"""Legacy ARC web archives as WARC archives.

An ARC file opens with a version block that names the fields of its record
headers; every record then has a header line and as many bytes as that line
declares. The converter derives what a WARC record needs beyond this:
identifier, ISO time, record type and digests. A payload that was captured
more than once is stored once, and the other captures refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header fields by ARC version, for files whose version block names none.
FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_RECORD = "record_id string, archive string, uri string, ip string, date string, content_type string, payload_bytes bigint, payload_digest string"
#: Content that one batch of records carries between Python and Spark.
_BATCH_BYTES = 1 << 22


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of every record after the version block.

    Damaged files end at the first header line that can't be read; a record
    that is cut short ends with the file."""
    at, fields = 0, FIELDS["1"]
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            return
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        if not line:
            at = end + 1
            continue
        # A URL may hold spaces, the other fields don't.
        count = 5 if line.startswith("filedesc:") else len(fields)
        values = line.rsplit(" ", count - 1)
        if len(values) != count or not values[-1].isdigit():
            return
        block = content[end + 1 : end + 1 + int(values[-1])]
        if line.startswith("filedesc:"):
            lines = block.decode("utf-8", "replace").splitlines()
            version = lines[0].split(" ")[0] if lines else "1"
            fields = lines[1].split(" ") if len(lines) > 1 and lines[1] else FIELDS.get(version, FIELDS["1"])
        else:
            yield at, dict(zip(fields, values, strict=True)), block
        at = end + 1 + int(values[-1])


def _split(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its empty line) and payload of a block."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (block, b"")


def _iso(date: str) -> str:
    """ARC's 14 (or fewer) digits as a WARC time."""
    digits = (date + "00000101000000"[len(date) :])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def read_arc(archives: DataFrame, blocks: bool = True) -> DataFrame:
    """The records of ARC files given as rows of ``archive`` (name) and
    ``content`` (bytes). Identifiers follow from archive name and offset, so
    they are the same in every run. Without ``blocks``, only narrow columns."""
    schema = _RECORD + ", head binary, payload binary" * blocks

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([(c.split(" ")[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[c.split(" ")[1]]) for c in schema.split(", ")])
        rows, size = [], 0
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for offset, header, block in arc_records(content.as_py() or b""):
                    head, payload = _split(block)
                    key = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}"
                    row = (key, name, header["URL"], header.get("IP-address"), _iso(header["Archive-date"]), header.get("Content-type"), len(payload), hashlib.sha1(payload).hexdigest())
                    rows.append(row + (head, payload) * blocks)
                    size += 200 + len(block) * blocks
                    if size > _BATCH_BYTES:
                        yield _batch(rows, kind)
                        rows, size = [], 0
        yield _batch(rows, kind)

    return archives.select("archive", "content").mapInArrow(records, schema)


def _batch(rows: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(kind)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], schema=kind)


def _warc_record(row: dict) -> bytes:
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    revisit = row["refers_to"] is not None
    http = row["head"].startswith(b"HTTP/")
    block = row["head"] + (b"" if revisit else row["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["uri"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "WARC-Block-Digest": digest(block),
    }
    if revisit:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Refers-To-Target-URI": row["refers_uri"], "WARC-Refers-To-Date": row["refers_date"]}
    fields |= {"Content-Type": "application/http; msgtype=response" if http else row["content_type"] or "application/octet-stream", "Content-Length": len(block)}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n" + block


def write_warc(archives: DataFrame, path: str, least: int = 1000, records_per_file: int = 4000) -> None:
    """Converts ARC files (see :func:`read_arc`) to gzipped WARC files in the
    new folder ``path``.

    Of captures with an equal payload of ``least`` bytes or more, the latest
    (by date, then identifier) is stored in full and the others become revisit
    records. No archives give a folder without records. Digests are compared
    on narrow rows, pre-aggregated per task; contents are shuffled once, by
    record, so equal payloads don't gather anywhere.
    """
    narrow = read_arc(archives, blocks=False)
    latest = F.max(F.struct("date", "record_id", "uri")).alias("kept")
    kept = narrow.where(F.col("payload_bytes") >= least).groupBy("payload_digest", "payload_bytes").agg(latest, F.count("*").alias("captures")).where("captures > 1")
    revisits = (
        narrow.select("record_id", "payload_digest", "payload_bytes")
        .join(kept, ["payload_digest", "payload_bytes"])
        .where("record_id <> kept.record_id")
        .select("record_id", F.col("kept.record_id").alias("refers_to"), F.col("kept.uri").alias("refers_uri"), F.col("kept.date").alias("refers_date"))
    )

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, _BATCH_BYTES * batch.num_rows // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, step):
                yield pa.RecordBatch.from_arrays([pa.array([_warc_record(r) for r in batch.slice(at, step).to_pylist()], pa.binary())], names=["record"])

    records = read_arc(archives).join(revisits, "record_id", "left").mapInArrow(written, "record binary")
    # Spark's text files are the records' bytes, each followed by the two line
    # ends that close a WARC record.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path, compression="gzip")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of a gzipped WARC file, one
    record in memory at a time."""
    import gzip

    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            header = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                header[name] = value.strip()
            yield header, file.read(int(header["Content-Length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``: identifier, type,
    URI, date, HTTP head, the identifier it refers to, and its payload's bytes
    and hexadecimal SHA-1, which for a revisit are those of the full payload.
    A payload that doesn't match its digest fails the job."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "uri", "date", "head", "refers_to_id", "stored_bytes", "payload_digest"]
        kind = pa.schema([(n, pa.int64() if n == "stored_bytes" else pa.string()) for n in names])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for header, block in warc_records(content.as_py()):
                    head, payload = _split(block)
                    digest = base64.b32decode(header["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    revisit = header["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{header['WARC-Record-ID']}: the payload doesn't match its digest")
                    identifier = lambda name, header=header: header[name].strip("<>") if name in header else None
                    rows.append((identifier("WARC-Record-ID"), header["WARC-Type"], header.get("WARC-Target-URI"), header["WARC-Date"], head.decode("latin-1"), identifier("WARC-Refers-To"), None if revisit else len(payload), digest))
                yield _batch(rows, kind)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    read = files.select("content").mapInArrow(records, "record_id string, record_type string, uri string, date string, head string, refers_to_id string, stored_bytes bigint, payload_digest string")
    return read
