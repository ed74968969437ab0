"""Web archives (WARC 1.1): gzip files with one member per record.

The writer stores a payload once; records with the same payload refer to the stored
one ("revisit" records). The reader goes through an archive front to back with bounded
memory, takes each record's length from its header and verifies its digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import own_prefix
from eventlake.session import new_run_dir, staged

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes | None, n_bytes: int,
                 payload_digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; ``payload`` is left out of a record with ``refers_to``."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {n_bytes}\r\n\r\n").encode()
    if refers_to is None:
        block += payload or b""
    digest = "sha1:" + base64.b32encode(bytes.fromhex(payload_digest)).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        # White space and control characters would break the header apart.
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += [f"WARC-Payload-Digest: {digest}", f"WARC-Block-Digest: {_digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    gzip = zlib.compressobj(5, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n") + gzip.compress(block) \
        + gzip.compress(b"\r\n\r\n") + gzip.flush()


def mark_revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html",
                  least_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``n_bytes``, ``payload_digest`` (hex SHA-1) and ``refers_to``.

    Of equal payloads of at least ``least_bytes`` bytes the one with the largest id is
    stored and the others refer to it. A NULL payload is an empty one. Payloads are
    counted by digest before the join, so copies meet only as one row per digest.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    marked = pages.drop("n_bytes", "payload_digest", "refers_to") \
        .withColumn("n_bytes", F.octet_length(payload).cast("long")) \
        .withColumn("payload_digest", F.sha1(payload))
    stored = marked.where(F.col("n_bytes") >= least_bytes).groupBy("payload_digest") \
        .agg(F.max(page_id).alias("refers_to"), F.count("*").alias(own_prefix(marked))) \
        .where(F.col(own_prefix(marked)) > 1).select("payload_digest", "refers_to")
    joined = marked.join(stored, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(
        ~F.col("refers_to").eqNullSafe(F.col(page_id)), F.col("refers_to")))


def write_archives(marked: DataFrame, folder: str, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write the rows of :func:`mark_revisits` below ``folder``; returns the ``path`` of each archive.

    Each task writes its own files, named for the attempt. Only files of attempts that
    succeeded are in the result, so a repeated task leaves no record twice.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task, paths, out = TaskContext.get(), [], None
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        for batch in batches:
            for key, address, body, n_bytes, digest, original in zip(*batch.columns):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    paths.append(f"{folder}/{name}-{len(paths):04d}.warc.gz")
                    out = store.open_output_stream(f"{root}/{paths[-1].rsplit('/', 1)[1]}",
                                                   compression=None)
                ref = original.as_py()
                own = f"urn:page:{key.as_py()}" if key.is_valid else uuid.uuid4().urn
                out.write(record_bytes(own, address.as_py(), body.as_py(), n_bytes.as_py(),
                                       digest.as_py(), None if ref is None else f"urn:page:{ref}",
                                       date))
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    body = F.when(F.col("refers_to").isNull(), F.coalesce(F.col(html), F.lit("")).cast("binary"))
    rows = marked.select(F.col(page_id).cast("string"), url, body, "n_bytes", "payload_digest",
                         F.col("refers_to").cast("string"))
    return staged(rows.mapInArrow(written, "path string"), "archives")


class _Member:
    """The decompressed bytes of one gzip member, read in chunks."""

    def __init__(self, stream, pending: bytes):
        self.stream, self.pending, self.data = stream, pending, b""
        self.gzip = zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompress a further chunk; False at the end of the member."""
        if self.gzip.eof:
            return False
        chunk = self.gzip.unconsumed_tail or self.pending or self.stream.read(CHUNK)
        self.pending = b""
        if not chunk:
            raise EOFError("the archive ends within a record")
        self.data += self.gzip.decompress(chunk, CHUNK)
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.data:
            if not self.more():
                raise ValueError("a record without a complete header")
        found, self.data = self.data.split(mark, 1)
        return found

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in chunks."""
        while n:
            if not self.data and not self.more():
                raise ValueError("a record shorter than its stated length")
            part, self.data = self.data[:n], self.data[n:]
            n -= len(part)
            yield part


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def read_records(stream, keep_payload: bool = True) -> Iterator[dict]:
    """The records of one archive in order.

    A record that disagrees with its digests says so in ``error``. Damage that hides
    where the next record begins ends the archive with a row that has only ``error``.
    """
    pending = stream.read(CHUNK)
    while pending:
        member = _Member(stream, pending)
        try:
            head = _fields(member.until(b"\r\n\r\n"))
            left = int(head["content-length"])
            block, payload, kept, http = hashlib.sha1(), hashlib.sha1(), [], b""
            in_payload, n_bytes = False, 0
            for part in member.take(left):
                block.update(part)
                if not in_payload:
                    http += part
                    if b"\r\n\r\n" not in http:
                        continue
                    http, part = http.split(b"\r\n\r\n", 1)
                    in_payload = True
                payload.update(part)
                n_bytes += len(part)
                if keep_payload:
                    kept.append(part)
            while member.more():  # the two line ends after the block
                member.data = member.data[-8:]
        except (ValueError, KeyError, EOFError, zlib.error) as broken:
            yield {"error": f"damaged archive: {broken}"}
            return
        pending = member.gzip.unused_data or stream.read(CHUNK)
        same = head.get("warc-type") != "revisit"
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(stated).hex() if stated else payload.hexdigest()
        wrong = head.get("warc-block-digest") not in (
            None, "sha1:" + base64.b32encode(block.digest()).decode()) \
            or same and digest != payload.hexdigest()
        yield {"record_id": head.get("warc-record-id", "").strip("<>"),
               "record_type": head.get("warc-type"), "url": head.get("warc-target-uri"),
               "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               "payload_digest": digest,
               "payload_bytes": n_bytes if same else int(_fields(http).get("content-length", 0)),
               "payload": b"".join(kept) if same and keep_payload else None,
               "error": "wrong digest" if wrong else None}


RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                    ("refers_to", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("error", pa.string())])


def read_archives(paths: DataFrame, keep_payload: bool = True) -> DataFrame:
    """The records of all archives named in column ``path``, one archive at a time per task."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for row in read_records(stream, keep_payload):
                        rows.append(row)
                        size += 500 + len(row.get("payload") or b"")
                        if size > 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    schema = "record_id string, record_type string, url string, refers_to string, " \
             "payload_digest string, payload_bytes long, payload binary, error string"
    return paths.select("path").repartition(max(paths.count(), 1)).mapInArrow(records, schema)


def archive_folder(df: DataFrame) -> str:
    """A fresh folder for archives below the session's shared working folder."""
    return re.sub(r"^(file:)?/(?!/)", "file:///", new_run_dir(df.sparkSession, "warc"))
