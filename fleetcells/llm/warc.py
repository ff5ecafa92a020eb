"""Write web pages as WARC archives and read archives back, tolerating corruption.

Output goes through Spark's built-in writer, so any file system that Spark supports works, and failed
or retried tasks leave no partial or duplicate archives.
"""

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    octet_length,
    regexp_extract,
    sha2,
    when,
    xxhash64,
)

from fleetcells.llm.batches import BATCH_BYTES, split_batches
from fleetcells.llm.corpus import text_or_empty
from fleetcells.llm.warc_records import (
    Gap,
    Record,
    parse_digest,
    encode_record_member,
    recover_records,
)
from fleetcells.operators.joins import materialize_with_stats

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 64 << 20
READ_CHUNK_BYTES = 64 << 20
GZIP_LEVEL = 4
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_ID_PREFIX = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that need no percent-encoding in a URI.
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_ITEM_COLUMN_TYPES = {
    "file": "string",
    "offset": "bigint",
    "gap_end": "bigint",
    "gap_reason": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "url": "string",
    "date": "string",
    "payload_digest": "string",
    "http_headers": "string",
    "payload": "binary",
}


def _encode_page_member(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_ID_PREFIX}{'unknown' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_CHARACTERS).replace(
            "WARC/1.", "WARC/1%2E"
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "WARC-Refers-To": f"<{_ID_PREFIX}{page['refers_to']}>" if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
    return encode_record_member(
        fields, headers.encode() + (page["payload"] or b""), GZIP_LEVEL
    )


def _encode_member_batches(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of concatenated gzip members per roughly `BATCH_BYTES` of pages, without the final byte.

    That byte is the most significant byte of the last member's size field. An empty member is appended
    if needed to make it zero, and the text writer restores it as the NUL line separator.
    """
    for batch in split_batches(batches, "payload"):
        members = b"".join(
            _encode_page_member(page, date) for page in batch.to_pylist()
        )
        members += zlib.compress(b"", wbits=31) if members[-1] else b""
        yield pa.record_batch({"run": pa.array([members[:-1]], pa.binary())})


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to `output_dir`, which must not exist yet.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is
    written as a response, and the others as revisits of it. Each file holds about `file_bytes` of payloads,
    with one gzip member per record. Spark names the files `part-*.txt`, but their format is `.warc.gz`.

    Null HTML becomes an empty payload, and a null or empty URL becomes `about:blank`. Duplicate rows produce
    duplicate records. A page with a null id can be a revisit but never the target of one. Other columns
    are ignored.
    """
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Small pages get a per-page join key, so they never match and don't cause skew.
    dedup_key = when(octet_length("payload") >= min_revisit_bytes, sha2("payload", 256))
    groups = pages.groupBy(dedup_key.alias("key")).agg(
        F.max("page_id").alias("response_id"), count("*").alias("n_pages")
    )
    responses = materialize_with_stats(
        groups.filter("n_pages > 1 AND nvl2(key, response_id, NULL) IS NOT NULL")
    )
    keyed_pages = pages.withColumn(
        "key", coalesce(dedup_key, xxhash64("page_id", "url").cast("string"))
    )
    is_revisit = "response_id IS NOT NULL AND NOT response_id <=> page_id"
    records = responses.join_to(keyed_pages, ["key"], "left").selectExpr(
        "page_id",
        "url",
        "octet_length(payload) AS n_bytes",
        "unhex(sha1(payload)) AS sha1",
        f"if({is_revisit}, response_id, NULL) AS refers_to",
        f"if({is_revisit}, NULL, payload) AS payload",
    )
    encoded = records.mapInArrow(
        partial(_encode_member_batches, date), "run binary"
    ).select(col("run").cast("string"))
    encoded.write.option("maxRecordsPerFile", max(1, file_bytes // BATCH_BYTES)).text(
        output_dir, "none", lineSep="\0"
    )


def _item_to_row(path: str, item: Record | Gap) -> dict:
    if isinstance(item, Gap):
        return {
            "file": path,
            "offset": item.offset,
            "gap_end": item.end,
            "gap_reason": item.reason,
        }
    digest = parse_digest(item.fields.get("warc-payload-digest", ""))
    return {
        "file": path,
        "offset": item.offset,
        "record_type": item.fields["warc-type"],
        "record_id": item.fields.get("warc-record-id"),
        "refers_to": item.fields.get("warc-refers-to"),
        "url": item.fields.get("warc-target-uri"),
        "date": item.fields.get("warc-date"),
        "payload_digest": digest and digest[1].hex(),
        "http_headers": item.http_headers.decode("latin-1"),
        "payload": item.payload,
    }


def _pieces_of(path: str, piece_bytes: int) -> Iterator[bytes]:
    filesystem, fs_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), ":/@")
    )
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        yield from iter(partial(stream.read, piece_bytes), b"")


def _read_item_batches(
    piece_bytes: int, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: dtype.replace("bigint", "int64")
            for name, dtype in _ITEM_COLUMN_TYPES.items()
        }
    )
    rows, n_bytes = [], 0
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for item in recover_records(
                [content.as_py()] if content.is_valid else _pieces_of(path, piece_bytes)
            ):
                rows.append(_item_to_row(path, item))
                n_bytes += 512 + len(rows[-1].get("payload", b""))
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass(frozen=True)
class Archives:
    """Parsed archive contents. `items` has both records and gaps; materialize it to avoid rereading the files."""

    items: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records. A revisit has an empty `payload` but reports the original payload's size and digest."""
        content_length = regexp_extract(
            "http_headers", r"(?im)^content-length: *([0-9]+)", 1
        ).try_cast("bigint")
        n_bytes = when(col("record_type") == "revisit", content_length).otherwise(
            octet_length("payload")
        )
        return (
            self.items.filter("gap_reason IS NULL")
            .drop("gap_end", "gap_reason")
            .withColumn("payload_bytes", n_bytes)
        )

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: each `file`'s corrupt byte ranges [`start`, `end`), with the failure `reason`."""
        gaps = self.items.filter("gap_reason IS NOT NULL")
        return gaps.selectExpr(
            "file", "offset AS start", "gap_end AS end", "gap_reason AS reason"
        )


def read_archives(
    spark: SparkSession, path: str, piece_bytes: int = READ_CHUNK_BYTES
) -> Archives:
    """Read the plain or gzipped WARC files at `path`, validating each record's framing, checksum and digest.

    Only corrupt records are lost. Empty files and directories yield no rows. Each task buffers about
    `piece_bytes` of a file at a time. Spark can only read whole files, so larger ones are streamed through
    PyArrow and must be on a file system that PyArrow supports.
    """
    files = spark.read.format("binaryFile").load(path)
    is_large = col("length") > piece_bytes
    files = (
        files.filter(~is_large)
        .select("path", "content")
        .union(files.filter(is_large).selectExpr("path", "NULL"))
    )
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in _ITEM_COLUMN_TYPES.items()
    )
    return Archives(files.mapInArrow(partial(_read_item_batches, piece_bytes), schema))


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archives`. Other record ids yield null."""
    return regexp_extract(record_id, f"^<{_ID_PREFIX}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )
