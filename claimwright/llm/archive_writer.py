"""Write pages as WARC records in ZIP packages (WACZ), deduplicating identical payloads."""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimwright.llm.archive_reader import resolve_file_system
from claimwright.llm.tasks import limit_arrow_batch_size
from claimwright.llm.warc_records import PAGE_ID_FIELD, format_record
from claimwright.sources.workspace import store

MAX_ARCHIVE_BYTES = 1024**3
MAX_ARCHIVE_RECORDS = 100_000

WARC_MEMBER = "archive/data.warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

# The base-32 alphabets used by Spark's conv() and by RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

MANIFEST = pa.schema({"archive": pa.string(), "n_records": pa.int64()})


def payload_digest(payload: Column) -> Column:
    """Return the base-32 SHA-1 digest used in WARC headers. Every 10 hex digits map to 8 base-32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, SPARK_DIGITS, BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` to a new shared folder and return the manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, those with the smallest id are written as
    responses and the rest as revisits of one of them. A page with a null id is always a response. Null HTML becomes an
    empty payload, and a null or empty URL becomes ``about:blank``. Duplicate rows are all written and share a record
    id. Empty input writes no packages. All other columns are ignored. Payloads are never truncated or split, so a
    package can exceed ``max_archive_bytes``.

    The manifest, ``(archive, n_records)``, is also saved as ``manifest.parquet`` in the folder. Use it instead of a
    directory listing, because retried tasks may leave orphaned packages.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8(
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    )
    records = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    page_key = F.struct("page_id", "url")
    eligible = records.where(
        F.col("page_id").isNotNull() & (F.octet_length("payload") >= min_revisit_bytes)
    )
    payload_groups = eligible.groupBy("content").agg(
        F.min(page_key).alias("original"), F.count("*").alias("n_pages")
    )
    records = records.join(
        store(payload_groups.where(F.col("n_pages") > 1).drop("n_pages")),
        "content",
        "left",
    )

    is_revisit = F.col("page_id") > F.col("original.page_id")
    records = records.withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "digest": payload_digest(F.col("payload")),
        }
    )
    limit_arrow_batch_size(pages.sparkSession)
    write_partition = partial(
        _write_packages,
        folder,
        (captured_at or datetime.now(UTC)).astimezone(UTC),
        max_archive_bytes,
    )
    manifest = records.mapInArrow(write_partition, from_arrow_schema(MANIFEST))
    manifest.write.parquet(f"{folder}/manifest.parquet")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/manifest.parquet"
    )


def _write_packages(
    folder: str,
    captured_at: datetime,
    max_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_file_system(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        # Use a unique file name so that task attempts cannot overwrite each other's output.
        filename = f"pages-{uuid.uuid4().hex}.wacz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{filename}"
        ) as file, zipfile.ZipFile(file, "w") as package:
            n_records = _fill_package(
                package, chain([first_page], pages), captured_at, max_bytes
            )
        yield pa.record_batch([[f"{folder}/{filename}"], [n_records]], MANIFEST)


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterable[dict],
    captured_at: datetime,
    max_bytes: int,
) -> int:
    """Write pages until the package is full, add its index and metadata, and return the record count."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All pages"})
    ]
    offset, checksum = 0, hashlib.sha256()
    with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
        for page in pages:
            url, record = _escape_url(page["url"]), _build_warc_record(page, date)
            warc.write(record)
            checksum.update(record)
            entry = {
                "url": url,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": 200,
                "digest": f"sha1:{page['digest']}",
                "offset": offset,
                "length": len(record),
                "filename": WARC_MEMBER.removeprefix("archive/"),
            }
            index_lines.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
            page_lines.append(json.dumps({"url": url, "ts": date}))
            offset += len(record)
            if offset >= max_bytes or len(index_lines) >= MAX_ARCHIVE_RECORDS:
                break

    resources = [_build_resource_entry(WARC_MEMBER, checksum.hexdigest(), offset)]
    for member, lines in {
        "indexes/index.cdxj": sorted(index_lines),
        "pages/pages.jsonl": page_lines,
    }.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        package.writestr(member, content, zipfile.ZIP_DEFLATED)
        resources.append(
            _build_resource_entry(
                member, hashlib.sha256(content).hexdigest(), len(content)
            )
        )
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _build_resource_entry(member: str, sha256: str, size: int) -> dict:
    return {
        "name": member.rpartition("/")[2],
        "path": member,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _build_warc_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not original:
        return format_record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, page["content"]),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header.encode())


def _make_record_id(page: dict, content_hash: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    name = f"{page['url']} {page['page_id']} {content_hash}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode URL characters that could break a header or an index line."""
    return quote(url, URL_PUNCTUATION)


def _surt_key(url: str) -> str:
    """Build the SURT index key: the reversed host labels followed by the path, e.g. ``org,example)/about``."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
