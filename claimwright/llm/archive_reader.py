"""Read web archives that are packaged as ZIP files, such as WACZ, without extracting them.

A package stores its WARC files without ZIP compression, alongside CDXJ indexes that give each record's byte range. One
task per package reads only the ZIP directory and the indexes. The resulting table can be filtered, e.g. by URL, before
its byte ranges are distributed across the cluster, so large packages are read in parallel and unwanted records are
skipped. Unindexed WARC files are scanned for records instead, and these scans are also distributed.

Packages can be on any shared file system that PyArrow supports: a mounted file system, HDFS or an object store.
"""

import json
import posixpath
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimwright.llm.warc_records import PAGE_ID_FIELD, parse_record, scan_records
from claimwright.llm.zip_directory import (
    STORED,
    ZipMember,
    read_data_offset,
    read_member_lines,
    read_directory,
)
from claimwright.session import get_shuffle_partitions
from claimwright.sources.workspace import store

WARC_NAME = re.compile(r"\.warc(\.gz)?$")
INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")
TIMESTAMP_DIGITS = 14

# Requested records that start in the same block of this size are fetched in a single read.
STRETCH_BYTES = 1024**2
ENTRIES_PER_BATCH = 10_000

# A record batch is flushed as soon as it reaches either limit.
RECORDS_PER_BATCH = 256
PAYLOAD_BYTES_PER_BATCH = 8 * 1024**2

PLACE = {
    "archive": pa.string(),
    "member": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
}
INDEX = pa.schema(PLACE | dict.fromkeys(["url", "timestamp", "mime"], pa.string()))

# Maps WARC header fields to output column names.
FIELD_COLUMNS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-refers-to": "refers_to_record",
    "warc-target-uri": "url",
    "warc-date": "captured_at",
    "warc-payload-digest": "stated_digest",
    PAGE_ID_FIELD.lower(): "page_id",
}
RECORDS = pa.schema(
    PLACE
    | dict.fromkeys(FIELD_COLUMNS.values(), pa.string())
    | {"payload": pa.binary(), "error": pa.string()}
)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.wacz`` and ``.zip`` files in a folder, returning their paths as ``archive``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return reader.load(folder).select(F.col("path").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Return one ``(archive, member, offset, length, url, timestamp, mime)`` row per record.

    Offsets are relative to the start of the package. Indexed WARC files yield only their indexed records; unindexed
    ones yield all records, with a null ``mime``. Null paths are dropped and duplicate paths are read once. A package
    that is corrupt or applies ZIP compression to its WARC files raises an error that includes its path.
    """
    n_partitions = get_shuffle_partitions(archives.sparkSession)
    schema = from_arrow_schema(INDEX)
    paths = (
        archives.select("archive")
        .dropna()
        .repartition(n_partitions, "archive")
        .distinct()
    )
    entries = store(
        paths.mapInArrow(partial(_read_index_batches, _read_index_entries), schema)
    )
    is_whole_file = F.col("timestamp").isNull()
    unindexed = entries.where(is_whole_file).repartition(
        n_partitions, "archive", "member"
    )
    return entries.where(~is_whole_file).union(
        unindexed.mapInArrow(partial(_read_index_batches, _scan_warc_entries), schema)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each index row, returning its location, ``FIELD_COLUMNS``, ``payload`` and ``error``.

    Revisit records have an empty payload. Corrupt records are kept, with the reason in ``error``.
    """
    locations = index.select(
        *PLACE, F.floor(F.col("offset") / STRETCH_BYTES).alias("stretch")
    )
    partitioned = locations.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", "stretch"
    )
    records = partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        _read_record_batches, from_arrow_schema(RECORDS)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str], by_digest: bool = False
) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced record for revisits or else the record itself.

    It is null for a revisit whose original is missing. ``records`` is read three times, so materialize it first.

    WARC does not require a revisit to reference its original. With ``by_digest``, the original is the response or
    resource with the same declared payload digest as the revisit, with ties broken by the smallest record id.
    """
    records = records.drop("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).withColumn("original", F.struct(*columns))
    if by_digest:
        join_key = "stated_digest"
        candidates = non_revisits.where(
            F.col("record_type").isin("response", "resource")
        )
    else:
        join_key = "refers_to_record"
        candidates = non_revisits.withColumn("refers_to_record", F.col("record_id"))
    # Materialize so that Spark can split skewed join partitions when many revisits refer to one record.
    originals = store(
        candidates.groupBy(join_key).agg(
            F.min_by("original", F.struct("record_id")).alias("original")
        )
    )
    return non_revisits.unionByName(
        records.where(is_revisit).join(originals, join_key, "left")
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)


def _read_index_batches(
    entries_of: Callable[[dict, pa.NativeFile], Iterator[dict]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = resolve_file_system(row["archive"])
        with file_system.open_input_file(path) as file:
            try:
                for entries in batched(entries_of(row, file), ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(entries), INDEX)
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(f"cannot read {row['archive']}: {error}") from error


def _read_index_entries(package: dict, file: pa.NativeFile) -> Iterator[dict]:
    """Yield one entry per index line, then a whole-file entry with no timestamp for each unindexed WARC file."""
    members = read_directory(file)
    data_offsets = {
        member: read_data_offset(file, member)
        for member in members
        if WARC_NAME.search(member.name)
    }
    if any(warc.method != STORED for warc in data_offsets):
        raise ValueError(
            "its WARC files are compressed a second time, so no record can be read alone"
        )
    warcs_by_name = _map_warcs_by_index_name(list(data_offsets))
    unindexed = set(data_offsets)
    for index in (member for member in members if INDEX_NAME.search(member.name)):
        for line in read_member_lines(file, index):
            if not line.strip() or line.startswith(b"!"):
                continue
            _, timestamp, entry_json = line.split(b" ", 2)
            entry = json.loads(entry_json)
            warc = warcs_by_name.get(entry["filename"]) or warcs_by_name.get(
                posixpath.basename(entry["filename"])
            )
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not warc or not 0 <= offset < offset + length <= warc.stored_size:
                raise ValueError(f"its index points into no single WARC file: {entry}")
            unindexed.discard(warc)
            yield package | {
                "member": warc.name,
                "offset": data_offsets[warc] + offset,
                "length": length,
                "url": entry.get("url"),
                "timestamp": timestamp.decode(),
                "mime": entry.get("mime"),
            }
    for warc in sorted(unindexed):
        yield package | {
            "member": warc.name,
            "offset": data_offsets[warc],
            "length": warc.stored_size,
        }


def _map_warcs_by_index_name(warcs: list[ZipMember]) -> dict[str, ZipMember]:
    """Key WARC files by each name an index may use: full path, path relative to ``archive/``, or basename if unique."""
    basename_counts = Counter(posixpath.basename(warc.name) for warc in warcs)
    by_basename = {
        name: warc
        for warc in warcs
        if basename_counts[name := posixpath.basename(warc.name)] == 1
    }
    return by_basename | {
        name: warc
        for warc in warcs
        for name in (warc.name.removeprefix("archive/"), warc.name)
    }


def _scan_warc_entries(warc: dict, file: pa.NativeFile) -> Iterator[dict]:
    for offset, length, fields in scan_records(
        file, warc["offset"], warc["offset"] + warc["length"]
    ):
        timestamp = re.sub(r"\D", "", fields.get("warc-date", ""))[:TIMESTAMP_DIGITS]
        yield warc | {
            "offset": offset,
            "length": length,
            "url": fields.get("warc-target-uri"),
            "timestamp": timestamp,
        }


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    locations = (loc for batch in batches for loc in batch.to_pylist())
    buffer, n_bytes = [], 0
    for record in _iter_records(locations):
        buffer.append(record)
        n_bytes += len(record.get("payload", b""))
        if len(buffer) >= RECORDS_PER_BATCH or n_bytes >= PAYLOAD_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, RECORDS)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORDS)


def _iter_records(locations: Iterator[dict]) -> Iterator[dict]:
    for archive, archive_group in groupby(locations, lambda loc: loc["archive"]):
        file_system, path = resolve_file_system(archive)
        with file_system.open_input_file(path) as file:
            for _, block_group in groupby(archive_group, lambda loc: loc["stretch"]):
                block_locations = list(block_group)
                read_offset = block_locations[0]["offset"]
                data = file.read_at(
                    max(loc["offset"] + loc["length"] for loc in block_locations)
                    - read_offset,
                    read_offset,
                )
                for loc in block_locations:
                    start = loc["offset"] - read_offset
                    yield loc | _parse_record_columns(
                        data[start : start + loc["length"]]
                    )


def _parse_record_columns(data: bytes) -> dict:
    try:
        fields, payload = parse_record(data)
    except ValueError as error:
        return {"error": str(error)}
    return {column: fields.get(field) for field, column in FIELD_COLUMNS.items()} | {
        "payload": payload
    }
